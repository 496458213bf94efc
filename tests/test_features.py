import datetime as dt

import pytest

from driftline.operators import features as feat
from driftline.plans import features
from tests.oracle import assert_same, data_dir, duck

KEYED = [
    (features.feature_selection, features.FEATURE_SELECTION_SQL, ["market_id", "feature_name"]),
    (features.indicator_long, features.WIDE_TO_LONG_SQL, ["market_id", "date", "feature_name"]),
    (features.feature_frame, features.FEATURE_FRAME_SQL, ["market_id", "date"]),
    (features.direction_label_rows, features.LABELS_SQL, ["market_id", "date"]),
    (features.ewm_smoothing, features.EWM_SQL, ["market_id", "date"]),
    (features.lagged_differences, features.LAGGED_DIFFERENCE_SQL, ["market_id", "date"]),
    (features.window_tensors, features.WINDOW_TENSOR_SQL, ["market_id", "date"]),
    (features.trailing_window_check, features.TRAILING_WINDOW_SQL, ["market_id"]),
    (features.recent_history, features.RECENT_HISTORY_SQL, ["market_id", "date"]),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql,key", KEYED, ids=[q.__name__ for q, _, _ in KEYED])
def test_keyed_against_sql(spark, sf, query, sql, key):
    root = data_dir(sf)
    assert_same(query(spark, root), duck(root, sql), key, rel=1e-8, abs_=1e-9)


def _series(spark, values, dates=None):
    dates = dates or [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(len(values))]
    return spark.createDataFrame([(1, d, v) for d, v in zip(dates, values)], "market_id long, date date, x double")


def test_up_ratio_counts_unknown_as_zero(spark):
    df = feat.price_features(_series(spark, [1.0, 2.0, 3.0, 2.0, 5.0]))
    got = [r.up_ratio_5 for r in df.orderBy("date").collect()]
    assert got[:4] == [None] * 4
    # rows 1..5: flags [0, 0, 1, 1, 0] -> 2/5
    assert got[4] == pytest.approx(2 / 5)


@pytest.mark.parametrize("com,expected", [(1.0, [1.0, 1.666667, 1.666667, 3.363636])])
def test_ewm_by_com(spark, com, expected):
    df = feat.ewm_mean(_series(spark, [1.0, 2.0, None, 4.0]), "x", feat.ewm_alpha(com=com))
    got = [r.ewm for r in df.orderBy("date").collect()]
    assert got == pytest.approx(expected, rel=1e-5)


def test_ewm_span_one_is_last_value(spark):
    df = feat.ewm_mean(_series(spark, [1.0, 2.0, None, 4.0]), "x", feat.ewm_alpha(span=1))
    assert [r.ewm for r in df.orderBy("date").collect()] == [1.0, 2.0, 2.0, 4.0]


def test_ewm_long_series_with_null_runs_matches_direct_sum(spark):
    import math

    values = [None if (i % 7 == 3 or 200 <= i < 600) else math.sin(i / 9.0) * 10 + i / 50 for i in range(900)]
    alpha = feat.ewm_alpha(span=3)
    got = [r.ewm for r in feat.ewm_mean(_series(spark, values), "x", alpha).orderBy("date").collect()]
    q = 1 - alpha
    num = den = 0.0
    for i, v in enumerate(values):
        num *= q
        den *= q
        if v is not None:
            num += v
            den += 1
        exp = num / den if den > 0 else None
        assert (got[i] is None) == (exp is None)
        if exp is not None:
            assert got[i] == pytest.approx(exp, rel=1e-9, abs=1e-9)


def test_interpolation_of_time_gaps(spark):
    from driftline.operators.fill import interpolate_time

    dates = [dt.date(2024, 1, d) for d in (1, 2, 5, 6, 10, 11)]
    df = _series(spark, [None, 1.0, None, 5.0, None, None], dates)
    got = [r.x for r in interpolate_time(df, ["x"]).orderBy("date").collect()]
    assert got == [None, 1.0, 4.0, 5.0, 5.0, 5.0]


def test_labels_ties_are_null(spark):
    got = [r.label_1 for r in feat.direction_labels(_series(spark, [1.0, 1.0, 2.0, 1.0]), [1]).orderBy("date").collect()]
    assert got == [None, 1, 0, None]


def test_no_look_ahead(spark):
    base = [float(v) for v in range(1, 80)]
    changed = base[:50] + [v * 3 for v in base[50:]]
    a = feat.price_features(_series(spark, base)).orderBy("date").collect()
    b = feat.price_features(_series(spark, changed)).orderBy("date").collect()
    for ra, rb in zip(a[:50], b[:50]):
        assert ra == rb
