import datetime as dt

import pytest

from driftline.operators.fill import align_on_dates
from driftline.plans import features, prices, stats
from tests.oracle import data_dir


@pytest.mark.parametrize("query", [features.indicator_long, stats.missing_pattern_matrix, stats.yearly_coverage])
def test_no_aggregate_keeps_room_for_every_indicator(spark, query):
    plan = query(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert "pivotfirst" not in plan.lower()


def test_aligned_dates_are_not_shuffled_for_every_indicator(spark):
    plan = prices.aligned_indicators(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" not in plan and "Join" not in plan


def test_alignment_rules(spark):
    day = lambda n: dt.date(2024, 1, n)
    series = [(1, "a", day(3), 10.0), (1, "a", day(7), 30.0), (1, "a", day(7), 20.0), (1, "a", day(5), None), (1, "b", day(1), None), (2, "a", day(1), 5.0), (3, "a", day(1), 1.0)]
    observed = spark.createDataFrame(series, "market_id long, feature_name string, obs_date date, value double")
    targets = spark.createDataFrame([(m, day(n)) for m in (1, 2, 4) for n in (2, 3, 4, 4, 7, 9)] + [(None, day(2))], "market_id long, date date")
    found = sorted((r.market_id, r.feature_name, r.date.day, r.value) for r in align_on_dates(observed, targets).collect())
    first = [(2, None), (3, 10.0), (4, 15.0), (7, 30.0), (9, 30.0)]
    assert found == [(1, "a", *x) for x in first] + [(2, "a", n, 5.0) for n, _ in first]
