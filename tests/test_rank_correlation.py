import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from driftline.operators.rank_correlation import all_pairs, correlate, shifted
from driftline.plans import stats
from tests.oracle import data_dir

DAYS = [dt.date(2024, 1, 1) + dt.timedelta(days=2 * i) for i in range(12)]
PRICE = [3.0, 1.0, None, 4.0, 4.0, 5.0, 9.0, 2.0, 6.0, 5.0, 3.0, 5.0]
INDEX = [1.0, 1.0, 2.0, None, 7.0, float("nan"), 3.0, 2.0, 8.0, 4.0, 6.0, 1.0]


def tables(spark):
    rows = spark.createDataFrame([(m, d, p) for m in (1, 2) for d, p in zip(DAYS, PRICE)], "market_id long, date date, price double")
    off_row = (1, "index", DAYS[0] + dt.timedelta(days=1), 99.0)
    observed = spark.createDataFrame([(1, "index", d, v) for d, v in zip(DAYS, INDEX)] + [off_row, (3, "index", DAYS[0], 1.0)], "market_id long, feature_name string, date date, value double")
    return rows, observed


def expected(lag, least):
    pairs = pd.DataFrame([(PRICE[t], INDEX[t - lag]) for t in range(12) if 0 <= t - lag < 12 and PRICE[t] is not None and INDEX[t - lag] is not None], columns=["a", "b"])
    ranks = pairs.fillna(1e9).rank()
    return len(pairs), ranks.a.corr(ranks.b) if len(pairs) >= least and ranks.a.std() and ranks.b.std() else None


def test_shifted_series(spark):
    found = correlate(*tables(spark), ["price"], lambda s: shifted(s, "price", ["index", "other"], 15)).collect()
    assert len(found) == 2 * 2 * 31
    for r in found:
        n, rho = expected(r.lag, 3) if (r.market_id, r.var_b) == (1, "index") else (0, None)
        assert (r.n, r.rho) == (n, rho if rho is None else pytest.approx(rho))


def test_all_pairs(spark):
    found = {(r.market_id, r.var_a, r.var_b): (r.n, r.rho) for r in correlate(*tables(spark), ["price"], lambda s: all_pairs(s, ["price", "index", "other"])).collect()}
    assert len(found) == 6
    assert found[1, "price", "index"] == (expected(0, 2)[0], pytest.approx(expected(0, 2)[1]))
    assert found[2, "price", "index"] == found[1, "index", "other"] == (0, None)


@pytest.mark.parametrize("query", [stats.lag_correlation, stats.spearman_correlation])
def test_pairs_of_values_are_never_rows(spark, query):
    plan = query(spark, data_dir("sf0.001")).select(F.sum("n"))._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate" not in plan and "Window" not in plan
