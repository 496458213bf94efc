import datetime as dt

import pytest

from driftline.plans import recrawl
from tests.oracle import assert_same, data_dir, duck


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_plan_against_sql(spark, sf):
    root = data_dir(sf)
    assert_same(recrawl.recrawl_plan(spark, root), duck(root, recrawl.RECRAWL_PLAN_SQL), ["market_id", "feature_name", "from_date"])


def test_periods_by_frequency(spark):
    """Values made up for this test: a weekend between working days, a missing week, missing months and an unknown frequency."""

    def day(month, n):
        return dt.date(2024, month, n)

    values = [("d", day(3, 1)), ("d", day(3, 2)), ("d", day(3, 4)), ("d", day(3, 7)), ("w", day(2, 26)), ("w", day(3, 12)), ("m", day(1, 31)), ("y", day(1, 1)), ("y", day(3, 1))]
    store = spark.createDataFrame([(1, n, d, 1.0) for n, d in values] + [(1, "d", day(3, 5), None), (2, "d", day(3, 1), 1.0)], "market_id long, feature_name string, obs_date date, value double")
    catalog = spark.createDataFrame([("d", "D"), ("w", "W"), ("m", "M"), ("y", "Y"), ("d", "D")], "feature_name string, frequency string")
    prices = spark.createDataFrame([(1, day(1, 2)), (1, day(3, 30))], "market_id long, date date")
    found = {(r.feature_name, r.from_date): (r.to_date, r.periods) for r in recrawl.uncovered_ranges(store, catalog, prices).collect()}
    assert found == {
        ("d", day(3, 5)): (day(3, 6), 2),
        ("d", day(3, 8)): (day(3, 29), 16),
        ("w", day(3, 4)): (day(3, 10), 1),
        ("w", day(3, 18)): (day(3, 24), 1),
        ("m", day(2, 1)): (day(2, 29), 1),
    }
