import pytest

from driftline.plans import forecasts
from tests.oracle import assert_same, data_dir, duck

KEYED = [
    (forecasts.forecast_store, forecasts.FORECAST_STORE_SQL, ["market_id", "base_date", "model_type", "horizon"]),
    (forecasts.floored_forecasts, forecasts.FLOORED_FORECASTS_SQL, ["market_id", "base_date", "model_type", "horizon"]),
    (forecasts.forecast_backfill, forecasts.BACKFILL_SQL, ["market_id", "base_date", "model_type", "horizon"]),
    (forecasts.forecast_lookup, forecasts.FORECAST_LOOKUP_SQL, ["market_id"]),
    (forecasts.latest_forecasts, forecasts.LATEST_FORECAST_SQL, ["market_id", "model_type", "horizon"]),
    (forecasts.direction_hit_rate, forecasts.DIRECTION_ACCURACY_SQL, ["horizon"]),
    (forecasts.tolerance_hits, forecasts.TOLERANCE_HITS_SQL, ["model_type", "horizon"]),
    (forecasts.forecast_scorecard, forecasts.SCORECARD_SQL, ["model_type", "horizon"]),
    (forecasts.conformal_intervals, forecasts.CONFORMAL_SQL, ["market_id", "base_date", "model_type", "horizon"]),
    (forecasts.forecast_timeline, forecasts.TIMELINE_SQL, ["market_id", "kind", "date", "horizon"]),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql,key", KEYED, ids=[q.__name__ for q, _, _ in KEYED])
def test_keyed_against_sql(spark, sf, query, sql, key):
    root = data_dir(sf)
    assert_same(query(spark, root), duck(root, sql), key)


def test_floor_rule_is_idempotent(spark):
    from driftline.operators.merge import floor_special

    once = floor_special(forecasts.forecast_store(spark, data_dir("odd")))
    twice = floor_special(once.withColumn("floored", once.floored))
    a = {tuple(r[:5]) for r in once.collect()}
    b = {tuple(r[:5]) for r in twice.collect()}
    assert a == b
