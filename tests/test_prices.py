import pytest

from driftline.plans import prices
from tests.oracle import assert_same, assert_same_multiset, data_dir, duck

KEYED = [
    (prices.merged_prices, prices.MERGED_PRICES_SQL, ["market_id", "date"]),
    (prices.indicator_store, prices.INDICATOR_STORE_SQL, ["market_id", "feature_name", "obs_date"]),
    (prices.interpolated_prices, prices.INTERPOLATED_PRICES_SQL, ["market_id", "date"]),
    (prices.gap_filled_prices, prices.GAP_FILLED_PRICES_SQL, ["market_id", "date"]),
    (prices.rebuilt_price_layer, prices.PRICE_LAYERS_SQL, ["market_id", "date"]),
    (prices.manual_entry_rows, prices.MANUAL_ENTRY_SQL, ["market_id", "date"]),
    (prices.price_variants, prices.PRICE_VARIANTS_SQL, ["variant", "market_id", "date"]),
    (prices.annotated_indicators, prices.SOURCE_DIMENSION_SQL, ["market_id", "feature_name", "obs_date"]),
]

UNKEYED = [
    (prices.parsed_indicator_values, prices.PARSED_INDICATOR_SQL),
    (prices.quarantined_price_values, prices.PRICE_RANGE_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql,key", KEYED, ids=[q.__name__ for q, _, _ in KEYED])
def test_keyed_against_sql(spark, sf, query, sql, key):
    root = data_dir(sf)
    tol = 1e-6 if query is prices.gap_filled_prices else 1e-9
    assert_same(query(spark, root), duck(root, sql), key, rel=tol, abs_=tol)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", UNKEYED, ids=[q.__name__ for q, _ in UNKEYED])
def test_rows_against_sql(spark, sf, query, sql):
    root = data_dir(sf)
    assert_same_multiset(query(spark, root), duck(root, sql))
