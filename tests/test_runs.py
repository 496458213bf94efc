import pytest

from driftline.plans import runs
from tests.oracle import assert_same, data_dir, duck

KEYED = [
    (runs.keyword_group_classify, runs.KEYWORD_GROUP_SQL, ["feature_name"]),
    (runs.price_point_lookup, runs.PRICE_LOOKUP_SQL, ["market_id"]),
    (runs.last_successful_update, runs.LAST_SUCCESS_SQL, ["crawl_type"]),
    (runs.crawl_run_summary, runs.RUN_SUMMARY_SQL, ["crawl_type", "month"]),
    (runs.dashboard_snapshot, runs.DASHBOARD_SQL, ["market_id"]),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql,key", KEYED, ids=[q.__name__ for q, _, _ in KEYED])
def test_keyed_against_sql(spark, sf, query, sql, key):
    root = data_dir(sf)
    assert_same(query(spark, root), duck(root, sql), key)


def test_keyword_groups_first_match_wins(spark):
    df = spark.createDataFrame([("scrap_import_a",), ("fx_usd_a",), ("Scrap_x",), ("mill_output_a",), ("policy_rate_a",)], "feature_name string")
    got = {r.feature_name: r.g for r in df.select("feature_name", runs.keyword_group("feature_name").alias("g")).collect()}
    assert got == {"scrap_import_a": "raw_material", "fx_usd_a": "macro", "Scrap_x": "other", "mill_output_a": "production", "policy_rate_a": "macro"}
