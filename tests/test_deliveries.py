import pytest

from driftline.operators.merge import merge_sources
from driftline.plans import deliveries
from tests.oracle import assert_same, data_dir, duck


def test_deliveries_against_sql(spark):
    root = data_dir("odd")
    assert_same(deliveries.merged_deliveries(spark, root), duck(root, deliveries.DELIVERIES_SQL), deliveries.DELIVERY_KEY)


def test_sources_with_different_columns_merge_in_order(spark):
    """Three frames made up for this test; the second brings a new column and the third lacks one."""
    a = spark.createDataFrame([(1, None, 1.0), (2, "a", None)], "k int, x string, y double")
    b = spark.createDataFrame([(1, "b", 7), (3, None, 8)], "k int, x string, z int")
    c = spark.createDataFrame([(1, 5.0), (2, 6.0), (None, 0.0)], "k int, y double")
    found = {r.k: (r.x, r.y, r.z) for r in merge_sources([a, b, c], ["k"]).collect()}
    assert found == {1: ("b", 1.0, 7), 2: ("a", 6.0, None), 3: (None, None, 8), None: (None, 0.0, None)}
    assert merge_sources([a], ["k"]).count() == 2


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_audit_against_sql(spark, sf):
    root = data_dir(sf)
    assert_same(deliveries.delivery_audit(spark, root), duck(root, deliveries.DELIVERY_AUDIT_SQL), ["run_id"])


def test_audit_names_runs_and_deliveries_without_counterpart(spark):
    """Runs and deliveries made up for this test."""
    runs = spark.createDataFrame(
        [(1, "run_crawling", "success", 2), (2, "backup_load", "failed", None), (3, "train", "success", 5), (4, "train", "success", 1)],
        "run_id long, crawl_type string, status string, rows_fetched long",
    )
    landed = spark.createDataFrame([(1,), (1,), (1,), (4,), (9,)], "batch_id long")
    found = {r.run_id: (r.logged, r.rows_landed, r.difference) for r in deliveries.audit_deliveries(runs, landed).collect()}
    assert found == {1: (True, 3, 1), 2: (True, 0, None), 4: (True, 1, 0), 9: (False, 1, None)}
