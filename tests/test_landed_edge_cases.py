"""Queries over small landed tables made up for these tests."""

import datetime as dt

import pytest

from driftline.operators.features import ewm_mean
from driftline.plans import articles, prices, runs, stats
from driftline.schema import MEASURES

PRICE_SCHEMA = "market_id long, price_ts timestamp_ntz, source string, batch_id long, ingested_at timestamp_ntz, " + ", ".join(f"{m} double" for m in MEASURES)
NOON = dt.datetime(2024, 1, 1, 12)


def landed(market, day, source="crawl", ingested=NOON, default=None, **values):
    return (market, dt.datetime(2024, 1, 1) + dt.timedelta(days=day), source, 1, ingested, *[values.get(m, default) for m in MEASURES])


def save(spark, root, **tables):
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    return root


def test_ewm_after_a_long_gap(spark):
    """The mean stays as it was after the last value, also over gaps longer than several blocks."""
    values = [float(i % 7) if i < 68 or i == 300 else None for i in range(310)]
    df = spark.createDataFrame([(1, dt.date(2020, 1, 1) + dt.timedelta(days=i), v) for i, v in enumerate(values)], "market_id long, date date, x double")
    got = [r.ewm for r in ewm_mean(df, "x", 0.5).orderBy("date").collect()]
    for t in (67, 68, 134, 299, 300, 309):
        seen = [(0.5 ** (t - i), v) for i, v in enumerate(values[: t + 1]) if v is not None]
        assert got[t] == pytest.approx(sum(w * v for w, v in seen) / sum(w for w, _ in seen))


def test_rows_are_quarantined_on_their_own_values(spark, scratch_dir):
    rows = [landed(1, i, default=100.0) for i in range(20)] + [landed(1, 3, default=100.0, price_standard=-5.0), landed(1, 4, price_standard=None)]
    kept = prices.passing_price_rows(spark.createDataFrame(rows, PRICE_SCHEMA))
    assert kept.count() == 21 and kept.filter("price_standard < 0").count() == 0
    root = save(spark, scratch_dir, market_prices=(rows, PRICE_SCHEMA))
    assert {r.price_standard for r in prices.validated_price_store(spark, root).collect()} == {100.0}


def test_layers_and_constant_measures(spark, scratch_dir):
    rows = [landed(1, i, default=float(i * i % 11), price_standard=1e6 + 0.1) for i in range(30)]
    rows += [landed(2, 0, price_standard=3.0), landed(2, 0, "backup", price_standard=5.0), landed(2, 1, "backup", price_standard=4.0)]
    root = save(spark, scratch_dir, market_prices=(rows, PRICE_SCHEMA))
    vif = {(r.market_id, r.measure): (r.n, r.vif) for r in stats.variance_inflation(spark, root).collect()}
    assert len(vif) == 2 * len(MEASURES)
    assert {v for (m, _), v in vif.items() if m == 1} == {(30, None)} and {v for (m, _), v in vif.items() if m == 2} == {(0, None)}
    found = {(r.market_id, r.measure): r for r in prices.layer_consistency(spark, root).collect()}
    assert tuple(found[2, "price_standard"])[2:] == (2, 1, 2, 1, 1, 2.0)
    assert tuple(found[2, "production"])[2:] == (0, 0, 0, 0, 0, None)


def test_indicator_names(spark, scratch_dir):
    names = ["a_b", " a_b", "a b", "A B", "x", "TWO", "two", "Two"]
    root = save(
        spark, scratch_dir,
        indicator_obs=([(n,) for n in names] + [("x",)], "feature_name string"),
        indicator_catalog=([("a_b",), ("Two",), ("tWo",)], "feature_name string"),
    )
    found = {r.feature_name: (r.clean_name, r.catalog_name, r.status, r.n_rows) for r in prices.indicator_names(spark, root).collect()}
    assert found == {
        "a_b": ("a_b", "a_b", "exact", 1), " a_b": ("_a_b", None, "unknown", 1), "a b": ("a_b", "a_b", "recovered", 1),
        "A B": ("A_B", "a_b", "recovered", 1), "x": ("x", None, "unknown", 2), "TWO": ("TWO", None, "unknown", 1),
        "two": ("two", None, "unknown", 1), "Two": ("Two", "Two", "exact", 1),
    }


def test_no_break_spaces_are_trimmed(spark):
    page = '<div class="article-head-title">  title　</div><div id="article-view-content-div"><p> one </p></div>'
    df = spark.createDataFrame([(1, "u", NOON, None, page)], "page_id long, url string, crawled_at timestamp_ntz, list_line string, html string")
    row = articles.extract_articles(df).first()
    assert (row.title, row.content) == ("title", "one")


def test_gauge_without_volume(spark):
    day = spark.createDataFrame([(1, dt.date(2024, 1, 1), *[None] * len(MEASURES))], "market_id long, date date, " + ", ".join(f"{m} double" for m in MEASURES))
    log = spark.createDataFrame([("run_crawling", "success", NOON)], "crawl_type string, status string, executed_at timestamp_ntz")
    assert runs.dashboard_rows(day, day.select("market_id"), log).first().utilisation_pct is None
