import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from driftline.operators import merge
from driftline.plans import articles, prices
from driftline.schema import MEASURES
from driftline.streaming import ingest
from tests.oracle import assert_same, data_dir, duck


def _split(spark, src_root, table, order_col, dest_root, parts):
    """Write ``table`` as ``parts`` files in arrival order, returning their folders in order."""
    df = spark.read.parquet(f"{src_root}/{table}.parquet")
    # A small test table: numbering it in one arrival order is fine here.
    ranked = df.withColumn("_chunk", F.ntile(parts).over(Window.orderBy(order_col, F.monotonically_increasing_id())))
    folders = []
    for i in range(1, parts + 1):
        out = f"{dest_root}/chunk{i}"
        ranked.filter(F.col("_chunk") == i).drop("_chunk").coalesce(1).write.parquet(out)
        folders.append(out)
    return folders


def _stage(spark, folders, landing, table):
    # Move chunks into the landing folder one file at a time, as collectors would deliver them.
    os.makedirs(f"{landing}/{table}.parquet", exist_ok=True)
    for f in folders:
        for name in os.listdir(f):
            if name.endswith(".parquet"):
                os.link(f"{f}/{name}", f"{landing}/{table}.parquet/{os.path.basename(f)}-{name}")


def _same(a, b, key):
    ra = {tuple(r[k] for k in key): r for r in a.collect()}
    rb = {tuple(r[k] for k in key): r for r in b.collect()}
    assert ra.keys() == rb.keys()
    for k in ra:
        assert ra[k].asDict() == rb[k].asDict(), (ra[k], rb[k])


def _daily_events(spark, root):
    return ingest.daily_events(ingest.valid_events(spark.read.parquet(f"{root}/events.parquet")))


@pytest.mark.parametrize(
    "table,order_col,runner,batch,key",
    [
        ("market_prices", "ingested_at", ingest.stream_prices, prices.merged_prices, ["market_id", "date"]),
        ("indicator_obs", "fetched_at", ingest.stream_indicators, prices.indicator_store, ["market_id", "feature_name", "obs_date"]),
        ("news_pages", "crawled_at", ingest.stream_articles, articles.article_store, ["url"]),
        ("events", "props", ingest.stream_events, _daily_events, ["date", "event_type"]),
    ],
)
def test_stream_with_restart_equals_batch(spark, scratch_dir, table, order_col, runner, batch, key):
    root = data_dir("odd")
    folders = _split(spark, root, table, order_col, f"{scratch_dir}/chunks", 4)
    landing, store, progress = f"{scratch_dir}/landing", f"{scratch_dir}/store", f"{scratch_dir}/progress"
    _stage(spark, folders[:2], landing, table)
    runner(spark, landing, store, progress, max_files=1)
    _stage(spark, folders[2:], landing, table)
    got = runner(spark, landing, store, progress, max_files=1)
    expected = batch(spark, root)
    cols = got.columns
    _same(got, expected.select(*cols), key)


def test_batches_rewrite_only_the_months_they_touch(spark, scratch_dir):
    """Price rows made up for this test: the second batch changes one of two months."""
    store = ingest.price_store(spark, f"{scratch_dir}/store")
    row = "select 1L market_id, timestamp_ntz'{} 00:00:00' price_ts, 'crawl' source, timestamp_ntz'{} 00:00:00' ingested_at, " + ", ".join(f"{{}}D {m}" for m in MEASURES)
    rows = lambda day, seen, value: spark.sql(row.format(day, seen, *[value] * len(MEASURES)))
    store.apply(rows("2024-01-05", "2024-02-20", 1).union(rows("2024-02-05", "2024-02-20", 1)), 0)
    before = store.table.folders()
    store.apply(rows("2024-02-05", "2024-02-25", 2), 1)
    store.apply(rows("2024-01-05", "2024-02-25", 3), 1)  # a batch id that is committed already
    after = store.table.folders()
    assert before.keys() == after.keys() == {"2024-01", "2024-02"}
    assert before["2024-01"] == after["2024-01"] and before["2024-02"] != after["2024-02"]
    prices_now = {str(r.date): r.price_standard for r in merge.prices_from_winners(store.read()).collect()}
    assert prices_now == {"2024-01-05": 1.0, "2024-02-05": 2.0}


def test_first_crawl_wins_when_it_arrives_late(spark, scratch_dir):
    """Pages made up for this test; the earliest crawl of a link comes in the last file."""
    page = '<div class="article-head-title">{}</div><div id="article-view-content-div"><p>b</p></div>'
    landing = f"{scratch_dir}/landing/news_pages.parquet"
    for i, day in enumerate((5, 7, 3)):
        rows = [(i, "u", f"2024-03-0{day} 10:00:00", "News | desk-01 | 2024-03-01 09:00", page.format(day))]
        pages = spark.createDataFrame(rows, "page_id long, url string, crawled_at string, list_line string, html string")
        pages.withColumn("crawled_at", F.col("crawled_at").cast("timestamp_ntz")).coalesce(1).write.mode("append").parquet(landing)
        found = ingest.stream_articles(spark, f"{scratch_dir}/landing", f"{scratch_dir}/store", f"{scratch_dir}/progress").collect()
        assert [r.title for r in found] == [str({0: 5, 1: 5, 2: 3}[i])]
    assert ingest.ArticleStore(spark, f"{scratch_dir}/store").table.read().count() == 2


def test_daily_events_equal_their_statement(spark):
    root = data_dir("odd")
    assert_same(ingest.event_daily_rollup(spark, root), duck(root, ingest.DAILY_EVENTS_SQL), ["date", "event_type"])
