"""Streaming ingestion into the price, indicator, article and daily event stores.

Each job reads landed files as a stream.  Prices, indicators and events are folded into stores kept
in calendar parts: a micro-batch reads and rewrites only the months or days that it touches.  The
fold is idempotent and order-free (greatest or least by explicit ranks), so the store does not
depend on batch boundaries, replays or restarts; a batch id already committed is skipped.  Articles
go through keyed state, which knows the first crawl of every link, so no batch reads the store.

The source checkpoint keeps the progress across stops and restarts.  Late rows (months after their
date) are merged like any other row: no watermark drops them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from driftline.functions.temporal import ntz_micros
from driftline.operators import merge
from driftline.plans.articles import extract_articles
from driftline.session import checkpoint_dir
from driftline.sources.stores import DatedTable, PartTable
from driftline.sources.tables import read_stream_table


class FoldingStore:
    """A store in calendar parts, updated by an idempotent fold of micro-batches.

    ``part`` gives the part of a prepared row, such as its month.  ``rollup`` may derive a second
    store from the parts that changed.
    """

    def __init__(self, spark: SparkSession, path: str, prepare: Callable[[DataFrame], DataFrame], fold: Callable[[DataFrame], DataFrame], part: Column,
                 rollup: Callable[[DataFrame], DataFrame] | None = None):
        self.table = PartTable(spark, f"{path}/rows")
        self.rolled = PartTable(spark, f"{path}/rollup")
        self.prepare, self.fold, self.part, self.rollup = prepare, fold, part, rollup

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if not _committed(self.table, batch_id):
            incoming = self.prepare(batch).persist()
            parts = [r.part for r in incoming.select(self.part.alias("part")).distinct().collect()]
            current = self.table.read(parts)
            folded = self.fold(incoming if current is None else current.unionByName(incoming))
            self.table.replace(folded.withColumn("part", self.part), "part", parts, tag=batch_id)
            incoming.unpersist()
        if self.rollup and not _committed(self.rolled, batch_id):
            parts = self.table.parts_of(batch_id)
            rolled = self.rollup(self.table.read(parts)).withColumn("part", self.part) if parts else None
            self.rolled.replace(rolled, "part", parts, tag=batch_id)

    def read(self) -> DataFrame | None:
        return (self.rolled if self.rollup else self.table).read()


def _committed(table: PartTable, batch_id: int) -> bool:
    done = table.last()[1]
    return done is not None and batch_id <= done


def run_available(stream: DataFrame, store: FoldingStore | ArticleStore, progress_dir: str) -> None:
    """Process everything available now, then stop; progress is kept in ``progress_dir``."""
    q = stream.writeStream.foreachBatch(store.apply).option("checkpointLocation", progress_dir).trigger(availableNow=True).start()
    q.awaitTermination()


def _landed_with_source(batch: DataFrame) -> DataFrame:
    return merge.landed_price_rows(batch)


def price_store(spark: SparkSession, path: str) -> FoldingStore:
    return FoldingStore(spark, path, lambda b: merge.price_winners(_landed_with_source(b)), merge.fold_price_winners, F.date_format("date", "yyyy-MM"))


def indicator_store(spark: SparkSession, path: str) -> FoldingStore:
    prepare = lambda b: merge.fold_indicator_ranks(merge.parse_indicator_rows(b).select(*merge.INDICATOR_KEY, "batch_id", "source_rank", "value", "fetched_at"))
    return FoldingStore(spark, path, prepare, merge.fold_indicator_ranks, F.date_format("obs_date", "yyyy-MM"))


def _first_crawl(rows: DataFrame) -> DataFrame:
    best = rows.groupBy("url").agg(F.min(F.struct("crawled_at", "page_id", "date", "title", "content")).alias("w"))
    return best.select("url", "w.crawled_at", "w.page_id", "w.date", "w.title", "w.content")


def earlier_crawls(url: tuple, pages: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The earliest of a link's new pages, if no earlier one is known; the state keeps when and as what page it was crawled."""
    best, row = state.get if state.exists else None, None
    for part in pages:
        for i, key in enumerate(zip(part["crawl_micros"].tolist(), part["page_id"].tolist())):
            if best is None or key < tuple(best):
                best, row = key, part.iloc[[i]]
    if row is not None:
        state.update(best)
        yield row


class ArticleStore:
    """Articles partitioned by day, to which each micro-batch adds the links it saw first.

    Should a page arrive after a later crawl of its link, it is added too and readers take the first crawl.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = DatedTable(spark, path)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        done, _ = self.table.last()
        if done is None or batch_id > done:
            self.table.append(batch.drop("crawl_micros"), tag=batch_id)

    def read(self) -> DataFrame:
        return _first_crawl(self.table.read())


def stream_prices(spark: SparkSession, source_root: str, store_path: str, progress_dir: str, max_files: int | None = None) -> DataFrame:
    """Keep the daily price store current from landed price files; returns the store after the run."""
    store = price_store(spark, store_path)
    run_available(read_stream_table(spark, source_root, "market_prices", max_files), store, progress_dir)
    return merge.prices_from_winners(store.read())


def stream_indicators(spark: SparkSession, source_root: str, store_path: str, progress_dir: str, max_files: int | None = None) -> DataFrame:
    """Keep the long indicator store current from landed observation files."""
    store = indicator_store(spark, store_path)
    run_available(read_stream_table(spark, source_root, "indicator_obs", max_files), store, progress_dir)
    return merge.pick_indicator_deliveries(store.read())


def stream_articles(spark: SparkSession, source_root: str, store_path: str, progress_dir: str, max_files: int | None = None) -> DataFrame:
    """Keep the article store (one row per url, first crawl) current from crawled page files."""
    store = ArticleStore(spark, store_path)
    pages = extract_articles(read_stream_table(spark, source_root, "news_pages", max_files))
    pages = pages.select("url", "crawled_at", "page_id", "date", "title", "content", ntz_micros("crawled_at").alias("crawl_micros"))
    first = pages.groupBy("url").applyInPandasWithState(earlier_crawls, pages.schema, "crawl_micros long, page_id long", "append", GroupStateTimeout.NoTimeout)
    run_available(first, store, progress_dir)
    return store.read().select("url", "date", "title", "content", "page_id")


def valid_events(events: DataFrame) -> DataFrame:
    """Events with a day and a type, folded to one row each with its earliest known value."""
    value = F.when(~F.isnan("value"), F.col("value"))
    rows = events.filter("ts IS NOT NULL AND event_type IS NOT NULL").select(
        F.to_date("ts").alias("date"), "event_type", "event_id", F.when(value.isNotNull(), F.struct("ts", value.alias("value"))).alias("earliest")
    )
    return fold_events(rows)


def fold_events(rows: DataFrame) -> DataFrame:
    return rows.groupBy("date", "event_type", "event_id").agg(F.min("earliest").alias("earliest"))


def daily_events(rows: DataFrame) -> DataFrame:
    """Distinct events and the first known value of every day and event type (equal times: smaller event id, then value)."""
    first = F.min(F.when(F.col("earliest").isNotNull(), F.struct("earliest.ts", "event_id", "earliest.value")))
    return rows.groupBy("date", "event_type").agg(F.count("event_id").alias("events"), first["value"].alias("value"))


def stream_events(spark: SparkSession, source_root: str, store_path: str, progress_dir: str, max_files: int | None = None) -> DataFrame:
    """Keep the daily roll-up of events current; late events correct the days they belong to."""
    store = FoldingStore(spark, store_path, valid_events, fold_events, F.date_format("date", "yyyy-MM-dd"), daily_events)
    run_available(read_stream_table(spark, source_root, "events", max_files), store, progress_dir)
    rolled = store.read()
    return spark.createDataFrame([], "date date, event_type string, events bigint, value double") if rolled is None else rolled


def _run_dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    base = f"{checkpoint_dir(spark).rstrip('/')}/driftline/{name}/{uuid.uuid4().hex}"
    return f"{base}/store", f"{base}/progress"


def price_stream_merge(spark: SparkSession, root: str) -> DataFrame:
    """Price store built by the streaming merge over all landed price rows."""
    store, progress = _run_dirs(spark, "price_stream")
    return stream_prices(spark, root, store, progress)


def indicator_stream_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Indicator store built by the streaming upsert over all landed observations."""
    store, progress = _run_dirs(spark, "indicator_stream")
    return stream_indicators(spark, root, store, progress)


def article_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Article store built by streaming every crawled page."""
    store, progress = _run_dirs(spark, "article_stream")
    return stream_articles(spark, root, store, progress)


def event_daily_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Events and first value per day and event type, built by streaming every landed event."""
    store, progress = _run_dirs(spark, "event_stream")
    return stream_events(spark, root, store, progress)


DAILY_EVENTS_SQL = """SELECT CAST(ts AS DATE) AS date, event_type, count(DISTINCT event_id) AS events,
  first(value ORDER BY ts, event_id, value) FILTER (WHERE value IS NOT NULL AND NOT isnan(value)) AS value
FROM events WHERE ts IS NOT NULL AND event_type IS NOT NULL GROUP BY ALL"""
