"""Run log summaries, point lookups, the dashboard row and indicator grouping."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftline.functions.temporal import ntz_micros
from driftline.plans.prices import MERGED_PRICES_SQL, merged_prices
from driftline.schema import MEASURES
from driftline.sources.tables import read_table

# Thematic indicator groups in priority order, each with the name fragments that select it.
KEYWORD_GROUPS = [
    ("raw_material", ["scrap", "ore", "coal", "billet", "electrode"]),
    ("energy", ["power", "oil"]),
    ("macro", ["fx_", "rate", "bond", "cpi", "ppi"]),
    ("construction", ["construction", "housing", "building"]),
    ("production", ["output", "export", "import", "inventory"]),
    ("shipping", ["ship", "freight"]),
    ("metal", ["rebar", "hbeam", "coil"]),
]
OTHER_GROUP = "other"
UTILISATION_CAPACITY = 5000.0


def keyword_group(name) -> F.Column:
    """First group (in order) with a keyword contained in the name, exact case; else ``other``."""
    c = F.col(name) if isinstance(name, str) else name
    expr = F.lit(OTHER_GROUP)
    for group, words in reversed(KEYWORD_GROUPS):
        hit = F.lit(False)
        for w in words:
            hit = hit | c.contains(w)
        expr = F.when(hit, F.lit(group)).otherwise(expr)
    return expr


def keyword_group_classify(spark: SparkSession, root: str) -> DataFrame:
    """Thematic group of every indicator name seen in the catalog or the observations."""
    names = read_table(spark, root, "indicator_catalog").select("feature_name").unionByName(
        read_table(spark, root, "indicator_obs").select("feature_name")
    ).distinct()
    return names.select("feature_name", keyword_group("feature_name").alias("group_name"))


def price_point_lookup(spark: SparkSession, root: str, day: dt.date | None = None) -> DataFrame:
    """Every market's stored measures on one date (default: the latest stored date)."""
    p = merged_prices(spark, root)
    d = F.lit(day).cast("date") if day is not None else p.select(F.max("date")).scalar()
    on_day = p.filter(F.col("date") == d).select("market_id", *MEASURES, F.lit(True).alias("_has"))
    j = read_table(spark, root, "markets").select("market_id").join(on_day, on="market_id", how="left")
    return j.select("market_id", *MEASURES, F.coalesce("_has", F.lit(False)).alias("has_row"))


def last_successful_update(spark: SparkSession, root: str) -> DataFrame:
    """Latest successful run per run type, with its time formatted for display."""
    runs = read_table(spark, root, "crawl_runs").filter(F.col("status") == "success")
    best = runs.groupBy("crawl_type").agg(F.max(F.struct(ntz_micros("executed_at").alias("t"), "run_id", "executed_at")).alias("w"))
    return best.select(
        "crawl_type", F.col("w.run_id").alias("last_run_id"), F.col("w.executed_at").alias("executed_at"),
        F.date_format("w.executed_at", "yyyy-MM-dd HH:mm").alias("shown"),
    )


def crawl_run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Monthly runs, failures, success rate, rows fetched and mean duration per run type."""
    runs = read_table(spark, root, "crawl_runs")
    agg = runs.groupBy("crawl_type", F.trunc(F.to_date("executed_at"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("runs"), F.count_if(F.col("status") == "failed").alias("failures"),
        F.sum("rows_fetched").alias("rows_fetched"), F.avg("duration_sec").alias("mean_duration_sec"),
    )
    return agg.select(
        "crawl_type", "month", "runs", "failures", ((F.col("runs") - F.col("failures")) / F.col("runs")).alias("success_rate"),
        "rows_fetched", "mean_duration_sec",
    )


def dashboard_rows(prices: DataFrame, markets: DataFrame, runs: DataFrame) -> DataFrame:
    """One row per market: latest prices, utilisation gauge, five latest standard prices, last update."""
    w = Window.partitionBy("market_id").orderBy(F.col("date").desc())
    recent = prices.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= 5)
    agg = recent.groupBy("market_id").agg(
        F.max_by(F.struct("date", "price_standard", "price_special", "volume_incoming"), "date").alias("w"),
        F.array_sort(F.collect_list(F.struct(F.col("_r"), F.col("price_standard").alias("v")))).alias("_l"),
    )
    last_update = runs.filter((F.col("status") == "success") & (F.col("crawl_type") == "run_crawling")).select(F.max("executed_at")).scalar()
    vol = F.col("w.volume_incoming")
    j = markets.select("market_id").join(agg, on="market_id")
    return j.select(
        "market_id", F.col("w.date").alias("last_date"), F.col("w.price_standard").alias("price_standard"),
        F.col("w.price_special").alias("price_special"), vol.alias("volume_incoming"),
        F.when(vol.isNotNull(), F.least(vol / UTILISATION_CAPACITY * 100, F.lit(100.0))).alias("utilisation_pct"),
        F.transform("_l", lambda s: s["v"]).alias("last5"), last_update.alias("last_update"),
    )


def dashboard_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard row per market with prices, utilisation, latest five days and last update time."""
    return dashboard_rows(merged_prices(spark, root), read_table(spark, root, "markets"), read_table(spark, root, "crawl_runs"))


# ---------------------------------------------------------------------------------------------
# SQL statements of the results.

KEYWORD_GROUP_SQL = "SELECT feature_name, CASE " + " ".join(
    "WHEN " + " OR ".join(f"contains(feature_name, '{w}')" for w in words) + f" THEN '{g}'" for g, words in KEYWORD_GROUPS
) + " ELSE 'other' END AS group_name FROM (SELECT feature_name FROM indicator_catalog UNION SELECT feature_name FROM indicator_obs)"

PRICE_LOOKUP_SQL = f"""WITH p AS ({MERGED_PRICES_SQL})
SELECT m.market_id, {", ".join(f"p.{c}" for c in MEASURES)}, p.market_id IS NOT NULL AS has_row
FROM markets m LEFT JOIN p ON p.market_id = m.market_id AND p.date = (SELECT max(date) FROM p)"""

LAST_SUCCESS_SQL = """SELECT crawl_type, w.r AS last_run_id, w.e AS executed_at, strftime(w.e, '%Y-%m-%d %H:%M') AS shown
FROM (SELECT crawl_type, max({'e': executed_at, 'r': run_id}) AS w FROM crawl_runs WHERE status = 'success' GROUP BY crawl_type)"""

RUN_SUMMARY_SQL = """SELECT crawl_type, CAST(date_trunc('month', executed_at) AS DATE) AS month, count(*) AS runs,
  count(*) FILTER (WHERE status = 'failed') AS failures, (count(*) - count(*) FILTER (WHERE status = 'failed')) / count(*) AS success_rate,
  sum(rows_fetched) AS rows_fetched, avg(duration_sec) AS mean_duration_sec
FROM crawl_runs GROUP BY ALL"""

DASHBOARD_SQL = f"""WITH p AS ({MERGED_PRICES_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY market_id ORDER BY date DESC) AS r FROM p),
a AS (SELECT market_id, list(price_standard ORDER BY r) AS last5 FROM r WHERE r <= 5 GROUP BY market_id)
SELECT m.market_id, r.date AS last_date, r.price_standard, r.price_special, r.volume_incoming,
  CASE WHEN r.volume_incoming IS NOT NULL THEN least(r.volume_incoming / 5000 * 100, 100.0) END AS utilisation_pct, a.last5,
  (SELECT max(executed_at) FROM crawl_runs WHERE status = 'success' AND crawl_type = 'run_crawling') AS last_update
FROM markets m JOIN r ON r.market_id = m.market_id AND r.r = 1 JOIN a ON a.market_id = m.market_id"""
