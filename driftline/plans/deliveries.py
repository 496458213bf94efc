"""What single collector runs delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftline.operators.merge import merge_price_rows, merge_sources, parse_indicator_rows
from driftline.plans.prices import PARSED_INDICATOR_SQL
from driftline.plans.sqltext import each
from driftline.schema import MEASURES
from driftline.sources.tables import read_table

DELIVERY_KEY = ["batch_id", "market_id", "date"]
#: Types of runs that land price or indicator rows.
COLLECTING_RUNS = ["run_crawling", "backup_load"]


def delivered_indicators(indicator_obs: DataFrame) -> DataFrame:
    """Per delivery, market and date: a map from each delivered indicator to its value.

    The value is the first that parses by source rank (equal ranks: the smaller); NULL if none does.
    Indicators need not be known in advance.
    """
    rows = parse_indicator_rows(indicator_obs).withColumnRenamed("obs_date", "date")
    known = F.when(F.col("value").isNotNull(), F.struct("source_rank", "value"))
    values = rows.groupBy(*DELIVERY_KEY, "feature_name").agg(F.min(known)["value"].alias("value"))
    return values.groupBy(*DELIVERY_KEY).agg(F.map_from_entries(F.collect_list(F.struct("feature_name", "value"))).alias("indicators"))


def merge_deliveries(market_prices: DataFrame, indicator_obs: DataFrame) -> DataFrame:
    """One row per delivery, market and date with its merged price measures and its indicators.

    Rows of other deliveries play no part.  Price rows that no collector run delivered are left out.
    """
    prices = merge_price_rows(market_prices.filter("batch_id IS NOT NULL"), by=["batch_id"]).drop("updated_at")
    merged = merge_sources([prices, delivered_indicators(indicator_obs.filter("batch_id IS NOT NULL"))], DELIVERY_KEY)
    nothing = F.create_map().cast("map<string,double>")
    return merged.withColumn("indicators", F.coalesce("indicators", nothing)).select(*DELIVERY_KEY, *MEASURES, "indicators")


def merged_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Every collector run's delivery in one row per market and date."""
    return merge_deliveries(read_table(spark, root, "market_prices"), read_table(spark, root, "indicator_obs"))


def audit_deliveries(runs: DataFrame, deliveries: DataFrame) -> DataFrame:
    """What each collector run reported against what it landed.

    One row per run that collects data and per delivery; ``logged`` is false for deliveries that no run
    accounts for.  ``difference`` is NULL where a run reported no number.
    """
    landed = deliveries.groupBy(F.col("batch_id").alias("run_id")).agg(F.count(F.lit(1)).alias("rows_landed"))
    reported = runs.select("run_id", F.lit(True).alias("logged"), "crawl_type", "status", "rows_fetched")
    found = reported.join(landed, on="run_id", how="full").filter(F.col("rows_landed").isNotNull() | F.col("crawl_type").isin(COLLECTING_RUNS))
    rows = F.coalesce("rows_landed", F.lit(0))
    return found.select(
        "run_id", F.coalesce("logged", F.lit(False)).alias("logged"), "crawl_type", "status", "rows_fetched",
        rows.alias("rows_landed"), (rows - F.col("rows_fetched")).alias("difference"),
    )


def delivery_audit(spark: SparkSession, root: str) -> DataFrame:
    """Collector runs and deliveries whose row counts differ, or that lack their counterpart, next to those that agree."""
    return audit_deliveries(read_table(spark, root, "crawl_runs"), merged_deliveries(spark, root))


DELIVERIES_SQL = f"""WITH r AS (SELECT *, CAST(price_ts AS DATE) AS date, CASE source WHEN 'manual' THEN 3 WHEN 'crawl' THEN 2 ELSE 1 END AS prio
  FROM market_prices WHERE batch_id IS NOT NULL),
p AS (SELECT batch_id, market_id, date,
  {each("(max({{'t': ingested_at, 'p': prio, 'v': {m}}}) FILTER (WHERE {m} IS NOT NULL AND NOT isnan({m}))).v AS {m}", MEASURES, sep=", ")}
  FROM r GROUP BY batch_id, market_id, date),
v AS (SELECT batch_id, market_id, obs_date AS date, feature_name, (min({{'r': source_rank, 'v': value}}) FILTER (WHERE value IS NOT NULL)).v AS value
  FROM ({PARSED_INDICATOR_SQL}) GROUP BY ALL),
i AS (SELECT batch_id, market_id, date, map(list(feature_name ORDER BY feature_name), list(value ORDER BY feature_name)) AS indicators FROM v GROUP BY ALL)
SELECT batch_id, market_id, date, {each("{m}", MEASURES, sep=", ")}, coalesce(indicators, MAP {{}}) AS indicators
FROM p FULL JOIN i USING (batch_id, market_id, date)"""

DELIVERY_AUDIT_SQL = f"""WITH d AS (SELECT batch_id, count(*) AS n FROM ({DELIVERIES_SQL}) GROUP BY batch_id)
SELECT coalesce(r.run_id, d.batch_id) AS run_id, r.run_id IS NOT NULL AS logged, r.crawl_type, r.status, r.rows_fetched,
  coalesce(d.n, 0) AS rows_landed, coalesce(d.n, 0) - r.rows_fetched AS difference
FROM crawl_runs r FULL JOIN d ON r.run_id = d.batch_id
WHERE d.batch_id IS NOT NULL OR r.crawl_type IN ('run_crawling', 'backup_load')"""
