"""Which date ranges of an indicator collectors have to fetch again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftline.plans.prices import INDICATOR_STORE_SQL, MERGED_PRICES_SQL, indicator_store, merged_prices
from driftline.sources.tables import read_table

DAYS, WEEKS, MONTHS = "D", "W", "M"


def _monday_based(date: Column) -> tuple[Column, Column]:
    """Number of the week, from Monday on, and of the day in it."""
    day = F.unix_date(date) + 3  # 1969-12-29 was a Monday
    return F.floor(day / 7), F.pmod(day, F.lit(7))


def period_number(date: Column, frequency: Column) -> Column:
    """Number of the working day, week or month that holds ``date``; NULL on weekends for daily data."""
    week, day = _monday_based(date)
    return F.when((frequency == DAYS) & (day < 5), week * 5 + day).when(frequency == WEEKS, week).when(frequency == MONTHS, F.year(date) * 12 + F.month(date) - 1)


def last_ended_period(date: Column, frequency: Column) -> Column:
    """Number of the last period that ends on or before ``date``."""
    week, day = _monday_based(date)
    return F.when(frequency == DAYS, week * 5 + F.least(day, F.lit(4))).otherwise(period_number(F.date_add(date, 1), frequency) - 1)


def period_start(number: Column, frequency: Column) -> Column:
    """First day of a period."""
    monday = F.when(frequency == DAYS, F.floor(number / 5)).otherwise(number) * 7 - 3
    day = F.date_from_unix_date((monday + F.when(frequency == DAYS, F.pmod(number, F.lit(5))).otherwise(0)).cast("int"))
    return F.when(frequency == MONTHS, F.make_date(F.floor(number / 12).cast("int"), (F.pmod(number, F.lit(12)) + 1).cast("int"), F.lit(1))).otherwise(day)


def period_end(number: Column, frequency: Column) -> Column:
    """Last day of a period."""
    start = period_start(number, frequency)
    return F.when(frequency == DAYS, start).when(frequency == WEEKS, F.date_add(start, 6)).otherwise(F.last_day(start))


def uncovered_ranges(store: DataFrame, catalog: DataFrame, prices: DataFrame) -> DataFrame:
    """Unbroken runs of periods without a value, per market and catalogued indicator.

    A period is a working day, a week or a month, by the indicator's frequency; others are skipped.
    Periods count after the first one with a value, and up to the market's last price date.  Every
    period with a value looks at the next one, so no calendar is built.
    """
    last = prices.groupBy("market_id").agg(F.max("date").alias("last_date"))
    known = catalog.select("feature_name", "frequency").filter(F.col("frequency").isin(DAYS, WEEKS, MONTHS)).distinct()
    frequency = F.col("frequency")
    covered = (
        store.filter("value IS NOT NULL").join(F.broadcast(known), on="feature_name")  # the catalog is a list kept by hand
        .select("market_id", "feature_name", "frequency", period_number(F.col("obs_date"), frequency).alias("period"))
        .filter("period IS NOT NULL").distinct().join(last, on="market_id")
    )
    ended = last_ended_period(F.col("last_date"), frequency)
    following = F.lead("period").over(Window.partitionBy("market_id", "feature_name", "frequency").orderBy("period"))
    gaps = covered.select("market_id", "feature_name", "frequency", (F.col("period") + 1).alias("first"), F.least(following - 1, ended).alias("last"))
    return gaps.filter("last >= first").select(
        "market_id", "feature_name", period_start(F.col("first"), frequency).alias("from_date"), period_end(F.col("last"), frequency).alias("to_date"),
        (F.col("last") - F.col("first") + 1).cast("int").alias("periods"),
    )


def recrawl_plan(spark: SparkSession, root: str) -> DataFrame:
    """Date ranges that collectors must fetch again, per market and indicator."""
    return uncovered_ranges(indicator_store(spark, root), read_table(spark, root, "indicator_catalog"), merged_prices(spark, root))


# Lists every period of the calendar and removes those with a value.
RECRAWL_PLAN_SQL = f"""WITH l AS (SELECT market_id, max(date) AS last FROM ({MERGED_PRICES_SQL}) GROUP BY market_id),
k AS (SELECT DISTINCT s.market_id, s.feature_name, c.frequency, l.last, s.obs_date AS d
      FROM ({INDICATOR_STORE_SQL}) s JOIN indicator_catalog c ON s.feature_name = c.feature_name JOIN l ON s.market_id = l.market_id
      WHERE s.value IS NOT NULL AND (c.frequency IN ('W', 'M') OR c.frequency = 'D' AND isodow(s.obs_date) < 6)),
days AS (SELECT market_id, feature_name, frequency, last, CAST(unnest(generate_series(min(d), last, INTERVAL 1 DAY)) AS DATE) AS d
         FROM k GROUP BY market_id, feature_name, frequency, last),
p AS (SELECT market_id, feature_name, frequency, last, v,
        CAST(CASE frequency WHEN 'D' THEN d WHEN 'W' THEN date_trunc('week', d) ELSE date_trunc('month', d) END AS DATE) AS start
      FROM (SELECT *, false AS v FROM days UNION ALL SELECT market_id, feature_name, frequency, last, d, true FROM k)
      WHERE frequency <> 'D' OR isodow(d) < 6),
q AS (SELECT market_id, feature_name, last, start, bool_or(v) AS covered,
        CASE frequency WHEN 'D' THEN start WHEN 'W' THEN start + 6 ELSE last_day(start) END AS stop FROM p GROUP BY market_id, feature_name, frequency, last, start),
g AS (SELECT *, count(*) FILTER (WHERE covered) OVER (PARTITION BY market_id, feature_name ORDER BY start) AS run FROM q)
SELECT market_id, feature_name, min(start) AS from_date, max(stop) AS to_date, CAST(count(*) AS INTEGER) AS periods
FROM g WHERE NOT covered AND stop <= last GROUP BY market_id, feature_name, run"""
