"""Indicator values as they were known on a past day, for backtests without later deliveries."""

from __future__ import annotations

import heapq
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftline.operators.merge import INDICATOR_KEY, parse_indicator_rows
from driftline.plans.features import catalog_features
from driftline.plans.prices import MERGED_PRICES_SQL, PARSED_INDICATOR_SQL, merged_prices
from driftline.sources.tables import read_table


def indicator_versions(indicator_obs: DataFrame) -> DataFrame:
    """What the indicator store held for each key after every day with a delivery: ``fetched_day, value``.

    Rows fetched on a later day are newer than all before them.  So the store's value after a day is
    that of the day's last delivery, with all rows the delivery had brought by then.
    """
    rows = parse_indicator_rows(indicator_obs).withColumn("fetched_day", F.to_date("fetched_at")).repartition(*INDICATOR_KEY)
    ranked = F.struct("source_rank", "value")
    daily = rows.groupBy(*INDICATOR_KEY, "batch_id", "fetched_day").agg(
        F.min(F.when(F.col("value").isNotNull(), ranked)).alias("first"), F.max("fetched_at").alias("fetched_at")
    )
    deliveries = daily.groupBy(*INDICATOR_KEY, "batch_id").agg(F.collect_list(F.struct("fetched_day", "fetched_at", "first")).alias("days"))
    # A delivery reaches a key on one day, or on a few if it is repeated.
    each_day = deliveries.select(*INDICATOR_KEY, "batch_id", "days", F.explode("days").alias("day"))
    so_far = F.array_min(F.transform(F.filter("days", lambda d: d["fetched_day"] <= F.col("day.fetched_day")), lambda d: d["first"]))
    states = each_day.select(*INDICATOR_KEY, "batch_id", "day.fetched_day", "day.fetched_at", so_far["value"].alias("value"))
    return states.groupBy(*INDICATOR_KEY, "fetched_day").agg(F.max_by("value", F.struct("fetched_at", "batch_id")).alias("value"))


def _known(rows: pa.Table) -> pa.Table:
    """Newest observation with a value on each asked day of one market's indicator; days are numbers."""
    values: dict[int, float | None] = {}
    newest: list[int] = []
    found = []
    for r in rows.sort_by([("day", "ascending"), ("asked", "ascending"), ("fetched", "ascending")]).to_pylist():
        if not r["asked"]:
            values[r["obs"]] = r["value"]
            heapq.heappush(newest, -r["obs"])
            continue
        while newest and values[-newest[0]] is None:
            heapq.heappop(newest)
        obs = -newest[0] if newest else None
        found.append({"market_id": r["market_id"], "feature_name": r["feature_name"], "day": r["day"], "value": values.get(obs), "obs": obs})
    return pa.Table.from_pylist(found, pa.schema([("market_id", pa.int64()), ("feature_name", pa.string()), ("day", pa.int32()), ("value", pa.float64()), ("obs", pa.int32())]))


def values_known_on(dates: DataFrame, indicator_obs: DataFrame, names: Sequence[str]) -> DataFrame:
    """For each (market_id, date) and name: the newest value known that day and its ``obs_date``.

    Both are NULL where nothing was known.  A revision counts from the day it was fetched; one without
    a value brings the observation before it back.  Each market's indicator is one group, which the
    calendar and the number of revisions bound.
    """
    names = list(dict.fromkeys(names))
    asked = dates.select(
        "market_id", F.explode(F.array(*[F.lit(n) for n in names])).alias("feature_name"), F.unix_date("date").alias("day"),
        F.lit(1).alias("asked"), F.lit(0).alias("fetched"), F.lit(None).cast("int").alias("obs"), F.lit(None).cast("double").alias("value"),
    )
    versions = indicator_versions(indicator_obs.filter(F.col("feature_name").isin(names) & F.col("obs_date").isNotNull()))
    told = versions.select(
        "market_id", "feature_name", F.unix_date(F.greatest("obs_date", "fetched_day")).alias("day"),
        F.lit(0).alias("asked"), F.unix_date("fetched_day").alias("fetched"), F.unix_date("obs_date").alias("obs"), "value",
    )
    found = asked.unionByName(told).groupBy("market_id", "feature_name").applyInArrow(_known, "market_id long, feature_name string, day int, value double, obs int")
    return found.select("market_id", F.date_from_unix_date("day").alias("date"), "feature_name", "value", F.date_from_unix_date("obs").alias("obs_date"))


def known_indicators(spark: SparkSession, root: str) -> DataFrame:
    """Every price date with the catalogued indicator values that were already known on that day."""
    return values_known_on(merged_prices(spark, root), read_table(spark, root, "indicator_obs"), catalog_features(spark, root))


# States the rules row by row over all pairs of dates and deliveries; meant for small tables.
KNOWN_INDICATORS_SQL = f"""WITH p AS (SELECT market_id, date FROM ({MERGED_PRICES_SQL})),
d AS (SELECT p.market_id, p.date, o.feature_name, o.obs_date, o.batch_id, max(o.fetched_at) AS f,
        min({{'r': o.source_rank, 'v': o.value}}) FILTER (WHERE o.value IS NOT NULL) AS first
      FROM p JOIN ({PARSED_INDICATOR_SQL}) o ON p.market_id = o.market_id AND o.obs_date <= p.date AND CAST(o.fetched_at AS DATE) <= p.date
      GROUP BY ALL),
s AS (SELECT market_id, date, feature_name, obs_date, arg_max({{'v': first.v}}, (f, batch_id)).v AS value FROM d GROUP BY ALL),
k AS (SELECT market_id, date, feature_name, max({{'o': obs_date, 'v': value}}) AS w FROM s WHERE value IS NOT NULL GROUP BY ALL)
SELECT p.market_id, p.date, c.feature_name, k.w.v AS value, k.w.o AS obs_date
FROM p CROSS JOIN indicator_catalog c
LEFT JOIN k ON p.market_id = k.market_id AND p.date = k.date AND c.feature_name = k.feature_name"""
