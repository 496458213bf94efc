"""Merging landed rows into stores: collapse, upserts, layers and forecast store rules.

All merges are set-based: one hash exchange on the store key, then aggregates that run without
further exchanges.  Ties are always broken by explicit columns, never by arrival order.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftline.functions.numeric import nan_to_null, parse_decimal, safe_ratio
from driftline.functions.temporal import ntz_micros
from driftline.schema import MEASURES, MODEL_TYPE_SPECIAL, MODEL_TYPE_STANDARD, SOURCE_PRIORITY

PRICE_KEY = ["market_id", "date"]
INDICATOR_KEY = ["market_id", "feature_name", "obs_date"]
FORECAST_KEY = ["market_id", "base_date", "model_type", "horizon"]


def source_priority(source: Column) -> Column:
    expr = F.lit(0)
    for name, prio in SOURCE_PRIORITY.items():
        expr = F.when(source == name, F.lit(prio)).otherwise(expr)
    return expr


def merge_sources(frames: Sequence[DataFrame], key: Sequence[str]) -> DataFrame:
    """One row per key that occurs in any of ``frames``, with the columns of all of them.

    Each column has the first non-NULL value in the order of the frames, or NULL.  Frames may lack
    columns or bring new ones; each has one row per key at most.
    """
    key = list(key)
    both = frames[0].withColumn("_source", F.lit(0))
    for order, frame in enumerate(frames[1:], start=1):
        both = both.unionByName(frame.withColumn("_source", F.lit(order)), allowMissingColumns=True)
    columns = [c for c in both.columns if c not in {*key, "_source"}]
    first = [F.min_by(c, F.when(F.col(c).isNotNull(), F.col("_source"))).alias(c) for c in columns]
    return both.groupBy(*key).agg(*first) if first else both.select(*key).distinct()


def landed_price_rows(market_prices: DataFrame, measures: Sequence[str] = MEASURES, by: Sequence[str] = ()) -> DataFrame:
    """Landed rows with a calendar ``date`` and NaN measures turned into NULL; columns ``by`` are kept."""
    return market_prices.select(
        *by,
        "market_id",
        F.to_date("price_ts").alias("date"),
        "source",
        "ingested_at",
        *[nan_to_null(m).alias(m) for m in measures],
    )


def merge_price_rows(market_prices: DataFrame, measures: Sequence[str] = MEASURES, by: Sequence[str] = ()) -> DataFrame:
    """Collapse landed price rows to one row per (market_id, date), or per value of ``by`` and these.

    Per measure the non-NULL value of the latest-ingested row wins; equal ingestion times go to
    manual, then crawl, then backup, then the larger value.  A newer NULL never erases a value.
    ``updated_at`` is the latest ingestion time of the key.

    Plan: one exchange on (market_id, date); a first hash aggregate folds rows sharing
    (ingested_at, source) with ``max`` (the value tie-break), a second picks per measure the value
    with the greatest packed (ingestion micros, source priority) rank.  Both run on the same
    partitioning, so landed rows are shuffled once.
    """
    key = [*by, *PRICE_KEY]
    rows = landed_price_rows(market_prices, measures, by).withColumn("prio", source_priority(F.col("source")))
    rows = rows.repartition(*key)
    folded = rows.groupBy(*key, "ingested_at", "prio").agg(*[F.max(m).alias(m) for m in measures])
    ranked = folded.withColumn("rank", ntz_micros("ingested_at") * 4 + F.col("prio"))
    return ranked.groupBy(*key).agg(
        *[F.max_by(m, F.when(F.col(m).isNotNull(), F.col("rank"))).alias(m) for m in measures],
        F.max("ingested_at").alias("updated_at"),
    )


def parse_indicator_rows(indicator_obs: DataFrame) -> DataFrame:
    return indicator_obs.withColumn("value", parse_decimal("value_text"))


def fold_indicator_ranks(parsed: DataFrame) -> DataFrame:
    """Fold parsed rows to one row per (key, batch_id, source_rank): min value, latest fetched_at.

    The fold is idempotent and order-free, so folded rows can be folded again with new rows.
    """
    return parsed.groupBy(*INDICATOR_KEY, "batch_id", "source_rank").agg(
        F.min("value").alias("value"), F.max("fetched_at").alias("fetched_at")
    )


def pick_indicator_deliveries(per_rank: DataFrame) -> DataFrame:
    """From folded rows: the latest delivery per key and its first non-NULL value by source_rank."""
    per_delivery = per_rank.groupBy(*INDICATOR_KEY, "batch_id").agg(
        F.min_by("value", F.when(F.col("value").isNotNull(), F.col("source_rank"))).alias("value"),
        F.max("fetched_at").alias("fetched_at"),
    )
    best = per_delivery.groupBy(*INDICATOR_KEY).agg(
        F.max(F.struct(ntz_micros("fetched_at").alias("t"), "batch_id", "value", "fetched_at")).alias("w")
    )
    return best.select(*INDICATOR_KEY, F.col("w.value").alias("value"), F.col("w.fetched_at").alias("fetched_at"))


def price_winners(landed: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Long, mergeable form of the price merge: per (market_id, date, measure) the winning rank and value.

    rank packs (ingestion micros, source priority); equal ranks keep the larger value.  Folding the
    output again with more rows gives the same result as folding all rows at once.  The measure
    ``updated_at`` carries the latest ingestion time of the key.
    """
    rows = landed.withColumn("rank", ntz_micros("ingested_at") * 4 + source_priority(F.col("source")))
    stack = "stack({n}, {pairs}) AS (measure, value)".format(
        n=len(measures), pairs=", ".join(f"'{m}', CAST({m} AS DOUBLE)" for m in measures)
    )
    long = rows.selectExpr(*PRICE_KEY, "rank", "ingested_at", stack).filter("value IS NOT NULL")
    stamp = rows.select(*PRICE_KEY, "rank", F.col("ingested_at"), F.lit("updated_at").alias("measure"), F.lit(None).cast("double").alias("value"))
    return fold_price_winners(long.unionByName(stamp))


def fold_price_winners(long: DataFrame) -> DataFrame:
    """Fold long winner rows: greatest (rank, value) per (market_id, date, measure)."""
    best = long.groupBy(*PRICE_KEY, "measure").agg(F.max(F.struct("rank", "value", "ingested_at")).alias("w"))
    return best.select(*PRICE_KEY, "measure", F.col("w.rank").alias("rank"), F.col("w.value").alias("value"), F.col("w.ingested_at").alias("ingested_at"))


def prices_from_winners(winners: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """The wide price store from long winner rows."""
    wide = winners.groupBy(*PRICE_KEY).pivot("measure", [*measures, "updated_at"]).agg(
        F.first("value").alias("v"), F.first("ingested_at").alias("t")
    )
    return wide.select(*PRICE_KEY, *[F.col(f"{m}_v").alias(m) for m in measures], F.col("updated_at_t").alias("updated_at"))


def merge_indicator_rows(indicator_obs: DataFrame) -> DataFrame:
    """Collapse landed indicator observations to one value per (market_id, feature_name, obs_date).

    A delivery is the set of rows of one batch_id.  The delivery with the latest fetched_at wins
    (ties: larger batch_id) even when its value is NULL; within it the first non-NULL parsed value
    by ascending source_rank (equal ranks: smaller value).
    """
    parsed = parse_indicator_rows(indicator_obs).select(*INDICATOR_KEY, "batch_id", "source_rank", "value", "fetched_at")
    parsed = parsed.repartition(*INDICATOR_KEY)
    per_rank = parsed.groupBy(*INDICATOR_KEY, "batch_id", "source_rank").agg(
        F.min("value").alias("value"), F.max("fetched_at").alias("fetched_at")
    )
    per_delivery = per_rank.groupBy(*INDICATOR_KEY, "batch_id").agg(
        F.min_by("value", F.when(F.col("value").isNotNull(), F.col("source_rank"))).alias("value"),
        F.max("fetched_at").alias("fetched_at"),
    )
    best = per_delivery.groupBy(*INDICATOR_KEY).agg(
        F.max(F.struct(ntz_micros("fetched_at").alias("t"), "batch_id", "value", "fetched_at")).alias("w")
    )
    return best.select(*INDICATOR_KEY, F.col("w.value").alias("value"), F.col("w.fetched_at").alias("fetched_at"))


def upsert_keep_known(store: DataFrame, updates: DataFrame, key: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Upsert where a new value wins per column but a NULL never overwrites a stored value."""
    s, u = store.alias("s"), updates.alias("u")
    joined = s.join(u, on=list(key), how="full_outer")
    return joined.select(
        *key, *[F.coalesce(F.col(f"u.{c}"), F.col(f"s.{c}")).alias(c) for c in columns]
    )


def upsert_replace(store: DataFrame, updates: DataFrame, key: Sequence[str]) -> DataFrame:
    """Upsert where the new row replaces the stored row, NULL values included."""
    kept = store.join(updates.select(*key), on=list(key), how="left_anti")
    return updates.unionByName(kept.select(*updates.columns))


def merge_price_layers(raw: DataFrame, crawled: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Merged layer: crawled values fill and extend the raw layer; ``layer`` names the origins."""
    r = raw.select(*PRICE_KEY, *measures, F.lit(True).alias("in_raw")).alias("r")
    c = crawled.select(*PRICE_KEY, *measures, F.lit(True).alias("in_crawled")).alias("c")
    j = r.join(c, on=PRICE_KEY, how="full_outer")
    layer = (
        F.when(F.col("r.in_raw") & F.col("c.in_crawled"), "both")
        .when(F.col("r.in_raw"), "raw")
        .otherwise("crawled")
    )
    return j.select(
        *PRICE_KEY,
        *[F.coalesce(F.col(f"c.{m}"), F.col(f"r.{m}")).alias(m) for m in measures],
        layer.alias("layer"),
    )


def latest_manual_entries(market_prices: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Hand-entered rows, the latest ingested entry per (market_id, date)."""
    rows = landed_price_rows(market_prices.filter(F.col("source") == "manual"), measures)
    best = rows.groupBy(*PRICE_KEY).agg(
        F.max(F.struct(ntz_micros("ingested_at").alias("t"), *[F.col(m) for m in measures])).alias("e")
    )
    return best.select(*PRICE_KEY, *[F.col(f"e.{m}").alias(m) for m in measures])


def apply_manual_entries(store: DataFrame, entries: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """One row per entry key: entry values win (zeros overwrite), NULL falls back to the store.

    volume_rate is recomputed from the entry as incoming / input rounded to 6 decimals, NULL
    when either is NULL or the input is zero.
    """
    e, s = entries.alias("e"), store.select(*PRICE_KEY, *measures).alias("s")
    j = e.join(s, on=PRICE_KEY, how="left")
    cols = []
    for m in measures:
        if m == "volume_rate":
            cols.append(F.round(safe_ratio(F.col("e.volume_incoming"), F.col("e.scrap_input")), 6).alias(m))
        else:
            cols.append(F.coalesce(F.col(f"e.{m}"), F.col(f"s.{m}")).alias(m))
    return j.select(*PRICE_KEY, *cols)


def collapse_forecast_log(forecasts: DataFrame) -> DataFrame:
    """Current forecast per key: the latest write wins even when NULL; ties go to the larger value."""
    best = forecasts.groupBy(*FORECAST_KEY).agg(
        F.max(
            F.struct(
                ntz_micros("written_at").alias("t"),
                F.col("predicted_value").isNotNull().alias("known"),
                F.col("predicted_value"),
                F.col("model_version"),
                F.col("written_at"),
            )
        ).alias("w")
    )
    return best.select(
        *FORECAST_KEY,
        F.date_add("base_date", F.col("horizon")).alias("target_date"),
        F.col("w.predicted_value").alias("predicted_value"),
        F.col("w.model_version").alias("model_version"),
        F.col("w.written_at").alias("written_at"),
    )


def floor_special(forecast_store: DataFrame, base_dates: Iterable | None = None) -> DataFrame:
    """Raise special-price forecasts below the standard forecast of the same market, base date and horizon.

    The standard value is found with a window over (market_id, base_date, horizon) instead of a
    self-join, so the store is shuffled once.
    """
    w = Window.partitionBy("market_id", "base_date", "horizon")
    std_of_key = F.max(F.when(F.col("model_type") == MODEL_TYPE_STANDARD, F.col("predicted_value"))).over(w)
    in_set = F.lit(True) if base_dates is None else F.col("base_date").isin(list(base_dates))
    std = F.col("standard_value")
    cond = (
        (F.col("model_type") == MODEL_TYPE_SPECIAL)
        & in_set
        & F.col("predicted_value").isNotNull()
        & std.isNotNull()
        & (std > F.col("predicted_value"))
    )
    flagged = forecast_store.withColumn("standard_value", std_of_key).withColumn("floored", F.coalesce(cond, F.lit(False)))
    return flagged.select(
        *FORECAST_KEY,
        F.when(F.col("floored"), std).otherwise(F.col("predicted_value")).alias("predicted_value"),
        "floored",
    )
