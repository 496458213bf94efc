"""Level forecast store: collapse the write log, floor rule, realised values and forecast quality."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftline.functions.numeric import sign
from driftline.operators import merge
from driftline.operators.order_stats import kth_smallest
from driftline.plans.prices import MERGED_PRICES_SQL, merged_prices
from driftline.schema import MODEL_TYPE_SPECIAL, MODEL_TYPE_STANDARD
from driftline.sources.tables import read_table

FORECAST_STORE_SQL = """SELECT market_id, base_date, model_type, horizon, CAST(base_date + horizon AS DATE) AS target_date,
  w.v AS predicted_value, w.mv AS model_version, w.wa AS written_at
FROM (SELECT market_id, base_date, model_type, horizon,
        max({'t': written_at, 'k': predicted_value IS NOT NULL, 'v': predicted_value, 'mv': model_version, 'wa': written_at}) AS w
      FROM forecasts GROUP BY ALL)"""

FLOORED_FORECASTS_SQL = f"""WITH f AS ({FORECAST_STORE_SQL})
SELECT a.market_id, a.base_date, a.model_type, a.horizon,
  CASE WHEN a.model_type = 4 AND a.predicted_value IS NOT NULL AND b.predicted_value > a.predicted_value THEN b.predicted_value ELSE a.predicted_value END AS predicted_value,
  coalesce(a.model_type = 4 AND a.predicted_value IS NOT NULL AND b.predicted_value > a.predicted_value, false) AS floored
FROM f a LEFT JOIN f b ON b.model_type = 2 AND a.market_id = b.market_id AND a.base_date = b.base_date AND a.horizon = b.horizon"""

BACKFILL_SQL = f"""WITH f AS ({FORECAST_STORE_SQL}), p AS ({MERGED_PRICES_SQL})
SELECT f.market_id, f.base_date, f.model_type, f.horizon, f.target_date, f.predicted_value,
  CASE f.model_type WHEN 2 THEN p.price_standard WHEN 4 THEN p.price_special END AS actual,
  f.predicted_value - actual AS error, abs(f.predicted_value - actual) AS abs_error
FROM f LEFT JOIN p ON f.market_id = p.market_id AND f.target_date = p.date"""

FORECAST_LOOKUP_SQL = f"""WITH f AS ({FORECAST_STORE_SQL})
SELECT market_id, target_date, predicted_value, CAST(trunc(predicted_value) AS BIGINT) AS value_int
FROM f WHERE model_type = 2 AND horizon = 10 AND base_date = (SELECT max(base_date) FROM f)"""

LATEST_FORECAST_SQL = f"""WITH f AS ({FORECAST_STORE_SQL})
SELECT market_id, model_type, horizon, w.b AS base_date, w.t AS target_date, w.v AS predicted_value
FROM (SELECT market_id, model_type, horizon, max({{'b': base_date, 't': target_date, 'v': predicted_value}}) AS w FROM f GROUP BY ALL)"""

DIRECTION_ACCURACY_SQL = f"""WITH b AS ({BACKFILL_SQL}), p AS ({MERGED_PRICES_SQL})
SELECT horizon, count(*) AS n, sum(CASE WHEN sign(predicted_value - base) = sign(actual - base) THEN 1 ELSE 0 END) AS hits,
  sum(CASE WHEN sign(predicted_value - base) = sign(actual - base) THEN 1 ELSE 0 END) / count(*) AS accuracy
FROM (SELECT b.*, p.price_standard AS base FROM b JOIN p ON b.market_id = p.market_id AND b.base_date = p.date
      WHERE b.model_type = 2 AND b.predicted_value IS NOT NULL AND b.actual IS NOT NULL AND p.price_standard IS NOT NULL)
GROUP BY horizon"""

TOLERANCE_HITS_SQL = f"""WITH b AS ({BACKFILL_SQL})
SELECT model_type, horizon, tolerance, count(*) AS n, sum(CASE WHEN abs_error <= tolerance THEN 1 ELSE 0 END) AS hits,
  100.0 * sum(CASE WHEN abs_error <= tolerance THEN 1 ELSE 0 END) / count(*) AS accuracy_pct,
  CASE WHEN 100.0 * sum(CASE WHEN abs_error <= tolerance THEN 1 ELSE 0 END) / count(*) >= 90 THEN 'high'
       WHEN 100.0 * sum(CASE WHEN abs_error <= tolerance THEN 1 ELSE 0 END) / count(*) >= 80 THEN 'mid' ELSE 'low' END AS band
FROM (SELECT *, CASE WHEN horizon IN (10, 20) THEN 10.0 WHEN horizon IN (30, 45) THEN 20.0 WHEN horizon = 60 THEN 30.0 END AS tolerance
      FROM b WHERE abs_error IS NOT NULL)
GROUP BY model_type, horizon, tolerance"""

SCORECARD_SQL = f"""SELECT model_type, horizon, count(*) AS n, avg(abs_error) AS mae, sqrt(avg(error * error)) AS rmse,
  avg(100 * abs_error / abs(actual)) FILTER (WHERE actual <> 0) AS mape, avg(error) AS bias
FROM ({BACKFILL_SQL}) WHERE error IS NOT NULL GROUP BY model_type, horizon"""

CONFORMAL_SQL = f"""WITH b AS ({BACKFILL_SQL}),
c AS (SELECT max(base_date) - INTERVAL 180 DAY AS cut FROM b),
cal AS (SELECT model_type, horizon, abs_error, count(*) OVER (PARTITION BY model_type, horizon) AS m,
          row_number() OVER (PARTITION BY model_type, horizon ORDER BY abs_error) AS r
        FROM b WHERE abs_error IS NOT NULL AND base_date < (SELECT cut FROM c)),
q AS (SELECT model_type, horizon, max(CASE WHEN r = ceil((m + 1) * 0.9) THEN abs_error END) AS q FROM cal GROUP BY ALL)
SELECT b.market_id, b.base_date, b.model_type, b.horizon, b.predicted_value,
  b.predicted_value - q.q AS lower, b.predicted_value + q.q AS upper,
  CASE WHEN b.actual IS NULL OR q.q IS NULL THEN NULL ELSE b.actual BETWEEN b.predicted_value - q.q AND b.predicted_value + q.q END AS covered
FROM b LEFT JOIN q ON b.model_type = q.model_type AND b.horizon = q.horizon
WHERE b.base_date >= (SELECT cut FROM c) AND b.predicted_value IS NOT NULL"""

TIMELINE_SQL = f"""WITH p AS ({MERGED_PRICES_SQL}), f AS ({FORECAST_STORE_SQL}),
h AS (SELECT market_id, 'history' AS kind, date, CAST(NULL AS INTEGER) AS horizon, price_standard AS value,
        row_number() OVER (PARTITION BY market_id ORDER BY date DESC) AS r FROM p WHERE price_standard IS NOT NULL),
b AS (SELECT market_id, max(base_date) AS base_date FROM f WHERE model_type = 2 GROUP BY market_id)
SELECT market_id, kind, date, horizon, value FROM h WHERE r <= 30
UNION ALL
SELECT f.market_id, 'forecast', f.target_date, f.horizon, f.predicted_value FROM f JOIN b ON f.market_id = b.market_id AND f.base_date = b.base_date
WHERE f.model_type = 2"""


def forecast_store(spark: SparkSession, root: str) -> DataFrame:
    """Current level forecasts: the forecast write log collapsed to the latest write per key."""
    return merge.collapse_forecast_log(read_table(spark, root, "forecasts"))


def floored_forecasts(spark: SparkSession, root: str, base_dates=None) -> DataFrame:
    """Forecast store after raising special-price forecasts below the standard-price forecast."""
    return merge.floor_special(forecast_store(spark, root), base_dates)


def backfill_actuals(forecasts: DataFrame, prices: DataFrame) -> DataFrame:
    """Attach the realised price at each forecast's target date and the forecast error."""
    p = prices.select(
        "market_id", F.col("date").alias("target_date"),
        F.col("price_standard").alias("_std"), F.col("price_special").alias("_spc"),
    )
    j = forecasts.join(p, on=["market_id", "target_date"], how="left")
    actual = (
        F.when(F.col("model_type") == MODEL_TYPE_STANDARD, F.col("_std"))
        .when(F.col("model_type") == MODEL_TYPE_SPECIAL, F.col("_spc"))
    )
    err = F.col("predicted_value") - F.col("actual")
    return j.withColumn("actual", actual).select(
        "market_id", "base_date", "model_type", "horizon", "target_date", "predicted_value", "actual",
        err.alias("error"), F.abs(err).alias("abs_error"),
    )


def forecast_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Past forecasts with their realised prices and errors."""
    return backfill_actuals(forecast_store(spark, root), merged_prices(spark, root))


def forecast_lookup(spark: SparkSession, root: str, model_type: int = 2, horizon: int = 10, base_date=None) -> DataFrame:
    """Stored forecast per market for one model type, horizon and base date (default: the latest)."""
    f = forecast_store(spark, root)
    b = F.lit(base_date).cast("date") if base_date is not None else f.select(F.max("base_date")).scalar()
    sel = f.filter((F.col("model_type") == model_type) & (F.col("horizon") == horizon) & (F.col("base_date") == b))
    return sel.select(
        "market_id", F.date_add(b, horizon).alias("target_date"), "predicted_value",
        F.col("predicted_value").cast("bigint").alias("value_int"),
    )


def latest_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """Each market's most recent stored forecast per model type and horizon."""
    f = forecast_store(spark, root)
    best = f.groupBy("market_id", "model_type", "horizon").agg(
        F.max_by(F.struct("base_date", "target_date", "predicted_value"), "base_date").alias("w")
    )
    return best.select("market_id", "model_type", "horizon", "w.base_date", "w.target_date", "w.predicted_value")


def direction_hit_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of standard-price forecasts whose predicted move from the base price has the realised sign."""
    p = merged_prices(spark, root)
    b = backfill_actuals(forecast_store(spark, root), p).filter(F.col("model_type") == MODEL_TYPE_STANDARD)
    base = p.select("market_id", F.col("date").alias("base_date"), F.col("price_standard").alias("base"))
    j = b.join(base, on=["market_id", "base_date"]).filter(
        F.col("predicted_value").isNotNull() & F.col("actual").isNotNull() & F.col("base").isNotNull()
    )
    hit = (sign(F.col("predicted_value") - F.col("base")) == sign(F.col("actual") - F.col("base"))).cast("long")
    return j.groupBy("horizon").agg(F.count(F.lit(1)).alias("n"), F.sum(hit).alias("hits")).withColumn(
        "accuracy", F.col("hits") / F.col("n")
    )


def tolerance_for(horizon) -> F.Column:
    """Tolerance band of a horizon: 10 and 20 days → 10, 30 and 45 → 20, 60 → 30."""
    h = F.col(horizon) if isinstance(horizon, str) else horizon
    return F.when(h.isin(10, 20), 10.0).when(h.isin(30, 45), 20.0).when(h == 60, 30.0)


def accuracy_band(pct) -> F.Column:
    return F.when(pct >= 90, "high").when(pct >= 80, "mid").otherwise("low")


def tolerance_hits(spark: SparkSession, root: str) -> DataFrame:
    """Hit share of stored forecasts within the horizon's tolerance band, with a grade."""
    b = forecast_backfill(spark, root).filter(F.col("abs_error").isNotNull()).withColumn("tolerance", tolerance_for("horizon"))
    agg = b.groupBy("model_type", "horizon", "tolerance").agg(
        F.count(F.lit(1)).alias("n"), F.sum((F.col("abs_error") <= F.col("tolerance")).cast("long")).alias("hits")
    )
    pct = 100.0 * F.col("hits") / F.col("n")
    return agg.select("model_type", "horizon", "tolerance", "n", "hits", pct.alias("accuracy_pct"), accuracy_band(pct).alias("band"))


def forecast_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Realised error of the stored forecasts per model type and horizon; a positive bias means too high."""
    b = forecast_backfill(spark, root).filter(F.col("error").isNotNull())
    share = F.when(F.col("actual") != 0, 100 * F.col("abs_error") / F.abs("actual"))
    return b.groupBy("model_type", "horizon").agg(
        F.count(F.lit(1)).alias("n"), F.avg("abs_error").alias("mae"), F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse"),
        F.avg(share).alias("mape"), F.avg("error").alias("bias"),
    )


def conformal_intervals(spark: SparkSession, root: str, cut: dt.date | None = None, coverage: float = 0.9) -> DataFrame:
    """Split-conformal intervals: q = the ceil((m+1)·coverage)-th smallest past absolute error."""
    b = forecast_backfill(spark, root)
    c = F.lit(cut).cast("date") if cut is not None else F.date_sub(b.select(F.max("base_date")).scalar(), 180)
    calib = b.filter(F.col("abs_error").isNotNull() & (F.col("base_date") < c))
    q = kth_smallest(calib, ["model_type", "horizon"], "abs_error", F.ceil((F.col("n") + 1) * coverage), near=coverage)
    scored = b.filter((F.col("base_date") >= c) & F.col("predicted_value").isNotNull())
    j = scored.join(q.select("model_type", "horizon", F.col("kth").alias("q")), on=["model_type", "horizon"], how="left")
    lower, upper = F.col("predicted_value") - F.col("q"), F.col("predicted_value") + F.col("q")
    covered = F.when(F.col("actual").isNotNull() & F.col("q").isNotNull(), (F.col("actual") >= lower) & (F.col("actual") <= upper))
    return j.select("market_id", "base_date", "model_type", "horizon", "predicted_value",
                    lower.alias("lower"), upper.alias("upper"), covered.alias("covered"))


def forecast_timeline(spark: SparkSession, root: str, history_rows: int = 30) -> DataFrame:
    """Chart timeline per market: recent price history then the latest standard forecast points."""
    p = merged_prices(spark, root).filter(F.col("price_standard").isNotNull())
    w = Window.partitionBy("market_id").orderBy(F.col("date").desc())
    hist = p.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= history_rows).select(
        "market_id", F.lit("history").alias("kind"), "date", F.lit(None).cast("int").alias("horizon"),
        F.col("price_standard").alias("value"),
    )
    f = forecast_store(spark, root).filter(F.col("model_type") == MODEL_TYPE_STANDARD)
    latest = f.groupBy("market_id").agg(F.max("base_date").alias("base_date"))
    fc = f.join(latest, on=["market_id", "base_date"]).select(
        "market_id", F.lit("forecast").alias("kind"), F.col("target_date").alias("date"), "horizon",
        F.col("predicted_value").alias("value"),
    )
    return hist.unionByName(fc)
