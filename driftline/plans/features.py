"""Model inputs: the price–indicator join, feature selection, the feature frame and its relatives."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftline.operators import features as feat
from driftline.operators import fill
from driftline.plans.prices import INDICATOR_STORE_SQL, INTERPOLATED_PRICES_SQL, MERGED_PRICES_SQL, indicator_store, interpolated_prices, merged_prices
from driftline.plans.sqltext import each, interpolation_sql
from driftline.schema import DIRECTION_HORIZONS, MEASURES
from driftline.sources.tables import read_table

SPARSE_LIMIT = 0.80


def catalog_features(spark: SparkSession, root: str) -> list[str]:
    """Catalogued feature names in catalog row order.

    The catalog is a fixed dimension of a few dozen rows, so its names are brought to the driver to
    name pivot columns (which also spares Spark the extra job of finding pivot values).
    """
    cat = read_table(spark, root, "indicator_catalog").select(
        "feature_name", F.monotonically_increasing_id().alias("_order")
    )
    return [r.feature_name for r in cat.orderBy("_order").collect()]


def wide_features(store: DataFrame, names: Sequence[str]) -> DataFrame:
    """Pivot the long store to one row per (market_id, obs_date) and one column per catalogued name."""
    catalogued = store.filter(F.col("feature_name").isin(list(names)))
    # A map holds only what was observed; aggregating a column for each name would keep room for all of them.
    known = F.map_from_entries(F.collect_list(F.struct("feature_name", "value"))).alias("_known")
    rows = catalogued.groupBy("market_id", "obs_date").agg(known)
    return rows.select("market_id", "obs_date", *[F.col("_known")[n].alias(n) for n in names])


def wide_feature_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Wide indicator matrix: one row per market and observation date, one column per catalogued feature."""
    return wide_features(indicator_store(spark, root), catalog_features(spark, root))


def join_prices_features(prices: DataFrame, wide: DataFrame) -> DataFrame:
    """Price rows left-joined to the wide indicator matrix on (market_id, date)."""
    w = wide.withColumnRenamed("obs_date", "date")
    return prices.join(w, on=["market_id", "date"], how="left")


def price_feature_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every price row with its ten measures and the same-day value of every catalogued feature."""
    p = merged_prices(spark, root).drop("updated_at")
    return join_prices_features(p, wide_feature_matrix(spark, root))


def long_from_wide(wide: DataFrame, names: Sequence[str], key=("market_id", "obs_date")) -> DataFrame:
    """Unpivot feature columns to (key, feature_name, value), NULL cells kept, NaN as NULL."""
    long = wide.unpivot(list(key), list(names), "feature_name", "value")
    return long.select(
        F.col(key[0]), F.col(key[1]).alias("date"), "feature_name", F.nanvl("value", F.lit(None).cast("double")).alias("value")
    )


def indicator_long(spark: SparkSession, root: str) -> DataFrame:
    """The wide indicator matrix unpivoted back to long rows, empty cells kept as NULL."""
    names = catalog_features(spark, root)
    return long_from_wide(wide_features(indicator_store(spark, root), names), names)


def _catalog_positions(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    return spark.createDataFrame([(n, i + 1) for i, n in enumerate(names)], "feature_name string, position int")


def select_features(prices: DataFrame, store: DataFrame, names: Sequence[str], sparse_limit: float = SPARSE_LIMIT) -> DataFrame:
    """Per market and catalogued feature: null rate over the market's price rows, selection and reason.

    null rate = 1 - (price dates with a known value) / (price dates); counted from the store joined to
    the price dates, so no wide matrix is needed.
    """
    names = [n for n in names if n != "price_standard"]
    spark = prices.sparkSession
    dates = prices.select("market_id", "date")
    n_dates = dates.groupBy("market_id").agg(F.count(F.lit(1)).alias("_rows"))
    known = store.filter(F.col("value").isNotNull() & F.col("feature_name").isin(names))
    seen = known.groupBy("market_id", "feature_name").agg(F.lit(True).alias("_seen"))
    on_dates = known.join(dates.withColumnRenamed("date", "obs_date"), on=["market_id", "obs_date"], how="left_semi")
    hits = on_dates.groupBy("market_id", "feature_name").agg(F.count(F.lit(1)).alias("_hits"))
    grid = n_dates.select("market_id", "_rows", F.explode(F.array(*[F.lit(n) for n in names])).alias("feature_name"))
    j = grid.join(F.broadcast(_catalog_positions(spark, names)), on="feature_name").join(hits, on=["market_id", "feature_name"], how="left").join(
        seen, on=["market_id", "feature_name"], how="left"
    )
    null_rate = 1.0 - F.coalesce(F.col("_hits"), F.lit(0)) / F.col("_rows")
    reason = F.when(F.col("_seen").isNull(), "not_observed").when(null_rate >= sparse_limit, "too_sparse")
    return j.select(
        "market_id", "feature_name", "position", null_rate.alias("null_rate"),
        reason.isNull().alias("selected"), reason.alias("reason"),
    )


def feature_selection(spark: SparkSession, root: str) -> DataFrame:
    """Indicator selection per market with the reason for every exclusion."""
    names = catalog_features(spark, root)
    return select_features(merged_prices(spark, root), indicator_store(spark, root), names)


def selected_indicators(prices: DataFrame, store: DataFrame, selection: DataFrame) -> DataFrame:
    """Selected indicators on every price date, interpolated in calendar time, as one map per row.

    Long form: (market, feature) partitions carry the interpolation, so a market with many
    features spreads over many tasks; the map keeps catalog order.
    """
    chosen = selection.filter("selected").select("market_id", "feature_name", "position")
    grid = prices.select("market_id", "date").join(chosen, on="market_id")
    vals = store.select("market_id", "feature_name", F.col("obs_date").alias("date"), "value")
    long = grid.join(vals, on=["market_id", "feature_name", "date"], how="left")
    filled = long.select(
        "market_id", "date", "feature_name", "position",
        fill.interpolated("value", "date", ["market_id", "feature_name"]).alias("value"),
    )
    entries = F.array_sort(F.collect_list(F.struct("position", "feature_name", "value")))
    return filled.groupBy("market_id", "date").agg(
        F.map_from_entries(F.transform(entries, lambda e: F.struct(e["feature_name"], e["value"]))).alias("indicators"),
        F.min(F.col("value").isNotNull()).alias("_complete"),
    )


def build_feature_frame(prices: DataFrame, store: DataFrame, names: Sequence[str]) -> DataFrame:
    """Feature frame: x = interpolated standard price, the 32 derived features and selected indicators.

    Indicators are interpolated in calendar time over the market's price dates and gathered into a
    map of the market's selected features (catalog order); rows with any NULL feature are dropped.
    """
    p = prices.select("market_id", "date", "price_standard")
    selection = select_features(prices, store, names)
    ind = selected_indicators(p, store, selection)
    x = fill.interpolate_time(p, ["price_standard"]).filter(F.col("price_standard").isNotNull())
    framed = feat.price_features(x.select("market_id", "date", F.col("price_standard").alias("x")), "x")
    j = framed.dropna(subset=feat.DERIVED_COLUMNS).join(ind, on=["market_id", "date"], how="left")
    empty = F.create_map().cast("map<string,double>")
    return j.filter(F.coalesce("_complete", F.lit(True))).select(
        "market_id", "date", "x", *feat.DERIVED_COLUMNS, F.coalesce("indicators", empty).alias("indicators")
    )


def feature_frame(spark: SparkSession, root: str) -> DataFrame:
    """The leakage-safe model feature frame per market."""
    names = catalog_features(spark, root)
    return build_feature_frame(merged_prices(spark, root), indicator_store(spark, root), names)


def label_rows(prices_i: DataFrame, horizons: Sequence[int] = DIRECTION_HORIZONS) -> DataFrame:
    x = prices_i.filter(F.col("price_standard").isNotNull()).select("market_id", "date", F.col("price_standard").alias("x"))
    return feat.direction_labels(x, horizons)


def direction_label_rows(spark: SparkSession, root: str) -> DataFrame:
    """Up (1) / down (0) labels of the standard price 10, 30 and 60 rows ahead."""
    return label_rows(interpolated_prices(spark, root))


def ewm_smoothing(spark: SparkSession, root: str, com: float | None = 60.0, span: float | None = None) -> DataFrame:
    """Exponentially weighted mean of the standard price per market (centre of mass or span)."""
    p = merged_prices(spark, root).select("market_id", "date", "price_standard")
    alpha = feat.ewm_alpha(com=com if span is None else None, span=span)
    return feat.ewm_mean(p, "price_standard", alpha).select("market_id", "date", "ewm")


DIFF_COLUMNS = ["price_standard", "price_special", "volume_incoming", "volume_stock"]


def lagged_differences(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Differences of four measures against k rows earlier, incomplete rows dropped."""
    return feat.lagged_difference(merged_prices(spark, root), DIFF_COLUMNS, k)


TENSOR_COLUMNS = ["price_standard", "volume_incoming", "volume_stock"]


def window_tensors(spark: SparkSession, root: str, width: int = 10) -> DataFrame:
    """Flattened sliding windows of ``width`` complete rows per market."""
    return feat.window_tensor(merged_prices(spark, root), TENSOR_COLUMNS, width)


def trailing_window_status(prices: DataFrame, markets: DataFrame, day, width: int) -> DataFrame:
    """Rows of each market dated in [day - width days, day]; ok when there are at least ``width``."""
    d = day if isinstance(day, F.Column) else F.lit(day).cast("date")
    inside = prices.filter((F.col("date") >= F.date_sub(d, width)) & (F.col("date") <= d))
    counts = inside.groupBy("market_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("date").alias("first_date"), F.max("date").alias("last_date")
    )
    j = markets.select("market_id").join(counts, on="market_id", how="left")
    n = F.coalesce(F.col("n_rows"), F.lit(0)).cast("long")
    return j.select(
        "market_id", n.alias("n_rows"), "first_date", "last_date",
        F.when(n >= width, "ok").otherwise("insufficient").alias("status"),
    )


def trailing_window_check(spark: SparkSession, root: str, day: dt.date | None = None, width: int = 30) -> DataFrame:
    """Whether each market has enough recent rows before a date (default: the latest price date)."""
    p = merged_prices(spark, root)
    d = F.lit(day).cast("date") if day is not None else p.select(F.max("date")).scalar()
    return trailing_window_status(p, read_table(spark, root, "markets"), d, width)


def recent_history(spark: SparkSession, root: str, n: int = 30) -> DataFrame:
    """Each market's N latest non-NULL standard prices (N clamped to 10..365), oldest first."""
    n = max(10, min(int(n), 365))
    p = merged_prices(spark, root).filter(F.col("price_standard").isNotNull())
    w = Window.partitionBy("market_id").orderBy(F.col("date").desc())
    latest = p.select("market_id", "date", "price_standard", F.row_number().over(w).alias("_r")).filter(F.col("_r") <= n)
    w2 = Window.partitionBy("market_id").orderBy("date")
    return latest.select("market_id", "date", "price_standard", F.row_number().over(w2).cast("int").alias("pos"))


# ---------------------------------------------------------------------------------------------
# SQL statements of the results.

CATALOG_SQL = "SELECT feature_name, row_number() OVER () AS position FROM indicator_catalog"

PRICE_FEATURE_LONG_SQL = f"""SELECT p.market_id, p.date, c.feature_name, c.position, s.value
FROM ({MERGED_PRICES_SQL}) p CROSS JOIN ({CATALOG_SQL}) c
LEFT JOIN ({INDICATOR_STORE_SQL}) s ON s.market_id = p.market_id AND s.obs_date = p.date AND s.feature_name = c.feature_name"""

FEATURE_SELECTION_SQL = f"""WITH pj AS ({PRICE_FEATURE_LONG_SQL}),
seen AS (SELECT DISTINCT market_id, feature_name FROM ({INDICATOR_STORE_SQL}) WHERE value IS NOT NULL),
r AS (SELECT market_id, feature_name, CAST(min(position) AS INTEGER) AS position, avg(CASE WHEN value IS NULL THEN 1.0 ELSE 0.0 END) AS null_rate
      FROM pj WHERE feature_name <> 'price_standard' GROUP BY market_id, feature_name)
SELECT r.market_id, r.feature_name, r.position, r.null_rate,
  CASE WHEN seen.market_id IS NULL THEN 'not_observed' WHEN r.null_rate >= 0.8 THEN 'too_sparse' END IS NULL AS selected,
  CASE WHEN seen.market_id IS NULL THEN 'not_observed' WHEN r.null_rate >= 0.8 THEN 'too_sparse' END AS reason
FROM r LEFT JOIN seen ON r.market_id = seen.market_id AND r.feature_name = seen.feature_name"""

WIDE_TO_LONG_SQL = f"""WITH s AS ({INDICATOR_STORE_SQL}), c AS ({CATALOG_SQL}),
k AS (SELECT DISTINCT s.market_id, s.obs_date FROM s JOIN c ON s.feature_name = c.feature_name)
SELECT k.market_id, k.obs_date AS date, c.feature_name, CASE WHEN isnan(s.value) THEN NULL ELSE s.value END AS value
FROM k CROSS JOIN c LEFT JOIN s ON s.market_id = k.market_id AND s.obs_date = k.obs_date AND s.feature_name = c.feature_name"""

X_ROWS_SQL = f"SELECT market_id, date, price_standard AS x FROM ({INTERPOLATED_PRICES_SQL}) WHERE price_standard IS NOT NULL"

_W = "PARTITION BY market_id ORDER BY date"


def _roll(fn: str, width: int) -> str:
    frame = f"({_W} ROWS BETWEEN {width} PRECEDING AND 1 PRECEDING)"
    return f"CASE WHEN count(x) OVER {frame} = {width} THEN {fn}(x) OVER {frame} END"


def _ret(n: int) -> str:
    return f"(lag(x, 1) OVER ({_W}) / nullif(lag(x, {1 + n}) OVER ({_W}), 0) - 1) * 100"


DERIVED_FEATURES_SQL = (
    "SELECT market_id, date, x,\n  "
    + ",\n  ".join(
        [f"lag(x, {k}) OVER ({_W}) AS lag_{k}" for k in feat.LAGS]
        + [f"{_roll('avg', w)} AS roll_mean_{w}" for w in feat.ROLLS]
        + [f"{_roll('stddev_samp', w)} AS roll_std_{w}" for w in feat.ROLLS]
        + [f"{_ret(n)} AS ret_{n}" for n in feat.RETURNS]
        + [f"lag(x, 1) OVER ({_W}) - lag(x, {1 + n}) OVER ({_W}) AS mom_{n}" for n in feat.MOMENTA]
        + [f"{_roll('avg', s)} / nullif({_roll('avg', l)}, 0) - 1 AS ma_cross_{s}_{l}" for s, l in feat.MA_CROSSES]
        + [
            f"CASE WHEN count(up) OVER ({_W} ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW) = {n} "
            f"THEN avg(up) OVER ({_W} ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW) END AS up_ratio_{n}"
            for n in feat.UP_RATIOS
        ]
        + [
            f"{_ret(5)} - {_ret(20)} AS accel_5_20",
            f"{_ret(3)} - {_ret(10)} AS accel_3_10",
            f"{_roll('stddev_samp', 5)} / nullif({_roll('stddev_samp', 20)}, 0) AS vol_ratio_5_20",
        ]
    )
    + f"\nFROM (SELECT *, coalesce(CAST(lag(x, 1) OVER ({_W}) > lag(x, 2) OVER ({_W}) AS DOUBLE), 0.0) AS up FROM ({X_ROWS_SQL}))"
)

FEATURE_FRAME_SQL = f"""WITH sel AS (SELECT market_id, feature_name, position FROM ({FEATURE_SELECTION_SQL}) WHERE selected),
pj AS (SELECT l.market_id, l.date, l.feature_name, l.position, l.value FROM ({PRICE_FEATURE_LONG_SQL}) l
       JOIN sel ON l.market_id = sel.market_id AND l.feature_name = sel.feature_name),
i AS ({interpolation_sql("SELECT * FROM pj", ["market_id", "feature_name"], "date", ["value"], keep=["position"])}),
ind AS (SELECT market_id, date, map_from_entries(list((feature_name, value) ORDER BY position)) AS indicators,
          bool_and(value IS NOT NULL) AS complete FROM i GROUP BY market_id, date),
d AS ({DERIVED_FEATURES_SQL})
SELECT d.*, coalesce(ind.indicators, MAP {{}}::MAP(VARCHAR, DOUBLE)) AS indicators
FROM d LEFT JOIN ind ON d.market_id = ind.market_id AND d.date = ind.date
WHERE coalesce(ind.complete, true) AND {each("d.{m} IS NOT NULL", feat.DERIVED_COLUMNS, sep=" AND ")}"""

LABELS_SQL = f"""SELECT market_id, date, x,
  {each("CAST(CASE WHEN lead(x, {m}) OVER (PARTITION BY market_id ORDER BY date) > x THEN 1 WHEN lead(x, {m}) OVER (PARTITION BY market_id ORDER BY date) < x THEN 0 END AS INTEGER) AS label_{m}", DIRECTION_HORIZONS)}
FROM ({X_ROWS_SQL})"""

EWM_SQL = f"""WITH p AS (SELECT market_id, date, price_standard AS v, row_number() OVER (PARTITION BY market_id ORDER BY date) AS i FROM ({MERGED_PRICES_SQL}))
SELECT a.market_id, a.date, sum(pow(1 - 1.0 / 61, a.i - b.i) * b.v) / sum(pow(1 - 1.0 / 61, a.i - b.i)) AS ewm
FROM p a LEFT JOIN p b ON a.market_id = b.market_id AND b.i <= a.i AND b.v IS NOT NULL
GROUP BY a.market_id, a.date"""

LAGGED_DIFFERENCE_SQL = f"""SELECT * FROM (SELECT market_id, date,
  {each("{m} - lag({m}, 10) OVER (PARTITION BY market_id ORDER BY date) AS d_{m}", DIFF_COLUMNS)}
  FROM ({MERGED_PRICES_SQL}))
WHERE {each("d_{m} IS NOT NULL", DIFF_COLUMNS, sep=" AND ")}"""

WINDOW_TENSOR_SQL = f"""SELECT market_id, date, v AS "values" FROM (
  SELECT market_id, date, flatten(list([price_standard, volume_incoming, volume_stock]) OVER (PARTITION BY market_id ORDER BY date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)) AS v,
    count(*) OVER (PARTITION BY market_id ORDER BY date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS c
  FROM ({MERGED_PRICES_SQL}) WHERE price_standard IS NOT NULL AND volume_incoming IS NOT NULL AND volume_stock IS NOT NULL)
WHERE c = 10"""

TRAILING_WINDOW_SQL = f"""WITH p AS ({MERGED_PRICES_SQL}), d AS (SELECT max(date) AS day FROM p),
c AS (SELECT market_id, count(*) AS n_rows, min(date) AS first_date, max(date) AS last_date FROM p, d
      WHERE p.date BETWEEN d.day - INTERVAL 30 DAY AND d.day GROUP BY market_id)
SELECT m.market_id, coalesce(c.n_rows, 0) AS n_rows, c.first_date, c.last_date,
  CASE WHEN coalesce(c.n_rows, 0) >= 30 THEN 'ok' ELSE 'insufficient' END AS status
FROM markets m LEFT JOIN c ON m.market_id = c.market_id"""

RECENT_HISTORY_SQL = f"""SELECT market_id, date, price_standard, CAST(row_number() OVER (PARTITION BY market_id ORDER BY date) AS INTEGER) AS pos
FROM (SELECT market_id, date, price_standard, row_number() OVER (PARTITION BY market_id ORDER BY date DESC) AS r
      FROM ({MERGED_PRICES_SQL}) WHERE price_standard IS NOT NULL) WHERE r <= 30"""
