"""Price and indicator stores: merge landed rows, fill gaps, rebuild layers, check inputs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftline.functions.numeric import nan_to_null, parse_status
from driftline.operators import fill, merge
from driftline.plans.sqltext import each, interpolation_sql
from driftline.schema import MEASURES
from driftline.sources.tables import read_table

# ---------------------------------------------------------------------------------------------
# SQL statements of the results (DuckDB dialect, views named like the landed tables).

LANDED_PRICES_SQL = f"""SELECT market_id, CAST(price_ts AS DATE) AS date, source, price_ts, ingested_at,
  CASE source WHEN 'manual' THEN 3 WHEN 'crawl' THEN 2 WHEN 'backup' THEN 1 ELSE 0 END AS prio,
  {each("CASE WHEN isnan({m}) THEN NULL ELSE {m} END AS {m}")}
FROM market_prices"""


def merged_prices_sql(rows_sql: str) -> str:
    return f"""SELECT market_id, date,
  {each("arg_max({m}, (ingested_at, prio, {m})) FILTER (WHERE {m} IS NOT NULL) AS {m}")},
  max(ingested_at) AS updated_at
FROM ({rows_sql}) GROUP BY market_id, date"""


MERGED_PRICES_SQL = merged_prices_sql(LANDED_PRICES_SQL)

DECIMAL_TEXT_SQL = r"regexp_matches(regexp_replace(value_text, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')"
PARSED_INDICATOR_SQL = f"""SELECT feature_name, market_id, obs_date, value_text, source_rank, batch_id, fetched_at,
  CASE WHEN {DECIMAL_TEXT_SQL} THEN TRY_CAST(regexp_replace(value_text, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END AS value,
  CASE WHEN value_text IS NULL OR regexp_replace(value_text, '^\\s+|\\s+$', '', 'g') = '' THEN 'missing'
       WHEN {DECIMAL_TEXT_SQL} THEN 'ok' ELSE 'invalid' END AS status
FROM indicator_obs"""

INDICATOR_STORE_SQL = f"""SELECT market_id, feature_name, obs_date, w.v AS value, w.f AS fetched_at FROM (
  SELECT market_id, feature_name, obs_date, max({{'f': fetched_at, 'b': batch_id, 'v': value}}) AS w FROM (
    SELECT market_id, feature_name, obs_date, batch_id,
      arg_min(value, source_rank) FILTER (WHERE value IS NOT NULL) AS value, max(fetched_at) AS fetched_at
    FROM (SELECT market_id, feature_name, obs_date, batch_id, source_rank, min(value) AS value, max(fetched_at) AS fetched_at
          FROM ({PARSED_INDICATOR_SQL}) GROUP BY ALL)
    GROUP BY ALL)
  GROUP BY ALL)"""

INTERPOLATED_PRICES_SQL = interpolation_sql(MERGED_PRICES_SQL, ["market_id"], "date", MEASURES)

GAP_FILLED_PRICES_SQL = f"""WITH p AS ({MERGED_PRICES_SQL}),
cal AS (SELECT market_id, CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date FROM p GROUP BY market_id),
g AS (SELECT cal.market_id, cal.date, p.market_id IS NULL AS filled, {each("p.{m}")}
      FROM cal LEFT JOIN p ON cal.market_id = p.market_id AND cal.date = p.date),
i AS ({interpolation_sql("SELECT * FROM g", ["market_id"], "date", MEASURES, keep=["filled"])})
SELECT market_id, date,
  round_even(price_standard / 5, 0) * 5 AS price_standard, round_even(price_special / 5, 0) * 5 AS price_special,
  {each("{m}", MEASURES[2:])}, filled
FROM i"""

PRICE_LAYERS_SQL = f"""WITH r AS ({merged_prices_sql(LANDED_PRICES_SQL + " WHERE source = 'backup'")}),
c AS ({merged_prices_sql(LANDED_PRICES_SQL + " WHERE source = 'crawl'")})
SELECT coalesce(c.market_id, r.market_id) AS market_id, coalesce(c.date, r.date) AS date,
  {each("coalesce(c.{m}, r.{m}) AS {m}")},
  CASE WHEN r.market_id IS NOT NULL AND c.market_id IS NOT NULL THEN 'both' WHEN r.market_id IS NOT NULL THEN 'raw' ELSE 'crawled' END AS layer
FROM r FULL OUTER JOIN c ON r.market_id = c.market_id AND r.date = c.date"""

MANUAL_ENTRY_SQL = f"""WITH s AS ({merged_prices_sql(LANDED_PRICES_SQL + " WHERE source <> 'manual'")}),
e AS (SELECT market_id, date, max({{'t': ingested_at, {each("'{m}': {m}")}}}) AS r
      FROM ({LANDED_PRICES_SQL} WHERE source = 'manual') GROUP BY market_id, date)
SELECT e.market_id, e.date,
  {each("coalesce(e.r.{m}, s.{m}) AS {m}", MEASURES[:4])},
  round(e.r.volume_incoming / nullif(e.r.scrap_input, 0), 6) AS volume_rate,
  {each("coalesce(e.r.{m}, s.{m}) AS {m}", MEASURES[5:])}
FROM e LEFT JOIN s ON e.market_id = s.market_id AND e.date = s.date"""

PRICE_VARIANTS_SQL = f"""WITH p AS ({MERGED_PRICES_SQL})
SELECT 'standard' AS variant, market_id, date, price_standard AS price, {each("{m}", MEASURES[2:])} FROM p
UNION ALL
SELECT 'special' AS variant, market_id, date, price_special AS price, {each("{m}", MEASURES[2:])} FROM p"""

SOURCE_DIMENSION_SQL = f"""SELECT s.market_id, s.feature_name, s.obs_date, s.value, c.provider, c.frequency, c.unit,
  c.feature_name IS NOT NULL AS in_catalog
FROM ({INDICATOR_STORE_SQL}) s LEFT JOIN indicator_catalog c ON s.feature_name = c.feature_name"""

PRICE_RANGE_SQL = f"""WITH d AS (SELECT DISTINCT * FROM market_prices),
v AS (UNPIVOT (SELECT market_id, price_ts, source, ingested_at, batch_id, {each("CASE WHEN isnan({m}) THEN NULL ELSE {m} END AS {m}")} FROM d)
      ON {each("{m}", sep=", ")} INTO NAME measure VALUE value),
b AS (SELECT market_id, measure, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
      FROM v GROUP BY ALL),
c AS (SELECT v.market_id, v.price_ts, v.source, v.ingested_at, v.measure, v.value,
        b.q1 - 1.5 * (b.q3 - b.q1) AS lower_bound, b.q3 + 1.5 * (b.q3 - b.q1) AS upper_bound
      FROM v JOIN b ON v.market_id = b.market_id AND v.measure = b.measure)
SELECT market_id, price_ts, source, ingested_at, measure, value,
  CASE WHEN value < 0 THEN 'negative'
       WHEN value = 0 AND (measure LIKE 'price\\_%' ESCAPE '\\' OR measure LIKE 'region\\_%' ESCAPE '\\') THEN 'zero_price'
       ELSE 'outside_range' END AS reason,
  lower_bound, upper_bound
FROM c WHERE value < 0 OR (value = 0 AND (measure LIKE 'price\\_%' ESCAPE '\\' OR measure LIKE 'region\\_%' ESCAPE '\\'))
  OR value < lower_bound OR value > upper_bound"""


# ---------------------------------------------------------------------------------------------
# Queries.


def merged_prices(spark: SparkSession, root: str) -> DataFrame:
    """The daily price store: landed rows from every source merged to one row per market and date."""
    return merge.merge_price_rows(read_table(spark, root, "market_prices"))


def indicator_store(spark: SparkSession, root: str) -> DataFrame:
    """The long indicator store: one parsed value per market, feature and observation date."""
    return merge.merge_indicator_rows(read_table(spark, root, "indicator_obs"))


def parsed_indicator_values(spark: SparkSession, root: str) -> DataFrame:
    """Every landed indicator row with its leniently parsed value and a parse status."""
    obs = read_table(spark, root, "indicator_obs")
    return merge.parse_indicator_rows(obs).withColumn("status", parse_status("value_text"))


def interpolated_prices(spark: SparkSession, root: str) -> DataFrame:
    """Price store with each measure's gaps filled in calendar time over the market's own dates."""
    return fill.interpolate_time(merged_prices(spark, root).drop("updated_at"), MEASURES)


def gap_filled_prices(spark: SparkSession, root: str) -> DataFrame:
    """Every calendar day of each market, measures interpolated, prices rounded to multiples of 5."""
    return fill.gap_fill(merged_prices(spark, root))


def price_layers(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Raw (backup), crawled and merged price layers."""
    rows = read_table(spark, root, "market_prices")
    raw = merge.merge_price_rows(rows.filter(F.col("source") == "backup"))
    crawled = merge.merge_price_rows(rows.filter(F.col("source") == "crawl"))
    return {"raw": raw, "crawled": crawled, "merged": merge.merge_price_layers(raw, crawled)}


def rebuilt_price_layer(spark: SparkSession, root: str) -> DataFrame:
    """The merged price layer: crawled values fill and extend the backup history."""
    return price_layers(spark, root)["merged"]


def manual_entry_rows(spark: SparkSession, root: str) -> DataFrame:
    """Hand-entered rows applied over the store of the other sources."""
    rows = read_table(spark, root, "market_prices")
    store = merge.merge_price_rows(rows.filter(F.col("source") != "manual"))
    return merge.apply_manual_entries(store, merge.latest_manual_entries(rows))


def price_variants(spark: SparkSession, root: str) -> DataFrame:
    """The price store in a standard-price and a special-price variant."""
    p = merged_prices(spark, root)
    rest = MEASURES[2:]
    std = p.select(F.lit("standard").alias("variant"), "market_id", "date", F.col("price_standard").alias("price"), *rest)
    spc = p.select(F.lit("special").alias("variant"), "market_id", "date", F.col("price_special").alias("price"), *rest)
    return std.unionByName(spc)


REQUIRED_PRICE_COLUMNS = ["market_id", "price_ts", *MEASURES]


def schema_report(df: DataFrame, required=REQUIRED_PRICE_COLUMNS) -> DataFrame:
    """One row per required column: present, and ok when none is missing (a metadata check)."""
    present = set(df.columns)
    ok = all(c in present for c in required)
    rows = [(c, c in present, ok) for c in required]
    return df.sparkSession.createDataFrame(rows, "column_name string, present boolean, ok boolean")


def require_columns(df: DataFrame, required=REQUIRED_PRICE_COLUMNS) -> None:
    """Fail before any write when a required column is missing."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")


def price_schema_report(spark: SparkSession, root: str) -> DataFrame:
    return schema_report(read_table(spark, root, "market_prices"))


def annotated_indicators(spark: SparkSession, root: str) -> DataFrame:
    """Indicator store rows with provider, frequency and unit from the catalog (exact name match)."""
    catalog = read_table(spark, root, "indicator_catalog").select(
        "feature_name", "provider", "frequency", "unit", F.lit(True).alias("in_catalog")
    )
    # The catalog is a fixed dimension of a few dozen rows: broadcasting it is bounded.
    joined = indicator_store(spark, root).join(F.broadcast(catalog), on="feature_name", how="left")
    return joined.select(
        "market_id", "feature_name", "obs_date", "value", "provider", "frequency", "unit",
        F.coalesce("in_catalog", F.lit(False)).alias("in_catalog"),
    )


def quarantined_price_values(spark: SparkSession, root: str) -> DataFrame:
    """Landed price values that are negative, zero prices or outside their market's IQR fences."""
    rows = read_table(spark, root, "market_prices")
    return price_range_failures(rows)


ROW_IDS = ["market_id", "price_ts", "source", "ingested_at", "batch_id"]


def _cleaned_prices(market_prices: DataFrame) -> DataFrame:
    return market_prices.select(*ROW_IDS, *[nan_to_null(m).alias(m) for m in MEASURES])


def _measure_values(cleaned: DataFrame) -> DataFrame:
    stack = "stack({n}, {pairs}) AS (measure, value)".format(n=len(MEASURES), pairs=", ".join(f"'{m}', {m}" for m in MEASURES))
    return cleaned.distinct().selectExpr(*ROW_IDS, stack).filter("value IS NOT NULL")


def price_bounds(values: DataFrame) -> DataFrame:
    """IQR fences per market and measure."""
    width = F.col("q3") - F.col("q1")
    return values.groupBy("market_id", "measure").agg(F.percentile("value", 0.25).alias("q1"), F.percentile("value", 0.75).alias("q3")).select(
        "market_id", "measure", (F.col("q1") - 1.5 * width).alias("lower_bound"), (F.col("q3") + 1.5 * width).alias("upper_bound")
    )


def failure_reason(value: Column, is_price: Column, lower: Column, upper: Column) -> Column:
    return (
        F.when(value < 0, "negative")
        .when((value == 0) & is_price, "zero_price")
        .when((value < lower) | (value > upper), "outside_range")
    )


def price_range_failures(market_prices: DataFrame) -> DataFrame:
    values = _measure_values(_cleaned_prices(market_prices))
    j = values.join(price_bounds(values), on=["market_id", "measure"])
    is_price = F.col("measure").startswith("price_") | F.col("measure").startswith("region_")
    reason = failure_reason(F.col("value"), is_price, F.col("lower_bound"), F.col("upper_bound"))
    return j.select(
        "market_id", "price_ts", "source", "ingested_at", "measure", "value", reason.alias("reason"),
        "lower_bound", "upper_bound",
    ).filter(F.col("reason").isNotNull())


def passing_price_rows(market_prices: DataFrame) -> DataFrame:
    """Landed rows without a failing value; each row is judged on its own values."""
    bounds = price_bounds(_measure_values(_cleaned_prices(market_prices)))
    fences = bounds.groupBy("market_id").agg(F.map_from_entries(F.collect_list(F.struct("measure", F.struct("lower_bound", "upper_bound")))).alias("_fences"))
    failing = F.lit(False)
    for m in MEASURES:
        own = F.col("_fences")[m]
        reason = failure_reason(nan_to_null(m), F.lit(m.startswith(("price_", "region_"))), own["lower_bound"], own["upper_bound"])
        failing = failing | reason.isNotNull()
    return market_prices.join(fences, on="market_id", how="left").filter(~failing).select(*market_prices.columns)


def validated_price_store(spark: SparkSession, root: str) -> DataFrame:
    """The daily price store merged from rows without a failing value only."""
    return merge.merge_price_rows(passing_price_rows(read_table(spark, root, "market_prices").distinct()))


def layer_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Per market and measure: dates that each price layer knows, and where raw and crawled values differ."""
    layers = price_layers(spark, root)
    r, c = layers["raw"].alias("r"), layers["crawled"].alias("c")
    pairs = [F.struct(F.lit(m).alias("measure"), F.col(f"r.{m}").alias("raw"), F.col(f"c.{m}").alias("crawled")) for m in MEASURES]
    values = r.join(c, on=["market_id", "date"], how="full_outer").select("market_id", F.inline(F.array(*pairs)))
    difference = F.abs(F.col("raw") - F.col("crawled"))
    return values.groupBy("market_id", "measure").agg(
        F.count("raw").alias("raw_n"), F.count("crawled").alias("crawled_n"), F.count(F.coalesce("crawled", "raw")).alias("merged_n"),
        F.count(difference).alias("both_n"), F.count(F.when(F.col("raw") != F.col("crawled"), 1)).alias("differing_n"), F.max(difference).alias("max_abs_diff"),
    )


def indicator_names(spark: SparkSession, root: str) -> DataFrame:
    """Delivered indicator names matched to the catalog: as they are, after clean-up, or ignoring case."""
    delivered = read_table(spark, root, "indicator_obs").groupBy("feature_name").agg(F.count(F.lit(1)).alias("n_rows"))
    names = delivered.withColumn("clean_name", F.regexp_replace("feature_name", r"(?U)\s+", "_"))
    # The catalog is a fixed dimension of a few dozen rows: broadcasting it is bounded.
    catalog = read_table(spark, root, "indicator_catalog").select(F.col("feature_name").alias("name")).distinct()
    folded = catalog.groupBy(F.lower("name").alias("folded")).agg(F.min("name").alias("alike"), F.count("name").alias("_n")).filter("_n = 1")
    j = (
        names.join(F.broadcast(catalog.select(F.col("name").alias("same"))), F.col("feature_name") == F.col("same"), "left")
        .join(F.broadcast(catalog.select(F.col("name").alias("cleaned"))), F.col("clean_name") == F.col("cleaned"), "left")
        .join(F.broadcast(folded), F.lower("clean_name") == F.col("folded"), "left")
    )
    found = F.coalesce("same", "cleaned", "alike")
    status = F.when(F.col("same").isNotNull(), "exact").when(found.isNotNull(), "recovered").otherwise("unknown")
    return j.select("feature_name", "clean_name", found.alias("catalog_name"), status.alias("status"), "n_rows")


def aligned_indicators(spark: SparkSession, root: str) -> DataFrame:
    """Daily, weekly and monthly indicator values placed on each market's price dates by time interpolation."""
    return fill.align_on_dates(indicator_store(spark, root), merged_prices(spark, root))


ALIGNED_INDICATORS_SQL = f"""WITH p AS ({MERGED_PRICES_SQL}), s AS ({INDICATOR_STORE_SQL}),
known AS (SELECT DISTINCT market_id, feature_name FROM s WHERE value IS NOT NULL),
pts AS (SELECT p.market_id, k.feature_name, p.date, CAST(NULL AS DOUBLE) AS value, true AS t
        FROM (SELECT DISTINCT market_id, date FROM p) p JOIN known k ON p.market_id = k.market_id
        UNION ALL SELECT s.market_id, s.feature_name, s.obs_date, s.value, false FROM s JOIN known k ON s.market_id = k.market_id AND s.feature_name = k.feature_name),
m AS (SELECT market_id, feature_name, date, max(value) AS value, bool_or(t) AS t FROM pts GROUP BY ALL),
i AS ({interpolation_sql("SELECT * FROM m", ["market_id", "feature_name"], "date", ["value"], keep=["t"])})
SELECT market_id, date, feature_name, value FROM i WHERE t"""
