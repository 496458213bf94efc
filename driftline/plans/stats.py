"""Descriptive statistics of the price store and the price–indicator join."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftline.operators import stats
from driftline.operators.features import DERIVED_COLUMNS
from driftline.operators.rank_correlation import all_pairs, correlate, shifted
from driftline.plans import features as fplans
from driftline.plans.prices import GAP_FILLED_PRICES_SQL, MERGED_PRICES_SQL, gap_filled_prices, indicator_store, merged_prices
from driftline.plans.sqltext import each
from driftline.schema import DIRECTION_HORIZONS, MEASURES

MAX_LAG = 30
QUANTILES = [0.05, 0.25, 0.5, 0.75, 0.95]


def _x_rows(spark: SparkSession, root: str) -> DataFrame:
    return merged_prices(spark, root).filter(F.col("price_standard").isNotNull()).select("market_id", "date", "price_standard")


def price_autocorrelation(spark: SparkSession, root: str) -> DataFrame:
    """Autocorrelation of each market's standard price for lags 1..30 (rows)."""
    return stats.autocorrelation(_x_rows(spark, root), "price_standard", MAX_LAG)


def price_partial_autocorrelation(spark: SparkSession, root: str) -> DataFrame:
    """Partial autocorrelation of each market's standard price for lags 1..30."""
    return stats.partial_autocorrelation(price_autocorrelation(spark, root), MAX_LAG)


def price_seasonal_decomposition(spark: SparkSession, root: str) -> DataFrame:
    """Trend, weekday seasonal component and residual of the gap-filled daily standard price."""
    return stats.seasonal_decompose(gap_filled_prices(spark, root), "price_standard")


def price_shock_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Runs of consecutive extreme-return days per market."""
    return stats.shock_runs(_x_rows(spark, root), "price_standard")


def seasonal_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean standard price by calendar month and by weekday (1 = Monday) per market."""
    x = _x_rows(spark, root)
    month = x.groupBy("market_id", F.month("date").alias("period")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("price_standard").alias("mean_price")
    ).withColumn("period_type", F.lit("month"))
    wday = x.groupBy("market_id", (F.weekday("date") + 1).alias("period")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("price_standard").alias("mean_price")
    ).withColumn("period_type", F.lit("weekday"))
    return month.unionByName(wday).select("market_id", "period_type", F.col("period").cast("int"), "n", "mean_price")


def half_up_percent(part, whole, decimals: int = 2):
    """100·part/whole rounded half up, in exact integer arithmetic (no binary rounding ties)."""
    scale = 10 ** decimals
    return F.floor((F.lit(200 * scale) * part + whole) / (F.lit(2) * whole)) / scale


def missing_summary(spark: SparkSession, root: str) -> DataFrame:
    """Missing count and share of each measure of the price store (only measures with gaps)."""
    p = merged_prices(spark, root)
    agg = p.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(m).isNull()).alias(m) for m in MEASURES])
    stack = "stack({n}, {pairs}) AS (column_name, missing)".format(n=len(MEASURES), pairs=", ".join(f"'{m}', {m}" for m in MEASURES))
    long = agg.selectExpr("_rows", stack).filter("missing > 0")
    return long.select(
        "column_name", "missing", half_up_percent(F.col("missing"), F.col("_rows")).alias("missing_pct"),
        F.lit("double").alias("dtype"),
    )


def _values_by_period(spark: SparkSession, root: str, period: Column) -> DataFrame:
    """Price rows of each period (an expression of ``date``) and how many of them have a value of each catalogued feature."""
    names = fplans.catalog_features(spark, root)
    dates = merged_prices(spark, root).select("market_id", "date")
    known = _observed(spark, root, names).where("value IS NOT NULL").join(dates, on=["market_id", "date"], how="left_semi")
    hits = known.groupBy(period.alias("_period"), "feature_name").agg(F.count(F.lit(1)).alias("known"))
    rows = dates.groupBy(period.alias("period")).agg(F.count(F.lit(1)).alias("rows"))
    grid = rows.select("period", "rows", F.explode(F.array(*map(F.lit, names))).alias("_name"))
    found = grid.join(hits, (F.col("period") == F.col("_period")) & (F.col("_name") == F.col("feature_name")), "left")
    return found.select("period", F.col("_name").alias("feature_name"), "rows", F.coalesce("known", F.lit(0)).alias("known"))


def yearly_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Share of price rows per year carrying a value of each catalogued feature."""
    found = _values_by_period(spark, root, F.year("date"))
    return found.select(F.col("period").alias("year"), "feature_name", "rows", (F.col("known") / F.col("rows")).alias("coverage"))


def missing_pattern_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Share of price rows per month where each catalogued feature is missing."""
    found = _values_by_period(spark, root, F.trunc("date", "month"))
    return found.select(F.col("period").alias("month"), "feature_name", "rows", ((F.col("rows") - F.col("known")) / F.col("rows")).alias("null_share"))


def outlier_bounds(spark: SparkSession, root: str) -> DataFrame:
    """IQR and three-sigma bounds per market and measure with counts of values outside."""
    long = stats.long_measures(merged_prices(spark, root), ["market_id"], MEASURES)
    b = long.groupBy("market_id", "measure").agg(
        F.count("value").alias("n"), F.percentile("value", 0.25).alias("q1"), F.percentile("value", 0.75).alias("q3"),
        F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
    )
    iqr = F.col("q3") - F.col("q1")
    b = b.select(
        "market_id", "measure", "n", "q1", "q3", (F.col("q1") - 1.5 * iqr).alias("iqr_low"), (F.col("q3") + 1.5 * iqr).alias("iqr_high"),
        "mean", F.nanvl("std", F.lit(None)).alias("std"),
    ).withColumn("z_low", F.col("mean") - 3 * F.col("std")).withColumn("z_high", F.col("mean") + 3 * F.col("std"))
    j = long.join(b.select("market_id", "measure", "iqr_low", "iqr_high", "z_low", "z_high"), on=["market_id", "measure"])
    counts = j.groupBy("market_id", "measure").agg(
        F.count_if((F.col("value") < F.col("iqr_low")) | (F.col("value") > F.col("iqr_high"))).alias("n_iqr_out"),
        F.count_if((F.col("value") < F.col("z_low")) | (F.col("value") > F.col("z_high"))).alias("n_z_out"),
    )
    return b.join(counts, on=["market_id", "measure"]).select(
        "market_id", "measure", "n", "q1", "q3", "iqr_low", "iqr_high", "mean", "std", "z_low", "z_high", "n_iqr_out", "n_z_out"
    )


def distribution_moments(spark: SparkSession, root: str) -> DataFrame:
    """Mean, sample std, skewness, excess kurtosis and Jarque–Bera per market and measure."""
    long = stats.long_measures(merged_prices(spark, root), ["market_id"], MEASURES)
    return stats.moments(long, ["market_id", "measure"])


def stationarity_check(spark: SparkSession, root: str) -> DataFrame:
    """Dickey–Fuller test without lags per market, verdict at the 5 % level."""
    return stats.dickey_fuller(_x_rows(spark, root), "price_standard")


def class_balance(spark: SparkSession, root: str) -> DataFrame:
    """Up, down and NULL label counts per market and horizon."""
    labels = fplans.direction_label_rows(spark, root)
    stack = "stack({k}, {pairs}) AS (horizon, label)".format(
        k=len(DIRECTION_HORIZONS), pairs=", ".join(f"{h}, label_{h}" for h in DIRECTION_HORIZONS)
    )
    long = labels.selectExpr("market_id", stack)
    agg = long.groupBy("market_id", "horizon").agg(
        F.count_if(F.col("label") == 1).alias("n_up"), F.count_if(F.col("label") == 0).alias("n_down"),
        F.count_if(F.col("label").isNull()).alias("n_null"),
    )
    return agg.select(
        "market_id", F.col("horizon").cast("int"), "n_up", "n_down", "n_null",
        F.try_divide(F.col("n_up"), F.col("n_up") + F.col("n_down")).alias("up_share"),
    )


def data_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows, columns and date range of each market's daily price rows."""
    p = merged_prices(spark, root)
    agg = p.groupBy("market_id").agg(F.count(F.lit(1)).alias("n_rows"), F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    return agg.select(
        "market_id", "n_rows", F.lit(2 + len(MEASURES)).alias("n_columns"), "first_date", "last_date",
        (F.datediff("last_date", "first_date") + 1).alias("span_days"),
    )


def approx_price_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of each market's standard price from a mergeable sketch (rank error ≤ n/accuracy)."""
    x = _x_rows(spark, root)
    agg = x.groupBy("market_id").agg(
        F.percentile_approx("price_standard", QUANTILES, accuracy).alias("_v"), F.count(F.lit(1)).alias("n")
    )
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    return agg.select("market_id", F.explode(F.arrays_zip(qs.alias("q"), F.col("_v").alias("value"))).alias("z"), "n").select(
        "market_id", F.col("z.q").alias("q"), F.col("z.value").alias("value"), "n"
    )


def _observed(spark: SparkSession, root: str, names: list[str]) -> DataFrame:
    """Stored values of the catalogued features."""
    return indicator_store(spark, root).where(F.col("feature_name").isin(names)).withColumnRenamed("obs_date", "date")


def spearman_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Spearman correlation of every ordered pair of measures and catalogued features, per market.

    Every pair gets a row, also pairs never observed together (n = 0, rho NULL).
    """
    names = fplans.catalog_features(spark, root)
    dated = F.col("market_id").isNotNull() & F.col("date").isNotNull()
    prices = merged_prices(spark, root).select("market_id", "date", *[F.when(dated, F.col(m).cast("double")).alias(m) for m in MEASURES])
    found = correlate(prices, _observed(spark, root, names), MEASURES, lambda series: all_pairs(series, [*MEASURES, *names]))
    return found.select("market_id", "var_a", "var_b", "n", "rho")


def lag_correlation(spark: SparkSession, root: str, max_lag: int = 60) -> DataFrame:
    """Spearman correlation of the standard price with each catalogued feature shifted by -60..60 rows."""
    names = fplans.catalog_features(spark, root)
    price = F.when(F.col("market_id").isNotNull(), F.col("price_standard").cast("double")).alias("price_standard")
    prices = merged_prices(spark, root).select("market_id", "date", price)
    found = correlate(prices, _observed(spark, root, names), ["price_standard"], lambda series: shifted(series, "price_standard", names, max_lag))
    return found.select("market_id", F.col("var_b").alias("feature_name"), "lag", "n", "rho")


def variance_inflation(spark: SparkSession, root: str) -> DataFrame:
    """VIF of each measure against the other nine per market, from per-market cross-product sums.

    One aggregate pass builds each market's 10×10 covariance matrix; the small matrices are solved
    per market by a grouped pandas function (numpy), so only p×p numbers leave the JVM.  A market
    without complete rows has n = 0.
    """
    p = merged_prices(spark, root)
    whole = reduce(and_, [F.col(m).isNotNull() for m in MEASURES])
    complete = [F.when(whole, F.col(m)).alias(m) for m in MEASURES]
    p = p.select("market_id", *complete)
    prods = [F.covar_pop(a, b).alias(f"{a}__{b}") for i, a in enumerate(MEASURES) for b in MEASURES[i:]]
    spread = [(F.max(m) > F.min(m)).alias(m) for m in MEASURES]
    sums = p.groupBy("market_id").agg(F.count(MEASURES[0]).alias("n"), *spread, *prods)
    schema = T.StructType([T.StructField("market_id", T.LongType()), T.StructField("measure", T.StringType()),
                           T.StructField("n", T.LongType()), T.StructField("vif", T.DoubleType())])

    def solve(pdf):
        import numpy as np
        import pandas as pd

        out = []
        for _, row in pdf.iterrows():
            n = int(row["n"])
            k = len(MEASURES)
            varies = n > 10 and all(row[m] for m in MEASURES)
            cov = np.zeros((k, k))
            for i, a in enumerate(MEASURES):
                for j in range(i, k):
                    b = MEASURES[j]
                    cov[i, j] = cov[j, i] = row[f"{a}__{b}"] if varies else 0.0
            scale = np.sqrt(np.diag(cov))
            for j, m in enumerate(MEASURES):
                vif = None
                if varies:
                    corr = cov / np.outer(scale, scale)
                    others = [i for i in range(k) if i != j]
                    coef, *_ = np.linalg.lstsq(corr[np.ix_(others, others)], corr[others, j], rcond=None)
                    r2 = float(corr[j, others] @ coef)
                    if r2 < 1 - 1e-12:
                        vif = 1.0 / (1.0 - r2)
                out.append((int(row["market_id"]), m, n, vif))
        return pd.DataFrame(out, columns=["market_id", "measure", "n", "vif"])

    return sums.groupBy("market_id").applyInPandas(solve, schema)


def label_information(frame: DataFrame) -> DataFrame:
    """Mutual information of each feature of a frame with its ``label_10`` on ten quantile bins."""
    rows = frame.filter(F.col("label_10").isNotNull())
    derived = stats.long_measures(rows, ["market_id", "date", "label_10"], DERIVED_COLUMNS, name="feature")
    ind = rows.select("market_id", "date", "label_10", F.explode("indicators").alias("feature", "value")).filter("value IS NOT NULL")
    long = derived.unionByName(ind).withColumnRenamed("label_10", "label")
    return stats.binned_mutual_information(long)


def mutual_information(spark: SparkSession, root: str) -> DataFrame:
    """Mutual information of each feature with the 10-row direction label on ten quantile bins."""
    labels = fplans.direction_label_rows(spark, root).select("market_id", "date", "label_10").filter(F.col("label_10").isNotNull())
    return label_information(fplans.feature_frame(spark, root).join(labels, on=["market_id", "date"]))


# ---------------------------------------------------------------------------------------------
# SQL statements of the results.

X_SQL = f"SELECT market_id, date, price_standard AS x FROM ({MERGED_PRICES_SQL}) WHERE price_standard IS NOT NULL"

ACF_SQL = f"""WITH x AS (SELECT market_id, date, x - avg(x) OVER (PARTITION BY market_id) AS c, row_number() OVER (PARTITION BY market_id ORDER BY date) AS t,
                 count(*) OVER (PARTITION BY market_id) AS n FROM ({X_SQL})),
l AS (SELECT CAST(unnest(range(1, 31)) AS INTEGER) AS lag)
SELECT a.market_id, l.lag,
  CASE WHEN (SELECT sum(c * c) FROM x z WHERE z.market_id = a.market_id) <> 0
       THEN sum(a.c * b.c) / (SELECT sum(c * c) FROM x z WHERE z.market_id = a.market_id) END AS acf
FROM x a CROSS JOIN l JOIN x b ON a.market_id = b.market_id AND b.t = a.t + l.lag
WHERE l.lag < a.n
GROUP BY a.market_id, l.lag"""

SEASONAL_SQL = f"""WITH g AS (SELECT market_id, date, price_standard AS value,
    CASE WHEN count(price_standard) OVER w = 7 THEN avg(price_standard) OVER w END AS trend, isodow(date) AS wd
  FROM ({GAP_FILLED_PRICES_SQL}) WINDOW w AS (PARTITION BY market_id ORDER BY date ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)),
m AS (SELECT market_id, wd, avg(value - trend) AS wm FROM g GROUP BY ALL),
s AS (SELECT market_id, wd, wm - avg(wm) OVER (PARTITION BY market_id) AS seasonal FROM m)
SELECT g.market_id, g.date, g.value, g.trend, s.seasonal, CASE WHEN g.trend IS NOT NULL THEN g.value - g.trend - s.seasonal END AS residual
FROM g LEFT JOIN s ON g.market_id = s.market_id AND g.wd = s.wd"""

SHOCK_SQL = f"""WITH r AS (SELECT market_id, date, x / nullif(lag(x) OVER (PARTITION BY market_id ORDER BY date), 0) - 1 AS r,
                  row_number() OVER (PARTITION BY market_id ORDER BY date) AS t FROM ({X_SQL})),
f AS (SELECT *, abs(r - avg(r) OVER (PARTITION BY market_id)) > 3 * stddev_samp(r) OVER (PARTITION BY market_id) AS shock FROM r),
g AS (SELECT *, t - row_number() OVER (PARTITION BY market_id ORDER BY date) AS run FROM f WHERE shock)
SELECT market_id, min(date) AS start_date, max(date) AS end_date, CAST(count(*) AS INTEGER) AS n_rows, max(abs(r)) AS max_abs_return
FROM g GROUP BY market_id, run"""

SEASONAL_PROFILE_SQL = f"""SELECT market_id, 'month' AS period_type, CAST(month(date) AS INTEGER) AS period, count(*) AS n, avg(x) AS mean_price FROM ({X_SQL}) GROUP BY ALL
UNION ALL
SELECT market_id, 'weekday', CAST(isodow(date) AS INTEGER), count(*), avg(x) FROM ({X_SQL}) GROUP BY ALL"""

MISSING_SUMMARY_SQL = f"""WITH p AS ({MERGED_PRICES_SQL}),
u AS (UNPIVOT (SELECT count(*) AS _rows, {each("count(*) - count({m}) AS {m}")} FROM p) ON {each("{m}", sep=", ")} INTO NAME column_name VALUE missing)
SELECT column_name, missing, floor((20000 * missing + _rows) / (2 * _rows)) / 100 AS missing_pct, 'double' AS dtype FROM u WHERE missing > 0"""

MEASURE_LONG_SQL = f"""SELECT market_id, measure, value FROM (UNPIVOT ({MERGED_PRICES_SQL}) ON {each("{m}", sep=", ")} INTO NAME measure VALUE value) WHERE value IS NOT NULL"""

OUTLIER_SQL = f"""WITH l AS ({MEASURE_LONG_SQL}),
b AS (SELECT market_id, measure, count(*) AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3, avg(value) AS mean, stddev_samp(value) AS std FROM l GROUP BY ALL),
c AS (SELECT *, q1 - 1.5 * (q3 - q1) AS iqr_low, q3 + 1.5 * (q3 - q1) AS iqr_high, mean - 3 * std AS z_low, mean + 3 * std AS z_high FROM b)
SELECT c.market_id, c.measure, c.n, c.q1, c.q3, c.iqr_low, c.iqr_high, c.mean, c.std, c.z_low, c.z_high,
  count(*) FILTER (WHERE l.value < c.iqr_low OR l.value > c.iqr_high) AS n_iqr_out,
  count(*) FILTER (WHERE l.value < c.z_low OR l.value > c.z_high) AS n_z_out
FROM c JOIN l ON c.market_id = l.market_id AND c.measure = l.measure
GROUP BY ALL"""

MOMENTS_SQL = f"""WITH l AS ({MEASURE_LONG_SQL}),
m AS (SELECT market_id, measure, count(*) AS n, avg(value) AS mean, stddev_samp(value) AS std, var_pop(value) AS m2 FROM l GROUP BY ALL),
c AS (SELECT l.market_id, l.measure, avg(pow(l.value - m.mean, 3)) AS m3, avg(pow(l.value - m.mean, 4)) AS m4
      FROM l JOIN m ON l.market_id = m.market_id AND l.measure = m.measure GROUP BY ALL),
s AS (SELECT m.*, CASE WHEN m.m2 > 0 AND m.n >= 2 THEN c.m3 / pow(m.m2, 1.5) END AS skewness,
        CASE WHEN m.m2 > 0 AND m.n >= 2 THEN c.m4 / (m.m2 * m.m2) - 3 END AS kurtosis
      FROM m JOIN c ON m.market_id = c.market_id AND m.measure = c.measure)
SELECT market_id, measure, n, mean, std, skewness, kurtosis, n / 6.0 * (skewness * skewness + kurtosis * kurtosis / 4) AS jarque_bera FROM s"""

STATIONARITY_SQL = f"""WITH d AS (SELECT market_id, x, lag(x) OVER (PARTITION BY market_id ORDER BY date) AS z FROM ({X_SQL})),
s AS (SELECT market_id, count(x) AS n, stddev_pop(x) AS sdx, regr_sxx(x - z, z) AS sxx, regr_syy(x - z, z) AS syy, regr_sxy(x - z, z) AS sxy FROM d GROUP BY market_id),
t AS (SELECT *, sxy / sxx AS b, syy - sxy * sxy / sxx AS sse FROM s)
SELECT market_id, n,
  CASE WHEN n >= 10 AND sdx > 0 AND sxx > 0 AND sse > 0 THEN b / sqrt(sse / (n - 3) / sxx) END AS stat,
  CASE WHEN n >= 10 AND sdx > 0 AND sxx > 0 AND sse > 0 THEN b / sqrt(sse / (n - 3) / sxx) < -2.86 END AS stationary
FROM t"""

CLASS_BALANCE_SQL = f"""WITH lb AS ({fplans.LABELS_SQL}),
l AS (SELECT market_id, 10 AS horizon, label_10 AS label FROM lb UNION ALL SELECT market_id, 30, label_30 FROM lb
      UNION ALL SELECT market_id, 60, label_60 FROM lb)
SELECT market_id, CAST(horizon AS INTEGER) AS horizon, count(*) FILTER (WHERE label = 1) AS n_up, count(*) FILTER (WHERE label = 0) AS n_down,
  count(*) FILTER (WHERE label IS NULL) AS n_null,
  count(*) FILTER (WHERE label = 1) / nullif(count(*) FILTER (WHERE label IN (0, 1)), 0) AS up_share
FROM l GROUP BY ALL"""

DATA_PROFILE_SQL = f"""SELECT market_id, count(*) AS n_rows, 12 AS n_columns, min(date) AS first_date, max(date) AS last_date,
  CAST(max(date) - min(date) + 1 AS INTEGER) AS span_days FROM ({MERGED_PRICES_SQL}) GROUP BY market_id"""

PJ_LONG_SQL = fplans.PRICE_FEATURE_LONG_SQL

YEARLY_COVERAGE_SQL = f"""SELECT CAST(year(date) AS INTEGER) AS year, feature_name, count(*) AS rows, avg(CASE WHEN value IS NOT NULL THEN 1.0 ELSE 0.0 END) AS coverage
FROM ({PJ_LONG_SQL}) GROUP BY ALL"""

MISSING_PATTERN_SQL = f"""SELECT CAST(date_trunc('month', date) AS DATE) AS month, feature_name, count(*) AS rows, avg(CASE WHEN value IS NULL THEN 1.0 ELSE 0.0 END) AS null_share
FROM ({PJ_LONG_SQL}) GROUP BY ALL"""

MUTUAL_INFORMATION_SQL = f"""WITH ff AS ({fplans.FEATURE_FRAME_SQL}), lb AS ({fplans.LABELS_SQL}),
r AS (SELECT ff.*, lb.label_10 AS label FROM ff JOIN lb ON ff.market_id = lb.market_id AND ff.date = lb.date WHERE lb.label_10 IS NOT NULL),
l AS (SELECT feature, value, label FROM (UNPIVOT (SELECT {each("{m}", DERIVED_COLUMNS, sep=", ")}, label FROM r) ON {each("{m}", DERIVED_COLUMNS, sep=", ")} INTO NAME feature VALUE value)
      UNION ALL SELECT k.key AS feature, k.value, label FROM (SELECT unnest(map_entries(indicators)) AS k, label FROM r) WHERE k.value IS NOT NULL),
b AS (SELECT feature, label, count(*) OVER (PARTITION BY feature) AS n, floor(10 * (rank() OVER (PARTITION BY feature ORDER BY round_even(value, 9)) - 1) / count(*) OVER (PARTITION BY feature)) AS bin FROM l),
c AS (SELECT feature, bin, label, count(*) AS c, any_value(n) AS n FROM b GROUP BY ALL),
p AS (SELECT feature, n, c / n AS p, sum(c) OVER (PARTITION BY feature, bin) / n AS pb, sum(c) OVER (PARTITION BY feature, label) / n AS pl FROM c)
SELECT feature, any_value(n) AS n, sum(p * ln(p / (pb * pl))) AS mi FROM p GROUP BY feature"""

_RANKED_PAIRS = """SELECT {g}, va, vb,
    rank() OVER (PARTITION BY {g} ORDER BY va) + (count(*) OVER (PARTITION BY {g}, va) - 1) / 2.0 AS ra,
    rank() OVER (PARTITION BY {g} ORDER BY vb) + (count(*) OVER (PARTITION BY {g}, vb) - 1) / 2.0 AS rb
  FROM pairs"""

_RHO = """SELECT {g}, count(*) AS n, CASE WHEN count(*) >= {min_n} AND var_pop(ra) > 0 AND var_pop(rb) > 0 THEN corr(ra, rb) END AS rho
  FROM ({ranked}) GROUP BY ALL"""


def _rho_sql(group: str, min_n: int) -> str:
    return _RHO.format(g=group, min_n=min_n, ranked=_RANKED_PAIRS.format(g=group))

MEASURE_VARS_SQL = "SELECT * FROM (VALUES " + ", ".join(f"('{m}', {i})" for i, m in enumerate(MEASURES)) + ") v(var, ord)"

SPEARMAN_SQL = f"""WITH p AS ({MERGED_PRICES_SQL}),
vars AS (SELECT var, ord FROM ({MEASURE_VARS_SQL}) UNION ALL SELECT feature_name, 9 + position FROM ({fplans.CATALOG_SQL})),
l AS (SELECT market_id, date, var, value FROM (UNPIVOT p ON {each("{m}", sep=", ")} INTO NAME var VALUE value)
      UNION ALL SELECT market_id, date, feature_name, value FROM ({PJ_LONG_SQL}) WHERE value IS NOT NULL),
lo AS (SELECT l.*, vars.ord FROM l JOIN vars ON l.var = vars.var),
pairs AS (SELECT a.market_id, a.var AS var_a, b.var AS var_b, a.value AS va, b.value AS vb
          FROM lo a JOIN lo b ON a.market_id = b.market_id AND a.date = b.date AND a.ord < b.ord),
r AS ({_rho_sql("market_id, var_a, var_b", 2)}),
grid AS (SELECT m.market_id, a.var AS var_a, b.var AS var_b FROM (SELECT DISTINCT market_id FROM p) m, vars a, vars b WHERE a.ord < b.ord)
SELECT grid.market_id, grid.var_a, grid.var_b, coalesce(r.n, 0) AS n, r.rho
FROM grid LEFT JOIN r ON grid.market_id = r.market_id AND grid.var_a = r.var_a AND grid.var_b = r.var_b"""

LAG_CORRELATION_SQL = f"""WITH p AS (SELECT *, row_number() OVER (PARTITION BY market_id ORDER BY date) AS t FROM ({MERGED_PRICES_SQL})),
f AS (SELECT l.market_id, l.feature_name, p.t, l.value FROM ({PJ_LONG_SQL}) l JOIN p ON l.market_id = p.market_id AND l.date = p.date WHERE l.value IS NOT NULL),
lags AS (SELECT CAST(unnest(range(-60, 61)) AS INTEGER) AS lag),
pairs AS (SELECT f.market_id, f.feature_name, lags.lag, p.price_standard AS va, f.value AS vb
          FROM f CROSS JOIN lags JOIN p ON p.market_id = f.market_id AND p.t = f.t + lags.lag WHERE p.price_standard IS NOT NULL),
r AS ({_rho_sql("market_id, feature_name, lag", 3)}),
grid AS (SELECT m.market_id, c.feature_name, lags.lag FROM (SELECT DISTINCT market_id FROM p) m, ({fplans.CATALOG_SQL}) c, lags)
SELECT grid.market_id, grid.feature_name, grid.lag, coalesce(r.n, 0) AS n, r.rho
FROM grid LEFT JOIN r ON grid.market_id = r.market_id AND grid.feature_name = r.feature_name AND grid.lag = r.lag"""
