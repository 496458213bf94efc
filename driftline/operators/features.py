"""Leakage-safe time-series features per series: lags, rolling statistics, momentum, labels, EWM.

Every window is ``partitionBy(series key).orderBy(date)`` and all features of one frame are built in
one ``select`` so that they share a single exchange and sort.  Offsets count rows, not days.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftline.functions.numeric import safe_ratio

LAGS = [1, 3, 5, 10, 20, 30]
ROLLS = [5, 10, 20, 30]
RETURNS = [1, 3, 5, 10, 20]
MOMENTA = [3, 5, 10, 20]
MA_CROSSES = [(5, 20), (5, 30), (10, 30)]
UP_RATIOS = [5, 10, 20]

LAG_ROLL_COLUMNS = [f"lag_{k}" for k in LAGS] + [f"roll_mean_{w}" for w in ROLLS] + [f"roll_std_{w}" for w in ROLLS]
DIRECTIONAL_COLUMNS = (
    [f"ret_{n}" for n in RETURNS]
    + [f"mom_{n}" for n in MOMENTA]
    + [f"ma_cross_{s}_{l}" for s, l in MA_CROSSES]
    + [f"up_ratio_{n}" for n in UP_RATIOS]
    + ["accel_5_20", "accel_3_10", "vol_ratio_5_20"]
)
DERIVED_COLUMNS = LAG_ROLL_COLUMNS + DIRECTIONAL_COLUMNS


def derived_feature_columns(x: str = "x", key: Sequence[str] = ("market_id",), date: str = "date") -> list[Column]:
    """The 32 derived feature expressions of ``x``; row t uses only rows before t (or t for lags)."""
    w = Window.partitionBy(*key).orderBy(date)
    v = F.col(x)

    def lag(k: int) -> Column:
        return F.lag(v, k).over(w)

    def trailing(width: int) -> Window:
        return w.rowsBetween(-width, -1)

    def roll_mean(width: int) -> Column:
        fw = trailing(width)
        return F.when(F.count(v).over(fw) == width, F.avg(v).over(fw))

    def roll_std(width: int) -> Column:
        fw = trailing(width)
        return F.when(F.count(v).over(fw) == width, F.stddev_samp(v).over(fw))

    def ret(n: int) -> Column:
        return (safe_ratio(lag(1), lag(1 + n)) - 1) * 100

    cols: dict[str, Column] = {}
    for k in LAGS:
        cols[f"lag_{k}"] = lag(k)
    for width in ROLLS:
        cols[f"roll_mean_{width}"] = roll_mean(width)
    for width in ROLLS:
        cols[f"roll_std_{width}"] = roll_std(width)
    for n in RETURNS:
        cols[f"ret_{n}"] = ret(n)
    for n in MOMENTA:
        cols[f"mom_{n}"] = lag(1) - lag(1 + n)
    for s, l in MA_CROSSES:
        cols[f"ma_cross_{s}_{l}"] = safe_ratio(roll_mean(s), roll_mean(l)) - 1
    up = F.coalesce((lag(1) > lag(2)).cast("double"), F.lit(0.0))
    for n in UP_RATIOS:
        cols[f"up_ratio_{n}"] = up
    cols["accel_5_20"] = ret(5) - ret(20)
    cols["accel_3_10"] = ret(3) - ret(10)
    cols["vol_ratio_5_20"] = safe_ratio(roll_std(5), roll_std(20))
    return [c.alias(name) for name, c in cols.items()]


def price_features(df: DataFrame, x: str = "x", key: Sequence[str] = ("market_id",), date: str = "date") -> DataFrame:
    """Add the 32 derived features of ``x`` to ``df`` (rows ordered by ``date`` within ``key``).

    up_ratio_n averages the daily-up flag [x[j-1] > x[j-2]] over rows t-n+1..t, so the flag is
    materialised by the first select and averaged by the second; both use the same window spec,
    so the plan keeps one exchange.
    """
    w = Window.partitionBy(*key).orderBy(date)
    base = df.select(*df.columns, *derived_feature_columns(x, key, date))
    out = []
    for name in DERIVED_COLUMNS:
        if name.startswith("up_ratio_"):
            n = int(name.rsplit("_", 1)[1])
            fw = w.rowsBetween(-(n - 1), 0)
            out.append(F.when(F.count(F.col(name)).over(fw) == n, F.avg(F.col(name)).over(fw)).alias(name))
        else:
            out.append(F.col(name))
    return base.select(*df.columns, *out)


def direction_labels(df: DataFrame, horizons: Sequence[int], x: str = "x", key: Sequence[str] = ("market_id",), date: str = "date") -> DataFrame:
    """label_h = 1 if x is higher h rows later, 0 if lower, NULL on a tie or without a row t+h."""
    w = Window.partitionBy(*key).orderBy(date)
    labels = []
    for h in horizons:
        fut = F.lead(F.col(x), h).over(w)
        labels.append(F.when(fut > F.col(x), 1).when(fut < F.col(x), 0).cast("int").alias(f"label_{h}"))
    return df.select("*", *labels)


def ewm_alpha(com: float | None = None, span: float | None = None) -> float:
    if (com is None) == (span is None):
        raise ValueError("give exactly one of com and span")
    if com is not None:
        if com < 0:
            raise ValueError("com must be >= 0")
        return 1.0 / (1.0 + com)
    if span < 1:
        raise ValueError("span must be >= 1")
    return 2.0 / (span + 1.0)


def ewm_mean(
    df: DataFrame,
    value: str,
    alpha: float,
    key: Sequence[str] = ("market_id",),
    date: str = "date",
    out: str = "ewm",
) -> DataFrame:
    """Adjusted exponentially weighted mean in row order, skipping NULLs by absolute position.

    ewm_t = Σ q^(t-i)·x_i / Σ q^(t-i) over non-NULL x_i, i ≤ t, q = 1 - alpha.  Rows are cut into
    blocks of B rows with q^B ≈ 1e-20, so within-block powers q^-j never overflow.  Each row sums
    its own block up to itself plus the previous block's total; older blocks weigh below double
    precision.  A row without a value leaves the mean as it was after the last value, however long
    ago that is, so means are computed at values only and carried forward.
    """
    key = list(key)
    w = Window.partitionBy(*key).orderBy(date)
    v = F.col(value)
    if alpha >= 1.0:
        return df.withColumn(out, F.last(v, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    q = 1.0 - alpha
    block_len = max(1, math.ceil(46.0 / -math.log(q)))
    pos = (F.row_number().over(w) - 1).cast("long")
    staged = df.withColumn("_pos", pos).withColumn("_blk", F.floor(F.col("_pos") / block_len).cast("long")).withColumn(
        "_j", (F.col("_pos") % block_len).cast("int")
    )
    grow = F.pow(F.lit(1.0 / q), F.col("_j"))
    bw = Window.partitionBy(*key, "_blk").orderBy("_pos").rowsBetween(Window.unboundedPreceding, 0)
    summed = staged.withColumn("_cn", F.sum(F.when(v.isNotNull(), v * grow)).over(bw)).withColumn(
        "_cd", F.sum(F.when(v.isNotNull(), grow)).over(bw)
    )
    totals = summed.groupBy(*key, "_blk").agg(
        (F.max_by("_cn", "_pos") * (q ** (block_len - 1))).alias("_pn"),
        (F.max_by("_cd", "_pos") * (q ** (block_len - 1))).alias("_pd"),
    ).withColumn("_blk", F.col("_blk") + 1)
    j = summed.join(totals, on=[*key, "_blk"], how="left")
    decay = F.pow(F.lit(q), F.col("_j"))
    num = F.coalesce(F.col("_cn"), F.lit(0.0)) * decay + F.coalesce(F.col("_pn"), F.lit(0.0)) * decay * q
    den = F.coalesce(F.col("_cd"), F.lit(0.0)) * decay + F.coalesce(F.col("_pd"), F.lit(0.0)) * decay * q
    raw = F.when(v.isNotNull(), num / den)
    carried = j.withColumn("_raw", raw).withColumn(
        out, F.last("_raw", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    return carried.drop("_pos", "_blk", "_j", "_cn", "_cd", "_pn", "_pd", "_raw")


def lagged_difference(df: DataFrame, columns: Sequence[str], k: int, key: Sequence[str] = ("market_id",), date: str = "date", prefix: str = "d_") -> DataFrame:
    """m[t] - m[t-k] per column; rows where any difference is NULL are dropped."""
    w = Window.partitionBy(*key).orderBy(date)
    diffs = [(F.col(c) - F.lag(c, k).over(w)).alias(f"{prefix}{c}") for c in columns]
    out = df.select(*key, date, *diffs)
    return out.dropna(subset=[f"{prefix}{c}" for c in columns])


def window_tensor(df: DataFrame, columns: Sequence[str], width: int, key: Sequence[str] = ("market_id",), date: str = "date", kept: Sequence[str] = ()) -> DataFrame:
    """Flattened sliding windows of ``width`` consecutive rows (oldest first, columns in order).

    ``kept`` names columns to take over from each window's last row.
    """
    clean = df.dropna(subset=list(columns))
    w = Window.partitionBy(*key).orderBy(date).rowsBetween(-(width - 1), 0)
    rows = F.collect_list(F.array(*[F.col(c).cast("double") for c in columns])).over(w)
    stacked = clean.select(*key, date, rows.alias("_rows"), *kept)
    return stacked.filter(F.size("_rows") == width).select(*key, date, F.flatten("_rows").alias("values"), *kept)
