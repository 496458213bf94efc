"""Filling gaps in time: linear interpolation in calendar days, daily calendars, mixed frequencies.

Windows are partitioned by the series key, so each series is filled by one task.  A series is one
market's daily history, so its length is bounded by the calendar span, not by the data volume.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftline.functions.numeric import round_to_five
from driftline.schema import MEASURES, PRICE_COLUMNS

#: Stands for an unknown date; it is before all others.
NO_DAY = -(2**31)


def interpolated(value: str, date: str, key: Sequence[str]) -> Column:
    """Linear interpolation in calendar days between the nearest known values of ``value``.

    Known values stay; NULLs before the first known value stay NULL; NULLs after the last known
    value take that value.
    """
    # Both neighbours come from growing frames (unbounded preceding to current row), which Spark
    # evaluates incrementally; the next known value is the last one in descending date order.
    # A frame reaching to unbounded following would be re-scanned for every row.
    before = Window.partitionBy(*key).orderBy(F.col(date).asc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = Window.partitionBy(*key).orderBy(F.col(date).desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    v = F.col(value)
    known = F.when(v.isNotNull(), F.struct(F.col(date).alias("d"), v.alias("v")))
    prev = F.last(known, ignorenulls=True).over(before)
    nxt = F.last(known, ignorenulls=True).over(after)
    span = F.datediff(nxt["d"], prev["d"])
    step = F.datediff(F.col(date), prev["d"])
    return (
        F.when(v.isNotNull(), v)
        .when(prev.isNull(), F.lit(None).cast("double"))
        .when(nxt.isNull(), prev["v"])
        .otherwise(prev["v"] + (nxt["v"] - prev["v"]) * step / span)
    )


def interpolate_time(df: DataFrame, columns: Sequence[str], key: Sequence[str] = ("market_id",), date: str = "date") -> DataFrame:
    """Fill NULLs of ``columns`` per series by time interpolation over the series' own dates."""
    other = [c for c in df.columns if c not in columns]
    return df.select(*other, *[interpolated(c, date, key).alias(c) for c in columns]).select(*df.columns)


def daily_calendar(df: DataFrame, key: Sequence[str] = ("market_id",), date: str = "date") -> DataFrame:
    """Expand each series to every calendar day from its first to its last date.

    Each row is exploded over the days up to the next row's date, so no join against a generated
    calendar is needed: one window pass and a generator, keeping the series partitioning.
    ``filled`` is true on added days; their other columns are NULL.
    """
    w = Window.partitionBy(*key).orderBy(date)
    nxt = F.lead(date).over(w)
    last_day = F.coalesce(F.date_sub(nxt, 1), F.col(date))
    values = [c for c in df.columns if c not in (*key, date)]
    bounded = df.select(*key, date, *values, last_day.alias("_last_day"))
    spread = bounded.select(
        *key, date, *values, F.explode(F.sequence(F.col(date), F.col("_last_day"))).alias("_day")
    )
    added = F.col("_day") != F.col(date)
    return spread.select(
        *key,
        F.col("_day").alias(date),
        *[F.when(added, F.lit(None)).otherwise(F.col(c)).cast(df.schema[c].dataType).alias(c) for c in values],
        added.alias("filled"),
    )


def gap_fill(prices: DataFrame, measures: Sequence[str] = MEASURES, round_prices: Sequence[str] = PRICE_COLUMNS) -> DataFrame:
    """Daily calendar per market, measures interpolated in time, prices rounded to multiples of five."""
    cal = daily_calendar(prices.select("market_id", "date", *measures))
    filled = interpolate_time(cal, measures)
    return filled.select(
        "market_id",
        "date",
        *[(round_to_five(m) if m in round_prices else F.col(m)).alias(m) for m in measures],
        "filled",
    )


def day_numbers(dates: pa.ChunkedArray) -> np.ndarray:
    """Dates as days since 1970; unknown ones come first, as ``NO_DAY``."""
    return dates.cast(pa.int32()).fill_null(NO_DAY).to_numpy().astype(np.int64)


def value_on_days(series: np.ndarray, dates: np.ndarray, values: np.ndarray, days: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Interpolated value of every series (numbered from 0) on every one of ``days``, and whether there is one.

    The rule is that of :func:`interpolated`; of several values on a date the largest counts.
    """
    order = np.lexsort((values, dates, series))
    series, dates, values = series[order], dates[order], values[order]
    bounds = np.searchsorted(series, np.arange(series.max() + 2 if len(series) else 1))
    out, found = np.zeros((len(bounds) - 1, len(days))), np.zeros((len(bounds) - 1, len(days)), bool)
    for i, (start, end) in enumerate(zip(bounds, bounds[1:])):
        d, v = dates[start:end], values[start:end]
        before, after = np.searchsorted(d, days, "right") - 1, np.searchsorted(d, days, "left")
        low, high = np.maximum(before, 0), np.minimum(after, len(d) - 1)
        between = (d[low] < days) & (after < len(d)) & (before >= 0)
        span = np.where(between, d[high] - d[low], 1)
        # The largest value of the next date is the last one there.
        high = np.searchsorted(d, d[high], "right") - 1
        out[i] = np.where(between, v[low] + (v[high] - v[low]) * (days - d[low]) / span, v[low])
        found[i] = (before >= 0) & ~(between & (d[low] == NO_DAY))
    return out, found


def align_on_dates(
    series: DataFrame,
    target_dates: DataFrame,
    key: Sequence[str] = ("market_id",),
    name: str = "feature_name",
    obs_date: str = "obs_date",
    date: str = "date",
) -> DataFrame:
    """Place each (key, name) series on the key's target dates by time interpolation.

    Interpolation runs between the series' own observation dates, so observations between target
    dates still shape the values; only target dates are returned.  Only names with at least one
    known value for the key are placed.  Dates and observations are shuffled once; rows for every
    date and name come into being where they are returned.
    """
    key = list(key)
    targets = target_dates.select(*key, date).dropna(subset=key)
    known = series.filter(F.col("value").isNotNull()).select(*key, name, F.col(obs_date).alias(date), F.col("value").cast("double").alias("value"))
    schema = targets.join(known.select(name, "value"), how="cross").select(*key, date, name, "value").schema

    def placed(own: pa.Table, observed: pa.Table) -> pa.Table:
        days = np.unique(day_numbers(own.column(date)))
        names = observed.column(name).combine_chunks().dictionary_encode()
        values, found = value_on_days(names.indices.to_numpy(), day_numbers(observed.column(date)), observed.column("value").to_numpy(), days)
        every = len(names.dictionary)
        first = pa.array(np.zeros(len(days) * every, np.int64))
        dates = pa.array(np.tile(days, every), pa.int32(), mask=np.tile(days == NO_DAY, every)).cast(pa.date32())
        columns = [own.column(k).take(first) if every and len(days) else own.column(k).slice(0, 0) for k in key]
        labels = names.dictionary.take(pa.array(np.repeat(np.arange(every), len(days))))
        return pa.table([*columns, dates, labels, pa.array(values.ravel(), mask=~found.ravel())], names=[*key, date, name, "value"])

    return targets.groupBy(*key).cogroup(known.groupBy(*key)).applyInArrow(placed, schema)
