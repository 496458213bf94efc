"""Spearman correlations between many variables of a series.

A task ranks one series at a time, whose length is bounded by the calendar.  Pairs of values exist
only there: they would be hundreds of times the input.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from driftline.operators.fill import day_numbers

#: Pair of variables, shift between them, number of paired values and their correlation.
Correlation = tuple[str, str, int, int, float | None]


def order_codes(values: np.ndarray) -> np.ndarray:
    """Place of each value among the distinct ones, from 0; NaN is the largest."""
    return np.unique(values, return_inverse=True)[1]


def average_ranks(codes: np.ndarray) -> np.ndarray:
    """Ranks from 1; equal codes share the average of their places."""
    counts = np.bincount(codes)
    return (np.cumsum(counts) - (counts - 1) / 2)[codes]


def spearman(a: np.ndarray, b: np.ndarray, least: int) -> float | None:
    """Pearson correlation of the ranks of two lists of codes; None under ``least`` pairs or for a constant side."""
    if len(a) < least:
        return None
    middle = (len(a) + 1) / 2
    x, y = average_ranks(a) - middle, average_ranks(b) - middle
    spread = float(x @ x) * float(y @ y)
    return float(x @ y) / spread**0.5 if spread > 0 else None


class Series:
    """Variables of one series, each with the positions and order codes of its values."""

    def __init__(self, rows: pa.Table, observed: pa.Table, measures: Sequence[str]) -> None:
        dates = day_numbers(rows.column("date"))
        order = np.argsort(dates, kind="stable")
        dates, self.length = dates[order], len(dates)
        self.places: dict[str, np.ndarray] = {}
        self.codes: dict[str, np.ndarray] = {}
        for name in measures:
            column = rows.column(name).take(pa.array(order))
            self._add(name, np.flatnonzero(column.is_valid().to_numpy()), column.drop_null().to_numpy())
        names = observed.column("feature_name").combine_chunks().dictionary_encode()
        day, value = day_numbers(observed.column("date")), observed.column("value").to_numpy()
        at = np.searchsorted(dates, day)
        on_row = (at < self.length) & (dates[np.minimum(at, self.length - 1)] == day) if self.length else np.zeros(len(day), bool)
        for i, name in enumerate(names.dictionary.to_pylist()):
            mine = np.flatnonzero(on_row & (names.indices.to_numpy() == i))
            mine = mine[np.argsort(at[mine])]
            self._add(name, at[mine], value[mine])

    def _add(self, name: str, places: np.ndarray, values: np.ndarray) -> None:
        self.places[name], self.codes[name] = places, order_codes(values)

    def spread(self, name: str, margin: int = 0) -> np.ndarray:
        """Codes by position, with ``margin`` places more at both ends; -1 where there is no value."""
        out = np.full(self.length + 2 * margin, -1)
        if name in self.places:
            out[self.places[name] + margin] = self.codes[name]
        return out


def all_pairs(series: Series, names: Sequence[str], least: int = 2) -> Iterator[Correlation]:
    """Correlation of every pair of ``names``, the earlier name first."""
    wide = {name: series.spread(name) for name in names}
    for i, a in enumerate(names):
        places, codes = series.places.get(a, np.zeros(0, int)), series.codes.get(a, np.zeros(0, int))
        for b in names[i + 1 :]:
            other = wide[b][places]
            both = other >= 0
            yield a, b, 0, int(both.sum()), spearman(codes[both], other[both], least)


def shifted(series: Series, value: str, names: Sequence[str], most: int, least: int = 3) -> Iterator[Correlation]:
    """Correlation of ``value`` with each of ``names`` as it was up to ``most`` rows before or after."""
    wide = series.spread(value, most)
    for name in names:
        places, codes = series.places.get(name, np.zeros(0, int)), series.codes.get(name, np.zeros(0, int))
        for lag in range(-most, most + 1):
            other = wide[places + lag + most]
            both = other >= 0
            yield value, name, lag, int(both.sum()), spearman(other[both], codes[both], least)


def correlate(rows: DataFrame, observed: DataFrame, measures: Sequence[str], pairs: Callable[[Series], Iterable[Correlation]]) -> DataFrame:
    """``pairs`` of every market: market_id, var_a, var_b, lag, n and rho.

    ``rows`` has a row for each market and date with its ``measures``; ``observed`` has other
    variables (market_id, feature_name, date, value), which count on the dates of ``rows``.
    """
    schema = pa.schema([("market_id", pa.int64()), ("var_a", pa.string()), ("var_b", pa.string()), ("lag", pa.int32()), ("n", pa.int64()), ("rho", pa.float64())])

    def of_market(own: pa.Table, other: pa.Table) -> pa.Table:
        if not len(own):
            return schema.empty_table()
        found = list(zip(*pairs(Series(own, other, measures))))
        market = pa.array([own.column("market_id")[0].as_py()] * (len(found[0]) if found else 0), pa.int64())
        return pa.Table.from_arrays([market, *(pa.array(c, f.type) for c, f in zip(found or [[]] * 5, list(schema)[1:]))], schema=schema)

    kept = rows.select("market_id", "date", *measures)
    known = observed.select("market_id", "feature_name", "date", "value").where("market_id IS NOT NULL AND date IS NOT NULL AND value IS NOT NULL")
    return kept.groupBy("market_id").cogroup(known.groupBy("market_id")).applyInArrow(of_market, "market_id bigint, var_a string, var_b string, lag int, n bigint, rho double")
