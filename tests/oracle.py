"""Compare a Spark result with a DuckDB statement of the same result."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = ["markets", "market_prices", "indicator_obs", "indicator_catalog", "forecasts", "direction_calls", "news_pages", "crawl_runs", "events"]


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        p = os.path.join(root, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.sql(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def _close(a, b, rel, abs_):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if hasattr(a, "date") and hasattr(b, "date") and type(a) is not type(b):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def rows_of(pdf: pd.DataFrame, columns) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in pdf[list(columns)].itertuples(index=False, name=None)]


def assert_same(spark_df, expected: pd.DataFrame, key, rel=1e-9, abs_=1e-9, columns=None):
    """Same columns, same keys, values equal within tolerance."""
    got = spark_df.toPandas()
    columns = list(columns or spark_df.columns)
    assert list(expected.columns) == list(spark_df.columns) or columns is not None, (list(expected.columns), spark_df.columns)
    g = {tuple(_norm(v) for v in r[: len(key)]): r for r in rows_of(got, [*key, *columns])}
    e = {tuple(_norm(v) for v in r[: len(key)]): r for r in rows_of(expected, [*key, *columns])}
    assert len(g) == len(got), "duplicate keys in Spark result"
    assert len(e) == len(expected), "duplicate keys in expected result"
    missing = set(e) - set(g)
    extra = set(g) - set(e)
    assert not missing and not extra, f"missing {list(missing)[:5]} extra {list(extra)[:5]} ({len(missing)}/{len(extra)})"
    bad = []
    for k, er in e.items():
        gr = g[k]
        for name, a, b in zip([*key, *columns], gr, er):
            if not _close(a, b, rel, abs_):
                bad.append((k, name, a, b))
    assert not bad, f"{len(bad)} differing cells, first: {bad[:5]}"


def assert_same_multiset(spark_df, expected: pd.DataFrame, rel=1e-9, abs_=1e-9):
    """Same rows as a multiset (for results without a key); floats compared after rounding."""
    columns = list(spark_df.columns)
    got = spark_df.toPandas()
    assert len(got) == len(expected), (len(got), len(expected))

    def canon(rows):
        out = []
        for r in rows:
            out.append(tuple(round(v, 6) if isinstance(v, float) else v for v in r))
        return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))

    g, e = canon(rows_of(got, columns)), canon(rows_of(expected, columns))
    for a, b in zip(g, e):
        assert _close(a, b, rel, max(abs_, 1e-6)), (a, b)
