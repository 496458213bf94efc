"""Building blocks for the DuckDB statements that state what the queries return.

The statements are plain SQL text over views named like the landed tables; they serve as an
independent statement of each query's result in the tests.
"""

from __future__ import annotations

from collections.abc import Sequence

from driftline.schema import MEASURES


def each(fmt: str, names: Sequence[str] = MEASURES, sep: str = ",\n  ") -> str:
    """Format ``fmt`` once per name (``{m}`` is the name) and join the results."""
    return sep.join(fmt.format(m=m) for m in names)


def interpolation_sql(source: str, key: Sequence[str], date: str, columns: Sequence[str], keep: Sequence[str] = ()) -> str:
    """SELECT that fills ``columns`` of ``source`` by time interpolation per ``key`` ordered by ``date``."""
    part = ", ".join(key)
    w_before = f"(PARTITION BY {part} ORDER BY {date} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    w_after = f"(PARTITION BY {part} ORDER BY {date} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)"
    inner = each(
        f"last_value(CASE WHEN {{m}} IS NOT NULL THEN {date} END IGNORE NULLS) OVER {w_before} AS {{m}}__pd,\n  "
        f"last_value({{m}} IGNORE NULLS) OVER {w_before} AS {{m}}__pv,\n  "
        f"first_value(CASE WHEN {{m}} IS NOT NULL THEN {date} END IGNORE NULLS) OVER {w_after} AS {{m}}__nd,\n  "
        f"first_value({{m}} IGNORE NULLS) OVER {w_after} AS {{m}}__nv",
        columns,
    )
    outer = each(
        f"CASE WHEN {{m}} IS NOT NULL THEN {{m}} WHEN {{m}}__pv IS NULL THEN NULL WHEN {{m}}__nv IS NULL THEN {{m}}__pv "
        f"ELSE {{m}}__pv + ({{m}}__nv - {{m}}__pv) * date_diff('day', {{m}}__pd, {date}) / date_diff('day', {{m}}__pd, {{m}}__nd) END AS {{m}}",
        columns,
    )
    passthrough = ", ".join([*key, date, *keep])
    return f"SELECT {passthrough},\n  {outer}\nFROM (SELECT *,\n  {inner}\nFROM ({source}))"
