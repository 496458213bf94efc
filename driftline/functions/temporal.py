"""Date and time column expressions (time-zone independent)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from driftline.functions.numeric import col_of

_MICROS_PER_DAY = 86_400_000_000


def ntz_micros(c) -> Column:
    """Microseconds since 1970-01-01 of a TIMESTAMP_NTZ, with no session time zone involved."""
    ts = col_of(c)
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long")
    seconds = F.date_part(F.lit("SECOND"), ts)
    return (
        days * _MICROS_PER_DAY
        + F.hour(ts).cast("long") * 3_600_000_000
        + F.minute(ts).cast("long") * 60_000_000
        + (seconds * 1_000_000).cast("long")
    )


def day_number(c) -> Column:
    """Days since 1970-01-01 of a DATE."""
    return F.datediff(col_of(c), F.lit("1970-01-01").cast("date"))
