"""Date and time expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_LOCAL_TIME = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})$"


def local_invoice_time(text: Column) -> Column:
    """``M/D/YYYY H:MM`` local time as TIMESTAMP_NTZ, NULL when it is not a valid time.

    Built from the parts, so the result never depends on the session time zone."""
    part = [F.regexp_extract(text, _LOCAL_TIME, i).cast("int") for i in range(1, 6)]
    built = F.try_make_timestamp_ntz(part[2], part[0], part[1], part[3], part[4], F.lit(0))
    return F.when(text.rlike(_LOCAL_TIME), built)


def day_gap(start: Column, end: Column) -> Column:
    """Whole days from ``start`` to ``end`` (negative when ``end`` is earlier)."""
    return F.datediff(end, start)


def truncating_div(numerator: Column, divisor: int) -> Column:
    """Integer division truncating toward zero, like SQL ``div`` (e.g. days to 30-day months)."""
    d = F.lit(divisor)
    return ((numerator - numerator % d) / d).cast("int")
