"""Zone-free time arithmetic on TIMESTAMP_NTZ columns.

Snapshot times are Seoul wall-clock values without a zone. Truncating them with ``date_trunc``
would pass through the session zone, so the bucket functions here subtract the sub-unit fields
instead, which is exact in every session zone.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Seoul keeps UTC+9 all year (no daylight saving), so UTC and Seoul differ by a fixed 9 hours.
SEOUL_OFFSET_HOURS = 9


def epoch_ntz() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def ntz(value: datetime | str) -> Column:
    """A TIMESTAMP_NTZ literal."""
    text = value.strftime("%Y-%m-%d %H:%M:%S.%f") if isinstance(value, datetime) else str(value)
    return F.expr(f"TIMESTAMP_NTZ '{text}'")


def date_lit(value: date | str) -> Column:
    text = value.isoformat() if isinstance(value, date) else str(value)
    return F.expr(f"DATE '{text}'")


def hours(n: int | Column) -> Column:
    return F.make_dt_interval(F.lit(0), n if isinstance(n, Column) else F.lit(n))


def seconds_with_fraction(ts: Column) -> Column:
    return F.date_part(F.lit("SECOND"), ts)


def hour_start(ts: Column) -> Column:
    """The start of the clock hour holding ``ts``."""
    return ts - F.make_dt_interval(F.lit(0), F.lit(0), F.minute(ts), seconds_with_fraction(ts))


def minute_start(ts: Column) -> Column:
    return ts - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds_with_fraction(ts))


def utc_to_seoul(ts: Column) -> Column:
    return ts + hours(SEOUL_OFFSET_HOURS)


def instant_to_utc(ts: Column) -> Column:
    """A zoned instant (TIMESTAMP) as the zone-less UTC wall clock, independent of the session zone."""
    micros = F.unix_micros(ts).cast("decimal(20,0)")
    return epoch_ntz() + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), (micros / F.lit(1_000_000)).cast("decimal(18,6)"))


def iso_instant_to_utc(text: Column) -> Column:
    """ISO-8601 instant text such as ``2025-01-10T09:00:01Z`` as its UTC wall clock; NULL if unparseable."""
    return instant_to_utc(F.try_to_timestamp(text))


STAMP_PATTERN = r"(\d{4})-(\d{2})-(\d{2})_(\d{2})-(\d{2})-(\d{2})"


def stamp_from_name(name: Column) -> Column:
    """The first ``yyyy-MM-dd_HH-mm-ss`` stamp in a file name as a wall-clock time; NULL if absent or invalid."""
    part = [F.regexp_extract(name, STAMP_PATTERN, i) for i in range(1, 7)]
    return F.when(
        name.rlike(STAMP_PATTERN) & (part[5] < "60"),  # a time has no second 60
        F.try_make_timestamp_ntz(*[p.cast("int") for p in part[:5]], part[5].cast("decimal(8,6)")),
    )


def slot_start(slot_date: Column, slot_hour: Column) -> Column:
    """Start of a slot folder in Seoul wall-clock time (hour 0 for daily slots)."""
    return slot_date.cast("timestamp_ntz") + hours(F.coalesce(slot_hour, F.lit(0)))
