"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and run on the executors.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_HUNDREDTH_DAY = 864_000_000
_MICROS_PER_SECOND = 1_000_000


def clock(as_of: datetime) -> Column:
    """The reporting clock as a TIMESTAMP_NTZ literal (independent of the session zone)."""
    return F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def days_before(as_of: datetime, days: int) -> Column:
    """`as_of` minus a whole number of days, keeping the time of day."""
    return clock(as_of - timedelta(days=days))


def midnight_days_before(as_of: datetime, days: int) -> Column:
    """Midnight of `as_of`'s date minus a whole number of days."""
    day = datetime(as_of.year, as_of.month, as_of.day) - timedelta(days=days)
    return clock(day)


def date_text(ts: Column) -> Column:
    """A timestamp as MM/dd/yy text."""
    return F.date_format(ts, "MM/dd/yy")


def clock_time_text(ts: Column) -> Column:
    """The report's time text: 12-hour hour, month number, seconds, AM/PM.

    The source report formats with a pattern whose middle field is the month,
    not the minutes (15:47:08 in March prints as 03:03:08 PM); the report keeps it.
    """
    half = F.when(F.hour(ts) < 12, "AM").otherwise("PM")
    text = F.format_string("%02d:%02d:%02d %s", (F.hour(ts) + 11) % 12 + 1, F.month(ts), F.second(ts), half)
    return F.when(ts.isNotNull(), text)


def elapsed_micros(start: Column, end: Column) -> Column:
    """Microseconds from `start` to `end`, whatever clock changes the session's zone has."""
    seconds = (end - start).cast("interval second").cast("decimal(20,6)")
    return (seconds * F.lit(_MICROS_PER_SECOND)).cast("long")


def elapsed_seconds(start: Column, end: Column) -> Column:
    """Seconds from `start` to `end` as a double, microseconds included."""
    return elapsed_micros(start, end) / F.lit(float(_MICROS_PER_SECOND))


def age_in_days(ts: Column, as_of: datetime) -> Column:
    """Days from `ts` to the clock, rounded to two places with halves away from zero.

    Computed on whole microseconds, so a time exactly half a hundredth of a day
    away rounds the same way on every engine.
    """
    us = elapsed_micros(ts, clock(as_of))
    hundredths = F.signum(us).cast("long") * F.floor(
        (F.abs(us) + F.lit(_MICROS_PER_HUNDREDTH_DAY // 2)) / F.lit(_MICROS_PER_HUNDREDTH_DAY)
    )
    return (hundredths.cast("decimal(12,0)") * F.lit(Decimal("0.01"))).cast("decimal(12,2)")


def is_live_task(started: str = "started_date", completed: str = "completed_date",
                 cancelled: str = "cancelled_date") -> Column:
    """A task that has started and is neither completed nor cancelled."""
    return F.col(started).isNotNull() & F.col(completed).isNull() & F.col(cancelled).isNull()


def is_move_task(move_work_types, end_location: str = "end_location",
                 work_type_id: str = "work_type_id") -> Column:
    """A task that moves stock: it names an end location or has a move work type."""
    return F.col(end_location).isNotNull() | F.col(work_type_id).isin(list(move_work_types))


def all_equal(cols, value) -> Column:
    """For filters: every column equals `value`. A filter drops rows where one is NULL."""
    out = F.lit(True)
    for c in cols:
        out = out & (F.col(c) == F.lit(value))
    return out


def yes_no(cond: Column) -> Column:
    """`Yes` when the condition holds, `No` when it fails or is NULL."""
    return F.when(cond, F.lit("Yes")).otherwise(F.lit("No"))
