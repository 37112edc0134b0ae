"""Time parsing and arithmetic columns.

Raw times arrive as text in several shapes.  Spark's own cast accepts far more
than an ISO instant (``'2024'``, ``'12:30:00'`` as a time today), so every
parse first checks the text's shape with an anchored pattern and only then
casts.  All arithmetic is on elapsed microseconds, so results never depend on
daylight-saving rules.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortlake.functions.text import col_of, not_blank, trim_ws

# Exactly 13 ASCII digits: epoch milliseconds.
EPOCH_MILLIS = r"\A[0-9]{13}\z"
# Exactly 10 ASCII digits: epoch seconds (not accepted by the silver parse).
EPOCH_SECONDS = r"\A[0-9]{10}\z"
# ISO date, optional space/T time with optional fraction, optional Z or +-HH:MM offset.
ISO_INSTANT = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?"
    r"(Z|[+-][0-9]{2}:[0-9]{2})?\z"
)
# ISO date and time (the time part required), optional fraction and offset.
ISO_DATETIME = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?"
    r"(Z|[+-][0-9]{2}:[0-9]{2})?\z"
)
ISO_DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# US date M/D/YYYY, optionally followed by a space and H:MM or H:MM:SS.
US_DATETIME = r"\A[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}( [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?)?\z"
US_DATE = r"\A[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
# Plain decimal number with an optional sign.
PLAIN_DECIMAL = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def is_epoch_millis(c: Column | str) -> Column:
    return col_of(c).rlike(EPOCH_MILLIS)


def iso_instant(c: Column | str) -> Column:
    """ISO text to a UTC timestamp; NULL for any other shape or an impossible date."""
    c = col_of(c)
    return F.when(c.rlike(ISO_INSTANT), c.try_cast("timestamp"))


def parse_event_time(c: Column | str) -> Column:
    """Silver event time: 13-digit epoch milliseconds, else an ISO instant, else NULL."""
    c = col_of(c)
    return F.when(is_epoch_millis(c), F.timestamp_millis(c.cast("long"))).otherwise(
        iso_instant(c)
    )


def us_datetime(c: Column | str) -> Column:
    """Trimmed M/D/YYYY[ H:MM[:SS]] text as a UTC timestamp; NULL when it is not a real date."""
    t = trim_ws(c)
    return F.when(
        t.rlike(US_DATETIME),
        F.coalesce(
            F.try_to_timestamp(t, F.lit("M/d/yyyy H:mm:ss")),
            F.try_to_timestamp(t, F.lit("M/d/yyyy H:mm")),
            F.try_to_timestamp(t, F.lit("M/d/yyyy")),
        ),
    )


def parse_event_time_lenient(c: Column | str) -> Column:
    """The silver event parse, falling back to US dates."""
    return F.coalesce(parse_event_time(c), us_datetime(c))


def strict_timestamp(c: Column | str, what: str) -> Column:
    """ISO date-time text as a UTC timestamp; NULL stays NULL, malformed text fails the job."""
    c = col_of(c)
    parsed = F.when(c.rlike(ISO_DATETIME), c.try_cast("timestamp"))
    return F.when(
        c.isNotNull(),
        F.coalesce(parsed, F.raise_error(F.concat(F.lit(f"malformed {what}: "), c))),
    ).cast("timestamp")


def strict_date(c: Column | str, what: str) -> Column:
    """YYYY-MM-DD text as a date; NULL stays NULL, malformed text fails the job."""
    c = col_of(c)
    parsed = F.when(c.rlike(ISO_DATE), c.try_cast("date"))
    return F.when(
        c.isNotNull(),
        F.coalesce(parsed, F.raise_error(F.concat(F.lit(f"malformed {what}: "), c))),
    ).cast("date")


def strict_amount(c: Column | str, what: str = "amount") -> Column:
    """Plain decimal text as decimal(38,9); NULL stays NULL, malformed text fails the job."""
    c = col_of(c)
    parsed = F.when(c.rlike(PLAIN_DECIMAL), c.try_cast("decimal(38,9)"))
    return F.when(
        c.isNotNull(),
        F.coalesce(parsed, F.raise_error(F.concat(F.lit(f"malformed {what}: "), c))),
    ).cast("decimal(38,9)")


def us_date_or_null(c: Column | str) -> Column:
    """Blank is NULL; else the trimmed text as M/D/YYYY, NULL when it does not fit or is no real date."""
    t = trim_ws(c)
    return F.when(not_blank(c) & t.rlike(US_DATE), F.try_to_date(t, "M/d/yyyy"))


def week_start(d: Column | str) -> Column:
    """00:00 UTC of the Sunday on or before date ``d``, as a timestamp."""
    d = col_of(d)
    return F.date_sub(d, F.dayofweek(d) - 1).cast("timestamp")


def micros_lit(micros: int) -> Column:
    """A timestamp literal from epoch microseconds (independent of any zone)."""
    return F.timestamp_micros(F.lit(micros))


def plus_hours(ts: Column | str, hours: int) -> Column:
    return F.timestamp_micros(F.unix_micros(col_of(ts)) + F.lit(hours * MICROS_PER_HOUR))


def whole_hours(end: Column | str, start: Column | str) -> Column:
    """Elapsed whole hours from start to end, truncated toward zero."""
    return elapsed_div(end, start, MICROS_PER_HOUR)


def whole_days(end: Column | str, start: Column | str) -> Column:
    """Elapsed whole 24-hour days from start to end, truncated toward zero."""
    return elapsed_div(end, start, MICROS_PER_DAY)


def whole_seconds(end: Column | str, start: Column | str) -> Column:
    """Elapsed whole seconds from start to end, truncated toward zero."""
    return elapsed_div(end, start, 1_000_000)


def elapsed_div(end: Column | str, start: Column | str, unit_micros: int) -> Column:
    """Elapsed microseconds divided by a unit, truncated toward zero (Spark's ``div``)."""
    delta = F.unix_micros(col_of(end)) - F.unix_micros(col_of(start))
    return F.call_function("div", delta, F.lit(unit_micros).cast("long"))
