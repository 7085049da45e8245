"""Wall-clock timestamp arithmetic that is independent of the session time zone.

``timestamp_diff`` and ``date_trunc`` are deliberately avoided: both convert through the session time
zone, which shifts timestamps in a daylight saving gap. Arithmetic on microseconds is unaffected,
and is several times faster because it allocates no date objects.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from farelane.functions.values import ColumnOrName, as_column

_MINUTE_MICROS = 60_000_000
_HOUR_MICROS = 60 * _MINUTE_MICROS
_DAY_MICROS = 24 * _HOUR_MICROS

_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?"

# Accepted timestamp formats. Files also allow surrounding spaces, date-only values and a T separator.
FILE_TIME_PATTERN = rf"\A *{_DATE}([ T]{_TIME})? *\z"
MESSAGE_TIME_PATTERN = rf"\A{_DATE} {_TIME}\z"


def is_blank(text: ColumnOrName) -> Column:
    """Return true if the string is null, empty or contains only spaces."""
    return F.coalesce(F.trim(as_column(text)) == "", F.lit(True))


def try_to_datetime(text: ColumnOrName, pattern: str = FILE_TIME_PATTERN) -> Column:
    """Parse a string as ``timestamp_ntz``; return null unless it matches ``pattern`` and the date is valid."""
    text = as_column(text)
    return F.when(text.rlike(pattern), text.try_cast("timestamp_ntz"))


def to_datetime(text: ColumnOrName) -> Column:
    """Parse a string as ``timestamp_ntz``. Blank input returns null; malformed input fails the job."""
    error_message = F.concat(F.lit("Malformed time: "), as_column(text))
    return F.coalesce(
        try_to_datetime(text), F.when(~is_blank(text), F.raise_error(error_message))
    )


def epoch_micros(timestamp: ColumnOrName) -> Column:
    """Return wall-clock microseconds since 1970-01-01 00:00:00."""
    # When passed a format, to_timestamp_ltz reinterprets a timestamp_ntz as UTC and ignores the format.
    # Spark does not guarantee this behaviour, so the package pins the Spark minor version.
    return F.unix_micros(
        F.to_timestamp_ltz(as_column(timestamp).cast("timestamp_ntz"), F.lit("y"))
    )


def time_from_micros(micros: Column) -> Column:
    """Convert the output of :func:`epoch_micros` back to a wall-clock timestamp."""
    return (
        F.expr("TIMESTAMP_NTZ '1970-01-01'")
        + F.expr("INTERVAL '0.000001' SECOND") * micros
    )


def wall_clock(instant: ColumnOrName, zone: str = "UTC") -> Column:
    """Convert an instant to local time in ``zone``. A plain cast would use the session time zone."""
    return F.convert_timezone(
        F.lit("UTC"), F.lit(zone), time_from_micros(F.unix_micros(as_column(instant)))
    )


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed wall-clock seconds from ``start`` to ``end``, with microsecond precision."""
    return (epoch_micros(end) - epoch_micros(start)) / 1e6


def date_of(timestamp: ColumnOrName) -> Column:
    """Return the calendar date of a timestamp."""
    micros = epoch_micros(timestamp)
    midnight_micros = micros - F.pmod(micros, F.lit(_DAY_MICROS))
    return F.date_from_unix_date(
        F.call_function("div", midnight_micros, F.lit(_DAY_MICROS)).cast("int")
    )


def hour_of(timestamp: ColumnOrName) -> Column:
    """Return the hour of the day, from 0 to 23."""
    return F.call_function(
        "div", F.pmod(epoch_micros(timestamp), F.lit(_DAY_MICROS)), F.lit(_HOUR_MICROS)
    ).cast("int")


def minute_of_day(timestamp: ColumnOrName) -> Column:
    """Return the whole minutes since midnight, from 0 to 1439."""
    return F.call_function(
        "div",
        F.pmod(epoch_micros(timestamp), F.lit(_DAY_MICROS)),
        F.lit(_MINUTE_MICROS),
    ).cast("int")


def weekday_of(timestamp: ColumnOrName) -> Column:
    """Return the day of the week, from 0 (Monday) to 6 (Sunday)."""
    return F.weekday(date_of(timestamp))


def month_of(timestamp: ColumnOrName) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(date_of(timestamp), "month")


def week_of(timestamp: ColumnOrName) -> Column:
    """Return the Monday of the timestamp's week."""
    return F.trunc(date_of(timestamp), "week")


def hour_start(date: ColumnOrName, hour: ColumnOrName) -> Column:
    """Return the wall-clock timestamp for the start of ``hour`` on ``date``."""
    return as_column(date).cast("timestamp_ntz") + F.make_dt_interval(
        hours=as_column(hour)
    )
