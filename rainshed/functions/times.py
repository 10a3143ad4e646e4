"""Date and time expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    extract,
    floor,
    lit,
    make_dt_interval,
    regexp_replace,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    translate,
    unix_micros,
    unix_seconds,
    when,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000

_DATE_AND_TIME = r"\A\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?"
_WITHOUT_ZONE = _DATE_AND_TIME + r"\z"
_WITH_ZONE = _DATE_AND_TIME + r"(?:Z|[+-]\d\d:\d\d)\z"
_STAMP = r"\A(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d(?:\.\d+)?)Z\z"


def parse_instant(text: Column) -> Column:
    """Parse a timestamp with "Z", an offset or no zone (assumed UTC). Anything else is null."""
    zoned = when(text.rlike(_WITH_ZONE), text)
    return zoned.when(text.rlike(_WITHOUT_ZONE), concat(text, lit("Z"))).try_cast(
        "timestamp"
    )


def parse_wall_clock(text: Column) -> Column:
    """Parse a timestamp without a time zone as ``timestamp_ntz``. Anything else is null."""
    return when(text.rlike(_WITHOUT_ZONE), text).try_cast("timestamp_ntz")


def timestamp_literal(micros: int | None) -> Column:
    """Build a timestamp literal from epoch microseconds.

    Timestamps are collected from Spark as ``unix_micros`` to avoid time zone conversion.
    """
    return timestamp_micros(lit(micros).cast("bigint"))


def whole_seconds(local_ts: Column) -> Column:
    """Truncate a local timestamp to seconds. ``date_trunc`` would use the session time zone."""
    zero = lit(0)
    fraction = extract(lit("SECOND"), local_ts) % 1
    return local_ts - make_dt_interval(zero, zero, zero, fraction)


def period_number(ts: Column, seconds: int) -> Column:
    """Return the index, counted from the epoch, of the fixed-length period containing ``ts``."""
    return floor(unix_seconds(ts) / seconds)


def period_start(ts: Column, seconds: int) -> Column:
    """Return the start of the fixed-length period containing ``ts``."""
    return timestamp_seconds(period_number(ts, seconds) * seconds)


def utc_date(ts: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_number(ts, DAY).cast("int"))


def micros_between(start: Column, end: Column) -> Column:
    """Return elapsed microseconds. Subtracting timestamps would be affected by daylight saving."""
    return unix_micros(end) - unix_micros(start)


def format_precise_stamp(ts: Column) -> Column:
    """Format a timestamp in UTC, like 20260118T043000Z, including any fractional seconds."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    utc_ts = timestamp_add("MICROSECOND", unix_micros(ts), epoch)
    return concat(translate(utc_ts.cast("string"), " -:", "T"), lit("Z"))


def run_stamp(ts: Column) -> Column:
    """Format a timestamp in UTC, truncated to seconds, like 20260118T043000Z.

    The resulting strings sort chronologically.
    """
    return format_precise_stamp(timestamp_seconds(unix_seconds(ts)))


def parse_stamp(stamp: Column) -> Column:
    """Parse the output of ``format_precise_stamp`` or ``run_stamp`` into a timestamp."""
    return parse_instant(regexp_replace(stamp, _STAMP, "$1-$2-$3T$4:$5:$6Z"))
