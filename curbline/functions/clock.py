"""Timestamp functions that are independent of the session time zone.

Spark's casts and field extractors use the session time zone, so this module never applies them to
an instant. A *wall clock* value is a timestamp whose UTC fields represent the local date and time.
"""

from datetime import UTC, datetime, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_ZONE = "America/Montreal"
MICROS_PER_SECOND = 1_000_000

_SECONDS_PER_DAY = 86_400
_TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"


def parse_local_datetime(text: str, zone: str = LOCAL_ZONE) -> datetime:
    """Parse an ISO datetime from a config value, assuming `zone` if it has no UTC offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=ZoneInfo(zone))


def micros_to_datetime(micros: int) -> datetime:
    return datetime.fromtimestamp(0, UTC) + timedelta(microseconds=micros)


def within_micros(timestamp: Column, start_micros: int, end_micros: int) -> Column:
    """Build an inclusive range filter from epoch microseconds that supports predicate pushdown."""
    return timestamp.between(
        F.timestamp_micros(F.lit(start_micros)), F.timestamp_micros(F.lit(end_micros))
    )


def utc_day(instant: Column | str) -> Column:
    """Return the number of whole days since the Unix epoch."""
    return F.floor(F.unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")


def utc_day_range(start: datetime, end: datetime) -> range:
    """Return the `utc_day` values from `start` to `end`, inclusive."""
    start_day, end_day = (
        int(dt.timestamp() // _SECONDS_PER_DAY) for dt in (start, end)
    )
    return range(start_day, end_day + 1)


def parse_time(text: Column) -> Column:
    """Parse `yyyy-MM-dd HH:mm:ss[.ffffff]` as a UTC or wall clock timestamp.

    The separator may be a space or `T`. Returns null for other formats and invalid dates or times.
    """
    return F.when(
        text.rlike(_TIMESTAMP_PATTERN), F.concat(text, F.lit("Z")).try_cast("timestamp")
    )


def normalize_time_string(text: Column, time_format: str) -> Column:
    """Reformat strings matching a Spark datetime pattern for `parse_time`; pass others through."""
    parsed = F.try_to_timestamp(F.concat(text, F.lit(" Z")), F.lit(f"{time_format} X"))
    return F.coalesce(local_timestamp(parsed, "UTC").cast("string"), text)


def to_wall_clock(instant: Column | str, zone: str = LOCAL_ZONE) -> Column:
    return F.from_utc_timestamp(instant, zone)


def wall_clock_to_utc(wall_clock: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """Convert to UTC. DST overlaps use the earlier instant; DST gaps shift forward by the gap."""
    return F.to_utc_timestamp(wall_clock, zone)


def wall_date(wall_clock: Column | str) -> Column:
    return F.date_from_unix_date(utc_day(wall_clock))


def wall_hour(wall_clock: Column | str) -> Column:
    return (F.pmod(F.unix_seconds(wall_clock), _SECONDS_PER_DAY) / 3600).cast("int")


def local_date(instant: Column | str, zone: str = LOCAL_ZONE) -> Column:
    return wall_date(to_wall_clock(instant, zone))


def local_hour(instant: Column | str, zone: str = LOCAL_ZONE) -> Column:
    return wall_hour(to_wall_clock(instant, zone))


def local_timestamp(instant: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """Convert an instant to a local `timestamp_ntz` for display and export."""
    epoch = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(to_wall_clock(instant, zone)), epoch
    )


def is_weekend(day: Column | str) -> Column:
    return F.weekday(day) >= 5


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time in fractional seconds."""
    return micros_between(start, end) / MICROS_PER_SECOND


def whole_units_between(
    start: Column | str, end: Column | str, unit_seconds: int = 1
) -> Column:
    """Return the elapsed time in whole units, truncated toward zero."""
    unit_micros = F.lit(unit_seconds * MICROS_PER_SECOND)
    return F.call_function("div", micros_between(start, end), unit_micros)
