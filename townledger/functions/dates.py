"""Dates and wall-clock times. Nothing here depends on the session's time zone."""

from datetime import UTC, datetime, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

_EPOCH = datetime(1970, 1, 1)
_SECONDS_PER_DAY = 86_400
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"


def timestamp_literal(moment: datetime | None) -> Column:
    """A zoneless time as a ``timestamp_ntz`` constant."""
    return F.lit(moment and moment.isoformat(sep=" ")).cast("timestamp_ntz")


def epoch_millis(moment: datetime) -> int:
    """The epoch milliseconds of a time; without a zone it is UTC."""
    zoned = moment if moment.tzinfo else moment.replace(tzinfo=UTC)
    return (zoned - _EPOCH.replace(tzinfo=UTC)) // timedelta(milliseconds=1)


def valid_millis_or_null(millis: Column, time_zone: str = "UTC") -> Column:
    """Epoch milliseconds, or null outside the years 1 to 9999 in UTC or in ``time_zone``."""
    return F.when(millis.between(*_valid_millis_range(time_zone)), millis)


def to_local_timestamp(millis: Column, time_zone: str) -> Column:
    """Epoch milliseconds as the ``timestamp_ntz`` on a clock in ``time_zone``, cut to seconds."""
    elapsed = F.expr("INTERVAL 1 SECOND") * _local_seconds(millis, time_zone)
    return timestamp_literal(_EPOCH) + elapsed


def local_timestamp_to_millis(moment: Column, time_zone: str) -> Column:
    """The reverse of ``wall_clock``. A time that clocks show twice is taken as the first."""
    seconds = (moment - timestamp_literal(_EPOCH)).cast("bigint")
    return F.unix_millis(F.to_utc_timestamp(F.timestamp_seconds(seconds), time_zone))


def local_date(millis: Column, time_zone: str) -> Column:
    """The calendar day in ``time_zone`` of epoch milliseconds."""
    days = F.floor(_local_seconds(millis, time_zone) / _SECONDS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def local_hour(millis: Column, time_zone: str) -> Column:
    """The hour from 0 to 23 in ``time_zone`` of epoch milliseconds."""
    return (F.pmod(_local_seconds(millis, time_zone), _SECONDS_PER_DAY) / 3600).cast(
        "int"
    )


def is_at_or_before(millis: Column, moment: datetime, time_zone: str) -> Column:
    """Whether the ``wall_clock`` of epoch milliseconds is known and at most the local ``moment``.

    This is a plain range of the stored column, so Parquet can skip row groups and no row needs
    converting. Only in the hour that clocks repeat is the range too wide and the clock consulted.
    """
    end = moment.replace(microsecond=999_000, tzinfo=ZoneInfo(time_zone))
    ends = {epoch_millis(end.replace(fold=fold)) for fold in (0, 1)}
    in_range = millis.between(_valid_millis_range(time_zone)[0], max(ends))
    if len(ends) == 1:
        return in_range
    return in_range & (
        to_local_timestamp(millis, time_zone) <= timestamp_literal(moment)
    )


def iso_date(text: Column) -> Column:
    """A real calendar day written exactly ``yyyy-MM-dd``, otherwise null."""
    return F.when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def leading_date(text: Column) -> Column:
    """The date with which an ISO timestamp starts, as written and with no zone shift."""
    return iso_date(F.substring(text, 1, 10))


def compact_date(text: Column) -> Column:
    """A real calendar day written exactly ``yyyyMMdd``, otherwise null."""
    dashed = F.regexp_replace(text, r"\A(\d{4})(\d\d)(\d\d)\z", "$1-$2-$3")
    return F.when(text.rlike(r"\A(?!0000)\d{8}\z"), dashed.try_cast("date"))


def iso_wall_clock(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss``, or ``yyyy-MM-dd`` for midnight, as a ``timestamp_ntz``."""
    well_formed = text.rlike(rf"\A{_DATE_PATTERN}(?: \d\d:\d\d:\d\d)?\z")
    return F.when(well_formed, text.try_cast("timestamp_ntz"))


def month_start(column: str) -> Column:
    """The first day of the month of a date or ``timestamp_ntz`` column."""
    return F.trunc(F.col(column).cast("date"), "month")


def weekday_name(day: Column) -> Column:
    """The full English name of a date's weekday."""
    return F.get(F.lit(list(WEEKDAYS)), F.weekday(day))


def month_name(month: Column) -> Column:
    """The full English name of a month numbered 1 to 12."""
    return F.date_format(F.make_date(F.lit(2000), month, F.lit(15)), "MMMM")


def _valid_millis_range(time_zone: str) -> tuple[int, int]:
    zones = (UTC, ZoneInfo(time_zone))
    first = max(epoch_millis(datetime.min.replace(tzinfo=zone)) for zone in zones)
    last = min(epoch_millis(datetime.max.replace(tzinfo=zone)) for zone in zones)
    return first, last


def _local_seconds(millis: Column, time_zone: str) -> Column:
    """The whole seconds that a clock in ``time_zone`` shows since 1970-01-01 00:00:00."""
    # Several times faster than ``convert_timezone``, which looks both zones up for every row.
    instant = F.timestamp_millis(valid_millis_or_null(millis, time_zone))
    return F.unix_seconds(F.from_utc_timestamp(instant, time_zone))
