"""Date and time helpers for the warehouse calendar, fiscal years and time slots.

All timestamps are timezone-naive local times, so nothing here depends on the session time zone.
"""

from datetime import date, datetime, time, timedelta, timezone
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    dayofmonth,
    expr,
    lit,
    month,
    rpad,
    trunc,
    weekday,
    when,
    year,
)

CALENDAR_START = date(2019, 1, 1)
CALENDAR_END = date(2027, 12, 31)
FISCAL_START_MONTH = 4
NETWORK_TIME_ZONE = timezone(timedelta(hours=7))

RUSH_HOURS = (7, 8, 9, 17, 18, 19)
RAINY_MONTHS = (5, 6, 7, 8, 9, 10)

MONTH_NAMES = "January February March April May June July August September October November December".split()
# Thai day names, from Sunday to Saturday.
THAI_DAY_NAMES = ["อาทิตย์", "จันทร์", "อังคาร", "พุธ", "พฤหัสบดี", "ศุกร์", "เสาร์"]


class TimeSlot(NamedTuple):
    departure: time
    ends_at_hour: int


# The four time slots of a service day, each with its test journey's departure time and an exclusive end hour.
TIME_SLOTS = {
    "morning_rush": TimeSlot(time(7, 30), 10),
    "midday": TimeSlot(time(12, 0), 15),
    "evening_rush": TimeSlot(time(18, 0), 20),
    "late_night": TimeSlot(time(22, 0), 24),
}
RUSH_SLOTS = ("morning_rush", "evening_rush")
BASELINE_SLOT = "midday"


def resolve_time_slots(slot: str | None) -> list[str]:
    """Validate ``slot`` and return it in a list, or return all slots if it is ``None``."""
    if slot is not None and slot not in TIME_SLOTS:
        raise ValueError(
            f"Unknown time slot {slot!r}; choose from {', '.join(TIME_SLOTS)}"
        )
    return [slot] if slot else list(TIME_SLOTS)


def date_literal(value: date) -> Column:
    return expr(f"DATE '{value.isoformat()}'")


def timestamp_ntz_literal(moment: datetime) -> Column:
    """Build a ``TIMESTAMP_NTZ`` literal. ``F.lit`` would convert the value using the system time zone."""
    return expr(f"TIMESTAMP_NTZ '{moment.isoformat(sep=' ')}'")


def format_timestamp_ntz(moment: Column) -> Column:
    """Format as ``yyyy-MM-dd HH:mm:ss.SSSSSS``. ``date_format`` would shift times in a DST gap of the session zone."""
    text = moment.cast("string")
    return rpad(
        when(text.contains("."), text).otherwise(concat(text, lit("."))), 26, "0"
    )


def time_slot(moment: Column | str) -> Column:
    """Return the time slot for a local timestamp. The hours after midnight count as morning rush."""
    hour = F.hour(moment)
    return coalesce(
        *(when(hour < slot.ends_at_hour, name) for name, slot in TIME_SLOTS.items())
    )


def in_calendar(date_col: Column) -> Column:
    return date_col.between(date_literal(CALENDAR_START), date_literal(CALENDAR_END))


def date_to_int(date_col: Column) -> Column:
    """Convert a date to a ``yyyyMMdd`` integer."""
    return year(date_col) * 10_000 + month(date_col) * 100 + dayofmonth(date_col)


def date_dimension_key(date_col: Column) -> Column:
    """Return the date dimension key, or null for dates outside the calendar range."""
    return when(in_calendar(date_col), date_to_int(date_col))


def month_start(date_col: Column | str) -> Column:
    return trunc(date_col, "month")


def is_weekend(date_col: Column | str) -> Column:
    return weekday(date_col) >= 5


def is_valid_hour(hour: Column) -> Column:
    return hour.between(0, 23)


def is_rush_hour(hour: Column) -> Column:
    return hour.isin(*RUSH_HOURS)


def is_rainy_season(date_col: Column | str) -> Column:
    return month(date_col).isin(*RAINY_MONTHS)


def fiscal_year(date_col: Column | str) -> Column:
    """Return the fiscal year, which runs from April to March and is named after the year in which it ends."""
    return year(date_col) + (month(date_col) >= FISCAL_START_MONTH).cast("int")
