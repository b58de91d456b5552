"""Market calendar expressions for local time, delivery months and peak blocks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    convert_timezone,
    date_add,
    dayofmonth,
    expr,
    hour,
    last_day,
    lit,
    make_timestamp_ltz,
    month,
    timestamp_add,
    trunc,
    unix_micros,
    unix_seconds,
    weekday,
    year,
)

from wattledger.config import LOCAL_ZONE, PEAK_HOURS

SECONDS_PER_HOUR = 3600
_SATURDAY = 5


def to_local_time(instant: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """Convert an instant to wall-clock time in ``zone``. Each 01:xx occurs twice when DST ends."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    utc_time = timestamp_add("MICROSECOND", unix_micros(instant), epoch)
    return convert_timezone(lit("UTC"), lit(zone), utc_time)


def is_valid_local_time(local_time: Column, zone: str = LOCAL_ZONE) -> Column:
    """Return whether a local time exists, which is false inside the spring DST gap."""
    utc_time = convert_timezone(lit(zone), lit("UTC"), local_time)
    return convert_timezone(lit("UTC"), lit(zone), utc_time) == local_time


def local_midnight_epoch_seconds(day: Column, zone: str = LOCAL_ZONE) -> Column:
    """Return the start of a local day in epoch seconds."""
    zero = lit(0)
    midnight = make_timestamp_ltz(
        year(day), month(day), dayofmonth(day), zero, zero, zero, lit(zone)
    )
    return unix_seconds(midnight)


def hours_in_day(day: Column, zone: str = LOCAL_ZONE) -> Column:
    """Return the number of hours in a local day: 23, 24 or 25, depending on DST transitions."""
    seconds = local_midnight_epoch_seconds(
        date_add(day, 1), zone
    ) - local_midnight_epoch_seconds(day, zone)
    return (seconds / SECONDS_PER_HOUR).cast("long")


def month_start(day: Column | str) -> Column:
    return trunc(day, "month")


def next_month_start(day: Column | str) -> Column:
    """Return the first day of the next month, even if ``day`` is already the first of a month."""
    return add_months(month_start(day), 1)


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar months from ``start`` to ``end``; 0 within the same month."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def days_in_month(day: Column | str) -> Column:
    return dayofmonth(last_day(day))


def is_peak(local_time: Column | str) -> Column:
    """Return whether a local time is in the peak block. Holidays count as working days."""
    in_peak_hours = hour(local_time).between(PEAK_HOURS[0], PEAK_HOURS[-1])
    return (weekday(local_time) < _SATURDAY) & in_peak_hours


def peak_hours_in_month(day: Column | str) -> Column:
    """Return the number of peak delivery hours in a monthly contract."""
    # The first 28 days contain 20 working days; the 29th falls on the same weekday as the 1st.
    first_weekday = weekday(month_start(day))
    num_days = days_in_month(day)
    extra_workday_flags = [
        (num_days > 28 + n) & ((first_weekday + n) % 7 < _SATURDAY) for n in range(3)
    ]
    return (20 + sum(flag.cast("long") for flag in extra_workday_flags)) * len(
        PEAK_HOURS
    )


def hours_in_month(day: Column | str) -> Column:
    """Return the total delivery hours in a monthly contract, counting every day as 24 hours."""
    return days_in_month(day) * 24


def peak_share_of_month(day: Column | str) -> Column:
    return peak_hours_in_month(day) / hours_in_month(day)
