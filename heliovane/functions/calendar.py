"""Calendar features, lead times and delivery periods."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from heliovane.functions import clock

WORKDAY_TAG = -1
DAY_OFF_TAG = 0
# The tag of each public holiday in the market's calendar.
HOLIDAY_TAGS = {
    "new_years_day": 1,
    "spring_festival": 2,
    "tomb_sweeping_day": 3,
    "labour_day": 4,
    "dragon_boat_festival": 5,
    "mid_autumn_festival": 6,
    "national_day": 7,
}


def time_features(time_col: str = "date_time") -> dict[str, Column]:
    """Return cyclical sin/cos encodings of hour, month and minute, plus the day of month and the time slot index."""
    cyclical_features = {
        f"{part}_{trig_func}": F.expr(
            f"{trig_func}(2 * pi() * {part}(`{time_col}`) / {period})"
        )
        for part, period in (("hour", 24), ("month", 12), ("minute", 60))
        for trig_func in ("sin", "cos")
    }
    return {
        **cyclical_features,
        "day_of_month": F.dayofmonth(time_col),
        "time_idx": clock.slot_of_day(time_col),
    }


def time_slots(time_col: str = "date_time") -> dict[str, Column]:
    """Return the market date, ``HH:mm`` label and time slot index of a timestamp."""
    return {
        "info_date": F.to_date(time_col),
        "info_time": clock.format_time_of_day(F.col(time_col)),
        "time_idx": clock.slot_of_day(time_col),
    }


def period_end_labels(
    time_col: str = "date_time", *, midnight: str = "24:00"
) -> dict[str, Column]:
    """Label each 15-minute interval by its end time. The last interval of a day keeps its start date."""
    end = clock.format_time_of_day(clock.add_duration(time_col, clock.QUARTER_HOUR))
    return {
        "info_date": clock.format_date(F.col(time_col)),
        "info_time": F.replace(end, F.lit("00:00"), F.lit(midnight)),
    }


def holiday_tag(day: Column, day_off: Column, holiday_name: Column) -> Column:
    """Return a date's holiday tag. ``day_off`` is null for dates not in the calendar; unknown holidays yield null."""
    tags_by_name = F.create_map(
        *(F.lit(part) for entry in HOLIDAY_TAGS.items() for part in entry)
    )
    is_day_off = F.coalesce(day_off, F.weekday(day) >= 5)
    return (
        F.when(~is_day_off, WORKDAY_TAG)
        .when(holiday_name.isNull(), DAY_OFF_TAG)
        .otherwise(tags_by_name[holiday_name])
    )


def lead_days(
    version_col: str = "version",
    time_col: str = "date_time",
    *,
    today: date | None = None,
) -> Column:
    """Return calendar days from issue time to valid time. If ``today`` is set, cap the valid date at the next day."""
    valid_date = F.to_date(time_col)
    if today is not None:
        valid_date = F.least(valid_date, F.lit(today + timedelta(days=1)))
    return F.datediff(valid_date, F.to_date(version_col))


def half_day_lead(version_col: str = "version", time_col: str = "date_time") -> Column:
    """Return the lead time in 12-hour buckets, starting nine hours after the issue time."""
    return F.floor((clock.hours_between(version_col, time_col) - 9) / 12).cast("int")


def delivery_period(task: str, issued_col: str) -> tuple[Column, Column]:
    """Return the first and last date of the next trading period after the date or timestamp in ``issued_col``.

    ``month`` is the whole next month. ``ten_days`` is days 11 to 20 when issued before the 10th, the rest of the
    month from the 21st when issued before the 20th, and otherwise days 1 to 10 of the next month.
    """
    month_start = f"trunc(to_date(`{issued_col}`), 'month')"
    month_end = f"last_day(to_date(`{issued_col}`))"
    if task == "month":
        return F.expr(f"{month_end} + 1"), F.expr(f"last_day({month_end} + 1)")
    if task != "ten_days":
        raise ValueError(f"Unknown task {task!r}; expected 'ten_days' or 'month'.")
    case_template = f"CASE WHEN day(`{issued_col}`) < 10 THEN {{}} WHEN day(`{issued_col}`) < 20 THEN {{}} ELSE {{}} END"
    return (
        F.expr(
            case_template.format(
                f"{month_start} + 10", f"{month_start} + 20", f"{month_end} + 1"
            )
        ),
        F.expr(
            case_template.format(f"{month_start} + 19", month_end, f"{month_end} + 10")
        ),
    )
