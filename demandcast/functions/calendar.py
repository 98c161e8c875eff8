"""Calendar expressions and the holiday join.

All expressions are built-in Spark functions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandcast.session import small_enough_to_broadcast

DAILY_CALENDAR = ("weekday", "is_weekend", "day_of_month", "month", "year", "is_holiday")
WEEKLY_CALENDAR = ("year", "iso_week", "weekday", "is_weekend", "is_holiday")


def weekday(date: Column) -> Column:
    """Monday = 0 to Sunday = 6."""
    return F.weekday(date)


def is_weekend(date: Column) -> Column:
    """1 on Saturday and Sunday, else 0."""
    return (F.weekday(date) >= 5).cast("int")


def week_label(date: Column) -> Column:
    """The Monday on or after ``date``: weeks run Tuesday to Monday and are
    labelled by their closing Monday."""
    return F.next_day(F.date_sub(date, 1), "Mon")


def month_start(date: Column) -> Column:
    return F.trunc(date, "month")


def national_holidays(holidays: DataFrame) -> DataFrame:
    """Distinct national holiday dates (rows with a null region)."""
    return (holidays.where(F.col("region").isNull() & F.col("holiday_date").isNotNull())
            .select(F.col("holiday_date").alias("_holiday_date")).distinct())


def with_holiday_flag(df: DataFrame, holidays: DataFrame, date_col: str = "date",
                      out_col: str = "is_holiday") -> DataFrame:
    """Add ``out_col``: true when ``date_col`` is a national holiday.

    The calendar is deduplicated first, so a date listed twice or under two
    names never multiplies series rows.  It is broadcast after a size check.
    """
    days = national_holidays(holidays)
    if small_enough_to_broadcast(days):
        days = F.broadcast(days)
    joined = df.join(days, df[date_col] == days["_holiday_date"], "left")
    return joined.withColumn(out_col, F.col("_holiday_date").isNotNull()).drop("_holiday_date")


def with_daily_calendar(df: DataFrame, holidays: DataFrame, date_col: str = "date") -> DataFrame:
    d = F.col(date_col)
    df = df.withColumns({
        "weekday": weekday(d),
        "is_weekend": is_weekend(d),
        "day_of_month": F.dayofmonth(d),
        "month": F.month(d),
        "year": F.year(d),
    })
    return with_holiday_flag(df, holidays, date_col)


def with_weekly_calendar(df: DataFrame, holidays: DataFrame, date_col: str = "date") -> DataFrame:
    """Weekly features of a week label.  Calendar year is paired with the ISO
    week as they are (2024-12-30 gives year 2024, ISO week 1)."""
    d = F.col(date_col)
    df = df.withColumns({
        "year": F.year(d),
        "iso_week": F.weekofyear(d),
        "weekday": weekday(d),
        "is_weekend": is_weekend(d),
    })
    return with_holiday_flag(df, holidays, date_col)
