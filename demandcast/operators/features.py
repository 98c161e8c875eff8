"""Feature tables, forecast origins and horizons.

Moving averages use one row-framed window per series (``partitionBy(keys)``,
ordered by date), so all six averages share a single sort.  Series are
aggregates (one row per key and period), so a window partition holds at most
one row per day of the time span, however large the raw tables grow.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandcast import TARGETS
from demandcast.functions.calendar import with_daily_calendar, with_weekly_calendar

MA_FRAMES = (3, 7)
MA_COLUMNS = tuple(f"{t}_ma_{k}" for t in TARGETS for k in MA_FRAMES)


def daily_features_for(target: str) -> list[str]:
    """The 8 features of a daily model for ``target``."""
    return ["weekday", "is_weekend", "day_of_month", "month", "year", "is_holiday",
            f"{target}_ma_3", f"{target}_ma_7"]


def weekly_features_for(target: str) -> list[str]:
    """The 7 features of a weekly model for ``target``."""
    return ["year", "iso_week", "weekday", "is_weekend", "is_holiday",
            f"{target}_ma_3", f"{target}_ma_7"]


def with_moving_averages(series: DataFrame, keys: Sequence[str] = (),
                         targets: Sequence[str] = TARGETS, lag: int = 0) -> DataFrame:
    """Add ``<t>_ma_3`` and ``<t>_ma_7``: the mean of the non-null values among
    the current row and the previous 2 (6) rows of the same series.

    Frames count rows, not days.  ``lag=1`` shifts the frames one row back so
    a row's own label does not feed its features.
    """
    order = Window.partitionBy(*keys).orderBy("date")
    cols = {}
    for t in targets:
        for k in MA_FRAMES:
            frame = order.rowsBetween(-(k - 1) - lag, -lag)
            cols[f"{t}_ma_{k}"] = F.avg(F.col(t)).over(frame)
    return series.withColumns(cols)


def series_tail(series: DataFrame, keys: Sequence[str] = (), rows: int = max(MA_FRAMES) - 1) -> DataFrame:
    """The last ``rows`` rows of each series: all that the averages of later rows
    need."""
    latest = Window.partitionBy(*keys).orderBy(F.col("date").desc())
    return series.withColumn("_k", F.row_number().over(latest)).where(F.col("_k") <= rows).drop("_k")


def continue_moving_averages(tail: DataFrame, new: DataFrame, keys: Sequence[str] = (),
                             targets: Sequence[str] = TARGETS) -> DataFrame:
    """Moving averages of the rows ``new``, which follow ``tail`` (see
    :func:`series_tail`), without the rest of the history."""
    both = tail.withColumn("_new", F.lit(False)).unionByName(new.withColumn("_new", F.lit(True)))
    return with_moving_averages(both, keys, targets).where("_new").drop("_new")


def fill_labels(df: DataFrame, targets: Sequence[str] = TARGETS) -> DataFrame:
    """Replace missing labels with 0 (after the averages are computed)."""
    return df.withColumns({t: F.coalesce(F.col(t), F.lit(0).cast("bigint")) for t in targets})


def daily_feature_table(series: DataFrame, holidays: DataFrame,
                        keys: Sequence[str] = (), lag: int = 0) -> DataFrame:
    """Labels, daily calendar features and each target's own averages."""
    with_ma = with_moving_averages(series, keys, lag=lag)
    table = fill_labels(with_daily_calendar(with_ma, holidays))
    return table.select(*keys, "date", *TARGETS, "weekday", "is_weekend", "day_of_month",
                        "month", "year", "is_holiday", *MA_COLUMNS)


def weekly_feature_table(series: DataFrame, holidays: DataFrame,
                         keys: Sequence[str] = ()) -> DataFrame:
    """Labels, weekly calendar features and each target's own averages."""
    with_ma = with_moving_averages(series, keys)
    table = with_weekly_calendar(with_ma, holidays)
    return table.select(*keys, "date", *TARGETS, "year", "iso_week", "weekday",
                        "is_weekend", "is_holiday", *MA_COLUMNS)


def last_dates(series: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Forecast origin per series: latest date and number of distinct dates."""
    return series.groupBy(*keys).agg(F.max("date").alias("last_date"),
                                     F.countDistinct("date").alias("n_dates"))


def daily_horizon_dates(origins: DataFrame, months: int = 6) -> DataFrame:
    """Every day from ``last_date + 1`` to ``last_date + months`` months
    inclusive; adding months keeps the day and clamps to month end."""
    if months < 1:
        raise ValueError("horizon must be at least one month")
    span = F.sequence(F.date_add("last_date", 1), F.add_months("last_date", months))
    return origins.withColumn("date", F.explode(span)).drop("last_date", "n_dates")


def weekly_horizon_dates(origins: DataFrame, weeks: int = 26) -> DataFrame:
    """The next ``weeks`` week labels after ``last_date``, every 7 days."""
    if weeks < 1:
        raise ValueError("horizon must be at least one week")
    span = F.sequence(F.date_add("last_date", 7), F.date_add("last_date", 7 * weeks),
                      F.expr("INTERVAL 7 DAYS"))
    return origins.withColumn("date", F.explode(span)).drop("last_date", "n_dates")


def zero_averages(df: DataFrame) -> DataFrame:
    """Future rows have no observed labels: their averages are fed as 0."""
    return df.withColumns({c: F.lit(0.0) for c in MA_COLUMNS})


def daily_horizon_features(origins: DataFrame, holidays: DataFrame, months: int = 6) -> DataFrame:
    dates = daily_horizon_dates(origins, months)
    return zero_averages(with_daily_calendar(dates, holidays))


def weekly_horizon_features(origins: DataFrame, holidays: DataFrame, weeks: int = 26) -> DataFrame:
    dates = weekly_horizon_dates(origins, weeks)
    return zero_averages(with_weekly_calendar(dates, holidays))
