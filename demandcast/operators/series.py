"""Time series of total, delivered and cancelled orders.

Every series is one conditional aggregate over its source: Spark runs it as a
partial (map-side) aggregate followed by one shuffle on ``(keys, date)``, so a
hot store or a hot status only ever sends one partial row per task and key.

``keys`` is a list of series columns (for example ``["store_id"]``); with
``keys=[]`` the whole table is one series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandcast.functions.calendar import week_label
from demandcast.functions.status import (
    ORDERS_KEPT_LOWER, ORDERS_STATUS_MAP, SUMMARY_STATUS_MAP, lower_in)


class MissingTargetError(ValueError):
    """A forecast target has no input rows at all."""


def _orders0() -> Column:
    return F.coalesce(F.col("orders"), F.lit(0).cast("bigint"))


def _status_sum(status: str) -> Column:
    """Sum of orders of rows with exactly ``status``; null when none."""
    return F.sum(F.when(F.col("status") == status, _orders0()))


def _status_count(status: str) -> Column:
    """Count of rows with exactly ``status``; null when none."""
    return F.sum(F.when(F.col("status") == status, F.lit(1).cast("bigint")))


def _target_status(status_map: dict[str, str], target: str) -> str:
    return next(k for k, v in status_map.items() if v == target)


# ---------------------------------------------------------------- summary

def daily_total(summary: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Orders per non-null date over every status (null status included)."""
    return (summary.where(F.col("date").isNotNull())
            .groupBy(*keys, "date").agg(F.sum(_orders0()).alias("total")))


def status_pivot(summary: DataFrame, keys: Sequence[str] = (),
                 status_map: dict[str, str] = SUMMARY_STATUS_MAP) -> DataFrame:
    """One summed column per target status, per date with a non-null status.

    Written as conditional sums rather than ``pivot``: no extra job to find
    pivot values and one aggregate for all columns.
    """
    rows = summary.where(F.col("date").isNotNull() & F.col("status").isNotNull())
    return rows.groupBy(*keys, "date").agg(
        _status_sum(_target_status(status_map, "delivered")).alias("delivered"),
        _status_sum(_target_status(status_map, "cancelled")).alias("cancelled"))


def daily_series(summary: DataFrame, keys: Sequence[str] = (),
                 status_map: dict[str, str] = SUMMARY_STATUS_MAP) -> DataFrame:
    """Daily series of the summary: total over all statuses, delivered and
    cancelled by exact status (null when the date lacks that status).

    The total/pivot join of the two aggregates is fused into one aggregate.
    """
    return (summary.where(F.col("date").isNotNull())
            .groupBy(*keys, "date").agg(
                F.sum(_orders0()).alias("total"),
                _status_sum(_target_status(status_map, "delivered")).alias("delivered"),
                _status_sum(_target_status(status_map, "cancelled")).alias("cancelled")))


# ---------------------------------------------------------------- orders

def kept_orders(clean: DataFrame) -> DataFrame:
    """Clean orders whose lower-cased, untrimmed status is delivered or
    cancelled."""
    return clean.where(lower_in(F.col("status"), ORDERS_KEPT_LOWER))


def status_counts(clean: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Orders per (date, raw status) of kept orders."""
    return (kept_orders(clean).groupBy(*keys, F.col("order_date").alias("date"), "status")
            .agg(F.count(F.lit(1)).alias("orders")))


def daily_series_from_orders(clean: DataFrame, keys: Sequence[str] = (),
                             status_map: dict[str, str] = ORDERS_STATUS_MAP,
                             fold_case: bool = False) -> DataFrame:
    """Daily series from clean orders: total counts every kept order;
    delivered and cancelled count exact statuses (null when absent).

    With ``fold_case`` the status map ignores case, as the kept-order filter
    does, so ``Entregado`` also counts as delivered.
    """
    delivered = _target_status(status_map, "delivered")
    cancelled = _target_status(status_map, "cancelled")
    if fold_case:
        def count(status: str) -> Column:
            return F.sum(F.when(F.lower("status") == status.lower(), F.lit(1).cast("bigint")))
    else:
        count = _status_count
    return (kept_orders(clean).groupBy(*keys, F.col("order_date").alias("date")).agg(
        F.count(F.lit(1)).alias("total"), count(delivered).alias("delivered"),
        count(cancelled).alias("cancelled")))


def signed_daily_series(rows: DataFrame, keys: Sequence[str] = (),
                        status_map: dict[str, str] = ORDERS_STATUS_MAP) -> DataFrame:
    """Change of a daily series by order rows that are added (``sign`` 1) or taken
    off (``sign`` -1); statuses count as in :func:`daily_series_from_orders`."""
    def count(target: str) -> Column:
        exact = F.col("status") == _target_status(status_map, target)
        return F.sum(F.when(exact, F.col("sign")).otherwise(0)).alias(target)

    return (kept_orders(rows).groupBy(*keys, F.col("order_date").alias("date"))
            .agg(F.sum("sign").alias("total"), count("delivered"), count("cancelled")))


# ---------------------------------------------------------------- weekly

def weekly_resample(summary: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Orders per status and Tuesday-to-Monday week, from each status's first
    to last week label (within ``keys``), empty weeks as 0."""
    rows = summary.where(F.col("date").isNotNull() & F.col("status").isNotNull())
    weekly = (rows.groupBy(*keys, "status", week_label(F.col("date")).alias("week"))
              .agg(F.sum(_orders0()).alias("orders")))
    return _fill_weeks(weekly, [*keys, "status"])


def _week_spine(weekly: DataFrame, group: Sequence[str]) -> DataFrame:
    """Every week label between the first and last label of each group."""
    bounds = weekly.groupBy(*group).agg(F.min("week").alias("lo"), F.max("week").alias("hi"))
    return bounds.select(*group, F.explode(
        F.sequence("lo", "hi", F.expr("INTERVAL 7 DAYS"))).alias("week"))


def _fill_weeks(weekly: DataFrame, group: Sequence[str]) -> DataFrame:
    spine = _week_spine(weekly, group)
    joined = spine.join(weekly, [*group, "week"], "left")
    return joined.select(*group, "week",
                         F.coalesce("orders", F.lit(0).cast("bigint")).alias("orders"))


def weekly_gap_fill(summary: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Empty weeks inside each status's own range: the weeks the weekly series
    fills with zero."""
    rows = summary.where(F.col("date").isNotNull() & F.col("status").isNotNull())
    weekly = rows.select(*keys, "status", week_label(F.col("date")).alias("week")).distinct()
    spine = _week_spine(weekly, [*keys, "status"])
    return spine.join(weekly, [*keys, "status", "week"], "left_anti")


def weekly_series(summary: DataFrame, keys: Sequence[str] = (),
                  status_map: dict[str, str] = SUMMARY_STATUS_MAP) -> DataFrame:
    """Weekly series: delivered and cancelled by exact status, 0 when absent,
    total = delivered + cancelled.  Weeks inside any status's range appear."""
    resampled = weekly_resample(summary, keys)
    delivered = _target_status(status_map, "delivered")
    cancelled = _target_status(status_map, "cancelled")
    zero = F.lit(0).cast("bigint")
    series = resampled.groupBy(*keys, F.col("week").alias("date")).agg(
        F.coalesce(F.sum(F.when(F.col("status") == delivered, F.col("orders"))), zero).alias("delivered"),
        F.coalesce(F.sum(F.when(F.col("status") == cancelled, F.col("orders"))), zero).alias("cancelled"))
    return series.select(*keys, "date",
                         (F.col("delivered") + F.col("cancelled")).alias("total"),
                         "delivered", "cancelled")


# ---------------------------------------------------------------- checks

def summary_target_rows(summary: DataFrame,
                        status_map: dict[str, str] = SUMMARY_STATUS_MAP) -> DataFrame:
    """Rows feeding each target of a summary-based series (one row): rows
    with a date, by exact status for delivered and cancelled."""
    dated = summary.where(F.col("date").isNotNull())
    return dated.agg(
        F.count(F.lit(1)).alias("total"),
        F.count(F.when(F.col("status") == _target_status(status_map, "delivered"), 1)).alias("delivered"),
        F.count(F.when(F.col("status") == _target_status(status_map, "cancelled"), 1)).alias("cancelled"))


def orders_target_rows(clean: DataFrame,
                       status_map: dict[str, str] = ORDERS_STATUS_MAP) -> DataFrame:
    """Rows feeding each target of an order-based series (one row)."""
    return clean.agg(
        F.count(F.when(lower_in(F.col("status"), ORDERS_KEPT_LOWER), 1)).alias("total"),
        F.count(F.when(F.col("status") == _target_status(status_map, "delivered"), 1)).alias("delivered"),
        F.count(F.when(F.col("status") == _target_status(status_map, "cancelled"), 1)).alias("cancelled"))


def series_target_rows(series: DataFrame, targets: Sequence[str] = ("total", "delivered", "cancelled")) -> DataFrame:
    """Dates on which a daily series has each target (one row).  It answers the
    same question as the counts above, from a series that is already saved."""
    return series.agg(*[F.count(t).alias(t) for t in targets])


def require_targets(target_rows: DataFrame, targets: Sequence[str] = ("delivered", "cancelled"),
                    status_map: dict[str, str] | None = None) -> None:
    """Raise :class:`MissingTargetError` naming each target without rows (and
    the status text that feeds it, when ``status_map`` is given).

    Runs one small aggregate; call it before any fitting.
    """
    counts = target_rows.first().asDict()
    missing = [t for t in targets if not counts.get(t)]
    if missing:
        names = [f"{t} (status '{_target_status(status_map, t)}')" if status_map else t
                 for t in missing]
        raise MissingTargetError("no input rows for forecast target(s): " + ", ".join(names))
