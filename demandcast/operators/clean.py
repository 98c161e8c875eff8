"""Cleaning of raw inputs: current order rows, quarantines, event dedup.

Latest-version and first-copy selection is written as a ``max``/``min`` of a
struct whose leading fields are the ordering keys.  That is an ordinary
aggregate with a map-side partial step, so re-sent copies are collapsed before
the shuffle, and a hot key never gathers its raw rows in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDER_COLUMNS = ("order_id", "store_id", "order_date", "ordered_at", "status",
                 "channel", "amount", "updated_at", "loaded_at")
EVENT_COLUMNS = ("event_id", "order_id", "store_id", "status", "event_ts",
                 "ingested_at", "source")

EARLIEST_VALID_ORDER = "2000-01-01 00:00:00"


ORDER_PAYLOAD = ("store_id", "ordered_at", "channel", "amount")
SERIES_PAYLOAD = ("store_id", "ordered_at")


def current_order_rows(facts: DataFrame, payload=ORDER_PAYLOAD) -> DataFrame:
    """One current row per order_id: latest ``updated_at``, then latest
    ``loaded_at``, then greatest status (a null status loses).  Rows that
    still tie are resolved by the payload columns in order (store, order
    time, channel, amount; a null loses), so a known order time beats a
    missing one.

    ``payload`` lists the columns carried besides the ordering keys; jobs that
    need fewer columns pass fewer, so the scan reads only those.  Invalid rows
    are kept; see :func:`tagged_orders`.
    """
    latest = F.max(F.struct("updated_at", "loaded_at", "status", *payload)).alias("r")
    return (facts.groupBy("order_id").agg(latest)
            .select("order_id", *[f"r.{c}" for c in payload], "r.status", "r.updated_at",
                    "r.loaded_at"))


def invalid_order_reason() -> Column:
    ordered_at = F.col("ordered_at")
    return (F.when(ordered_at.isNull(), F.lit("null_ordered_at"))
            .when(ordered_at < F.lit(EARLIEST_VALID_ORDER).cast("timestamp_ntz"), F.lit("before_2000"))
            .when(ordered_at > F.col("loaded_at"), F.lit("after_load")))


def valid_orders(current: DataFrame, payload=ORDER_PAYLOAD) -> DataFrame:
    """Valid rows of ``current`` (one row per order) with ``order_date``."""
    cols = [c for c in ORDER_COLUMNS if c in ("order_id", "order_date", "status", "updated_at",
                                              "loaded_at") or c in payload]
    return (current.where(invalid_order_reason().isNull())
            .withColumn("order_date", F.to_date("ordered_at"))
            .select(*cols))


def invalid_orders(current: DataFrame) -> DataFrame:
    """Rows of ``current`` with a missing or impossible order time."""
    return (current.withColumn("reason", invalid_order_reason())
            .where(F.col("reason").isNotNull())
            .select("order_id", "ordered_at", "loaded_at", "reason"))


def clean_orders(facts: DataFrame, payload=ORDER_PAYLOAD) -> DataFrame:
    """Valid current order rows with ``order_date``: the input of every
    order-based series.  With a reduced ``payload`` only those columns (plus
    status and the time columns) are returned."""
    return valid_orders(current_order_rows(facts, payload), payload)


def quarantined_orders(facts: DataFrame) -> DataFrame:
    """Orders whose current row has a missing or impossible order time."""
    return invalid_orders(current_order_rows(facts))


def tagged_orders(facts: DataFrame) -> DataFrame:
    """Every current order row with ``reason``: null for clean orders, else why
    the order belongs in quarantine."""
    return (current_order_rows(facts).withColumn("order_date", F.to_date("ordered_at"))
            .select(*ORDER_COLUMNS, invalid_order_reason().alias("reason")))


def summary_row_reason() -> Column:
    return (F.when(F.col("date").isNull(), F.lit("null_date"))
            .when(F.col("status").isNull(), F.lit("null_status"))
            .when(F.col("orders").isNull(), F.lit("null_orders"))
            .when(F.col("orders") < 0, F.lit("negative_orders")))


def split_summary(summary: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(usable rows, quarantine rows with a reason) of the status summary.

    Repeats are kept, since repeated (date, status) pairs are meant to be
    summed; every input row lands on exactly one side.
    """
    tagged = summary.withColumn("reason", summary_row_reason())
    cols = ("date", "status", "orders", "store_id", "sheet")
    usable = tagged.where(F.col("reason").isNull()).select(*cols)
    quarantine = tagged.where(F.col("reason").isNotNull()).select(*cols, "reason")
    return usable, quarantine


def dedup_events(events: DataFrame, source: bool = True) -> DataFrame:
    """One row per event_id: the earliest-ingested copy; ties go to the
    earliest ``event_ts``, then the smallest status (binary order).  Jobs that do
    not need the ``source``, the last column to decide a tie, leave it out."""
    columns = EVENT_COLUMNS if source else EVENT_COLUMNS[:-1]
    first = F.min(F.struct("ingested_at", "event_ts", "status", *[
        c for c in columns if c in ("order_id", "store_id", "source")])).alias("e")
    return events.groupBy("event_id").agg(first).select("event_id", *[f"e.{c}" for c in columns[1:]])
