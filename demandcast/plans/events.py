"""Jobs over the order status event log.

The log holds broker redeliveries (the same event_id more than once); every job
deduplicates by event_id first, with a partial aggregate.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.functions.status import add_canonical, canonicalize_aggregated, spelling_lookup
from demandcast.operators import clean as cl
from demandcast.operators.quantiles import exact_percentiles
from demandcast.session import cut_lineage, work_path
from demandcast.sources.sinks import replace_table
from demandcast.sources.tables import read_order_events, read_order_facts

EVENT_DEDUP_SQL = """
WITH r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY event_id ORDER BY ingested_at, event_ts, status) AS rn
  FROM order_events)
SELECT event_id, order_id, store_id, status, event_ts, ingested_at, source FROM r WHERE rn = 1
"""

ORDER_STATUS_SQL = f"""
WITH d AS ({EVENT_DEDUP_SQL}),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id
                                   ORDER BY event_ts DESC, ingested_at DESC, event_id DESC) AS rn,
             COUNT(*) OVER (PARTITION BY order_id) AS n_events
      FROM d)
SELECT order_id, store_id, status, event_ts AS status_at, event_id, n_events FROM r WHERE rn = 1
"""

def dedup_events(spark: SparkSession, base: str) -> DataFrame:
    return cl.dedup_events(read_order_events(spark, base))


def event_log_dedup(spark: SparkSession, base: str) -> DataFrame:
    """One row per event: the earliest-ingested copy."""
    return dedup_events(spark, base)


def status_normalization_report(spark: SparkSession, base: str) -> DataFrame:
    """Every raw status spelling of the facts and the events with its
    canonical form and row count."""
    facts = read_order_facts(spark, base).groupBy(F.col("status").alias("raw_status")) \
        .agg(F.count(F.lit(1)).alias("rows")).withColumn("source", F.lit("order_facts"))
    events = read_order_events(spark, base).groupBy(F.col("status").alias("raw_status")) \
        .agg(F.count(F.lit(1)).alias("rows")).withColumn("source", F.lit("order_events"))
    both = facts.unionByName(events)
    return canonicalize_aggregated(both, "raw_status", "canonical") \
        .select("source", "raw_status", "canonical", "rows")


def status_batch_aggregate(events: DataFrame, *more: Column) -> DataFrame:
    """Per order over a set of distinct events: the winning event (latest
    event_ts, then latest ingested_at, then largest event_id), the count, and ``more``
    aggregates.

    The result merges with :func:`merge_status`, so current status can be kept
    up to date batch by batch.
    """
    win = F.max(F.struct("event_ts", "ingested_at", "event_id", "store_id", "status")).alias("w")
    return events.groupBy("order_id").agg(win, F.count(F.lit(1)).alias("n_events"), *more)


def merge_status(parts: DataFrame) -> DataFrame:
    """Merge per-order aggregates of disjoint event sets."""
    return parts.groupBy("order_id").agg(F.max("w").alias("w"), F.sum("n_events").alias("n_events"))


def status_table(merged: DataFrame) -> DataFrame:
    return merged.select("order_id", "w.store_id", "w.status",
                         F.col("w.event_ts").alias("status_at"), "w.event_id",
                         F.col("n_events").cast("bigint").alias("n_events"))


def upsert_status(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge a batch of raw events into the current status per order (``w``, the
    winning event, and ``event_ids``, the events counted so far).

    Events that an order has already counted are left out, so a batch that is
    merged again changes nothing.  An order has a handful of events, one for
    each step of its delivery, so the list stays short.
    """
    new = cl.dedup_events(batch)
    if current is not None:
        known = current.select("order_id", "event_ids")
        new = new.join(known, "order_id", "left").where(
            F.col("event_ids").isNull() | ~F.array_contains("event_ids", F.col("event_id"))).drop("event_ids")
    win = F.max(F.struct("event_ts", "ingested_at", "event_id", "store_id", "status")).alias("w")
    merged = new.groupBy("order_id").agg(win, F.collect_list("event_id").alias("event_ids"))
    if current is not None:
        merged = current.select(*merged.columns).unionByName(merged).groupBy("order_id").agg(
            F.max("w").alias("w"), F.flatten(F.collect_list("event_ids")).alias("event_ids"))
    return merged


def current_order_status(events: DataFrame) -> DataFrame:
    """Current status per order of a whole event log."""
    return status_table(status_batch_aggregate(cl.dedup_events(events)))


def order_status_upsert(spark: SparkSession, base: str, table: str | None = None,
                        root: str | None = None) -> DataFrame:
    """Merge the event log into the current status per order.

    The status is kept in a catalog table from run to run: the log is merged into
    its rows, and the table then switches to the result in one step.  By default
    each input folder has a table of its own, so that logs never mix.
    """
    table = table or f"order_status_{hashlib.sha256(base.encode()).hexdigest()[:12]}"
    current = spark.table(table) if spark.catalog.tableExists(table) else None
    merged = upsert_status(current, read_order_events(spark, base))
    kept = replace_table(merged, table, root or work_path(spark, "sinks"))
    return status_table(kept.withColumn("n_events", F.size("event_ids")))


def _creation_to_delivery(spark: SparkSession, base: str) -> DataFrame:
    """Minutes from each order's earliest CREADO event to its earliest
    ENTREGADO event, with the store of the CREADO event."""
    events = dedup_events(spark, base)
    lookup = spelling_lookup(read_order_events(spark, base).select("status"))
    folded = add_canonical(events, lookup, "status", "canonical") \
        .where(F.col("canonical").isin("CREADO", "ENTREGADO"))
    per_order = folded.groupBy("order_id").agg(
        F.min(F.when(F.col("canonical") == "CREADO", F.struct("event_ts", "store_id"))).alias("c"),
        F.min(F.when(F.col("canonical") == "ENTREGADO", F.col("event_ts"))).alias("delivered_at"))
    minutes = F.timestamp_diff("MICROSECOND", F.col("c.event_ts"), F.col("delivered_at")) / F.lit(60_000_000.0)
    return (per_order.where(F.col("c").isNotNull() & F.col("delivered_at").isNotNull())
            .select("order_id", F.col("c.store_id").alias("store_id"), minutes.alias("minutes"))
            .where(F.col("minutes") >= 0))


def delivery_duration_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per store: orders, mean, exact median and 90th percentile (linear
    interpolation) and maximum of creation-to-delivery minutes.

    The percentiles come from a range-partitioned rank selection, so a hot
    store never has its durations gathered in one task.  The durations are saved,
    so the log is read once.
    """
    d = cut_lineage(_creation_to_delivery(spark, base))
    moments = d.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("n_orders"), F.avg("minutes").alias("mean_minutes"),
        F.max("minutes").alias("max_minutes"))
    quantiles = exact_percentiles(d, "store_id", "minutes", [0.5, 0.9], ["p50_minutes", "p90_minutes"])
    return moments.join(quantiles.drop("n"), "store_id").select(
        "store_id", "n_orders", "mean_minutes", "p50_minutes", "p90_minutes", "max_minutes")


def approx_delivery_time_quantiles(spark: SparkSession, base: str,
                                   accuracy: int = 10_000) -> DataFrame:
    """Per store: exact order count, approximate median and 90th percentile of
    creation-to-delivery minutes (mergeable sketch, rank error ~1/accuracy)."""
    d = _creation_to_delivery(spark, base)
    q = F.percentile_approx("minutes", [0.5, 0.9], accuracy)
    out = d.groupBy("store_id").agg(F.count(F.lit(1)).alias("n_orders"), q.alias("_q"))
    return out.select("store_id", "n_orders", F.col("_q")[0].alias("p50_minutes"),
                      F.col("_q")[1].alias("p90_minutes"))


def approx_distinct_orders_daily(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct orders with any event per day (HyperLogLog++,
    relative standard deviation ``rsd``)."""
    events = read_order_events(spark, base)
    return events.groupBy(F.to_date("event_ts").alias("date")).agg(
        F.approx_count_distinct("order_id", rsd).alias("approx_orders"))


def event_order_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Orders where the event log and the fact export disagree on existence
    or on the canonical current status."""
    events_side = current_order_status(read_order_events(spark, base)).select(
        "order_id", F.col("status").alias("events_status"), F.lit(True).alias("_in_events"))
    facts = read_order_facts(spark, base)
    facts_side = cl.current_order_rows(facts, payload=()).select(
        "order_id", F.col("status").alias("facts_status"), F.lit(True).alias("_in_facts"))
    lookup = spelling_lookup(facts.select("status"), read_order_events(spark, base).select("status"))
    joined = facts_side.join(events_side, "order_id", "full_outer")
    joined = add_canonical(joined, lookup, "facts_status", "_fc")
    joined = add_canonical(joined, lookup, "events_status", "_ec")
    in_f, in_e = F.col("_in_facts").isNotNull(), F.col("_in_events").isNotNull()
    differ = F.col("_fc").isNull() | F.col("_ec").isNull() | (F.col("_fc") != F.col("_ec"))
    issue = (F.when(~in_f, "missing_in_facts").when(~in_e, "missing_in_events")
             .when(differ, "status_mismatch"))
    return (joined.withColumn("issue", issue).where(F.col("issue").isNotNull())
            .select("order_id", "issue", "facts_status", "events_status"))
