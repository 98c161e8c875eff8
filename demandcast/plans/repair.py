"""The order table completed from the status event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.functions.status import add_canonical, spelling_lookup
from demandcast.operators import clean as cl
from demandcast.plans.events import EVENT_DEDUP_SQL, ORDER_STATUS_SQL, status_batch_aggregate, status_table
from demandcast.plans.orders import RANKED_ORDERS_SQL
from demandcast.session import fresh_work_path
from demandcast.sources.tables import read_order_events, read_order_facts

SETTLED = ("ENTREGADO", "CANCELADO", "RECHAZADO", "DEVUELTO")
REPAIRED_COLUMNS = ("order_id", "store_id", "ordered_at", "order_date", "status", "time_source")

# ``canonical`` is a function of the SQL engine: demandcast.functions.status.canonical_text.
ORDER_FACTS_REPAIRED_SQL = f"""
WITH f AS (SELECT order_id, store_id, canonical(status) AS status, updated_at,
                  CASE WHEN ordered_at >= TIMESTAMP '2000-01-01' AND ordered_at <= loaded_at THEN ordered_at END AS ordered_at
           FROM ({RANKED_ORDERS_SQL}) WHERE rn = 1),
e AS (SELECT order_id, store_id, canonical(status) AS status, status_at FROM ({ORDER_STATUS_SQL})),
c AS (SELECT order_id, MIN(event_ts) AS created_at FROM ({EVENT_DEDUP_SQL})
      WHERE canonical(status) = 'CREADO' AND event_ts >= TIMESTAMP '2000-01-01' AND event_ts <= ingested_at GROUP BY order_id),
s AS (SELECT order_id, COALESCE(f.store_id, e.store_id) AS store_id, f.ordered_at AS facts_time,
             COALESCE(f.ordered_at, created_at) AS ordered_at, f.status AS fs, e.status AS es, updated_at, status_at,
             f.status IN ('ENTREGADO', 'CANCELADO', 'RECHAZADO', 'DEVUELTO') AS f_settled,
             e.status IN ('ENTREGADO', 'CANCELADO', 'RECHAZADO', 'DEVUELTO') AS e_settled
      FROM f FULL JOIN e USING (order_id) LEFT JOIN c USING (order_id))
SELECT order_id, store_id, ordered_at, CAST(ordered_at AS DATE) AS order_date,
       CASE WHEN es IS NULL THEN fs WHEN fs IS NULL THEN es WHEN f_settled AND NOT e_settled THEN fs
            WHEN e_settled AND NOT f_settled OR status_at > updated_at THEN es ELSE fs END AS status,
       CASE WHEN facts_time IS NOT NULL THEN 'facts' ELSE 'events' END AS time_source
FROM s WHERE ordered_at IS NOT NULL
"""


def logged_orders(events: DataFrame, spellings: DataFrame) -> DataFrame:
    """Current status of each order in the log (once per event) and ``created_at``, its
    earliest creation at a possible time."""
    log = add_canonical(cl.dedup_events(events), spellings, "status", "canonical")
    possible = (F.col("event_ts") >= F.lit(cl.EARLIEST_VALID_ORDER).cast("timestamp_ntz")) & (
        F.col("event_ts") <= F.col("ingested_at"))
    created = F.min(F.when((F.col("canonical") == "CREADO") & possible, F.col("event_ts"))).alias("created_at")
    return status_batch_aggregate(log, created)


def repair_orders(facts: DataFrame, events: DataFrame) -> DataFrame:
    """One row per order of either table.

    The order time is that of the facts if valid, else of the order's creation in the log;
    ``time_source`` tells which, and is null if there is none.  Of two statuses a settled
    one counts, else the later one; both are in canonical spelling.
    """
    spellings = spelling_lookup(facts.select("status"), events.select("status"))
    current = cl.current_order_rows(facts, cl.SERIES_PAYLOAD)
    current = add_canonical(current, spellings, "status", "f_status").select(
        "order_id", F.col("store_id").alias("f_store"), "f_status", F.col("updated_at").alias("f_at"),
        F.when(cl.invalid_order_reason().isNull(), F.col("ordered_at")).alias("f_ordered_at"))
    logged = logged_orders(events, spellings)
    logged = add_canonical(status_table(logged).join(logged.select("order_id", "created_at"), "order_id"),
                           spellings, "status", "e_status").select(
        "order_id", F.col("store_id").alias("e_store"), "e_status", F.col("status_at").alias("e_at"), "created_at")
    both = current.join(logged, "order_id", "full_outer")
    f, e = F.col("f_status"), F.col("e_status")
    from_log = F.when(f.isNull() | e.isNull(), f.isNull()).when(
        f.isin(*SETTLED) != e.isin(*SETTLED), e.isin(*SETTLED)).otherwise(
        F.coalesce(F.col("e_at") > F.col("f_at"), F.lit(False)))
    ordered_at = F.coalesce("f_ordered_at", "created_at")
    return both.select(
        "order_id", F.coalesce("f_store", "e_store").alias("store_id"), ordered_at.alias("ordered_at"),
        F.to_date(ordered_at).alias("order_date"), F.when(from_log, e).otherwise(f).alias("status"),
        F.when(F.col("f_ordered_at").isNotNull(), "facts").when(F.col("created_at").isNotNull(), "events").alias("time_source"))


def order_facts_repaired(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Complete the order table from the event log and return it as written.

    ``out_dir`` (a new folder per run by default) is partitioned by ``time_source``; the
    partition without one is the quarantine of orders for which no time is found."""
    repaired = repair_orders(read_order_facts(spark, base), read_order_events(spark, base))
    out_dir = out_dir or fresh_work_path(spark, "order_facts_repaired")
    repaired.write.mode("errorifexists").partitionBy("time_source").parquet(out_dir)
    written = spark.read.schema(repaired.schema).parquet(out_dir)
    return written.where(F.col("time_source").isNotNull()).select(*REPAIRED_COLUMNS)
