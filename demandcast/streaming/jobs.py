"""Structured Streaming jobs over the status event log and the order facts.

Each job reads its table as a file stream with a declared schema, processes
micro-batches with ``foreachBatch`` and keeps its progress in a checkpoint
folder, so a stopped job restarts where it left off.

What must be known from earlier batches lies in Spark's state store under its
key: the events already seen, or the current row of each order.  A batch looks up
and writes only its own keys, so its cost does not grow with the batches before
it.  On large clusters keep that state in RocksDB
(``spark.sql.streaming.stateStore.providerClass``).

A batch writes only the rows that it adds, as the ``batch_id=<id>`` partition of
its table; readers merge the batches.  Spark replays a batch with the same id and
the same state after a failure, so a replay rewrites exactly the same rows:
nothing is lost or written twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandcast.functions.status import add_canonical, spelling_lookup
from demandcast.operators import clean as cl
from demandcast.plans import events as ev
from demandcast.session import fresh_work_path, table_path
from demandcast.sources.keyed import read_keyed, write_keyed_batch
from demandcast.sources.tables import ORDER_EVENTS, ORDER_FACTS

LATE_AFTER_HOURS = 2
LATE_EVENTS = ("event_id long, order_id long, store_id long, status string, event_ts timestamp_ntz, "
               "ingested_at timestamp_ntz, delay_minutes double")
HOURLY_COUNTS = "store_id long, window_start timestamp_ntz, n_orders long"
ORDER_STATUS = ("order_id bigint, w struct<event_ts:timestamp_ntz,ingested_at:timestamp_ntz,event_id:bigint,"
                "store_id:bigint,status:string>, n_events bigint")
ORDER_ROWS = ("order_id bigint, store_id bigint, ordered_at timestamp_ntz, channel string, amount double, "
              "status string, updated_at timestamp_ntz, loaded_at timestamp_ntz")


# -- SQL stating the final tables of the streams over the whole input, over
# -- tables registered under their own names; tests compare the jobs with it.
STREAM_EVENT_DEDUP_SQL = ev.EVENT_DEDUP_SQL
STREAM_ORDER_STATUS_SQL = ev.ORDER_STATUS_SQL
STREAM_LATE_EVENT_QUARANTINE_SQL = f"""
WITH d AS ({ev.EVENT_DEDUP_SQL})
SELECT event_id, order_id, store_id, status, event_ts, ingested_at,
       (epoch_us(ingested_at) - epoch_us(event_ts)) / 60000000.0 AS delay_minutes
FROM d WHERE epoch_us(ingested_at) - epoch_us(event_ts) > 7200000000
"""

# ------------------------------------------------------------------ table helpers

def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``; None if nothing has been written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    """Write ``df`` as partition ``batch_id`` of ``path``, replacing only it."""
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def batch_rows(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Rows of all batches written to ``path``; none before the first."""
    table = read_or_none(spark, path)
    return spark.createDataFrame([], schema) if table is None else table.drop("batch_id")


def table_source(base: str, name: str) -> str:
    """Stream source of a table that is one file or a folder of files.  Spark
    streams a single file only if a pattern names it, hence the brackets."""
    return table_path(base, name)[:-1] + "[t]"


def run_stream(spark: SparkSession, source: str, schema: T.StructType,
               process: Callable[[DataFrame, int], None], checkpoint: str,
               max_files_per_trigger: int | None = None,
               prepare: Callable[[DataFrame], DataFrame] = lambda df: df) -> None:
    """Run a file stream over ``source`` to the end of the available input, batch
    by batch.  ``prepare`` may keep state; ``process`` gets the rows of keys that
    changed in a batch."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (prepare(reader.parquet(source)).writeStream.foreachBatch(process).outputMode("update")
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


# ------------------------------------------------------------------ event streams

class EventStreamState:
    """Folders of one event-stream job: progress, kept events, outputs."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.checkpoint = f"{self.root}/_progress"
        self.events = f"{self.root}/events"
        self.status = f"{self.root}/order_status"
        self.counts = f"{self.root}/daily_status_counts"
        self.late = f"{self.root}/late_events"
        self.open_hours = f"{self.root}/open_hours"
        self.hourly = f"{self.root}/hourly_store_counts"
        self.missed = f"{self.root}/missed_orders"


def first_copies(events: DataFrame) -> DataFrame:
    """Earliest-ingested copy of each event, kept as state by ``event_id``, with the
    times of the first and of the latest batch that brought a copy."""
    copy = F.struct("ingested_at", "event_ts", "status", "order_id", "store_id", "source")
    return events.withColumn("_batch", F.current_timestamp()).groupBy("event_id").agg(
        F.min(copy).alias("e"), F.min("_batch").alias("first_batch"), F.max("_batch").alias("last_batch"))


def keep_new_events(changed: DataFrame, batch_id: int, state: EventStreamState) -> DataFrame:
    """Append the events that no earlier batch brought to the kept-events table
    and return them as written.  All copies of such an event are in this batch."""
    new = changed.where(F.col("first_batch") == F.col("last_batch")).select("event_id", "e.*")
    write_batch_partition(new.select(*cl.EVENT_COLUMNS), state.events, batch_id)
    return changed.sparkSession.read.schema(ORDER_EVENTS).parquet(f"{state.events}/batch_id={batch_id}")


def _late(df: DataFrame) -> DataFrame:
    delay = F.timestamp_diff("MICROSECOND", F.col("event_ts"), F.col("ingested_at")) / F.lit(60_000_000.0)
    return df.withColumn("delay_minutes", delay).where(F.col("delay_minutes") > LATE_AFTER_HOURS * 60)


def _with_canonical(df: DataFrame) -> DataFrame:
    return add_canonical(df, spelling_lookup(df.select("status")), "status", "canonical")


def process_event_batch(changed: DataFrame, batch_id: int, state: EventStreamState,
                        outputs: set[str]) -> None:
    new = keep_new_events(changed, batch_id, state)
    if "order_status" in outputs:
        write_keyed_batch(ev.status_batch_aggregate(new), state.status, "order_id", batch_id)
    if "daily_status_counts" in outputs:
        counts = (_with_canonical(new).groupBy("store_id", F.to_date("event_ts").alias("date"),
                                               F.col("canonical").alias("status"))
                  .agg(F.count(F.lit(1)).alias("n_events")))
        write_batch_partition(counts, state.counts, batch_id)
    if "late_events" in outputs:
        late = _late(new).select("event_id", "order_id", "store_id", "status", "event_ts",
                                 "ingested_at", "delay_minutes")
        write_batch_partition(late, state.late, batch_id)
    if "hourly_store_counts" in outputs:
        _hourly_batch(new, batch_id, state)


def _hourly_batch(new: DataFrame, batch_id: int, state: EventStreamState) -> None:
    """Emit, once, every hour that can no longer change, and carry the orders of
    the other hours (store, hour, order) on to the next batch.

    An hour is complete once an event ingested after its end plus the lateness
    limit has been seen: any later on-time event would have to be ingested before
    that.  This holds for files that arrive in ``ingested_at`` order.  Orders that
    come after their hour was emitted, out of that order, go to ``missed_orders``.
    """
    spark = new.sparkSession
    delay = F.timestamp_diff("MICROSECOND", F.col("event_ts"), F.col("ingested_at"))
    created = _with_canonical(new).where(
        (F.col("canonical") == "CREADO") & (delay <= LATE_AFTER_HOURS * 3_600_000_000))
    ts = F.col("event_ts")
    hour_start = F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
                                      F.lit(0), F.lit(0))
    orders = created.select("store_id", hour_start.alias("window_start"), "order_id").distinct()
    emitted = read_or_none(spark, state.hourly)
    closed = None if emitted is None else emitted.where(F.col("batch_id") < batch_id).agg(
        F.max("window_start")).first()[0]
    if closed is not None:
        write_batch_partition(orders.where(F.col("window_start") <= F.lit(closed)), state.missed, batch_id)
        orders = orders.where(F.col("window_start") > F.lit(closed))
    carried = read_or_none(spark, f"{state.open_hours}/batch_id={batch_id - 1}")
    if carried is not None:
        orders = orders.unionByName(carried).distinct()
    seen_until = new.agg(F.max("ingested_at")).first()[0]
    limit = F.lit(seen_until).cast("timestamp_ntz") - F.expr(f"INTERVAL {LATE_AFTER_HOURS + 1} HOURS")
    complete = F.coalesce(F.col("window_start") <= limit, F.lit(False))
    write_batch_partition(orders.where(~complete), state.open_hours, batch_id)
    write_batch_partition(_orders_per_hour(orders.where(complete)), state.hourly, batch_id)


def _orders_per_hour(orders: DataFrame) -> DataFrame:
    return orders.groupBy("store_id", "window_start").agg(F.count(F.lit(1)).alias("n_orders"))


def run_event_stream(spark: SparkSession, base: str, source: str | None, state_dir: str,
                     outputs: set[str], max_files_per_trigger: int | None = None) -> EventStreamState:
    """Stream ``source`` (a folder of event files), or else the event table of
    ``base``, through :func:`process_event_batch`."""
    state = EventStreamState(state_dir)
    run_stream(spark, source or table_source(base, "order_events"), ORDER_EVENTS,
               lambda df, bid: process_event_batch(df, bid, state, outputs),
               state.checkpoint, max_files_per_trigger, first_copies)
    return state


def stream_event_dedup(spark: SparkSession, base: str, state_dir: str | None = None,
                       source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the event log into a table with one row per event_id."""
    state = run_event_stream(spark, base, source,
                             state_dir or fresh_work_path(spark, "stream_event_dedup"), set(),
                             max_files_per_trigger)
    return spark.read.parquet(state.events).select(*cl.EVENT_COLUMNS)


def stream_order_status_upsert(spark: SparkSession, base: str, state_dir: str | None = None,
                               source: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the event log into the current status per order.  Each batch adds
    the winning event and the event count of its orders to a table bucketed by
    order; reading it merges them without a shuffle."""
    state = run_event_stream(spark, base, source,
                             state_dir or fresh_work_path(spark, "stream_order_status"),
                             {"order_status"}, max_files_per_trigger)
    return ev.status_table(ev.merge_status(read_keyed(spark, state.status, ORDER_STATUS, "order_id")))


def stream_daily_status_counts(spark: SparkSession, base: str, state_dir: str | None = None,
                               source: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the event log into live daily counts per store and status."""
    state = run_event_stream(spark, base, source,
                             state_dir or fresh_work_path(spark, "stream_daily_counts"),
                             {"daily_status_counts"}, max_files_per_trigger)
    counts = batch_rows(spark, state.counts, "store_id long, date date, status string, n_events long")
    return counts.groupBy("store_id", "date", "status").agg(F.sum("n_events").alias("n_events"))


def stream_late_event_quarantine(spark: SparkSession, base: str, state_dir: str | None = None,
                                 source: str | None = None,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Divert events ingested more than two hours after they happened."""
    state = run_event_stream(spark, base, source,
                             state_dir or fresh_work_path(spark, "stream_late_events"),
                             {"late_events"}, max_files_per_trigger)
    return batch_rows(spark, state.late, LATE_EVENTS)


def stream_hourly_store_counts(spark: SparkSession, base: str, state_dir: str | None = None,
                               source: str | None = None,
                               max_files_per_trigger: int | None = None,
                               flush: bool = True) -> DataFrame:
    """Distinct orders created per store and hour from on-time events; each
    window is emitted once, when complete.  ``flush`` returns the windows still
    open when the available input ends as well, without emitting them: later
    input can still add to them.  Files must arrive in ``ingested_at`` order."""
    state = run_event_stream(spark, base, source,
                             state_dir or fresh_work_path(spark, "stream_hourly_counts"),
                             {"hourly_store_counts"}, max_files_per_trigger)
    out = batch_rows(spark, state.hourly, HOURLY_COUNTS)
    carried = read_or_none(spark, state.open_hours)
    if flush and carried is not None:
        # Hours after the newest emitted one are still open; earlier ones are final.
        closed = out.agg(F.max("window_start")).first()[0]
        if closed is not None:
            carried = carried.where(F.col("window_start") > F.lit(closed))
        out = out.unionByName(_orders_per_hour(carried.drop("batch_id").distinct()))
    return out.select("store_id", "window_start", "n_orders")


# ------------------------------------------------------------------ order facts

def process_facts_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    """Add the newest row of each order of a batch to the table of order rows."""
    write_keyed_batch(cl.current_order_rows(batch), f"{root}/orders", "order_id", batch_id)


def loaded_orders(spark: SparkSession, state_dir: str) -> DataFrame:
    """Current row of every order loaded so far.  The table is bucketed by
    order, so the batches are merged without a shuffle."""
    return cl.current_order_rows(read_keyed(spark, f"{state_dir.rstrip('/')}/orders", ORDER_ROWS, "order_id"))


def order_facts_incremental_load(spark: SparkSession, base: str, state_dir: str | None = None,
                                 source: str | None = None,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Load fact exports as they arrive into the clean order table; restarts from
    the saved progress.  :func:`incremental_quarantine` gives the orders left out."""
    root = (state_dir or fresh_work_path(spark, "order_facts_load")).rstrip("/")
    run_stream(spark, source or table_source(base, "order_facts"), ORDER_FACTS,
               lambda df, bid: process_facts_batch(df, bid, root), f"{root}/_progress",
               max_files_per_trigger)
    return cl.valid_orders(loaded_orders(spark, root))


def incremental_quarantine(spark: SparkSession, state_dir: str) -> DataFrame:
    """Orders loaded by :func:`order_facts_incremental_load` whose current row is
    not valid, with the reason."""
    return cl.invalid_orders(loaded_orders(spark, state_dir))
