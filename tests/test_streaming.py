"""Stream jobs equal their batch counterparts, in any batch sizes, across
restarts and replayed batches."""

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from demandcast.operators import clean as cl
from demandcast.plans import events as ev
from demandcast.plans import orders
from demandcast.streaming import features as sf
from demandcast.streaming import jobs as sj
from demandcast.sources.tables import ORDER_EVENTS, ORDER_FACTS


def write_chunks(spark, base, table, schema, order_col, folder, n_chunks):
    """Split a table into files in arrival order, one per stream batch."""
    df = spark.read.schema(schema).parquet(f"{base}/{table}.parquet")
    ranked = df.withColumn("_chunk", F.ntile(n_chunks).over(Window.orderBy(order_col)))
    for i in range(1, n_chunks + 1):
        ranked.where(F.col("_chunk") == i).drop("_chunk").coalesce(1) \
            .write.parquet(f"{folder}/part{i:03d}")
    return [f"{folder}/part{i:03d}" for i in range(1, n_chunks + 1)]


def same_rows(a, b):
    cols = a.columns
    assert a.count() == b.count()
    assert a.select(*cols).exceptAll(b.select(*cols)).count() == 0


@pytest.fixture(scope="module")
def event_chunks(spark, odd, tmp_path_factory):
    root = tmp_path_factory.mktemp("event-chunks")
    write_chunks(spark, odd, "order_events", ORDER_EVENTS, "ingested_at", str(root / "staging"), 4)
    return root


def _stream_folder(root, k, name=None):
    """A new stream source folder holding the first ``k`` chunk files, with
    modification times in arrival order (the order a file stream reads)."""
    import uuid
    src = root / "staging"
    dst = root / (name or f"src-{uuid.uuid4().hex[:8]}")
    dst.mkdir(exist_ok=True)
    for i, part in enumerate(sorted(src.iterdir())[:k]):
        for f in part.glob("*.parquet"):
            target = dst / f"chunk{i:03d}.parquet"
            if not target.exists():
                shutil.copy(f, target)
                os.utime(target, (1_700_000_000 + 60 * i, 1_700_000_000 + 60 * i))
    return str(dst)


def test_dedup_and_status_in_small_batches(spark, odd, event_chunks, tmp_path):
    src = _stream_folder(event_chunks, 4)
    state = str(tmp_path / "state")
    dedup = sj.stream_event_dedup(spark, odd, state_dir=state, source=src, max_files_per_trigger=1)
    same_rows(dedup, ev.event_log_dedup(spark, odd))
    status = sj.stream_order_status_upsert(spark, odd, state_dir=str(tmp_path / "s2"), source=src,
                                           max_files_per_trigger=1)
    same_rows(status, ev.order_status_upsert(spark, odd))


def test_restart_and_replay(spark, odd, event_chunks, tmp_path):
    state = str(tmp_path / "state")
    name = f"restart-{os.getpid()}"
    part = _stream_folder(event_chunks, 2, name)
    sj.stream_daily_status_counts(spark, odd, state_dir=state, source=part, max_files_per_trigger=1)
    # More files arrive; the restarted job reads only the new ones.
    _stream_folder(event_chunks, 4, name)
    counts = sj.stream_daily_status_counts(spark, odd, state_dir=state, source=part,
                                           max_files_per_trigger=1)
    expected = (ev.event_log_dedup(spark, odd).transform(sj._with_canonical)
                .groupBy("store_id", F.to_date("event_ts").alias("date"), F.col("canonical").alias("status"))
                .agg(F.count("*").alias("n_events")))
    same_rows(counts, expected)
    # The last batch runs again if its completion was not recorded.
    forget_last_batch(f"{state}/_progress")
    again = sj.stream_daily_status_counts(spark, odd, state_dir=state, source=part, max_files_per_trigger=1)
    same_rows(again, expected)


def forget_last_batch(progress):
    """Drop the record that the last batch was completed, as if the job had
    stopped just before it."""
    last = max(int(name) for name in os.listdir(f"{progress}/commits") if name.isdigit())
    for name in (f"{last}", f".{last}.crc"):
        if os.path.exists(f"{progress}/commits/{name}"):
            os.remove(f"{progress}/commits/{name}")


def test_late_events_and_hourly(spark, odd, event_chunks, tmp_path):
    src = _stream_folder(event_chunks, 4)
    late = sj.stream_late_event_quarantine(spark, odd, state_dir=str(tmp_path / "l"), source=src,
                                           max_files_per_trigger=2)
    dedup = ev.event_log_dedup(spark, odd)
    expected = sj._late(dedup).select(*late.columns)
    same_rows(late, expected)
    hourly = sj.stream_hourly_store_counts(spark, odd, state_dir=str(tmp_path / "h"), source=src,
                                           max_files_per_trigger=1)
    on_time = sj._with_canonical(dedup).where(F.col("canonical") == "CREADO").join(
        expected.select("event_id"), "event_id", "left_anti")
    want = on_time.groupBy("store_id", F.date_trunc("hour", "event_ts").cast("timestamp_ntz")
                           .alias("window_start")).agg(F.countDistinct("order_id").alias("n_orders"))
    same_rows(hourly, want)
    assert hourly.groupBy("store_id", "window_start").count().where("count > 1").count() == 0


def test_incremental_fact_load(spark, odd, tmp_path):
    folder = str(tmp_path / "facts")
    write_chunks(spark, odd, "order_facts", ORDER_FACTS, "loaded_at", folder, 3)
    src = str(tmp_path / "facts_src")
    os.makedirs(src)
    for i, part in enumerate(sorted(os.listdir(folder))):
        for f in os.listdir(os.path.join(folder, part)):
            if f.endswith(".parquet"):
                shutil.copy(os.path.join(folder, part, f), os.path.join(src, f"c{i}.parquet"))
    state = str(tmp_path / "state")
    clean = sj.order_facts_incremental_load(spark, odd, state_dir=state, source=src, max_files_per_trigger=1)
    facts = spark.read.schema(ORDER_FACTS).parquet(f"{odd}/order_facts.parquet")
    same_rows(clean.select("order_id", "order_date", "status", "updated_at"),
              cl.clean_orders(facts).select("order_id", "order_date", "status", "updated_at"))
    same_rows(sj.incremental_quarantine(spark, state).select("order_id", "reason"),
              cl.quarantined_orders(facts).select("order_id", "reason"))


def test_loaded_orders_merge_without_a_shuffle(spark, odd, tmp_path):
    sj.order_facts_incremental_load(spark, odd, state_dir=str(tmp_path))
    plan = sj.loaded_orders(spark, str(tmp_path))._jdf.queryExecution().executedPlan().toString()
    assert "Bucketed: true" in plan and "Exchange" not in plan


def test_training_table_follows_the_exports(spark, odd, tmp_path):
    chunks = write_chunks(spark, odd, "order_facts", ORDER_FACTS, "loaded_at", str(tmp_path / "parts"), 3)
    src, seen, state = tmp_path / "src", tmp_path / "seen", str(tmp_path / "state")
    os.makedirs(src)
    os.makedirs(seen / "order_facts.parquet")
    shutil.copy(f"{odd}/holiday_calendar.parquet", seen)
    for i, chunk in enumerate(chunks):
        for file in os.listdir(chunk):
            if file.endswith(".parquet"):
                for folder in (src, seen / "order_facts.parquet"):
                    shutil.copy(f"{chunk}/{file}", folder / f"part{i}.parquet")
        table = sf.stream_daily_features_by_store(spark, odd, state_dir=state, source=str(src))
        same_rows(table, orders.daily_features_by_store(spark, str(seen)))
    same_rows(sf.streamed_daily_series(spark, state), orders.daily_series_by_store(spark, odd))
    forget_last_batch(f"{state}/_progress")
    table = sf.stream_daily_features_by_store(spark, odd, state_dir=state, source=str(src))
    same_rows(table, orders.daily_features_by_store(spark, odd))


def test_an_order_moves_between_stores_and_days(spark, tmp_path):
    """One order, made up for the test, is corrected and then cancelled out."""
    source, state = str(tmp_path / "in"), str(tmp_path / "state")
    spark.createDataFrame([], "holiday_date date, holiday_name string, kind string, region string").write.parquet(
        str(tmp_path / "holiday_calendar.parquet"))
    day = dt.datetime(2024, 3, 1, 10)
    for hours, store, ordered_at, status, want in (
            (1, 1, day, "ENTREGADO", [(1, day.date(), 1, 1, 0)]),
            (2, 2, day + dt.timedelta(days=-1), "CANCELADO", [(2, dt.date(2024, 2, 29), 1, 0, 1)]),
            (0, 3, day, "ENTREGADO", [(2, dt.date(2024, 2, 29), 1, 0, 1)]),  # an older version, late
            (3, 2, None, "ENTREGADO", [])):
        at = day + dt.timedelta(hours=hours)
        spark.createDataFrame([(7, store, ordered_at, status, None, None, None, at, day + dt.timedelta(days=1))],
                              ORDER_FACTS).coalesce(1).write.mode("append").parquet(source)
        got = sf.stream_daily_features_by_store(spark, str(tmp_path), state_dir=state, source=source)
        assert [tuple(r) for r in got.select("store_id", "date", "total", "delivered", "cancelled").collect()] == want


def test_neighbouring_orders_share_a_state_entry(spark, tmp_path):
    """300 orders, made up for the test, of which two are cancelled later."""
    source, state = str(tmp_path / "in"), str(tmp_path / "state")
    spark.createDataFrame([], "holiday_date date, holiday_name string, kind string, region string").write.parquet(
        str(tmp_path / "holiday_calendar.parquet"))
    at = dt.datetime(2024, 3, 1, 10)
    for hours, ids, status, want in ((1, range(8192, 8492), "ENTREGADO", (300, 300, 0)),
                                     (2, (8200, 8300), "CANCELADO", (300, 298, 2))):
        rows = [(i, 1, at, status, None, None, None, at + dt.timedelta(hours=hours), at + dt.timedelta(days=1))
                for i in ids]
        spark.createDataFrame(rows, ORDER_FACTS).coalesce(1).write.mode("append").parquet(source)
        got = sf.stream_daily_features_by_store(spark, str(tmp_path), state_dir=state, source=source)
        assert [tuple(r) for r in got.select("total", "delivered", "cancelled").collect()] == [want]
        assert spark.read.format("statestore").load(f"{state}/_progress").count() == 1


def test_orders_after_their_hour_are_kept_apart(spark, tmp_path):
    source, state = str(tmp_path / "in"), str(tmp_path / "state")
    for minutes in ((1, 600), (2, 601)):  # the second file holds an order of an hour that is closed by then
        made_up_events(spark, *minutes).coalesce(1).write.mode("append").parquet(source)
        got = sj.stream_hourly_store_counts(spark, "", state_dir=state, source=source)
    assert {r.n_orders for r in got.collect()} == {1, 2}
    missed = spark.read.parquet(sj.EventStreamState(state).missed)
    assert [r.order_id for r in missed.collect()] == [2]


def made_up_events(spark, *times, late=0):
    """Orders created at the given minutes of one hour; made up for the test."""
    start = dt.datetime(2024, 3, 1, 10)
    rows = [(i, i, 1, "CREADO", start + dt.timedelta(minutes=i), start + dt.timedelta(minutes=i + late))
            for i in times]
    return spark.createDataFrame(rows, "event_id long, order_id long, store_id long, status string, "
                                       "event_ts timestamp_ntz, ingested_at timestamp_ntz")


def test_open_hours_grow_after_a_restart(spark, tmp_path):
    source, state = str(tmp_path / "in"), str(tmp_path / "state")
    for times, want in (((1, 2), 2), ((3,), 3)):
        made_up_events(spark, *times).coalesce(1).write.mode("append").parquet(source)
        got = sj.stream_hourly_store_counts(spark, "", state_dir=state, source=source)
        assert [r.n_orders for r in got.collect()] == [want]


def test_tables_of_many_files_and_no_late_events(spark, tmp_path):
    made_up_events(spark, *range(6)).repartition(3).write.parquet(str(tmp_path / "order_events.parquet"))
    assert sj.stream_event_dedup(spark, str(tmp_path)).count() == 6
    assert sj.stream_late_event_quarantine(spark, str(tmp_path)).count() == 0


def test_status_table_ignores_repeated_batches(spark, tmp_path):
    for part in ((0, 1, 2), (0, 1, 2), (2, 3)):
        base = str(tmp_path / "-".join(map(str, part)))
        # Two events of one order for each number.
        events = made_up_events(spark, *part)
        later = events.withColumns({"event_id": F.col("event_id") + 10, "status": F.lit("ENTREGADO"),
                                    "event_ts": F.col("event_ts") + F.expr("INTERVAL 1 HOUR")})
        events.unionByName(later).write.mode("ignore").parquet(f"{base}/order_events.parquet")
        got = ev.order_status_upsert(spark, base, table="status_test", root=str(tmp_path / "sink"))
    assert {(r.order_id, r.status, r.event_id, r.n_events) for r in got.collect()} == {
        (i, "ENTREGADO", i + 10, 2) for i in range(4)}
