"""Daily training tables kept current from a stream of order exports.

The state store keeps the current row of every order, in blocks of neighbouring order
numbers.  When a batch brings a newer one, the old row is taken off its store, day and
status, and the new row is added to its own.  The signed counts of a batch are appended to the series, which is the sum
over the batches; feature rows are written again only where they changed.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from demandcast import TARGETS
from demandcast.functions.calendar import with_daily_calendar
from demandcast.operators import clean as cl
from demandcast.operators import features as ft
from demandcast.operators import series as sr
from demandcast.session import fresh_work_path
from demandcast.sources.tables import ORDER_FACTS, read_holidays
from demandcast.streaming.jobs import batch_rows, run_stream, table_source, write_batch_partition

STORE = ["store_id"]
# A row of an order as the state keeps it, compared in this order: times as text,
# which sorts as they do, and the least value in place of a null.
ROW_FIELDS = ("updated_at", "loaded_at", "has_status", "status", "store_id", "ordered_at")
ROW = ("updated_at string, loaded_at string, has_status boolean, status string, store_id long, "
       "ordered_at string")
NO_NUMBER = -(1 << 63)
# Session setting: how many neighbouring order numbers share an entry of the state
# store.  Raise it if order numbers lie far apart; it must not change later.
ORDER_BLOCK = "spark.demandcast.orderBlock"
DEFAULT_ORDER_BLOCK = 4096
SERIES = "store_id long, date date, total long, delivered long, cancelled long"
FEATURES = ["weekday", "is_weekend", "day_of_month", "month", "year", "is_holiday", *ft.MA_COLUMNS]


def replace_order_rows(key: tuple, batches: Iterator[pd.DataFrame],
                       state: GroupState) -> Iterator[pd.DataFrame]:
    """Keep the newest row of each order of a block; of those that changed, give the
    old row with sign -1 and the new one with sign 1."""
    current = pickle.loads(state.get[0]) if state.exists else {}
    before = {}
    for batch in batches:
        for order, *row in batch[["order_id", *ROW_FIELDS]].itertuples(index=False, name=None):
            old, row = current.get(order), tuple(row)
            if old is None or row > old:
                before.setdefault(order, old)
                current[order] = row
    if before:
        state.update((pickle.dumps(current),))
        rows = [(-1, *old) for old in before.values() if old] + [(1, *current[order]) for order in before]
        yield pd.DataFrame(rows, columns=["sign", *ROW_FIELDS])


def changed_order_rows(facts: DataFrame) -> DataFrame:
    """Old and new current rows, with a sign, of the orders that a batch of the
    stream ``facts`` changes.  The choice among rows is that of
    :func:`demandcast.operators.clean.current_order_rows`."""
    def text(name: str):
        return F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)

    size = int(facts.sparkSession.conf.get(ORDER_BLOCK, str(DEFAULT_ORDER_BLOCK)))
    rows = facts.select(F.coalesce("order_id", F.lit(NO_NUMBER)).alias("order_id"), text("updated_at"),
                        text("loaded_at"), F.col("status").isNotNull().alias("has_status"), text("status"),
                        F.coalesce("store_id", F.lit(NO_NUMBER)).alias("store_id"), text("ordered_at"))
    rows = rows.withColumn("block", F.expr(f"order_id div {size}"))
    return rows.groupBy("block").applyInPandasWithState(
        replace_order_rows, f"sign int, {ROW}", "orders binary", "update", GroupStateTimeout.NoTimeout)


def series_changes(changed: DataFrame) -> DataFrame:
    """Signed counts per store and day of changed order rows."""
    def time(name: str):
        return F.nullif(F.col(name), F.lit("")).cast("timestamp_ntz").alias(name)

    rows = changed.select("sign", time("loaded_at"), time("ordered_at"),
                          F.when(F.col("has_status"), F.col("status")).alias("status"),
                          F.nullif(F.col("store_id"), F.lit(NO_NUMBER)).alias("store_id"))
    valid = rows.where(cl.invalid_order_reason().isNull()).withColumn("order_date", F.to_date("ordered_at"))
    return sr.signed_daily_series(valid, STORE)


def daily_series_so_far(series: DataFrame) -> DataFrame:
    """Sum the changes of all batches; days without orders have total 0."""
    return series.groupBy("store_id", "date").agg(*[F.sum(t).alias(t) for t in TARGETS])


def process_orders(changed: DataFrame, batch_id: int, root: str, holidays: DataFrame) -> None:
    """Add a batch to the series, then write the feature rows that it changes.

    A changed day changes the averages of later rows too.  They are computed from
    the store's first changed day on, continued from the rows before it.
    """
    spark = changed.sparkSession
    write_batch_partition(series_changes(changed), f"{root}/series", batch_id)
    log = spark.read.schema(f"{SERIES}, batch_id long").parquet(f"{root}/series").where(F.col("batch_id") <= batch_id)
    since = log.where(F.col("batch_id") == batch_id).groupBy("store_id").agg(F.min("date").alias("since"))
    since = since.withColumnRenamed("store_id", "_store")
    days = daily_series_so_far(log).join(since, F.col("store_id").eqNullSafe(F.col("_store"))).drop("_store")
    live = days.where(F.col("total") > 0).withColumns({
        t: F.nullif(F.col(t), F.lit(0).cast("bigint")) for t in ("delivered", "cancelled")})
    earlier = ft.series_tail(live.where(F.col("date") < F.col("since")), STORE)
    averages = ft.continue_moving_averages(earlier, live.where(F.col("date") >= F.col("since")), STORE)
    rows = ft.fill_labels(with_daily_calendar(averages, holidays)).select("store_id", "date", *TARGETS, *FEATURES)
    gone = days.where((F.col("total") == 0) & (F.col("date") >= F.col("since"))).select("store_id", "date")
    write_batch_partition(rows.unionByName(gone, allowMissingColumns=True), f"{root}/features", batch_id)


def training_table(spark: SparkSession, root: str) -> DataFrame:
    """The newest version of each row of the training table."""
    table = spark.read.parquet(f"{root}/features")
    columns = [*TARGETS, *FEATURES]
    newest = table.groupBy("store_id", "date").agg(F.max_by(F.struct(*columns), "batch_id").alias("r"))
    return newest.where(F.col("r.total").isNotNull()).select("store_id", "date", "r.*")


def streamed_daily_series(spark: SparkSession, root: str) -> DataFrame:
    """Daily series of every store as of the last batch."""
    days = daily_series_so_far(batch_rows(spark, f"{root}/series", SERIES)).where(F.col("total") > 0)
    return days.withColumns({t: F.nullif(F.col(t), F.lit(0).cast("bigint")) for t in ("delivered", "cancelled")})


def stream_daily_features_by_store(spark: SparkSession, base: str, state_dir: str | None = None,
                                   source: str | None = None,
                                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the daily training table of every store current as order exports
    arrive.  It always equals the table built from all rows that have arrived."""
    root = (state_dir or fresh_work_path(spark, "stream_daily_features")).rstrip("/")
    holidays = read_holidays(spark, base)
    run_stream(spark, source or table_source(base, "order_facts"), ORDER_FACTS,
               lambda df, batch_id: process_orders(df, batch_id, root, holidays), f"{root}/_progress",
               max_files_per_trigger, changed_order_rows)
    return training_table(spark, root)
