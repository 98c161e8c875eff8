"""Declared schemas of the input tables and readers that use them.

Reading with a declared schema (instead of inferring it) keeps a job's types
stable when a file is missing a column or carries an extra one, and lets the
Parquet reader prune every column a query does not use.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandcast.session import table_path

NTZ = T.TimestampNTZType()

ORDER_FACTS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("store_id", T.LongType()),
    T.StructField("ordered_at", NTZ),
    T.StructField("status", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("delivery_note", T.StringType()),
    T.StructField("updated_at", NTZ),
    T.StructField("loaded_at", NTZ),
])

ORDER_EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("store_id", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("event_ts", NTZ),
    T.StructField("ingested_at", NTZ),
    T.StructField("source", T.StringType()),
])

STATUS_SUMMARY = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("status", T.StringType()),
    T.StructField("orders", T.LongType()),
    T.StructField("store_id", T.LongType()),
    T.StructField("sheet", T.StringType()),
])

WORKBOOKS = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modified_at", NTZ),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

HOLIDAY_CALENDAR = T.StructType([
    T.StructField("holiday_date", T.DateType()),
    T.StructField("holiday_name", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("region", T.StringType()),
])

STORES = T.StructType([
    T.StructField("store_id", T.LongType()),
    T.StructField("store_code", T.StringType()),
    T.StructField("store_name", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("opened_on", T.DateType()),
    T.StructField("daily_capacity", T.IntegerType()),
])

PUBLISHED_FORECASTS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("store_id", T.LongType()),
    T.StructField("forecast_date", T.DateType()),
    T.StructField("total_pred", T.LongType()),
    T.StructField("delivered_pred", T.LongType()),
    T.StructField("cancelled_pred", T.LongType()),
    T.StructField("generated_at", NTZ),
])

SCHEMAS = {
    "order_facts": ORDER_FACTS,
    "order_events": ORDER_EVENTS,
    "status_summary": STATUS_SUMMARY,
    "workbooks": WORKBOOKS,
    "holiday_calendar": HOLIDAY_CALENDAR,
    "stores": STORES,
    "published_forecasts": PUBLISHED_FORECASTS,
}


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` (``<base>/<name>.parquet``) with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def read_summary_files(spark: SparkSession, path: str, fmt: str = "csv",
                       date_format: str = "yyyy-MM-dd") -> DataFrame:
    """Read long status summary files (CSV with a header, or Parquet) with the
    declared summary schema; CSV dates are parsed with ``date_format``, and a
    malformed value fails the read rather than turning into a silent null."""
    reader = spark.read.schema(STATUS_SUMMARY)
    if fmt == "csv":
        return (reader.option("header", True).option("dateFormat", date_format)
                .option("mode", "FAILFAST").csv(path))
    return reader.format(fmt).load(path)


def read_workbook_folder(spark: SparkSession, folder: str, pattern: str = "*.xlsx") -> DataFrame:
    """List uploaded workbook files as binary rows (path, modified_at, length,
    content), the shape the workbook decoder takes."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
             .option("recursiveFileLookup", True).load(folder))
    return files.select("path", files["modificationTime"].cast("timestamp_ntz").alias("modified_at"),
                        "length", "content")


def date_range_conditions(column: str, first: _dt.date, last: _dt.date, parts: int) -> list[str]:
    """SQL conditions that cut the dates of ``column`` into at most ``parts`` ranges
    of equal length between ``first`` and ``last``.  Every date meets exactly one:
    the first and the last range also take the dates before and after."""
    days = (last - first).days + 1
    if days < 1 or parts < 1:
        raise ValueError("need at least one day and one part")
    parts = min(parts, days)
    starts = [f"DATE '{first + _dt.timedelta(days=days * i // parts)}'" for i in range(1, parts)]
    if not starts:
        return [f"{column} IS NOT NULL"]
    between = [f"{column} >= {low} AND {column} < {high}" for low, high in zip(starts, starts[1:])]
    return [f"{column} < {starts[0]}", *between, f"{column} >= {starts[-1]}"]


def read_status_counts_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str],
                            date_col: str = "fecha_pedido", status_col: str = "estado",
                            dates: tuple[_dt.date, _dt.date] | None = None, parts: int = 8) -> DataFrame:
    """Daily order counts per raw status of delivered and cancelled orders,
    computed inside the database (the filter and the aggregate are pushed
    into the query), as ``date, status, orders``.

    With ``dates``, the first and last order date, the read is split into ``parts``
    date ranges, each with a connection of its own."""
    query = (f"(SELECT CAST({date_col} AS DATE) AS date, {status_col} AS status, "
             f"COUNT(*) AS orders FROM {table} "
             f"WHERE LOWER({status_col}) IN ('entregado', 'cancelado') AND {date_col} IS NOT NULL "
             f"GROUP BY CAST({date_col} AS DATE), {status_col}) counts")
    ranges = {"predicates": date_range_conditions("date", *dates, parts)} if dates else {}
    df = spark.read.jdbc(url, query, properties=properties, **ranges)
    return df.select(F.col("date").cast("date"), F.col("status").cast("string"),
                     F.col("orders").cast("bigint"))


def read_summary(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "status_summary")


def read_order_facts(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "order_facts")


def read_order_events(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "order_events")


def read_holidays(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "holiday_calendar")


def read_stores(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "stores")


def read_published(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "published_forecasts")


def read_workbooks(spark: SparkSession, base: str, table: str = "workbooks") -> DataFrame:
    return spark.read.schema(SCHEMAS["workbooks"]).parquet(table_path(base, table))
