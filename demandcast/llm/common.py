"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.session import fresh_work_path, table_path


def read_columns(spark: SparkSession, folder: str, table: str, *columns: str) -> DataFrame:
    """Read only ``columns`` of ``<folder>/<table>.parquet``."""
    return spark.read.parquet(table_path(folder, table)).select(*columns)


def parallelism(spark: SparkSession) -> int:
    """Number of tasks for work whose rows are small but costly."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def save(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once to ``path`` (a fresh shared folder) and read it back,
    so that later steps do not compute it again."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def number_array(values: list, kind: str) -> Column:
    """An array of numbers as one literal, so that a plan does not grow with it."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast(f"array<{kind}>")


def key_bounds(df: DataFrame, key: str, buckets: int) -> list[int]:
    """Ascending split points that cut an integer ``key`` into at most
    ``buckets`` ranges of about equal row counts."""
    if buckets < 2:
        return []
    steps = number_array([i / buckets for i in range(1, buckets)], "double")
    found = df.select(F.percentile_approx(key, steps, 100 * buckets).alias("b")).first()["b"]
    return sorted(set(found or []))


def range_bucket(key: Column, bounds: list[int]) -> Column:
    """Index of the range of :func:`key_bounds` that holds ``key``; null keys
    fall in range 0."""
    if not bounds:
        return F.lit(0)
    step = max(1, int(len(bounds) ** 0.5))
    at = F.size(F.filter(number_array(bounds[::step], "long"), lambda b: b < key))
    group = F.slice(number_array(bounds, "long"), F.greatest(at - 1, F.lit(0)) * step + 1, F.lit(step))
    inner = F.size(F.filter(group, lambda b: b < key))
    return F.when(key.isNull() | (at == 0), 0).otherwise((at - 1) * step + inner)


def sample_labelled(docs: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """text and label of the labelled rows of ``docs`` (doc_id, text), saved.

    ``labels`` has doc_id and label; rows where either is null are left out.
    If there are more than ``most``, a sample of about that size is drawn by a
    hash of doc_id.  The size is therefore bounded, and the labels are broadcast.
    """
    known = labels.where("doc_id IS NOT NULL AND label IS NOT NULL").dropDuplicates(["doc_id"])
    count = known.count()
    if count > most:
        share = int((1 << 30) * most / count)
        known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share)
    rows = docs.join(F.broadcast(known), "doc_id").select("text", "label")
    return save(rows, fresh_work_path(docs.sparkSession, "labelled"))
