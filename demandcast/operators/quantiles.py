"""Exact, linearly interpolated percentiles per group, without gathering a
group in one task.

Rows are range-partitioned by (group, value), so a hot group is spread over
many partitions.  Counts per (partition, group) give each partition's rank
offset within its group (a small table); a row's rank is that offset plus its
position inside the partition.  Only the rows at the two ranks around
``(n - 1) q`` are kept and interpolated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandcast.session import cut_lineage


def exact_percentiles(df: DataFrame, group: str, value: str, qs: Sequence[float],
                      names: Sequence[str], partitions: int | None = None) -> DataFrame:
    """One row per ``group`` with ``n`` and one column per quantile: the value
    at position ``(n - 1) q`` of the group's sorted values, interpolated
    linearly between neighbours.  Null values are ignored."""
    spark = df.sparkSession
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = (df.select(group, value).where(F.col(value).isNotNull())
            .repartitionByRange(partitions, group, value)
            .withColumn("_pid", F.spark_partition_id()))
    # Range bounds are sampled, so the rows are dealt once and kept.
    rows = cut_lineage(rows)
    counts = rows.groupBy("_pid", group).agg(F.count(F.lit(1)).alias("_c"))
    before = Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_pid", group, F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_offset"),
        F.sum("_c").over(Window.partitionBy(group)).alias("n"))
    local = Window.partitionBy("_pid", group).orderBy(value)
    ranked = rows.join(offsets, ["_pid", group]).withColumn(
        "_rank", F.col("_offset") + F.row_number().over(local) - 1)
    wanted = []
    for q in qs:
        pos = (F.col("n") - 1) * F.lit(q)
        wanted += [F.floor(pos), F.ceil(pos)]
    picked = ranked.where(F.array_contains(F.array(*wanted), F.col("_rank")))
    aggs = [F.first("n").alias("n")]
    for q, name in zip(qs, names):
        pos = (F.col("n") - 1) * F.lit(q)
        lo_v = F.max(F.when(F.col("_rank") == F.floor(pos), F.col(value)))
        hi_v = F.max(F.when(F.col("_rank") == F.ceil(pos), F.col(value)))
        frac = F.first(pos - F.floor(pos))
        aggs += [lo_v.alias(f"_{name}_lo"), hi_v.alias(f"_{name}_hi"), frac.alias(f"_{name}_f")]
    out = picked.groupBy(group).agg(*aggs)
    return out.select(group, "n", *[
        (F.col(f"_{n}_lo") + F.col(f"_{n}_f") * (F.col(f"_{n}_hi") - F.col(f"_{n}_lo"))).alias(n)
        for n in names])
