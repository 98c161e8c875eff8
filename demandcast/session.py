"""Session helpers: a shared work folder for checkpoints and written tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Largest number of rows a side may have to be broadcast in a join after a
# size check; beyond it the join shuffles.
BROADCAST_ROW_LIMIT = 200_000


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    The cluster names this folder; it is only set here when it is unset and
    the session runs in local mode (tests, a laptop).
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster")
        path = tempfile.mkdtemp(prefix="demandcast-ckpt-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared work folder, for tables a job writes."""
    root = checkpoint_root(spark).rstrip("/")
    return "/".join([root, "demandcast", *parts])


def fresh_work_path(spark: SparkSession, name: str) -> str:
    """A new, unused path below the shared work folder."""
    return work_path(spark, f"{name}-{uuid.uuid4().hex[:12]}")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the shared checkpoint folder.

    Survives executor loss, unlike a local checkpoint.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def small_enough_to_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> bool:
    """Size check before broadcasting: count at most ``limit + 1`` rows."""
    return df.limit(limit + 1).count() <= limit


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet") if "://" not in base else f"{base.rstrip('/')}/{name}.parquet"
