"""Tables that grow batch by batch and are merged by a key when read.

Such a table is partitioned by batch and bucketed by its key.  A batch writes
only its own rows, so its cost does not grow with the table, and a batch that is
written again replaces just itself.  Rows of one key lie in the same bucket in
every batch, so merging them by the key needs no shuffle.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = "spark.demandcast.buckets"
DEFAULT_BUCKETS = 8


def _name(folder: str) -> str:
    return f"keyed_{hashlib.sha256(folder.encode()).hexdigest()[:20]}"


def _open(spark: SparkSession, folder: str, columns: str, key: str) -> str:
    """Name of the catalog table over ``folder``; registered if the catalog does
    not know it, as after a restart with a catalog that is not kept."""
    name = _name(folder)
    if not spark.catalog.tableExists(name):
        buckets = int(spark.conf.get(BUCKETS, str(DEFAULT_BUCKETS)))
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(path)
        spark.sql(f"CREATE TABLE {name} ({columns}, batch_id BIGINT) USING parquet "
                  f"PARTITIONED BY (batch_id) CLUSTERED BY ({key}) INTO {buckets} BUCKETS LOCATION '{folder}'")
        spark.sql(f"MSCK REPAIR TABLE {name}")
    return name


def write_keyed_batch(df: DataFrame, folder: str, key: str, batch_id: int) -> None:
    """Write ``df`` as batch ``batch_id`` of the table in ``folder``, one file for
    each bucket.  The number of buckets (``spark.demandcast.buckets``) must stay
    the same for the life of a table."""
    spark = df.sparkSession
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
    name = _open(spark, folder, columns, key)
    buckets = int(spark.conf.get(BUCKETS, str(DEFAULT_BUCKETS)))
    spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION (batch_id = {int(batch_id)}) SELECT * FROM {{rows}}",
              rows=df.repartition(buckets, key))


def read_keyed(spark: SparkSession, folder: str, schema: str, key: str) -> DataFrame:
    """Rows of all batches.  ``schema`` is that of the written rows."""
    return spark.table(_open(spark, folder, schema, key)).drop(F.col("batch_id"))
