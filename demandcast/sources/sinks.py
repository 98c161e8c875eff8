"""Forecast sinks.

* :func:`replace_table` publishes a finished DataFrame as the new content of a
  catalog table in one visible step: the rows are first written in full to a
  fresh snapshot folder, and only then is the table pointed at it.  A failed
  write raises and leaves the table on its previous snapshot; it is never empty
  or half written.
* :func:`replace_jdbc_table` does the same for a database table: the rows go
  to a staging table with Spark's JDBC writer, then one database transaction
  swaps the staging table in.
* :func:`overwrite_folder` replaces a folder of splittable files (CSV with a
  header, or Parquet) with this run's rows, once these are written in full.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def replace_table(df: DataFrame, table: str, root: str,
                  rename: dict[str, str] | None = None) -> DataFrame:
    """Replace the contents of catalog table ``table`` with ``df``.

    ``rename`` maps output column names to sink column names.  Snapshots live
    below ``root/<table>/``; the table is switched with one catalog update.
    Earlier snapshots stay there for readers that still use them.  Raises if the
    table exists with other columns.
    """
    spark = df.sparkSession
    if rename:
        df = df.withColumnsRenamed(rename)
    exists = spark.catalog.tableExists(table)
    if exists and (held := spark.table(table).dtypes) != df.dtypes:
        raise ValueError(f"table {table} has the columns {held}, not {df.dtypes}")
    snapshot = f"{root.rstrip('/')}/{table}/snapshot-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(snapshot)
    if exists:
        spark.sql(f"ALTER TABLE {_quote(table)} SET LOCATION '{snapshot}'")
        spark.catalog.refreshTable(table)
    else:
        spark.catalog.createTable(table, path=snapshot, source="parquet")
    return spark.table(table)


def _rename(spark: SparkSession, source: str, target: str) -> bool:
    """Rename a folder; False if there is none of that name."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = path(source).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(path(source)):
        return False
    if not files.rename(path(source), path(target)):
        raise OSError(f"could not rename {source} to {target}")
    return True


def overwrite_folder(df: DataFrame, folder: str, fmt: str = "csv") -> DataFrame:
    """Replace the contents of export folder ``folder`` with this run's rows
    and read them back.

    The rows are computed and written in full to a new folder beside it.  Only then
    does that folder take the name ``folder``, so a failed run leaves the last
    export as it was.  The last export keeps its files under the name
    ``<folder>-until-<token>``, for readers that still use them; remove it when no
    longer needed.  CSV files carry a header row and no index column; Parquet
    keeps names and types.  Any error raises.
    """
    spark = df.sparkSession
    token = uuid.uuid4().hex[:12]
    folder = folder.rstrip("/")
    fresh, last = f"{folder}-new-{token}", f"{folder}-until-{token}"
    writer = df.write.mode("errorifexists")
    if fmt == "csv":
        writer.option("header", True).csv(fresh)
    else:
        writer.parquet(fresh)
    replaced = _rename(spark, folder, last)
    try:
        _rename(spark, fresh, folder)
    except Exception:
        if replaced:
            _rename(spark, last, folder)
        raise
    reader = spark.read.schema(df.schema)
    return reader.option("header", True).csv(folder) if fmt == "csv" else reader.parquet(folder)


def replace_jdbc_table(df: DataFrame, url: str, table: str, properties: dict[str, str],
                       rename: dict[str, str] | None = None, batchsize: int = 10_000) -> None:
    """Replace a database table's rows with ``df`` in one transaction.

    The rows are written to ``<table>_staging`` first (in parallel, by Spark's
    JDBC writer); then, on one connection, the old table is dropped and the
    staging table renamed, and the transaction is committed.  Errors raise and
    roll back, so readers see either the old rows or the new ones.
    """
    spark = df.sparkSession
    if rename:
        df = df.withColumnsRenamed(rename)
    staging = f"{table}_staging"
    (df.write.mode("overwrite").option("batchsize", batchsize)
     .jdbc(url, staging, properties=properties))
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        stmt.executeUpdate(f"DROP TABLE IF EXISTS {table}")
        stmt.executeUpdate(f"ALTER TABLE {staging} RENAME TO {table}")
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()
