"""Exact duplicates by an extendible-hash index on shared files.

Texts are equal if they are the same without white space.  The index has one entry
for each distinct text: its 64-bit hash, the bytes of its SHA-256, the document that
stays and the number of copies.  Entries lie in buckets by the leading bits of the
hash.  A directory with one slot for each value of those bits names the bucket; while
a bucket holds more entries than it may, the directory doubles and the bucket splits.
Each bucket is a folder of its own, written and read by the task that owns that range
of hashes.  Entries with equal hashes are told apart by the bytes of their digests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.llm.common import read_columns, save
from demandcast.session import fresh_work_path, small_enough_to_broadcast

WHITE_SPACE = r"[\x20\x09-\x0D]+"
BUCKET_ENTRIES = 1_000_000
MAX_DEPTH = 24
HOT_COPIES = 10_000  # groups with more copies are joined apart from the others


def text_entries(docs: DataFrame) -> DataFrame:
    """doc_id, n_chars, hash and digest of every row of ``docs``; null is empty."""
    text = F.coalesce("text", F.lit(""))
    normal = docs.select("doc_id", F.length(text).alias("n_chars"), F.regexp_replace(text, WHITE_SPACE, "").alias("t"))
    return normal.select("doc_id", "n_chars", F.xxhash64("t").alias("hash"), F.unhex(F.sha2("t", 256)).alias("digest"))


def distinct_texts(entries: DataFrame) -> DataFrame:
    """One row for each distinct text.  Copies are combined before the shuffle."""
    best = F.min(F.struct((-F.col("n_chars")).alias("n"), F.col("doc_id").isNull().alias("no_id"), "doc_id"))
    return entries.groupBy("hash", "digest").agg(best.alias("best"), F.count(F.lit(1)).alias("group_size")).select(
        "hash", "digest", F.col("best.doc_id").alias("keep_id"), "group_size")


def leading_bits(depth: int):
    """The first ``depth`` bits (1 or more) of the hash as a number."""
    return F.shiftrightunsigned("hash", 64 - depth)


def build_directory(texts: DataFrame, bucket_entries: int = BUCKET_ENTRIES) -> tuple[DataFrame, int]:
    """Directory (slot, bucket) and its depth.

    The directory starts with one slot.  It doubles, and every overfull bucket splits,
    until no bucket holds more than ``bucket_entries`` texts.  A bucket is named by its
    own depth and bits; slots that did not need the last bits share one.
    """
    spark = texts.sparkSession
    cells = save(texts.groupBy(leading_bits(MAX_DEPTH).alias("cell")).agg(F.count(F.lit(1)).alias("entries")),
                 fresh_work_path(spark, "hash-cells"))
    depth, directory = 0, spark.createDataFrame([(0, "0-0")], "slot long, bucket string")
    while depth < MAX_DEPTH:
        sizes = cells.groupBy(F.shiftright("cell", MAX_DEPTH - depth).alias("slot")).agg(F.sum("entries").alias("entries"))
        overfull = directory.join(sizes, "slot").groupBy("bucket").agg(F.sum("entries").alias("entries")).where(
            F.col("entries") > bucket_entries)
        if not overfull.head(1):
            break
        depth += 1
        doubled = directory.join(overfull.select("bucket", F.lit(True).alias("split")), "bucket", "left").select(
            "bucket", "split", F.explode(F.array(F.col("slot") * 2, F.col("slot") * 2 + 1)).alias("slot"))
        own = F.concat(F.lit(f"{depth}-"), F.col("slot").cast("string"))
        directory = save(doubled.select("slot", F.when(F.col("split"), own).otherwise(F.col("bucket")).alias("bucket")),
                         fresh_work_path(spark, "hash-directory"))
    return directory, depth


def with_bucket(rows: DataFrame, directory: DataFrame, depth: int) -> DataFrame:
    """Add the bucket of each row's hash."""
    if depth == 0:  # one bucket holds all
        return rows.withColumn("bucket", F.lit("0-0"))
    slots = F.broadcast(directory) if small_enough_to_broadcast(directory) else directory
    return rows.withColumn("slot", leading_bits(depth)).join(slots, "slot").drop("slot")


def write_index(entries: DataFrame, folder: str, bucket_entries: int = BUCKET_ENTRIES) -> DataFrame:
    """Write the index of ``entries`` to ``folder``, one sub-folder a bucket, and
    read it back."""
    spark = entries.sparkSession
    texts = save(distinct_texts(entries), fresh_work_path(spark, "distinct-texts"))
    directory, depth = build_directory(texts, bucket_entries)
    with_bucket(texts, directory, depth).repartition("bucket").sortWithinPartitions("bucket", "hash").write.partitionBy(
        "bucket").parquet(folder)
    return spark.read.schema(f"{', '.join(f'{n} {t}' for n, t in texts.dtypes)}, bucket string").parquet(folder)


def find_groups(docs: DataFrame, bucket_entries: int = BUCKET_ENTRIES) -> DataFrame:
    """doc_id, keep_id, group_size, kept and text_sha256 of every row of ``docs``
    (doc_id, text; other columns are not read).

    Of equal texts the one with the most code points stays, then the one with the
    smallest doc_id (null ids last).  Null, empty and blank texts are equal.  A repeated
    row counts as a copy; rows that share the id that stays are all kept.
    """
    spark = docs.sparkSession
    entries = save(text_entries(docs), fresh_work_path(spark, "text-entries"))
    index = write_index(entries, fresh_work_path(spark, "text-index"), bucket_entries).drop("bucket")
    key = ["hash", "digest"]
    hot = index.where(F.col("group_size") > HOT_COPIES)
    if small_enough_to_broadcast(hot):
        rest = entries.join(F.broadcast(hot.select(*key)), key, "left_anti")
        found = entries.join(F.broadcast(hot), key).unionByName(
            rest.join(index.where(F.col("group_size") <= HOT_COPIES), key))
    else:
        found = entries.join(index, key)
    return found.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                        F.lower(F.hex("digest")).alias("text_sha256"))


def find_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal texts in the ``documents`` table."""
    return find_groups(read_columns(spark, folder, "documents", "doc_id", "text"))
