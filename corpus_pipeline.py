"""Prepare a text corpus for language-model training.

The stages run in the order of ``STAGES``.  Each takes the session, the documents
that the stage before it kept and the folder of the other input tables, and
returns a DataFrame.  :func:`run` writes each result as Parquet to the shared work
folder and reads it again for the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.llm import decontamination, line_dedup, pieces, simhash, toxicity
from demandcast.llm.common import read_columns
from demandcast.session import fresh_work_path, table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that score as toxic.  Null texts count as empty."""
    return toxicity.remove_toxic(spark, docs, folder)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that occurred in earlier documents.  Every document stays, and so
    do null texts; a text that repeats others entirely becomes empty."""
    cut = line_dedup.remove_repeated_lines(docs, count_col=None)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of copies.  Texts
    without words are copies of each other; rows that share an id stay or go together."""
    groups = simhash.near_duplicates(docs.select("doc_id", "text"))
    copies = groups.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that hold passages of the ``benchmark`` table.  Null and
    empty texts and items match nothing."""
    benchmark = read_columns(spark, folder, "benchmark", "item_id", "text")
    found = decontamination.contaminated(docs.select("doc_id", "text"), benchmark).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, and the text they decode to.  A null text gives
    the ids of an empty one."""
    return pieces.encode_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", cut_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    target = fresh_work_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{target}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
