"""Removal of passages that repeat across a corpus, by windows of three lines.

A text is cut into lines at newlines and at sentence marks, so that a passage
inside a long paragraph is seen too.  Every three consecutive lines with
content form a window; windows overlap.  A window that occurs before, in a
document with a smaller id or earlier in the same document, is a later
occurrence.  Later windows that overlap form one repeated passage, whose lines
go if they are long enough together: a list of short lines is cut like other
text, and only a short repeat that stands alone is spared.  The first occurrence
always stays.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.llm.common import read_columns, save
from demandcast.session import fresh_work_path, small_enough_to_broadcast

LINE_ENDS = "\n.!?"
WINDOW = 3
MIN_PASSAGE_CHARS = 40
HOT_ROWS = 10_000
SPREAD = 64


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _lines(text: Column) -> Column:
    """Array of (hash, size, at) of the lines with content; ``at`` counts all lines."""
    marks = F.translate(text, LINE_ENDS, "." * len(LINE_ENDS))
    lines = F.transform(F.split(marks, r"\.", -1), lambda line, i: F.struct(
        F.trim(line).alias("line"), i.alias("at")))
    return F.transform(F.filter(lines, lambda x: F.length(x["line"]) > 0), lambda x: F.struct(
        F.xxhash64(x["line"]).alias("hash"), F.length(x["line"]).alias("size"), x["at"].alias("at")))


def _windows(lines: Column) -> Column:
    """Array of (key, start, end): hash of three consecutive lines and the
    positions of the first and last of them."""
    def window(i: Column) -> Column:
        parts = [F.get(lines, i + k) for k in range(WINDOW)]
        size = parts[0]["size"] + parts[1]["size"] + parts[2]["size"]
        return F.struct(F.xxhash64(*[p["hash"] for p in parts], size).alias("key"),
                        parts[0]["at"].alias("start"), parts[-1]["at"].alias("end"))

    starts = F.when(F.size(lines) >= WINDOW, F.sequence(F.lit(0), F.size(lines) - WINDOW)).otherwise(
        F.array().cast("array<int>"))
    return F.transform(starts, window)


def _mark_repeats(windows: Column) -> Column:
    """Windows in order of key and start; ``again`` if the key came before."""
    return let(F.array_sort(windows), lambda w: F.transform(w, lambda x, i: F.struct(
        x["key"].alias("key"), x["start"].alias("start"), x["end"].alias("end"),
        F.coalesce(F.get(w, i - 1)["key"] == x["key"], F.lit(False)).alias("again"))))


def _passages(spans: Column) -> Column:
    """Windows (start, end) that overlap, joined to passages (start, end)."""
    def join(s: Column) -> Column:
        firsts = F.filter(s, lambda x, i: F.coalesce(F.get(s, i - 1)["end"] < x["start"], F.lit(True)))
        lasts = F.filter(s, lambda x, i: F.coalesce(F.get(s, i + 1)["start"] > x["end"], F.lit(True)))
        return let(lasts, lambda ends: F.transform(firsts, lambda x, i: F.struct(
            x["start"].alias("start"), F.get(ends, i)["end"].alias("end"))))

    return let(F.array_sort(spans), join)


def join_spread(rows: DataFrame, firsts: DataFrame) -> DataFrame:
    """Join ``rows`` with ``firsts`` (key, first_id, n) by key.  The rows of a key with
    more than ``HOT_ROWS`` of them are dealt over ``SPREAD`` tasks by their id."""
    hot = firsts.where(F.col("n") > HOT_ROWS).select("key", F.lit(True).alias("hot"))
    if not hot.head(1) or not small_enough_to_broadcast(hot):
        return rows.join(firsts, "key")
    rows = rows.join(F.broadcast(hot), "key", "left").withColumn(
        "part", F.when(F.col("hot"), F.pmod(F.xxhash64("id"), F.lit(SPREAD))).otherwise(0))
    parts = F.sequence(F.lit(0), F.when(F.col("n") > HOT_ROWS, SPREAD - 1).otherwise(0))
    return rows.join(firsts.withColumn("part", F.explode(parts)), ["key", "part"])


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Windows of lines that occurred before: id, text_hash and an array
    ``spans`` of (start, end) line positions.

    ``docs`` has columns id and text.  Rows with the same id count as one
    document, told apart by ``text_hash`` only to place their spans.
    """
    windows = let(_lines(F.col("text")), lambda lines: _mark_repeats(_windows(lines)))
    texts = docs.where(F.col("text").isNotNull()).select("id", F.xxhash64("text").alias("text_hash"), "text")
    # Saved, since finding the windows costs more than all the rest and they are used twice.
    saved = save(texts.select("id", "text_hash", windows.alias("windows")), fresh_work_path(docs.sparkSession, "windows"))
    rows = saved.select("id", "text_hash", F.inline("windows"))
    firsts = save(rows.groupBy("key").agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("n")).where("n > 1"),
                  fresh_work_path(docs.sparkSession, "repeated-windows"))
    later = join_spread(rows, firsts).where("again OR NOT id <=> first_id")
    return later.groupBy("id", "text_hash").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          min_passage_chars: int = MIN_PASSAGE_CHARS,
                          count_col: str | None = "removed_lines") -> DataFrame:
    """``docs`` with later occurrences of repeated passages cut from the text.

    Returns the columns of ``docs`` plus ``count_col``, the number of removed lines; a
    column of that name in ``docs`` is replaced, and None adds no column.  Every row stays;
    a text that repeats others entirely becomes empty.  Null and empty texts
    and texts of fewer than three lines come back unchanged; repeated rows are
    one document and keep their text.
    """
    own = "__line_dedup"
    spans = repeated_spans(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")))
    spans = spans.select(F.struct("id", "text_hash", "spans").alias(own))
    joined = docs.join(spans, docs[id_col].eqNullSafe(spans[own]["id"])
                       & (F.xxhash64(docs[text_col]) == spans[own]["text_hash"]), "left")
    # Positions count line ends, so a cut after each of them gives the same lines.
    pieces = F.split(F.col(text_col), rf"(?<=[{LINE_ENDS}])", -1)

    def cut(p: Column) -> Column:
        """(text, removed): what is left of the lines ``p``, and how many went."""
        def long_enough(x: Column) -> Column:
            lines = F.slice(p, x["start"] + 1, x["end"] - x["start"] + 1)
            return F.aggregate(lines, F.lit(0), lambda n, line: n + F.length(
                F.trim(F.translate(line, LINE_ENDS, "")))) >= min_passage_chars

        covered = F.flatten(F.transform(F.filter(_passages(F.col(own)["spans"]), long_enough),
                                        lambda x: F.sequence(x["start"], x["end"])))
        return let(covered, lambda gone: F.struct(F.array_join(F.transform(
            F.array_except(F.sequence(F.lit(0), F.size(p) - 1), gone), lambda i: F.get(p, i)), "").alias("text"),
            F.size(gone).alias("removed")))

    left = "__line_dedup_left"
    joined = joined.withColumn(left, F.when(F.col(own).isNotNull(), let(pieces, cut)))
    columns = [F.coalesce(F.col(left)["text"], F.col(text_col)).alias(c) if c == text_col else docs[c]
               for c in docs.columns if c != count_col]
    if count_col:
        columns.append(F.coalesce(F.col(left)["removed"], F.lit(0)).alias(count_col))
    return joined.select(*columns)


def deduplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Cut repeated passages from the ``documents`` table: doc_id, text,
    removed_lines."""
    return remove_repeated_lines(read_columns(spark, folder, "documents", "doc_id", "text"))
