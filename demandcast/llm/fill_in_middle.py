"""Documents turned into fill-in-the-middle training texts.

A text is cut at two random ranks into prefix, middle and suffix, which change
places behind markers, so that a model learns to fill gaps.  Ranks count units:
code points, or the matches of a pattern such as words.  Where a unit starts in the
text is looked up in an indexable skip list: every lane skips over several nodes of
the lane below, and a node carries its width in units and in code points.  Adding up
widths from the top lane down leads to the exact code point of any rank.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.llm.common import read_columns

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN_SHARE = 10  # of 100 texts stay as they are
SUFFIX_FIRST_SHARE = 20  # of 100 cut texts start with the suffix
SKIP = 32  # nodes of the lane below that a node skips


def unit_widths(text: str, unit: regex.Pattern | None) -> np.ndarray:
    """Code points of each unit of ``text``.  A unit reaches from one match to the
    next; text before the first match belongs to the first unit."""
    if unit is None:
        return np.ones(len(text), np.int64)
    starts = [m.start() for m in unit.finditer(text)]
    if not starts:
        return np.array([len(text)] if text else [], np.int64)
    return np.diff([0, *starts[1:], len(text)])


def build_lanes(widths: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Lanes from bottom to top: widths of their nodes in units and code points."""
    lanes = [(np.ones(len(widths), np.int64), widths)]
    while len(lanes[-1][0]) > SKIP:
        starts = np.arange(0, len(lanes[-1][0]), SKIP)
        lanes.append(tuple(np.add.reduceat(lane, starts) for lane in lanes[-1]))
    return lanes


def code_points_before(lanes: list[tuple[np.ndarray, np.ndarray]], rank: int) -> int:
    """Code points of the first ``rank`` units."""
    node, passed = 0, 0
    for units, points in reversed(lanes):
        node *= SKIP
        ends = np.cumsum(units[node:node + SKIP])
        steps = int(np.searchsorted(ends, rank, "right"))
        if steps:
            rank -= int(ends[steps - 1])
            passed += int(points[node:node + steps].sum())
            node += steps
    return passed


def cut(text: str, first: int, second: int, unit: regex.Pattern | None) -> tuple[int, int, int]:
    """Number of units n, and code points before the smaller and the larger of the
    ranks ``first % (n + 1)`` and ``second % (n + 1)``."""
    lanes = build_lanes(unit_widths(text, unit))
    n = len(lanes[0][0])
    low, high = sorted((first % (n + 1), second % (n + 1)))
    return n, code_points_before(lanes, low), code_points_before(lanes, high)


def rearrange(docs: DataFrame, seed: str = "1", unit: str | None = None) -> DataFrame:
    """doc_id, text, n (units), form, prefix_chars, middle_chars (code points) and
    output of every row of ``docs`` (doc_id, text; other columns are not read).

    ``form`` is ``psm`` or ``spm`` by the order of prefix, suffix and middle, or
    ``plain`` for texts that stay as they are: one in ten, empty ones, and those that
    hold a marker.  Plain texts have no lengths.  All choices follow from ``seed`` and
    doc_id, so repeated rows give the same output.  A null text counts as empty, a
    null doc_id as an empty one.
    """
    pattern = regex.compile(unit) if unit else None

    def cuts(parts: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, first, second in parts:
            yield pd.DataFrame([cut(t, a, b, pattern) for t, a, b in zip(texts, first, second)],
                               columns=["n", "low", "high"])

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring("_digest", 8 * i + 1, 8), 16, 10).cast("long").alias(f"_h{i + 1}") for i in range(4)]
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), digest.alias("_digest")).select(
        "doc_id", "text", *draws)
    rows = rows.withColumn("_cut", F.pandas_udf(cuts, "n long, low long, high long")("text", "_h1", "_h2"))
    text, low, high = F.col("text"), F.col("_cut.low").cast("int"), F.col("_cut.high").cast("int")
    marked = F.lit(False)
    for marker in (PREFIX, SUFFIX, MIDDLE):
        marked = marked | text.contains(marker)
    plain = (F.length(text) == 0) | marked | (F.col("_h3") % 100 >= 100 - PLAIN_SHARE)
    rows = rows.withColumn("form", F.when(plain, "plain").when(F.col("_h4") % 100 < SUFFIX_FIRST_SHARE, "spm")
                           .otherwise("psm"))
    prefix = F.concat(F.lit(PREFIX), F.substring(text, F.lit(1), low))
    suffix = F.concat(F.lit(SUFFIX), F.substring(text, high + 1, F.length(text)))
    middle = F.concat(F.lit(MIDDLE), F.substring(text, low + 1, high - low))
    is_cut = F.col("form") != "plain"
    return rows.select(
        "doc_id", "text", F.col("_cut.n").alias("n"), "form",
        F.when(is_cut, F.col("_cut.low")).alias("prefix_chars"),
        F.when(is_cut, F.col("_cut.high") - F.col("_cut.low")).alias("middle_chars"),
        F.when(~is_cut, text).when(F.col("form") == "psm", F.concat(prefix, suffix, middle))
        .otherwise(F.concat(suffix, prefix, middle)).alias("output"))


def restored(output: str = "output", form: str = "form"):
    """Column with the text that ``output`` was made from.  Cut texts hold no
    markers of their own, so the markers part them exactly."""
    parts = F.split(F.col(output), f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    first, second, middle = (F.element_at(parts, i) for i in (2, 3, 4))
    return (F.when(F.col(form) == "plain", F.col(output))
            .when(F.col(form) == "psm", F.concat(first, middle, second)).otherwise(F.concat(second, middle, first)))


def rearrange_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Rearrange the ``documents`` table, with digests of the outputs and of the texts
    restored from them."""
    rows = rearrange(read_columns(spark, folder, "documents", "doc_id", "text"))
    return rows.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"), F.sha2(restored(), 256).alias("restored_sha256"))
