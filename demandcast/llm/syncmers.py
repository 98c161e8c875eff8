"""Document fingerprints from closed syncmers.

A text is a row of units: pieces of up to four characters of a word, or single signs
of scripts that are written without spaces.  A run of three units is an anchor if the
smallest unit hash in it lies at one of its ends.  Whether a run is an anchor depends
on the run alone, so texts that share a passage share its anchors, wherever it stands.

A fingerprint holds the 128 smallest anchor hashes of a text; the likeness of two
fingerprints estimates the share of anchors that their texts have in common.  The
positions of common anchors tell where the shared passages lie in both texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandcast.llm.line_dedup import let

ANCHOR_UNITS = 3
FINGERPRINT_SIZE = 128
# Scripts written without spaces between words.
SIGNS = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
UNIT = rf"[{SIGNS}]|[^\s{SIGNS}]{{1,4}}"


def _unit_hashes(text: Column) -> Column:
    return F.transform(F.regexp_extract_all(text, F.lit(UNIT), F.lit(0)), lambda unit: F.hash(unit))


def _anchor_positions(hashes: Column) -> Column:
    """Positions of the closed syncmers among at least three unit hashes."""
    def closed(i: Column) -> Column:
        middle = F.get(hashes, i + 1)
        return (F.get(hashes, i) <= middle) | (F.get(hashes, i + 2) <= middle)

    return F.filter(F.sequence(F.lit(0), F.size(hashes) - ANCHOR_UNITS), closed)


def _anchor_hash(hashes: Column, i: Column) -> Column:
    return F.hash(*[F.get(hashes, i + k) for k in range(ANCHOR_UNITS)])


def anchors(text: Column) -> Column:
    """Array of (position, hash) of a text's anchors, for positional matching;
    position counts units from 0.  Texts of fewer than three units have none."""
    return let(_unit_hashes(text), lambda h: F.when(
        F.size(h) >= ANCHOR_UNITS, F.transform(_anchor_positions(h), lambda i: F.struct(
            i.alias("position"), _anchor_hash(h, i).alias("hash")))))


def fingerprint(text: Column) -> Column:
    """Up to 128 ascending hashes.  A text without anchors (fewer than three
    units, empty) has the hash of all its units; null stays null."""
    def smallest(h: Column) -> Column:
        found = F.when(F.size(h) >= ANCHOR_UNITS, F.transform(_anchor_positions(h), lambda i: _anchor_hash(h, i)))
        return let(found, lambda x: F.when(F.size(x) > 0, F.slice(
            F.array_sort(F.array_distinct(x)), 1, FINGERPRINT_SIZE)).otherwise(F.array(F.hash(h))))

    return let(_unit_hashes(text), smallest)


def likeness(a: Column, b: Column) -> Column:
    """Estimated share (0 to 1) of common anchors: of the smallest hashes of
    both texts, those that both have."""
    both = F.slice(F.array_sort(F.array_union(a, b)), 1, FINGERPRINT_SIZE)
    return let(both, lambda x: F.size(F.array_intersect(x, F.array_intersect(a, b))) / F.size(x))


def as_text(prints: Column) -> Column:
    """Fingerprint as a string of eight hexadecimal digits a hash."""
    return F.array_join(F.transform(prints, lambda x: F.lpad(F.hex(x.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")), "")


def shared_passages(pairs: DataFrame, min_anchors: int = 2) -> DataFrame:
    """Where two texts share a passage: id, left_start, right_start, units and anchors.

    ``pairs`` has id (unique), left and right.  Anchors that occur once in each text are
    matched; those at the same distance from each other in both texts belong to one
    passage, which reaches from its first anchor to its last and starts at a unit
    counted from 0.  Passages with fewer than ``min_anchors`` are left out, as are texts
    that are null or have no anchors.
    """
    def places(side: str) -> DataFrame:
        found = pairs.select("id", anchors(F.col(side)).alias("anchors")).select("id", F.inline("anchors"))
        return found.groupBy("id", "hash").agg(F.min("position").alias(side), F.count(F.lit(1)).alias("n")).where(
            "n = 1").drop("n")

    common = places("left").join(places("right"), ["id", "hash"])
    return common.groupBy("id", (F.col("left") - F.col("right")).alias("shift")).agg(
        F.min("left").alias("left_start"), F.min("right").alias("right_start"),
        (F.max("left") - F.min("left") + ANCHOR_UNITS).alias("units"), F.count(F.lit(1)).alias("anchors")).where(
        F.col("anchors") >= min_anchors).drop("shift")
