"""Near-duplicate documents by SimHash fingerprints and Golay-code keys.

A fingerprint has 64 bits.  Bit b is set if it is set in more than half of the
64-bit hashes of the text's word shingles.  Two fingerprints link if they
differ in at most four bits; components of links are groups of copies.

To find links without comparing all pairs, a fingerprint is cut into three
segments of at most 23 bits.  The binary Golay code [23, 12, 7] covers all
23-bit words: every word has a codeword within distance 3.  If two segments
differ in at most two bits, the word between them is within one bit of both,
so its codeword is within distance 4 of both.  Four differing bits over three
segments leave two segments with at most two each.  Keys are therefore pairs of
codeword indices within distance 4, for each of the three pairs of segments:
every link shares a key, and each key's rows are verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.llm.common import parallelism, read_columns, save
from demandcast.llm.components import connected_components, local_stars
from demandcast.session import fresh_work_path

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit, number of bits
KEY_SEGMENTS = ((0, 1), (0, 2), (1, 2))  # the two segments that make a key
GOLAY_GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1
LOWER_CASE = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
# Rows of one key that are compared in one piece; larger keys are split.
BLOCK_ROWS = 2048


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a whole text; 0 for a null text or one without words."""
    words = (text or "").encode().translate(LOWER_CASE).split()
    if not words:
        return 0
    digest, n = xxhash.xxh64_intdigest, max(1, len(words) - shingle_words + 1)
    if n == 1:
        shingles = [b" ".join(words)]
    else:
        form = b" ".join([b"%b"] * shingle_words)
        shingles = (form % w for w in zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.array([digest(x, HASH_SEED) for x in shingles], "<u8")
    set_bits = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):
        part = hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        set_bits += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > n, bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and fingerprint (signed 64-bit) of every row of ``docs``."""
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = np.fromiter((fingerprint(t, shingle_words) for t in batch["text"]),
                                 np.uint64, len(batch))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fingerprint": prints.view(np.int64)})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(
        score, "doc_id long, fingerprint long")


def _remainder(words: np.ndarray) -> np.ndarray:
    """Syndrome of 23-bit words: the rest of division by the generator."""
    rest = words.copy()
    for bit in range(22, 10, -1):
        rest ^= np.where(rest >> bit & 1, GOLAY_GENERATOR << (bit - 11), 0)
    return rest


@lru_cache(maxsize=1)
def _errors_by_syndrome() -> np.ndarray:
    """For each of the 2,048 syndromes, the error words of weight up to four
    that have it, padded with -1."""
    errors = {0}
    for _ in range(4):
        errors |= {e | 1 << b for e in errors for b in range(23)}
    errors = np.array(sorted(errors), np.int64)
    syndromes = _remainder(errors)
    order = np.argsort(syndromes, kind="stable")
    errors, syndromes = errors[order], syndromes[order]
    first = np.searchsorted(syndromes, np.arange(2048))
    place = np.arange(len(errors)) - first[syndromes]
    table = np.full((2048, place.max() + 1), -1, np.int64)
    table[syndromes, place] = errors
    return table


def nearby_codewords(words: np.ndarray) -> np.ndarray:
    """Indices (12 bits) of all codewords within distance four of each 23-bit
    word, one row a word, padded with -1."""
    errors = _errors_by_syndrome()[_remainder(words)]
    return np.where(errors < 0, -1, (words[:, None] ^ errors) >> 11)


def golay_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, key) for every key of every fingerprint."""
    near = [nearby_codewords((prints >> np.uint64(at) & np.uint64((1 << size) - 1)).astype(np.int64))
            for at, size in SEGMENTS]
    rows, keys = [], []
    for pair, (i, j) in enumerate(KEY_SEGMENTS):
        left, right = near[i][:, :, None], near[j][:, None, :]
        row, a, b = np.nonzero((left >= 0) & (right >= 0))
        rows.append(row)
        keys.append(pair << 24 | near[i][row, a] << 12 | near[j][row, b])
    return np.concatenate(rows), np.concatenate(keys)


def _compare_runs(rows: pd.DataFrame, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Verified links among rows of equal group, given in group order."""
    group = rows["group"].to_numpy()
    prints = rows["fingerprint"].to_numpy().view(np.uint64)
    nodes, side = rows["node"].to_numpy(), rows["side"].to_numpy()
    at, links = np.arange(len(rows)), []
    for step in range(1, len(rows)):
        at = at[at + step < len(rows)]
        at = at[group[at] == group[at + step]]
        if not len(at):
            break
        hit = at[(np.bitwise_count(prints[at] ^ prints[at + step]) <= max_bits)
                 & ((side[at] != side[at + step]) | (side[at] == 0))]
        links.append((nodes[hit], nodes[hit + step]))
        if sum(len(a) for a, _ in links) > 1 << 20:
            links = [local_stars(*map(np.concatenate, zip(*links)))]
    if not links:
        return nodes[:0], nodes[:0]
    return local_stars(*map(np.concatenate, zip(*links)))


def shared_pieces(pair: int) -> Column:
    """Hashes of eight pieces of a fingerprint, for keys made of the segments i and j
    of ``KEY_SEGMENTS[pair]``.  Fingerprints that differ in at most four bits share one.

    If the third segment differs in one bit or none, one of its halves is equal.
    Otherwise i and j differ in two bits together: one of them is equal, or each
    differs in one bit and has an equal half.
    """
    def bits(first: int, size: int) -> Column:
        return F.shiftrightunsigned("fingerprint", first).bitwiseAND(F.lit((1 << size) - 1))

    def halves(segment: int) -> list[Column]:
        first, size = SEGMENTS[segment]
        return [bits(first, size // 2), bits(first + size // 2, size - size // 2)]

    i, j = KEY_SEGMENTS[pair]
    pieces = [[x] for x in (*halves(3 - i - j), bits(*SEGMENTS[i]), bits(*SEGMENTS[j]))]
    pieces += [[a, b] for a in halves(i) for b in halves(j)]
    return F.array(*[F.xxhash64(F.lit(number), *piece) for number, piece in enumerate(pieces)])


def split_by_pieces(rows: DataFrame) -> DataFrame:
    """Deal the rows of each key to groups that share a piece of the fingerprint."""
    pair = F.shiftright("key", 24)
    pieces = F.when(pair == 0, shared_pieces(0)).when(pair == 1, shared_pieces(1)).otherwise(shared_pieces(2))
    return rows.select(F.explode(pieces).alias("piece"), "key", "fingerprint", "node", "side").select(
        F.xxhash64("key", "piece").alias("group"), "key", "fingerprint", "node", "side")


def split_by_blocks(rows: DataFrame, block_rows: int) -> DataFrame:
    """Cut groups of ``count`` rows into blocks, with a group for each pair of blocks.
    Within a block all pairs count (side 0); between blocks only those across."""
    blocks = F.ceil(F.col("count") / block_rows).cast("int")
    rows = rows.withColumn("own", F.pmod(F.xxhash64("fingerprint"), blocks).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    low, high = F.least("own", "other"), F.greatest("own", "other")
    return rows.select(F.xxhash64("group", low, high).alias("group"), "key", "fingerprint", "node",
                       F.when(low == high, 0).when(F.col("own") == low, 1).otherwise(2).alias("side"))


def split_crowded(rows: DataFrame, block_rows: int, split: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply ``split`` to the groups of more than ``block_rows`` rows, which get the
    column ``count``; the others stay."""
    crowded = save(rows.groupBy("group").count().where(F.col("count") > block_rows),
                   fresh_work_path(rows.sparkSession, "crowded-groups"))
    if not crowded.head(1):
        return rows
    return rows.join(crowded, "group", "left_anti").select(*rows.columns).unionByName(
        split(rows.join(crowded, "group")))


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Links (a, b) whose components are those of all pairs of fingerprints
    that differ in at most ``max_bits`` (up to four) bits.

    ``prints`` has distinct fingerprints and their ``node``.  A key with more
    than ``block_rows`` rows is split by equal pieces of the fingerprint, so rows
    that are far apart do not meet.  Only where this many share a piece as well is
    the group cut into blocks that are compared pair by pair.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be 0 to {MAX_BITS}")
    spark = prints.sparkSession

    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 4096):
                part = batch.iloc[at:at + 4096]
                values = part["fingerprint"].to_numpy()
                row, key = golay_keys(values.view(np.uint64))
                yield pd.DataFrame({"key": key.astype(np.int32), "fingerprint": values[row],
                                    "node": part["node"].to_numpy()[row]})

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            whole = int(np.searchsorted(rows["group"].to_numpy(), rows["group"].iloc[-1]))
            rest = rows.iloc[whole:]
            a, b = _compare_runs(rows.iloc[:whole], max_bits)
            yield pd.DataFrame({"a": a, "b": b})
        if rest is not None:
            a, b = _compare_runs(rest, max_bits)
            yield pd.DataFrame({"a": a, "b": b})

    tasks = parallelism(spark)
    keyed = prints.repartition(tasks).mapInPandas(keys, "key int, fingerprint long, node long")
    groups = keyed.select(F.col("key").cast("long").alias("group"), "key", "fingerprint", "node", F.lit(0).alias("side"))
    groups = split_crowded(groups, block_rows, lambda keys: split_crowded(
        split_by_pieces(keys), block_rows, lambda alike: split_by_blocks(alike, block_rows)))
    grouped = groups.drop("key").repartition(tasks, "group").sortWithinPartitions("group")
    return grouped.mapInPandas(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id of every row of
    ``docs`` (doc_id, text).

    component_id is the smallest doc_id that can be reached over links, the
    document's own included.  Texts without words (null, empty, blank) have
    fingerprint 0 and link like any other.  Rows without doc_id get a
    component only through an equal fingerprint.  Repeated rows come back as
    often as they are given.
    """
    spark = docs.sparkSession
    prints = save(with_fingerprints(docs, shingle_words), fresh_work_path(spark, "simhash"))
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    links = fingerprint_links(nodes.where("node IS NOT NULL"), max_bits)
    reached = connected_components(links).withColumnRenamed("node", "linked")
    groups = nodes.join(reached, F.col("node") == F.col("linked"), "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def group_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicates in the ``documents`` table."""
    return near_duplicates(read_columns(spark, folder, "documents", "doc_id", "text"))
