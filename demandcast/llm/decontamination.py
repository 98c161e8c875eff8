"""Documents that hold benchmark passages, also reworded ones.

Benchmark items and passages of documents are TF-IDF vectors, with document
frequencies counted over the whole corpus.  A randomised singular value
decomposition of the items gives a latent space, in which every passage of
every document is compared with every item by cosine.  Items longer than a
passage are compared in parts, since no passage holds enough of the whole.
Candidates are then checked word by word: the longest common subsequence of item and text must cover
enough of the item, and so must the item's rarest words, which carry its answer.

Items are searched in blocks, so what is sent to the executors has a fixed bound
whatever the size of the benchmark.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.llm.common import read_columns

BLOCK_ITEMS = 2_000  # parts of long items count as items
RANK = 128
POWER_STEPS = 2
HALF_PASSAGE = 24  # words; a passage has two halves and overlaps the next one by a half
PASSAGE = 2 * HALF_PASSAGE
MIN_COSINE = 0.4
MIN_COVER = 0.4
MIN_COMMON = 0.6
MIN_ANSWER = 0.5
ANSWER_SHARE = 0.25
SLICE_TEXTS = 500  # texts split into words at once
SLICE_PASSAGES = 1024  # passages of a text compared at once
MARKS = r"[^\p{L}\p{N}\p{Z}\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+"  # neither letters, digits nor spaces
MATCH = pa.schema({"doc_id": pa.int64(), "item_id": pa.int64(), "common": pa.float64(), "answer": pa.float64()})


def split_words(texts: pa.Array) -> pa.ListArray:
    """Lower-case words of each text, without punctuation; null texts have none."""
    plain = pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts, "")), MARKS, "")
    return pc.utf8_split_whitespace(plain)


def read_texts(texts: pa.Array, words: pa.Array) -> Iterator[np.ndarray]:
    """For each text, the place in ``words`` of each of its words; -1 for others."""
    for start in range(0, len(texts), SLICE_TEXTS):
        split = split_words(texts.slice(start, SLICE_TEXTS))
        ids = pc.fill_null(pc.index_in(split.flatten(), value_set=words), -1).to_numpy()
        ends = np.cumsum(pc.list_value_length(split).to_numpy())
        yield from np.split(ids, ends[:-1])


@dataclass
class Search:
    """A block of items with the latent space they span."""

    words: pa.Array
    weights: np.ndarray
    space: np.ndarray
    item_ids: list[int]
    items: list[np.ndarray]
    vectors: np.ndarray  # one for each part of an item
    owners: np.ndarray  # the item of each part


def item_parts(ids: np.ndarray) -> list[np.ndarray]:
    """The words of an item in equal parts no longer than a passage."""
    return np.array_split(ids, max(1, -(-len(ids) // PASSAGE)))


def common_subsequence(item: np.ndarray, text: np.ndarray) -> int:
    """Length of the longest common subsequence, by one big-integer step a word."""
    places: dict[int, int] = {}
    for i, word in enumerate(item.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    row = full = (1 << len(item)) - 1
    for word in text.tolist():
        hit = row & places.get(word, 0)
        row = (row + hit | row - hit) & full
    return len(item) - row.bit_count()


def document_frequencies(docs: DataFrame, words: pa.Array) -> tuple[np.ndarray, int]:
    """In how many texts of ``docs`` each word occurs, and the number of texts."""
    shared = docs.sparkSession.sparkContext.broadcast(words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, texts = np.zeros(len(shared.value), np.int64), 0
        held = np.zeros(len(found) + 1, bool)  # the last place is for words of no item
        for batch in batches:
            for ids in read_texts(batch["text"], shared.value):
                held[ids] = True
                found += held[:-1]
                held[ids] = False
                texts += 1
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_pydict({"word": pa.array([-1, *used.tolist()], pa.int32()),
                                          "texts": pa.array([texts, *found[used].tolist()], pa.int64())})

    rows = docs.select("text").mapInArrow(count, "word int, texts long").groupBy("word").agg(
        F.sum("texts").alias("texts")).toPandas()
    frequency = np.zeros(len(words) + 1, np.int64)
    frequency[rows["word"]] = rows["texts"]
    return frequency[:-1], int(frequency[-1])


def latent_space(items: DataFrame, words: pa.Array, weights: np.ndarray, rank: int = RANK) -> np.ndarray:
    """Randomised SVD: the leading right singular vectors of the TF-IDF matrix
    of ``items`` (text), whose rows stay distributed."""
    vocabulary = items.sparkSession.sparkContext.broadcast((words, weights))

    def product(basis: np.ndarray) -> np.ndarray:
        """A'A times ``basis``, added up over the tasks."""
        shared = items.sparkSession.sparkContext.broadcast(basis)

        def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            (names, scale), right = vocabulary.value, shared.value
            total = np.zeros_like(right)
            for batch in batches:
                for ids in read_texts(batch["text"], names):
                    for part in item_parts(ids[ids >= 0]) if len(ids) else []:
                        row = np.bincount(part, minlength=len(scale)) * scale
                        row /= np.linalg.norm(row) + 1e-9
                        at = np.flatnonzero(row)
                        total[at] += np.outer(row[at], row[at] @ right[at])
            yield pa.RecordBatch.from_pydict({"part": [total.tobytes()]})

        parts = items.select("text").coalesce(8).mapInArrow(multiply, "part binary").collect()
        return sum((np.frombuffer(r["part"]).reshape(basis.shape) for r in parts), np.zeros_like(basis))

    width = min(len(words), rank + 8)
    basis = np.random.default_rng(1).normal(size=(len(words), width))
    for _ in range(POWER_STEPS):
        basis = np.linalg.qr(product(basis))[0]
    values, turn = np.linalg.eigh(basis.T @ product(basis))
    return (basis @ turn[:, np.argsort(-values)[:rank]]).astype(np.float32)


def prepare_search(docs: DataFrame, items: DataFrame) -> Search | None:
    """The latent space and vectors of one block of ``items`` (item_id, text)."""
    rows = items.where("text IS NOT NULL").toPandas()
    texts_of_items = pa.array(rows["text"], pa.string())
    words = pc.unique(split_words(texts_of_items).flatten()).sort()
    words = words.filter(pc.not_equal(words, ""))
    if not len(words):
        return None
    frequency, texts = document_frequencies(docs, words)
    weights = np.log((texts + 1) / (frequency + 1)) + 0.01
    space = latent_space(items, words, weights)
    ids = [t[t >= 0] for t in read_texts(texts_of_items, words)]
    parts = [(i, part) for i, t in enumerate(ids) for part in item_parts(t)]
    vectors = np.stack([(space[t] * weights[t, None]).sum(axis=0) for _, t in parts]).astype(np.float32)
    return Search(words, weights.astype(np.float32), space, rows["item_id"].tolist(), ids, vectors,
                  np.array([i for i, _ in parts]))


def _candidates(ids: np.ndarray, search: Search, scaled: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[int, int]]:
    """(passage, item) of all pairs where the passage is near a part of the item in
    the latent space.  Long texts are worked through in slices of bounded size."""
    for first in range(0, len(ids) // HALF_PASSAGE + 1, SLICE_PASSAGES):
        part = ids[first * HALF_PASSAGE:(first + SLICE_PASSAGES + 1) * HALF_PASSAGE]
        passages, items = _near_items(part, search, scaled, lengths)
        own = passages < SLICE_PASSAGES  # the last half also starts the next slice
        yield from zip((passages[own] + first).tolist(), items[own].tolist())


def _near_items(ids: np.ndarray, search: Search, scaled: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    known = np.flatnonzero(ids >= 0)
    halves = len(ids) // HALF_PASSAGE + 1
    blocks = np.zeros((halves + 1, scaled.shape[1]), np.float32)
    if len(known):
        half = known // HALF_PASSAGE
        first = np.flatnonzero(np.diff(half, prepend=-1))
        blocks[half[first]] = np.add.reduceat(scaled[ids[known]], first, axis=0)
    passages = blocks[:-1] + blocks[1:]
    near = passages @ search.vectors.T
    passage, part = np.nonzero(near >= MIN_COVER * lengths ** 2)
    size = np.linalg.norm(passages[passage], axis=1)
    close = near[passage, part] >= MIN_COSINE * size * lengths[part]
    return passage[close], search.owners[part[close]]


def find_passages(docs: DataFrame, search: Search) -> DataFrame:
    """doc_id, item_id, common (share of the item's words found in order) and
    answer (share of its rarest words found) of every match in ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(search)

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        use = shared.value
        scaled = use.space * use.weights[:, None]
        lengths = np.linalg.norm(use.vectors, axis=1) + 1e-9
        rare = [np.unique(t)[np.argsort(-use.weights[np.unique(t)], kind="stable")][
            :max(1, int(len(np.unique(t)) * ANSWER_SHARE))] for t in use.items]
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), read_texts(batch["text"], use.words)):
                best = {}
                for passage, item in _candidates(ids, use, scaled, lengths):
                    words = use.items[item]
                    if not len(words) or best.get(item, (0, 0))[0] >= 0.95:
                        continue
                    at = passage * HALF_PASSAGE
                    region = ids[max(0, at - len(words)):at + PASSAGE + len(words)]
                    answer = np.isin(rare[item], region).mean()
                    if answer >= MIN_ANSWER:
                        common = common_subsequence(words, region[region >= 0]) / len(words)
                        if common >= MIN_COMMON:
                            best[item] = max(best.get(item, (0, 0)), (common, answer))
                rows += [(doc_id, use.item_ids[i], *map(float, scores)) for i, scores in best.items()]
            columns = zip(*rows) if rows else [[]] * len(MATCH)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, MATCH)], schema=MATCH)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        look, "doc_id long, item_id long, common double, answer double")


def contaminated(docs: DataFrame, benchmark: DataFrame, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """All matches of ``benchmark`` items (item_id, text) in ``docs`` (doc_id,
    text): see :func:`find_passages`.  Documents without a match have no row.

    Null and empty texts match nothing; repeated rows are reported as often as
    they occur; an empty benchmark gives an empty result.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text")
    # About one part for every passage of words.
    parts = items.select(F.sum(F.greatest(F.lit(1), F.ceil(F.size(F.split("text", r"\s+")) / PASSAGE)))).first()[0]
    blocks = -(-(parts or 0) // block_items)
    found = []
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        search = prepare_search(docs, part)
        if search:
            found.append(find_passages(docs, search))
    if not found:
        return docs.sparkSession.createDataFrame([], "doc_id long, item_id long, common double, answer double")
    return reduce(DataFrame.unionByName, found)


def find_contaminated(spark: SparkSession, folder: str) -> DataFrame:
    """Matches of the ``benchmark`` table in the ``documents`` table."""
    return contaminated(read_columns(spark, folder, "documents", "doc_id", "text"),
                        read_columns(spark, folder, "benchmark", "item_id", "text"))
