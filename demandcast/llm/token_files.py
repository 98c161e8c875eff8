"""Token ids of a corpus in grammar-compressed binary files.

Documents are encoded, closed with an end id and written in ascending id order.
A file holds blocks of a few million ids.  Each block is compressed by Re-Pair:
frequent pairs of neighbouring symbols are replaced by new symbols, again and
again.  The block stores the rules, how many ids each new symbol stands for, and
the id offset of every 1,024th symbol, so that any range of ids is decoded from
the few symbols that cover it.

Layout of a block, all numbers little-endian: magic ``RPB1``; unsigned 32-bit
counts of terminals, rules, symbols and documents, and the bytes of a symbol (2
or 4); rules as two arrays of 32-bit symbols; expansion lengths (32-bit); anchors (64-bit id offsets); document ids
and document lengths (64-bit); the symbols.  A missing document id is
stored as the smallest 64-bit number.
"""

from __future__ import annotations

import json
import os
import re
import struct
import uuid
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandcast.llm.common import key_bounds, parallelism, range_bucket, read_columns, save
from demandcast.session import fresh_work_path

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
BLOCK_IDS = 4_000_000
ANCHOR_STEP = 1024
ROUNDS = 5
PAIRS_A_ROUND = 1024
HASH_BITS = 20
HEADER = struct.Struct("<4s5I")
NO_ID = np.iinfo(np.int64).min
MEMO_WORDS = 1_000_000
WORDS_A_TEXT = 200
TEXTS_AT_ONCE = 2000
# White space at either end of a text or beside a space.
SPACE = r"[\s\x0b\x1c-\x1f\x{85}\p{Z}]"
OTHER_SPACE = f"^{SPACE}|{SPACE}$| {SPACE}|{SPACE} "


class WordEncoder:
    """Encodes texts word by word with a byte-level BPE tokenizer and
    remembers the ids of words.  ``kind`` is the type of the ids: 16 bits if
    they suffice for the vocabulary."""

    def __init__(self, definition: bytes) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition.decode())
        self.size = self.tokenizer.get_vocab_size()
        self.kind = "<u2" if self.size <= 1 << 16 else "<u4"
        self.memo: dict[str, bytes] = {"": b""}
        # Whether letters, digits and punctuation are always split as GPT-2 does.
        rules = json.loads(definition)
        split = rules.get("pre_tokenizer") or {}
        self.regular = (split.get("type") == "ByteLevel" and split.get("use_regex", True) and not rules.get("normalizer")
                        and all(re.search(r"[^\w\s,.]$", t["content"]) for t in rules.get("added_tokens") or []))
        # Byte-level tokens write a space as this letter.
        self.spaced = np.zeros(max(self.tokenizer.get_vocab().values(), default=0) + 1, bool)
        self.spaced[[i for token, i in self.tokenizer.get_vocab().items() if token.startswith("\u0120")]] = True

    def _encode(self, texts: list[str]) -> list[bytes]:
        code = "H" if self.kind == "<u2" else "I"
        return [array(code, x.ids).tobytes()
                for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word with a space before it.  Many words are encoded as one
        text, which is cut before each token that begins with a space."""
        found = []
        for at in range(0, len(words), WORDS_A_TEXT):
            part = words[at:at + WORDS_A_TEXT]
            ids = np.frombuffer(self._encode([" " + " ".join(part)])[0], self.kind)
            starts = np.flatnonzero(self.spaced[ids])
            if len(starts) == len(part) and starts[0] == 0:
                data, ends = ids.tobytes(), (np.append(starts, len(ids)) * ids.itemsize).tolist()
                found += [data[a:b] for a, b in zip(ends, ends[1:])]
            else:  # a special token took a space
                found += self._encode([" " + w for w in part])
        return found

    def _encode_new(self, words: list[str]) -> list[bytes]:
        """Ids of words not met before.  Where ``self.regular``, a comma or full stop
        after a letter or digit begins a new token, so the word is encoded without it,
        and a word of plain letters goes to the tokenizer's model at once."""
        if not self.regular:
            ids = self._encode_words(words)
            self.memo.update(zip(words, ids))
            return ids
        stems = [w[:-1] if w[-1] in ",." and w[-2:-1].isalnum() and w.isascii() else w for w in words]
        missing = set(stems).difference(self.memo)
        letters = [w for w in missing if w.isascii() and w.isalpha()]
        code, tokenize = "H" if self.kind == "<u2" else "I", self.tokenizer.model.tokenize
        self.memo.update({w: array(code, [x.id for x in tokenize("\u0120" + w)]).tobytes() for w in letters})
        others = list(missing.difference(letters))
        self.memo.update(zip(others, self._encode_words(others)))
        marks = dict(zip(",.", self._encode([",", "."])))
        ids = [self.memo[stem] if stem is w else self.memo[stem] + marks[w[-1]] for stem, w in zip(stems, words)]
        self.memo.update(zip(words, ids))
        return ids

    def encode(self, texts: list[str] | pa.Array) -> list[bytes]:
        """Ids of each text.  A token never continues over a single space
        between two other characters, so words can be encoded apart, each with
        the space before it.  Texts with other white space there are encoded whole.

        Arrow finds the different words of all texts, so that only these are looked up."""
        texts = texts if isinstance(texts, pa.Array) else pa.array(texts, pa.large_string())
        whole = pc.match_substring_regex(texts, OTHER_SPACE)
        words = pc.split_pattern(pc.if_else(whole, "", texts), " ")
        bounds, words = words.offsets.to_numpy(), words.flatten()
        places = words.dictionary_encode()
        different = places.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.memo) > MEMO_WORDS:
            self.memo = {"": b""}
        ids = list(map(self.memo.get, different))
        new = [i for i, x in enumerate(ids) if x is None]
        for i, x in zip(new, self._encode_new([different[i] for i in new])):
            ids[i] = x
        found = pa.array(ids, pa.large_binary()).take(places.indices)
        ends = np.frombuffer(found.buffers()[1], np.int64, len(found) + 1)
        data = memoryview(found.buffers()[2] or b"")
        # The first word has no space before it.
        firsts = pc.if_else(whole, texts, words.take(pa.array(bounds[:-1])))
        return [start + data[a:b] for start, a, b in zip(
            self._encode(firsts.to_pylist()), ends[bounds[:-1] + 1].tolist(), ends[bounds[1:]].tolist())]


@lru_cache(maxsize=2)
def word_encoder(definition: bytes) -> WordEncoder:
    """One encoder per worker process and tokenizer."""
    return WordEncoder(definition)


def compress(ids: np.ndarray, terminals: int, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray]:
    """Re-Pair: symbols and rules (two symbols each; rule i makes symbol
    ``terminals + i``).  Each round replaces up to ``PAIRS_A_ROUND`` of the most
    frequent pairs, from left to right where they overlap."""
    symbols, rules = ids.astype(np.uint32), [np.zeros((0, 2), np.uint32)]
    made = terminals
    for _ in range(rounds):
        if len(symbols) < 3:
            break
        left, right = symbols[:-1], symbols[1:]
        bins = (left * np.uint32(0x9E3779B1) ^ right * np.uint32(0x85EBCA6B)) >> np.uint32(32 - HASH_BITS)
        counts = np.bincount(bins, minlength=1 << HASH_BITS)
        top = np.argpartition(counts, -PAIRS_A_ROUND)[-PAIRS_A_ROUND:]
        top = top[counts[top] >= max(8, len(symbols) // 20_000)]
        if not len(top):
            break
        slot = np.full(1 << HASH_BITS, -1, np.int16)
        slot[top] = np.arange(len(top))
        at = slot[bins]
        here = np.flatnonzero(at >= 0)
        rule = at[here]
        # One pair stands for its bin: the one seen last in the block.
        seen = np.zeros(len(top), np.int64)
        seen[rule] = here
        pairs = np.stack([left[seen], right[seen]], axis=1)
        match = (left[here] == pairs[rule, 0]) & (right[here] == pairs[rule, 1])
        here, rule = here[match], rule[match]
        fresh = np.diff(here, prepend=-2) != 1
        run_start = np.maximum.accumulate(np.where(fresh, here, 0))
        free = (here - run_start) % 2 == 0
        here, rule = here[free], rule[free]
        symbols = symbols.copy()
        symbols[here] = made + rule.astype(np.uint32)
        keep = np.ones(len(symbols), bool)
        keep[here + 1] = False
        symbols = symbols[keep]
        rules.append(pairs)
        made += len(pairs)
    return symbols, np.concatenate(rules)


def expansion_lengths(rules: np.ndarray, terminals: int) -> np.ndarray:
    """Number of ids that each rule's symbol stands for."""
    lengths = np.ones(terminals + len(rules), np.int64)
    for i, (a, b) in enumerate(rules.tolist()):
        lengths[terminals + i] = lengths[a] + lengths[b]
    return lengths


def expand(symbols: np.ndarray, rules: np.ndarray, terminals: int) -> np.ndarray:
    """Ids of a sequence of symbols."""
    lengths = expansion_lengths(rules, terminals)
    flat = np.zeros(int(lengths.sum()), np.uint32)
    flat[:terminals] = np.arange(terminals)
    starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
    for i, (a, b) in enumerate(rules.tolist()):
        at = starts[terminals + i]
        middle = at + lengths[a]
        flat[at:middle] = flat[starts[a]:starts[a] + lengths[a]]
        flat[middle:middle + lengths[b]] = flat[starts[b]:starts[b] + lengths[b]]
    sizes = lengths[symbols]
    before = np.cumsum(sizes) - sizes
    return flat[np.repeat(starts[symbols] - before, sizes) + np.arange(int(sizes.sum()))]


def pack_block(ids: np.ndarray, doc_ids: np.ndarray, doc_lengths: np.ndarray, terminals: int) -> bytes:
    symbols, rules = compress(ids, terminals)
    lengths = expansion_lengths(rules, terminals)
    anchors = (np.cumsum(lengths[symbols]) - lengths[symbols])[::ANCHOR_STEP]
    width = 2 if terminals + len(rules) <= 1 << 16 else 4
    return b"".join([
        HEADER.pack(b"RPB1", terminals, len(rules), len(symbols), len(doc_ids), width),
        rules.T.astype("<u4").tobytes(), lengths[terminals:].astype("<u4").tobytes(),
        anchors.astype("<i8").tobytes(), doc_ids.astype("<i8").tobytes(), doc_lengths.astype("<i8").tobytes(),
        symbols.astype(f"<u{width}").tobytes()])


def _sections(header: bytes) -> tuple[int, dict[str, tuple[int, int, str]]]:
    """Terminals, and the offset, count and type of each section of a block."""
    magic, terminals, rules, symbols, docs, width = HEADER.unpack(header)
    if magic != b"RPB1":
        raise ValueError("not a token block")
    at, found = HEADER.size, {}
    for name, count, kind in (("rules", 2 * rules, "<u4"), ("lengths", rules, "<u4"),
                              ("anchors", -(-symbols // ANCHOR_STEP), "<i8"), ("doc_ids", docs, "<i8"),
                              ("doc_lengths", docs, "<i8"), ("symbols", symbols, f"<u{width}")):
        found[name] = (at, count, kind)
        at += count * np.dtype(kind).itemsize
    return terminals, found


def unpack_block(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All ids of a block, its document ids and their lengths."""
    terminals, sections = _sections(data[:HEADER.size])
    part = {name: np.frombuffer(data, kind, count, at) for name, (at, count, kind) in sections.items()}
    ids = expand(part["symbols"], part["rules"].reshape(2, -1).T, terminals)
    return ids, part["doc_ids"], part["doc_lengths"]


def read_ids(data: bytes, start: int, count: int) -> np.ndarray:
    """Random access: ``count`` ids of a block from ``start``, decoded from the
    symbols between two anchors only."""
    terminals, sections = _sections(data[:HEADER.size])
    load = lambda name: np.frombuffer(data, sections[name][2], sections[name][1], sections[name][0])
    anchors, rules = load("anchors"), load("rules").reshape(2, -1).T
    first = max(0, int(np.searchsorted(anchors, start, "right")) - 1)
    last = int(np.searchsorted(anchors, start + count, "left"))
    symbols = load("symbols")[first * ANCHOR_STEP:last * ANCHOR_STEP]
    skip = start - int(anchors[first]) if len(anchors) else 0
    return expand(symbols, rules, terminals)[skip:skip + count]


MANIFEST = "bucket int, path string, at long, size long, ids_before long, n_ids long"


def write_token_files(docs: DataFrame, folder: str, tokenizer: bytes, end_id: int = END_ID,
                      block_ids: int = BLOCK_IDS) -> DataFrame:
    """Encode ``docs`` (doc_id, text) and write the ids in ascending doc_id
    order below ``folder``; return the saved list of blocks with ``start``, the
    number of ids before each.

    Files hold ranges of doc_id of about equal row counts.  Null texts are
    empty; rows without doc_id come first; repeated ids are all written.
    """
    spark = docs.sparkSession
    tasks = parallelism(spark)
    definition = spark.sparkContext.broadcast(tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        use, end = word_encoder(definition.value), np.array([end_id], word_encoder(definition.value).kind).tobytes()
        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                ids = pa.array([x + end for x in use.encode(pc.fill_null(part["text"], ""))], pa.binary())
                yield pa.RecordBatch.from_arrays([part["bucket"], part["doc_id"], ids], ["bucket", "doc_id", "ids"])

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fs, root = pafs.FileSystem.from_uri(folder)
        fs.create_dir(root, recursive=True)
        use = word_encoder(definition.value)
        terminals, width = max(use.size, end_id + 1), np.dtype(use.kind).itemsize
        bucket, out, path, at, before, held, size = None, None, "", 0, 0, [], 0

        def flush() -> pd.DataFrame:
            nonlocal at, before, held, size
            ids = np.frombuffer(b"".join(x for _, x in held), use.kind)
            doc_ids = np.array([NO_ID if pd.isna(i) else int(i) for i, _ in held], np.int64)
            block = pack_block(ids, doc_ids, np.array([len(x) // width for _, x in held]), terminals)
            out.write(block)
            row = pd.DataFrame([(bucket, path, at, len(block), before, len(ids))],
                               columns=["bucket", "path", "at", "size", "ids_before", "n_ids"])
            at, before, held, size = at + len(block), before + len(ids), [], 0
            return row

        for batch in batches:
            for row in batch.itertuples(index=False):
                if row.bucket != bucket:
                    if held:
                        yield flush()
                    if out:
                        out.close()
                    bucket, path, at, before = row.bucket, f"{root}/{row.bucket:06d}-{uuid.uuid4().hex}.ids", 0, 0
                    out = fs.open_output_stream(path, compression=None)
                held.append((row.doc_id, row.ids))
                size += len(row.ids) // width
                if size >= block_ids:
                    yield flush()
        if held:
            yield flush()
        if out:
            out.close()

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    bucket = range_bucket(F.col("doc_id"), key_bounds(docs, "doc_id", tasks)).cast("int")
    encoded = docs.select(bucket.alias("bucket"), "doc_id", "text").mapInArrow(
        encode, "bucket int, doc_id long, ids binary")
    ordered = encoded.repartition(tasks, "bucket").sortWithinPartitions("bucket", "doc_id", "ids")
    blocks = save(ordered.mapInPandas(write, MANIFEST), f"{folder.rstrip('/')}/blocks")
    # One row per file: the running total needs no more than that.
    files = blocks.groupBy("bucket").agg(F.sum("n_ids").alias("total"))
    order = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("bucket", F.coalesce(F.sum("total").over(order), F.lit(0)).alias("offset"))
    return blocks.join(files, "bucket").withColumn("start", F.col("offset") + F.col("ids_before")).drop("offset")


def read_token_files(blocks: DataFrame, folder: str) -> DataFrame:
    """Read all blocks back: doc_id, start (ids before the document) and ids
    of every document."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fs, _ = pafs.FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.itertuples(index=False):
                with fs.open_input_file(row.path) as f:
                    f.seek(row.at)
                    ids, doc_ids, lengths = unpack_block(f.read(row.size))
                ends = np.cumsum(lengths)
                starts = ends - lengths
                for at in range(0, len(ends), 1000):
                    part = slice(at, at + 1000)
                    keys = pd.array(doc_ids[part], "Int64")
                    keys[doc_ids[part] == NO_ID] = pd.NA
                    yield pd.DataFrame({"doc_id": keys, "start": row.start + starts[part],
                                        "ids": [ids[a:b].tobytes() for a, b in zip(starts[part], ends[part])]})

    return blocks.repartition(parallelism(blocks.sparkSession)).mapInPandas(
        read, "doc_id long, start long, ids binary")


def tokenize_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ``documents`` table as token files, read them back and
    describe each document: doc_id, start, n_tokens and CRC-32 of its ids."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), "rb") as f:
        tokenizer = f.read()
    target = fresh_work_path(spark, "token-files")
    blocks = write_token_files(read_columns(spark, folder, "documents", "doc_id", "text"), target, tokenizer)

    # crc32 of Spark is that of zlib: unsigned, over the bytes of the ids.
    return read_token_files(blocks, target).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
