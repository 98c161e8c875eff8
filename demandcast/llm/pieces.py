"""SentencePiece BPE encoding by a prefix table, and decoding.

BPE encodes each prefix of a word in exactly one way, so the table needs only
the last token of each prefix.  An automaton lists the pieces that end at each
character; of these, the one token is right whose neighbour, the last token of
the prefix before it, stays apart from it under the merge rules.  The ids of a
word are then read from its end backwards.  The work is linear in the length of
a word, whatever its merges.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.llm.common import read_columns

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
# No piece continues over a space mark that follows other characters, or over a newline.
WORD = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")
MEMO_WORDS = 400_000
MEMO_PAIRS = 1_000_000
PROBES = ("", " ", "a", "  two  spaces\n\tand tabs ", "café ① 中文 \U0001f600", "aaaaaaaaaaa 0000000 ...")


class PieceCoder(dict):
    """Encodes words and remembers them: maps a word to its ids as bytes."""

    def __init__(self, model: bytes) -> None:
        super().__init__()
        self.library = library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.begin, self.end = library.bos_id(), library.eos_id()
        pieces = {i: library.id_to_piece(i) for i in range(library.get_piece_size())}
        special = {i for i in pieces if library.is_control(i) or library.is_unknown(i) or library.is_unused(i)}
        self.bytes = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.pieces = {i: p for i, p in pieces.items() if i not in special and not library.is_byte(i)}
        self.ids = {p: i for i, p in self.pieces.items()}
        self.score = {p: library.get_score(i) for p, i in self.ids.items()}
        self.pairs: dict[int, bool] = {}
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            self.automaton.add_word(piece, (len(piece), i))
        self.automaton.make_automaton()
        for text in PROBES:
            if self.encode(text) != np.array(library.encode(text), "<u4").tobytes():
                raise ValueError("only BPE models that keep the text as it is are supported")

    def merge(self, text: str) -> list[str]:
        """Plain BPE of a short text: join the best pair until none is a piece."""
        parts = list(text)
        while len(parts) > 1:
            joined = [self.score.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(joined)
            if best == -np.inf:
                break
            at = joined.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def apart(self, left: int, right: int) -> bool:
        """Whether two neighbouring tokens are what BPE makes of their text;
        ``left`` is -1 at the start of a word."""
        key = left << 32 | right
        if key not in self.pairs:
            if len(self.pairs) >= MEMO_PAIRS:
                self.pairs.clear()
            tokens = [self.pieces[i] for i in (left, right) if i >= 0]
            self.pairs[key] = self.merge("".join(tokens)) == tokens
        return self.pairs[key]

    def last_tokens(self, word: str) -> list[int]:
        """The id of the last token of each prefix; -1 for a character that
        no piece covers."""
        last, pairs = [-1] * (len(word) + 1), self.pairs
        for end, (size, piece) in self.automaton.iter(word):
            if last[end + 1] < 0:
                left = last[end + 1 - size]
                fits = pairs.get(left << 32 | piece)
                if self.apart(left, piece) if fits is None else fits:
                    last[end + 1] = piece
        return last

    def __missing__(self, word: str) -> bytes:
        last, at, ids = self.last_tokens(word), len(word), []
        while at:
            if last[at] < 0:
                ids.extend(self.bytes[b] for b in reversed(word[at - 1].encode()))
                at -= 1
            else:
                ids.append(last[at])
                at -= len(self.pieces[last[at]])
        found = array("I", reversed(ids)).tobytes()
        if len(self) >= MEMO_WORDS:
            self.clear()
        if len(word) <= 64:
            self[word] = found
        return found

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as little-endian unsigned 32-bit integers."""
        if not text:
            return b""
        marked = SPACE + text.replace(" ", SPACE)
        return b"".join(map(self.__getitem__, WORD.findall(marked)))

    def encode_document(self, text: str | None) -> bytes:
        """Ids of a text (null: empty) between the begin and end ids."""
        begin, end = np.array([self.begin, self.end], "<u4").tobytes()[:4], np.array([self.end], "<u4").tobytes()
        return begin + self.encode(text or "") + end

    def decode(self, ids: bytes) -> str:
        """Text of ids in the form of :meth:`encode`."""
        return self.library.decode(np.frombuffer(ids, "<u4").tolist())


@lru_cache(maxsize=2)
def coder(model: bytes) -> PieceCoder:
    """One coder per worker process and model."""
    return PieceCoder(model)


def read_model(path: str | None = None) -> bytes:
    """Bytes of a model file; default: the one in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as f:
        return f.read()


def encode_documents(docs: DataFrame, model_path: str | None = None, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """doc_id, n_tokens, token_ids (little-endian unsigned 32-bit) and the
    decoded text of every row; null texts are encoded as empty ones.

    The model, a file of a few hundred kilobytes, is sent to the executors.
    """
    model = docs.sparkSession.sparkContext.broadcast(read_model(model_path))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        use = coder(model.value)
        for batch in batches:
            ids = [use.encode_document(text) for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_tokens": [len(x) // 4 for x in ids],
                                "token_ids": ids, "decoded": [use.decode(x) for x in ids]})

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInPandas(
        encode, "doc_id long, n_tokens long, token_ids binary, decoded string")


def round_trip_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode the ``documents`` table: number of ids and SHA-256 of
    the ids and of the decoded text, to compare with another encoder."""
    model = spark.sparkContext.broadcast(read_model())

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        use = coder(model.value)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = use.encode_document(text)
                rows.append((doc_id, len(ids) // 4, hashlib.sha256(ids).hexdigest(),
                             hashlib.sha256(use.decode(ids).encode()).hexdigest()))
            yield pd.DataFrame(rows, columns=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    docs = read_columns(spark, folder, "documents", F.col("doc_id").cast("long").alias("doc_id"), "text")
    return docs.mapInPandas(digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
