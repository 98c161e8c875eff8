"""Toxicity scores by weak supervision.

Many small voters look at a text: known insults, stems of words that toxic
training texts share, and the same stems seen twice.  A generative label model
estimates how often each voter, the annotators among them, is right, and which
voters repeat each other.  Its posterior labels train a linear classifier, which
scores every text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.llm.common import read_columns, sample_labelled

# Common English insults, known before any training.
INSULTS = ("clown", "disgusting", "dumb", "filthy", "garbage", "idiot", "idiotic", "loser", "moron", "pathetic",
           "scum", "stupid", "trash", "ugly", "vermin", "worthless")
STEM_LENGTHS = (4, 5, 6, 7)
LETTERS = re.compile(r"[^\W\d_]+")
# Labelled texts used for training at most; a larger set is sampled by hash.
MAX_LABELLED = 20_000
MAX_VOTERS = 240
MIN_TEXTS = 3
THRESHOLD = 0.7
MEMO_WORDS = 400_000


def stems(token: str) -> tuple[str, ...]:
    """Terms of one token between spaces: each word (closed by a space) and its stems."""
    terms = []
    for word in LETTERS.findall(token.lower()):
        if len(word) > 2:
            terms.append(word + " ")
        terms += [word[:n] for n in STEM_LENGTHS if len(word) > n]
    return tuple(terms)


class TermCounter(dict):
    """Counts chosen terms in texts; remembers what each token holds."""

    def __init__(self, terms: set[str] | None) -> None:
        super().__init__()
        self.terms = terms

    def __missing__(self, token: str) -> tuple[str, ...]:
        found = stems(token)
        if self.terms is not None:
            found = tuple(t for t in found if t in self.terms)
        if len(self) >= MEMO_WORDS:
            self.clear()
        self[token] = found
        return found

    def count(self, text: str | None) -> Counter:
        return Counter(t for terms in map(self.__getitem__, (text or "").split()) for t in terms)


@dataclass
class ToxicityModel:
    """Voters (term and least count) and the weights of the classifier."""

    voters: list[tuple[str, int]]
    weights: np.ndarray

    def features(self, counts: Counter, words: int) -> np.ndarray:
        votes = [counts.get(t, 0) >= n for t, n in self.voters]
        hits = sum(votes)
        return np.array([*votes, np.log1p(hits), hits / np.log(words + 10), 1.0])

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(features @ self.weights, -30, 30)))


def label_model(votes: np.ndarray, labels: np.ndarray, steps: int = 30) -> np.ndarray:
    """Posterior probability of toxicity of each row of 0/1 ``votes``.

    Expectation maximisation over a hidden label: each voter has a rate of
    firing on either class.  A voter that does not fire abstains; that none
    fires counts as one more voter, and so do the two values of the annotators'
    ``labels``, whose errors are estimated like any other's.  Voters that fire
    together beyond what the hidden label explains share their weight.
    """
    votes = np.column_stack([votes, votes.sum(axis=1) == 0, labels == 1, labels == 0]).astype(np.float64)
    posterior = np.clip(labels.astype(np.float64), 0.02, 0.98)
    share = np.ones(votes.shape[1])
    for step in range(steps):
        toxic, clean = posterior.sum(), (1 - posterior).sum()
        on_toxic = (posterior @ votes + 0.5) / (toxic + 1)
        on_clean = ((1 - posterior) @ votes + 0.5) / (clean + 1)
        if step % 10 == 0:
            rest = votes - np.outer(posterior, on_toxic) - np.outer(1 - posterior, on_clean)
            spread = np.sqrt((rest ** 2).mean(axis=0)) + 1e-9
            together = np.clip((rest.T @ rest) / len(rest) / np.outer(spread, spread), 0, 1)
            share = 1 / np.maximum(1, (together * (together > 0.2)).sum(axis=0))
            share[-2:] = 1
        odds = np.log((toxic + 1) / (clean + 1)) + votes @ (np.log(on_toxic / on_clean) * share)
        new = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        if np.abs(new - posterior).max() < 1e-4 and step % 10:
            break
        posterior = new
    return posterior


def fit_linear(features: np.ndarray, target: np.ndarray, ridge: float = 0.05, steps: int = 25) -> np.ndarray:
    """Logistic regression on probabilities, by Newton steps."""
    weights = np.zeros(features.shape[1])
    penalty = np.full(features.shape[1], ridge)
    penalty[-1] = 1e-6
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (p - target) + penalty * weights
        curve = (features * (p * (1 - p) + 1e-6)[:, None]).T @ features + np.diag(penalty)
        move = np.linalg.solve(curve, slope)
        weights -= move
        if np.abs(move).max() < 1e-6:
            break
    return weights


def choose_voters(labelled: DataFrame) -> list[tuple[str, int]]:
    """Terms that mark toxic texts in ``labelled`` (text, label), besides the
    known insults; each with the count from which it votes."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter, found = TermCounter(None), {0: Counter(), 1: Counter()}
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"]):
                for term, n in counter.count(text).items():
                    found[label][term, 1] += 1
                    if n > 1:
                        found[label][term, 2] += 1
        rows = [(t, n, found[0][t, n], k) for (t, n), k in found[1].items()]
        rows += [(t, n, k, 0) for (t, n), k in found[0].items() if (t, n) not in found[1]]
        yield pd.DataFrame(rows, columns=["term", "least", "clean", "toxic"])

    totals = labelled.agg(F.sum("label"), F.sum(1 - F.col("label"))).first()
    toxic, clean = float(totals[0] or 0), float(totals[1] or 0)
    known = [(word + " ", 1) for word in INSULTS]
    if not toxic or not clean:
        return known
    counts = labelled.mapInPandas(count, "term string, least int, clean long, toxic long").groupBy(
        "term", "least").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    gain = (F.col("toxic") / toxic) * F.log(((F.col("toxic") + 0.5) / toxic) / ((F.col("clean") + 0.5) / clean))
    best = (counts.where(F.col("toxic") >= MIN_TEXTS)
            .where(F.col("toxic") / toxic > 12 * F.col("clean") / clean)
            .orderBy(gain.desc(), "term", "least").limit(MAX_VOTERS).collect())
    return list(dict.fromkeys(known + [(r["term"], r["least"]) for r in best]))


def _with_features(docs: DataFrame, model: ToxicityModel, schema: str, finish) -> DataFrame:
    keep = [c for c in docs.columns if c != "text"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = TermCounter({t for t, _ in model.voters})
        for batch in batches:
            rows = [model.features(counter.count(t), len(t or "") // 6) for t in batch["text"]]
            out = batch[keep].copy()
            yield finish(out, np.array(rows).reshape(len(rows), -1))

    return docs.mapInPandas(run, schema)


def fit_toxicity(labelled: DataFrame) -> ToxicityModel:
    """Fit on ``labelled`` (text, label 0/1), a set of bounded size.

    Labels choose the stems and are one voter of the label model; the
    classifier learns from the posteriors.
    """
    voters = choose_voters(labelled)
    model = ToxicityModel(voters, np.zeros(len(voters) + 3))

    def pack(out: pd.DataFrame, rows: np.ndarray) -> pd.DataFrame:
        out["features"] = [r.astype("<f4").tobytes() for r in rows]
        return out

    rows = _with_features(labelled.select("text", "label"), model, "label int, features binary", pack).toPandas()
    if not len(rows):
        weights = np.zeros(len(voters) + 3)
        weights[:len(voters)], weights[-1] = 2.0, -4.0
        return ToxicityModel(voters, weights)
    features = np.stack([np.frombuffer(x, "<f4") for x in rows["features"]]).astype(np.float64)
    votes, labels = features[:, :len(voters)], rows["label"].to_numpy()
    posterior = label_model(votes, labels)
    model.weights = fit_linear(features, posterior)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and score (0 to 1) of every row of ``docs`` (doc_id, text), on
    its whole text; null texts are scored as empty ones."""
    def finish(out: pd.DataFrame, rows: np.ndarray) -> pd.DataFrame:
        out["score"] = model.score(rows) if len(rows) else np.zeros(0)
        return out

    return _with_features(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), model,
                          "doc_id long, score double", finish)


def training_rows(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """text and label of the rows to learn from: labelled, and outside the
    third of all ids that is held out."""
    use = labels.where(~held_out(F.col("doc_id"))).select("doc_id", F.col("toxic").cast("int").alias("label"))
    return sample_labelled(docs, use, MAX_LABELLED)


def held_out(doc_id):
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score the ``documents`` table: doc_id, held_out, score, predicted (1
    from a score of 0.7)."""
    docs = read_columns(spark, folder, "documents", "doc_id", "text")
    model = fit_toxicity(training_rows(docs, read_columns(spark, folder, "labels", "doc_id", "toxic")))
    return score_toxicity(docs, model).select(
        "doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` without the rows whose text scores as toxic.  The model learns
    from the ``labels`` table of ``folder``.  Only texts are looked at, so all other
    columns come through unchanged; null texts are scored as empty ones."""
    texts = docs.select("doc_id", "text")
    model = fit_toxicity(training_rows(texts, read_columns(spark, folder, "labels", "doc_id", "toxic")))

    def harmless(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = TermCounter({t for t, _ in model.voters})
        for texts in batches:
            rows = [model.features(counter.count(t), len(t or "") // 6) for t in texts]
            scores = model.score(np.array(rows).reshape(len(rows), -1)) if rows else np.zeros(0)
            yield pd.Series(scores < THRESHOLD)

    return docs.where(F.pandas_udf(harmless, "boolean")("text"))
