"""Secrets in texts: a wide search for candidates and a random forest that
removes false positives.

A candidate is a long run of letters and digits, or whatever is assigned to the
name of a credential, such as a short password with marks.  The forest sees its length,
how usual its character pairs are, how much of it common words cover, path and
address marks, and the words beside it.  It learns from labelled findings.
:func:`rule_labels` labels the clear cases of a corpus by their form, for use
where no reviewed findings exist.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.llm.common import read_columns, save
from demandcast.session import fresh_work_path

MIN_LENGTH = 12
VALUE = re.compile(r"[A-Za-z0-9+/_\-]{12,}={0,2}")
# Names that stand before credentials.
KEY_NAMES = re.compile(r"passw|pwd|secret|token|api.?key|credential|auth|private", re.I)
# A value assigned to such a name: in quotes, or up to the next space.  The rest of a
# name is short; without that bound a long word of many names would be read again for each.
ASSIGNED = re.compile(rf"""(?:{KEY_NAMES.pattern})[\w\-]{{0,40}}["']?\s*[=:]+\s*(?:"([^"\n]+)"|'([^'\n]+)'|["']?([^\s"']\S*))""", re.I)
NEXT_PARAMETER = re.compile(r"&\w+=")
# Key ids and tokens of known form.
KNOWN_FORMS = re.compile(r"^(AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36}|AIza[0-9A-Za-z_\-]{35}|xox[abp]-[0-9A-Za-z\-]{10,})$")
# Labelled findings the forest learns from, at most; each label has an equal share.
MAX_LABELLED = 20_000
COMMON_WORDS = 2_000
THRESHOLD = 0.5
FEATURES = ["length", "digits", "capitals", "hex", "changes", "pairs", "covered", "address", "path", "assigned", "named"]
CANDIDATES = "doc_id long, position int, value string, before string, name string, token string, owned boolean"


def assigned_values(text: str) -> list[tuple[int, str, str]]:
    """(place, value, name) of the values assigned to names of credentials."""
    found = []
    for match in ASSIGNED.finditer(text):
        at = match.start(match.lastindex)
        value = match[match.lastindex]
        if match.lastindex == 3:  # without quotes, marks of the sentence may follow
            value = NEXT_PARAMETER.split(value)[0].rstrip(".,;\"'`)]}>")
        if value.strip():
            found.append((at, value, text[match.start():at]))
    return found


def candidates(docs: DataFrame) -> DataFrame:
    """Candidates of ``docs`` (doc_id, text): the value, the token that holds
    it or its start, the name or text before it in that token, the two tokens
    before, its position in tokens, and whether a credential's name owns it."""
    def look(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                text = text or ""
                tokens, owned = text.split(), assigned_values(text)
                starts = [m.start() for m in re.finditer(r"\S+", text)] if owned else []
                places = [at for at, _, _ in owned]
                for at, value, name in owned:
                    i = bisect_right(starts, at) - 1
                    rows.append((doc_id, i, value, " ".join(tokens[max(0, i - 2):i]), name, tokens[i], True))
                for i in [i for i, t in enumerate(tokens) if len(t) >= MIN_LENGTH]:
                    for found in VALUE.finditer(tokens[i]):
                        if any(c.isdigit() for c in found[0]):
                            if owned:
                                at = starts[i] + found.start()
                                k = bisect_right(places, at) - 1
                                if k >= 0 and at < places[k] + len(owned[k][1]):
                                    continue  # part of an assigned value
                            rows.append((doc_id, i, found[0], " ".join(tokens[max(0, i - 2):i]),
                                         tokens[i][:found.start()], tokens[i], False))
            yield pd.DataFrame(rows, columns=["doc_id", "position", "value", "before", "name", "token", "owned"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(look, CANDIDATES)


@dataclass
class TextStatistics:
    """Log frequencies of character pairs and the common words of ordinary text."""

    pairs: dict[str, float]
    words: set[str]

    def describe(self, value: str, before: str, name: str, token: str, owned: bool) -> tuple[float, ...]:
        low, n = value.lower(), len(value)
        kinds = ["0" if c.isdigit() else "A" if c.isupper() else "a" if c.isalpha() else "." for c in value]
        covered = np.zeros(n, bool)
        for size in range(3, 9):
            for at in range(n - size + 1):
                if low[at:at + size] in self.words:
                    covered[at:at + size] = True
        return (n, kinds.count("0") / n, kinds.count("A") / n, sum(c in "0123456789abcdef" for c in low) / n,
                sum(a != b for a, b in zip(kinds, kinds[1:])) / n,
                float(np.mean([self.pairs.get(a + b, -12.0) for a, b in zip(low, low[1:])] or [-12.0])), covered.mean(),
                token.count("@") + token.count("://"), token.count("/") + token.count("."),
                owned or "=" in name or before.endswith("=") or before.endswith(":"),
                bool(KEY_NAMES.search(f"{before} {name}")))


def text_statistics(docs: DataFrame) -> TextStatistics:
    """Statistics of all ``docs`` (text)."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = Counter()
            for text in batch["text"]:
                words.update(w for w in set((text or "").lower().split()) if w.isalpha())
            yield pd.DataFrame(words.items(), columns=["word", "n"])

    counts = docs.select("text").mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    rows = counts.orderBy(F.desc("n"), "word").limit(COMMON_WORDS).collect()
    pairs = Counter()
    for row in rows:
        pairs.update({a + b: row["n"] for a, b in zip(row["word"], row["word"][1:])})
    total = sum(pairs.values()) or 1
    return TextStatistics({p: float(np.log(n / total)) for p, n in pairs.items()},
                          {r["word"] for r in rows if 3 <= len(r["word"]) <= 8})


def with_features(found: DataFrame, statistics: TextStatistics) -> DataFrame:
    """Add the forest's inputs to candidates."""
    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [statistics.describe(*r) for r in zip(*[batch[c] for c in ("value", "before", "name", "token", "owned")])]
            features = pd.DataFrame(rows, columns=FEATURES).astype(float)
            yield pd.concat([batch.reset_index(drop=True), features], axis=1)

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in found.schema)
    return found.mapInPandas(describe, f"{fields}, {', '.join(f'{f} double' for f in FEATURES)}")


def rule_labels(found: DataFrame) -> DataFrame:
    """Label clear candidates with features: 1 for known forms and for mixed or
    unusual values assigned to a credential's name, 0 for addresses, paths, plain
    numbers, and ordinary words or code after such a name; the rest has no label."""
    value, owned = F.col("value"), F.col("owned")
    name = F.lower(F.concat_ws(" ", "before", "token"))
    code = value.rlike(r"^(\$?\{|\$\(|<)|^[A-Za-z_.]+[(\[]")
    letters = value.rlike(r"^[\p{L}\s]+$")
    mixed = value.rlike(r"[A-Za-z]") & value.rlike(r"\d|[!#$%^&*~+@].")
    unusual = letters & F.col("name").contains("=") & (F.col("covered") < 0.5)
    secret = value.rlike(KNOWN_FORMS.pattern) | F.when(
        owned, (F.length("value") >= 8) & ~code & (mixed | unusual)).otherwise(
        name.rlike(r"(passw|pwd|secret|token|api.?key)\w*\s*[=:]") & value.rlike("[A-Za-z]"))
    plain = F.when(owned, code | letters & (F.col("covered") == 1)).otherwise(
        F.col("token").rlike(r"@|://|\.\w+/|^\W*[\d\-]+\W*$") | ~name.rlike("[=:]"))
    return found.withColumn("label", F.when(secret, 1.0).when(plain, 0.0))


def fit_forest(labelled: DataFrame) -> RandomForestClassificationModel | None:
    """Random forest on labelled candidates with features, both labels weighing the
    same; None if only one label occurs."""
    counts = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    if len(counts) < 2:
        return None
    weight = F.when(F.col("label") == 1, 1 / counts[1.0]).otherwise(1 / counts[0.0]) * sum(counts.values()) / 2
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(labelled.withColumn("weight", weight))
    return RandomForestClassifier(labelCol="label", weightCol="weight", numTrees=60, maxDepth=8, seed=11).fit(rows)


def training_rows(found: DataFrame, most: int = MAX_LABELLED) -> DataFrame:
    """The labelled rows of ``found``; of a label with more than its share of
    ``most``, a sample of about that size."""
    counts = found.where("label IS NOT NULL").groupBy("label").count().collect()
    place = F.pmod(F.xxhash64("doc_id", "position", "value_sha256"), F.lit(1 << 30))
    keep = F.lit(False)
    for row in counts:
        share = min(1.0, most / len(counts) / row["count"])
        keep |= (F.col("label") == row["label"]) & (place < int(share * (1 << 30)))
    return found.where(keep)


def scan(docs: DataFrame, reviewed: DataFrame | None = None) -> DataFrame:
    """Secrets in ``docs`` (doc_id, text): doc_id, position (in tokens),
    length, value_sha256 and score.  The value itself is not repeated.

    The forest decides on every candidate.  It learns from ``reviewed`` findings (doc_id,
    position, is_secret), so that it removes what reviewers call false positives.  Without
    them it learns from the clear findings of all documents; where these are all of one
    kind, they decide themselves.  Null and empty texts have no findings.
    """
    rows = rule_labels(with_features(candidates(docs), text_statistics(docs)))
    found = save(rows.select("doc_id", "position", F.sha2("value", 256).alias("value_sha256"), "label", *FEATURES),
                 fresh_work_path(docs.sparkSession, "findings"))
    labelled = found
    if reviewed is not None:
        known = reviewed.groupBy("doc_id", "position").agg(F.max(F.col("is_secret").cast("double")).alias("label"))
        labelled = found.drop("label").join(known, ["doc_id", "position"])
    forest = fit_forest(training_rows(labelled))
    if forest is None:
        scored = found.withColumn("score", F.coalesce("label", F.lit(0.0)))
    else:
        scored = forest.transform(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(found))
        scored = scored.withColumn("score", vector_to_array("probability")[1])
    return scored.where(F.col("score") >= THRESHOLD).select(
        "doc_id", "position", F.col("length").cast("int").alias("length"), "value_sha256", "score")


def scan_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in the ``documents`` table."""
    return scan(read_columns(spark, folder, "documents", "doc_id", "text"))
