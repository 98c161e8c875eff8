"""Fill-in-the-middle texts, hard negatives and exact copies against brute force.

All texts and vectors here are made up for the tests.
"""

import hashlib
import re

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F

from demandcast.llm import exact_dedup, fill_in_middle, hard_negatives

DOCS = "doc_id long, text string, form string, hash long"  # two columns whose names the operators use too


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def docs(spark):
    texts = [None, "", " ", "\n\t", "a", "<P>", "x<S>y", "<", "<P", "S><M", "é中\U0001f600 é", "ab " * 40_000,
             "a b", " ab\n", "ab", "c d", "c d"]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts * 4)] + [((1 << 60) + i, "z" * i, None, None) for i in range(60)]
    rows += [(-5, "ab", "x", 1), (3, texts[3], "x", 1), (None, "no id", "x", 1), (None, " no id", "x", 1)]
    return spark.createDataFrame(rows, DOCS)


def expected(doc_id, text):
    h = [int(sha(f"1:{'' if doc_id is None else doc_id}")[8 * i:8 * i + 8], 16) for i in range(4)]
    n = len(text)
    low, high = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    first, second, third = text[:low], text[low:high], text[high:]
    if h[3] % 100 < 20:
        return n, "spm", low, high - low, f"<S>{third}<P>{first}<M>{second}"
    return n, "psm", low, high - low, f"<P>{first}<S>{third}<M>{second}"


def test_rearranged_texts_and_their_round_trip(spark, docs):
    got = fill_in_middle.rearrange(docs).withColumn("back", fill_in_middle.restored()).collect()
    assert len(got) == docs.count() and {r.form for r in got} == {"plain", "psm", "spm"}
    for r in got:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == expected(r.doc_id, r.text)
        assert r.back == r.text
    assert fill_in_middle.rearrange(docs.limit(0)).count() == 0


def test_units_of_any_width_are_found_by_rank():
    draw = np.random.default_rng(2)
    for size in (0, 1, 31, 32, 33, 1024, 1025, 40_000):
        widths = draw.integers(0, 9, size)
        lanes = fill_in_middle.build_lanes(widths)
        for rank in {0, size, size // 2, max(0, size - 1), min(size, 32)}:
            assert fill_in_middle.code_points_before(lanes, rank) == widths[:rank].sum()


def test_words_as_units_are_never_split(spark):
    frame = spark.createDataFrame([(i, "  one two, three\nfour five ") for i in range(50)], "doc_id long, text string")
    starts = {0, *[m.start() for m in re.finditer(r"\w+", "  one two, three\nfour five ")][1:], 27}
    for r in fill_in_middle.rearrange(frame, unit=r"\w+").collect():
        assert r.n == 5
        assert r.form == "plain" or {r.prefix_chars, r.prefix_chars + r.middle_chars} <= starts
    assert fill_in_middle.unit_widths("...", regex.compile(r"\w+")).tolist() == [3]


@pytest.mark.parametrize("bucket_entries", [1_000_000, 3])
def test_groups_of_equal_texts(spark, docs, bucket_entries):
    rows = [(r.doc_id, r.text or "") for r in docs.collect()]
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text), []).append((-len(text), doc_id is None, doc_id or 0, doc_id))
    want = []
    for doc_id, text in rows:
        plain = re.sub(r"[\x20\x09-\x0D]", "", text)
        keep = min(groups[plain])[3]
        want.append((doc_id, keep, len(groups[plain]), doc_id == keep, sha(plain)))
    got = [tuple(r) for r in exact_dedup.find_groups(docs, bucket_entries).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_large_groups_and_no_documents(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "HOT_COPIES", 50)
    frame = spark.range(500).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "same").otherwise(
        F.col("id").cast("string")).alias("text"))
    got = exact_dedup.find_groups(frame)
    assert got.count() == 500 and got.where("group_size = 167 AND keep_id = 0").count() == 167
    assert exact_dedup.find_groups(frame.limit(0)).count() == 0


def test_buckets_split_until_none_is_overfull(spark, tmp_path):
    frame = spark.range(3000).select(F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text"))
    index = exact_dedup.write_index(exact_dedup.text_entries(frame), str(tmp_path / "index"), 100)
    sizes = [r["count"] for r in index.groupBy("bucket").count().collect()]
    assert sum(sizes) == 3000 and max(sizes) <= 100 and len(sizes) > 30


def brute_force(rows, anchors, positives=5, negatives=5):
    rows = [r for r in rows if r[1] is not None and r[2] is not None and all(x is not None and np.isfinite(x) for x in r[2])]
    vectors = {i: [int(np.floor(256 * x)) for x in v] for i, _, v in rows}
    labels, out = {i: label for i, label, _ in rows}, []
    for a in set(anchors) & set(vectors):
        scored = sorted((-sum(x * y for x, y in zip(vectors[a], v)), i) for i, v in vectors.items() if i != a)
        for p, positive in [(-s, i) for s, i in scored if labels[i] == labels[a]][:positives]:
            near = [(-s, i) for s, i in scored if labels[i] != labels[a] and 80 * p <= -100 * s <= 100 * p]
            out += [(a, positive, k + 1, i, p, s) for k, (s, i) in enumerate(near[:negatives])]
    return sorted(out)


def test_hard_negatives_are_those_of_all_pairs(spark):
    draw = np.random.default_rng(1)
    rows = [(int(i), int(draw.integers(3)), draw.normal(size=6).round(1).tolist()) for i in range(700)]
    rows += [((1 << 60) + i, 1, rows[i % 7][2]) for i in range(40)]  # many equal vectors, large ids
    rows += [(9001, None, rows[0][2]), (9002, 1, None), (9003, 1, [None] * 6), (9004, 2, [float("nan")] * 6),
             (9005, 2, [float("inf")] * 6), (9006, 1, [0.0] * 6)]
    frame = spark.createDataFrame(rows, "row_id long, label int, vector array<double>")
    anchors = [i for i, *_ in rows if i % 20 == 0 or i > 9000]
    for at_once in (50_000, 30):
        got = hard_negatives.mine(frame, frame.where(F.col("row_id").isin(anchors)), anchors_at_once=at_once)
        assert sorted(tuple(r) for r in got.collect()) == brute_force(rows, anchors)
    assert hard_negatives.mine(frame, frame.limit(0)).count() == 0
    assert hard_negatives.mine(frame.limit(0), frame).count() == 0


def test_leaves_outside_the_windows_are_not_compared(monkeypatch):
    """Two far groups of vectors: the boxes of one end below all windows."""
    draw = np.random.default_rng(3)
    vectors = np.concatenate([draw.normal(size=(4096, 4)) + 50, draw.normal(size=(4096, 4)) - 50]).round().astype(np.int64)
    seen = []
    monkeypatch.setattr(hard_negatives.Search, "add", lambda self, who, score, ids: seen.append(score.min(initial=0)))
    bounds = np.full((1, 1), 5000), np.full((1, 1), 1 << 62)
    search = hard_negatives.Search(np.array([-1]), np.array([0]), vectors[:1], *bounds, 5, False)
    search.visit(np.arange(8192), np.ones(8192), vectors)
    assert 0 < len(seen) <= 8
