"""Corpus operators against brute force, exact round trips and odd rows.

All texts, insults and credentials here are made up for the tests.
"""

import base64
import hashlib
import os
import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from demandcast.llm import (
    decontamination,
    line_dedup,
    pieces,
    quality,
    secret_scan,
    simhash,
    syncmers,
    token_files,
    toxicity,
    warc,
)
from demandcast.llm.common import key_bounds, range_bucket
from demandcast.llm.components import connected_components
from demandcast.session import fresh_work_path

DOCS = "doc_id long, text string"
ODD = [None, "", " ", "\n\n", "a", "x" * 3000, "  two  spaces\n\ttab ", "café 中文 \U0001f600 <s>", "it's  we'll\r\n \n b"]


def words(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abdeghiklmnoprstuv") for _ in range(draw.randint(2, 9))) for _ in range(n))


def sentences(seed: int, n: int) -> str:
    return "\n".join(f"{words(seed * 1000 + i, 9)}." for i in range(n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = list(enumerate(ODD)) + [(None, "no id"), (3, ODD[3]), (20, words(1, 60)), (21, words(2, 60))]
    return spark.createDataFrame(rows, DOCS)


# ------------------------------------------------------------------ archives

def test_archive_round_trip_and_revisits(spark):
    rows = [(1, "http://a/1", b"same"), (2, None, b"same"), (3, "http://a/ b\n", None), (4, "u", b""),
            (5, "u", "é".encode() * 9), (None, "u", b"\r\n\r\n")]
    pages = spark.createDataFrame(rows, "record_id long, url string, payload binary")
    folder = fresh_work_path(spark, "archive")
    index = warc.write_archive(pages, folder, "2024-01-01T00:00:00Z", frame_bytes=500)
    got = {r["record_id"]: r for r in warc.read_archive(index, folder).collect()}
    for key, _, payload in rows:
        payload = bytes(payload or b"")
        assert got[key]["payload_bytes"] == len(payload)
        assert got[key]["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
    assert {k: v["refers_to"] for k, v in got.items()} == {1: 2, 2: None, 3: 4, 4: None, 5: None, None: None}
    assert got[1]["record_type"] == "revisit" and got[1]["payload"] is None
    row = index.where("record_id = 5").first()
    one = warc.read_record(folder, row["bundle"], row["frame_offset"], row["frame_bytes"], row["record_offset"])
    assert one["record_id"] == 5 and one["payload"] == "é".encode() * 9


def test_large_page_ids_stay_exact(spark):
    big = 1 << 60
    rows = [(big + 1, "u", b"same"), (big + 3, "u", b"same"), (big + 5, "u", b"other"), (None, "u", b"x")]
    folder = fresh_work_path(spark, "archive")
    index = warc.write_archive(spark.createDataFrame(rows, "record_id long, url string, payload binary"), folder, "2024")
    got = {(r["record_id"], r["refers_to"]) for r in warc.read_archive(index, folder).collect()}
    assert got == {(big + 1, big + 3), (big + 3, None), (big + 5, None), (None, None)}
    assert {r["record_id"] for r in index.collect()} == {r[0] for r in rows}


def test_archive_of_no_pages(spark):
    folder = fresh_work_path(spark, "archive")
    pages = spark.createDataFrame([], "record_id long, url string, payload binary")
    assert warc.read_archive(warc.write_archive(pages, folder, "2024"), folder).count() == 0


# ------------------------------------------------------------------ repeated lines

def plain_line_dedup(docs: dict[int, str]) -> dict[int, str]:
    """Windows in order of id; each later copy of one covers its lines."""
    seen, out = set(), {}
    for key in sorted(docs):
        pieces_, line = [], ""
        for c in docs[key]:
            line += c
            if c in line_dedup.LINE_ENDS:
                pieces_.append(line)
                line = ""
        pieces_.append(line)
        full = [(i, p.rstrip(line_dedup.LINE_ENDS).strip(" ")) for i, p in enumerate(pieces_)]
        full = [(i, p) for i, p in full if p]
        covered, passages = set(), []
        for a in range(len(full) - 2):
            window = tuple(p for _, p in full[a:a + 3])
            if window in seen:
                if passages and passages[-1][1] >= a:
                    passages[-1][1] = a + 2
                else:
                    passages.append([a, a + 2])
            seen.add(window)
        for a, b in passages:
            if sum(len(p) for _, p in full[a:b + 1]) >= line_dedup.MIN_PASSAGE_CHARS:
                covered |= set(range(full[a][0], full[b][0] + 1))
        out[key] = "".join(p for i, p in enumerate(pieces_) if i not in covered)
    return out


def test_line_dedup_is_plain_line_dedup(spark):
    shared = sentences(7, 6)
    docs = {i: sentences(i, 4) + "\n" + (shared if i % 3 else sentences(90 + i, 2)) + "\n" + sentences(50 + i, 3)
            for i in range(12)}
    docs[12], docs[13], docs[14] = shared + " " + shared, docs[1], "A. B! C?"
    frame = spark.createDataFrame([(k, v, 1) for k, v in docs.items()], f"{DOCS}, spans int")
    got = line_dedup.remove_repeated_lines(frame)
    assert got.columns == ["doc_id", "text", "spans", "removed_lines"]
    assert {r["doc_id"]: r["text"] for r in got.collect()} == plain_line_dedup(docs)


def test_long_lists_of_short_lines_are_cut(spark):
    menu = "\n".join(words(5, 30).split()) + "\n"
    short = "Yes\nNo\nMaybe\n"
    docs = {1: menu + sentences(1, 3), 2: sentences(2, 3) + "\n" + menu, 3: menu,
            4: short + sentences(4, 3), 5: short + sentences(5, 3)}
    got = {r["doc_id"]: r["text"] for r in line_dedup.remove_repeated_lines(
        spark.createDataFrame(list(docs.items()), DOCS)).collect()}
    assert got == {**docs, 2: sentences(2, 3) + "\n", 3: ""} == plain_line_dedup(docs)


def test_frequent_windows_and_clashing_columns(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "HOT_ROWS", 5)
    docs = {i: sentences(i, 3) + "\n" + sentences(77, 4) for i in range(30)}
    frame = spark.createDataFrame([(k, v, "own", "own") for k, v in docs.items()],
                                  f"{DOCS}, removed_lines string, part string")
    got = line_dedup.remove_repeated_lines(frame)
    assert got.columns == ["doc_id", "text", "part", "removed_lines"]
    assert {r["doc_id"]: r["text"] for r in got.collect()} == plain_line_dedup(docs)
    assert line_dedup.remove_repeated_lines(frame, count_col=None).columns == frame.columns


def test_line_dedup_takes_time_in_proportion_to_a_text(spark):
    """Two copies of a text of 4 MB; a plan that reads a text for each of its lines
    would take minutes."""
    text = sentences(1, 400) * 100
    frame = spark.createDataFrame([(1, text), (2, text)], DOCS)
    start = time.time()
    got = {r["doc_id"]: len(r["text"]) for r in line_dedup.remove_repeated_lines(frame).collect()}
    assert got[2] == 0 < got[1] < len(text) and time.time() - start < 60


def test_line_dedup_keeps_odd_rows(spark, odd_docs):
    key = lambda r: (r[0] is None, r[0] or 0, r[1] or "")
    got = [(r["doc_id"], r["text"]) for r in line_dedup.remove_repeated_lines(odd_docs).collect()]
    assert sorted(got, key=key) == sorted([tuple(r) for r in odd_docs.collect()], key=key)


# ------------------------------------------------------------------ near-duplicates

def test_golay_keys_find_every_link():
    draw = np.random.default_rng(0)
    prints = draw.integers(0, 1 << 63, 200, np.uint64)
    for bits in range(5):
        other = prints.copy()
        for i in range(len(other)):
            for b in draw.choice(64, bits, replace=False):
                other[i] ^= np.uint64(1) << np.uint64(b)
        mine, theirs = [{}, {}]
        for keys, values in ((mine, prints), (theirs, other)):
            for row, key in zip(*simhash.golay_keys(values)):
                keys.setdefault(row, set()).add(key)
        assert all(mine[i] & theirs[i] for i in range(len(prints)))


def test_groups_are_those_of_all_pairs(spark):
    draw, rows = random.Random(3), [(None, "no id at all here"), (900, None), (901, "")]
    for i in range(60):
        text = words(i // 6, 300).split()
        for _ in range(i % 6):
            text[draw.randrange(300)] = "changed"
        rows.append((i, " ".join(text)))
    got = simhash.near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    prints = {r["doc_id"]: int(r["fingerprint"], 16) for r in got if r["doc_id"] is not None}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 4:
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[i]] == group[i] for i in group):
            break
    assert {r["doc_id"]: r["component_id"] for r in got if r["doc_id"] is not None} == group
    assert group[901] == 900 and len(set(group.values())) < 60


def test_split_keys_give_the_same_links(spark):
    rows = [(i ^ (i << 40), i) for i in range(64)]
    prints = spark.createDataFrame(rows, "fingerprint long, node long")
    components = [{tuple(r) for r in connected_components(simhash.fingerprint_links(prints, 4, size)).collect()}
                  for size in (2048, 5)]
    assert components[0] == components[1] == {(i, 0) for i in range(1, 64)}


def test_close_fingerprints_share_a_piece(spark):
    draw = random.Random(11)
    rows = []
    for i in range(600):
        mine, other = draw.getrandbits(64), 0
        for bit in draw.sample(range(64), i % 5):
            other |= 1 << bit
        rows.append([i] + [x - (1 << 64) if x >> 63 else x for x in (mine, mine ^ other)])
    rows = spark.createDataFrame(rows, "i long, mine long, other long")
    pieces_of = lambda column: rows.select("i", F.col(column).alias("fingerprint")).select(
        "i", *[simhash.shared_pieces(pair).alias(f"{column}{pair}") for pair in range(3)])
    both = pieces_of("mine").join(pieces_of("other"), "i")
    assert both.where(" AND ".join(f"arrays_overlap(mine{p}, other{p})" for p in range(3))).count() == 600


def test_crowded_keys_are_split_by_pieces(spark):
    draw, prints = random.Random(5), set()
    for _ in range(40):
        start = draw.getrandbits(63)
        prints |= {start ^ 1 << draw.randrange(63) ^ 1 << draw.randrange(63) for _ in range(8)}
    prints = sorted(prints)
    links = simhash.fingerprint_links(spark.createDataFrame(list(zip(prints, range(len(prints)))),
                                                            "fingerprint long, node long"), 4, 3)
    group = list(range(len(prints)))
    for _ in range(4):
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 4:
                    group[i] = group[j] = min(group[i], group[j])
    assert {tuple(r) for r in connected_components(links).collect()} == {
        (i, g) for i, g in enumerate(group) if i != g}


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    got = {tuple(r) for r in connected_components(links).collect()}
    assert got == {(i, 0) for i in range(1, 41)} | {(101, 100)}


# ------------------------------------------------------------------ tokens

def test_pieces_equal_the_library(spark, odd_docs):
    import sentencepiece
    library = sentencepiece.SentencePieceProcessor(model_proto=pieces.read_model())
    for r in pieces.encode_documents(odd_docs).join(odd_docs.distinct(), "doc_id").collect():
        ids = library.encode(r["text"] or "", add_bos=True, add_eos=True)
        assert bytes(r["token_ids"]) == np.array(ids, "<u4").tobytes()
        assert r["decoded"] == library.decode(ids) and r["n_tokens"] == len(ids)


def test_token_files_round_trip(spark, odd_docs):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE)
    library = Tokenizer.from_file(path)
    folder = fresh_work_path(spark, "tokens")
    with open(path, "rb") as f:
        blocks = token_files.write_token_files(odd_docs, folder, f.read(), block_ids=50)
    got = sorted(token_files.read_token_files(blocks, folder).collect(), key=lambda r: r["start"])
    rows = sorted(odd_docs.collect(), key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0))
    assert [r["doc_id"] for r in got] == [r["doc_id"] for r in rows]
    start = 0
    for r, want in zip(got, rows):
        ids = np.array(library.encode(want["text"] or "", add_special_tokens=False).ids + [2], "<u4")
        assert r["start"] == start
        assert np.array_equal(np.frombuffer(r["ids"], "<u4"), ids)
        start += len(ids)


def test_any_range_of_a_block_can_be_read():
    draw = np.random.default_rng(5)
    ids = np.concatenate([np.tile([5, 6, 7, 5, 6], 4000), draw.integers(0, 300, 5000), np.full(999, 4)]).astype("<u2")
    data = token_files.pack_block(ids, np.array([1]), np.array([len(ids)]), 300)
    assert len(data) < ids.nbytes and np.array_equal(token_files.unpack_block(data)[0], ids)
    for start, count in ((0, 1), (17, 4000), (len(ids) - 1, 1), (21000, 0)):
        assert np.array_equal(token_files.read_ids(data, start, count), ids[start:start + count])


# ------------------------------------------------------------------ fingerprints

def plain_anchors(text: str, hashes: dict[str, int]) -> list[tuple[int, str]]:
    """Closed syncmers of a text of Latin letters, by their definition."""
    units = [w[i:i + 4] for w in text.split() for i in range(0, len(w), 4)]
    runs = [(i, units[i:i + 3]) for i in range(len(units) - 2)]
    return [(i, " ".join(run)) for i, run in runs
            if min(hashes[u] for u in run) in (hashes[run[0]], hashes[run[-1]])]


def test_anchors_and_likeness_follow_their_definition(spark):
    texts = [words(i, n) for i, n in enumerate((3, 9, 30, 60, 70))]
    texts += [texts[4][:len(texts[4]) // 2] + " " + words(9, 30), texts[4][:199], texts[4][:201]]
    units = sorted({w[i:i + 4] for t in texts for w in t.split() for i in range(0, len(w), 4)})
    hashes = {r.u: r.h for r in spark.createDataFrame([(u,) for u in units], "u string").select(
        "u", F.hash("u").alias("h")).collect()}
    rows = spark.createDataFrame(list(enumerate(texts)), DOCS)
    got = {r.doc_id: r for r in rows.select("doc_id", syncmers.anchors(F.col("text")).alias("a")).collect()}
    want = [plain_anchors(t, hashes) for t in texts]
    assert all([x.position for x in got[i].a or []] == [at for at, _ in w] for i, w in enumerate(want))
    pairs = rows.select(F.col("doc_id").alias("i"), F.col("text").alias("a")).crossJoin(
        rows.select(F.col("doc_id").alias("j"), F.col("text").alias("b")))
    for r in pairs.select("i", "j", syncmers.likeness(*[syncmers.fingerprint(F.col(c)) for c in "ab"]).alias("x")).collect():
        a, b = ({run for _, run in want[k]} for k in (r.i, r.j))
        if a and b and len(a | b) <= syncmers.FINGERPRINT_SIZE:  # then the estimate is exact
            assert r.x == pytest.approx(len(a & b) / len(a | b))
    # One more character changes little, whatever the length.
    assert pairs.where("i = 6 AND j = 7").select(
        syncmers.likeness(*[syncmers.fingerprint(F.col(c)) for c in "ab"])).first()[0] > 0.85


def test_shared_passages_are_found_by_position(spark):
    shared = words(50, 40)
    rows = [(1, f"{words(1, 25)} {shared} {words(2, 10)}", f"{words(3, 7)} {shared}"), (2, words(4, 50), words(5, 50)),
            (3, None, shared), (4, "", "")]
    got = syncmers.shared_passages(spark.createDataFrame(rows, "id long, left string, right string")).collect()
    count = lambda text: sum(-(-len(w) // 4) for w in text.split())
    assert [r.id for r in got] == [1] and got[0].anchors > 10
    assert got[0].left_start - got[0].right_start == count(words(1, 25)) - count(words(3, 7))
    assert 0.8 * count(shared) < got[0].units <= count(shared)


def test_range_buckets_follow_the_key(spark):
    rows = spark.range(1000).selectExpr("id * id AS k")
    bounds = key_bounds(rows, "k", 9)
    got = rows.withColumn("b", range_bucket(rows["k"], bounds)).collect()
    assert all(r["b"] == sum(x < r["k"] for x in bounds) for r in got) and len({r["b"] for r in got}) == 9


def test_memory_of_token_pairs_is_bounded(monkeypatch):
    monkeypatch.setattr(pieces, "MEMO_PAIRS", 50)
    use = pieces.PieceCoder(pieces.read_model())
    text = words(8, 400)
    assert use.encode(text) == np.array(use.library.encode(text), "<u4").tobytes() and len(use.pairs) <= 50


# ------------------------------------------------------------------ scores

def test_toxicity_on_texts_not_learned_from(spark):
    rows = []
    for i in range(240):
        text, toxic = words(i, 80), i % 4 == 0
        if toxic:
            text += " zorblat" + words(i + 999, 1) + " idiot" * (i % 8 == 0)
        rows.append((i, text, int(toxic)))
    learn = spark.createDataFrame([r[1:] for r in rows[:160]], "text string, label int")
    model = toxicity.fit_toxicity(learn)
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(
        spark.createDataFrame([r[:2] for r in rows[160:]] + [(999, None)], DOCS), model).collect()}
    assert all((scores[i] >= toxicity.THRESHOLD) == bool(toxic) for i, _, toxic in rows[160:])
    assert scores[999] < 0.5


def test_other_columns_pass_the_toxicity_filter_unchanged(spark, tmp_path):
    big = (1 << 60) + 1
    rows = [(i, words(i, 60) + " zorblat" * (i % 3 == 0), big if i % 2 else None) for i in range(90)]
    frame = spark.createDataFrame(rows + [(900, None, big), (901, "", None)], f"{DOCS}, size long")
    frame.selectExpr("doc_id", "CAST(doc_id % 3 = 0 AND doc_id < 900 AS INT) AS toxic").write.parquet(
        f"{tmp_path}/labels.parquet")
    got = toxicity.remove_toxic(spark, frame, str(tmp_path))
    assert got.schema == frame.schema
    assert {tuple(r) for r in got.collect()} == {tuple(r) for r in frame.where("doc_id % 3 != 0 OR doc_id >= 900").collect()}


def test_quality_on_texts_not_learned_from(spark):
    rows = [(i, words(i, 90) if i % 3 else words(i, 90).upper().replace(" ", "!! "), int(i % 3 > 0)) for i in range(240)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(999, None), (998, "")], DOCS)
    learn = spark.createDataFrame([r[1:] for r in rows[:160]], "text string, label int")
    scores = {r["doc_id"]: r["score"] for r in quality.score_quality(docs, quality.fit_quality(docs, learn)).collect()}
    right = [(scores[i] >= quality.THRESHOLD) == bool(good) for i, _, good in rows[160:]]
    assert np.mean(right) > 0.95 and 0 <= scores[999] == scores[998] <= 1


# ------------------------------------------------------------------ benchmark passages and secrets

def test_benchmark_passages_are_found(spark):
    items = [(i, words(i + 500, 40)) for i in range(20)] + [(90, None), (91, "")]
    docs = [(i, words(i, 150)) for i in range(60)] + [(70, None), (71, "")]
    reworded = items[3][1].split()
    reworded[5], reworded[20] = "other", "words"
    docs += [(100, f"{words(1, 70)} {items[2][1]} {words(2, 70)}"), (101, f"{words(3, 33)} {' '.join(reworded)}")]
    got = decontamination.contaminated(spark.createDataFrame(docs, DOCS),
                                       spark.createDataFrame(items, "item_id long, text string"), block_items=8)
    assert {(r["doc_id"], r["item_id"]) for r in got.collect()} == {(100, 2), (101, 3)}


def test_passages_of_very_long_texts_are_found(spark):
    item, filler = words(900, 40), words(1, 5000)
    text = " ".join([filler] * 12 + [item] + [filler] * 2 + [item])
    got = decontamination.contaminated(spark.createDataFrame([(1, text), (2, filler)], DOCS),
                                       spark.createDataFrame([(7, item)], "item_id long, text string"))
    assert [(r["doc_id"], r["item_id"]) for r in got.collect()] == [(1, 7)]


def test_copies_of_long_items_are_found(spark):
    sizes = {1: 60, 2: 150, 3: 250, 4: 900}
    items = [(i, words(i + 700, n)) for i, n in sizes.items()]
    docs = [(10 * i + k, f"{words(i, 11 * k)} {text} {words(k, 90)}") for i, text in items for k in range(5)]
    docs += [(i, words(i, 400)) for i in range(100, 130)]
    got = decontamination.contaminated(spark.createDataFrame(docs, DOCS),
                                       spark.createDataFrame(items, "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in got.collect()} == {(10 * i + k, i) for i in sizes for k in range(5)}


def test_secrets_are_told_from_other_long_values(spark):
    draw, rows, planted = random.Random(1), [(900, None), (901, "")], set()
    for i in range(200):
        value = "".join(draw.choice("0123456789abcdef") for _ in range(32))
        kind = i % 4
        extra = [f'token = "{value}"', f"write to person{i}.office@mail.example.com now", f"see order 2024{i:012d} there",
                 f"password={value}"][kind]
        planted |= {i} if kind in (0, 3) else set()
        rows.append((i, f"{words(i, 20)} {extra} {words(i + 7, 20)}"))
    docs = spark.createDataFrame(rows, DOCS)
    assert {r["doc_id"] for r in secret_scan.scan(docs).collect()} == planted


def test_reviewed_findings_remove_false_positives(spark):
    """Placeholders made of ordinary words look like passwords to the rules.  Half of
    the findings are reviewed; the forest tells the others apart."""
    draw, rows, real = random.Random(6), [], set()
    common = words(0, 40).split()
    for i in range(300):
        value = "".join(draw.choice("abcdefghijkmnpqrstuvwxyz23456789") for _ in range(20))
        if i % 2:
            value = "-".join(draw.choice([w for w in common if 3 <= len(w) <= 8]) for _ in range(3)) + "7"
        real |= set() if i % 2 else {i}
        rows.append((i, f"{' '.join(common)} password={value} {words(i, 9)}"))
    docs = spark.createDataFrame(rows, DOCS)
    by_rules = secret_scan.scan(docs).select("doc_id", "position").collect()
    assert len({r["doc_id"] for r in by_rules} - real) > 100
    reviewed = spark.createDataFrame([(r["doc_id"], r["position"], r["doc_id"] in real) for r in by_rules
                                      if r["doc_id"] % 4 < 2], "doc_id long, position int, is_secret boolean")
    got = {r["doc_id"] for r in secret_scan.scan(docs, reviewed).collect()}
    unseen = {i for i in range(300) if i % 4 >= 2}
    assert len(got & unseen & real) >= 0.95 * len(unseen & real) and len((got & unseen) - real) <= 3


def test_long_words_do_not_stall_the_scan():
    start = time.time()
    assert secret_scan.assigned_values("token" * 200_000) == []
    assert time.time() - start < 10


def test_rare_secrets_of_a_large_corpus_are_found(spark, tmp_path):
    ids = spark.range(100_000).withColumn("place", F.pmod(F.xxhash64("id"), F.lit(1 << 30)))
    rare = [r["id"] for r in ids.orderBy(F.desc("place")).limit(5).collect()]
    value = F.substring(F.sha2(F.col("id").cast("string"), 256), 1, 32)
    text = F.when(F.col("id").isin(rare), F.concat(F.lit("the password="), value, F.lit(" was here"))).otherwise(
        F.concat(F.lit("see order 2024"), F.lpad(F.col("id").cast("string"), 12, "0"), F.lit(" there")))
    ids.select(F.col("id").alias("doc_id"), text.alias("text")).write.parquet(f"{tmp_path}/documents.parquet")
    assert {r["doc_id"] for r in secret_scan.scan_documents(spark, str(tmp_path)).collect()} == set(rare)


def test_short_and_marked_passwords_are_found(spark):
    # Made-up passwords.
    secrets = {1: ("password=tr0ub4dor", "tr0ub4dor"), 2: ("password=QwzKvXplTr", "QwzKvXplTr"),
               3: ('"password": "kx!vq#zz-wy"', "kx!vq#zz-wy"), 4: ("db_passwd: gh#7!kq$2z.", "gh#7!kq$2z"),
               5: ("pwd = 'blue kettle 42 xq'", "blue kettle 42 xq")}
    rows = [(i, f"{words(i, 20)} {text} {words(i + 7, 20)}") for i, (text, _) in secrets.items()]
    rows += [(i, f"the author: the {words(i, 20)} see order 2024{i:012d} the password=get_password() there") for i in range(50, 90)]
    got = secret_scan.scan(spark.createDataFrame(rows, DOCS)).collect()
    assert {(r["doc_id"], r["value_sha256"]) for r in got} == {
        (i, hashlib.sha256(value.encode()).hexdigest()) for i, (_, value) in secrets.items()}


def test_words_encoded_together_have_their_own_ids():
    """Words made up for the test; special tokens may take the space before them."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE), "rb") as f:
        encoder = token_files.WordEncoder(f.read())
    words = [f"w{i}.x\n{i * i}é" for i in range(450)]
    for some in (words, [*words, "<|endoftext|>", "<s>", "Ġa"], ["one"], []):
        assert encoder._encode_words(some) == encoder._encode([" " + w for w in some])


def test_texts_have_the_ids_of_the_tokenizer():
    """Texts made up for the test, with all kinds of white space and punctuation."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE), "rb") as f:
        encoder = token_files.WordEncoder(f.read())
    parts = ["tree", "Tree,", "it's.", "12.", "...", "\u00e9t\u00e9,", "a.\nB", "<|endoftext|>", "<|endoftext|>,", "\n", "\x85", "\u3000", ""]
    texts = ["", *[x + gap + y for x in parts for y in parts for gap in (" ", "", "  ")]]
    assert encoder.encode(texts) == encoder._encode(texts)
    encoder.encode(["An oak, an oak."])
    assert "oak" in encoder.memo  # encoded once for all its punctuation
