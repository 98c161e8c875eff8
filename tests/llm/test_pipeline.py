"""The corpus pipeline as a whole, on documents made up for the test."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.test_corpus import sentences, words

DOCS = "doc_id long, text string, source string, removed_lines long, n_chars int"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Toxic texts (0 to 39), clean ones (100 to 179), an exact and a near copy, a repeated
    passage, a benchmark passage, and odd rows."""
    root = tmp_path_factory.mktemp("corpus")
    clean = {i: sentences(i, 12) for i in range(100, 180)}
    near = clean[101].split(" ")
    near[40] = "changed"
    texts = {**{i: f"{sentences(i, 6)} zorblat {words(i, 9)}" for i in range(40)}, **clean,
             200: clean[100], 201: " ".join(near), 202: sentences(900, 9) + "\n" + sentences(901, 8),
             203: sentences(902, 9) + "\n" + sentences(901, 8), 204: f"{words(7, 80)} {words(555, 40)} {words(8, 80)}",
             300: None, 301: "", 302: "one", 303: "x" * 200_000}
    rows = [(i, t, "web", (1 << 60) + i if i % 2 else None, len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, int(i < 40)) for i in texts if i < 180 and i % 2], "doc_id long, toxic int").write.parquet(
        f"{root}/labels.parquet")
    spark.createDataFrame([(1, words(555, 40)), (2, None)], "item_id long, text string").write.parquet(
        f"{root}/benchmark.parquet")
    return str(root)


def clean_text(doc_id, docs):
    return docs.where(F.col("doc_id") == doc_id).first().text


def test_near_copies_go_and_the_first_stays(spark, folder):
    text = words(3, 600).split(" ")
    rows = [(i, " ".join([*text[:i], "other", *text[i + 1:]]), "web", (1 << 60) + i, 1) for i in range(7, 12)]
    rows += [(i, words(i, 300), None, None, 1) for i in range(20, 40)]
    docs = spark.createDataFrame(rows, DOCS)
    got = corpus_pipeline.drop_near_duplicates(spark, docs, folder).collect()
    assert sorted(tuple(r) for r in got if r.doc_id < 20) == [rows[0]]
    assert {r.doc_id for r in got if r.doc_id >= 20} == set(range(20, 40))


def test_each_stage_takes_effect(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept, before = [], docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = spark.createDataFrame(stage(spark, before, folder).collect(), docs.schema)
        assert after.select("doc_id", "source", "removed_lines").exceptAll(
            docs.select("doc_id", "source", "removed_lines")).count() == 0  # other columns are unchanged
        kept.append({r.doc_id: r.text for r in after.collect()})
        before = after
    harmless, cut, single, decontaminated = kept
    assert not set(range(40)) & set(harmless) and set(range(100, 180)) <= set(harmless)
    assert cut.keys() == harmless.keys() and cut[202] == harmless[202] and sentences(901, 8) not in cut[203]
    assert cut[200] == "" and len(cut[201]) < len(clean_text(201, docs)) / 3  # what copies add is all that is left
    assert set(range(100, 180)) <= set(single) and len({200, 300, 301} & set(single)) == 1  # one text without words
    assert set(single) - set(decontaminated) == {204}


def test_the_run_returns_the_ids_of_what_is_kept(spark, folder):
    out = corpus_pipeline.run(spark, folder)
    rows = {r.doc_id: r for r in out.collect()}
    assert set(range(101, 180)) <= set(rows) and not {0, 39, 204} & set(rows)
    assert rows[150].decoded == sentences(150, 12) and rows[303].n_tokens > 1000


def test_an_empty_corpus_gives_an_empty_result(spark, folder, tmp_path):
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    spark.read.parquet(f"{folder}/documents.parquet").where(F.lit(False)).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
