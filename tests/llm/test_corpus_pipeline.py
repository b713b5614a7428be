"""Each stage of the corpus pipeline on made-up documents with columns that operators use themselves."""

from __future__ import annotations

import pytest

import corpus_pipeline as pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, n_words int, item_ids int, copy int, other_id int"
PASSAGE = "one passage of the benchmark with more than ten words that must never be learned"
LONG = " ".join(f"word{i}" for i in range(60))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    texts = [None, "", f"before {PASSAGE} after", LONG, f"{LONG} end", *[f"harmless text number {i} about rivers" for i in range(40)],
             *[f"you stupid idiot number {i}" for i in range(20)]]
    rows = [(i, t, "en", None if i % 5 == 0 else "web", len(t or ""), 777, 7, i, -i) for i, t in enumerate(texts)]
    spark.createDataFrame([*rows, rows[3], rows[0]], COLUMNS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([("a", PASSAGE)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    spark.createDataFrame([(r[0], int("idiot" in (r[1] or ""))) for r in rows], "doc_id long, toxic int").write.parquet(
        f"{path}/labels.parquet")
    return path


def run(spark, folder, stage, docs=None):
    docs = spark.read.parquet(f"{folder}/documents.parquet") if docs is None else docs
    found = dict(pipeline.STAGES)[stage](spark, docs, folder)
    assert found.columns[:len(docs.columns)] == docs.columns
    rows = found.collect()
    assert {tuple(r)[:len(docs.columns)] for r in rows} <= {tuple(r) for r in docs.collect()}
    return sorted(r.doc_id for r in rows)


def test_toxic_documents_go(spark, folder):
    assert run(spark, folder, "toxicity") == [0, 0, 1, 2, 3, 3, *range(4, 45)]


def test_one_of_each_group_stays(spark, folder):
    assert run(spark, folder, "n-gram Jaccard join") == [0, 0, 1, 2, 3, *range(5, 65)]


def test_benchmark_leaks_go(spark, folder):
    assert run(spark, folder, "benchmark decontamination") == [0, 0, 1, 3, 3, *range(4, 65)]


def test_sources_are_mixed_and_dealt(spark, folder):
    assert run(spark, folder, "source mixing")
    assert run(spark, folder, "sharding") == sorted([0, 3, *range(65)])


def test_empty_table_stays_empty(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for name, _ in pipeline.STAGES:
        assert run(spark, folder, name, docs) == []


def test_whole_pipeline(spark, folder):
    found = pipeline.run(spark, folder)
    assert found.columns[-2:] == ["shard", "slot"]
    left = {r.doc_id for r in found.collect()}
    assert left and left <= {0, 1, 3, *range(5, 45)}
    assert found.where("n_words <> 777 or item_ids <> 7 or copy <> doc_id or other_id <> -doc_id").count() == 0
