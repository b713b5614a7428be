"""Token tables: exact round trips against the tokenizer itself."""

from __future__ import annotations

import os
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from lexlink.llm import token_tables

# Invented texts with white space, marks and scripts that tokenizers treat in special ways.
PIECES = ["it's", " we'll", "  ", "\n", "\t", "\xa0", "　", "don 't", "12ab", "…", "é", "日本", "🙂", " ", "<|endoftext|>",
          "a", "\x1c", "\x85", "!?", "\r\n", "ſ"]


@pytest.fixture(scope="module")
def vocabulary():
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text(encoding="utf-8")


def test_words_give_the_ids_of_the_whole_text(vocabulary):
    pick, known = random.Random(3), token_tables.TokenBytes(vocabulary)
    plain = Tokenizer.from_str(vocabulary)
    assert known.cuts
    for _ in range(3_000):
        text = "".join(pick.choice(PIECES) for _ in range(pick.randrange(12)))
        expected = plain.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(known.of(text), "<u4").tolist() == expected, repr(text)


def test_other_tokenizers_get_whole_texts():
    lower = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")
    known = token_tables.TokenBytes(lower)
    assert not known.cuts
    expected = Tokenizer.from_str(lower).encode("Some Words", add_special_tokens=False).ids
    assert np.frombuffer(known.of("Some Words"), "<u4").tolist() == expected


def test_round_trip(spark, scratch, vocabulary):
    texts = [None, "", "one two", "one two", "word " * 30_000] + [f"text {i}" for i in range(300)]
    rows = [(None if i == 7 else i - i % 9 // 8, t, i, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int, start string").repartition(5)
    token_tables.write_token_table(docs, f"{scratch}/tokens", vocabulary, end=9)
    found = token_tables.read_token_table(spark, f"{scratch}/tokens").orderBy("start").collect()
    plain = Tokenizer.from_str(vocabulary)
    at = 0
    for (doc, text, *_), row in zip(sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")), found, strict=True):
        expected = plain.encode(text or "", add_special_tokens=False).ids + [9]
        assert (row.doc_id, row.start, row.n_tokens, row.ids) == (doc, at, len(expected), expected)
        at += len(expected)


def test_empty_table(spark, scratch, vocabulary):
    docs = spark.createDataFrame([], "doc_id long, text string")
    token_tables.write_token_table(docs, f"{scratch}/none", vocabulary)
    assert token_tables.read_token_table(spark, f"{scratch}/none").count() == 0


def test_files_are_encoded_and_indexed(spark, scratch, vocabulary):
    docs = spark.range(20_000).selectExpr("id as doc_id", "concat('word ', id % 50) as text").coalesce(1)
    token_tables.write_token_table(docs, f"{scratch}/indexed", vocabulary)
    for path in Path(scratch, "indexed").glob("*.parquet"):
        group = pq.ParquetFile(path).metadata.row_group(0)
        columns = {group.column(i).path_in_schema.split(".")[0]: group.column(i) for i in range(group.num_columns)}
        assert all(c.has_offset_index and c.has_column_index for c in columns.values())
        assert any("DICTIONARY" in e for e in columns["ids"].encodings)
        assert "DELTA_BINARY_PACKED" in columns["doc_id"].encodings


def test_lengths_are_read_without_tokens(spark, scratch, vocabulary):
    token_tables.write_token_table(spark.range(5).selectExpr("id as doc_id", "'a b' as text"), f"{scratch}/t", vocabulary)
    lengths = token_tables.read_token_table(spark, f"{scratch}/t").select("doc_id", "n_tokens").where("doc_id = 3")
    plan = lengths._jdf.queryExecution().executedPlan().toString()
    assert "ids" not in plan and "EqualTo(doc_id,3)" in plan
    assert lengths.count() == 1


def test_document_tokens(spark, data_dir, vocabulary):
    found = token_tables.document_tokens(spark, f"{data_dir}/sf0.001").orderBy("doc_id").collect()
    plain, at = Tokenizer.from_str(vocabulary), 0
    documents = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").orderBy("doc_id").collect()
    for document, row in zip(documents, found, strict=True):
        ids = plain.encode(document.text or "", add_special_tokens=False).ids + [0]
        assert tuple(row) == (document.doc_id, at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        at += len(ids)
