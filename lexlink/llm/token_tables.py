"""Token ids of documents as Parquet tables that can be read in parts.

A table has one row for each document, in order of its id: ``doc_id``, ``before`` (the
tokens of earlier documents in its file), ``n_tokens`` and ``ids``. Token ids are a list
column with a dictionary, since a vocabulary is small; the other columns only grow or
vary a little and are stored as differences. Row groups have a bounded size, and short
pages with an index let a reader fetch some documents, or their lengths alone, without
reading the other tokens.
"""

from __future__ import annotations

import json
import os
import re
import struct
import sys
import zlib
from collections.abc import Iterator
from pathlib import Path
from types import ModuleType

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from tokenizers import Tokenizer

from lexlink.llm.rows import read_table
from lexlink.runtime import broadcast_if_small, scratch_folder

END = 0
ROW_GROUP_BYTES = 64 << 20
PAGE_ROWS = 1_000

_REMEMBERED = 500_000
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_MARK = r"!-/:-@\[-`{-~"
# White space and what follows it, or a plain word without the marks after it.
_LETTERS = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")
_PARTS = re.compile(rf"[{_SPACE}]*+(?:[0-9A-Za-zÀ-ÖØ-öø-ɏ]++(?=[{_SPACE}{_MARK}]|\Z)|[^{_SPACE}]++)|[{_SPACE}]++")

# Byte-level vocabularies write visible bytes as themselves, and the others as characters from 256 on.
_VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_WRITTEN = {b: 256 + i for i, b in enumerate(sorted(set(range(256)) - _VISIBLE))}


def _cuts_words(settings: dict) -> bool:
    """Whether no token reaches from a visible character into a space, or from a letter or digit into a mark.

    This holds for byte-level tokenizers that split texts by their usual pattern:
    there a space or a mark always starts something new, whatever stood before it.
    Added tokens are the exception.
    """
    before = settings["pre_tokenizer"] or {}
    return (before.get("type") == "ByteLevel" and before.get("use_regex", True) and not before["add_prefix_space"]
            and not settings["normalizer"] and not settings["truncation"] and not settings["padding"]
            and not any(t["lstrip"] or t["rstrip"] or t["single_word"] or " " in t["content"]
                        for t in settings["added_tokens"]))


class TokenBytes(dict):
    """Maps a part of a text to its token ids as 32-bit numbers, and remembers what it met lately."""

    def __init__(self, tokenizer: str):
        super().__init__()
        settings = json.loads(tokenizer)
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.model, self.cuts = self.tokenizer.model, _cuts_words(settings)
        self.added = [t["content"] for t in settings["added_tokens"]]
        self.earlier: dict[str, bytes] = {}

    def __missing__(self, text: str) -> bytes:
        if len(self) >= _REMEMBERED:
            self.earlier = dict(self)
            self.clear()
        value = self[text] = self.earlier.get(text) or self.whole(text)
        return value

    def whole(self, text: str) -> bytes:
        if self.cuts and _LETTERS.fullmatch(text):  # one word, which the model takes as it is
            ids = [t.id for t in self.model.tokenize(text.encode().decode("latin-1").translate(_WRITTEN))]
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def of(self, text: str) -> bytes:
        """The ids of a whole text, put together from its words where that gives the same ids."""
        if not self.cuts or any(t in text for t in self.added):
            return self.whole(text)
        return b"".join(map(self.__getitem__, _PARTS.findall(text)))


def _remembered(tokenizer: str) -> TokenBytes:
    """The ids of frequent words, kept for all tasks that one Python worker runs."""
    kept = vars(sys.modules.setdefault("lexlink_worker_memory", ModuleType("lexlink_worker_memory")))
    if tokenizer not in kept:
        kept[tokenizer] = TokenBytes(tokenizer)
    return kept[tokenizer]


def _encode(tokenizer: str, end: int):
    """A function from ``(doc_id, text)`` rows of one file to the rows of a token table."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, before = _remembered(tokenizer), 0
        last = np.array([end], "<u4").tobytes()
        for whole in batches:
            for start in range(0, len(whole), PAGE_ROWS):
                batch = whole.slice(start, PAGE_ROWS)
                ids = [known.of(t or "") + last for t in batch["text"].to_pylist()]
                sizes = np.array([len(x) // 4 for x in ids], np.int64)
                ends = sizes.cumsum()
                tokens = pa.array(np.frombuffer(b"".join(ids), "<i4"))
                yield pa.record_batch({
                    "doc_id": batch["doc_id"], "before": pa.array(before + ends - sizes), "n_tokens": pa.array(sizes),
                    "ids": pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]).astype(np.int32)), tokens),
                })
                before += int(ends[-1])

    return encode


def write_token_table(docs: DataFrame, folder: str, tokenizer: str, end: int = END, doc_id: str = "doc_id",
                      text: str = "text", row_group_bytes: int = ROW_GROUP_BYTES) -> None:
    """Encodes every whole text of ``docs`` and saves the ids, with ``end`` after each document.

    ``tokenizer`` is the content of a tokenizer file in JSON. Each file holds a range of
    ids, which must be longs. A NULL or empty text has the end id only. Rows without an id
    come first; rows that repeat an id are saved each for itself, ordered by text. An
    empty table gives files without rows. Refuses an existing folder.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    writer = ordered.mapInArrow(_encode(tokenizer, end), "doc_id long, before long, n_tokens long, ids array<int>").write
    differences = {f"parquet.enable.dictionary#{c}": "false" for c in ("doc_id", "before", "n_tokens")}
    writer.options(**{
        "parquet.writer.version": "v2", "parquet.block.size": str(row_group_bytes),
        "parquet.page.row.count.limit": str(PAGE_ROWS), "compression": "zstd", **differences,
        "maxRecordsPerFile": "0",  # ``before`` counts within a task's one file
    }).parquet(folder)


def read_token_table(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids`` of the documents in a saved token table.

    ``start`` is the number of tokens of all documents before. Only selected columns are
    read, and only pages that may hold the ids of documents asked for.
    """
    table = spark.read.schema("doc_id long, before long, n_tokens long, ids array<int>").parquet(folder)
    named = table.select("*", F.col("_metadata.file_path").alias("path"))
    files = named.groupBy(F.col("path").alias("file")).agg(
        F.min(F.struct("doc_id")).alias("first"), F.sum("n_tokens").alias("tokens"))
    # One short row for each file.
    earlier = files.select("file", (F.sum("tokens").over(Window.orderBy("first")) - F.col("tokens")).alias("earlier"))
    return named.join(broadcast_if_small(earlier), F.col("path") == F.col("file")).select(
        "doc_id", (F.col("earlier") + F.col("before")).alias("start"), "n_tokens", "ids")


@F.arrow_udf(LongType())
def ids_crc32(lists: pa.Array) -> pa.Array:
    """Checksum of each list of ids as little-endian 32-bit numbers."""
    data, ends = lists.values.to_numpy(), lists.offsets.to_numpy()
    data = memoryview(np.ascontiguousarray(data, "<i4")).cast("B")
    return pa.array([zlib.crc32(data[4 * a:4 * b]) for a, b in zip(ends[:-1], ends[1:])], pa.int64())


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of every document's tokens, read back from a saved token table.

    The tokenizer is the file ``byte_bpe_50k.json`` of the folder that the environment
    variable ``TOKENIZER_DIR`` names.
    """
    tokenizer = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text(encoding="utf-8")
    saved = scratch_folder(spark, "token-table")
    write_token_table(read_table(spark, folder, "documents"), saved, tokenizer)
    return read_token_table(spark, saved).select("doc_id", "start", "n_tokens", ids_crc32("ids").alias("ids_crc32"))
