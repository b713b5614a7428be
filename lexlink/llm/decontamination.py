"""Finds benchmark passages in documents by Wu-Manber multi-pattern search over words.

Every ``WINDOW`` consecutive words of a benchmark item are one search string. A
shift table tells, for the last two words of a position, how far the search may
jump without missing any string; in ordinary text that is nearly the window's
length, so few positions are looked at. Where the shift is zero, a hash of the
position's words selects a bucket of strings, which are compared with them directly.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexlink.llm.rows import read_table
from lexlink.llm.words import WordIds, alnum_words, utf8
from lexlink.runtime import scratch_folder

WINDOW = 10
# Benchmark text searched in one pass; a worker holds about five bytes for each of its bytes.
PASS_BYTES = 128 << 20
# Positions of a document that are looked up together.
_TOGETHER = 50_000


class WordSearch:
    """Search strings of one length, with their shift table and buckets.

    Each text is its words, with a space after every one. Its strings start at each
    word that has enough words after it. A string is kept as its hash and its place in
    the text, sorted by hash, so strings of equal hash are one bucket.
    """

    def __init__(self, length: int, texts: list[tuple[str | None, bytes]]):
        self.length, self.block, self.texts = length, min(2, length), texts
        # Several slots for each word: blocks that share one only shorten a jump.
        self.slots = (1 << (4 * sum(text.count(b" ") for _, text in texts)).bit_length()) - 1
        shift = np.full(self.slots + 1, min(length - self.block + 1, 255), np.uint8)
        ids, hashes, places = WordIds(), [], []
        for _, text in texts:
            words = text.split()
            blocks = ids.of(words)
            if self.block == 2:
                blocks = blocks[:-1] ^ (blocks[1:] >> np.uint64(1))
            to_end = np.clip(length - self.block - np.arange(len(blocks)), 0, 255).astype(np.uint8)
            np.minimum.at(shift, blocks & np.uint64(self.slots), to_end)
            starts = list(accumulate((len(w) + 1 for w in words), initial=0))
            hashes.append(np.fromiter((xxhash.xxh3_64_intdigest(text[a:b]) for a, b in zip(starts, starts[length:])),
                                      np.uint64, len(words) - length + 1))
            places.append(np.array(starts[:len(words) - length + 1], np.uint32))
        self.shift = shift.tobytes()
        every = np.concatenate(hashes)
        order = np.argsort(every, kind="stable")
        self.hashes, self.places = every[order], np.concatenate(places)[order]
        self.owners = np.repeat(np.arange(len(texts), dtype=np.uint32), [len(h) for h in hashes])[order]

    def _possible_ends(self, words: list[bytes], ids: WordIds) -> Iterator[int]:
        """Last words of the positions that the shift table doesn't rule out."""
        end, count, pair, shift, slots = self.length - 1, len(words), self.block == 2, self.shift, self.slots
        while end < count:
            block = ids[words[end - 1]] ^ ids[words[end]] >> 1 if pair else ids[words[end]]
            jump = shift[block & slots]
            if not jump:
                yield end
            end += jump or 1

    def _items(self, string: bytes, bucket: slice) -> set[str | None]:
        """Items that hold ``string``, each compared with it byte by byte."""
        texts = self.texts
        return {texts[owner][0] for owner, at in zip(self.owners[bucket].tolist(), self.places[bucket].tolist())
                if texts[owner][1].startswith(string, at)}

    def occurrences(self, words: list[bytes], ids: WordIds) -> Iterator[tuple[int, set[str | None]]]:
        """The first word and the items of each occurrence, in order."""
        ends, known = list(self._possible_ends(words, ids)), {}
        for some in (ends[i:i + _TOGETHER] for i in range(0, len(ends), _TOGETHER)):
            strings = [b" ".join(words[end + 1 - self.length:end + 1]) + b" " for end in some]
            hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, strings), np.uint64, len(strings))
            first, last = np.searchsorted(self.hashes, hashes), np.searchsorted(self.hashes, hashes, "right")
            for i in np.flatnonzero(first < last).tolist():
                if strings[i] not in known:
                    known[strings[i]] = self._items(strings[i], slice(first[i], last[i]))
                if known[strings[i]]:
                    yield some[i] + 1 - self.length, known[strings[i]]


def searches(items: list[tuple[str | None, bytes]], window: int = WINDOW) -> list[WordSearch]:
    """One search for each length of string: ``window``, and shorter ones for short items."""
    texts: dict[int, list[tuple[str | None, bytes]]] = defaultdict(list)
    for item, text in items:
        words = alnum_words(text)
        if words:
            texts[min(window, len(words))].append((item, b" ".join(words) + b" "))
    return [WordSearch(length, found) for length, found in texts.items()]


def _search_pass(shared: Broadcast[list[WordSearch]]):
    """A function that adds the occurrences of one pass to what earlier passes found."""

    @F.arrow_udf("struct<n_words: long, hits: binary, items: array<string>>")
    def find(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        ids = WordIds()
        for texts, marked, named in batches:
            counts, marks, names = [], [], []
            for text, mark, name in zip(utf8(texts), marked.to_pylist(), named.to_pylist(), strict=True):
                words = alnum_words(text)
                hit, seen = bytearray(mark or b""), set(name or ())
                for search in shared.value:
                    for start, where in search.occurrences(words, ids):
                        hit = hit or bytearray(len(words))
                        hit[start:start + search.length] = b"\1" * search.length
                        seen |= where
                counts.append(len(words))
                marks.append(bytes(hit))
                names.append(sorted(x for x in seen if x is not None))
            yield pa.StructArray.from_arrays(
                [pa.array(counts, pa.int64()), pa.array(marks, pa.binary()),
                 pa.array(names, pa.list_(pa.string()))], ["n_words", "hits", "items"])

    return find


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, text: str = "text",
                   window: int = WINDOW, pass_bytes: int = PASS_BYTES) -> DataFrame:
    """Adds ``n_words``, ``n_hit`` and ``item_ids`` to every row of ``docs``.

    ``n_hit`` counts the words inside any occurrence of a window of
    ``benchmark(item_id, text)``, ``item_ids`` lists the items, sorted as text.
    An item shorter than the window is searched for as a whole; one without
    words is never found. A NULL or empty document has no words. Items without
    an id count as hits but are not listed. Columns with the added names are
    replaced. A benchmark of more than ``pass_bytes`` is searched in several
    passes over the documents, each with a part of it.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("item"),
                             F.coalesce("text", F.lit("")).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = -(-size // pass_bytes) or 1
    nothing = F.struct(F.lit(0).cast("long").alias("n_words"), F.lit(None).cast("binary").alias("hits"),
                       F.array().cast("array<string>").alias("items"))
    state = docs.select(F.struct("*").alias("row"), nothing.alias("found"))
    for part in range(passes):
        if part:
            saved = scratch_folder(spark, "benchmark-hits")
            state.write.parquet(saved)
            state = spark.read.parquet(saved)
        # A part of the benchmark, about pass_bytes large by the choice of their number.
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == part).collect()
        found = searches([(r.item, r.text.encode()) for r in rows], window)
        find = _search_pass(spark.sparkContext.broadcast(found))
        state = state.select("row", find(F.col(f"row.`{text}`"), "found.hits", "found.items").alias("found"))
    added = {
        "n_words": F.col("found.n_words"),
        "n_hit": F.length(F.translate(F.col("found.hits").cast("string"), "\0", "")).cast("long"),
        "item_ids": F.col("found.items"),
    }
    return state.select(*[F.col(f"row.`{c}`") for c in docs.columns if c not in added],
                        *[column.alias(name) for name, column in added.items()])


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document occurs in the benchmark, and which items it holds."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    hits = benchmark_hits(docs, read_table(spark, folder, "benchmark"))
    return hits.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
