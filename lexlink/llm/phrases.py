"""Mines the collocations of each language, by partitioning the corpus into shards (SON).

*First scan.* The words of a language are cut into shards of a bounded size, and each
shard is mined completely for phrases, at a support lowered in proportion to its share of
the language: of the ``support - 1`` occurrences that a rare phrase may have, a shard gets
its share, rounded down, and reports the phrases that have more. So no frequent phrase
is missed by all shards. The reports are put together to a filter of candidates: phrases
that reach the support if every shard that did not report them hides its full share.

*Second scan.* Every shard counts the candidates, by their text, and the exact sums decide.

The smaller a shard's share of a language, the more it reports, down to phrases that occur
once; then the sums alone narrow down the candidates. The filter is a table of bits of
bounded size. If it fills up, more phrases are counted than needed, and the result stays
the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexlink.llm.rows import read_table
from lexlink.llm.words import utf8
from lexlink.runtime import broadcast_if_small, scratch_folder

SUPPORT = 10
LONGEST = 3
# A phrase is dropped if a longer one makes up this part of its occurrences, in percent.
COVERED = 50
BEST = 2_000
MOST_FILTER_BITS = 1 << 29

# Words of a shard at most. Three of their numbers fit into 63 bits.
SHARD_WORDS = 1_000_000
# Reported phrases that one task puts together, about.
GROUP_PHRASES = 4_000_000
_BITS = 21
_MASK = np.int64((1 << _BITS) - 1)

_WORD = r"[^ \t.,;:!?\n-\r]+"
_BREAK = b"."
_TABLE = bytes(b + 32 if 65 <= b <= 90 else 46 if b in b".,;:!?\n\v\f\r" else 32 if b == 9 else b for b in range(256))


class WordNumbers(dict):
    """Numbers words from 1 as they come; 0 is the end of a piece of text."""

    def __init__(self) -> None:
        super().__init__({_BREAK: 0})

    def __missing__(self, word: bytes) -> int:
        value = self[word] = len(self)
        return value

    def of(self, text: bytes) -> np.ndarray:
        words = text.translate(_TABLE).replace(_BREAK, b" . ").split()
        words.append(_BREAK)
        return np.fromiter(map(self.__getitem__, words), np.int32, len(words))


class Shard:
    """Up to ``SHARD_WORDS`` places of one language's text, with the phrases that start there."""

    def __init__(self, lang: str, words: np.ndarray, numbers: np.ndarray, places: int):
        self.lang, self.words, self.size = lang, words, int(np.count_nonzero(numbers[:places]))
        self._numbers, self._places = np.concatenate([numbers, np.zeros(LONGEST, np.int64)]), places
        seed = np.uint64(xxhash.xxh3_64_intdigest(lang.encode()))
        self._hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)) ^ seed

    def phrases(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The word numbers of each different phrase, its hash and its count."""
        columns = [self._numbers[j:j + self._places] for j in range(length)]
        whole = np.logical_and.reduce([c > 0 for c in columns])
        packed = np.zeros(int(whole.sum()), np.int64)
        for column in columns:
            packed = packed << _BITS | column[whole]
        packed, counts = np.unique(packed, return_counts=True)
        numbers = np.stack([packed >> _BITS * j & _MASK for j in reversed(range(length))])
        hashed = np.full(len(packed), length, np.uint64)
        for column in numbers:
            hashed = (hashed ^ self._hashes[column]) * np.uint64(0x9E3779B97F4A7C15)
            hashed ^= hashed >> np.uint64(32)
        return numbers, hashed, counts

    def texts(self, numbers: np.ndarray) -> list[bytes]:
        return [b" ".join(words) for words in self.words[numbers].T.tolist()]


def _cut(lang: str, known: WordNumbers, texts: list[np.ndarray]) -> Iterator[Shard]:
    numbers, words = np.concatenate(texts), np.array(list(known), object)
    for start in range(0, len(numbers), SHARD_WORDS):
        # Phrases that start at the end of a shard reach into the next one.
        part = numbers[start:start + SHARD_WORDS + LONGEST - 1]
        present = np.bincount(part) > 0
        present[0] = True  # the end of a piece keeps its number
        yield Shard(lang, words[:len(present)][present], (present.cumsum() - 1)[part], min(SHARD_WORDS, len(numbers) - start))


def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Shard]:
    """The shards of ``(lang, text)`` rows."""
    known: dict[str, WordNumbers] = {}
    texts: dict[str, list[np.ndarray]] = {}
    held = 0
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), utf8(batch["text"]), strict=True):
            if lang not in known:
                known[lang], texts[lang] = WordNumbers(), []
            texts[lang].append(known[lang].of(text))
            held += len(texts[lang][-1])
            if held >= SHARD_WORDS:
                for name in known:
                    yield from _cut(name, known[name], texts[name])
                known, texts, held = {}, {}, 0
    for name in known:
        yield from _cut(name, known[name], texts[name])


class Filter(NamedTuple):
    """How the candidates of one language are kept: groups of phrases, and bits set at their hashes."""

    words: int
    groups: int
    bits: int


def _filters(totals: dict[str, int]) -> dict[str, Filter]:
    """A filter for each language with ``totals`` words; together about ``MOST_FILTER_BITS`` at most."""
    share = min(2, MOST_FILTER_BITS / max(sum(totals.values()), 1))
    found = {}
    for lang, words in totals.items():
        groups = 1 << max(LONGEST * words // GROUP_PHRASES, 0).bit_length()
        found[lang] = Filter(words, groups, max(1 << int(share * words).bit_length(), 8 * groups))
    return found


def _reports(filters: dict[str, Filter], support: int):
    """The phrases that each shard finds frequent, dealt by their hash into the groups of their language.

    ``hidden`` is the number of occurrences that an unreported phrase may have in the
    shard, and ``cnt`` tells how many more each reported one has.
    """

    def mine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in shards(batches):
            words, groups, _ = filters[shard.lang]
            hidden = (support - 1) * shard.size // max(words, 1)
            found = [shard.phrases(length)[1:] for length in range(1, LONGEST + 1)]
            hashed, counts = (np.concatenate(c) for c in zip(*found, strict=True))
            hashed, counts = hashed[counts > hidden], counts[counts > hidden]
            order = hashed.argsort()
            hashed, more = hashed[order], np.minimum(counts[order] - hidden, support).astype(np.int32)
            cuts = np.searchsorted(hashed >> np.uint64(32), np.arange(groups + 1, dtype=np.uint64) * np.uint64((1 << 32) // groups))
            # A shard that hides phrases tells every group; there are fewer than ``support`` of them.
            told = [(i, slice(*cuts[i:i + 2])) for i in range(groups) if hidden or cuts[i] < cuts[i + 1]]
            yield pa.record_batch({
                "lang": pa.array([shard.lang] * len(told), pa.string()), "group": pa.array([i for i, _ in told], pa.int64()),
                "hidden": pa.array([hidden] * len(told), pa.int64()),
                "hashed": pa.array([hashed[part].tobytes() for _, part in told], pa.binary()),
                "cnt": pa.array([more[part].tobytes() for _, part in told], pa.binary())})

    return mine


def _candidates(docs: DataFrame, filters: dict[str, Filter], support: int) -> dict[str, np.ndarray]:
    """For each language, bits set at the first bits of the hash of every phrase that may be frequent."""

    def join(reports: pa.Table) -> pa.Table:
        _, groups, bits = filters[reports["lang"][0].as_py()]
        hashed = np.concatenate([np.frombuffer(x.as_py(), np.uint64) for x in reports["hashed"]])
        more = np.concatenate([np.frombuffer(x.as_py(), np.int32) for x in reports["cnt"]])
        hidden = sum(reports["hidden"].to_pylist())
        order = hashed.argsort()
        hashed = hashed[order]
        starts = np.flatnonzero(np.concatenate([[True], hashed[1:] != hashed[:-1]])) if len(hashed) else order
        enough = np.add.reduceat(more[order], starts, dtype=np.int64) + hidden >= support if len(hashed) else order
        part = np.zeros(bits // groups, bool)
        part[_bit(hashed[starts][enough], bits) % len(part)] = True
        return pa.table({"lang": reports["lang"][:1], "group": reports["group"][:1],
                         "bits": pa.array([np.packbits(part).tobytes()], pa.binary())})

    parts = docs.mapInArrow(_reports(filters, support), "lang string, group long, hidden long, hashed binary, cnt binary")
    found = {lang: np.zeros((f.groups, f.bits // f.groups // 8), np.uint8) for lang, f in filters.items()}
    for row in parts.groupBy("lang", "group").applyInArrow(join, "lang string, group long, bits binary").toLocalIterator():
        found[row.lang][row.group] = np.frombuffer(row.bits, np.uint8)
    return {lang: table.reshape(-1) for lang, table in found.items()}


def _bit(hashed: np.ndarray, bits: int) -> np.ndarray:
    """The place of each hash in a table of ``bits`` bits, a power of two."""
    return (hashed >> np.uint64(65 - bits.bit_length())).astype(np.int64)


def _counts(candidates: dict[str, np.ndarray]):
    """The counts of all candidates in each shard, by their text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in shards(batches):
            table = candidates[shard.lang]
            for length in range(1, LONGEST + 1):
                numbers, hashed, counts = shard.phrases(length)
                bit = _bit(hashed, 8 * len(table))
                kept = (table[bit >> 3] >> (7 - (bit & 7)) & 1).astype(bool)
                texts = pa.array(shard.texts(numbers[:, kept]), pa.binary())
                yield pa.record_batch({
                    "lang": pa.array([shard.lang] * len(texts), pa.string()), "phrase": texts.cast(pa.string()),
                    "words": pa.array([length] * len(texts), pa.int32()), "cnt": pa.array(counts[kept], pa.int64())})

    return count


def frequent_phrases(docs: DataFrame, support: int = SUPPORT) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to three words with at least ``support`` occurrences, and the sizes of languages.

    ``docs`` has ``lang`` and ``text``, neither of them NULL. The first table has ``lang``,
    ``phrase``, ``words`` (its length) and ``a``, its count; the second ``lang`` and ``n``.
    """
    spark = docs.sparkSession
    # One row for each language.
    totals = {r.lang: r.n for r in docs.groupBy("lang").agg(
        F.sum(F.regexp_count("text", F.lit(_WORD))).cast("long").alias("n")).collect()}
    candidates = _candidates(docs, _filters(totals), support)

    saved = scratch_folder(spark, "frequent-phrases")
    (docs.mapInArrow(_counts(candidates), "lang string, phrase string, words int, cnt long")
     .groupBy("lang", "phrase", "words").agg(F.sum("cnt").alias("a")).where(F.col("a") >= support)
     .write.parquet(saved))
    return spark.read.parquet(saved), spark.createDataFrame(
        list(totals.items()), "lang string, n long")


def collocations(docs: DataFrame, lang: str = "lang", text: str = "text", support: int = SUPPORT,
                 best: int = BEST) -> DataFrame:
    """The ``best`` phrases of two and three words of each language that hold together most.

    Words end at spaces and tabs, with A-Z in lower case; no phrase reaches over
    punctuation or a line's end. ``a`` is a phrase's count, at least ``support``, and ``n``
    all words of the language. A phrase is cut in two where the parts' counts ``l`` and
    ``r`` explain it best; ``score`` is ``a * a / (l * r)`` in millionths, rounded down. A
    phrase that stands within a longer one half of the time or more is left out.
    ``rank`` orders by score, then count, then phrase.

    Rows without a language form the language ``und``. NULL and empty texts have no words,
    repeated rows count each time, and an empty table gives an empty result.
    """
    rows = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"),
                       F.coalesce(F.col(text), F.lit("")).alias("text"))
    frequent, sizes = frequent_phrases(rows, support)
    longer = frequent.where("words > 1")
    word = F.split("phrase", " ")

    def run(first, length):
        return F.array_join(F.slice(word, first, length), " ")

    # Every part of a frequent phrase is frequent too. A very common word is a part of many
    # phrases; beyond a broadcast, adaptive execution splits its rows.
    parts = broadcast_if_small(frequent.select(F.col("lang").alias("p_lang"), F.col("phrase").alias("part"),
                                               F.col("a").alias("p_a")))

    def counted(table: DataFrame, part: str, name: str) -> DataFrame:
        named = parts.select("p_lang", F.col("part").alias("p_part"), F.col("p_a").alias(name))
        return table.join(named, (F.col("lang") == F.col("p_lang")) & (F.col(part) == F.col("p_part"))).drop(
            "p_lang", "p_part")

    cuts = longer.select("lang", "phrase", "a", F.explode(F.expr("sequence(1, words - 1)")).alias("k"), "words").select(
        "lang", "phrase", "a", "k", run(F.lit(1), F.col("k")).alias("first"),
        run(F.col("k") + 1, F.col("words") - F.col("k")).alias("rest"))
    cuts = counted(counted(cuts, "first", "l"), "rest", "r")
    exact = {c: f"cast({c} as decimal(19, 0))" for c in "alr"}
    score = F.expr(f"({exact['a']} * {exact['a']} * 1000000) div ({exact['l']} * {exact['r']})")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    covered = (
        longer.where("words > 2").select("lang", "a", "words", "phrase", F.explode(F.expr("sequence(2, words - 1)")).alias("length"))
        .select("lang", "a", F.explode(F.transform(
            F.sequence(F.lit(1), F.col("words") - F.col("length") + 1), lambda i: run(i, F.col("length")))).alias("inner"))
        .groupBy(F.col("lang").alias("c_lang"), "inner").agg(F.max("a").alias("within"))
    )
    kept = scored.join(covered, (F.col("lang") == F.col("c_lang")) & (F.col("phrase") == F.col("inner")), "left").where(
        f"within is null or 100 * within < {COVERED} * a")
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    top = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return top.join(F.broadcast(sizes), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The collocations of each language of the documents."""
    return collocations(read_table(spark, folder, "documents"))
