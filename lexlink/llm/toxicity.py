"""Scores documents for toxicity with a learned lexicon that tolerates misspellings.

*Lexicon.* From labelled documents the fit keeps word beginnings that occur in
clearly more toxic than clean documents. A beginning that is nearly always the
whole word becomes a whole-word entry, any other matches every word it starts.

*Matching.* Entries form a trie. A Levenshtein automaton runs over it: a state
is the set of trie nodes a word's letters can have reached and the edits spent.
Misspelled beginnings count too, so inflected terms are found as whole words are.
States are made deterministic when first met, so most words end after two or
three lookups, and each distinct word is matched once per task.

*Context.* A hit inside quotation marks, or shortly after a word of reporting,
counts as quoted; other hits count as abuse, more so when several stand close
together. A small logistic model turns these sums into a score from 0 to 1.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexlink.llm.rows import read_table

# The fit reads at most this many labelled documents, chosen by a hash of their ids.
TRAINING_ROWS = 12_000
THRESHOLD = 0.3
MAX_ENTRIES = 3_000
SHORTEST_ENTRY, LONGEST_ENTRY = 4, 14
MIN_TOXIC_DOCUMENTS = 4
CONTEXT_WORDS = 8
REMEMBERED_WORDS = 400_000
TOKENS = re.compile(r'[^\W_]+|["“”„«»]')
QUOTES = frozenset('"“”„«»')
# Words that announce somebody else's speech, in English, German, French and Spanish.
REPORTING = frozenset(
    "said says wrote writes quoted called reported sagte schrieb zitierte nannte "
    "dit écrit cité appelé dijo escribió citó llamó".split()
)


# Edits spent on the way to a trie node; after the last kind no letter has matched yet.
EXACT, EDITED, JUST_EDITED = range(3)


class LexiconMatcher(dict):
    """Maps a word to ``(entry weight, edits)``, or None if no entry is near enough.

    ``entries`` are ``(text, whole, weight)``. Entries of five or more letters
    also match one insertion, deletion or substitution away. In a longer word
    the edit must come before the last letter of a beginning, or else every
    word that shares the letters before it would match.
    """

    def __init__(self, entries: list[tuple[str, bool, float]]):
        super().__init__()
        self._children: list[dict[str, int]] = [{}]
        self._ends: list[tuple[bool, float, bool] | None] = [None]
        self._fuzzy = [False]  # whether an entry that allows an edit lies at or below the node
        for text, whole, weight in entries:
            node, fuzzy = 0, len(text) >= 5
            self._fuzzy[0] |= fuzzy
            for letter in text:
                if letter not in self._children[node]:
                    self._children[node][letter] = len(self._children)
                    self._children.append({})
                    self._ends.append(None)
                    self._fuzzy.append(False)
                node = self._children[node][letter]
                self._fuzzy[node] |= fuzzy
            self._ends[node] = (whole, weight, fuzzy)
        start = self._closed({(0, 0)})
        self._number: dict[frozenset, int] = {frozenset(): 0, start: 1}
        self._states: list[frozenset] = [frozenset(), start]
        self._moves: list[dict[str, int]] = [{}, {}]
        # The best entry that matches in each state, inside a word and at its end.
        self._inside: list[tuple[int, float] | None] = [None, None]
        self._at_end: list[tuple[int, float] | None] = [None, None]

    def _closed(self, state: set[tuple[int, int]]) -> frozenset:
        """Adds the nodes reached by skipping one letter of an entry."""
        for node, edits in list(state):
            if edits == EXACT:
                state |= {(c, JUST_EDITED) for c in self._children[node].values() if self._fuzzy[c]}
        return frozenset((n, e) for n, e in state if not any((n, fewer) in state for fewer in range(e)))

    def _best(self, state: frozenset, at_end: bool) -> tuple[int, float] | None:
        """The best entry that ends in a state, as ``(-edits, weight)``."""
        found = []
        for node, edits in state:
            if self._ends[node]:
                whole, weight, fuzzy = self._ends[node]
                if (fuzzy or edits == EXACT) and (at_end or not whole and edits != JUST_EDITED):
                    found.append((-min(edits, 1), weight))
        return max(found, default=None)

    def _step(self, number: int, letter: str) -> int:
        reached = set()
        for node, edits in self._states[number]:
            if letter in self._children[node]:
                reached.add((self._children[node][letter], min(edits, EDITED)))
            if edits == EXACT and self._fuzzy[node]:
                reached.add((node, JUST_EDITED))
                reached |= {(c, JUST_EDITED) for c in self._children[node].values() if self._fuzzy[c]}
        state = self._closed({(n, e) for n, e in reached if not e or self._fuzzy[n]})
        if state not in self._number:
            self._number[state] = len(self._states)
            self._states.append(state)
            self._moves.append({})
            self._inside.append(self._best(state, at_end=False))
            self._at_end.append(self._best(state, at_end=True))
        self._moves[number][letter] = self._number[state]
        return self._number[state]

    def __missing__(self, word: str) -> tuple[float, int] | None:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        number, found = 1, []
        for letter in word:
            number = self._moves[number].get(letter, -1) if letter in self._moves[number] \
                else self._step(number, letter)
            if not number:
                break
            if self._inside[number]:
                found.append(self._inside[number])
        else:
            if self._at_end[number]:
                found.append(self._at_end[number])
        best = max(found, default=None)
        self[word] = best and (best[1], -best[0])
        return self[word]


def context_features(text: str | None, matcher: LexiconMatcher) -> list[float]:
    """Sums over the hits of a text: abuse, misspelled abuse, quoted, close together."""
    tokens = TOKENS.findall((text or "").lower())
    hits = [(i, hit) for i, hit in enumerate(map(matcher.__getitem__, tokens)) if hit]
    if not hits:
        return [0.0] * 5
    quotes = [i for i, token in enumerate(tokens) if token in QUOTES]
    plain: dict[str, float] = {}
    misspelled = quoted = close = 0.0
    before, passed = -10**9, 0
    for i, (weight, edits) in hits:
        while passed < len(quotes) and quotes[passed] < i:
            passed += 1
        inside = passed % 2 == 1 and passed < len(quotes)
        if inside or not REPORTING.isdisjoint(tokens[max(0, i - CONTEXT_WORDS):i]):
            quoted += weight
        elif edits:
            misspelled += weight
        else:
            plain[tokens[i]] = weight
        close += i - before <= CONTEXT_WORDS
        before = i
    total = sum(plain.values())
    return [float(np.log1p(total)), max(plain.values(), default=0.0), float(np.log1p(misspelled)),
            float(np.log1p(quoted)), float(np.log1p(close))]


def _beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts toxic and clean documents of each word beginning, batch by batch."""
    for batch in batches:
        counts: dict[str, list[int]] = defaultdict(lambda: [0, 0, 0])
        for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist(), strict=True):
            words = set(TOKENS.findall((text or "").lower()))
            starts = Counter(w[:n] for w in words
                             for n in range(SHORTEST_ENTRY, min(len(w), LONGEST_ENTRY) + 1))
            for start in starts:
                entry = counts[start]
                entry[1 - toxic] += 1
                entry[2] += start in words
        yield pa.record_batch({
            "start": pa.array(list(counts), pa.string()),
            **{name: pa.array([v[k] for v in counts.values()], pa.int64())
               for k, name in enumerate(("toxic", "clean", "whole"))},
        })


def learn_lexicon(training: DataFrame) -> list[tuple[str, bool, float]]:
    """Entries ``(text, whole word, weight)`` from ``training(text, toxic)``.

    The weight is the smoothed log odds of toxic against clean documents. Of
    beginnings that occur in the same documents only the longest is kept.
    """
    sizes = {r.toxic: r["count"] for r in training.groupBy("toxic").count().collect()}
    prior = (sizes.get(0, 0) + 1) / (sizes.get(1, 0) + 1)
    counts = (
        training.mapInArrow(_beginnings, "start string, toxic long, clean long, whole long")
        .groupBy("start").agg(*[F.sum(c).alias(c) for c in ("toxic", "clean", "whole")])
        .where((F.col("toxic") >= MIN_TOXIC_DOCUMENTS) & (F.col("toxic") >= 2 * F.col("clean")))
        .withColumn("weight", F.log((F.col("toxic") + 0.2) / (F.col("clean") + 0.2) * prior))
        .orderBy(F.desc(F.col("weight") * F.sqrt("toxic")), F.desc(F.length("start")), "start")
        # The lexicon's size is a parameter of the model.
        .limit(4 * MAX_ENTRIES).collect()
    )
    found = {r.start: r for r in counts}
    longer: dict[str, int] = defaultdict(int)
    for r in counts:
        longer[r.start[:-1]] = max(longer[r.start[:-1]], r.toxic)
    kept = [r for r in counts if longer[r.start] < r.toxic or found[r.start].whole >= 0.9 * (r.toxic + r.clean)]
    return [(r.start, r.whole >= 0.9 * (r.toxic + r.clean), float(r.weight)) for r in kept[:MAX_ENTRIES]]


def fit_weights(features: np.ndarray, labels: np.ndarray, ridge: float = 1e-2) -> np.ndarray:
    """Logistic regression by Newton's method; the last weight is the constant."""
    x = np.column_stack([features, np.ones(len(features))])
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)),
                               x.T @ (labels - p) - ridge * w)
        w += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return w


class ToxicityModel:
    """A lexicon and the weights of its context features; small enough to ship to every task."""

    def __init__(self, entries: list[tuple[str, bool, float]], weights: np.ndarray):
        self.entries, self.weights = entries, weights

    def score(self, docs_text: Column) -> Column:
        """The score of a text column, from 0 to 1. NULL and empty texts score as texts without a hit."""
        entries, weights = self.entries, self.weights

        @F.arrow_udf("double")
        def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            matcher = LexiconMatcher(entries)
            for texts in batches:
                x = np.array([context_features(t.as_py(), matcher) for t in texts]).reshape(-1, 5)
                yield pa.array(1 / (1 + np.exp(-np.clip(x @ weights[:-1] + weights[-1], -30, 30))))

        return score(docs_text)


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Learns a model from ``docs(doc_id, text)`` and ``labels(doc_id, toxic)``.

    At most ``rows`` labelled documents are read. Rows without an id or a label
    teach nothing. Without a labelled document every text scores 0.5.
    """
    labelled = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    chosen = labelled.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    training = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")
    entries = learn_lexicon(training)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = LexiconMatcher(entries)
        for batch in batches:
            yield pa.record_batch({
                "x": pa.array([context_features(t, matcher) for t in batch["text"].to_pylist()],
                              pa.list_(pa.float64())),
                "toxic": batch["toxic"],
            })

    # One short vector for each of the at most `rows` training documents.
    found = training.mapInArrow(features, "x array<double>, toxic int").collect()
    x = np.array([r.x for r in found]).reshape(-1, 5)
    return ToxicityModel(entries, fit_weights(x, np.array([r.toxic for r in found], float)))


def held_out(doc_id: str = "doc_id") -> Column:
    """Rows kept from every fit: a quarter of the ids, chosen by their checksum."""
    digest = F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary"))
    return digest % 4 == 2


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score, from a model that never saw held-out labels."""
    docs = read_table(spark, folder, "documents")
    model = fit_toxicity(docs, read_table(spark, folder, "labels").where(~held_out()))
    scored = docs.select("doc_id", held_out().alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.select("*", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
