"""Finds license notices by voting on the diagonals of matching word pairs.

Every pair of consecutive words of a document is joined to the places where a
notice has the same pair. Pairs that belong to one copy of a notice share the
same offset between the document and the notice, a diagonal. Votes are counted
for each diagonal and a few after it, since an inserted or missing word moves
the rest of a copy to the next one. Such a span is hardly longer than the notice
and keeps its order; it is accepted if enough of the notice's pairs stand in it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexlink.llm.rows import read_table
from lexlink.llm.words import WordIds, alnum_words, utf8, word_grams

# License names, found only word by word as they stand.
NAMES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
# Opening words of license notices and grants, found also with small changes.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software "
    "and associated documentation files the software to deal in the software without restriction": "mit",
    "licensed under the apache license version 2 0 the license you may not use this file except in "
    "compliance with the license": "apache",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu "
    "general public license as published by the free software foundation": "gpl",
    "redistribution and use in source and binary forms with or without modification are permitted "
    "provided that the following conditions are met": "bsd",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl",
}
# Creative Commons licenses differ only in their conditions, in codes or spelled out.
CONDITIONS = {
    "nc": ("noncommercial", "non commercial"),
    "sa": ("sharealike", "share alike"),
    "nd": ("noderivatives", "no derivatives", "noderivs", "no derivs", "no derivative works"),
}
COMBINATIONS = ((), ("nc",), ("sa",), ("nd",), ("nc", "sa"), ("nc", "nd"))
# "cc by" alone may be ordinary words; one of these must stand beside it.
BEFORE_BY = ("under", "under a", "under the", "license", "licence", "licensed")
AFTER_BY = ("1", "2", "3", "4", "license", "licence")
PAIR = 2
# All diagonals of one copy lie within this many words, and this part of a notice must be there.
SLACK = 5
COVERAGE = 0.85
_END = 0


def _pairs(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """For each text its word count and the hashes of its word pairs, ended by a mark."""
    ids = WordIds()
    for batch in texts:
        counts, pairs = [], []
        for text in utf8(batch):
            words = alnum_words(text)
            counts.append(len(words))
            pairs += [word_grams(ids.of(words), PAIR), np.zeros(1, np.uint64)]
        ends = np.cumsum([0, *(max(n, 1) for n in counts)]).astype(np.int32)
        values = np.concatenate(pairs).view(np.int64) if pairs else np.empty(0, np.int64)
        yield pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), pa.ListArray.from_arrays(pa.array(ends), pa.array(values))],
            ["n_words", "pairs"])


def _creative_commons() -> Iterator[tuple[str, str, int]]:
    """Phrases that tell a license, its label, and the place in the phrase where its conditions start.

    They hold no more than that, so the words around them and the version may be any.
    """
    for codes in COMBINATIONS:
        label = "-".join(("cc-by", *codes))
        for spelled in product(*(CONDITIONS[c] for c in codes)):
            yield " ".join(("creative commons attribution", *spelled)), label, 2
        yield " ".join(("creativecommons org licenses by", *codes)), label, 3
        for name in ("cc", "creative commons"):
            phrase, at = " ".join((name, "by", *codes)), len(name.split())
            if codes:
                yield phrase, label, at
                continue
            for before in BEFORE_BY:
                yield f"{before} {phrase}", label, len(before.split()) + at
            for after in AFTER_BY:
                yield f"{phrase} {after}", label, at


def _templates(spark: SparkSession) -> DataFrame:
    """One row for each word pair of each name and notice, and one for the end mark."""
    ids, rows = WordIds(), [(_END, -1, 0, 1, "", False, None)]
    phrases = [(phrase, label, None) for phrase, label in (NAMES | NOTICES).items()]
    for number, (phrase, label, conditions) in enumerate([*phrases, *_creative_commons()]):
        pairs = word_grams(ids.of(phrase.encode().split()), PAIR).view(np.int64).tolist()
        rows += [(pair, number, at, len(pairs), label, phrase in NAMES, conditions) for at, pair in enumerate(pairs)]
    return spark.createDataFrame(
        rows, "pair long, template int, at int, size int, label string, name boolean, conditions int")


def license_mentions(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds license findings to every row of ``docs``.

    ``n_words``; ``n_base``, ``first_word`` and ``last_word``: how many places
    name a license, and the first word of the first and last (counted from 0,
    NULL without any); ``base_labels`` and ``labels``: licenses named, and those
    named or found by their notice; ``score``: 1 for a named license, else the
    best coverage of an accepted notice, 0 without any. NULL and empty texts
    have no words and no findings. Repeated rows are treated each for itself.
    Columns with the added names are replaced.
    """
    pairs = F.arrow_udf(_pairs, "struct<n_words: long, pairs: array<long>>")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text]).alias("row")
                       if len(docs.columns) > 1 or text not in docs.columns else F.lit(None).alias("row"),
                       F.monotonically_increasing_id().alias("id"), pairs(F.col(text)).alias("found"))
    votes = (
        rows.select("id", "row", "found.n_words", F.posexplode("found.pairs").alias("place", "pair"))
        # A few hundred rows made from the constants above.
        .join(F.broadcast(_templates(docs.sparkSession)), "pair")
        .select("id", F.when(F.col("template") < 0, F.struct("n_words", "row")).alias("doc"), "template", "at",
                "size", "label", "name", "conditions", (F.col("place") - F.col("at")).alias("diagonal"))
        .repartition("id")
    )
    diagonals = votes.groupBy("id", "template", "size", "label", "name", "conditions", F.when(
        F.col("template") >= 0, F.col("diagonal")).alias("diagonal")).agg(
        F.collect_set("at").alias("hits"), F.first("doc", ignorenulls=True).alias("doc"))
    near = Window.partitionBy("id", "template").orderBy("diagonal").rangeBetween(0, SLACK)
    exact = F.col("name") | F.col("conditions").isNotNull()
    covered = F.when(exact, F.col("hits")).otherwise(F.array_distinct(F.flatten(F.collect_list("hits").over(near))))
    spans = (
        diagonals.withColumn("covered", F.size(covered)).withColumnRenamed("diagonal", "start")
        .withColumn("coverage", F.col("covered") / F.col("size"))
    )
    named = F.col("name") & (F.col("covered") == F.col("size"))
    noticed = (F.col("template") >= 0) & ~F.col("name") & (F.col("coverage") >= F.when(exact, 1.0).otherwise(COVERAGE))
    # "by nc sa" also starts like "by" and "by nc": of the conditions at one place the longest count.
    length = F.col("size") - F.col("conditions")
    longest = F.max(F.when(noticed, length)).over(Window.partitionBy("id", F.col("start") + F.col("conditions")))
    accepted = named | (noticed & F.col("whole"))
    found = spans.withColumn("whole", F.coalesce(length == longest, F.lit(True))).groupBy("id").agg(
        F.first("doc", ignorenulls=True).alias("doc"),
        F.count(F.when(named, 1)).alias("n_base"),
        F.min(F.when(named, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(named, F.col("start"))).cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.collect_set(F.when(named, F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.collect_set(F.when(accepted, F.col("label")))), ",").alias("labels"),
        F.coalesce(F.max(F.when(accepted, F.col("coverage"))), F.lit(0.0)).alias("score"),
    )
    added = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    kept = [F.col(f"doc.row.`{c}`") for c in docs.columns if c != text and c not in added]
    return found.select(*kept, F.col("doc.n_words").alias("n_words"), *added[1:])


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses that every document names or carries a notice of."""
    return license_mentions(read_table(spark, folder, "documents").select("doc_id", "text"))
