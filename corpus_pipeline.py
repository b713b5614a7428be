"""Prepares a corpus of documents for training, in five stages.

Toxic documents go, one document of each group of near copies stays, documents
that hold benchmark passages go, sources are mixed to their target shares, and
the result is dealt into shards that all hold the same mixture. Each stage is
written before the next one reads it, so a lost executor repeats one stage at
most. Columns of the documents keep their values, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexlink.llm.decontamination import benchmark_hits
from lexlink.llm.jaccard import one_of_each_group
from lexlink.llm.mixing import poisson_mixture, repetition_rates
from lexlink.llm.rows import read_table
from lexlink.llm.sharding import interleaved_shards
from lexlink.llm.toxicity import THRESHOLD, fit_toxicity, held_out
from lexlink.runtime import scratch_folder


def _whole_rows(docs: DataFrame, *columns: str) -> DataFrame:
    """Each row as one column ``row`` beside ``columns``, so that an operator's own columns replace none."""
    return docs.select(F.struct("*").alias("row"), *columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below the toxicity threshold.

    NULL and empty texts hold no abusive word and stay. Repeated rows share their fate.
    """
    model = fit_toxicity(docs, read_table(spark, sf_dir, "labels").where(~held_out()))
    return docs.where(model.score(F.col("text")) < THRESHOLD)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose word n-grams overlap, the one with the smallest id.

    Documents without words have no copies and all stay, NULL and empty ones included. Of
    repeated rows with words one stays.
    """
    return one_of_each_group(_whole_rows(docs, "doc_id", "text")).select("row.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark.

    NULL and empty texts have none and stay. Repeated rows share their fate.
    """
    hits = benchmark_hits(_whole_rows(docs, "text"), read_table(spark, sf_dir, "benchmark"))
    return hits.where("n_hit = 0").select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated so that the sources reach their target shares.

    Texts play no role. Rows without a source are a source of their own; repeated rows are
    drawn alike.
    """
    return poisson_mixture(_whole_rows(docs, "source"), repetition_rates(docs)).select("row.*")


def deal_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their shard and their slot in it.

    Every row gets a place of its own, NULL and empty texts and repeated rows included.
    """
    return interleaved_shards(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
    ("sharding", deal_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents`` of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    folder = scratch_folder(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
