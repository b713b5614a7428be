"""Readers for the inputs kept as Parquet tables.

A folder of tables holds one ``<name>.parquet`` per input; column
selection and filters reach the scan, so only the ``line`` column of the
large line tables is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexlink.operators.graph import league_members_int, league_members_str


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stop_list(stop_words: DataFrame, col: str = "word") -> DataFrame:
    """Stop-list entries exactly as stored, as column ``token`` (repeats kept).

    No trimming or case folding: ``'The'`` and ``'the'`` are different
    entries and an empty entry is the token ``''``. Repeats do not matter
    to the anti join that drops stop words, so they are not removed here.
    """
    return stop_words.where(F.col(col).isNotNull()).select(F.col(col).alias("token"))


def read_stop_words(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct entries of the stop list of a table folder (``stop_words.word``)."""
    return stop_list(table(spark, folder, "stop_words")).distinct()


def read_league_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One-id-per-line league as normalized text ids (``page STRING``)."""
    return league_members_str(table(spark, folder, "league_lines"))


def read_league_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Space-separated league as integer ids (``page BIGINT``)."""
    return league_members_int(table(spark, folder, "league_tokens"))
