"""Small column helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, VariantType


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def row_hash(df: DataFrame, seed: int) -> Column:
    """A seeded 64-bit hash of every hashable column: equal rows hash alike."""
    hashable = [F.col(f"`{f.name}`") for f in df.schema.fields
                if not isinstance(f.dataType, (MapType, VariantType))]
    return F.xxhash64(F.lit(seed), *hashable)


def unit_interval(hashed: Column) -> Column:
    """Maps a 64-bit hash to a double in [0, 1), using its upper 53 bits."""
    return F.shiftrightunsigned(hashed, 11) / F.lit(float(1 << 53))


def shuffle_groups(spark: SparkSession, per_partition: int = 8) -> int:
    """How many even groups to deal rows into: several for each shuffle partition."""
    return per_partition * int(spark.conf.get("spark.sql.shuffle.partitions"))
