"""Shards that all hold the same mixture of sources.

Rows of each source are put in a seeded random order. A row at place ``r`` of
its source's ``n`` rows gets the fraction ``(r + 1/2) / n``, and all rows are
interleaved by that fraction, so every stretch of the interleaved order holds
each source in proportion. The order is then cut into shards whose row counts
differ by one at most.

No step sorts a whole source or the whole table in one task. A source is dealt
into cells of the hash that shuffles it, and the interleaved order into equal
slices; only a cell or a slice is ordered at a time, and the places before it
come from counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexlink.llm.rows import read_table, row_hash, shuffle_groups, unit_interval

SHARDS = 16
SEED = 20_240_607


def interleaved_shards(docs: DataFrame, shards: int = SHARDS, source: str = "source",
                       seed: int = SEED) -> DataFrame:
    """Adds ``shard`` (0 to ``shards - 1``) and ``slot`` (gapless from 0 in each shard).

    Every row is placed, repeated rows each for themselves. Rows without a
    source form a stratum of their own. Columns named ``shard`` or ``slot`` are
    replaced. With fewer rows than shards, some shards stay empty; an empty
    table gives an empty result. The order depends on the rows' values and the
    seed alone, not on files or partitions.
    """
    groups = shuffle_groups(docs.sparkSession)
    hashed = row_hash(docs, seed)
    rows = docs.select(
        F.struct("*").alias("row"), F.col(source).alias("stratum"), hashed.alias("h"),
        F.floor(unit_interval(hashed) * groups).alias("cell"),
    )
    by_stratum = Window.partitionBy("stratum")
    cells = (
        rows.groupBy("stratum", "cell").agg(F.count(F.lit(1)).alias("cell_rows"))
        .select(
            F.col("stratum").alias("c_stratum"), F.col("cell").alias("c_cell"),
            F.sum("cell_rows").over(by_stratum).alias("n"),
            (F.sum("cell_rows").over(by_stratum.orderBy("cell")) - F.col("cell_rows"))
            .alias("before"),
        )
    )
    placed = rows.join(
        cells, F.col("stratum").eqNullSafe(F.col("c_stratum")) & (F.col("cell") == F.col("c_cell"))
    ).select(
        "row", "stratum", "n",
        (F.col("before") + F.row_number().over(Window.partitionBy("stratum", "cell").orderBy("h"))
         - 1).alias("r"),
    )
    slices = _slice_starts(rows.groupBy("stratum").agg(F.count(F.lit(1)).alias("n")), groups)
    in_slice = Window.partitionBy("slice").orderBy((F.col("r") + 0.5) / F.col("n"), "stratum")
    position = F.col("start") + F.row_number().over(in_slice) - 1
    ordered = (
        placed.withColumn("slice", F.expr(f"((2 * r + 1) * {groups}L) div (2 * n)"))
        # One row for each slice, so its size is bounded by construction.
        .join(F.broadcast(slices), "slice")
        .select("row", "total", position.alias("p"))
        .withColumn("shard", F.expr(f"((p + 1) * {shards}L - 1) div total"))
    )
    kept = [F.col(f"row.`{c}`") for c in docs.columns if c not in ("shard", "slot")]
    return ordered.select(
        *kept, F.col("shard").cast("int").alias("shard"),
        F.expr(f"p - (shard * total) div {shards}L").alias("slot"),
    )


def _slice_starts(strata: DataFrame, slices: int) -> DataFrame:
    """For each slice of the interleaved order: the rows before it, and all rows.

    A source of ``n`` rows has ``ceil(2 n b / slices) div 2`` rows with a
    fraction below ``b / slices``.
    """
    return (
        strata.select("n", F.explode(F.expr(f"sequence(0L, {slices}L)")).alias("slice"))
        .groupBy("slice")
        .agg(F.sum(F.expr(f"((2 * n * slice + {slices - 1}L) div {slices}L) div 2"))
             .alias("start"))
        .select("slice", "start", F.max("start").over(Window.partitionBy()).alias("total"))
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and slot, with its size in bytes and a checksum of its text."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "source",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
    )
    return interleaved_shards(docs).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source",
    )
