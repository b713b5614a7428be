"""Counts the tokens of each document in flat token files that have no index.

A file is a plain run of little-endian token ids; a separator id ends each
document. Files are read in blocks by many tasks. A task finds all separators
of its block at once and knows the documents that lie within it, but not how
many came before or where its first one began. A prefix scan over one short
row for each block supplies both, which joins the documents cut by block ends.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexlink.runtime import scratch_folder

BLOCK_BYTES = 16 << 20
MOST_TASKS = 50_000


# Hadoop's names of file systems that pyarrow knows by another one.
_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def open_by_uri(uri: str) -> pyarrow.NativeFile:
    """Opens a file by the path that Spark lists it under."""
    scheme, colon, rest = uri.partition(":")
    files, path = pyarrow.fs.FileSystem.from_uri(_SCHEMES.get(scheme, scheme) + colon + rest)
    return files.open_input_file(path)


def _scan_blocks(separator: int, token_type: str, block_bytes: int, open_file: Callable):
    """A function from ``(path, length, first byte)`` rows to the separators of each block."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                with open_file(row["path"]) as file:
                    file.seek(row["start"])
                    data = file.read(min(block_bytes, row["length"] - row["start"]))
                tokens = np.frombuffer(data, np.dtype(token_type).newbyteorder("<"))
                first = row["start"] // tokens.itemsize
                ends = np.flatnonzero(tokens == separator).astype(np.int64) + first
                yield pa.record_batch({
                    "path": pa.array([row["path"]]),
                    "block": pa.array([row["start"]], pa.int64()),
                    "ends": pa.array([ends], pa.list_(pa.int64())),
                    "after": pa.array([first + len(tokens)], pa.int64()),
                })

    return scan


def document_token_counts(spark: SparkSession, folder: str, separator: int,
                          token_type: str = "uint16", block_bytes: int = BLOCK_BYTES,
                          open_file: Callable = open_by_uri) -> DataFrame:
    """One row for each document in the token files of ``folder``.

    ``path``; ``document``, its number in the file from 0; ``first_token``, its
    place in the file; ``n_tokens`` without the separator, 0 for an empty
    document. Tokens after a file's last separator count as a document. Empty
    files have none. Names that start with ``_`` or ``.`` are no token files. A
    file whose length is no multiple of the token size raises an error.

    Tasks open files with ``open_file``, which takes a path as Spark lists it and
    returns a binary file that can seek. The default serves the file systems of
    pyarrow, S3 under ``s3a:`` too; pass one of your own for other stores.
    """
    width = np.dtype(token_type).itemsize
    if block_bytes <= 0 or block_bytes % width:
        raise ValueError("block_bytes must be a positive multiple of the token size")
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
             .select("path", "length").where("length > 0"))
    count, broken = files.agg(F.sum(F.ceil(F.col("length") / block_bytes)),
                              F.max(F.when(F.col("length") % width != 0, F.col("path")))).first()
    if broken:
        raise ValueError(f"{broken} does not hold whole {token_type} tokens")
    blocks = files.select("path", "length", F.explode(
        F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(block_bytes).cast("long"))).alias("start"))
    saved = scratch_folder(spark, "token-blocks")
    (blocks.repartition(min(count or 1, MOST_TASKS))
     .mapInArrow(_scan_blocks(separator, token_type, block_bytes, open_file),
                 "path string, block long, ends array<long>, after long").write.parquet(saved))
    scanned = spark.read.parquet(saved)

    in_file = Window.partitionBy("s_path").orderBy("s_block")
    earlier = in_file.rowsBetween(Window.unboundedPreceding, -1)
    stitched = scanned.select(
        F.col("path").alias("s_path"), F.col("block").alias("s_block"), F.size("ends").alias("n"),
        F.when(F.size("ends") > 0, F.element_at("ends", -1)).alias("last"), "after",
    ).select(
        "s_path", "s_block",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
        (F.coalesce(F.max("last").over(earlier), F.lit(-1)) + 1).alias("open"),
        (F.lead("s_block").over(in_file).isNull()
         & (F.coalesce(F.max("last").over(in_file), F.lit(-1)) + 1 < F.col("after"))).alias("unended"),
    )
    ends = F.when(F.col("unended"), F.concat("ends", F.array("after"))).otherwise(F.col("ends"))
    return (
        scanned.join(stitched, (F.col("path") == F.col("s_path")) & (F.col("block") == F.col("s_block")))
        .select("path", "before", "open", ends.alias("ends"))
        .select("path", "before", F.posexplode(F.arrays_zip(
            F.concat(F.array("open"), F.transform(F.col("ends"), lambda e: e + 1)).alias("first"),
            F.col("ends").alias("end"))).alias("at", "span"))
        .where("span.end is not null")
        .select("path", (F.col("before") + F.col("at")).alias("document"), F.col("span.first").alias("first_token"),
                (F.col("span.end") - F.col("span.first")).alias("n_tokens"))
    )
