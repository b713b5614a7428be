"""Session-level helpers: size-checked broadcasts and reliable lineage cuts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Side tables (stop lists, leagues, small histograms) within both bounds are broadcast.
DEFAULT_BROADCAST_ROWS = 2_000_000
DEFAULT_BROADCAST_BYTES = 256 << 20
# Rows with mostly different keys that one task groups; it holds every key in memory.
ROWS_COMPARED_AT_ONCE = 1_000_000


def _row_bytes(df: DataFrame) -> Column:
    """Bytes of a row's strings plus 8 per other column: a size measure for the check."""
    widths = [
        F.coalesce(F.octet_length(F.col(f.name)), F.lit(0)) if isinstance(f.dataType, StringType)
        else F.lit(8)
        for f in df.schema.fields
    ]
    total = F.lit(0)
    for w in widths:
        total = total + w
    return total


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
                       max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast only after checking its rows and bytes against the bounds.

    The check reads at most ``max_rows + 1`` rows per task. A larger side is
    returned unmarked, so the planner falls back to a shuffled join on the key.
    """
    rows, size = df.limit(max_rows + 1).agg(
        F.count(F.lit(1)), F.coalesce(F.sum(_row_bytes(df)), F.lit(0))
    ).first()
    return F.broadcast(df) if rows <= max_rows and size <= max_bytes else df


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session (``spark.checkpoint.dir``).

    A cluster session must name one: results that must survive a lost
    executor can only be kept on storage every executor sees. A local
    session without one gets a folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        # A single-machine session has no shared storage to name; its own folder serves.
        configured = tempfile.mkdtemp(prefix="lexlink-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the checkpoint folder and return a DataFrame reading it back.

    Partitioning and row order of each partition are kept, and a recomputation
    after a failure reads the saved files instead of re-running the plan.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder path under the checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the Hadoop file system that holds it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)
