"""Session helpers: checkpoint folder, scratch paths."""

from __future__ import annotations

import os
import subprocess
import sys

from lexlink.runtime import checkpoint_dir, cut_lineage, scratch_folder


def test_checkpoint_folder_and_lineage_cut(spark):
    folder = checkpoint_dir(spark)
    assert folder
    df = cut_lineage(spark.range(0, 100, numPartitions=4).selectExpr("id * 2 AS x"))
    assert df.rdd.getNumPartitions() == 4
    assert sorted(r.x for r in df.collect()) == list(range(0, 200, 2))


def test_scratch_folders_are_fresh(spark):
    a, b = scratch_folder(spark, "demo"), scratch_folder(spark, "demo")
    assert a != b and a.startswith(checkpoint_dir(spark).rstrip("/"))


def test_local_session_without_a_checkpoint_setting(tmp_path):
    """A session of its own, since the shared one names a checkpoint folder."""
    code = (
        "from pyspark.sql import SparkSession\n"
        "from lexlink.runtime import cut_lineage\n"
        "spark = SparkSession.builder.master('local[1]').config('spark.ui.enabled', 'false').getOrCreate()\n"
        "print('rows', cut_lineage(spark.range(5)).count())\n"
    )
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = os.environ | {"SPARK_CONF_DIR": str(tmp_path), "PYTHONPATH": root}
    done = subprocess.run([sys.executable, "-c", code], env=env, capture_output=True, text=True, timeout=120)
    assert "rows 5" in done.stdout, done.stderr[-2000:]
