"""Shared fixtures: one local Spark session and the folder of test tables."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="lexlink-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("lexlink-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.local.dir", os.path.join(scratch, "local"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (and the small ``odd`` copy)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch(tmp_path) -> str:
    return str(tmp_path)


def rows(df, *cols):
    """Collected rows as plain tuples, in the frame's order."""
    picked = df.select(*cols) if cols else df
    return [tuple(r) for r in picked.collect()]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def exchanged_bytes(spark, make) -> int:
    """Bytes that the shuffles of the DataFrame from ``make()`` carry, saved steps before it left out."""
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        df = make()
        df.collect()
        todo, total = [df._jdf.queryExecution().executedPlan()], 0
        while todo:
            node = todo.pop()
            if node.nodeName() == "Exchange":
                total += node.metrics().apply("dataSize").value()
            children = node.children()
            todo += [children.apply(i) for i in range(children.size())]
        return total
    finally:
        for key in settings:
            spark.conf.unset(key)
