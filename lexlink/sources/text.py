"""Plain-text sources and sinks.

Lines end at LF, CR or CRLF. Output is ``key<TAB>value`` or one key per
line, written with the text writer: the CSV writer would quote, escape
and trim tokens. Writers refuse an existing path unless asked to replace it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexlink.functions.ids import ID_PATTERN
from lexlink.operators.ranking import ordinal_rank

# Writers refuse an existing output path unless told otherwise.
DEFAULT_MODE = "errorifexists"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(line)`` for every line of a file, folder or glob of text files."""
    return spark.read.text(path).select(F.col("value").alias("line"))


def stop_words_from_lines(lines: DataFrame) -> DataFrame:
    """A stop list read from a text file, one entry per line, used verbatim."""
    return lines.select(F.col("line").alias("token")).distinct()


def read_counts(spark: SparkSession, path: str, key_type: str = "string") -> DataFrame:
    """Saved ``key<TAB>count`` lines as ``(key, cnt BIGINT)``, split at the first tab.

    A line without a tab or with a count that is not a 64-bit integer fails
    the read instead of being skipped.
    """
    value = F.col("value")
    tab = F.instr(value, "\t")
    rest = F.substring(value, tab + 1, F.length(value))
    cnt = (
        F.when(tab == 0, F.raise_error(F.concat(F.lit("no tab in saved count line: "), value)))
        .when(~rest.rlike(ID_PATTERN),
              F.raise_error(F.concat(F.lit("bad count in saved count line: "), value)))
        .otherwise(rest.cast("bigint"))
    )
    key = F.substring_index(value, "\t", 1)
    if key_type != "string":
        key = key.cast(key_type)
    return spark.read.text(path).select(key.alias("key"), cnt.cast("bigint").alias("cnt"))


def pair_lines(df: DataFrame, key: str, value: str) -> DataFrame:
    """``(line)`` = key, one tab, value in decimal; no quoting or escaping."""
    return df.select(
        F.concat(F.col(key).cast("string"), F.lit("\t"), F.col(value).cast("string")).alias("line")
    )


def write_pairs(df: DataFrame, path: str, key: str, value: str, mode: str = DEFAULT_MODE,
                sort_key: bool = True) -> None:
    """Write ``key<TAB>value`` lines; each file is ordered by key when ``sort_key``."""
    out = df.sortWithinPartitions(key) if sort_key else df
    pair_lines(out, key, value).write.mode(mode).text(path)


def write_keys(df: DataFrame, path: str, key: str, mode: str = DEFAULT_MODE) -> None:
    """Write one key per line, each file ordered by the key's own type (numbers by value)."""
    df.select(key).sortWithinPartitions(key).select(
        F.col(key).cast("string").alias("line")
    ).write.mode(mode).text(path)


def write_single_sorted(df: DataFrame, path: str, order_by: list, line: Column,
                        mode: str = DEFAULT_MODE) -> None:
    """Write a ranked result as exactly one file whose lines follow ``order_by``.

    One task sorts and writes all rows, spilling to disk as needed.
    """
    (df.repartition(1).sortWithinPartitions(*order_by)
       .select(line.alias("line")).write.mode(mode).text(path))


def write_range_sorted(df: DataFrame, path: str, order_by: list, line: Column, files: int,
                       mode: str = DEFAULT_MODE) -> None:
    """As :func:`write_single_sorted`, but in up to ``files`` files whose names follow the order."""
    (df.repartitionByRange(files, *order_by).sortWithinPartitions(*order_by)
       .select(line.alias("line")).write.mode(mode).text(path))


def write_overwrite(df: DataFrame, path: str, key: str, value: str) -> None:
    """Write ``key<TAB>value`` lines, replacing whatever the output folder held.

    Spark clears the folder first and then commits the new files, so readers
    may meet it empty, and a failed write leaves it without the earlier result.
    """
    write_pairs(df, path, key, value, mode="overwrite")


def write_quarantine(rejects: DataFrame, path: str, mode: str = DEFAULT_MODE) -> None:
    """Write rejected input rows (``line_id, line, reason``) as a Parquet table."""
    rejects.write.mode(mode).parquet(path)


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(pos, line)``: lines of a file or folder with their 0-based position.

    Position follows file name, then byte offset of the split, then order
    within the split, so one file's lines are numbered in file order.
    """
    raw = spark.read.text(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_seq"),
    )
    ranked = ordinal_rank(raw, ["_file", "_start", "_seq"], rank_col="pos")
    return ranked.select("pos", "line")
