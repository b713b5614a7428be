"""Streaming jobs: term counts and in-degrees kept current as rows arrive.

Rows arrive as Parquet files in a folder. Each job is a stateful streaming
aggregation in update mode: Spark's state store keeps the running count per
key, and each micro-batch emits the keys it changed. ``foreachBatch`` appends
those rows to a table. Counts never fall, so a key's current value is its
largest saved one, and a batch that runs again after a failure changes nothing
by appending its rows once more.

The table is a row of folders, one for every ``BATCHES`` micro-batches. Each
starts with the whole table as it was, so a read covers two folders, not the
whole history. Progress (file offsets and state) lives in the checkpoint folder,
so a restarted job resumes where it stopped, and late rows count like any
other: there is no time window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lexlink.operators import graph as G
from lexlink.operators import ranking as R
from lexlink.operators import text as X
from lexlink.runtime import path_exists, scratch_folder
from lexlink.sources.tables import stop_list, table

TOP_N = 10

# Micro-batches of one folder of a result table.
BATCHES = 20

# Keeps running counts on the executors' disks; the default holds every key in memory.
_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# A stream ignores files that are this much older than its newest one; a week unless set.
_ANY_AGE = "36500d"

# Schemas of the result tables.
_COUNT_SCHEMA = "token string, cnt long"
_DEGREE_SCHEMA = "page long, cnt long"
_SEEN_SCHEMA = "link struct<src: long, dst: long>, cnt long"


def arriving_rows(spark: SparkSession, folder: str, name_glob: str, schema: StructType,
                  files_per_batch: int | None = None) -> DataFrame:
    """Streaming DataFrame over the Parquet files and tables in ``folder`` whose names match ``name_glob``."""
    reader = spark.readStream.schema(schema).option("maxFileAge", _ANY_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A stream reads no path that is a single file, but a pattern that matches one. A
    # pattern also covers a table that is a folder of files.
    plain = not set(name_glob) & set("*?[{")
    pattern = f"{name_glob[:-1]}[{name_glob[-1]}]" if plain else name_glob
    return reader.parquet(f"{folder}/{pattern}")


def _folders(spark: SparkSession, table_dir: str) -> list[str]:
    """The two newest folders of a result table; the older one is complete."""
    if not path_exists(spark, table_dir):
        return []
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_dir)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [f.getPath().getName() for f in fs.listStatus(hpath) if f.isDirectory()]
    numbers = sorted(int(n.removeprefix("part=")) for n in names if n.startswith("part="))
    return [f"{table_dir}/part={n}" for n in numbers[-2:]]


def _largest(rows: DataFrame) -> DataFrame:
    """Each key with its largest, and so its newest, ``cnt``."""
    key = rows.columns[0]
    return rows.groupBy(key).agg(F.max("cnt").alias("cnt"))


def current_counts(spark: SparkSession, table_dir: str, schema: str) -> DataFrame:
    """The table that :func:`save_counts` keeps in ``table_dir``; empty before its first batch."""
    folders = _folders(spark, table_dir)
    return _largest(spark.read.schema(schema).parquet(*folders)) if folders else \
        spark.createDataFrame([], schema)


def save_counts(changed: DataFrame, table_dir: str, batch_id: int) -> None:
    """Appends the ``(key, cnt)`` rows that micro-batch ``batch_id`` changed."""
    number, place = divmod(batch_id, BATCHES)
    if number and not place:
        before = changed.sparkSession.read.schema(changed.schema).parquet(f"{table_dir}/part={number - 1}")
        changed = _largest(before).unionByName(changed)
    changed.write.mode("append").parquet(f"{table_dir}/part={number}")


def _saved_lists(spark: SparkSession, root: str, delimiters: str | DataFrame,
                 stopwords: DataFrame) -> tuple[str, DataFrame]:
    """The delimiters and stop list of the first start, so that a restart counts by the same rules."""
    path, schema = f"{root}/lists", "delimiters string, token string"
    if not path_exists(spark, path) or spark.read.schema(schema).parquet(path).isEmpty():
        chars = delimiters if isinstance(delimiters, str) else X.delimiter_chars(delimiters)
        both = spark.createDataFrame([(chars, None)], schema).unionByName(
            stopwords.select("token"), allowMissingColumns=True)
        # One file, so that a failed start leaves both lists or none.
        both.repartition(1).write.mode("append").parquet(path)
    saved = spark.read.schema(schema).parquet(path)
    return (saved.where("delimiters is not null").first().delimiters,
            saved.where("token is not null").select("token"))


def _start(updates: DataFrame, write, checkpoint: str, every: str | None) -> StreamingQuery:
    """Start an update-mode query: on a processing-time trigger, or once over what has arrived."""
    writer = (
        updates.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
    # A query keeps the settings that its session has when it starts.
    conf, provider = updates.sparkSession.conf, "spark.sql.streaming.stateStore.providerClass"
    before = conf.get(provider)
    conf.set(provider, _STATE_STORE)
    try:
        return writer.start()
    finally:
        conf.set(provider, before)


def _saver(table_dir: str):
    """``foreachBatch`` function that keeps a result table."""
    return lambda changed, batch_id: save_counts(changed, table_dir, batch_id)


def _title_count_query(spark: SparkSession, folder: str, name_glob: str, delimiters,
                       stopwords: DataFrame, root: str, files_per_batch: int | None):
    schema = spark.read.parquet(f"{folder}/{name_glob}").schema
    lines = arriving_rows(spark, folder, name_glob, schema, files_per_batch)
    counts = X.count_tokens(X.title_terms(lines, *_saved_lists(spark, root, delimiters, stopwords)))
    return counts, _saver(f"{root}/counts")


def read_title_counts(spark: SparkSession, root: str) -> DataFrame:
    """Current term counts kept by a title-count stream under ``root``."""
    return current_counts(spark, f"{root}/counts", _COUNT_SCHEMA)


def start_title_count_stream(spark: SparkSession, folder: str, name_glob: str, delimiters,
                             stopwords: DataFrame, root: str, every: str = "1 minute",
                             files_per_batch: int | None = None) -> StreamingQuery:
    """Keep title term counts current, checking for new files ``every`` interval.

    Returns the running query; :func:`read_title_counts` reads the table.
    """
    counts, writer = _title_count_query(spark, folder, name_glob, delimiters, stopwords, root,
                                        files_per_batch)
    return _start(counts, writer, f"{root}/checkpoint", every)


def title_count_stream(spark: SparkSession, folder: str, name_glob: str, delimiters,
                       stopwords: DataFrame, root: str,
                       files_per_batch: int | None = None) -> DataFrame:
    """Process every title-line file that has arrived; return the current term counts.

    ``delimiters`` and ``stopwords`` are read when the job first starts; restarts use the same.
    """
    counts, writer = _title_count_query(spark, folder, name_glob, delimiters, stopwords, root,
                                        files_per_batch)
    _start(counts, writer, f"{root}/checkpoint", None).awaitTermination()
    return read_title_counts(spark, root)


def _degree_updates(spark: SparkSession, folder: str, name_glob: str, root: str,
                    files_per_batch: int | None, every: str | None = None):
    """Streaming in-degree aggregate, and the query quarantining rejected rows.

    Rejected rows stream to ``<root>/quarantine`` (a file sink, exactly once).
    """
    schema = spark.read.parquet(f"{folder}/{name_glob}").schema
    classified = G.classify_links(arriving_rows(spark, folder, name_glob, schema, files_per_batch))
    sink = (
        G.rejected(classified).writeStream.format("parquet")
        .option("path", f"{root}/quarantine")
        .option("checkpointLocation", f"{root}/quarantine_checkpoint")
    )
    sink = sink.trigger(processingTime=every) if every else sink.trigger(availableNow=True)
    return G.in_degree(G.accepted(classified)), sink.start()


def read_in_degrees(spark: SparkSession, root: str) -> DataFrame:
    """Current in-degree table kept by an in-degree stream under ``root``."""
    return current_counts(spark, f"{root}/degrees", _DEGREE_SCHEMA)


def start_in_degree_stream(spark: SparkSession, folder: str, name_glob: str, root: str,
                           every: str = "1 minute", files_per_batch: int | None = None):
    """Keep in-degrees current; returns the running (degree, quarantine) queries."""
    degrees, quarantine = _degree_updates(spark, folder, name_glob, root, files_per_batch, every)
    return _start(degrees, _saver(f"{root}/degrees"), f"{root}/checkpoint", every), quarantine


def in_degree_stream(spark: SparkSession, folder: str, name_glob: str, root: str,
                     files_per_batch: int | None = None) -> DataFrame:
    """Process every crawl file that has arrived; return the current in-degree table."""
    degrees, quarantine = _degree_updates(spark, folder, name_glob, root, files_per_batch)
    _start(degrees, _saver(f"{root}/degrees"), f"{root}/checkpoint", None).awaitTermination()
    quarantine.awaitTermination()
    return read_in_degrees(spark, root)


def _top_links_writer(root: str, n: int):
    """``foreachBatch`` function saving the batch's degrees and the new top ``n``.

    In-degrees never fall, so the new top-``n`` is the top-``n`` of the
    previous top-``n`` and the pages the batch changed: a page outside both
    stays below the previous top-``n``. Each batch saves its top-``n``.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        save_counts(batch, f"{root}/degrees", batch_id)
        known = current_counts(batch.sparkSession, f"{root}/top", _DEGREE_SCHEMA)
        save_counts(R.top_n(_largest(known.unionByName(batch)), n, "page"), f"{root}/top", batch_id)
        batch.unpersist()
    return write


def read_top_links(spark: SparkSession, root: str, n: int = TOP_N) -> DataFrame:
    """Current top ``n`` pages, least linked first, of a stream under ``root`` that keeps as many."""
    return R.top_n_ascending(current_counts(spark, f"{root}/top", _DEGREE_SCHEMA), n, "page")


def start_top_links_stream(spark: SparkSession, folder: str, name_glob: str, root: str,
                           n: int = TOP_N, every: str = "1 minute",
                           files_per_batch: int | None = None):
    """Keep the ``n`` most linked pages current; returns the running queries."""
    degrees, quarantine = _degree_updates(spark, folder, name_glob, root, files_per_batch, every)
    return _start(degrees, _top_links_writer(root, n), f"{root}/checkpoint", every), \
        quarantine


def top_links_stream(spark: SparkSession, folder: str, name_glob: str, root: str,
                     n: int = TOP_N, files_per_batch: int | None = None) -> DataFrame:
    """Process every crawl file that has arrived; return the top ``n``, least linked first."""
    degrees, quarantine = _degree_updates(spark, folder, name_glob, root, files_per_batch)
    _start(degrees, _top_links_writer(root, n), f"{root}/checkpoint",
           None).awaitTermination()
    quarantine.awaitTermination()
    return read_top_links(spark, root, n)


def _first_sightings(spark: SparkSession, folder: str, name_glob: str, root: str,
                     files_per_batch: int | None, every: str | None) -> StreamingQuery:
    """Starts the query that keeps the earliest time of every link.

    The table keeps a key's largest number, so times are saved with their sign turned.
    """
    schema = spark.read.parquet(f"{folder}/{name_glob}").schema
    rows = arriving_rows(spark, folder, name_glob, schema, files_per_batch)
    dated = G.parse_adjacency_int(rows, id_col="crawled_at")
    links = dated.select("src", F.explode("targets").alias("dst"), F.col("line_id").alias("at"))
    earliest = links.groupBy(F.struct("src", "dst").alias("link")).agg(F.max(-F.unix_micros("at")).alias("cnt"))
    return _start(earliest, _saver(f"{root}/links"), f"{root}/checkpoint", every)


def read_new_links(spark: SparkSession, root: str) -> DataFrame:
    """``(hour, new_links)``: how many links were first seen in each hour, by a stream under ``root``."""
    seen = current_counts(spark, f"{root}/links", _SEEN_SCHEMA)
    hour = F.date_trunc("hour", F.timestamp_micros(-F.col("cnt")))
    return seen.groupBy(hour.alias("hour")).agg(F.count(F.lit(1)).alias("new_links"))


def start_new_links_stream(spark: SparkSession, folder: str, name_glob: str, root: str, every: str = "1 minute",
                           files_per_batch: int | None = None) -> StreamingQuery:
    """Keep the hours of new links current; :func:`read_new_links` reads them."""
    return _first_sightings(spark, folder, name_glob, root, files_per_batch, every)


def new_links_stream(spark: SparkSession, folder: str, name_glob: str, root: str,
                     files_per_batch: int | None = None) -> DataFrame:
    """Process every crawl file that has arrived; return how many links were new in each hour.

    An earlier sighting that arrives late moves its link to the earlier hour.
    """
    _first_sightings(spark, folder, name_glob, root, files_per_batch, None).awaitTermination()
    return read_new_links(spark, root)


# ---------------------------------------------------------------- table folders

def title_count_stream_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Title term counts kept by the streaming job over the folder's ``title_lines`` file."""
    root = scratch_folder(spark, "title_count-stream")
    stop = stop_list(table(spark, folder, "stop_words"))
    return title_count_stream(spark, folder, "title_lines.parquet",
                              table(spark, folder, "delimiter_lines"), stop, root)


def in_degree_stream_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    root = scratch_folder(spark, "in_degree-stream")
    return in_degree_stream(spark, folder, "link_lines.parquet", root)


def top_popular_links_stream_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    root = scratch_folder(spark, "top_links-stream")
    return top_links_stream(spark, folder, "link_lines.parquet", root)


def new_links_stream_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    root = scratch_folder(spark, "new_links-stream")
    return new_links_stream(spark, folder, "link_lines.parquet", root)
