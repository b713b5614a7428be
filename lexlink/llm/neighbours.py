"""Approximate nearest neighbours by an inverted file and an adaptive scan of dimensions.

*Index.* Centroids are fitted on a bounded sample; every vector goes to the list
of its nearest centroid. A query probes the lists of its nearest centroids. How many
it takes for the wanted recall is measured on queries from the sample.

*Scan.* Vectors are turned by one random rotation, which spreads the distance
evenly over the dimensions. Within a list the squared distance is summed block
by block of dimensions. After each block a test compares the partial sum, scaled
to all dimensions, with the distance of the worst neighbour kept so far, and
abandons candidates that are almost surely farther. Only the others get their
exact distance, from the original vectors in double precision. A first scan of each
query's nearest lists finds a distance to start from, and a query keeps its worst
distance from list to list.

Lists are dealt into parts of even size, long ones into several. A task scans one part
for one group of queries, so it holds a bounded number of both.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexlink.llm.rows import read_table
from lexlink.runtime import cut_lineage, scratch_folder

NEIGHBOURS = 10
SAMPLE_ROWS = 20_000
MOST_LISTS = 4_096
# Recall of the lists that queries probe, as measured on the sample, and the queries it is measured on.
RECALL, TRIED = 0.97, 400
BLOCK = 16
# Larger values abandon fewer candidates: the allowed error in standard deviations.
CAUTION = 2.1
PART_ROWS, PART_QUERIES = 8_192, 8_192
# Vectors compared with all centroids at once, and pairs of vectors scanned at once.
_ROWS, _PAIRS = 1_000, 250_000
# Copies of queries sent on at once.
_COPIES = 20_000
SEED = 11


def _matrix(vectors: pa.Array | pa.ChunkedArray, size: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The usable vectors as rows of a double matrix, and their places."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    size = size or int(np.bincount(lengths).argmax() if len(lengths) else 0)
    at = np.flatnonzero((lengths == size) & (lengths > 0))
    values = vectors.take(pa.array(at)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    rows = values.reshape(len(at), size) if len(at) else np.empty((0, size))
    good = np.isfinite(rows).all(axis=1) & rows.any(axis=1)
    return rows[good], at[good]


def _nearest_centroids(rows: np.ndarray, centroids: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For some rows at a time, the place of the first and the rows' distances to all centroids."""
    norms = (centroids * centroids).sum(1)
    for start in range(0, len(rows), _ROWS):
        yield start, norms - 2 * rows[start:start + _ROWS] @ centroids.T


def _fit_centroids(rows: np.ndarray, lists: int, rounds: int = 12) -> np.ndarray:
    random = np.random.default_rng(SEED)
    rows = np.unique(rows, axis=0)
    centroids = rows[random.permutation(len(rows))[:lists]]
    for _ in range(rounds):
        nearest = np.concatenate([d.argmin(1) for _, d in _nearest_centroids(rows, centroids)])
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, rows)
        sizes = np.bincount(nearest, minlength=len(centroids))
        centroids = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centroids)
    return centroids


def lists_to_probe(rows: np.ndarray, centroids: np.ndarray, neighbours: int, recall: float = RECALL) -> int:
    """How many of the nearest lists hold this part of the true neighbours among ``rows``.

    In the whole table neighbours are nearer than among a few of its rows, so its recall is higher.
    """
    rows = np.unique(rows, axis=0)
    if len(rows) < 2:
        return 1
    own = np.concatenate([d.argmin(1) for _, d in _nearest_centroids(rows, centroids)])
    tried = np.random.default_rng(SEED).permutation(len(rows))[:TRIED]
    squares, needed = (rows * rows).sum(1), []
    for start in range(0, len(tried), 50):
        some = tried[start:start + 50]
        distances = squares - 2 * rows[some] @ rows.T
        distances[np.arange(len(some)), some] = np.inf
        count = min(neighbours, len(rows) - 1)
        near = np.argpartition(distances, count - 1, axis=1)[:, :count]
        order = next(_nearest_centroids(rows[some], centroids))[1].argsort(1).argsort(1)
        needed.append(np.take_along_axis(order, own[near], axis=1).ravel() + 1)
    return int(np.ceil(np.quantile(np.concatenate(needed), recall)))


def _assign(centroids: np.ndarray):
    """A function from ``(id, vector)`` rows to the same rows with their nearest list."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, at = _matrix(batch["vector"], centroids.shape[1])
            lists = [d.argmin(1) for _, d in _nearest_centroids(rows, centroids)] or [np.empty(0, np.int64)]
            yield pa.record_batch({"id": batch["id"].take(pa.array(at)), "vector": batch["vector"].take(pa.array(at)),
                                   "list": pa.array(np.concatenate(lists), pa.int64())})

    return assign


def _probe(centroids: np.ndarray, probes: int, held: np.ndarray, wanted: int, first: np.ndarray, parts: np.ndarray):
    """A function from queries to one row for each part of the index in which they probe lists.

    These are the ``probes`` nearest lists, and further ones until they hold ``wanted``
    ids by ``held``, the number of ids of each list. List ``i`` lies in ``parts[i]`` parts
    from ``first[i]`` on.
    """

    def copies(batch: pa.RecordBatch, found: list[tuple[int, int, np.ndarray]]) -> pa.RecordBatch:
        places = pa.array([f[0] for f in found], pa.int64())
        return pa.record_batch({
            **{name: batch[name].take(places) for name in ("id", "vector", "worst")},
            "part": pa.array([f[1] for f in found], pa.int64()), "lists": pa.array([f[2] for f in found], pa.list_(pa.int64()))})

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, at = _matrix(batch["vector"], centroids.shape[1])
            found: list[tuple[int, int, np.ndarray]] = []
            for start, distances in _nearest_centroids(rows, centroids):
                for row, order in enumerate(distances.argsort(1), start):
                    enough = int(np.searchsorted(held[order].cumsum(), wanted)) + 1
                    lists = order[:max(probes, enough)]
                    lists = lists[parts[lists] > 0]
                    lists = lists[first[lists].argsort(kind="stable")]
                    cuts = np.flatnonzero(np.diff(first[lists])) + 1
                    for some in np.split(lists, cuts) if len(lists) else ():
                        # Lists that share a part lie in it alone; a long list has several parts.
                        found += [(at[row], first[some[0]] + i, some) for i in range(parts[some[0]])]
                    if len(found) >= _COPIES:
                        yield copies(batch, found)
                        found = []
            yield copies(batch, found)

    return probe


def scan_list(queries: np.ndarray, rotated: np.ndarray, worst: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Pairs of places of a query and a row that may be nearer than the query's ``worst`` squared distance.

    The third value is the number of components that were read.
    """
    size = rotated.shape[1]
    # Equal vectors differ by the rounding of their rotation, which grows with their length.
    rounding = 1e-12 * (queries * queries).sum(1)
    at = np.arange(len(queries)).repeat(len(rotated))
    row, partial, read = np.tile(np.arange(len(rotated)), len(queries)), np.zeros(len(at)), 0
    for start in range(0, size, BLOCK):
        part = slice(start, min(start + BLOCK, size))
        partial += ((rotated[row, part] - queries[at, part]) ** 2).sum(1)
        read += len(at) * (part.stop - start)
        scale = part.stop / size * (1 + CAUTION / part.stop ** 0.5) ** 2 if part.stop < size else 1
        keep = partial <= worst[at] * (scale * (1 + 1e-9)) + rounding[at]
        at, row, partial = at[keep], row[keep], partial[keep]
    return at, row, read


class Nearest:
    """The nearest ids found so far for each query of a group."""

    def __init__(self, queries: np.ndarray, worst: np.ndarray, neighbours: int):
        self.queries, self.worst, self.neighbours = queries, worst.copy(), neighbours
        self.ids = [np.empty(0, np.int64) for _ in queries]
        self.squares = [np.empty(0) for _ in queries]

    def add(self, query: int, ids: np.ndarray, squares: np.ndarray) -> None:
        """Takes in rows; of those that repeat an id only the nearest counts."""
        ids, squares = np.concatenate([self.ids[query], ids]), np.concatenate([self.squares[query], squares])
        order = np.lexsort((ids, squares))
        ids, squares = ids[order], squares[order]
        once = np.sort(np.unique(ids, return_index=True)[1])[:self.neighbours]
        self.ids[query], self.squares[query] = ids[once], squares[once]
        if len(once) == self.neighbours:
            self.worst[query] = min(self.worst[query], self.squares[query][-1])


def _search(rotation: np.ndarray, neighbours: int):
    """The nearest rows of one part of the index to each query of one group."""

    def search(rows: pa.Table, queries: pa.Table) -> pa.Table:
        found = Nearest(np.empty(0, np.int64), np.empty(0), neighbours)
        if len(rows) and len(queries):
            originals, at = _matrix(rows["vector"], len(rotation))
            ids, lists = rows["id"].to_numpy()[at], rows["list"].to_numpy()[at]
            points, at = _matrix(queries["vector"], len(rotation))
            found = Nearest(queries["id"].to_numpy()[at], queries["worst"].to_numpy()[at], neighbours)
            probed = queries["lists"].combine_chunks().take(pa.array(at))
            query_of, wanted = probed.value_parent_indices().to_numpy(), probed.flatten().to_numpy()
            rotated, turned = originals @ rotation, points @ rotation
            for number in np.unique(lists):
                members, seeking = np.flatnonzero(lists == number), query_of[wanted == number]
                step = max(1, _PAIRS // len(members))
                for start in range(0, len(seeking), step):
                    some = seeking[start:start + step]
                    query, row, _ = scan_list(turned[some], rotated[members], found.worst[some])
                    query, row = some[query], members[row]
                    other = ids[row] != found.queries[query]
                    query, row = query[other], row[other]
                    squares = ((originals[row] - points[query]) ** 2).sum(1)
                    cuts = np.flatnonzero(np.diff(query)) + 1
                    for near in np.split(np.arange(len(query)), cuts) if len(query) else ():
                        found.add(query[near[0]], ids[row[near]], squares[near])
        sizes = [len(x) for x in found.ids]
        ids, squares = (np.concatenate(x) if x else np.empty(0) for x in (found.ids, found.squares))
        return pa.table({"query_id": pa.array(found.queries.repeat(sizes), pa.int64()),
                         "vec_id": pa.array(ids.astype(np.int64)), "score": pa.array(np.sqrt(squares))})

    return search


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, neighbours: int = NEIGHBOURS,
                       recall: float = RECALL) -> DataFrame:
    """The nearest rows of ``vectors(id, vector)`` to each row of ``queries(id, vector)``.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the
    Euclidean distance; equal distances rank the smaller id first. A query is
    no neighbour of a row with its own id. Ids are longs; rows without an id,
    with a vector that is NULL, zero or of another length than most, or with a
    component that is NULL or not finite take no part. Rows that repeat an id
    and its vector count once. Too few rows give fewer neighbours, an empty
    table none.
    """
    spark = vectors.sparkSession
    rows, queries = (t.where("id is not null and vector is not null").select(
        F.col("id").cast("long").alias("id"), F.col("vector").cast("array<float>").alias("vector"))
        for t in (vectors, queries))
    rows, queries = rows.distinct(), queries.groupBy("id").agg(F.min("vector").alias("vector"))
    total = vectors.count()
    # The fit sees a bounded sample; the index holds every row.
    sample, _ = _matrix(rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).toArrow()["vector"])
    if not len(sample):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    # Rows that the centroids were fitted on lie nearer to them than others, so others measure the recall.
    measured = len(sample) // 4
    centroids = _fit_centroids(sample[measured:], min(MOST_LISTS, max(1, round(2 * total ** 0.5))))
    probes = lists_to_probe(sample[:measured], centroids, neighbours, recall)
    rotation = np.linalg.qr(np.random.default_rng(SEED).normal(size=(sample.shape[1],) * 2))[0]

    saved = scratch_folder(spark, "vector-lists")
    rows.mapInArrow(_assign(centroids), "id long, vector array<float>, list long").write.parquet(saved)
    indexed = spark.read.parquet(saved)
    # One row for each of MOST_LISTS lists at most. An id with several vectors counts in one list only.
    sizes, held = (np.zeros(len(centroids), np.int64) for _ in range(2))
    for row in indexed.groupBy("list").agg(F.count(F.lit(1)).alias("n")).collect():
        sizes[row.list] = row.n
    for row in indexed.groupBy("id").agg(F.min("list").alias("list")).groupBy("list").agg(
            F.count(F.lit(1)).alias("n")).collect():
        held[row.list] = row.n
    first, parts, part, room = np.zeros_like(sizes), -(-sizes // PART_ROWS), 0, 0
    for number in np.flatnonzero(sizes):
        if sizes[number] > room:
            part, room = part + 1, PART_ROWS
        first[number] = part
        room -= sizes[number]
        if parts[number] > 1:
            part, room = part + parts[number] - 1, 0
    places = F.broadcast(spark.createDataFrame(
        [(i, int(first[i]), int(parts[i])) for i in np.flatnonzero(sizes).tolist()], "list long, first long, parts long"))
    groups = max(1, -(-queries.count() // PART_QUERIES))
    dealt = indexed.join(places, "list").select(
        "list", "id", "vector", (F.col("first") + F.pmod(F.xxhash64("id"), F.col("parts"))).alias("part"),
        F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("query_group"))

    def scanned(queries: DataFrame, probes: int) -> DataFrame:
        probing = queries.mapInArrow(
            _probe(centroids, probes, held, neighbours + 1, first, parts),
            "id long, vector array<float>, worst double, part long, lists array<long>",
        ).withColumn("query_group", F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int"))
        return dealt.groupBy("part", "query_group").cogroup(probing.groupBy("part", "query_group")).applyInArrow(
            _search(rotation, neighbours), "query_id long, vec_id long, score double")

    endless = F.lit(float("inf"))
    start = scanned(queries.withColumn("worst", endless), 1).groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    near = Window.partitionBy("query_id").orderBy("score", "vec_id")
    start = start.withColumn("place", F.row_number().over(near)).where(F.col("place") == neighbours).select(
        F.col("query_id").alias("s_id"), (F.col("score") * F.col("score") * (1 + 1e-12)).alias("worst"))
    begun = cut_lineage(queries.join(start, F.col("id") == F.col("s_id"), "left").select(
        "id", "vector", F.coalesce("worst", endless).alias("worst")))
    best = scanned(begun, probes).groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    return best.select("query_id", F.row_number().over(near).alias("rank"), "vec_id", "score").where(
        F.col("rank") <= neighbours)


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings to every hundredth one."""
    vectors = read_table(spark, folder, "embeddings").select(
        F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest_neighbours(vectors, vectors.where("id % 100 = 0"))
