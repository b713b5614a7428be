"""Joins documents whose sets of word n-grams overlap, by a blocked sparse matrix product.

The incidence matrix has a row for each document and a column for each n-gram;
its product with itself holds the overlap of every pair. Most of the product is
never formed, and no linked pair is lost:

1. *Rows.* The matrix is cut into blocks of columns. A block counts, for each
   document, the n-grams that another document has too. A document with fewer
   shared n-grams than the least overlap of a link has no partner.
2. *Columns.* Documents with equal sets become one row. Of the others' n-grams,
   rarest first, a linked pair shares one within the first ``n - least + 1``.
   Rows that meet in such a column, directly or through others, form a cluster;
   no link leaves one.
3. *Overlaps.* Rows are ordered by cluster and size and cut into blocks of a
   bounded number of rows and n-grams. Each block is multiplied with itself,
   and with another one only by the rows that meet a row of similar size there
   in a rare column. A product is made in one task, column by column. It
   returns enough links to join what belongs together, not one for every pair
   of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from lexlink.llm.components import connected_components
from lexlink.llm.rows import read_table
from lexlink.llm.words import WordIds, spaced_words, utf8, word_grams
from lexlink.operators.ranking import running_total
from lexlink.runtime import broadcast_if_small, cut_lineage, scratch_folder

WORDS = 5
# Least similarity of a link, in percent: 100 * intersection >= PERCENT * union.
PERCENT = 75
# Most rows and about the most n-grams of a block of the product; a task multiplies two blocks at most.
BLOCK_ROWS, BLOCK_GRAMS = 512, 300_000
# Bytes of text whose n-grams fill a block of columns.
COLUMN_BLOCK_BYTES = 16 << 20
_COLUMNS = 2_048


def shingles(text: bytes, ids: WordIds, k: int = WORDS) -> np.ndarray:
    """The distinct ``k``-word n-grams of a text as sorted hashes; a shorter text is one n-gram."""
    words = spaced_words(text)
    return np.unique(word_grams(ids.of(words), min(k, len(words)))) if words else np.empty(0, np.uint64)


def _column_blocks(blocks: int):
    """Cuts the n-grams of documents into blocks of columns, one row for each block and slice of rows."""
    # Slices grow along with the number of blocks, so that a piece keeps a hundred n-grams or more.
    slice_grams = min(max(300_000, 150 * blocks), 4_000_000)

    def pack(key: int, ids: list[int | None], sets: list[np.ndarray]) -> pa.RecordBatch:
        sizes = np.array([len(s) for s in sets])
        grams = np.concatenate(sets)
        order = np.argsort(grams, kind="stable")
        grams, docs = grams[order], np.repeat(np.arange(len(sets), dtype=np.int32), sizes)[order]
        again = np.concatenate([[False], grams[1:] == grams[:-1]])
        repeated = again | np.concatenate([again[1:], [False]])
        # N-grams found twice in the slice are shared; one of them tells the other slices.
        counts = np.bincount(docs[repeated], minlength=len(sets))
        docs = np.where(repeated, -1, docs)[~again].astype(np.int32)
        grams = grams[~again]
        block = ((grams >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int64)
        edges = np.searchsorted(block, np.arange(blocks + 1))
        low = grams.astype(np.uint32)
        filled = [0, *(b for b in range(1, blocks) if edges[b] < edges[b + 1])]
        cut = [slice(edges[b], edges[b + 1]) for b in filled]
        once = [None] * (len(filled) - 1)  # what belongs to the documents goes with the first block
        return pa.record_batch({
            "block": pa.array(filled, pa.int32()),
            "slice": pa.array([key] * len(filled), pa.int64()),
            "grams": pa.array([low[c].tobytes() for c in cut], pa.binary()),
            "docs": pa.array([docs[c].tobytes() for c in cut], pa.binary()),
            "ids": pa.array([ids, *once], pa.list_(pa.int64())),
            "sizes": pa.array([sizes, *once], pa.list_(pa.int64())),
            "known": pa.array([counts, *once], pa.list_(pa.int64())),
        })

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordIds()
        for batch in batches:
            first, ids, sets, held = 0, [], [], 0
            for key, doc, text in zip(batch["key"].to_pylist(), batch["id"].to_pylist(), utf8(batch["text"]),
                                      strict=True):
                found = shingles(text, words)
                if not len(found):
                    continue
                first = first if sets else key
                ids.append(doc)
                sets.append(found)
                held += len(found)
                if held >= slice_grams:
                    yield pack(first, ids, sets)
                    ids, sets, held = [], [], 0
            if sets:
                yield pack(first, ids, sets)

    return cut


def _shared_in_block(block: pa.Table) -> pa.Table:
    """The document of each n-gram that occurs in another one too, within one block of columns."""
    grams = [np.frombuffer(g.as_py(), np.uint32) for g in block["grams"]]
    columns = np.concatenate(grams)
    order = np.argsort(columns, kind="stable")
    again = columns[order][1:] == columns[order][:-1]
    shared = np.zeros(len(columns), bool)
    shared[order[1:][again]] = shared[order[:-1][again]] = True
    found, at = [], 0
    for packed, own in zip(block["docs"], grams, strict=True):
        docs = np.frombuffer(packed.as_py(), np.int32)[shared[at:at + len(own)]]
        at += len(own)
        found.append(docs[docs >= 0].tobytes())
    return block.select(["slice", "ids", "sizes", "known"]).append_column("docs", pa.array(found, pa.binary()))


def _possible_in_slice(rows: pa.Table) -> pa.Table:
    """Ids of a slice's documents whose shared n-grams, summed over all blocks, allow a link."""
    own = next(i for i, sizes in enumerate(rows["sizes"]) if sizes.is_valid)
    sizes = rows["sizes"][own].values.to_numpy()
    found = np.frombuffer(b"".join(rows["docs"].to_pylist()), np.int32)
    shared = rows["known"][own].values.to_numpy() + np.bincount(found, minlength=len(sizes))
    return pa.table({"near_id": rows["ids"][own].values.filter(pa.array(100 * shared >= PERCENT * sizes))})


def _least_overlap(n: str) -> str:
    """The smallest overlap that a set of ``n`` n-grams has with a linked one."""
    return f"(({PERCENT}L * {n} + 99) div 100)"


def _with_possible_partner(docs: DataFrame) -> DataFrame:
    """Ids of the documents that share enough n-grams with others to have a link."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(size // COLUMN_BLOCK_BYTES, 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    documents = "ids array<long>, sizes array<long>, known array<long>"
    cut = docs.withColumn("key", F.monotonically_increasing_id()).mapInArrow(
        _column_blocks(blocks), f"block int, slice long, grams binary, docs binary, {documents}")
    shared = cut.repartition(blocks, "block").groupBy("block").applyInArrow(
        _shared_in_block, f"slice long, {documents}, docs binary")
    return shared.groupBy("slice").applyInArrow(_possible_in_slice, "near_id long").distinct()


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size and fingerprint of each document's set, and the set itself where it is wanted."""
    words = WordIds()
    for whole in batches:
        for start in range(0, len(whole), 1_000):
            batch = whole.slice(start, 1_000)
            sets = [shingles(text, words) for text in utf8(batch["text"])]
            wanted = batch["near"].to_pylist()
            yield pa.record_batch({
                "id": batch["id"], "n": pa.array([len(s) for s in sets], pa.int64()),
                "print": pa.array([xxhash.xxh3_128_digest(s.tobytes()) if w and len(s) else None
                                   for s, w in zip(sets, wanted, strict=True)], pa.binary()),
                "grams": pa.array([s.view(np.int64) if w and len(s) else None
                                   for s, w in zip(sets, wanted, strict=True)], pa.list_(pa.int64())),
            })


def _joining(links: np.ndarray, count: int) -> list[tuple[int, int]]:
    """Links that join all that a symmetric link matrix joins, at most one for each row."""
    kept, waiting = [], np.ones(count, bool)
    for first in range(count):
        reached = [first] if waiting[first] else []
        waiting[first] = False
        while reached:
            row = reached.pop()
            found = np.flatnonzero(links[row] & waiting)
            waiting[found] = False
            kept += [(row, int(other)) for other in found]
            reached += found.tolist()
    return kept


def _multiply(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> list[tuple[int, int]]:
    """Links of the rows ``left`` with the rows ``right``, from the product of their incidence matrices."""
    sizes = np.array([len(s) for s in sets])
    _, column, spread = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    shared = spread[column] > 1
    row, column = row[shared], (np.cumsum(spread > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    overlap = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, _COLUMNS):
        here = slice(*np.searchsorted(column, [start, start + _COLUMNS]))
        incidence = np.zeros((len(sets), _COLUMNS), np.float32)
        incidence[row[here], column[here] - start] = 1
        overlap += incidence[left] @ incidence[right].T
    common = overlap.astype(np.int64)
    links = np.zeros((len(sets), len(sets)), bool)
    links[np.ix_(left, right)] = 100 * common >= PERCENT * (sizes[left][:, None] + sizes[right][None, :] - common)
    return _joining(links | links.T, len(sets))


def _links_in_blocks(rows: pa.Table) -> pa.Table:
    """Links between the classes of two blocks, or within each cluster of one block."""
    rows = rows.sort_by("root").combine_chunks()
    classes, roots = rows["class"].to_numpy(), rows["root"].to_numpy()
    first, second = (rows["block"].to_numpy() == rows[side][0].as_py() for side in ("i", "j"))
    links: list[tuple[int, int]] = []
    for cut in np.split(np.arange(len(roots)), np.flatnonzero(np.diff(roots)) + 1):
        left, right = np.flatnonzero(first[cut]), np.flatnonzero(second[cut])
        if len(cut) > 1 and len(left) and len(right):
            sets = [x.values.to_numpy() for x in rows["grams"].slice(cut[0], len(cut))]
            links += [(classes[cut[a]], classes[cut[b]]) for a, b in _multiply(sets, left, right)]
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def _block_pairs(classes: DataFrame, met: DataFrame) -> DataFrame:
    """``class, root, block, i, j``: the products of blocks ``i`` and ``j`` that each class takes part in.

    ``met`` tells which classes meet in which rare column. Every two classes
    that meet in one and whose sizes allow a link take part in one product.
    """
    clusters = connected_components(met.select(F.col("class").alias("a"), F.col("least").alias("b")).distinct())
    # Near copies have similar sizes and often the same smallest n-gram, so this order keeps them together.
    rows = clusters.join(classes, F.col("node") == F.col("class")).select(
        "class", "root", "n", F.array_min("grams").alias("low"))
    least_weight = BLOCK_GRAMS // BLOCK_ROWS
    weight = F.greatest("n", F.lit(least_weight))
    placed = running_total(rows, ["root", "n", "low", "class"], weight, "total").select(
        "class", "root", "n", F.expr(f"total div {least_weight * BLOCK_ROWS}").alias("block"))
    in_block = Window.partitionBy("root", "block")
    placed = cut_lineage(placed.select("class", "root", "n", "block", F.struct(
        "block", F.min("n").over(in_block).alias("least"), F.max("n").over(in_block).alias("most")).alias("range")))

    cut = (placed.groupBy(F.col("root").alias("c_root")).agg(F.min("block").alias("first"), F.max("block").alias("last"))
           .where("first < last").select("c_root"))
    parted = placed.join(broadcast_if_small(cut), F.col("root") == F.col("c_root"), "left_semi")
    entries = parted.join(met.select("gram", F.col("class").alias("m_class")), F.col("class") == F.col("m_class"))
    reach = (entries.groupBy(F.col("gram").alias("r_gram")).agg(F.sort_array(F.collect_set("range")).alias("ranges"))
             .where("size(ranges) > 1"))
    # The columns of a large group reach the same blocks, so few different lists are left to expand.
    others = (entries.join(reach, F.col("gram") == F.col("r_gram")).select("class", "root", "n", "block", "ranges")
              .distinct().select("class", "root", "n", "block", F.explode("ranges").alias("other"))
              .where(f"block <> other.block and 100 * n >= {PERCENT} * other.least and 100 * other.most >= {PERCENT} * n")
              .select("class", "root", "block", F.least("block", "other.block").alias("i"),
                      F.greatest("block", "other.block").alias("j")).distinct())
    return placed.select("class", "root", "block", F.col("block").alias("i"), F.col("block").alias("j")).unionByName(others)


def _links(classes: DataFrame, met: DataFrame) -> DataFrame:
    """Links ``a, b`` that join all classes joined by links."""
    pairs = _block_pairs(classes, met).withColumnRenamed("class", "p_class")
    return (pairs.join(classes, F.col("p_class") == F.col("class")).select("i", "j", "block", "root", "class", "grams")
            .groupBy("i", "j").applyInArrow(_links_in_blocks, "a long, b long"))


def _rare_columns(classes: DataFrame) -> DataFrame:
    """``gram, class`` for the columns in which every linked pair meets at least once."""
    entries = classes.select("class", "n", F.explode("grams").alias("gram"))
    spread = (entries.groupBy("gram").agg(F.count(F.lit(1)).alias("classes")).where("classes > 1")
              .withColumnRenamed("gram", "s_gram"))
    shared = entries.join(spread, F.col("gram") == F.col("s_gram")).select("class", "n", "gram", "classes")
    by_class = Window.partitionBy("class")
    placed = shared.select(
        "gram", "class", "n", F.count(F.lit(1)).over(by_class).alias("shared"),
        F.row_number().over(by_class.orderBy("classes", "gram")).alias("place"))
    # The n - shared n-grams of no other class are the rarest and come first.
    return placed.where(f"n - shared + place <= n - {_least_overlap('n')} + 1").select("gram", "class")


def _meetings(columns: DataFrame) -> DataFrame:
    """``gram, class, least`` for columns with several classes; ``least`` is the smallest of them."""
    several = (columns.groupBy(F.col("gram").alias("s_gram"))
               .agg(F.min("class").alias("least"), F.max("class").alias("most")).where("least < most"))
    return columns.join(several, F.col("gram") == F.col("s_gram")).select("gram", "class", "least")


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs``.

    Two documents are linked if their sets of five-word n-grams have a Jaccard
    similarity of 0.75 or more; ``component_id`` is the smallest id reachable
    by links, the row's own included. NULL, empty and blank texts have no
    n-grams and no links. Ids are longs; a row without one is linked like
    others and gets the smallest id of its group, NULL if there is none. Rows
    that repeat an id are treated each for itself.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    saved = scratch_folder(spark, "ngram-sets")
    _with_possible_partner(texts).write.parquet(f"{saved}/near")
    near = broadcast_if_small(spark.read.parquet(f"{saved}/near"))
    (texts.join(near, F.col("id").eqNullSafe(F.col("near_id")), "left")
     .select("id", "text", (F.col("near_id").isNotNull() | F.col("id").isNull()).alias("near"))
     .mapInArrow(_profiles, "id long, n long, print binary, grams array<long>").write.parquet(f"{saved}/sets"))
    sets = spark.read.parquet(f"{saved}/sets")

    (sets.where("print is not null").groupBy("print")
     .agg(F.min("id").alias("least_id"), F.first("n").alias("n"), F.first("grams").alias("grams"))
     .withColumn("class", F.monotonically_increasing_id()).write.parquet(f"{saved}/classes"))
    classes = spark.read.parquet(f"{saved}/classes")
    _meetings(_rare_columns(classes)).write.parquet(f"{saved}/meetings")
    joined = connected_components(_links(classes, spark.read.parquet(f"{saved}/meetings")))

    rooted = classes.join(joined, F.col("class") == F.col("node"), "left").select(
        F.col("print").alias("c_print"), "least_id", F.coalesce("root", "class").alias("root"))
    least: Column = F.min("least_id").over(Window.partitionBy("root"))
    groups = cut_lineage(rooted.select("c_print", least.alias("component")))
    return sets.join(broadcast_if_small(groups), F.col("print") == F.col("c_print"), "left").select(
        F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))


def one_of_each_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near copies, the one with the smallest id.

    Documents without a link all stay, and so do documents without words. Of
    rows that repeat an id, one stays if they have words. Rows without an id go
    if their group has a document with one.
    """
    groups = cut_lineage(near_duplicate_groups(docs, doc_id, text))
    copies = groups.where("component_id is not null and not doc_id <=> component_id").select("doc_id").distinct()
    repeated = (groups.where("doc_id = component_id and n_shingles > 0").groupBy("doc_id").count().where("count > 1")
                .select("doc_id"))
    copies, repeated = (broadcast_if_small(t.withColumnRenamed("doc_id", "other_id")) for t in (copies, repeated))
    same = F.col(doc_id).cast("long").eqNullSafe(F.col("other_id"))
    kept = docs.join(copies, same, "left_anti")
    return kept.join(repeated, same, "left_anti").unionByName(
        kept.join(repeated, same, "left_semi").dropDuplicates([doc_id]))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))
