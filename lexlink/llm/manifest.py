"""A Merkle manifest of a table: one digest for all rows, and a proof for each of them.

The digests of rows are the leaves of a tree. Leaves of one part of the table stand
in order of their key; every ``fan_out`` consecutive nodes have the digest of their
concatenated digests as parent, up to the part's subroot, and the subroots are put
together likewise to the root.

A parent keeps a copy of its hash state before each child. To see which root a changed
row would give, its parent's hashing resumes at the state before it, takes the new
digest and the siblings to its right, and so on upwards; nothing to its left is read
again.

The tree is cut into pages of a bounded number of consecutive nodes, each handled by
one task. The tops of the pages are the nodes of the next, far smaller tier.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexlink.llm.rows import read_table
from lexlink.operators.ranking import ordinal_rank
from lexlink.runtime import broadcast_if_small, scratch_folder

FAN_OUT = 2
# Nodes of a page at most; with a fan-out of 2 these are 12 levels.
PAGE_NODES = 4_096

_NODE = "part string, at long, size long, digest string"
_STEPS = "array<struct<before: string, after: string>>"


def row_digest(*values: Column) -> Column:
    """SHA-256 of the values, each as ``-`` if NULL or else as its length in bytes, ``:`` and its text."""
    texts = [v.cast("string") for v in values]
    marked = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*marked).cast("binary"), 256)


class Page:
    """Consecutive nodes of one level and their ancestors, ``height`` levels up."""

    def __init__(self, nodes: list[bytes], height: int, fan_out: int):
        self.fan_out, self.levels, self.states = fan_out, [nodes], []
        for _ in range(height):
            below, parents, states = self.levels[-1], [], []
            for first in range(0, len(below), fan_out):
                state = sha256()
                for child in below[first:first + fan_out]:
                    states.append(state.copy())
                    state.update(child)
                parents.append(state.hexdigest().encode())
            self.levels.append(parents)
            self.states.append(states)

    def fold(self, place: int, digest: bytes) -> bytes:
        """The digest at the top if the node at ``place`` had this digest."""
        for level, states in zip(self.levels, self.states):
            state = states[place].copy()
            state.update(digest)
            parent = place // self.fan_out
            for right in level[place + 1:(parent + 1) * self.fan_out]:
                state.update(right)
            digest, place = state.hexdigest().encode(), parent
        return digest

    def siblings(self, place: int) -> list[tuple[bytes, bytes]]:
        """The digests left and right of the node and of its ancestors, from below."""
        found = []
        for level in self.levels[:-1]:
            first = place // self.fan_out * self.fan_out
            found.append((b"".join(level[first:place]), b"".join(level[place + 1:first + self.fan_out])))
            place //= self.fan_out
        return found


def _shape(fan_out: int) -> tuple[int, Callable[[pa.Table], tuple[pa.Table, Page]]]:
    """Nodes of a full page, and a function that builds the page of a group of nodes."""
    full, levels = fan_out, 1
    while full * fan_out <= PAGE_NODES:
        full, levels = full * fan_out, levels + 1

    def build(nodes: pa.Table) -> tuple[pa.Table, Page]:
        nodes = nodes.sort_by("at").combine_chunks()
        height, size = 0, nodes["size"][0].as_py()
        while height < levels and fan_out ** height < size:
            height += 1
        return nodes, Page(nodes["digest"].cast(pa.binary()).to_pylist(), height, fan_out)

    return full, build


def _page_tops(nodes: DataFrame, fan_out: int) -> DataFrame:
    """The nodes of the next tier: one for each page of ``nodes(part, at, size, digest)``."""
    full, build = _shape(fan_out)

    def top(nodes: pa.Table) -> pa.Table:
        nodes, page = build(nodes)
        return pa.table({"part": nodes["part"][:1], "at": [nodes["at"][0].as_py() // full],
                         "size": [-(-nodes["size"][0].as_py() // full)], "digest": [page.levels[-1][0].decode()]})

    saved = scratch_folder(nodes.sparkSession, "manifest-tier")
    nodes.select("part", "at", "size", "digest").groupBy("part", F.expr(f"at div {full}")).applyInArrow(
        top, _NODE).write.parquet(saved)
    return nodes.sparkSession.read.parquet(saved)


def _ways_up(nodes: DataFrame, fan_out: int) -> DataFrame:
    """``part, at, steps, top`` for each node: the siblings on its way up, and the digest at its end."""
    if (nodes.agg(F.max("size")).first()[0] or 0) <= 1:
        return nodes.select("part", "at", F.array().cast(_STEPS).alias("steps"), F.col("digest").alias("top"))
    full, build = _shape(fan_out)

    def extend(nodes: pa.Table, above: pa.Table) -> pa.Table:
        nodes, page = build(nodes)
        further = above["steps"][0].as_py()
        steps = [[{"before": a.decode(), "after": b.decode()} for a, b in page.siblings(i)] + further
                 for i in range(len(nodes))]
        return pa.table({"part": nodes["part"], "at": nodes["at"],
                         "steps": pa.array(steps, pa.list_(pa.struct({"before": pa.string(), "after": pa.string()}))),
                         "top": [above["top"][0].as_py()] * len(nodes)})

    above = _ways_up(_page_tops(nodes, fan_out), fan_out)
    return nodes.groupBy("part", F.expr(f"at div {full}")).cogroup(above.groupBy("part", "at")).applyInArrow(
        extend, f"part string, at long, steps {_STEPS}, top string")


def merkle_manifest(docs: DataFrame, leaf: Column, seen: Column | None = None, part: str = "lang",
                    key: str = "doc_id", fan_out: int = FAN_OUT) -> DataFrame:
    """One row for each row of ``docs``, with its place in the Merkle tree of all rows.

    ``key``; ``leaf``, the row's digest; ``subroot`` of its part and ``root``;
    ``proof_sha256``, a digest of all siblings on the way from the leaf to the root;
    ``folded_root``, the root that results if the row's digest were ``seen`` (where
    that is NULL or not given: ``leaf``); and ``verified``, whether it is the root.

    Parts are ordered by their name, NULL first as a part of its own, and leaves by
    key, then digest; so repeated keys and repeated rows have their places too. An
    empty table gives an empty result. Other columns of ``docs`` play no role.
    """
    spark = docs.sparkSession
    saved = scratch_folder(spark, "manifest-leaves")
    named = F.coalesce(F.concat(F.lit("="), F.col(part).cast("string")), F.lit(""))
    docs.select(named.alias("part"), F.col(key).alias("key"), leaf.alias("digest"),
                (F.lit(None).cast("string") if seen is None else seen).alias("seen")).write.parquet(saved)
    leaves = ordinal_rank(spark.read.parquet(saved), ["part", "key", "digest"], "place")
    parts = leaves.groupBy("part").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("size"))
    nodes = leaves.join(broadcast_if_small(parts), "part").select(
        "part", (F.col("place") - F.col("first")).alias("at"), "size", "digest", "key", "seen")

    pages = _ways_up(_page_tops(nodes, fan_out), fan_out)
    subroots = pages.where("at = 0").select(F.lit("").alias("part"), F.col("part").alias("name"), F.col("top").alias("digest"))
    placed = ordinal_rank(subroots, ["name"], "at").withColumn("size", F.lit(parts.count()))
    roots = _ways_up(placed.select("part", "at", "size", "digest"), fan_out)
    above_parts = placed.select("name", "at").join(roots, "at").select(
        "name", F.col("steps").alias("further"), F.col("top").alias("root"))
    above = pages.join(broadcast_if_small(above_parts), F.col("part") == F.col("name")).select(
        "part", "at", F.concat("steps", "further").alias("steps"), F.col("top").alias("subroot"), "root")

    full, build = _shape(fan_out)

    def prove(nodes: pa.Table, above: pa.Table) -> pa.Table:
        nodes, page = build(nodes)
        steps = [(s["before"].encode(), s["after"].encode()) for s in above["steps"][0].as_py()]
        further = b"".join(before + after for before, after in steps)
        resumed = [(sha256(before), after) for before, after in steps]
        proofs, folded = [], []
        for place, digest in enumerate(nodes["seen"].fill_null("").to_pylist()):
            digest = page.fold(place, digest.encode() or page.levels[0][place])
            for kept, after in resumed:
                state = kept.copy()
                state.update(digest)
                state.update(after)
                digest = state.hexdigest().encode()
            folded.append(digest.decode())
            proofs.append(sha256(b"".join(a + b for a, b in page.siblings(place)) + further).hexdigest())
        return pa.table({"key": nodes["key"], "leaf": nodes["digest"],
                         **{name: [above[name][0].as_py()] * len(nodes) for name in ("subroot", "root")},
                         "proof_sha256": proofs, "folded_root": folded})

    key_type = nodes.schema["key"].dataType.simpleString()
    proved = nodes.groupBy("part", F.expr(f"at div {full}")).cogroup(above.groupBy("part", "at")).applyInArrow(
        prove, f"key {key_type}, leaf string, subroot string, root string, proof_sha256 string, folded_root string")
    return proved.withColumnRenamed("key", key).withColumn("verified", F.col("folded_root") == F.col("root"))


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest of all documents, checked against rows of which every seventh was tampered with.

    Tampering adds one to ``n_chars`` where the id's checksum is divisible by seven.
    """
    docs = read_table(spark, folder, "documents")
    values = {c: F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")}
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    changed = values | {"n_chars": F.col("n_chars") + 1}
    return merkle_manifest(docs, row_digest(*values.values()), F.when(tampered, row_digest(*changed.values())))
