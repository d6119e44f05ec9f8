"""Near-duplicates by SimHash fingerprints and BK-trees.

A document's fingerprint has one bit per position of a 64-bit hash, set when
more than half of its shingles' hashes have it set.  Fingerprints that differ in
at most ``MAX_BITS`` bits are linked, and linked documents form components.

A BK-tree finds the links: a child hangs on the edge numbered with its Hamming
distance to the parent, so a search within radius r follows only the edges from
d - r to d + r.  At radius 4 of 64 bits a single tree over a whole corpus would
still visit most of its nodes, and could not be broadcast.  The trees are
therefore sharded: a fingerprint is cut into six blocks, and two fingerprints
within 4 bits agree on at least two of them.  Each pair of blocks and their value
is one shard, held by one task, so every link falls into some shard and no tree
grows with the corpus as a whole.

Exact copies share one fingerprint, which enters the trees once.  A shard reports
which fingerprints belong together, one row each, and not their pairs.

Defined cases: a text without words has fingerprint zero, linked like any other;
with fewer words than a shingle, all its words form one.  Repeated rows fall into
one component.  Rows without an id get a fingerprint and the component of the
documents they resemble; a component of such rows only has a null id.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagloom.llm.columns import release_memory, row_key, unused_name
from tagloom.plans.broadcast import join_small
from tagloom.plans.components import components
from tagloom.plans.materialize import materialize

SHINGLE = 4
MAX_BITS = 4
SEED = 42
# Bits of the blocks: MAX_BITS changed bits leave at least two of the six untouched.
BLOCKS = ((0, 11), (11, 11), (22, 11), (33, 11), (44, 10), (54, 10))

GROUPED = T.StructType([T.StructField("member", T.LongType()), T.StructField("link", T.StringType())])


def fingerprint(text: bytes, size: int = SHINGLE) -> int:
    """The fingerprint of a text in UTF-8."""
    words = text.lower().split()  # of bytes: ASCII letters and white space only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    size = min(size, len(words))
    starts = np.concatenate(([0], ends[:-1] + 1))[:len(words) - size + 1].tolist()
    hash_one = xxhash.xxh64_intdigest
    hashes = np.fromiter((hash_one(joined[a:b], SEED) for a, b in zip(
        starts, ends[size - 1:].tolist(), strict=True)), np.uint64, len(starts))
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        block = hashes[at:at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


@F.arrow_udf(T.LongType())
def fingerprints(text: pa.Array) -> pa.Array:
    release_memory()
    found = np.fromiter((fingerprint(v.as_py() or b"") for v in text.cast(pa.binary())),
                        np.uint64, len(text))
    return pa.array(found.view(np.int64))


class Tree:
    """A BK-tree of fingerprints that keeps track of which ones are linked."""

    def __init__(self, radius: int) -> None:
        self.radius = radius
        self.children: dict[int, dict[int, int]] = {}  # node -> {distance: child}
        self.leader: dict[int, int] = {}
        self.root: int | None = None

    def find(self, node: int) -> int:
        leader = self.leader
        while leader[node] != node:
            leader[node] = node = leader[leader[node]]
        return node

    def add(self, value: int) -> None:
        """Insert ``value`` and link it to every node within the radius."""
        self.leader[value] = value
        self.children[value] = {}
        if self.root is None:
            self.root = value
            return
        node: int | None = self.root
        while node is not None:  # its place in the tree
            parent, edge = node, (value ^ node).bit_count()
            node = self.children[parent].get(edge)
        waiting = [self.root]
        while waiting:
            node = waiting.pop()
            distance = (value ^ node).bit_count()
            if distance <= self.radius:
                self.leader[self.find(node)] = self.find(value)
            low, high = distance - self.radius, distance + self.radius
            waiting += [c for d, c in self.children[node].items() if low <= d <= high]
        self.children[parent][edge] = value


def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The linked fingerprints of every shard; rows arrive sorted by shard."""

    def linked(shard: int, tree: Tree) -> list[tuple[int, str]]:
        if len(tree.leader) < 2:
            return []
        groups: dict[int, list[int]] = {}
        for value in tree.leader:
            groups.setdefault(tree.find(value), []).append(value)
        return [(v, f"{shard}:{top}") for top, group in groups.items() if len(group) > 1 for v in group]

    shard, tree = None, Tree(MAX_BITS)
    for batch in batches:
        found: list[tuple[int, str]] = []
        shards = batch.column(0).to_pylist()
        values = batch.column(1).to_numpy().view(np.uint64).tolist()
        for key, value in zip(shards, values, strict=True):
            if key != shard:
                found += linked(shard, tree)
                shard, tree = key, Tree(MAX_BITS)
            tree.add(value)
        yield _grouped(found)
    yield _grouped(linked(shard, tree))


def _grouped(found: list[tuple[int, str]]) -> pa.RecordBatch:
    members = np.array([v for v, _ in found], np.uint64).view(np.int64)
    return pa.RecordBatch.from_arrays(
        [pa.array(members), pa.array([link for _, link in found], pa.string())], GROUPED.names)


def shards(distinct: DataFrame) -> DataFrame:
    """(shard, value): every fingerprint once for each pair of blocks."""
    value = F.col("value")
    keys = []
    for number, pair in enumerate(combinations(BLOCKS, 2)):
        key = F.lit(number).cast("long")
        for start, width in pair:
            block = F.shiftrightunsigned(value, start).bitwiseAND(F.lit((1 << width) - 1))
            key = F.shiftleft(key, width).bitwiseOR(block)
        keys.append(key)
    return distinct.select(F.explode(F.array(*keys)).alias("shard"), "value")


def linked_members(docs: DataFrame, member: Column) -> DataFrame:
    """``member``, ``fingerprint`` and ``component``, the smallest member reachable, of every row."""
    marked = materialize(docs.select(member.alias("member"), fingerprints("text").alias("value")), "fingerprints")
    distinct = materialize(marked.groupBy("value").agg(F.min("member").alias("first")),
                           "distinct-fingerprints")
    links = (shards(distinct).repartition("shard").sortWithinPartitions("shard")
             .mapInArrow(search_shards, GROUPED))
    labels = components(links)  # by fingerprint
    grouped = distinct.join(labels.withColumnRenamed("member", "value"), "value", "left").select(
        "value", "first", F.coalesce("label", "value").alias("label"))
    smallest = grouped.groupBy("label").agg(F.min("first").alias("component"))
    named = materialize(grouped.join(smallest, "label").select("value", "component"),
                        "fingerprint-components")
    return marked.join(named, "value").select("member", F.col("value").alias("fingerprint"), "component")


def near_groups(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``fingerprint`` (a long) and ``component_id`` of every document."""
    return linked_members(docs, F.col("doc_id")).toDF("doc_id", "fingerprint", "component_id")


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """One document of each component, the one with the smallest id, with all its columns.

    Of different texts with that id one stays, and so does one of rows that repeat id and text.
    Only the keys of dropped documents are joined to the texts, which are not shuffled while the
    keys are few enough to broadcast.
    """
    doc = unused_name(docs, "doc")
    key = row_key(F.col("doc_id"), F.col("text"))
    members = materialize(linked_members(docs, key), "near-copies")
    first = F.col("member") == F.col("component")
    gone = materialize(members.where(~first).select(F.col("member").alias(doc)).distinct(), "dropped-documents")
    repeated = materialize(members.where(first).groupBy(F.col("member").alias(doc)).count()
                           .where("count > 1").select(doc), "repeated-documents")
    kept = join_small(docs.withColumn(doc, key), gone, doc, "left_anti")
    if not repeated.isEmpty():
        again = join_small(kept, repeated, doc, "left_semi").dropDuplicates([doc])
        kept = join_small(kept, repeated, doc, "left_anti").unionByName(again)
    return kept.drop(doc)
