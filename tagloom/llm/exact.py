"""Exact duplicates by content-defined chunks.

Each text is cut where a rolling hash of its last 32 bytes meets a condition,
so equal passages are cut alike wherever they stand.  A chunk gets a 16-byte
identifier and a SHA-256 digest.  Chunks are de-duplicated by identifier, and
an identifier is verified when all its chunks have one digest.  A text is then
its recipe: the ordered list of chunk identifiers.  Two texts are equal if and
only if their recipes are; grouping moves about 16 bytes per 4 KB of text, and
the documents themselves stay where they are.

Should an identifier ever stand for two digests, all recipes are built again
under another hash seed.

Defined cases: a null text counts as empty, and all empty texts are equal.  Rows
that share an id are rows like any others.  Among equal texts the largest id
stays, and null is smaller than any id; rows that repeat the row that stays, id
included, are marked as kept too.  Extra columns are ignored.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagloom.plans.materialize import materialize

MIN_CHUNK = 1024
MAX_CHUNK = 16384
MASK = np.uint32(0xFFF << 20)  # a cut every 4 KB on average
# One random number per byte value, from a fixed rule.
GEAR = np.array([xxhash.xxh32_intdigest(bytes([b])) for b in range(256)], np.uint32)

RECIPE = T.StructType([
    T.StructField("sha256", T.StringType()),
    T.StructField("chunks", T.ArrayType(T.StructType([
        T.StructField("id", T.BinaryType()),
        T.StructField("digest", T.BinaryType()),
    ]))),
])


def cuts(data: bytes) -> list[int]:
    """The end of every chunk."""
    if len(data) <= MIN_CHUNK:
        return [len(data)]
    rolling = GEAR[np.frombuffer(data, np.uint8)]
    span = 1
    while span < 32:  # hash of the last 2n bytes from two hashes of n bytes
        older = rolling[:-span] << np.uint32(span)
        rolling = rolling.copy()
        rolling[span:] += older
        span *= 2
    ends, start = [], 0
    for at in np.flatnonzero((rolling & MASK) == 0) + 1:
        while at - start > MAX_CHUNK:
            start += MAX_CHUNK
            ends.append(start)
        if at - start >= MIN_CHUNK:
            start = int(at)
            ends.append(start)
    while len(data) - start > MAX_CHUNK:
        start += MAX_CHUNK
        ends.append(start)
    return ends if ends and ends[-1] == len(data) else [*ends, len(data)]


def recipes(seed: int):
    @F.arrow_udf(RECIPE)
    def build(text: pa.Array) -> pa.Array:
        sums, chunks = [], []
        for value in text.cast(pa.binary()):
            data = value.as_py() or b""
            ends = cuts(data)
            parts = [data[a:b] for a, b in zip([0, *ends], ends, strict=False)]
            sums.append(hashlib.sha256(data).hexdigest())
            chunks.append([{"id": xxhash.xxh3_128_digest(p, seed), "digest": hashlib.sha256(p).digest()}
                           for p in parts])
        kind = pa.list_(pa.struct([("id", pa.binary()), ("digest", pa.binary())]))
        return pa.StructArray.from_arrays([pa.array(sums, pa.string()), pa.array(chunks, kind)],
                                          RECIPE.names)

    return build


def all_verified(built: DataFrame) -> bool:
    """Whether every chunk identifier stands for one digest."""
    chunks = built.select(F.explode("chunks").alias("c")).select("c.id", "c.digest")
    clashes = (chunks.groupBy("id").agg(F.min("digest").alias("low"), F.max("digest").alias("high"))
               .where("low <> high"))
    return clashes.isEmpty()


def copies(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``keep_id`` (of the row that stays), ``group_size``, ``kept`` and
    ``text_sha256`` for every row."""
    seed, verified = 0, False
    while not verified:
        built = materialize(
            docs.select("doc_id", recipes(seed)("text").alias("r")).select("doc_id", "r.*"), "recipes")
        verified = all_verified(built)
        seed += 1
    listed = built.select("doc_id", "sha256", F.col("chunks.id").alias("recipe"))
    groups = materialize(
        listed.groupBy("recipe").agg(F.max("doc_id").alias("keep_id"),
                                     F.count(F.lit(1)).alias("group_size")), "recipe-groups")
    return listed.join(groups, "recipe").select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("sha256").alias("text_sha256"))
