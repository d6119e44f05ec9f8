"""Removing lines that many documents share, such as menus, notices and slogans.

A line's key is the line without surrounding ASCII white space, A-Z in lower
case.  Keys found in at least ``min_docs`` documents lose their lines.

Most lines occur once, and their text never leaves the task that reads it:

1. Every task sends 8-byte hashes of its lines' keys to the owners of slices of
   two Bloom filters.  An owner notes hashes it sees for the first time in the
   first filter, and those it finds there already in the second.
2. The second filter, whose size is fixed by ``filter_bits``, is broadcast.  A
   second read of the texts picks out the lines it contains: the suspects.
3. Only the suspects are shuffled, as 16-byte digests, and counted exactly.
   The confirmed ones go back to their documents as line numbers.

A filter too small for its corpus costs time, never accuracy: more unrepeated
lines are suspected, and the exact count clears them.  At about 10 bits a key
the default serves 13 million different lines; give larger corpora more.

Defined cases: a null or empty text is one empty line, and empty keys are never
dropped.  Every row counts as a document, also a repeated one.  Rows without an
id are handled like others.  Extra columns are kept, whatever their names.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagloom.llm.columns import release_memory, row_key, unused_name
from tagloom.plans.broadcast import join_small
from tagloom.plans.materialize import materialize

FILTER_BITS = 1 << 27  # of each filter; 16 MB
SLICE_BITS = 1 << 20
PROBES = 5

PACKED = T.StructType([
    T.StructField("slice", T.LongType()),
    T.StructField("once", T.BinaryType()),
    T.StructField("again", T.BinaryType()),
])
SLICE = T.StructType([
    T.StructField("slice", T.LongType()),
    T.StructField("bits", T.BinaryType()),
])
SUSPECTS = T.ArrayType(T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("lines", T.ArrayType(T.IntegerType())),
]))
CLEANED = T.StructType([
    T.StructField("text", T.StringType()),
    T.StructField("n_lines", T.LongType()),
    T.StructField("n_dropped", T.LongType()),
])


def line_key(line: bytes) -> bytes:
    return line.strip().lower()  # of bytes: ASCII white space and ASCII letters only


def text_keys(text: bytes, min_key: int) -> list[bytes]:
    """The key of every line, those under ``min_key`` code points as ``b""``."""
    keys = [line_key(line) for line in text.split(b"\n")]
    if min_key > 1:
        keys = [k if len(k.decode("utf-8", "replace")) >= min_key else b"" for k in keys]
    return keys


def slots(hashes: np.ndarray) -> np.ndarray:
    """The ``PROBES`` bit numbers of each hash inside its slice."""
    step = (hashes >> np.uint64(20)) | np.uint64(1)
    probes = np.arange(PROBES, dtype=np.uint64)[:, None]
    return (hashes + probes * step) % np.uint64(SLICE_BITS)


def slice_of(hashes: np.ndarray, slices: int) -> np.ndarray:
    return (hashes >> np.uint64(40)) % np.uint64(slices)


def pack_hashes(slices: int, min_key: int) -> Callable:
    """Hashes of line keys by filter slice; one that several documents of a batch
    have is sent twice at most, so a very common line costs no more than a rare one."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[int] = []
            for text in batch.column(0).cast(pa.binary()):
                keys = set(text_keys(text.as_py() or b"", min_key)) - {b""}
                found += map(xxhash.xxh3_64_intdigest, keys)
            hashes, counts = np.unique(np.array(found, np.uint64), return_counts=True)
            owner = slice_of(hashes, slices)
            order = np.argsort(owner, kind="stable")
            hashes, counts, owner = hashes[order], counts[order], owner[order]
            owners, starts = np.unique(owner, return_index=True)
            ends = np.append(starts[1:], len(hashes))
            parts = [(hashes[a:b], counts[a:b]) for a, b in zip(starts, ends, strict=True)]
            yield pa.RecordBatch.from_arrays([
                pa.array(owners.astype(np.int64)),
                pa.array([h.tobytes() for h, _ in parts], pa.binary()),
                pa.array([h[n > 1].tobytes() for h, n in parts], pa.binary()),
            ], PACKED.names)

    return pack


def fill_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The second filter of every slice; rows arrive sorted by slice, so one pair of
    filters is in memory at a time."""

    def row(number: int, twice: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([number]), pa.array([np.packbits(twice).tobytes()], pa.binary())], SLICE.names)

    current = None
    for batch in batches:
        for number, new, again in zip(*(batch.column(i) for i in range(3)), strict=True):
            if number.as_py() != current:
                if current is not None:
                    yield row(current, twice)
                current = number.as_py()
                once, twice = np.zeros(SLICE_BITS, bool), np.zeros(SLICE_BITS, bool)
            bits = slots(np.frombuffer(new.as_py(), np.uint64))
            seen = once[bits].all(axis=0)
            twice[bits[:, seen]] = True
            once[bits] = True
            twice[slots(np.frombuffer(again.as_py(), np.uint64))] = True
    if current is not None:
        yield row(current, twice)


def repeat_filter(docs: DataFrame, filter_bits: int, min_key: int) -> np.ndarray:
    """The second filter: ``filter_bits`` bits, set for keys that two documents may share."""
    slices = max(1, filter_bits // SLICE_BITS)
    filled = (docs.select("text").mapInArrow(pack_hashes(slices, min_key), PACKED)
              .repartition("slice").sortWithinPartitions("slice")
              .mapInArrow(fill_filters, SLICE))
    bits = np.zeros((slices, SLICE_BITS // 8), np.uint8)
    for part in filled.toLocalIterator():  # at most filter_bits in total
        bits[part["slice"]] = np.frombuffer(part["bits"], np.uint8)
    return bits


def suspect_lines(docs: DataFrame, filter_bits: int, min_key: int) -> Column:
    """Per document: each key that the second filter contains, with its line numbers."""
    shared = docs.sparkSession.sparkContext.broadcast(repeat_filter(docs, filter_bits, min_key))

    @F.arrow_udf(SUSPECTS)
    def find(text: pa.Array) -> pa.Array:
        release_memory()
        bits = shared.value
        out = []
        for value in text.cast(pa.binary()):
            lines: dict[bytes, list[int]] = {}
            for i, key in enumerate(text_keys(value.as_py() or b"", min_key)):
                if key:
                    lines.setdefault(key, []).append(i)
            hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, lines), np.uint64, len(lines))
            at = slots(hashes)
            owner = slice_of(hashes, len(bits))
            byte = bits[owner, at // np.uint64(8)]
            hit = ((byte >> (7 - at % np.uint64(8)).astype(np.uint8)) & 1).all(axis=0)
            out.append([
                {"key": hashlib.blake2b(key, digest_size=16).digest(), "lines": numbers}
                for (key, numbers), is_hit in zip(lines.items(), hit, strict=True) if is_hit])
        return pa.array(out, pa.list_(pa.struct([
            ("key", pa.binary()), ("lines", pa.list_(pa.int32()))])))

    return find("text")


@F.arrow_udf(CLEANED)
def without_lines(text: pa.Array, dropped: pa.Array) -> pa.Array:
    release_memory()
    texts, n_lines, n_dropped = [], [], []
    for value, numbers in zip(text.cast(pa.binary()), dropped, strict=True):
        lines = (value.as_py() or b"").split(b"\n")
        gone = set(numbers.as_py() or ())
        texts.append(b"\n".join(x for i, x in enumerate(lines) if i not in gone)
                     if gone else value.as_py() or b"")
        n_lines.append(len(lines))
        n_dropped.append(len(gone))
    return pa.StructArray.from_arrays(
        [pa.array(texts, pa.binary()).cast(pa.string()), pa.array(n_lines, pa.int64()),
         pa.array(n_dropped, pa.int64())], CLEANED.names)


def clean_lines(
    docs: DataFrame,
    min_docs: int = 10,
    min_key: int = 1,
    keep_first: bool = False,
    filter_bits: int = FILTER_BITS,
    into: str = "cleaned",
) -> DataFrame:
    """``docs`` with a struct column ``into``: the text left, ``n_lines`` before, ``n_dropped``.

    With ``keep_first`` the document with the smallest id keeps the first line of a key.
    """
    found = docs.select(row_key(F.col("doc_id"), F.col("text")).alias("doc"),
                        suspect_lines(docs, filter_bits, min_key).alias("found"))
    suspects = materialize(found.select("doc", F.inline("found")), "line-suspects")
    repeated = materialize(
        suspects.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("doc").alias("first"))
        .where(F.col("n") >= min_docs), "repeated-lines")
    lines = F.col("lines")
    if keep_first:
        lines = F.when(F.col("doc") == F.col("first"), F.slice(lines, 2, F.size(lines))).otherwise(lines)
    dropped = materialize(
        join_small(suspects, repeated, "key").select("doc", lines.alias("lines"))
        .groupBy("doc").agg(F.array_distinct(F.flatten(F.collect_list("lines"))).alias("lines")),
        "dropped-lines")
    doc, numbers = unused_name(docs, "doc"), unused_name(docs, "lines")
    keyed = docs.withColumn(doc, row_key(F.col("doc_id"), F.col("text")))
    dropped = dropped.toDF(doc, numbers)
    return (join_small(keyed, dropped, doc, "left")
            .withColumn(into, without_lines("text", numbers)).drop(doc, numbers))


def line_report(docs: DataFrame, **options) -> DataFrame:
    """Per document: ``doc_id``, ``n_lines``, ``n_dropped`` and the text that is left."""
    cleaned = clean_lines(docs.select("doc_id", "text"), **options)
    return cleaned.select("doc_id", "cleaned.n_lines", "cleaned.n_dropped", "cleaned.text")


def drop_repeated_lines(docs: DataFrame, **options) -> DataFrame:
    """The documents without those lines, all columns kept; emptied documents stay."""
    cleaned = unused_name(docs, "cleaned")
    out = clean_lines(docs, into=cleaned, **options)
    return out.select(*[F.col(cleaned)["text"].alias("text") if c == "text" else F.col(f"`{c}`")
                        for c in docs.columns])
