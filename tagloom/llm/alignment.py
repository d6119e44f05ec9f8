"""Aligning two tokenizers' tokens of the same text.

Both tokenizers encode a text; every token ends at some byte of it.  Ends that both
share cut the text into groups, each with the tokens of either side.  The shared ends
are found by a galloping intersection: the shorter list of ends is walked through, and
each end is looked up in the longer one with steps that double from the last place
found, then by binary search within the last step.

Two tokens are linked where they end together.  The shorter of them then is the end of
the longer, so the number of different links is bounded by the vocabularies: at most
one for every ending of every token.  Their counts over a whole corpus are therefore
small enough to broadcast, however large the corpus is.

Defined cases: a null or empty text has no tokens, and neither has one that a
tokenizer does not keep byte for byte (U+2581 reads as a space to one of them).  Texts
are taken whole, and strings of special tokens are ordinary text.  Repeated rows count
as often as they occur.  Extra columns are kept, whatever their names.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagloom.llm.byte_pairs import WORDS
from tagloom.llm.columns import unused_name
from tagloom.plans.materialize import materialize

SLICE_BYTES = 1 << 20  # of texts that are aligned before their results leave the task
LINKS = T.ArrayType(T.StructType([
    T.StructField("a", T.IntegerType()), T.StructField("b", T.IntegerType()), T.StructField("times", T.LongType())]))
ALIGNED = T.StructType([
    T.StructField("n_a", T.LongType()), T.StructField("n_b", T.LongType()),
    T.StructField("groups", T.StringType()), T.StructField("links", LINKS)])


def plain_bytes() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: visible Latin-1
    characters stand for themselves, the other bytes for characters from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


@dataclass
class Tokenizers:
    """A byte-level BPE vocabulary (A) and a SentencePiece model (B), as read from their files."""

    ranks: dict[bytes, int]
    model: bytes

    @cached_property
    def encode_a(self):
        """From a text to its ids."""
        return tiktoken.Encoding("a", pat_str=WORDS, mergeable_ranks=self.ranks, special_tokens={}).encode_ordinary

    @cached_property
    def encode_b(self):
        """From a text to its ids; a space is put before it."""
        return self.pieces.encode_as_ids

    @cached_property
    def pieces(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.model)

    @cached_property
    def bytes_a(self) -> list[bytes]:
        values = {i: token for token, i in self.ranks.items()}
        return [values.get(i, b"") for i in range(max(values) + 1)]

    @cached_property
    def bytes_b(self) -> list[bytes]:
        return [bytes([int(self.pieces.id_to_piece(i)[3:5], 16)]) if self.pieces.is_byte(i)
                else self.pieces.id_to_piece(i).replace("▁", " ").encode()
                for i in range(self.pieces.get_piece_size())]

    @cached_property
    def sizes(self) -> tuple[np.ndarray, np.ndarray]:
        """The number of bytes of every token, by id."""
        return np.array(list(map(len, self.bytes_a))), np.array(list(map(len, self.bytes_b)))

    @cached_property
    def written(self) -> pa.Array:
        """Every id as text, followed by each of the three marks."""
        return pa.array([f"{i}{mark}" for i in range(max(map(len, self.sizes))) for mark in ",|;"])

    # What was derived from the files is made again where it is used.
    def __getstate__(self) -> dict:
        return {"ranks": self.ranks, "model": self.model}


def load_tokenizers(byte_level: str, piece_model: str) -> Tokenizers:
    """The tokenizers in a ``tokenizers`` file of the byte-level BPE kind and in a SentencePiece model."""
    with open(byte_level, encoding="utf-8") as file:
        settings = json.load(file)
    model, values = settings["model"], plain_bytes()
    ranks = {bytes(map(values.__getitem__, token)): i for token, i in model["vocab"].items()}
    merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
    order = [model["vocab"][a + b] for a, b in merges]
    before = settings["pre_tokenizer"]
    if (settings["normalizer"] or before["type"] != "ByteLevel" or before["add_prefix_space"]
            or order != sorted(order) or len(order) + 256 != len(ranks)):
        raise ValueError("only byte-level BPE vocabularies whose ids follow their merges are supported")
    with open(piece_model, "rb") as file:
        return Tokenizers(ranks, file.read())


def shared_ends(one: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the values that two rising arrays of positive numbers share stand in each of them."""
    if len(one) > len(other):
        return shared_ends(other, one)[::-1]
    # Limits at both ends; places in ``bounded`` are one higher than in ``other``.
    bounded = np.concatenate(([0], other, [np.iinfo(np.int64).max]))
    # All values of the shorter list are searched side by side, each from its own place in it.
    low = np.arange(len(one))
    high = low + 1
    for edge, sign in ((low, -1), (high, 1)):
        step, far = 1, np.arange(len(one))
        while len(far := far[(bounded[edge[far]] >= one[far]) == (sign < 0)]):
            edge[far] = np.clip(edge[far] + sign * step, 0, len(bounded) - 1)
            step *= 2
    far = np.flatnonzero(high - low > 1)
    while len(far):
        middle = (low[far] + high[far]) // 2
        less = bounded[middle] < one[far]
        low[far[less]], high[far[~less]] = middle[less], middle[~less]
        far = far[high[far] - low[far] > 1]
    short = np.flatnonzero(bounded[high] == one)
    return short, high[short] - 1


def write_groups(ids: list[np.ndarray], last: tuple[np.ndarray, np.ndarray], written: pa.Array) -> str:
    """The groups as text; ``last`` has the place of each group's last token on both sides."""
    members = [np.diff(at, prepend=-1) for at in last]
    # A token stands behind all tokens of its side and of the other side's groups before it.
    behind = [np.append(0, last[1][:-1] + 1), last[0] + 1]
    codes = np.empty(sum(map(len, ids)), np.int32)
    for side in (0, 1):
        marked = ids[side] * 3
        marked[last[side]] += side + 1
        codes[np.arange(len(marked)) + np.repeat(behind[side], members[side])] = marked
    found = written.take(pa.array(codes))  # its characters lie one after the other
    size = np.frombuffer(found.buffers()[1], np.int32)[len(codes)]
    return found.buffers()[2][:int(size) - 1].to_pybytes().decode()


def align(text: str, tokenizers: Tokenizers) -> tuple[int, int, str, np.ndarray]:
    """The number of tokens on both sides, the groups, and the ids that end each of them, as
    one number for a pair."""
    nothing = 0, 0, "", np.array([], np.int64)
    if not text:
        return nothing
    ids = [np.array(found, np.int32) for found in (tokenizers.encode_a(" " + text), tokenizers.encode_b(text))]
    ends = [np.cumsum(sizes[found]) for sizes, found in zip(tokenizers.sizes, ids, strict=True)]
    # Tokens stand for the text as it is, except that U+2581 (3 bytes) may have become a space.
    if not ends[0][-1] == ends[1][-1] == len(text.encode()) + 1:
        return nothing
    last = shared_ends(*ends)
    linked = ids[0][last[0]].astype(np.int64) << 32 | ids[1][last[1]]
    return len(ids[0]), len(ids[1]), write_groups(ids, last, tokenizers.written), linked


def align_batch(texts: pa.Array, tokenizers: Tokenizers) -> pa.StructArray:
    """The values of ``ALIGNED`` for a batch of texts."""
    n_a, n_b, groups, linked = zip(*(align(text.as_py() or "", tokenizers) for text in texts), strict=True)
    different = [np.unique(codes, return_counts=True) for codes in linked]
    codes, times = (np.concatenate(side) for side in zip(*different, strict=True))
    links = pa.StructArray.from_arrays([pa.array((codes >> 32).astype(np.int32)), pa.array(codes.astype(np.int32)),
                                        pa.array(times)], ["a", "b", "times"])
    places = np.cumsum([0, *(len(codes) for codes, _ in different)]).astype(np.int32)
    return pa.StructArray.from_arrays([pa.array(n_a, pa.int64()), pa.array(n_b, pa.int64()), pa.array(groups),
                                       pa.ListArray.from_arrays(pa.array(places), links)], ALIGNED.names)


def slices(batch: pa.RecordBatch, texts: pa.Array) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """``batch`` and its texts in parts of about ``SLICE_BYTES``; a longer text is a part of its own."""
    part = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy()) // SLICE_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)] if len(texts) else []
    for a, b in zip(cuts, cuts[1:], strict=False):
        yield batch.slice(a, b - a), texts.slice(a, b - a)


def align_documents(docs: DataFrame, byte_level: str, piece_model: str, into: str = "aligned") -> DataFrame:
    """The other columns of ``docs`` and, in place of the texts, a struct column ``into``.

    It holds the number of tokens on both sides (``n_a``, ``n_b``), the ``groups`` (``a1,a2|b1;a3|b2,b3``: ids of
    either side, in order) and the different ``links`` with the times that each occurs.
    """
    shared = docs.sparkSession.sparkContext.broadcast(load_tokenizers(byte_level, piece_model))
    others = [c for c in docs.columns if c != "text"]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch, batch.column(0)):
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[1:], align_batch(texts, shared.value)], [*others, into])

    schema = T.StructType([*(docs.schema[c] for c in others), T.StructField(into, ALIGNED)])
    return docs.select("text", *[F.col(f"`{c}`") for c in others]).mapInArrow(find, schema)


def count_links(aligned: DataFrame, links: str = "links") -> DataFrame:
    """``aligned`` with each row's links weighed by how often all rows hold them.

    Adds ``n_links``, ``n_best`` (links whose count no other link of their B token exceeds) and
    ``count_sum``; the column ``links`` is left out.
    """
    row = unused_name(aligned, "row")
    # Row numbers hold only as long as the rows are not computed again.
    rows = materialize(aligned.withColumn(row, F.monotonically_increasing_id()), "aligned")
    counts = materialize(rows.select(F.inline(links)).groupBy("a", "b").agg(F.sum("times").alias("count")),
                         "link-counts")
    highest = counts.groupBy("b").agg(F.max("count").alias("highest"))
    known = counts.join(highest, "b").select("a", "b", "count", (F.col("count") == F.col("highest")).alias("best"))
    times = F.col("times")
    sums = rows.select(row, F.inline(links)).join(F.broadcast(known), ["a", "b"]).groupBy(row).agg(
        F.sum(times).alias("n_links"), F.sum(F.when(F.col("best"), times).otherwise(0)).alias("n_best"),
        F.sum(times * F.col("count")).alias("count_sum"))
    return rows.drop(links).join(sums, row, "left").drop(row).fillna(0, ["n_links", "n_best", "count_sum"])
