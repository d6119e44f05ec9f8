"""Byte-level BPE ids of texts, and back, by joining encoded halves.

A split pattern cuts a text into words, which are encoded separately.  A word is
halved until its parts are short, the parts are encoded by merging, and neighbours
are joined up the tree: the tokens around the border are encoded again as one window,
which grows until the tokens next to it stand.

That is exact.  A sequence of tokens is the encoding of its bytes if and only if
every two neighbours are the encoding of theirs: merging works on the best pair
wherever it is, so the first merge across a border would also happen with the two
tokens alone.  Neighbours inside the halves and inside the window are known to stand,
which leaves the two borders of the window to test.  So joining is associative, and a
word of any length takes time in proportion to its length for each level of the tree.

Decoding joins the bytes of halves in the same way.

Defined cases: a null or empty text has no ids, and no ids give no bytes.  Equal texts
have equal ids.  Texts are processed whole.  Strings of special tokens are ordinary
text.  Extra columns are kept, whatever their names.
"""

from __future__ import annotations

import base64
import hashlib
from dataclasses import dataclass, field
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagloom.llm.columns import struct_array, unused_name

# How texts are cut into words: contractions, letters, digits, other characters, white space.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
LEAF_BYTES = 16
LEAF_IDS = 4096
MAX_KNOWN = 150_000  # words, and pairs of tokens, that a worker remembers

DIGESTS = T.StructType([
    T.StructField("n_tokens", T.LongType()),
    T.StructField("ids_sha256", T.StringType()),
    T.StructField("decoded_sha256", T.StringType()),
])


@dataclass
class Vocabulary:
    """Tokens and their ranks, which are also their ids."""

    ranks: dict[bytes, int]
    pattern: str = WORDS
    words: dict[str, bytes] = field(default_factory=dict)  # ids of words seen before
    pairs: dict[tuple[bytes, bytes], bool] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self.values = {rank: token for token, rank in self.ranks.items()}
        self.find_words = regex.compile(self.pattern).findall

    def merge(self, data: bytes) -> list[bytes]:
        """The tokens of ``data``: the pair of lowest rank merges first, the leftmost of equals."""
        rank_of, size = self.ranks.get, len(data)
        ends = list(range(1, size + 1))  # of the token that starts here; 0 once it is merged away
        before = list(range(-1, size - 1))
        waiting = [(rank, i, i + 2) for i in range(size - 1) if (rank := rank_of(data[i:i + 2])) is not None]
        heapify(waiting)
        while waiting:
            _, start, end = heappop(waiting)
            middle = ends[start]
            if not middle or middle >= end or ends[middle] != end:
                continue  # one of the two has merged with another
            ends[start], ends[middle] = end, 0
            if end < size:
                before[end] = start
                if (rank := rank_of(data[start:ends[end]])) is not None:
                    heappush(waiting, (rank, start, ends[end]))
            if start and (rank := rank_of(data[before[start]:end])) is not None:
                heappush(waiting, (rank, before[start], end))
        tokens, at = [], 0
        while at < size:
            tokens.append(data[at:ends[at]])
            at = ends[at]
        return tokens

    def stand(self, left: bytes, right: bytes) -> bool:
        """Whether two tokens stay as they are next to each other."""
        found = self.pairs.get((left, right))
        if found is None:
            found = self.merge(left + right) == [left, right]
            if len(self.pairs) < MAX_KNOWN:
                self.pairs[left, right] = found
        return found

    def join(self, left: list[bytes], right: list[bytes]) -> list[bytes]:
        """The tokens of two neighbouring parts of a word, from those of each."""
        first, last, step = len(left), 0, 1
        window: list[bytes] = []
        while True:
            # The tokens on both sides of the window; next to an end of the word nothing can change.
            inner = window or right
            left_stands = first == 0 or self.stand(left[first - 1], inner[0])
            right_stands = not window or last >= len(right) or self.stand(window[-1], right[last])
            if left_stands and right_stands:
                return left[:first] + window + right[last:]
            if not left_stands:
                first = max(0, first - step)
            if not right_stands or not window:
                last += step
            window = self.merge(b"".join(left[first:] + right[:last]))
            step *= 2

    def encode_part(self, data: bytes) -> list[bytes]:
        """The tokens of a part of a word."""
        if len(data) <= LEAF_BYTES:
            return self.merge(data)
        half = 1 << (len(data) - 1).bit_length() - 1  # so that runs of one character are cut evenly
        return self.join(self.encode_part(data[:half]), self.encode_part(data[half:]))

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian 32-bit integers."""
        found, known = [], self.words
        for word in self.find_words(text):
            ids = known.get(word)
            if ids is None:
                data = word.encode()
                # A word that is a token itself is never split.
                tokens = [data] if data in self.ranks else self.encode_part(data)
                ids = np.array([self.ranks[t] for t in tokens], "<u4").tobytes()
                if len(known) < MAX_KNOWN:
                    known[word] = ids
            found.append(ids)
        return b"".join(found)

    def decode(self, ids: list[int]) -> bytes:
        """The bytes of a sequence of ids."""
        if len(ids) <= LEAF_IDS:
            return b"".join([self.values[i] for i in ids])
        half = len(ids) // 2
        return self.decode(ids[:half]) + self.decode(ids[half:])


def load_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file: a token in base 64 and its rank on every line."""
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    if missing := [b for b in range(256) if bytes([b]) not in ranks]:
        raise ValueError(f"bytes without a token: {missing}")
    return ranks


def encode_documents(docs: DataFrame, path: str, into: str = "token_ids") -> DataFrame:
    """``docs`` with the ids of their texts in the column ``into``."""
    shared = docs.sparkSession.sparkContext.broadcast(Vocabulary(load_ranks(path)))

    @F.arrow_udf(T.ArrayType(T.IntegerType(), False))
    def encode(text: pa.Array) -> pa.Array:
        found = [np.frombuffer(shared.value.encode(v.as_py() or ""), "<i4") for v in text]
        ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*found, np.array([], np.int32)])))

    # Spark repeats a deterministic function wherever its column is used.
    return docs.withColumn(into, encode.asNondeterministic()("text"))


def decode_documents(docs: DataFrame, path: str, ids: str = "token_ids", into: str = "decoded") -> DataFrame:
    """``docs`` with the bytes of the ids in the column ``into``; ids may end within a character."""
    shared = docs.sparkSession.sparkContext.broadcast(Vocabulary(load_ranks(path)))

    @F.arrow_udf(T.BinaryType())
    def decode(found: pa.Array) -> pa.Array:
        return pa.array([shared.value.decode(v.as_py() or []) for v in found], pa.binary())

    return docs.withColumn(into, decode(F.col(ids)))


def token_digests(docs: DataFrame, path: str) -> DataFrame:
    """``docs`` with ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``, to compare encodings without
    storing them.  Texts are encoded and decoded in one pass."""
    shared = docs.sparkSession.sparkContext.broadcast(Vocabulary(load_ranks(path)))

    def digest(text: str) -> tuple[int, str, str]:
        packed = shared.value.encode(text)
        data = shared.value.decode(np.frombuffer(packed, "<u4").tolist())
        return len(packed) // 4, hashlib.sha256(packed).hexdigest(), hashlib.sha256(data).hexdigest()

    @F.arrow_udf(DIGESTS)
    def digests(text: pa.Array) -> pa.Array:
        return struct_array([digest(v.as_py() or "") for v in text], DIGESTS)

    found = unused_name(docs, "digests")
    return docs.withColumn(found, digests("text")).select("*", f"{found}.*").drop(found)
