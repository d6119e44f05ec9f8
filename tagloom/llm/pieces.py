"""Encoding texts into SentencePiece ids, and decoding ids into texts.

The model is a byte-pair vocabulary with byte fallback.  Encoding works on a batch of
texts at once:

1. The batch's distinct words are joined into one text, and a suffix array orders all its
   positions by the characters that follow.
2. All occurrences of a piece are one range of that order, found by binary search; every
   piece of the vocabulary is searched at the same time.
3. The occurrences are edges from their first to their last character.  Sorted by position
   they are relaxed from left to right.  Every prefix of a word ends in exactly one piece of
   its encoding: the one that merging would leave unmerged next to the piece before it.
   So one piece per position is kept, and the path back from the end is the encoding.

The result equals merging pair by pair, without doing so for every word.

No piece of such a vocabulary crosses from a word into the space after it, so equal words
have equal ids wherever they stand; a vocabulary with such pieces is refused.

Defined cases: a null or empty text has no ids, and no ids decode to an empty text.
Characters without a piece become bytes.  Decoding returns the text, except that the
character used for spaces (U+2581) comes back as a space.  Texts are processed whole; a text
longer than the batch limit is indexed alone.  Extra columns are kept, whatever their names.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import sentencepiece_model_pb2

from tagloom.llm.columns import release_memory, unused_name

SPACE = "▁"
NORMAL, BYTE = 1, 6  # kinds of pieces in the model file
NOTHING, UNKNOWN = -1, -2  # instead of the number of a piece
MAX_KNOWN = 150_000  # words whose ids a worker keeps
MAX_PAIRS = 2_000_000
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
# Characters of distinct words that are indexed together.
INDEX_CHARS = 400_000
WAITING_WORDS = 2_000_000


CHECKED = T.StructType([
    T.StructField("token_ids", T.ArrayType(T.IntegerType())),
    T.StructField("round_trip", T.BooleanType()),
])


@dataclass
class Vocabulary:
    """The pieces of a model, ordered for the search, and what is known about neighbours."""

    texts: list[str]  # by id
    scores: dict[str, float]
    ids: dict[str, int]
    byte_ids: list[int]
    known: dict[str, bytes] = field(default_factory=dict)  # ids of common words
    # Pairs of neighbours seen so far, in order, and whether they stay apart.
    pairs: np.ndarray = field(default_factory=lambda: np.array([-1]))
    fits: np.ndarray = field(default_factory=lambda: np.array([False]))

    def __post_init__(self) -> None:
        self.pieces = sorted(self.scores)
        self.longest = max(map(len, self.pieces))
        self.low = np.zeros((len(self.pieces), self.longest), np.int32)
        for row, piece in zip(self.low, self.pieces, strict=True):
            row[:len(piece)] = np.frombuffer(piece.encode("utf-32-le"), np.int32) + 1
        self.sizes = np.array([len(p) for p in self.pieces])
        self.piece_ids = np.array([self.ids[p] for p in self.pieces])
        self.values = [t.replace(SPACE, " ").encode() for t in self.texts]  # by id
        for value, i in enumerate(self.byte_ids):
            self.values[i] = bytes([value])

    def merge(self, text: str) -> list[str]:
        """The pieces of a short text, by merging the best neighbours until none is left."""
        parts = list(text)
        while True:
            pairs = [(-self.scores[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False))
                     if a + b in self.scores]
            if not pairs:
                return parts
            at = min(pairs)[1]
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether merging leaves exactly these two pieces, given by number; with -1 on the
        left, whether it leaves the right one whole."""
        keys = (left.astype(np.int64) + 1) * len(self.pieces) + np.maximum(right, 0)
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        if (new := self.pairs[at] != keys).any():
            found = np.unique(keys[new])
            fits = np.fromiter(map(self._fits, found.tolist()), bool, len(found))
            if len(self.pairs) > MAX_PAIRS:  # forget the others
                found = np.unique(keys)
                fits = np.fromiter(map(self._fits, found.tolist()), bool, len(found))
                self.pairs, self.fits = found, fits
            else:
                places = np.searchsorted(self.pairs, found)
                self.pairs = np.insert(self.pairs, places, found)
                self.fits = np.insert(self.fits, places, fits)
            at = np.searchsorted(self.pairs, keys)
        return self.fits[at]

    def _fits(self, key: int) -> bool:
        left, right = divmod(key, len(self.pieces))
        pair = ([self.pieces[left - 1]] if left else []) + [self.pieces[right]]
        return self.merge("".join(pair)) == pair


def load_vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a SentencePiece model file of the byte-pair kind."""
    model = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    texts = [p.piece for p in model.pieces]
    scores = {p.piece: p.score for p in model.pieces if p.type == NORMAL}
    byte_ids = [i for i, p in enumerate(model.pieces) if p.type == BYTE]
    spec = model.normalizer_spec
    if (model.trainer_spec.model_type != 2 or len(byte_ids) != 256 or spec.precompiled_charsmap
            or spec.remove_extra_whitespaces or not spec.add_dummy_prefix
            or any(SPACE in p.lstrip(SPACE) for p in scores)):
        raise ValueError("only byte-pair models with byte fallback and unchanged text are supported")
    return Vocabulary(texts, scores, {p: i for i, p in enumerate(texts) if p in scores}, byte_ids)


def suffix_order(codes: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``codes`` ordered by the next ``depth`` characters or more."""
    present = np.zeros(int(codes.max()) + 2, np.int64)
    present[codes + 1] = 1
    ranks = np.cumsum(present)[codes]  # from 0, without gaps
    span, distinct = 1, int(present.sum())
    while True:
        # The rank of 2n characters is that of the first n, then that of the next n.
        after = np.zeros(len(ranks), np.int64)
        after[:-span] = ranks[span:] + 1
        ranks = ranks * (distinct + 1) + after
        span, distinct = span * 2, (distinct + 1) ** 2
        if span >= depth:
            return np.argsort(ranks)
        if distinct >= 1 << 31:  # the next step would not fit into 64 bits
            found, ranks = np.unique(ranks, return_inverse=True)
            distinct = len(found)


def piece_ranges(codes: np.ndarray, order: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """For every piece, where its occurrences start and end in ``order``."""
    padded = np.concatenate([codes, np.zeros(vocabulary.longest, np.int32)])
    inside = np.arange(vocabulary.longest) < vocabulary.sizes[:, None]
    columns = np.arange(vocabulary.longest)

    def search(after_equal: bool) -> np.ndarray:
        low = np.zeros(len(vocabulary.pieces), np.int64)
        high = np.full(len(vocabulary.pieces), len(order), np.int64)
        while (open_ := low < high).any():
            middle = (low + high) // 2
            found = padded[order[np.minimum(middle, len(order) - 1)][:, None] + columns]
            unequal = (found != vocabulary.low) & inside
            first = unequal.argmax(axis=1)
            rows = np.arange(len(first))
            less = np.where(unequal[rows, first], found[rows, first] < vocabulary.low[rows, first], after_equal)
            low = np.where(open_ & less, middle + 1, low)
            high = np.where(open_ & ~less, middle, high)
        return low

    return search(False), search(True)


def encode_words(words: list[str], vocabulary: Vocabulary) -> list[bytes]:
    """The ids of every word, as packed 32-bit integers."""
    codes = np.frombuffer(("\0".join(words) + "\0").encode("utf-32-le"), np.int32) + 1
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    begins = np.concatenate(([0], ends[:-1] + 1))
    codes[ends] = 0  # smaller than every character
    # Positions and pieces take 32 bits: there are several edges for every character.
    order = suffix_order(codes, vocabulary.longest).astype(np.int32)
    first, last = piece_ranges(codes, order, vocabulary)
    counts = last - first
    # Occurrences of all pieces: the ranges of the order, one after the other.
    shift = first - np.concatenate(([0], np.cumsum(counts)[:-1]))
    pieces = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
    starts = order[np.arange(len(pieces)) + shift[pieces]]
    single = np.zeros(len(codes), bool)
    single[starts[vocabulary.sizes[pieces] == 1]] = True
    single[ends] = True
    unknown = np.flatnonzero(~single).astype(np.int32)  # characters without a piece are edges too
    starts = np.concatenate([starts, unknown])
    pieces = np.concatenate([pieces, np.full(len(unknown), UNKNOWN, np.int32)])
    place = starts - np.repeat(begins.astype(np.int32), ends - begins + 1)[starts]
    best = relax(starts, pieces, place, len(codes), vocabulary)

    # Back from the ends of all words at once, piece by piece.
    marked = np.full(len(codes), NOTHING, np.int64)
    at, stop = ends, begins
    while len(at):
        piece = best[at]
        at = at - np.where(piece == UNKNOWN, 1, vocabulary.sizes[piece])
        marked[at] = np.where(piece == UNKNOWN, UNKNOWN, vocabulary.piece_ids[piece])
        at, stop = at[at > stop], stop[at > stop]
    used = np.flatnonzero(marked != NOTHING)
    ids = marked[used].astype(np.int32)
    bounds = np.searchsorted(used, np.append(begins, len(codes))).tolist()
    packed = ids.tobytes()
    out = [packed[4 * a:4 * b] for a, b in zip(bounds, bounds[1:], strict=False)]
    for word in np.unique(np.searchsorted(ends, used[ids == UNKNOWN])).tolist():
        places = (used[bounds[word]:bounds[word + 1]] - begins[word]).tolist()
        found = ids[bounds[word]:bounds[word + 1]].tolist()
        out[word] = np.array([i for at, one in zip(places, found, strict=True) for i in (
            [one] if one != UNKNOWN else [vocabulary.byte_ids[b] for b in words[word][at].encode()])],
            np.int32).tobytes()
    return out


def relax(starts: np.ndarray, pieces: np.ndarray, place: np.ndarray, size: int,
          vocabulary: Vocabulary) -> np.ndarray:
    """The piece that ends at each of ``size`` positions.

    Edges are taken by their ``place`` within the word, so that all words advance together
    and the piece before an edge is always known.
    """
    order = np.argsort(place.astype(np.uint16) if place.max() < 1 << 16 else place, kind="stable")
    starts, pieces, place = starts[order], pieces[order], place[order]
    ends = starts + np.where(pieces == UNKNOWN, 1, vocabulary.sizes[pieces])
    best = np.full(size, NOTHING, np.int64)
    cuts = np.concatenate(([0], np.flatnonzero(np.diff(place)) + 1, [len(place)])).tolist()
    for a, b in zip(cuts, cuts[1:], strict=False):
        free = best[ends[a:b]] == NOTHING
        piece, start, end = pieces[a:b][free], starts[a:b][free], ends[a:b][free]
        # A character without a piece never merges: like the start of a word.
        fit = (piece == UNKNOWN) | vocabulary.stay_apart(np.maximum(best[start], -1), piece)
        best[end[fit]] = piece[fit]
    return best


def encode_texts(texts: Iterable[str], vocabulary: Vocabulary) -> Iterator[np.ndarray]:
    """The ids of every text.

    New words are indexed together: once about ``INDEX_CHARS`` of them have gathered, or texts of
    ``WAITING_WORDS`` wait for them.  A waiting text holds the ids of its known words and refers
    to the new ones, so that it takes little memory.
    """
    waiting: list[list[bytes | str]] = []
    new: dict[str, str] = {}
    known, size, words = vocabulary.known, 0, 0

    def finish() -> Iterator[np.ndarray]:
        nonlocal new, waiting, size, words
        found = dict(zip(new, encode_words(list(new), vocabulary), strict=True)) if new else {}
        for parts in waiting:
            yield np.frombuffer(b"".join([p if isinstance(p, bytes) else found[p] for p in parts]), np.int32)
        if len(known) < MAX_KNOWN:
            known.update(found)
        waiting, new, size, words = [], {}, 0, 0

    for text in texts:
        parts: list[bytes | str] = []
        for match in WORD.finditer(SPACE + text.replace(" ", SPACE)) if text else ():
            word = match[0]
            ids = known.get(word)
            if ids is None:
                if word not in new:
                    new[word] = word
                    size += len(word) + 1
                ids = new[word]
            parts.append(ids)
        waiting.append(parts)
        words += len(parts)
        if not new or size >= INDEX_CHARS or words >= WAITING_WORDS:
            yield from finish()
    yield from finish()


def encode_batch(text: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """The ids of every text, as one Arrow array."""
    release_memory()
    found = list(encode_texts((v.as_py() or "" for v in text), vocabulary))
    offsets = np.concatenate(([0], np.cumsum([len(x) for x in found]))).astype(np.int32)
    flat = np.concatenate(found) if found else np.array([], np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat, pa.int32()))


def decode_batch(ids: pa.ListArray, vocabulary: Vocabulary) -> pa.Array:
    """The text of every sequence of ids."""
    offsets = np.concatenate(([0], np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy())))
    # The bytes of all pieces, one after the other, are the bytes of all texts.
    found = pa.array(vocabulary.values, pa.binary()).take(ids.flatten())
    places = np.frombuffer(found.buffers()[1], np.int32) if len(found) else np.zeros(1, np.int32)
    data = pa.BinaryArray.from_buffers(pa.binary(), len(ids), [
        None, pa.py_buffer(places[offsets].tobytes()), found.buffers()[2]])
    try:
        text = data.cast(pa.string())
    except pa.ArrowInvalid:  # ids that no text has can give broken characters
        text = pa.array([v.as_py().decode("utf-8", "replace") for v in data], pa.string())
    return pc.if_else(pc.starts_with(text, " "), pc.utf8_slice_codeunits(text, 1), text)


def encoder(docs: DataFrame, vocabulary: Vocabulary):
    """A column function from a text to its ids."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf(T.ArrayType(T.IntegerType(), False))
    def encode(text: pa.Array) -> pa.Array:
        return encode_batch(text, shared.value)

    # Spark repeats a deterministic function wherever its column is used.
    return encode.asNondeterministic()


def decoder(docs: DataFrame, vocabulary: Vocabulary):
    """A column function from ids to their text."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf(T.StringType())
    def decode(ids: pa.Array) -> pa.Array:
        return decode_batch(ids, shared.value)

    return decode


def check_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """``docs`` with the columns ``token_ids`` and ``round_trip``: whether the ids decode to the
    text.  Both are made in one pass, so that decoded texts need not leave the task."""
    shared = docs.sparkSession.sparkContext.broadcast(load_vocabulary(model_path))

    @F.arrow_udf(CHECKED)
    def check(text: pa.Array) -> pa.Array:
        ids = encode_batch(text, shared.value)
        equal = [pc.equal(decode_batch(ids[a:a + 1000], shared.value), pc.fill_null(text[a:a + 1000], ""))
                 for a in range(0, len(text), 1000)]
        return pa.StructArray.from_arrays([ids, pa.chunked_array(equal, pa.bool_()).combine_chunks()], CHECKED.names)

    checked = unused_name(docs, "checked")
    return docs.withColumn(checked, check("text")).select("*", f"{checked}.*").drop(checked)


def encode_documents(docs: DataFrame, model_path: str, into: str = "token_ids") -> DataFrame:
    """``docs`` with the ids of their texts in the column ``into``."""
    return docs.withColumn(into, encoder(docs, load_vocabulary(model_path))("text"))


def decode_documents(docs: DataFrame, model_path: str, ids: str = "token_ids", into: str = "text") -> DataFrame:
    """``docs`` with the texts of the column ``ids`` in the column ``into``."""
    return docs.withColumn(into, decoder(docs, load_vocabulary(model_path))(F.col(ids)))
