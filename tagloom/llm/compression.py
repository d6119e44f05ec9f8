"""Quality rules from compression: text that compresses far better or far worse
than prose of its length is repetitive or noise.

Each document is compressed whole and in fixed chunks with Zstandard.  The
ratio (bytes before / bytes after) must lie in a band that depends on the
length compressed, because longer prose compresses better.  A document fails
when its own ratio is outside the band, or when the chunks outside theirs hold
more than a quarter of its bytes, which catches a long stretch of noise or
repetition that the whole document's ratio averages away.

Base rules come first: too few words, or too many words inside repeated
eight-word passages.

Defined cases: a null or empty text has no words and fails the base rules;
repeated rows get equal results; extra columns are passed through or ignored
whatever their names.  One document is handled at a time, so the memory needed
is that of an Arrow batch plus a few arrays as long as the longest text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagloom.llm.columns import release_memory, struct_array, unused_name

SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\x0b\x0c\r"
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW = 8  # words; a power of two

LEVEL = 3
CHUNK_BYTES = 2048
MAX_BAD_CHUNK_SHARE = 0.25
# (up to this many bytes, lowest ratio, highest ratio).  Prose measures about 1.4-1.9 below
# 1 KB, 2 at 2 KB and 2.5-3.5 in long documents; below 256 bytes the frame header weighs too
# much for a lower limit.
BANDS = (
    (256, 0.0, 2.2),
    (1024, 1.15, 2.8),
    (4096, 1.3, 3.3),
    (16384, 1.4, 4.0),
    (float("inf"), 1.5, 5.0),
)

MEASURES = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("word_chars", T.LongType()),
    T.StructField("n_symbols", T.LongType()),
    T.StructField("n_dup_lines", T.LongType()),
    T.StructField("n_repeat_words", T.LongType()),
    T.StructField("ratio", T.DoubleType()),
    T.StructField("bad_chunk_share", T.DoubleType()),
    T.StructField("base_failed", T.BooleanType()),
    T.StructField("kept", T.BooleanType()),
])


def repeated_window_words(words: list[bytes]) -> int:
    """Words covered by ``WINDOW``-word passages that occur at least twice."""
    if len(words) <= WINDOW:
        return 0
    ids: dict[bytes, int] = {}
    codes = np.fromiter((ids.setdefault(w, len(ids)) for w in words), np.int64, len(words))
    distinct, span = len(ids), 1
    while span < WINDOW:
        if distinct == len(codes):
            return 0  # no passage of this length repeats, so no longer one does
        # The code of a passage of 2n words combines the codes of its two halves exactly.
        pairs = codes[:-span] * distinct + codes[span:]
        found, codes = np.unique(pairs, return_inverse=True)
        distinct, span = len(found), span * 2
    starts = np.flatnonzero(np.bincount(codes)[codes] > 1)
    edges = np.zeros(len(words) + 1, np.int64)
    edges[starts] += 1
    edges[starts + WINDOW] -= 1
    return int(np.count_nonzero(np.cumsum(edges)[:-1]))


def in_band(size: int, ratio: float) -> bool:
    low, high = next((low, high) for limit, low, high in BANDS if size <= limit)
    return low <= ratio <= high


def compression(data: bytes, packer: zstandard.ZstdCompressor) -> tuple[float, float]:
    """The ratio of the whole text, and the share of its bytes in chunks outside their band."""
    if not data:
        return 0.0, 0.0
    ratio = len(data) / len(packer.compress(data))
    if len(data) <= CHUNK_BYTES:
        return ratio, 0.0 if in_band(len(data), ratio) else 1.0
    bad = 0
    for start in range(0, len(data), CHUNK_BYTES):
        chunk = data[start:start + CHUNK_BYTES]
        if not in_band(len(chunk), len(chunk) / len(packer.compress(chunk))):
            bad += len(chunk)
    return ratio, bad / len(data)


def measure_text(data: bytes, packer: zstandard.ZstdCompressor) -> tuple:
    """The values of ``MEASURES`` for one text in UTF-8."""
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    n_words, repeated = len(words), repeated_window_words(words)
    letters = data.translate(None, SPACES)
    ratio, bad_share = compression(data, packer)
    base_failed = n_words < MIN_WORDS or 100 * repeated > MAX_REPEATED_PERCENT * n_words
    kept = (not base_failed and in_band(len(data), ratio)
            and bad_share <= MAX_BAD_CHUNK_SHARE)
    return (n_words, len(letters.decode("utf-8", "replace")),
            len(data) - len(data.translate(None, SYMBOLS)), len(lines) - len(set(lines)),
            repeated, ratio, bad_share, base_failed, kept)


@F.arrow_udf(MEASURES)
def measures(text: pa.Array) -> pa.Array:
    release_memory()
    packer = zstandard.ZstdCompressor(level=LEVEL)
    rows = [measure_text(v.as_py() or b"", packer) for v in text.cast(pa.binary())]
    return struct_array(rows, MEASURES)


def text_quality(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the measures and verdict (``kept``) of every document."""
    return docs.select("doc_id", measures("text").alias("m")).select("doc_id", "m.*")


def keep_good_text(docs: DataFrame) -> DataFrame:
    """The documents that pass, with all their columns."""
    found = unused_name(docs, "measures")
    return docs.withColumn(found, measures("text")).where(F.col(found)["kept"]).drop(found)
