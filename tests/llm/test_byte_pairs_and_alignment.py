"""Byte-level BPE against the tiktoken library, and token alignment against a plain computation."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

from tagloom.llm import alignment, byte_pairs, queries

ODD_TEXTS = [
    None, "", " ", "\n\n \t", "a", "It's 2025, isn't it?", "été  naïve   Straße", "漢字かな交じり文", "👩‍👩‍👧 ok", "a\x00b",
    "<|endoftext|> <s> </s>", "x▁y", "tabs\tand\r\nlines ", "f();\r\n  }\r\n\r\n x\r \r", "a" * 40, "=-" * 333, "ab" * 5000 + "a",
]


@pytest.fixture(scope="module")
def ranks():
    return byte_pairs.load_ranks(queries.tokenizer_file("byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("own", pat_str=byte_pairs.WORDS, mergeable_ranks=ranks, special_tokens={})


def test_words_of_any_length_equal_the_library(ranks, library):
    rng, own = random.Random(3), byte_pairs.Vocabulary(ranks)
    for alphabet in ["ab", "a", "aeiourst", "éèñ漢字", "!-=_*", " \n\t", "0123", "aB 1'st"]:
        for _ in range(60):
            text = "".join(rng.choices(alphabet, k=rng.choice([3, 17, 40, 200, 1500])))
            ids = np.frombuffer(own.encode(text), "<u4").tolist()
            assert ids == library.encode_ordinary(text)
            assert own.decode(ids) == text.encode()


def test_joining_is_associative(ranks):
    rng, own = random.Random(4), byte_pairs.Vocabulary(ranks)
    for _ in range(300):
        parts = [own.merge("".join(rng.choices("abcdeé", k=rng.randint(1, 30))).encode()) for _ in range(3)]
        left = own.join(own.join(parts[0], parts[1]), parts[2])
        assert left == own.join(parts[0], own.join(parts[1], parts[2])) == own.merge(b"".join(map(b"".join, parts)))


def test_documents_keep_their_bytes(spark, documents, library):
    texts = [*ODD_TEXTS, "one long text of many words, " * 40_000, "a" * 1_000_001, ODD_TEXTS[5]]
    docs = documents(list(enumerate(texts)))
    path = queries.tokenizer_file("byte_bpe_multi_50k.tiktoken")
    encoded = byte_pairs.encode_documents(docs, path)
    assert encoded.columns == [*docs.columns, "token_ids"]
    for row in byte_pairs.decode_documents(encoded, path).collect():
        text = texts[row.doc_id] or ""
        assert row.token_ids == library.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()
    assert byte_pairs.encode_documents(docs.limit(0), path).collect() == []


def test_digests_of_the_job(spark, odd_dir, library):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}
    rows = queries.byte_pair_ids(spark, odd_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = library.encode_ordinary(texts[row.doc_id])
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()


def test_shared_ends_equal_a_plain_intersection():
    rng = random.Random(5)
    for _ in range(500):
        one, other = (sorted(rng.sample(range(1, 200), rng.randint(0, 150))) for _ in range(2))
        short, long = alignment.shared_ends(np.array(one, int), np.array(other, int))
        assert [one[i] for i in short] == [other[j] for j in long] == sorted(set(one) & set(other))


def plain_alignment(texts: dict) -> dict:
    """doc_id -> the values of the alignment job, by dictionaries of byte positions."""
    a = Tokenizer.from_file(queries.tokenizer_file("byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=queries.tokenizer_model())
    values = alignment.plain_bytes()
    groups, links = {}, {}
    for doc, text in texts.items():
        sides = []
        for ids, data in [
                ((found := a.encode(" " + (text or ""), add_special_tokens=False)).ids,
                 [bytes(values[c] for c in t) for t in found.tokens]),
                (b.encode(text or ""), [bytes([int(p[3:5], 16)]) if len(p) == 6 and p.startswith("<0x")
                                        else p.replace("▁", " ").encode() for p in b.encode(text or "", out_type=str)])]:
            sides.append((ids, np.cumsum(list(map(len, data))).tolist(), b"".join(data)))
        if not text or not sides[0][2] == sides[1][2] == b" " + text.encode():
            groups[doc], links[doc] = [], []
            continue
        shared = sorted(set(sides[0][1]) & set(sides[1][1]))
        groups[doc] = [tuple([i for i, e in zip(ids, ends, strict=True) if low < e <= high] for ids, ends, _ in sides)
                       for low, high in zip([0, *shared], shared, strict=False)]
        links[doc] = [(x[-1], y[-1]) for x, y in groups[doc]]
    counts = Counter(pair for found in links.values() for pair in found)
    best = defaultdict(int)
    for (_, y), n in counts.items():
        best[y] = max(best[y], n)
    out = {}
    for doc, found in groups.items():
        written = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in found)
        out[doc] = (sum(len(x) for x, _ in found), sum(len(y) for _, y in found), len(found), len(links[doc]),
                    sum(counts[p] == best[p[1]] for p in links[doc]), sum(counts[p] for p in links[doc]),
                    hashlib.sha256(written.encode()).hexdigest() if found else "")
    return out


def test_alignment_job_equals_a_plain_computation(spark, tmp_path):
    rng = random.Random(6)
    words = "the quick brown fox's straße naïve 12345 tokenization, ... ☃ été\n isn't {\r\r\n \t } //\r".split(" ")
    texts = dict(enumerate([*ODD_TEXTS[:-1], *(" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(80))]))
    texts[500] = texts[501] = texts[20]
    rows = [(i, text) for i, text in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: tuple(r)[1:] for r in queries.token_alignment(spark, str(tmp_path)).collect()}
    assert got == plain_alignment(texts)


def test_alignment_keeps_other_columns_and_empty_tables(spark, documents):
    files = queries.tokenizer_file("byte_bpe_50k.json"), queries.tokenizer_model()
    docs = documents([(None, "two words"), (None, "two words"), (1, None), (2, "word " * 200_000)])
    found = alignment.align_documents(docs, *files).select("*", "aligned.links").drop("aligned")
    counted = alignment.count_links(found)
    assert counted.columns == [*(c for c in docs.columns if c != "text"), "n_links", "n_best", "count_sum"]
    assert sorted((r.doc_id or 0, r.n_links) for r in counted.collect())[:3] == [(0, 2), (0, 2), (1, 0)]
    assert alignment.count_links(found.limit(0)).collect() == []
