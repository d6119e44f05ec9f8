"""Quality measures, verdicts and votes on small texts."""

import random

from tagloom.llm import compression, neighbours


def prose(rng, n):
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(n))


def test_measures_and_verdicts(documents):
    rng = random.Random(3)
    passage = "a b c d e f g h"
    good = prose(rng, 300)
    rows = {1: None, 2: "", 3: good, 4: f"{passage} x {passage} y", 5: "word " * 500,
            6: "é#$ é\n é#$ é\n\né#$ é", 7: good, None: good,
            8: " ".join(f"{rng.getrandbits(400):x}" for _ in range(60)) + " " + "na " * 3000}
    got = {r.doc_id: r for r in compression.text_quality(documents(rows.items())).collect()}
    assert len(got) == len(rows)
    assert got[1].n_words == got[2].n_words == 0 and got[1].base_failed and not got[1].kept
    assert got[3].kept and got[7].kept and got[None].kept
    assert (got[4].n_repeat_words, got[4].n_words) == (16, 18)
    assert got[5].n_repeat_words == 500 and got[5].ratio > 20 and not got[5].kept
    assert (got[6].n_symbols, got[6].word_chars, got[6].n_dup_lines) == (6, 12, 1)
    assert not got[8].kept
    kept = compression.keep_good_text(documents(rows.items()))
    assert kept.columns == documents([]).columns
    assert {r.doc_id for r in kept.collect()} == {3, 7, None}
    assert compression.text_quality(documents([])).count() == 0


def test_noise_fails_by_compression_only(documents):
    # Words without any pattern: enough of them, none repeated.
    rng = random.Random(5)
    noise = " ".join("".join(chr(rng.randint(0x4E00, 0x9FFF)) for _ in range(40)) for _ in range(60))
    row = compression.text_quality(documents([(1, noise), (2, "ab cd. " + "xyz " * 15)])).orderBy("doc_id").first()
    assert not row.base_failed and row.ratio < 1.5 and not row.kept


def test_overlapping_repeats_count_once():
    words = [b"a"] * 20 + [b"b"]
    assert compression.repeated_window_words(words) == 20
    assert compression.repeated_window_words(words[:8]) == 0


def test_votes_separate_two_kinds_of_text(spark, documents):
    rng = random.Random(1)
    rows = [(i, prose(rng, 60) if i % 3 else prose(rng, 60).upper() + "!!") for i in range(240)]
    labels = spark.createDataFrame([(i, int(bool(i % 3))) for i in range(120)] + [(None, 1), (5000, 1), (3, None)],
                                   "doc_id long, label int")
    scored = neighbours.quality_scores(documents([*rows, (900, None), (901, "")]), labels).collect()
    assert all(0 <= r.score <= 1 for r in scored) and len(scored) == 242
    held_out = [r for r in scored if 120 <= r.doc_id < 240]
    assert sum(r.predicted == bool(r.doc_id % 3) for r in held_out) >= 0.95 * len(held_out)
    empty = {r.score for r in scored if r.doc_id >= 900}
    assert len(empty) == 1 and 0.6 < empty.pop() < 0.7
    unlabelled = neighbours.quality_scores(documents(rows[:5]), labels.limit(0))
    assert {r.score for r in unlabelled.collect()} == {0.5}
