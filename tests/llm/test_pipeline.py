"""Stages of the corpus pipeline on small tables."""

import random

import corpus_pipeline
from tagloom.llm import queries


def prose(rng, lines):
    return "\n".join(" ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(12))
                     for _ in range(lines))


def test_a_text_with_many_copies_is_left_once(spark):
    rng = random.Random(11)
    copied, others = prose(rng, 30), [prose(rng, 30) for _ in range(3)]
    rows = [(i, copied) for i in range(12)] + [(20 + i, text) for i, text in enumerate(others)]
    docs = spark.createDataFrame([(i, text, len(text)) for i, text in rows], "doc_id long, text string, n_chars long")
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, "")
    assert sorted(r.text for r in docs.collect() if r.text) == sorted([copied, *others])


def test_clean_text_stays_when_there_is_hardly_any_poor_text(spark, tmp_path):
    rng = random.Random(12)
    words = {True: "river stone garden letter".split(), False: "zzz qqq xxx !!!".split()}
    rows = [(i, " ".join(rng.choice([*words[i >= 6], "the", "and"]) for _ in range(10 + 190 * (i >= 6))))
            for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, int(i >= 6), 0) for i in range(3000)], "doc_id long, quality int, toxic int") \
        .write.parquet(str(tmp_path / "labels.parquet"))
    kept = corpus_pipeline.source_mixing(spark, docs, str(tmp_path))
    assert {r.doc_id for r in kept.collect()} >= set(range(6, 3000))
    rates = queries.mixing_weights(spark, str(tmp_path)).where("doc_id >= 6")
    assert rates.where("rate >= 1").count() == 2994


def test_all_stages_in_a_row(spark, odd_dir, tmp_path):
    """Whole tables with odd rows, and an empty table."""
    ids = {r.doc_id for r in spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id").collect()}
    out = corpus_pipeline.run(spark, odd_dir).collect()
    assert out and len({r.doc_id for r in out}) == len(out) and {r.doc_id for r in out} <= ids
    for name in ("documents", "labels"):
        spark.read.parquet(f"{odd_dir}/{name}.parquet").limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
