"""Preparing a corpus for training, in five stages over the table of documents.

Quality rules drop poor texts, lines that many documents share stay in the first of them
only, one document of each group of near-copies stays, the mix is brought to its target
shares, and what is left becomes token ids.  Every stage is written to the session's shared
work folder and read again by the next one.

Defined cases: an empty table passes through every stage.  Null texts go in the first
stage.  Extra columns are kept by all stages but the last, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.llm import compression, lines, mixing, pieces, queries, simhash
from tagloom.plans.materialize import materialize
from tagloom.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with enough words, little repetition and an ordinary compression ratio."""
    return compression.keep_good_text(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents; a line that at least ten of them share stays in the first one only, so that
    a text with many copies is left once."""
    cleaned = lines.drop_repeated_lines(docs, keep_first=True)
    return cleaned.withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose fingerprints are linked."""
    return simhash.drop_near_copies(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A mix of nearly nothing but clean prose, each document at most once."""
    labels = queries.domain_labels(spark, sf_dir)
    return mixing.keep_mixed(docs, labels, queries.DOMAIN_SHARES, headroom=0.02, unwanted=queries.UNWANTED)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id`` and the SentencePiece ids of each text."""
    encoded = pieces.encode_documents(docs.select("doc_id", "text"), queries.tokenizer_model())
    return encoded.select("doc_id", "token_ids")


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("source mixing", source_mixing),
    ("token ids", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; returns the token ids."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
