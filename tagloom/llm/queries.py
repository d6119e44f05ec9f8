"""The text operators as jobs of (spark, data_dir) over whole tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.llm import (
    alignment, byte_pairs, compression, exact, licences, lines, mixing, neighbours, personal, pieces,
    simhash, urls, whitening)
from tagloom.sources.tables import read_table


def compression_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and the compression verdict of every document."""
    return compression.text_quality(read_table(spark, data_dir, "documents"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines dropped from every document because at least ten documents have them."""
    report = lines.line_report(read_table(spark, data_dir, "documents"))
    return report.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with identical text, and the row of each that stays."""
    return exact.copies(read_table(spark, data_dir, "documents"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprints of all documents and the components that they link."""
    groups = simhash.near_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of personal data in every document."""
    return personal.personal_report(read_table(spark, data_dir, "documents"))


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that every document names or contains."""
    return licences.licence_report(read_table(spark, data_dir, "documents"))


# Parts of the hierarchy of hosts that are always let through or kept out.
ADDRESS_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block",
                 "com/fr/": "allow", "com/de/": "block"}


def page_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages may be used; labelled outcomes of pages are the quality labels of their ids."""
    outcomes = read_table(spark, data_dir, "labels").select(
        F.col("doc_id").alias("page_id"), F.col("quality").alias("good"))
    return urls.judge_pages(read_table(spark, data_dir, "pages"), outcomes, ADDRESS_RULES)


# Parts of all tokens in the mix; at most as much of the unwanted domains.
DOMAIN_SHARES = {"prose": 0.99, "abusive": 0.005, "poor": 0.005}
UNWANTED = ("abusive", "poor")


def domain_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id`` and ``domain`` of the labelled documents: prose, abusive or poor."""
    domain = (F.when(F.col("toxic") == 1, "abusive").when(F.col("quality") == 0, "poor")
              .when(F.col("quality") == 1, "prose"))
    return read_table(spark, data_dir, "labels").select("doc_id", domain.alias("domain"))


def mixing_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rate at which every document enters a mix of mostly clean prose."""
    rates = mixing.mixing_rates(read_table(spark, data_dir, "documents"),
                                domain_labels(spark, data_dir), DOMAIN_SHARES, headroom=0.02,
                                unwanted=UNWANTED)
    copies = mixing.copy_count(F.col("rate"), F.col("doc"))
    return rates.select("doc.id", "*", copies.alias("copies")).drop("doc").withColumnRenamed("id", "doc_id")


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept apart from learning, to measure accuracy."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def neighbour_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned without the held-out third."""
    labels = read_table(spark, data_dir, "labels").where(~held_out()).select(
        "doc_id", F.col("quality").alias("label"))
    scores = neighbours.quality_scores(read_table(spark, data_dir, "documents"), labels)
    return scores.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def tokenizer_file(name: str) -> str:
    """A file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def tokenizer_model() -> str:
    """The SentencePiece model."""
    return tokenizer_file("piece_bpe_32k.model")


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document, and whether they decode to its text."""
    checked = pieces.check_documents(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), tokenizer_model())
    return checked.select("doc_id", F.size("token_ids").alias("n_tokens"), "token_ids", "round_trip")


def byte_pair_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-level BPE ids of every document, and their bytes, as digests."""
    return byte_pairs.token_digests(read_table(spark, data_dir, "documents").select("doc_id", "text"),
                                    tokenizer_file("byte_bpe_multi_50k.tiktoken")).drop("text")


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two vocabularies meet in every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = alignment.align_documents(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_model())
    groups = F.col("aligned.groups")
    n_groups = F.when(groups == "", 0).otherwise(F.regexp_count(groups, F.lit(";")) + 1).cast("long")
    found = found.select("doc_id", "aligned.n_a", "aligned.n_b", n_groups.alias("n_groups"),
                         F.when(groups == "", "").otherwise(F.sha2(groups, 256)).alias("groups_sha256"),
                         "aligned.links")
    return alignment.count_links(found).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings along their four main components, each with variance 1."""
    return whitening.whiten(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding", components=4)
