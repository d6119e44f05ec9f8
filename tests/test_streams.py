"""Streams: folding changes across micro-batches, restarts and re-deliveries."""

import glob
import os
import time

import pytest
from tagloom.operators import search
from tagloom.schema import CHANGES, SEARCH_HITS, TAG_QUERIES
from tagloom.session import fresh_path
from tagloom.streaming import search_stream
from tests.conftest import catalog_df
from tests.test_fold import  START


def _write_part(spark, folder, rows, index):
    df = spark.createDataFrame(
        [(seq, key, tags, ow, None, None) for seq, key, tags, ow in rows], CHANGES)
    out = f"{folder}/part-{index}"
    df.coalesce(1).write.parquet(out)
    # The file source orders files by modification time.
    for name in os.listdir(out):
        os.utime(os.path.join(out, name), (1_700_000_000 + index, 1_700_000_000 + index))
    return out


def _stream(spark, folder):
    return (spark.readStream.schema(CHANGES).option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", "true").parquet(folder))


def _local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def test_search_stream_hits_once(spark):
    cat = catalog_df(spark, START)
    source = _local(fresh_path(spark, "queries-src"))
    root = fresh_path(spark, "search-state")
    queries = [(1, ["a", "x"]), (2, ["k"]), (3, ["u", "a"])]
    for i, q in enumerate(queries):
        out = f"{source}/part-{i}"
        spark.createDataFrame([q], TAG_QUERIES).coalesce(1).write.parquet(out)
        for name in os.listdir(out):
            os.utime(os.path.join(out, name), (1_700_000_000 + i, 1_700_000_000 + i))
    stream = (spark.readStream.schema(TAG_QUERIES).option("maxFilesPerTrigger", 1)
              .option("recursiveFileLookup", "true").parquet(source))
    search_stream.start_search_stream(stream, cat, search.search_any_batch, root).awaitTermination()
    # Restarting with nothing new writes nothing twice.
    search_stream.start_search_stream(stream, cat, search.search_any_batch, root).awaitTermination()
    got = sorted(tuple(r) for r in search_stream.hits(spark, root, SEARCH_HITS)
                 .select("query_id", "item_id", "first_term", "rank").collect())
    expected = sorted(tuple(r) for r in search.search_any_batch(
        cat, spark.createDataFrame(queries, TAG_QUERIES))
        .select("query_id", "item_id", "first_term", "rank").collect())
    assert got == expected and len(got) == len(set(got))
