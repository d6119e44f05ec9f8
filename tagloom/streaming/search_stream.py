"""Serving searches that arrive as a stream against a fixed catalog.

Every micro-batch of queries is answered with the batch search operators
and its hits are written to the output table as that batch's folder.  A
query arrives whole in one micro-batch, so its ranks are complete; replayed
batches write identical sibling folders and readers take one per batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tagloom.streaming.batches import batch_folder, read_all

# (catalog, micro-batch of queries) -> hits
Answer = Callable[[DataFrame, DataFrame], DataFrame]


def start_search_stream(
    queries: DataFrame,
    catalog: DataFrame,
    answer: Answer,
    root: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Answer each micro-batch of ``queries`` against ``catalog`` into ``root/hits``."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        answer(catalog, batch).write.parquet(batch_folder(f"{root}/hits", batch_id, None))

    writer = (queries.writeStream.foreachBatch(each_batch)
              .option("checkpointLocation", f"{root}/checkpoint"))
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def hits(spark: SparkSession, root: str, schema) -> DataFrame:
    """All hits written so far: the output table."""
    return read_all(spark, f"{root}/hits", schema)
