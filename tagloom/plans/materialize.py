"""Cutting lineage by writing an intermediate result to the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tagloom.session import fresh_path


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the work root and return it read back.

    Later stages read the written table instead of recomputing ``df``; the
    table survives the loss of any executor, unlike a cached copy.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
