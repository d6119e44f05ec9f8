"""Joins that broadcast a side only after checking its size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagloom.plans.settings import setting

# Largest row count and size of a side that is broadcast to every executor (session
# settings spark.tagloom.broadcastMaxRows and spark.tagloom.broadcastMaxBytes).
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 64 * 1024 * 1024


def _value_bytes(value: Column, kind: T.DataType) -> Column:
    """About how many bytes ``value`` takes in memory."""
    if isinstance(kind, (T.StringType, T.BinaryType)):
        size = F.octet_length(value) + 8
    elif isinstance(kind, T.StructType):
        size = sum((_value_bytes(value[f.name], f.dataType) for f in kind.fields), F.lit(8))
    elif isinstance(kind, T.ArrayType) and isinstance(kind.elementType, T.StringType):
        size = F.octet_length(F.array_join(value, "")) + 8 * F.size(value) + 8
    elif isinstance(kind, T.ArrayType):
        size = F.aggregate(value, F.lit(8).cast("long"), lambda total, x: total
                           + _value_bytes(x, kind.elementType).cast("long"))
    else:
        size = F.lit(8)
    return F.coalesce(size.cast("long"), F.lit(8).cast("long"))


def measured_size(df: DataFrame) -> tuple[int, int]:
    """Rows and approximate bytes of ``df``, from one distributed aggregation."""
    row = sum((_value_bytes(df[f"`{f.name}`"], f.dataType) for f in df.schema.fields), F.lit(0))
    rows, size = df.agg(F.count(F.lit(1)), F.coalesce(F.sum(row), F.lit(0))).first()
    return rows, size


def fits_broadcast(
    df: DataFrame, max_rows: int | None = None, max_bytes: int | None = None
) -> bool:
    """Whether ``df`` is within both broadcast limits (measured)."""
    spark = df.sparkSession
    if max_rows is None:
        max_rows = setting(spark, "broadcastMaxRows", BROADCAST_MAX_ROWS)
    if max_bytes is None:
        max_bytes = setting(spark, "broadcastMaxBytes", BROADCAST_MAX_BYTES)
    rows, size = measured_size(df)
    return rows <= max_rows and size <= max_bytes


def join_small(
    big: DataFrame,
    small: DataFrame,
    on,
    how: str = "inner",
    max_rows: int | None = None,
    max_bytes: int | None = None,
) -> DataFrame:
    """Join ``big`` to ``small``, broadcasting ``small`` when it is within both limits.

    Rows and bytes are measured with one aggregation over ``small``; above a
    limit the join is left to a shuffle, where adaptive execution splits
    skewed partitions.
    """
    if fits_broadcast(small, max_rows, max_bytes):
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)
