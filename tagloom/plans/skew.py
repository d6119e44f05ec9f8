"""Joins that stay balanced when one key holds a large share of the rows.

``salted_join`` joins a large table to a table holding at most one row per
key.  Keys with many rows on the large side ("heavy keys") are found with a
partial aggregation.  A key is heavy from ``min_rows`` rows and from a
10,000th of all rows on, so at most 10,000 keys can be heavy: every one of
them is spread, and their list is small enough to broadcast.  A heavy key's
rows are spread over several salts by a hash of a row column, and its single
lookup row is replicated once per salt, so the shuffle join sends each salt of
a heavy key to a different task.  All other keys get salt 0 and join as usual.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.plans.settings import setting

# A key with at least this many rows is spread over several tasks
# (session setting spark.tagloom.heavyKeyRows).
HEAVY_KEY_ROWS = 1_000_000
# No more keys than this can hold the share of rows that makes a key heavy.
MOST_HEAVY_KEYS = 10_000


def heavy_keys(
    counts: DataFrame,
    key: str,
    count_col: str = "count",
    min_rows: int | None = None,
) -> DataFrame:
    """(key, salts): every heavy key of ``counts``, with the number of salts that spreads
    it to about the threshold's rows per task.  An unset ``min_rows`` comes from the
    session settings."""
    spark = counts.sparkSession
    if min_rows is None:
        min_rows = setting(spark, "heavyKeyRows", HEAVY_KEY_ROWS)
    total, most = counts.agg(F.sum(count_col), F.max(count_col)).first()
    threshold = max(min_rows, -(-(total or 0) // MOST_HEAVY_KEYS))
    if (most or 0) < threshold:
        return spark.createDataFrame([], counts.select(
            key, F.lit(1).alias("_salts")).schema)
    salts = F.ceil(F.col(count_col) / F.lit(threshold)).cast("int")
    return counts.where(F.col(count_col) >= threshold).select(key, salts.alias("_salts"))


def key_counts(rows: DataFrame, key: str) -> DataFrame:
    """Rows per key, computed with map-side partial aggregation."""
    return rows.groupBy(key).count()


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    spread_by: Column | str | None = None,
    heavy: DataFrame | None = None,
    min_rows: int | None = None,
) -> DataFrame:
    """``rows.join(lookup, key, how)`` where ``lookup`` has at most one row per key.

    ``how`` must keep the left side's rows or a subset of them: ``inner``,
    ``left``, ``left_semi`` or ``left_anti``.  ``spread_by`` is the row column
    hashed to pick a salt (all columns by default); ``heavy`` may pass in
    precomputed heavy keys (from :func:`heavy_keys`).
    """
    if how not in ("inner", "left", "left_outer", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type for a salted join: {how}")
    if heavy is None:
        heavy = heavy_keys(key_counts(rows, key), key, min_rows=min_rows)
    heavy = F.broadcast(heavy)
    spread = F.col(spread_by) if isinstance(spread_by, str) else spread_by
    if spread is None:
        spread = F.struct(*[F.col(c) for c in rows.columns])
    salted_rows = rows.join(heavy, key, "left").withColumn(
        "_salt", F.when(F.col("_salts").isNull(), F.lit(0))
        .otherwise(F.pmod(F.xxhash64(spread), F.col("_salts")).cast("int"))).drop("_salts")
    salted_lookup = lookup.join(heavy, key, "left").select(
        "*", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_salts"), F.lit(1)) - 1))
        .alias("_salt")).drop("_salts")
    return salted_rows.join(salted_lookup, [key, "_salt"], how).drop("_salt")
