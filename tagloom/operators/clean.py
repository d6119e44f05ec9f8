"""Validation of the catalog, the change log and typed entries.

Every other operator reads the canonical forms produced here: tag lists are
never null and hold no null tags, every change has a key and an explicit
overwrite flag, and re-delivered copies of a change appear once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.functions.columns import clean_tags, item_key, parse_tags


def clean_catalog(catalog: DataFrame) -> DataFrame:
    """One row per catalog row: ``item_id`` exactly as stored, tags cleaned."""
    return catalog.select("item_id", clean_tags("tags").alias("tags"))


def _distinct_changes(changes: DataFrame) -> DataFrame:
    # Rows sharing a seq are exact copies of one change, so removing whole-row
    # duplicates leaves one row per seq (a hash aggregation).
    return changes.distinct()


def clean_changes(changes: DataFrame, keep_times: bool = True,
                  drop_copies: bool = True) -> DataFrame:
    """The applicable change log: one row per seq, keyed rows only.

    A null tag list becomes ``[]``, null tags are dropped, a null overwrite
    flag is false; ``item_id`` is kept exactly as given.  Rows with a null
    key are left out (see :func:`reject_changes`).  ``drop_copies=False``
    keeps re-delivered copies, for consumers that are insensitive to them
    (the fold), saving a shuffle of the whole log.
    """
    cols = [
        "seq",
        "item_id",
        clean_tags("tags").alias("tags"),
        F.coalesce(F.col("overwrite"), F.lit(False)).alias("overwrite"),
    ]
    if keep_times:
        cols += ["entered_at", "arrived_at"]
    keyed = changes.where(F.col("item_id").isNotNull())
    if drop_copies:
        keyed = _distinct_changes(keyed)
    return keyed.select(*cols)


def reject_changes(changes: DataFrame) -> DataFrame:
    """Quarantine: one row per distinct seq whose change names no item."""
    return (changes.where(F.col("item_id").isNull())
            .select("seq", "arrived_at", F.lit("null item_id").alias("reason")).distinct())


def entry_keys(entries: DataFrame) -> DataFrame:
    """``seq`` and the item key made from each typed question number."""
    return entries.select("seq", item_key("number").alias("item_id"))


def entry_tags(entries: DataFrame) -> DataFrame:
    """``seq`` and the tag list parsed from each entry's comma-separated text."""
    return entries.select("seq", parse_tags("tag_text").alias("tags"))


def entries_to_changes(entries: DataFrame) -> DataFrame:
    """Change rows from typed entries, one per entry (null numbers give null keys)."""
    return entries.select(
        "seq",
        item_key("number").alias("item_id"),
        parse_tags("tag_text").alias("tags"),
        F.coalesce(F.col("overwrite"), F.lit(False)).alias("overwrite"),
    )


def reject_entries(entries: DataFrame) -> DataFrame:
    """Quarantine: entries without a question number, which cannot become a change."""
    return (entries.where(F.col("number").isNull())
            .select("seq", "entered_at", F.lit("null number").alias("reason")))


def applicable_entries(entries: DataFrame) -> DataFrame:
    """Change rows of the entries that carry a question number."""
    return entries_to_changes(entries.where(F.col("number").isNotNull()))


def latest_change_per_item(changes: DataFrame) -> DataFrame:
    """For each item, its change with the highest ``seq``.

    ``max_by`` aggregates map-side first, so an item with a huge share of the
    log does not gather its history in one task.
    """
    latest = F.max_by(F.struct("seq", "tags", "overwrite"), F.col("seq"))
    return (changes.groupBy("item_id").agg(latest.alias("c"))
            .select("c.seq", "item_id", "c.tags", "c.overwrite"))
