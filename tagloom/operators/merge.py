"""Keyed merges of at most one incoming row per item into a catalog.

Each returns the whole new catalog, untouched items included.  The rules:

* insert: an absent key stores the incoming tags verbatim (repeats kept);
* overwrite: the incoming list replaces the stored one verbatim, creating
  the key if absent (an empty list keeps its key);
* append: the stored list, followed by each incoming tag not already in the
  list as extended so far (stored repeats stay, incoming repeats added once).

Incoming rows meet the catalog in one equi-join on ``item_id``; both sides
have at most one row per key, so no key can be heavy.  Sorting a change log
into existing and new items joins the whole log, so there a heavy item is
spread over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.functions.columns import append_unseen
from tagloom.plans.skew import salted_join


def items_existing(changes: DataFrame, catalog: DataFrame) -> DataFrame:
    """Changes whose item is already in the catalog (they overwrite or append)."""
    hits = salted_join(changes, catalog.select("item_id"), "item_id", "left_semi", spread_by="seq")
    return hits.select(*changes.columns)


def items_missing(changes: DataFrame, catalog: DataFrame) -> DataFrame:
    """Changes whose item is new to the catalog (they create items)."""
    new = salted_join(changes, catalog.select("item_id"), "item_id", "left_anti", spread_by="seq")
    return new.select(*changes.columns)


def _outer(catalog: DataFrame, incoming: DataFrame) -> DataFrame:
    old = catalog.select("item_id", F.col("tags").alias("old"))
    new = incoming.select("item_id", F.col("tags").alias("new"), *(
        [F.col("overwrite")] if "overwrite" in incoming.columns else []))
    return old.join(new, "item_id", "full_outer")


def tags_insert(catalog: DataFrame, incoming: DataFrame) -> DataFrame:
    """Add absent keys with their incoming tags; existing items stay as they are."""
    added = incoming.join(catalog.select("item_id"), "item_id", "left_anti")
    return catalog.select("item_id", "tags").unionByName(added.select("item_id", "tags"))


def tags_overwrite(catalog: DataFrame, incoming: DataFrame) -> DataFrame:
    """Replace the lists of the incoming keys verbatim, creating absent keys."""
    j = _outer(catalog, incoming)
    return j.select("item_id", F.when(F.col("new").isNotNull(), F.col("new"))
                    .otherwise(F.col("old")).alias("tags"))


def tags_append(catalog: DataFrame, incoming: DataFrame) -> DataFrame:
    """Append unseen incoming tags to existing items; incoming keys not in the catalog are ignored."""
    new = incoming.select("item_id", F.col("tags").alias("new"))
    j = catalog.join(new, "item_id", "left")
    return j.select("item_id", append_unseen("tags", "new").alias("tags"))


def tags_upsert(catalog: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply one change per item: insert if absent, overwrite if flagged, else append."""
    j = _outer(catalog, changes)
    tags = (F.when(F.col("old").isNull(), F.col("new"))
            .when(F.col("new").isNull(), F.col("old"))
            .when(F.col("overwrite"), F.col("new"))
            .otherwise(append_unseen("old", "new")))
    return j.select("item_id", tags.alias("tags"))
