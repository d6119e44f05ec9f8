"""Repairs of a catalog whose tags or keys were typed in several spellings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.operators.stats import ASCII_DIGITS, FULL_WIDTH_DIGITS, tag_form
from tagloom.plans.broadcast import join_small
from tagloom.plans.materialize import materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def unify_tags(catalog: DataFrame) -> DataFrame:
    """The clean ``catalog`` with one spelling for tags that differ only in case or white space.

    The spelling held by most items is kept, the smallest among equals.  Lists keep their
    length and order.  Only misspelled tags and the items holding them are joined; all
    other lists pass through unchanged.
    """
    tags = catalog.select("item_id", F.explode(F.array_distinct("tags")).alias("tag"))
    spellings = tags.groupBy("tag").agg(F.count(F.lit(1)).alias("items"))
    forms = spellings.groupBy(tag_form("tag").alias("form")).agg(
        F.min(F.struct((-F.col("items")).alias("rarity"), "tag"))["tag"].alias("kept"),
        F.collect_list("tag").alias("spellings"))
    replaced = materialize(
        forms.where(F.size("spellings") > 1)
        .select("kept", F.explode("spellings").alias("tag")).where("tag != kept"), "spellings")
    changes = join_small(tags, replaced, "tag").groupBy("item_id").agg(
        F.map_from_entries(F.collect_set(F.struct("tag", "kept"))).alias("kept"))
    unified = F.when(F.col("kept").isNull(), F.col("tags")).otherwise(
        F.transform("tags", lambda t: F.coalesce(F.try_element_at("kept", t), t)))
    return catalog.join(changes, "item_id", "left").select("item_id", unified.alias("tags"))


def repaired_key(item_id: Column | str) -> Column:
    """The key as it should have been typed: no white space, ASCII digits, a-z, and no
    zeros between a leading ``q`` and the number."""
    key = F.regexp_replace(item_id, r"[ \t\r\n]", "")
    key = F.translate(key, FULL_WIDTH_DIGITS + UPPER, ASCII_DIGITS + LOWER)
    return F.regexp_replace(key, "^q0+([0-9])", "q$1")


def merge_split_items(catalog: DataFrame) -> DataFrame:
    """One row per repaired key: ``item_id``, ``tags`` and the ``merged_keys`` it stands for.

    The correctly typed key comes first, the others follow in order; each adds the tags
    that are not in the list yet.
    """
    key = repaired_key("item_id")
    rows = catalog.select(key.alias("key"), F.struct(
        (F.col("item_id") != key).alias("odd"), "item_id", "tags").alias("row"))
    merged = rows.groupBy("key").agg(F.sort_array(F.collect_list("row")).alias("rows"))
    first = F.col("rows")[0]["tags"]
    return merged.select(
        F.col("key").alias("item_id"),
        F.concat(first, F.array_except(F.flatten("rows.tags"), first)).alias("tags"),
        F.col("rows.item_id").alias("merged_keys"))
