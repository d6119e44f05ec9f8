"""Catalog statistics: vocabulary counts, approximate distinct and top tags,
a one-row health profile and the most edited items.

All of them aggregate with map-side partial aggregation, so a tag held by a
large share of the items or an item holding a large share of the log is
combined inside each task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def tag_item_counts(catalog: DataFrame) -> DataFrame:
    """One row per distinct tag: ``items`` holding it at least once, ``uses`` counting repeats.

    Each item's repeats are counted inside its row first, so the shuffle
    carries one row per (item, distinct tag) at most, pre-aggregated per tag.
    """
    per_item = catalog.select(F.explode(F.transform(
        F.array_distinct(F.filter("tags", lambda t: t.isNotNull())),
        lambda t: F.struct(t.alias("tag"),
                           F.size(F.filter("tags", lambda x: x == t)).alias("n")))).alias("e"))
    return per_item.groupBy(F.col("e.tag").alias("tag")).agg(
        F.count(F.lit(1)).alias("items"), F.sum("e.n").cast("long").alias("uses"))


def distinct_tags_approx(catalog: DataFrame, rsd: float = 0.01) -> DataFrame:
    """One row: HyperLogLog++ estimate of distinct non-null tags, and the exact item count."""
    rows = catalog.select(F.posexplode_outer("tags").alias("pos", "tag"))
    return rows.agg(
        F.approx_count_distinct("tag", rsd).cast("double").alias("distinct_tags"),
        F.count(F.when(F.col("pos").isNull() | (F.col("pos") == 0), 1)).alias("items"))


def top_tags_approx(catalog: DataFrame, k: int = 100, tracked: int = 10_000) -> DataFrame:
    """The ``k`` tags held by most items, with estimated item counts, from one pass.

    Uses the ``approx_top_k`` frequent-items sketch: every task keeps a
    bounded sketch (``tracked`` items) and sketches are merged, so memory does
    not grow with the vocabulary.  Each item counts once per tag.
    """
    tags = catalog.select(F.explode(F.array_distinct(
        F.filter("tags", lambda t: t.isNotNull()))).alias("tag"))
    top = tags.agg(F.expr(f"approx_top_k(tag, {int(k)}, {int(tracked)})").alias("top"))
    return top.select(F.posexplode("top").alias("pos", "e")).select(
        F.col("e.item").alias("tag"),
        F.col("e.count").cast("long").alias("est_items"),
        (F.col("pos") + 1).cast("int").alias("rank"))


def catalog_profile(catalog: DataFrame) -> DataFrame:
    """One-row health report of a raw catalog (null lists are counted, then taken as ``[]``)."""
    clean = F.coalesce(F.filter("tags", lambda t: t.isNotNull()), F.array().cast("array<string>"))
    rows = catalog.select(
        F.col("tags").isNull().alias("null_list"),
        clean.alias("tags"))
    rows = rows.select(
        "null_list",
        F.size("tags").alias("n"),
        (F.size("tags") != F.size(F.array_distinct("tags"))).alias("repeat"),
        F.posexplode_outer("tags").alias("pos", "tag"))
    first = F.col("pos").isNull() | (F.col("pos") == 0)

    def on_first(c):
        return F.when(first, c)

    per_tag = rows.groupBy("tag").agg(
        F.count(on_first(F.lit(1))).alias("items"),
        F.count(on_first(F.when(F.col("n") == 0, 1))).alias("empty_items"),
        F.count(on_first(F.when(F.col("null_list"), 1))).alias("null_lists"),
        F.count(on_first(F.when(F.col("repeat"), 1))).alias("items_with_repeat"),
        F.count("tag").alias("assignments"))
    return per_tag.agg(
        F.coalesce(F.sum("items"), F.lit(0)).cast("long").alias("items"),
        F.coalesce(F.sum("empty_items"), F.lit(0)).cast("long").alias("empty_items"),
        F.coalesce(F.sum("null_lists"), F.lit(0)).cast("long").alias("null_lists"),
        F.coalesce(F.sum("items_with_repeat"), F.lit(0)).cast("long").alias("items_with_repeat"),
        F.coalesce(F.sum("assignments"), F.lit(0)).cast("long").alias("assignments"),
        F.count("tag").alias("distinct_tags"))


def most_changed_items(changes: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` items with most distinct changes, ties by item_id, with ``rank``."""
    counts = (changes.where(F.col("item_id").isNotNull())
              .select("item_id", "seq").distinct()
              .groupBy("item_id").agg(F.count(F.lit(1)).alias("changes")))
    top = counts.orderBy(F.col("changes").desc(), "item_id").limit(k)
    # At most k rows reach this window.
    w = Window.orderBy(F.col("changes").desc(), "item_id")
    return top.select("item_id", "changes", F.row_number().over(w).cast("int").alias("rank"))


# Full-width digits and their ASCII forms, for folding typed question numbers.
FULL_WIDTH_DIGITS = "０１２３４５６７８９"
ASCII_DIGITS = "0123456789"


def key_form(item_id) -> Column:
    """A key's spelling-insensitive form: no space, tab, CR or LF, lower case, ASCII
    digits, and no leading zeros in the number after the first letter."""
    c = F.regexp_replace(F.col(item_id) if isinstance(item_id, str) else item_id, r"[ \t\r\n]", "")
    c = F.lower(F.translate(c, FULL_WIDTH_DIGITS, ASCII_DIGITS))
    return F.regexp_replace(c, r"^(\D*)0+(\d)", "$1$2")


def tag_form(tag) -> Column:
    """A tag's spelling-insensitive form: lower case, runs of space, tab, CR and LF
    collapsed to one space, no leading or trailing space."""
    c = F.regexp_replace(F.col(tag) if isinstance(tag, str) else tag, r"[ \t\r\n]+", " ")
    return F.lower(F.trim(c))


def _variants(spellings: DataFrame, column: str, form, name: str) -> DataFrame:
    forms = spellings.select(form(column).alias(name), F.col(column).alias("spelling"))
    return (forms.groupBy(name)
            .agg(F.sort_array(F.collect_set("spelling")).alias("variants"))
            .where(F.size("variants") > 1)
            .select(name, "variants", F.size("variants").alias("count")))


def key_variants(catalog: DataFrame, changes: DataFrame) -> DataFrame:
    """Item keys of the catalog and the change log that differ only in spelling.

    One row per spelling-insensitive key held by two or more distinct keys,
    with the keys sorted.  Keys are reduced to distinct spellings (partial
    aggregation) before they are grouped.
    """
    keys = (catalog.select("item_id")
            .unionByName(changes.where(F.col("item_id").isNotNull()).select("item_id"))
            .distinct())
    return _variants(keys, "item_id", key_form, "key")


def tag_variants(catalog: DataFrame) -> DataFrame:
    """Tags of the catalog that differ only in case or white space.

    One row per spelling-insensitive tag written in two or more ways, with
    the spellings sorted.
    """
    tags = catalog.select(F.explode("tags").alias("tag")).where(F.col("tag").isNotNull()).distinct()
    return _variants(tags, "tag", tag_form, "tag_form")
