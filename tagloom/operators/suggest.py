"""Suggestions for searches: tags used together, and tags spelled almost the same."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagloom.plans.broadcast import join_small
from tagloom.plans.materialize import materialize

MAX_EDITS = 2


def _tag_items(catalog: DataFrame) -> DataFrame:
    """How many items hold each tag of a clean catalog."""
    return (catalog.select(F.explode(F.array_distinct("tags")).alias("tag"))
            .groupBy("tag").agg(F.count(F.lit(1)).alias("items")))


def related_tags(catalog: DataFrame, k: int = 10) -> DataFrame:
    """For every tag, the ``k`` tags with the largest share of common items.

    ``similarity`` is the number of items holding both tags over the number holding either.
    An item gives each pair of its tags once, in one order; pairs are counted map-side
    before they are shuffled, and the cut to ``k`` also starts map-side.
    """
    counts = materialize(_tag_items(catalog), "tag-items")
    tags = catalog.select(F.array_sort(F.array_distinct("tags")).alias("tags"))
    pairs = (tags.select("tags", F.posexplode("tags").alias("i", "a"))
             .select("a", F.explode(F.expr("slice(tags, i + 2, size(tags))")).alias("b"))
             .groupBy("a", "b").agg(F.count(F.lit(1)).alias("both")))
    for side in ("a", "b"):
        sizes = counts.select(F.col("tag").alias(side), F.col("items").alias(f"{side}_items"))
        pairs = join_small(pairs, sizes, side)
    similarity = F.col("both") / (F.col("a_items") + F.col("b_items") - F.col("both"))
    links = pairs.select("both", similarity.alias("similarity"), F.explode(F.array(
        F.struct(F.col("a").alias("tag"), F.col("b").alias("related_tag")),
        F.struct(F.col("b").alias("tag"), F.col("a").alias("related_tag")))).alias("link"))
    best = Window.partitionBy("tag").orderBy(F.desc("similarity"), F.desc("both"), "related_tag")
    return (links.select("link.tag", "link.related_tag", "both", "similarity")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k))


def _part_start(length: Column, part: Column) -> Column:
    """Where a text of ``length`` is cut so that its ``MAX_EDITS + 1`` parts are even (from 0)."""
    return F.floor(part * length / (MAX_EDITS + 1)).cast("int")


def _own_parts(text: Column) -> Column:
    """The parts of a text, each with the text's length and the part's number."""
    n = F.length(text)
    return F.transform(F.sequence(F.lit(0), F.lit(MAX_EDITS)), lambda i: F.struct(
        n.alias("length"), i.alias("part"),
        F.substring(text, _part_start(n, i) + 1, _part_start(n, i + 1) - _part_start(n, i))
        .alias("text")))


def _possible_parts(text: Column) -> Column:
    """Every part that a text within ``MAX_EDITS`` edits of this one could share with it."""
    size = F.length(text)
    shifts = F.sequence(F.lit(-MAX_EDITS), F.lit(MAX_EDITS))

    def at(n: Column, i: Column, shift: Column) -> Column:
        start, length = _part_start(n, i) + shift, _part_start(n, i + 1) - _part_start(n, i)
        fits = (start >= 0) & (start + length <= size)
        return F.when(fits, F.struct(n.alias("length"), i.alias("part"),
                                     F.substring(text, start + 1, length).alias("text")))

    lengths = F.sequence(F.greatest(size - MAX_EDITS, F.lit(0)), size + MAX_EDITS)
    parts = F.flatten(F.transform(lengths, lambda n: F.flatten(F.transform(
        F.sequence(F.lit(0), F.lit(MAX_EDITS)),
        lambda i: F.transform(shifts, lambda shift: at(n, i, shift))))))
    return F.array_distinct(F.filter(parts, lambda p: p.isNotNull()))


def term_suggestions(catalog: DataFrame, queries: DataFrame) -> DataFrame:
    """For every searched term that no item holds, the tags at most ``MAX_EDITS`` edits away.

    Case does not count as an edit.  Two edits leave at least one of a tag's three parts
    intact, at most two places away from where it was, so terms meet tags in an equi-join
    on such parts and only those candidates are compared in full.
    """
    tags = materialize(_tag_items(catalog), "tag-items")
    terms = (queries.select(F.explode("terms").alias("term")).where("term IS NOT NULL").distinct()
             .join(tags, F.col("term") == F.col("tag"), "left_anti"))
    wanted = materialize(terms.select(
        "term", F.explode(_possible_parts(F.lower("term"))).alias("shared")), "term-parts")
    offered = tags.select("tag", "items", F.explode(_own_parts(F.lower("tag"))).alias("shared"))
    edits = F.levenshtein(F.lower("term"), F.lower("tag"), MAX_EDITS)
    found = (join_small(offered, wanted, "shared")
             .select("term", F.col("tag").alias("suggestion"), edits.alias("distance"), "items")
             .where(F.col("distance") >= 0).distinct())
    order = Window.partitionBy("term").orderBy("distance", F.desc("items"), "suggestion")
    return found.withColumn("rank", F.row_number().over(order))
