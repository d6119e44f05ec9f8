"""Items whose tags are nearly the same, probably entered twice.

Two items are alike when the tags that both hold are at least two thirds of those that
at least one of them holds.  Items with equal tags form one set, which is compared once,
however many items have it.

Different sets meet by prefix filtering.  Sets of s and t tags are alike only with
o = ceil(2 (s + t) / 5) common tags, so if both list their tags from the rarest on, the
first s - o + k tags of one and the first t - o + k of the other have k in common, for any
k up to o.  Only sets that share such k tags are compared.  A single tag is shared by far
too many of the small sets that most items have, so k is up to 3; it is less only where
long prefixes would give too many groups of k tags.  No pair is missed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.plans.broadcast import join_small
from tagloom.plans.materialize import materialize
from tagloom.plans.skew import heavy_keys, salted_join


def rarest_first(sets: DataFrame) -> DataFrame:
    """``rep`` and the tags of its set, from the one that fewest sets hold."""
    tags = sets.select("rep", F.explode("set").alias("tag"))
    counts = materialize(tags.groupBy("tag").agg(F.count(F.lit(1)).alias("held")), "tag-counts")
    ordered = F.sort_array(F.collect_list(F.struct("held", "tag")))
    return join_small(tags, counts, "tag").groupBy("rep").agg(ordered.alias("tags"))


def _groups(tags: Column, k: int, *seed: Column) -> Column:
    """A hash of ``seed`` and the tags for every ``k`` of ``tags``, each in the given order."""
    if k == 1:
        return F.transform(tags, lambda x: F.xxhash64(*seed, x))
    return F.flatten(F.transform(tags, lambda x, i: _groups(F.slice(tags, i + 2, F.size(tags)), k - 1, *seed, x)))


def _signatures(sets: DataFrame, smaller: bool) -> DataFrame:
    """``rep`` with a ``sign`` for every group of tags that its set may share with an alike one.

    ``s`` is the size of the smaller set and ``t`` that of the larger one.
    """
    size = F.size("tags")
    others = F.sequence(size, F.floor(size * 3 / 2).cast("int")) if smaller else F.sequence(
        F.ceil(size * 2 / 3).cast("int"), size)
    s, t = ("own", "other") if smaller else ("other", "own")
    pairs = (sets.select("rep", "tags", size.alias("own"), F.explode(others).alias("other"))
             .withColumn("common", F.ceil((F.col("own") + F.col("other")) * 2 / 5).cast("int"))
             .where(F.col("common") < F.col(t)))  # else only equal sets are alike
    spare = F.col(t) - F.col("common")

    def signs(k: int) -> Column:
        return _groups(F.slice("tags", 1, F.col("own") - F.col("common") + k)["tag"], k, F.col(s), F.col(t))

    found = (F.when((F.col("common") >= 3) & (spare <= 4), signs(3))
             .when((F.col("common") >= 2) & (spare <= 10), signs(2)).otherwise(signs(1)))
    return pairs.select("rep", F.col(s).alias("s"), F.col(t).alias("t"), F.explode(found).alias("sign"))


def sets_to_compare(ordered: DataFrame) -> DataFrame:
    """Every pair (``rep``, ``other``) of different sets that may be alike, once; ``ordered`` lists
    the tags of each set from the rarest on."""
    larger = _signatures(ordered, smaller=False).select(
        F.col("rep").alias("other"), F.col("s").alias("s2"), F.col("t").alias("t2"), "sign")
    return (_signatures(ordered, smaller=True).join(larger, "sign").where("s = s2 AND t = t2")
            .where((F.col("s") < F.col("t")) | (F.col("rep") < F.col("other"))).select("rep", "other").distinct())


def alike_sets(sets: DataFrame) -> DataFrame:
    """(``rep``, ``other``, ``similarity``) for both directions of every pair of different sets
    (``rep``, ``set``) that are alike."""
    met = sets_to_compare(materialize(rarest_first(sets), "sets-by-rarity"))
    compared = (met.join(sets.select("rep", F.col("set").alias("a")), "rep")
                .join(sets.select(F.col("rep").alias("other"), F.col("set").alias("b")), "other"))
    common = F.size(F.array_intersect("a", "b"))
    compared = compared.select("rep", "other", common.alias("common"), (F.size("a") + F.size("b")).alias("sizes"))
    found = materialize(compared.where(5 * F.col("common") >= 2 * F.col("sizes")).select(
        "rep", "other", (F.col("common") / (F.col("sizes") - F.col("common"))).alias("similarity")), "alike-sets")
    return found.unionByName(found.select(F.col("other").alias("rep"), F.col("rep").alias("other"), "similarity"))


def _named(other: Column, similarity: Column) -> Column:
    """The smallest value is the most similar item, the first by key among equals."""
    return F.min(F.struct((-similarity).alias("distance"), other.alias("twin")))


def near_same_items(catalog: DataFrame, heavy_rows: int | None = None) -> DataFrame:
    """``item_id``, ``twin_id`` (the most similar other item), ``similarity`` and ``alike_items`` (how
    many items are alike) of every item that is alike to another; ``catalog`` is clean."""
    items = materialize(catalog.select("item_id", F.array_sort(F.array_distinct("tags")).alias("set"))
                        .where(F.size("set") > 0), "tag-sets")
    # The first item with a set stands for it.
    sets = materialize(items.groupBy("set").agg(F.min("item_id").alias("rep"), F.count(F.lit(1)).alias("n")),
                       "different-sets")
    members = materialize(salted_join(items, sets, "set", spread_by="item_id",
                                      heavy=heavy_keys(sets, "set", "n", heavy_rows)).drop("set"), "set-members")
    second = members.where("item_id != rep").groupBy("rep").agg(F.min("item_id").alias("second"))
    others = (alike_sets(sets).join(sets.select(F.col("rep").alias("other"), F.col("n").alias("m")), "other")
              .groupBy("rep").agg(F.sum("m").alias("others"), _named(F.col("other"), F.col("similarity")).alias("best")))
    known = materialize(second.join(others, "rep", "full_outer"), "set-twins")
    found = salted_join(members, known, "rep", spread_by="item_id", heavy=heavy_keys(sets, "rep", "n", heavy_rows))
    same = F.when(F.col("item_id") == F.col("rep"), F.col("second")).otherwise(F.col("rep"))
    several = F.col("n") > 1
    return found.select(
        "item_id", F.when(several, same).otherwise(F.col("best.twin")).alias("twin_id"),
        F.when(several, 1.0).otherwise(-F.col("best.distance")).alias("similarity"),
        (F.col("n") - 1 + F.coalesce("others", F.lit(0))).alias("alike_items"))
