"""Audit trail of a change log: what each change did and the item's list right after it.

Events of an item (its catalog row first, then its changes in order) fall
into *segments* that start at a reset: the catalog row, an overwrite, or the
first change of an item absent from the catalog.  Within a segment the list
is the reset's list followed by the tags that later changes add, in order of
first appearance, so:

* a change's segment is found with windows over its item, after one shuffle;
  only items too busy for one task take two distributed row numberings
  (events per item, and events per item and kind);
* each segment's first appearances are reduced with a partial aggregation
  per (segment, tag) into one sorted list per segment, bounded by the
  segment's distinct tags rather than by its length;
* every change meets its segment's row in an equi-join that spreads heavy
  segments over several tasks, and keeps the entries that appeared at or
  before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagloom.plans import ordinal
from tagloom.plans.materialize import materialize
from tagloom.plans.ordinal import number_rows
from tagloom.plans.settings import setting
from tagloom.plans.skew import heavy_keys, salted_join


def _busy_segments(events: DataFrame, at: list[Column]) -> DataFrame:
    """``n``, ``reset``, ``k`` and ``last`` of the events of items too busy for one task."""
    # n: position of the event within its item; a reset is the first event or an overwrite.
    ev = number_rows(events.distinct(), ["item_id"], at, "n", "bigint")
    ev = ev.withColumn("reset", F.col("overwrite") | (F.col("n") == 1))
    # m: position among the item's events of the same kind (reset or not).
    ev = number_rows(ev, ["item_id", "reset"], at, "m", "bigint")
    # k: the segment, i.e. how many resets came up to this event.
    k = F.when(F.col("reset"), F.col("m")).otherwise(F.col("n") - F.col("m"))
    ev = materialize(ev.withColumn("k", k).drop("m"), "busy-events")
    ends = ev.where("reset").select("item_id", (F.col("n") - 1).alias("n"), F.lit(True).alias("last"))
    return ev.join(ends, ["item_id", "n"], "left").withColumn("last", F.coalesce("last", F.lit(False)))


def segments(start: DataFrame | None, changes: DataFrame) -> DataFrame:
    """Every event of an item with its position ``n``, whether it is a ``reset``, the segment
    ``k`` (from 1) that it belongs to, and whether a reset follows it (``last``).

    Catalog rows are events of kind 0.  Re-delivered copies of a change count once.
    """
    ev = changes.select("item_id", F.lit(1).alias("kind"), "seq", "tags", "overwrite")
    if start is not None:
        ev = start.select("item_id", F.lit(0).alias("kind"), F.lit(None).cast("long").alias("seq"),
                          "tags", F.lit(True).alias("overwrite")).unionByName(ev)
    at = [F.col("kind"), F.col("seq")]

    most = setting(ev.sparkSession, "groupRows", ordinal.MOST_GROUP_ROWS)
    busy = materialize(ev.groupBy("item_id").count().where(F.col("count") > most).select("item_id"), "busy-items")

    # One shuffle brings the events of all other items together; every window below uses it.
    item = Window.partitionBy("item_id").orderBy(*at)
    few = ev.join(F.broadcast(busy), "item_id", "left_anti")
    few = (few.withColumn("copy", F.lag("seq").over(item) == F.col("seq"))
           .where(~F.coalesce("copy", F.lit(False))).drop("copy")
           .withColumn("n", F.row_number().over(item).cast("long"))
           .withColumn("last", F.coalesce(F.lead("overwrite").over(item), F.lit(False)))
           .withColumn("reset", F.col("overwrite") | (F.col("n") == 1))
           .withColumn("k", F.sum(F.col("reset").cast("long")).over(
               item.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    if not busy.isEmpty():
        few = few.unionByName(_busy_segments(ev.join(F.broadcast(busy), "item_id", "left_semi"), at))
    return materialize(few, "history-events")


def tag_history(
    start: DataFrame | None,
    changes: DataFrame,
    heavy_rows: int | None = None,
) -> DataFrame:
    """One row per change: seq, item_id, action, tags_after, changed."""
    ev = segments(start, changes).withColumn("seg", F.struct("item_id", "k"))

    plain = ev.where(~F.col("reset"))
    # First appearance of every tag among a segment's plain changes; a change's
    # distinct tags keep the order of their first occurrence in it.
    occ = plain.select("seg", "n", F.posexplode(F.array_distinct("tags")).alias("pos", "tag"))
    first = occ.groupBy("seg", "tag").agg(
        F.min("n").alias("fn"), F.min_by("pos", F.col("n")).alias("fp"))
    lists = first.groupBy("seg").agg(
        F.sort_array(F.collect_list(F.struct("fn", "fp", "tag"))).alias("seen"))
    segs = (ev.where("reset").select("seg", F.col("tags").alias("base_tags"))
            .join(lists, "seg", "left"))
    seg_sizes = plain.groupBy("seg").agg(F.count(F.lit(1)).alias("rows"))
    heavy = heavy_keys(seg_sizes, "seg", "rows", heavy_rows)
    plain = salted_join(plain, segs, "seg", spread_by="n", heavy=heavy)

    seen = F.coalesce(F.col("seen"), F.array().cast(lists.schema["seen"].dataType))
    base_tags = F.col("base_tags")
    added_by_now = F.filter(seen, lambda x: (x["fn"] <= F.col("n"))
                            & ~F.array_contains(base_tags, x["tag"]))
    grew = F.exists(seen, lambda x: (x["fn"] == F.col("n"))
                    & ~F.array_contains(base_tags, x["tag"]))
    plain_rows = plain.select(
        "seq", "item_id", "n", "overwrite", "kind", "last",
        F.concat(base_tags, F.transform(added_by_now, lambda x: x["tag"])).alias("tags_after"),
        grew.alias("grew"))

    grown = plain_rows.select("seq", "item_id", F.lit("append").alias("action"), "tags_after",
                              F.col("grew").alias("changed"))

    resets = ev.where("reset").select("seq", "item_id", "n", "kind", "overwrite", "last", F.col("tags").alias("tags_after"))
    # The list just before a reset is the one that the segment before it ended with.
    columns = ["item_id", (F.col("n") + 1).alias("n"), F.col("tags_after").alias("prev")]
    before = plain_rows.where("last").select(*columns).unionByName(resets.where("last").select(*columns))
    first_event = F.col("n") == 1
    action: Column = F.when(first_event, "insert").otherwise("overwrite")
    changed = first_event | ~F.col("prev").eqNullSafe(F.col("tags_after"))
    return grown.unionByName(resets.where("kind = 1").join(before, ["item_id", "n"], "left").select(
        "seq", "item_id", action.alias("action"), "tags_after", changed.alias("changed")))
