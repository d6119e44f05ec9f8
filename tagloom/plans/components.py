"""Connected components of members that share links.

The input is a table of (member, link) rows: two members are connected when
they share a link, and so on transitively.  No pairs of members are formed, so
a link shared by a third of all members costs one row per member.

Every member starts with itself as its label.  In each round

* a link takes the smallest label among its members, and a member the smallest
  label among its links;
* the member named by an item's *old* label takes the item's new label too, so
  whole groups merge at once instead of one neighbour at a time;
* a member then takes the label of the member that its label names.

The last two steps let long chains converge in a number of rounds that grows
with the logarithm of their length.  Each round's labels are written to the
shared work folder, which cuts the lineage and survives lost executors.
Links and labels that very many members have are spread over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.plans.materialize import materialize
from tagloom.plans.skew import heavy_keys, key_counts, salted_join


def component_rounds(links: DataFrame, heavy_rows: int | None = None) -> tuple[DataFrame, int]:
    """(member, label) for every member of ``links``, and the rounds it took.

    ``links`` has the columns ``member`` and ``link``; the label is the smallest
    member of the component.
    """
    links = materialize(links.where("member IS NOT NULL AND link IS NOT NULL"), "links")
    heavy = materialize(heavy_keys(key_counts(links, "link"), "link", min_rows=heavy_rows),
                        "heavy-links")
    labelled = links.withColumn("label", F.col("member"))
    rounds, moved = 0, True
    while moved:
        rounds += 1
        smallest = labelled.groupBy("link").agg(F.min("label").alias("found"))
        step = materialize(
            salted_join(labelled, smallest, "link", spread_by="member", heavy=heavy)
            .groupBy("member").agg(F.min("label").alias("old"), F.min("found").alias("new")),
            "found-labels")
        # The member named by the old label gets the new one as well.
        passed_on = step.where("new < old").select(
            F.col("old").alias("member"), F.lit(None).cast(step.schema["old"].dataType).alias("old"),
            "new")
        step = materialize(step.unionByName(passed_on).groupBy("member").agg(
            F.min("old").alias("old"), F.min("new").alias("label")), "passed-labels")
        hop = step.select(F.col("member").alias("label"), F.col("label").alias("next"))
        labels = materialize(
            salted_join(step, hop, "label", "left", spread_by="member", min_rows=heavy_rows)
            .select("member", F.least("label", "next").alias("label"), "old"), "labels")
        moved = not labels.where("label < old").isEmpty()
        labels = labels.select("member", "label")
        labelled = links.join(labels, "member")
    return labels, rounds


def components(links: DataFrame, heavy_rows: int | None = None) -> DataFrame:
    """(member, label): every member with the smallest member of its component."""
    return component_rounds(links, heavy_rows)[0]
