"""Alerts for saved searches: which change made an item match a search, or stop matching.

Between two resets (see :mod:`tagloom.operators.history`) an item's list only grows, so a
search matches from the first event of the segment that brings one of its terms, until
the next reset.  Each segment's tags, with where they first appear, are therefore put
together with those of the reset that ends it.  That is all it takes to tell the segment's
alerts, so the searches come to the segments, and their far more numerous matches stay there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.operators.history import segments
from tagloom.operators.search import query_terms
from tagloom.plans.broadcast import join_small
from tagloom.plans.materialize import materialize
from tagloom.plans.places import matches, part_count


def saved_search_alerts(start: DataFrame, changes: DataFrame, queries: DataFrame) -> DataFrame:
    """One row per search and change that brought the change's item into the search's
    results (``entered``) or took it out (``left``)."""
    events = segments(start, changes)
    segment = ["item_id", "k"]
    own = (events.select(*segment, "n", "seq", "reset", F.explode("tags").alias("tag"))
           .groupBy(*segment, "tag").agg(F.min("n").alias("n"), F.min_by("seq", "n").alias("seq"),
                                         F.max("reset").alias("at_reset")))
    # A reset ends the segment before it; events without a seq are catalog rows, which alert nobody.
    ends = events.where("reset AND seq IS NOT NULL").select(
        "item_id", (F.col("k") - 1).alias("k"), F.col("seq").alias("end"), "tags")
    own = own.join(ends.drop("tags"), segment, "left").withColumn("next", F.lit(False))
    after = ends.select(*segment, "end", F.explode("tags").alias("tag"), F.lit(True).alias("next"))
    tags = materialize(own.unionByName(after, allowMissingColumns=True), "segment-tags")

    terms = query_terms(queries).select("query_id", "tag")
    dealt = tags.repartition(part_count(tags.sparkSession, matches(tags, terms, "tag")), *segment)
    spans = join_small(dealt, terms, "tag").groupBy("query_id", *segment).agg(
        F.min_by("seq", "n").alias("seq"), F.coalesce(F.max("at_reset"), F.lit(False)).alias("at_reset"),
        F.max(~F.col("next")).alias("held"), F.max("next").alias("held_after"), F.max("end").alias("end"))
    grew = F.when(F.col("held") & ~F.col("at_reset"), F.col("seq"))
    turned = F.when(F.col("held") != F.col("held_after"), F.col("end"))
    alerts = F.array(F.struct(grew.alias("seq"), F.lit("entered").alias("alert")),
                     F.struct(turned.alias("seq"), F.when(F.col("held"), "left").otherwise("entered").alias("alert")))
    return (spans.select("query_id", "item_id", F.explode(alerts).alias("a"))
            .select("query_id", "a.seq", "item_id", "a.alert").where("seq IS NOT NULL"))
