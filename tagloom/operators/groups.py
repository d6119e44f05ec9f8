"""Groups of items connected through shared tags (see :mod:`tagloom.plans.components`)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.plans.components import components


def related_groups(catalog: DataFrame, heavy_rows: int | None = None) -> DataFrame:
    """``item_id`` and ``group_id`` (smallest item_id of its component) for every item.

    Items without tags form their own group.
    """
    links = catalog.select(F.col("item_id").alias("member"),
                           F.explode(F.array_distinct("tags")).alias("link"))
    labels = components(links, heavy_rows).toDF("item_id", "group_id")
    return (catalog.select("item_id").join(labels, "item_id", "left")
            .select("item_id", F.coalesce("group_id", "item_id").alias("group_id")))
