"""Jobs that repair or rewrite a whole catalog and store it as a new snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagloom.jobs.inputs import CATALOG_CTE, FOLDED_CTES, catalog, folded
from tagloom.operators import repair
from tagloom.plans.materialize import materialize
from tagloom.session import fresh_path
from tagloom.sources.snapshots import compact_snapshot, snapshot


def catalog_unify_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give tags that differ only in case or white space their most common spelling."""
    return snapshot(repair.unify_tags(catalog(spark, data_dir)), "unified-tags")


CATALOG_UNIFY_TAGS_SQL = (
    f"WITH {CATALOG_CTE}, "
    "uses AS (SELECT item_id, i, tag, "
    "lower(trim(regexp_replace(tag, '[ \\t\\r\\n]+', ' ', 'g'), ' ')) AS form "
    "FROM cat, unnest(tags) WITH ORDINALITY AS u(tag, i)), "
    "best AS (SELECT form, tag AS kept FROM uses GROUP BY form, tag QUALIFY row_number() OVER "
    "(PARTITION BY form ORDER BY count(DISTINCT item_id) DESC, tag) = 1), "
    "lists AS (SELECT item_id, list(kept ORDER BY i) AS tags FROM uses JOIN best USING (form) GROUP BY 1) "
    "SELECT item_id, coalesce(lists.tags, []::VARCHAR[]) AS tags FROM cat LEFT JOIN lists USING (item_id)"
)


def catalog_merge_split_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the items of one question whose number was typed in several ways."""
    # Written first: the merge is a second shuffle of whole lists, and the fold costs more.
    current = materialize(folded(spark, data_dir), "folded")
    return snapshot(repair.merge_split_items(current), "merged-items")


CATALOG_MERGE_SPLIT_ITEMS_SQL = (
    f"WITH {FOLDED_CTES}, "
    "forms AS (SELECT *, regexp_replace(translate(regexp_replace(item_id, '[ \\t\\r\\n]', '', 'g'), "
    "'０１２３４５６７８９ABCDEFGHIJKLMNOPQRSTUVWXYZ', '0123456789abcdefghijklmnopqrstuvwxyz'), "
    "'^q0+([0-9])', 'q\\1') AS form FROM folded), "
    "ranked AS (SELECT *, row_number() OVER (PARTITION BY form ORDER BY item_id <> form, item_id) AS r "
    "FROM forms), "
    "more AS (SELECT form, list(tag ORDER BY p) AS tags FROM (SELECT x.form, u.tag, "
    "min(x.r * 1000000 + u.i) AS p FROM ranked x, unnest(x.tags) WITH ORDINALITY AS u(tag, i) "
    "WHERE x.r > 1 GROUP BY 1, 2) JOIN (SELECT form, tags AS own FROM ranked WHERE r = 1) USING (form) "
    "WHERE NOT list_contains(own, tag) GROUP BY 1) "
    "SELECT r.form AS item_id, list_concat(first(r.tags ORDER BY r), "
    "coalesce(first(more.tags), []::VARCHAR[])) AS tags, list(r.item_id ORDER BY r) AS merged_keys "
    "FROM ranked r LEFT JOIN more ON r.form = more.form GROUP BY r.form"
)


def catalog_snapshot_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the catalog as few sorted files with separate key ranges, for fast key lookups."""
    return compact_snapshot(catalog(spark, data_dir), fresh_path(spark, "snapshot-compact"))
