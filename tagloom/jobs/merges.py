"""Jobs applying at most one change per item, and sorting changes into existing and new items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagloom.jobs.inputs import CATALOG_CTE, CHANGES_CTE, catalog, change_rows, fold_rows
from tagloom.operators import clean, merge


def items_existing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes whose item already exists."""
    return merge.items_existing(change_rows(spark, data_dir), catalog(spark, data_dir))


ITEMS_EXISTING_SQL = (
    f"WITH {CHANGES_CTE} SELECT seq, item_id, tags, overwrite FROM chg "
    "WHERE item_id IN (SELECT item_id FROM tag_catalog)"
)


def items_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes whose item is new."""
    return merge.items_missing(change_rows(spark, data_dir), catalog(spark, data_dir))


ITEMS_MISSING_SQL = (
    f"WITH {CHANGES_CTE} SELECT seq, item_id, tags, overwrite FROM chg c "
    "WHERE NOT EXISTS (SELECT 1 FROM tag_catalog k WHERE k.item_id = c.item_id)"
)


def _latest(spark: SparkSession, data_dir: str) -> DataFrame:
    # The latest change per item is the same with or without re-delivered copies.
    return clean.latest_change_per_item(fold_rows(spark, data_dir))


_LATEST = (
    f"{CATALOG_CTE}, {CHANGES_CTE}, latest AS (SELECT * FROM chg "
    "QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY seq DESC) = 1)"
)
# For each catalog item with a latest change: its unseen incoming tags, in order.
_APPENDED = (
    "app AS (SELECT l.item_id, list(u.t ORDER BY u.i) AS added FROM latest l "
    "JOIN cat c ON l.item_id = c.item_id, unnest(l.tags) WITH ORDINALITY AS u(t, i) "
    "WHERE NOT list_contains(c.tags, u.t) AND u.i = list_position(l.tags, u.t) GROUP BY 1)"
)


def tags_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """New items added with their tags; existing items untouched."""
    return merge.tags_insert(catalog(spark, data_dir), _latest(spark, data_dir))


TAGS_INSERT_SQL = (
    f"WITH {_LATEST} SELECT item_id, tags FROM cat UNION ALL "
    "SELECT item_id, tags FROM latest WHERE item_id NOT IN (SELECT item_id FROM cat)"
)


def tags_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incoming lists replace stored ones; absent items are created."""
    return merge.tags_overwrite(catalog(spark, data_dir), _latest(spark, data_dir))


TAGS_OVERWRITE_SQL = (
    f"WITH {_LATEST} SELECT coalesce(l.item_id, c.item_id) AS item_id, "
    "CASE WHEN l.item_id IS NOT NULL THEN l.tags ELSE c.tags END AS tags "
    "FROM cat c FULL OUTER JOIN latest l ON c.item_id = l.item_id"
)


def tags_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unseen incoming tags appended to existing items."""
    return merge.tags_append(catalog(spark, data_dir), _latest(spark, data_dir))


TAGS_APPEND_SQL = (
    f"WITH {_LATEST}, {_APPENDED} SELECT c.item_id, "
    "list_concat(c.tags, coalesce(a.added, []::VARCHAR[])) AS tags "
    "FROM cat c LEFT JOIN app a ON c.item_id = a.item_id"
)


def tags_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """One change per item: insert, overwrite or append."""
    return merge.tags_upsert(catalog(spark, data_dir), _latest(spark, data_dir))


TAGS_UPSERT_SQL = (
    f"WITH {_LATEST}, {_APPENDED} SELECT coalesce(c.item_id, l.item_id) AS item_id, "
    "CASE WHEN c.item_id IS NULL THEN l.tags WHEN l.item_id IS NULL THEN c.tags "
    "WHEN l.overwrite THEN l.tags "
    "ELSE list_concat(c.tags, coalesce(a.added, []::VARCHAR[])) END AS tags "
    "FROM cat c FULL OUTER JOIN latest l ON c.item_id = l.item_id "
    "LEFT JOIN app a ON c.item_id = a.item_id"
)
