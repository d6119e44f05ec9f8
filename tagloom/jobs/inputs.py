"""Canonical inputs shared by the jobs, and the matching SQL fragments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagloom.operators import clean, fold
from tagloom.sources.tables import read_table


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog snapshot in canonical form."""
    return clean.clean_catalog(read_table(spark, data_dir, "tag_catalog"))


def changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The applicable change log (one row per seq, keyed rows only)."""
    return clean.clean_changes(read_table(spark, data_dir, "tag_changes"))


def change_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes(spark, data_dir).select("seq", "item_id", "tags", "overwrite")


def fold_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change rows validated for the fold: copies kept, as the fold ignores them."""
    rows = clean.clean_changes(read_table(spark, data_dir, "tag_changes"), keep_times=False,
                               drop_copies=False)
    return rows.select("seq", "item_id", "tags", "overwrite")


def folded(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog after the whole change log (not persisted)."""
    return fold.fold_changes(catalog(spark, data_dir), fold_rows(spark, data_dir))


# ---- SQL fragments (DuckDB) ------------------------------------------------------------

def clean_list_sql(col: str) -> str:
    """A tag list with a null list as [] and null tags dropped."""
    return f"coalesce(list_filter({col}, lambda t: t IS NOT NULL), []::VARCHAR[])"


CATALOG_CTE = f"cat AS (SELECT item_id, {clean_list_sql('tags')} AS tags FROM tag_catalog)"

CHANGES_CTE = (
    "chg AS (SELECT DISTINCT seq, item_id, "
    f"{clean_list_sql('tags')} AS tags, coalesce(overwrite, false) AS overwrite, "
    "entered_at, arrived_at FROM tag_changes WHERE item_id IS NOT NULL)"
)

ENTRY_CHANGES_CTE = (
    "chg AS (SELECT seq, 'q' || number AS item_id, "
    "list_filter(list_transform(string_split(coalesce(tag_text, ''), ','), "
    "lambda p: trim(p, ' ')), lambda p: p <> '') AS tags, "
    "coalesce(overwrite, false) AS overwrite FROM raw_entries WHERE number IS NOT NULL)"
)


def fold_sql(start: str | None, chg: str, order_by: str = "seq", out: str = "folded") -> str:
    """CTEs applying change rows ``chg`` (item_id, tags, overwrite and the columns of
    ``order_by``) to the catalog ``start`` one at a time, ending in the CTE ``out``.

    Each item's events are numbered in order; the base is the last overwrite
    (the starting catalog counts as one) or the first event, and later tags
    not in the base list are appended by first appearance.
    """
    if start is None:
        ev = ("ev AS (SELECT item_id, tags, overwrite, row_number() OVER "
              f"(PARTITION BY item_id ORDER BY {order_by}) AS n FROM {chg})")
    else:
        ev = ("ev AS (SELECT item_id, tags, overwrite, row_number() OVER "
              f"(PARTITION BY item_id ORDER BY kind, {order_by}) AS n FROM "
              f"(SELECT *, 1 AS kind FROM {chg} UNION ALL BY NAME "
              f"SELECT item_id, tags, true AS overwrite, 0 AS kind FROM {start}))")
    return ",\n".join([
        ev,
        "base AS (SELECT item_id, coalesce(max(n) FILTER (WHERE overwrite), 1) AS bn "
        "FROM ev GROUP BY item_id)",
        "btags AS (SELECT e.item_id, e.tags FROM ev e JOIN base b "
        "ON e.item_id = b.item_id AND e.n = b.bn)",
        "occ AS (SELECT x.item_id, u.tag, min(x.n * 1000000 + u.i) AS k FROM "
        "(SELECT e.item_id, e.n, e.tags FROM ev e JOIN base b "
        "ON e.item_id = b.item_id AND e.n > b.bn) x, "
        "unnest(x.tags) WITH ORDINALITY AS u(tag, i) GROUP BY 1, 2)",
        "added AS (SELECT o.item_id, list(o.tag ORDER BY o.k) AS added FROM occ o "
        "JOIN btags t ON o.item_id = t.item_id WHERE NOT list_contains(t.tags, o.tag) GROUP BY 1)",
        f"{out} AS (SELECT t.item_id, list_concat(t.tags, coalesce(a.added, []::VARCHAR[])) AS tags "
        "FROM btags t LEFT JOIN added a ON t.item_id = a.item_id)",
    ])


FOLDED_CTES = ",\n".join([CATALOG_CTE, CHANGES_CTE, fold_sql("cat", "chg")])
