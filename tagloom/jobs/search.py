"""Exact-tag search jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagloom.jobs.inputs import CATALOG_CTE, catalog
from tagloom.operators import search
from tagloom.sources.tables import read_table

LOOKUP_KEY = "q7"
TAG = "invoice table"
SUBSTRING = "cache"
TERMS = ["invoice table", "replica snapshot", "dashboard"]
RELATED_TO = "q11"


def _sql_list(values: list[str]) -> str:
    return "[" + ", ".join("'" + v.replace("'", "''") + "'" for v in values) + "]"


def item_lookup(spark: SparkSession, data_dir: str, item_id: str = LOOKUP_KEY) -> DataFrame:
    """The current tags of one item."""
    return search.item_lookup(catalog(spark, data_dir), item_id)


ITEM_LOOKUP_SQL = f"WITH {CATALOG_CTE} SELECT * FROM cat WHERE item_id = '{LOOKUP_KEY}'"


def has_tag(spark: SparkSession, data_dir: str, tag: str = TAG) -> DataFrame:
    """Items carrying one tag exactly."""
    return search.has_tag(catalog(spark, data_dir), tag)


HAS_TAG_SQL = f"WITH {CATALOG_CTE} SELECT * FROM cat WHERE list_contains(tags, '{TAG}')"


def tag_substring(spark: SparkSession, data_dir: str, text: str = SUBSTRING) -> DataFrame:
    """Items with a tag containing a text."""
    return search.tag_substring(catalog(spark, data_dir), text)


TAG_SUBSTRING_SQL = (
    f"WITH {CATALOG_CTE} SELECT * FROM cat "
    f"WHERE len(list_filter(tags, lambda t: contains(t, '{SUBSTRING}'))) > 0"
)


def search_any(spark: SparkSession, data_dir: str, terms: list[str] | None = None) -> DataFrame:
    """Items holding at least one of the terms."""
    return search.search_any(catalog(spark, data_dir), TERMS if terms is None else terms)


SEARCH_ANY_SQL = f"WITH {CATALOG_CTE} SELECT * FROM cat WHERE list_has_any(tags, {_sql_list(TERMS)})"


def search_any_ordered(spark: SparkSession, data_dir: str,
                       terms: list[str] | None = None) -> DataFrame:
    """Items holding any of the terms, ranked by earliest matched term, then key."""
    return search.search_any_ordered(catalog(spark, data_dir), TERMS if terms is None else terms)


def _ranked_hits_sql(terms_cte: str, exclude: str | None = None) -> str:
    not_self = f"WHERE x.item_id <> '{exclude}'" if exclude else ""
    return (
        f"WITH {CATALOG_CTE}, {terms_cte}, "
        "h AS (SELECT t.query_id, x.item_id, min(t.pos) AS first_term FROM "
        "(SELECT item_id, unnest(tags) AS tag FROM cat) x JOIN t ON x.tag = t.term "
        f"{not_self} GROUP BY 1, 2) "
        "SELECT h.query_id, h.item_id, c.tags, h.first_term::INTEGER AS first_term, "
        "(row_number() OVER (PARTITION BY h.query_id ORDER BY h.first_term, h.item_id))::INTEGER "
        "AS rank FROM h JOIN cat c ON h.item_id = c.item_id"
    )


_ORDERED_TERMS = ", ".join(
    f"(0, {i + 1}, '{t}')" for i, t in enumerate(TERMS))
SEARCH_ANY_ORDERED_SQL = (
    "SELECT item_id, tags, first_term, rank FROM ("
    + _ranked_hits_sql(f"t AS (SELECT * FROM (VALUES {_ORDERED_TERMS}) v(query_id, pos, term))")
    + ")"
)


def search_any_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every search of tag_queries answered in one job."""
    return search.search_any_batch(catalog(spark, data_dir),
                                   read_table(spark, data_dir, "tag_queries"))


QUERY_TERMS_CTE = (
    "t AS (SELECT query_id, u.term, u.pos FROM tag_queries, "
    "unnest(terms) WITH ORDINALITY AS u(term, pos) WHERE u.term IS NOT NULL)"
)
SEARCH_ANY_BATCH_SQL = _ranked_hits_sql(QUERY_TERMS_CTE)


def related_items(spark: SparkSession, data_dir: str, item_id: str = RELATED_TO) -> DataFrame:
    """Items sharing a tag with one item, ranked by that item's tag order."""
    return search.related_items(catalog(spark, data_dir), item_id)


RELATED_ITEMS_SQL = (
    "SELECT item_id, tags, first_term, rank FROM ("
    + _ranked_hits_sql(
        "t AS (SELECT 0 AS query_id, u.term, u.pos FROM cat, "
        f"unnest(cat.tags) WITH ORDINALITY AS u(term, pos) WHERE cat.item_id = '{RELATED_TO}')",
        exclude=RELATED_TO)
    + ")"
)
