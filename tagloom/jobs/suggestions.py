"""Jobs that widen, correct and repeat searches for their users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagloom.jobs.folds import HISTORY_CTES
from tagloom.jobs.inputs import CATALOG_CTE, catalog, fold_rows
from tagloom.jobs.search import QUERY_TERMS_CTE
from tagloom.operators import alerts, similar, suggest
from tagloom.sources.tables import read_table


def related_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every tag, the ten tags most closely tied to it by the items that carry both."""
    return suggest.related_tags(catalog(spark, data_dir))


_TAG_ITEMS_CTES = (
    f"{CATALOG_CTE}, uses AS (SELECT DISTINCT item_id, unnest(tags) AS tag FROM cat), "
    "held AS (SELECT tag, count(*) AS items FROM uses GROUP BY tag)"
)
RELATED_TAGS_SQL = (
    f"WITH {_TAG_ITEMS_CTES}, "
    "pairs AS (SELECT x.tag, y.tag AS related_tag, count(*) AS \"both\" FROM uses x JOIN uses y "
    "ON x.item_id = y.item_id AND x.tag <> y.tag GROUP BY 1, 2), "
    "scored AS (SELECT p.*, p.\"both\" / (a.items + b.items - p.\"both\") AS similarity FROM pairs p "
    "JOIN held a ON p.tag = a.tag JOIN held b ON p.related_tag = b.tag) "
    "SELECT tag, related_tag, \"both\", similarity, (row_number() OVER (PARTITION BY tag "
    "ORDER BY similarity DESC, \"both\" DESC, related_tag))::INTEGER AS rank FROM scored QUALIFY rank <= 10"
)


def search_term_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tags spelled almost like the searched terms that no item carries."""
    return suggest.term_suggestions(catalog(spark, data_dir), read_table(spark, data_dir, "tag_queries"))


# DuckDB's levenshtein compares bytes: it can count an edit of a non-ASCII letter twice.
SEARCH_TERM_SUGGESTIONS_SQL = (
    f"WITH {_TAG_ITEMS_CTES}, "
    "terms AS (SELECT DISTINCT term FROM (SELECT unnest(terms) AS term FROM tag_queries) "
    "WHERE term IS NOT NULL AND term NOT IN (SELECT tag FROM held)), "
    "near AS (SELECT term, tag AS suggestion, levenshtein(lower(term), lower(tag))::INTEGER AS distance, "
    "items FROM terms JOIN held ON abs(length(term) - length(tag)) <= 4) "
    "SELECT *, (row_number() OVER (PARTITION BY term ORDER BY distance, items DESC, suggestion))::INTEGER "
    "AS rank FROM near WHERE distance <= 2"
)


def saved_search_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which change brought an item into a saved search's results, or took it out."""
    return alerts.saved_search_alerts(catalog(spark, data_dir), fold_rows(spark, data_dir),
                                      read_table(spark, data_dir, "tag_queries"))


SAVED_SEARCH_ALERTS_SQL = (
    f"WITH {HISTORY_CTES}, {QUERY_TERMS_CTE}, "
    "matches AS (SELECT DISTINCT query_id, seq, item_id, moment FROM ("
    "SELECT seq, item_id, 'after' AS moment, unnest(tags_after) AS tag FROM hist WHERE kind = 1 UNION ALL "
    "SELECT seq, item_id, 'before', unnest(prev) FROM hist WHERE kind = 1) x JOIN t ON x.tag = t.term) "
    "SELECT query_id, seq, item_id, CASE WHEN min(moment) = 'after' THEN 'entered' ELSE 'left' END AS alert "
    "FROM matches GROUP BY 1, 2, 3 HAVING count(*) = 1"
)


def near_same_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items probably entered twice: tags at least two thirds the same, with the closest twin."""
    return similar.near_same_items(catalog(spark, data_dir))


# Every pair of items that share a tag, compared one by one.
NEAR_SAME_ITEMS_SQL = (
    f"WITH {CATALOG_CTE}, s AS (SELECT item_id, list_distinct(tags) AS tags FROM cat), "
    "u AS (SELECT item_id, len(tags) AS n, unnest(tags) AS tag FROM s), "
    "p AS (SELECT a.item_id, b.item_id AS twin_id, count(*) / (a.n + b.n - count(*)) AS similarity "
    "FROM u a JOIN u b ON a.tag = b.tag AND a.item_id <> b.item_id "
    "GROUP BY a.item_id, b.item_id, a.n, b.n HAVING 5 * count(*) >= 2 * (a.n + b.n)) "
    "SELECT item_id, twin_id, similarity, count(*) OVER (PARTITION BY item_id) AS alike_items FROM p "
    "QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY similarity DESC, twin_id) = 1"
)
