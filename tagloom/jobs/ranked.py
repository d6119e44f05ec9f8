"""Ranked word search jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagloom.jobs.inputs import CATALOG_CTE, catalog
from tagloom.operators import ranked
from tagloom.sources.tables import read_table

WORDS = "migration cpu secondary"


def match_phrase(spark: SparkSession, data_dir: str, text: str = WORDS) -> DataFrame:
    """Items with one tag holding the words adjacent and in order."""
    return ranked.match_phrase(catalog(spark, data_dir), text)


def match_same_tag(spark: SparkSession, data_dir: str, text: str = WORDS) -> DataFrame:
    """Items with one tag holding all the words."""
    return ranked.match_same_tag(catalog(spark, data_dir), text)


def match_all_words(spark: SparkSession, data_dir: str, text: str = WORDS) -> DataFrame:
    """Items whose tags hold every word."""
    return ranked.match_all_words(catalog(spark, data_dir), text)


def match_most_words(spark: SparkSession, data_dir: str, text: str = WORDS) -> DataFrame:
    """Items whose tags hold more than half of the words."""
    return ranked.match_most_words(catalog(spark, data_dir), text)


def match_any_word(spark: SparkSession, data_dir: str, text: str = WORDS) -> DataFrame:
    """Items whose tags hold at least one of the words."""
    return ranked.match_any_word(catalog(spark, data_dir), text)


def search_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every search of word_queries, graded in five tiers and ranked."""
    return ranked.search_ranked(catalog(spark, data_dir),
                                read_table(spark, data_dir, "word_queries"))


def search_ranked_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten results of every ranked word search."""
    return ranked.search_ranked_top(catalog(spark, data_dir),
                                    read_table(spark, data_dir, "word_queries"), 10)


WORD_RE = "'[^ \\t\\r\\n]+'"


def ranked_sql(catalog_ctes: str, queries: str, cat: str = "cat") -> str:
    """Ranked search in SQL, graded from word-level matches.

    ``queries`` is a relation of (query_id, text).  A phrase is found as k
    query positions aligned at one offset within one tag; same-tag as all
    distinct words within one tag.
    """
    return (
        f"WITH {catalog_ctes}, "
        f"qn AS (SELECT query_id, qw, len(qw) AS k, len(list_distinct(qw)) AS n FROM "
        f"(SELECT query_id, regexp_extract_all(text, {WORD_RE}) AS qw FROM {queries} "
        "WHERE text IS NOT NULL) WHERE len(qw) > 0), "
        "qwords AS (SELECT query_id, u.word, u.qpos FROM qn, unnest(qn.qw) WITH ORDINALITY AS u(word, qpos)), "
        "tw AS (SELECT x.item_id, x.tag_idx, w.word, w.word_idx FROM "
        f"(SELECT c.item_id, t.tag, t.tag_idx FROM {cat} c, unnest(c.tags) WITH ORDINALITY AS t(tag, tag_idx)) x, "
        f"unnest(regexp_extract_all(x.tag, {WORD_RE})) WITH ORDINALITY AS w(word, word_idx)), "
        "hits AS (SELECT q.query_id, w.item_id, w.tag_idx, w.word_idx, q.qpos, w.word "
        "FROM tw w JOIN qwords q ON w.word = q.word), "
        "m AS (SELECT query_id, item_id, count(DISTINCT word) AS matched FROM hits GROUP BY 1, 2), "
        "same AS (SELECT DISTINCT query_id, item_id FROM (SELECT h.query_id, h.item_id FROM hits h "
        "JOIN qn ON h.query_id = qn.query_id GROUP BY h.query_id, h.item_id, h.tag_idx, qn.n "
        "HAVING count(DISTINCT h.word) = qn.n)), "
        "phrase AS (SELECT DISTINCT query_id, item_id FROM (SELECT h.query_id, h.item_id FROM hits h "
        "JOIN qn ON h.query_id = qn.query_id "
        "GROUP BY h.query_id, h.item_id, h.tag_idx, h.word_idx - h.qpos, qn.k "
        "HAVING count(DISTINCT h.qpos) = qn.k)), "
        "g AS (SELECT m.query_id, m.item_id, m.matched, CASE WHEN p.item_id IS NOT NULL THEN 1 "
        "WHEN s.item_id IS NOT NULL THEN 2 WHEN m.matched = qn.n THEN 3 "
        "WHEN 2 * m.matched > qn.n THEN 4 ELSE 5 END AS tier FROM m "
        "JOIN qn ON m.query_id = qn.query_id "
        "LEFT JOIN same s ON m.query_id = s.query_id AND m.item_id = s.item_id "
        "LEFT JOIN phrase p ON m.query_id = p.query_id AND m.item_id = p.item_id) "
        "SELECT g.query_id, g.item_id, c.tags, g.tier::INTEGER AS tier, "
        "g.matched::INTEGER AS matched, (row_number() OVER (PARTITION BY g.query_id "
        "ORDER BY g.tier, g.matched DESC, g.item_id))::INTEGER AS rank "
        f"FROM g JOIN {cat} c ON g.item_id = c.item_id"
    )


SEARCH_RANKED_SQL = ranked_sql(CATALOG_CTE, "word_queries")
SEARCH_RANKED_TOP10_SQL = f"SELECT * FROM ({SEARCH_RANKED_SQL}) WHERE rank <= 10"

_ONE_QUERY = f"(SELECT 0::BIGINT AS query_id, '{WORDS}' AS text)"
_GRADED = f"({ranked_sql(CATALOG_CTE, _ONE_QUERY)})"
MATCH_PHRASE_SQL = f"SELECT item_id, tags FROM {_GRADED} WHERE tier <= 1"
MATCH_SAME_TAG_SQL = f"SELECT item_id, tags FROM {_GRADED} WHERE tier <= 2"
MATCH_ALL_WORDS_SQL = f"SELECT item_id, tags, matched FROM {_GRADED} WHERE tier <= 3"
MATCH_MOST_WORDS_SQL = f"SELECT item_id, tags, matched FROM {_GRADED} WHERE tier <= 4"
MATCH_ANY_WORD_SQL = f"SELECT item_id, tags, matched FROM {_GRADED} WHERE tier <= 5"
