"""Exact-tag search: lookups, whole-tag and substring filters, any-of-terms search.

Single searches with literal parameters are row filters over the catalog:
one stage, no shuffle.  A table of searches is answered in one job by
joining each item's distinct tags to the query terms (broadcast after a size
check), part by part of the catalog, and ranked there (see
:mod:`tagloom.plans.places`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.functions.columns import contains_within_one, first_held, first_term
from tagloom.plans.broadcast import join_small
from tagloom.plans.ordinal import number_rows
from tagloom.plans.places import in_parts, matches, rank_hits


def _terms_literal(terms: list[str]) -> Column:
    if isinstance(terms, str):
        raise TypeError("terms must be a list of tags, not a single string")
    return F.array(*[F.lit(t) for t in terms]).cast("array<string>")


def item_lookup(catalog: DataFrame, item_id: str) -> DataFrame:
    """The row of one item, matched by exact key; no row if absent."""
    return catalog.where(F.col("item_id") == F.lit(item_id))


def has_tag(catalog: DataFrame, tag: str) -> DataFrame:
    """Items holding ``tag`` as a whole tag (exact, case- and space-sensitive)."""
    return catalog.where(F.array_contains("tags", F.lit(tag)))


def tag_substring(catalog: DataFrame, text: str) -> DataFrame:
    """Items with a tag containing ``text`` as a contiguous substring (case counts)."""
    return catalog.where(contains_within_one("tags", text))


def search_any(catalog: DataFrame, terms: list[str]) -> DataFrame:
    """Items holding at least one of ``terms`` as a whole tag, each once with all its tags."""
    terms = [t for t in terms if t is not None]
    if not terms:
        return catalog.where(F.lit(False))
    return catalog.where(F.arrays_overlap("tags", _terms_literal(terms)))


def search_any_ordered(catalog: DataFrame, terms: list[str]) -> DataFrame:
    """:func:`search_any` with ``first_term`` (1-based position of the earliest held term)
    and ``rank`` by first_term, then item_id."""
    hits = search_any(catalog, terms).withColumn(
        "first_term", first_term("tags", _terms_literal(terms)))
    return number_rows(hits, [], ["first_term", "item_id"]).select(
        "item_id", "tags", "first_term", "rank")


def query_terms(queries: DataFrame) -> DataFrame:
    """One row per (query, distinct non-null term) with the term's first 1-based position."""
    terms = queries.select("query_id", F.posexplode("terms").alias("pos", "tag"))
    return (terms.where(F.col("tag").isNotNull())
            .groupBy("query_id", "tag").agg((F.min("pos") + 1).cast("int").alias("pos")))


def search_any_hits(catalog: DataFrame, queries: DataFrame) -> DataFrame:
    """(query_id, item_id, first_term) for every item holding a term of a query.

    Each item's distinct tags meet the query terms in an equi-join (the terms
    are broadcast after a size check); a partial aggregation per (query, item)
    keeps the earliest term position, and an item's rows are adjacent, so it
    collapses them before the shuffle.
    """
    # explode_outer: no filter is inferred and pushed below, so nothing is computed twice.
    items = catalog.select("item_id", F.explode_outer(F.array_distinct("tags")).alias("tag"))
    joined = join_small(items, query_terms(queries), "tag")
    return joined.groupBy("query_id", "item_id").agg(F.min("pos").alias("first_term"))


def with_tags(hits: DataFrame, catalog: DataFrame) -> DataFrame:
    """``hits`` with the tag list of their item.

    Joined last, so that grouping and ranking only move keys and numbers.
    """
    return hits.join(catalog.select("item_id", "tags"), "item_id")


def search_any_batch(catalog: DataFrame, queries: DataFrame) -> DataFrame:
    """Answer a whole table of any-of-terms searches, ranked within each query.

    Hits are found, ranked and returned where their items are, so only the catalog is
    shuffled.  ``catalog`` is read several times: pass a stored table, not a long computation.
    """
    terms = query_terms(queries)
    items = in_parts(catalog, matches(catalog.select(F.explode(F.array_distinct("tags")).alias("tag")), terms, "tag"))
    tags = items.select("item_id", "part", "tags", F.explode_outer(F.array_distinct("tags")).alias("tag"))
    asked = terms.groupBy(F.col("query_id").alias("q")).agg(
        F.sort_array(F.collect_list(F.struct("pos", "tag")))["tag"].alias("terms"))
    # Of the terms an item holds, the earliest stands for the pair, so pairs need no grouping.
    found = join_small(join_small(tags, terms, "tag"), asked, F.col("query_id") == F.col("q"))
    hits = found.where(first_held(F.col("terms"), "tags") == F.col("tag")).select(
        "query_id", "item_id", "part", "tags", F.col("pos").alias("grade"))
    return rank_hits(hits).select("query_id", "item_id", "tags", F.col("grade").alias("first_term"), "rank")


def related_items(catalog: DataFrame, item_id: str) -> DataFrame:
    """Other items sharing a tag with ``item_id``, ranked by the earliest shared tag
    in that item's tag order, then item_id."""
    probe = (item_lookup(catalog, item_id)
             .select(F.lit(0).cast("long").alias("query_id"), F.col("tags").alias("terms")))
    hits = search_any_hits(catalog, probe).where(F.col("item_id") != F.lit(item_id))
    ranked = number_rows(hits.select("item_id", "first_term"), [], ["first_term", "item_id"])
    return with_tags(ranked, catalog).select("item_id", "tags", "first_term", "rank")
