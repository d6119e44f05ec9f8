"""Exact-tag search on a hand-built catalog."""

import pytest

from tagloom.jobs import search as search_jobs
from tagloom.operators import search
from tests.conftest import as_dict, catalog_df

# A workshop's catalog: the same word in two cases, a repeated tag, a tag with a comma, no tags.
ITEMS = [
    ("r10", ["oak", "pine board"]),
    ("r2", ["glue", "pine board", "clamp"]),
    ("r31", ["Oak", "oak", "oak"]),
    ("r4", ["sand, then paint"]),
    ("r7", []),
]


@pytest.fixture(scope="module")
def cat(spark):
    return catalog_df(spark, ITEMS)


@pytest.mark.parametrize("terms, expected", [
    (["clamp", "oak"], ["r2", "r10", "r31"]),
    (["oak", "oak", "clamp"], ["r10", "r31", "r2"]),
    (["Oak"], ["r31"]),
    (["pine"], []),
    (["sand, then paint", "nothing"], ["r4"]),
    ([], []),
])
def test_search_any_ordered(cat, terms, expected):
    rows = search.search_any_ordered(cat, terms).orderBy("rank").collect()
    assert [(r.item_id, r.rank) for r in rows] == [(k, i + 1) for i, k in enumerate(expected)]
    assert as_dict(search.search_any(cat, terms)).keys() == set(expected)


def test_empty_term_list_finds_nothing(spark, small_dir):
    assert search_jobs.search_any(spark, small_dir, []).count() == 0
    assert search_jobs.search_any_ordered(spark, small_dir, []).count() == 0
    assert search_jobs.search_any(spark, small_dir).count() > 0


def test_lookup_and_substring(cat):
    assert as_dict(search.item_lookup(cat, "r31")) == {"r31": ["Oak", "oak", "oak"]}
    assert as_dict(search.has_tag(cat, "pine board")).keys() == {"r10", "r2"}
    assert as_dict(search.tag_substring(cat, "a")).keys() == {"r10", "r2", "r31", "r4"}
    assert as_dict(search.tag_substring(cat, "")).keys() == {"r10", "r2", "r31", "r4"}
    assert search.tag_substring(cat, "\n\x00\x01\x02\x03").count() == 0


def test_terms_must_be_a_list(cat):
    with pytest.raises(TypeError):
        search.search_any_ordered(cat, "oak")


def test_batch_gives_first_terms_and_ranks(spark, cat):
    queries = spark.createDataFrame([(1, ["glue", "oak"]), (2, [None, "Oak", None]), (3, []), (4, None)],
                                    "query_id bigint, terms array<string>")
    got = {(r.query_id, r.item_id, r.first_term, r.rank) for r in search.search_any_batch(cat, queries).collect()}
    assert got == {(1, "r2", 1, 1), (1, "r10", 2, 2), (1, "r31", 2, 3), (2, "r31", 2, 1)}


def test_related_items_excludes_itself(cat):
    rows = search.related_items(cat, "r10").orderBy("rank").collect()
    assert [(r.item_id, r.first_term) for r in rows] == [("r31", 1), ("r2", 2)]


def test_substring_never_spans_two_tags(spark):
    cat = catalog_df(spark, [("a", ["ab\ncd"]), ("b", ["ab", "cd"]), ("c", ["xab", "\ncdy"])])
    assert sorted(as_dict(search.tag_substring(cat, "b\nc"))) == ["a"]
    assert sorted(as_dict(search.tag_substring(cat, "ab"))) == ["a", "b", "c"]
