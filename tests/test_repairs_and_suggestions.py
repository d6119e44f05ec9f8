"""Repairs, suggestions and alerts on small catalogs with results worked out by hand."""

import pytest

from tagloom.jobs import inputs, yaml as yaml_jobs
from tagloom.operators import alerts, repair, suggest
from tests.conftest import as_dict, catalog_df, changes_df


def test_tags_get_their_most_common_spelling(spark):
    cat = catalog_df(spark, [("q1", ["Cache", "x", "cache "]), ("q2", ["cache"]), ("q3", ["cache"]),
                             ("q4", ["ÉTÉ", "a \t b"]), ("q5", ["été", "a b", "cache!"]), ("q6", [])])
    once = repair.unify_tags(cat)
    expected = {"q1": ["cache", "x", "cache"], "q2": ["cache"], "q3": ["cache"],
                "q4": ["ÉTÉ", "a \t b"], "q5": ["ÉTÉ", "a \t b", "cache!"], "q6": []}
    assert as_dict(once) == expected
    assert as_dict(repair.unify_tags(once)) == expected


def test_items_split_by_typing_are_merged(spark):
    # Keys as they might be typed at a prompt; made up for the test.
    cat = catalog_df(spark, [("q7", ["a", "a"]), ("Q7", ["b", "a"]), ("q 0０7", ["c", "b", "c"]),
                             ("q00", ["z"]), ("q70", []), ("abc", ["k"])])
    merged = repair.merge_split_items(cat)
    assert {r.item_id: (r.tags, r.merged_keys) for r in merged.collect()} == {
        "q7": (["a", "a", "b", "c"], ["q7", "Q7", "q 0０7"]), "q0": (["z"], ["q00"]),
        "q70": ([], ["q70"]), "abc": (["k"], ["abc"])}


def test_related_tags_rank_by_common_items(spark):
    cat = catalog_df(spark, [("q1", ["a", "b", "a"]), ("q2", ["a", "b"]), ("q3", ["a", "c"]),
                             ("q4", ["alone"]), ("q5", [])])
    got = {(r.tag, r.related_tag): (r.both, round(r.similarity, 3), r["rank"])
           for r in suggest.related_tags(cat).collect()}
    assert got == {("a", "b"): (2, 0.667, 1), ("a", "c"): (1, 0.333, 2),
                   ("b", "a"): (2, 0.667, 1), ("c", "a"): (1, 0.333, 1)}
    assert {r.tag for r in suggest.related_tags(cat, k=1).collect()} == {"a", "b", "c"}


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_suggestions_equal_brute_force(spark):
    tags = ["cache", "Cache", "cash", "c", "", "ab", "dashboard", "dash board", "crème brûlée",
            "replica", "a" * 50, "a" * 52]
    terms = ["cahce", "CACHE", "x", "abc", "dashbaord", "creme brulee", "eplica", "replicas!", "a" * 51,
             "xxcache", "cachexx", "caxxche", "he", "cache", None]
    queries = spark.createDataFrame([(1, terms), (2, None), (3, ["x"])], "query_id bigint, terms array<string>")
    got = suggest.term_suggestions(catalog_df(spark, [("q1", tags), ("q2", ["cash"])]), queries).collect()
    expected = {(t, s, edits(t.lower(), s.lower())) for t in terms if t and t not in tags
                for s in tags if edits(t.lower(), s.lower()) <= 2}
    assert {(r.term, r.suggestion, r.distance) for r in got} == expected
    assert len(got) == len(expected)
    assert [r.suggestion for r in sorted(got, key=lambda r: r["rank"]) if r.term == "CACHE"] == [
        "Cache", "cache", "cash"]


def test_alerts_tell_when_an_item_starts_and_stops_matching(spark):
    start = catalog_df(spark, [("q1", ["a"]), ("q2", [])])
    changes = changes_df(spark, [
        (1, "q1", ["b"], False),       # still matches
        (2, "q1", ["c"], True),        # no term left
        (3, "q1", ["c"], False),
        (4, "q1", ["b", "a"], False),  # matches again
        (5, "q1", ["b"], True),        # swaps one term for another
        (6, "q2", ["x"], False),
        (7, "q3", ["a"], False),       # a new item that matches
        (8, "q1", [], True)])
    queries = spark.createDataFrame([(1, ["a", "b", None]), (2, []), (3, None)],
                                    "query_id bigint, terms array<string>")
    got = alerts.saved_search_alerts(start, changes, queries).orderBy("seq").collect()
    assert [tuple(r) for r in got] == [(1, 2, "q1", "left"), (1, 4, "q1", "entered"),
                                       (1, 7, "q3", "entered"), (1, 8, "q1", "left")]


def test_yaml_import_adds_and_keeps_every_tag(spark, tmp_path):
    files = [("b.yaml", "2025-01-01", "q1: [new, a]\nq1: [late, late, a]\nq9: [x, x]\n"),
             ("a.yaml", "2025-01-02", "q9: [y, x]\nq2: u, v\n"),
             ("c.yaml", "2024-01-01", "q9: {not: valid}\n")]
    spark.createDataFrame(files, "file_path string, modified_at string, body string").selectExpr(
        "file_path", "timestamp(modified_at) AS modified_at", "body").write.parquet(
        str(tmp_path / "catalog_yaml.parquet"))
    catalog_df(spark, [("q1", ["a", "a", None]), ("q3", None)]).write.parquet(
        str(tmp_path / "tag_catalog.parquet"))
    assert as_dict(yaml_jobs.yaml_catalog_import(spark, str(tmp_path))) == {
        "q1": ["a", "a", "late"], "q9": ["x", "x", "y"], "q2": ["u", "v"], "q3": []}


def test_yaml_import_keeps_stored_lists_as_prefixes(spark, odd_dir):
    stored = as_dict(inputs.catalog(spark, odd_dir))
    imported = as_dict(yaml_jobs.yaml_catalog_import(spark, odd_dir))
    assert all(imported[key][:len(tags)] == tags for key, tags in stored.items())
