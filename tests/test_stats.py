"""Statistics and groups."""

from collections import Counter

from tagloom.jobs import inputs
from tagloom.operators import groups, stats
from tests import brute
from tests.conftest import as_dict, catalog_df


def test_groups_follow_shared_tags(spark):
    items = {"q1": ["a"], "q2": ["a", "b"], "q3": ["b", "c"], "q4": ["c"], "q5": ["z"],
             "q6": [], "q0": ["z"], "q9": ["d", "d"]}
    got = {r.item_id: r.group_id for r in groups.related_groups(catalog_df(spark, list(items.items()))).collect()}
    assert got == brute.components(items)


def test_groups_on_dirty_catalog(spark, odd_dir):
    cat = inputs.catalog(spark, odd_dir)
    items = as_dict(cat)
    got = {r.item_id: r.group_id for r in groups.related_groups(cat, heavy_rows=50).collect()}
    assert got == brute.components(items)


def test_approximate_counts(spark, odd_dir):
    cat = inputs.catalog(spark, odd_dir)
    items = as_dict(cat)
    exact = len({t for tags in items.values() for t in tags})
    row = stats.distinct_tags_approx(cat).first()
    assert abs(row.distinct_tags - exact) <= 0.05 * exact
    assert row["items"] == len(items)
    holders = Counter(t for tags in items.values() for t in set(tags))
    top = stats.top_tags_approx(cat, k=10).collect()
    assert [r.rank for r in top] == list(range(1, 11))
    for r in top:
        assert abs(r.est_items - holders[r.tag]) <= 0.05 * holders[r.tag]


def test_groups_on_a_long_chain(spark):
    # A chain of 40 items, each sharing one tag with the next.
    items = {f"c{i:03d}": [f"t{i}", f"t{i + 1}"] for i in range(40)}
    got = {r.item_id: r.group_id for r in groups.related_groups(
        catalog_df(spark, list(items.items()))).collect()}
    assert set(got.values()) == {"c000"}


def test_key_and_tag_variants(spark):
    from tagloom.operators import stats as ops
    # Keys as they might be typed at a prompt; made up for the test.
    cat = catalog_df(spark, [("q7", ["Cache", "cache ", "a\tb"]), ("Q7", ["a  b", None]),
                             ("q07", []), ("q１２", ["x"]), ("q12", None), ("q70", ["cache"])])
    changes = spark.createDataFrame([(1, "q7 ", ["y"]), (2, None, ["z"]), (3, "q70", [])],
                                    "seq bigint, item_id string, tags array<string>")
    keys = {r.key: (list(r.variants), r["count"]) for r in ops.key_variants(cat, changes).collect()}
    assert keys == {"q7": (["Q7", "q07", "q7", "q7 "], 4), "q12": (["q12", "q１２"], 2)}
    tags = {r.tag_form: list(r.variants) for r in ops.tag_variants(cat).collect()}
    # Spellings sort by code point: a tab comes before a space.
    assert tags == {"cache": ["Cache", "cache", "cache "], "a b": ["a\tb", "a  b"]}
