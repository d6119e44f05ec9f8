"""Items entered twice, against a comparison of all pairs."""

import itertools
import random
from fractions import Fraction

import pytest

from tagloom.operators import similar
from tests.conftest import catalog_df


def all_pairs(items: dict) -> dict:
    """item -> (twin, similarity, number of items alike)."""
    out = {}
    for key, tags in items.items():
        alike = []
        for other, theirs in items.items():
            both = set(tags) | set(theirs)
            if other != key and both and (share := Fraction(len(set(tags) & set(theirs)), len(both))) >= Fraction(2, 3):
                alike.append((-share, other))
        if alike:
            share, twin = min(alike)
            out[key] = (twin, float(-share), len(alike))
    return out


@pytest.mark.parametrize("heavy_rows", [None, 5])
def test_equals_a_comparison_of_all_pairs(spark, heavy_rows):
    rng = random.Random(7)
    tags = [f"t{i}" for i in range(14)] + ["", " ", "é"]
    weights = [1 / (i + 1) for i in range(len(tags))]
    items = {f"q{i}": rng.choices(tags, weights, k=rng.choice([0, 1, 2, 3, 4, 5, 9])) for i in range(300)}
    items |= {f"same{i}": ["b", "a", "a"] for i in range(40)} | {"close": ["a", "b", "c"]}
    long = [f"x{i}" for i in range(200)]
    items |= {"long": long, "longer": [*long, *(f"y{i}" for i in range(100))], "apart": long[:133]}
    got = similar.near_same_items(catalog_df(spark, list(items.items())), heavy_rows).collect()
    assert {r.item_id: (r.twin_id, r.similarity, r.alike_items) for r in got} == all_pairs(items)
    assert len({r.item_id for r in got}) == len(got)


def test_nothing_to_compare(spark):
    assert similar.near_same_items(catalog_df(spark, [("q1", []), ("q2", []), ("q3", ["a"])])).collect() == []
    assert similar.near_same_items(catalog_df(spark, [("q1", ["a"])]).limit(0)).collect() == []


def test_small_sets_with_one_common_tag_are_not_compared(spark):
    tags = [f"t{i:02d}" for i in range(15)]
    rows = [("-".join(s), list(s)) for n in (1, 2, 3) for s in itertools.combinations(tags, n)]
    sets = spark.createDataFrame(rows, "rep string, set array<string>")
    met = similar.sets_to_compare(similar.rarest_first(sets))
    # Only a set of three and each of the three pairs in it are alike.
    assert met.count() == 3 * sum(len(tags) == 3 for _, tags in rows)
