"""Plan helpers: distributed numbering, split joins, size-checked broadcasts, plan shapes."""

import random

import pytest
from pyspark.sql import functions as F

from tagloom.jobs import inputs, merges, search as search_jobs
from tagloom.plans.broadcast import fits_broadcast, join_small, measured_size
from tagloom.plans.components import component_rounds
from tagloom.plans.skew import heavy_keys, salted_join


def test_split_join_equals_plain_join(spark):
    rows = spark.createDataFrame([("hot", i) for i in range(200)] + [("a", 1), ("b", 2), ("zz", 3)],
                                 "k string, v int")
    lookup = spark.createDataFrame([("hot", "H"), ("a", "A"), ("c", "C")], "k string, w string")
    for how in ["inner", "left", "left_semi", "left_anti"]:
        split = salted_join(rows, lookup, "k", how, min_rows=10)
        plain = rows.join(lookup, "k", how)
        assert sorted(map(tuple, split.collect())) == sorted(map(tuple, plain.collect())), how


def test_join_small_both_ways(spark):
    big = spark.createDataFrame([(i % 7, i) for i in range(100)], "k int, v int")
    small = spark.createDataFrame([(k, k * 10) for k in range(5)], "k int, w int")
    a = sorted(map(tuple, join_small(big, small, "k").collect()))
    b = sorted(map(tuple, join_small(big, small, "k", max_rows=2).collect()))
    assert a == b and len(a) == sum(1 for i in range(100) if i % 7 < 5)


def test_wide_rows_are_not_broadcast(spark):
    # Three rows only, but a megabyte each.
    wide = spark.range(3).select(F.col("id").alias("k"), F.repeat(F.lit("x"), 1 << 20).alias("w"))
    assert not fits_broadcast(wide, max_bytes=1 << 20)
    assert fits_broadcast(wide.select("k"), max_bytes=1 << 20)
    lists = wide.select("k", F.array("w", "w").alias("ws"))
    assert measured_size(lists)[1] > 6 << 20


def test_every_heavy_key_is_spread(spark):
    counts = spark.range(50).select(F.col("id").alias("k"), F.lit(100).alias("count"))
    heavy = heavy_keys(counts, "k", min_rows=30)
    assert heavy.count() == 50 and {r["_salts"] for r in heavy.collect()} == {4}
    assert heavy_keys(counts, "k", min_rows=101).count() == 0


def test_chains_converge_in_few_rounds(spark):
    # Keys rise outward from the middle, and the smallest key is at one end.
    n = 4000
    keys = [abs(2 * (i - n // 2)) + (i > n // 2) + 1 for i in range(n)]
    keys[0] = 0
    links = spark.createDataFrame(
        [(k, link) for i, k in enumerate(keys) for link in (i, i + 1)], "member long, link long")
    labels, rounds = component_rounds(links)
    assert {r.label for r in labels.collect()} == {0} and labels.count() == len(set(keys))
    assert rounds <= 17


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_are_single_stage_and_pushed(spark, small_dir):
    plan = _plan(search_jobs.has_tag(spark, small_dir))
    assert "Exchange" not in plan and "PythonUDF" not in plan and "EvalPython" not in plan
    lookup = search_jobs.item_lookup(spark, small_dir)
    text = lookup._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(item_id), EqualTo(item_id,q7)]" in text


def test_no_cartesian_or_nested_loop_joins(spark, small_dir):
    for df in [search_jobs.search_any_batch(spark, small_dir), merges.tags_upsert(spark, small_dir),
               inputs.folded(spark, small_dir)]:
        plan = _plan(df)
        assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
        assert "EvalPython" not in plan
