"""Searches and histories whose work must not outgrow their tables."""

import re

import pytest

from tagloom.operators import alerts, history, search
from tests.conftest import catalog_df, changes_df

ITEMS = [(f"q{i}", ["a b", f"t{i % 7}"]) for i in range(50)]


def _shuffled_by(df):
    """The first column of every shuffle in the plan of ``df``, but for tables that are broadcast."""
    found, small = [], None
    for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
        depth = re.search(r"[A-Za-z]|$", line).start()
        if small is not None and depth > small:
            continue
        small = depth if "BroadcastExchange" in line else None
        found += re.findall(r"Exchange \w+partitioning\((\w+)#", line)
    return found


@pytest.fixture
def little_broadcast(spark):
    """Searches are small enough to broadcast, but not their numbers of hits in every part."""
    spark.conf.set("spark.tagloom.broadcastMaxBytes", 200)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.tagloom.broadcastMaxBytes")
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_exact_hits_are_not_held_to_be_grouped(spark):
    queries = spark.createDataFrame([(1, ["t3", None, "a b", "t3"]), (2, ["a b"])], "query_id bigint, terms array<string>")
    found = search.search_any_batch(catalog_df(spark, ITEMS), queries)
    assert not re.search(r"Aggregate[^\n]*tags#", found._jdf.queryExecution().executedPlan().toString())
    got = {(r.query_id, r.item_id): r.first_term for r in found.collect()}
    assert got == {(q, key): 1 if q == 2 or "t3" in tags else 3 for key, tags in ITEMS for q in (1, 2)}


LOG = [(1, "q1", ["x"], False), (2, "q1", ["y"], False), (2, "q1", ["y"], False), (3, "q1", ["z"], True),
       (4, "q1", ["x"], False), (5, "q9", ["y"], False), (5, "q9", ["y"], False)]


@pytest.fixture(params=[None, 2])
def busy_rows(spark, request):
    """With 2, items with more events than that are too busy for one task."""
    if request.param:
        spark.conf.set("spark.tagloom.groupRows", request.param)
    yield
    spark.conf.unset("spark.tagloom.groupRows")


def test_alerts_come_once_and_matches_stay_with_their_segment(spark, busy_rows):
    queries = spark.createDataFrame([(1, ["x"]), (2, ["y", "a"]), (3, ["z"])], "query_id bigint, terms array<string>")
    found = alerts.saved_search_alerts(catalog_df(spark, [("q1", ["a"])]), changes_df(spark, LOG), queries)
    assert "query_id" not in _shuffled_by(found)
    assert sorted(tuple(r) for r in found.collect()) == [
        (1, 1, "q1", "entered"), (1, 3, "q1", "left"), (1, 4, "q1", "entered"),
        (2, 3, "q1", "left"), (2, 5, "q9", "entered"), (3, 3, "q1", "entered")]


def test_copies_of_a_change_are_told_once(spark, busy_rows):
    found = history.tag_history(catalog_df(spark, [("q1", ["a"])]), changes_df(spark, LOG))
    assert sorted((r.seq, r.action, r.tags_after, r.changed) for r in found.collect()) == [
        (1, "append", ["a", "x"], True), (2, "append", ["a", "x", "y"], True), (3, "overwrite", ["z"], True),
        (4, "append", ["z", "x"], True), (5, "insert", ["y"], True)]
