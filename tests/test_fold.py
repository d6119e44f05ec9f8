"""The change-log fold against hand-derived results and a one-at-a-time oracle."""

import random

import pytest
from pyspark.sql import functions as F
from tagloom.operators import clean, merge
from tests import brute
from tests.conftest import as_dict, catalog_df, changes_df

START = [("q1", ["a", "a", "b"]), ("q2", ["x"]), ("q3", ["k"]), ("q4", ["u", "u"])]
LOG = [
    (1, "q1", ["d", "b", "c", "d"], False),
    (2, "q2", ["y"], False),
    (3, "q2", ["z", "z"], True),
    (4, "q2", ["x", "z"], False),
    (5, "q5", ["n", "n"], False),
    (6, "q5", ["N", "n"], False),
    (7, "q3", [], True),
    (8, "q6", [], False),
    (9, "q6", ["m", "m"], False),
    (10, "q7", ["p", "p"], True),
]
FOLDED = {"q1": ["a", "a", "b", "d", "c"], "q2": ["z", "z", "x"], "q3": [], "q4": ["u", "u"],
          "q5": ["n", "n", "N"], "q6": ["m"], "q7": ["p", "p"]}


@pytest.fixture(scope="module")
def start(spark):
    return catalog_df(spark, START)


@pytest.fixture(scope="module")
def log(spark):
    return changes_df(spark, LOG)


def test_single_change_merges(spark, start, log):
    some = log.where(F.col("seq").isin(1, 3, 5, 7))
    assert as_dict(merge.tags_insert(start, some)) == {**dict(START), "q5": ["n", "n"]}
    assert as_dict(merge.tags_overwrite(start, some)) == {
        "q1": ["d", "b", "c", "d"], "q2": ["z", "z"], "q3": [], "q4": ["u", "u"], "q5": ["n", "n"]}
    assert as_dict(merge.tags_append(start, some)) == {
        "q1": ["a", "a", "b", "d", "c"], "q2": ["x", "z"], "q3": ["k"], "q4": ["u", "u"]}
    assert as_dict(merge.tags_upsert(start, some)) == {
        "q1": ["a", "a", "b", "d", "c"], "q2": ["z", "z"], "q3": [], "q4": ["u", "u"], "q5": ["n", "n"]}


def test_existing_and_missing_partition_the_log(start, log):
    existing = sorted(r.seq for r in merge.items_existing(log, start).collect())
    missing = sorted(r.seq for r in merge.items_missing(log, start).collect())
    assert existing == [1, 2, 3, 4, 7]
    assert missing == [5, 6, 8, 9, 10]


def _random_log(seed, n=400):
    rng = random.Random(seed)
    vocab = ["a", "b", "c", "A", " a", "", "d e", "ö"]
    keys = ["q7"] * 6 + [f"q{i}" for i in range(12)] + ["q7 ", "Q7"]
    start = {f"q{i}": [rng.choice(vocab) for _ in range(rng.randint(0, 4))] for i in range(0, 12, 2)}
    log = []
    for seq in rng.sample(range(10_000), n):
        tags = [rng.choice(vocab) for _ in range(rng.randint(0, 5))]
        log.append((seq, rng.choice(keys), tags, rng.random() < 0.15))
    return start, log


def test_clean_changes_rules(spark):
    raw = spark.createDataFrame(
        [(1, "q1", ["a", None], None, None, None), (1, "q1", ["a", None], None, None, None),
         (2, None, ["b"], True, None, None), (3, "q7 ", None, False, None, None)],
        "seq bigint, item_id string, tags array<string>, overwrite boolean, "
        "entered_at timestamp, arrived_at timestamp")
    got = {r.seq: (r.item_id, list(r.tags), r.overwrite) for r in clean.clean_changes(raw).collect()}
    assert got == {1: ("q1", ["a"], False), 3: ("q7 ", [], False)}
    assert [r.seq for r in clean.reject_changes(raw).collect()] == [2]


def _history(df):
    return {r.seq: (r.action, list(r.tags_after), r.changed) for r in df.collect()}


def test_history_hand_derived(start, log):
    from tagloom.operators import history
    got = _history(history.tag_history(start, log))
    assert got == brute.history(dict(START), LOG)
    assert got[9] == ("append", ["m"], True)
    assert got[8] == ("insert", [], True)


@pytest.mark.parametrize("seed", [4, 5])
def test_history_random_logs(spark, seed):
    from tagloom.operators import history
    start, log = _random_log(seed)
    s = catalog_df(spark, list(start.items()))
    assert _history(history.tag_history(s, changes_df(spark, log), heavy_rows=20)) == \
        brute.history(start, log)
