"""Typed entries: keys, tag parsing and quarantine."""

from tagloom.jobs import validation
from tagloom.operators import clean


def test_keys_and_tags(spark):
    rows = [(1, "49", " a, b c ,,a ", None), (2, "049", "solo", True), (3, " 49", "", False),
            (4, "", " , ", None), (5, "abc", None, None), (6, None, "x;y, z\t", False)]
    entries = spark.createDataFrame(
        rows, "seq bigint, number string, tag_text string, overwrite boolean")
    got = {r.seq: (r.item_id, list(r.tags), r.overwrite)
           for r in clean.entries_to_changes(entries).collect()}
    assert got == {
        1: ("q49", ["a", "b c", "a"], False),
        2: ("q049", ["solo"], True),
        3: ("q 49", [], False),
        4: ("q", [], False),
        5: ("qabc", [], False),
        6: (None, ["x;y", "z\t"], False),
    }
    assert [r.seq for r in clean.applicable_entries(entries).collect()] == [1, 2, 3, 4, 5]
    assert [r.seq for r in clean.reject_entries(entries.withColumn(
        "entered_at", entries.seq.cast("timestamp"))).collect()] == [6]


def test_changes_without_an_item_are_set_aside(spark, tmp_path, monkeypatch):
    rows = [(1, "q1", ["a"], None), (2, None, ["b"], True), (2, None, ["b"], True)]
    spark.createDataFrame(rows, "seq bigint, item_id string, tags array<string>, overwrite boolean").selectExpr(
        "*", "timestamp'2025-01-01' AS entered_at", "timestamp'2025-01-01' AS arrived_at",
    ).write.parquet(str(tmp_path / "tag_changes.parquet"))
    monkeypatch.setattr(validation, "fresh_path", lambda _, name: str(tmp_path / name))
    assert [r.seq for r in validation.changes_clean(spark, str(tmp_path)).collect()] == [1]
    aside = spark.read.parquet(str(tmp_path / "change-rejects")).collect()
    assert [(r.seq, r.reason) for r in aside] == [(2, "null item_id")]
