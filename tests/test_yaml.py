"""YAML catalog files: parsing rules, quarantine and export round trips."""

import pytest

from tagloom.jobs import inputs
from tagloom.session import fresh_path
from tagloom.sources import yaml_files
from tests.conftest import as_dict, catalog_df

ROUND_TRIP = [
    ("q1", ["Øresund", "Malmö"]),
    ("q10", []),
    ("q2", ["yes", "007", "null", "2022-01-01", "a: b", "# c", "two\nlines", "", " pad ", "~"]),
    ("q 49", ["tab\there", "quote ' and \"", "- dash", "[x]", "{y}", "emoji 🎉", "a, b"]),
    ("Q7", ["dup", "dup"]),
    ("007", ["x"]),
]


@pytest.mark.parametrize("body, expected", [
    ("", {}),
    ("{}", {}),
    ("---\n", {}),
    ("# only a comment\n", {}),
    ("q1:\n", {"q1": []}),
    ("q1: [007, yes, ~, 2022-01-01]\n", {"q1": ["007", "yes", "2022-01-01"]}),
    ("q1: a, b\n", {"q1": ["a", "b"]}),
    ("q1: [a]\nq1: [b]\n", {"q1": ["b"]}),
    ("﻿q1:\r\n- 'x'\r\n- null\r\n- \"y\\u00e9\"\r\n", {"q1": ["x", "yé"]}),
    ("49: [a]\n'q 2': []\n", {"49": ["a"], "q 2": []}),
])
def test_parse_valid(body, expected):
    entries, error = yaml_files.parse_catalog_text(body)
    assert error is None
    assert dict(entries) == expected


@pytest.mark.parametrize("body", [
    "q1: [[a]]\n", "- a\n", "just text\n", "q1: {a: b}\n", "~: [a]\n",
    "q1: [a\n", "q1:\n\t- a\n", "a: 1\n---\nb: 2\n", "? [a]\n: [b]\n",
])
def test_parse_invalid(body):
    entries, error = yaml_files.parse_catalog_text(body)
    assert error and entries == []


def test_load_last_occurrence_and_errors(spark):
    files = spark.createDataFrame(
        [("b.yaml", "q1: [late]\nq2: [b]\n"), ("a.yaml", "q1: [early]\nq3: x\n"),
         ("c.yaml", "q1: [[bad]]\n"), ("d.yaml", "")],
        "file_path string, body string")
    assert as_dict(yaml_files.load_catalog(files)) == {"q1": ["late"], "q2": ["b"], "q3": ["x"]}
    errors = yaml_files.load_errors(files).collect()
    assert [r.file_path for r in errors] == ["c.yaml"]


def test_export_reads_back_unchanged(spark):
    cat = catalog_df(spark, ROUND_TRIP)
    path = yaml_files.export_catalog(cat, fresh_path(spark, "yaml-test"), files=3)
    files = yaml_files.read_folder(spark, path)
    for row in files.collect():
        keys = [k for k, _ in yaml_files.parse_catalog_text(row.body)[0]]
        assert keys == sorted(keys)
    assert as_dict(yaml_files.load_catalog(files)) == dict(ROUND_TRIP)


def test_export_round_trip_on_dirty_catalog(spark, odd_dir):
    cat = inputs.catalog(spark, odd_dir)
    path = yaml_files.export_catalog(cat, fresh_path(spark, "yaml-test"))
    back = yaml_files.load_catalog(yaml_files.read_folder(spark, path))
    assert as_dict(back) == as_dict(cat)
