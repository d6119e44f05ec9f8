"""Catalogs kept as folders of YAML files.

Loading: each file is one YAML 1.1 document mapping item keys to tag
lists.  Files are parsed on the executors, one whole file per row (a YAML
document cannot be split), with PyYAML's composer, so scalars keep their
source text: ``007``, ``yes`` and dates stay text, and only plain nulls
(``~``, ``null``, empty) are dropped from lists.  A scalar value is read as
comma-separated tags.  Files that are not a flat mapping of scalars or lists
of scalars are set aside with a reason.  A key given more than once keeps
its last occurrence by file path, then position, chosen with a partial
aggregation.

Exporting: the catalog is range-partitioned and sorted by key, and every
partition becomes one file that is a valid block-style mapping on its own.
Scalars are quoted by PyYAML so that they read back as the same strings.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagloom.plans.broadcast import join_small

PARSED = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("item_id", T.StringType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("error", T.StringType()),
])

NULL_TAG = "tag:yaml.org,2002:null"

# Items per exported file; each file is read back whole by one task.
ROWS_PER_FILE = 50_000

# The parsing functions run in executor Python workers; ship them by value so
# that executors need only pandas and PyYAML, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _split_scalar(text: str) -> list[str]:
    return [p.strip(" ") for p in text.split(",") if p.strip(" ") != ""]


def parse_catalog_text(body: str) -> tuple[list[tuple[str, list[str]]], str | None]:
    """Entries (key, tags) of one YAML catalog file, or an error reason."""
    import yaml

    if body.startswith("﻿"):
        body = body[1:]
    loader = getattr(yaml, "CSafeLoader", yaml.SafeLoader)
    try:
        root = yaml.compose(body, Loader=loader)
    except yaml.YAMLError as exc:
        problem = getattr(exc, "problem", None) or str(exc).splitlines()[0]
        return [], f"not a single well-formed YAML document: {problem}"
    if root is None:
        return [], None
    if isinstance(root, yaml.ScalarNode) and root.tag == NULL_TAG:
        return [], None
    if not isinstance(root, yaml.MappingNode):
        kind = "sequence" if isinstance(root, yaml.SequenceNode) else "text"
        return [], f"root is a {kind}, not a mapping"
    entries = []
    for key, value in root.value:
        if not isinstance(key, yaml.ScalarNode):
            return [], "a key is not a scalar"
        if key.tag == NULL_TAG:
            return [], "a key is null"
        if isinstance(value, yaml.MappingNode):
            return [], f"the value of {key.value!r} is a mapping"
        if isinstance(value, yaml.ScalarNode):
            tags = [] if value.tag == NULL_TAG else _split_scalar(value.value)
        else:
            tags = []
            for element in value.value:
                if not isinstance(element, yaml.ScalarNode):
                    return [], f"the list of {key.value!r} holds a nested list or mapping"
                if element.tag != NULL_TAG:
                    tags.append(element.value)
        entries.append((key.value, tags))
    return entries, None


def _parse_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows = []
        for path, body in zip(pdf["file_path"], pdf["body"]):
            entries, error = parse_catalog_text(body or "")
            if error is not None:
                rows.append((path, None, None, None, error))
            else:
                rows.extend((path, i, key, tags, None) for i, (key, tags) in enumerate(entries))
        yield pd.DataFrame(rows, columns=[f.name for f in PARSED.fields])


def parse_files(files: DataFrame) -> DataFrame:
    """Parse a DataFrame of (file_path, body): one row per entry, or per rejected file.

    Files are spread by path over as many tasks as there are files, up to
    ``spark.sql.shuffle.partitions`` (an explicit count, so adaptive
    execution does not merge small inputs back into one task); each file is
    parsed whole by one task.
    """
    limit = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = max(1, min(limit, files.limit(limit).count()))
    spread = files.select("file_path", "body").repartition(parts, "file_path")
    return spread.mapInPandas(_parse_batches, PARSED)


def valid_entries(parsed: DataFrame) -> DataFrame:
    """The entries of the valid files among ``parsed`` (see :func:`parse_files`)."""
    return parsed.where(F.col("error").isNull() & F.col("item_id").isNotNull())


def last_entries(parsed: DataFrame) -> DataFrame:
    """One row per distinct key of the valid files; its last occurrence wins."""
    last = F.max_by(F.col("tags"), F.struct("file_path", "pos"))
    return valid_entries(parsed).groupBy("item_id").agg(last.alias("tags"))


def rejected_files(parsed: DataFrame) -> DataFrame:
    """The files that could not be parsed as a catalog, with a reason."""
    return (parsed.where(F.col("error").isNotNull())
            .select("file_path", F.col("error").alias("reason")))


def load_catalog(files: DataFrame) -> DataFrame:
    """The catalog held by the valid files: one row per distinct key, last occurrence wins."""
    return last_entries(parse_files(files))


def load_errors(files: DataFrame) -> DataFrame:
    """The files that cannot be loaded, with a reason."""
    return rejected_files(parse_files(files))


def file_changes(parsed: DataFrame, files: DataFrame) -> DataFrame:
    """What every valid file adds to a catalog, as changes ordered by ``seq``: the file's
    modification time, then its path.  A key repeated within a file counts once, as last given."""
    entries = valid_entries(parsed).groupBy("file_path", "item_id").agg(
        F.max_by("tags", "pos").alias("tags"))
    return join_small(entries, files.select("file_path", "modified_at"), "file_path").select(
        F.struct("modified_at", "file_path").alias("seq"), "item_id", "tags",
        F.lit(False).alias("overwrite"))


def read_folder(spark: SparkSession, path: str) -> DataFrame:
    """(file_path, body) for every file of a folder, each read whole as UTF-8 text."""
    return spark.read.text(path, wholetext=True).select(
        F.input_file_name().alias("file_path"), F.col("value").alias("body"))


def _render_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    import yaml

    dumper = getattr(yaml, "CSafeDumper", yaml.SafeDumper)
    for pdf in batches:
        out = [
            yaml.dump({key: [str(t) for t in tags]}, Dumper=dumper, default_flow_style=False,
                      allow_unicode=False, sort_keys=False, width=1_000_000_000).rstrip("\n")
            for key, tags in zip(pdf["item_id"], pdf["tags"])
        ]
        yield pd.DataFrame({"value": out})


def export_catalog(catalog: DataFrame, path: str, files: int | None = None) -> str:
    """Write ``catalog`` to the new folder ``path`` as block-style YAML files.

    Keys are sorted within and across files; each file is a complete mapping.
    ``files`` defaults to about one per ``ROWS_PER_FILE`` items.  Returns ``path``.
    """
    if files is None:
        files = max(1, -(-catalog.count() // ROWS_PER_FILE))
    ranged = catalog.repartitionByRange(files, "item_id").sortWithinPartitions("item_id")
    text = ranged.select("item_id", "tags").mapInPandas(_render_batches, "value string")
    text.write.mode("errorifexists").text(path)
    return path
