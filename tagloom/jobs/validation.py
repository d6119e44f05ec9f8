"""Validation and quarantine jobs for the catalog, the change log and typed entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagloom.jobs.inputs import CATALOG_CTE, CHANGES_CTE, catalog, changes
from tagloom.operators import clean
from tagloom.session import fresh_path
from tagloom.sources.tables import read_table


def catalog_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog in canonical form: null lists as [], null tags dropped."""
    return catalog(spark, data_dir)


CATALOG_CLEAN_SQL = f"WITH {CATALOG_CTE} SELECT item_id, tags FROM cat"


def changes_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change log with copies merged and nulls made explicit.

    Changes that name no item are set aside in a quarantine table.
    """
    changes_rejects(spark, data_dir).write.parquet(fresh_path(spark, "change-rejects"))
    return changes(spark, data_dir)


CHANGES_CLEAN_SQL = f"WITH {CHANGES_CTE} SELECT * FROM chg"


def changes_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes that name no item, one row per seq."""
    return clean.reject_changes(read_table(spark, data_dir, "tag_changes"))


CHANGES_REJECTS_SQL = (
    "SELECT DISTINCT seq, arrived_at, 'null item_id' AS reason FROM tag_changes "
    "WHERE item_id IS NULL"
)


def item_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item keys made from typed question numbers."""
    return clean.entry_keys(read_table(spark, data_dir, "raw_entries"))


ITEM_KEY_SQL = "SELECT seq, 'q' || number AS item_id FROM raw_entries"

PARSED_TAGS_SQL = (
    "list_filter(list_transform(string_split(coalesce(tag_text, ''), ','), "
    "lambda p: trim(p, ' ')), lambda p: p <> '')"
)


def parse_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag lists parsed from typed comma-separated text."""
    return clean.entry_tags(read_table(spark, data_dir, "raw_entries"))


PARSE_TAGS_SQL = f"SELECT seq, {PARSED_TAGS_SQL} AS tags FROM raw_entries"


def raw_entries_to_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change rows made from typed entries."""
    return clean.entries_to_changes(read_table(spark, data_dir, "raw_entries"))


RAW_ENTRIES_TO_CHANGES_SQL = (
    f"SELECT seq, 'q' || number AS item_id, {PARSED_TAGS_SQL} AS tags, "
    "coalesce(overwrite, false) AS overwrite FROM raw_entries"
)


def raw_entries_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed entries without a question number."""
    return clean.reject_entries(read_table(spark, data_dir, "raw_entries"))


RAW_ENTRIES_REJECTS_SQL = (
    "SELECT seq, entered_at, 'null number' AS reason FROM raw_entries WHERE number IS NULL"
)
