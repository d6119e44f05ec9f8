"""Jobs over catalogs kept as YAML files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagloom.jobs.inputs import catalog
from tagloom.jobs.validation import CATALOG_CLEAN_SQL
from tagloom.operators import fold
from tagloom.plans.materialize import materialize
from tagloom.session import fresh_path
from tagloom.sources import yaml_files
from tagloom.sources.snapshots import snapshot
from tagloom.sources.tables import read_table


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "catalog_yaml")


def _parsed(spark: SparkSession, files: DataFrame) -> DataFrame:
    """All files parsed once; invalid ones are set aside in a quarantine table."""
    parsed = materialize(yaml_files.parse_files(files), "yaml-parsed")
    yaml_files.rejected_files(parsed).write.parquet(fresh_path(spark, "yaml-rejects"))
    return parsed


def yaml_catalog_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the YAML files, quarantine invalid ones, and snapshot the loaded catalog."""
    return snapshot(yaml_files.last_entries(_parsed(spark, _files(spark, data_dir))), "yaml-load")


def yaml_catalog_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add what the YAML files hold to the catalog, losing no stored tag, as a new snapshot.

    Files apply from the oldest to the newest; invalid ones are quarantined.
    """
    files = _files(spark, data_dir)
    added = yaml_files.file_changes(_parsed(spark, files), files)
    return snapshot(fold.fold_changes(catalog(spark, data_dir), added), "yaml-import")


def yaml_load_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The YAML files that cannot be loaded, with a reason."""
    return yaml_files.load_errors(_files(spark, data_dir))


def yaml_catalog_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the catalog to a new YAML folder and return the folder as read back."""
    path = yaml_files.export_catalog(catalog(spark, data_dir), fresh_path(spark, "yaml-export"))
    return yaml_files.load_catalog(yaml_files.read_folder(spark, path))


# The export reads back as exactly the cleaned catalog.
YAML_CATALOG_EXPORT_SQL = CATALOG_CLEAN_SQL


def yaml_snapshot_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items whose lists differ between the YAML files and the Parquet snapshot."""
    left = yaml_files.load_catalog(_files(spark, data_dir))
    return fold.reconcile(left, catalog(spark, data_dir), "yaml_tags", "snapshot_tags")
