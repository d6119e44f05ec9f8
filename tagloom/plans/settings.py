"""Tuning values that a session may override without code changes."""

from __future__ import annotations

from pyspark.sql import SparkSession


def setting(spark: SparkSession, name: str, default: int) -> int:
    """The integer session setting ``spark.tagloom.<name>``, or ``default`` if unset."""
    value = spark.conf.get(f"spark.tagloom.{name}", None)
    return default if value is None else int(value)
