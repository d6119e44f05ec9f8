"""Ready-made jobs over a folder of input tables.

Each job takes a session and the folder holding the tables (``tag_catalog``,
``tag_changes``, ``raw_entries``, ``catalog_yaml``, ``tag_queries``,
``word_queries``, each as ``<name>.parquet``) and returns a DataFrame.  Jobs
that persist a catalog write a new snapshot under the session's checkpoint
folder and return the snapshot as read back.

Modules hold the jobs of one topic together with reference SQL (DuckDB
dialect, over views named after the tables) for those whose result SQL can
state; the tests compare both.
"""
