"""tagloom: maintain and search large catalogs of tagged items on Apache Spark.

A catalog is a DataFrame with one row per item (``item_id STRING, tags
ARRAY<STRING>``).  Changes insert, overwrite or append tags; searches find
items by exact tag, by substring or by graded word match; catalogs are read
from and written to YAML folders and Parquet snapshots; streams of changes
and searches are served with Structured Streaming.
"""

__version__ = "0.1.0"
