"""Sources and sinks: declared-schema table reads, Parquet snapshots, YAML folders."""
