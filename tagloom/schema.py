"""Declared schemas of the tables the library reads and writes."""

from pyspark.sql import types as T

STRINGS = T.ArrayType(T.StringType())

CATALOG = T.StructType([
    T.StructField("item_id", T.StringType()),
    T.StructField("tags", STRINGS),
])

CHANGES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("item_id", T.StringType()),
    T.StructField("tags", STRINGS),
    T.StructField("overwrite", T.BooleanType()),
    T.StructField("entered_at", T.TimestampType()),
    T.StructField("arrived_at", T.TimestampType()),
])

# A change as it is applied: without its times.
CHANGE_ROWS = T.StructType(CHANGES.fields[:4])

RAW_ENTRIES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("number", T.StringType()),
    T.StructField("tag_text", T.StringType()),
    T.StructField("overwrite", T.BooleanType()),
    T.StructField("entered_at", T.TimestampType()),
])

CATALOG_YAML = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

TAG_QUERIES = T.StructType([
    T.StructField("query_id", T.LongType()),
    T.StructField("terms", STRINGS),
])

WORD_QUERIES = T.StructType([
    T.StructField("query_id", T.LongType()),
    T.StructField("text", T.StringType()),
])

SEARCH_HITS = T.StructType([
    T.StructField("query_id", T.LongType()),
    T.StructField("item_id", T.StringType()),
    T.StructField("tags", STRINGS),
    T.StructField("first_term", T.IntegerType()),
    T.StructField("rank", T.IntegerType()),
])

RANKED_HITS = T.StructType([
    T.StructField("query_id", T.LongType()),
    T.StructField("item_id", T.StringType()),
    T.StructField("tags", STRINGS),
    T.StructField("tier", T.IntegerType()),
    T.StructField("matched", T.IntegerType()),
    T.StructField("rank", T.IntegerType()),
])

TABLES = {
    "tag_catalog": CATALOG,
    "tag_changes": CHANGES,
    "raw_entries": RAW_ENTRIES,
    "catalog_yaml": CATALOG_YAML,
    "tag_queries": TAG_QUERIES,
    "word_queries": WORD_QUERIES,
}
