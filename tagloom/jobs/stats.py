"""Catalog statistics and grouping jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagloom.jobs.inputs import CATALOG_CTE, catalog
from tagloom.operators import groups, stats
from tagloom.sources.tables import read_table


def tag_item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tag vocabulary with item and use counts."""
    return stats.tag_item_counts(read_table(spark, data_dir, "tag_catalog"))


TAG_ITEM_COUNTS_SQL = (
    "SELECT tag, count(DISTINCT item_id) AS items, count(*) AS uses FROM "
    "(SELECT item_id, unnest(tags) AS tag FROM tag_catalog) WHERE tag IS NOT NULL GROUP BY tag"
)


def distinct_tags_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct tags, with the exact item count."""
    return stats.distinct_tags_approx(read_table(spark, data_dir, "tag_catalog"))


def top_tags_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred tags held by most items, estimated in one pass."""
    return stats.top_tags_approx(catalog(spark, data_dir))


def catalog_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row health report of the catalog."""
    return stats.catalog_profile(read_table(spark, data_dir, "tag_catalog"))


CATALOG_PROFILE_SQL = (
    f"WITH {CATALOG_CTE} SELECT "
    "(SELECT count(*) FROM cat) AS items, "
    "(SELECT count(*) FROM cat WHERE len(tags) = 0) AS empty_items, "
    "(SELECT count(*) FROM tag_catalog WHERE tags IS NULL) AS null_lists, "
    "(SELECT count(*) FROM cat WHERE len(tags) <> len(list_distinct(tags))) AS items_with_repeat, "
    "(SELECT coalesce(sum(len(tags)), 0) FROM cat) AS assignments, "
    "(SELECT count(DISTINCT t) FROM (SELECT unnest(tags) AS t FROM cat)) AS distinct_tags"
)


def most_changed_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred items edited most often."""
    return stats.most_changed_items(read_table(spark, data_dir, "tag_changes"))


MOST_CHANGED_ITEMS_SQL = (
    "SELECT item_id, changes, rank::INTEGER AS rank FROM (SELECT item_id, "
    "count(DISTINCT seq) AS changes, row_number() OVER "
    "(ORDER BY count(DISTINCT seq) DESC, item_id) AS rank FROM tag_changes "
    "WHERE item_id IS NOT NULL GROUP BY item_id) WHERE rank <= 100"
)


def related_item_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every item with the smallest key of its group of items linked by shared tags."""
    return groups.related_groups(catalog(spark, data_dir))


def key_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item keys that differ only in spelling (case, white space, digit forms, leading zeros)."""
    return stats.key_variants(read_table(spark, data_dir, "tag_catalog"),
                              read_table(spark, data_dir, "tag_changes"))


_KEY_FORM_SQL = (
    "regexp_replace(lower(translate(regexp_replace(item_id, '[ \\t\\r\\n]', '', 'g'), "
    "'０１２３４５６７８９', '0123456789')), '^(\\D*)0+(\\d)', '\\1\\2')"
)
KEY_VARIANTS_SQL = (
    f"SELECT key, variants, len(variants) AS count FROM (SELECT {_KEY_FORM_SQL} AS key, "
    "list_sort(list(DISTINCT item_id)) AS variants FROM (SELECT item_id FROM tag_catalog "
    "UNION SELECT item_id FROM tag_changes WHERE item_id IS NOT NULL) GROUP BY 1) "
    "WHERE len(variants) > 1"
)


def tag_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tags that differ only in case or white space."""
    return stats.tag_variants(read_table(spark, data_dir, "tag_catalog"))


TAG_VARIANTS_SQL = (
    "SELECT tag_form, variants, len(variants) AS count FROM (SELECT "
    "lower(trim(regexp_replace(tag, '[ \\t\\r\\n]+', ' ', 'g'), ' ')) AS tag_form, "
    "list_sort(list(DISTINCT tag)) AS variants FROM (SELECT unnest(tags) AS tag FROM tag_catalog) "
    "WHERE tag IS NOT NULL GROUP BY 1) WHERE len(variants) > 1"
)
