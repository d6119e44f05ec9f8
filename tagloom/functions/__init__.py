"""Column functions: keys, tag lists, words and the append rule."""

from tagloom.functions.columns import (
    append_unseen,
    clean_tags,
    contains_within_one,
    first_held,
    first_term,
    item_words,
    item_key,
    parse_tags,
    tag_words,
    query_words,
)

__all__ = [
    "append_unseen",
    "clean_tags",
    "contains_within_one",
    "first_held",
    "first_term",
    "item_words",
    "item_key",
    "parse_tags",
    "tag_words",
    "query_words",
]
