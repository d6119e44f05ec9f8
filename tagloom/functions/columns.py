"""Column expressions shared by the operators.

Everything here is a built-in Spark expression (higher-order functions
included), so it runs inside whole-stage code generation with no Python
worker involved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of characters other than space, tab, CR and LF.
WORD_PATTERN = r"[^ \t\r\n]+"

def empty_tags() -> Column:
    """An empty tag list literal."""
    return F.array().cast("array<string>")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_tags(tags: Column | str) -> Column:
    """Canonical tag list: a null list becomes ``[]`` and null tags are dropped.

    Order, repeats, case and white space of the remaining tags are kept.
    """
    tags = _col(tags)
    return F.coalesce(F.filter(tags, lambda t: t.isNotNull()), empty_tags())


def item_key(number: Column | str) -> Column:
    """Item key from a typed question number: ``'q'`` followed by the text as typed.

    No trimming, padding or validation, so ``'049'`` and ``' 49'`` give distinct
    keys; a null number gives a null key.
    """
    return F.concat(F.lit("q"), _col(number).cast("string"))


def parse_tags(text: Column | str) -> Column:
    """Split comma-separated tag text into an ordered tag list.

    Every comma splits; each piece loses leading and trailing U+0020 spaces
    (tabs and other white space stay); empty pieces are dropped; order and
    repeats are kept.  Null or blank text gives ``[]``.
    """
    pieces = F.split(F.coalesce(_col(text), F.lit("")), ",", -1)
    return F.filter(F.transform(pieces, lambda p: F.trim(p)), lambda p: p != "")


def tag_words(tag: Column | str) -> Column:
    """The words of one tag (or query text), in order."""
    return F.regexp_extract_all(_col(tag), F.lit(WORD_PATTERN), 0)


def query_words(text: str | None) -> list[str]:
    """Words of a query given as a Python string, split by the same rule."""
    if text is None:
        return []
    out, cur = [], []
    for ch in text:
        if ch in " \t\r\n":
            if cur:
                out.append("".join(cur))
                cur = []
        else:
            cur.append(ch)
    if cur:
        out.append("".join(cur))
    return out


def append_unseen(old: Column | str, new: Column | str) -> Column:
    """``old`` followed by each tag of ``new`` not already in the list as extended so far.

    Stored repeats in ``old`` stay; repeats within ``new`` are added once.
    A null ``new`` leaves ``old`` unchanged.
    """
    old, new = _col(old), _col(new)
    xs = F.concat(old, F.coalesce(new, empty_tags()))
    n_old = F.size(old)
    return F.filter(xs, lambda t, i: (i < n_old) | (F.array_position(xs, t) == i + 1))


def first_held(terms: Column, tags: Column | str) -> Column:
    """The earliest term of ``terms`` that the (null-free) tag list holds; null if none.

    ``array_intersect`` keeps the order of its first argument, so its first
    element is the earliest held term.
    """
    return F.element_at(F.array_intersect(terms, _col(tags)), 1)


def first_term(tags: Column | str, terms: Column) -> Column:
    """Smallest 1-based position in ``terms`` of a term the tag list holds; null if none."""
    return F.nullif(F.array_position(terms, first_held(terms, tags)), F.lit(0)).cast("int")


def item_words(tags: Column | str) -> Column:
    """The distinct words of all of an item's tags, in order of first appearance.

    Words never contain a line feed, so the tags are joined with one and
    split in a single pass.
    """
    return F.array_distinct(tag_words(F.array_join(_col(tags), "\n")))


def contains_within_one(tags: Column | str, text: str) -> Column:
    """True if some tag contains ``text`` as a contiguous substring.

    Every tag contains the empty text; an item without tags contains nothing.
    """
    return F.exists(_col(tags), lambda tag: tag.contains(F.lit(text)))
