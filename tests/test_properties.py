"""Properties: YAML round trips, fold laws, search laws and plan shapes."""

import inspect

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tagloom.jobs import ranked, search
from tagloom.operators import search as search_ops
from tagloom.operators import stats as stats_ops
from tagloom.sources import yaml_files

# Keys and tags drawn from all of Unicode except surrogates, which UTF-8 cannot carry.
TEXT = st.text(st.characters(blacklist_categories=("Cs",)), max_size=12)


@settings(max_examples=200, deadline=None)
@given(st.dictionaries(TEXT, st.lists(TEXT, max_size=6), max_size=6))
def test_yaml_render_then_parse_is_identity(catalog):
    rows = pd.DataFrame({"item_id": list(catalog), "tags": list(catalog.values())})
    text = "\n".join(next(yaml_files._render_batches(iter([rows])))["value"])
    entries, error = yaml_files.parse_catalog_text(text)
    assert error is None
    assert dict(entries) == catalog


TAGS = st.lists(st.sampled_from(["a", "b", "c", "A", " a", ""]), max_size=5)
LOG = st.lists(st.tuples(st.sampled_from(["q1", "q2", "q3", "q1 "]), TAGS, st.booleans()),
               max_size=12)


def test_search_any_is_the_union_of_has_tag(spark, small_dir):
    from tagloom.jobs.inputs import catalog
    cat = catalog(spark, small_dir)
    terms = [r.tag for r in stats_ops.tag_item_counts(cat).orderBy("items", ascending=False)
             .limit(3).collect()]
    union = set()
    for t in terms:
        union |= {r.item_id for r in search_ops.has_tag(cat, t).collect()}
    assert {r.item_id for r in search_ops.search_any(cat, terms).collect()} == union


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [search.item_lookup, search.has_tag, search.tag_substring,
                                 search.search_any, ranked.match_phrase, ranked.match_same_tag,
                                 ranked.match_all_words, ranked.match_most_words,
                                 ranked.match_any_word], ids=lambda f: f.__name__)
def test_single_searches_do_not_shuffle(spark, small_dir, job):
    assert "Exchange" not in _plan(job(spark, small_dir))
