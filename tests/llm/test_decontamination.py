"""Tests for the FM-index and decontamination, checked against a brute-force scan."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airlens.llm.decontamination import decontaminate
from airlens.llm.fm_index import FMIndex
from airlens.llm.texts import sizes_to_offsets
from tests.helpers import collect_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    make_overlapping_texts,
    make_prose,
)


def make_benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string").coalesce(1)


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 5), min_size=1, max_size=200),
    st.lists(st.lists(st.integers(1, 5), min_size=1, max_size=4), min_size=1),
    st.integers(1, 9),
)
def test_search_and_locate_find_every_occurrence(text, patterns, sample_every):
    index = FMIndex(np.array(text), sample_every)
    symbols = np.array([symbol * (symbol in text) for symbol in sum(patterns, [])])
    offsets = sizes_to_offsets([len(pattern) for pattern in patterns])
    starts, counts = index.search(symbols, offsets[:-1], np.diff(offsets))
    for pattern, start, count in zip(patterns, starts, counts):
        positions = [
            i
            for i, w in enumerate(brute_force.sliding_windows(text, len(pattern)))
            if w == pattern
        ]
        assert sorted(index.locate(np.arange(start, start + count))) == positions


@pytest.mark.parametrize(
    "sizes", [{}, {"shard_bytes": 700, "benchmark_block_bytes": 900}]
)
def test_hits_match_brute_force_across_shard_and_block_sizes(spark, sizes):
    texts = make_overlapping_texts(100, 1, ["Ab", "ab,", "É", "é", "7", "x-y"], " ")
    items = [(i, texts[3 * i + 20][:120].upper()) for i in range(14)]
    items += [
        items[3],
        (3, "la la"),
        (None, "École İstanbul"),
        (50, None),
        (51, "?!"),
        (52, "ONE"),
    ]
    texts += EDGE_CASE_TEXTS
    expected = brute_force.find_benchmark_matches(dict(enumerate(texts)), items, 6)
    result = collect_by_doc_id(
        decontaminate(
            make_documents(spark, texts), make_benchmark(spark, items), 6, **sizes
        )
    )
    assert result.keys() == expected.keys()
    for doc_id, (hit_positions, item_ids) in expected.items():
        row, words = result[doc_id], brute_force.tokenize_for_search(texts[doc_id])
        assert (row.n_words, row.n_hit, row.item_ids) == (
            len(words),
            len(hit_positions),
            item_ids,
        )
        assert row.spans == brute_force.find_consecutive_ranges(hit_positions)
        kept_words = tuple(
            word for position, word in enumerate(words) if position not in hit_positions
        )
        assert brute_force.tokenize_for_search(row.clean_text) == kept_words
        assert hit_positions or row.clean_text == texts[doc_id]


def test_removes_match_at_end_of_text_longer_than_shard(spark):
    item = make_prose(30, 1)
    long_text = make_prose(450_000, 2)
    rows = [(None, f"{long_text} {item}"), (4, item), (4, item)]
    result = decontaminate(
        make_documents(spark, rows), make_benchmark(spark, [(9, item)])
    )
    assert collect_rows(result, "n_hit", "clean_text") == [
        (30, f"{long_text} "),
        (30, ""),
        (30, ""),
    ]


def test_no_hits_across_document_boundaries_or_with_empty_benchmark(spark):
    docs_df = make_documents(spark, ["alpha beta", "gamma delta"]).coalesce(1)
    for items in [(1, "beta gamma")], []:
        result = decontaminate(docs_df, make_benchmark(spark, items))
        assert collect_rows(result, "n_hit", "item_ids") == [(0, [])] * 2
