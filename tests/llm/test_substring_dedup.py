"""Tests for seed-and-extend deduplication, checked against a brute-force sliding-window scan."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from airlens.llm.anchors import winnow
from airlens.llm.substring_dedup import remove_repeated_words
from airlens.llm.texts import sizes_to_offsets
from tests.helpers import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    make_overlapping_texts,
    make_prose,
)


def assert_matches_brute_force(spark, texts, window_size, seed_size):
    expected = brute_force.find_repeated_words(dict(enumerate(texts)), window_size)
    result = collect_by_doc_id(
        remove_repeated_words(
            make_documents(spark, texts), window_size, seed_size, max_group=10
        )
    )
    assert result.keys() == expected.keys() and any(expected.values())
    for doc_id, removed in expected.items():
        row, words = result[doc_id], brute_force.split_words(texts[doc_id])
        assert (row.n_words, row.n_removed) == (len(words), len(removed))
        assert row.repeats == brute_force.find_consecutive_ranges(removed)
        kept_words = [
            word for position, word in enumerate(words) if position not in removed
        ]
        assert brute_force.split_words(row.clean_text) == kept_words
        assert removed or row.clean_text == texts[doc_id]


@given(st.lists(st.lists(st.integers(0, 2), max_size=30)), st.integers(1, 5))
def test_winnow_covers_each_window_once_and_equal_windows_share_anchor(
    texts, seed_size
):
    symbols = np.array(sum(texts, []), np.uint8)
    offsets = sizes_to_offsets([len(t) for t in texts])
    starts, anchor_by_window = [], {}
    for _, anchor, position, first, end in zip(*winnow(symbols, offsets, 5, seed_size)):
        for start in range(first, end - 4):
            starts.append(start)
            window_anchor = anchor, position - start
            assert (
                anchor_by_window.setdefault(
                    bytes(symbols[start : start + 5]), window_anchor
                )
                == window_anchor
            )
    assert starts == [
        s for first, end in zip(offsets, offsets[1:]) for s in range(first, end - 4)
    ]


@pytest.mark.parametrize("window, seed", [(20, 8), (7, 2), (6, 6), (1, 1)])
def test_overlapping_repeats(spark, window, seed):
    texts = (
        make_overlapping_texts(120, window, ["a", "b", "É", "b,"], " ")
        + EDGE_CASE_TEXTS
    )
    assert_matches_brute_force(spark, texts, window, seed)


def test_handles_very_long_texts_and_heavily_duplicated_passage(spark):
    shared_text = make_prose(60, 0)
    long_text = make_prose(250_000, 1)
    texts = [
        f"{make_prose(i % 30, i + 2)}\n{shared_text}\t{make_prose(i % 7, -i)}"
        for i in range(200)
    ]
    assert_matches_brute_force(
        spark, [long_text, *texts, long_text[500_000:], "ha " * 40_000], 20, 8
    )


def test_preserves_whitespace_in_remaining_text(spark):
    texts = ["one two three", "Start\n\none\ttwo  three\nend.\n"]
    result = collect_by_doc_id(
        remove_repeated_words(make_documents(spark, texts), window=3, seed=2)
    )
    assert [result[i].clean_text for i in range(2)] == [texts[0], "Start\n\nend.\n"]


def test_handles_duplicate_rows_null_ids_and_duplicate_ids(spark):
    rows = [(None, "a b c"), (5, "a b c"), (5, "a b c"), (7, "x y z 1"), (7, "x y z 2")]
    result = remove_repeated_words(make_documents(spark, rows), window=3, seed=2)
    expected = [(None, 3), (5, 0), (5, 0), (7, 0), (7, 3)]
    assert collect_sorted_rows(result, "doc_id", "n_removed") == expected


def test_rejects_seed_longer_than_window(spark):
    with pytest.raises(ValueError, match="does not fit"):
        remove_repeated_words(make_documents(spark, []), window=5, seed=6)
