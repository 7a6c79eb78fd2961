"""Tests for suffix sorting (bucket-pointer refinement) and deduplication, checked against brute force."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from airlens.llm.suffix_dedup import remove_repeated_bytes
from airlens.llm.suffix_sort import sort_suffixes
from tests.helpers import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    make_overlapping_texts,
    make_prose,
)

sequences = st.lists(st.sampled_from([0, 1, 2**20]), max_size=80)


@given(sequences)
def test_suffix_array_is_sorted(symbols):
    suffix_array, _ = sort_suffixes(np.array(symbols, np.int64))
    assert list(suffix_array) == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )


@given(sequences, st.integers(1, 20))
def test_bucket_pointers_count_smaller_suffixes_up_to_depth(symbols, depth):
    prefixes = [symbols[start : start + depth] for start in range(len(symbols))]
    _, pointers = sort_suffixes(np.array(symbols, np.int64), depth)
    assert list(pointers) == [
        sum(other < prefix for other in prefixes) for prefix in prefixes
    ]


def assert_matches_brute_force(spark, texts, min_bytes, max_bucket):
    expected = brute_force.find_repeated_bytes(dict(enumerate(texts)), min_bytes)
    result = collect_by_doc_id(
        remove_repeated_bytes(make_documents(spark, texts), min_bytes, max_bucket)
    )
    assert result.keys() == expected.keys() and any(expected.values())
    for doc_id, removed in expected.items():
        row, data = result[doc_id], (texts[doc_id] or "").encode()
        assert (row.n_bytes, row.n_removed) == (len(data), len(removed))
        assert row.repeats == brute_force.find_consecutive_ranges(removed)
        assert row.kept_bytes == bytes(
            byte for i, byte in enumerate(data) if i not in removed
        )


@pytest.mark.parametrize(
    "min_bytes, max_bucket", [(24, 2048), (24, 3), (9, 1), (1, 2048)]
)
def test_overlapping_repeats_across_bucket_sizes(spark, min_bytes, max_bucket):
    texts = (
        make_overlapping_texts(120, min_bytes, ["a", "b", "é", "\x00"], "")
        + EDGE_CASE_TEXTS
    )
    assert_matches_brute_force(spark, texts, min_bytes, max_bucket)


def test_handles_very_long_texts_and_heavily_duplicated_passage(spark):
    shared_text = make_prose(120, 0)
    long_text = make_prose(50_000, 1)
    texts = [
        f"{make_prose(i % 90, i + 2)}\n{shared_text}\t{make_prose(i % 70, -i)}"
        for i in range(150)
    ]
    assert_matches_brute_force(
        spark, [long_text, *texts, long_text[90_000:], "z" * 70_000], 400, 20
    )


def test_match_requires_min_bytes_within_one_document(spark):
    text = make_prose(400, 3).replace("ö", "o")
    texts = [
        text[:400],
        text[:400],
        text[500:899],
        text[500:899],
        text[899:1100],
        text[700:1100],
    ]
    result = remove_repeated_bytes(make_documents(spark, texts))
    assert [n for _, n in collect_sorted_rows(result, "doc_id", "n_removed")] == [
        400,
        400,
        0,
        0,
        0,
        0,
    ]


def test_rows_with_duplicate_or_null_ids_count_as_separate_documents(spark):
    rows = [(1, "abcde"), (1, "abcde"), (1, "vwxyz"), (None, "12345"), (None, "234567")]
    result = remove_repeated_bytes(make_documents(spark, rows), min_bytes=4)
    expected = [(None, b"1"), (None, b"67"), (1, b""), (1, b""), (1, b"vwxyz")]
    assert collect_sorted_rows(result, "doc_id", "kept_bytes") == expected
