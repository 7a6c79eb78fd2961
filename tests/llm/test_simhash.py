"""Tests for SimHash fingerprints, the Gray-order index and grouping, checked against brute force."""

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from airlens.llm.gray_index import GrayIndex, gray_rank
from airlens.llm.simhash import drop_near_duplicates, fingerprint, near_duplicate_groups
from tests.helpers import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    make_prose,
)


@given(st.text("aAbÉé \n ", max_size=40))
def test_fingerprint_matches_brute_force_simhash(text):
    assert fingerprint(text.encode(), 3) % 2**64 == brute_force.simhash(text)


@given(st.integers(0, 2**64 - 1))
def test_gray_rank_inverts_gray_code(rank):
    assert gray_rank(np.array([rank ^ rank >> 1], np.uint64)) == [rank]


@pytest.mark.parametrize("max_distance", [1, 2, 5])
def test_index_finds_each_close_pair_within_group_once(max_distance):
    rng, codes = random.Random(max_distance), {0, 2**64 - 1}
    while len(codes) < 700:
        neighbor = rng.choice(sorted(codes)) ^ 1 << rng.randrange(64)
        codes.add(neighbor if rng.random() < 0.9 else rng.getrandbits(64))
    codes, groups = list(codes), [rng.randrange(2) for _ in codes]
    batches = GrayIndex(np.array(codes, np.uint64), np.array(groups)).close_pairs(
        max_distance
    )
    assert sorted(tuple(sorted(pair)) for batch in batches for pair in zip(*batch)) == [
        (i, j)
        for i, j in combinations(range(len(codes)), 2)
        if groups[i] == groups[j] and (codes[i] ^ codes[j]).bit_count() <= max_distance
    ]


def make_near_duplicate_chain(count: int, seed: int) -> list[str]:
    """Return texts that each differ from the previous text by one word."""
    words = make_prose(700, seed).split()
    return [" ".join([*map(str, range(step)), *words[step:]]) for step in range(count)]


@pytest.mark.parametrize("max_bucket", [4096, 8])
def test_grouping_is_transitive_across_bucket_sizes(spark, max_bucket):
    texts = [
        *make_near_duplicate_chain(90, 1),
        *EDGE_CASE_TEXTS,
        *[make_prose(40, 2)] * 60,
        make_prose(200_000, 3),
    ]
    random.Random(0).shuffle(texts)
    codes = {doc_id: brute_force.simhash(text) for doc_id, text in enumerate(texts)}
    expected = brute_force.find_connected_components(codes, 2)
    assert any((codes[i] ^ codes[root]).bit_count() > 2 for i, root in expected.items())
    result = collect_by_doc_id(
        near_duplicate_groups(make_documents(spark, texts), max_bucket=max_bucket)
    )
    assert {doc_id: row.fingerprint % 2**64 for doc_id, row in result.items()} == codes
    assert {doc_id: row.component_id for doc_id, row in result.items()} == expected


def test_handles_duplicate_rows_and_null_ids(spark):
    text_a, text_b, text_c = (make_prose(30, seed) for seed in range(3))
    rows = [
        (4, text_a),
        (4, text_a),
        (None, text_a),
        (4, text_b),
        (None, text_c),
        (None, text_c),
    ]
    docs_df = make_documents(spark, [*rows, (9, None), (8, " ")])
    groups = collect_sorted_rows(
        near_duplicate_groups(docs_df), "doc_id", "component_id"
    )
    assert groups == [(None, None)] * 2 + [(None, 4)] + [(4, 4)] * 3 + [(8, 8), (9, 8)]
    deduplicated = collect_sorted_rows(drop_near_duplicates(docs_df), "doc_id", "text")
    assert deduplicated == [
        (None, text_c),
        *sorted([(4, text_a), (4, text_b)]),
        (8, " "),
    ]
