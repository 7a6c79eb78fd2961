"""Tests for chunked tokenization, sum-of-squares bin packing and document round trips."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from airlens.llm.packing import (
    pack,
    sequences,
    pack_by_sum_of_squares,
    tokenize_and_split,
)
from airlens.llm.tokenization import Encoder, resolve_tokenizer_path
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, make_prose

FRAGMENTS = [*"aé日1.' \n\t\r\x0b\x1c\x85  　", "  ", "'s", "<|endoftext|>", "the"]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoder(request):
    return Encoder(resolve_tokenizer_path(request.param))


@settings(deadline=None, max_examples=300)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1))
def test_chunked_encoding_matches_full_text_encoding(encoder, texts):
    batches = encoder.ids(pa.array(texts))
    actual = [
        list(token_ids)
        for _, ids, offsets in batches
        for token_ids in np.split(ids, offsets[1:-1])
    ]
    assert actual == [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@given(st.lists(st.integers(1, 12), max_size=60), st.booleans())
def test_each_bin_assignment_minimizes_sum_of_squares(lengths, prefer_open_bins):
    def sum_of_squares(gaps):
        return sum(count**2 for gap, count in Counter(gaps).items() if 0 < gap < 12)

    gaps = []
    for length, bin_id, offset in zip(
        lengths, *pack_by_sum_of_squares(np.array(lengths), 12, prefer_open_bins)
    ):
        feasible_bins = [i for i, gap in enumerate(gaps) if gap >= length]
        candidates = (
            feasible_bins
            if prefer_open_bins and feasible_bins
            else [*feasible_bins, len(gaps)]
        )
        outcomes = {
            c: [g - length * (i == c) for i, g in enumerate([*gaps, 12])]
            for c in candidates
        }
        assert sum_of_squares(outcomes[bin_id]) == min(
            map(sum_of_squares, outcomes.values())
        )
        assert offset == 12 - [*gaps, 12][bin_id]
        gaps = [gap for gap in outcomes[bin_id] if gap < 12]


def test_documents_round_trip_through_packed_sequences(spark):
    path = resolve_tokenizer_path("byte_bpe_50k.json")
    texts = [*EDGE_CASE_TEXTS, " a" * 63, " a" * 64, " a" * 127, make_prose(250_000, 0)]
    texts += [make_prose(size, size) for size in range(60)]
    packed_df = pack(
        tokenize_and_split(make_documents(spark, texts), path, 2, 64),
        64,
        pieces_per_shard=30,
    )
    rows = {row.sequence_id: row for row in sequences(packed_df).collect()}
    ids = {
        sequence_id: np.frombuffer(row.token_ids, "<u4").tolist()
        for sequence_id, row in rows.items()
    }
    assert max(map(len, ids.values())) == 64

    rebuilt = [[] for _ in texts]
    piece_counts = Counter()
    for piece in packed_df.orderBy("doc_id", "piece").collect():
        assert (piece.piece, piece.start) == (
            piece_counts[piece.doc_id],
            len(rebuilt[piece.doc_id]),
        )
        assert piece.length == 64 or piece.piece == 0
        row = rows[piece.sequence_id]
        assert (piece.doc_id, piece.offset) in zip(row.doc_ids, row.offsets)
        rebuilt[piece.doc_id] += ids[piece.sequence_id][piece.offset :][: piece.length]
        piece_counts[piece.doc_id] += 1
    tokenizer = Tokenizer.from_file(path)
    assert rebuilt == [tokenizer.encode(text or "").ids + [2] for text in texts]
    assert sum(map(len, ids.values())) == sum(map(len, rebuilt))


def test_packing_stays_efficient_with_skewed_lengths(spark):
    rng = random.Random(1)
    lengths = [int(rng.lognormvariate(6, 1)) % 1024 + 1 for _ in range(8000)] + [
        341
    ] * 4000
    packed_df = pack(
        spark.createDataFrame(zip(lengths), "length long"), pieces_per_shard=4000
    )
    assert (
        packed_df.select("sequence_id").distinct().count() < 1.005 * sum(lengths) / 1024
    )


def test_packs_duplicate_rows_and_null_ids(spark):
    docs_df = make_documents(spark, [(1, "the"), (1, "the"), (None, None)])
    packed_df = pack(
        tokenize_and_split(docs_df, resolve_tokenizer_path("byte_bpe_50k.json"), 2)
    )
    assert collect_sorted_rows(packed_df, "doc_id", "length") == [
        (None, 1),
        (1, 2),
        (1, 2),
    ]
    assert len(sequences(packed_df).first().token_ids) == 5 * 4


def test_pieces_with_invalid_lengths_get_null_offsets(spark):
    packed_df = pack(
        spark.createDataFrame(zip([None, 0, 8, 9]), "length long"), capacity=8
    )
    assert collect_sorted_rows(packed_df, "length", "offset") == [
        (None, None),
        (0, None),
        (8, 0),
        (9, None),
    ]
