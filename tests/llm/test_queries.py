"""Tests for the predefined queries on the sample tables."""

import html
import re
import zlib
from hashlib import sha256

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from airlens.llm import queries
from airlens.llm.tokenization import resolve_tokenizer_path
from tests.helpers import collect_sorted_rows
from tests.llm import brute_force


@pytest.fixture(scope="module")
def table(sample_dir):
    return lambda name: pd.read_parquet(f"{sample_dir}/{name}.parquet")


@pytest.fixture(scope="module")
def texts(table):
    return table("documents").set_index("doc_id").text.sort_index().to_dict()


def sha256_hex(data: bytes) -> str:
    return sha256(data).hexdigest()


def token_ids(tokenizer_name: str, texts: dict) -> dict:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    return {
        i: tokenizer.encode(text or "", add_special_tokens=False).ids
        for i, text in texts.items()
    }


def test_divergence_rules_agree_with_unseen_labels(spark, sample_dir, table, texts):
    result = (
        queries.divergence_rules(spark, sample_dir).toPandas().sort_values("doc_id")
    )
    expected = [
        (doc_id, *brute_force.base_counts(text)) for doc_id, text in texts.items()
    ]
    assert [tuple(row[:7]) for row in result.itertuples(index=False)] == expected
    keep_rates = (
        result[~result.base_failed]
        .merge(table("labels"))
        .groupby("quality")
        .kept.mean()
    )
    assert keep_rates[0] < 0.05 and keep_rates[1] > 0.99


def test_simhash_groups(spark, sample_dir, texts):
    codes = {doc_id: brute_force.simhash(text) for doc_id, text in texts.items()}
    component_ids = brute_force.find_connected_components(codes, 2)
    expected = [
        (doc_id, f"{code:016x}", component_ids[doc_id])
        for doc_id, code in codes.items()
    ]
    assert collect_sorted_rows(queries.simhash_groups(spark, sample_dir)) == expected


def test_sum_of_squares_packing(spark, sample_dir, texts):
    ids = token_ids(queries.PACKING_TOKENIZER, texts)
    pieces = (
        queries.sum_of_squares_packing(spark, sample_dir)
        .toPandas()
        .sort_values("offset")
    )
    for piece in pieces.itertuples():
        piece_tokens = np.array([*ids[piece.doc_id], 2], "<u4")[piece.start :][
            : piece.length
        ]
        assert piece.ids_crc32 == zlib.crc32(piece_tokens)
    assert dict(pieces.groupby("doc_id").length.sum()) == {
        i: len(ids[i]) + 1 for i in ids
    }
    end_offsets = pieces.groupby("sequence_id").length.cumsum()
    assert (
        pieces.offset + pieces.length == end_offsets
    ).all() and end_offsets.max() == 1024
    assert pieces.sequence_id.nunique() < 1.01 * pieces.length.sum() / 1024


def test_prefix_token_counts(spark, sample_dir, texts):
    ids = token_ids(queries.COUNTING_TOKENIZER, texts)
    expected = [
        (i, len((texts[i] or "").encode()), len(ids[i]), len(ids[i]) > 2048)
        for i in ids
    ]
    result = queries.prefix_token_counts(spark, sample_dir).drop("chars_within_limit")
    assert collect_sorted_rows(result) == expected


def test_host_consensus_text(spark, sample_dir, table):
    expected = []
    for page in table("pages").sort_values("page_id").itertuples():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page.page_id, page.url, text, len(text)))
    assert (
        collect_sorted_rows(queries.host_consensus_text(spark, sample_dir)) == expected
    )


def test_seed_extend_dedup(spark, sample_dir, texts):
    expected = []
    for doc_id, removed in brute_force.find_repeated_words(texts, 20).items():
        words = brute_force.split_words(texts[doc_id])
        clean_text = " ".join(
            word for position, word in enumerate(words) if position not in removed
        )
        expected.append(
            (doc_id, len(words), len(removed), sha256_hex(clean_text.encode()))
        )
    assert collect_sorted_rows(queries.seed_extend_dedup(spark, sample_dir)) == expected


def test_perspective_rotation_has_one_loss_span_per_non_system_turn(
    spark, sample_dir, table
):
    turn_counts = (
        table("conversations")
        .query("role != 'system'")
        .groupby(["conv_id", "role"])
        .size()
    )
    examples = queries.perspective_rotation(spark, sample_dir).collect()
    assert {
        (row.conv_id, row.speaker): len(row.loss_spans) for row in examples
    } == dict(turn_counts)


def test_importance_resampling_on_held_out_labels(spark, tmp_path, table):
    labels = table("labels")
    labels[::2].to_parquet(tmp_path / "labels.parquet")
    table("documents").to_parquet(tmp_path / "documents.parquet")
    result = queries.importance_resampling(spark, str(tmp_path)).toPandas()
    keep_rates = result.merge(labels[1::2]).groupby("quality").kept.mean()
    assert keep_rates[0] < 0.1 and keep_rates[1] > 0.99


def test_suffix_array_dedup(spark, sample_dir, texts):
    expected = []
    for doc_id, removed in brute_force.find_repeated_bytes(texts, 400).items():
        data = (texts[doc_id] or "").encode()
        kept_bytes = bytes(
            byte for position, byte in enumerate(data) if position not in removed
        )
        spans = brute_force.find_consecutive_ranges(removed)
        expected.append(
            (doc_id, len(data), len(removed), len(spans), sha256_hex(kept_bytes))
        )
    assert (
        collect_sorted_rows(queries.suffix_array_dedup(spark, sample_dir)) == expected
    )


def test_fm_index_decontamination(spark, sample_dir, table, texts):
    items = list(table("benchmark").itertuples(index=False))
    expected = []
    for doc_id, (hit_positions, item_ids) in brute_force.find_benchmark_matches(
        texts, items, 10
    ).items():
        n_words = len(brute_force.tokenize_for_search(texts[doc_id]))
        encoded_ids = ",".join(item_ids).encode()
        expected.append(
            (
                doc_id,
                n_words,
                len(hit_positions),
                len(item_ids),
                sha256_hex(encoded_ids),
                bool(hit_positions),
            )
        )
    assert (
        collect_sorted_rows(queries.fm_index_decontamination(spark, sample_dir))
        == expected
    )


@pytest.mark.parametrize(
    "query, expected",
    [
        (queries.divergence_rules, (0, 0, 0, 0, 0, True, False, None, None)),
        (queries.simhash_groups, ("0" * 16, 1)),
        (queries.prefix_token_counts, (0, 0, False, 0)),
        (queries.seed_extend_dedup, (0, 0, sha256_hex(b""))),
        (queries.suffix_array_dedup, (0, 0, 0, sha256_hex(b""))),
        (queries.fm_index_decontamination, (0, 0, 0, sha256_hex(b""), False)),
    ],
)
def test_null_text_is_treated_as_empty(spark, tmp_path, table, query, expected):
    docs_pdf = pd.DataFrame({"doc_id": [1], "text": None, "lang": None})
    docs_pdf.astype({"text": "string", "lang": "string"}).to_parquet(
        tmp_path / "documents.parquet"
    )
    table("benchmark").to_parquet(tmp_path / "benchmark.parquet")
    assert collect_sorted_rows(query(spark, str(tmp_path))) == [(1, *expected)]
