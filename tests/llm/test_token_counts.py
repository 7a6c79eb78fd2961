"""Tests that prefix token counts match tokenizing each prefix separately."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import Metaspace

from airlens.llm import token_counts
from airlens.llm.token_counts import PrefixCounter, with_prefix_counts
from airlens.llm.tokenization import resolve_tokenizer_path
from tests.helpers import collect_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, make_prose

FRAGMENTS = [
    *"aeStİΣß日1.!'> \n\x1c\x85  ̸̣́Åक़가🙂",
    *(
        "'re",
        "'LL",
        "the",
        "ing",
        "aaaa",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
    ),
    *("'ve", "'ll", "\n\n", "  ", "\t", "\xa0\xa0"),
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def path(request):
    return resolve_tokenizer_path(request.param)


@pytest.fixture(scope="module")
def counter(path):
    return PrefixCounter(path)


def count(counter, text):
    return len(counter.tokenizer.encode(text or "", add_special_tokens=False))


@settings(deadline=None, max_examples=400)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_prefix_counts_match_tokenizer(counter, texts):
    (batch,) = counter.tables(pa.array(texts))
    for text, normalized, prefix_counts in zip(
        texts, batch["composed"], batch["prefix_tokens"].to_pylist()
    ):
        composed = normalized.as_py() or text
        assert prefix_counts == [
            count(counter, composed[:end]) for end in range(len(composed) + 1)
        ]
        assert prefix_counts[-1] == count(counter, text)


def test_counts_tokens_in_edge_case_duplicate_and_long_texts(spark, path, counter):
    long_text = make_prose(250_000, 1)
    rows = [
        (None, text)
        for text in (
            *EDGE_CASE_TEXTS,
            "one",
            long_text,
            "".join(filter(str.isalpha, long_text)),
        )
    ]
    counts_df = with_prefix_counts(make_documents(spark, rows), path)
    result_df = counts_df.selectExpr(
        "n_tokens", "size(prefix_tokens) - length(composed_text)"
    )
    assert collect_rows(result_df) == [(count(counter, text), 1) for _, text in rows]


def test_truncation_and_lookups_use_prefix_counts(spark, path, counter):
    text = "Unbelievably, photosynthesis isn't international."
    budgets = range(12)
    counts = [count(counter, text[:end]) for end in range(len(text) + 1)]
    assert counts != sorted(counts)
    counts_df = with_prefix_counts(make_documents(spark, [text]), path)
    max_lengths = [
        max(end for end, n in enumerate(counts) if n <= budget) for budget in budgets
    ]
    truncated_texts = counts_df.select(*map(token_counts.truncated, budgets)).first()
    assert list(truncated_texts) == [text[:end] for end in max_lengths]
    lookups = counts_df.select(
        *map(token_counts.tokens_in_prefix, (0, 20, 999))
    ).first()
    assert list(lookups) == [0, counts[20], counts[-1]]


def test_rejects_unsupported_tokenizer(tmp_path):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer = Metaspace()
    tokenizer.save(str(tmp_path / "other.json"))
    with pytest.raises(ValueError, match="marked word ends"):
        PrefixCounter(str(tmp_path / "other.json"))
