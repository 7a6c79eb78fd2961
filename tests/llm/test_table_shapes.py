"""Tests that every operator and stage handles empty input, nulls and column name collisions."""

import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

import corpus_pipeline
from airlens import llm
from airlens.llm import divergence, importance, packing, simhash
from airlens.llm.chat import rotate_perspectives
from airlens.llm.decontamination import decontaminate
from airlens.llm.html_extraction import extract_main_text
from airlens.llm.substring_dedup import remove_repeated_words
from airlens.llm.suffix_dedup import remove_repeated_bytes
from airlens.llm.token_counts import with_prefix_counts
from airlens.llm.tokenization import resolve_tokenizer_path
from tests.llm.corpora import make_documents, make_prose


def packed(rows):
    return packing.pack(
        packing.tokenize_and_split(rows, resolve_tokenizer_path("byte_bpe_50k.json"), 2)
    )


OPERATORS = {
    "divergence": lambda df: divergence.evaluate_quality(
        df, divergence.build_language_references(df)
    ),
    "simhash": simhash.near_duplicate_groups,
    "packing": packed,
    "token counts": lambda df: with_prefix_counts(
        df, resolve_tokenizer_path("word_bpe_49k.json")
    ),
    "html": lambda df: extract_main_text(
        df.withColumns({"url": df.source, "html": df.text})
    ),
    "substrings": remove_repeated_words,
    "chat": lambda df: rotate_perspectives(
        df.withColumns({"conv_id": df.n_chars, "turn": df.doc_id, "role": df.lang})
    ),
    "importance": lambda df: importance.resample(df, importance.fit(df, df)),
    "suffixes": remove_repeated_bytes,
    "decontamination": lambda df: decontaminate(
        df, df.withColumn("item_id", df.doc_id)
    ),
}
STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(params=[*OPERATORS, *STAGES])
def apply(request, spark, sample_dir):
    return OPERATORS.get(request.param) or (
        lambda df: STAGES[request.param](spark, df, sample_dir)
    )


def find_names_used_by_operators() -> set[str]:
    """Return the names used as string literals or SQL aliases in the operators' source code."""
    sources = [*Path(llm.__file__).parent.glob("*.py"), Path(corpus_pipeline.__file__)]
    code = "".join(source.read_text(encoding="utf-8") for source in sources)
    return set(re.findall(r'(?:"|AS )([a-z][a-z_]+)"', code))


def test_empty_input_returns_empty_result(spark, apply):
    assert apply(make_documents(spark, [])).collect() == []


def test_all_null_row_returns_one_row(spark, apply):
    assert len(apply(make_documents(spark, [(None, None, None)])).collect()) == 1


def test_handles_invalid_utf8(spark, apply):
    # Synthetic bytes, deliberately corrupted for this test.
    invalid_utf8 = expr("concat(string(X'FF20C3'), text, string(X'E2'))")
    result = apply(
        make_documents(spark, [make_prose(120, 1)] * 2).withColumn("text", invalid_utf8)
    )
    assert result.select(F.hash("*")).collect()


def test_extra_columns_do_not_affect_results(spark, apply):
    docs_df = make_documents(
        spark, [make_prose(120, 1), make_prose(120, 1) + " more", make_prose(60, 2)]
    )
    extra_cols = dict.fromkeys(
        [*sorted(find_names_used_by_operators() - {*docs_df.columns}), "odd.name"],
        lit("extra"),
    )
    expected_df = apply(docs_df)
    actual_df = apply(docs_df.withColumns(extra_cols))
    assert len(set(actual_df.columns)) == len(actual_df.columns)
    rows = [row.asDict() for row in actual_df.collect()]
    projected_rows = [
        repr([row.pop(name) for name in expected_df.columns]) for row in rows
    ]
    assert sorted(projected_rows) == sorted(
        repr(list(row)) for row in expected_df.collect()
    )
    assert all(value == "extra" for row in rows for value in row.values())
