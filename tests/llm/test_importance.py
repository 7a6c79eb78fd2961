"""Tests for importance weights on held-out text and for resampling probabilities."""

import random
from math import exp

import pytest

from airlens.llm import importance
from tests.helpers import assert_same_rows, collect_rows, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    make_prose,
)


def corrupted(seed: int) -> str:
    """Return synthetic text with one of four kinds of corruption, selected by the seed."""
    words = make_prose(100 + seed, seed).split()
    repeated_words = " ".join(word for word in words[:8] for _ in range(20))
    return [
        "$$$ ".join(words),
        "!! ".join(words).upper(),
        " | ".join(words),
        repeated_words,
    ][seed % 4]


def test_resample_keeps_unlabelled_prose_and_rejects_corrupted_text(spark):
    clean = [make_prose(1 + 3 * i, i, ["en", "de"][i % 2]) for i in range(180)] + [
        make_prose(220_000, 0)
    ]
    docs_df = make_documents(spark, [*clean, None, "", *map(corrupted, range(60))])
    model = importance.fit(docs_df, docs_df.filter("doc_id % 3 = 1 AND doc_id < 180"))
    resampled_df = importance.resample(docs_df, model)
    assert collect_sorted_rows(resampled_df.filter("kept"), "doc_id") == list(
        zip(range(len(clean) + 2))
    )
    assert_same_rows(importance.resample(docs_df.repartition(5), model), resampled_df)


def test_keeps_all_documents_when_corpus_is_clean_or_target_is_empty(spark):
    docs_df = make_documents(spark, [make_prose(300, seed) for seed in range(90)])
    model = importance.fit(docs_df, docs_df.limit(30))
    assert importance.resample(docs_df, model).filter("!kept").isEmpty()
    edge_cases_df = make_documents(spark, EDGE_CASE_TEXTS)
    resampled_df = importance.resample(
        edge_cases_df, importance.fit(edge_cases_df, edge_cases_df.limit(0))
    )
    assert collect_rows(resampled_df, "log_weight", "kept") == [(0, True)] * len(
        EDGE_CASE_TEXTS
    )


def test_samples_documents_in_proportion_to_weight(spark):
    raw_df = make_documents(spark, ["sun", "rain"] * 20_000)
    model = importance.fit(
        raw_df, make_documents(spark, ["sun"] * 200 + ["rain"] * 100), prior_count=1e-9
    )
    result = collect_by_doc_id(importance.resample(raw_df, model, sample_size=1000))
    # A one-word text has two n-grams, each weighted by its target-to-raw frequency ratio.
    weights = [exp(result[doc_id].log_weight) for doc_id in (0, 1)]
    assert weights == pytest.approx([(4 / 3) ** 2, (2 / 3) ** 2], rel=1e-5)
    ranked = sorted(result.values(), key=lambda row: -row.gumbel_key)
    assert [row.kept for row in ranked] == [True] * 1000 + [False] * 39_000
    assert sum(row.text == "sun" for row in ranked[:1000]) == pytest.approx(800, abs=45)


def test_duplicate_rows_are_kept_or_rejected_together(spark):
    docs_df = make_documents(spark, [(None, "same")] * 3)
    model = importance.fit(docs_df, docs_df)
    assert (
        collect_rows(importance.resample(docs_df, model, sample_size=1), "kept")
        == [(True,)] * 3
    )
    assert (
        collect_rows(importance.resample(docs_df, model, sample_size=0), "kept")
        == [(False,)] * 3
    )


def test_kth_largest_matches_full_sort(spark):
    rng = random.Random(2)
    values = [rng.randint(-(2**bits), 2**bits) for bits in (2, 20, 40, 62) * 25]
    keys_df = spark.createDataFrame(zip(values), "key long").coalesce(1)
    for k in (1, 30, 50, 51, 100, 150):
        assert (
            importance.kth_largest(keys_df, "key", k)
            == sorted(values, reverse=True)[:k][-1]
        )


def test_target_selection_applies_quality_toxicity_and_size_limits(spark):
    rows = [
        (0, 1, 0),
        (0, 1, 0),
        (1, 1, None),
        (2, 1, 1),
        (3, 0, 0),
        (4, None, 0),
        (None, 1, 0),
    ]
    labels_df = spark.createDataFrame(rows, "doc_id long, quality int, toxic int")
    docs_df = make_documents(spark, list("abcdef"))
    assert collect_sorted_rows(
        importance.select_target_documents(docs_df, labels_df), "doc_id"
    ) == [(0,), (1,)]
    assert (
        importance.select_target_documents(docs_df, labels_df, max_documents=1).count()
        == 1
    )
