"""Tests for base quality counts, Jensen-Shannon distances and filtering of corrupted text."""

from collections import Counter
from math import log2, sqrt

import pytest

from airlens.llm.divergence import (
    QualityRules,
    evaluate_quality,
    build_language_references,
)
from tests.helpers import collect_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_overlapping_texts,
    make_prose,
)

REFERENCES_SCHEMA = "lang string, class_shares array<double>, common_words array<string>, word_shares array<double>"


@pytest.fixture(scope="module")
def corpus():
    return [
        (i, make_prose(60 + 5 * i, i, lang), lang)
        for i, lang in enumerate(["en", "de"] * 40)
    ]


@pytest.fixture(scope="module")
def references(spark, corpus):
    edge_cases = [
        (None, None, "en"),
        (90, make_prose(80, 1), None),
        (91, make_prose(80, 2), "rare"),
    ]
    return build_language_references(make_documents(spark, corpus + edge_cases))


def distance(p, q):
    mixture = [(a + b) / 2 for a, b in zip(p, q)]
    return sqrt(
        sum(
            a * log2(a / m) / 2 for probs in (p, q) for a, m in zip(probs, mixture) if a
        )
    )


def test_base_counts(spark, references):
    texts = [
        *EDGE_CASE_TEXTS,
        *make_overlapping_texts(80, 1, ["a", "b\n", "é|", "\n", "c", "d"], " "),
    ]
    texts += [
        make_prose(250_000, 1),
        make_prose(49, 2),
        make_prose(50, 2),
        make_prose(50, 2),
    ]
    quality_df = evaluate_quality(
        make_documents(spark, [(None, text) for text in texts]), references
    )
    count_cols = (
        "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
    )
    assert collect_rows(quality_df, *count_cols) == [
        brute_force.base_counts(text) for text in texts
    ]
    assert quality_df.filter("base_failed AND kept").isEmpty()


def test_references_contain_most_common_words_per_language(corpus, references):
    by_lang = {row.lang: row for row in references.collect()}
    assert by_lang.keys() == {"en", "de", None} and by_lang[None].common_words is None
    german_text = " ".join(text for _, text, lang in corpus if lang == "de")
    counts = Counter(german_text.lower().replace(".", "").split())
    top_words = sorted(counts, key=lambda word: (-counts[word], word))[:20]
    assert by_lang["de"].common_words == top_words
    assert by_lang["de"].word_shares == [
        counts[word] / counts.total() for word in top_words
    ]
    assert sum(by_lang["de"].class_shares) == pytest.approx(1)


def test_distances_match_formula_and_are_null_below_min_length(spark):
    class_shares = [0.7, 0.05, 0.0, 0.2, 0.05, 0.0]
    references = spark.createDataFrame(
        [("en", class_shares, ["the", "of"], [0.3, 0.1])], REFERENCES_SCHEMA
    )
    docs_df = make_documents(spark, ["The Été, the 7€"])
    distance_cols = ["character_distance", "word_distance"]
    (actual,) = collect_rows(
        evaluate_quality(docs_df, references, QualityRules(4, 15)), *distance_cols
    )
    assert actual[0] == pytest.approx(
        distance([n / 15 for n in (7, 2, 1, 3, 1, 1)], class_shares)
    )
    assert actual[1] == pytest.approx(distance([0.5, 0, 0.5], [0.3, 0.1, 0.6]))
    too_short_df = evaluate_quality(docs_df, references, QualityRules(5, 16))
    assert collect_rows(too_short_df, *distance_cols) == [(None, None)]


def test_keeps_unseen_prose_and_rejects_corrupted_text(spark, references):
    clean = [
        (make_prose(50 + 9 * i, 100 + i), lang)
        for i in range(20)
        for lang in ("en", None, "rare")
    ]
    # Synthetic text, deliberately corrupted for this test.
    words = make_prose(300, 7).split()
    corrupted = [
        ("### ".join(words), "en"),
        ("### ".join(words), None),
        (" ".join(words).upper(), "en"),
        (" ".join(f"{word}s" for word in words).replace(".s", "s."), "en"),
        (make_prose(300, 8, "de"), "en"),
    ]
    docs_df = make_documents(spark, [(None, *row) for row in clean + corrupted])
    flags = collect_rows(evaluate_quality(docs_df, references), "base_failed", "kept")
    assert flags == [(False, True)] * len(clean) + [(False, False)] * len(corrupted)
