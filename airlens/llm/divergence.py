"""Quality rules based on a document's divergence from typical text in its language.

Two histograms per document, of character classes and of the language's most frequent words, are
compared with reference distributions by Jensen-Shannon distance (base 2, so from 0 to 1).
References are learned from a corpus, so no word list is built in.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from math import log
from string import punctuation

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    grouping,
    lit,
    median,
    row_number,
    size,
    sqrt,
    struct,
    try_divide,
    when,
)

from airlens.cluster.scratch import materialize
from airlens.llm.frames import (
    Columns,
    add_columns,
    flat_map,
    sanitise_utf8,
    unnest_columns,
    workspace,
    nest_columns,
)
from airlens.llm.texts import (
    BLOCK_BYTES,
    WHITESPACE,
    Texts,
    blocks,
    sizes_to_offsets,
    offsets_to_segment_ids,
)
from airlens.operators.joins import join_lookup_table

CHARACTER_CLASSES = ("letter", "capital", "digit", "space", "punctuation", "symbol")
# Characters that are rare in prose, although Unicode classifies some of them as punctuation.
SYMBOLS = "#*$%&|<>"

_SHARE_STEPS = 10_000
_IS_SYMBOL = bytes(chr(byte) in SYMBOLS for byte in range(256))
_IS_WORD_CHAR_START = bytes(
    b not in WHITESPACE and not 0x80 <= b < 0xC0 for b in range(256)
)
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds that a document must meet.

    Short texts diverge from any reference through sampling noise alone, so histograms with fewer
    than ``min_characters`` or ``min_words`` observations are not compared. Otherwise, each distance
    threshold is relaxed by ``noise_allowance`` times the expected divergence of a random sample of
    the same size.
    """

    min_words: int = 50
    min_characters: int = 100
    max_repeat_percent: int = 50
    max_character_distance: float = 0.18
    max_word_distance: float = 0.3
    noise_allowance: float = 2.0


def _character_class(character: str) -> int:
    category = unicodedata.category(character)
    if character.isspace():
        class_name = "space"
    elif category in ("Lu", "Lt"):
        class_name = "capital"
    elif character in SYMBOLS:
        class_name = "symbol"
    else:
        class_by_category = {
            "L": "letter",
            "M": "letter",
            "N": "digit",
            "P": "punctuation",
        }
        class_name = class_by_category.get(category[0], "symbol")
    return CHARACTER_CLASSES.index(class_name)


_NO_CLASS = len(CHARACTER_CLASSES)
_ASCII_CLASSES = bytes(
    _character_class(chr(b)) if b < 128 else _NO_CLASS for b in range(256)
)


def _class_counts(texts: Texts) -> np.ndarray:
    """Return character counts with one row per text and one column per character class."""
    codes = texts.codes()
    classes = texts.codes(_ASCII_CLASSES).copy()
    non_ascii = codes.compress(codes >= 0x80).tobytes().decode().encode("utf-32-le")
    char_ids, code_points = pd.factorize(np.frombuffer(non_ascii, "<u4"))
    classes[codes >= 0xC0] = np.array(
        [_character_class(chr(p)) for p in code_points], np.uint8
    )[char_ids]
    bins = offsets_to_segment_ids(texts.offsets) * (_NO_CLASS + 1) + classes
    counts = np.bincount(bins, minlength=texts.size() * (_NO_CLASS + 1))
    return counts.reshape(texts.size(), -1)[:, :_NO_CLASS]


def _normalise_words(vocabulary: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Lowercase words and trim punctuation. Return each word's term id and the distinct terms."""
    trimmed = pc.ascii_trim(vocabulary.view(pa.large_string()), punctuation)
    terms = pc.utf8_lower(trimmed).dictionary_encode()
    return terms.indices.to_numpy(), terms.dictionary


def _class_shares(langs: pa.Array, column: pa.Array) -> Iterator[Columns]:
    for rows, texts in blocks(column):
        counts = _class_counts(texts)
        shares = (
            counts * _SHARE_STEPS // np.maximum(counts.sum(axis=1, keepdims=True), 1)
        )
        yield {"lang": langs[rows], **dict(zip(CHARACTER_CLASSES, shares.T))}


def _word_counts(langs: pa.Array, column: pa.Array) -> Iterator[Columns]:
    for rows, texts in blocks(column, 4 * BLOCK_BYTES):
        words = texts.words()
        encoded_langs = langs[rows].dictionary_encode()
        word_ids, vocabulary = words.numbered()
        word_to_term, terms = _normalise_words(vocabulary)
        word_lang_ids = np.repeat(
            encoded_langs.indices.to_numpy().astype(np.int64), np.diff(words.bounds)
        )
        keys, counts = pc.value_counts(
            word_lang_ids * len(terms) + word_to_term[word_ids]
        ).flatten()
        lang_ids, term_ids = np.divmod(keys.to_numpy(), max(len(terms), 1))
        yield {
            "lang": encoded_langs.dictionary.take(lang_ids),
            "word": terms.take(term_ids),
            "n": counts,
        }


def build_language_references(
    documents: DataFrame, common_words: int = 20, min_documents: int = 10
) -> DataFrame:
    """Build reference distributions for each ``lang`` from the ``text`` of all documents.

    Returns ``lang``, ``class_shares`` (medians across documents, for robustness to outliers),
    ``common_words`` and their ``word_shares``. Frequency ties are broken alphabetically. The row
    with a null ``lang`` pools all documents and has no words. Languages with fewer than
    ``min_documents`` non-empty texts are omitted.
    """
    texts_df = documents.select(
        col("lang").cast("string"), sanitise_utf8("text").alias("text")
    )
    texts_df = texts_df.where("text != ''")
    schema = ", ".join(["lang string", *(f"{name} int" for name in CHARACTER_CLASSES)])
    # Shares are quantised to integers, so the median's aggregation state is bounded at any scale.
    medians = array(*(median(name) for name in CHARACTER_CLASSES))
    class_shares_df = (
        flat_map(texts_df, _class_shares, schema)
        .rollup("lang")
        .agg(
            medians.alias("medians"),
            count("*").alias("n"),
            grouping("lang").alias("pooled"),
        )
        .where(expr("lang IS NOT NULL OR pooled = 1") & (col("n") >= min_documents))
        .withColumn(
            "total", expr("greatest(aggregate(medians, 0D, (a, b) -> a + b), 1D)")
        )
        .selectExpr(
            "lang", "transform(medians, share -> share / total) AS class_shares"
        )
    )
    with workspace(documents.sparkSession) as scratch:
        counts_df = scratch.materialize(
            flat_map(
                texts_df.dropna(subset="lang"),
                _word_counts,
                "lang string, word string, n long",
            )
            .groupBy("lang", "word")
            .agg(F.sum("n").alias("n"))
        )
        # Spark applies the top-k limit before the shuffle, so no task receives a whole vocabulary.
        frequency_rank = row_number().over(
            Window.partitionBy("lang").orderBy(desc("n"), "word")
        )
        top_words_df = (
            counts_df.where("word != ''")
            .withColumn("place", frequency_rank)
            .where(col("place") <= common_words)
            .groupBy("lang")
            .agg(array_sort(collect_list(struct("place", "word", "n"))).alias("top"))
        )
        word_shares_df = top_words_df.join(
            counts_df.groupBy("lang").agg(F.sum("n").alias("total")), "lang"
        )
        word_shares_df = word_shares_df.selectExpr(
            "lang",
            "top.word AS common_words",
            "transform(top.n, n -> n / total) AS word_shares",
        )
        return materialize(class_shares_df.join(word_shares_df, "lang", "left"))


def js_divergence_terms(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Return each bin's contribution to the Jensen-Shannon divergence, in bits."""

    def xlog2x(shares: np.ndarray) -> np.ndarray:
        return shares * np.log2(shares, out=np.zeros_like(shares), where=shares > 0)

    return np.maximum((xlog2x(p) + xlog2x(q)) / 2 - xlog2x((p + q) / 2), 0)


def _distances(
    counts: np.ndarray, totals: np.ndarray, references: pa.Array
) -> pa.Array:
    """Return the Jensen-Shannon distance between each text and its reference distribution.

    Probability mass outside the listed bins is treated as one extra bin.
    """
    doc_indices = references.value_parent_indices().to_numpy()
    expected = references.flatten().to_numpy()

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(doc_indices, values, len(totals)).astype(np.float64)

    observed = counts / np.maximum(totals, 1)[doc_indices]
    remainder = js_divergence_terms(
        1 - sum_per_text(observed), 1 - sum_per_text(expected)
    )
    distances = np.sqrt(
        sum_per_text(js_divergence_terms(observed, expected)) + remainder
    )
    return pa.array(distances, mask=references.is_null().to_numpy(zero_copy_only=False))


def _count_repeated_words(
    word_ids: np.ndarray, doc_indices: np.ndarray, n_texts: int
) -> np.ndarray:
    """Count the words in each text that belong to a trigram repeated within that text."""
    base = word_ids.max(initial=0) + 1
    bigram_ids, _ = pd.factorize(
        (doc_indices[:-2] * base + word_ids[:-2]) * base + word_ids[1:-1]
    )
    valid_starts = np.flatnonzero(doc_indices[:-2] == doc_indices[2:])
    trigrams = pd.Series((bigram_ids * base + word_ids[2:])[valid_starts])
    is_repeated = np.zeros(len(word_ids), bool)
    is_repeated[
        valid_starts[trigrams.duplicated(keep=False).to_numpy(), None] + np.arange(3)
    ] = True
    return np.bincount(doc_indices[is_repeated], minlength=n_texts)


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _common_word_counts(
    word_ids: np.ndarray,
    vocabulary: pa.Array,
    doc_indices: np.ndarray,
    common_words: pa.Array,
) -> np.ndarray:
    """Count occurrences of each text's ``common_words``, flattened into a single array."""
    word_to_term, terms = _normalise_words(vocabulary)
    lookup_keys = pc.add(
        pc.multiply(pc.list_parent_indices(common_words), len(terms)),
        pc.index_in(common_words.flatten().cast(terms.type), terms),
    )
    bins = pc.index_in(
        doc_indices * len(terms) + word_to_term[word_ids], lookup_keys
    ).drop_null()
    return np.bincount(bins.to_numpy(), minlength=len(lookup_keys))


def _compute_quality_metrics(
    column: pa.Array,
    class_shares: pa.Array,
    common_words: pa.Array,
    word_shares: pa.Array,
) -> Iterator[Columns]:
    for rows, texts in blocks(column):
        words = texts.words()
        class_counts = _class_counts(texts)
        (word_ids, vocabulary), doc_indices = words.numbered(), offsets_to_segment_ids(
            words.bounds
        )
        n_words = np.diff(words.bounds)
        n_characters = class_counts.sum(axis=1)
        comparable_counts = class_counts[
            class_shares[rows].is_valid().to_numpy(zero_copy_only=False)
        ].ravel()
        common_word_counts = _common_word_counts(
            word_ids, vocabulary, doc_indices, common_words[rows]
        )
        yield {
            "n_words": n_words,
            "word_chars": np.diff(
                sizes_to_offsets(texts.codes(_IS_WORD_CHAR_START))[texts.offsets]
            ),
            "n_symbols": np.diff(
                sizes_to_offsets(texts.codes(_IS_SYMBOL))[texts.offsets]
            ),
            "n_dup_lines": [
                _count_duplicate_lines(texts.text(i)) for i in range(texts.size())
            ],
            "n_repeat_words": _count_repeated_words(
                word_ids, doc_indices, texts.size()
            ),
            "n_characters": n_characters,
            "character_distance": _distances(
                comparable_counts, n_characters, class_shares[rows]
            ),
            "word_distance": _distances(common_word_counts, n_words, word_shares[rows]),
        }


def _exceeds_divergence_limit(
    distance_col: str, limit: float, dof: Column, size_col: str, allowance: float
) -> Column:
    """Check whether a distance exceeds ``limit`` after adjusting for sampling noise.

    A sample of size n with ``dof`` degrees of freedom has expected divergence ``dof / (8 n ln 2)``.
    """
    noise = try_divide(dof, 8 * log(2) * col(size_col))
    return coalesce(col(distance_col) > sqrt(limit**2 + allowance * noise), lit(False))


def evaluate_quality(
    documents: DataFrame, references: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Evaluate rows with ``text`` and ``lang`` against ``build_language_references`` output. Adds:

    - ``n_words``, split on ASCII whitespace, and ``word_chars``, the number of code points in them;
    - ``n_symbols``, and ``n_dup_lines``, the non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``, the words in any trigram that occurs more than once in the text;
    - ``base_failed``: too few words, or too many repeated ones;
    - ``character_distance`` and ``word_distance``, null if too short or without a reference;
    - ``kept``: the base rules pass and neither distance exceeds its threshold.

    Null text is treated as empty and fails. Rows with a null or unknown language are compared only
    with the pooled character class distribution. Each row is evaluated independently, and empty
    input produces an empty result.
    """
    pooled_row = references.where("lang IS NULL").select("class_shares").first()
    nested_df = nest_columns(documents).selectExpr(
        "row", "string(row.lang) AS lang", "hash(row.text) AS spread"
    )
    metrics_df = add_columns(
        join_lookup_table(nested_df, references, "lang", "spread", "left"),
        _compute_quality_metrics,
        ", ".join(f"{name} long" for name in (*_COUNTS, "n_characters"))
        + ", character_distance double, word_distance double",
        sanitise_utf8("row.text"),
        coalesce(
            "class_shares", lit(pooled_row and pooled_row[0]).cast("array<double>")
        ),
        "common_words",
        "word_shares",
    )
    has_min_words = col("n_words") >= rules.min_words
    has_min_characters = col("n_characters") >= rules.min_characters
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    checked_df = metrics_df.withColumns(
        {
            "base_failed": ~has_min_words | is_repetitive,
            "character_distance": when(has_min_characters, col("character_distance")),
            "word_distance": when(has_min_words, col("word_distance")),
        }
    )
    checks = [
        (
            "character_distance",
            rules.max_character_distance,
            lit(_NO_CLASS - 1),
            "n_characters",
        ),
        ("word_distance", rules.max_word_distance, size("common_words"), "n_words"),
    ]
    is_char_outlier, is_word_outlier = (
        _exceeds_divergence_limit(*check, rules.noise_allowance) for check in checks
    )
    result_df = checked_df.withColumn(
        "kept", ~(col("base_failed") | is_char_outlier | is_word_outlier)
    )
    return unnest_columns(
        result_df,
        *_COUNTS,
        "base_failed",
        "kept",
        "character_distance",
        "word_distance",
    )
