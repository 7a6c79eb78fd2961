"""Data selection with importance resampling (DSIR; Xie et al., 2023).

Fits hashed bag-of-n-grams models on the target and raw corpora. A document's importance weight is
its likelihood ratio under the two models. Taking the top k log weights after adding Gumbel noise
gives a weighted sample without replacement. Only counts and keys are shuffled, never text.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    floor,
    lit,
    log,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from airlens.llm.frames import (
    Columns,
    add_columns,
    flat_map,
    unnest_columns,
    workspace,
    nest_columns,
)
from airlens.llm.texts import WHITESPACE, Texts, blocks, sizes_to_offsets, mix64

# A token is a run of alphanumeric characters or a run of punctuation. Case is preserved.
_TOKEN_CLASSES = bytes(
    0 if byte in WHITESPACE else 1 if byte > 127 or bytes([byte]).isalnum() else 2
    for byte in range(256)
)
_TEXT_START, _SAME_AGAIN = 1, 2
# Sum weights and log ratios as fixed-point integers so results do not depend on batching.
_WEIGHT_SCALE = 4096
_QUANTUM = 2.0**-20
_KEY_DIGIT_BITS = 16


def _hash_ngram_features(texts: Texts, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's unigram and bigram buckets as two rows, and each text's token offset.

    Any token that repeats the previous one is replaced with a shared sentinel. Otherwise repeats
    of a rare word would be masked by the other n-grams in its bucket.
    """
    tokens = texts.words(_TOKEN_CLASSES)
    hashes = tokens.hashes()
    is_start = np.zeros(len(hashes) + 1, bool)
    is_start[tokens.bounds] = True
    is_start = is_start[:-1]
    hashes[(hashes == np.roll(hashes, 1)) & ~is_start] = _SAME_AGAIN
    bigrams = mix64(
        np.where(is_start, _TEXT_START, np.roll(hashes, 1)) * np.uint64(3) + hashes
    )
    return (np.stack([hashes, bigrams]) % np.uint64(n_buckets)).astype(
        np.int64
    ), tokens.bounds


def ngram_counts(documents: DataFrame, n_buckets: int, token_cap: int) -> np.ndarray:
    """Count the unigrams and bigrams in each hash bucket across all documents.

    Every n-gram is counted, but longer documents are downweighted to the equivalent of
    ``token_cap`` tokens so that a few very large documents cannot dominate the counts.
    """

    def count_batch(text_column: pa.Array) -> Iterator[Columns]:
        counts = np.zeros(n_buckets, np.int64)
        for _, texts in blocks(text_column):
            features, bounds = _hash_ngram_features(texts, n_buckets)
            lengths = np.diff(bounds)
            weights = np.ceil(
                _WEIGHT_SCALE * token_cap / np.maximum(lengths, token_cap)
            )
            for ngrams in features:
                counts += np.bincount(
                    ngrams, np.repeat(weights, lengths), n_buckets
                ).astype(np.int64)
        yield {"bucket": np.flatnonzero(counts), "n": counts[counts > 0]}

    partial_counts = flat_map(
        documents.select("text"), count_batch, "bucket int, n long"
    )
    totals = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(n_buckets)
    counts[totals["bucket"].to_numpy()] = totals["n"].to_numpy() / _WEIGHT_SCALE
    return counts


@dataclass(frozen=True)
class ImportanceModel:
    """Per-bucket log ratios of the target model to the raw model, in units of ``_QUANTUM``."""

    log_ratios: np.ndarray

    def log_weights(self, texts: Texts, passage_tokens: int) -> np.ndarray:
        """Return each text's log likelihood ratio, normalised to ``passage_tokens`` if longer."""
        features, bounds = _hash_ngram_features(texts, len(self.log_ratios))
        totals = (
            np.diff(sizes_to_offsets(self.log_ratios[features].sum(axis=0))[bounds])
            * _QUANTUM
        )
        return totals * passage_tokens / np.maximum(np.diff(bounds), passage_tokens)


def fit(
    raw_df: DataFrame,
    target_df: DataFrame,
    n_buckets: int = 1 << 16,
    prior_count: float = 8.0,
    token_cap: int = 1024,
) -> ImportanceModel:
    """Fit the raw and target models on the full ``text`` column of each DataFrame.

    ``prior_count`` smooths each ratio towards 1, so an n-gram penalises a document only if it was
    expected several times in the target. If the target has no text, all weights are 1.
    """
    raw_counts, target_counts = (
        ngram_counts(df, n_buckets, token_cap) for df in (raw_df, target_df)
    )
    expected_counts = raw_counts * (target_counts.sum() / max(raw_counts.sum(), 1))
    log_ratios = np.log((target_counts + prior_count) / (expected_counts + prior_count))
    return ImportanceModel(np.rint(log_ratios / _QUANTUM).astype(np.int32))


def select_target_documents(
    documents: DataFrame, labels: DataFrame, max_documents: int = 200_000
) -> DataFrame:
    """Select the target corpus: documents labelled ``quality`` 1 and not ``toxic`` 1.

    If more than ``max_documents`` ids qualify, a deterministic sample of that size is used.
    """
    eligible = labels.filter(
        "doc_id IS NOT NULL AND quality = 1 AND toxic IS DISTINCT FROM 1"
    )
    target_ids = (
        eligible.select("doc_id")
        .distinct()
        .orderBy(xxhash64("doc_id"))
        .limit(max_documents)
    )
    return documents.join(broadcast(target_ids), "doc_id", "left_semi")


def resample(
    documents: DataFrame,
    model: ImportanceModel,
    sample_size: int | None = None,
    passage_tokens: int = 128,
    min_ratio_per_token: float = 0.8,
    seed: int = 0,
) -> DataFrame:
    """Sample ``sample_size`` documents in proportion to their importance weights.

    The full text is scored, but longer documents are normalised to ``passage_tokens`` tokens so
    that length does not outweigh quality. ``sample_size`` defaults to the number of documents that
    resemble the target: those whose weight is at least that of a passage with a per-token
    likelihood ratio of ``min_ratio_per_token``. A clean corpus is therefore kept in full.

    Adds ``log_weight``, ``gumbel_key`` and ``kept``. Null or empty text has a log weight of 0.
    The noise is a hash of ``seed``, ``doc_id`` (nullable) and ``text``, so sampling is
    deterministic and duplicate rows get the same result. All rows tied at the cutoff are kept.
    Empty input returns an empty DataFrame.
    """

    def score_batch(text_column: pa.Array) -> Iterator[Columns]:
        for _, texts in blocks(text_column):
            yield {"log_weight": model.log_weights(texts, passage_tokens)}

    random_bits = shiftrightunsigned(xxhash64(lit(seed), "row.doc_id", "row.text"), 12)
    gumbel_noise = -log(-log((random_bits + 0.5) / 2**52))
    scored = (
        add_columns(
            nest_columns(documents), score_batch, "log_weight double", "row.text"
        )
        .withColumn("gumbel_key", col("log_weight") + gumbel_noise)
        .withColumn("key", floor(col("gumbel_key") * 2**32))
    )
    with workspace(documents.sparkSession) as scratch:
        keys = scratch.materialize(scored.select("log_weight", "key"))
        if sample_size is None:
            min_log_weight = passage_tokens * math.log(min_ratio_per_token)
            sample_size = keys.filter(col("log_weight") >= min_log_weight).count()
        cutoff = kth_largest(keys, "key", sample_size)
    is_sampled = lit(False) if cutoff is None else col("key") >= cutoff
    return unnest_columns(
        scored.withColumn("kept", is_sampled), "log_weight", "gumbel_key", "kept"
    )


def kth_largest(df: DataFrame, column: str, k: int) -> int | None:
    """Return the k-th largest value of an integer column, or the minimum if k exceeds the row count.

    Returns None if k is 0 or the input is empty. Uses radix selection over histograms of at most
    65,536 counts to avoid sorting the rows.
    """
    prefix = None
    for shift in range(64 - _KEY_DIGIT_BITS, -1, -_KEY_DIGIT_BITS):
        prefix_col = shiftright(column, shift)
        histogram = sorted(df.groupBy(prefix_col).count().collect(), reverse=True)
        if k < 1 or not histogram:
            return None
        for prefix, count in histogram:
            if k <= count or prefix == histogram[-1][0]:
                break
            k -= count
        df = df.filter(prefix_col == prefix)
        if k >= count:
            break
    return df.agg(F.min(column)).first()[0]
