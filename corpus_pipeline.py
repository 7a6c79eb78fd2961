"""Pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. All stages but the last preserve their input
columns, including extra ones. Each result is materialized as Parquet, so losing an executor
recomputes at most the current stage. Every stage returns an empty result for empty input.

``spark-submit corpus_pipeline.py TABLES OUTPUT`` saves every stage's output and can resume an
interrupted run.
"""

import argparse
import uuid
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, struct, when

from airlens.cluster import files
from airlens.cluster.partitioning import repartition_if_small
from airlens.cluster.scratch import materialize
from airlens.llm import decontamination, importance, packing, simhash, substring_dedup
from airlens.llm.frames import workspace
from airlens.llm.queries import (
    END_OF_DOCUMENT,
    PACKING_TOKENIZER,
    SEQUENCE_TOKENS,
    read_table,
)
from airlens.llm.tokenization import resolve_tokenizer_path


def _pack_extra_columns(docs: DataFrame) -> DataFrame:
    """Select the id and text, nesting other columns in a struct so no operator overwrites them."""
    extra_columns = struct("*").dropFields("text").alias("others")
    return repartition_if_small(docs).select("doc_id", "text", extra_columns)


def _unpack_extra_columns(packed: DataFrame, original: DataFrame) -> DataFrame:
    columns = (
        col(c) if c == "text" else col("others")[c].alias(c) for c in original.columns
    )
    return packed.select(*columns)


def _apply_trimmed_text(
    trimmed: DataFrame, removed_count_col: str, original: DataFrame
) -> DataFrame:
    """Update ``text`` and ``n_chars`` after trimming, and drop documents that lost every word."""
    is_unchanged = col(removed_count_col) == 0
    n_chars = when(is_unchanged, col("others.n_chars")).otherwise(length("clean_text"))
    retained = trimmed.filter(
        is_unchanged | (col(removed_count_col) < col("n_words"))
    ).select(
        col("clean_text").alias("text"),
        col("others").withField("n_chars", n_chars).alias("others"),
    )
    return _unpack_extra_columns(retained, original)


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Select documents by importance resampling, targeting those labelled as high quality.

    Null and empty texts provide no signal and are kept. If no document has a high-quality label,
    all are kept. Duplicate rows are kept or dropped together.
    """
    packed = _pack_extra_columns(docs)
    target = importance.select_target_documents(
        packed, read_table(spark, sf_dir, "labels")
    )
    return _unpack_extra_columns(
        importance.resample(packed, importance.fit(packed, target)).filter("kept"), docs
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each SimHash cluster.

    Null texts and texts with no words form one cluster. Duplicate rows are reduced to one, and a
    row with a null id is kept only if its cluster has no other.
    """
    return simhash.drop_near_duplicates(
        repartition_if_small(docs), shingle_words=3, max_distance=2
    )


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove spans of 20 or more words that occurred earlier in the corpus.

    Null, empty and short texts pass through unchanged. Null ids sort last, and duplicate rows are
    trimmed identically.
    """
    return _apply_trimmed_text(
        substring_dedup.remove_repeated_words(_pack_extra_columns(docs)),
        "n_removed",
        docs,
    )


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that match a benchmark item.

    Rows are processed independently, regardless of id. Null and empty texts pass through unchanged.
    """
    benchmark = read_table(spark, sf_dir, "benchmark")
    return _apply_trimmed_text(
        decontamination.decontaminate(_pack_extra_columns(docs), benchmark),
        "n_hit",
        docs,
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a packed sequence.

    Every row is packed. A null or empty text yields only the end-of-document token. Extra columns
    are dropped.
    """
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER)
    chunks = packing.tokenize_and_split(
        repartition_if_small(docs), tokenizer_path, END_OF_DOCUMENT, SEQUENCE_TOKENS
    )
    return packing.pack(
        chunks.withColumn("ids_crc32", crc32("token_ids")), SEQUENCE_TOKENS
    )


STAGES = [
    ("quality_classifier", select_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeats),
    ("benchmark_decontamination", cut_benchmark_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Only the last stage's output is retained after the call."""
    *cleaning_stages, (_, last_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with workspace(spark) as scratch:
        for _, stage in cleaning_stages:
            docs = scratch.materialize(stage(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir))


def _materialize_once(
    spark: SparkSession, folder: str, compute: Callable[[], DataFrame]
) -> str:
    """Return the path of the completed table in ``folder``, computing it if there is none.

    Each attempt writes to its own subdirectory, so attempts never overwrite each other.
    """
    if not files.count(spark, folder, "*/_COMPLETE"):
        attempt_dir = files.join(folder, uuid.uuid4().hex)
        compute().write.parquet(attempt_dir)
        files.write_text_atomic(spark, files.join(attempt_dir, "_COMPLETE"), "")
    return files.glob_paths(spark, folder, "*/_COMPLETE")[0].removesuffix("/_COMPLETE")


def build_corpus(spark: SparkSession, sf_dir: str, output_dir: str) -> DataFrame:
    """Write each stage's output, followed by the training ``sequences``, to ``output_dir``.

    Completed steps are skipped, so an interrupted build resumes where it stopped and different
    input requires a new output directory. Returns each ``step`` with its ``rows`` and ``path``.
    """
    steps = {name: partial(stage, spark, sf_dir=sf_dir) for name, stage in STAGES}
    df = read_table(spark, sf_dir, "documents")
    report = []
    for name, step in (steps | {"sequences": packing.sequences}).items():
        path = _materialize_once(spark, files.join(output_dir, name), partial(step, df))
        df = spark.read.parquet(files.literal(path))
        report.append((name, df.count(), path))
    return spark.createDataFrame(report, "step string, rows long, path string")


def main() -> None:
    """Build a corpus from the command line and print each step's row count and output path."""
    parser = argparse.ArgumentParser(
        description="From raw documents to training sequences."
    )
    parser.add_argument(
        "tables", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument(
        "output", help="folder for the results, which every executor can reach"
    )
    args = parser.parse_args()
    spark = SparkSession.builder.appName("corpus_pipeline").getOrCreate()
    build_corpus(spark, args.tables, args.output).show(truncate=False)


if __name__ == "__main__":
    main()
