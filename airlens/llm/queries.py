"""Queries that run each operator with production parameters on a full Parquet table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    regexp_replace,
    sha2,
    size,
    trim,
)

from airlens.cluster import files
from airlens.cluster.partitioning import repartition_if_small
from airlens.llm import (
    chat,
    decontamination,
    divergence,
    html_extraction,
    importance,
    packing,
    simhash,
    substring_dedup,
    suffix_dedup,
    token_counts,
)
from airlens.llm.tokenization import resolve_tokenizer_path
from airlens.sources.tables import TableFolder

PACKING_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2
SEQUENCE_TOKENS = 1024
COUNTING_TOKENIZER = "word_bpe_49k.json"
TOKEN_LIMIT = 2048


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<table_name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(
        files.literal(TableFolder(spark, data_dir).require(table_name))
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "documents"))


def divergence_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, divergences from its language reference and quality result."""
    documents = _read_documents(spark, data_dir).select("doc_id", "text", "lang")
    evaluated = divergence.evaluate_quality(
        documents, divergence.build_language_references(documents)
    )
    return evaluated.drop("text", "lang")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = simhash.near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def sum_of_squares_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sequence and offset of each document piece, with a checksum of its token ids."""
    pieces = packing.tokenize_and_split(
        _read_documents(spark, data_dir),
        resolve_tokenizer_path(PACKING_TOKENIZER),
        END_OF_DOCUMENT,
        SEQUENCE_TOKENS,
    )
    checksummed = pieces.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")
    return packing.pack(checksummed, SEQUENCE_TOKENS)


def prefix_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and how many characters fit within the token limit."""
    documents = _read_documents(spark, data_dir)
    return token_counts.with_prefix_counts(
        documents, resolve_tokenizer_path(COUNTING_TOKENIZER)
    ).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
        token_counts.max_prefix_length(TOKEN_LIMIT)
        .cast("long")
        .alias("chars_within_limit"),
    )


def host_consensus_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = repartition_if_small(read_table(spark, data_dir, "pages"))
    return html_extraction.extract_main_text(pages).select(
        "page_id", "url", "text", "n_chars"
    )


def seed_extend_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that duplicate earlier text, and hash the remainder."""
    deduplicated = substring_dedup.remove_repeated_words(
        _read_documents(spark, data_dir)
    )
    normalised_text = regexp_replace(
        "clean_text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
    )
    kept_text = coalesce(trim(normalised_text), lit(""))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2(kept_text, 256).alias("kept_sha256")
    )


def perspective_rotation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an example per conversation participant, with training spans and token masks."""
    examples = chat.rotate_perspectives(read_table(spark, data_dir, "conversations"))
    return chat.with_token_masks(examples, resolve_tokenizer_path(PACKING_TOKENIZER))


def importance_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each document against those labelled high quality, and flag the sampled ones."""
    documents = _read_documents(spark, data_dir)
    target_df = importance.select_target_documents(
        documents, read_table(spark, data_dir, "labels")
    )
    resampled = importance.resample(documents, importance.fit(documents, target_df))
    return resampled.select("doc_id", "kept", "log_weight", "gumbel_key")


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes in each document that are duplicated elsewhere, and hash the remainder."""
    return suffix_dedup.remove_repeated_bytes(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("repeats").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def fm_index_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that overlap the benchmark, and hash the matched item ids."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.decontaminate(
        _read_documents(spark, data_dir), benchmark
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )
