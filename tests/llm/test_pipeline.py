"""End-to-end pipeline tests on a synthetic corpus with a test case for each stage."""

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from airlens.llm.queries import PACKING_TOKENIZER
from airlens.llm.tokenization import resolve_tokenizer_path
from tests.helpers import collect_rows, collect_sorted_rows
from tests.llm.corpora import make_documents, make_prose

CLEAN_TEXTS = [make_prose(150 + seed, seed) for seed in range(40)]
QUESTION = make_prose(25, 100)
OPENING = make_prose(200, 101)
CLOSING = make_prose(200, 102)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    # Synthetic text, deliberately corrupted for these tests.
    corrupted = [
        (50 + seed, "### ".join(make_prose(200, seed + 50).split()))
        for seed in range(8)
    ]
    duplicates = [
        (60, CLEAN_TEXTS[0]),
        (61, CLEAN_TEXTS[1].replace(" ", "\n").replace("e", "E")),
    ]
    overlapping = [
        (62, f"{OPENING}\n{CLEAN_TEXTS[2]}"),
        (63, " ".join(CLEAN_TEXTS[3].split()[20:80])),
    ]
    contaminated = [(64, f"{QUESTION.replace('a', 'A')} {CLOSING}"), (65, QUESTION)]
    tables = {
        "documents": make_documents(
            spark,
            [
                *CLEAN_TEXTS,
                *corrupted,
                *duplicates,
                *overlapping,
                *contaminated,
                (66, None),
            ],
        ),
        "labels": spark.range(0, 40, 2).selectExpr(
            "id AS doc_id", "1 AS quality", "0 AS toxic"
        ),
        "benchmark": spark.createDataFrame(
            [(1, QUESTION)], "item_id long, text string"
        ),
    }
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for name, df in tables.items():
        df.write.parquet(str(corpus_dir / f"{name}.parquet"))
    return str(corpus_dir)


def test_each_stage_drops_expected_documents_and_preserves_schema(spark, folder):
    docs_df, dropped_ids = spark.read.parquet(f"{folder}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs_df, folder)
        assert result.dtypes == docs_df.dtypes
        result = spark.createDataFrame(result.toArrow())
        assert result.where("n_chars != length(text)").isEmpty()
        dropped_ids.append(
            sorted(
                row.doc_id for row in docs_df.join(result, "doc_id", "anti").collect()
            )
        )
        docs_df = result
    assert dropped_ids == [list(range(50, 58)), [60, 61], [63], [65]]


def test_packed_tokens_decode_to_clean_text(spark, folder):
    pieces = corpus_pipeline.run(spark, folder).toPandas().sort_values("piece")
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(PACKING_TOKENIZER))
    texts = {
        doc_id: tokenizer.decode(
            np.frombuffer(b"".join(token_buffers), "<u4")[:-1].tolist()
        )
        for doc_id, token_buffers in pieces.groupby("doc_id").token_ids
    }
    assert texts == dict(enumerate(CLEAN_TEXTS)) | {
        62: f"{OPENING}\n",
        64: CLOSING,
        66: "",
    }


def test_interrupted_build_resumes_and_skips_completed_stages(
    spark, folder, tmp_path, monkeypatch
):
    def interrupt(*args, **kwargs):
        raise InterruptedError

    first, second, *remaining = corpus_pipeline.STAGES
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [first, (second[0], interrupt), *remaining]
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.build_corpus(spark, folder, str(tmp_path))
    make_documents(spark, ["half written"]).write.parquet(
        str(tmp_path / second[0] / "0")
    )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(first[0], interrupt), second, *remaining]
    )
    report_df = corpus_pipeline.build_corpus(spark, folder, str(tmp_path))
    *cleaning_steps, pieces_step, sequences_step = report_df.collect()
    assert [step.rows for step in cleaning_steps] == [47, 45, 44, 43]
    token_count_df = spark.read.parquet(sequences_step.path).selectExpr(
        "sum(length(token_ids)) DIV 4"
    )
    assert collect_rows(token_count_df) == collect_rows(
        spark.read.parquet(pieces_step.path).selectExpr("sum(length)")
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stage_handles_duplicate_rows_null_id_and_very_long_text(
    spark, folder, name, stage
):
    rows = [(None, make_prose(220_000, 200)), (0, CLEAN_TEXTS[0]), (1, ""), (1, "")]
    actual = collect_sorted_rows(
        stage(spark, make_documents(spark, rows), folder), "doc_id", "text"
    )
    assert actual == (rows[:3] if name == "simhash_near_dedup" else rows)
