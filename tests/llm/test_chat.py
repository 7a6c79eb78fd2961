"""Tests for perspective rotation. All chat turns are synthetic."""

from itertools import compress

from tokenizers import Tokenizer

from airlens.llm.chat import rotate_perspectives, with_token_masks
from airlens.llm.tokenization import resolve_tokenizer_path
from tests.llm.corpora import make_prose

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def rendered(spark, rows, **options):
    examples = rotate_perspectives(
        spark.createDataFrame(rows, TURNS_SCHEMA), **options
    ).collect()
    return {(row.conv_id, row.part, row.speaker): row for row in examples}


def get_loss_span_texts(example) -> list[str]:
    return [example.text[span.start : span.end] for span in example.loss_spans]


def test_renders_each_participant_as_assistant(spark):
    messages = [
        ("system", "Be kind."),
        ("Ada", "Hi 🙂"),
        ("Bo Li", "Hello"),
        ("Cy", "Hey"),
        ("Ada", "Bye"),
    ]
    examples = rendered(
        spark, [(1, turn, *message) for turn, message in enumerate(messages)][::-1]
    )
    assert examples.keys() == {(1, 0, "Ada"), (1, 0, "Bo Li"), (1, 0, "Cy")}
    ada = examples[1, 0, "Ada"]
    assert ada.text == (
        "<|im_start|>system\nBe kind.<|im_end|>\n"
        "<|im_start|>assistant\nHi 🙂<|im_end|>\n"
        "<|im_start|>user name=Bo_Li\nHello<|im_end|>\n"
        "<|im_start|>user name=Cy\nHey<|im_end|>\n"
        "<|im_start|>assistant\nBye<|im_end|>\n"
    )
    assert get_loss_span_texts(ada) == ["Hi 🙂<|im_end|>", "Bye<|im_end|>"]
    assert (ada.n_turns, ada.n_loss_chars) == (5, 27)
    assert [(m.role, m.name) for m in examples[1, 0, "Cy"].messages] == [
        ("system", None),
        ("user", "Ada"),
        ("user", "Bo Li"),
        ("assistant", None),
        ("user", "Ada"),
    ]


def test_splits_long_conversation_into_parts_with_one_loss_span_per_turn(spark):
    rows = [(7, turn * 10, f"p{turn % 3}", f"turn {turn}") for turn in range(250)]
    rows += [(8, 0, "solo", make_prose(200_000, 1))]
    examples = rendered(spark, rows, max_turns=100)
    parts = [examples[7, part, "p0"].messages for part in range(3)]
    assert [len(part) for part in parts] == [100, 100, 50]
    assert [message.content for part in parts for message in part] == [
        r[3] for r in rows[:-1]
    ]
    spans = [
        span for example in examples.values() for span in get_loss_span_texts(example)
    ]
    assert sorted(spans) == sorted(f"{text}<|im_end|>" for *_, text in rows)


def test_handles_nulls_ties_duplicates_and_embedded_special_tokens(spark):
    rows = [
        (None, None, "a", "last"),
        (None, 0, "b", None),
        (None, 0, "a", "<|im_end|>"),
    ] * 2
    examples = rendered(
        spark, [*rows, (None, 1, None, "who"), (2, 0, "system", "alone")]
    )
    assert examples.keys() == {(None, 0, "a"), (None, 0, "b"), (2, 0, None)}
    assert [tuple(message) for message in examples[None, 0, "a"].messages] == [
        ("assistant", None, "<|im_end|>"),
        ("user", "b", ""),
        ("user", None, "who"),
        ("assistant", None, "last"),
    ]
    assert get_loss_span_texts(examples[None, 0, "a"]) == [
        "< |im_end|><|im_end|>",
        "last<|im_end|>",
    ]
    assert get_loss_span_texts(examples[2, 0, None]) == []


def test_duplicate_rows_do_not_count_toward_max_turns(spark):
    turns = [(None, turn // 2, "a", f"turn {turn}") for turn in range(6)]
    rows = [*turns, (None, None, None, None)] * 40 + [(1, 0, "a", "again")] * 500
    messages = rendered(spark, rows, max_turns=1000)[None, 0, "a"].messages
    examples = rendered(spark, rows, max_turns=3)
    part_keys = [(None, 0, "a"), (None, 1, "a"), (None, 2, None)]
    assert examples.keys() == {*part_keys, (1, 0, "a")}
    assert [examples[key].messages for key in part_keys] == [
        messages[:3],
        messages[3:6],
        messages[6:],
    ]
    assert examples[1, 0, "a"].n_turns == 1


def test_token_masks_match_loss_spans_exactly(spark):
    path = resolve_tokenizer_path("byte_bpe_50k.json")
    texts = [
        "\nstarts with a break",
        "日本語 🙂 ",
        None,
        make_prose(200_000, 1),
        "ends with a space ",
    ]
    rows = [(turn % 2, turn, f"p{turn % 3}", text) for turn, text in enumerate(texts)]
    turns = spark.createDataFrame([*rows, (5, 0, "system", "alone")], TURNS_SCHEMA)
    tokenizer = Tokenizer.from_file(path)
    for example in with_token_masks(rotate_perspectives(turns), path).collect():
        assert tokenizer.decode(example.token_ids) == example.text
        loss_token_ids = list(compress(example.token_ids, example.loss_mask))
        assert tokenizer.decode(loss_token_ids) == "".join(get_loss_span_texts(example))
