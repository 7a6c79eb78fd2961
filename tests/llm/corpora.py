"""Small test corpora. All texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two  WORDS",
    " padded\r\nline\n\nline\nline\r\n \n \n",
    "no break   wide　 space\x85 and \x1c\x1f controls\x00 too",
    "ÉCOLE École İstanbul ΟΔΟΣ straße 日本語 の 文章 🙂🙂 éé 각",
    "it's they'RE we'll 'r 12345 3.14 #*$%&|<> a<|endoftext|>b  <|endoftext|> <|startoftext|>",
    "la " * 300,
    "a" * 1500,
]

_COMMON_WORDS = {
    "en": "the of and to a in is it that was for on are as with by this be at from".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein es als".split(),
}
_SYLLABLES = "ba de ki lo mu na re si to vu sch ing er an ö".split()


def make_prose(n_words: int, seed: int, lang: str = "en") -> str:
    """Generate sentences that mix synthetic words with a language's most common words."""
    rng, words = random.Random(seed), []
    for _ in range(n_words):
        (common_word,) = rng.choices(
            _COMMON_WORDS[lang], [1 / rank for rank in range(1, 21)]
        )
        rare_word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3)))
        word = common_word if rng.random() < 0.35 else rare_word
        starts_sentence = not words or words[-1].endswith(".")
        words.append(
            (word.title() if starts_sentence else word) + "." * (rng.random() < 0.1)
        )
    return " ".join(words)


def make_overlapping_texts(
    count: int, seed: int, alphabet: list[str], separator: str
) -> list[str]:
    """Generate texts from slices of earlier ones and a small alphabet, to cover varied overlaps."""
    rng, texts = random.Random(seed), [[]]
    for _ in range(count):
        text = []
        for _ in range(rng.randint(1, 4)):
            source = rng.choice(texts)
            start = rng.randint(0, len(source))
            text += source[start : start + rng.randint(0, 60)]
            text += rng.choices(alphabet, k=rng.randint(0, 15))
        texts.append(text)
    return [separator.join(text) for text in texts]


def make_documents(spark: SparkSession, rows: list) -> DataFrame:
    """Build a documents DataFrame from texts, ``(doc_id, text)`` or ``(doc_id, text, lang)``.

    Plain texts use their zero-based index as ``doc_id``.
    """
    normalized_rows = (
        (*r, "en")[:3] if isinstance(r, tuple) else (i, r, "en")
        for i, r in enumerate(rows)
    )
    records = [
        (i, text, lang, None, len(text) if text else None)
        for i, text, lang in normalized_rows
    ]
    return spark.createDataFrame(records, DOCUMENTS_SCHEMA).coalesce(3)


def collect_by_doc_id(df: DataFrame) -> dict:
    rows = df.collect()
    assert len(rows) == len({row.doc_id for row in rows})
    return {row.doc_id: row for row in rows}
