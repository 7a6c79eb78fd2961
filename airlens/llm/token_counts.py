"""Exact token counts for every prefix of a text, using dynamic programming over BPE.

Dropping the last token of a BPE encoding gives the encoding of the shorter text. The count for a
prefix is therefore one more than the count at the start of its last token, and that token can be
derived from the last tokens of shorter prefixes (van Antwerpen and Neubeck, 2024). Counts are not
monotonic: one more character can merge three tokens into one. Storing the full table turns
truncation and token budget checks into lookups in Spark.
"""

import re
import unicodedata
from collections.abc import Iterator
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    element_at,
    get,
    lit,
    size,
    transform,
    when,
)
from tokenizers.normalizers import NFC

from airlens.llm.frames import (
    Columns,
    add_columns,
    sanitise_utf8,
    unnest_columns,
    nest_columns,
)
from airlens.llm.texts import sizes_to_offsets
from airlens.llm.tokenization import (
    TokenizerFile,
    encode_by_chunks,
    encode_joined,
    has_plain_added_tokens,
    is_plain_byte_level,
)

_MAX_CACHE_ENTRIES = 500_000
# The code points at which UTF-8 needs one more byte.
_UTF8_WIDTH_BOUNDARIES = np.array([0, 0x80, 0x800, 0x10000])
# Two or more Unicode whitespace characters, excluding the four separator controls Python adds.
_SPACE_RUN = re.compile(r"[^\S\x1c-\x1f]{2,}")


class _MergeRules:
    """Merge rules for a BPE model with an optional end-of-word suffix.

    Tokens are identified by rank: single symbols first, then one per merge rule in priority order.
    """

    def __init__(self, model: dict):
        suffix = model["end_of_word_suffix"] or ""
        rules = [
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        ]
        alphabet = [token for token in model["vocab"] if len(token) == 1]
        tokens = (
            alphabet
            + [symbol + suffix for symbol in alphabet]
            + [a + b for a, b in rules]
        )
        ranks = {token: rank for rank, token in enumerate(tokens)}
        self._symbols = {
            symbol: (ranks[symbol], ranks[symbol + suffix]) for symbol in alphabet
        }
        self._merged = {(ranks[a], ranks[b]): ranks[a + b] for a, b in rules}
        self._right_part = [None] * (2 * len(alphabet)) + [ranks[b] for _, b in rules]
        self._sizes = [len(token.removesuffix(suffix)) for token in tokens]
        self._remembered: dict[int, int] = {}

    def _absorb(self, left: int, token: int) -> int:
        """Return what ``token`` merges into after a prefix ending in ``left``, or 0 for no merge.

        As ``left`` was built, the prefix ended in each token on the right edge of its merge tree in
        turn. ``token`` merges with the first of these for which that merge takes priority over the
        merge into its parent.
        """
        result, rank_limit = 0, len(self._sizes)
        while left is not None:
            merged = self._merged.get((left, token), rank_limit)
            if merged < rank_limit:
                result = merged
            left, rank_limit = self._right_part[left], left
        return result

    def _last_token(self, last_tokens: list[int], token: int) -> int:
        """Return the last token after appending a symbol, given each prefix's last token."""
        cache = self._remembered
        sizes = self._sizes
        end = len(last_tokens)
        while start := end - sizes[token]:
            cache_key = last_tokens[start] << 32 | token
            merged = cache.get(cache_key)
            if merged is None:
                merged = cache[cache_key] = self._absorb(last_tokens[start], token)
            if not merged:
                break
            token = merged
        return token

    def steps(self, words: set[str]) -> dict[str, list[int]]:
        """Return the token count delta for each symbol of each word.

        Words are processed in sorted order, so each reuses the table entries for the prefix it
        shares with the previous word.
        """
        if len(self._remembered) > _MAX_CACHE_ENTRIES:
            self._remembered.clear()
        # Per prefix: the last token and count mid-word, and the count if the word ends there.
        last_tokens = [0]
        mid_word_counts = [0]
        counts = [0]
        deltas = []
        sizes = self._sizes
        get_last_token = self._last_token
        result = {}
        prev_word = ""
        for word in sorted(words):
            prefix_len = 0
            for symbol, prev_symbol in zip(word, prev_word):
                if symbol != prev_symbol:
                    break
                prefix_len += 1
            del (
                last_tokens[prefix_len + 1 :],
                mid_word_counts[prefix_len + 1 :],
                counts[prefix_len + 1 :],
            )
            deltas = deltas[:prefix_len]
            for symbol in word[prefix_len:]:
                mid_word_token, end_token = self._symbols[symbol]
                count = (
                    mid_word_counts[-sizes[get_last_token(last_tokens, end_token)]] + 1
                )
                deltas.append(count - counts[-1])
                counts.append(count)
                last_token = get_last_token(last_tokens, mid_word_token)
                mid_word_counts.append(mid_word_counts[-sizes[last_token]] + 1)
                last_tokens.append(last_token)
            result[word], prev_word = deltas, word
        return result


class PrefixCounter(TokenizerFile):
    """Prefix token counter for byte-level BPE (GPT-2) or BPE with an end-of-word suffix (CLIP)."""

    def __init__(self, path: str):
        super().__init__(path)
        settings = self.settings()
        model = settings["model"]
        self._is_verbatim = is_plain_byte_level(settings)
        has_word_suffix = model.get("end_of_word_suffix") and has_plain_added_tokens(
            settings
        )
        uses_merges = "merges" in model and not model.get("ignore_merges")
        if not (uses_merges and (self._is_verbatim or has_word_suffix)):
            raise ValueError(
                f"{path} is neither a plain byte-level BPE nor has marked word ends."
            )
        special_tokens = sorted(
            (token["content"] for token in settings["added_tokens"]), reverse=True
        )
        self._specials = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )

    @cached_property
    def _merges(self) -> _MergeRules:
        return _MergeRules(self.settings()["model"])

    @cached_property
    def _widths(self) -> np.ndarray:
        """Cache of the number of symbols per code point; -1 means not yet computed."""
        return np.full(0x110000, -1, np.int8)

    def composed(self, text: str) -> str:
        """Return the text in NFC form if the tokenizer normalises its input."""
        if self._is_verbatim or unicodedata.is_normalized("NFC", text):
            return text
        return "".join(map(NFC().normalize_str, self._specials.split(text)))

    def steps(self, text: str) -> np.ndarray:
        """Return the token count delta for each character of a text returned by ``composed``."""
        *parts, tail = self._specials.split(text)
        deltas = []
        for plain, special in zip(parts[::2], parts[1::2]):
            # A special token counts as plain text until its last character, then as one token.
            partial_deltas = self._plain_steps(plain + special[:-1])
            deltas += [partial_deltas, [1 - partial_deltas[len(plain) :].sum()]]
        return np.concatenate([*deltas, self._plain_steps(tail)]).astype(np.int32)

    def tables(self, column: pa.Array) -> Iterator[Columns]:
        """Yield ``prefix_tokens`` for a batch, plus the ``composed`` text (null if unchanged)."""
        normalised = [self._if_composing_changes(text.as_py()) for text in column]
        normalised = pa.array(normalised, column.type)
        if normalised.null_count < len(normalised):
            column = pc.coalesce(normalised, column)
        for rows, deltas, offsets in encode_by_chunks(column, self._chunk_steps):
            totals = np.cumsum(np.insert(deltas, offsets[:-1], 0), dtype=np.int32)
            offsets = offsets + np.arange(len(offsets))
            counts = totals - np.repeat(totals[offsets[:-1]], np.diff(offsets))
            yield {
                "prefix_tokens": pa.ListArray.from_arrays(offsets, counts),
                "composed": normalised[rows],
            }

    def _if_composing_changes(self, text: str) -> str | None:
        composed = self.composed(text)
        return None if composed == text else composed

    def _chunk_steps(self, chunks: pa.Array) -> pa.Array:
        """Compute token count deltas per chunk, sorting first to group shared prefixes."""

        def get_deltas_and_sizes(text: str) -> tuple[np.ndarray, np.ndarray]:
            return self.steps(text), np.searchsorted(
                _UTF8_WIDTH_BOUNDARIES, _code_points(text), "right"
            )

        sort_keys = pc.ascii_lower(
            pc.ascii_ltrim_whitespace(chunks.view(pa.large_string()))
        )
        order = pc.sort_indices(sort_keys)
        return encode_joined(chunks.take(order), get_deltas_and_sizes).take(
            pc.sort_indices(order)
        )

    def _words(self, text: str) -> list[str]:
        normalised = (
            text if self._is_verbatim else self.tokenizer.normalizer.normalize_str(text)
        )
        return [
            word
            for word, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normalised)
        ]

    def _plain_steps(self, text: str) -> np.ndarray:
        words = self._words(text)
        deltas_by_word = self._merges.steps(set(words))
        counts = sizes_to_offsets(
            np.fromiter(chain.from_iterable(map(deltas_by_word.get, words)), np.int32)
        )
        code_points = _code_points(text)
        for code_point in set(code_points[self._widths[code_points] < 0].tolist()):
            self._widths[code_point] = len("".join(self._words(chr(code_point))))
        prefix_counts = counts[sizes_to_offsets(self._widths[code_points])]
        if self._is_verbatim:
            self._count_space_runs_whole(text, prefix_counts)
        return np.diff(prefix_counts)

    def _count_space_runs_whole(self, text: str, prefix_counts: np.ndarray) -> None:
        """Correct the count at the end of each whitespace run, in place.

        The pre-tokenizer only splits off a run's last character when more text follows it.
        """
        runs = list(_SPACE_RUN.finditer(text))
        word_by_run = {
            spaces: self._words(spaces)[0] for spaces in {run[0] for run in runs}
        }
        deltas_by_word = self._merges.steps(set(word_by_run.values()))
        for run in runs:
            prefix_counts[run.end()] = prefix_counts[run.start()] + sum(
                deltas_by_word[word_by_run[run[0]]]
            )


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def with_prefix_counts(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``n_tokens``, ``composed_text`` and ``prefix_tokens``, computed from ``text``.

    ``composed_text`` is the original text or, for a normalising tokenizer, its NFC form, which has
    the same tokens. ``prefix_tokens[i]`` is the ``tokenizers`` token count for its first ``i``
    characters. No special tokens are added, and those already in the text count as one token each.

    Null text is treated as empty and gets the counts ``[0]``. Each row is counted independently,
    without truncation, in time linear in its length. Empty input returns an empty result.
    """
    with_counts = add_columns(
        nest_columns(documents),
        PrefixCounter(tokenizer_path).tables,
        "prefix_tokens array<int>, composed string",
        sanitise_utf8("row.text"),
    ).withColumns(
        {
            "n_tokens": element_at("prefix_tokens", -1).cast("long"),
            "composed_text": coalesce("composed", sanitise_utf8("row.text")),
        }
    )
    return unnest_columns(with_counts, "n_tokens", "composed_text", "prefix_tokens")


def tokens_in_prefix(n_chars: Column | int) -> Column:
    """Look up the token count of the first ``n_chars`` characters, or the whole text if shorter."""
    n_chars = lit(n_chars).cast("int")
    out_of_bounds = n_chars >= size("prefix_tokens")
    return when(out_of_bounds, col("n_tokens")).otherwise(get("prefix_tokens", n_chars))


def max_prefix_length(max_tokens: Column | int) -> Column:
    """Return the longest prefix length whose ``prefix_tokens`` count is at most ``max_tokens``."""
    valid_lengths = transform(
        "prefix_tokens", lambda count, length: when(count <= max_tokens, length)
    )
    text_length = size("prefix_tokens") - 1
    return when(col("n_tokens") <= max_tokens, text_length).otherwise(
        array_max(valid_lengths)
    )


def truncated(max_tokens: Column | int) -> Column:
    """Truncate ``composed_text`` to its longest prefix with at most ``max_tokens`` tokens."""
    return F.left("composed_text", max_prefix_length(max_tokens))
