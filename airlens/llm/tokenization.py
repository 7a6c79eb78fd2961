"""Batch tokenization whose cost scales with the number of distinct words.

GPT-2 and CLIP style tokenizers never merge across the start of a whitespace run. Each batch is
split into *chunks* at those boundaries, each distinct chunk is encoded once, and the results are
reassembled in text order.
"""

import json
import os
from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from airlens.llm.texts import (
    NON_WHITESPACE_TABLE,
    Texts,
    as_texts,
    binary_array,
    blocks,
    sizes_to_offsets,
)

_CHUNKS_PER_CALL = 512


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class TokenizerFile:
    """A ``tokenizers`` file that is read on the driver and loaded lazily on the executors."""

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")

    def settings(self) -> dict:
        """Return the parsed tokenizer configuration."""
        return json.loads(self._definition)

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The tokenizer, single-threaded by default and with truncation and padding disabled."""
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def has_plain_added_tokens(settings: dict) -> bool:
    """Return whether all added tokens are matched literally and contain no whitespace."""
    options = ("single_word", "lstrip", "rstrip", "normalized")
    return all(
        token["content"].split() == [token["content"]]
        and not any(token[o] for o in options)
        for token in settings["added_tokens"]
    )


def is_plain_byte_level(settings: dict) -> bool:
    """Return whether this is a GPT-2 style BPE whose tokens reproduce the input bytes exactly."""
    pre_tokenizer = settings["pre_tokenizer"] or {}
    expected = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
    unsupported = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "unk_token",
    )
    return (
        not settings["normalizer"]
        and all(
            pre_tokenizer.get(option) == value for option, value in expected.items()
        )
        and not any(settings["model"].get(option) for option in unsupported)
        and has_plain_added_tokens(settings)
    )


def _whitespace_start_mask(texts: Texts) -> np.ndarray:
    """Flag ASCII whitespace bytes that follow a character known not to be whitespace.

    The mask has one entry per byte, plus one for the end offset.
    """
    codes = texts.codes()
    mask = np.zeros(len(codes) + 1, bool)
    mask[1:-1] = (texts.codes(NON_WHITESPACE_TABLE)[1:] == 0) & (codes[:-1] > ord(" "))
    # Non-ASCII whitespace is two bytes starting with C2, or three starting with E1, E2 or E3.
    mask[2:-1] &= codes[:-2] != 0xC2
    mask[3:-1] &= (codes[:-3] < 0xE1) | (codes[:-3] > 0xE3)
    return mask


def encode_joined(
    chunks: pa.Array, encode: Callable[[str], tuple[np.ndarray, np.ndarray]]
) -> pa.Array:
    """Return a list of values per chunk, concatenating chunks to reduce calls to ``encode``.

    ``encode`` returns the values for a text and the number of input bytes each value covers.
    """
    texts = as_texts(chunks)
    is_batch_boundary = ~_whitespace_start_mask(texts)[texts.offsets]
    is_batch_boundary[::_CHUNKS_PER_CALL] = True
    values = [np.empty(0, np.int32)]
    counts = [np.empty(0, np.int64)]
    for start, stop in pairwise(np.flatnonzero(is_batch_boundary).tolist()):
        offsets = texts.offsets[start : stop + 1]
        batch_values, sizes = encode(texts.data[offsets[0] : offsets[-1]].decode())
        values.append(batch_values)
        counts.append(
            np.diff(np.searchsorted(np.cumsum(sizes), offsets - offsets[0], "right"))
        )
    return pa.LargeListArray.from_arrays(
        sizes_to_offsets(np.concatenate(counts)), np.concatenate(values)
    )


def encode_by_chunks(
    column: pa.Array, encode_chunks: Callable[[pa.Array], pa.Array]
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Encode distinct chunks once and yield each block's row slice, flat values and row offsets."""
    block_bounds, chunks = [], []
    for rows, texts in blocks(column):
        is_boundary = _whitespace_start_mask(texts)
        is_boundary[texts.offsets] = True
        # Append an empty chunk so that Arrow does not skip a block of empty texts.
        offsets = np.append(np.flatnonzero(is_boundary), len(texts.data))
        block_bounds.append((rows, np.searchsorted(offsets, texts.offsets)))
        chunks.append(binary_array(texts.data, offsets).dictionary_encode())
    chunks = pa.chunked_array(chunks).unify_dictionaries().chunks
    encoded = encode_chunks(chunks[0].dictionary)
    for (rows, bounds), block_chunks in zip(block_bounds, chunks):
        values = encoded.take(block_chunks.indices)
        yield rows, values.values.to_numpy(), values.offsets.to_numpy()[bounds]


class Encoder(TokenizerFile):
    """Encoder that matches the ``tokenizers`` ids for full texts, without adding special tokens."""

    @cached_property
    def _token_bytes(self) -> np.ndarray | None:
        """The byte length of each token, or None unless this is a chunkable byte-level BPE."""
        settings = self.settings()
        if not is_plain_byte_level(settings):
            return None
        vocabulary = self.tokenizer.get_vocab()
        sizes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        sizes[list(vocabulary.values())] = [len(token) for token in vocabulary]
        for token in settings["added_tokens"]:
            sizes[token["id"]] = len(token["content"].encode())
        return sizes

    def ids(self, column: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield each block's row slice, flat token ids and row offsets."""
        if self._token_bytes is not None:
            yield from encode_by_chunks(
                column, lambda chunks: encode_joined(chunks, self._sized)
            )
            return
        for rows, texts in blocks(column):
            ids = [
                self._encode(texts.text(index).decode())
                for index in range(texts.size())
            ]
            yield rows, np.concatenate(ids), sizes_to_offsets(
                [len(row_ids) for row_ids in ids]
            )

    def _encode(self, text: str) -> np.ndarray:
        (encoding,) = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoding.ids, np.int32)

    def _sized(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        ids = self._encode(text)
        return ids, self._token_bytes[ids]
