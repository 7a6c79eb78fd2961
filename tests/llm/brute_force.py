"""Brute-force reference implementations that compute each operator's expected output."""

import re
from collections import Counter, defaultdict

import xxhash


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def sliding_windows(items, size: int) -> list:
    return [items[start : start + size] for start in range(len(items) - size + 1)]


def find_consecutive_ranges(positions: set[int]) -> list[tuple[int, int]]:
    starts = sorted(p for p in positions if p - 1 not in positions)
    return list(zip(starts, sorted(p + 1 for p in positions if p + 1 not in positions)))


def base_counts(text: str | None) -> tuple:
    words = tuple(split_words(text))
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigram_counts = Counter(sliding_windows(words, 3))
    repeated = {
        i + k
        for i, w in enumerate(sliding_windows(words, 3))
        if trigram_counts[w] > 1
        for k in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        sum(line in lines[:i] for i, line in enumerate(lines)),
        len(repeated),
        len(words) < 50 or 100 * len(repeated) > 50 * len(words),
    )


def simhash(text: str | None) -> int:
    words = split_words(lower_ascii(text))
    shingles = sliding_windows(words, 3) or [words] * bool(words)
    hashes = [
        f"{xxhash.xxh64(' '.join(s).encode(), seed=42).intdigest():064b}"
        for s in shingles
    ]
    bits = (
        "1" if 2 * column.count("1") > len(hashes) else "0" for column in zip(*hashes)
    )
    return int("0" + "".join(bits), 2)


def find_connected_components(
    fingerprints: dict[int, int], max_distance: int
) -> dict[int, int]:
    roots = {}
    for start_id in sorted(fingerprints):
        queue = [] if start_id in roots else [start_id]
        roots.setdefault(start_id, start_id)
        for doc_id in queue:
            doc_hash = fingerprints[doc_id]
            for other_id, other_hash in fingerprints.items():
                if (
                    other_id not in roots
                    and (doc_hash ^ other_hash).bit_count() <= max_distance
                ):
                    roots[other_id] = start_id
                    queue.append(other_id)
    return roots


def find_repeated_words(texts: dict[int, str | None], size: int) -> dict[int, set[int]]:
    seen, removed = set(), {}
    for doc_id in sorted(texts):
        removed[doc_id] = set()
        for start, window in enumerate(
            sliding_windows(tuple(split_words(texts[doc_id])), size)
        ):
            if window in seen:
                removed[doc_id].update(range(start, start + size))
            seen.add(window)
    return removed


def find_repeated_bytes(texts: dict[int, str | None], size: int) -> dict[int, set[int]]:
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    window_counts = Counter(
        window
        for doc_bytes in encoded.values()
        for window in sliding_windows(doc_bytes, size)
    )
    removed = {}
    for doc_id, doc_bytes in encoded.items():
        starts = {
            start
            for start, window in enumerate(sliding_windows(doc_bytes, size))
            if window_counts[window] > 1
        }
        removed[doc_id] = {
            p
            for first, stop in find_consecutive_ranges(starts)
            for p in range(first, stop + size - 1)
        }
    return removed


def tokenize_for_search(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)))


def find_benchmark_matches(
    texts: dict[int, str | None], items: list[tuple], size: int
) -> dict[int, tuple[set[int], list[str]]]:
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize_for_search(text)
        for ngram in sliding_windows(words, size) or [words] * bool(words):
            ngram_index[ngram].add(item_id)
    lengths = {len(ngram) for ngram in ngram_index}
    matches = {}
    for doc_id, text in texts.items():
        matched_positions, matched_item_ids = set(), set()
        for length in lengths:
            for start, ngram in enumerate(
                sliding_windows(tokenize_for_search(text), length)
            ):
                if ngram in ngram_index:
                    matched_positions.update(range(start, start + length))
                    matched_item_ids |= ngram_index[ngram]
        matches[doc_id] = matched_positions, sorted(map(str, matched_item_ids - {None}))
    return matches
