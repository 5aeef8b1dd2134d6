"""Per-text steps of passage deduplication. Each returns columns of equal length.

Texts are UTF-8 bytes, and a span ``start, end`` is a half-open range of zero-based word indices.
"""

import hashlib
from collections.abc import Sequence

import numpy as np
import xxhash

from matinee.llm.batches import find_run_starts

# An odd multiplier for polynomial hashes modulo 2^64, and its inverse.
_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 2**64)


def minimizers(text: bytes, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the minimizer and covered span of each run of windows with the same minimizer."""
    hashes = _word_hashes(text)
    if len(hashes) < window:
        return (np.empty(0, np.int64),) * 3
    seed_words = max(window // 3, 1)
    min_hashes = _rolling_hashes(hashes, seed_words)
    covered_words = seed_words
    while covered_words < window:
        step = min(covered_words - seed_words + 1, window - covered_words)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered_words = covered_words + step
    starts = find_run_starts(min_hashes)
    return (
        min_hashes[starts],
        starts,
        np.append(starts[1:], len(min_hashes)) + window - 1,
    )


def edges(
    text: bytes, first: int, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each window's two node hashes and its coordinate, starting from ``first``."""
    nodes = _rolling_hashes(_word_hashes(text), window - 1)
    return nodes[:-1], nodes[1:], first + np.arange(len(nodes) - 1)


def regions(
    text: bytes, starts: Sequence[int], ends: Sequence[int]
) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Merge overlapping spans and return them with their space-joined words."""
    starts, ends = _merged(starts, ends)
    words = text.split()
    return (
        starts,
        ends,
        [b" ".join(words[start:end]) for start, end in zip(starts, ends)],
    )


def digests(
    text: bytes, starts: Sequence[int], ends: Sequence[int]
) -> tuple[Sequence[int], Sequence[int], list[bytes]]:
    """Return each span with its SHA-256. Words in ``text`` must be separated by single spaces."""
    offsets = _word_offsets(text + b" ").tolist()
    view = memoryview(text)
    excerpts = (
        view[offsets[start] : offsets[end] - 1] for start, end in zip(starts, ends)
    )
    return starts, ends, [hashlib.sha256(excerpt).digest() for excerpt in excerpts]


def cut_out(
    text: bytes, starts: Sequence[int] | None, ends: Sequence[int] | None
) -> list[list]:
    """Remove the spans and return one row: text, total and removed word counts, and merged spans."""
    offsets = _word_offsets(text)
    if not starts:
        return [[text], [len(offsets) - 1], [0], [[]], [[]]]
    starts, ends = _merged(starts, ends)
    retained_ranges = zip([0, *offsets[ends]], [*offsets[starts], len(text)])
    cleaned_text = b"".join(text[start:end] for start, end in retained_ranges)
    return [
        [cleaned_text],
        [len(offsets) - 1],
        [(ends - starts).sum()],
        [starts],
        [ends],
    ]


def _word_hashes(text: bytes) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, text.split()), np.uint64)


def _word_offsets(text: bytes) -> np.ndarray:
    """Return the starting byte offset of each word, followed by the length of the text."""
    data = np.frombuffer(b" " + text, np.uint8)
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    return np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text))


def _rolling_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash every window of ``length`` words using prefix sums of the word hashes."""
    powers = np.cumprod(np.full(len(hashes), _BASE, np.uint64))
    prefix_sums = np.append(np.uint64(0), np.cumsum(hashes * powers))
    window_sums = prefix_sums[length:] - prefix_sums[:-length]
    return (
        window_sums * np.cumprod(np.full(len(window_sums), _INVERSE_BASE, np.uint64))
    ).view(np.int64)


def _merged(
    starts: Sequence[int], ends: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    starts = np.sort(np.array(starts, np.int32))
    ends = np.sort(np.array(ends, np.int32))
    has_gap = starts[1:] > ends[:-1]
    return starts[np.append(True, has_gap)], ends[np.append(has_gap, True)]
