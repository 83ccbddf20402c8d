"""Vectorised 64-bit hashing of tokens and n-grams, and minimizer selection."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

from tillhouse.llm.tasks import iter_chunks

# The multipliers of the SplitMix64 finaliser.
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)
_LOW_32_MASK = np.uint64(0xFFFFFFFF)
# Texts are tokenized in batches of up to this size so the working arrays fit in the CPU cache.
_SPLIT_BYTES = 1 << 17


class TokenizedText(NamedTuple):
    """The hash and byte offsets of each token in a text."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _FIRST
    values = (values ^ (values >> 27)) * _SECOND
    return values ^ (values >> 31)


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise into order-sensitive pair hashes."""
    scaled = left * _FIRST
    return (scaled ^ (scaled >> 32)) * _SECOND + right


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """Return a zero-copy view of the little-endian uint64 at every byte offset."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def tokenize_rows(rows: Iterable[tuple]) -> Iterator[tuple]:
    """Replace the UTF-8 text in each row's last field with its :class:`TokenizedText`.

    Tokens are split on ASCII whitespace, and A-Z is lowercased before hashing.
    """
    for chunk in iter_chunks(rows, _SPLIT_BYTES, lambda row: len(row[-1]) + 16):
        for row, tokens in zip(chunk, _tokenize_batch([row[-1] for row in chunk])):
            yield *row[:-1], tokens


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash every sliding window of ``window_size`` values by repeatedly combining two shorter windows."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        current_size += step
    return hashes


def find_minimizers(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the position of the minimum hash in each sliding window, taking the leftmost on ties.

    Selection depends only on a window's contents, so identical windows always select the same relative offset.
    """
    minima = (hashes & ~_LOW_32_MASK) | np.arange(len(hashes), dtype=np.uint64)
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        minima = np.minimum(minima[:-step], minima[step:])
        current_size += step
    return minima.astype(np.int32)


def _tokenize_batch(texts: Sequence[bytes]) -> Iterator[TokenizedText]:
    joined = b" ".join([*texts, b" " * 8]).lower()
    data = np.frombuffer(joined, np.uint8)
    token_bounds = np.flatnonzero(
        np.diff((data != 32) & ((data < 9) | (data > 13)), prepend=False)
    )
    starts = token_bounds[0::2]
    ends = token_bounds[1::2]
    hashes = _hash_ranges(joined, starts, ends)
    offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
    text_bounds = np.searchsorted(starts, offsets).tolist()
    for offset, lo, hi in zip(offsets, text_bounds, text_bounds[1:]):
        yield TokenizedText(hashes[lo:hi], starts[lo:hi] - offset, ends[lo:hi] - offset)


def _hash_ranges(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each byte range by summing its 8-byte blocks, each mixed with its distance from the end of the range."""
    block_counts = (ends - starts + 7) >> 3
    block_offsets = np.cumsum(block_counts) - block_counts
    positions = np.repeat(starts - 8 * block_offsets, block_counts) + 8 * np.arange(
        block_counts.sum()
    )
    remaining = (np.repeat(ends, block_counts) - positions).astype(np.uint64)
    blocks = sliding_uint64_view(data)[positions] << (64 - 8 * np.minimum(remaining, 8))
    return np.add.reduceat(mix64(mix64(blocks) + remaining), block_offsets)
