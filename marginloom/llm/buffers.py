"""Flat NumPy representations of text batches, for vectorised kernels over bytes and words."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = ord(" ")
STEM_BYTES = 4
NO_STEM = -1

_NON_ASCII_SEPARATORS = r"[^\x00-\x7f\p{L}\p{M}]"
_BYTE_POSITION_HASHES = np.random.PCG64(0).random_raw(32 * 256)


class WordBatch(NamedTuple):
    """The words of a batch in one flat buffer, each followed by a single space."""

    data: np.ndarray
    starts: np.ndarray
    per_row: np.ndarray


class TermCounts(NamedTuple):
    """Per-row term frequencies of hashed words, sorted by row and term."""

    rows: np.ndarray
    terms: np.ndarray
    counts: np.ndarray


def flatten(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their start offsets, followed by the final end offset."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array without copying the bytes. This is the inverse of ``flatten``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def concatenate_segments(values: pa.Array, segment_offsets: np.ndarray) -> pa.Array:
    """Concatenate each segment of consecutive strings into one string."""
    data, offsets = flatten(values)
    return binary_array(data, offsets[segment_offsets])


def lists_by_row(values: np.ndarray, row_ids: np.ndarray, n_rows: int) -> pa.Array:
    """Group values into one list per row. The values must already be sorted by row."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_ids, np.arange(n_rows + 1)).astype(np.int32),
        pa.array(values),
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the segment id of each element, given the sizes of consecutive segments."""
    return np.repeat(np.arange(len(sizes)), sizes)


def positions_in_segments(sizes: np.ndarray) -> np.ndarray:
    """Return each element's index within its segment, given the sizes of consecutive segments."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def tokenize_words(texts: pa.Array, keep_digits: bool = True) -> WordBatch:
    """Split texts into lowercase words made of letters in any script and, optionally, ASCII digits."""
    alphabet = np.frombuffer(
        (string.ascii_lowercase + string.digits * keep_digits).encode(), np.uint8
    )
    translation_table = np.arange(256, dtype=np.uint8)
    translation_table[:128] = SPACE
    translation_table[alphabet] = alphabet

    texts = pc.replace_substring_regex(
        pc.utf8_lower(texts.cast(pa.string())), _NON_ASCII_SEPARATORS, " "
    )
    data, offsets = flatten(pc.binary_join_element_wise(texts, "", " "))
    return split_on_spaces(translation_table.take(data), offsets)


def split_on_spaces(data: np.ndarray, offsets: np.ndarray) -> WordBatch:
    """Split flattened texts into words. Each text must end with a space."""
    keep_mask = data != SPACE
    ends = np.flatnonzero(keep_mask[:-1] > keep_mask[1:]) + 1
    keep_mask[ends] = True
    data = data[keep_mask]
    starts = np.concatenate(([0], np.flatnonzero(data == SPACE) + 1))[:-1]
    return WordBatch(data, starts, np.diff(np.searchsorted(ends, offsets)))


def byte_hashes(words: WordBatch) -> np.ndarray:
    """Hash each byte by its value and position in the word. A word's hash is the sum of its byte hashes."""
    positions = positions_in_segments(np.diff(words.starts, append=len(words.data)))
    return _BYTE_POSITION_HASHES.take((positions & 31) << 8 | words.data)


def hash_words(
    texts: pa.Array, bits: int, with_stems: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize the texts and return the ``bits``-bit word hashes (at most 31) in order, and the word count per text.

    With ``with_stems``, the hash array has two rows: even hashes for whole words, and odd hashes for their first
    ``STEM_BYTES`` bytes. Words of at most ``STEM_BYTES`` bytes get ``NO_STEM``.
    """
    data, starts, per_row = words = tokenize_words(texts)
    per_byte_hashes = byte_hashes(words)
    word_hashes = (np.add.reduceat(per_byte_hashes, starts) >> 64 - bits).astype(
        np.int32
    )
    if not with_stems:
        return word_hashes, per_row
    has_stem = np.diff(starts, append=len(data)) > STEM_BYTES + 1
    stem_hashes = np.full_like(word_hashes, NO_STEM)
    stem_hashes[has_stem] = (
        sum(per_byte_hashes[starts[has_stem] + i] for i in range(STEM_BYTES))
        >> 64 - bits
        | 1
    )
    return np.stack((word_hashes & ~1, stem_hashes)), per_row


def count_hashed_words(texts: pa.Array, bits: int) -> TermCounts:
    """Count the occurrences of each ``hash_words`` term in each text."""
    terms, per_row = hash_words(texts, bits)
    keys, counts = np.unique(segment_ids(per_row) << bits | terms, return_counts=True)
    return TermCounts(keys >> bits, (keys & (1 << bits) - 1).astype(np.int32), counts)
