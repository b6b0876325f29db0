"""Pre-tokenisation for byte-level BPE: find where a text is split before merges are applied."""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marginloom.llm.buffers import SPACE, binary_array

# The standard byte-level BPE split pattern. ``find_piece_starts`` finds its matches without a regex engine.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Maximum lookbehind or lookahead needed to decide whether a piece starts at a given byte.
CONTEXT_BYTES = 24

_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_OTHER, _LETTER, _NUMBER, _WHITE = range(4)


def find_piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask over the bytes of flattened UTF-8 texts that is true where a ``SPLIT_PATTERN`` match starts.

    A text may begin or end in the middle of a multi-byte character; those bytes are treated as punctuation.
    """
    n_bytes = len(data)
    is_text_start = np.zeros(n_bytes + 1, bool)
    is_text_start[offsets] = True
    classes = _classify_bytes(data, offsets)
    is_piece_start = is_text_start.copy()
    is_piece_start[1:n_bytes] |= classes[1:] != classes[:-1]

    # Split off the last character of each whitespace run. If it is a plain space, it prefixes the next piece.
    is_whitespace = classes == _WHITE
    run_ends = (
        np.flatnonzero(
            is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_start[1:n_bytes]
        )
        + 1
    )
    last_char_starts = run_ends - 1
    for _ in range(2):
        last_char_starts -= data[last_char_starts] & 0xC0 == 0x80
    is_piece_start[run_ends[data[last_char_starts] == SPACE]] = False
    is_piece_start[last_char_starts] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_piece_start[:n_bytes])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for i, byte in enumerate(suffix, 1):
            matches = matches[~is_text_start[matches + i]]
            matches = matches[data[matches + i] == byte]
        is_piece_start[matches + 1] = False
        is_piece_start[matches + 1 + len(suffix)] = True
    return is_piece_start[:n_bytes]


def _classify_bytes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return, for each byte, the class of the character it belongs to."""
    class_table = _build_character_class_table()
    classes = np.concatenate((class_table[:128], np.full(128, _OTHER, np.uint8)))[data]
    lead_positions = np.flatnonzero(data >= 0xC0)
    bytes_left = (
        offsets[np.searchsorted(offsets, lead_positions, side="right")] - lead_positions
    )
    widths = 2 + (data[lead_positions] >= 0xE0) + (data[lead_positions] >= 0xF0)
    for width in (2, 3, 4):
        char_starts = lead_positions[(widths == width) & (bytes_left >= width)]
        code_points = data[char_starts].astype(np.int32) & 0x7F >> width
        for i in range(1, width):
            code_points = code_points << 6 | data[char_starts + i] & 0x3F
        for i in range(width):
            classes[char_starts + i] = class_table[code_points]
    return classes


@cache
def _build_character_class_table() -> np.ndarray:
    code_points = np.arange(0x110000, dtype="<u4")
    code_points[0xD800:0xE000] = 0
    data = np.frombuffer(code_points.tobytes().decode("utf-32-le").encode(), np.uint8)
    characters = binary_array(
        data, np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    ).cast(pa.string())
    classes = np.full(len(code_points), _OTHER, np.uint8)
    for char_class, predicate in (
        (_LETTER, pc.utf8_is_alpha),
        (_NUMBER, pc.utf8_is_numeric),
        (_WHITE, pc.utf8_is_space),
    ):
        classes[predicate(characters).to_numpy(zero_copy_only=False)] = char_class
    # Arrow treats the four ASCII separator control characters as whitespace; Unicode does not.
    classes[0x1C:0x20] = _OTHER
    return classes
