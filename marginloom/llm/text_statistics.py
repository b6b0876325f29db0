"""Exact word, symbol and repetition counts for each text."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marginloom.llm.buffers import flatten

SYMBOLS = "#*$%&|<>"
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_digits",
    "n_punctuation",
    "n_stutters",
)

_WINDOW_SIZE = 5


def compute_text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute ``COUNT_COLUMNS`` for each text, splitting words on ASCII whitespace and lines on line feeds.

    ``word_chars`` counts the code points in words. ``n_lines`` counts non-blank lines, and ``n_dup_lines`` counts
    those that duplicate an earlier line. ``n_repeat_words`` counts words covered by a 5-gram that occurs more than
    once, including its first occurrence. ``n_stutters`` counts words that repeat the previous word. The capital, digit
    and punctuation counts are ASCII-only.
    """
    counts = _character_counts(texts) | _word_counts(texts) | _line_counts(texts)
    return {name: counts[name].astype(np.int64) for name in COUNT_COLUMNS}


def _character_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = flatten(texts)
    bin_offsets = np.repeat(np.arange(len(texts)) * 256, np.diff(offsets))
    byte_counts = np.bincount(bin_offsets + data, minlength=len(texts) * 256).reshape(
        -1, 256
    )

    def count_chars(characters: str) -> np.ndarray:
        return byte_counts[:, list(characters.encode())].sum(axis=1)

    n_code_points = np.diff(offsets) - byte_counts[:, 0x80:0xC0].sum(axis=1)
    return {
        "word_chars": n_code_points - count_chars(string.whitespace),
        "n_symbols": count_chars(SYMBOLS),
        "n_capitals": count_chars(string.ascii_uppercase),
        "n_digits": count_chars(string.digits),
        "n_punctuation": count_chars(string.punctuation),
    }


def _word_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    word_lists = pc.ascii_split_whitespace(texts)
    word_ids, rows = _encode_string_lists(
        word_lists, pc.greater(pc.binary_length(word_lists.flatten()), 0)
    )

    # Extend the n-grams one word at a time, pruning those that no longer repeat.
    starts, ngram_ids = np.arange(len(word_ids)), rows
    padded_rows = np.concatenate((rows, np.full(_WINDOW_SIZE, -1)))
    is_full_window = padded_rows[starts + _WINDOW_SIZE - 1] == rows
    starts = starts[is_full_window]
    ngram_ids = ngram_ids[is_full_window]
    for offset in range(_WINDOW_SIZE):
        ngram_ids = _dictionary_encode(
            pa.array(ngram_ids << 32 | word_ids[starts + offset])
        )
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    in_repeated_ngram = np.zeros(len(word_ids), bool)
    for offset in range(_WINDOW_SIZE):
        in_repeated_ngram[starts + offset] = True

    repeats_previous = (word_ids[1:] == word_ids[:-1]) & (rows[1:] == rows[:-1])
    return {
        "n_words": np.bincount(rows, minlength=len(texts)),
        "n_repeat_words": np.bincount(rows[in_repeated_ngram], minlength=len(texts)),
        "n_stutters": np.bincount(rows[1:][repeats_previous], minlength=len(texts)),
    }


def _line_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    line_lists = pc.split_pattern(texts, "\n")
    line_ids, rows = _encode_string_lists(
        line_lists, pc.match_substring_regex(line_lists.flatten(), r"[^\x20\x09-\x0D]")
    )
    n_lines = np.bincount(rows, minlength=len(texts))
    n_distinct = np.bincount(
        np.unique(rows << 32 | line_ids) >> 32, minlength=len(texts)
    )
    return {"n_lines": n_lines, "n_dup_lines": n_lines - n_distinct}


def _encode_string_lists(
    lists: pa.Array, mask: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten the lists and return the dictionary code and row index of each string selected by ``mask``."""
    return (
        _dictionary_encode(lists.flatten().filter(mask)),
        pc.list_parent_indices(lists).filter(mask).to_numpy(),
    )


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)
