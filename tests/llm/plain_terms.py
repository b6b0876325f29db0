"""Non-vectorized reference implementations of the classifiers' tokenization and hashing."""

from __future__ import annotations

import numpy as np
import regex

_HASH_LOOKUP_TABLE = np.random.PCG64(0).random_raw(32 * 256).reshape(32, 256).tolist()


def reference_tokenize(text: str | None) -> list[bytes]:
    return [
        word.encode()
        for word in regex.findall(r"[0-9\p{L}\p{M}]+", (text or "").lower())
    ]


def reference_hash(data: bytes, n_bits: int) -> int:
    return (
        sum(
            _HASH_LOOKUP_TABLE[position % 32][byte]
            for position, byte in enumerate(data)
        )
        % 2**64
        >> 64 - n_bits
    )
