"""Byte-level BPE vocabulary with batch encoding and decoding."""

from __future__ import annotations

import base64
import heapq
import json
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from marginloom.llm.buffers import binary_array, concatenate_segments, flatten
from marginloom.llm.pretokens import find_piece_starts

# Token ids are packed into binary values with this dtype, which is the layout trainers expect.
ID_TYPE = np.dtype("<u4")

_NO_MERGE = np.iinfo(np.uint32).max
_MAX_MATRIX_WIDTH = 64


@dataclass
class Vocabulary:
    """Token bytes indexed by id, merge rules as (left id, right id, rank) rows, and the merged token id for each rank.

    With ``whole_pieces``, a piece that is already in the vocabulary maps directly to its id, bypassing the merge rules.
    """

    tokens: list[bytes | None]
    merges: np.ndarray
    merged_ids: np.ndarray
    whole_pieces: bool

    @classmethod
    def from_ranks(cls, path: str | Path) -> Vocabulary:
        """Load a tiktoken file, where each line holds a base64 token and its rank, which is also its id."""
        lines = map(bytes.split, Path(path).read_bytes().strip().splitlines())
        token_to_id = {base64.b64decode(token): int(rank) for token, rank in lines}
        merges = [
            (token_to_id[token[:split]], token_to_id[token[split:]], rank)
            for token, rank in token_to_id.items()
            for split in range(1, len(token))
            if token[:split] in token_to_id and token[split:] in token_to_id
        ]
        tokens = _index_tokens_by_id(token_to_id)
        return cls(
            tokens,
            np.array(merges, ID_TYPE).reshape(-1, 3),
            np.arange(len(tokens), dtype=ID_TYPE),
            True,
        )

    @classmethod
    def from_tokenizer_json(cls, path: str | Path) -> Vocabulary:
        """Load a plain byte-level BPE file in ``tokenizers`` format. Special tokens are encoded as ordinary text."""
        tokenizer = json.loads(Path(path).read_bytes())
        model = tokenizer["model"]
        pre_tokenizer = tokenizer.get("pre_tokenizer") or {}
        unsupported = (
            tokenizer.get("normalizer"),
            pre_tokenizer.get("add_prefix_space"),
            model.get("end_of_word_suffix"),
        )
        if (
            pre_tokenizer.get("type") != "ByteLevel"
            or not pre_tokenizer.get("use_regex", True)
            or any(unsupported)
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
        # This format stores printable, non-space bytes as is and remaps the rest to code points from 256 upwards.
        remapped_bytes = [
            byte
            for byte in range(256)
            if byte == ord(" ") or not chr(byte).isprintable()
        ]
        byte_decoder = dict(enumerate(remapped_bytes, 256))
        token_to_id = model["vocab"]
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        merges = [
            (token_to_id[left], token_to_id[right], rank)
            for rank, (left, right) in enumerate(pairs)
        ]
        return cls(
            _index_tokens_by_id(
                {
                    token.translate(byte_decoder).encode("latin-1", "replace"): token_id
                    for token, token_id in token_to_id.items()
                }
            ),
            np.array(merges, ID_TYPE).reshape(-1, 3),
            np.array([token_to_id[left + right] for left, right in pairs], ID_TYPE),
            bool(model.get("ignore_merges")),
        )

    def encode(
        self, texts: pa.Array, piece_starts: np.ndarray | None = None
    ) -> pa.Array:
        """Encode each text as packed token ids. ``piece_starts``, if precomputed, marks the first byte of each piece.

        Pieces are deduplicated within the batch, so each distinct piece is merged only once.
        """
        data, offsets = flatten(texts)
        piece_offsets = np.flatnonzero(
            find_piece_starts(data, offsets) if piece_starts is None else piece_starts
        )
        pieces = binary_array(
            data, np.append(piece_offsets, len(data))
        ).dictionary_encode()
        return concatenate_segments(
            self._merge(pieces.dictionary).take(pieces.indices),
            np.searchsorted(piece_offsets, offsets),
        )

    def decode(self, encoded: pa.Array) -> pa.Array:
        """Decode each sequence of packed ids to bytes, which may not be valid UTF-8. Unknown ids raise an error."""
        data, offsets = flatten(encoded)
        tokens = self._token_array.take(data.view(ID_TYPE))
        if tokens.null_count:
            raise ValueError("An id is not in the vocabulary.")
        return concatenate_segments(tokens, offsets // ID_TYPE.itemsize)

    def _merge(self, pieces: pa.Array) -> pa.Array:
        data, offsets = flatten(pieces)
        widths = np.diff(offsets)
        results = [(np.zeros(0, int), np.zeros((0, 1), ID_TYPE))]
        if self.whole_pieces:
            vocab_ids = pc.index_in(pieces, self._token_array).fill_null(-1).to_numpy()
            results.append(
                (
                    np.flatnonzero(vocab_ids >= 0),
                    vocab_ids[vocab_ids >= 0, None].astype(ID_TYPE),
                )
            )
            widths[vocab_ids >= 0] = 0
        for piece_index in np.flatnonzero(widths > _MAX_MATRIX_WIDTH):
            results.append(
                (
                    [piece_index],
                    self._merge_long(
                        data[offsets[piece_index] : offsets[piece_index + 1]]
                    )[None],
                )
            )

        # Batch pieces with the same number of symbols as rows of one matrix. Each step applies a row's lowest-rank
        # merge and moves it to the next narrower matrix, until no merge applies.
        max_width = min(widths.max(initial=0), _MAX_MATRIX_WIDTH)
        piece_indices, ids, ranks = (
            np.zeros(0, int),
            np.zeros((0, max_width), ID_TYPE),
            np.zeros((0, max_width), ID_TYPE),
        )
        for width in range(max_width, 0, -1):
            new_indices = np.flatnonzero(widths == width)
            new_bytes = data[offsets[new_indices, None] + np.arange(width)]
            new_ranks = np.full(new_bytes.shape, _NO_MERGE, ID_TYPE)
            new_ranks[:, :-1] = self._byte_pair_ranks[
                new_bytes[:, :-1], new_bytes[:, 1:]
            ]
            piece_indices = np.concatenate((piece_indices, new_indices))
            ids, ranks = np.concatenate(
                (ids, self._byte_ids[new_bytes])
            ), np.concatenate((ranks, new_ranks))
            best_positions = ranks.argmin(axis=1)
            can_merge = (
                ranks[np.arange(len(best_positions)), best_positions] != _NO_MERGE
            )
            results.append((piece_indices[~can_merge], ids[~can_merge]))
            piece_indices = piece_indices[can_merge]
            ids, ranks = self._merge_at(
                ids.compress(can_merge, axis=0),
                ranks.compress(can_merge, axis=0),
                best_positions[can_merge],
            )

        encoded = [
            binary_array(ids.view(np.uint8), np.arange(len(ids) + 1) * ids[:1].nbytes)
            for _, ids in results
        ]
        return pa.concat_arrays(encoded).take(
            np.argsort(np.concatenate([piece_indices for piece_indices, _ in results]))
        )

    def _merge_at(
        self, ids: np.ndarray, ranks: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge one pair per row at ``positions``. ``ranks`` holds the merge rank of each symbol with the next."""
        (n_rows, width), rows = ids.shape, np.arange(len(ids))
        ids[rows, positions] = self.merged_ids[ranks[rows, positions]]
        ranks[rows, positions] = _NO_MERGE
        keep_mask = np.ones(ids.shape, bool)
        keep_mask[rows, positions + 1] = False
        ids, ranks = ids[keep_mask], ranks[keep_mask]
        merged_indices = rows * (width - 1) + positions
        stale_indices = np.concatenate(
            (merged_indices[positions > 0] - 1, merged_indices[positions < width - 2])
        )
        ranks[stale_indices] = self._ranks(ids[stale_indices], ids[stale_indices + 1])
        return ids.reshape(n_rows, width - 1), ranks.reshape(n_rows, width - 1)

    def _merge_long(self, piece_bytes: np.ndarray) -> np.ndarray:
        """Apply BPE merges to one long piece, using a heap to avoid rescanning the piece for every merge."""
        ids: list[int | None] = [*self._byte_ids[piece_bytes].tolist(), None]
        prev_pos = list(range(-1, len(piece_bytes)))
        next_pos = list(range(1, len(piece_bytes) + 2))
        get_rank = self._pair_ranks.get
        heap = sorted(
            (rank, pos)
            for pos, rank in enumerate(map(get_rank, zip(ids, ids[1:])))
            if rank is not None
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            right_pos = next_pos[pos]
            if get_rank((ids[pos], ids[right_pos])) != rank:
                continue
            ids[pos], ids[right_pos] = int(self.merged_ids[rank]), None
            next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
            for left, right in ((prev_pos[pos], pos), (pos, next_pos[pos])):
                if (rank := get_rank((ids[left], ids[right]))) is not None:
                    heapq.heappush(heap, (rank, left))
        return np.array([token_id for token_id in ids if token_id is not None], ID_TYPE)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs, ranks = self._pair_index
        return ranks[pairs.get_indexer(left.astype(np.int64) << 32 | right)]

    @cached_property
    def _pair_index(self) -> tuple[pd.Index, np.ndarray]:
        left, right, ranks = self.merges.T
        return pd.Index(left.astype(np.int64) << 32 | right), np.append(
            ranks, _NO_MERGE
        ).astype(ID_TYPE)

    @cached_property
    def _pair_ranks(self) -> dict[tuple[int, int], int]:
        return {(left, right): rank for left, right, rank in self.merges.tolist()}

    @cached_property
    def _token_array(self) -> pa.Array:
        return pa.array(self.tokens, pa.binary())

    @cached_property
    def _byte_ids(self) -> np.ndarray:
        return np.array(
            [self.tokens.index(bytes([byte])) for byte in range(256)], ID_TYPE
        )

    @cached_property
    def _byte_pair_ranks(self) -> np.ndarray:
        return self._ranks(
            np.repeat(self._byte_ids, 256), np.tile(self._byte_ids, 256)
        ).reshape(256, 256)


def _index_tokens_by_id(token_to_id: dict[bytes, int]) -> list[bytes | None]:
    id_to_token = {token_id: token for token, token_id in token_to_id.items()}
    return [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)]
