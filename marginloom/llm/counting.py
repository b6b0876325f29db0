"""Word splitting with a byte translation table, and map-side aggregation of counts before the shuffle."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa

_CHUNK_BYTES = 1 << 20
_ROWS_IN_MEMORY = 1 << 20


def build_translation_table(allowed_chars: str) -> bytes:
    """Build a ``bytes.translate`` table that lowercases A-Z, then maps ASCII not in ``allowed_chars`` to spaces.

    Non-ASCII bytes are unchanged, so the words of a valid UTF-8 text are also valid UTF-8.
    """
    allowed_bytes = allowed_chars.encode()
    return bytes(
        byte if byte > 0x7F or byte in allowed_bytes else ord(" ")
        for byte in bytes(range(256)).lower()
    )


def iter_word_chunks(text: bytes, table: bytes) -> Iterator[list[bytes]]:
    """Yield a text's words in order, in chunks of about 1 MB, to avoid materialising one huge list for a long text."""
    normalised, start = text.translate(table), 0
    while (end := normalised.find(b" ", start + _CHUNK_BYTES)) >= 0:
        yield normalised[start:end].split()
        start = end
    yield normalised[start:].split()


def partial_sum_by_key(
    tables: Iterable[pa.Table], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Sum the non-key columns by key, flushing the partial sums whenever they exceed a fixed row limit.

    A key can therefore be emitted more than once, so the caller must aggregate again after the shuffle.
    """
    buffer, buffered_rows = [], 0
    for table in tables:
        buffer.append(table)
        buffered_rows += table.num_rows
        if buffered_rows > _ROWS_IN_MEMORY:
            buffer = [_sum_by_key(buffer, keys)]
            buffered_rows = buffer[0].num_rows
            if buffered_rows > _ROWS_IN_MEMORY * 3 // 4:
                yield from buffer.pop().to_batches(1 << 16)
                buffered_rows = 0
    if buffer:
        yield from _sum_by_key(buffer, keys).to_batches(1 << 16)


def _sum_by_key(tables: Sequence[pa.Table], keys: Sequence[str]) -> pa.Table:
    names = tables[0].column_names
    aggregations = [(name, "sum") for name in names if name not in keys]
    totals = (
        pa.concat_tables(tables)
        .group_by(list(keys), use_threads=False)
        .aggregate(aggregations)
    )
    return totals.select(
        [name if name in keys else f"{name}_sum" for name in names]
    ).rename_columns(names)
