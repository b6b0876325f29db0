"""Benchmark decontamination: detect and remove benchmark passages from training documents.

Benchmark items are indexed by word in a generalised suffix automaton. Streaming a document through it gives, at each
word, the longest run ending there that occurs in any item, in amortised constant time per word. A run counts as a leak
if it reaches a length threshold, or covers a large enough fraction of a shorter item.

An automaton must fit in worker memory. If the benchmark's measured size is small enough, it is broadcast and the corpus
is scanned once with no shuffle. A larger benchmark is partitioned into blocks and stays distributed: candidate passages
are routed to the task that holds each block's automaton, so extra blocks do not add corpus scans. Only documents that
may contain a leak are then shuffled to join with their matches.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    col,
    collect_set,
    count,
    explode,
    flatten,
    lit,
    pmod,
    sha2,
    sort_array,
    struct,
    to_json,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import StructType

from marginloom.llm.columns import (
    column,
    clean_text_column,
    unique_column_name,
    with_struct_fields,
)
from marginloom.llm.counting import iter_word_chunks
from marginloom.llm.passage_routing import (
    WORD_TRANSLATION_TABLE,
    route_passages,
    split_by_bloom_filter,
)
from marginloom.llm.skew import salted_lookup_join
from marginloom.llm.suffix_automaton import ROOT, SuffixAutomaton
from marginloom.llm.tasks import make_arrow_udf
from marginloom.operators.staging import stage

# In each Python worker, an automaton uses about 100x as much memory as the text it indexes.
BLOCK_BYTES = 2 << 20
# Matching passages that total this multiple of the block size takes about as long as building the block's automaton.
PASSAGES_PER_BLOCK = 16

_WORD_PATTERN = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_LEAKS_SCHEMA = "runs array<array<int>>, item_ids array<string>, longest_match int"
_FINDINGS_SCHEMA = (
    "n_words long, n_hit long, longest_match int, item_ids array<string>, spans array<struct<start:int,end:int>>, "
    "clean_text string"
)


class Leaks(NamedTuple):
    """Leaks in one text: runs as half-open [start, end) word ranges, matched item ids and the longest match length."""

    runs: list[list[int]]
    item_ids: list[str]
    longest_match: int


class LeakThresholds(NamedTuple):
    """A match is a leak if it spans at least ``window_words`` words or the ``item_coverage`` fraction of an item."""

    window_words: int
    item_coverage: float

    def window_size(self, item_word_count: int) -> int:
        """Return the minimum leak length, in words, for an item with the given word count."""
        return min(
            self.window_words, math.ceil(round(self.item_coverage * item_word_count, 9))
        )


@dataclass
class ItemBlock:
    """A block of (id, text) benchmark items. Workers receive only the items, and each builds the automaton once."""

    items: list[tuple[str | None, bytes]]
    limits: LeakThresholds

    def leaks_in(self, words: Iterable[bytes]) -> Leaks:
        """Find the leaks in a text by streaming its words through the automaton."""
        automaton, windows, nearest_window_state, min_window_size = self._index
        runs = []
        matched_windows = set()
        longest_match = 0
        for end, length, state in automaton.matches(words, min_window_size):
            # Windows ending here are suffixes of the match, so their states are on its suffix link chain.
            max_window_size = 0
            while (state := nearest_window_state[state]) != ROOT:
                for size in windows[state]:
                    if size <= length:
                        matched_windows.add((state, size))
                        max_window_size = max(max_window_size, size)
                state = automaton.link[state]
            if max_window_size:
                longest_match = max(
                    longest_match,
                    length if length >= self.limits.window_words else max_window_size,
                )
                _merge_run(runs, end - max_window_size, end)
        item_ids = {
            item_id
            for state, size in matched_windows
            for item_id in windows[state][size]
        }
        return Leaks(runs, sorted(item_ids - {None}), longest_match)

    @cached_property
    def _index(
        self,
    ) -> tuple[SuffixAutomaton, dict[int, dict[int, list]], list[int], int]:
        """Build the automaton and its lookup tables.

        Returns the automaton, the item ids by state and window size, the nearest state with a window on each state's
        suffix link chain, and the minimum window size.
        """
        sequences = [list(_iter_normalised_words(text)) for _, text in self.items]
        automaton = SuffixAutomaton(sequences)
        windows = defaultdict(dict)
        min_window_size = self.limits.window_words
        for (item_id, _), words in zip(self.items, sequences):
            if size := self.limits.window_size(len(words)):
                min_window_size = min(min_window_size, size)
                for state in set(automaton.windows(words, size)):
                    windows[state].setdefault(size, []).append(item_id)
        nearest_window_state = [ROOT] * len(automaton.depth)
        for state in sorted(
            range(1, len(nearest_window_state)), key=automaton.depth.__getitem__
        ):
            nearest_window_state[state] = (
                state
                if state in windows
                else nearest_window_state[automaton.link[state]]
            )
        return automaton, windows, nearest_window_state, min_window_size


def decontaminate(
    docs: DataFrame,
    items: DataFrame,
    *,
    window_words: int = 10,
    item_coverage: float = 1.0,
    max_hit_ratio: float = 0.5,
    block_bytes: int = BLOCK_BYTES,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Annotate each document with its benchmark overlap and a copy of its text with the leaked spans removed.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased, so case and punctuation do
    not affect matching. The added columns are ``n_words``; ``n_hit``, the number of leaked words; ``longest_match`` in
    words, 0 if there is no leak; ``item_ids``, the distinct matched ids as sorted strings; ``spans``, the ``start`` and
    ``end`` of each leak as zero-based code point offsets; and ``clean_text``, with each span replaced by a newline.

    Null text is treated as empty, and duplicate rows get identical results. Items with no words match nothing. Items
    with the same id count as one. Matches for an item with a null id are removed but not listed in ``item_ids``. If the
    benchmark is empty, all documents are clean.

    Args:
        docs: Training documents. Existing columns with the same names as the output columns are replaced.
        items: Benchmark items.
        window_words: Number of consecutive words from an item that counts as a leak.
        item_coverage: Shorter matches also count as leaks if they cover this fraction of the item's words.
        max_hit_ratio: Documents with a higher fraction of leaked words get an empty ``clean_text``.
        block_bytes: Approximate amount of benchmark data per automaton. Does not affect the result.
        text_col: Text column in ``docs``.
        item_id_col: Id column in ``items``, of any type that can be cast to string.
        item_text_col: Text column in ``items``.
    """
    if window_words < 1 or not 0 < item_coverage <= 1:
        raise ValueError(
            "A window needs at least one word, and the coverage must be above 0 and at most 1."
        )
    spark = docs.sparkSession
    text = clean_text_column(text_col).cast("binary")
    items = items.select(
        column(item_id_col).cast("string"),
        clean_text_column(item_text_col).cast("binary"),
    ).toDF("id", "text")
    items, thresholds = stage(items.distinct(), "items"), LeakThresholds(
        window_words, item_coverage
    )
    (total_bytes,) = items.selectExpr(
        "coalesce(sum(length(text) + coalesce(octet_length(id), 0)), 0)"
    ).first()
    findings_type = to_arrow_type(StructType.fromDDL(_FINDINGS_SCHEMA))

    if total_bytes <= block_bytes:
        block = spark.sparkContext.broadcast(
            ItemBlock(
                [(row.id, bytes(row.text)) for row in items.collect()], thresholds
            )
        )

        def find_and_remove_leaks(texts: pa.Array) -> pa.Array:
            findings = []
            for raw_text in texts.to_pylist():
                chunk_sizes = []
                leaks = block.value.leaks_in(
                    _iter_normalised_words(raw_text, chunk_sizes)
                )
                findings.append(
                    _remove_leaked_spans(
                        raw_text, sum(chunk_sizes), leaks, max_hit_ratio
                    )
                )
            return pa.array(findings, findings_type)

        return with_struct_fields(
            docs, make_arrow_udf(spark, find_and_remove_leaks, _FINDINGS_SCHEMA)(text)
        )

    def remove_leaks(texts: pa.Array, known_leaks: pa.Array) -> pa.Array:
        findings = []
        for raw_text, leaks in zip(texts.to_pylist(), known_leaks.to_pylist()):
            n_words = sum(map(len, iter_word_chunks(raw_text, WORD_TRANSLATION_TABLE)))
            findings.append(
                _remove_leaked_spans(
                    raw_text,
                    n_words,
                    Leaks(**leaks) if leaks else Leaks([], [], 0),
                    max_hit_ratio,
                )
            )
        return pa.array(findings, findings_type)

    join_key = unhex(sha2(text, 256)).alias("key")
    leaks_col = unique_column_name(docs, "leaks")
    items_by_block = items.withColumn(
        "block", pmod(xxhash64("id", "text"), math.ceil(total_bytes / block_bytes))
    )
    leaks = _find_leaks_by_block(
        docs.select(join_key, text.alias("text")),
        items_by_block,
        thresholds,
        PASSAGES_PER_BLOCK * block_bytes,
    )
    candidate_docs, clean_docs = split_by_bloom_filter(
        docs.select(struct("*").alias("row"), join_key), leaks
    )
    joined = salted_lookup_join(candidate_docs, leaks, "key", to_json(col("row")))
    joined = joined.unionByName(clean_docs, allowMissingColumns=True).select(
        "row.*", col("leaks").alias(leaks_col)
    )
    return with_struct_fields(
        joined, make_arrow_udf(spark, remove_leaks, _FINDINGS_SCHEMA)(text, leaks_col)
    ).drop(leaks_col)


def summarize_leaks_by_item(
    findings: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    item_id_col: str = "item_id",
) -> DataFrame:
    """Aggregate the output of ``decontaminate`` by benchmark item, so a model can be scored on uncontaminated items.

    Returns one row per ``item_id`` (cast to string) with ``n_documents``, the number of documents that leak it, and
    ``first_doc_id``, their minimum id or null if there are none. Duplicate documents are counted separately, and items
    with a null id are excluded. Counts are partially aggregated in each task, so an item that appears in most documents
    does not become a hot key.
    """
    leaked = findings.select(explode("item_ids"), column(id_col), lit(1)).toDF(
        "item_id", "doc", "leak"
    )
    all_items = items.select(
        column(item_id_col).cast("string").alias("item_id")
    ).dropna()
    return (
        leaked.unionByName(all_items, allowMissingColumns=True)
        .groupBy("item_id")
        .agg(count("leak").alias("n_documents"), F.min("doc").alias("first_doc_id"))
    )


def _iter_normalised_words(
    text: bytes, chunk_sizes: list[int] | None = None
) -> Iterator[bytes]:
    """Iterate over a text's normalised words, appending each chunk's word count to ``chunk_sizes`` as it is read."""

    def record_chunk_size(words: list[bytes]) -> list[bytes]:
        if chunk_sizes is not None:
            chunk_sizes.append(len(words))
        return words

    return chain.from_iterable(
        map(record_chunk_size, iter_word_chunks(text, WORD_TRANSLATION_TABLE))
    )


def _merge_run(runs: list[list[int]], start: int, end: int) -> None:
    """Append a run, merging it with overlapping or adjacent runs. Runs must be added in order of end position."""
    while runs and runs[-1][1] >= start:
        start = min(start, runs.pop()[0])
    runs.append([start, end])


def _remove_leaked_spans(
    raw_text: bytes, n_words: int, leaks: Leaks, max_hit_ratio: float
) -> tuple:
    """Remove a text's leaked spans and return its findings row. Word offsets are only computed if there are leaks."""
    if not leaks.runs:
        return n_words, 0, 0, [], [], raw_text
    runs: list[list[int]] = []
    for start, end in sorted(leaks.runs, key=lambda run: run[1]):
        _merge_run(runs, start, end)
    text = raw_text.decode()
    spans = []
    words_consumed = 0
    word_matches = _WORD_PATTERN.finditer(text)
    for start, end in runs:
        first_word = next(islice(word_matches, start - words_consumed, None))
        last_word = (
            next(islice(word_matches, end - start - 2, None))
            if end - start > 1
            else first_word
        )
        spans.append((first_word.start(), last_word.end()))
        words_consumed = end
    n_hit = sum(end - start for start, end in runs)
    boundaries = [0, *chain.from_iterable(spans), len(text)]
    clean_segments = (
        [text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])]
        if n_hit <= max_hit_ratio * n_words
        else []
    )
    return (
        n_words,
        n_hit,
        leaks.longest_match,
        leaks.item_ids,
        spans,
        "\n".join(clean_segments),
    )


def _find_leaks_by_block(
    texts: DataFrame,
    items: DataFrame,
    thresholds: LeakThresholds,
    passage_bytes_per_task: int,
) -> DataFrame:
    """Match (key, text) rows against items partitioned by block, and return (key, leaks) for each text with a leak.

    To limit skew, blocks with many candidate passages are replicated and their passages salted, so that no task
    receives much more than ``passage_bytes_per_task`` of passage data.
    """
    schema = StructType.fromDDL(f"key binary, {_LEAKS_SCHEMA}")
    arrow_schema = to_arrow_schema(schema)

    def match_passages(passages: pa.Table, block_items: pa.Table) -> pa.Table:
        block = ItemBlock(
            list(zip(block_items["id"].to_pylist(), block_items["text"].to_pylist())),
            thresholds,
        )
        rows = []
        for key, offset, words in zip(
            *(passages[name].to_pylist() for name in ("key", "first_word", "words"))
        ):
            runs, item_ids, longest_match = block.leaks_in(
                _iter_normalised_words(words)
            )
            if runs:
                absolute_runs = [[offset + start, offset + end] for start, end in runs]
                rows.append(
                    {
                        "key": key,
                        **Leaks(absolute_runs, item_ids, longest_match)._asdict(),
                    }
                )
        return pa.Table.from_pylist(rows, arrow_schema)

    routed_passages = stage(
        route_passages(texts, items, thresholds.window_size), "routed_passages"
    )
    replica_counts = ceil(
        F.sum(F.length("key") + F.length("words")) / passage_bytes_per_task
    ).alias("copies")
    replica_counts = stage(
        routed_passages.groupBy("block").agg(replica_counts), "block_copies"
    )
    salted_passages = routed_passages.join(replica_counts, "block").withColumn(
        "copy", pmod(xxhash64("key", "first_word"), "copies")
    )
    replicated_items = items.join(replica_counts, "block").selectExpr(
        "block", "explode(sequence(0, copies - 1)) AS copy", "id", "text"
    )
    matches = (
        salted_passages.groupBy("block", "copy")
        .cogroup(replicated_items.groupBy("block", "copy"))
        .applyInArrow(match_passages, schema)
    )
    merged_leaks = struct(
        flatten(collect_set("runs")).alias("runs"),
        sort_array(array_distinct(flatten(collect_set("item_ids")))).alias("item_ids"),
        F.max("longest_match").alias("longest_match"),
    )
    return stage(matches.groupBy("key").agg(merged_leaks.alias("leaks")), "leaks")
