from __future__ import annotations

import base64
import hashlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from marginloom.llm import jobs
from marginloom.llm.buffers import binary_array, flatten
from marginloom.llm.byte_bpe import decode_tokens, encode_texts
from marginloom.llm.pretokens import SPLIT_PATTERN, find_piece_starts
from marginloom.llm.vocabulary import Vocabulary
from tests.llm.odd_rows import (
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_TEXTS,
    frame,
    prose,
    with_conflicting_columns,
)

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
LONG_PIECES = [
    "a" * 700,
    " " * 500 + "x",
    "漢字" * 200,
    "0123" * 99,
    "'s" * 300,
    "😀" * 99,
]
LONG_PIECES.append(prose(1, 200).replace(" ", ""))


@pytest.fixture(scope="module")
def vocabulary(tokenizer_dir):
    return Vocabulary.from_ranks(tokenizer_dir / RANKS_FILE)


@pytest.fixture(scope="module")
def library(tokenizer_dir):
    token_rank_pairs = map(
        bytes.split, (tokenizer_dir / RANKS_FILE).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in token_rank_pairs}
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def json_pair(tokenizer_dir):
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return jobs.load_training_vocabulary(), tokenizer


def pack_token_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.text(st.sampled_from("aslret'1  \n.é\u2003\x1c"), max_size=12),
        min_size=1,
        max_size=5,
    )
)
def test_pretokenization_matches_split_pattern(texts):
    data, offsets = flatten(pa.array(texts))
    pieces = binary_array(
        data, np.append(np.flatnonzero(find_piece_starts(data, offsets)), len(data))
    )
    assert pieces.to_pylist() == [
        piece.encode() for text in texts for piece in regex.findall(SPLIT_PATTERN, text)
    ]


@settings(deadline=None, database=None)
@given(texts=EDGE_CASE_TEXTS)
@example(texts=[*LONG_PIECES, "<|endoftext|>"])
@example(texts=[""])
def test_token_ids_match_tiktoken_and_huggingface(
    vocabulary, library, json_pair, texts
):
    encoded = vocabulary.encode(pa.array(texts))
    assert encoded.to_pylist() == [
        pack_token_ids(library.encode_ordinary(text)) for text in texts
    ]
    assert vocabulary.decode(encoded).to_pylist() == [text.encode() for text in texts]
    training_vocabulary, hf_tokenizer = json_pair
    expected = hf_tokenizer.encode_batch(texts, add_special_tokens=False)
    assert training_vocabulary.encode(pa.array(texts)).to_pylist() == [
        pack_token_ids(encoding.ids) for encoding in expected
    ]


@pytest.mark.parametrize("sizes", [{"chunk_bytes": 53, "overlap_bytes": 48}, {}])
def test_chunked_encoding_matches_whole_text_encoding(
    spark, vocabulary, library, sizes
):
    random_texts = [
        "".join(
            np.random.default_rng(n).choice(list("as'l  \n1.é漢😀\u2003"), 95 + n * n)
        )
        for n in range(30)
    ]
    rows = [row[:2] for row in EDGE_CASE_DOCUMENTS] + [
        (None, text) for text in [*LONG_PIECES, "".join(LONG_PIECES), *random_texts]
    ]
    docs = with_conflicting_columns(
        frame(spark, rows, "doc_id long, text string"),
        "token_ids",
        "decoded",
        "chunk",
        "text_key",
    )
    encoded = encode_texts(
        docs.selectExpr("*", "nvl(text, '') AS original"), vocabulary, **sizes
    )
    decoded_rows = decode_tokens(encoded, vocabulary).collect()
    assert len(decoded_rows) == len(rows)
    for row in decoded_rows:
        ids = library.encode_ordinary(row.original)
        assert (row.token_ids, row.n_tokens, row.decoded) == (
            pack_token_ids(ids),
            len(ids),
            row.original.encode(),
        )
    assert encode_texts(docs.limit(0), vocabulary, **sizes).collect() == []


def test_single_pass_decoding_matches_two_pass_decoding(odd_docs, vocabulary):
    docs = with_conflicting_columns(odd_docs, "token_ids", "decoded")
    single_pass = encode_texts(docs, vocabulary, with_decoded=True)
    two_pass = decode_tokens(encode_texts(docs, vocabulary), vocabulary)
    assert single_pass.columns == two_pass.columns and Counter(
        single_pass.collect()
    ) == Counter(two_pass.collect())


def test_token_round_trip_job_returns_expected_digests(
    spark, sample_dir, documents, library
):
    def build_expected_row(doc: dict) -> tuple:
        ids = library.encode_ordinary(doc["text"])
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (pack_token_ids(ids), doc["text"].encode())
        )
        return doc["doc_id"], len(ids), *digests

    assert sorted(jobs.token_round_trip(spark, sample_dir).collect()) == sorted(
        map(build_expected_row, documents)
    )


def test_rejects_invalid_tokenizer_overlap_and_token_id(
    vocabulary, tokenizer_dir, odd_docs
):
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.from_tokenizer_json(tokenizer_dir / "word_bpe_49k.json")
    with pytest.raises(ValueError, match="overlap"):
        encode_texts(odd_docs, vocabulary, overlap_bytes=8)
    with pytest.raises(IndexError):
        vocabulary.decode(pa.array([pack_token_ids([10**6])]))
