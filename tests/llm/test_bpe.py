"""Tests for chunked BPE encoding and decoding, using tiktoken on unchunked text as the reference."""

import sys
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from pyspark.sql.functions import col, lit

from tests.llm.samples import (
    EDGE_CASE_ROWS,
    TRICKY_TEXTS,
    documents,
    edge_case_documents,
    random_text,
)
from tests.support import sort_rows, collect_sorted
from tillwright.llm import queries
from tillwright.llm.bpe import Chunker, decode_documents, encode_documents
from tillwright.llm.vocabulary import (
    SPLIT_PATTERN,
    PieceCache,
    Vocabulary,
    compile_split_pattern,
)


@pytest.fixture(scope="module")
def pattern():
    return compile_split_pattern(SPLIT_PATTERN)


def packed_ids(encoder, text: str | None) -> bytes:
    return np.array(encoder.encode_ordinary(text or ""), "<u4").tobytes()


def test_query_matches_tiktoken(spark, given_dir, whole_text_encoder):
    expected = []
    for doc_id, text in collect_sorted(
        queries.read_documents(spark, given_dir), "doc_id", "text"
    ):
        ids = packed_ids(whole_text_encoder, text)
        expected.append(
            (
                doc_id,
                len(ids) // 4,
                sha256(ids).hexdigest(),
                sha256(text.encode()).hexdigest(),
            )
        )
    assert collect_sorted(queries.bpe_round_trip(spark, given_dir)) == expected


@settings(max_examples=2000, deadline=None)
@given(
    text=TRICKY_TEXTS,
    size=strategies.integers(1, 12),
    overlap=strategies.integers(0, 12),
)
def test_stitched_chunks_match_unchunked_split(pattern, text, size, overlap):
    chunker = Chunker(pattern, size, min(overlap, size))
    runs = chunker.stitch(
        [(chunk, chunker.piece_lengths(chunk)) for chunk in chunker.cut(text)]
    )
    assert [piece for run in runs for piece in run] == pattern.findall(text)


def test_unicode_splitting_matches_tiktoken(pattern, rank_file, whole_text_encoder):
    code_points = [*range(0xD800), *range(0xE000, 0x34000), sys.maxunicode]
    text = "".join(f"{chr(code_point)}'s" for code_point in code_points)
    ids = Vocabulary(rank_file).encode_pieces(pa.array(pattern.findall(text)))
    assert b"".join(ids.to_pylist()) == packed_ids(whole_text_encoder, text)


@pytest.mark.parametrize(("chunk_size", "overlap"), [(32_768, 256), (16, 6)])
def test_edge_case_rows_round_trip(
    spark, rank_file, whole_text_encoder, chunk_size, overlap
):
    decoded_df = decode_documents(
        encode_documents(edge_case_documents(spark), rank_file, chunk_size, overlap),
        rank_file,
    )
    expected = [
        (row[0], packed_ids(whole_text_encoder, row[1]), (row[1] or "").encode())
        for row in EDGE_CASE_ROWS
    ]
    assert collect_sorted(decoded_df) == sort_rows(expected)
    single_pass_df = encode_documents(
        edge_case_documents(spark), rank_file, chunk_size, overlap, decode=True
    )
    assert collect_sorted(single_pass_df) == sort_rows(expected)


def test_invalid_utf8_is_replaced(spark, rank_file):
    # The text is deliberately invalid UTF-8.
    invalid_df = spark.range(1).select(
        col("id").alias("doc_id"), lit(b"ab\xffcd").cast("string").alias("text")
    )
    assert (
        decode_documents(encode_documents(invalid_df, rank_file), rank_file)
        .first()
        .decoded
        == "ab�cd".encode()
    )


def test_null_token_ids_decode_to_empty_bytes(spark, rank_file):
    df = spark.range(1).select(
        lit("old").alias("decoded"), lit(None).cast("binary").alias("token_ids")
    )
    assert collect_sorted(decode_documents(df, rank_file)) == [(None, b"")]


def test_full_cache_returns_same_token_ids(pattern, rank_file, whole_text_encoder):
    cache = PieceCache(Vocabulary(rank_file).encode_pieces, capacity=500)
    for seed in range(5):
        pieces = pa.array(pattern.findall(random_text(seed, 200)), pa.binary())
        ids = cache.encode(pieces, np.array([0, len(pieces)]))
        assert ids.to_pylist() == [
            packed_ids(whole_text_encoder, random_text(seed, 200))
        ]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_input_or_null_text_produces_no_tokens(spark, rows):
    assert collect_sorted(
        queries.round_trip_documents(documents(spark, rows)), "n_tokens"
    ) == [(0,)] * len(rows)
