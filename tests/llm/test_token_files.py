"""Test Huffman coding and compare token files with full-text encoding by the tokenizers library."""

import json
import zlib
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import example, given, settings, strategies
from tokenizers import Tokenizer

from tests.llm.samples import EDGE_CASE_ROWS, TRICKY_TEXTS, edge_case_documents
from tests.support import sort_rows, collect_sorted
from tillwright.errors import MissingInputError
from tillwright.llm import queries
from tillwright.llm.batches import lengths_to_offsets
from tillwright.llm.huffman import HuffmanCode, code_lengths
from tillwright.llm.token_files import read_token_files, write_token_files
from tillwright.llm.tokenization import (
    TextEncoder,
    tokenize_documents,
    get_vocabulary_size,
)
from tillwright.llm.vocabulary import read_tokenizer_file
from tillwright.session import create_local_dataframe


@pytest.fixture(scope="module")
def tokenizer_file() -> bytes:
    return read_tokenizer_file(queries.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def encoder(tokenizer_file) -> TextEncoder:
    return TextEncoder(tokenizer_file)


@pytest.fixture(scope="module")
def tokenizer(tokenizer_file) -> Tokenizer:
    reference = Tokenizer.from_buffer(tokenizer_file)
    reference.encode_special_tokens = True
    return reference


def packed_ids(tokenizer: Tokenizer, text: str | None, *suffix_ids: int) -> bytes:
    return np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, *suffix_ids],
        "<u4",
    ).tobytes()


def test_query_matches_reference_tokenizer(spark, given_dir, tokenizer):
    expected, offset = [], 0
    for doc_id, text in collect_sorted(
        queries.read_documents(spark, given_dir), "doc_id", "text"
    ):
        ids = packed_ids(tokenizer, text, 2)
        expected.append((doc_id, offset, len(ids) // 4, zlib.crc32(ids)))
        offset += len(ids) // 4
    assert collect_sorted(queries.huffman_token_files(spark, given_dir)) == expected


@settings(max_examples=1000, deadline=None)
@given(texts=strategies.lists(TRICKY_TEXTS, min_size=1, max_size=4))
@example(texts=["\n\n", "'"])
def test_cached_encoding_matches_full_text_encoding(encoder, tokenizer, texts):
    assert encoder.encode(pa.array(texts)).to_pylist() == [
        packed_ids(tokenizer, text) for text in texts
    ]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    word_bpe_file = read_tokenizer_file("word_bpe_49k.json")
    texts = ["It's a  Test.\nMore", ""]
    expected = [
        packed_ids(Tokenizer.from_buffer(word_bpe_file), text) for text in texts
    ]
    assert TextEncoder(word_bpe_file).encode(pa.array(texts)).to_pylist() == expected


@settings(deadline=None)
@given(
    counts=strategies.lists(strategies.integers(1, 500), min_size=1, max_size=6),
    limit=strategies.integers(3, 4),
)
def test_code_lengths_are_optimal_within_length_limit(counts, limit):
    lengths = code_lengths(np.array([0, *counts]), limit).tolist()
    candidates = product(range(1, limit + 1), repeat=len(counts))
    feasible = [
        candidate for candidate in candidates if sum(0.5**n for n in candidate) <= 1
    ]
    assert lengths[0] == 0 and tuple(lengths[1:]) in feasible
    assert np.dot(lengths[1:], counts) == (np.array(feasible) @ counts).min()


@settings(max_examples=300, deadline=None)
@given(
    strategies.lists(strategies.lists(strategies.integers(0, 29)), min_size=1),
    strategies.integers(1, 9),
)
def test_huffman_encoding_round_trips(sequences, block_size):
    code = HuffmanCode(code_lengths(2 ** np.arange(30), 14), block_size)
    ids = np.array(sum(sequences, []), np.uint32)
    offsets = lengths_to_offsets([len(seq) for seq in sequences])
    assert code.decode(*code.encode(ids, offsets), offsets).tolist() == ids.tolist()


def test_codes_are_canonical_and_blocks_decode_independently():
    code = HuffmanCode(np.array([2, 1, 3, 3], np.uint8), block_ids=2)
    data, offsets, checkpoints = code.encode(np.array([0, 1, 2, 3]), np.array([0, 4]))
    assert data[: offsets[1]].tolist() == [
        0b10_0_110_11,
        0b1_0000000,
    ] and checkpoints.tolist() == [0, 3]
    assert code.decode_blocks(data, checkpoints[1:]).tolist() == [[2, 3]]


def test_stores_all_edge_case_rows_in_order(spark, tmp_path, tokenizer_file, tokenizer):
    tokenized_df = tokenize_documents(
        edge_case_documents(spark), tokenizer_file, end_id=2
    )
    tokenized_df = tokenized_df.selectExpr("*", "1 AS shard", "2 AS row")
    write_token_files(
        tokenized_df,
        str(tmp_path),
        get_vocabulary_size(tokenizer_file),
        max_code_bits=10,
        shards=5,
    )
    rows = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    expected_order = sorted(
        (row[0] for row in EDGE_CASE_ROWS), key=lambda doc_id: (doc_id is None, doc_id)
    )
    assert (
        [row.doc_id for row in rows]
        == expected_order
        == pq.read_table(tmp_path / "shards")["doc_id"].to_pylist()
    )
    assert [row.start for row in rows] == list(
        accumulate((len(row.token_ids) // 4 for row in rows[:-1]), initial=0)
    )
    expected = [(row[0], packed_ids(tokenizer, row[1], 2)) for row in EDGE_CASE_ROWS]
    assert sort_rows((row.doc_id, row.token_ids) for row in rows) == sort_rows(expected)
    assert max(json.loads((tmp_path / "code.json").read_text())["code_lengths"]) == 10


@pytest.mark.parametrize("rows", [[], [(1, None), (2, b"")], [(1, bytes(400))]])
def test_files_with_at_most_one_distinct_token_round_trip(spark, tmp_path, rows):
    write_token_files(
        create_local_dataframe(spark, rows, "doc_id long, token_ids binary"),
        str(tmp_path),
        10,
    )
    assert collect_sorted(read_token_files(spark, str(tmp_path))) == [
        (doc_id, 0, ids or b"") for doc_id, ids in rows
    ]


def test_reading_incomplete_files_raises(spark, tmp_path):
    with pytest.raises(MissingInputError):
        read_token_files(spark, str(tmp_path))
