"""Tests for line-chunk deduplication against a line-by-line reference implementation."""

from itertools import product

import pytest
import xxhash

from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    edge_case_documents,
    random_text,
    split_words,
)
from tests.support import collect_sorted
from tillwright.llm import queries
from tillwright.llm.line_dedup import ChunkingConfig, remove_duplicate_chunks


def expected_spans(lines: list[str], chunking: ChunkingConfig) -> list[range]:
    hashes = [xxhash.xxh64_intdigest(line.encode(), seed=42) for line in lines]
    starts = [0]
    for last in range(len(lines) - 1):
        rolling_hash = 0
        for lag, line_hash in enumerate(
            reversed(hashes[max(0, last + 1 - chunking.window) : last + 1])
        ):
            rolling_hash ^= (line_hash << lag | line_hash >> (64 - lag)) % 2**64
        if (
            rolling_hash - 2**64 * (rolling_hash >= 2**63)
        ) % chunking.average_lines == 0:
            starts.append(last + 1)
    chunks = [*map(range, starts, [*starts[1:], len(lines)]), range(len(lines))]
    spans = [
        span
        for span in chunks
        if sum(bool(split_words(lines[i])) for i in span) >= chunking.min_lines
    ]
    non_blank_indices = [i for i, line in enumerate(lines) if split_words(line)]
    spans += [
        range(first, last + 1)
        for first, last in zip(
            non_blank_indices, non_blank_indices[chunking.min_lines - 1 :]
        )
    ]
    passage_threshold = chunking.passage_words or float("inf")
    spans += [
        range(i, i + 1)
        for i, line in enumerate(lines)
        if len(split_words(line)) > passage_threshold
    ]
    return sorted(set(spans), key=lambda span: span.start)


def brute_force_dedup(
    rows: list[tuple], chunking: ChunkingConfig = ChunkingConfig()
) -> list[tuple]:
    seen, result = set(), []
    for doc_id, text in sorted(rows):
        lines, removed = text.split("\n"), set()
        for span in expected_spans(lines, chunking):
            content = tuple(lines[span.start : span.stop])
            removed.update(span if content in seen else ())
            seen.add(content)
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        result.append((doc_id, deduped_text, len(lines), sorted(removed)))
    return result


def test_query_matches_brute_force(spark, given_dir):
    expected = brute_force_dedup(
        collect_sorted(queries.read_documents(spark, given_dir), "doc_id", "text")
    )
    assert any(row[3] for row in expected)
    assert collect_sorted(queries.deduplicated_lines(spark, given_dir)) == expected


@pytest.mark.parametrize(
    "chunking",
    [ChunkingConfig(), ChunkingConfig(window=3, average_lines=5, passage_words=None)],
)
def test_removes_duplicate_block_at_any_offset(spark, chunking):
    block = [random_text(line, 6) for line in range(80)]
    rows = [
        (offset, "\n".join([f"own {offset} {line}" for line in range(offset)] + block))
        for offset in range(1, 8)
    ]
    result = collect_sorted(remove_duplicate_chunks(documents(spark, rows), chunking))
    assert result == brute_force_dedup(rows, chunking)
    assert result[0][1] == rows[0][1]
    interior_lines = [
        line
        for span in expected_spans(block, chunking)
        if span.start >= chunking.window
        for line in span
    ]
    assert len(interior_lines) > len(block) / 2
    for offset, text, _, removed in result[1:]:
        assert text.count("own") == offset and set(removed) >= {
            line + offset for line in interior_lines
        }


@pytest.mark.parametrize("edge, separator", [("", "\n"), ("\n \n", "\n\n")])
def test_removes_all_lines_of_exact_duplicate(spark, edge, separator):
    bodies = [
        separator.join(random_text(100 * size + line, 20) for line in range(size))
        for size in range(2, 30)
    ]
    texts = [edge + body + edge for body in bodies]
    result = collect_sorted(
        remove_duplicate_chunks(documents(spark, enumerate(texts * 2)))
    )
    assert [row[1] for row in result] == texts + [""] * len(texts)
    assert all(
        removed == list(range(n_lines))
        for _, _, n_lines, removed in result[len(texts) :]
    )


@pytest.mark.parametrize("min_lines", [1, 2, 3])
def test_removes_entire_duplicate_run_of_at_least_min_lines(spark, min_lines):
    rows, expected = [], []
    for seed, (size, offset) in enumerate(product(range(1, 7), range(5))):
        shared_lines = [random_text(10 * seed + line, 18) for line in range(size)]
        for doc_id, prefix_length in ((2 * seed, 2), (2 * seed + 1, offset)):
            lines = [
                *(f"own {doc_id} {line}" for line in range(prefix_length)),
                *shared_lines,
                f"last {doc_id}",
            ]
            rows.append((doc_id, "\n".join(lines)))
        expected += [
            [],
            list(range(offset, offset + size)) if size >= min_lines else [],
        ]
    result = collect_sorted(
        remove_duplicate_chunks(
            documents(spark, rows), ChunkingConfig(min_lines=min_lines)
        )
    )
    assert [row[3] for row in result] == expected


def test_removes_duplicate_passage_but_keeps_short_and_blank_lines(spark):
    passage = random_text(0, 51)
    rows = [
        (doc_id, f"first {doc_id}\nRegards\nsecond {doc_id}\n{passage}\nlast {doc_id}")
        for doc_id in range(3)
    ]
    result = collect_sorted(
        remove_duplicate_chunks(
            documents(spark, [*rows, (3, "\n" * 30), (4, "\n" * 30)])
        )
    )
    assert [row[3] for row in result] == [[], [3], [3], [], []]


def test_keeps_passage_embedded_in_longer_line(spark):
    rows = [(1, random_text(0, 60)), (2, f"Before. {random_text(0, 60)} After.")]
    assert collect_sorted(remove_duplicate_chunks(documents(spark, rows))) == [
        (*row, 1, []) for row in rows
    ]


def test_deduplicates_within_long_document(spark):
    rows = [(1, "\n".join(f"line {i % 5000}" for i in range(100_000)))]
    assert collect_sorted(
        remove_duplicate_chunks(documents(spark, rows))
    ) == brute_force_dedup(rows)


def test_preserves_edge_case_rows(spark):
    result = remove_duplicate_chunks(edge_case_documents(spark)).collect()
    assert sorted((row[:2] for row in result), key=str) == sorted(
        ((row[0], row[1] or "") for row in EDGE_CASE_ROWS), key=str
    )
    assert {row.n_lines for row in result if not row.text} == {0}


def test_non_null_id_takes_precedence_over_null_id(spark):
    result = remove_duplicate_chunks(
        documents(spark, [(None, random_text(0, 60)), (7, random_text(0, 60))])
    )
    assert collect_sorted(result, "doc_id", "removed_lines") == [(None, [0]), (7, [])]


def test_empty_input(spark):
    assert remove_duplicate_chunks(documents(spark, [])).count() == 0
