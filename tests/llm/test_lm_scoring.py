"""Tests for the attention model: per-token reference scores, finite-difference gradients and held-out scoring."""

import math
import zlib
from collections import Counter
from dataclasses import replace
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    edge_case_documents,
    split_words,
)
from tests.support import assert_same_rows, collect_sorted
from tillwright.llm import attention, queries
from tillwright.llm.attention import Architecture, ForwardPass
from tillwright.llm.batches import lengths_to_offsets
from tillwright.llm.lm_scoring import (
    AttentionModel,
    score_documents,
    train_attention_model,
)
from tillwright.llm.output_classes import OutputClasses, symbols_by_frequency
from tillwright.llm.vocabulary import narrowest_id_type
from tillwright.session import create_local_dataframe

ARCHITECTURE = Architecture(symbols=9, width=4, classes=3, window=7, stride=4)
END = 11


@pytest.fixture
def model() -> AttentionModel:
    rng = np.random.default_rng(0)
    counts = rng.integers(0, 50, END + 1)
    output = OutputClasses.fit(
        symbols_by_frequency(counts, 9), counts, rng.integers(0, 5, (9, 9)) ** 3.0, 3
    )
    return AttentionModel(
        ARCHITECTURE,
        END,
        SimpleNamespace(value=output),
        rng.normal(size=108).astype(np.float32),
    )


def softmax(logits: np.ndarray) -> np.ndarray:
    return np.exp(logits) / np.exp(logits).sum()


def reference_score(model: AttentionModel, ids: np.ndarray) -> float:
    output = model.output.value
    matrices = ARCHITECTURE.matrices(model.weights.astype(float))
    total = 0.0
    symbols = output.symbol_of[[END] * ARCHITECTURE.window + ids.tolist()]
    for position, token in enumerate(ids):
        offset = position % ARCHITECTURE.stride
        end = ARCHITECTURE.window + position
        context = symbols[
            end - 1 - (ARCHITECTURE.window - ARCHITECTURE.stride) - offset : end
        ]
        target = symbols[end]
        embedded = matrices["embedding"][context]
        attn_weights = softmax(
            embedded[-1] @ matrices["affinity"] @ embedded.T
            + matrices["place_bias"][offset, : len(embedded)]
        )
        hidden = np.maximum(
            embedded[-1] + attn_weights @ embedded @ matrices["value"], 0
        )
        class_probs = softmax(
            hidden @ matrices["output"] + output.class_logits[context[-1]]
        )
        in_class_log_prob = (
            output.symbol_given_class[context[-1], target]
            + output.id_given_symbol[token]
        )
        total += math.log10(
            class_probs[output.class_of[target]] * math.exp(in_class_log_prob)
        )
    return total


def expected_unigram_rows(rows: list[tuple]) -> list[tuple]:
    held_out = [
        row[0] is not None and zlib.crc32(str(row[0]).encode()) % 5 == 1 for row in rows
    ]
    texts = [[*split_words(row[1], lower=True), None] for row in rows]
    counts = Counter(
        token
        for text, is_held_out in zip(texts, held_out, strict=True)
        if not is_held_out
        for token in text
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    scores = [
        sum(math.log10((counts[token] + 0.5) / smoothed_total) for token in text)
        for text in texts
    ]
    n_train_tokens = counts.total()
    return [
        (
            row[0],
            is_held_out,
            len(text),
            sum(token in counts for token in text),
            n_train_tokens,
            score,
        )
        for row, is_held_out, text, score in zip(
            rows, held_out, texts, scores, strict=True
        )
    ]


def test_windowed_scores_match_causal_per_token_reference(model, monkeypatch):
    monkeypatch.setattr(attention, "fast_exp", np.exp)
    texts = [
        np.random.default_rng(length).integers(0, END + 1, length)
        for length in (1, 0, 4, 5, 23, 2000)
    ]
    scores = model.log10_probabilities(
        np.concatenate(texts), lengths_to_offsets([len(text) for text in texts])
    )
    assert scores == pytest.approx(
        [reference_score(model, text) for text in texts], rel=1e-5
    )


def test_next_token_probabilities_sum_to_one(model):
    prefix = [3, 1, 4, 1, 5, 9]
    texts = [prefix] + [[*prefix, token] for token in range(END + 1)]
    scores = model.log10_probabilities(
        np.concatenate(texts), lengths_to_offsets([len(text) for text in texts])
    )
    assert (10 ** (scores[1:] - scores[0])).sum() == pytest.approx(1, abs=1e-4)


def test_gradient_matches_finite_differences(model, monkeypatch):
    monkeypatch.setattr(attention, "fast_exp", np.exp)
    rng = np.random.default_rng(1)
    weights = model.weights.astype(float)
    inputs = rng.integers(0, 9, (5, 7))
    classes = rng.integers(0, 3, 20)
    logits = rng.normal(size=(20, 3))
    sample_weights = rng.random(20)

    def loss(params: np.ndarray) -> float:
        return -sample_weights @ np.log(
            ForwardPass(ARCHITECTURE, params, inputs, logits).probabilities(classes)
        )

    expected = [
        (loss(weights + step) - loss(weights - step)) / 2e-6
        for step in 1e-6 * np.eye(len(weights))
    ]
    gradient = ForwardPass(ARCHITECTURE, weights, inputs, logits).gradient(
        classes, sample_weights
    )
    assert gradient == pytest.approx(expected, abs=1e-5)


def test_fast_exp_approximates_scaled_exp():
    values = np.linspace(-30, 30, 1001, dtype=np.float32)
    assert attention.fast_exp(values.copy()) == pytest.approx(
        1.031 * np.exp(values), rel=0.031
    )


def test_attention_learns_dependencies_beyond_previous_token(spark):
    # Each synthetic text repeats three random ids, so a token equals the one three positions earlier.
    texts = [
        np.append(np.tile(np.random.default_rng(seed).integers(0, 4, 3), 50), 4)
        for seed in range(12_000)
    ]
    rows = [
        (i % 5 == 0, text.astype(narrowest_id_type(4)).tobytes())
        for i, text in enumerate(texts)
    ]
    encoded_df = create_local_dataframe(
        spark, rows, "held_out boolean, token_ids binary"
    ).coalesce(2)
    architecture = Architecture(symbols=5, classes=5)
    trained_model = train_attention_model(
        encoded_df.filter("NOT held_out"), 4, architecture
    )
    models = trained_model, replace(
        trained_model, weights=architecture.initial_weights(0)
    )
    trained_score, initial_score = (
        model.score(encoded_df.filter("held_out")).agg(F.sum("score")).first()[0]
        for model in models
    )
    assert trained_score > 0.5 * initial_score


def test_query_scores_all_documents(spark, given_dir):
    rows = queries.attention_scores(spark, given_dir).collect()
    texts = collect_sorted(queries.read_documents(spark, given_dir), "doc_id", "text")
    assert_same_rows([row[:6] for row in rows], expected_unigram_rows(texts))
    assert all(-math.inf < row.score < 0 for row in rows)
    held_out_rows = [row for row in rows if row.held_out]
    assert sum(row.score for row in held_out_rows) > 1.2 * sum(
        row.base_score for row in held_out_rows
    )


def test_scores_all_edge_case_rows(spark, rank_file):
    rows = score_documents(
        edge_case_documents(spark), rank_file, expr("crc32(string(doc_id)) % 5 = 1")
    ).collect()
    assert_same_rows([row[:6] for row in rows], expected_unigram_rows(EDGE_CASE_ROWS))
    assert all(-math.inf < row.score < 0 for row in rows)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_subword_distribution_is_uniform_without_training_data(spark, rank_file, rows):
    scores = collect_sorted(
        score_documents(documents(spark, rows), rank_file, lit(True)),
        "train_tokens",
        "score",
    )
    assert scores == [(0, pytest.approx(-math.log10(50_257), abs=0.03))] * len(rows)
