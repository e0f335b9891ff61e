"""Test Kneser-Ney scores against a reference implementation and the quality classifier against held-out labels."""

import math
from collections import Counter, defaultdict
from itertools import groupby

import pytest

from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    edge_case_documents,
    random_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, sort_rows, collect_sorted
from tillwright.llm import queries
from tillwright.llm.corpus import Corpus, valid_utf8_text
from tillwright.llm.kneser_ney import train_kneser_ney
from tillwright.llm.quality import QualitySettings, classify_quality, drop_low_quality


def extract_ngrams(text: str | None, order: int) -> list[tuple]:
    runs = (enumerate(run) for _, run in groupby(split_words(text)))
    tokens = (
        ["<s>"] * (order - 1)
        + [(word, max(repeat, 1)) for run in runs for repeat, word in run]
        + ["</s>"]
    )
    return [tuple(tokens[end - order : end]) for end in range(order, len(tokens) + 1)]


class ReferenceKneserNey:
    def __init__(self, texts: list[str], order: int):
        self.order = order
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(
            ngram for text in texts for ngram in extract_ngrams(text, order)
        )
        for length in range(order, 0, -1):
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            self.discounts[length] = self.estimate(Counter(counts.values()))
            counts = Counter(ngram[1:] for ngram in counts)
        self.sums = {
            context: (
                sum(token_counts.values()),
                sum(
                    self.discounts[len(context) + 1][min(n, 3)]
                    for n in token_counts.values()
                ),
            )
            for context, token_counts in self.followers.items()
        }

    @staticmethod
    def estimate(n: Counter) -> list[float]:
        if all(n[count] for count in (1, 2, 3, 4)):
            discounts = [
                k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                for k in (1, 2, 3)
            ]
            if min(discounts) > 0:
                return [0, *discounts]
        return [0, 0.5, 1, 1.5]

    def probability(self, ngram: tuple) -> float:
        lower_order_prob = (
            self.probability(ngram[1:])
            if len(ngram) > 1
            else 1 / (len(self.followers[()]) + 1)
        )
        if ngram[:-1] not in self.sums:
            return lower_order_prob
        count, (total, discount_mass) = (
            self.followers[ngram[:-1]].get(ngram[-1], 0),
            self.sums[ngram[:-1]],
        )
        return (
            count
            - self.discounts[len(ngram)][min(count, 3)]
            + discount_mass * lower_order_prob
        ) / total

    def score(self, text: str | None) -> tuple[int, float]:
        ngrams = extract_ngrams(text, self.order)
        return len(ngrams), sum(math.log10(self.probability(ngram)) for ngram in ngrams)


@pytest.mark.parametrize("order", [1, 3, 4])
def test_scores_match_reference_implementation(spark, given_dir, order):
    rows = collect_sorted(queries.read_documents(spark, given_dir), "doc_id", "text")[
        :300
    ] + [row[:2] for row in EDGE_CASE_ROWS]
    reference = ReferenceKneserNey([text for _, text in rows[:150]], order)
    model = train_kneser_ney(documents(spark, rows[:150]), order)
    scores_df = model.score(Corpus.of(documents(spark, rows)).select(valid_utf8_text()))
    assert_same_rows(
        collect_sorted(scores_df, "n_tokens", "log10_probability"),
        [reference.score(text) for _, text in set(rows)],
    )


def test_classifier_separates_low_and_high_quality_on_held_out_labels(spark, given_dir):
    trusted_df = queries.read_trusted_ids(spark, given_dir).filter("doc_id % 3 != 0")
    predictions_df = classify_quality(
        queries.read_documents(spark, given_dir), trusted_df
    )
    held_out_df = spark.read.parquet(f"{given_dir}/labels.parquet").join(
        trusted_df, "doc_id", "left_anti"
    )
    confusion_matrix = Counter(
        collect_sorted(predictions_df.join(held_out_df, "doc_id"), "quality", "kept")
    )
    assert confusion_matrix[1, True] >= 0.98 * (
        confusion_matrix[1, True] + confusion_matrix[1, False]
    )
    assert confusion_matrix[0, False] >= 0.8 * (
        confusion_matrix[0, False] + confusion_matrix[0, True]
    )


def test_threshold_quantile_is_computed_per_language(spark):
    rows = [
        (doc_id, random_text(doc_id % (5 if doc_id % 2 else 999), 30), "ab"[doc_id % 2])
        for doc_id in range(120)
    ]
    df = documents(spark, [*rows, (500, "never seen before", "c")])
    predictions_df = classify_quality(
        df, df.filter("lang != 'c'"), QualitySettings(2, None, quantile=0.5, margin=1)
    )
    for language in "ab":
        held_out = collect_sorted(
            predictions_df.filter(f"lang = '{language}' AND xxhash64(doc_id) >= 0"),
            "perplexity",
            "threshold",
        )
        median, threshold = held_out[(len(held_out) - 1) // 2]
        assert median <= threshold <= 1.003 * median
    assert collect_sorted(predictions_df.filter("lang = 'c'"), "threshold", "kept") == [
        (None, True)
    ]


def test_margin_decreases_with_held_out_document_count(spark):
    languages = ["rare"] * 12 + ["middling"] * 400 + ["common"] * 3000
    rows = [
        (doc_id, random_text(doc_id, 8), language)
        for doc_id, language in enumerate(languages)
    ]
    df = documents(spark, rows + [(-i, "", "rare") for i in range(1, 1000)])
    predictions = (
        classify_quality(df, df)
        .filter("xxhash64(doc_id) >= 0 AND perplexity IS NOT NULL")
        .collect()
    )
    for language, min_margin, max_margin in (
        ("rare", 1.9, 2.01),
        ("middling", 1.2, 1.6),
        ("common", 1, 1.01),
    ):
        held_out = sorted(
            (row.perplexity, row.threshold)
            for row in predictions
            if row.lang == language
        )
        quantile, threshold = held_out[math.ceil(0.995 * len(held_out)) - 1]
        assert min_margin <= threshold / quantile <= max_margin


def test_classifies_every_edge_case_row(spark):
    normal_rows = [
        (100 + i, random_text(100 + i, 50), (None, "en")[i % 2], "web")
        for i in range(20)
    ]
    df = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS + normal_rows))
    predictions = classify_quality(df, df).collect()
    expected = [
        (row[0], row[2], len(split_words(row[1])) + 1)
        for row in EDGE_CASE_ROWS + normal_rows
    ]
    assert sort_rows(row[:3] for row in predictions) == sort_rows(expected)
    assert all(
        (row.perplexity, row.kept) == (None, False)
        for row in predictions
        if row.n_tokens == 1
    )
    assert all(row.threshold for row in predictions if row.lang is None)
    filtered_df = drop_low_quality(df, df)
    assert filtered_df.dtypes == df.dtypes and collect_sorted(
        filtered_df, "doc_id"
    ) == sort_rows(row[:1] for row in predictions if row.kept)


def test_keeps_all_documents_with_words_when_trusted_set_is_empty(spark):
    empty_df = documents(spark, [])
    assert drop_low_quality(edge_case_documents(spark), empty_df).count() == sum(
        bool(split_words(row[1])) for row in EDGE_CASE_ROWS
    )
    assert classify_quality(empty_df, empty_df).count() == 0
