"""An interpolated modified Kneser-Ney word model (Chen and Goodman, 1998), trained and applied with joins.

With p(w | h) = (c(hw) - D) / c(h) + gamma(h) * p(w | shorter h), the logarithm telescopes into one term per observed
context, log gamma(h), and one per observed n-gram, log(p(w | h) / (gamma(h) * p(w | shorter h))). A text's log
probability is therefore a sum over its n-grams, each of which can be looked up independently on its shard.

Words are represented by 64-bit hashes. In the count tables, w0 is the predicted word, w1 the preceding word, and so on.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, log10, shiftleft, shiftrightunsigned, when

from tillwright.llm.batches import map_batches, slices
from tillwright.llm.corpus import KEY_COLUMNS
from tillwright.llm.sharded_lookup import sum_weights
from tillwright.llm.tables import TableWriter, store, temporary_tables
from tillwright.llm.words import Words, mix64
from tillwright.operators.joins import union_all

START, END = mix64(np.array([1, 2], np.uint64))

# An n-gram's feature hash XORs its word hashes, each rotated by this many more bits than the following word's.
HASH_ROTATION_BITS = 11
MAX_ORDER = 6

# A short-context model does not penalize long runs of the same word. Starting at this repeat count, each consecutive
# repeat is therefore mapped to a distinct token, which rarely occurs in the trusted training text.
PLAIN_REPEATS = 2

# Discounts for counts of 1, 2 and 3+, used when there are too few n-grams to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# Shuffling the rare n-grams of all texts in one pass would use about as much disk as the texts do in Parquet.
SCORING_PASSES = 2


@dataclass(frozen=True)
class KneserNeyModel:
    """Materialized weights for all observed n-grams and contexts, plus the unknown-word unigram log10 probability."""

    order: int
    terms: DataFrame
    unknown_log10: float

    def score(self, texts: DataFrame) -> DataFrame:
        """Return ``n_tokens`` (words plus one end token) and ``log10_probability`` for each document key."""
        totals = sum_weights(
            texts,
            self.terms,
            partial(_extract_ngram_features, order=self.order),
            SCORING_PASSES,
        )
        log_prob = col("total") + col("n_tokens") * self.unknown_log10
        return totals.select(
            *KEY_COLUMNS, "n_tokens", log_prob.alias("log10_probability")
        )


def train_kneser_ney(texts: DataFrame, order: int) -> KneserNeyModel:
    """Train on a non-null ``text`` column. Case and punctuation are preserved because they are quality signals."""
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be between 1 and {MAX_ORDER}")
    with temporary_tables(texts.sparkSession) as store_temp:
        counts = _count(texts, order, store_temp)
        discount = _discount(counts[1])
        vocab_size, total, total_discount = (
            counts[1].agg(F.count("*"), F.sum("count"), F.sum(discount)).first()
        )
        oov_prob = total_discount / total / (vocab_size + 1) if vocab_size else 1.0
        probs = counts[1].withColumns(
            {"shared": lit(oov_prob), "own": (col("count") - discount) / (total or 1)}
        )
        terms = []
        for n in range(2, order + 1):
            word_cols, discount = _word_columns(n), _discount(counts[n])
            gamma = (F.sum(discount) / F.sum("count")).alias("gamma")
            contexts = store_temp(
                counts[n]
                .groupBy(*word_cols[1:])
                .agg(F.sum("count").alias("total"), gamma)
            )
            terms.append(
                store(
                    _with_backoffs(
                        _compute_gains(probs, word_cols[:-1]), contexts, word_cols[1:]
                    )
                )
            )
            probs = _interpolate_probabilities(
                counts[n], discount, contexts, probs, word_cols
            )
            probs = store_temp(probs) if n < order else probs
        terms.append(store(_compute_gains(probs, _word_columns(order))))
    return KneserNeyModel(order, union_all(terms), math.log10(oov_prob))


def _word_columns(n: int) -> list[str]:
    return [f"w{lag}" for lag in range(n)]


def _count(
    texts: DataFrame, order: int, store_temp: TableWriter
) -> dict[int, DataFrame]:
    """Count n-grams by order. ``count`` is ``frequency`` at the highest order, and the continuation count otherwise."""
    word_cols = _word_columns(order)

    def extract_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            tokens, _ = _padded_tokens(batch["text"], order)
            target_idx = np.flatnonzero(tokens != START)
            yield pa.record_batch(
                {
                    name: tokens[target_idx - lag].view(np.int64)
                    for lag, name in enumerate(word_cols)
                }
            )

    ngrams = map_batches(
        texts.select("text"),
        extract_ngrams,
        ", ".join(f"{name} long" for name in word_cols),
    )
    counts = {
        order: store_temp(ngrams.groupBy(*word_cols).count()).withColumn(
            "frequency", col("count")
        )
    }
    for n in range(order - 1, 0, -1):
        agg_exprs = F.count("*").alias("count"), F.sum("frequency").alias("frequency")
        counts[n] = store_temp(counts[n + 1].groupBy(*word_cols[:n]).agg(*agg_exprs))
    return counts


def _discount(counts: DataFrame) -> Column:
    """Return the discount for each row's count, estimated from the number of n-grams with counts 1 to 4."""
    histogram = dict(
        counts.filter("count <= 4")
        .groupBy(col("count").alias("times"))
        .count()
        .collect()
    )
    discounts = FALLBACK_DISCOUNTS
    if len(histogram) == 4:
        scale = histogram[1] / (histogram[1] + 2 * histogram[2])
        estimates = [
            count - (count + 1) * scale * histogram[count + 1] / histogram[count]
            for count in (1, 2, 3)
        ]
        discounts = estimates if min(estimates) > 0 else discounts
    return (
        when(col("count") == 1, discounts[0])
        .when(col("count") == 2, discounts[1])
        .otherwise(discounts[2])
    )


def _interpolate_probabilities(
    counts: DataFrame,
    discount: Column,
    contexts: DataFrame,
    lower_order: DataFrame,
    word_cols: Sequence[str],
) -> DataFrame:
    """Compute each n-gram's probability as a discounted term (``own``) and a backoff term (``shared``)."""
    lower_order_probs = lower_order.select(
        *word_cols[:-1], (col("own") + col("shared")).alias("shorter")
    )
    discounted_prob = (col("count") - discount) / col("total")
    backoff_prob = col("gamma") * col("shorter")
    joined = counts.join(contexts, word_cols[1:]).join(
        lower_order_probs, word_cols[:-1]
    )
    return joined.select(
        *word_cols,
        "frequency",
        discounted_prob.alias("own"),
        backoff_prob.alias("shared"),
    )


def _with_backoffs(
    gains: DataFrame, contexts: DataFrame, word_cols: Sequence[str]
) -> DataFrame:
    """Sum each n-gram's gain and its backoff weight as a context into a single term."""
    backoffs = contexts.select(
        _hash_ngram(word_cols),
        log10("gamma").alias("weight"),
        lit(0).alias("frequency"),
    )
    return (
        gains.union(backoffs)
        .groupBy("feature")
        .agg(*(F.sum(name).alias(name) for name in ("weight", "frequency")))
    )


def _compute_gains(probs: DataFrame, word_cols: Sequence[str]) -> DataFrame:
    """Compute the log10 ratio of each n-gram's interpolated probability to its backoff term."""
    return probs.select(
        _hash_ngram(word_cols),
        log10(1 + col("own") / col("shared")).alias("weight"),
        "frequency",
    )


def _hash_ngram(word_cols: Sequence[str]) -> Column:
    shifts = ((name, HASH_ROTATION_BITS * lag) for lag, name in enumerate(word_cols))
    rotated = (
        shiftleft(name, shift).bitwiseOR(shiftrightunsigned(name, 64 - shift))
        for name, shift in shifts
    )
    return reduce(lambda acc, x: acc.bitwiseXOR(x), rotated).alias("feature")


def _padded_tokens(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return tokens and document offsets, padding each text with ``order`` start tokens and one end token."""
    words = Words.of(texts, lower=False)
    hashes = words.hashes()
    positions = np.arange(words.bounds[-1])
    is_run_start = np.ones(len(hashes) + 1, bool)
    is_run_start[1:-1] = hashes[1:] != hashes[:-1]
    is_run_start[words.bounds] = True
    repeat_counts = positions - np.maximum.accumulate(positions * is_run_start[:-1])
    rehash_idx = np.flatnonzero(repeat_counts >= PLAIN_REPEATS)
    hashes[rehash_idx] = mix64(
        hashes[rehash_idx] + repeat_counts[rehash_idx].view(np.uint64)
    )

    padding = np.arange(len(words.bounds)) * (order + 1)
    offsets = words.bounds + padding
    tokens = np.full(offsets[-1], START)
    tokens[positions + np.repeat(padding[:-1] + order, np.diff(words.bounds))] = hashes
    tokens[offsets[1:] - 1] = END
    return tokens, offsets


def _extract_ngram_features(
    texts: pa.Array, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash the n-grams of every order ending at each token and at the last start token (the first word's context)."""
    tokens, offsets = _padded_tokens(texts, order)
    is_word = tokens != START
    end_idx = np.flatnonzero(is_word | np.roll(is_word, -1))
    features = np.empty((len(end_idx), order), np.uint64)
    features[:, 0] = tokens[end_idx]
    for lag in range(1, order):
        lagged_tokens = tokens[end_idx - lag]
        shift = HASH_ROTATION_BITS * lag
        features[:, lag] = features[:, lag - 1] ^ (
            lagged_tokens << shift | lagged_tokens >> (64 - shift)
        )
    return (
        np.diff(offsets) - order,
        features.ravel().view(np.int64),
        np.searchsorted(end_idx, offsets) * order,
    )
