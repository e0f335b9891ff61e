"""Unigram baseline for language models: the probability of a text from word frequencies alone."""

import math
from collections.abc import Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, log10

from tillwright.llm.batches import SLICE_BYTES, map_batches, slices
from tillwright.llm.corpus import KEY_COLUMNS
from tillwright.llm.sharded_lookup import sum_weights
from tillwright.llm.tables import store
from tillwright.llm.words import Words

# Additive smoothing, applied to every known token and to a single out-of-vocabulary token.
PSEUDO_COUNT = 0.5
END = 0

# Number of slices a task pre-aggregates before emitting partial counts to the shuffle.
SLICES_PER_COUNT = 48


def compute_unigram_scores(train_df: DataFrame, texts: DataFrame) -> DataFrame:
    """Score keyed texts using token counts from ``train_df``. Tokens are hashed lowercase words plus one end token.

    Returns ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens`` and ``base_score`` (the log10
    probability) for each key.
    """

    def count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = (
            _tokens(batch["text"])[1]
            for batch in slices(batches, "text", SLICE_BYTES // 4)
        )
        for chunk in batched(tokens, SLICES_PER_COUNT):
            yield pa.record_batch(
                list(np.unique_counts(np.concatenate(chunk))),
                names=["feature", "frequency"],
            )

    partial_counts_df = map_batches(
        train_df.select("text"), count_tokens, "feature long, frequency long"
    )
    counts_df = store(
        partial_counts_df.groupBy("feature").agg(F.sum("frequency").alias("frequency"))
    )
    vocabulary_size, total_tokens = counts_df.agg(
        count("*"), coalesce(F.sum("frequency"), lit(0))
    ).first()
    oov_log_prob = math.log10(
        PSEUDO_COUNT / (total_tokens + PSEUDO_COUNT * (vocabulary_size + 1))
    )
    weights_df = counts_df.withColumn(
        "weight", log10(1 + col("frequency") / PSEUDO_COUNT)
    )
    return sum_weights(texts, weights_df, _tokens).select(
        *KEY_COLUMNS,
        "n_tokens",
        col("found").alias("n_known"),
        lit(total_tokens).cast("long").alias("train_tokens"),
        (col("total") + col("n_tokens") * oov_log_prob).alias("base_score"),
    )


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    words = Words.of(texts, lower=True)
    offsets = words.bounds + np.arange(len(words.bounds))
    return (
        np.diff(offsets),
        np.insert(words.hashes().view(np.int64), words.bounds[1:], END),
        offsets,
    )
