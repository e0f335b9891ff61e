"""Mix sources to target weights using weighted fair queueing (Demers, Keshav and Shenker, 1989).

Each source is a queue of shuffled documents, repeated for every allowed epoch. A document's virtual finish time is its
source's cumulative word count divided by the source's target. When sorted by finish time, every prefix of the stream
contains the sources in their target proportions, so the stream can simply be truncated at the budget.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillwright.functions.numbers import constant_array
from tillwright.llm.corpus import KEY_COLUMNS, Corpus, doc_id, text_or_empty, word_count
from tillwright.llm.tables import with_join_hint, store, store_with_row_ids
from tillwright.operators.ordering import number_rows, add_running_total


@dataclass(frozen=True)
class MixPlan:
    """A data mixing plan. ``schedule`` has one row per use of a document; ``position`` is its end offset in words."""

    corpus: Corpus
    sizes: DataFrame
    schedule: DataFrame

    def usage(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, the source's ``target`` and words ``taken`` per input row."""
        usage_counts = self.schedule.groupBy("row").agg(count("*").alias("uses"))
        sampled_words = coalesce(col("uses"), lit(0)) * col("size")
        with_usage = self.sizes.join(usage_counts, "row", "left")
        return with_usage.select(
            "doc_id", "size", "source_size", "target", sampled_words.alias("taken")
        )

    def documents(self) -> DataFrame:
        """Return the sampled input rows with all their columns, in schedule order and repeated once per use."""
        sampled = self.corpus.packed().join(
            with_join_hint(self.schedule.select(*KEY_COLUMNS, "position")), KEY_COLUMNS
        )
        return sampled.orderBy("position").select("document.*")


def assign_round_robin_weights(
    documents: DataFrame, weights: Sequence[float]
) -> DataFrame:
    """Assign ``weights`` to the sources round-robin in code point order, with the null source last."""
    sources = store(documents.select(col("source").cast("string")).distinct())
    ranked = number_rows(sources, [isnull("source"), "source"], "rank", start=0).rows
    weight = constant_array([float(weight) for weight in weights], "double")[
        (col("rank") % len(weights)).cast("int")
    ]
    return ranked.select("source", weight.alias("weight"))


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    budget_ratio: float,
    max_epochs: int = 1,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``budget_ratio`` times the corpus word count, allocated by a table of ``source`` and ``weight``.

    No document is used more than ``max_epochs`` times. A source's shortfall is redistributed to the others by weight,
    and the budget shrinks only if all sources are exhausted. Null is treated as a regular source. Sources without a
    positive weight and documents without words are excluded. Duplicate rows and rows with null ids are queued like any
    others. The order depends on the seed and the rows, not on their partitioning.
    """
    if budget_ratio < 0 or max_epochs < 1:
        raise ValueError(
            "the budget cannot be negative, and at least one epoch is needed"
        )
    corpus = Corpus.of(documents, "source")
    doc_sizes = store_with_row_ids(
        corpus.select(
            doc_id(), _null_safe_source_key(), word_count(text_or_empty()).alias("size")
        )
    )
    weight = greatest(F.max("weight").cast("double"), lit(0.0)).alias("weight")
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = store(
        source_sizes.join(
            weights.groupBy(_null_safe_source_key()).agg(weight), "source", "left"
        ).fillna({"weight": 0.0})
    )

    capacity = col("source_size") * max_epochs
    n_words, total_capacity = sources.agg(
        F.sum("source_size"), F.sum(when(col("weight") > 0, capacity))
    ).first()
    budget = min(budget_ratio * (n_words or 0), total_capacity or 0)
    targets = sources.withColumn("target", _allocate_budget(sources, capacity, budget))
    queue_sizes = targets.withColumn(
        "queued", when(col("target") > 0, capacity).otherwise(0)
    )
    queues = store(
        add_running_total(queue_sizes, ["source"], "queued", "queue_end").rows
    )

    sizes = doc_sizes.join(with_join_hint(queues), "source")
    return MixPlan(
        corpus.once_each(),
        sizes,
        _build_schedule(
            sizes.filter("size > 0 AND target > 0"), budget, max_epochs, seed
        ),
    )


def _null_safe_source_key() -> Column:
    """Wrap the source name in a struct to make it a null-safe join key."""
    return struct(col("source").cast("string").alias("name")).alias("source")


def _allocate_budget(sources: DataFrame, capacity: Column, budget: float) -> Column:
    """Allocate by water-filling: raise the words per unit weight until unexhausted sources cover the remaining budget."""
    words_per_weight = 0.0
    while True:
        is_exhausted = col("weight") * words_per_weight >= capacity
        agg_exprs = F.sum(when(is_exhausted, capacity)), F.sum(
            when(~is_exhausted, col("weight"))
        )
        allocated_words, active_weight = sources.agg(*agg_exprs).first()
        next_words_per_weight = (
            (budget - (allocated_words or 0)) / active_weight
            if active_weight
            else words_per_weight
        )
        if next_words_per_weight <= words_per_weight:
            return least(col("weight") * words_per_weight, capacity.cast("double"))
        words_per_weight = next_words_per_weight


def _build_schedule(
    sizes: DataFrame, budget: float, epochs: int, seed: int
) -> DataFrame:
    """Build the schedule using two range sorts with running totals: by source queue, then globally by finish time."""
    with_epochs = sizes.withColumn("epoch", explode(sequence(lit(1), lit(epochs))))
    shuffled = with_epochs.select(
        *KEY_COLUMNS,
        "row",
        "size",
        "target",
        "epoch",
        (col("queue_end") - col("queued")).alias("queue_start"),
        xxhash64(lit(seed), "epoch", *KEY_COLUMNS).alias("draw"),
    )
    with_totals = add_running_total(
        shuffled, ["queue_start", "epoch", "draw", *KEY_COLUMNS, "row"], "size", "sent"
    ).rows
    finish_time = (col("sent") - col("queue_start")) / col("target")
    with_finish_times = with_totals.select(
        *KEY_COLUMNS, "row", "size", "sent", finish_time.alias("finish")
    )
    schedule = add_running_total(
        with_finish_times, ["finish", "sent"], "size", "position"
    ).rows
    return store(
        schedule.filter(col("position") <= budget).select(
            *KEY_COLUMNS, "row", "position"
        )
    )
