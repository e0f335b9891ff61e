"""Exact deduplication using an extendible hash index on shared storage (Fagin et al., 1979).

A text's key is a prefix of its SHA-256 digest, and a directory maps key prefixes to buckets. Each task writes the
buckets for one key range. Matching keys are never assumed to mean matching texts: all texts that share a key are
compared byte by byte, and hash collisions are resolved by chaining. Texts with a unique key are never shuffled.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    conv,
    count,
    dense_rank,
    lit,
    regexp_replace,
    sha2,
    shiftright,
    struct,
    substring,
    unhex,
    when,
)

from tillwright.functions.numbers import constant_array
from tillwright.llm.corpus import (
    WHITESPACE_CHARS,
    KEY_COLUMNS,
    Corpus,
    doc_id,
    flag_duplicate_keys,
    text_or_empty,
    with_dedup_flags,
)
from tillwright.llm.tables import (
    get_shuffle_partitions,
    with_join_hint,
    store,
    store_with_row_ids,
)

# The default capacity gives about this many buckets per partition, so the directory grows only with the partition count.
BUCKETS_PER_PARTITION = 4
MIN_BUCKET_CAPACITY = 16


@dataclass(frozen=True)
class HashDirectory:
    """Maps the leading ``depth`` bits of a key to a bucket. A bucket's id is the index of its first slot."""

    key_bits: int
    depth: int
    slots: list[int]

    def bucket(self, key: Column) -> Column:
        """Look up the bucket for a key."""
        return constant_array(self.slots, "bigint")[
            shiftright(key, self.key_bits - self.depth).cast("int")
        ]

    def owner(self, bucket: Column, num_partitions: int) -> Column:
        """Return the id of the partition whose key range contains the bucket."""
        return shiftright(bucket * num_partitions, self.depth).cast("int")


def normalised_text() -> Column:
    """Collapse each run of whitespace in the text to one space. The pattern skips single spaces, which need no change."""
    return regexp_replace(
        text_or_empty(),
        rf"[{WHITESPACE_CHARS}](?:[{WHITESPACE_CHARS}]+|(?<!\x20))",
        " ",
    )


def find_exact_duplicates(
    documents: DataFrame, bucket_capacity: int | None = None, key_bits: int = 60
) -> DataFrame:
    """Group documents whose texts are identical after collapsing each run of whitespace to one space.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the group's smallest id), ``group_size``, ``kept`` and
    ``digest`` (SHA-256 of the normalised text). Null and empty texts form one group. Exactly one row per group is kept,
    even if that row is duplicated. A row with a null id is kept only if its group has no non-null id.
    """
    flagged_df = _flag_duplicates(Corpus.of(documents), bucket_capacity, key_bits)
    return flagged_df.select("doc_id", "keep_id", "group_size", "kept", "digest")


def drop_exact_duplicates(
    documents: DataFrame, bucket_capacity: int | None = None, key_bits: int = 60
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as kept, with all their original columns."""
    corpus = Corpus.of(documents)
    return (
        corpus.without(
            _flag_duplicates(corpus, bucket_capacity, key_bits).filter("NOT is_keeper")
        )
        .once_each()
        .rows
    )


def grow_directory(keys: DataFrame, capacity: int, key_bits: int) -> HashDirectory:
    """Split buckets until none holds more than ``capacity`` of the distinct values in the ``key`` column.

    One aggregation counts keys by a prefix long enough for several directory doublings, and almost always for all.
    """
    depth, slots, key_count = 0, [0], keys.count()
    counted_depth, counts = 0, [key_count]
    overflowing = [0] if key_count > capacity else []
    while overflowing:
        depth, slots = depth + 1, [2 * bucket for bucket in slots for _ in range(2)]
        if depth > counted_depth:
            counted_depth = min(
                key_bits, max(depth, (key_count // capacity).bit_length()) + 1
            )
            prefix_counts = dict(
                keys.groupBy(shiftright("key", key_bits - counted_depth))
                .count()
                .collect()
            )
            counts = [
                prefix_counts.get(prefix, 0) for prefix in range(1 << counted_depth)
            ]
        child_buckets = [2 * bucket + bit for bucket in overflowing for bit in range(2)]
        for child in child_buckets:
            slots[child] = child
        shift = counted_depth - depth
        overflowing = [
            child
            for child in child_buckets
            if sum(counts[child << shift : (child + 1) << shift]) > capacity
        ]
    return HashDirectory(key_bits, depth, slots)


def _flag_duplicates(corpus: Corpus, capacity: int | None, key_bits: int) -> DataFrame:
    """Build the hash index and probe it with every row to flag duplicates."""
    if not 1 <= key_bits <= 60 or (capacity is not None and capacity < 1):
        raise ValueError("keys have 1 to 60 bits, and a bucket holds at least one")
    digest_prefix = shiftright(
        conv(substring(F.hex("digest"), 1, 15), 16, 10).cast("long"), 60 - key_bits
    )
    digests = corpus.select(
        doc_id(), unhex(sha2(normalised_text(), 256)).alias("digest")
    )
    entries = store_with_row_ids(digests.withColumn("key", digest_prefix))
    keys = store(
        entries.groupBy("key").agg(
            count("*").alias("rows"), *(F.min(name).alias(name) for name in KEY_COLUMNS)
        )
    )

    num_partitions = get_shuffle_partitions(entries.sparkSession)
    capacity = capacity or max(
        MIN_BUCKET_CAPACITY, keys.count() // (num_partitions * BUCKETS_PER_PARTITION)
    )
    directory = grow_directory(keys, capacity, key_bits)

    candidates = entries.join(
        with_join_hint(keys.filter("rows > 1").select("key")), "key", "left_semi"
    )
    candidate_keys = store(candidates.select(*KEY_COLUMNS, "key").distinct())
    texts = (
        corpus.select(text_or_empty())
        .join(with_join_hint(candidate_keys), KEY_COLUMNS)
        .withColumn("text", normalised_text())
    )
    index = _write_index(keys.filter("rows = 1"), texts, directory, num_partitions)

    matched_df = _probe_index(
        flag_duplicate_keys(entries).withColumn("bucket", directory.bucket(col("key"))),
        texts,
        index,
    )
    return with_dedup_flags(matched_df, col("keeper"))


def _write_index(
    singleton_keys: DataFrame,
    texts: DataFrame,
    directory: HashDirectory,
    num_partitions: int,
) -> DataFrame:
    """Write one index file per partition, with an entry for each distinct text in its key range.

    Duplicates are combined map-side, so even the largest group reaches its partition as one row. Texts that share a key
    are then compared byte by byte and stored only where needed to distinguish the entries of a collision chain.
    """
    group_size = count("*").alias("group_size")
    canonical_key = F.min(struct(*KEY_COLUMNS)).alias("keeper")
    singletons = singleton_keys.select(
        "key", col("rows").alias("group_size"), struct(*KEY_COLUMNS).alias("keeper")
    )
    groups = (
        texts.groupBy("key", "text")
        .agg(group_size, canonical_key)
        .unionByName(singletons, allowMissingColumns=True)
    )
    partitioned_df = (
        groups.withColumn("bucket", directory.bucket(col("key")))
        .withColumn("owner", directory.owner(col("bucket"), num_partitions))
        .repartitionById(num_partitions, "owner")
    )
    key_window = Window.partitionBy("owner", "bucket", "key")
    index = partitioned_df.withColumns(
        {
            "link": dense_rank().over(key_window.orderBy("text")),
            "links": count("*").over(key_window),
        }
    )
    return store(
        index.withColumn("text", when(col("links") > 1, col("text"))).drop("owner")
    )


def _probe_index(entries: DataFrame, texts: DataFrame, index: DataFrame) -> DataFrame:
    """Join each row to its index entry by key, comparing texts to resolve hash collisions."""
    collisions = index.filter("links > 1").select("key", "text", "link")
    if collisions.isEmpty():
        resolved_df = entries.withColumn("link", lit(1))
    else:
        chain_positions = store(
            texts.join(collisions, ["key", "text"]).select(*KEY_COLUMNS, "link")
        )
        resolved_df = entries.join(
            with_join_hint(chain_positions), KEY_COLUMNS, "left"
        ).fillna({"link": 1})
    return resolved_df.join(index.drop("text", "links"), ["bucket", "key", "link"])
