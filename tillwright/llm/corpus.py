"""Document keys for joining results computed on narrow tables back to the full documents."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    make_valid_utf8,
    min_by,
    pmod,
    regexp_count,
    struct,
    to_json,
    when,
    xxhash64,
)

from tillwright.llm.tables import with_join_hint, store

# Non-null composite key that identifies a document. It sorts by doc_id, with null ids last.
KEY_COLUMNS = ["doc_key", "variant"]
MAX_ID = 2**63 - 1

# Ids are hashed into this many buckets, and only the list of buckets containing a duplicate id is collected.
ID_CLASSES = 4096

# Word separators, for use inside a regex character class: space, and tab through carriage return.
WHITESPACE_CHARS = r"\x20\x09-\x0D"


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def valid_utf8_text() -> Column:
    """Return the ``text`` column with invalid UTF-8 replaced, so that it is safe to decode."""
    return make_valid_utf8(text_or_empty()).alias("text")


def word_count(text: Column) -> Column:
    """Count the whitespace-separated words in a text."""
    return regexp_count(text, lit(f"[^{WHITESPACE_CHARS}]+")).cast("long")


@dataclass(frozen=True)
class Corpus:
    """Documents whose ids may be null or duplicated, with a deterministic key derived only from row values.

    ``variant`` is a content hash where the id is ambiguous. Otherwise it is zero, which adds almost no shuffle cost.
    Rows with the same id and content share a key and are treated as duplicates of one document.
    """

    rows: DataFrame
    ambiguous: Column
    variant: Column

    @classmethod
    def of(cls, documents: DataFrame, *content_columns: str) -> "Corpus":
        """Build a corpus, scanning for duplicate ids. ``content_columns`` distinguish rows in addition to the text."""
        id_bucket = pmod(xxhash64(doc_id()), lit(ID_CLASSES))
        duplicate_buckets = (
            documents.groupBy(doc_id())
            .count()
            .filter("count > 1")
            .select(id_bucket)
            .distinct()
        )
        is_ambiguous = doc_id().isNull() | id_bucket.isin(
            [row[0] for row in duplicate_buckets.collect()]
        )
        variant = when(
            is_ambiguous, xxhash64(doc_id(), text_or_empty(), *content_columns)
        ).otherwise(0)
        return cls(documents, is_ambiguous, variant)

    def select(self, *columns: Column | str) -> DataFrame:
        """Select the key columns followed by the given columns."""
        key_columns = coalesce(doc_id(), lit(MAX_ID)).alias(
            "doc_key"
        ), self.variant.alias("variant")
        return self.rows.select(*key_columns, *columns)

    def packed(self) -> DataFrame:
        """Select the key columns and the full row, nested in a ``document`` struct to avoid column name collisions."""
        return self.select(struct("*").alias("document"))

    def without(self, keys_to_drop: DataFrame) -> "Corpus":
        """Return the corpus excluding the documents with the given keys."""
        filtered_df = self.packed().join(
            with_join_hint(store(keys_to_drop.select(*KEY_COLUMNS).distinct())),
            KEY_COLUMNS,
            "left_anti",
        )
        return replace(self, rows=filtered_df.select("document.*"))

    def once_each(self) -> "Corpus":
        """Deduplicate the corpus by key. Only rows with ambiguous ids are shuffled."""
        ambiguous_df = replace(self, rows=self.rows.filter(self.ambiguous)).packed()
        deduped_df = ambiguous_df.groupBy(*KEY_COLUMNS).agg(
            min_by("document", xxhash64(to_json("document"))).alias("document")
        )
        return replace(
            self,
            rows=self.rows.filter(~self.ambiguous).union(
                deduped_df.select("document.*")
            ),
        )


def flag_duplicate_keys(df: DataFrame) -> DataFrame:
    """Add ``is_repeat`` to a materialised table of keys and row ids. It is true for all but the first row per key."""
    key_counts = df.groupBy(*KEY_COLUMNS).agg(
        F.min("row").alias("first_row"), count("*").alias("rows")
    )
    duplicate_keys = store(key_counts.filter("rows > 1").drop("rows"))
    is_repeat = coalesce(col("row") != col("first_row"), lit(False))
    return df.join(with_join_hint(duplicate_keys), KEY_COLUMNS, "left").select(
        *df.columns, is_repeat.alias("is_repeat")
    )


def with_dedup_flags(df: DataFrame, canonical_key: Column) -> DataFrame:
    """Add ``keep_id``, ``is_keeper`` and ``kept``, given the smallest key in each row's group as ``canonical_key``.

    ``is_keeper`` is true for every row with that key, and ``kept`` only for the one not flagged ``is_repeat``.
    """
    is_canonical = (col("doc_key") == canonical_key["doc_key"]) & (
        col("variant") == canonical_key["variant"]
    )
    keep_id = when(col("doc_key") == canonical_key["doc_key"], col("doc_id")).otherwise(
        canonical_key["doc_key"]
    )
    return df.withColumns(
        {
            "keep_id": keep_id,
            "is_keeper": is_canonical,
            "kept": is_canonical & ~col("is_repeat"),
        }
    )
