"""Validate the warehouse's column types, primary keys and foreign keys, which Parquet does not enforce."""

from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, when
from pyspark.sql.types import FractionalType, IntegralType, StructField

from tillwright.functions.money import MONEY_LIMIT
from tillwright.operators.joins import union_all
from tillwright.schemas import (
    FOREIGN_KEYS,
    PRIMARY_KEYS,
    MAX_TEXT_LENGTHS,
    WAREHOUSE_SCHEMAS,
)
from tillwright.sources.scratch import materialize

_STACKED_KEY = ["key_column", "key_value"]


@dataclass(frozen=True)
class ValidationRule:
    """A validation rule for one column. ``broken`` is the SQL predicate for a violation; null counts as passing."""

    column: str
    name: str
    broken: str


BAD_DATE = ValidationRule("order_date", "bad_date", "order_day IS NULL")
REVENUE_OVERFLOW = ValidationRule(
    "revenue", "overflow", f"abs(revenue) >= {MONEY_LIMIT}"
)


def length_rules(columns: Iterable[str]) -> list[ValidationRule]:
    """Return a maximum-length rule for each of the columns that has a limit."""
    return [
        ValidationRule(name, "too_long", f"length({name}) > {MAX_TEXT_LENGTHS[name]}")
        for name in columns
        if name in MAX_TEXT_LENGTHS
    ]


def violates_any(rules: Sequence[ValidationRule]) -> Column:
    """Return whether the row violates at least one rule; never null."""
    return expr(f"({' OR '.join(rule.broken for rule in rules) or 'false'}) IS TRUE")


def rejection_reason(rules: Sequence[ValidationRule]) -> Column:
    """Return the rules the row violates, e.g. 'too_long:gender,overflow:revenue', or null if there are none."""
    reasons = ", ".join(
        f"if({rule.broken}, '{rule.name}:{rule.column}', NULL)" for rule in rules
    )
    return when(violates_any(rules), expr(f"concat_ws(',', {reasons})"))


def find_type_violations(
    df: DataFrame, id_column: str, rules: Sequence[ValidationRule]
) -> DataFrame:
    """Return one row per violation: the row id, ``column_name``, ``rule`` and, for over-length text, ``char_count``."""

    def build_check_sql(rule: ValidationRule) -> str:
        length = f"length({rule.column})" if rule.name == "too_long" else "int(NULL)"
        fields = f"'{rule.column}' AS column_name, '{rule.name}' AS rule, {length} AS char_count"
        return f"struct({fields}, {rule.broken} AS broken)"

    checks_sql = f"inline(array({', '.join(map(build_check_sql, rules))}))"
    return (
        df.filter(violates_any(rules))
        .selectExpr(id_column, checks_sql)
        .filter("broken")
        .drop("broken")
    )


def find_key_violations(df: DataFrame, key: str) -> DataFrame:
    """Return null and duplicate keys with their ``row_count`` and number of distinct rows (``version_count``)."""
    versions = df.groupBy(*df.columns).agg(count("*").alias("copies"))
    counts = versions.groupBy(key).agg(
        F.sum("copies").alias("row_count"), count("*").alias("version_count")
    )
    return counts.filter((col("row_count") > 1) | col(key).isNull())


def find_unknown_keys(
    fact: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Return distinct non-null foreign keys missing from their dimension, as ``key_column`` and ``key_value``.

    ``dimensions`` maps each key column to its dimension table. All keys are checked in one pass, and each task
    deduplicates its keys before the shuffle.
    """
    dimension_keys = union_all(
        _unpivot_keys(dimension, [key]) for key, dimension in dimensions.items()
    )
    return (
        _unpivot_keys(fact, dimensions)
        .distinct()
        .join(dimension_keys, _STACKED_KEY, "left_anti")
    )


def find_orphan_rows(
    fact: DataFrame, id_column: str, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row per fact row and foreign key reported by ``find_unknown_keys``.

    The unknown keys are materialized so Spark knows their size. If they are few, the fact table is filtered without a
    shuffle.
    """
    unknown_keys = materialize(find_unknown_keys(fact, dimensions))
    fact_keys = _unpivot_keys(fact, dimensions, id_column)
    return fact_keys.join(unknown_keys, _STACKED_KEY, "left_semi").select(
        id_column, *_STACKED_KEY
    )


def find_mistyped_columns(tables: Mapping[str, DataFrame]) -> list[str]:
    """List missing key columns and columns with incompatible types across the six warehouse tables."""
    mistyped = []
    for table, schema in WAREHOUSE_SCHEMAS.items():
        actual_types = {field.name: field.dataType for field in tables[table].schema}
        keys = {PRIMARY_KEYS[table], *(FOREIGN_KEYS if table == "fact_sales" else ())}
        for field in schema:
            if field.name in {*keys, *actual_types} and not isinstance(
                actual_types.get(field.name), _compatible_types(field)
            ):
                mistyped.append(f"{table}.{field.name}")
    return mistyped


def count_constraint_violations(tables: Mapping[str, DataFrame]) -> dict[str, int]:
    """Count constraint violations across the six warehouse tables.

    'table.text_length' counts rows with over-length text, 'table.primary_key' counts distinct duplicate or null keys,
    and 'fact_sales.<foreign key>' counts distinct unknown keys. The sales fact table is scanned twice.
    """
    names, count_dfs = [], []
    for table, key in PRIMARY_KEYS.items():
        names += [f"{table}.text_length", f"{table}.primary_key"]
        too_long_count = count_if(
            violates_any(length_rules(tables[table].columns))
        ).alias("too_long")
        key_counts = (
            tables[table].groupBy(key).agg(too_long_count, count("*").alias("copies"))
        )
        totals = key_counts.selectExpr(
            "sum(too_long) AS too_long",
            f"count_if(copies > 1 OR {key} IS NULL) AS repeated",
        )
        count_dfs.append(
            totals.selectExpr(
                f"stack(2, '{names[-2]}', too_long, '{names[-1]}', repeated) AS (name, count)"
            )
        )
    names += [f"fact_sales.{key}" for key in FOREIGN_KEYS]
    unknown_keys = find_unknown_keys(
        tables["fact_sales"],
        {key: tables[dimension] for key, dimension in FOREIGN_KEYS.items()},
    )
    count_dfs.append(
        unknown_keys.groupBy(expr("'fact_sales.' || key_column AS name")).count()
    )
    violation_counts = dict(union_all(count_dfs).collect())
    return {name: violation_counts.get(name) or 0 for name in names}


def _unpivot_keys(
    df: DataFrame, keys: Collection[str], *passthrough_columns: str
) -> DataFrame:
    stack_args = ", ".join(f"'{key}', string({key})" for key in keys)
    unpivoted = df.selectExpr(
        *passthrough_columns,
        f"stack({len(keys)}, {stack_args}) AS ({', '.join(_STACKED_KEY)})",
    )
    return unpivoted.filter("key_value IS NOT NULL")


def _compatible_types(field: StructField) -> tuple[type, ...]:
    if field.name in FOREIGN_KEYS:
        return type(field.dataType), IntegralType
    numeric_types = tuple(
        base
        for base in (IntegralType, FractionalType)
        if isinstance(field.dataType, base)
    )
    return numeric_types or (type(field.dataType),)
