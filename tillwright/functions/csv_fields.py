"""Strict parsing and validation of CSV lines and fields.

Spark's built-in casts trim whitespace and accept values such as ``+1``, ``1e3`` or a date without a time. In an export
these indicate corrupt data, so these expressions validate the format before casting.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_size,
    col,
    concat,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    replace,
    split,
    substring_index,
    transform,
    when,
)
from pyspark.sql.types import (
    DecimalType,
    IntegralType,
    StringType,
    StructField,
    TimestampNTZType,
)

from tillwright.functions.dates import (
    DAY_PATTERN,
    parse_date_prefix,
    parse_timestamp_ntz,
)
from tillwright.schemas import DATE_COLUMN

# Strings that represent a missing value in the exports.
NULL_TOKENS = ("", "NA", "N/A", "NULL", "None", "NaN")

# Possessive quantifiers prevent backtracking, which keeps matching linear and avoids stack overflows on long fields.
_UNCLOSED_FIELD = r'"(?:[^"]++|"")*+'
_FIELD = rf'{_UNCLOSED_FIELD}"|(?!")[^,]*+'
_FIELD_WITHOUT_BARE_QUOTES = rf'{_UNCLOSED_FIELD}"|[^",]*+'

_INTEGER = r"-?[0-9]++"
_FRACTION = r"(?:\.[0-9]++)?"
_TIME = rf"{DAY_PATTERN} (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


@dataclass(frozen=True)
class Dialect:
    """Value parsing options for a CSV export. The defaults accept only the strict formats.

    ``null_tokens`` are read as null in every column, quoted or not; ``value_null_tokens`` only in non-string columns.
    Date and time formats are Spark datetime patterns, which are tried in order and replace the ISO formats.
    ``whole_decimals`` reads 30.0 as the integer 30, and ``whole_seconds`` rejects fractional seconds.
    """

    null_tokens: Sequence[str] = ()
    date_formats: Sequence[str] = ()
    time_formats: Sequence[str] = ()
    whole_decimals: bool = False
    whole_seconds: bool = False
    value_null_tokens: Sequence[str] = NULL_TOKENS

    def present(self, field: StructField) -> Column:
        """Return the field's raw text, with null tokens replaced by null."""
        text = col(field.name)
        tokens = {
            *self.null_tokens,
            *(() if isinstance(field.dataType, StringType) else self.value_null_tokens),
        }
        # Unlike IN, array_contains compiles to a loop, keeping generated code for wide rows small enough to JIT-compile.
        return (
            when(~array_contains(lit(sorted(tokens)), text), text) if tokens else text
        )

    def converts(self, field: StructField) -> bool:
        """Return whether the field requires conversion and can therefore fail to parse."""
        return not isinstance(field.dataType, StringType) or (
            field.name == DATE_COLUMN and bool(self.date_formats)
        )

    def converted(self, field: StructField) -> Column:
        """Cast a field that requires conversion to its type (dates to yyyy-MM-dd); null if malformed or out of range."""
        text, dtype = col(field.name), field.dataType
        match dtype:
            case StringType():
                return parse_date_prefix(text, self.date_formats).cast("string")
            case IntegralType() if self.whole_decimals:
                return substring_index(
                    _null_unless_matches(text, rf"{_INTEGER}(?:\.0++)?"), ".", 1
                ).try_cast(dtype)
            case IntegralType():
                return _null_unless_matches(text, _INTEGER).try_cast(dtype)
            case DecimalType():
                return _null_unless_matches(text, _INTEGER + _FRACTION).try_cast(dtype)
            case TimestampNTZType() if self.time_formats:
                return parse_timestamp_ntz(text, self.time_formats)
            case TimestampNTZType():
                return _null_unless_matches(
                    text, _TIME if self.whole_seconds else _TIME + _FRACTION
                ).try_cast(dtype)
        raise TypeError(f"CSV fields cannot be read as {dtype.simpleString()}")


def split_fields(line: Column) -> Column:
    """Split a line and unquote its fields; null if the quoting is malformed. Only quoted fields may contain quotes."""
    return when(~line.contains('"'), split(line, ",")).otherwise(
        transform(_extract_raw_fields(line, _FIELD_WITHOUT_BARE_QUOTES), _unquote)
    )


def parse_record(record: Column) -> Column:
    """Split like ``split_fields``, but treat quotes in unquoted fields as literals and empty unquoted fields as null."""
    raw_fields = when(~record.contains('"'), split(record, ",")).otherwise(
        _extract_raw_fields(record, _FIELD)
    )
    values = transform(raw_fields, lambda field: when(field != "", _unquote(field)))
    # Spark interprets the lambda for each field, so records with no quotes or empty fields take a fast path.
    is_plain = ~record.contains('"') & ~concat(lit(","), record, lit(",")).contains(
        ",,"
    )
    return when(is_plain, split(record, ",")).otherwise(values)


def complete_record_field_count(text: Column) -> Column:
    """Return the field count, or null if the text is not a complete record."""
    return array_size(_extract_raw_fields(text, _FIELD))


def partial_record_field_count(text: Column) -> Column:
    """Return the field count if the text ends in an unclosed quoted field, otherwise null."""
    has_unclosed_quote = text.rlike(rf"\A(?:(?:{_FIELD}),)*+{_UNCLOSED_FIELD}\z")
    return when(
        has_unclosed_quote, regexp_count(concat(text, lit('",')), lit(f"(?:{_FIELD}),"))
    )


def _extract_raw_fields(text: Column, field: str) -> Column:
    is_well_formed = text.rlike(rf"\A(?:{field})(?:,(?:{field}))*+\z")
    return when(
        is_well_formed,
        regexp_extract_all(concat(text, lit(",")), lit(f"({field}),"), 1),
    )


def _unquote(field: Column) -> Column:
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def _null_unless_matches(text: Column, pattern: str) -> Column:
    return when(text.rlike(rf"\A{pattern}\z"), text)
