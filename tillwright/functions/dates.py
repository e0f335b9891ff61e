"""Date parsing and calendar fields, independent of the session's time zone and locale."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    dayofmonth,
    expr,
    get,
    left,
    lit,
    month,
    regexp_extract,
    substring_index,
    try_to_timestamp,
    unix_micros,
    weekday,
    when,
    year,
)

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

# Matches a yyyy-MM-dd date. Excludes year 0000, which Spark accepts but is not a valid calendar year.
DAY_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def parse_date_prefix(text: Column | str, formats: Sequence[str] = ()) -> Column:
    """Parse the date at the start of the text, ignoring the rest. Return null if there is no valid date.

    Expects yyyy-MM-dd unless ``formats`` are given. A variable-width date, such as d/M/yyyy, must be followed by a
    space or the end of the text.
    """
    if not formats:
        return regexp_extract(text, f"^{DAY_PATTERN}", 0).try_cast("date")

    def extract_prefix(fmt: str) -> Column:
        if fmt.count("d") == fmt.count("M") == 2:
            return left(text, lit(len(fmt)))
        return substring_index(text, " ", fmt.count(" ") + 1)

    return coalesce(
        *(parse_timestamp_ntz(extract_prefix(fmt), [fmt]) for fmt in formats)
    ).cast("date")


def parse_timestamp_ntz(text: Column, formats: Sequence[str]) -> Column:
    """Parse a timestamp with the first matching format. Return null if none matches or the year is outside 1-9999."""
    # Spark's only non-throwing parser returns an instant, so parse as UTC and add the elapsed time to the NTZ epoch.
    instant = coalesce(
        *(try_to_timestamp(concat(text, lit(" Z")), lit(f"{fmt} X")) for fmt in formats)
    )
    timestamp = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + unix_micros(
        instant
    ) * expr("INTERVAL '0.000001' SECOND")
    return when(year(timestamp).between(1, 9999), timestamp)


def calendar_parts(date_col: Column | str) -> dict[str, Column]:
    """Return day of month, month, year and English weekday name expressions for ``withColumns``."""
    return {
        "day": dayofmonth(date_col),
        "month": month(date_col),
        "year": year(date_col),
        "weekday": get(lit(list(WEEKDAYS)), weekday(date_col)),
    }
