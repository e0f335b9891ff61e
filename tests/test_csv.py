"""Test the CSV export readers. The malformed files used here are synthetic."""

import csv
import random
from datetime import datetime
from decimal import Decimal

import pandas as pd
import pytest

from tests.odd_tables import EXPORT_FILES, generate_edge_case_tables
from tests.support import assert_same_rows, dict_to_row, collect_sorted, write_csv
from tillwright.errors import MissingInputError
from tillwright.functions.csv_fields import Dialect
from tillwright.operators.csv_lines import audit_files
from tillwright.plans.exports import csv_file_audit
from tillwright.schemas import (
    NUMBERED_SALES_EXPORT_SCHEMA,
    PAYMENTS_SCHEMA,
    SALES_EXPORT_SCHEMA,
)
from tillwright.sources.csv_exports import (
    read_export_with_quarantine,
    read_export,
    read_lines,
    read_sales_export,
)
from tillwright.sources.snapshots import Snapshot


@pytest.fixture
def damaged(tmp_path) -> str:
    export_dir = tmp_path / "damaged exports"
    export_dir.mkdir()
    for name, lines in EXPORT_FILES.items():
        (export_dir / name).write_text("".join(f"{line}\n" for line in lines))
    return str(export_dir)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize(
    ("table", "layout"),
    [
        ("sales_raw", NUMBERED_SALES_EXPORT_SCHEMA),
        ("transactions_raw", PAYMENTS_SCHEMA),
    ],
)
def test_edge_case_values_round_trip_across_files_with_different_headers(
    spark, tmp_path, table, layout, line_end
):
    rows = generate_edge_case_tables()[table]
    write_csv(tmp_path / "export" / "a [1] 50%.csv", layout.names, rows[::2], line_end)
    export_dir = write_csv(
        tmp_path / "export" / "b.csv",
        ["spare", *reversed(layout.names)],
        rows[1::2],
        line_end,
    )
    expected = ([*dict_to_row(layout, row), None, None] for row in rows)
    assert_same_rows(read_export(spark, export_dir, layout).collect(), expected)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_preserves_control_characters_in_files_without_multiline_records(
    spark, tmp_path, line_end
):
    cities = ["lone\rreturn", "\r", "nul\0", "\t", "\u2028", "\ufeff", "#", '""']
    for i, city in enumerate(cities):
        write_csv(
            tmp_path / f"{i}.csv", ["city", "age"], [{"city": city, "age": i}], line_end
        )
    assert collect_sorted(
        read_sales_export(spark, str(tmp_path)), "age", "city"
    ) == list(enumerate(cities))


def test_invalid_records_have_rejection_reason_and_missing_columns_are_null(
    spark, tmp_path
):
    (tmp_path / "sales.csv").write_text(
        "﻿city,quantity\nNA,NA\nOslo,two\nRome\nBern,1,2\n"
    )
    df = read_sales_export(spark, str(tmp_path / "sales.csv")).orderBy("line_no")
    assert [
        tuple(row) for row in df.select("city", "quantity", "brand", "reason").collect()
    ] == [
        ("NA", None, None, None),
        ("Oslo", None, None, "bad_value:quantity"),
        ("Rome", None, None, "field_count"),
        ("Bern", 1, None, "field_count"),
    ]
    assert (
        read_sales_export(spark, str(tmp_path), Dialect(["NA"]))
        .where("city IS NULL")
        .count()
        == 1
    )


def test_derived_line_numbers_follow_file_order_across_splits(
    spark, tmp_path, settings
):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    for name, ids in (("a", range(50)), ("b", range(50, 900)), ("c", range(900, 1000))):
        rows = (
            {"transaction_id": n, "city": "two\nlines" if name == "c" else "x"}
            for n in ids
        )
        write_csv(tmp_path / f"{name}.csv", ["transaction_id", "city"], rows)
    actual = collect_sorted(
        read_sales_export(spark, str(tmp_path)), "line_no", "transaction_id"
    )
    assert [transaction_id for _, transaction_id in actual] == list(
        range(1000)
    ) and len(dict(actual)) == 1000


def test_reads_multiline_records_across_splits(spark, tmp_path, settings):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "300",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    cities = [
        "plain",
        'a\n"b"\n\nc',
        "\n",
        "",
        None,
        "1,looks like a record\n" * 40,
        "cr\r",
    ] * 4
    rows = [{"transaction_id": i, "city": city} for i, city in enumerate(cities)]
    write_csv(tmp_path / "a.csv", ["transaction_id", "city"], rows[:20])
    write_csv(tmp_path / "b.csv", ["transaction_id", "city"], rows[20:])
    actual = collect_sorted(
        read_sales_export(spark, str(tmp_path)), "line_no", "city", "reason"
    )
    assert [row[1:] for row in actual] == [(city, None) for city in cities]


def test_correctly_quoted_text_round_trips(spark, tmp_path, settings):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "3000",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    rng = random.Random(0)
    rows = [
        tuple("".join(rng.choices('a,"\n', k=rng.randint(1, 4))) for _ in range(2))
        for _ in range(2000)
    ]
    with (tmp_path / "a.csv").open("w", newline="") as file:
        csv.writer(file, lineterminator="\n").writerows([("city", "brand"), *rows])
    actual = collect_sorted(
        read_sales_export(spark, str(tmp_path)), "line_no", "city", "brand"
    )
    assert [row[1:] for row in actual] == rows


@pytest.mark.parametrize(
    ("line_end", "split_bytes"), [("\n", "128m"), ("\n", "300"), ("\r\n", "300")]
)
def test_bare_quote_is_literal_and_unclosed_quote_invalidates_one_line(
    spark, tmp_path, settings, line_end, split_bytes
):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": split_bytes,
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    raw_names = {
        5: '27" monitor',
        10: '"cut of',
        20: '"a, b"',
        30: 'size 27"',
        50: '"two\nlines"',
        99: '"cut',
    }
    lines = [
        "age,product_name,quantity",
        *(f"{i},{raw_names.get(i, 'lamp')},1" for i in range(100)),
    ]
    (tmp_path / "a.csv").write_text(line_end.join(lines), newline="")
    df = read_sales_export(spark, str(tmp_path))
    valid_rows = [
        (i, raw_names.get(i, "lamp")) for i in range(100) if i not in (10, 99)
    ]
    expected = [
        (i, name[1:-1] if name.startswith('"') else name) for i, name in valid_rows
    ]
    assert collect_sorted(df.where("reason IS NULL"), "age", "product_name") == expected
    rejected_rows = collect_sorted(
        df.where("reason IS NOT NULL"), "line_text", "reason"
    )
    assert rejected_rows == [
        (lines[11], "malformed_quoting"),
        (lines[100], "malformed_quoting"),
    ]


def test_reads_pandas_export_with_matching_dialect(spark, tmp_path):
    timestamps = pd.to_datetime(["2025-03-09 02:30", None])
    pandas_df = pd.DataFrame(
        {
            "transaction_id": [7, None],
            "customer_id": ["C1", None],
            "transaction_time": timestamps,
        }
    )
    pandas_df.to_csv(tmp_path / "a.csv", na_rep="NA", date_format="%Y-%m-%dT%H:%M:%S")
    (tmp_path / "b.csv").write_text("transaction_id\n9223372036854775807.0\n30.5\n")
    dialect = Dialect(
        ["NA"], time_formats=["yyyy-MM-dd'T'HH:mm:ss"], whole_decimals=True
    )
    assert collect_sorted(
        read_export(spark, str(tmp_path), PAYMENTS_SCHEMA, dialect),
        *pandas_df.columns,
        "reason",
    ) == [
        (None, None, None, None),
        (None, None, None, "bad_value:transaction_id"),
        (7, "C1", datetime(2025, 3, 9, 2, 30), None),
        (2**63 - 1, None, None, None),
    ]
    strict_rows = collect_sorted(
        read_export(spark, str(tmp_path / "a.csv"), PAYMENTS_SCHEMA),
        "customer_id",
        "reason",
    )
    assert strict_rows == [
        ("C1", "bad_value:transaction_id,bad_value:transaction_time"),
        ("NA", None),
    ]


def test_parses_dates_with_first_matching_format(spark, tmp_path):
    expected_dates = {
        "2025/01/02T08:00": "2025-01-02",
        "3.4.2025 x": "2025-04-03",
        "2025/02/30": None,
        "0000/01/01": None,
    }
    write_csv(
        tmp_path / "a.csv",
        ["order_date"],
        [{"order_date": text} for text in expected_dates],
    )
    df = read_sales_export(
        spark, str(tmp_path), Dialect(date_formats=["yyyy/MM/dd", "d.M.yyyy"])
    )
    assert [
        order_date for _, order_date in collect_sorted(df, "line_no", "order_date")
    ] == list(expected_dates.values())


@pytest.mark.parametrize("name", ["absent", ""])
def test_missing_or_empty_export_directory_raises_unless_missing_ok(
    spark, tmp_path, name
):
    with pytest.raises(MissingInputError):
        read_sales_export(spark, str(tmp_path / name))
    assert read_sales_export(spark, str(tmp_path / name), missing_ok=True).isEmpty()


def test_keeps_valid_sales_lines_and_quarantines_malformed_lines(
    spark, damaged, tmp_path, settings
):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "128",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    sales_df = read_export_with_quarantine(
        spark,
        damaged,
        SALES_EXPORT_SCHEMA,
        str(tmp_path / "quarantine"),
        name_prefix="sales_",
    )
    assert_same_rows(
        sales_df.select(
            "file_name", "quantity", "price", "customer_name", "transaction_id", "city"
        ).collect(),
        [
            *[("sales_1.csv", 1, Decimal("2.01"), 'Lee, "Al"', 1, None)] * 2,
            ("sales_1.csv", 0, Decimal("-2.01"), "back\\", None, None),
            ("sales_1.csv", 7, Decimal("99999999.99"), " padded ", 2**63 - 1, None),
            ("sales_1.csv", None, None, '"', None, None),
            *[("sales_2.csv", None, None, None, None, "city")] * 2,
            ("sales_2.csv", None, None, None, None, "Oslo"),
            ("sales_5 [copy].csv", None, None, None, None, None),
        ],
    )
    rejected_df = Snapshot.open(spark, str(tmp_path / "quarantine")).read(
        "rejected_lines"
    )
    assert dict(
        rejected_df.where("file_name = 'sales_1.csv'")
        .groupBy("reason")
        .count()
        .collect()
    ) == {
        "field_count": 3,
        "malformed_quoting": 3,
        "bad_value:transaction_id,bad_value:price,bad_value:quantity": 1,
        "bad_value:price": 3,
        "bad_value:quantity": 2,
    }
    assert collect_sorted(
        rejected_df.where("file_name = 'sales_3.csv'"), "line_text"
    ) == [('"quantity,price',), ("1,2",)]


def test_parses_payment_timestamps_strictly_without_timezone_shift(
    spark, damaged, tmp_path
):
    payments_df = read_export_with_quarantine(
        spark,
        damaged,
        PAYMENTS_SCHEMA,
        str(tmp_path / "quarantine"),
        name_prefix="transactions_",
    )
    assert collect_sorted(payments_df, "is_fraud", "amount", "transaction_time") == [
        (-32768, Decimal("0.00"), None),
        (1, Decimal("12.00"), datetime(2025, 3, 9, 2, 30)),
    ]


def test_supports_custom_null_tokens_and_very_long_fields(spark, tmp_path):
    long_text = '"a,' * 100_000
    export_dir = write_csv(
        tmp_path / "in" / "sales.csv",
        ["city"],
        [{"city": text} for text in ("-", "NA", long_text)],
    )
    sales_df = read_export_with_quarantine(
        spark,
        export_dir,
        SALES_EXPORT_SCHEMA,
        str(tmp_path / "quarantine"),
        null_tokens=["-"],
    )
    assert collect_sorted(sales_df, "city") == [(None,), (long_text,), ("NA",)]


def test_read_with_quarantine_raises_on_missing_directory_unless_missing_ok(
    spark, tmp_path
):
    args = (
        spark,
        str(tmp_path / "absent"),
        PAYMENTS_SCHEMA,
        str(tmp_path / "quarantine"),
    )
    with pytest.raises(MissingInputError):
        read_export_with_quarantine(*args)
    assert read_export_with_quarantine(*args, missing_ok=True).isEmpty()


def test_directory_audit_matches_export_lines_table_audit(spark, damaged, odd_dir):
    audit_rows = collect_sorted(audit_files(read_lines(spark, damaged)))
    assert audit_rows == collect_sorted(csv_file_audit(spark, odd_dir))
    assert audit_rows[-1] == (
        "transactions_1.csv",
        "customer_id,payment_method,transaction_id",
        "Amount",
        7,
        0,
        0,
        0,
    )
    assert audit_rows[1][2:] == ("spare", 17, 1, 6, 1)
