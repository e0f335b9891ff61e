"""Small test tables sampled from pools of edge-case values. All data, including the malformed CSV, is synthetic."""

import random
from datetime import date, datetime

from tillwright import schemas

_EDGE_CASE_NAMES = [
    "Ann",
    "ann",
    "Ann ",
    "",
    "NA",
    'say "hi", ok',
    "two\nlines",
    "cr\r\nlf",
    "back\\slash\\",
    "é",
    "é",
    None,
]
_TEXTS = [*_EDGE_CASE_NAMES * 6, "🛒" * 255, "x" * 256]
_MONEY = [
    *["10.00", "19.99", "0.05", "250.00"] * 4,
    "1000.00",
    "4999.99",
    "0.00",
    "-12.50",
    "99999999.99",
    None,
]

VALUE_POOLS = {
    "customer_id": [
        *["C1"] * 12,
        *[f"C{n}" for n in range(2, 16)],
        *["c1", "C1 ", "", "1", "🛒" * 10, "C" * 11, None, None],
    ],
    "product_id": [
        *["P1"] * 10,
        *[f"P{n}" for n in range(2, 14)],
        "p1",
        "",
        "01",
        "Ａ",
        "🛒",
        "P" * 11,
        None,
    ],
    "store_id": [*["S1", "S2", "S3"] * 6, "1", "s1", "S" * 11, None],
    "date_id": [*[1, 3, 4, 5, 9] * 4, 77, None],
    "transaction_id": [*range(1, 120), *[7] * 30, 2**62, -5, None, None],
    "order_date": [
        *[
            "2024-01-01",
            "2024-02-29",
            "2025-03-09 02:30:00",
            "2023-12-31T23:59",
            "0987-06-05",
            "9999-12-31x",
        ]
        * 5,
        *[
            "2025-02-29",
            "0000-01-01",
            " 2024-01-01",
            "2024-1-1",
            "17/03/2025",
            "",
            None,
        ],
    ],
    "age": [0, 34, 71, -1, 999, None],
    "gender": [*["F", "M", "", "NA", None] * 6, "not disclosed"],
    "category": ["Kitchen", "Audio", "kitchen", "x' OR '1'='1", None],
    "quantity": [*[1, 2, 3, 5] * 5, 0, -1, -2, 40123457, None],
    "discount": [*["0.00", "0.10", "0.25"] * 4, "1.00", "-0.05", "15.00", None],
    "payment_method": [
        *["wallet", "credit_card", "Wallet", "", None] * 8,
        "m" * 50,
        "m" * 51,
    ],
    "transaction_time": [
        datetime(2025, 3, 9, 2, 30),
        datetime(2025, 1, 31, 23, 59, 59, 999999),
        datetime(2025, 2, 1),
        datetime(1969, 12, 31, 23, 0),
        None,
    ],
    "is_fraud": [0, 0, 0, 1, 1, 2, -1, None],
    **dict.fromkeys(
        [
            "customer_name",
            "name",
            "city",
            "product_name",
            "brand",
            "store_name",
            "region",
        ],
        _TEXTS,
    ),
    **dict.fromkeys(["price", "unit_price", "revenue", "amount"], _MONEY),
}

EXPORT_FILES = {
    "sales_1.csv": [
        "quantity,price,spare,customer_name,quantity,transaction_id",
        '1,2.005,x,"Lee, ""Al""",ignored,1',
        '1,2.005,x,"Lee, ""Al""",ignored,1',
        '-0,-2.005,x,back\\,,"NA"',
        "007,99999999.994,x, padded ,1,9223372036854775807",
        '"","",x,"""",1,None',
        "",
        " ",
        "quantity,price,spare,customer_name,quantity,transaction_id",
        "1,99999999.995,x,too much,1,2",
        "2147483648,1,x,too many,1,3",
        "+1,1,x,signed,1,4",
        "1,1.,x,bare point,1,5",
        "1, 1,x,blank,1,6",
        '1,1,x,in"side,1,7',
        '1,1,x,"after"wards,1,8',
        '1,1,x,"cut off',
        "1,1,x,short",
        "1,1,x,long,1,9,",
    ],
    "sales_2.csv": ["city,brand", "city,brand", "Oslo,N/A", "city,brand"],
    "sales_3.csv": ['"quantity,price', "1,2", '"quantity,price'],
    "sales_4.csv": ["price"],
    "sales_5 [copy].csv": ["", "1", ""],
    "transactions_1.csv": [
        '"transaction_time","is_fraud",amount,Amount',
        "2025-03-09 02:30:00,1,12,x",
        "2025-02-30 10:00:00,1,12,x",
        "2025-03-09 24:00:00,1,12,x",
        "2025-03-09,1,12,x",
        "2025-03-09 02:30:00.5,1,12,x",
        "NULL,32768,12,x",
        "NaN,-32768,0.004,x",
    ],
    "other.csv": ["transaction_id", "1"],
}


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every table in a data directory. Keys are unique or non-null only where declared as such."""
    rng = random.Random(seed)

    def make_row(schema, **overrides) -> dict:
        return {
            name: (
                overrides[name] if name in overrides else rng.choice(VALUE_POOLS[name])
            )
            for name in schema.names
        }

    def make_dimension(schema, key: str, unmatched_id: str) -> list[dict]:
        return [
            make_row(schema, **{key: value})
            for value in dict.fromkeys(VALUE_POOLS[key])
            if value not in (None, unmatched_id)
        ]

    sales = [make_row(schemas.SALES_EXPORT_SCHEMA) for _ in range(200)]
    payments = [make_row(schemas.PAYMENTS_SCHEMA) for _ in range(100)]
    feed = [
        make_row(
            schemas.CHECKOUT_FEED_SCHEMA,
            feed_id=n,
            batch_id=n // 2,
            sent_at=datetime(2025, 6, 1),
        )
        for n in range(80)
    ]
    dates_by_id = {
        9: date(2024, 2, 29),
        3: date(2024, 2, 29),
        1: date(2025, 1, 5),
        4: None,
        5: date(2024, 7, 1),
    }
    lines = [
        (name, text) for name, file_lines in EXPORT_FILES.items() for text in file_lines
    ]
    feature_values = [
        1.0,
        2.5,
        3.0,
        0.1,
        -0.0,
        -7.0,
        1e300,
        float("inf"),
        float("-inf"),
        float("nan"),
        None,
    ]
    endpoints = [
        *["predict_sales", "detect_fraud"] * 4,
        "Predict_Sales",
        "detect_fraud ",
        None,
    ]
    tables = {
        "sales_raw": [
            {**sale, "line_no": 3 * n - 50} for n, sale in enumerate(sales + sales[:20])
        ],
        "transactions_raw": payments + payments[:20],
        "export_lines": [
            {"line_id": n, "file_name": name, "line_text": text}
            for n, (name, text) in enumerate(lines)
        ],
        "wh_customers": make_dimension(
            schemas.CUSTOMERS_SCHEMA, "customer_id", unmatched_id="c1"
        ),
        "wh_products": make_dimension(
            schemas.PRODUCTS_SCHEMA, "product_id", unmatched_id="p1"
        ),
        "wh_stores": make_dimension(
            schemas.STORES_SCHEMA, "store_id", unmatched_id="s1"
        ),
        "wh_dates": [
            {"date_id": date_id, "order_date": order_date}
            for date_id, order_date in dates_by_id.items()
        ],
        "wh_sales": [make_row(schemas.SALES_SCHEMA, sale_id=2 * n) for n in range(240)],
        "wh_transactions": [
            make_row(schemas.PAYMENTS_SCHEMA, transaction_id=3 * n) for n in range(120)
        ],
        "checkout_feed": feed + feed[10:30],
        "score_requests": [
            {"request_id": n, "endpoint": rng.choice(endpoints)}
            | {
                name: rng.choice(feature_values)
                for name in ("quantity", "discount", "amount")
            }
            for n in range(80)
        ],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables
