"""Schemas for the exports, feeds, warehouse tables and published results."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID_TYPE = LongType()
INT_TYPE = IntegerType()
FLAG_TYPE = ShortType()
TEXT_TYPE = StringType()
DOUBLE_TYPE = DoubleType()
DATE_TYPE = DateType()
TIMESTAMP_TYPE = TimestampNTZType()
MONEY_TYPE = DecimalType(10, 2)
MONEY_TOTAL_TYPE = DecimalType(20, 2)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Maximum string length, in characters, that the warehouse accepts for each column.
MAX_TEXT_LENGTHS = {
    "customer_id": 10,
    "customer_name": 255,
    "name": 255,
    "gender": 10,
    "city": 255,
    "product_id": 10,
    "product_name": 255,
    "category": 255,
    "brand": 255,
    "store_id": 10,
    "store_name": 255,
    "region": 255,
    "payment_method": 50,
}

SALES_EXPORT_SCHEMA = _build_schema(
    transaction_id=ID_TYPE,
    order_date=TEXT_TYPE,
    customer_id=TEXT_TYPE,
    customer_name=TEXT_TYPE,
    age=INT_TYPE,
    gender=TEXT_TYPE,
    city=TEXT_TYPE,
    product_id=TEXT_TYPE,
    product_name=TEXT_TYPE,
    category=TEXT_TYPE,
    brand=TEXT_TYPE,
    price=MONEY_TYPE,
    store_id=TEXT_TYPE,
    store_name=TEXT_TYPE,
    region=TEXT_TYPE,
    quantity=INT_TYPE,
    discount=MONEY_TYPE,
)
# The only export column that holds a date as a string.
DATE_COLUMN = "order_date"
NUMBERED_SALES_EXPORT_SCHEMA = StructType(
    [StructField("line_no", ID_TYPE), *SALES_EXPORT_SCHEMA]
)
REJECTED_SALES_SCHEMA = StructType(
    [
        *NUMBERED_SALES_EXPORT_SCHEMA,
        *_build_schema(reason=TEXT_TYPE, line_text=TEXT_TYPE, file_path=TEXT_TYPE),
    ]
)
PAYMENTS_SCHEMA = _build_schema(
    transaction_id=ID_TYPE,
    customer_id=TEXT_TYPE,
    amount=MONEY_TYPE,
    payment_method=TEXT_TYPE,
    transaction_time=TIMESTAMP_TYPE,
    is_fraud=FLAG_TYPE,
)
EXPORT_LINES_SCHEMA = _build_schema(
    line_id=ID_TYPE, file_name=TEXT_TYPE, line_text=TEXT_TYPE
)

CHECKOUT_FEED_SCHEMA = _build_schema(
    feed_id=ID_TYPE,
    batch_id=ID_TYPE,
    sent_at=TIMESTAMP_TYPE,
    product_id=TEXT_TYPE,
    customer_id=TEXT_TYPE,
    store_id=TEXT_TYPE,
    date_id=ID_TYPE,
    quantity=INT_TYPE,
    unit_price=MONEY_TYPE,
    discount=MONEY_TYPE,
    amount=MONEY_TYPE,
    payment_method=TEXT_TYPE,
    transaction_time=TIMESTAMP_TYPE,
    is_fraud=FLAG_TYPE,
)
SCORE_REQUESTS_SCHEMA = _build_schema(
    request_id=ID_TYPE,
    requested_at=TIMESTAMP_TYPE,
    endpoint=TEXT_TYPE,
    quantity=DOUBLE_TYPE,
    discount=DOUBLE_TYPE,
    amount=DOUBLE_TYPE,
)

CUSTOMERS_SCHEMA = _build_schema(
    customer_id=TEXT_TYPE,
    name=TEXT_TYPE,
    age=INT_TYPE,
    gender=TEXT_TYPE,
    city=TEXT_TYPE,
)
PRODUCTS_SCHEMA = _build_schema(
    product_id=TEXT_TYPE,
    product_name=TEXT_TYPE,
    category=TEXT_TYPE,
    brand=TEXT_TYPE,
    price=MONEY_TYPE,
)
STORES_SCHEMA = _build_schema(
    store_id=TEXT_TYPE, store_name=TEXT_TYPE, region=TEXT_TYPE, city=TEXT_TYPE
)
DATE_KEYS_SCHEMA = _build_schema(date_id=ID_TYPE, order_date=DATE_TYPE)
DATES_SCHEMA = _build_schema(
    date_id=ID_TYPE,
    order_date=DATE_TYPE,
    day=INT_TYPE,
    month=INT_TYPE,
    year=INT_TYPE,
    weekday=TEXT_TYPE,
)
SALES_SCHEMA = _build_schema(
    sale_id=ID_TYPE,
    product_id=TEXT_TYPE,
    customer_id=TEXT_TYPE,
    store_id=TEXT_TYPE,
    date_id=ID_TYPE,
    quantity=INT_TYPE,
    revenue=MONEY_TYPE,
    discount=MONEY_TYPE,
)

# In every warehouse table the first column is the primary key.
WAREHOUSE_SCHEMAS = {
    "dim_customer": CUSTOMERS_SCHEMA,
    "dim_product": PRODUCTS_SCHEMA,
    "dim_store": STORES_SCHEMA,
    "dim_date": DATES_SCHEMA,
    "fact_sales": SALES_SCHEMA,
    "fact_transactions": PAYMENTS_SCHEMA,
}
PRIMARY_KEYS = {table: schema.names[0] for table, schema in WAREHOUSE_SCHEMAS.items()}
FOREIGN_KEYS = {
    "product_id": "dim_product",
    "customer_id": "dim_customer",
    "store_id": "dim_store",
    "date_id": "dim_date",
}

# Maps each accepted checkout to its sale and payment. transaction_id is null once the payments are overwritten.
CHECKOUT_LEDGER_SCHEMA = _build_schema(
    feed_id=ID_TYPE, sale_id=ID_TYPE, transaction_id=ID_TYPE
)

CHECKED_PAYMENTS_SCHEMA = _build_schema(
    feed_id=ID_TYPE,
    customer_id=TEXT_TYPE,
    amount=MONEY_TYPE,
    anomaly_score=DOUBLE_TYPE,
    threshold=DOUBLE_TYPE,
    fraud=INT_TYPE,
)
CHECKOUT_SCORES_SCHEMA = _build_schema(
    feed_id=ID_TYPE,
    sale_id=ID_TYPE,
    transaction_id=ID_TYPE,
    predicted_revenue=DOUBLE_TYPE,
    anomaly_score=DOUBLE_TYPE,
    threshold=DOUBLE_TYPE,
    fraud=INT_TYPE,
    model_version=INT_TYPE,
)
SCORE_RESPONSES_SCHEMA = _build_schema(
    request_id=ID_TYPE, status=TEXT_TYPE, predicted_revenue=DOUBLE_TYPE, fraud=INT_TYPE
)

METRIC_LOG_SCHEMA = _build_schema(
    model_name=TEXT_TYPE,
    metric_name=TEXT_TYPE,
    metric_value=DOUBLE_TYPE,
    rows_scored=ID_TYPE,
    timestamp=TIMESTAMP_TYPE,
)
RESULT_SCHEMAS = {
    "predictions_sales": _build_schema(sale_id=ID_TYPE, predicted_revenue=DOUBLE_TYPE),
    "customer_segments": _build_schema(
        customer_id=TEXT_TYPE,
        total_revenue=MONEY_TOTAL_TYPE,
        total_quantity=ID_TYPE,
        segment=INT_TYPE,
    ),
    "fraud_predictions": _build_schema(
        transaction_id=ID_TYPE, fraud_prediction=INT_TYPE, anomaly_score=DOUBLE_TYPE
    ),
    "product_recommendations": _build_schema(
        product_id=TEXT_TYPE,
        recommended_product=TEXT_TYPE,
        rank=INT_TYPE,
        score=DOUBLE_TYPE,
    ),
    "model_metrics": METRIC_LOG_SCHEMA,
}
RESULT_KEYS = {
    "predictions_sales": ("sale_id",),
    "customer_segments": ("customer_id",),
    "fraud_predictions": ("transaction_id",),
    "product_recommendations": ("product_id", "rank"),
    "model_metrics": ("timestamp", "model_name", "metric_name"),
}

DRIFT_LOG_SCHEMA = _build_schema(
    feature=TEXT_TYPE,
    stored_count=ID_TYPE,
    new_count=ID_TYPE,
    distance=DOUBLE_TYPE,
    stored_metric=DOUBLE_TYPE,
    new_metric=DOUBLE_TYPE,
    timestamp=TIMESTAMP_TYPE,
)
