"""Explicit schemas for the input tables. The library never infers a schema from data."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

AMOUNT = DecimalType(15, 2)
TOTAL = DecimalType(38, 2)


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_MOVEMENT_TYPES = {
    "movement_id": LongType(),
    "value_date": DateType(),
    "product_id": LongType(),
    "direction": StringType(),
    "amount": AMOUNT,
    "currency": StringType(),
    "counterparty": StringType(),
    "description": StringType(),
}
MOVEMENT_COLUMNS = tuple(_MOVEMENT_TYPES)

MOVEMENTS = build_schema(**_MOVEMENT_TYPES)
PRODUCTS = build_schema(product_id=LongType(), product_name=StringType())
RAW_MOVEMENTS = build_schema(
    ingest_order=LongType(),
    received_at=TimestampNTZType(),
    **dict.fromkeys(MOVEMENT_COLUMNS, StringType())
)
RAW_PRODUCTS = build_schema(
    ingest_order=LongType(), product_id=StringType(), product_name=StringType()
)
MOVEMENT_LINES = build_schema(
    file_id=LongType(), line_no=LongType(), line_text=StringType()
)
MOVEMENT_FEED = build_schema(
    **{"movement_id": LongType(), "posted_at": TimestampNTZType(), **_MOVEMENT_TYPES}
)
DASHBOARD_FILTERS = build_schema(
    filter_id=LongType(),
    currencies=ArrayType(StringType()),
    product_names=ArrayType(StringType()),
    start_date=DateType(),
    end_date=DateType(),
)

TABLES = {
    "movements": MOVEMENTS,
    "products": PRODUCTS,
    "raw_movements": RAW_MOVEMENTS,
    "raw_products": RAW_PRODUCTS,
    "movement_lines": MOVEMENT_LINES,
    "movement_feed": MOVEMENT_FEED,
    "dashboard_filters": DASHBOARD_FILTERS,
}
