"""Explicit schemas for every input and layer, so that no job relies on schema inference."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()
AMOUNT = DecimalType(18, 2)
REVENUE = DecimalType(28, 2)


def columns(*base_schemas: StructType, **column_types: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by the named columns."""
    fields = [field for schema in base_schemas for field in schema]
    return StructType(
        fields
        + [StructField(name, data_type) for name, data_type in column_types.items()]
    )


# The seven raw fields in file order, mapped to their names in CSV headers and JSON messages.
SOURCE_NAMES = {
    "user_id": "UserID",
    "session_id": "SessionID",
    "event_time": "Timestamp",
    "event_type": "EventType",
    "product_id": "ProductID",
    "amount": "Amount",
    "outcome": "Outcome",
}
RAW_FIELDS = tuple(SOURCE_NAMES)

RAW_SCHEMA = columns(**dict.fromkeys(RAW_FIELDS, TEXT))
LINEAGE_SCHEMA = columns(
    ingestion_timestamp=TIMESTAMP, source_file=TEXT, ingestion_date=DATE
)
BRONZE_SCHEMA = columns(RAW_SCHEMA, LINEAGE_SCHEMA)

_EVENT_VALUES_SCHEMA = columns(
    user_id=TEXT,
    session_id=TEXT,
    product_id=TEXT,
    event_type=TEXT,
    amount=AMOUNT,
    outcome=TEXT,
)
_FACT_VALUES_SCHEMA = columns(columns(event_id=LONG), _EVENT_VALUES_SCHEMA)
EVENTS_SCHEMA = columns(
    _EVENT_VALUES_SCHEMA, columns(timestamp=TIMESTAMP), LINEAGE_SCHEMA
)

GOLD_SCHEMAS = {
    "users": columns(
        user_id=TEXT,
        first_seen_date=TIMESTAMP,
        last_seen_date=TIMESTAMP,
        total_events=LONG,
    ),
    "sessions": columns(
        session_id=TEXT,
        user_id=TEXT,
        session_start_time=TIMESTAMP,
        session_end_time=TIMESTAMP,
        session_event_count=LONG,
    ),
    "products": columns(product_id=TEXT),
    "event_types": columns(event_type=TEXT),
    "time": columns(
        timestamp=TIMESTAMP,
        year=INT,
        month=INT,
        day_of_month=INT,
        day_of_week=INT,
        is_weekend=INT,
    ),
    "events": columns(_FACT_VALUES_SCHEMA, timestamp=TIMESTAMP),
}

# Facts are sorted by all value columns when assigning IDs, so the IDs do not depend on input order.
FACT_ORDER = (
    "timestamp",
    "user_id",
    "session_id",
    "product_id",
    "event_type",
    "amount",
    "outcome",
)

INPUT_SCHEMAS = {
    "bronze_events": BRONZE_SCHEMA,
    "landing_lines": columns(source_file=TEXT, line_no=LONG, line_text=TEXT),
    "tracker_messages": columns(message_id=LONG, received_at=TIMESTAMP, payload=TEXT),
    "upload_receipts": columns(
        receipt_id=LONG, source_file=TEXT, sent_at=TIMESTAMP, row_count=INT
    ),
    "prior_facts": columns(_FACT_VALUES_SCHEMA, event_time=TIMESTAMP),
    "prior_users": GOLD_SCHEMAS["users"],
    "prior_sessions": GOLD_SCHEMAS["sessions"],
    "prior_products": GOLD_SCHEMAS["products"],
    "validation_rules": columns(
        rule_id=LONG,
        rule_name=TEXT,
        field_name=TEXT,
        check_kind=TEXT,
        event_types=ArrayType(TEXT),
        allowed_values=ArrayType(TEXT),
        max_chars=INT,
    ),
    "quality_thresholds": columns(
        threshold_id=LONG,
        field_name=TEXT,
        event_type=TEXT,
        max_null_pct=DecimalType(5, 2),
        severity=TEXT,
    ),
}
