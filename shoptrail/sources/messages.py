"""Parsing of the app's message log. Each payload should be one JSON object of raw event fields."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, from_json, get, lit, sha2
from pyspark.sql.types import ArrayType

from shoptrail.functions.events import with_pushdown_barrier
from shoptrail.functions.times import utc_date
from shoptrail.sources.schemas import SOURCE_NAMES, TEXT, columns

PAYLOAD_SCHEMA = columns(**dict.fromkeys(SOURCE_NAMES.values(), TEXT))
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def decode_messages(messages_df: DataFrame) -> DataFrame:
    """Deduplicate by message_id and parse the seven raw fields, keeping arrival time and payload.

    The `complete` column is true only if the payload is exactly one well-formed JSON object.
    """
    # from_json stops after the first value, so wrap the payload in an array to reject trailing text.
    # The last element is a sentinel with the payload's hash, so a payload cannot close the array early.
    payload_hash = sha2("payload", 256)
    json_array = concat(
        lit("["), "payload", lit(',{"UserID":"'), payload_hash, lit('"}]')
    )
    parsed_array = from_json(json_array, ArrayType(PAYLOAD_SCHEMA), STRICT_JSON)
    parsed_df = messages_df.dropDuplicates(["message_id"]).withColumn(
        "values", with_pushdown_barrier(parsed_array)
    )
    event = get("values", 0)
    has_sentinel = get("values", 1)["UserID"].eqNullSafe(payload_hash)
    return parsed_df.select(
        "message_id",
        *[event[json_key].alias(field) for field, json_key in SOURCE_NAMES.items()],
        col("received_at").alias("ingestion_timestamp"),
        utc_date("received_at").alias("ingestion_date"),
        "payload",
        (event.isNotNull() & has_sentinel).alias("complete"),
    )
