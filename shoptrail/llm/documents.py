"""Document keys, and helpers for joining results back to documents.

Ids may be null or duplicated, so the composite key combines the id with a hash of the text. Rows
with the same id and text share a key and therefore the same results. Null ids sort last by key.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from shoptrail.llm.joins import join_stored
from shoptrail.sources.scratch import scratch_table

DOC_KEY = ("key_id", "key_tag")
DOC_KEY_FIELDS = "key_id long, key_tag long"
MAX_DOC_ID = (1 << 63) - 1


def key_columns() -> list[Column]:
    doc_id = col("doc_id").cast("long")
    text = col("text").cast("string")
    return [
        coalesce(doc_id, lit(MAX_DOC_ID)).alias("key_id"),
        xxhash64(doc_id.isNull(), text.isNull(), text).alias("key_tag"),
    ]


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the document key, `doc_id` and `text`, replacing null text with an empty string."""
    return docs.select(*key_columns(), col("doc_id").cast("long"), text_or_empty())


def drop_documents_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop the rows of `docs` whose key is in `keys`, leaving the rest unchanged."""
    return _join_on_doc_key(docs, keys, "left_anti").select("row.*")


def select_one_row_per_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose key is in `keys`, deduplicated by key."""
    return (
        _join_on_doc_key(docs, keys, "left_semi")
        .dropDuplicates(list(DOC_KEY))
        .select("row.*")
    )


def _join_on_doc_key(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    keyed_docs = docs.select(*key_columns(), struct("*").alias("row"))
    return join_stored(keyed_docs, scratch_table(keys.select(*DOC_KEY)), DOC_KEY, how)
