"""Small synthetic corpora for the tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CLASHING_NAMES = (
    "key_id key_tag row document group size count node first fingerprint spans line score label "
    "origin host path rule verdict component_id n_words labels"
).split()


def make_unique_text(seed: int, num_words: int) -> str:
    """Generate deterministic random text with no significant overlap between seeds."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghiklmnoprstué", k=rng.randint(2, 11)))
        for _ in range(num_words)
    )


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, blanks, very long text, duplicate rows and ids, and extreme ids."""
    return [
        (1000, None),
        (1001, ""),
        (1002, " \t\n\x0b\x0c\r "),
        (1003, "One"),
        (1004, "  TWO\tWörds Éa\n"),
        (1005, make_unique_text(1005, 60_000)),
        (1006, make_unique_text(1006, 50)),
        (1006, make_unique_text(1006, 50)),
        (1007, make_unique_text(1007, 40)),
        (1007, make_unique_text(1008, 40)),
        (
            1009,
            "x" * 5000 + " 日本語 \U0001f600\x00 it's  　 a  b  <|endoftext|> c \n\n",
        ),
        (None, make_unique_text(1010, 45)),
        (None, None),
        (-(1 << 63), make_unique_text(1011, 12)),
        ((1 << 63) - 2, make_unique_text(1012, 12)),
    ]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CLASHING_NAMES, lit("extra")))


def make_documents_df(
    spark: SparkSession, rows: list[tuple], extra_fields: str = ""
) -> DataFrame:
    """Build a multi-partition (doc_id, text, ...) DataFrame with the `CLASHING_NAMES` columns."""
    return with_clashing_columns(
        spark.createDataFrame(rows, f"doc_id long, text string{extra_fields}")
    )
