import pytest

from shoptrail.operators.skew import measure_skew, salted_join
from tests.compare import collect_sorted_rows
from tests.samples import make_df


@pytest.mark.parametrize(
    "key_type, stranger", [("long", (1 << 32) + 8), ("double", 8.5)]
)
def test_salted_join_matches_hot_key_across_numeric_types(
    spark, as_if_large, key_type, stranger
):
    skewed_df = make_df(
        spark, [(7 + (n > 90), n) for n in range(100)], "key int, number int"
    )
    lookup_df = make_df(
        spark, [(7, "equal"), (stranger, "other")], f"key {key_type}, name string"
    )
    skew = measure_skew(skewed_df, ["key"])
    assert skew.ways is not None
    expected_df = skewed_df.join(lookup_df, "key", "left")
    assert collect_sorted_rows(
        salted_join(skewed_df, lookup_df, skew, "left")
    ) == collect_sorted_rows(expected_df)
