import pytest

from shoptrail.llm.joins import SIEVE_WORDS, _sifted, join_stored
from tests.compare import collect_sorted_rows
from tests.samples import make_df


@pytest.mark.parametrize(
    "sieve_words", [SIEVE_WORDS, 4, 1], ids=["sparse", "full", "none"]
)
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_matches_regular_join_for_any_bloom_filter_size(
    spark, as_if_large, how, sieve_words
):
    keys = [*range(-150, 150), None, *[3] * 150]
    left_df = make_df(spark, list(enumerate(keys)), "number long, key long")
    right_rows = [(key, "found") for key in [*range(-90, 200, 3), 3, None]]
    right_df = make_df(spark, right_rows, "key int, finding string")
    actual = join_stored(left_df, right_df, ["key"], how, sieve_words)
    expected = left_df.join(right_df, "key", how)
    assert (actual.columns, collect_sorted_rows(actual)) == (
        expected.columns,
        collect_sorted_rows(expected),
    )


def test_bloom_filter_has_few_false_positives(spark):
    candidates_df, rejected_df = _sifted(
        spark.range(50_000), spark.range(4000), ["id"], words=1000
    )
    assert 4000 <= candidates_df.count() < 5000
    assert rejected_df.filter("id < 4000").isEmpty()
