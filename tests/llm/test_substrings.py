import random
from collections import Counter

import pytest

from shoptrail.llm.substrings import remove_repeated_passages
from tests.llm.corpus import make_documents_df, edge_case_rows, make_unique_text


def brute_force(rows, window):
    tokenized_docs = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]

    def get_ngrams(words):
        return [tuple(words[n : n + window]) for n in range(len(words) - window + 1)]

    counts = Counter(
        ngram for _, words in tokenized_docs for ngram in get_ngrams(words)
    )
    expected = Counter()
    for doc_id, words in tokenized_docs:
        duplicate_starts = [
            n for n, ngram in enumerate(get_ngrams(words)) if counts[ngram] > 1
        ]
        removed_indices = {
            n + offset for n in duplicate_starts for offset in range(window)
        }
        cleaned_text = b" ".join(
            word for n, word in enumerate(words) if n not in removed_indices
        )
        expected[doc_id, len(words), len(removed_indices), cleaned_text.decode()] += 1
    return expected


def run(spark, rows, window, **options):
    result_df = remove_repeated_passages(
        make_documents_df(spark, rows), window, **options
    )
    return Counter(map(tuple, result_df.drop("spans").collect()))


@pytest.mark.parametrize("window", [1, 3, 8, 35])
def test_matches_brute_force_on_edge_cases(spark, window):
    rng = random.Random(window)
    passage = make_unique_text(1, 60)
    rows = [
        *edge_case_rows(),
        (1, f"{make_unique_text(2, 20)} {passage}\n{make_unique_text(3, 9)}"),
        (2, passage.replace(" ", " \t")),
        (
            3,
            f"{make_unique_text(4, 35)} {make_unique_text(5, 3)} {make_unique_text(4, 35)}",
        ),
        (4, f"{make_unique_text(6, 34)} left"),
        (5, f"{make_unique_text(6, 34)} right"),
        (6, "again " * 200),
        (7, passage.upper()),
        *[(n, " ".join(rng.choices("ab", k=70))) for n in range(10, 30)],
    ]
    assert run(spark, rows, window, bucket_bytes=20_000) == brute_force(rows, window)


def test_distinguishes_words_with_same_prefix_and_suffix(spark):
    rows = [(n, " ".join([f"samestart-{n}-same-end"] * 35)) for n in range(5)]
    assert run(spark, rows, 35) == Counter((n, 35, 0, text) for n, text in rows)


def test_frequent_boilerplate_is_counted_exactly(spark, as_if_large):
    line = make_unique_text(1, 25)
    passage = make_unique_text(2, 50)
    rows = [
        (
            n,
            f"{make_unique_text(n + 10, 30)} {passage if n % 3 == 0 else line} {make_unique_text(n + 1000, 30)}",
        )
        for n in range(300)
    ]
    assert run(spark, rows, 35, bucket_bytes=1000) == brute_force(rows, 35)


def test_overlapping_windows_are_merged_into_one_span(spark):
    rows = [(1, "a b c d e f"), (2, "x b c d e y")]
    result = (
        remove_repeated_passages(make_documents_df(spark, rows), 3)
        .orderBy("doc_id")
        .first()
    )
    assert (list(map(tuple, result.spans)), result.text) == ([(1, 5)], "a f")


def test_empty_input_returns_no_rows(spark):
    assert not run(spark, [], 35)
