import random
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from shoptrail.llm.decontamination import (
    find_best_match,
    build_contamination_report,
    drop_contaminated,
    find_benchmark_items,
)
from tests.llm.brute_force import last_edit_distance_row
from tests.llm.corpus import (
    make_documents_df,
    edge_case_rows,
    make_unique_text,
    with_clashing_columns,
)


def items(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "item_id long, text string")
    )


def reference_match(pattern, text):
    distances = last_edit_distance_row(pattern, text, anywhere=True)
    return min(distances), distances.index(min(distances))


@settings(deadline=None, database=None)
@given(st.text("abc", min_size=1, max_size=80), st.text("abc", max_size=120))
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert find_best_match(pattern, text) == reference_match(pattern, text)


def test_benchmark_search_matches_brute_force_across_blocks(spark):
    rng = random.Random(1)
    vocabulary = make_unique_text(1, 6).split()
    benchmark = [rng.choices(vocabulary, k=rng.randint(3, 30)) for _ in range(12)]
    texts = []
    for _ in range(150):
        words = list(rng.choice(benchmark))
        for _ in range(rng.randint(0, 8)):
            pos = rng.randint(0, len(words))
            words[pos : pos + rng.randint(0, 1)] = ["other"][: rng.randint(0, 1)]
        prefix, suffix = (rng.choices(vocabulary, k=rng.choice([0, 20])) for _ in "ab")
        texts.append(prefix + words + suffix)
    expected = {
        (doc_id, item_id, *match)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(benchmark)
        if len(item) >= 5
        and (match := reference_match(item, text))[0] <= len(item) // 5
    }
    matches_df = find_benchmark_items(
        make_documents_df(spark, list(enumerate(map(" ".join, texts)))),
        items(spark, list(enumerate(map(" ".join, benchmark)))),
        block_bytes=600,
    )
    rows = matches_df.select("doc_id", "item_id", "distance", "end_word").collect()
    assert len(expected) > 50 and sorted(map(tuple, rows)) == sorted(expected)


def test_handles_edge_cases_and_ignores_formatting(spark):
    question = "Wie groß ist die Fläche, wenn a = 12?"
    benchmark = [
        (1, question),
        (1, question),
        (None, make_unique_text(1006, 20)),
        (2, None),
        (3, "One"),
    ]
    benchmark += [
        (4, make_unique_text(1008, 40)),
        (5, make_unique_text(1010, 10)),
        (6, make_unique_text(1005, 60_000)[-300:]),
    ]
    rows = [*edge_case_rows(), (1, "so: „WIE GROSS ist\ndie FLÄCHE – wenn a=12“ ...")]
    docs_df = make_documents_df(spark, rows)
    benchmark_df = items(spark, benchmark)
    report = build_contamination_report(docs_df, benchmark_df).collect()
    assert len(report) == len(rows)
    assert Counter(
        (row.doc_id, row.n_items) for row in report if row.contaminated
    ) == Counter((doc_id, 1) for doc_id in (1, 1005, 1006, 1006, 1007, None))
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns and clean_df.count() == len(rows) - 6


def test_empty_tables(spark):
    assert (
        drop_contaminated(
            make_documents_df(spark, [(1, "text")]), items(spark, [])
        ).count()
        == 1
    )
    assert build_contamination_report(
        make_documents_df(spark, []), items(spark, [(1, make_unique_text(1, 9))])
    ).isEmpty()
