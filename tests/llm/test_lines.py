import random
from collections import Counter

import pytest

from shoptrail.llm.lines import remove_repeated_lines
from tests.llm.brute_force import last_edit_distance_row
from tests.llm.corpus import make_documents_df, edge_case_rows, make_unique_text


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_line_deduplication_matches_brute_force(spark, max_edits, as_if_large):
    rng, seen_lines, expected = random.Random(1), set(), {}
    texts = [
        ["".join(rng.choices("a\U0001f600", k=rng.randint(0, 13))) for _ in range(5)]
        for _ in range(50)
    ]
    for doc_id, lines in enumerate(texts):
        expected[doc_id] = []
        for line in lines:
            distances = (
                last_edit_distance_row(line, seen, anywhere=False)[-1]
                for seen in seen_lines
            )
            if not line or all(distance > max_edits for distance in distances):
                expected[doc_id].append(line)
            seen_lines |= {line} - {""}
    docs_df = make_documents_df(spark, list(enumerate(map("\n".join, texts)))[::-1])
    result = remove_repeated_lines(docs_df, max_edits).collect()
    assert {row.doc_id: row.text for row in result} == {
        doc_id: "\n".join(lines) for doc_id, lines in expected.items()
    }
    assert all(
        row.n_lines - row.n_removed == len(expected[row.doc_id]) for row in result
    )


def test_handles_edge_cases_and_very_long_lines(spark):
    long_line = make_unique_text(1005, 60_000)
    edited = [
        long_line[:200_000] + long_line[200_001:],
        f"#{long_line[1:-1]}#",
        f" {make_unique_text(1006, 50)}\r",
        "Ono",
    ]
    rows = [*edge_case_rows(), (2000, "\n".join(edited)), (None, "new\nOne")]
    result = remove_repeated_lines(make_documents_df(spark, rows)).collect()
    assert Counter((row.doc_id, row.text) for row in result) == Counter(
        [
            *((doc_id, text or "") for doc_id, text in edge_case_rows()),
            (2000, edited[1]),
            (None, "new"),
        ]
    )
    assert [row.removed_lines for row in result if row.doc_id == 2000] == [[0, 2, 3]]
    assert [row.n_lines for row in result if row.doc_id in (1000, 1001)] == [0, 0]


def test_two_edits_of_any_type_and_position_match_brute_force(spark):
    rng, variant_groups = random.Random(2), []
    for seed in range(120):
        variants = [
            make_unique_text(seed, rng.randint(4, 12)).replace(" ", "_") + str(seed) * 3
        ]
        for num_edits in (3, 2, 2, 1):
            line = variants[0]
            for _ in range(num_edits):
                pos = rng.randint(0, len(line))
                inserted, num_deleted = rng.choice([("ß", 0), ("ß", 1), ("", 1)])
                line = line[:pos] + inserted + line[pos + num_deleted :]
            variants.append(line)
        variant_groups.append(rng.sample(variants, len(variants)))
    expected = {
        doc_id: [
            n
            for n, line in enumerate(lines)
            if any(
                last_edit_distance_row(line, seen, anywhere=False)[-1] <= 2
                for seen in lines[:n]
            )
        ]
        for doc_id, lines in enumerate(variant_groups)
    }
    long_line = make_unique_text(1005, 3000)
    rows = [
        *enumerate(map("\n".join, variant_groups)),
        (500, f"{long_line}\n#{long_line[:-1]}\n{long_line}###"),
    ]
    result = remove_repeated_lines(
        make_documents_df(spark, [*rows, (501, None)]), 2
    ).collect()
    assert {row.doc_id: row.removed_lines for row in result} == expected | {
        500: [1],
        501: [],
    }


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(make_documents_df(spark, [])).isEmpty()
