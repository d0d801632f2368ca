from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, when

from shoptrail.llm.mixing import cycled_weights, apply_mix_plan, named_weights, plan_mix
from tests.llm.corpus import make_documents_df, edge_case_rows, make_unique_text


def make_documents_with_source(spark, rows):
    return make_documents_df(spark, rows, ", source string")


def index_by_source(plan):
    rows_by_source = defaultdict(list)
    for row in plan.collect():
        rows_by_source[row.document.source].append(row)
    return rows_by_source


def test_caps_targets_and_redistributes_excess_by_weight(spark, as_if_large):
    # In code-point order the weights are Z 3, a 1, é 2, null 3. The budget is 1.5 * 4000 words.
    # Z is capped at 200, then the null source at 2800; a and é split the remaining 3000.
    counts = {"Z": 10, "a": 130, "é": 120, None: 140}
    sources = [source for source, count in counts.items() for _ in range(count)]
    docs_df = make_documents_with_source(
        spark,
        [(n, make_unique_text(n, 10), source) for n, source in enumerate(sources)],
    )
    result = {
        source: ({row.target for row in rows}, Counter(row.repeats for row in rows))
        for source, rows in index_by_source(
            plan_mix(docs_df, cycled_weights((3, 1, 2)), 1.5, 2)
        ).items()
    }
    assert result == {
        "Z": ({200}, {2: 10}),
        "a": ({1000}, {1: 100, 0: 30}),
        "é": ({2000}, {2: 80, 1: 40}),
        None: ({2800}, {2: 140}),
    }


def test_edge_case_mix_approximates_targets_regardless_of_partitioning(spark):
    rows = [(doc_id, text, "odd") for doc_id, text in edge_case_rows()] + [
        (5, None, "wordless")
    ]
    rows += [(n, make_unique_text(n, n * 7 % 500), f"s{n % 3}") for n in range(300)]
    docs_df = make_documents_with_source(spark, rows)
    weights = cycled_weights((3, 1, 2))
    plan = plan_mix(docs_df, weights, 1.5, 2)
    rows_by_source = index_by_source(plan)
    assert sum(map(len, rows_by_source.values())) == len(rows)
    for group in rows_by_source.values():
        sizes = [len((row.document.text or "").encode().split()) for row in group]
        assert [row.size for row in group] == sizes and group[0].source_size == sum(
            sizes
        )
        assert (
            abs(sum(row.size * row.repeats for row in group) - group[0].target)
            <= max(sizes) / 2
        )
        assert max(row.repeats for row in group) <= min(
            min(row.repeats for row in group) + 1, 2
        )
    totals = [
        (group[0].target, group[0].source_size) for group in rows_by_source.values()
    ]
    assert sum(target - 1.5 * size for target, size in totals) == pytest.approx(
        0, abs=1e-6
    )
    repartitioned_mix = apply_mix_plan(
        plan_mix(docs_df.repartition(7), weights, 1.5, 2)
    )
    assert repartitioned_mix.columns == docs_df.columns
    assert Counter(repartitioned_mix.collect()) == Counter(
        row.document
        for group in rows_by_source.values()
        for row in group
        for _ in range(row.repeats)
    )


def test_higher_quality_documents_are_sampled_more_often(spark):
    docs_df = make_documents_with_source(
        spark, [(n, "word", "web") for n in range(4000)] + [(0, "word", "unwanted")]
    )
    quality = when(col("doc_id") % 2 == 0, 4000).otherwise(1000)
    sampled = apply_mix_plan(
        plan_mix(docs_df, named_weights({"web": 1}), 0.1, 2, quality)
    ).collect()
    assert len(sampled) == 400 and {row.source for row in sampled} == {"web"}
    assert 0.73 < sum(row.doc_id % 2 == 0 for row in sampled) / 400 < 0.85


def test_empty_input_returns_no_rows(spark):
    assert plan_mix(
        make_documents_with_source(spark, []), cycled_weights((1,)), 1.5, 2
    ).isEmpty()
