import pytest

from shoptrail.llm.groups import propagate_min_labels
from tests.compare import collect_sorted_rows
from tests.samples import make_df


@pytest.mark.parametrize("links_per_task", [1000, 8])
def test_labels_propagate_within_and_across_blocks(spark, links_per_task):
    nodes = make_df(spark, [(n, 100 - n) for n in range(21)], "node long, first long")
    edges = make_df(spark, [(n, n + 2) for n in range(18)], "a long, b long")
    expected = [(n, 82 - n % 2) for n in range(20)] + [(20, 80)]
    assert (
        collect_sorted_rows(propagate_min_labels(nodes, edges, links_per_task))
        == expected
    )
