"""Brute-force reference implementations shared by the tests."""

from collections.abc import Callable, Sequence


def connected_components(
    num_nodes: int, has_edge: Callable[[int, int], bool]
) -> list[set[int]]:
    components = [{node} for node in range(num_nodes)]
    for a in range(num_nodes):
        for b in range(a):
            if components[a] is not components[b] and has_edge(a, b):
                merged = components[a] | components[b]
                for node in merged:
                    components[node] = merged
    return components


def smallest_id(rows: Sequence[tuple], component: set[int]) -> int | None:
    return min(
        (rows[node][0] for node in component if rows[node][0] is not None), default=None
    )


def last_edit_distance_row(
    pattern: Sequence, text: Sequence, anywhere: bool
) -> list[int]:
    """Return the edit distance from `pattern` to each prefix of `text`.

    If `anywhere` is true, use the best-matching suffix of each prefix instead.
    """
    row = [0 if anywhere else i for i in range(len(text) + 1)]
    for i, pattern_symbol in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for diagonal, up, text_symbol in zip(prev_row, prev_row[1:], text):
            row.append(
                min(diagonal + (pattern_symbol != text_symbol), up + 1, row[-1] + 1)
            )
    return row
