import random
import re
from collections import Counter
from itertools import combinations

import pytest

from shoptrail.llm.queries import SITE_RULES
from shoptrail.llm.urls import classify_urls, label_from_blocklists, mine_block_rules
from tests.llm.corpus import with_clashing_columns


def make_pages_df(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "page_id long, url string")
    )


@pytest.fixture(scope="module")
def labelled():
    """Label synthetic URLs as blocked if the host is 'spam' or the path has both 'free' and 'win'."""
    rng = random.Random(1)
    words = ["free", "win", *"abcdefghijklmnopq"]
    url_labels = {}
    for _ in range(300):
        host = rng.choice(["spam", "news", "wiki", "shop"])
        path = rng.sample(words, rng.choice([2, 3, 4, 4, 5, 6, 16]))
        is_blocked = host == "spam" or {"free", "win"} <= set(path)
        url_labels[f"http://{host}.test/{'/'.join(path)}"] = is_blocked
    return url_labels


@pytest.fixture(scope="module")
def rules(spark, labelled):
    rows = [
        *labelled.items(),
        *labelled.items(),
        (None, True),
        ("http://spam.test/new", None),
    ]
    labels_df = with_clashing_columns(
        spark.createDataFrame(rows, "url string, blocked boolean")
    )
    return mine_block_rules(labels_df, min_support=0, min_confidence=0.85, min_urls=20)


def test_mined_rules_match_brute_force(labelled, rules):
    total_counts = Counter()
    blocked_counts = Counter()
    for url, is_blocked in labelled.items():
        _, host, tld, *path = re.findall(r"\w+", url)
        tokens = sorted(
            [f"host:{host}", f"host:{tld}", *(f"path:{word}" for word in path)]
        )
        itemsets = [items for size in (1, 2, 3) for items in combinations(tokens, size)]
        total_counts.update(itemsets)
        blocked_counts.update(itemsets * is_blocked)
    candidates = {
        items
        for items, n in blocked_counts.items()
        if n >= 20 and n / total_counts[items] >= 0.85
    }
    expected = {
        items: (
            blocked_counts[items] / len(labelled),
            blocked_counts[items] / total_counts[items],
        )
        for items in candidates
        if not any(set(other) < set(items) for other in candidates)
    }
    assert {("host:spam",), ("path:free", "path:win")} <= expected.keys()
    assert {
        tuple(row[0]): (row.support, row.confidence) for row in rules.collect()
    } == expected


def test_site_rules_take_precedence_over_mined_rules(spark, rules, as_if_large):
    suffix = "/z" * 5000
    cases = [
        (
            "HTTP://WWW.Example.ORG/es/X?q#f",
            "www.example.org",
            "/es/X",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/12",
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://spam.org/free/win", "spam.org", "/free/win", "org/", "allow"),
        ("http://spam.org?/", "spam.org", "", None, "block"),
        ("http://com/de/", "com", "/de/", "com/de/", "block"),
        ("http://É.com:80/de/#x://y", "É.com:80", "/de/", None, "allow"),
        (
            f"x://unseen.net/WIN-free{suffix}",
            "unseen.net",
            f"/WIN-free{suffix}",
            None,
            "block",
        ),
        ("http://unseen.net/free", "unseen.net", "/free", None, "allow"),
        ("spam.test/free/win", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    cases_with_ids = [*enumerate(cases), (4, cases[4]), (None, cases[0])]
    classified_df = classify_urls(
        make_pages_df(spark, [(n, case[0]) for n, case in cases_with_ids]),
        SITE_RULES,
        rules,
    )
    assert Counter(row[:5] for row in classified_df.collect()) == Counter(
        (n, *case[1:]) for n, case in cases_with_ids
    )


def test_empty_input_returns_no_rules_or_rows(spark):
    empty_df = make_pages_df(spark, [])
    assert classify_urls(
        empty_df, [], mine_block_rules(label_from_blocklists(empty_df, [], []))
    ).isEmpty()
