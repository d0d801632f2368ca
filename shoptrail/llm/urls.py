"""Classify URLs with curated site rules, falling back to mined association rules.

FP-growth finds frequent token itemsets among blocked URLs. Itemsets with enough support and
confidence across all labelled URLs become rules, unless a proper subset is already a rule.
See Li, Han and Pei, "CMAR" (2001). URLs are matched to rules through an inverted token index.
"""

import math
import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    arrays_overlap,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    forall,
    greatest,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from shoptrail.llm.joins import join_stored
from shoptrail.operators.frames import create_literal_df
from shoptrail.sources.scratch import scratch_table

ALLOW, BLOCK = "allow", "block"
RULE_FIELDS = "items array<string>, anchor string, support double, confidence double"
SITE_FIELDS = "struct<rule: string, verdict: string>"
BASKET_CHUNK_SIZE = 4


class SiteRule(NamedTuple):
    """A rule matching URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str


def extract_host(url: Column) -> Column:
    """Extract the host: the text between the first :// and the next /, ? or #.

    Only ASCII letters are lowercased. Returns an empty string if the URL has no ://.
    """
    host = coalesce(regexp_extract(url, "://([^/?#]*)", 1), lit(""))
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column) -> Column:
    return coalesce(regexp_extract(url, "://[^/?#]*([^?#]*)", 1), lit(""))


def tokenize_url(url: Column) -> Column:
    """Return the URL's distinct alphanumeric tokens, each prefixed with host, path or query."""

    def tokenize_component(prefix: str, component: Column) -> Column:
        tokens = regexp_extract_all(lower(component), lit(r"[\p{L}\p{N}]+"), 0)
        return transform(tokens, lambda token: concat(lit(f"{prefix}:"), token))

    query = coalesce(regexp_extract(url, r"://[^?#]*\??([^#]*)", 1), lit(""))
    components = {"host": extract_host(url), "path": extract_path(url), "query": query}
    return array_distinct(
        concat(
            *[
                tokenize_component(prefix, component)
                for prefix, component in components.items()
            ]
        )
    )


def label_from_blocklists(
    pages: DataFrame, site_rules: Sequence[SiteRule], blocked_host_words: Sequence[str]
) -> DataFrame:
    """Derive (url, blocked) labels from blocklists, for use when no reviewed labels exist.

    A URL is labelled blocked if its site rule blocks it or its host contains a blocked word.
    """
    with_site_rules = _with_site_rule(pages.select("url"), site_rules)
    blocked_tokens = lit([f"host:{word}" for word in blocked_host_words]).cast(
        "array<string>"
    )
    has_blocked_word = arrays_overlap(tokenize_url(col("url")), blocked_tokens)
    has_block_rule = col("site.verdict").eqNullSafe(BLOCK)
    return with_site_rules.select(
        "url", (has_block_rule | has_blocked_word).alias("blocked")
    )


def mine_block_rules(
    labelled: DataFrame,
    min_support: float = 0.001,
    min_confidence: float = 0.95,
    max_tokens: int = 3,
    min_urls: int = 3,
) -> DataFrame:
    """Mine rules of up to `max_tokens` tokens from all rows of `labelled` (url, blocked boolean).

    URLs are deduplicated and count as blocked if any label says so; null labels are ignored. The
    blocked URLs a rule matches must number at least `min_urls` and make up at least `min_support`
    of all URLs. Returns items, anchor (the rarest item, used as the rule's index key), support
    and confidence.
    """
    url_labels = labelled.groupBy("url").agg(F.max("blocked").alias("blocked")).dropna()
    derived_columns = {
        "number": monotonically_increasing_id(),
        "tokens": tokenize_url(col("url")),
    }
    urls = scratch_table(url_labels.withColumns(derived_columns).drop("url"))
    url_count = urls.count()
    min_count = max(math.ceil(min_support * url_count), min_urls, 1)
    count_exprs = [count("*").alias("urls"), count_if("blocked").alias("hits")]
    by_token = urls.select(explode("tokens").alias("token"), "blocked").groupBy("token")
    frequent_tokens = scratch_table(
        by_token.agg(*count_exprs).filter(col("hits") >= min_count)
    )
    if frequent_tokens.isEmpty():
        return create_literal_df(labelled.sparkSession, [], RULE_FIELDS)

    baskets = scratch_table(
        _build_baskets(urls.filter("blocked"), frequent_tokens, max_tokens)
    )
    model = FPGrowth(minSupport=(min_count - 0.5) / baskets.count()).fit(baskets)
    itemset_tokens = model.freqItemsets.filter(size("items") <= max_tokens).select(
        sort_array("items").alias("items"), explode("items").alias("token")
    )
    rarest_token = F.min(struct("urls", "token"))["token"].alias("anchor")
    candidates = (
        join_stored(itemset_tokens, frequent_tokens, ["token"], "inner")
        .groupBy("items")
        .agg(rarest_token)
    )
    candidate_counts = (
        _match_rules(urls, scratch_table(candidates))
        .groupBy("items", "anchor")
        .agg(*count_exprs)
    )
    rules = scratch_table(
        candidate_counts.filter(col("hits") >= min_count)
        .selectExpr(
            "items",
            "anchor",
            f"hits / {url_count}L AS support",
            "hits / urls AS confidence",
        )
        .filter(col("confidence") >= min_confidence)
    )
    subset_matches = _match_rules(rules.select(col("items").alias("tokens")), rules)
    redundant_rules = subset_matches.filter(size("items") < size("tokens")).selectExpr(
        "tokens AS items"
    )
    return scratch_table(rules.join(redundant_rules, "items", "left_anti"))


def classify_urls(
    pages: DataFrame, site_rules: Sequence[SiteRule], rules: DataFrame
) -> DataFrame:
    """Classify each row of `pages` (page_id, url) as allowed or blocked.

    The longest matching site rule takes precedence, with ties broken by list order. If none
    matches, a URL is blocked when it contains all tokens of a mined rule. Returns one row per input
    row, including duplicates and null ids: page_id, host, path, rule (the site rule's host and
    path), verdict, and the highest-confidence mined_rule with its confidence. A null URL, or one
    without ://, has an empty host and path and is allowed.
    """
    urls = (
        pages.select("url")
        .dropna()
        .distinct()
        .withColumn("tokens", tokenize_url(col("url")))
    )
    best_rule = F.max(struct("confidence", "support", "items")).alias("mined")
    matched_urls = scratch_table(
        _match_rules(urls, rules).groupBy("url").agg(best_rule)
    )
    with_site_rules = _with_site_rule(pages.select("page_id", "url"), site_rules)
    mined_verdict = when(col("mined").isNull(), ALLOW).otherwise(BLOCK)
    return join_stored(with_site_rules, matched_urls, ["url"], "left").select(
        "page_id",
        "host",
        "path",
        "site.rule",
        coalesce("site.verdict", mined_verdict).alias("verdict"),
        array_join("mined.items", " ").alias("mined_rule"),
        "mined.confidence",
    )


def _with_site_rule(pages: DataFrame, site_rules: Sequence[SiteRule]) -> DataFrame:
    parsed = pages.withColumns(
        {"host": extract_host(col("url")), "path": extract_path(col("url"))}
    )
    dotted_host = concat(lit("."), "host")
    path = col("path")
    match_exprs = [
        when(
            dotted_host.endswith(f".{rule.host}") & path.startswith(rule.path),
            struct(lit(rule.host + rule.path), lit(rule.verdict)).cast(SITE_FIELDS),
        )
        for rule in sorted(site_rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return parsed.withColumn(
        "site", coalesce(*match_exprs, lit(None).cast(SITE_FIELDS))
    )


def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Join rows to rules on the anchor token, keeping rules whose items are all in `tokens`."""
    probes = urls.withColumn("anchor", explode("tokens"))
    candidates = join_stored(probes, rules, ["anchor"], "inner")
    return candidates.filter(
        forall("items", lambda item: array_contains("tokens", item))
    )


def _build_baskets(
    urls: DataFrame, frequent_tokens: DataFrame, max_tokens: int
) -> DataFrame:
    """Build bounded-size baskets from each URL's frequent tokens.

    FP-growth enumerates every subset of a frequent basket, which is intractable for long URLs.
    Tokens are therefore split into chunks, and each combination of `max_tokens` chunks forms a
    basket. This preserves every itemset of up to `max_tokens` tokens. Some are overcounted, which
    the subsequent exact count corrects.
    """
    tokens = urls.select("number", explode("tokens").alias("token"))
    filtered_tokens = join_stored(
        tokens, frequent_tokens.select("token"), ["token"], "left_semi"
    )
    tokens_per_url = filtered_tokens.groupBy("number").agg(
        sort_array(collect_list("token")).alias("tokens")
    )
    baskets = tokens_per_url.withColumns(
        {"part": lit(-1), "items": array().cast("array<string>")}
    )
    num_chunks = greatest(
        ceil(size("tokens") / BASKET_CHUNK_SIZE).cast("int"), lit(max_tokens)
    )
    for remaining_chunks in range(max_tokens, 0, -1):
        next_chunk = explode(sequence(col("part") + 1, num_chunks - remaining_chunks))
        chunk_tokens = F.slice(
            "tokens", col("part") * BASKET_CHUNK_SIZE + 1, BASKET_CHUNK_SIZE
        )
        baskets = baskets.withColumn("part", next_chunk).withColumn(
            "items", concat("items", chunk_tokens)
        )
    return baskets.select("items")
