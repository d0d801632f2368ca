"""Detect licence statements using ordered signature rules.

Each text is tokenized into lowercase words. A keyword prefilter selects the signatures to evaluate,
so most texts skip signature matching entirely. When detections overlap, the lower-priority one is
suppressed. At equal priority, a detection contained in another is suppressed, and for identical
spans the earlier rule takes precedence.

Uses only DataFrame and SQL functions, and never shuffles document text.
"""

import json
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    flatten,
    from_json,
    inline,
    lit,
    lower,
    map_keys,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from shoptrail.llm.documents import text_or_empty
from shoptrail.llm.license_signatures import SIGNATURES, Evidence, Signature
from shoptrail.sources.scratch import scratch_table

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
MATCH_MARKER = "#"


def scan_licenses(
    docs: DataFrame, signatures: Sequence[Signature] = SIGNATURES
) -> DataFrame:
    """Detect licences in the full text of each document.

    Returns one row per input row, including duplicates and rows with null ids:

    - doc_id and n_words. A null or empty text has no words and no detections.
    - detections: first_word, end_word (exclusive), label, priority, is_base and suppressed.
    - labels: sorted, distinct labels of unsuppressed detections and base signature matches.
    - score: the highest evidence level, scaled from 0 (no detections) to 1.
    """
    scanned = scratch_table(_match_signatures(docs, signatures))
    resolved = _resolve_overlaps(scanned.select("row", inline("found")))
    fields = ("first_word", "end_word", "label", "priority", "is_base", "suppressed")
    detections = sort_array(collect_list(struct(*fields))).alias("detections")
    joined = scanned.drop("found").join(
        resolved.groupBy("row").agg(detections), "row", "left"
    )
    return joined.withColumn("detections", coalesce("detections", array())).selectExpr(
        "doc_id",
        "n_words",
        "detections",
        "sort_array(array_distinct(filter(detections, d -> d.is_base OR NOT d.suppressed).label))"
        " AS labels",
        f"coalesce(array_max(detections.priority), 0) / {max(Evidence):d} AS score",
    )


def _typed_literal(value: object, data_type: str) -> Column:
    return from_json(lit(json.dumps(value)), data_type)


def _match_signatures(docs: DataFrame, signatures: Sequence[Signature]) -> DataFrame:
    """Return a row id, word count and matches for each row, prefiltering rules by keyword."""
    rule_ids_by_keyword = defaultdict(list)
    for rule_id, signature in enumerate(signatures):
        for keyword in signature.keywords:
            rule_ids_by_keyword[keyword].append(rule_id)
    keyword_index = _typed_literal(rule_ids_by_keyword, "map<string, array<int>>")
    rules = _typed_literal(
        [
            {
                "rule": rule_id,
                **rule._asdict(),
                "pattern": f"(?<= )(?:{rule.pattern})(?= )",
            }
            for rule_id, rule in enumerate(signatures)
        ],
        "array<struct<rule: int, label: string, pattern: string, priority: int, is_base: boolean>>",
    )

    # Outside A-Z, only the Kelvin sign lowercases to pure ASCII. Word counts are unaffected.
    words = regexp_extract_all(lower(text_or_empty()), lit(WORD_PATTERN), 0)
    keywords = array_intersect("words", map_keys(keyword_index))
    rule_ids = array_distinct(
        flatten(transform(keywords, lambda keyword: keyword_index[keyword]))
    )
    normalized_text = concat(lit(" "), array_join("words", " "), lit(" "))
    return (
        docs.select(col("doc_id").cast("long"), words.alias("words"))
        .withColumn("rules", transform(rule_ids, lambda rule_id: rules[rule_id]))
        .withColumn("spaced", when(size("rules") > 0, normalized_text))
        .select(
            monotonically_increasing_id().alias("row"),
            "doc_id",
            size("words").cast("long").alias("n_words"),
            flatten(transform("rules", _find_rule_matches)).alias("found"),
        )
    )


def _find_rule_matches(rule: Column) -> Column:
    """Find a rule's matches in `spaced`, marking them to get all word offsets in a single pass."""
    marked_words = split(
        regexp_replace("spaced", rule["pattern"], lit(f"{MATCH_MARKER}$0")), " "
    )
    start_offsets = transform(
        marked_words,
        lambda word, i: when(word.startswith(MATCH_MARKER), i.cast("long") - 1),
    )
    return zip_with(
        array_compact(start_offsets),
        regexp_extract_all("spaced", rule["pattern"], 0),
        lambda start, match: struct(
            start.alias("first_word"),
            (start + size(split(match, " "))).alias("end_word"),
            *[
                rule[name].alias(name)
                for name in ("rule", "label", "priority", "is_base")
            ],
        ),
    )


def _resolve_overlaps(detections: DataFrame) -> DataFrame:
    """Flag suppressed detections using one forward and one backward window pass per document."""
    start = col("first_word")
    end = col("end_word")
    priority = col("priority")
    preceding_window = Window.partitionBy("row").rowsBetween(
        Window.unboundedPreceding, -1
    )
    forward_window = preceding_window.orderBy(start, end.desc(), "rule")
    backward_window = preceding_window.orderBy(start.desc(), end, desc("rule"))

    def is_suppressed_by(level: int) -> Column:
        max_prev_end = F.max(when(priority == level, end)).over(forward_window)
        min_next_start = F.min(when(priority == level, start)).over(backward_window)
        is_overlapped = (priority < level) & (
            (max_prev_end > start) | (min_next_start < end)
        )
        return is_overlapped | ((priority == level) & (max_prev_end >= end))

    suppressed = reduce(or_, (is_suppressed_by(level.value) for level in Evidence))
    return detections.withColumn("suppressed", coalesce(suppressed, lit(False)))
