"""Remove exact and near-duplicate lines using a deletion-neighbourhood join.

Two distinct lines are one edit apart if and only if they become equal after deleting one character
from both at the same position, or one from the longer line only. See Bocek, Hunt and Stiller, "Fast
Similarity Search in Large Dictionaries" (2007). These deletion variants are hashed into join keys,
each variant is joined to the earliest line that produces it, and the edit distance is verified.

One key per character would be many times larger than the corpus, so variants are generated in
stages. All variants with a deletion in the same range share the text outside that range. If no
other line shares that text, none of them can match and the range is pruned. This filter is applied
to halves, then to short ranges, and finally to single characters, where the outside text is the
variant itself. Pruning introduces no false negatives.

The two-edit case is similar. Each variant has two gaps (edit positions), where a line has either
one character or none. At least one third of the line is unchanged, and the ranges containing the
two gaps are narrowed together.

Uses only DataFrame and SQL functions.
"""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    collect_set,
    count,
    explode,
    expr,
    first,
    length,
    lit,
    posexplode,
    sort_array,
    split,
    struct,
    xxhash64,
)

from shoptrail.llm.documents import DOC_KEY, select_keyed_texts
from shoptrail.llm.joins import join_stored
from shoptrail.operators.frames import union_all
from shoptrail.operators.skew import task_count
from shoptrail.sources.scratch import scratch_table

TRIM_CHARS = " \t\v\f\r"

# Number of subranges that each stage splits a range of `width` characters into. The middle stage
# also keeps the cost of hashing a very long line well below quadratic in its length.
SPLIT_COUNT_EXPRS = ("2", "int(ceil(sqrt(width)))", "width")

# With two gaps, each stage emits one row per pair of subranges, so keep the split count small.
GAP_PARTS = 4


def remove_repeated_lines(docs: DataFrame, max_edits: int = 1) -> DataFrame:
    """Remove each line within `max_edits` (0 to 2) character edits of an earlier line of the input.

    Lines are split on line feeds, trimmed for comparison, and ordered by doc_id and position. Blank
    lines are kept. Null ids sort last, and different texts with the same id are ordered by hash.
    Rows with the same id and text are treated as one document and get the same result.

    Returns one row per input row: doc_id, n_lines, n_removed, removed_lines (zero-based) and the
    remaining text. A null or empty text has no lines and is returned as an empty string.
    """
    if max_edits not in (0, 1, 2):
        raise ValueError("max_edits must be 0, 1 or 2")
    texts = select_keyed_texts(docs)
    occurrences = scratch_table(_hash_line_occurrences(texts, max_edits))
    distinct_lines = scratch_table(
        occurrences.groupBy("digest").agg(
            F.min("place").alias("earliest"),
            count("*").alias("copies"),
            first("outsides").alias("outsides"),
        )
    )
    duplicate_digests = distinct_lines.filter("copies > 1").select("digest", "earliest")
    duplicates = join_stored(
        occurrences.drop("outsides"), duplicate_digests, ["digest"], "inner"
    )
    removals = duplicates.filter("place != earliest").select("place")
    if max_edits:
        find_near_duplicates = (
            _find_one_edit_duplicates if max_edits == 1 else _find_two_edit_duplicates
        )
        removals = removals.union(
            find_near_duplicates(
                scratch_table(_find_candidate_lines(texts, distinct_lines))
            )
        )

    line_numbers = sort_array(collect_set("number")).alias("removed")
    removals_by_doc = scratch_table(
        removals.select("place.*").groupBy(*DOC_KEY).agg(line_numbers)
    )
    split_docs = join_stored(texts, removals_by_doc, DOC_KEY, "left").selectExpr(
        "doc_id",
        "text = '' AS is_empty",
        r"split(text, '\n') AS lines",
        "coalesce(removed, array()) AS removed_lines",
    )
    remaining_lines_expr = "transform(array_except(sequence(0, size(lines) - 1), removed_lines), n -> lines[n])"
    return split_docs.selectExpr(
        "doc_id",
        "if(is_empty, 0L, size(lines)) AS n_lines",
        "bigint(size(removed_lines)) AS n_removed",
        "removed_lines",
        rf"array_join({remaining_lines_expr}, '\n') AS text",
    )


def _position_and_line_columns(line: Column) -> tuple[Column, Column]:
    return struct(*DOC_KEY, "number").alias("place"), btrim(
        line, lit(TRIM_CHARS)
    ).alias("line")


def _hash_line_occurrences(texts: DataFrame, max_edits: int) -> DataFrame:
    """Compute a 128-bit digest and segment hashes (blocking keys) for each non-blank line.

    When a variant with k gaps is split into k + 1 segments, some segment n has exactly n gaps
    before it and contains none, so the edits leave it unchanged.
    """
    lines = (
        texts.select(*DOC_KEY, posexplode(split("text", "\n")).alias("number", "line"))
        .select(*_position_and_line_columns(col("line")))
        .filter("line != ''")
        .withColumn("length", length("line"))
    )
    segment_exprs = dict.fromkeys(
        _segment_hash_expr(index, missing_flags)
        for missing_flags in product((0, 1), repeat=max_edits)
        for index in range(max_edits + 1)
    )
    return lines.selectExpr(
        "place",
        "struct(xxhash64(0, line), xxhash64(1, line)) AS digest",
        f"array({', '.join(segment_exprs)}) AS outsides",
    )


def _segment_hash_expr(index: int, missing_flags: tuple[int, ...]) -> str:
    """Build SQL to hash a line's segment `index`. `missing_flags` marks gaps with no character."""
    width = f"(length + {sum(missing_flags)})"
    start, end = (
        f"int({boundary}L * {width} div {len(missing_flags) + 1})"
        for boundary in (index, index + 1)
    )
    segment = (
        f"substr(line, {start} - {sum(missing_flags[:index])} + 1, {end} - {start})"
    )
    return f"xxhash64({width}, {index}, {segment})"


def _find_candidate_lines(texts: DataFrame, distinct_lines: DataFrame) -> DataFrame:
    """Return the position and text of each distinct line sharing a segment hash with another."""
    segments = distinct_lines.select("earliest", explode("outsides").alias("outside"))
    positions = _filter_shared_hashes(segments).select("earliest.*")
    candidates_by_doc = positions.groupBy(*DOC_KEY).agg(
        collect_set("number").alias("numbers")
    )
    return (
        join_stored(texts, scratch_table(candidates_by_doc), DOC_KEY, "inner")
        .withColumn("lines", split("text", "\n"))
        .withColumn("number", explode("numbers"))
        .select(*_position_and_line_columns(col("lines")[col("number")]))
        .distinct()
    )


def _find_one_edit_duplicates(lines: DataFrame) -> DataFrame:
    """Return the positions of distinct `lines` that are one edit from an earlier line."""
    # Emit each line twice: once to delete a character, and once as already missing one.
    gap_ranges = lines.selectExpr("*", "explode(array(0, 1)) AS missing").selectExpr(
        "place",
        "missing",
        "line AS inside",
        "0 AS start",
        "length(line) + missing AS width",
        "bigint(length(line) + missing) AS outside",
    )
    for split_count_expr in SPLIT_COUNT_EXPRS:
        gap_ranges = scratch_table(
            _filter_shared_hashes(_split_gap_ranges(gap_ranges, split_count_expr))
        )

    variants = gap_ranges.selectExpr("outside AS variant", "place", "start")
    first_occurrences = variants.groupBy("variant").agg(F.min("place").alias("earlier"))
    candidate_pairs = (
        join_stored(variants, scratch_table(first_occurrences), ["variant"], "inner")
        .filter("place != earlier")
        .join(lines.toDF("earlier", "other"), "earlier")
        .join(lines, "place")
        .withColumn("tail", expr("greatest(length(line), length(other)) - start - 1"))
    )
    # Strip common prefixes and suffixes: they don't affect the distance but slow down levenshtein.
    middle_exprs = (
        f"substr({x}, start + 1, length({x}) - start - tail)" for x in ("line", "other")
    )
    return candidate_pairs.filter(
        "left(line, start) = left(other, start) AND right(line, tail) = right(other, tail) "
        f"AND levenshtein({', '.join(middle_exprs)}) <= 1"
    ).select("place")


def _split_gap_ranges(gap_ranges: DataFrame, split_count_expr: str) -> DataFrame:
    """Split each range into up to `split_count_expr` subranges and hash the text outside each."""
    return (
        gap_ranges.selectExpr("*", f"least({split_count_expr}, width) AS parts")
        .selectExpr("*", "explode(sequence(0L, parts - 1)) AS n")
        .selectExpr(
            "*", "int(n * width div parts) AS a", "int((n + 1) * width div parts) AS b"
        )
        .selectExpr(
            "place",
            "missing",
            "substr(inside, a + 1, b - a - missing) AS inside",
            "start + a AS start",
            "b - a AS width",
            "xxhash64(outside, n, left(inside, a), substr(inside, b - missing + 1)) AS outside",
        )
    )


def _filter_shared_hashes(df: DataFrame) -> DataFrame:
    """Keep rows whose `outside` hash occurs more than once."""
    shared_hashes = df.groupBy("outside").count().filter("count > 1").select("outside")
    return join_stored(df, scratch_table(shared_hashes), ["outside"], "left_semi")


def _find_two_edit_duplicates(lines: DataFrame) -> DataFrame:
    """Return the positions of distinct `lines` that are within two edits of an earlier line."""
    variants = _find_two_gap_variants(lines)
    first_occurrences = variants.groupBy("outside").agg(
        F.min(struct("place", "missing1")).alias("first")
    )
    candidate_pairs = (
        join_stored(variants, scratch_table(first_occurrences), ["outside"], "inner")
        .selectExpr("*", "first.place AS earlier", "first.missing1 AS other_missing1")
        .filter("place != earlier")
        .dropDuplicates(["place", "earlier"])
    )
    earlier_lines = lines.toDF("earlier", "other")
    line_pairs = join_stored(
        scratch_table(candidate_pairs), earlier_lines, ["earlier"], "inner"
    ).join(lines, "place")
    return line_pairs.filter(
        "left(line, head) = left(other, head) AND right(line, tail) = right(other, tail) AND "
        "substr(line, head + 2 - missing1, middle) = "
        "substr(other, head + 2 - other_missing1, middle)"
    ).select("place")


def _find_two_gap_variants(lines: DataFrame) -> DataFrame:
    """Find two-gap variants shared across lines, with their prefix, middle and suffix lengths."""
    gap_ranges = (
        lines.repartition(task_count(lines.sparkSession), "place")
        .selectExpr("*", "explode(array(0, 1)) AS missing1")
        .selectExpr("*", "explode(array(0, 1)) AS missing2")
        .withColumnRenamed("line", "inside")
        .withColumn("width", expr("length(inside) + missing1 + missing2"))
        .withColumn("outside", col("width").cast("long"))
        .withColumns(dict.fromkeys(("border", "head", "middle", "tail"), lit(0)))
        .filter("width >= 2")
    )
    variant_dfs = []
    while True:
        gap_ranges = scratch_table(
            _filter_hashes_shared_across_lines(_split_gap_range_pairs(gap_ranges))
        )
        variant_dfs.append(gap_ranges.filter("width = 2"))
        gap_ranges = gap_ranges.filter("width > 2")
        if gap_ranges.isEmpty():
            return union_all(variant_dfs).drop("inside", "width", "border", "missing2")


def _split_gap_range_pairs(gap_ranges: DataFrame) -> DataFrame:
    """Split gap ranges into subrange pairs, [a1, b1) and [a2, b2), and hash the text outside them.

    `inside` holds the first gap's range up to `border` and the second gap's range after it.
    `border` is 0 while both gaps are in the same range.
    """
    for gap, start, size in (
        (1, "0", "if(border = 0, width, border)"),
        (2, "border", "(width - border)"),
    ):
        split_count_expr = f"least({GAP_PARTS}, {size})"
        gap_ranges = gap_ranges.selectExpr(
            "*", f"explode(sequence(0L, {split_count_expr} - 1)) AS n{gap}"
        ).selectExpr(
            "*",
            f"{start} + int(n{gap} * {size} div {split_count_expr}) AS a{gap}",
            f"{start} + int((n{gap} + 1) * {size} div {split_count_expr}) AS b{gap}",
        )
    return (
        gap_ranges.filter("b1 <= a2 OR (a1 = a2 AND b1 - a1 >= 2)")
        .selectExpr(
            "*", "greatest(a2 - b1, 0) AS skipped", "b2 - missing1 - missing2 AS stop"
        )
        .selectExpr(
            "place",
            "missing1",
            "missing2",
            "if(a1 = a2, substr(inside, a1 + 1, stop - a1), "
            "substr(inside, a1 + 1, b1 - a1 - missing1) || "
            "substr(inside, a2 - missing1 + 1, b2 - a2 - missing2)) AS inside",
            "b2 - a1 - skipped AS width",
            "if(a1 = a2, 0, b1 - a1) AS border",
            "head + a1 AS head",
            "middle + skipped AS middle",
            "tail + width - b2 AS tail",
            "xxhash64(outside, n1, n2, left(inside, a1), "
            "substr(inside, b1 - missing1 + 1, skipped), substr(inside, stop + 1)) AS outside",
        )
    )


def _filter_hashes_shared_across_lines(df: DataFrame) -> DataFrame:
    """Keep rows whose `outside` hash occurs in another line, as two gaps allow self-matches."""
    line_id = xxhash64("place")
    hashes = df.groupBy("outside").agg(
        (F.min(line_id) != F.max(line_id)).alias("is_shared")
    )
    shared_hashes = hashes.filter("is_shared").select("outside")
    return join_stored(df, scratch_table(shared_hashes), ["outside"], "left_semi")
