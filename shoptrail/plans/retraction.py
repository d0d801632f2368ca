"""Retraction of duplicate or faulty loads from the silver and gold tables.

Silver is updated last, so it still identifies the rows to retract if an interrupted job is rerun.
Fact deletes are idempotent per retraction, and dimensions are recomputed from the remaining facts.
"""

import hashlib
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, struct, xxhash64

from shoptrail.operators.frames import (
    create_literal_df,
    null_safe_join,
    run_concurrently,
)
from shoptrail.operators.joins import join_stored
from shoptrail.operators.ordering import number_duplicates
from shoptrail.operators.skew import lookup_join
from shoptrail.plans.bronze import LOAD_KEY, event_layer
from shoptrail.plans.gold import DIMENSIONS, StarSchema
from shoptrail.plans.incremental import SESSIONS, USERS
from shoptrail.plans.silver import parse_events
from shoptrail.quality.star import DIMENSION_KEYS, verify_star
from shoptrail.sources.schemas import BRONZE_SCHEMA, FACT_ORDER
from shoptrail.sources.scratch import checkpoint, scratch_scope, scratch_table
from shoptrail.sources.table import Table, distinct_dates

ACTIVITY_DIMENSIONS = {"users": USERS, "sessions": SESSIONS}
REPORT_SCHEMA = (
    "table_name string, rows_before long, deleted_rows long, updated_rows long, "
    "retimed_rows long, row_count long"
)


class CorrectionCounts(NamedTuple):
    """Counts of remaining dimension rows with any change, and with changed timestamps."""

    updated_rows: int = 0
    retimed_rows: int = 0


def retract_loads(loads: DataFrame, silver_path: str, gold_path: str) -> DataFrame:
    """Retract `loads` (source_file, ingestion_date, ingestion_timestamp) from silver and gold.

    Gold must be in sync with silver for the affected dates. Remaining facts keep their ids. Returns
    the row counts before and after this call, and the change counts, for silver and each gold table.
    """
    spark = loads.sparkSession
    silver = event_layer(spark, silver_path)
    star = StarSchema(spark, gold_path)
    tables = {"silver": silver, **star.tables}
    for table in tables.values():
        table.recover()
    counts_before = run_concurrently(
        spark, lambda table: table.read().count(), tables.values()
    )
    loads = checkpoint(loads.select(*LOAD_KEY).distinct())
    with scratch_scope():
        silver_df = silver.read_dates(distinct_dates(loads, "ingestion_date"))
        withdrawn = scratch_table(
            parse_events(lookup_join(silver_df, loads, LOAD_KEY, "left_semi"))
        )
        corrections = {}
        if dates := distinct_dates(withdrawn, "ingestion_date"):
            _delete_facts(
                star.tables["events"],
                withdrawn,
                _retraction_batch_id(star, silver_df, loads),
            )
            correction_counts = run_concurrently(
                spark, partial(_recompute_dimension_rows, star, withdrawn), DIMENSIONS
            )
            corrections = dict(zip(DIMENSIONS, correction_counts))
            remaining_df = lookup_join(
                silver.read_dates(dates), loads, LOAD_KEY, "left_anti"
            )
            # Keep empty partition directories, or the next incremental run would reload those dates.
            silver.replace_dates(
                remaining_df.select(*BRONZE_SCHEMA.names), dates, keep_folders=True
            )
    counts_after = {
        "silver": silver.read().count(),
        **verify_star(star.read(), gapless=False),
    }
    report = [
        {
            "table_name": name,
            "rows_before": rows_before,
            "deleted_rows": rows_before - counts_after[name],
            **corrections.get(name, CorrectionCounts())._asdict(),
            "row_count": counts_after[name],
        }
        for name, rows_before in zip(tables, counts_before)
    ]
    return create_literal_df(spark, report, REPORT_SCHEMA)


def _retraction_batch_id(
    star: StarSchema, silver_df: DataFrame, loads: DataFrame
) -> str:
    """Return a batch id that is stable across retries but changes if a rebuild restores loads."""
    state = (
        star.tables["events"].note().get("build"),
        sorted(path.rpartition("/")[2] for path in silver_df.inputFiles()),
        loads.agg(bit_xor(xxhash64(*LOAD_KEY))).first()[0],
    )
    return f"retraction-{hashlib.sha256(repr(state).encode()).hexdigest()}"


def _delete_facts(facts: Table, withdrawn: DataFrame, batch_id: str) -> None:
    """Delete one fact row per retracted event, rewriting only the affected files."""
    if not facts.needs(batch_id):
        return
    join_key = struct(*FACT_ORDER).alias("values")
    delete_counts = scratch_table(withdrawn.groupBy(join_key).count())
    existing_df = facts.read_files().select("event_id", "file_name", join_key)
    matched_df = join_stored(existing_df, delete_counts, ["values"], "inner")
    numbered_df = number_duplicates(scratch_table(matched_df), ["values"], ["event_id"])
    deletes_df = scratch_table(
        numbered_df.filter("copy_no < count").select("event_id", "file_name")
    )
    files = [name for (name,) in deletes_df.select("file_name").distinct().collect()]
    remaining_df = join_stored(
        facts.read_files(files), deletes_df.drop("file_name"), ["event_id"], "left_anti"
    )
    sorted_df = remaining_df.select(*facts.schema.names).sortWithinPartitions(
        "event_id"
    )
    facts.replace_files(sorted_df, files, batch_id)


def _recompute_dimension_rows(
    star: StarSchema, withdrawn: DataFrame, name: str
) -> CorrectionCounts:
    """Recompute the rows for the retracted events' keys, dropping keys that no fact references."""
    join_key = struct(*DIMENSION_KEYS[name]).alias("key")
    affected_keys = scratch_table(withdrawn.select(join_key).distinct())

    def join_affected_keys(df: DataFrame, how: str) -> DataFrame:
        return join_stored(df.select("*", join_key), affected_keys, ["key"], how).drop(
            "key"
        )

    existing_df = star.tables[name].read()
    corrections = CorrectionCounts()
    new_df = scratch_table(
        DIMENSIONS[name](join_affected_keys(star.tables["events"].read(), "left_semi"))
    )
    if dimension := ACTIVITY_DIMENSIONS.get(name):
        key_and_time_cols = [*dimension.key, dimension.first, dimension.last]
        old_df = scratch_table(join_affected_keys(existing_df, "left_semi"))
        diffs = (
            null_safe_join(new_df, old_df, cols, "left_anti")
            for cols in (new_df.columns, key_and_time_cols)
        )
        corrections = CorrectionCounts(*(df.count() for df in diffs))
    star.write_dimension(
        name, join_affected_keys(existing_df, "left_anti").unionByName(new_df)
    )
    return corrections
