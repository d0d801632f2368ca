"""Export the gold layer as a release for bulk loading into a columnar warehouse.

Bulk loading Parquet from shared storage is much faster than inserting rows over a connection. A
release is an immutable directory containing a copy of the six tables, `load.sql`, which reloads
them in one transaction, and `manifest.json`, which is written last to mark the release complete.
"""

import json

from pyspark.sql import DataFrame

from shoptrail.operators.frames import run_concurrently
from shoptrail.plans.gold import StarSchema
from shoptrail.sources.locations import Location
from shoptrail.sources.schemas import GOLD_SCHEMAS
from shoptrail.sources.table import Table

# Maps gold table names to warehouse table names.
WAREHOUSE_NAMES = {
    "users": "dim_users",
    "sessions": "dim_sessions",
    "products": "dim_products",
    "event_types": "dim_event_types",
    "time": "dim_time",
    "events": "fact_events",
}

# Maps Spark types to standard SQL types where the names differ.
SQL_TYPES = {
    "string": "varchar",
    "int": "integer",
    "timestamp": "timestamp with time zone",
}

COPY_STATEMENT = "COPY {table} FROM '{folder}/*.parquet' (FORMAT PARQUET)"
MANIFEST = "manifest.json"
MANIFEST_SCHEMA = (
    "table_name string, warehouse_table string, row_count bigint, columns string"
)


def export_release(
    star: StarSchema, release_path: str, copy_statement: str = COPY_STATEMENT
) -> DataFrame:
    """Export the star schema, or complete an interrupted export, and return the release manifest.

    `copy_statement` is the warehouse's bulk load command, with {table} and {folder} placeholders.
    """
    release_dir = Location(star.spark, release_path)
    if not (release_dir / MANIFEST).exists():
        entries = run_concurrently(
            star.spark,
            lambda name: _export_table(star, name, release_dir),
            GOLD_SCHEMAS,
        )
        if not (release_dir / "load.sql").exists():
            release_dir.add_file(
                "load.sql", _build_load_script(entries, release_dir, copy_statement)
            )
        release_dir.add_file(
            MANIFEST, "".join(f"{json.dumps(entry)}\n" for entry in entries)
        )
    return star.spark.read.schema(MANIFEST_SCHEMA).json(str(release_dir / MANIFEST))


def _export_table(star: StarSchema, name: str, release_dir: Location) -> dict:
    source = star.tables[name].read()
    target = Table(
        star.spark, str(release_dir / WAREHOUSE_NAMES[name]), GOLD_SCHEMAS[name]
    )
    target.replace(source)
    row_count = target.read().count()
    if row_count != source.count():
        raise RuntimeError(f"the exported copy of {name} is incomplete")
    column_defs = [
        f'"{column}" {SQL_TYPES.get(dtype, dtype)}' for column, dtype in source.dtypes
    ]
    return {
        "table_name": name,
        "warehouse_table": WAREHOUSE_NAMES[name],
        "row_count": row_count,
        "columns": ", ".join(column_defs),
    }


def _build_load_script(
    entries: list[dict], release_dir: Location, copy_statement: str
) -> str:
    statements = ["BEGIN"]
    for entry in entries:
        table = entry["warehouse_table"]
        escaped_path = str(release_dir / table).replace("'", "''")
        statements += [
            f"CREATE TABLE IF NOT EXISTS {table} ({entry['columns']})",
            f"DELETE FROM {table}",
            copy_statement.format(table=table, folder=escaped_path),
        ]
    return "".join(f"{statement};\n" for statement in [*statements, "COMMIT"])
