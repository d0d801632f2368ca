"""Small input tables for tests. All IDs, amounts and malformed lines are synthetic."""

import json
import random
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoptrail.plans.silver import parse_events, filter_valid_rows
from shoptrail.sources.schemas import (
    BRONZE_SCHEMA,
    INPUT_SCHEMAS,
    RAW_FIELDS,
    SOURCE_NAMES,
)

START = datetime(2024, 12, 1, tzinfo=timezone.utc)
HEADER = ",".join(SOURCE_NAMES.values())


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def event(
    user_id: str | None = "ann",
    event_type: str | None = "page_view",
    event_time: str | None = "2025-01-10 10:00:00",
    loaded: str | datetime = "2025-01-10 12:00:00",
    **fields: str | None,
) -> dict:
    """Build a bronze event row."""
    loaded = utc(loaded) if isinstance(loaded, str) else loaded
    return {
        "user_id": user_id,
        "session_id": "s1",
        "event_time": event_time,
        "event_type": event_type,
        "product_id": None,
        "amount": None,
        "outcome": None,
        "ingestion_timestamp": loaded,
        "source_file": "web.csv",
        "ingestion_date": loaded.date(),
    } | fields


def arrow_table(rows: Iterable[dict | tuple], schema: StructType) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable, schema: StructType | str = BRONZE_SCHEMA
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def make_events_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return parse_events(filter_valid_rows(make_df(spark, rows)))


def write_data_dir(folder: Path, **tables: Sequence) -> str:
    """Write each input table to `folder` as three Parquet files. Omitted tables are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        rows = tables.get(name, [])
        (folder / f"{name}.parquet").mkdir(parents=True)
        for part in range(3):
            path = folder / f"{name}.parquet" / f"part-{part}.parquet"
            pq.write_table(arrow_table(rows[part::3], schema), path)
    return str(folder)


def _format_timestamp_randomly(timestamp: datetime, rng: random.Random) -> str | None:
    offset_timestamp = timestamp.astimezone(timezone(timedelta(hours=5, minutes=30)))
    standard = f"{timestamp:%Y-%m-%d %H:%M:%S}"
    variants = [
        f" {standard} ",
        f"{standard}.25",
        f"{timestamp:%Y-%m-%dT%H:%M:%S}Z",
        offset_timestamp.isoformat(),
    ]
    invalid = rng.choice(
        [None, "n/a", "2025-02-30 10:00:00", "10:22:00", f"{standard} UTC"]
    )
    return rng.choice([standard] * 10 + variants + [f"{timestamp:%Y-%m-%d}", invalid])


def _random_events(rng: random.Random, count: int) -> list[dict]:
    users = [f"u{n}" for n in range(25)] + [
        "visitor",
        "",
        "  ",
        "U1",
        "～",
        "\U0001f600",
        None,
    ]
    event_types = ["product_view"] * 6 + ["add_to_cart", "purchase", "page_view"] * 3
    event_types += ["search", "Purchase", "purchase ", "a>b", None]
    products = [f"p{n}" for n in range(12)] + ["p0"] * 8 + ["é", "é", " ", None]
    amounts = [
        "10.00",
        "10.00",
        "0.5",
        "0",
        "-4.10",
        "1.005",
        " 7 ",
        "99.994",
        "12,50",
        None,
    ]
    rows = []
    for _ in range(count):
        day = rng.choice([0, 1, 2, 8, 31, 32, 38, 61, 95, 96, 98])
        event_time = START + timedelta(
            days=day, hours=22, minutes=15 * rng.randrange(12)
        )
        ingestion_day = day + rng.choice([1] * 8 + [0, 2])
        ingestion_time = START + timedelta(
            days=ingestion_day, hours=rng.choice([2, 23])
        )
        user = rng.choice(users)
        session = rng.choice(
            [f"{user}-{day // 30}"] * 30 + [None, "", "undefined", f"shared{day}"]
        )
        if rng.random() < 0.4:
            user, session = "crawler", "endless"
        rows.append(
            event(
                user,
                rng.choice(event_types),
                _format_timestamp_randomly(event_time, rng),
                ingestion_time,
                session_id=session,
                product_id=rng.choice(products),
                amount=rng.choice(amounts),
                outcome=rng.choice([None, "success", "failure", "Failure"]),
                source_file=rng.choice(
                    ["web.csv", "web.csv", "Web.csv", f"day {day}.csv"]
                ),
            )
        )
    return rows


def _boundary_events() -> list[dict]:
    """Build events exactly at, and one microsecond past, the visit, cart and lateness thresholds."""
    common_fields = {
        "product_id": "edge",
        "amount": "5",
        "loaded": "2025-01-02 02:00:00",
    }
    return [
        event("edge", "add_to_cart", "2025-01-01 23:30:00", **common_fields),
        event("edge", "add_to_cart", "2025-01-01 23:29:59.999999", **common_fields),
        event("edge", "page_view", "2025-01-02 00:00:00", **common_fields),
        event("edge", "purchase", "2025-01-02 00:30:00", **common_fields),
        event("edge", "add_to_cart", "2025-01-02 00:30:00", **common_fields),
        event("edge", "page_view", "2025-01-02 01:00:00.000001", **common_fields),
        event("just in time", "add_to_cart", "2025-01-01 02:00:00", **common_fields),
        event(
            "just late", "add_to_cart", "2025-01-01 01:59:59.999999", **common_fields
        ),
        event("old clock", "product_view", "1969-12-31 23:59:59.5", **common_fields),
        event("unpriced", "purchase", None, product_id="edge", amount="n/a"),
    ]


def _make_landing_lines(rows: Sequence[dict]) -> list[tuple]:
    def format_csv_field(value: str | None) -> str:
        return (
            ""
            if value is None
            else f'"{value}"' if "," in value or not value else value
        )

    csv_lines = [
        ",".join(format_csv_field(row[name]) for name in RAW_FIELDS) for row in rows
    ]
    csv_lines += [
        "",
        "   ",
        HEADER,
        "ann",
        ",,,,,,",
        '#a,b,c,"d,e",,,,',
        "a\\,b,c,d,e,f,g,h,i",
        "a,b,",
    ]
    files = {
        "a.csv": [HEADER, *csv_lines[::2]],
        "b c.csv": [HEADER, *csv_lines[1::2]],
        "d.csv": [HEADER],
    }
    return [
        (name, n, text)
        for name, lines in files.items()
        for n, text in enumerate(lines, 1)
    ]


def _make_messages(rows: Sequence[dict]) -> list[tuple]:
    payloads = [
        json.dumps(
            {"Device": {"UserID": "x"}}
            | {key: row[f] for f, key in SOURCE_NAMES.items()}
        )
        for row in rows
    ]
    valid_json = '{"UserID": "ann", "EventType": "login"}'
    payloads += [
        None,
        "",
        "{}",
        "null",
        "ping",
        f"[{valid_json}]",
        valid_json[:-1],
        f"{valid_json} x",
        valid_json * 2,
    ]
    payloads += [
        f" {valid_json} ",
        valid_json,
        valid_json,
        valid_json.lower(),
        valid_json.replace('"', "'"),
        f"{valid_json}]",
    ]
    payloads += [f"{valid_json},null] junk", f"{valid_json},{valid_json}] junk"]
    messages = [
        (n, START + timedelta(hours=2 * n), payload)
        for n, payload in enumerate(payloads)
    ]
    return messages + messages[::4] + messages[:1] * 40


def _make_prior_star(rng: random.Random) -> dict[str, list[tuple]]:
    times = [None, *(START - timedelta(days=n) for n in range(1, 4))]
    event_ids = [
        *range(-3, 64),
        *range(65, 128),
        128,
        191,
        192,
        256,
        1000,
        1000,
        7,
        7,
        7,
    ]
    facts = [
        (
            event_id,
            rng.choice(["u1", "u2", "u3", "gone", None]),
            rng.choice(["u1-0", "old", None]),
            rng.choice(["p1", "p2", "retired", None]),
            rng.choice(["page_view", "product_view", "purchase", None]),
            rng.choice([Decimal("9.99"), None]),
            None,
            rng.choice(times),
        )
        for event_id in event_ids
    ]
    facts.append((2000, "exact", None, None, "login", None, None, times[1]))
    return {
        "prior_facts": facts + facts[:2],
        "prior_users": [
            ("u1", times[3], times[1], 4),
            ("u2", None, None, 0),
            ("idle", None, times[1], 1),
        ],
        "prior_sessions": [
            ("u1-0", "u1", times[3], times[1], 4),
            (None, "u2", None, None, 2),
            (None, "exact", times[1], times[1], 1),
            ("unused", "idle", times[2], times[2], 1),
        ],
        "prior_products": [("p1",), ("P2",), ("unsold",)],
    }


def make_edge_case_tables() -> dict[str, list]:
    """Build tables with dirty data, ties, duplicates and skew (over a third of events in one session)."""
    rng = random.Random(7)
    rows = _random_events(rng, 900)
    purchase_fields = {"session_id": "endless", "product_id": "p0", "amount": "1"}
    duplicate_event = event(
        "crawler", "purchase", "2025-01-01 22:30:00", **purchase_fields
    )
    bronze_rows = rows + rows[:60] + [duplicate_event] * 200 + _boundary_events()
    rng.shuffle(bronze_rows)
    loaded_row_count = sum(row["source_file"] == "day 0.csv" for row in bronze_rows)
    return {
        "bronze_events": bronze_rows,
        "landing_lines": _make_landing_lines(_random_events(rng, 60)),
        "tracker_messages": _make_messages(_random_events(rng, 40)),
        "upload_receipts": [
            (1, "day 0.csv", START, loaded_row_count),
            (1, "day 0.csv", START, loaded_row_count),
            (2, "web.csv", START, 5),
            (3, "web.csv", START, 5),
            (4, "Web.csv", START, 2_000_000_000),
            (5, "Web.csv", START, 2_000_000_000),
            (6, "day 1.csv", START, None),
            (7, "day 1.csv", START, 1),
            (8, "lost.csv", START, 3),
        ],
        "validation_rules": [
            (1, "user", "user_id", "not_null", None, None, None),
            (2, "paid", "amount", "not_null", ["purchase", None], None, None),
            (3, "outcome", "outcome", "one_of", None, ["success", None, "it's"], None),
            (4, "nothing allowed", "amount", "one_of", ["page_view"], None, None),
            (5, "no types", "amount", "not_null", [], None, None),
            (6, "short", "user_id", "max_length", None, None, 1),
            (7, "no limit", "user_id", "max_length", None, None, None),
            (8, "unknown kind", "user_id", "regex", None, None, None),
            (9, "unknown field", "source_file", "not_null", None, None, None),
        ],
        "quality_thresholds": [
            (1, "user_id", None, Decimal("3.00"), "warning"),
            (2, "user_id", None, Decimal("10.00"), "critical"),
            (3, "amount", "purchase", Decimal("12.50"), "critical"),
            (4, "event_type", None, Decimal("0.00"), "warning"),
            (5, "amount", "refund", Decimal("0.00"), "warning"),
            (6, "source_file", None, Decimal("0.00"), "warning"),
        ],
        **_make_prior_star(rng),
    }
