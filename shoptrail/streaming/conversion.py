"""Streaming conversion metrics: the cumulative funnel and cart abandonment."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, unix_micros, when, zeroifnull

from shoptrail.analytics.funnels import STAGE_COLUMNS
from shoptrail.functions.events import (
    CART,
    PURCHASE,
    VIEW,
    is_event_type,
    timestamp_if_type,
    filter_valid_timestamps,
)
from shoptrail.functions.ratios import rounded_percent
from shoptrail.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    add_days_clamped,
    event_date,
    micros_between,
    time_bucket,
)
from shoptrail.operators.dates import on_dates
from shoptrail.operators.frames import cached, union_all
from shoptrail.operators.ordering import PrecedingAggregate, add_window_measures
from shoptrail.operators.skew import measure_skew, salted_join
from shoptrail.plans.silver import parse_events, filter_valid_rows
from shoptrail.quality.arrival import is_late
from shoptrail.sources.schemas import (
    DATE,
    DOUBLE,
    BOOLEAN,
    LONG,
    TEXT,
    TIMESTAMP,
    columns,
)
from shoptrail.sources.state import (
    HistoryTable,
    KeyedTable,
    first_seen_hour,
    arrival_partition,
    with_batch_hour,
)
from shoptrail.sources.table import Table, distinct_dates
from shoptrail.streaming.job import StreamJob

# Maps each funnel stage to the column holding the ingestion date on which a user first reached it.
STAGE_DATE_COLUMNS = {VIEW: "viewed_on", CART: "carted_on", PURCHASE: "purchased_on"}
USER_STAGES_SCHEMA = columns(
    user_id=TEXT, **dict.fromkeys(STAGE_DATE_COLUMNS.values(), DATE)
)
FUNNEL_SCHEMA = columns(
    ingestion_date=DATE,
    **dict.fromkeys(STAGE_COLUMNS.values(), LONG),
    overall_conversion_pct=DOUBLE,
)

USER_PRODUCT_KEY = ("user_id", "product_id")
ACTIONS_SCHEMA = columns(
    event_date=DATE, user_id=TEXT, product_id=TEXT, event_type=TEXT, timestamp=TIMESTAMP
)
CARTS_SCHEMA = columns(
    user_id=TEXT,
    product_id=TEXT,
    cart_time=TIMESTAMP,
    purchase_time=TIMESTAMP,
    abandoned=BOOLEAN,
)
CONVERSION_WINDOW = MICROS_PER_HOUR


class LiveFunnel(StreamJob):
    """Maintain a `funnel` table with cumulative counts as of each ingestion date.

    Spark's state store tracks when each user first reached each stage, and `users` records the state
    already counted in the funnel. Each batch applies the delta between the two for its users.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        key_cols = ["user_id"]
        self.users = KeyedTable(
            spark,
            f"{path}/users",
            USER_STAGES_SCHEMA,
            key_cols,
            arrival_partition(key_cols),
        )
        self.funnel = Table(spark, f"{path}/funnel", FUNNEL_SCHEMA)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        ingestion_date = col("ingestion_date")
        stage_dates = [
            F.min(when(is_event_type(event_type), ingestion_date)).alias(name)
            for event_type, name in STAGE_DATE_COLUMNS.items()
        ]
        # Also emit a group per date, so that dates on which no user reaches a new stage get a row.
        grouping_keys = expr("stack(2, user_id, NULL, NULL, ingestion_date)")
        keyed_df = filter_valid_rows(stream_df).select(
            grouping_keys.alias("user_id", "day"), "event_type", ingestion_date
        )
        return (
            with_batch_hour(keyed_df)
            .groupBy("user_id", "day")
            .agg(*stage_dates, first_seen_hour())
        )

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        with cached(batch_df):
            updated_users_df = batch_df.dropna(subset="user_id")
            dates_df = batch_df.select(col("day").alias("ingestion_date")).dropna()
            delta_dfs = [
                _stage_deltas(updated_users_df, 1),
                _stage_deltas(self.users.lookup(updated_users_df), -1),
                dates_df,
            ]
            # Commit the funnel first: a retried batch needs the previous user state to compute deltas.
            self.funnel.replace(self._corrected(delta_dfs), batch_id)
            self.users.upsert(updated_users_df)

    def result(self) -> DataFrame:
        return self.funnel.read()

    def _corrected(self, delta_dfs: list[DataFrame]) -> DataFrame:
        # The unpartitioned windows process only one row per date.
        date_window = Window.orderBy("ingestion_date")
        stage_cols = STAGE_COLUMNS.values()
        daily_increments = {
            name: col(name) - lag(name, 1, 0).over(date_window) for name in stage_cols
        }
        conversion_pct = rounded_percent(STAGE_COLUMNS[PURCHASE], STAGE_COLUMNS[VIEW])
        return (
            union_all([self.funnel.read().withColumns(daily_increments), *delta_dfs])
            .groupBy("ingestion_date")
            .agg(*[zeroifnull(F.sum(name)).alias(name) for name in stage_cols])
            .withColumns({name: F.sum(name).over(date_window) for name in stage_cols})
            .withColumn("overall_conversion_pct", conversion_pct)
        )


def _stage_deltas(users_df: DataFrame, sign: int) -> DataFrame:
    """Return one row per user and reached stage, with its date and `sign` in that stage's column."""
    stage_dates_df = users_df.unpivot(
        [], list(STAGE_DATE_COLUMNS.values()), "stage", "ingestion_date"
    ).dropna()
    delta_cols = [
        when(col("stage") == STAGE_DATE_COLUMNS[event_type], sign).alias(name)
        for event_type, name in STAGE_COLUMNS.items()
    ]
    return stage_dates_df.select("ingestion_date", *delta_cols)


class CartConversion(StreamJob):
    """Maintain a `carts` table matching each cart addition to its first purchase within an hour, if any.

    A cart counts as abandoned until a matching purchase arrives in any batch. Events that are more
    than a day late are dropped.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.actions = HistoryTable(spark, f"{path}/actions", ACTIONS_SCHEMA)
        key_cols = [*USER_PRODUCT_KEY, "cart_time"]
        self.carts = KeyedTable(
            spark,
            f"{path}/carts",
            CARTS_SCHEMA,
            key_cols,
            time_bucket("cart_time", MICROS_PER_DAY),
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        actions_df = filter_valid_timestamps(
            parse_events(filter_valid_rows(stream_df)).filter(
                is_event_type(CART, PURCHASE)
            )
        )
        return actions_df.filter(~is_late()).select(
            event_date(), *ACTIONS_SCHEMA.names[1:]
        )

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        with cached(batch_df.distinct()) as new_actions_df:
            self.actions.append(new_actions_df, batch_id)
            # The conversion window can span midnight: look back a day for carts, then ahead for purchases.
            cart_days = _with_adjacent_days(
                distinct_dates(new_actions_df, "event_date"), -1
            )
            history_df = self.actions.read_days(_with_adjacent_days(cart_days, 1))
            key_skew = measure_skew(history_df, USER_PRODUCT_KEY)
            affected_df = salted_join(
                history_df,
                new_actions_df.select(*USER_PRODUCT_KEY).distinct(),
                key_skew,
                "left_semi",
            )
            # Sort newest first, purchases first on ties, so the last preceding purchase is the next in time.
            sort_keys = {
                "age": -unix_micros("timestamp"),
                "is_cart": is_event_type(CART),
            }
            with_next_purchase_df = add_window_measures(
                affected_df.distinct().withColumns(sort_keys),
                key_skew,
                list(sort_keys),
                next_purchase=PrecedingAggregate(F.min, timestamp_if_type(PURCHASE)),
            )
            carts_df = on_dates(
                with_next_purchase_df.filter("is_cart"), "event_date", cart_days
            )
            self.carts.upsert(_flag_abandoned_carts(carts_df), batch_id)

    def result(self) -> DataFrame:
        return self.carts.read()


def _with_adjacent_days(days: list[date], offset_days: int) -> list[date]:
    return sorted({*days, *(add_days_clamped(day, offset_days) for day in days)})


def _flag_abandoned_carts(carts_df: DataFrame) -> DataFrame:
    is_within_window = micros_between("timestamp", "next_purchase") <= CONVERSION_WINDOW
    purchase_time = when(is_within_window, col("next_purchase"))
    return carts_df.select(
        *USER_PRODUCT_KEY,
        col("timestamp").alias("cart_time"),
        purchase_time.alias("purchase_time"),
        purchase_time.isNull().alias("abandoned"),
    )
