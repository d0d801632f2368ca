from shoptrail.analytics.traffic import dashboard_totals
from shoptrail.operators.skew import TASK_ROWS_SETTING
from tests.compare import collect_sorted_rows
from tests.samples import event, make_events_df
from tests.shuffles import hash_shuffles


def test_shuffle_partitions_scale_with_event_count(spark, configure):
    configure(TASK_ROWS_SETTING, "10")
    for count in (60, 120):
        totals_df = dashboard_totals(
            make_events_df(spark, [event(f"u{n // 2}") for n in range(count)])
        )
        partition_counts = [
            num_partitions
            for keys, num_partitions in hash_shuffles(totals_df)
            if "user_id" in keys
        ]
        assert partition_counts == [count // 10]
        assert [row[3:] for row in collect_sorted_rows(totals_df)] == [
            (count, count // 2, 0, 0)
        ] * 4
