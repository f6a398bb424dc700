"""Tests for as-of joins, sessionization and stream-stream joins."""

import random
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tablekit.jobs.orders import publish_zone_orders
from tablekit.operators.as_of import as_of_join
from tablekit.plans.logins import ORDERS_BY_LOGIN_ZONE_SQL
from tablekit.sources.tables import read_table
from tablekit.sources.topics import NamedTopics
from tablekit.streaming.order_context import MESSAGES, ORDERS, OrdersWithMessages
from tablekit.streaming.sessions import UserSessions
from tests.stream_support import Deliveries, crash, count_fetched_rows
from tests.support import (
    assert_matches_sql,
    at,
    to_multiset,
    make_df,
    listed,
    get_physical_plan,
)


def test_as_of_join_matches_brute_force_scan(spark, no_broadcast):
    rng = random.Random(3)
    keys = [1, 1, 2, 3, None]
    timestamps = [None, *map(at, range(-30, 60))]
    rows = [(rng.choice([*keys, 4]), rng.choice(timestamps)) for _ in range(300)]
    events = [
        (rng.choice(keys), rng.choice(timestamps), rng.randrange(4)) for _ in range(90)
    ]
    expected = []
    for key, ts in rows:
        matches = [
            (t, v) for k, t, v in events if key and k == key and ts and t and t <= ts
        ]
        expected.append((key, ts, len(matches), max(matches, default=None)))
    joined_df = as_of_join(
        make_df(spark, rows, "k int, t timestamp"),
        make_df(spark, events, "k int, t timestamp, v int"),
        "k",
        "t",
    )
    assert to_multiset(joined_df) == to_multiset(expected)


def test_as_of_join_scans_events_once(spark, tmp_path, no_broadcast):
    events = [
        (1, at(0), 5),
        (1, at(31), 6),
        (1, at(33), 7),
        (None, at(0), 8),
        (1, None, 9),
    ]
    make_df(spark, events, "k int, t timestamp, v int").write.parquet(
        str(tmp_path / "events")
    )
    left_df = make_df(spark, [(1, at(32))], "k int, t timestamp")
    joined_df = as_of_join(
        left_df, spark.read.parquet(str(tmp_path / "events")), "k", "t"
    )
    assert listed(joined_df) == [(1, at(32), 2, (at(31), 6))]
    plan = get_physical_plan(joined_df).partition("== Initial Plan ==")[0]
    assert plan.count("FileScan") == 1
    join_to_window_plan = plan.rpartition("SortMergeJoin")[2].partition("Window")[0]
    assert "Sort" not in join_to_window_plan


def test_zone_report_rerun_does_not_duplicate_rows(spark, odd_dir, tmp_path):
    orders_df, *lookup_dfs = (
        read_table(spark, odd_dir, name)
        for name in ("order_messages", "logins", "ip_ranges")
    )
    publish_zone_orders(orders_df, *lookup_dfs, str(tmp_path))
    rerun_df = publish_zone_orders(
        orders_df.filter(orders_df.arrived_at >= at(0)), *lookup_dfs, str(tmp_path)
    )
    assert_matches_sql(rerun_df, odd_dir, ORDERS_BY_LOGIN_ZONE_SQL)


def test_late_message_merges_two_sessions(spark, tmp_path):
    job = UserSessions(spark, str(tmp_path / "job"), gap=timedelta(seconds=10))
    topic = Deliveries(tmp_path)
    for second in (0, 20, 30.000001):
        topic.add_payloads("a  b", second=second)
    topic.run(job)
    assert job.result().count() == 3
    topic.add_payloads(None, second=10)
    topic.run(job)
    isolated_ts = at(30.000001)
    assert to_multiset(job.result()) == to_multiset(
        [(1, at(0), at(20), 3, 4), (1, isolated_ts, isolated_ts, 1, 2)]
    )


@pytest.mark.parametrize("turns", [(ORDERS, MESSAGES), (MESSAGES, ORDERS)])
def test_stream_join_recovers_from_crash_with_either_topic_ahead(
    spark, tmp_path, turns
):
    seconds = [-0.000001, 0, 600, 600, 600.000001]
    records = {
        ORDERS: [(0, 1, 7, "2", None, at(600)), (0, 2, None, "3", None, at(600))] * 2,
        MESSAGES: [
            (0, n, 7, None, None, at(second)) for n, second in enumerate(seconds)
        ]
        * 2,
    }
    producers = {}
    for name in turns:
        (tmp_path / name).mkdir()
        producers[name] = Deliveries(tmp_path / name)
    topics = NamedTopics({name: producer.topic for name, producer in producers.items()})
    job = OrdersWithMessages(spark, str(tmp_path / "job"))
    leading_topic = turns[0]
    producers[leading_topic].add(*records[leading_topic])
    job.start(topics, until_caught_up=True).awaitTermination()
    for name in turns:
        producers[name].add(*records[name])
    with pytest.raises(StreamingQueryException):
        job.start(topics, until_caught_up=True, after_batch=crash).awaitTermination()
    job.start(topics, until_caught_up=True).awaitTermination()
    assert sorted(listed(job.result())) == [
        (0, 1, 7, 2, 3, 0, 3),
        (0, 2, None, 3, 0, None, None),
    ]


def test_stream_join_fetches_each_row_once_and_keeps_edge_case_orders(spark, tmp_path):
    # Synthetic records: (partition, offset, user, payload, arrival time).
    order = (0, 1, 7, "2", at(600))
    message = (0, 1, 7, None, at(0))
    edge_case_orders = [
        (0, 2, None, "3", at(600)),
        (0, 3, 7, "4", None),
        (None, 4, 7, "5", at(1)),
    ]
    batches = [
        {
            ORDERS: [order, order, *edge_case_orders],
            MESSAGES: [message, (0, 2, None, "a", at(1))],
        },
        {ORDERS: [(0, 5, 7, None, at(600)), (0, 6, 7, "", at(600))], MESSAGES: []},
        {ORDERS: [order], MESSAGES: [message]},
        {
            ORDERS: [(0, 7, 7, "6", at(601))],
            MESSAGES: [
                (0, 3, 7, "", at(600)),
                (0, 4, 7, "", at(600.000001)),
                (0, 5, 7, "", None),
            ],
        },
    ]
    producers = {}
    for name in (ORDERS, MESSAGES):
        (tmp_path / name).mkdir()
        producers[name] = Deliveries(tmp_path / name)
    topics = NamedTopics({name: producer.topic for name, producer in producers.items()})
    job = OrdersWithMessages(spark, str(tmp_path / "job"))
    fetched_counts = []
    for batch in batches:
        for name, records in batch.items():
            producers[name].add(
                *((*fields, None, arrived_at) for *fields, arrived_at in records)
            )
        fetched_counts.append(count_fetched_rows(job, topics))
    assert to_multiset(job.result()) == to_multiset(
        [
            (0, 1, 7, 2, 2, 0, 3),
            (0, 2, None, 3, 0, None, None),
            (0, 3, 7, 4, 0, None, None),
            (None, 4, 7, 5, 1, 0, 1),
            (0, 7, 7, 6, 2, 0, 4),
        ]
    )
    assert fetched_counts == [sum(map(len, batch.values())) for batch in batches]
