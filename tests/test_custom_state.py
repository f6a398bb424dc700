"""Tests for stateful streaming with user-defined update functions."""

from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tablekit.operators.words import explode_words
from tablekit.plans.word_streams import stream_word_surges
from tablekit.sources.tables import read_table
from tablekit.streaming.custom_state import CustomState, OrderedState
from tablekit.streaming.job import StreamJob
from tablekit.streaming.orders import OrderBalances, with_quantity
from tablekit.streaming.replay import replay
from tests.stream_support import Deliveries, crash
from tests.support import at, to_multiset, listed


def test_decayed_word_counts_recover_after_crash(spark, tmp_path):
    def extract_words(records_df):
        return explode_words(records_df, "payload").selectExpr(
            "word AS key", "1 AS amount"
        )

    def update_decayed_count(state, n):
        decayed_count, n_batches = state or (0.0, 0)
        return decayed_count / 2 + n, n_batches + 1

    job = CustomState(
        spark,
        str(tmp_path / "job"),
        extract_words,
        update_decayed_count,
        "level double, batches int",
    )
    topic = Deliveries(tmp_path)
    topic.add_payloads("hot " * 30_000, "once", "", None)
    topic.run(job)
    topic.add_payloads("hot new")
    with pytest.raises(StreamingQueryException):
        topic.run(job, after_batch=crash)
    topic.run(job)
    expected = [("hot", 15_001.0, 2), ("once", 1.0, 1), ("", 1.0, 1), ("new", 1.0, 1)]
    assert to_multiset(job.result()) == to_multiset(expected)


def test_key_state_can_be_removed_and_reinitialized(spark, tmp_path):
    def parse_orders(records_df):
        return with_quantity(records_df, "user_id").toDF("key", "amount")

    def update_open_quantity(state, delta):
        remaining = delta + (state[0] if state else 0)
        return (remaining,) if remaining > 0 else None

    job = CustomState(
        spark,
        str(tmp_path / "job"),
        parse_orders,
        update_open_quantity,
        "open bigint",
        "bigint",
    )
    topic, large_id = Deliveries(tmp_path), 2**62 + 1
    for batch, expected in [
        (
            [(large_id, "5"), (None, "2"), (None, "x"), (7, "-1")],
            [(large_id, 5), (None, 2)],
        ),
        ([(large_id, "-9"), (None, "1")], [(None, 3)]),
        ([(large_id, "1")], [(large_id, 1), (None, 3)]),
    ]:
        topic.add(
            *((0, 0, user_id, payload, None, at(0)) for user_id, payload in batch)
        )
        topic.run(job)
        assert to_multiset(job.result()) == to_multiset(expected)


class ReferenceWordSurges(StreamJob):
    def __init__(self, spark, folder):
        super().__init__(spark, str(folder))
        self.states = {}

    def write_batch(self, batch_df, batch_id):
        words = (
            word
            for row in batch_df.collect()
            for word in (row.payload or "").split(" ")
        )
        for word, n in Counter(filter(None, words)).items():
            moving_avg, n_batches, n_surges = self.states.get(word, (n, 0, 0))
            self.states[word] = (
                moving_avg / 2 + n / 2,
                n_batches + 1,
                n_surges + int(n > 2 * moving_avg),
            )

    def result(self):
        return [(word, *state) for word, state in self.states.items()]


def test_word_surges_match_reference_implementation(spark, data_dir, tmp_path):
    expected = replay(
        read_table(spark, data_dir, "word_messages"),
        ReferenceWordSurges(spark, tmp_path),
    )
    assert any(n_surges for *_, n_surges in expected)
    assert to_multiset(stream_word_surges(spark, data_dir)) == to_multiset(expected)


def test_quantities_are_applied_in_order_exactly_once(spark, tmp_path):
    job = OrderBalances(spark, str(tmp_path / "job"))
    topic = Deliveries(tmp_path)
    records = [
        (0, n, 1, text, None, at(n // 2))
        for n, text in enumerate(["5", "-7", "-5", "2"])
    ]
    for batch in (records[2::-1], records):
        topic.add(*batch)
        topic.run(job)
    assert listed(job.result()) == [(1, 2, 5, 3, 1)]


def test_ordered_state_chunks_hot_key_values_and_supports_removal(spark, tmp_path):
    def key_offsets_by_payload(records_df):
        return records_df.withColumns(
            {"key": F.col("payload"), "value": F.col("msg_offset")}
        )

    def track_offsets(state, offsets):
        last_offset, max_chunk_size = state or (-1, 0)
        is_contiguous = offsets == list(range(last_offset + 1, offsets[-1] + 1))
        return (
            (offsets[-1], max(max_chunk_size, len(offsets))) if is_contiguous else None
        )

    job = OrderedState(
        spark,
        str(tmp_path / "job"),
        key_offsets_by_payload,
        track_offsets,
        "last bigint, longest int",
    )
    topic = Deliveries(tmp_path)
    topic.add(*((0, n, 1, None, None, at(0)) for n in reversed(range(25_000))))
    topic.add((1, 0, 1, "gap", None, at(0)))
    topic.run(job)
    assert to_multiset(job.result()) == to_multiset(
        [(None, 24_999, 10_000), ("gap", 0, 1)]
    )
    topic.add((0, 25_000, 1, None, None, at(1)), (1, 5, 1, "gap", None, at(1)))
    topic.run(job)
    assert listed(job.result()) == [(None, 25_000, 10_000)]
