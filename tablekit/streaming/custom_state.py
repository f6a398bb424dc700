"""Per-key state updated by a user-defined Python function, for logic aggregates cannot express."""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from tablekit.operators.batches import map_batches
from tablekit.operators.joins import lookup_join
from tablekit.sources.topics import RECORD_ID
from tablekit.streaming.job import StateJob, StreamJob
from tablekit.streaming.redeliveries import SeenRecords
from tablekit.streaming.sinks import upsert

Update = Callable[[tuple | None, int], tuple | None]
OrderedUpdate = Callable[[tuple | None, list], tuple | None]


class CustomState(StateJob):
    """Sets a key's state to ``update(state, amount)`` in every micro-batch containing the key.

    ``to_amounts`` maps the record stream to rows with a string or integer ``key`` and an integer
    ``amount``. State is a tuple matching ``state_schema``. It is initially None, and returning None
    removes the key's state.

    ``update`` receives the sum of the key's amounts in the batch rather than a list. This allows
    map-side aggregation before the shuffle, so a hot key does not send all its rows to one task.
    Python is still called once per key, so prefer a plain :class:`StateJob` for sum, min and max.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        to_amounts: Callable[[DataFrame], DataFrame],
        update: Update,
        state_schema: str,
        key_type: str = "string",
    ):
        schema = f"key {key_type}, {state_schema}, is_kept boolean"
        super().__init__(spark, folder, schema, keys=["key"])
        self._to_amounts = to_amounts
        self._update = update
        self._state_schema = StructType.fromDDL(state_schema)
        self._key_type = key_type

    def prepare(self, records: DataFrame) -> DataFrame:
        update = self._update
        null_state = (None,) * len(self._state_schema)
        columns = ["key", *self._state_schema.names, "is_kept"]

        def update_group_state(
            key: tuple, partial_sums: Iterator[pd.DataFrame], state: GroupState
        ) -> Iterator[pd.DataFrame]:
            new_state = update(
                state.getOption, sum(int(pdf["amount"].sum()) for pdf in partial_sums)
            )
            if new_state is None:
                state.remove()
            else:
                state.update(new_state)
            row = (*key, *(new_state or null_state), new_state is not None)
            yield pd.DataFrame([row], columns=columns, dtype=object)

        # Cast keys to string because pandas coerces integer columns containing nulls to float.
        amounts = self._to_amounts(records).select(
            F.col("key").cast("string"), F.coalesce("amount", F.lit(0)).cast("bigint")
        )
        output_schema = f"key string, {self._state_schema.toDDL()}, is_kept boolean"
        return (
            map_batches(
                amounts.toDF("key", "amount"), _sum_by_key, "key string, amount bigint"
            )
            .groupBy("key")
            .applyInPandasWithState(
                update_group_state,
                output_schema,
                self._state_schema,
                self.output_mode,
                GroupStateTimeout.NoTimeout,
            )
            .withColumn("key", F.col("key").cast(self._key_type))
        )

    def result(self) -> DataFrame:
        """Return the ``key`` and state columns for every key that currently has state."""
        return super().result().where("is_kept").drop("is_kept")


class OrderedState(StreamJob):
    """Sets a key's state to ``update(state, values)``, for order-dependent logic.

    ``to_values`` selects the relevant records and adds ``key`` and ``value`` columns. Each record
    is applied exactly once, ordered within a batch by arrival time, partition and offset. State is
    a tuple matching ``state_schema``. It is initially None, and returning None removes it.

    Order-dependent updates for a key cannot be split across tasks. However, Spark's sort spills to
    disk and a hot key's values reach ``update`` in consecutive chunks, so no task holds them all
    in memory.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        to_values: Callable[[DataFrame], DataFrame],
        update: OrderedUpdate,
        state_schema: str,
        key_type: str = "string",
    ):
        super().__init__(spark, folder)
        self._to_values = to_values
        self._update = update
        self._key = F.col("key").cast(key_type)
        self._seen = SeenRecords(self)
        self._schema = f"key {key_type}, state struct<{state_schema}>"
        schema = f"{self._schema}, updated_in bigint"
        self._states = self.merge_sink(
            "states", schema, upsert(["key"]), cluster_by="key"
        )

    def prepare(self, records: DataFrame) -> DataFrame:
        return self._to_values(records).select(
            self._key, "value", "arrived_at", *RECORD_ID
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        values = self._seen.first_deliveries(batch, batch_id)
        key_hashes = batch.select(F.xxhash64("key").alias("hash")).distinct()
        stored_states = self._states.unmerged(before=batch_id).withColumn(
            "hash", F.xxhash64("key")
        )
        previous_states = lookup_join(
            stored_states, key_hashes, ["hash"], "left_semi"
        ).drop("hash")
        # Sort each key's stored states first, oldest to newest, followed by its new values.
        sorted_rows = (
            previous_states.unionByName(values, allowMissingColumns=True)
            .repartition("key")
            .sortWithinPartitions(
                "key", F.asc_nulls_last("updated_in"), "arrived_at", *RECORD_ID
            )
            .select("key", F.isnull("updated_in").alias("is_value"), "state", "value")
        )
        arrow_schema = to_arrow_schema(StructType.fromDDL(self._schema))
        states = sorted_rows.mapInArrow(
            partial(_apply_in_order, self._update, arrow_schema), self._schema
        )
        self._states.add(
            states.withColumn("updated_in", F.lit(batch_id).cast("bigint")), batch_id
        )

    def result(self) -> DataFrame:
        """Return the ``key`` and state columns for every key that currently has state."""
        return self._states.read().where(F.isnotnull("state")).select("key", "state.*")


def _apply_in_order(
    update: OrderedUpdate, output: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Apply ``update`` to rows sorted by key and yield each key's final state.

    Only the last key of an Arrow batch can continue into the next, so its state is carried over.
    """
    states = {}
    for batch in batches:
        for (key, is_value), group in groupby(
            zip(*batch.to_pydict().values()), itemgetter(0, 1)
        ):
            *_, stored_states, values = zip(*group)
            if is_value:
                states[key] = update(states.get(key), list(values))
            else:
                states[key] = stored_states[-1] and tuple(stored_states[-1].values())
        pending_state = dict([states.popitem()])
        yield pa.record_batch([list(states), list(states.values())], schema=output)
        states = pending_state
    yield pa.record_batch([list(states), list(states.values())], schema=output)


def _sum_by_key(batch: pa.RecordBatch, _: None) -> pa.RecordBatch:
    sums = (
        pa.table(batch)
        .group_by("key", use_threads=False)
        .aggregate([("amount", "sum")])
    )
    columns = (sums[name].combine_chunks() for name in ("key", "amount_sum"))
    return pa.record_batch(list(columns), names=["key", "amount"])
