"""Helpers for building test inputs and comparing results."""

import math
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablekit.sources.tables import SCHEMAS

MIDNIGHT = datetime(2025, 5, 15, tzinfo=UTC)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def at(seconds):
    """Return the timestamp ``seconds`` after ``MIDNIGHT``, to which all windows are aligned."""
    return MIDNIGHT + timedelta(seconds=seconds)


def arrow_table(rows, schema):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark, rows, schema):
    return spark.createDataFrame(arrow_table(rows, schema))


def write_tables(data_dir, tables):
    for name, rows in tables.items():
        pq.write_table(arrow_table(rows, SCHEMAS[name]), data_dir / f"{name}.parquet")
    return str(data_dir)


def listed(rows):
    """Return rows as tuples normalized for comparison: NaN equals NaN and timestamps are UTC."""
    if isinstance(rows, DataFrame):
        rows = zip(*(column.to_pylist() for column in rows.toArrow().columns))
    return [_comparable(row) for row in rows]


def to_multiset(rows):
    return Counter(listed(rows))


def evaluate(spark, column_fn, values, data_type="string"):
    """Apply a column function to each value and return the results in input order."""
    df = make_df(
        spark, enumerate(values), f"position int, value {data_type}"
    ).repartition(1)
    results = dict(listed(df.select("position", column_fn(F.col("value")))))
    return [results[position] for position in range(len(values))]


def run_sql(data_dir, sql):
    """Run a DuckDB query on the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        result = conn.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def assert_matches_sql(df, data_dir, sql):
    columns, expected = run_sql(data_dir, sql)
    assert df.columns == columns
    assert to_multiset(df) == to_multiset(expected)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def largest_partition_share(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def reference_components(edges):
    """Return the connected components of a graph as sets of nodes."""
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    components = set()
    while neighbours:
        visited, frontier = set(), {next(iter(neighbours))}
        while frontier:
            visited |= frontier
            frontier = (
                set().union(*(neighbours.pop(node) for node in frontier)) - visited
            )
        components.add(frozenset(visited))
    return components


def _comparable(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, (list, tuple)):
        return tuple(_comparable(item) for item in value)
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return value
