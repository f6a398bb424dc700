"""User-defined functions for Spark SQL.

They are defined in SQL, so Spark inlines them: no rows are sent to Python, and the mean keeps its
partial aggregation. A Python UDAF would process each entire group in a single task. Spark does not
allow aggregates inside a SQL function, so the mean takes the sum and count as arguments.
"""

from pyspark.sql import SparkSession

_FUNCTION_DEFINITIONS = (
    """
    CREATE OR REPLACE TEMPORARY FUNCTION name_label(name STRING) RETURNS STRING
    RETURN concat('Name:', coalesce(name, 'null'))
    """,
    """
    CREATE OR REPLACE TEMPORARY FUNCTION mean_or_nan(total DOUBLE, n BIGINT) RETURNS DOUBLE
    RETURN coalesce(try_divide(total, n), double('NaN'))
    """,
)


def register_sql_functions(spark: SparkSession) -> None:
    """Register ``name_label(name)`` and ``mean_or_nan(sum(x), count(x))`` in the session."""
    for definition in _FUNCTION_DEFINITIONS:
        spark.sql(definition)
