"""Reports on stored order messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.functions.evaluation import pushdown_barrier
from tablekit.functions.quantities import quantity
from tablekit.functions.times import HOUR, floor_time
from tablekit.jobs.logins import with_zone
from tablekit.operators.as_of import as_of_join
from tablekit.sources.snapshots import SnapshotTable
from tablekit.sources.topics import RECORD_ID
from tablekit.storage import materialize

ZONE_ORDERS_SCHEMA = "order_hour timestamp, zone_name string, n_orders bigint, n_buyers bigint, total bigint"


def publish_zone_orders(
    records: DataFrame, logins: DataFrame, ip_ranges: DataFrame, folder: str
) -> DataFrame:
    """Publish order totals per UTC hour and network zone to ``folder``, and return the table.

    Each order is attributed to the zone of the user's latest login at or before its arrival, with
    ties broken by highest login id. The zone is null if there is no such login or it has no zone.
    Hours present in ``records`` are overwritten and other hours are kept, so reruns are idempotent.
    """
    quantity_col = pushdown_barrier(quantity(F.col("payload"))).alias("quantity")
    parsed = records.select(*RECORD_ID, "user_id", "arrived_at", quantity_col)
    orders = materialize(
        parsed.filter(F.isnotnull("quantity")).distinct().drop(*RECORD_ID)
    )
    login_events = logins.select(
        "user_id", F.col("logged_at").alias("arrived_at"), "login_id", "ip"
    )
    order_hour = floor_time(F.col("arrived_at"), HOUR).alias("order_hour")
    orders_with_login = as_of_join(orders, login_events, "user_id", "arrived_at")
    report = (
        with_zone(
            orders_with_login.select(order_hour, "user_id", "quantity", "latest.ip"),
            ip_ranges,
        )
        .groupBy("order_hour", "zone_name")
        .agg(
            F.count("*").alias("n_orders"),
            F.count_distinct("user_id").alias("n_buyers"),
            F.sum("quantity").alias("total"),
        )
    )
    table = SnapshotTable(records.sparkSession, folder, ZONE_ORDERS_SCHEMA)
    if table.labels():
        updated_hours = orders.select(order_hour).distinct()
        report = report.unionByName(
            table.read().join(updated_hours, "order_hour", "left_anti")
        )
    table.publish(report, "report")
    return table.read()
