"""Access log reports: network zones, subnets and accounts that share IP addresses.

The log contains duplicate rows, so logins are counted by distinct ``login_id``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.functions.addresses import ip_to_long, long_to_ip
from tablekit.functions.evaluation import pushdown_barrier
from tablekit.functions.times import utc_date
from tablekit.operators.components import EDGES_PER_TASK, connected_components
from tablekit.operators.joins import salted_join
from tablekit.operators.ranges import with_narrowest_range
from tablekit.sources.snapshots import SnapshotTable
from tablekit.storage import materialize

ZONE_REPORT_SCHEMA = "login_day date, zone_name string, n_logins bigint, n_users bigint"


def with_zone(logins: DataFrame, ip_ranges: DataFrame) -> DataFrame:
    """Replace ``ip`` with ``ip_number`` and the matching range's ``range_id`` and ``zone_name``.

    If several ranges match, the narrowest is used, with ties broken by lowest id.
    """
    ranges = ip_ranges.select(
        ip_to_long(F.col("first_ip")).alias("first"),
        ip_to_long(F.col("last_ip")).alias("last"),
        "range_id",
        "zone_name",
    )
    return with_narrowest_range(_with_ip_number(logins), "ip_number", ranges)


def publish_zone_report(
    logins: DataFrame, ip_ranges: DataFrame, folder: str
) -> DataFrame:
    """Publish login and user counts per UTC day and zone to ``folder``, and return the table.

    Days present in ``logins`` are overwritten and other days are kept, so reruns are idempotent.
    """
    login_day = utc_date(F.col("logged_at")).alias("login_day")
    report = (
        with_zone(logins, ip_ranges)
        .groupBy(login_day, "zone_name")
        .agg(
            F.count_distinct("login_id").alias("n_logins"),
            F.count_distinct("user_id").alias("n_users"),
        )
    )
    table = SnapshotTable(logins.sparkSession, folder, ZONE_REPORT_SCHEMA)
    if table.labels():
        updated_days = logins.select(login_day).distinct()
        report = report.unionByName(
            table.read().join(updated_days, "login_day", "left_anti")
        )
    table.publish(report, "report")
    return table.read()


def build_subnet_report(logins: DataFrame) -> DataFrame:
    """Count distinct logins, IP addresses and users per /24 subnet, excluding invalid addresses."""
    network_address = F.shiftleft(F.shiftright("ip_number", 8), 8).alias("first_number")
    return (
        _with_ip_number(logins)
        .filter(F.isnotnull("ip_number"))
        .select(network_address, "login_id", "ip_number", "user_id")
        .groupBy("first_number")
        .agg(
            F.concat(long_to_ip(F.col("first_number")), F.lit("/24")).alias("subnet"),
            F.count_distinct("login_id").alias("n_logins"),
            F.count_distinct("ip_number").alias("n_addresses"),
            F.count_distinct("user_id").alias("n_users"),
        )
    )


def group_accounts_by_shared_ip(
    logins: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Group users into connected components by shared IP; ``group_id`` is the lowest user id.

    Each user is linked only to the lowest user id on the same IP, so a busy gateway adds one edge
    per user instead of one per pair of users.
    """
    user_logins = _with_ip_number(logins.filter(F.isnotnull("user_id")))
    user_ips = materialize(user_logins.select("user_id", "ip_number").distinct())
    valid_user_ips = user_ips.filter(F.isnotnull("ip_number"))
    shared_ips = (
        valid_user_ips.groupBy("ip_number")
        .agg(F.min("user_id").alias("lowest_user"), F.count("*").alias("n_users"))
        .filter("n_users > 1")
    )
    edges = salted_join(valid_user_ips, shared_ips, ["ip_number"]).select(
        "user_id", "lowest_user"
    )
    members = connected_components(edges, edges_per_task).toDF("user_id", "leader")
    groups = members.groupBy("leader").agg(
        F.min("user_id").alias("group_id"), F.count("*").alias("group_size")
    )
    user_groups = salted_join(members, groups, ["leader"])
    return (
        user_ips.select("user_id")
        .distinct()
        .join(user_groups, "user_id", "left")
        .select(
            "user_id",
            F.coalesce("group_id", "user_id").alias("group_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )


def _with_ip_number(logins: DataFrame) -> DataFrame:
    return logins.withColumn(
        "ip_number", pushdown_barrier(ip_to_long(F.col("ip")))
    ).drop("ip")
