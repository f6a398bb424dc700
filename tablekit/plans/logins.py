"""Queries over the access log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.functions.addresses import ip_to_long_unchecked
from tablekit.jobs.logins import (
    group_accounts_by_shared_ip,
    publish_zone_report,
    build_subnet_report,
    with_zone,
)
from tablekit.jobs.orders import publish_zone_orders
from tablekit.plans.sql_parts import (
    DISTINCT_ORDERS,
    address,
    interval_start,
    pieces,
    utc,
)
from tablekit.sources.tables import read_table
from tablekit.storage import new_work_folder

_LOGINS = f"(SELECT DISTINCT *, {address('ip')} AS ip_number FROM logins)"
_ZONED_LOGINS = f"""(
    SELECT * FROM {_LOGINS}
    LEFT JOIN (SELECT *, {address("first_ip")} AS low, {address("last_ip")} AS high FROM ip_ranges)
    ON ip_number BETWEEN low AND high
    QUALIFY row_number() OVER (PARTITION BY login_id ORDER BY high - low, range_id) = 1)"""


def ipv4_to_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each dotted-decimal IPv4 address to an integer without validation."""
    ip_number = ip_to_long_unchecked(F.col("ip")).alias("ip_number")
    return read_table(spark, data_dir, "logins").select("login_id", "ip", ip_number)


IPV4_TO_NUMBER_SQL = f"""
SELECT login_id, ip, (CASE WHEN bits >= {2**63} THEN bits - {2**64} ELSE bits END)::BIGINT
       AS ip_number
FROM (SELECT *, list_reduce(
          list_prepend(0::HUGEINT, list_transform({pieces("ip", ".")}, lambda piece:
              CASE WHEN regexp_full_match(piece, '[+-]?[0-9]+')
                   THEN try_cast(piece AS BIGINT)::HUGEINT END)),
          lambda number, piece: ((number * 256) | piece) & {2**64 - 1})
          + CASE WHEN ip IS NOT NULL THEN 0 END AS bits
      FROM logins)
"""


def login_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each login's IP address and look up its IP range and network zone."""
    logins = read_table(spark, data_dir, "logins").select("login_id", "ip").distinct()
    return with_zone(logins, read_table(spark, data_dir, "ip_ranges"))


LOGIN_ZONES_SQL = (
    f"SELECT login_id, ip_number, range_id, zone_name FROM {_ZONED_LOGINS}"
)


def zone_daily_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count logins and distinct users per day and network zone, and publish the report."""
    return publish_zone_report(
        read_table(spark, data_dir, "logins"),
        read_table(spark, data_dir, "ip_ranges"),
        new_work_folder(spark, "zone-report"),
    )


ZONE_DAILY_LOGINS_SQL = f"""
SELECT {utc("logged_at")}::DATE AS login_day, zone_name, count(*) AS n_logins,
       count(DISTINCT user_id) AS n_users
FROM {_ZONED_LOGINS}
GROUP BY login_day, zone_name
"""


def orders_by_login_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish hourly order totals by the zone of the user's latest login as of each order."""
    tables = (read_table(spark, data_dir, name) for name in ("logins", "ip_ranges"))
    orders = read_table(spark, data_dir, "order_messages")
    return publish_zone_orders(orders, *tables, new_work_folder(spark, "zone-orders"))


ORDERS_BY_LOGIN_ZONE_SQL = f"""
SELECT make_timestamp({interval_start("arrived_at", 3_600_000_000)}) AS order_hour, zone_name,
       count(*) AS n_orders, count(DISTINCT user_id) AS n_buyers, sum(quantity)::BIGINT AS total
FROM (SELECT o.*, zone_name
      FROM {DISTINCT_ORDERS} AS o
      LEFT JOIN {_ZONED_LOGINS} AS l ON l.user_id = o.user_id AND logged_at <= arrived_at
      QUALIFY row_number() OVER (PARTITION BY topic_partition, msg_offset
                                 ORDER BY logged_at DESC, login_id DESC) = 1)
GROUP BY order_hour, zone_name
"""


def subnet_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate logins by /24 subnet."""
    return build_subnet_report(read_table(spark, data_dir, "logins"))


SUBNET_LOGINS_SQL = f"""
SELECT net * 256 AS first_number,
       concat_ws('.', net // 65536, net // 256 % 256, net % 256, '0/24') AS subnet,
       count(*) AS n_logins, count(DISTINCT ip_number) AS n_addresses,
       count(DISTINCT user_id) AS n_users
FROM (SELECT *, ip_number // 256 AS net FROM {_LOGINS} WHERE ip_number IS NOT NULL)
GROUP BY net
"""


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of accounts linked by shared IP addresses."""
    return group_accounts_by_shared_ip(read_table(spark, data_dir, "logins"))
