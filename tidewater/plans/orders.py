"""Order-stream jobs over ``shop_orders`` and ``owner_versions``: windowed counts per owner,
group sums and their changelogs, filters, top ids, joins to owner versions (unbounded,
interval and as-of), lateness labels, rolling sums, re-keyed running sums, count windows
over the global arrival order and the owner_1 burst pattern."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import aggregates, event_time, joins, ordering, patterns, ranking, relational, windows
from tidewater.session import checkpoint_root
from tidewater.sources.files import write_outputs
from tidewater.sources.tables import read_table, register_table


def distinct_orders(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    """Orders with repeated deliveries collapsed, keeping ``order_id`` and ``cols``.

    Rows sharing an order_id are whole-row copies, so a plain ``distinct`` over the
    needed columns is the same as keeping one row per order_id. It plans as a hash
    aggregate over only those columns, and filters applied afterwards are pushed below
    it into the Parquet scan.
    """
    t = read_table(spark, data_dir, "shop_orders")
    keep = ["order_id"] + [c for c in (cols or t.columns) if c != "order_id"]
    return t.select(*keep).distinct()


def with_event_time(orders: DataFrame) -> DataFrame:
    """``event_time``: order_time, with a missing time read as the epoch as the source does."""
    return relational.map_derive(orders, {
        "event_time": F.coalesce(F.col("order_time"), F.timestamp_seconds(F.lit(0)))})


def arrival_order() -> list:
    return [F.col("arrival_time"), F.col("order_id")]


# --- windowed counts per owner --------------------------------------------------------

ORDER_WINDOW = "3 seconds"


def owner_window_counts(orders: DataFrame) -> DataFrame:
    """Distinct orders per owner per 3-second window (DataFrame form)."""
    w = windows.tumbling_agg(with_event_time(orders), ["owner"], "event_time", ORDER_WINDOW,
                             [F.count(F.lit(1)).alias("order_count")])
    return w.select("window_end", "owner", "order_count")


def owner_window_counts_sql(spark: SparkSession, orders: DataFrame,
                            view_name: str = "orders_rowtime") -> DataFrame:
    """The same counts as SQL over a registered table with an event-time attribute."""
    register_table(with_event_time(orders), view_name,
                   fields=["order_id", "owner", "event_time"], rowtime="event_time",
                   watermark_delay="3 seconds")
    return spark.sql(f"""
        SELECT window.end AS window_end, owner, count(*) AS order_count
        FROM {view_name}
        GROUP BY owner, window(event_time, '{ORDER_WINDOW}')
    """)


def owner_order_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per owner in 3-second tumbling event-time windows, labelled by window end."""
    return owner_window_counts(distinct_orders(spark, data_dir, "owner", "order_time"))


DISTINCT_ORDERS_SQL = """
  o AS (SELECT DISTINCT ON (order_id) * FROM shop_orders),
  e AS (SELECT *, coalesce(epoch_us(order_time), 0) AS et FROM o)"""

OWNER_ORDER_WINDOW_COUNTS_SQL = f"""
WITH {DISTINCT_ORDERS_SQL}
SELECT make_timestamp((CAST(floor(et / 3000000.0) AS BIGINT) + 1) * 3000000) AS window_end,
       owner, count(*) AS order_count
FROM e GROUP BY ALL
"""


def owner_window_start_shifted(orders: DataFrame, hours: int = 8) -> DataFrame:
    """Counts per owner per 3-second window, labelled by the window start moved
    ``hours`` later; the window boundaries stay where they are."""
    w = windows.tumbling_agg(with_event_time(orders), ["owner"], "event_time", ORDER_WINDOW,
                             [F.count(F.lit(1)).alias("order_count")])
    return w.select(F.timestamp_add("HOUR", F.lit(hours), F.col("window_start")).alias("window_label"),
                    "owner", "order_count")


def owner_order_window_start_shifted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per owner per 3-second window, labelled by window start plus 8 hours."""
    return owner_window_start_shifted(distinct_orders(spark, data_dir, "owner", "order_time"))


OWNER_ORDER_WINDOW_START_SHIFTED_SQL = f"""
WITH {DISTINCT_ORDERS_SQL}
SELECT make_timestamp(CAST(floor(et / 3000000.0) AS BIGINT) * 3000000 + 28800000000) AS window_label,
       owner, count(*) AS order_count
FROM e GROUP BY ALL
"""

# --- group sums -----------------------------------------------------------------------


def owner_amount_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total order amount per owner over distinct orders."""
    return aggregates.group_sum(distinct_orders(spark, data_dir, "owner", "amount"), ["owner"], "amount",
                                "total_amount")


OWNER_AMOUNT_TOTALS_SQL = f"""
WITH {DISTINCT_ORDERS_SQL}
SELECT owner, sum(amount) AS total_amount FROM o GROUP BY owner
"""


def owner_sum_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of the distinct order amounts per owner."""
    return aggregates.group_sum_distinct(read_table(spark, data_dir, "shop_orders"), ["owner"],
                                         "amount", "distinct_amount_sum")


OWNER_SUM_DISTINCT_SQL = """
SELECT owner, sum(DISTINCT amount) AS distinct_amount_sum FROM shop_orders GROUP BY owner
"""


def amount_changelog(orders: DataFrame) -> DataFrame:
    """Retract changelog of the running amount per owner in arrival order.

    Orders with a null amount change nothing. Every other order withdraws its owner's
    previous sum (when there is one) and adds the new one. ``seq`` orders the changes:
    arrival position of the order, withdrawal before addition.
    """
    priced = orders.where(F.col("amount").isNotNull())
    counted = ordering.running_aggs(
        priced, ["owner"], arrival_order(), ordering.quantile_bucket(priced, F.col("arrival_time")),
        {"amount_sum": (F.col("amount"), "sum", True), "_prev": (F.col("amount"), "sum", False)})
    changes = counted.select(
        "order_id", "owner", "arrival_time",
        F.explode(F.when(F.col("_prev").isNotNull(), F.array(
            F.struct(F.lit(False).alias("is_add"), F.col("_prev").alias("s"),
                     F.lit(0).alias("k")),
            F.struct(F.lit(True).alias("is_add"), F.col("amount_sum").alias("s"), F.lit(1).alias("k"))))
         .otherwise(F.array(F.struct(F.lit(True).alias("is_add"), F.col("amount_sum").alias("s"),
                                     F.lit(1).alias("k"))))).alias("_c"))
    return changes.select("order_id", "owner", F.col("_c.is_add").alias("is_add"),
                          F.col("_c.s").alias("amount_sum"), "arrival_time",
                          F.col("_c.k").alias("change_in_order"))


def owner_amount_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retract changelog of the running amount per owner as orders arrive."""
    return amount_changelog(distinct_orders(spark, data_dir, "owner", "amount", "arrival_time")).select(
        "order_id", "owner", "is_add", "amount_sum")


OWNER_AMOUNT_CHANGELOG_SQL = f"""
WITH {DISTINCT_ORDERS_SQL},
r AS (SELECT order_id, owner,
             sum(amount) OVER (PARTITION BY owner ORDER BY arrival_time, order_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s,
             sum(amount) OVER (PARTITION BY owner ORDER BY arrival_time, order_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS p
      FROM o WHERE amount IS NOT NULL)
SELECT order_id, owner, true AS is_add, s AS amount_sum FROM r
UNION ALL
SELECT order_id, owner, false AS is_add, p AS amount_sum FROM r WHERE p IS NOT NULL
"""

# --- projections, filters, sorts ------------------------------------------------------


def owner_one_orders_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders of owner_1 whose id is a multiple of 3, with renamed fields."""
    orders = distinct_orders(spark, data_dir, "owner", "amount", "order_time")
    kept = relational.filter_where(orders, (F.col("order_id") % 3 == 0) & (F.col("owner") == "owner_1"))
    return relational.project_rename(kept, {"id": "order_id", "owner_name": "owner",
                                            "order_amount": "amount", "ordered_at": "order_time"})


OWNER_ONE_ORDERS_FILTER_SQL = f"""
WITH {DISTINCT_ORDERS_SQL}
SELECT order_id AS id, owner AS owner_name, amount AS order_amount, order_time AS ordered_at
FROM o WHERE order_id % 3 = 0 AND owner = 'owner_1'
"""


def orders_total_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """One exact global sum of amounts (each rounded half-up to cents) and the order count."""
    return aggregates.global_sum(distinct_orders(spark, data_dir, "amount"), "amount", "total_amount",
                                 scale=2, count_name="order_count")


ORDERS_TOTAL_AMOUNT_SQL = f"""
WITH {DISTINCT_ORDERS_SQL}
SELECT CAST(sum(round(CAST(amount AS DECIMAL(38, 10)), 2)) AS DECIMAL(38, 2)) AS total_amount,
       count(*) AS order_count FROM o
"""


def orders_top_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three largest distinct order ids, ranked from 1."""
    ids = read_table(spark, data_dir, "shop_orders").select("order_id").distinct()
    top = ranking.first_n(ids, 3, [F.col("order_id").desc()])
    return top.select(F.col("rank").cast("int"), "order_id")


ORDERS_TOP_IDS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY order_id DESC) AS INTEGER) AS rank, order_id
FROM (SELECT DISTINCT order_id FROM shop_orders) ORDER BY order_id DESC LIMIT 3
"""


def orders_hourly_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest and total amount per hour over all owners."""
    w = windows.tumbling_agg(with_event_time(distinct_orders(spark, data_dir, "amount", "order_time")), None,
                             "event_time", "1 hour",
                             [F.max("amount").alias("max_amount"),
                              F.sum("amount").alias("amount_sum"),
                              F.count(F.lit(1)).alias("order_count")])
    return w.select("window_start", "window_end", "max_amount", "amount_sum", "order_count")


ORDERS_HOURLY_EXTREMES_SQL = f"""
WITH {DISTINCT_ORDERS_SQL}
SELECT make_timestamp(CAST(floor(et / 3600000000.0) AS BIGINT) * 3600000000) AS window_start,
       make_timestamp((CAST(floor(et / 3600000000.0) AS BIGINT) + 1) * 3600000000) AS window_end,
       max(amount) AS max_amount, sum(amount) AS amount_sum, count(*) AS order_count
FROM e GROUP BY ALL
"""

# --- joins to owner versions ----------------------------------------------------------


def owners_with_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each known owner with each of their orders, or one null-padded row."""
    owners = read_table(spark, data_dir, "owner_versions").select("owner").distinct()
    orders = distinct_orders(spark, data_dir, "owner", "amount").select("owner", "order_id", "amount")
    return joins.each_with_matches(owners, orders, ["owner"]).select("owner", "order_id", "amount")


OWNERS_WITH_ORDERS_SQL = f"""
WITH {DISTINCT_ORDERS_SQL}
SELECT v.owner, o.order_id, o.amount
FROM (SELECT DISTINCT owner FROM owner_versions) v LEFT JOIN o ON v.owner = o.owner
"""


def distinct_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "owner_versions").dropDuplicates()


def orders_owner_all_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order with every version of its owner, whatever the times."""
    orders = distinct_orders(spark, data_dir, "owner", "amount", "order_time").select("order_id", "owner", "amount", "order_time")
    versions = distinct_versions(spark, data_dir).select(
        "owner", F.col("name").alias("version_name"),
        F.col("update_time").alias("version_update_time"))
    return joins.left_outer_join(orders, versions, ["owner"], hint=None).select(
        "order_id", "owner", "amount", "order_time", "version_name", "version_update_time")


ORDERS_OWNER_ALL_VERSIONS_SQL = f"""
WITH {DISTINCT_ORDERS_SQL}, v AS (SELECT DISTINCT * FROM owner_versions)
SELECT o.order_id, o.owner, o.amount, o.order_time, v.name AS version_name,
       v.update_time AS version_update_time
FROM o LEFT JOIN v ON o.owner = v.owner
"""


def owner_join_changelog(orders: DataFrame, versions: DataFrame) -> DataFrame:
    """The unbounded order-to-version left join as a changelog of additions and withdrawals.

    An order is added null-padded when it arrives before any version of its owner, and
    that row is withdrawn when the owner's first version arrives. Each version is added
    to the order at ``change_time``, the later of the order's arrival and the version's
    time. Rows sort by ``change_time`` then withdrawals first.
    """
    o = orders.select("order_id", "owner", "amount", "order_time", "arrival_time")
    v = versions.select("owner", F.col("name").alias("version_name"),
                        F.col("update_time").alias("version_update_time"),
                        F.col("update_ts").alias("version_ts"))
    first_v = v.groupBy("owner").agg(F.min("version_ts").alias("first_version_ts"))
    with_first = o.join(first_v, ["owner"], "left")
    padded_add = with_first.where(F.col("first_version_ts").isNull()
                                  | (F.col("arrival_time") < F.col("first_version_ts")))
    padded = padded_add.select(
        "order_id", "owner", "amount", "order_time",
        F.lit(None).cast("string").alias("version_name"),
        F.lit(None).cast("bigint").alias("version_update_time"),
        F.explode(F.when(F.col("first_version_ts").isNull(),
                         F.array(F.struct(F.lit(True).alias("is_add"),
                                          F.col("arrival_time").alias("change_time"))))
                  .otherwise(F.array(
                      F.struct(F.lit(True).alias("is_add"), F.col("arrival_time").alias("change_time")),
                      F.struct(F.lit(False).alias("is_add"),
                               F.col("first_version_ts").alias("change_time"))))).alias("_c"))
    padded = padded.select("order_id", "owner", "amount", "order_time", "version_name",
                           "version_update_time", "_c.is_add", "_c.change_time")
    matched = o.join(v, ["owner"], "inner").select(
        "order_id", "owner", "amount", "order_time", "version_name", "version_update_time",
        F.lit(True).alias("is_add"),
        F.greatest(F.col("arrival_time"), F.col("version_ts")).alias("change_time"))
    return padded.unionByName(matched)


def orders_owner_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The unbounded left join of orders to owner versions as additions and withdrawals."""
    return owner_join_changelog(distinct_orders(spark, data_dir, "owner", "amount", "order_time", "arrival_time"), distinct_versions(spark, data_dir))


def orders_owner_interval_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order with the owner versions updated within the 10 seconds before it."""
    orders = distinct_orders(spark, data_dir, "owner", "order_time").select("order_id", "owner", "order_time")
    versions = distinct_versions(spark, data_dir).select(
        F.col("owner").alias("v_owner"), F.col("name").alias("version_name"),
        F.col("update_ts").alias("version_update_ts"))
    return joins.interval_left_join(orders, versions, [("owner", "v_owner")], "order_time",
                                    "version_update_ts", 0, 10_000_000).select(
        "order_id", "owner", "order_time", "version_name", "version_update_ts")


ORDERS_OWNER_INTERVAL_JOIN_SQL = f"""
WITH {DISTINCT_ORDERS_SQL}, v AS (SELECT DISTINCT * FROM owner_versions)
SELECT o.order_id, o.owner, o.order_time, v.name AS version_name, v.update_ts AS version_update_ts
FROM o LEFT JOIN v ON o.owner = v.owner AND v.update_ts <= o.order_time
                   AND o.order_time < v.update_ts + INTERVAL 10 SECOND
"""


def owner_version_asof(orders: DataFrame, versions: DataFrame) -> DataFrame:
    """Each order with its owner's version valid at the order time (inner as-of join)."""
    timed = orders.where(F.col("order_time").isNotNull()).select("order_id", "owner", "order_time", "amount")
    found = joins.latest_before(timed, versions, ["owner"], "order_time", "update_ts", ["name"]).where("update_ts IS NOT NULL")
    return found.select("order_id", "owner", "order_time", "amount", F.col("name").alias("version_name"), F.col("update_ts").alias("version_update_ts"))


def orders_owner_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temporal join: each order with the owner version valid at the order's time."""
    return owner_version_asof(distinct_orders(spark, data_dir, "owner", "order_time", "amount"),
                              read_table(spark, data_dir, "owner_versions"))


ORDERS_OWNER_ASOF_SQL = f"""
WITH {DISTINCT_ORDERS_SQL},
c AS (SELECT o.order_id, o.owner, o.order_time, o.amount, v.name AS version_name,
             v.update_ts AS version_update_ts,
             row_number() OVER (PARTITION BY o.order_id ORDER BY v.update_ts DESC, v.name DESC NULLS LAST) AS r
      FROM o JOIN owner_versions v ON o.owner = v.owner AND v.update_ts <= o.order_time)
SELECT order_id, owner, order_time, amount, version_name, version_update_ts FROM c WHERE r = 1
"""

# --- lateness, rolling and count windows over arrival order ---------------------------


def late_orders(orders: DataFrame, delay_seconds: int = 3, size: str = ORDER_WINDOW) -> DataFrame:
    """Lateness labels under a watermark ``delay_seconds`` behind the largest event time
    among earlier arrivals (see ``event_time.late_labels``)."""
    return event_time.late_labels(with_event_time(orders), "event_time", arrival_order(),
                                  F.col("arrival_time"), size, delay_seconds)


def orders_late_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label orders whose 3-second window had closed when they arrived."""
    return late_orders(distinct_orders(spark, data_dir, "order_time", "arrival_time")).select(
        "order_id", "order_time", "watermark", "window_end", "is_late")


# Watermark per order: largest event time among earlier arrivals, minus 3 seconds.
LATE_WATERMARK_SQL = f"""
WITH {DISTINCT_ORDERS_SQL},
w AS (SELECT order_id, owner, order_time, et,
             max(et) OVER (ORDER BY arrival_time, order_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mx
      FROM e),
l AS (SELECT *, (CAST(floor(et / 3000000.0) AS BIGINT) + 1) * 3000000 AS we,
             coalesce((CAST(floor(et / 3000000.0) AS BIGINT) + 1) * 3000000 <= mx - 3000000, false) AS is_late
      FROM w)"""

ORDERS_LATE_SPLIT_SQL = f"""{LATE_WATERMARK_SQL}
SELECT order_id, order_time, make_timestamp(mx - 3000000) AS watermark, make_timestamp(we) AS window_end, is_late
FROM l
"""


def orders_rolling_5s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order, sum and average of all amounts in the 5 seconds up to its time."""
    timed = distinct_orders(spark, data_dir, "order_time", "amount").where(F.col("order_time").isNotNull())
    out = ordering.range_frame_agg(timed, "order_time", 5_000_000,
                                   {"amount_sum": F.sum("amount"), "amount_avg": F.avg("amount")})
    return out.select("order_id", "order_time", "amount_sum", "amount_avg")


ORDERS_ROLLING_5S_SQL = f"""
WITH {DISTINCT_ORDERS_SQL}
SELECT order_id, order_time,
       sum(amount) OVER (ORDER BY order_time RANGE BETWEEN INTERVAL 5 SECOND PRECEDING AND CURRENT ROW) AS amount_sum,
       avg(amount) OVER (ORDER BY order_time RANGE BETWEEN INTERVAL 5 SECOND PRECEDING AND CURRENT ROW) AS amount_avg
FROM o WHERE order_time IS NOT NULL
"""


def shop_running_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running amount per shop in arrival order, with the shop's first order's fields."""
    orders = distinct_orders(spark, data_dir, "shop", "owner", "amount", "arrival_time")
    return aggregates.rekeyed_running_sum(orders, ["shop"], arrival_order(),
                                          ordering.quantile_bucket(orders, F.col("arrival_time")),
                                          "amount", "running_amount",
                                          {"first_order_id": "order_id", "first_owner": "owner"}
                                          ).select("order_id", "shop", "first_order_id",
                                                   "first_owner", "running_amount")


SHOP_RUNNING_AMOUNT_SQL = f"""
WITH {DISTINCT_ORDERS_SQL}
SELECT order_id, shop,
       first_value(order_id) OVER (PARTITION BY shop ORDER BY arrival_time, order_id) AS first_order_id,
       first_value(owner) OVER (PARTITION BY shop ORDER BY arrival_time, order_id) AS first_owner,
       coalesce(sum(amount) OVER (PARTITION BY shop ORDER BY arrival_time, order_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS running_amount
FROM o
"""


def orders_groups_of_three(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount sums over consecutive groups of three orders in global arrival order."""
    orders = distinct_orders(spark, data_dir, "owner", "amount", "arrival_time")
    return aggregates.count_window_global(
        orders, arrival_order(), ordering.quantile_bucket(orders, F.col("arrival_time")), 3,
        "amount", {"first_order_id": "order_id", "owner": "owner"}).select(
            "group_no", "first_order_id", "owner", "amount_sum")


ORDERS_GROUPS_OF_THREE_SQL = f"""
WITH {DISTINCT_ORDERS_SQL},
n AS (SELECT *, row_number() OVER (ORDER BY arrival_time, order_id) AS idx FROM o),
g AS (SELECT (idx - 1) // 3 + 1 AS group_no, idx, order_id, owner, amount FROM n)
SELECT group_no, arg_min(order_id, idx) AS first_order_id, arg_min(owner, idx) AS owner,
       sum(amount) AS amount_sum
FROM g GROUP BY group_no HAVING count(*) = 3
"""

# --- owner_1 burst pattern ------------------------------------------------------------

PATTERN_OWNER = "owner_1"
PATTERN_WITHIN_MICROS = 15_000_000


def owner_one_candidates(orders: DataFrame) -> DataFrame:
    """One pass over owner_1's orders giving every start's match or timeout."""
    mine = orders.where((F.col("owner") == PATTERN_OWNER) & F.col("order_time").isNotNull())
    return patterns.next_n_within(mine, [F.col("order_time"), F.col("order_id")],
                                  ordering.quantile_bucket(mine, F.col("order_time")),
                                  "order_id", "order_time", 4, PATTERN_WITHIN_MICROS)


def owner_one_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four owner_1 orders followed by a fifth, all within 15 seconds."""
    c = owner_one_candidates(distinct_orders(spark, data_dir, "owner", "order_time"))
    return c.where("status = 'match'").select(
        F.col("start_id").alias("start_order_id"), F.col("ids").alias("order_ids"),
        "start_time", "end_time")


def owner_one_pattern_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partial owner_1 matches that expire, reported at their start plus 15 seconds."""
    c = owner_one_candidates(distinct_orders(spark, data_dir, "owner", "order_time"))
    return c.where("status = 'timeout'").select(
        F.col("start_id").alias("start_order_id"), "timeout_time", F.col("ids").alias("partial_ids"))


_OWNER_ONE_SQL = f"""
WITH {DISTINCT_ORDERS_SQL},
m AS (SELECT order_id, order_time, row_number() OVER (ORDER BY order_time, order_id) AS i
      FROM o WHERE owner = 'owner_1' AND order_time IS NOT NULL),
c AS (SELECT a.order_id AS start_order_id, a.order_time AS start_time,
             list(b.order_id ORDER BY b.i) AS ids, max(b.i) - a.i AS span_n,
             arg_max(b.order_time, b.i) AS end_time,
             list(b.order_id ORDER BY b.i) FILTER (WHERE b.order_time < a.order_time + INTERVAL 15 SECOND) AS partial
      FROM m a JOIN m b ON b.i BETWEEN a.i AND a.i + 4
      GROUP BY a.order_id, a.order_time, a.i)"""

OWNER_ONE_PATTERN_SQL = _OWNER_ONE_SQL + """
SELECT start_order_id, ids AS order_ids, start_time, end_time FROM c
WHERE span_n = 4 AND end_time < start_time + INTERVAL 15 SECOND
"""

OWNER_ONE_PATTERN_TIMEOUTS_SQL = _OWNER_ONE_SQL + """
SELECT start_order_id, start_time + INTERVAL 15 SECOND AS timeout_time, partial[1:4] AS partial_ids FROM c
WHERE NOT (span_n = 4 AND end_time < start_time + INTERVAL 15 SECOND)
"""


def owner_bursts(orders: DataFrame) -> DataFrame:
    """For every order, whether its owner's next four come within 15 seconds of it."""
    found = patterns.staged_sequences(orders, ["owner"], "order_time", "order_id", [F.lit(True)] * 5, PATTERN_WITHIN_MICROS)
    return found.select("owner", F.col("start_id").alias("start_order_id"), "outcome", "outcome_time", F.col("ids").alias("order_ids"))


def owner_burst_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bursts of five orders of an owner within 15 seconds, and the starts that timed out."""
    path = f"{checkpoint_root(spark).rstrip('/')}/owner-bursts-{uuid.uuid4().hex}"
    outputs = write_outputs(owner_bursts(distinct_orders(spark, data_dir, "owner", "order_time")), "outcome", ["match", "timeout"], path)
    return outputs["match"].unionByName(outputs["timeout"]).select("owner", "start_order_id", "outcome", "outcome_time", "order_ids")


OWNER_BURST_OUTCOMES_SQL = f"""
WITH {DISTINCT_ORDERS_SQL},
m AS (SELECT owner, order_id, order_time, row_number() OVER (PARTITION BY owner ORDER BY order_time, order_id) AS i
      FROM o WHERE order_time IS NOT NULL),
c AS (SELECT a.owner, a.order_id AS start_order_id, a.order_time AS start_time,
             list(b.order_id ORDER BY b.i) FILTER (WHERE b.order_time < a.order_time + INTERVAL 15 SECOND) AS ids,
             max(b.order_time) AS end_time
      FROM m a JOIN m b ON a.owner = b.owner AND b.i BETWEEN a.i AND a.i + 4
      GROUP BY a.owner, a.order_id, a.order_time)
SELECT owner, start_order_id, CASE WHEN len(ids) = 5 THEN 'match' ELSE 'timeout' END AS outcome,
       CASE WHEN len(ids) = 5 THEN end_time ELSE start_time + INTERVAL 15 SECOND END AS outcome_time, ids AS order_ids
FROM c
"""
