"""Address-event jobs over ``address_events``: state-machine alerts and their report lines,
chained per-address counters, per-address id lists and row redistribution."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.net import dotted_ipv4
from tidewater.operators import aggregates, ordering, patterns, relational, state_machine
from tidewater.sources.tables import read_table


def distinct_events(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    """One row per event: rows sharing an event_id are whole-row copies."""
    t = read_table(spark, data_dir, "address_events")
    keep = ["event_id"] + [c for c in (cols or t.columns) if c != "event_id"]
    return t.select(*keep).distinct()


def state_machine_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """An alert for every event that has no move from its address's current state."""
    ev = distinct_events(spark, data_dir, "address", "symbol")
    return state_machine.alerts(ev, ["address"], "event_id", "symbol").select(
        "event_id", "address", "state", "symbol")


def alert_lines(alerts: DataFrame) -> DataFrame:
    """Report lines 'ALERT a.b.c.d : state -> symbol' for alerts."""
    return alerts.select("event_id", F.concat(
        F.lit("ALERT "), dotted_ipv4(F.col("address")), F.lit(" : "), F.col("state"),
        F.lit(" -> "), F.col("symbol")).alias("line"))


def state_machine_alert_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """State-machine alerts as report lines with dotted addresses."""
    return alert_lines(state_machine_alerts(spark, data_dir))


# Sequential walk of each address's events through the machine (recursive CTE).
WALK_SQL = """
WITH RECURSIVE ev AS (
  SELECT DISTINCT event_id, address, symbol FROM address_events),
n AS (SELECT *, row_number() OVER (PARTITION BY address ORDER BY event_id) AS i FROM ev),
walk(address, i, event_id, symbol, before, nxt) AS (
  SELECT address, i, event_id, symbol, 'Initial',
         CASE WHEN symbol = 'a' THEN 'W' WHEN symbol = 'c' THEN 'X' ELSE 'Initial' END
  FROM n WHERE i = 1
  UNION ALL
  SELECT n.address, n.i, n.event_id, n.symbol, w.nxt,
         CASE
           WHEN w.nxt = 'Initial' AND n.symbol = 'a' THEN 'W'
           WHEN w.nxt = 'Initial' AND n.symbol = 'c' THEN 'X'
           WHEN w.nxt = 'W' AND n.symbol = 'b' THEN 'Y'
           WHEN w.nxt = 'X' AND n.symbol = 'b' THEN 'Y'
           WHEN w.nxt = 'X' AND n.symbol = 'd' THEN 'Z'
           WHEN w.nxt = 'Y' AND n.symbol = 'e' THEN 'Z'
           WHEN w.nxt = 'Z' AND n.symbol = 'g' THEN 'Initial'
           ELSE w.nxt END
  FROM walk w JOIN n ON n.address = w.address AND n.i = w.i + 1)"""

# Whether the event has a move from the state it met.
VALID_MOVE_SQL = """((before = 'Initial' AND symbol IN ('a', 'c')) OR (before = 'W' AND symbol = 'b')
        OR (before = 'X' AND symbol IN ('b', 'd')) OR (before = 'Y' AND symbol = 'e')
        OR (before = 'Z' AND symbol = 'g'))"""

STATE_MACHINE_ALERTS_SQL = f"""{WALK_SQL}
SELECT event_id, address, before AS state, symbol FROM walk WHERE NOT {VALID_MOVE_SQL}
"""

STATE_MACHINE_ALERT_REPORT_SQL = f"""{WALK_SQL}
SELECT event_id, 'ALERT ' || ((address::BIGINT & 4294967295) >> 24) || '.' ||
       (((address::BIGINT & 4294967295) >> 16) & 255) || '.' || (((address::BIGINT & 4294967295) >> 8) & 255)
       || '.' || ((address::BIGINT & 4294967295) & 255) || ' : ' || before || ' -> ' || symbol AS line
FROM walk WHERE NOT {VALID_MOVE_SQL}
"""


def address_chained_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two per-address counters in sequence, each numbering the address's events."""
    ev = distinct_events(spark, data_dir, "address")
    order = [F.col("event_id")]
    # Both counters walk the same order, so one set of id buckets serves both.
    bucket = ordering.quantile_bucket(ev, F.col("event_id"))
    first = aggregates.running_keyed_count(ev, ["address"], order, bucket, "counter_a")
    second = aggregates.running_keyed_count(first, ["address"], order, bucket, "counter_b")
    return second.select("event_id", "address", "counter_a", "counter_b")


ADDRESS_CHAINED_COUNTERS_SQL = """
WITH ev AS (SELECT DISTINCT event_id, address FROM address_events)
SELECT event_id, address, row_number() OVER (PARTITION BY address ORDER BY event_id) AS counter_a,
       row_number() OVER (PARTITION BY address ORDER BY event_id) AS counter_b FROM ev
"""


def address_event_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each address's distinct event ids as one '[id,id,...]' string, ascending."""
    ev = read_table(spark, data_dir, "address_events").select("address", "event_id")
    return relational.bracketed_id_lists(ev, "address", "event_id", "event_ids")


ADDRESS_EVENT_LISTS_SQL = """
SELECT address, '[' || string_agg(DISTINCT CAST(event_id AS VARCHAR), ',' ORDER BY event_id) || ']' AS event_ids
FROM address_events GROUP BY address
"""


def address_repartition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Address events spread by address modulo 8 (rows unchanged)."""
    ev = read_table(spark, data_dir, "address_events")
    return relational.repartition_rows(ev, "modulo", 8, "address")


def address_distribution_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """How evenly address events spread over 8 partitions, for each way to distribute them.

    Each partition counts its own addresses where they landed, so only one row per address and partition moves on."""
    addresses, parts = read_table(spark, data_dir, "address_events").select("address"), []
    for method in relational.DISTRIBUTIONS:
        landed = relational.repartition_rows(addresses, method, 8, "address").withColumn("partition", F.spark_partition_id())
        parts.append(landed.groupBy("partition", "address").agg(F.count("*").alias("n")).groupBy("partition").agg(
            F.sum("n").alias("row_count"), F.count("*").alias("address_count"), F.min("address").alias("min_address"),
            F.max("address").alias("max_address")).select(F.lit(method).alias("method"), "*"))
    return reduce(DataFrame.unionByName, parts)


IDLE_MICROS = 300_000_000


def silent_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last event of an address before each silence of more than 5 minutes, and before the end of the data.

    An event whose successor doesn't come within 5 minutes, the last moment included, is a sequence of two that
    timed out; so a busy address is split by time."""
    events = read_table(spark, data_dir, "address_events").select("event_id", "address", "event_time").distinct()
    found = patterns.staged_sequences(events, ["address"], "event_time", "event_id", [F.lit(True)] * 2, IDLE_MICROS + 1)
    idle_time = F.timestamp_micros(F.unix_micros("outcome_time") - 1)
    return found.where("outcome = 'timeout'").select(
        "address", F.col("start_id").alias("last_event_id"),
        F.timestamp_micros(F.unix_micros("outcome_time") - 1 - IDLE_MICROS).alias("last_event_time"), idle_time.alias("idle_time"))


SILENT_ADDRESSES_SQL = """
WITH e AS (SELECT DISTINCT event_id, address, event_time FROM address_events),
n AS (SELECT *, lead(event_time) OVER (PARTITION BY address ORDER BY event_time, event_id) AS following FROM e)
SELECT address, event_id AS last_event_id, event_time AS last_event_time, event_time + INTERVAL 5 MINUTE AS idle_time
FROM n WHERE following IS NULL OR following > event_time + INTERVAL 5 MINUTE
"""
