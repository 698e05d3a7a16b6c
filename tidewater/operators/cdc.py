"""Change-data-capture: decoded change-log messages to change records, previous values,
typed tables, table mirrors and per-table change counts.

Messages arrive as rows holding an ``entries`` array (see ``sources.schemas``). Everything
here is expressed with Spark's array and map functions, so a message is unpacked inside
its own task and only the flattened records are shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators import windows

DATA_TYPES = ("INSERT", "UPDATE", "DELETE")


def dedup_messages(messages: DataFrame) -> DataFrame:
    """One row per message_id; redeliveries carry the same entries, so any copy will do."""
    return messages.dropDuplicates(["message_id"])


def _image(cells: Column) -> Column:
    return F.map_from_entries(F.transform(cells, lambda c: F.struct(c["name"], c["value"])))


def change_entries(messages: DataFrame) -> DataFrame:
    """Every entry of every message with its 0-based position: ``message_id``,
    ``entry_index`` and the entry's fields."""
    return messages.select("message_id", F.posexplode("entries").alias("entry_index", "e")).select(
        "message_id", "entry_index", "e.*")


def record_heads(messages: DataFrame) -> DataFrame:
    """Table and execute time of every change record, with the first arrival of its message: (message_id,
    first_arrival, table, es). A repeated message counts once. Row images are not even read."""
    parts = {"table": "table", "es": "execute_time", "entry_type": "entry_type"}
    heads = F.arrays_zip(*[F.col(f"entries.{field}").alias(name) for name, field in parts.items()])
    once = messages.groupBy("message_id").agg(F.min("arrival_ts").alias("first_arrival"), F.first(heads).alias("heads"))
    return once.select("message_id", "first_arrival", F.inline("heads")).where("entry_type = 'ROWDATA'").drop("entry_type")


def normalize(messages: DataFrame) -> DataFrame:
    """One change record per data entry (transaction begin/end entries are skipped).

    ``data`` holds one column->text map per row image: the after image for INSERT and
    UPDATE, the before image for DELETE, skipping empty images; null for DDL and other
    entry types.
    """
    e = change_entries(messages).where(F.col("entry_type") == "ROWDATA")
    images = F.when(F.col("event_type") == "DELETE", F.transform("rows", lambda r: r["before"])) \
              .otherwise(F.transform("rows", lambda r: r["after"]))
    data = F.transform(F.filter(images, lambda cells: F.size(cells) > 0), _image)
    return e.select(
        "message_id", F.col("entry_index").cast("int"), "database", "table",
        F.col("event_type").alias("type"), F.col("execute_time").alias("es"), "sql",
        F.when(F.col("event_type").isin(*DATA_TYPES), data).alias("data"))


def old_values(messages: DataFrame) -> DataFrame:
    """Previous values of the columns flagged as updated, per UPDATE row.

    The flagged set accumulates over the rows of one entry, so a later row lists every
    column flagged in it or in an earlier row. Each column's first flagged row is found once
    per entry, inside the entry's own task.
    """
    e = change_entries(messages).where((F.col("entry_type") == "ROWDATA") & (F.col("event_type") == "UPDATE"))
    flags = F.flatten(F.transform("rows", lambda r, i: F.transform(
        F.filter(F.coalesce(r["after"], F.array()), lambda c: c["updated"] & c["name"].isNotNull()),
        lambda c: F.struct(c["name"].alias("name"), i.alias("row")))))
    first = F.map_from_entries(F.filter("_f", lambda f, i: (i == 0) | (F.get("_f", i - 1)["name"] != f["name"])))
    rows = (e.withColumn("_f", F.array_sort(flags)).withColumn("_first", first)
             .select("message_id", "entry_index", "_first", F.posexplode("rows").alias("row_index", "r")))
    old = F.map_from_entries(F.transform(
        F.filter("r.before", lambda c: F.col("_first")[c["name"]] <= F.col("row_index")),
        lambda c: F.struct(c["name"], c["value"])))
    return (rows.select("message_id", F.col("entry_index").cast("int"),
                       F.col("row_index").cast("int"), old.alias("old"))
               .where(F.size("old") > 0))


def table_update_counts(records: DataFrame, size: str = "5 seconds") -> DataFrame:
    """Change records per table name per tumbling window of execute time."""
    timed = records.withColumn("_t", F.timestamp_millis("es"))
    counts = windows.tumbling_agg(timed, ["table"], "_t", size,
                                  [F.count(F.lit(1)).alias("update_times")])
    return counts.select(F.col("window_end").alias("time_window_end"),
                         F.col("table").alias("table_name"), "update_times")


# --- typed tables ---------------------------------------------------------------------

@dataclass(frozen=True)
class CellType:
    """How one text cell converts: ``kind`` picks the rule, ``spark_type`` the result."""

    kind: str
    spark_type: str


def _trimmed(text: Column) -> Column:
    return F.trim(text)


_INTEGER = r"^[+-]?[0-9]+\z"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
_FLOAT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_FULL_DATE = r"^[0-9]{4,}-[0-9]{1,2}-[0-9]{1,2}"
_ZERO_DATE = "0000-00-00"


def convert_cell(text: Column, ct: CellType) -> tuple[Column, Column]:
    """``(value, failed)`` for one text cell. Empty text is null and never a failure."""
    t = _trimmed(text)
    empty = text.isNull() | (text == "")
    kind = ct.kind
    if kind == "text":
        value = F.when(~empty, text)
        return value.cast(ct.spark_type), F.lit(False)
    if kind == "boolean":
        return F.when(~empty, text != "0"), F.lit(False)
    if kind == "binary":
        representable = ~text.rlike("[^\\x00-\\xFF]")
        value = F.when(~empty & representable, F.encode(text, "ISO-8859-1"))
        return value, ~empty & ~representable
    if kind in ("date", "timestamp"):
        zero = t.startswith(_ZERO_DATE)
        # a time alone would take the current day
        value = F.when(~empty & ~zero & t.rlike(_FULL_DATE), t.try_cast(ct.spark_type))
        return value, ~empty & ~zero & value.isNull()
    if kind == "integer":
        value = F.when(~empty & t.rlike(_INTEGER), t.try_cast(ct.spark_type))
    elif kind == "decimal":
        value = F.when(~empty & t.rlike(_DECIMAL), t.try_cast(ct.spark_type))
    elif kind == "float":
        value = F.when(~empty & t.rlike(_FLOAT), t.try_cast(ct.spark_type))
        value = F.when(F.abs(value) < float("inf"), value)  # out of range would be infinite
    else:
        raise ValueError(f"unknown cell kind {kind!r}")
    return value, ~empty & value.isNull()


def typed_table(records: DataFrame, table: str, columns: dict[str, CellType]) -> DataFrame:
    """Typed rows of one source table (any database) from normalized change records.

    One row per data image: ``message_id``, ``entry_index``, ``row_index``, ``type``, the
    converted cells by name and ``cast_errors``, a map from each cell that did not convert
    to its original text (empty when all converted).
    """
    rows = (records.where((F.col("table") == table) & F.col("data").isNotNull())
                   .select("message_id", "entry_index", "type", "es",
                           F.posexplode("data").alias("row_index", "_img")))
    values, errors = [], []
    for name, ct in columns.items():
        text = F.col("_img")[name]
        value, failed = convert_cell(text, ct)
        values.append(value.alias(name))
        errors.append(F.when(failed, F.struct(F.lit(name).alias("k"), text.alias("v"))))
    cast_errors = F.map_from_entries(F.filter(F.array(*errors), lambda x: x.isNotNull()))
    return rows.select("message_id", "entry_index", F.col("row_index").cast("int"), "type",
                       *values, cast_errors.alias("cast_errors"), "es")


def latest_images(typed: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Current state of a mirrored table: for each key, its last change along ``order``;
    keys whose last change is a DELETE are gone. ``last_execute_time`` is that change's
    execute time. The last change is a ``max_by`` aggregate, so even a hot key is reduced
    map-side before the shuffle."""
    payload = [c for c in typed.columns if c not in ("message_id", "entry_index", "row_index",
                                                     "cast_errors")]
    last = (typed.where(F.col(key).isNotNull())
                 .groupBy(key)
                 .agg(F.max_by(F.struct(*[F.col(c) for c in payload if c != key]),
                               F.struct(*[F.col(c) for c in order])).alias("_last")))
    out = last.where(F.col("_last.type") != "DELETE")
    cols = [c for c in payload if c not in (key, "type", "es")]
    return out.select(key, *[F.col(f"_last.{c}").alias(c) for c in cols],
                      F.col("_last.es").alias("last_execute_time"))


def first_deliveries(messages: DataFrame) -> DataFrame:
    """One row per message_id from its earliest delivery, with the delivery count."""
    order = F.struct("arrival_ts", "topic_partition", "topic_offset")
    return messages.groupBy("message_id").agg(
        F.min_by(F.struct("topic_partition", "topic_offset", "arrival_ts"), order).alias("_f"),
        F.count(F.lit(1)).alias("deliveries")).select(
        "message_id", "_f.topic_partition", "_f.topic_offset", "_f.arrival_ts", "deliveries")
