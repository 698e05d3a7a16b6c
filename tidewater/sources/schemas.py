"""Declared schemas of the event tables. Readers bind them explicitly; nothing is inferred."""

from pyspark.sql import types as T

CELL = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("sql_type", T.IntegerType()),
    T.StructField("mysql_type", T.StringType()),
    T.StructField("updated", T.BooleanType()),
])

CHANGE_ENTRY = T.StructType([
    T.StructField("entry_type", T.StringType()),
    T.StructField("database", T.StringType()),
    T.StructField("table", T.StringType()),
    T.StructField("execute_time", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("is_ddl", T.BooleanType()),
    T.StructField("sql", T.StringType()),
    T.StructField("rows", T.ArrayType(T.StructType([
        T.StructField("before", T.ArrayType(CELL)),
        T.StructField("after", T.ArrayType(CELL)),
    ]))),
])

SCHEMAS: dict[str, T.StructType] = {
    "user_behavior": T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("category_id", T.IntegerType()),
        T.StructField("behavior", T.StringType()),
        T.StructField("ts", T.LongType()),
    ]),
    "shop_orders": T.StructType([
        T.StructField("order_id", T.LongType()),
        T.StructField("comment", T.StringType()),
        T.StructField("owner", T.StringType()),
        T.StructField("shop", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("order_time", T.TimestampType()),
        T.StructField("arrival_time", T.TimestampType()),
    ]),
    "owner_versions": T.StructType([
        T.StructField("owner", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("update_time", T.LongType()),
        T.StructField("update_ts", T.TimestampType()),
    ]),
    "change_messages": T.StructType([
        T.StructField("message_id", T.LongType()),
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("topic_offset", T.LongType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("entries", T.ArrayType(CHANGE_ENTRY)),
    ]),
    "address_events": T.StructType([
        T.StructField("event_id", T.LongType()),
        T.StructField("address", T.IntegerType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
    ]),
    "telemetry_lines": T.StructType([
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line", T.StringType()),
    ]),
    "shape_lines": T.StructType([
        T.StructField("line_id", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]),
    "page_edits": T.StructType([
        T.StructField("edit_id", T.LongType()),
        T.StructField("editor", T.StringType()),
        T.StructField("page_title", T.StringType()),
        T.StructField("byte_diff", T.IntegerType()),
        T.StructField("summary", T.StringType()),
        T.StructField("edit_time", T.TimestampType()),
        T.StructField("arrival_time", T.TimestampType()),
    ]),
    "grade_feed": T.StructType([
        T.StructField("name", T.StringType()),
        T.StructField("grade", T.IntegerType()),
        T.StructField("arrival_time", T.TimestampType()),
    ]),
    "salary_feed": T.StructType([
        T.StructField("name", T.StringType()),
        T.StructField("salary", T.IntegerType()),
        T.StructField("arrival_time", T.TimestampType()),
    ]),
    "meter_readings": T.StructType([
        T.StructField("meter_id", T.LongType()),
        T.StructField("reading_time", T.TimestampType()),
        T.StructField("reading", T.LongType()),
    ]),
    "control_updates": T.StructType([
        T.StructField("category_id", T.IntegerType()),
        T.StructField("setting", T.StringType()),
        T.StructField("value", T.IntegerType()),
        T.StructField("update_time", T.TimestampType()),
    ]),
    "documents": T.StructType([
        T.StructField("doc_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("n_chars", T.LongType()),
    ]),
    "part": T.StructType([
        T.StructField("p_partkey", T.LongType()),
        T.StructField("p_name", T.StringType()),
        T.StructField("p_brand", T.StringType()),
        T.StructField("p_type", T.StringType()),
        T.StructField("p_size", T.IntegerType()),
        T.StructField("p_retailprice", T.DoubleType()),
    ]),
    "region": T.StructType([
        T.StructField("r_regionkey", T.IntegerType()),
        T.StructField("r_name", T.StringType()),
    ]),
    "nation": T.StructType([
        T.StructField("n_nationkey", T.IntegerType()),
        T.StructField("n_name", T.StringType()),
        T.StructField("n_regionkey", T.IntegerType()),
    ]),
}
