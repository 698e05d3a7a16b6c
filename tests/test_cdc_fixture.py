"""Typed-cell conversion, accumulated update flags and the table mirror on a hand-built
change log (the messages are made up for the test)."""

from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from tidewater.operators import cdc
from tidewater.plans.changes import STOCK_LEVEL_COLUMNS, PURCHASE_ORDER_COLUMNS
from tidewater.sources.schemas import SCHEMAS


def cell(name, value, updated=False, sql_type=12):
    return {"name": name, "value": value, "sql_type": sql_type, "mysql_type": "x", "updated": updated}


def entry(entry_type, event_type=None, rows=(), table="stock_level", t=1_000, ddl=False, sql=None):
    return {"entry_type": entry_type, "database": "shop_db" if table else "", "table": table,
            "execute_time": t, "event_type": event_type, "is_ddl": ddl, "sql": sql,
            "rows": [{"before": b, "after": a} for b, a in rows]}


def sku(i, qty="1", price="2.50", active="1", level="5", **extra):
    cells = {"sku_id": str(i), "warehouse": "WH", "qty": qty, "price": price, "active": active,
             "barcode": "18446744073709551615", "restock_date": "0000-00-00",
             "updated_at": "2025-03-03 10:00:00", "level": level, "ratio": "0.5", "note": ""}
    cells.update(extra)
    return [cell(k, v) for k, v in cells.items()]


def message_df(spark):
    upd_a = sku(1, qty="2")
    upd_a[2]["updated"] = True
    upd_b = sku(2, price="3.00")
    upd_b[3]["updated"] = True
    entries = [
        entry("TRANSACTIONBEGIN", table=""),
        entry("ROWDATA", "INSERT", [([], sku(1)), ([], sku(2, active="false"))]),
        entry("ROWDATA", "UPDATE", [(sku(1), upd_a), (sku(2), upd_b)], t=2_000),
        entry("ROWDATA", "DELETE", [(sku(2), [])], t=3_000),
        entry("ROWDATA", "ALTER", ddl=True, sql="ALTER TABLE stock_level ADD c INT", t=3_500),
        entry("TRANSACTIONEND", table=""),
    ]
    rows = [{"message_id": 7, "topic_partition": 0, "topic_offset": 0,
             "arrival_ts": None, "entries": entries}]
    import datetime
    rows[0]["arrival_ts"] = datetime.datetime(2025, 3, 3)
    return spark.createDataFrame(rows, SCHEMAS["change_messages"])


def test_normalize_and_counts(spark):
    recs = cdc.normalize(message_df(spark))
    got = sorted((r.entry_index, r.type, None if r.data is None else len(r.data)) for r in recs.collect())
    assert got == [(1, "INSERT", 2), (2, "UPDATE", 2), (3, "DELETE", 1), (4, "ALTER", None)]
    counts = cdc.table_update_counts(recs).collect()
    assert [(r.table_name, r.update_times) for r in counts] == [("stock_level", 4)]


def test_old_values_accumulate(spark):
    old = cdc.old_values(message_df(spark)).orderBy("row_index").collect()
    assert [dict(r.old) for r in old] == [{"qty": "1"}, {"qty": "1", "price": "2.50"}]


def test_typed_conversions(spark):
    recs = cdc.normalize(message_df(spark))
    typed = cdc.typed_table(recs, "stock_level", STOCK_LEVEL_COLUMNS)
    ins = {r.sku_id: r for r in typed.where("type = 'INSERT'").collect()}
    assert ins[1].active is True and ins[2].active is True  # 'false' is not '0'
    assert ins[1].barcode == Decimal("18446744073709551615")
    assert ins[1].restock_date is None and ins[1].note is None
    assert dict(ins[1].cast_errors) == {}
    assert ins[1].price == Decimal("2.50")


def test_bad_cells_go_to_cast_errors(spark):
    bad = [cell("sku_id", "9"), cell("qty", "1.5"), cell("level", "200"), cell("active", "0"),
           cell("restock_date", "2025-13-45"), cell("price", "")]
    msg = [{"message_id": 1, "topic_partition": 0, "topic_offset": 0,
            "arrival_ts": __import__("datetime").datetime(2025, 1, 1),
            "entries": [entry("ROWDATA", "INSERT", [([], bad)])]}]
    df = spark.createDataFrame(msg, SCHEMAS["change_messages"])
    r = cdc.typed_table(cdc.normalize(df), "stock_level", STOCK_LEVEL_COLUMNS).collect()[0]
    assert r.qty is None and r.level is None and r.active is False and r.price is None
    assert dict(r.cast_errors) == {"qty": "1.5", "level": "200", "restock_date": "2025-13-45"}


def test_latin1_blob(spark):
    cells = [cell("po_id", "1"), cell("thumb", "é"), cell("flag", "1"),
             cell("created_at", "0000-00-00 00:00:00"), cell("status", " new ")]
    msg = [{"message_id": 1, "topic_partition": 0, "topic_offset": 0,
            "arrival_ts": __import__("datetime").datetime(2025, 1, 1),
            "entries": [entry("ROWDATA", "INSERT", [([], cells)], table="purchase_order")]}]
    df = spark.createDataFrame(msg, SCHEMAS["change_messages"])
    r = cdc.typed_table(cdc.normalize(df), "purchase_order", PURCHASE_ORDER_COLUMNS).collect()[0]
    assert bytes(r.thumb) == b"\xe9" and r.flag == 1 and r.created_at is None
    assert r.status == " new " and dict(r.cast_errors) == {}


def test_mirror_applies_deletes(spark):
    recs = cdc.normalize(message_df(spark))
    typed = cdc.typed_table(recs, "stock_level", STOCK_LEVEL_COLUMNS)
    mirror = cdc.latest_images(typed, "sku_id", ["es", "message_id", "entry_index", "row_index"]).collect()
    assert [(r.sku_id, r.qty, r.last_execute_time) for r in mirror] == [(1, 2, 2_000)]
    assert mirror[0].restock_date is None and isinstance(date.today(), date)
