"""JDBC sinks: append with per-batch replacement, so micro-batch retries stay exactly-once."""

from __future__ import annotations

from pyspark.sql import DataFrame


def _connection(spark, url: str, properties: dict):
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    return jvm.java.sql.DriverManager.getConnection(url, props)


def ensure_table(spark, url: str, ddl: str, properties: dict | None = None) -> None:
    """Run a CREATE TABLE statement, ignoring 'already exists'."""
    conn = _connection(spark, url, properties or {})
    try:
        stmt = conn.createStatement()
        try:
            stmt.executeUpdate(ddl)
        except Exception as exc:
            if "exist" not in str(exc).lower():
                raise
    finally:
        conn.close()


def replace_batch(df: DataFrame, url: str, table: str, batch_col: str, batch_id: str,
                  properties: dict) -> None:
    """Delete the rows a previous attempt of this batch wrote, then append the batch.

    The delete is one small statement issued from the driver; the insert runs from the
    executors in JDBC batches.
    """
    conn = _connection(df.sparkSession, url, properties)
    try:
        ps = conn.prepareStatement(f"DELETE FROM {table} WHERE {batch_col} = ?")
        ps.setString(1, batch_id)
        ps.executeUpdate()
    finally:
        conn.close()
    df.write.mode("append").option("batchsize", "10000").jdbc(url, table, properties=properties)
