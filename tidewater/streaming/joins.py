"""Stream-stream interval join with watermarks on both sides."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def order_version_interval_join(orders: DataFrame, versions: DataFrame,
                                delay: str = "10 seconds") -> DataFrame:
    """Left interval join of an order stream to a version stream: versions of the same
    owner updated within the 10 seconds before the order. Both sides carry watermarks, so
    Spark emits an order's null-padded row once the watermarks pass its interval and then
    drops the state. Orders with no event time are not joinable in a stream and are
    filtered out."""
    o = (orders.where(F.col("order_time").isNotNull())
               .select("order_id", "owner", "order_time").withWatermark("order_time", delay))
    v = (versions.select(F.col("owner").alias("v_owner"), F.col("name").alias("version_name"),
                         F.col("update_ts").alias("version_update_ts"))
                 .withWatermark("version_update_ts", delay))
    cond = F.expr("owner = v_owner AND version_update_ts <= order_time "
                  "AND order_time < version_update_ts + INTERVAL 10 SECONDS")
    return o.join(v, cond, "leftOuter").select("order_id", "owner", "order_time", "version_name",
                                                "version_update_ts")
