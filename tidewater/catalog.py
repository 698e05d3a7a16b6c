"""The named jobs, by name, for the command line."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidewater.plans import (addresses, catalog, changes, clickstream, custom_jobs, edits, feeds,
                             insights, orders, quarantine, shapes, shoppers, telemetry, text)
from tidewater.streaming import hot_items, tables

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "hot_items_top3": clickstream.hot_items_top3,
    "hot_items_top3_stream": hot_items.hot_items_top3_stream,
    "hot_items_top3_approx": clickstream.hot_items_top3_approx,
    "sliding_item_view_counts": clickstream.sliding_item_view_counts,
    "user_click_window_counts": clickstream.user_click_window_counts,
    "item_view_conversion": clickstream.item_view_conversion,
    "user_sessions": clickstream.user_sessions,
    "category_window_extremes": clickstream.category_window_extremes,
    "category_control_enrich": clickstream.category_control_enrich,
    "owner_order_window_counts": orders.owner_order_window_counts,
    "owner_order_window_start_shifted": orders.owner_order_window_start_shifted,
    "owner_amount_totals": orders.owner_amount_totals,
    "owner_amount_changelog": orders.owner_amount_changelog,
    "owner_sum_distinct": orders.owner_sum_distinct,
    "owner_one_orders_filter": orders.owner_one_orders_filter,
    "orders_total_amount": orders.orders_total_amount,
    "orders_top_ids": orders.orders_top_ids,
    "owners_with_orders": orders.owners_with_orders,
    "orders_hourly_extremes": orders.orders_hourly_extremes,
    "orders_owner_all_versions": orders.orders_owner_all_versions,
    "orders_owner_changelog": orders.orders_owner_changelog,
    "orders_owner_interval_join": orders.orders_owner_interval_join,
    "orders_owner_asof": orders.orders_owner_asof,
    "orders_late_split": orders.orders_late_split,
    "orders_rolling_5s": orders.orders_rolling_5s,
    "shop_running_amount": orders.shop_running_amount,
    "orders_groups_of_three": orders.orders_groups_of_three,
    "owner_one_pattern": orders.owner_one_pattern,
    "owner_one_pattern_timeouts": orders.owner_one_pattern_timeouts,
    "cdc_table_update_counts": changes.cdc_table_update_counts,
    "cdc_counts_arrival_cutoff": changes.cdc_counts_arrival_cutoff,
    "cdc_normalize": changes.cdc_normalize,
    "cdc_old_values": changes.cdc_old_values,
    "cdc_typed_stock_level": changes.cdc_typed_stock_level,
    "cdc_typed_purchase_order": changes.cdc_typed_purchase_order,
    "cdc_typed_supplier_contact": changes.cdc_typed_supplier_contact,
    "cdc_stock_mirror_upsert": changes.cdc_stock_mirror_upsert,
    "change_message_dedup": changes.change_message_dedup,
    "change_watermark_audit": changes.change_watermark_audit,
    "state_machine_alerts": addresses.state_machine_alerts,
    "state_machine_alert_report": addresses.state_machine_alert_report,
    "address_chained_counters": addresses.address_chained_counters,
    "address_event_lists": addresses.address_event_lists,
    "address_repartition": addresses.address_repartition,
    "telemetry_line_parse": telemetry.telemetry_line_parse,
    "top_speed_per_car": telemetry.top_speed_per_car,
    "shape_line_validation": shapes.shape_line_validation,
    "rejected_lines_quarantine": quarantine.rejected_lines_quarantine,
    "color_shape_running_counts": shapes.color_shape_running_counts,
    "grade_salary_window_join": feeds.grade_salary_window_join,
    "meter_usage_delta": feeds.meter_usage_delta,
    "edit_bytes_per_editor": edits.edit_bytes_per_editor,
    "editor_sliding_bytes": edits.editor_sliding_bytes,
    "page_hourly_bytes": edits.page_hourly_bytes,
    "page_daily_rollup": edits.page_daily_rollup,
    "page_window_concat": edits.page_window_concat,
    "retimestamp_rewindow": edits.retimestamp_rewindow,
    "word_count_batch": text.word_count_batch,
    "word_count_running": text.word_count_running,
    "word_count_window": text.word_count_window,
    "word_count_spaces": text.word_count_spaces,
    "region_nation_cross": catalog.region_nation_cross,
    "iterate_until": catalog.iterate_until_below_three,
    "iterate_fixed": catalog.iterate_fixed_smoothing,
    "custom_window_aggregate": custom_jobs.custom_window_aggregate_job,
    "process_window": custom_jobs.process_window_job,
    "keyed_process": custom_jobs.keyed_process_job,
    "async_lookup_enrich": custom_jobs.async_lookup_enrich,
    "address_alert_rates": insights.address_alert_rates,
    "owner_late_share": insights.owner_late_share,
    "table_change_mix": insights.table_change_mix,
    "hot_categories_top3": insights.hot_categories_top3,
    "hot_items_every_window": tables.hot_items_every_window,
    "running_word_count_stream": tables.running_word_counts,
    "owner_window_changes": tables.owner_window_changes,
    "order_version_changes": tables.order_version_changes,
    "orders_with_valid_version": tables.orders_with_valid_version,
    "stock_mirror": tables.stock_mirror,
    "shop_revenue_revisions": tables.shop_revenue_revisions,
    "owner_burst_outcomes": orders.owner_burst_outcomes,
    "silent_addresses": addresses.silent_addresses,
    "stock_level_history": changes.stock_level_history,
    "warehouse_stock_hourly": changes.warehouse_stock_hourly,
    "address_distribution_skew": addresses.address_distribution_skew,
    "cart_outcomes": shoppers.cart_outcomes,
    "next_viewed_items": shoppers.next_viewed_items,
    "item_path_score": shoppers.item_path_score,
    "category_unique_users": shoppers.category_unique_users,
    "repeat_buyer_cohorts": shoppers.repeat_buyer_cohorts,
}
