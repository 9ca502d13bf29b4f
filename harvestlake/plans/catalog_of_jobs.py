"""Every batch job by name, for the command line."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from harvestlake.plans import baskets, catalog, demand, imports, mail, price_series, prices, recommend, sales, sales_files, storefront

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "product_demand": demand.product_demand_job,
    "product_demand_legacy": demand.product_demand_legacy_job,
    "order_lines": demand.order_lines_job,
    "pack_quantity": demand.pack_quantity_job,
    "pack_quantity_legacy": demand.pack_quantity_legacy_job,
    "line_amounts": demand.line_amounts_job,
    "unparsed_labels": demand.unparsed_labels_job,
    "storefront_product_demand": demand.storefront_product_demand_job,
    "diet_baskets": baskets.diet_baskets_job,
    "raw_foods": baskets.raw_foods_job,
    "basket_term_sets": baskets.basket_term_sets_job,
    "basket_member_counts": baskets.basket_member_counts_job,
    "catalog_entries": catalog.catalog_entries_job,
    "catalog_key_conflicts": catalog.catalog_key_conflicts_job,
    "commodity_lookup": catalog.commodity_lookup_job,
    "unmatched_products": catalog.unmatched_products_job,
    "price_requests": catalog.price_requests_job,
    "html_table_rows": prices.html_table_rows_job,
    "market_prices": prices.market_prices_job,
    "market_prices_line_blocks": prices.market_prices_line_blocks_job,
    "line_block_records": prices.line_block_records_job,
    "price_row_rejects": prices.price_row_rejects_job,
    "price_history_merge": prices.price_history_merge_job,
    "commodity_daily_prices": prices.commodity_daily_prices_job,
    "modal_price_quantiles_approx": prices.modal_price_quantiles_approx_job,
    "page_snapshot_store": prices.page_snapshot_store_job,
    "product_market_prices": prices.product_market_prices_job,
    "price_movers": prices.price_movers_job,
    "order_mail": mail.order_mail_job,
    "order_mail_export": mail.order_mail_export_job,
    "order_batch_records": mail.order_batch_records_job,
    "mail_batch_summary": mail.mail_batch_summary_job,
    "mail_labels": mail.mail_labels_job,
    "label_filtered_messages": mail.label_filtered_messages_job,
    "latest_messages": mail.latest_messages_job,
    "duplicate_messages": mail.duplicate_messages_job,
    "daily_spend": sales.daily_spend_job,
    "daily_spend_by_customer": sales.daily_spend_by_customer_job,
    "daily_distinct_buyers_approx": sales.daily_distinct_buyers_approx_job,
    "late_sales_report": sales.late_sales_report_job,
    "sales_copies": sales.sales_copies_job,
    "weekday_index": sales.weekday_index_job,
    "sales_features": sales.sales_features_job,
    "train_test_split": sales.train_test_split_job,
    "order_clustering": sales.order_clustering_job,
    "order_cluster_centers": sales.order_cluster_centers_job,
    "table_preview": sales.table_preview_job,
    "storefront_export_load": storefront.storefront_export_load_job,
    "play_counts": recommend.play_counts_job,
    "track_index": recommend.track_index_job,
    "play_recommendations": recommend.play_recommendations_job,
    "bought_together": demand.bought_together_job,
    "customer_retention": sales.customer_retention_job,
    "exchange_quotes": prices.exchange_quotes_job,
    "purchase_plan": prices.purchase_plan_job,
    "order_mail_items": mail.order_mail_items_job,
    "price_forecast": price_series.price_forecast_job,
    "price_store_updates": price_series.price_store_updates_job,
    "order_item_market_prices": price_series.order_item_market_prices_job,
    "message_store": mail.message_store_job,
    "order_sales_report": mail.order_sales_report_job,
    "refund_matches": sales.refund_matches_job,
    "active_buyers": sales.active_buyers_job,
    "listening_sessions": recommend.listening_sessions_job,
    "catalog_suggestions": catalog.catalog_suggestions_job,
    "price_unit_errors": price_series.price_unit_errors_job,
    "storefront_orders": storefront.storefront_orders_job,
}

# Jobs that read exported files: a folder or file takes the place of the data folder.
FILE_JOBS: dict[str, Callable[..., DataFrame]] = {
    "import_csv": imports.import_csv_job,
    "import_saved_pages": imports.import_saved_pages_job,
    "import_mail_archive": imports.import_mail_archive_job,
    "import_mailboxes": imports.import_mailboxes_job,
    "sales_file_load": sales_files.load_sales_files,
}
