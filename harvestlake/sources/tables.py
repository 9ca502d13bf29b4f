"""Declared schemas of the back-office tables and a reader for them.

Every job reads its inputs with these schemas instead of inferring types, so a
malformed file fails loudly at the scan instead of changing a column's type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SCHEMAS: dict[str, str] = {
    "sales_export": (
        "sale_id bigint, first_name string, customer_id bigint, order_date timestamp, "
        "order_subtotal double, unit_price double, quantity int, source_file string, "
        "received_at timestamp"
    ),
    "order_export": (
        "order_number bigint, line_no int, category string, label string, items int, "
        "sku string, options string, item_cost double, current_price double"
    ),
    "foods": (
        "food_id bigint, description string, energy_kcal double, protein_g double, "
        "fat_g double, carbohydrate_g double, fiber_g double, sugars_g double, sodium_mg double"
    ),
    "basket_terms": "basket string, terms string",
    "price_pages": "page_id bigint, feed string, url string, captured_at timestamp, html string",
    "commodity_lines": "line_no bigint, line string",
    "price_products": "line_no bigint, product string",
    "mail_messages": (
        "mailbox string, seq bigint, message_id string, subject string, sender string, "
        "sent_at timestamp, body string, labels array<string>"
    ),
    "play_log": (
        "user_id string, ts timestamp, artist_id string, artist_name string, "
        "track_id string, track_name string"
    ),
    "price_store_export": (
        "record_id bigint, district string, market string, commodity string, variety string, grade string, "
        "min_price double, max_price double, modal_price double, price_date date, captured_at timestamp"
    ),
}

# The web store's order export: 46 text columns, in export order.
STOREFRONT_COLUMNS: list[str] = [
    "order_number", "email", "sku", "name", "weight", "quantity", "options",
    "shipto_person_name", "shipto_person_street_1", "shipto_person_street_2",
    "shipto_person_city", "shipto_person_country_code", "shipto_person_postal_code",
    "shipto_person_state_code", "shipto_person_country_name", "shipto_person_state_name",
    "shipto_person_phone",
    "bill_person_name", "bill_person_street_1", "bill_person_street_2",
    "bill_person_city", "bill_person_country_code", "bill_person_postal_code",
    "bill_person_state_code", "bill_person_country_name", "bill_person_state_name",
    "bill_person_phone",
    "customer_group", "payment_method", "shipping_method", "payment_status",
    "fulfillment_status", "payment_status_code", "fulfillment_status_code",
    "order_shipping", "order_handling_fee", "order_tracking_number", "coupon_code",
    "coupon_discount", "volume_discount", "detail_discount", "discount", "order_weight",
    "order_comments", "affiliate_id", "customer_ipaddress",
]

SCHEMAS["storefront_export"] = ", ".join(f"{c} string" for c in STOREFRONT_COLUMNS)


def schema_of(name: str) -> StructType:
    """The declared schema of a table."""
    return StructType.fromDDL(SCHEMAS[name])


def table_path(data_dir: str, name: str) -> str:
    """Where a table of a data folder lives."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a data folder (``<data_dir>/<name>.parquet``) with its declared schema."""
    return spark.read.schema(schema_of(name)).parquet(table_path(data_dir, name))


def conform(df: DataFrame, name: str) -> DataFrame:
    """Reorder and cast a frame's columns to a table's declared schema (by name).

    Fails when a column is missing or cannot be cast safely, so records built
    elsewhere enter a job with exactly the table's types.
    """
    return df.to(schema_of(name))
