"""Declared schemas of the billing tables.

Amounts are integers in the currency's minor unit; currency codes are
lower-case ISO codes. ``local_event_timestamp`` is the merchant's wall clock
and has no time zone; the other timestamps are UTC instants.
"""

from pyspark.sql import types as T

LEDGER = "subscription_item_change_events"
FX = "exchange_rates_from_usd"
PRODUCTS = "products"
PRICES = "prices"

LEDGER_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("event_timestamp", T.TimestampType()),
    T.StructField("local_event_timestamp", T.TimestampNTZType()),
    T.StructField("loaded_at", T.TimestampType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("subscription_item_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("price_id", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("quantity_change", T.LongType()),
    T.StructField("mrr_change", T.LongType()),
])

FX_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("buy_currency_exchange_rates", T.StringType()),
])

PRODUCTS_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("active", T.BooleanType()),
    T.StructField("created", T.TimestampType()),
])

PRICES_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("nickname", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("unit_amount", T.LongType()),
    T.StructField("recurring_interval", T.StringType()),
    T.StructField("recurring_interval_count", T.IntegerType()),
    T.StructField("active", T.BooleanType()),
    T.StructField("created", T.TimestampType()),
])

SCHEMAS = {
    LEDGER: LEDGER_SCHEMA,
    FX: FX_SCHEMA,
    PRODUCTS: PRODUCTS_SCHEMA,
    PRICES: PRICES_SCHEMA,
}
