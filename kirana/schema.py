"""Explicit schemas. Raw columns that arrive dirty are read as text."""

from pyspark.sql.types import (BooleanType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType,
                               TimestampType)


def _struct(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Raw order lines as they land: 29 data columns, then the landing position.
RAW_TXN_SCHEMA = _struct(
    ("transaction_id", StringType()),
    ("customer_id", StringType()),
    ("product_id", StringType()),
    ("order_date", StringType()),
    ("order_year", IntegerType()),
    ("order_month", IntegerType()),
    ("order_quarter", IntegerType()),
    ("product_name", StringType()),
    ("category", StringType()),
    ("subcategory", StringType()),
    ("brand", StringType()),
    ("product_rating", StringType()),
    ("original_price_inr", StringType()),
    ("discount_percent", IntegerType()),
    ("final_amount_inr", DoubleType()),
    ("delivery_charges", IntegerType()),
    ("customer_city", StringType()),
    ("customer_state", StringType()),
    ("city_tier", StringType()),
    ("age_group", StringType()),
    ("is_prime_member", StringType()),
    ("is_prime_eligible", StringType()),
    ("is_festival_sale", StringType()),
    ("festival_name", StringType()),
    ("payment_method", StringType()),
    ("delivery_days", StringType()),
    ("return_status", StringType()),
    ("customer_rating", DoubleType()),
    ("customer_spending_tier", StringType()),
    ("src_file", StringType()),
    ("src_row", LongType()),
    ("loaded_at", TimestampType()),
)

# The data columns compared when looking for exact duplicates.
DATA_COLUMNS = [f.name for f in RAW_TXN_SCHEMA.fields][:29]

# Landing position: the order in which rows count as "first".
ARRIVAL_ORDER = ["loaded_at", "src_file", "src_row"]

CATALOG_SCHEMA = _struct(
    ("product_id", StringType()),
    ("product_name", StringType()),
    ("category", StringType()),
    ("subcategory", StringType()),
    ("brand", StringType()),
    ("base_price_2015", DoubleType()),
    ("weight_kg", DoubleType()),
    ("rating", DoubleType()),
    ("is_prime_eligible", BooleanType()),
    ("launch_year", IntegerType()),
    ("updated_at", TimestampType()),
)

ALIAS_SCHEMA = _struct(
    ("domain", StringType()),
    ("alias", StringType()),
    ("canonical", StringType()),
    ("priority", IntegerType()),
)

CITY_GEO_SCHEMA = _struct(
    ("city", StringType()),
    ("state", StringType()),
    ("tier", StringType()),
)

FESTIVAL_SCHEMA = _struct(
    ("month", IntegerType()),
    ("festival_name", StringType()),
)

# Clean order lines, in output order.
CLEAN_COLUMNS = [
    "transaction_id", "customer_id", "product_id", "order_date", "order_year",
    "order_month", "order_quarter", "order_week", "is_weekend", "product_name",
    "category", "subcategory", "brand", "product_rating", "original_price_inr",
    "discount_percent", "final_amount_inr", "delivery_charges", "customer_city",
    "customer_state", "city_tier", "age_group", "is_prime_member",
    "is_prime_eligible", "is_festival_sale", "festival_name", "payment_method",
    "delivery_days", "return_status", "customer_rating",
    "customer_spending_tier", "is_bulk_order", "src_file", "src_row",
    "loaded_at",
]

# The stored fact table: column name and SQL type, in stored order.
FACT_COLUMNS = [
    ("transaction_id", "string"), ("customer_id", "string"),
    ("product_id", "string"), ("order_date", "date"), ("order_year", "int"),
    ("order_month", "int"), ("order_quarter", "int"), ("order_week", "int"),
    ("product_name", "string"), ("category", "string"),
    ("subcategory", "string"), ("brand", "string"),
    ("product_rating", "double"), ("original_price_inr", "double"),
    ("discount_percent", "double"), ("final_amount_inr", "double"),
    ("delivery_charges", "double"), ("customer_city", "string"),
    ("customer_state", "string"), ("city_tier", "string"),
    ("age_group", "string"), ("is_prime_member", "flag"),
    ("is_prime_eligible", "flag"), ("is_festival_sale", "flag"),
    ("festival_name", "string"), ("payment_method", "string"),
    ("delivery_days", "int"), ("return_status", "string"),
    ("customer_rating", "double"), ("customer_spending_tier", "string"),
    ("is_weekend", "flag"), ("is_bulk_order", "flag"),
]

PRODUCT_COLUMNS = [
    ("product_id", "string"), ("product_name", "string"),
    ("category", "string"), ("subcategory", "string"), ("brand", "string"),
    ("base_price_2015", "double"), ("weight_kg", "double"),
    ("rating", "double"), ("is_prime_eligible", "flag"),
    ("launch_year", "int"),
]
