"""Builders for small raw tables that tests write by hand."""

from __future__ import annotations

import datetime as dt

from kirana.schema import RAW_TXN_SCHEMA

BASE_TIME = dt.datetime(2024, 1, 1, 12, 0, 0)


def raw_rows(spark, rows: list[dict]):
    """A raw order-line table: given columns per row, the rest null.

    Ids, landing file, position and arrival time default to distinct values
    so rows never tie on arrival order unless a test says so.
    """
    names = [f.name for f in RAW_TXN_SCHEMA.fields]
    data = []
    for i, r in enumerate(rows):
        full = {n: None for n in names}
        full.update({"transaction_id": f"T{i:05d}", "customer_id": f"C{i:05d}", "src_file": "f0",
                     "src_row": i, "loaded_at": BASE_TIME + dt.timedelta(minutes=i)})
        full.update(r)
        data.append(tuple(full[n] for n in names))
    return spark.createDataFrame(data, RAW_TXN_SCHEMA)


def alias_table(spark, entries: list[tuple]):
    """Alias table rows (domain, alias, canonical, priority)."""
    return spark.createDataFrame(entries, "domain string, alias string, canonical string, priority int")


# A compact spelling dictionary, in priority order per domain, covering the
# cases the tests exercise.
ALIASES = [
    ("city", "mumbai", "Mumbai", 1), ("city", "bombay", "Mumbai", 2), ("city", "delhi", "Delhi", 3),
    ("city", "new delhi", "Delhi", 4), ("city", "bangalore", "Bangalore", 5), ("city", "b'lore", "Bangalore", 6),
    ("city", "kolkata", "Kolkata", 7), ("city", "cal", "Kolkata", 8),
    ("category", "electronics", "Electronics", 1), ("category", "fashion", "Fashion", 2),
    ("category", "clothing", "Fashion", 3), ("category", "home", "Home & Kitchen", 4),
    ("payment", "upi", "UPI", 1), ("payment", "phonepe", "UPI", 2), ("payment", "credit card", "Credit Card", 3),
    ("payment", "cc", "Credit Card", 4), ("payment", "cash on delivery", "Cash on Delivery", 5),
    ("payment", "c.o.d", "Cash on Delivery", 6), ("payment", "emi", "EMI", 7),
    ("payment", "emi/credit", "EMI", 8),
]


CLEAN_SCHEMA = """transaction_id string, customer_id string, product_id string, order_date date,
  order_year int, order_month int, order_quarter int, order_week int, is_weekend boolean, product_name string,
  category string, subcategory string, brand string, product_rating double, original_price_inr double,
  discount_percent double, final_amount_inr double, delivery_charges int, customer_city string,
  customer_state string, city_tier string, age_group string, is_prime_member boolean, is_prime_eligible boolean,
  is_festival_sale boolean, festival_name string, payment_method string, delivery_days int, return_status string,
  customer_rating double, customer_spending_tier string, is_bulk_order boolean, src_file string, src_row bigint,
  loaded_at timestamp"""


def clean_table(spark, rows: list[dict]):
    """A clean order-line table; calendar parts follow the order date."""
    from pyspark.sql.types import _parse_datatype_string

    schema = _parse_datatype_string("struct<" + CLEAN_SCHEMA.replace("\n", " ").replace(" string", ":string")
                                    .replace(" date", ":date").replace(" int", ":int").replace(" boolean", ":boolean")
                                    .replace(" double", ":double").replace(" bigint", ":bigint")
                                    .replace(" timestamp", ":timestamp") + ">")
    names = [f.name for f in schema.fields]
    data = []
    for i, r in enumerate(rows):
        full = {n: None for n in names}
        full.update({"transaction_id": f"T{i:05d}", "src_file": "f0", "src_row": i, "loaded_at": BASE_TIME,
                     "discount_percent": 0.0, "is_prime_member": False, "is_festival_sale": False,
                     "is_bulk_order": False, "category": "Books", "payment_method": "UPI"})
        full.update(r)
        d = full["order_date"]
        if d is not None:
            full.setdefault("order_year", d.year)
            full["order_year"] = full["order_year"] or d.year
            full["order_month"] = full["order_month"] or d.month
            full["order_quarter"] = full["order_quarter"] or (d.month - 1) // 3 + 1
        data.append(tuple(full[n] for n in names))
    return spark.createDataFrame(data, schema)


def four_orders(spark):
    """Two customers, four orders over three years (amounts 100..300)."""
    return clean_table(spark, [
        {"customer_id": "A", "order_date": dt.date(2023, 1, 10), "final_amount_inr": 100.0, "return_status": "Returned"},
        {"customer_id": "A", "order_date": dt.date(2024, 1, 10), "final_amount_inr": 150.0,
         "return_status": "Not Returned"},
        {"customer_id": "B", "order_date": dt.date(2024, 6, 1), "final_amount_inr": 50.0,
         "return_status": "Not Returned"},
        {"customer_id": "B", "order_date": dt.date(2025, 1, 10), "final_amount_inr": 300.0, "return_status": "Pending"},
    ])
