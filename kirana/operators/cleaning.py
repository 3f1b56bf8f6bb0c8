"""Column cleaners for raw order lines.

Each cleaner parses one dirty column with a native expression, computes the
table-wide statistic used to fill what could not be parsed (most frequent
date, median price, rating or delivery time), and returns the cleaned column
next to the raw text and a parse status. The statistic is computed by a
separate aggregate over just that column, so Spark reads only the column it
needs and the fill value enters the row plan as a literal.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

import numpy as np

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kirana.functions.aliases import (AliasDictionary, clean_category_value,
                                      clean_city_value, clean_payment_value,
                                      load_dictionaries)
from kirana.functions.numeric import round_half_even
from kirana.functions.parsers import (parse_delivery_days, parse_flag,
                                      parse_order_date, parse_price,
                                      parse_rating)
from kirana.operators.stats import exact_quantiles, mode_value

# Date used to fill failures when no date in the table parses.
DEFAULT_FILL_DATE = dt.date(2020, 1, 1)

FLAG_COLUMNS = ["is_prime_member", "is_prime_eligible", "is_festival_sale"]

ID_COLUMNS = ["transaction_id", "src_file", "src_row"]


@dataclass(frozen=True)
class Dictionaries:
    """Alias dictionaries for the three canonicalised columns."""

    city: AliasDictionary
    category: AliasDictionary
    payment: AliasDictionary

    @classmethod
    def from_table(cls, alias_map: DataFrame) -> "Dictionaries":
        d = load_dictionaries(alias_map, ["city", "category", "payment"])
        return cls(d["city"], d["category"], d["payment"])


@dataclass
class FillValues:
    """Table-wide fill values; None where nothing parsed (or step absent)."""

    modal_date: dt.date | None = None
    price_median: float | None = None
    rating_median: float | None = None
    delivery_median: float | None = None


# ---------------------------------------------------------------- statistics

def fit_date_fill(parsed: DataFrame, col: str = "_date") -> dt.date:
    """Most frequent parsed date (earliest on a tie), else the default date."""
    modal = mode_value(parsed.select(col), col)
    return modal if modal is not None else DEFAULT_FILL_DATE


def fit_price_fill(parsed: DataFrame, col: str = "_price") -> float | None:
    """Median of parsed prices (linear interpolation), exact and distributed."""
    row = exact_quantiles(parsed.select(col), col, [0.5]).first()
    return None if row is None else row["q0"]


def fit_bounded_medians(parsed: DataFrame, cols: list[str]) -> dict:
    """Medians of small-domain columns (ratings, days) in one aggregate pass."""
    if not cols:
        return {}
    row = parsed.agg(*[F.percentile(F.col(c), 0.5).alias(c) for c in cols]).first()
    return {c: row[c] for c in cols}


def rating_fill_value(median: float | None) -> float | None:
    """The rating median rounded to one place, half to even on the double."""
    if median is None:
        return None
    return float(np.round(median, 1))


# ------------------------------------------------------------- fill columns

def filled_date(value, fill: dt.date | None):
    return value if fill is None else F.coalesce(value, F.lit(fill))


def filled_price(value, fill: float | None):
    return value if fill is None else F.coalesce(value, F.lit(float(fill)))


def filled_rating(value, fill: float | None):
    v = value if fill is None else F.coalesce(value, F.lit(float(fill)))
    return round_half_even(F.least(F.greatest(v, F.lit(1.0)), F.lit(5.0)), 1)


def filled_delivery(value, fill: float | None):
    v = value if fill is None else F.coalesce(value, F.lit(float(fill)))
    return F.rint(F.least(F.greatest(v, F.lit(0.0)), F.lit(30.0))).cast("int")


# --------------------------------------------------- single-step cleaners

def _ids(raw: DataFrame):
    return [c for c in ID_COLUMNS if c in raw.columns]


def clean_dates(raw: DataFrame, fill: bool = True) -> DataFrame:
    """Order dates parsed from mixed formats, failures filled with the mode.

    Columns: ids, ``raw_order_date``, ``order_date`` (date), ``status``.
    """
    value, status = parse_order_date(F.col("order_date"))
    parsed = raw.select(*_ids(raw), F.col("order_date").alias("raw_order_date"),
                        value.alias("_date"), status.alias("status"))
    fill_value = fit_date_fill(parsed) if fill else None
    return parsed.select(*_ids(raw), "raw_order_date",
                         filled_date(F.col("_date"), fill_value).alias("order_date"), "status")


def clean_prices(raw: DataFrame, fill: bool = True) -> DataFrame:
    """List prices parsed from text, failures filled with the table median."""
    value, status = parse_price(F.col("original_price_inr"))
    parsed = raw.select(*_ids(raw), F.col("original_price_inr").alias("raw_price"),
                        value.alias("_price"), status.alias("status"))
    fill_value = fit_price_fill(parsed) if fill else None
    return parsed.select(*_ids(raw), "raw_price",
                         filled_price(F.col("_price"), fill_value).alias("price"), "status")


def clean_ratings(raw: DataFrame, fill: bool = True) -> DataFrame:
    """Product ratings on a 1-5 scale, failures filled with the median."""
    value, status = parse_rating(F.col("product_rating"))
    parsed = raw.select(*_ids(raw), F.col("product_rating").alias("raw_rating"),
                        value.alias("_rating"), status.alias("status"))
    fill_value = rating_fill_value(fit_bounded_medians(parsed, ["_rating"])["_rating"]) if fill else None
    return parsed.select(*_ids(raw), "raw_rating",
                         filled_rating(F.col("_rating"), fill_value).alias("product_rating"), "status")


def clean_delivery_days(raw: DataFrame, fill: bool = True) -> DataFrame:
    """Delivery days from words, ranges and integers; failures take the median."""
    value, status = parse_delivery_days(F.col("delivery_days"))
    parsed = raw.select(*_ids(raw), F.col("delivery_days").alias("raw_delivery"),
                        value.alias("_delivery"), status.alias("status"))
    fill_value = fit_bounded_medians(parsed, ["_delivery"])["_delivery"] if fill else None
    return parsed.select(*_ids(raw), "raw_delivery",
                         filled_delivery(F.col("_delivery"), fill_value).alias("delivery_days"), "status")


def clean_cities(raw: DataFrame, dicts: Dictionaries, substring: bool = True) -> DataFrame:
    """Canonical city names from spellings and aliases."""
    value, std = clean_city_value(F.col("customer_city"), dicts.city, substring)
    return raw.select(*_ids(raw), F.col("customer_city").alias("raw_city"),
                      value.alias("customer_city"), std.alias("standardized"))


def clean_categories(raw: DataFrame, dicts: Dictionaries, substring: bool = True) -> DataFrame:
    """Canonical categories from spellings and synonyms."""
    value, std = clean_category_value(F.col("category"), dicts.category, substring)
    return raw.select(*_ids(raw), F.col("category").alias("raw_category"),
                      value.alias("category"), std.alias("standardized"))


def clean_payments(raw: DataFrame, dicts: Dictionaries, substring: bool = True) -> DataFrame:
    """Canonical payment methods; anything unmatched is ``Other``."""
    value, std = clean_payment_value(F.col("payment_method"), dicts.payment, substring)
    return raw.select(*_ids(raw), F.col("payment_method").alias("raw_payment"),
                      value.alias("payment_method"), std.alias("standardized"))


def clean_booleans(raw: DataFrame) -> DataFrame:
    """The three yes/no flag columns as booleans."""
    flags = [c for c in FLAG_COLUMNS if c in raw.columns]
    return raw.select(*_ids(raw), *[parse_flag(F.col(c)).alias(c) for c in flags])


# ------------------------------------------------------- derived columns

def calendar_columns(date_col: str = "order_date") -> dict:
    """Year, month, quarter, ISO week and weekend flag of a date column."""
    d = F.col(date_col)
    return {
        "order_year": F.year(d),
        "order_month": F.month(d),
        "order_quarter": F.quarter(d),
        "order_week": F.weekofyear(d),
        "is_weekend": F.weekday(d) >= 5,
    }


def derive_calendar(raw: DataFrame) -> DataFrame:
    """Calendar parts of the cleaned order date, replacing the raw parts."""
    dates = clean_dates(raw)
    parts = calendar_columns()
    return dates.select("transaction_id", "src_row", "order_date",
                        *[e.alias(k) for k, e in parts.items()])


def discount_column(df: DataFrame):
    """Discount as a double; null or non-numeric becomes 0."""
    if "discount_percent" not in df.columns:
        return F.lit(0.0)
    return F.coalesce(F.col("discount_percent").try_cast("double"), F.lit(0.0))


def amount_column(df: DataFrame, price_col: str = "original_price_inr"):
    """The order amount: kept when present, else price after discount (2 places)."""
    if "final_amount_inr" in df.columns:
        return F.col("final_amount_inr")
    return round_half_even(F.col(price_col) * (F.lit(1.0) - discount_column(df) / F.lit(100.0)), 2)


def derive_amounts(raw: DataFrame) -> DataFrame:
    """Numeric discounts and order amounts (derived only when absent).

    When the amount column is missing, the amount is the cleaned list price
    (median-filled) after the discount, rounded half to even to 2 places.
    """
    base = raw
    if "final_amount_inr" not in raw.columns:
        value, _ = parse_price(F.col("original_price_inr"))
        parsed = raw.withColumn("_price", value)
        fill_value = fit_price_fill(parsed)
        base = parsed.withColumn("original_price_inr", filled_price(F.col("_price"), fill_value))
    return base.select("transaction_id", "src_row",
                       discount_column(base).alias("discount_percent"),
                       amount_column(base).cast("double").alias("final_amount_inr"))


# ---------------------------------------------------------------------------
# DuckDB SQL for each single-step cleaner, written as the final SELECT over
# the shared cleaning steps (``CLEAN_STEPS_SQL`` in kirana.plans.clean).

_TITLE_SQL = (r"regexp_replace(array_to_string(list_transform(regexp_extract_all({c}, '(\pL+|\PL+)'), "
              r"lambda x: upper(x[1]) || lower(x[2:])), ''), '^[\s\pZ]+|[\s\pZ]+$', '', 'g')")

CLEAN_DATES_SQL = r"""
SELECT p.transaction_id, p.src_file, p.src_row, p.order_date AS raw_order_date,
  coalesce(p._date, f.modal_date) AS order_date,
  CASE WHEN p.order_date IS NULL THEN 'null'
       WHEN p._rule = 1 THEN CASE WHEN p._date IS NULL THEN 'invalid' ELSE 'dmy_slash' END
       WHEN p._rule = 2 THEN CASE WHEN p._date IS NULL THEN 'invalid' ELSE 'dmy_dash' END
       WHEN p._date IS NOT NULL THEN 'iso' ELSE 'invalid' END AS status
FROM p CROSS JOIN fills f
"""

CLEAN_PRICES_SQL = r"""
SELECT p.transaction_id, p.src_file, p.src_row, p.original_price_inr AS raw_price,
  coalesce(p._price, f.price_median) AS price,
  CASE WHEN p._price IS NULL THEN 'text_fallback'
       WHEN contains(p.original_price_inr, '₹') OR contains(p.original_price_inr, ',') THEN 'symbol_stripped'
       ELSE 'numeric' END AS status
FROM p CROSS JOIN fills f
"""

CLEAN_RATINGS_SQL = r"""
SELECT p.transaction_id, p.src_file, p.src_row, p.product_rating AS raw_rating,
  round_even(least(greatest(coalesce(p._rating, f.rating_median), 1.0), 5.0) * 10, 0) / 10 AS product_rating,
  CASE WHEN p.product_rating IS NULL THEN 'null'
       WHEN regexp_matches(p._rs, '^[0-9]+(\.[0-9]+)?\s*star') THEN 'stars_format'
       WHEN regexp_full_match(p._rs, '[0-9]+(\.[0-9]+)?\s*/\s*5(\.0)?') THEN 'fraction_format'
       WHEN p._rating IS NOT NULL THEN 'direct_float' ELSE 'invalid' END AS status
FROM p CROSS JOIN fills f
"""

CLEAN_DELIVERY_DAYS_SQL = r"""
SELECT p.transaction_id, p.src_file, p.src_row, p.delivery_days AS raw_delivery,
  CAST(round_even(least(greatest(coalesce(p._days, f.days_median), 0.0), 30.0), 0) AS INTEGER) AS delivery_days,
  CASE WHEN p.delivery_days IS NULL THEN 'invalid'
       WHEN contains(p._vs, 'same') OR contains(p._vs, 'next') THEN 'same_day'
       WHEN regexp_matches(p._vs, '^[0-9]+\s*[-–]\s*[0-9]+') THEN 'range'
       WHEN p._days IS NOT NULL THEN 'numeric' ELSE 'invalid' END AS status
FROM p CROSS JOIN fills f
"""

CLEAN_CITIES_SQL = r"""
SELECT p.transaction_id, p.src_file, p.src_row, p.customer_city AS raw_city,
  CASE WHEN p.customer_city IS NULL THEN 'Unknown' ELSE coalesce(m.canonical, """ + _TITLE_SQL.format(c="p.customer_city") + r""") END AS customer_city,
  CASE WHEN m.hit = 'substring' THEN true WHEN m.hit = 'exact' THEN lower(p.customer_city) <> lower(m.canonical)
       ELSE false END AS standardized
FROM p LEFT JOIN city_map m ON m.k = p._ck
"""

CLEAN_CATEGORIES_SQL = r"""
SELECT p.transaction_id, p.src_file, p.src_row, p.category AS raw_category,
  CASE WHEN p.category IS NULL THEN 'Other' ELSE coalesce(m.canonical, """ + _TITLE_SQL.format(c="p.category") + r""") END AS category,
  CASE WHEN m.hit = 'substring' THEN true WHEN m.hit = 'exact' THEN p._gk <> lower(m.canonical)
       ELSE false END AS standardized
FROM p LEFT JOIN cat_map m ON m.k = p._gk
"""

CLEAN_PAYMENTS_SQL = r"""
SELECT r.transaction_id, r.src_file, r.src_row, r.payment_method AS raw_payment,
  coalesce(m.canonical, 'Other') AS payment_method,
  CASE WHEN m.hit = 'substring' THEN true WHEN m.hit = 'exact' THEN m.k <> lower(m.canonical)
       ELSE false END AS standardized
FROM raw r LEFT JOIN pay_map m ON m.k = lower(regexp_replace(r.payment_method, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'))
"""

CLEAN_BOOLEANS_SQL = r"""
SELECT transaction_id, src_file, src_row, is_prime_member, is_prime_eligible, is_festival_sale FROM filled
"""

DERIVE_CALENDAR_SQL = r"""
SELECT transaction_id, src_row, order_date, CAST(year(order_date) AS INTEGER) AS order_year,
  CAST(month(order_date) AS INTEGER) AS order_month, CAST(quarter(order_date) AS INTEGER) AS order_quarter,
  CAST(weekofyear(order_date) AS INTEGER) AS order_week, isodow(order_date) >= 6 AS is_weekend
FROM filled
"""

DERIVE_AMOUNTS_SQL = r"""
SELECT transaction_id, src_row, coalesce(CAST(discount_percent AS DOUBLE), 0.0) AS discount_percent,
  final_amount_inr FROM raw
"""

DROP_EXACT_DUPLICATES_SQL = r"""
SELECT transaction_id, customer_id, product_id, order_date, final_amount_inr, payment_method,
  src_file, src_row, loaded_at FROM exact
"""

DROP_DUPLICATE_IDS_SQL = r"""
SELECT transaction_id, customer_id, final_amount_inr, src_file, src_row, loaded_at FROM ids
"""

FLAG_BULK_ORDERS_SQL = r"""
SELECT transaction_id, customer_id, product_id, order_date, final_amount_inr, is_bulk_order FROM bulk
"""

FIX_DECIMAL_SHIFT_SQL = r"""
SELECT b.transaction_id, b.category,
  CASE WHEN m.m > 0 AND b.original_price_inr > 80 * m.m THEN b.original_price_inr / 100
       ELSE b.original_price_inr END AS original_price_inr,
  coalesce(m.m > 0 AND b.original_price_inr > 80 * m.m, false) AS shifted
FROM bulk b LEFT JOIN med m ON m.category IS NOT DISTINCT FROM b.category
"""

REPLACE_PRICE_OUTLIERS_SQL = r"""
SELECT s.transaction_id, s.category,
  CASE WHEN q.q2 > 0 AND s.original_price_inr > q.q3 + 3 * (q.q3 - q.q1) THEN q.q2
       ELSE s.original_price_inr END AS original_price_inr,
  coalesce(q.q2 > 0 AND s.original_price_inr > q.q3 + 3 * (q.q3 - q.q1), false) AS capped
FROM shifted s LEFT JOIN quart q ON q.category IS NOT DISTINCT FROM s.category
"""
