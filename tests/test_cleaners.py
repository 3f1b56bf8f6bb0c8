"""Hand-worked cases for the column cleaners."""

from __future__ import annotations

import datetime as dt

from helpers import ALIASES, alias_table, raw_rows

from kirana.operators import cleaning as K


def _by_id(df, col):
    return {r["transaction_id"]: r[col] for r in df.collect()}


def test_dates_rules_and_mode_fill(spark):
    values = ["2020-03-05", "5/3/2020", "05-03-20", "01-01-30", "01-01-31", "05-03-2020",
              "32/13/2020", "31/02/2020", None, " 2020-03-05 ", "2021-07-09T10:15:00", "2019/1/2",
              "20190102", "12-31-2024", "3 mar 2020", "TBD", "", "00/00/0000"]
    raw = raw_rows(spark, [{"order_date": v} for v in values])
    out = K.clean_dates(raw).orderBy("src_row").collect()
    got = [(r["order_date"], r["status"]) for r in out]
    mode = dt.date(2020, 3, 5)
    assert got == [
        (mode, "iso"), (mode, "dmy_slash"), (mode, "dmy_dash"), (dt.date(2030, 1, 1), "dmy_dash"),
        (dt.date(1931, 1, 1), "dmy_dash"), (dt.date(2020, 5, 3), "iso"),
        (mode, "invalid"), (mode, "invalid"), (mode, "null"), (mode, "iso"),
        (dt.date(2021, 7, 9), "iso"), (dt.date(2019, 1, 2), "iso"), (dt.date(2019, 1, 2), "iso"),
        (dt.date(2024, 12, 31), "iso"), (dt.date(2020, 3, 3), "iso"), (mode, "invalid"), (mode, "invalid"), (mode, "invalid"),
    ]


def test_dates_default_when_nothing_parses(spark):
    raw = raw_rows(spark, [{"order_date": "junk"}, {"order_date": None}])
    assert {r["order_date"] for r in K.clean_dates(raw).collect()} == {dt.date(2020, 1, 1)}


def test_prices(spark):
    values = ["1200", "₹800", "₹1,25,000", "-50", "Price on Request", "Rs. 500", None, "₹ 1200.00", "1e3", "NA"]
    raw = raw_rows(spark, [{"original_price_inr": v} for v in values])
    out = K.clean_prices(raw).orderBy("src_row").collect()
    median = 1200.0  # median of 1200, 800, 125000, -50, 1200
    assert [r["price"] for r in out] == [1200.0, 800.0, 125000.0, -50.0, median, median, median, 1200.0,
                                         median, median]
    assert [r["status"] for r in out] == ["numeric", "symbol_stripped", "symbol_stripped", "numeric",
                                          "text_fallback", "text_fallback", "text_fallback", "symbol_stripped",
                                          "text_fallback", "text_fallback"]


def test_ratings(spark):
    values = ["4 stars", "3/5", "2.5/5.0", "4.2", "7 stars", "0 stars", "6", "8/10", None, "4,5", "4.25"]
    raw = raw_rows(spark, [{"product_rating": v} for v in values])
    out = K.clean_ratings(raw).orderBy("src_row").collect()
    # Parsed: 4, 3, 2.5, 4.2, 5, 0, 4.2 (4.25 half to even) -> median 4.0
    assert [r["product_rating"] for r in out] == [4.0, 3.0, 2.5, 4.2, 5.0, 1.0, 4.0, 4.0, 4.0, 4.0, 4.2]
    assert [r["status"] for r in out] == ["stars_format", "fraction_format", "fraction_format", "direct_float",
                                          "stars_format", "stars_format", "invalid", "invalid", "null",
                                          "invalid", "direct_float"]


def test_delivery_days(spark):
    values = ["Same Day", "Next Day", "1-2 days", "2-3", "3.7", "40-50", "-2", "45", None, "2–4 days",
              "within a week"]
    raw = raw_rows(spark, [{"delivery_days": v} for v in values])
    out = K.clean_delivery_days(raw).orderBy("src_row").collect()
    # Parsed: 0, 0, 1.5, 2.5, 3, 45, 3 -> median 2.5 -> filled 2 (half to even)
    assert [r["delivery_days"] for r in out] == [0, 0, 2, 2, 3, 30, 2, 2, 2, 3, 2]
    assert [r["status"] for r in out] == ["same_day", "same_day", "range", "range", "numeric", "range",
                                          "invalid", "invalid", "invalid", "range", "invalid"]


def test_cities_categories_payments(spark):
    dicts = K.Dictionaries.from_table(alias_table(spark, ALIASES))
    cities = ["Bombay", "Mumbai/Bombay", "B'lore", "Calicut", "navi-thane", None, " Mumbai ", "MUMBAI", ""]
    raw = raw_rows(spark, [{"customer_city": v} for v in cities])
    out = K.clean_cities(raw, dicts).orderBy("src_row").collect()
    assert [r["customer_city"] for r in out] == ["Mumbai", "Mumbai", "Bangalore", "Kolkata", "Navi-Thane",
                                                 "Unknown", "Mumbai", "Mumbai", ""]
    assert [r["standardized"] for r in out] == [True, True, True, True, False, False, True, False, False]

    cats = ["ELECTRONICS", "Home Electronics", "Clothing", "pet supplies", None, "  fashion "]
    raw = raw_rows(spark, [{"category": v} for v in cats])
    out = K.clean_categories(raw, dicts).orderBy("src_row").collect()
    assert [r["category"] for r in out] == ["Electronics", "Electronics", "Fashion", "Pet Supplies", "Other",
                                            "Fashion"]
    assert [r["standardized"] for r in out] == [False, True, True, False, False, False]

    pays = ["PhonePe", "C.O.D", "emi/credit", "credit card emi", "cheque", None, "UPI"]
    raw = raw_rows(spark, [{"payment_method": v} for v in pays])
    out = K.clean_payments(raw, dicts).orderBy("src_row").collect()
    assert [r["payment_method"] for r in out] == ["UPI", "Cash on Delivery", "EMI", "Credit Card", "Other",
                                                  "Other", "UPI"]


def test_substring_matching_can_be_turned_off(spark):
    dicts = K.Dictionaries.from_table(alias_table(spark, ALIASES))
    raw = raw_rows(spark, [{"customer_city": "Calicut"}])
    out = K.clean_cities(raw, dicts, substring=False).collect()
    assert out[0]["customer_city"] == "Calicut"


def test_booleans(spark):
    values = ["Yes", "Y", "t", "1", " true ", "No", "0", "1.0", "maybe", None, ""]
    raw = raw_rows(spark, [{"is_prime_member": v, "is_prime_eligible": v, "is_festival_sale": v} for v in values])
    out = K.clean_booleans(raw).orderBy("src_row").collect()
    assert [r["is_prime_member"] for r in out] == [True] * 5 + [False] * 6


def test_calendar_iso_week(spark):
    raw = raw_rows(spark, [{"order_date": "2021-01-03"}])
    r = K.derive_calendar(raw).collect()[0]
    assert (r["order_year"], r["order_quarter"], r["order_week"], r["is_weekend"]) == (2021, 1, 53, True)


def test_amounts_derived_only_when_absent(spark):
    raw = raw_rows(spark, [{"original_price_inr": "1000", "discount_percent": 15, "final_amount_inr": None},
                           {"original_price_inr": "999", "discount_percent": None, "final_amount_inr": 5.0}])
    kept = K.derive_amounts(raw).orderBy("src_row").collect()
    assert [(r["discount_percent"], r["final_amount_inr"]) for r in kept] == [(15.0, None), (0.0, 5.0)]
    derived = K.derive_amounts(raw.drop("final_amount_inr")).orderBy("src_row").collect()
    assert [r["final_amount_inr"] for r in derived] == [850.0, 999.0]


def test_no_break_and_ideographic_spaces_are_trimmed(spark):
    dicts = K.Dictionaries.from_table(alias_table(spark, ALIASES))
    raw = raw_rows(spark, [{"customer_city": " Mumbai　", "category": "\tFashion ",
                            "order_date": " 2020-03-05 "}])
    city = K.clean_cities(raw, dicts).collect()[0]
    assert (city["customer_city"], city["standardized"]) == ("Mumbai", True)
    assert K.clean_categories(raw, dicts).collect()[0]["category"] == "Fashion"
    assert K.clean_dates(raw).collect()[0]["status"] == "iso"
