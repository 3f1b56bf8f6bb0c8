"""The cleaning job: raw order lines to one typed, de-duplicated table.

Order of work (it matters):

1. Parse dates, prices, ratings, cities, flags, categories and delivery
   times; fill failures from statistics over **all** raw rows.
2. Remove exact repeats, then later rows with an already-seen id; flag bulk
   orders (same customer, product, date and amount).
3. Repair list prices per category (lost decimal point, then extreme values).
4. Normalise payment methods; derive calendar parts and amounts.

Raw rows are parsed once: the parsed rows are stored in the shared checkpoint
folder, and the fill values, the quality report and the clean table all read
that copy. Of the rows that share an id, normally few, the kept ones are stored
too; the others are never copied again before the clean table is written. A lost
executor costs no recompute of earlier stages.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from kirana.functions.aliases import (city_key, clean_category_value,
                                      clean_city_value, clean_payment_value,
                                      label_key)
from kirana.functions.parsers import (parse_delivery_days, parse_flag,
                                      parse_order_date, parse_price,
                                      parse_rating, strip_price_text)
from kirana.functions.text import norm_key, strip_ws
from kirana.operators.cleaning import (DEFAULT_FILL_DATE, FLAG_COLUMNS,
                                       Dictionaries, FillValues,
                                       amount_column, calendar_columns,
                                       discount_column, filled_date,
                                       filled_delivery, filled_price,
                                       filled_rating, rating_fill_value)
from kirana.operators.dedup import (data_columns, flag_bulk_orders,
                                    keep_first, split_repeated)
from kirana.operators.outliers import fix_decimal_shift, replace_price_outliers
from kirana.operators.stats import join_stats, weighted_quantiles
from kirana.schema import CLEAN_COLUMNS
from kirana.session import stored_copy

# Parse statuses per step, in report order.
DATE_STATUSES = ["dmy_slash", "dmy_dash", "iso", "invalid", "null"]
PRICE_STATUSES = ["numeric", "symbol_stripped", "text_fallback"]
RATING_STATUSES = ["direct_float", "stars_format", "fraction_format", "invalid", "null"]
DELIVERY_STATUSES = ["numeric", "same_day", "range", "invalid"]

# Marks rows whose order date was read and not filled, until the clean table is stored.
DATE_KNOWN = "_date_known"


def parse_raw(raw: DataFrame, dicts: Dictionaries, substring: bool = True) -> DataFrame:
    """Raw rows with dirty columns replaced by parsed, unfilled values.

    Adds status columns ``_st_<step>`` and ``_std_<step>`` for the report.
    Columns absent from the input are skipped; other columns pass through.
    Each dirty text is normalised once, in its own projection, and every
    rule then reads that column instead of repeating the normalisation.
    """
    cols = raw.columns
    keys = {}
    if "order_date" in cols:
        keys["_k_date"] = strip_ws(F.col("order_date"))
    if "original_price_inr" in cols:
        keys["_k_price"] = strip_price_text(F.col("original_price_inr"))
    if "product_rating" in cols:
        keys["_k_rating"] = norm_key(F.col("product_rating"))
    if "customer_city" in cols:
        keys["_k_city"] = city_key(F.col("customer_city"))
    if "category" in cols:
        keys["_k_category"] = label_key(F.col("category"))
    if "delivery_days" in cols:
        keys["_k_delivery"] = norm_key(F.col("delivery_days"))
    out = {}
    if "order_date" in cols:
        out["order_date"], out["_st_date"] = parse_order_date(F.col("order_date"), F.col("_k_date"))
    if "original_price_inr" in cols:
        out["original_price_inr"], out["_st_price"] = parse_price(F.col("original_price_inr"), F.col("_k_price"))
    if "product_rating" in cols:
        out["product_rating"], out["_st_rating"] = parse_rating(F.col("product_rating"), F.col("_k_rating"))
    if "customer_city" in cols:
        out["customer_city"], out["_std_city"] = clean_city_value(
            F.col("customer_city"), dicts.city, substring, F.col("_k_city"))
    for flag in FLAG_COLUMNS:
        if flag in cols:
            out[flag] = parse_flag(F.col(flag))
    if "category" in cols:
        out["category"], out["_std_category"] = clean_category_value(
            F.col("category"), dicts.category, substring, F.col("_k_category"))
    if "delivery_days" in cols:
        out["delivery_days"], out["_st_delivery"] = parse_delivery_days(F.col("delivery_days"), F.col("_k_delivery"))
    return raw.withColumns(keys).withColumns(out).drop(*keys)


def parse_metrics(columns: list[str]) -> dict:
    """What the quality report counts in parsed rows with these ``columns``, by name.

    The counts are observed while the parsed rows are written, so they take no pass of
    their own: ``<status column>:<status>``, ``true:<flag or status column>`` and ``total``.
    """
    statuses = {"_st_date": DATE_STATUSES, "_st_price": PRICE_STATUSES, "_st_rating": RATING_STATUSES,
                "_st_delivery": DELIVERY_STATUSES}
    wanted = {"total": F.count(F.lit(1))}
    for col, labels in statuses.items():
        if col in columns:
            wanted |= {f"{col}:{label}": F.count_if(F.col(col) == label) for label in labels}
    return wanted | {f"true:{col}": F.count_if(F.col(col)) for col in ("_std_city", "_std_category", *FLAG_COLUMNS)
                     if col in columns}


def fill_counts(parsed: DataFrame) -> DataFrame:
    """How often each value occurs in the columns that are filled: kind, ``_v`` and ``_w``.

    Dates count as days since 1970. Counts of several loads add up, so a later load need not read
    the rows of those before it.
    """
    values = [F.struct(F.lit(kind).alias("kind"), value.cast("double").alias("_v")) for kind, col, value in (
        ("modal_date", "order_date", F.unix_date("order_date")),
        ("price_median", "original_price_inr", F.col("original_price_inr")),
        ("rating_median", "product_rating", F.col("product_rating")),
        ("delivery_median", "delivery_days", F.col("delivery_days"))) if col in parsed.columns]
    if not values:
        return parsed.sparkSession.createDataFrame([], "kind string, _v double, _w long")
    return (parsed.select(F.inline(F.array(*values))).groupBy("kind", "_v").agg(F.count("_v").alias("_w"))
            .where(F.col("_w") > 0))


def fit_fills(counts: DataFrame, columns: list[str]) -> FillValues:
    """The most frequent date and the median price, rating and delivery time, from value counts."""
    fills = FillValues()
    is_date = F.col("kind") == "modal_date"
    if "order_date" in columns:
        modal = counts.where(is_date).orderBy(F.desc("_w"), "_v").select(F.date_from_unix_date(F.col("_v").cast("int"))).first()
        fills.modal_date = modal[0] if modal else DEFAULT_FILL_DATE
    for row in weighted_quantiles(counts.where(~is_date), [0.5], "kind").collect():
        setattr(fills, row["kind"], row["q0"])
    fills.rating_median = rating_fill_value(fills.rating_median)
    return fills


def apply_fills(parsed: DataFrame, fills: FillValues) -> DataFrame:
    """Fill parse failures and clip ratings and delivery days to range."""
    cols = parsed.columns
    out = {}
    if "order_date" in cols:
        out["order_date"] = filled_date(F.col("order_date"), fills.modal_date)
    if "original_price_inr" in cols:
        out["original_price_inr"] = filled_price(F.col("original_price_inr"), fills.price_median)
    if "product_rating" in cols:
        out["product_rating"] = filled_rating(F.col("product_rating"), fills.rating_median)
    if "delivery_days" in cols:
        out["delivery_days"] = filled_delivery(F.col("delivery_days"), fills.delivery_median)
    return parsed.withColumns(out)


def _report_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c.startswith("_st_") or c.startswith("_std_")]


@dataclass
class CleaningRun:
    """Everything one cleaning run produced.

    ``marked`` is the final table with a mark for known order dates, and ``clean``
    the table itself. ``filled`` is every raw row after the column cleaners
    (before de-duplication), ``sharing`` those of them that may share their id
    with another, ``deduped`` the rows that survived
    de-duplication, ``repaired`` the rows with price repair flags, and
    ``fills`` the fill values that were used.
    """

    filled: DataFrame
    sharing: DataFrame
    deduped: DataFrame
    repaired: DataFrame
    marked: DataFrame
    fills: FillValues
    dicts: Dictionaries
    profile: dict = field(default_factory=dict)
    substring: bool = True
    _report: DataFrame | None = field(default=None, repr=False)

    @property
    def clean(self) -> DataFrame:
        """The clean table."""
        return self.marked.drop(DATE_KNOWN)

    def dated(self) -> DataFrame:
        """The clean rows whose order date was read, not filled."""
        return self.marked.where(DATE_KNOWN).drop(DATE_KNOWN)

    def report(self) -> DataFrame:
        """The quality report (built on first use)."""
        if self._report is None:
            self._report = quality_report(self)
        return self._report


def spread(raw: DataFrame) -> DataFrame:
    """Use every core for parsing when the scan yields too few partitions.

    A landing file with few row groups is read by few tasks, and parsing is
    the costly per-row work. Large inputs already split into many scan
    partitions and are left as they are.
    """
    cores = raw.sparkSession.sparkContext.defaultParallelism
    if raw.rdd.getNumPartitions() < cores:
        return raw.repartition(cores)
    return raw


def clean_transactions_run(raw: DataFrame, alias_map: DataFrame, substring: bool = True,
                           fill: bool = True, checkpoint: bool = True) -> CleaningRun:
    """Run the cleaning job and keep its intermediate tables for reporting."""
    dicts = Dictionaries.from_table(alias_map)
    parsed = parse_raw(spread(raw), dicts, substring)
    metrics = parse_metrics(parsed.columns)
    if checkpoint:
        counted = Observation()
        parsed = stored_copy(parsed.observe(counted, *[count.alias(name) for name, count in metrics.items()]), "parsed")
        profile = counted.get
    else:
        profile = parsed.agg(*[count.alias(name) for name, count in metrics.items()]).first().asDict()
    fills = fit_fills(stored_copy(fill_counts(parsed), "fill-counts"), parsed.columns) if fill else FillValues()
    return clean_parsed(parsed, dicts, fills, profile, substring, checkpoint)


def clean_parsed(parsed: DataFrame, dicts: Dictionaries, fills: FillValues, profile: dict | None = None,
                 substring: bool = True, checkpoint: bool = True) -> CleaningRun:
    """All steps after parsing: fills, duplicates, bulk orders, prices, payments and derived columns."""
    filled = apply_fills(parsed, fills)
    if "order_date" in parsed.columns:
        filled = filled.withColumn(DATE_KNOWN, ~F.col("_st_date").isin("invalid", "null"))
    # The earliest arrival per id also survives exact de-duplication (its
    # exact repeats share the id and arrive no earlier), so one keep-first
    # per id gives the result of both steps.
    rows = filled.drop(*_report_columns(filled))
    if checkpoint:
        single, sharing = split_repeated(rows, ["transaction_id"])
        firsts = stored_copy(keep_first(sharing, ["transaction_id"]), "first-arrivals")
        deduped = firsts if single is None else single.unionByName(firsts)
    else:
        sharing, deduped = rows, keep_first(rows, ["transaction_id"])
    # Prices are repaired first, so that their statistics do not repeat the search for bulk orders.
    if "original_price_inr" in deduped.columns:
        repaired = replace_price_outliers(fix_decimal_shift(deduped))
    else:
        repaired = deduped.withColumn("shifted", F.lit(False)).withColumn("capped", F.lit(False))
    repaired = flag_bulk_orders(repaired)
    return CleaningRun(filled=filled, sharing=sharing, deduped=deduped, repaired=repaired, marked=finish(repaired, dicts, substring),
                       fills=fills, dicts=dicts, profile=profile or {}, substring=substring)


def finish(repaired: DataFrame, dicts: Dictionaries, substring: bool = True) -> DataFrame:
    """Payments, calendar parts and amounts; the clean column order.

    Payment methods have few spellings: each is looked up once, and the result joined to the rows.
    """
    cols = repaired.columns
    out = {}
    if "payment_method" in cols:
        payment = clean_payment_value(F.col("payment_method"), dicts.payment, substring)[0]
        spellings = repaired.select("payment_method").distinct().withColumn("_payment", payment)
        repaired = join_stats(repaired, stored_copy(spellings, "payments"), "payment_method")
        out["payment_method"] = F.col("_payment")
    if "order_date" in cols:
        out.update(calendar_columns("order_date"))
    out["discount_percent"] = discount_column(repaired)
    if "final_amount_inr" in cols or "original_price_inr" in cols:
        out["final_amount_inr"] = amount_column(repaired).cast("double")
    df = repaired.withColumns(out).drop("shifted", "capped", "_payment")
    ordered = [c for c in CLEAN_COLUMNS if c in df.columns]
    extra = [c for c in df.columns if c not in ordered]
    return df.select(*ordered, *extra)


def clean_transactions(raw: DataFrame, alias_map: DataFrame, substring: bool = True,
                       fill: bool = True) -> DataFrame:
    """Clean, typed, de-duplicated order lines with a bulk-order flag."""
    return clean_transactions_run(raw, alias_map, substring, fill).clean


# ------------------------------------------------------------------ report

def _rows(step, column, metrics):
    return [(step, column, m, None if v is None else float(v), t) for m, v, t in metrics]


def quality_report(run: CleaningRun) -> DataFrame:
    """Per-step parse outcomes, fill values, duplicate and outlier counts.

    Long form: (step, column_name, metric, value, text_value); numbers are in value,
    texts in text_value, and column_name is null for duplicates. Parse counts
    come from the profile taken with the fill statistics; duplicates need one
    distinct count of the data columns and outliers one pass over the
    repaired rows.
    """
    spark = run.filled.sparkSession
    cols = run.filled.columns
    a = run.profile
    total = a["total"]
    labels = [c for c in ("customer_city", "category") if c in cols]
    unique = run.filled.agg(F.lit(0), *[F.countDistinct(c).alias(c) for c in labels]).first()
    f = run.fills
    rows = []
    if "_st_date" in cols:
        counts = [(s, a[f"_st_date:{s}"], None) for s in DATE_STATUSES]
        filled = (a["_st_date:invalid"] + a["_st_date:null"]) if f.modal_date else 0
        rows += _rows("dates", "order_date", counts + [
            ("total", total, None), ("filled_with_modal", filled, None),
            ("modal_date", None, f.modal_date.isoformat() if f.modal_date else None)])
    if "_st_price" in cols:
        counts = [(s, a[f"_st_price:{s}"], None) for s in PRICE_STATUSES]
        fv = None if f.price_median is None else round(f.price_median, 2)
        filled = a["_st_price:text_fallback"] if f.price_median is not None else 0
        rows += _rows("prices", "original_price_inr", counts + [
            ("total", total, None), ("nan_filled", filled, None), ("fill_value", fv, None)])
    if "_st_rating" in cols:
        counts = [(s, a[f"_st_rating:{s}"], None) for s in RATING_STATUSES]
        filled = (a["_st_rating:invalid"] + a["_st_rating:null"]) if f.rating_median is not None else 0
        rows += _rows("ratings", "product_rating", counts + [
            ("total", total, None), ("null_filled", filled, None), ("fill_value", f.rating_median, None)])
    if "_std_city" in cols:
        rows += _rows("city", "customer_city", [
            ("total", total, None), ("standardized", a["true:_std_city"], None),
            ("unique_after", unique["customer_city"], None)])
    flags = [c for c in FLAG_COLUMNS if c in cols]
    for c in flags:
        rows += _rows("flags", c, [("true_count", a[f"true:{c}"], None),
                                      ("false_count", total - a[f"true:{c}"], None)])
    if "_std_category" in cols:
        rows += _rows("category", "category", [
            ("total", total, None), ("standardized", a["true:_std_category"], None),
            ("unique_after", unique["category"], None)])
    if "_st_delivery" in cols:
        counts = [(s, a[f"_st_delivery:{s}"], None) for s in DELIVERY_STATUSES]
        med = f.delivery_median
        filled = a["_st_delivery:invalid"] if med is not None else 0
        rows += _rows("delivery", "delivery_days", counts + [
            ("total", total, None), ("invalid_filled", filled, None),
            ("fill_value", None if med is None else int(med), None)])
    # Duplicates and outliers, over the filled rows.
    # Exact repeats share their id, so only rows that share one are compared, as
    # (id, 64-bit hash of the data columns) pairs: the shuffle
    # carries two columns instead of twenty-nine.
    # A hash passes over nulls, so their places are hashed too.
    data = [F.col(c) for c in data_columns(run.sharing)]
    data_hash = F.xxhash64(*data, *[c.isNull() for c in data])
    same = run.sharing.groupBy("transaction_id", data_hash.alias("_h")).agg(F.count(F.lit(1)).alias("_rows"))
    distinct_data = total - (same.agg(F.sum(F.col("_rows") - 1)).first()[0] or 0)
    # One grouped pass over the repaired rows gives the duplicate, outlier
    # and payment figures: grouped by canonical payment method (a handful of
    # groups), summed here.
    repaired = run.repaired
    has_pay = "payment_method" in cols
    if has_pay:
        pay_value, pay_std = clean_payment_value(F.col("payment_method"), run.dicts.payment, run.substring)
    else:
        pay_value, pay_std = F.lit(None).cast("string"), F.lit(False)
    groups = (repaired.select(pay_value.alias("m"), pay_std.alias("s"), "is_bulk_order", "shifted", "capped")
              .groupBy("m").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("s")).alias("s"),
                                F.count_if(F.col("is_bulk_order")).alias("bulk"),
                                F.count_if(F.col("shifted")).alias("shifted"),
                                F.count_if(F.col("capped")).alias("capped"))
              .collect())
    r = {k: sum(g[k] for g in groups) for k in ("n", "s", "bulk", "shifted", "capped")}
    rows += _rows("duplicates", None, [
        ("before", total, None), ("exact_removed", total - distinct_data, None),
        ("txnid_removed", distinct_data - r["n"], None),
        ("bulk_orders_flagged", r["bulk"], None), ("final_rows", r["n"], None)])
    if "original_price_inr" in cols:
        rows += _rows("outliers", "original_price_inr", [
            ("decimal_shift_corrected", r["shifted"], None), ("extreme_capped", r["capped"], None),
            ("total_corrected", r["shifted"] + r["capped"], None)])
    if has_pay:
        rows += _rows("payment", "payment_method", [
            ("total", r["n"], None), ("standardized", r["s"], None), ("unique_after", len(groups), None)])
        rows += _rows("payment", "payment_method",
                      [(f"distribution:{g['m']}", g["n"], None) for g in sorted(groups, key=lambda g: g["m"])])
    schema = "step string, column_name string, metric string, value double, text_value string"
    return spark.createDataFrame(rows, schema)


# DuckDB SQL computing the same clean table from the landing tables
# ``txn_raw`` and ``alias_map``; used to check the Spark job. The common
# table expressions are shared with the single-step checks.
CLEAN_STEPS_SQL = r"""
raw AS (SELECT * FROM txn_raw),
t AS (
  SELECT *,
    regexp_replace(order_date, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS _ds,
    regexp_replace(original_price_inr, '[₹,\s\pZ]', '', 'g') AS _ps,
    lower(regexp_replace(product_rating, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS _rs,
    lower(regexp_replace(delivery_days, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS _vs,
    lower(regexp_replace(regexp_replace(customer_city, '[/\\|]', ' ', 'g'), '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS _ck,
    lower(regexp_replace(category, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS _gk
  FROM raw
),
d AS (
  SELECT *,
    CASE WHEN regexp_full_match(_ds, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN 1
         WHEN regexp_full_match(_ds, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{2}') THEN 2 ELSE 3 END AS _rule
  FROM t
),
p AS (
  SELECT *,
    CASE _rule
      WHEN 1 THEN CASE WHEN CAST(split_part(_ds, '/', 3) AS INT) >= 1 THEN
        try(make_date(CAST(split_part(_ds, '/', 3) AS INT), CAST(split_part(_ds, '/', 2) AS INT),
                      CAST(split_part(_ds, '/', 1) AS INT))) END
      WHEN 2 THEN try(make_date(
        CAST(split_part(_ds, '-', 3) AS INT) + CASE WHEN CAST(split_part(_ds, '-', 3) AS INT) <= 30 THEN 2000 ELSE 1900 END,
        CAST(split_part(_ds, '-', 2) AS INT), CAST(split_part(_ds, '-', 1) AS INT)))
      ELSE coalesce(
        CASE WHEN regexp_full_match(_ds, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?')
             THEN CAST(try_strptime(substr(_ds, 1, 10), '%Y-%m-%d') AS DATE) END,
        CASE WHEN regexp_full_match(_ds, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN CAST(try_strptime(_ds, '%Y/%m/%d') AS DATE) END,
        CASE WHEN regexp_full_match(_ds, '[0-9]{8}') THEN CAST(try_strptime(_ds, '%Y%m%d') AS DATE) END,
        CASE WHEN regexp_full_match(_ds, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
             THEN coalesce(CAST(try_strptime(_ds, '%m-%d-%Y') AS DATE), CAST(try_strptime(_ds, '%d-%m-%Y') AS DATE)) END,
        CASE WHEN regexp_full_match(_ds, '[0-9]{1,2} [A-Za-z]{3} [0-9]{4}') THEN CAST(try_strptime(_ds, '%d %b %Y') AS DATE) END)
    END AS _date,
    CASE WHEN original_price_inr IS NULL OR regexp_matches(lower(original_price_inr), 'request|call|contact|na') THEN NULL
         WHEN regexp_full_match(_ps, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(_ps AS DOUBLE) END AS _price,
    CASE WHEN regexp_matches(_rs, '^[0-9]+(\.[0-9]+)?\s*star')
           THEN least(CAST(regexp_extract(_rs, '^([0-9]+(\.[0-9]+)?)', 1) AS DOUBLE), 5.0)
         WHEN regexp_full_match(_rs, '[0-9]+(\.[0-9]+)?\s*/\s*5(\.0)?')
           THEN least(CAST(regexp_extract(_rs, '^([0-9]+(\.[0-9]+)?)', 1) AS DOUBLE), 5.0)
         WHEN regexp_full_match(_rs, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND CAST(_rs AS DOUBLE) BETWEEN 1 AND 5
           THEN round_even(CAST(_rs AS DOUBLE) * 10, 0) / 10 END AS _rating,
    CASE WHEN contains(_vs, 'same') OR contains(_vs, 'next') THEN 0.0
         WHEN regexp_matches(_vs, '^[0-9]+\s*[-–]\s*[0-9]+')
           THEN (CAST(regexp_extract(_vs, '^([0-9]+)\s*[-–]\s*([0-9]+)', 1) AS DOUBLE)
                 + CAST(regexp_extract(_vs, '^([0-9]+)\s*[-–]\s*([0-9]+)', 2) AS DOUBLE)) / 2
         WHEN regexp_matches(_vs, '^-?[0-9]+') AND try_cast(regexp_extract(_vs, '^(-?[0-9]+)', 1) AS BIGINT) BETWEEN 0 AND 30
           THEN CAST(regexp_extract(_vs, '^(-?[0-9]+)', 1) AS DOUBLE) END AS _days
  FROM d
),
aliases AS (SELECT domain, lower(alias) AS alias, canonical, priority FROM alias_map),
city_keys AS (SELECT DISTINCT _ck AS k FROM p WHERE _ck IS NOT NULL),
city_map AS (
  SELECT k.k, coalesce(e.canonical, s.canonical) AS canonical,
    CASE WHEN e.canonical IS NOT NULL THEN 'exact' WHEN s.canonical IS NOT NULL THEN 'substring' END AS hit FROM city_keys k
  LEFT JOIN (SELECT alias, canonical FROM aliases WHERE domain = 'city') e ON e.alias = k.k
  LEFT JOIN (SELECT k2.k, arg_min(a.canonical, (a.priority, a.alias)) AS canonical FROM city_keys k2
             JOIN aliases a ON a.domain = 'city' AND contains(k2.k, a.alias) GROUP BY k2.k) s ON s.k = k.k
),
cat_keys AS (SELECT DISTINCT _gk AS k FROM p WHERE _gk IS NOT NULL),
cat_map AS (
  SELECT k.k, coalesce(e.canonical, s.canonical) AS canonical,
    CASE WHEN e.canonical IS NOT NULL THEN 'exact' WHEN s.canonical IS NOT NULL THEN 'substring' END AS hit FROM cat_keys k
  LEFT JOIN (SELECT alias, canonical FROM aliases WHERE domain = 'category') e ON e.alias = k.k
  LEFT JOIN (SELECT k2.k, arg_min(a.canonical, (a.priority, a.alias)) AS canonical FROM cat_keys k2
             JOIN aliases a ON a.domain = 'category' AND contains(k2.k, a.alias) GROUP BY k2.k) s ON s.k = k.k
),
fills AS (
  SELECT
    coalesce((SELECT _date FROM p WHERE _date IS NOT NULL GROUP BY _date ORDER BY count(*) DESC, _date LIMIT 1),
             DATE '2020-01-01') AS modal_date,
    (SELECT quantile_cont(_price, 0.5) FROM p) AS price_median,
    (SELECT round_even(quantile_cont(_rating, 0.5) * 10, 0) / 10 FROM p) AS rating_median,
    (SELECT quantile_cont(_days, 0.5) FROM p) AS days_median
),
filled AS (
  SELECT
    p.transaction_id, p.customer_id, p.product_id,
    coalesce(p._date, f.modal_date) AS order_date,
    p.order_year, p.order_month, p.order_quarter, p.product_name,
    CASE WHEN p.category IS NULL THEN 'Other'
         ELSE coalesce(cm.canonical, regexp_replace(array_to_string(list_transform(
           regexp_extract_all(p.category, '(\pL+|\PL+)'), lambda x: upper(x[1]) || lower(x[2:])), ''),
           '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) END AS category,
    p.subcategory, p.brand,
    round_even(least(greatest(coalesce(p._rating, f.rating_median), 1.0), 5.0) * 10, 0) / 10 AS product_rating,
    coalesce(p._price, f.price_median) AS original_price_inr,
    p.discount_percent, p.final_amount_inr, p.delivery_charges,
    CASE WHEN p.customer_city IS NULL THEN 'Unknown'
         ELSE coalesce(ct.canonical, regexp_replace(array_to_string(list_transform(
           regexp_extract_all(p.customer_city, '(\pL+|\PL+)'), lambda x: upper(x[1]) || lower(x[2:])), ''),
           '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) END AS customer_city,
    p.customer_state, p.city_tier, p.age_group,
    coalesce(lower(regexp_replace(p.is_prime_member, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) IN ('true', 'yes', '1', 'y', 't'), false) AS is_prime_member,
    coalesce(lower(regexp_replace(p.is_prime_eligible, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) IN ('true', 'yes', '1', 'y', 't'), false) AS is_prime_eligible,
    coalesce(lower(regexp_replace(p.is_festival_sale, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) IN ('true', 'yes', '1', 'y', 't'), false) AS is_festival_sale,
    p.festival_name, p.payment_method,
    CAST(round_even(least(greatest(coalesce(p._days, f.days_median), 0.0), 30.0), 0) AS INTEGER) AS delivery_days,
    p.return_status, p.customer_rating, p.customer_spending_tier,
    p.src_file, p.src_row, p.loaded_at
  FROM p CROSS JOIN fills f
  LEFT JOIN city_map ct ON ct.k = p._ck
  LEFT JOIN cat_map cm ON cm.k = p._gk
),
exact AS (
  SELECT * FROM filled
  QUALIFY row_number() OVER (
    PARTITION BY transaction_id, customer_id, product_id, order_date, order_year, order_month, order_quarter,
      product_name, category, subcategory, brand, product_rating, original_price_inr, discount_percent,
      final_amount_inr, delivery_charges, customer_city, customer_state, city_tier, age_group, is_prime_member,
      is_prime_eligible, is_festival_sale, festival_name, payment_method, delivery_days, return_status,
      customer_rating, customer_spending_tier
    ORDER BY loaded_at, src_file, src_row) = 1
),
ids AS (
  SELECT * FROM exact
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY loaded_at, src_file, src_row) = 1
),
bulk AS (
  SELECT *, count(*) OVER (PARTITION BY customer_id, product_id, order_date, final_amount_inr) > 1 AS is_bulk_order
  FROM ids
),
med AS (SELECT category, quantile_cont(original_price_inr, 0.5) AS m FROM bulk GROUP BY category),
shifted AS (
  SELECT b.* REPLACE (CASE WHEN m.m > 0 AND b.original_price_inr > 80 * m.m THEN b.original_price_inr / 100
                          ELSE b.original_price_inr END AS original_price_inr)
  FROM bulk b LEFT JOIN med m ON m.category IS NOT DISTINCT FROM b.category
),
quart AS (
  SELECT category, quantile_cont(original_price_inr, 0.25) AS q1, quantile_cont(original_price_inr, 0.5) AS q2,
         quantile_cont(original_price_inr, 0.75) AS q3
  FROM shifted GROUP BY category
),
capped AS (
  SELECT s.* REPLACE (CASE WHEN q.q2 > 0 AND s.original_price_inr > q.q3 + 3 * (q.q3 - q.q1) THEN q.q2
                          ELSE s.original_price_inr END AS original_price_inr)
  FROM shifted s LEFT JOIN quart q ON q.category IS NOT DISTINCT FROM s.category
),
pay_keys AS (SELECT DISTINCT lower(regexp_replace(payment_method, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS k FROM raw),
pay_map AS (
  SELECT k.k, coalesce(e.canonical, s.canonical) AS canonical,
    CASE WHEN e.canonical IS NOT NULL THEN 'exact' WHEN s.canonical IS NOT NULL THEN 'substring' END AS hit FROM pay_keys k
  LEFT JOIN (SELECT alias, canonical FROM aliases WHERE domain = 'payment') e ON e.alias = k.k
  LEFT JOIN (SELECT k2.k, arg_min(a.canonical, (a.priority, a.alias)) AS canonical FROM pay_keys k2
             JOIN aliases a ON a.domain = 'payment' AND contains(k2.k, a.alias) GROUP BY k2.k) s ON s.k = k.k
)
"""

CLEAN_TRANSACTIONS_SQL = "WITH " + CLEAN_STEPS_SQL + r"""
SELECT
  c.transaction_id, c.customer_id, c.product_id, c.order_date,
  CAST(year(c.order_date) AS INTEGER) AS order_year, CAST(month(c.order_date) AS INTEGER) AS order_month,
  CAST(quarter(c.order_date) AS INTEGER) AS order_quarter, CAST(weekofyear(c.order_date) AS INTEGER) AS order_week,
  isodow(c.order_date) >= 6 AS is_weekend,
  c.product_name, c.category, c.subcategory, c.brand, c.product_rating, c.original_price_inr,
  coalesce(CAST(c.discount_percent AS DOUBLE), 0.0) AS discount_percent, c.final_amount_inr, c.delivery_charges,
  c.customer_city, c.customer_state, c.city_tier, c.age_group, c.is_prime_member, c.is_prime_eligible,
  c.is_festival_sale, c.festival_name, coalesce(pm.canonical, 'Other') AS payment_method, c.delivery_days,
  c.return_status, c.customer_rating, c.customer_spending_tier, c.is_bulk_order, c.src_file, c.src_row, c.loaded_at
FROM capped c
LEFT JOIN pay_map pm ON pm.k = lower(regexp_replace(c.payment_method, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'))
"""
