"""Row-level parsers for the dirty text columns.

Each parser returns a pair of columns: the parsed value (null when the text
cannot be used) and a status naming the rule that decided it. Cleaners fill
the nulls from a table-wide statistic; the quality report counts statuses.
All rules are native Spark expressions, so parsing runs inside whole-stage
code generation with no Python in the loop.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kirana.functions.numeric import round_half_even
from kirana.functions.text import norm_key, strip_ws

# An optionally signed decimal number: no exponent, no inf or nan.
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

# Words that mark a price as unknown ("Price on Request", "NA", ...).
PRICE_MISSING_WORDS = r"(?i)(request|call|contact|na)"

# Values read as true in flag columns, after trimming and lower-casing.
TRUE_WORDS = ["true", "yes", "1", "y", "t"]


def _int(c: Column) -> Column:
    return c.try_cast("int")


def _make_date(y: Column, m: Column, d: Column) -> Column:
    """A date from parts, or null when the parts name no calendar day."""
    ts = F.try_make_timestamp_ntz(y, m, d, F.lit(0), F.lit(0), F.lit(0))
    return F.when(y >= 1, ts.cast("date"))


def parse_order_date(raw: Column, trimmed: Column | None = None):
    """Parse one order-date text.

    Rules, first match wins, on the trimmed text:

    1. ``D/M/YYYY`` (day first, one or two digits): ``dmy_slash``; an
       impossible date is ``invalid`` and tries no other rule.
    2. ``D-M-YY``: years 00-30 are 20xx, 31-99 are 19xx: ``dmy_dash``.
    3. ``iso``: ``yyyy-MM-dd`` optionally with a time after ``T`` or a space
       (the time is dropped), ``yyyy/M/d``, ``yyyyMMdd``, ``M-d-yyyy`` then
       ``d-M-yyyy``, and ``d MMM yyyy`` with an English month abbreviation.

    Anything else, including empty text, is ``invalid``; null is ``null``.
    ``trimmed`` may pass the already trimmed text.
    """
    s = strip_ws(raw) if trimmed is None else trimmed
    slash = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"
    dash = r"^([0-9]{1,2})-([0-9]{1,2})-([0-9]{2})$"
    is_slash = s.rlike(slash)
    is_dash = s.rlike(dash)
    slash_date = _make_date(_int(F.regexp_extract(s, slash, 3)),
                            _int(F.regexp_extract(s, slash, 2)),
                            _int(F.regexp_extract(s, slash, 1)))
    yy = _int(F.regexp_extract(s, dash, 3))
    dash_date = _make_date(F.when(yy <= 30, yy + 2000).otherwise(yy + 1900),
                           _int(F.regexp_extract(s, dash, 2)),
                           _int(F.regexp_extract(s, dash, 1)))
    iso_ts = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$"
    other = F.coalesce(
        F.when(s.rlike(iso_ts), F.try_to_date(F.substring(s, 1, 10), "yyyy-MM-dd")),
        F.when(s.rlike(r"^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}$"), F.try_to_date(s, "yyyy/M/d")),
        F.when(s.rlike(r"^[0-9]{8}$"), F.try_to_date(s, "yyyyMMdd")),
        F.when(s.rlike(r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$"),
               F.coalesce(F.try_to_date(s, "M-d-yyyy"), F.try_to_date(s, "d-M-yyyy"))),
        F.when(s.rlike(r"(?i)^[0-9]{1,2} [a-z]{3} [0-9]{4}$"),
               F.try_to_date(F.initcap(F.lower(s)), "d MMM yyyy")),
    )
    value = (F.when(is_slash, slash_date)
             .when(is_dash, dash_date)
             .otherwise(other))
    status = (F.when(raw.isNull(), F.lit("null"))
              .when(is_slash, F.when(slash_date.isNotNull(), F.lit("dmy_slash")).otherwise(F.lit("invalid")))
              .when(is_dash, F.when(dash_date.isNotNull(), F.lit("dmy_dash")).otherwise(F.lit("invalid")))
              .when(other.isNotNull(), F.lit("iso"))
              .otherwise(F.lit("invalid")))
    return value, status


def strip_price_text(raw: Column) -> Column:
    """Price text without rupee signs, commas and white space."""
    return F.regexp_replace(raw, r"(?U)[₹,\s]", "")


def parse_price(raw: Column, stripped: Column | None = None):
    """Parse one list-price text such as ``1200``, ``₹1,25,000`` or ``₹ 1200.00``.

    Null text, or text mentioning request/call/contact/na in any case, is
    missing. Otherwise the rupee sign, commas and all white space are removed
    and the rest must be a plain decimal number. Status is ``numeric``,
    ``symbol_stripped`` (a rupee sign or comma was present) or
    ``text_fallback`` for every missing value.
    """
    if stripped is None:
        stripped = strip_price_text(raw)
    usable = raw.isNotNull() & ~raw.rlike(PRICE_MISSING_WORDS) & stripped.rlike(DECIMAL_NUMBER)
    value = F.when(usable, stripped.try_cast("double"))
    had_symbol = raw.contains("₹") | raw.contains(",")
    status = (F.when(value.isNull(), F.lit("text_fallback"))
              .when(had_symbol, F.lit("symbol_stripped"))
              .otherwise(F.lit("numeric")))
    return value, status


def parse_rating(raw: Column, key: Column | None = None):
    """Parse one product-rating text onto the 1-5 scale (before filling).

    ``4 stars`` (any case or suffix) is the number capped at 5
    (``stars_format``); a whole ``n/5`` or ``n/5.0`` is n capped at 5
    (``fraction_format``); a bare decimal in [1, 5] is rounded to one place
    half to even (``direct_float``). Null is ``null``; the rest is ``invalid``.
    ``key`` may pass the already trimmed, lower-cased text.
    """
    s = norm_key(raw) if key is None else key
    stars = r"^([0-9]+(\.[0-9]+)?)\s*star"
    frac = r"^([0-9]+(\.[0-9]+)?)\s*/\s*5(\.0)?$"
    is_stars = s.rlike(stars)
    is_frac = s.rlike(frac)
    bare = F.when(s.rlike(DECIMAL_NUMBER), s.try_cast("double"))
    is_direct = bare.between(1.0, 5.0)
    value = (F.when(is_stars, F.least(F.regexp_extract(s, stars, 1).try_cast("double"), F.lit(5.0)))
             .when(is_frac, F.least(F.regexp_extract(s, frac, 1).try_cast("double"), F.lit(5.0)))
             .when(is_direct, round_half_even(bare, 1)))
    status = (F.when(raw.isNull(), F.lit("null"))
              .when(is_stars, F.lit("stars_format"))
              .when(is_frac, F.lit("fraction_format"))
              .when(is_direct, F.lit("direct_float"))
              .otherwise(F.lit("invalid")))
    return value, status


def parse_delivery_days(raw: Column, key: Column | None = None):
    """Parse one delivery-time text into days (before filling and clipping).

    Text containing ``same`` or ``next`` is 0 (``same_day``); a leading
    ``a-b`` (hyphen or en dash) is the midpoint (``range``, unbounded); a
    leading integer must lie in [0, 30] (``numeric``; ``3.7`` is 3). The rest,
    null included, is ``invalid``. ``key`` may pass the normalised text.
    """
    s = norm_key(raw) if key is None else key
    rng = r"^([0-9]+)\s*[-–]\s*([0-9]+)"
    lead = r"^(-?[0-9]+)"
    is_same = s.contains("same") | s.contains("next")
    is_range = s.rlike(rng)
    lead_int = F.regexp_extract(s, lead, 1).try_cast("bigint")
    is_num = s.rlike(lead) & lead_int.between(0, 30)
    midpoint = (F.regexp_extract(s, rng, 1).try_cast("double")
                + F.regexp_extract(s, rng, 2).try_cast("double")) / F.lit(2.0)
    value = (F.when(is_same, F.lit(0.0))
             .when(is_range, midpoint)
             .when(is_num, lead_int.cast("double")))
    status = (F.when(raw.isNull(), F.lit("invalid"))
              .when(is_same, F.lit("same_day"))
              .when(is_range, F.lit("range"))
              .when(is_num, F.lit("numeric"))
              .otherwise(F.lit("invalid")))
    return value, status


def parse_flag(raw: Column) -> Column:
    """Yes/no text to boolean: true/yes/1/y/t in any case are true, else false."""
    return F.coalesce(norm_key(raw).isin(*TRUE_WORDS), F.lit(False))
