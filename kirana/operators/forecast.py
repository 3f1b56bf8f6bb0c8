"""Forecasts from past orders: demand by category, returning customers, products to suggest.

Each function takes clean rows with known order dates and a first day. The
forecast rests on the rows before that day only; the later ones show beside it what
came true.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kirana.operators.measures import AMOUNT
from kirana.session import stored_copy

#: How much of the last year's growth may go on: none, a quarter, half, or all of it.
GROWTH = [0.0, 0.25, 0.5, 1.0]
#: Years whose months show the seasons, and past years on which a forecast is tried.
SEASON_YEARS, TRIED_YEARS = 3, 3


def expected_demand(monthly: DataFrame, starts: list[dt.date]) -> DataFrame:
    """Expected revenue of each category in the 12 months from each of ``starts`` on.

    A category keeps its revenue of the year before, changed by ``growth`` (one row for
    each of GROWTH) of the whole shop's growth in that year, and spreads it over the
    months as the whole shop did in the last years. ``last`` is the revenue in the
    same month one year earlier.
    """
    start = F.explode(F.array(*[F.lit(day) for day in starts])).alias("start")
    past = monthly.select("*", start).where("month < start")
    past = past.withColumn("age", F.floor((F.months_between("start", "month") - 1) / 12)).withColumn("m", F.month("month"))
    last_year, before = (F.sum(F.when(F.col("age") == age, F.col("amount"))) for age in (0, 1))
    growth = past.groupBy("start").agg(F.when((last_year > 0) & (before > 0), last_year / before).otherwise(1.0).alias("ratio"))
    level = past.groupBy("start", "category").agg(
        F.coalesce(last_year, F.lit(0.0)).alias("level"),
        F.map_from_entries(F.collect_list(F.when(F.col("age") == 0, F.struct("m", "amount")))).alias("last"))
    recent = past.where(F.col("age") < SEASON_YEARS)
    months = F.array(*[F.coalesce(F.sum(F.when(F.col("m") == m, F.col("amount"))), F.lit(0.0)) for m in range(1, 13)])
    season = recent.groupBy("start").agg(months.alias("season"), F.sum("amount").alias("all"))
    share = F.when(F.col("all") > 0, F.get("season", F.col("m") - 1) / F.col("all")).otherwise(1 / 12)
    expected = F.greatest(F.lit(0.0), F.col("level") * F.pow("ratio", "growth") * share)
    return (level.join(growth, "start").join(season, "start", "left")
            .withColumn("i", F.explode(F.sequence(F.lit(0), F.lit(11)))).withColumn("month", F.add_months("start", F.col("i")))
            .withColumn("m", F.month("month"))
            .withColumn("growth", F.explode(F.array(*[F.lit(g) for g in GROWTH])))
            .select("start", "category", "month", "growth", expected.alias("forecast"),
                    F.coalesce(F.try_element_at("last", F.col("m")), F.lit(0.0)).alias("last")))


def category_demand(dated: DataFrame, first_month: dt.date) -> DataFrame:
    """Monthly revenue forecast of each category for the year from ``first_month`` on, beside the actual one.

    How far growth goes on is settled by trying the forecast on past years: the
    choice is the one whose worst year did best against the year before it.
    """
    monthly = stored_copy(
        dated.groupBy("category", F.to_date(F.trunc("order_date", "month")).alias("month"))
        .agg(F.coalesce(F.sum(AMOUNT).cast("double"), F.lit(0.0)).alias("amount")), "monthly-demand")
    starts = [first_month.replace(year=first_month.year - age) for age in range(TRIED_YEARS + 1)]
    actual = F.coalesce("amount", F.lit(0.0))
    compared = expected_demand(monthly, starts).join(monthly, ["category", "month"], "left").withColumn("actual", actual)
    compared = stored_copy(compared, "demand-forecasts")
    off, last_off = F.sum(F.abs(F.col("forecast") - F.col("actual"))), F.sum(F.abs(F.col("last") - F.col("actual")))
    tried = (compared.where(F.col("start") < F.lit(first_month)).groupBy("start", "growth").agg((off / F.nullif(last_off, F.lit(0.0))).alias("error"))
             .groupBy("growth").agg(F.max("error").alias("worst")).where("worst IS NOT NULL").orderBy("worst", "growth").first())
    growth = tried["growth"] if tried else GROWTH[0]
    return compared.where((F.col("start") == F.lit(first_month)) & (F.col("growth") == growth)).select(
        "category", "month", "forecast", "actual")


def _habits(first_day: Column) -> tuple[Column, Column, Column]:
    """Orders before ``first_day``, half years since the last of them, and whether one followed within a year."""
    before = F.col("order_date") < first_day
    orders = F.count_if(before)
    last = F.max(F.when(before, F.col("order_date")))
    after = F.count_if(~before & (F.col("order_date") < F.add_months(first_day, 12))) > 0
    return orders, F.floor(F.datediff(first_day, last) / 183), after


def repurchase_chances(dated: DataFrame, first_day: dt.date, prior: int = 50) -> DataFrame:
    """Each customer's chance to buy again in the year from ``first_day`` on, and whether it did.

    Customers who a year earlier had bought as often (in powers of two) and as lately
    (in half years) show the chance: the share of them that came back. Small groups
    lean towards the share of all customers, as if ``prior`` more of these were in them.
    """
    day = F.lit(first_day)
    orders, absence, returned = _habits(day)
    was_orders, was_absence, was_returned = _habits(F.add_months(day, -12))
    seen = stored_copy(dated.groupBy("customer_id").agg(
        orders.alias("orders"), absence.alias("absence"), returned.alias("returned"),
        was_orders.alias("was_orders"), was_absence.alias("was_absence"), was_returned.alias("was_returned")), "habits")

    def level(count: str) -> Column:
        return F.floor(F.log2(count))

    earlier = seen.where("was_orders > 0")
    share = earlier.agg(F.avg(F.col("was_returned").cast("double"))).first()[0] or 0.0
    chances = earlier.groupBy(level("was_orders").alias("level"), F.col("was_absence").alias("absence")).agg(
        ((F.count_if("was_returned") + prior * share) / (F.count("*") + prior)).alias("chance"))
    return (seen.where("orders > 0").withColumn("level", level("orders")).join(chances, ["level", "absence"], "left")
            .select("customer_id", F.coalesce("chance", F.lit(share)).alias("probability"), "returned"))


def suggested_products(dated: DataFrame, products: DataFrame, first_day: dt.date, suggestions: int = 10) -> DataFrame:
    """The most ordered products of ``products`` that each customer has not bought before ``first_day``.

    Returns customer_id, rank, product_id and bought: whether it bought the product later. A
    customer who has bought n products finds its suggestions among the first n + 10, so the
    work follows the orders, also for an account that has bought nearly everything.
    """
    before = F.col("order_date") < F.lit(first_day)
    pairs = stored_copy(dated.groupBy("customer_id", "product_id").agg(
        F.count_if(before).alias("before"), F.count_if(~before).alias("after")), "bought-products")
    orders = pairs.groupBy("product_id").agg(F.sum("before").alias("orders"))
    ranked = products.select("product_id").join(orders, "product_id", "left").fillna(0, "orders")
    # one row for each product of the catalog
    place = F.row_number().over(Window.orderBy(F.desc("orders"), "product_id"))
    ranked = stored_copy(ranked.select("product_id", place.alias("place")), "ranked-products")
    known = pairs.join(ranked, "product_id", "left")
    customers = known.groupBy("customer_id").agg(
        F.sum("before").alias("orders"), F.collect_list(F.when(F.col("before") > 0, F.col("place"))).alias("bought"))
    reach = F.least(F.size("bought") + suggestions, F.lit(ranked.count()))
    open_places = F.slice(F.array_except(F.when(reach > 0, F.sequence(F.lit(1), reach)).otherwise(F.array().cast("array<int>")),
                                         F.col("bought")), 1, suggestions)
    found = customers.where("orders > 0").select("customer_id", F.posexplode(open_places).alias("i", "place"))
    later = known.where("after > 0 AND place IS NOT NULL").select("customer_id", "place", F.lit(True).alias("later"))
    return (found.join(ranked, "place").join(later, ["customer_id", "place"], "left")
            .select("customer_id", (F.col("i") + 1).alias("rank"), "product_id", F.coalesce("later", F.lit(False)).alias("bought")))
