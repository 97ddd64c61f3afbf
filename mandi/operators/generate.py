"""Seeded synthetic order tables of any size, generated in parallel.

Every row is computed from its own row number: each random draw is the top
53 bits of ``xxhash64(seed, draw name, row)`` scaled to [0, 1), so a row's
values do not depend on how the rows are partitioned, and any slice of the
table can be regenerated on its own. Normal draws use the Box–Muller
transform on two uniform draws.

The category and city lookups come from the catalog and city tables. Each is
folded into one sorted array of cumulative weights by a scalar subquery, so
choosing a value is a search in a short array inside the row's expression;
no lookup table passes through the Spark driver and no join is planned.
"""

from __future__ import annotations

import calendar
import datetime as dt
import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Demand multiplier of each calendar month, January to December.
MONTH_WEIGHTS = (1.15, 0.9, 0.95, 0.9, 0.95, 1.0, 0.95, 1.1, 1.0, 1.6, 1.8, 1.2)
# Relative order weight of one city of each tier.
TIER_WEIGHTS = {"Tier 1": 3.0, "Tier 2": 1.6, "Tier 3": 1.0}
# Typical delivery days of each tier.
TIER_BASELINE_DAYS = {"Tier 1": 2, "Tier 2": 4, "Tier 3": 6}
# Customer segment shares.
SEGMENT_WEIGHTS = (("Consumer", 0.62), ("Corporate", 0.18), ("SMB", 0.20))
# Payment mode shares.
PAYMENT_WEIGHTS = (("UPI", 0.42), ("Credit Card", 0.18), ("Debit Card", 0.15),
                   ("Cash on Delivery", 0.20), ("Net Banking", 0.05))
# Units per order: 1, 2 or 3.
QUANTITY_WEIGHTS = ((1, 0.80), (2, 0.16), (3, 0.04))
FESTIVE_MONTHS = (10, 11)
DELIVERY_SIGMA = 1.5
RATING_MEAN = 4.4
RATING_SLOPE = 0.15
RATING_SIGMA = 0.6
FIRST_ORDER_NUMBER = 100000
ROWS_PER_TASK = 1_000_000


def uniform(seed: int, tag: str, row: Column) -> Column:
    """A uniform draw in [0, 1) determined by (seed, tag, row) alone."""
    h = F.xxhash64(F.lit(seed), F.lit(tag), row)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(1 << 53))


def normal(seed: int, tag: str, row: Column) -> Column:
    """A standard normal draw (Box–Muller) determined by (seed, tag, row)."""
    u1 = uniform(seed, tag + ".a", row)
    u2 = uniform(seed, tag + ".b", row)
    return F.sqrt(F.lit(-2.0) * F.log(F.lit(1.0) - u1)) * F.cos(F.lit(2 * math.pi) * u2)


def _pick(weighted: list[tuple[object, float]], u: Column) -> Column:
    """The value whose cumulative-weight interval holds ``u`` × total (a ``when`` chain)."""
    total = sum(w for _, w in weighted)
    acc = 0.0
    expr = None
    for value, w in weighted[:-1]:
        acc += w / total
        expr = (F.when(u < acc, F.lit(value)) if expr is None
                else expr.when(u < acc, F.lit(value)))
    last = F.lit(weighted[-1][0])
    return last if expr is None else expr.otherwise(last)


def _search(cumulative: Column, u: Column) -> Column:
    """First element of a cumulative-weight array whose upper bound exceeds ``u``."""
    hit = F.filter(cumulative, lambda x: x["hi"] > u)
    return F.coalesce(F.element_at(hit, 1), F.element_at(cumulative, -1))


def _cumulative(df: DataFrame, weight: Column, order: list[str], fields: list[str]) -> Column:
    """Scalar subquery: a small lookup table as [(hi, order..., fields...)], hi the cumulative share."""
    w = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    shares = df.select(*fields, *order, weight.alias("_w")).select(
        *fields, *order,
        (F.sum("_w").over(w) / F.sum("_w").over(Window.partitionBy())).alias("hi"))
    packed = shares.agg(F.sort_array(F.collect_list(F.struct("hi", *order, *fields))).alias("a"))
    return packed.scalar()


def _months(start: dt.date, end: dt.date) -> list[tuple[int, int, float]]:
    """(first day as days since 1970-01-01, days, weight) for each month touching [start, end].

    A month's weight is its multiplier times its days inside the range, so
    every day carries its month's multiplier.
    """
    out = []
    y, m = start.year, start.month
    epoch = dt.date(1970, 1, 1)
    while (y, m) <= (end.year, end.month):
        first = max(dt.date(y, m, 1), start)
        last = min(dt.date(y, m, calendar.monthrange(y, m)[1]), end)
        out.append(((first - epoch).days, (last - first).days + 1, MONTH_WEIGHTS[m - 1]))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return [(s, n, n * w) for s, n, w in out]


def generate_orders(spark: SparkSession, n: int, catalog: DataFrame, cities: DataFrame,
                    seed: int = 42, start: str = "2022-01-01", end: str = "2023-12-31",
                    customers: int = 17999, partitions: int | None = None) -> DataFrame:
    """A synthetic order table of ``n`` rows with the 18 order columns.

    Seasonality by month, cities weighted by tier, categories by catalog
    weight with a uniform sub-category, log-uniform prices in the
    sub-category's range, festive discounts, per-category margins and return
    rates, delivery times around each tier's baseline and ratings that fall
    with late delivery.
    """
    parts = partitions or max(spark.sparkContext.defaultParallelism, n // ROWS_PER_TASK + 1)
    row = F.col("id")

    def u(tag: str) -> Column:
        return uniform(seed, tag, row)

    # Day: pick a month by multiplier × days, then a uniform day inside it.
    months = _months(dt.date.fromisoformat(start), dt.date.fromisoformat(end))
    month = _pick([(i + 1, w) for i, (_, _, w) in enumerate(months)], u("month"))
    first_day = F.element_at(F.array(*[F.lit(s) for s, _, _ in months]), month)
    days_in = F.element_at(F.array(*[F.lit(n) for _, n, _ in months]), month)
    day = first_day + F.floor(u("day") * days_in).cast("int")
    order_date = F.date_add(F.lit("1970-01-01").cast("date"), day)

    city_weight = F.coalesce(
        F.element_at(F.create_map(*[x for k, v in TIER_WEIGHTS.items()
                                    for x in (F.lit(k), F.lit(v))]), F.col("City_Tier")),
        F.lit(1.0))
    city_arr = _cumulative(cities, city_weight, ["City"], ["State", "City_Tier"])
    # Each sub-category gets its category's weight shared equally among its siblings.
    sub_weight = F.col("category_weight") / F.count(F.lit(1)).over(
        Window.partitionBy("Category"))
    cat_arr = _cumulative(catalog, sub_weight, ["Category", "Sub_Category"],
                          ["price_min", "price_max", "margin_min", "margin_max", "return_rate"])

    # The lookup arrays are attached as columns first: a subquery cannot sit
    # inside the array search itself.
    base = spark.range(0, n, 1, parts).select("id", city_arr.alias("_cities"),
                                              cat_arr.alias("_subcats"))
    picked = base.select(
        "id",
        order_date.alias("Order_Date"),
        _search(F.col("_cities"), u("city")).alias("_city"),
        _search(F.col("_subcats"), u("category")).alias("_cat"),
    )
    lo = F.col("_cat.price_min").cast("double")
    hi = F.col("_cat.price_max").cast("double")
    price = F.round(F.exp(F.log(lo) + u("price") * (F.log(hi) - F.log(lo))), 2)
    quantity = _pick(list(QUANTITY_WEIGHTS), u("quantity")).cast("int")
    festive = F.month("Order_Date").isin(*FESTIVE_MONTHS)
    discount = u("discount") * 15 + F.when(festive, F.lit(5.0) + u("festive") * 20).otherwise(0.0)
    discount = F.round(discount, 1)
    payment = _pick(list(PAYMENT_WEIGHTS), u("payment"))
    baseline = F.element_at(F.create_map(*[x for k, v in TIER_BASELINE_DAYS.items()
                                           for x in (F.lit(k), F.lit(v))]),
                            F.col("_city.City_Tier"))
    delivery = F.greatest(
        F.lit(1),
        (baseline + normal(seed, "delivery", row) * DELIVERY_SIGMA).cast("int"),
    ) + F.when(F.col("Payment_Mode") == "Cash on Delivery", F.floor(u("cod") * 2).cast("int")).otherwise(0)
    typed = picked.select(
        "*",
        price.cast("decimal(18,2)").alias("Unit_Price"),
        quantity.alias("Quantity"),
        discount.cast("decimal(4,1)").alias("Discount_Percent"),
        payment.alias("Payment_Mode"),
    )
    gross = F.round(F.col("Unit_Price") * F.col("Quantity"), 2)
    net = F.round(gross * (F.lit(100) - F.col("Discount_Percent")) / F.lit(100), 2)
    margin = F.col("_cat.margin_min") + u("margin") * (
        F.col("_cat.margin_max") - F.col("_cat.margin_min"))
    with_sales = typed.select(
        "*",
        net.cast("decimal(18,2)").alias("Sales_Amount"),
        delivery.cast("int").alias("Delivery_Days"),
        baseline.alias("_baseline"),
    )
    rating = F.round(F.lit(RATING_MEAN) - RATING_SLOPE * (F.col("Delivery_Days")
                                                            - F.col("_baseline"))
                     + normal(seed, "rating", row) * RATING_SIGMA, 1)
    rating = F.least(F.lit(5.0), F.greatest(F.lit(1.0), rating))
    customer_no = F.floor(u("customer") * customers).cast("int") + 1
    return with_sales.select(
        F.concat(F.lit("ORD"), (F.col("id") + FIRST_ORDER_NUMBER).cast("string")).alias("Order_ID"),
        "Order_Date",
        F.concat(F.lit("CUST"), F.format_string("%05d", customer_no)).alias("Customer_ID"),
        F.col("_city.City").alias("City"),
        F.col("_city.State").alias("State"),
        F.col("_city.City_Tier").alias("City_Tier"),
        F.col("_cat.Category").alias("Category"),
        F.col("_cat.Sub_Category").alias("Sub_Category"),
        "Quantity",
        "Unit_Price",
        "Discount_Percent",
        "Sales_Amount",
        F.round(F.col("Sales_Amount") * margin.cast("decimal(10,6)"), 2)
        .cast("decimal(18,2)").alias("Profit"),
        _pick(list(SEGMENT_WEIGHTS), u("segment")).alias("Customer_Segment"),
        "Payment_Mode",
        "Delivery_Days",
        rating.cast("decimal(2,1)").alias("Rating"),
        (u("returned") < F.col("_cat.return_rate")).cast("int").alias("Returned"),
    )
