"""Data quality of landed order records: rule checks and the current version of each order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mandi.functions.exact import exact_ratio, sql_ratio

RULE_CITY_UNKNOWN = "city_unknown"
RULE_CITY_MISMATCH = "city_mismatch"
RULE_AMOUNT = "amount_mismatch"
RULE_RANGE = "out_of_range"
RULE_MISSING = "missing_value"

REQUIRED_COLUMNS = ("Order_Date", "Customer_ID", "City", "Category", "Sub_Category",
                    "Customer_Segment", "Payment_Mode")


def expected_sales_amount() -> F.Column:
    """round(round(Unit_Price × Quantity, 2) × (100 − Discount_Percent) / 100, 2), half away from zero.

    Decimal arithmetic is exact here and Spark rounds decimals half away from zero.
    """
    gross = F.round(F.col("Unit_Price") * F.col("Quantity"), 2)
    return F.round(gross * (F.lit(100) - F.col("Discount_Percent")) / F.lit(100), 2)


def validate_orders(orders: DataFrame, city_tiers: DataFrame,
                    keys: tuple[str, ...] = ("Order_ID", "ingested_at")) -> DataFrame:
    """One row per order row and rule it breaks: the ``keys`` columns and broken_rule.

    The city lookup is a left join on the exact City text; Spark broadcasts
    the lookup side when its measured size is under the broadcast threshold.
    """
    cities = city_tiers.select(F.col("City").alias("_city"), F.col("State").alias("_state"),
                               F.col("City_Tier").alias("_tier"))
    joined = orders.join(cities, orders["City"] == cities["_city"], "left")
    known = F.col("_city").isNotNull()
    mismatch = known & (
        F.col("State").isNull() | F.col("City_Tier").isNull()
        | (F.col("State") != F.col("_state")) | (F.col("City_Tier") != F.col("_tier")))
    amount = F.coalesce(F.col("Sales_Amount") != expected_sales_amount(), F.lit(False))

    def bad(cond):
        return F.coalesce(cond, F.lit(False))

    out_of_range = (
        bad(F.col("Quantity") < 1) | bad(F.col("Unit_Price") <= 0)
        | bad((F.col("Discount_Percent") < 0) | (F.col("Discount_Percent") > 100))
        | bad(F.col("Delivery_Days") < 1)
        | bad((F.col("Rating") < 1) | (F.col("Rating") > 5))
        | bad(~F.col("Returned").isin(0, 1))
    )
    missing = F.lit(False)
    for c in REQUIRED_COLUMNS:
        missing = missing | F.col(c).isNull()
    rules = F.array(
        F.when(F.col("City").isNotNull() & ~known, F.lit(RULE_CITY_UNKNOWN)),
        F.when(mismatch, F.lit(RULE_CITY_MISMATCH)),
        F.when(amount, F.lit(RULE_AMOUNT)),
        F.when(out_of_range, F.lit(RULE_RANGE)),
        F.when(missing, F.lit(RULE_MISSING)),
    )
    return joined.select(
        *keys,
        F.explode(F.filter(rules, lambda r: r.isNotNull())).alias("broken_rule"))


VALIDATE_ORDERS_SQL = """
SELECT o.Order_ID, o.ingested_at::TIMESTAMP AS ingested_at, r.rule AS broken_rule
FROM shop_orders o LEFT JOIN city_tiers c ON o.City = c.City,
LATERAL (SELECT unnest([
  CASE WHEN o.City IS NOT NULL AND c.City IS NULL THEN 'city_unknown' END,
  CASE WHEN c.City IS NOT NULL AND (o.State IS NULL OR o.City_Tier IS NULL OR o.State <> c.State
       OR o.City_Tier <> c.City_Tier) THEN 'city_mismatch' END,
  CASE WHEN o.Sales_Amount <> round(round(o.Unit_Price * o.Quantity, 2)
       * (100 - o.Discount_Percent) * 0.01, 2) THEN 'amount_mismatch' END,
  CASE WHEN coalesce(o.Quantity < 1, false) OR coalesce(o.Unit_Price <= 0, false)
       OR coalesce(o.Discount_Percent < 0 OR o.Discount_Percent > 100, false)
       OR coalesce(o.Delivery_Days < 1, false) OR coalesce(o.Rating < 1 OR o.Rating > 5, false)
       OR coalesce(o.Returned NOT IN (0, 1), false) THEN 'out_of_range' END,
  CASE WHEN o.Order_Date IS NULL OR o.Customer_ID IS NULL OR o.City IS NULL OR o.Category IS NULL
       OR o.Sub_Category IS NULL OR o.Customer_Segment IS NULL OR o.Payment_Mode IS NULL
       THEN 'missing_value' END]) AS rule) r
WHERE r.rule IS NOT NULL
"""


FILTER_WORDS = 2**19


def with_several_records(records: DataFrame) -> DataFrame:
    """``records`` with a column ``_several``: 1 if the order may have other records, 0 if it surely has none.

    The orders with several records are found by the hash of their Order_ID,
    and each sets one bit in a table of at most ``FILTER_WORDS`` 64-bit words.
    So what every task receives stays small, however many such orders there
    are. A bit that two orders share only marks an order too many.
    """
    def word(order: Column) -> Column:
        return F.pmod(F.shiftright(order, 6), F.lit(FILTER_WORDS))

    def bit(order: Column) -> Column:
        return F.pmod(order, F.lit(64)).cast("int")

    order = F.xxhash64("Order_ID")
    several = records.groupBy(order.alias("_order")).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    words = several.groupBy(word(F.col("_order")).alias("_word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit(F.col("_order")))).alias("_bits"))
    return records.join(F.broadcast(words), word(order) == F.col("_word"), "left").select(
        *records.columns, F.coalesce(F.getbit("_bits", bit(order)), F.lit(0)).alias("_several"))


def latest_order_versions(records: DataFrame) -> DataFrame:
    """One current row per Order_ID: the stored row with the latest ingested_at, repeats collapsed.

    An order with a single record needs no comparison, so its row stays in the
    task that read it. Only rows of orders that may have several records are
    shuffled. Of those, each order's latest landing time comes from the two key
    columns alone, as a grouped maximum that is partial in each task. A
    semi-join on (Order_ID, ingested_at) then keeps the rows that landed at
    that time, and exact repeats collapse last, where the join has already put
    them together. The join spreads the versions of one order over many tasks,
    so an order with a great many versions does not land in a single task, as
    it would in a window per Order_ID. Applying the function to its own output,
    or to its output plus any older or repeated records, gives the same rows,
    so it serves as an idempotent upsert.
    """
    marked = with_several_records(records.where("Order_ID IS NOT NULL AND ingested_at IS NOT NULL"))
    single = marked.where("_several = 0").drop("_several")
    several = marked.where("_several = 1").drop("_several")
    latest = several.groupBy("Order_ID").agg(F.max("ingested_at").alias("_latest"))
    keep = (several["Order_ID"] == latest["Order_ID"]) & (
        several["ingested_at"] == latest["_latest"])
    return single.union(several.join(latest, keep, "left_semi").dropDuplicates())


LATEST_ORDER_VERSIONS_SQL = """
SELECT DISTINCT * FROM shop_orders
QUALIFY ingested_at = max(ingested_at) OVER (PARTITION BY Order_ID)
"""


# Landing delay bands, in whole days between Order_Date and the day the record landed.
DELAY_BANDS = ((0, 2, "0-2 days"), (3, 29, "3-29 days"), (30, 364, "30-364 days"),
               (365, None, "365+ days"))


def landing_delay_profile(records: DataFrame) -> DataFrame:
    """How late records land: count and share per landing month and delay band.

    The delay is whole days from Order_Date to the UTC date of ingested_at;
    records without an Order_Date form the band 'no order date', and a record
    landing before its order date falls in 'before order date'. This sizes how
    far back a stream must accept late records. share_pct is the band's share
    of that landing month's records, rounded half away from zero to 2 decimals.
    """
    # Whole days since 1970 in UTC, whatever the session's time zone.
    landed = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds("ingested_at") / 86400).cast("int"))
    delay = F.datediff(landed, F.col("Order_Date"))
    band = F.when(F.col("Order_Date").isNull(), F.lit("no order date")).when(
        delay < 0, F.lit("before order date"))
    for lo, hi, label in DELAY_BANDS:
        cond = delay >= lo if hi is None else delay.between(lo, hi)
        band = band.when(cond, F.lit(label))
    grouped = records.groupBy(
        F.date_format(landed, "yyyy-MM").alias("landing_month"),
        band.alias("delay_band"),
    ).agg(F.count(F.lit(1)).alias("records"))
    total = F.sum("records").over(Window.partitionBy("landing_month"))
    return grouped.select(
        "landing_month", "delay_band", "records",
        exact_ratio(F.col("records"), total, 2, 0, 0, 100).alias("share_pct"),
    ).orderBy("landing_month", "delay_band")


LANDING_DELAY_PROFILE_SQL = f"""
WITH b AS (
  SELECT strftime(ingested_at AT TIME ZONE 'UTC', '%Y-%m') AS landing_month,
         CASE WHEN Order_Date IS NULL THEN 'no order date'
              WHEN date_diff('day', Order_Date, CAST(ingested_at AT TIME ZONE 'UTC' AS DATE)) < 0
                THEN 'before order date'
              WHEN date_diff('day', Order_Date, CAST(ingested_at AT TIME ZONE 'UTC' AS DATE))
                BETWEEN 0 AND 2 THEN '0-2 days'
              WHEN date_diff('day', Order_Date, CAST(ingested_at AT TIME ZONE 'UTC' AS DATE))
                BETWEEN 3 AND 29 THEN '3-29 days'
              WHEN date_diff('day', Order_Date, CAST(ingested_at AT TIME ZONE 'UTC' AS DATE))
                BETWEEN 30 AND 364 THEN '30-364 days'
              ELSE '365+ days' END AS delay_band
  FROM shop_orders),
g AS (SELECT landing_month, delay_band, count(*)::BIGINT AS records FROM b GROUP BY 1, 2)
SELECT landing_month, delay_band, records,
       {sql_ratio('records', 'sum(records) OVER (PARTITION BY landing_month)', 2, 0, 0, 100)}
         AS share_pct
FROM g ORDER BY landing_month, delay_band
"""
