"""Each order's place in its customer's history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mandi.functions.exact import money
from mandi.functions.measures import kept_orders
from mandi.operators.quality import latest_order_versions


def customer_order_history(records: DataFrame) -> DataFrame:
    """Current, kept orders with a customer and date, numbered within their customer's history.

    Orders go by date, then by Order_ID. ``order_number`` starts at 1,
    ``days_since_previous`` is NULL for the first order and 0 for a later one
    of the same day, and ``spend_to_date`` includes the order itself.

    A customer's history is added up day by day first, and orders are only
    numbered within their day. So the largest group a task sorts is one day of
    one customer, not all orders of a bulk buyer.
    """
    needed = records.select("Order_ID", "ingested_at", "Customer_ID", "Order_Date", "Sales_Amount", "Returned")
    orders = kept_orders(latest_order_versions(needed)).where(F.col("Order_Date").isNotNull()).select(
        "Customer_ID", "Order_ID", "Order_Date", "Sales_Amount")
    by_day = Window.partitionBy("Customer_ID").orderBy("Order_Date")
    earlier = by_day.rowsBetween(Window.unboundedPreceding, -1)
    days = (orders.groupBy("Customer_ID", "Order_Date").agg(F.count("*").alias("n"), F.sum("Sales_Amount").alias("spend"))
            .select("Customer_ID", "Order_Date", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("orders_before"),
                    F.coalesce(F.sum("spend").over(earlier), F.lit(0)).alias("spend_before"),
                    F.datediff("Order_Date", F.lag("Order_Date").over(by_day)).alias("gap")))
    in_day = Window.partitionBy("Customer_ID", "Order_Date").orderBy("Order_ID")
    numbered = orders.withColumns({
        "place": F.row_number().over(in_day),
        "day_spend": F.coalesce(F.sum("Sales_Amount").over(in_day.rowsBetween(Window.unboundedPreceding, 0)), F.lit(0))})
    return numbered.join(days, ["Customer_ID", "Order_Date"]).select(
        "Customer_ID", "Order_ID", "Order_Date", "Sales_Amount",
        (F.col("orders_before") + F.col("place")).cast("bigint").alias("order_number"),
        F.when(F.col("place") == 1, F.col("gap")).otherwise(0).alias("days_since_previous"),
        money(F.col("spend_before") + F.col("day_spend")).alias("spend_to_date"))


CUSTOMER_ORDER_HISTORY_SQL = """
WITH o AS (
  SELECT DISTINCT Customer_ID, Order_ID, Order_Date, Sales_Amount
  FROM (SELECT * FROM shop_orders QUALIFY ingested_at = max(ingested_at) OVER (PARTITION BY Order_ID))
  WHERE Returned = 0 AND Customer_ID IS NOT NULL AND Order_Date IS NOT NULL)
SELECT *, row_number() OVER h AS order_number,
       CAST(Order_Date - lag(Order_Date) OVER h AS INTEGER) AS days_since_previous,
       CAST(sum(Sales_Amount) OVER (h ROWS UNBOUNDED PRECEDING) AS DECIMAL(38,2)) AS spend_to_date
FROM o WINDOW h AS (PARTITION BY Customer_ID ORDER BY Order_Date, Order_ID)
"""
