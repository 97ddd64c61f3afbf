"""SQL text over the order table: register it under a view name and run the statement."""

from __future__ import annotations

from pyspark.sql import DataFrame

DEFAULT_VIEW = "sales"


def sql_over_orders(orders: DataFrame, statement: str, view_name: str = DEFAULT_VIEW) -> DataFrame:
    """Run ``statement`` with ``orders`` registered as the temporary view ``view_name``.

    The statement goes through Spark's own parser and optimizer, so filters
    and projections in it reach the scan of the order table. The result's
    column names are those the statement gives.
    """
    orders.createOrReplaceTempView(view_name)
    return orders.sparkSession.sql(statement)
