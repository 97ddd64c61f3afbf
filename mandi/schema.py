"""Column names and Spark types of the order table and its landing form."""

from __future__ import annotations

from pyspark.sql import types as T

# The 18 order columns, in table order, with their Spark types.
ORDER_FIELDS: list[tuple[str, T.DataType]] = [
    ("Order_ID", T.StringType()),
    ("Order_Date", T.DateType()),
    ("Customer_ID", T.StringType()),
    ("City", T.StringType()),
    ("State", T.StringType()),
    ("City_Tier", T.StringType()),
    ("Category", T.StringType()),
    ("Sub_Category", T.StringType()),
    ("Quantity", T.IntegerType()),
    ("Unit_Price", T.DecimalType(18, 2)),
    ("Discount_Percent", T.DecimalType(4, 1)),
    ("Sales_Amount", T.DecimalType(18, 2)),
    ("Profit", T.DecimalType(18, 2)),
    ("Customer_Segment", T.StringType()),
    ("Payment_Mode", T.StringType()),
    ("Delivery_Days", T.IntegerType()),
    ("Rating", T.DecimalType(2, 1)),
    ("Returned", T.IntegerType()),
]

ORDER_COLUMNS: list[str] = [name for name, _ in ORDER_FIELDS]

# Columns a landed record carries in addition to the order columns.
LANDING_FIELDS: list[tuple[str, T.DataType]] = [
    ("ingested_at", T.TimestampType()),
    ("source_file", T.StringType()),
]

ORDER_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in ORDER_FIELDS])
LANDED_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in ORDER_FIELDS + LANDING_FIELDS]
)

CSV_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

FILTER_REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), True),
        T.StructField("requested_at", T.TimestampType(), True),
        T.StructField("date_from", T.DateType(), True),
        T.StructField("date_to", T.DateType(), True),
        T.StructField("categories", T.ArrayType(T.StringType()), True),
        T.StructField("tiers", T.ArrayType(T.StringType()), True),
        T.StructField("segments", T.ArrayType(T.StringType()), True),
    ]
)
