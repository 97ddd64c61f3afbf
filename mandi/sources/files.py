"""Order tables in and out: exchange-format CSV, Parquet tables and versioned outputs.

Writes go to a fresh folder and become visible through a small commit
marker written last, so a job stopped part-way leaves no half-written table
behind the name readers use, and a rerun simply writes again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mandi.schema import ORDER_COLUMNS, ORDER_SCHEMA
from mandi.session import path_exists, write_marker

# Exchange CSV: header line, comma separated, quotes doubled inside quoted
# fields, NULL as an empty field, text written exactly (no trimming).
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "lineSep": "\n",
}

COMMIT_MARKER = "_COMMITTED"

ROWS_PER_RANGE = 250_000  # in a table sorted by known row counts
NO_DAY = 2**31 - 1  # stands for a missing date, after all others


def write_orders_csv(orders: DataFrame, path: str) -> None:
    """Write the 18 order columns as headed CSV sorted by Order_Date (NULL dates last).

    The global sort range-partitions the rows by date and then by a hash of the
    row, so part files hold consecutive date ranges, one busy day spreads over
    several of them, and all are written in parallel; no index column is added.
    """
    (orders.select(*ORDER_COLUMNS)
     .orderBy(F.col("Order_Date").asc_nulls_last(), F.xxhash64(*ORDER_COLUMNS))
     .write.mode("overwrite").options(**CSV_OPTIONS).csv(path))


def read_orders_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read exchange-format CSV with the explicit order schema; malformed input fails the read."""
    options = {k: v for k, v in CSV_OPTIONS.items() if k != "emptyValue"}
    # The reader turns both an empty field and a quoted empty field into the
    # null text, so the quoted one is read as a marker first and turned back
    # into an empty string here; an empty field stays NULL. The marker is new
    # for each read, so no stored text can equal it.
    empty = uuid.uuid4().hex
    raw = (spark.read.schema(ORDER_SCHEMA).options(**options).option("emptyValue", empty)
           .option("mode", "FAILFAST").option("multiLine", "true").csv(path))
    return raw.select(*[
        F.when(F.col(f.name) == empty, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in ORDER_SCHEMA.fields])


def sorted_in_ranges(df: DataFrame, column: str) -> DataFrame:
    """``df`` sorted by ``column``, NULL last, with consecutive values in each partition.

    A hash of the row takes part in the ranges, so one frequent value spreads
    over several tasks. It is no sort key, as a sort computes such an
    expression anew in every comparison.
    """
    key = F.col(column).asc_nulls_last()
    return df.repartitionByRange(key, F.xxhash64(*df.columns)).sortWithinPartitions(key)


def sorted_by_date(df: DataFrame, date: str, key: str, counts: DataFrame) -> DataFrame:
    """:func:`sorted_in_ranges` for a date column, from known row counts.

    To find ranges, Spark computes all of ``df`` once more. Here they follow
    from ``counts``, a table of each ``date`` and the number of ``rows`` that
    have it, or about as many. A hash of the column ``key`` spreads the rows
    of one date over that date's share of the ranges.
    """
    day = F.coalesce(F.unix_date(date), F.lit(NO_DAY))
    total = counts.agg(F.sum("rows")).first()[0] or 1
    ranges = min(-(-total // ROWS_PER_RANGE), int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    before = F.sum("rows").over(Window.orderBy("_day")) - F.col("rows")
    days = counts.withColumn("_day", day).select("_day", before.alias("_before"), F.col("rows").alias("_rows"))
    place = F.col("_before") + F.pmod(F.xxhash64(key), F.col("_rows"))
    return (df.withColumn("_day", day).join(F.broadcast(days), "_day", "left")
            .select(*df.columns, F.call_function("div", place * ranges, F.lit(total)).cast("int").alias("_range"))
            .repartitionById(ranges, "_range").drop("_range").sortWithinPartitions(F.col(date).asc_nulls_last()))


def write_table(df: DataFrame, path: str, sort_by: str | None = None) -> None:
    """Write ``df`` as Parquet at ``path`` and mark it committed.

    With ``sort_by`` the rows are range-partitioned and sorted by that column
    (see :func:`sorted_in_ranges`), so row-group statistics let later scans
    skip by it.
    """
    out = sorted_in_ranges(df, sort_by) if sort_by else df
    out.write.mode("overwrite").parquet(path)
    write_marker(df.sparkSession, f"{path.rstrip('/')}/{COMMIT_MARKER}", uuid.uuid4().hex)


def is_committed(spark: SparkSession, path: str) -> bool:
    """Whether a table written by :func:`write_table` finished."""
    return path_exists(spark, f"{path.rstrip('/')}/{COMMIT_MARKER}")
