"""Jobs that land tables: CSV ingest with quarantine, the current-orders table, CSV export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mandi.operators.cleaning import clean_orders
from mandi.operators.history import customer_order_history
from mandi.operators.quality import latest_order_versions, validate_orders
from mandi.session import list_dirs, materialize
from mandi.sources import csv_lines
from mandi.sources.files import is_committed, read_orders_csv, sorted_by_date, write_orders_csv, write_table

GOOD_ROWS = "orders"
QUARANTINE = "quarantine"


def ingest_csv_lines(lines: DataFrame, column_map: DataFrame, out_dir: str) -> dict[str, str]:
    """Parse CSV export lines once, writing good rows (sorted by Order_Date) and quarantined lines.

    The parsed lines are checkpointed so the two outputs come from one parse.
    Returns the two table paths.
    """
    parsed = materialize(csv_lines.parse_lines(lines, csv_lines.file_layouts(lines, column_map)))
    good = parsed.where("_keep").drop("_keep", "reason", "line")
    bad = parsed.where("reason IS NOT NULL").select("file_name", "line_no", "line", "reason")
    paths = {GOOD_ROWS: f"{out_dir}/{GOOD_ROWS}", QUARANTINE: f"{out_dir}/{QUARANTINE}"}
    write_table(good, paths[GOOD_ROWS], sort_by="Order_Date")
    write_table(bad, paths[QUARANTINE])
    return paths


def validate_csv_rows(sources: dict[str, DataFrame], column_map: DataFrame, city_tiers: DataFrame,
                      out_dir: str) -> dict[str, str]:
    """Check the good rows of several sets of CSV files against the order table's rules.

    ``sources`` maps a name to the lines of one set of files; equal file names
    in two sets are two files. Writes one row per good line and rule it breaks
    (``source, file_name, line_no, broken_rule``) and a summary with the number
    of such lines per file and rule. Returns the two table paths.
    """
    found = None
    for source, lines in sources.items():
        rows = materialize(csv_lines.load_orders_csv(lines, column_map))  # parsed once, and a plan of its own
        broken = validate_orders(rows, city_tiers, keys=("file_name", "line_no")).withColumn("source", F.lit(source))
        found = broken if found is None else found.unionByName(broken)
    paths = {name: f"{out_dir}/{name}" for name in ("broken_rules", "summary")}
    write_table(found.select("source", "file_name", "line_no", "broken_rule"), paths["broken_rules"])
    written = found.sparkSession.read.parquet(paths["broken_rules"])
    write_table(written.groupBy("source", "file_name", "broken_rule").agg(F.count("*").alias("lines")), paths["summary"])
    return paths


def _version_name(n: int) -> str:
    return f"version={n:08d}"


def current_version(spark: SparkSession, table_dir: str) -> str | None:
    """Path of the newest committed version of a versioned table, or None."""
    versions = sorted(d for d in list_dirs(spark, table_dir) if d.startswith("version="))
    for name in reversed(versions):
        path = f"{table_dir}/{name}"
        if is_committed(spark, path):
            return path
    return None


def upsert_current_orders(spark: SparkSession, table_dir: str, records: DataFrame) -> str:
    """Merge landed ``records`` into the current-orders table at ``table_dir``.

    The newest committed version and the new records are merged by
    :func:`latest_order_versions` into a new version folder, committed last.
    A stop part-way leaves an uncommitted folder that readers ignore and the
    next run overwrites; since the merge is idempotent, replaying records that
    were already applied changes nothing.
    """
    current = current_version(spark, table_dir)
    merged = records
    next_n = 0
    if current is not None:
        merged = spark.read.parquet(current).unionByName(records)
        next_n = int(current.rsplit("=", 1)[1]) + 1
    path = f"{table_dir}/{_version_name(next_n)}"
    write_table(latest_order_versions(merged), path)
    return path


def write_clean_orders(records: DataFrame, city_tiers: DataFrame, path: str) -> DataFrame:
    """Write the cleaned order table, sorted by Order_Date, and return it as written.

    One scan of two columns first lists the city texts and counts the records
    of each date. Both are small, and with them the orders are cleaned only once.
    """
    values = materialize(records.groupingSets([["City"], ["Order_Date"]], "City", "Order_Date").agg(
        F.grouping("City").alias("by_date"), F.count("*").alias("rows")))
    cleaned = clean_orders(records, city_tiers, cities=values.where("by_date = 0"))
    write_table(sorted_by_date(cleaned, "Order_Date", "Order_ID", values.where("by_date = 1")), path)
    return records.sparkSession.read.parquet(path)


def write_customer_history(records: DataFrame, path: str) -> DataFrame:
    """Write every order with its place in its customer's history, sorted by customer; return it as written.

    Files hold consecutive customers, so reading one customer skips all other
    files and row groups by their statistics. A bulk buyer's orders spread
    over several files.
    """
    write_table(customer_order_history(records), path, sort_by="Customer_ID")
    return records.sparkSession.read.parquet(path)


def export_orders_csv(orders: DataFrame, out_dir: str) -> DataFrame:
    """Write the exchange CSV and return it read back with the order schema."""
    write_orders_csv(orders, out_dir)
    return read_orders_csv(orders.sparkSession, out_dir)


EXPORT_ORDERS_CSV_SQL = """
SELECT Order_ID, Order_Date, Customer_ID, City, State, City_Tier, Category, Sub_Category, Quantity,
       Unit_Price, Discount_Percent, Sales_Amount, Profit, Customer_Segment, Payment_Mode,
       Delivery_Days, Rating, Returned
FROM shop_orders
"""
