"""From raw CSV exports to every report in one run that can be stopped and started again.

The steps depend on each other: lines are parsed, good rows become an order
table, their broken rules are listed, all reports run over them, and each file
gets an account. Every step writes one table below the output folder and marks
it finished last. A run into the same folder takes finished steps as they are
and does the others, so a stop at any point changes no output.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mandi.functions.exact import money
from mandi.operators.quality import validate_orders
from mandi.plans import reports
from mandi.schema import ORDER_COLUMNS
from mandi.session import list_dirs
from mandi.sources import csv_lines
from mandi.sources.files import is_committed, write_table

LINES, ORDERS, REJECTED, BROKEN_RULES, REPORTS, FILES = "lines", "orders", "rejected_lines", "broken_rules", "reports", "files"
LINE_KEY = ("source", "file_name", "line_no")


def finished_steps(spark: SparkSession, out_dir: str) -> list[str]:
    """Names of the tables that a run into ``out_dir`` has finished, reports as ``reports/<name>``."""
    names = list_dirs(spark, out_dir) + [f"{REPORTS}/{name}" for name in list_dirs(spark, f"{out_dir}/{REPORTS}")]
    return sorted(name for name in names if is_committed(spark, f"{out_dir}/{name}"))


def parsed_lines(sources: dict[str, DataFrame], column_map: DataFrame) -> DataFrame:
    """All lines of several sets of files, parsed; equal file names in two sets are two files."""
    parsed = [csv_lines.parse_lines(lines, csv_lines.file_layouts(lines, column_map)).withColumn("source", F.lit(source))
              for source, lines in sources.items()]
    return reduce(DataFrame.unionByName, parsed)


def file_accounts(lines: DataFrame, broken_rules: DataFrame) -> DataFrame:
    """One row per file: whether its header resolves, what became of its lines, and their orders and revenue.

    ``lines`` is a table of :func:`parsed_lines` and ``broken_rules`` has a row
    per good line and rule. Blank lines are not counted as rejected.
    """
    good = F.col("_keep")
    resolves = F.coalesce(F.col("reason") != csv_lines.REASON_HEADER, F.lit(True))
    rejected = F.col("reason").isNotNull() & (csv_lines.clean_line(F.col("line")) != "")
    files = lines.groupBy("source", "file_name").agg(
        F.min(resolves).alias("usable"), F.count_if(good).alias("good_lines"), F.count_if(rejected).alias("rejected_lines"),
        F.count_distinct(F.when(good, F.col("Order_ID"))).alias("orders"),
        money(F.coalesce(F.sum(F.when(good, F.col("Sales_Amount"))), F.lit(0))).alias("revenue"))
    flagged = broken_rules.select(*LINE_KEY).distinct().groupBy("source", "file_name").agg(F.count("*").alias("flagged_lines"))
    return files.join(flagged, ["source", "file_name"], "left").select(
        "source", "file_name", "usable", "good_lines", "rejected_lines",
        F.coalesce("flagged_lines", F.lit(0)).cast("bigint").alias("flagged_lines"), "orders", "revenue")


def onboard_csv_exports(sources: dict[str, DataFrame], column_map: DataFrame, city_tiers: DataFrame, out_dir: str) -> DataFrame:
    """Ingest CSV files, check their rows, run all 18 reports over them, and account for each file.

    ``sources`` maps a name to the lines of one set of files. Writes below
    ``out_dir``: ``orders`` (good rows, sorted by Order_Date, repeated and
    rule-breaking ones included), ``rejected_lines`` with their reasons,
    ``broken_rules``, ``reports/<name>``, ``report_status`` and ``files``,
    which is returned. A report that fails is noted in ``report_status``, does
    not stop the others, and is tried again by the next run into ``out_dir``.
    """
    spark = column_map.sparkSession

    def step(name: str, build: Callable[[], DataFrame], sort_by: str | None = None) -> DataFrame:
        path = f"{out_dir}/{name}"
        if not is_committed(spark, path):
            write_table(build(), path, sort_by)
        return spark.read.parquet(path)

    lines = step(LINES, lambda: parsed_lines(sources, column_map))
    orders = step(ORDERS, lambda: lines.where("_keep").select(*ORDER_COLUMNS, *LINE_KEY), sort_by="Order_Date")
    step(REJECTED, lambda: lines.where("reason is not null").select(*LINE_KEY, "line", "reason"))
    broken = step(BROKEN_RULES, lambda: validate_orders(orders, city_tiers, keys=LINE_KEY))
    status = reports.write_sales_reports(orders, f"{out_dir}/{REPORTS}").unionByName(
        reports.write_customer_reports(orders, f"{out_dir}/{REPORTS}"))
    write_table(status, f"{out_dir}/report_status")
    return step(FILES, lambda: file_accounts(lines, broken))
