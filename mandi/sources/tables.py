"""Reading order tables: named Parquet tables in a folder, any Spark source, and conforming."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mandi.schema import LANDING_FIELDS, ORDER_FIELDS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_shop_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed order table: the 18 order columns plus ingested_at and source_file."""
    return read_table(spark, tables_dir, "shop_orders")


def read_orders(spark: SparkSession, source: str, format: str = "parquet",
                **options: str) -> DataFrame:
    """Read an order table from any Spark source (Parquet, ORC, JSON, JDBC, ...) or a table name.

    ``format="table"`` reads a catalog table named ``source``; otherwise
    ``source`` is a path (or a JDBC table when ``format="jdbc"`` and the
    options carry the URL). An Order_Date stored as ISO text becomes a date.
    """
    if format == "table":
        orders = spark.table(source)
    else:
        reader = spark.read.format(format).options(**options)
        orders = reader.load() if format == "jdbc" else reader.load(source)
    if dict(orders.dtypes).get("Order_Date") == "string":
        orders = orders.withColumn("Order_Date", F.to_date("Order_Date", "yyyy-MM-dd"))
    return orders


def conform(df: DataFrame, mapping: dict[str, str] | None = None, failed: str = "null") -> DataFrame:
    """Rename and cast a foreign order table to the 18 order columns, in order.

    A column is matched to an order column by ``mapping`` (its name → order
    column name) or by equal names ignoring case. Matched columns are cast to
    the order type; order columns with no match are added as NULL. Columns
    that match nothing are dropped. Landing columns (``ingested_at``,
    ``source_file``) are kept when present.

    ``failed`` says what happens to a value that doesn't convert. With
    ``null`` it becomes NULL. With ``report`` it does too, and a last column
    ``failed_columns`` lists the order columns whose value was lost in that
    row. With ``refuse`` reading the row raises an error.
    """
    if failed not in ("null", "report", "refuse"):
        raise ValueError(f"failed must be null, report or refuse, not {failed!r}")
    wanted = {name.lower(): (name, dtype) for name, dtype in ORDER_FIELDS + LANDING_FIELDS}
    lookup = {k.lower(): v for k, v in (mapping or {}).items()}
    source_of: dict[str, str] = {}
    for column in df.columns:
        target = lookup.get(column.lower(), column)
        if target.lower() in wanted:
            source_of.setdefault(wanted[target.lower()][0], column)
    out, lost = [], []
    for name, dtype in ORDER_FIELDS + LANDING_FIELDS:
        if name in source_of:
            stored = F.col(f"`{source_of[name]}`")
            value = stored.try_cast(dtype)
            missed = stored.isNotNull() & value.isNull()
            lost.append(F.when(missed, F.lit(name)))
            if failed == "refuse":
                value = F.when(missed, F.raise_error(F.concat(F.lit(f"{name} does not convert: "), stored.cast("string")))).otherwise(value)
            out.append(value.cast(dtype).alias(name))
        elif (name, dtype) in ORDER_FIELDS:
            out.append(F.lit(None).cast(dtype).alias(name))
    if failed == "report":
        out.append((F.array_compact(F.array(*lost)) if lost else F.array().cast("array<string>")).alias("failed_columns"))
    return df.select(*out)
