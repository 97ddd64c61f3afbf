"""Structured Streaming jobs over landing order records and CSV export lines.

Each job reads a stream (any streaming DataFrame with the landed-record or
CSV-line schema; :func:`landing_stream` reads files arriving in a folder),
keeps its result in a versioned table, and resumes from its checkpoint.

- Aggregates (monthly revenue, category margin, KPIs) are streaming
  aggregations without a watermark, so a record of any age still counts. Their
  state has one row per group (months, categories, or one), so it stays small
  however many records arrive. Every micro-batch writes the complete result
  as a new table version named by its batch id; a batch replayed after a stop
  rewrites the same version.
- Every dashboard request's KPIs follow the stream: the state is the
  per-request job's day cells, and each micro-batch answers all requests.
- The current-orders table takes each micro-batch as a delta and is compacted
  once the deltas have grown as large as its base; readers merge the base with newer deltas through
  :func:`latest_order_versions`, which is idempotent, so replayed or late
  older records change nothing and a batch costs in proportion to its size.
- The CSV ingest keeps each file's header layout and the lines that arrived
  before their header in versioned side tables, and appends the good and
  quarantined lines of each batch under the batch id.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mandi.functions.dates import month_key
from mandi.functions.exact import exact_mean, exact_ratio, money
from mandi.operators import requests as requests_ops
from mandi.operators.quality import latest_order_versions
from mandi.plans.tables import current_version
from mandi.schema import CSV_LINES_SCHEMA, LANDED_SCHEMA, ORDER_COLUMNS
from mandi.session import delete_path, folder_bytes, list_dirs, new_output_dir
from mandi.sources import csv_lines
from mandi.sources.files import is_committed, write_table


def landing_stream(spark: SparkSession, landing_dir: str, schema=LANDED_SCHEMA,
                   files_per_batch: int = 1) -> DataFrame:
    """Parquet files arriving in ``landing_dir``, oldest first, ``files_per_batch`` per micro-batch."""
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", files_per_batch)
            .option("latestFirst", "false")
            .parquet(landing_dir))


def _version_path(table_dir: str, batch_id: int) -> str:
    return f"{table_dir.rstrip('/')}/version={batch_id:08d}"


class Versions:
    """Writes table versions and removes those of this run that newer ones replace.

    The newest ``keep`` stay, so a reader that has just picked one can finish.
    Versions that an earlier run left are never touched.
    """

    def __init__(self, table_dir: str, keep: int = 3) -> None:
        self.table_dir, self.keep = table_dir, keep
        self.written: list[str] = []

    def write(self, rows: DataFrame, batch_id: int) -> None:
        path = _version_path(self.table_dir, batch_id)
        write_table(rows, path)
        self.written.append(path)
        while len(self.written) > self.keep:
            delete_path(rows.sparkSession, self.written.pop(0))


def read_current(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The newest committed version of a table kept by these jobs, or None."""
    path = current_version(spark, table_dir)
    return None if path is None else spark.read.parquet(path)


def _run(query_writer, checkpoint_dir: str, available_now: bool = True, wait: bool = True):
    writer = query_writer.option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now and wait:
        query.awaitTermination()
    return query


STATE_PARTITIONS = 8


def _run_small_state(query_writer, spark: SparkSession, checkpoint_dir: str, available_now: bool = True):
    """Run a stream whose state has few rows in ``STATE_PARTITIONS`` partitions, or fewer if the session has fewer.

    Each batch opens and commits every partition of the state, so with the
    session's number, which suits whole-table shuffles, nearly all of a batch's
    time would go to empty ones. A query takes its settings when it starts, and
    one that resumes keeps the number in its checkpoint.
    """
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, str(min(int(before), STATE_PARTITIONS)))
    try:
        query = _run(query_writer, checkpoint_dir, available_now, wait=False)
    finally:
        spark.conf.set(name, before)
    if available_now:
        query.awaitTermination()
    return query


def run_aggregate(stream: DataFrame, keys: list[Column], measures: list[Column],
                  finish: Callable[[DataFrame], DataFrame], table_dir: str,
                  checkpoint_dir: str, available_now: bool = True):
    """Keep ``finish(aggregate)`` current in ``table_dir`` as records stream in."""
    grouped = stream.groupBy(*keys) if keys else stream.groupBy()
    aggregated = grouped.agg(*measures)
    versions = Versions(table_dir)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        versions.write(finish(batch), batch_id)

    return _run_small_state(aggregated.writeStream.outputMode("complete").foreachBatch(write_batch),
                            stream.sparkSession, checkpoint_dir, available_now)


def stream_monthly_revenue(stream: DataFrame, table_dir: str, checkpoint_dir: str, **kw):
    """Revenue and record count per order month ('yyyy-MM'; NULL month for undated records)."""
    return run_aggregate(
        stream,
        [month_key(F.col("Order_Date")).alias("month")],
        [F.sum("Sales_Amount").alias("rev"), F.count(F.lit(1)).alias("orders")],
        lambda b: b.select("month", money(F.col("rev")).alias("revenue"), "orders"),
        table_dir, checkpoint_dir, **kw)


def stream_category_margin(stream: DataFrame, table_dir: str, checkpoint_dir: str, **kw):
    """Orders, revenue, profit and margin per Category as stored (NULL is one group)."""
    return run_aggregate(
        stream,
        [F.col("Category")],
        [F.count(F.lit(1)).alias("orders"), F.sum("Sales_Amount").alias("rev"),
         F.sum("Profit").alias("pr")],
        lambda b: b.select("Category", "orders", money(F.col("rev")).alias("revenue"),
                           money(F.col("pr")).alias("profit"),
                           exact_ratio(F.col("pr"), F.col("rev"), 2, 2, 2, 100).alias("margin_pct")),
        table_dir, checkpoint_dir, **kw)


def stream_kpi_summary(stream: DataFrame, table_dir: str, checkpoint_dir: str, **kw):
    """The five headline KPIs over all records so far; no row before the first record."""
    def finish(b: DataFrame) -> DataFrame:
        return b.where(F.col("n") > 0).select(
            money(F.col("rev")).alias("total_revenue"),
            money(F.col("pr")).alias("total_profit"),
            F.coalesce(exact_ratio(F.col("pr"), F.col("rev"), 2, 2, 2, 100),
                       F.lit(0).cast("decimal(38,2)")).alias("margin_pct"),
            exact_mean(F.col("rev"), F.col("n_sales"), 2, 2).alias("avg_order_value"),
            exact_mean(F.col("ret"), F.col("n_ret"), 2, 0, 100).alias("return_rate_pct"))

    return run_aggregate(
        stream, [],
        [F.count(F.lit(1)).alias("n"), F.sum("Sales_Amount").alias("rev"),
         F.sum("Profit").alias("pr"), F.count("Sales_Amount").alias("n_sales"),
         F.sum("Returned").alias("ret"), F.count("Returned").alias("n_ret")],
        finish, table_dir, checkpoint_dir, **kw)


def stream_request_kpis(stream: DataFrame, requests: DataFrame, table_dir: str,
                        checkpoint_dir: str, available_now: bool = True):
    """Keep every recorded dashboard request's slice size and KPIs current as records arrive.

    The streaming state is the per-request job's base cells: additive KPI
    measures per (order day, Category, City_Tier, Customer_Segment), a number
    bounded by the calendar and the value domains. Each micro-batch answers
    all requests from the complete cells with the prefix-sum lookups of
    :mod:`mandi.operators.requests` and writes them as a new table version.
    The cells are saved first and read by the session that started the stream:
    a stateful stream's own session plans without adaptive execution.
    """
    spark = stream.sparkSession
    cells = requests_ops.base_cells(stream, [], requests_ops.kpi_measures())
    versions = Versions(table_dir)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        saved = new_output_dir(spark, "request-cells")
        batch.write.parquet(saved)
        versions.write(requests_ops.kpis_from_cells(spark.read.parquet(saved), requests), batch_id)
        delete_path(spark, saved)

    return _run_small_state(cells.writeStream.outputMode("complete").foreachBatch(write_batch),
                            spark, checkpoint_dir, available_now)


BASE = "base"
DELTA = "delta"
COMPACT_EVERY = 16


def stream_current_orders(stream: DataFrame, table_dir: str, checkpoint_dir: str,
                          compact_every: int = COMPACT_EVERY, available_now: bool = True):
    """Upsert landing records into the current-orders table by Order_ID as they stream in.

    Each micro-batch appends only its own records as a delta named by its
    batch id, so a batch costs in proportion to its size, not to the table.
    Every ``compact_every`` batches, if the deltas since the newest base take
    at least as many bytes as that base, both are merged by
    :func:`latest_order_versions` into a new base. So a growing table is
    rewritten each time it has doubled, not every few batches. Readers use :func:`read_current_orders`, which applies the
    deltas newer than the base; since the merge is idempotent, a replayed
    batch or a late older record changes nothing. After each merge, the
    folders of this run that the base before it already covers are removed.
    """
    spark = stream.sparkSession
    root = table_dir.rstrip("/")
    current: list[str] = []  # written since the last merge
    covered: list[str] = []  # held by the last merge's base, maybe still being read

    def outgrown(batch_id: int) -> bool:
        base, deltas = _current_folders(spark, root, batch_id)
        return base is None or sum(folder_bytes(spark, d) for d in deltas) >= folder_bytes(spark, base)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        delta = f"{root}/{DELTA}/batch={batch_id:08d}"
        if not is_committed(spark, delta):
            write_table(batch, delta)
            current.append(delta)
        if (batch_id + 1) % compact_every == 0 and outgrown(batch_id):
            base = f"{root}/{BASE}/version={batch_id:08d}"
            if not is_committed(spark, base):
                write_table(read_current_orders(spark, root, up_to=batch_id), base)
                for path in covered:
                    delete_path(spark, path)
                covered[:], current[:] = current, [base]

    return _run(stream.writeStream.foreachBatch(merge_batch), checkpoint_dir, available_now)


def _current_folders(spark: SparkSession, root: str, up_to: int | None) -> tuple[str | None, list[str]]:
    """The newest committed base of a current-orders table, if any, and the deltas written after it."""
    def committed(kind: str, prefix: str) -> list[tuple[int, str]]:
        out = []
        for name in list_dirs(spark, f"{root}/{kind}"):
            if not name.startswith(prefix):
                continue
            n = int(name.split("=", 1)[1])
            path = f"{root}/{kind}/{name}"
            if (up_to is None or n <= up_to) and is_committed(spark, path):
                out.append((n, path))
        return sorted(out)

    bases = committed(BASE, "version=")
    base_id, base_path = bases[-1] if bases else (-1, None)
    return base_path, [p for n, p in committed(DELTA, "batch=") if n > base_id]


def read_current_orders(spark: SparkSession, table_dir: str,
                        up_to: int | None = None) -> DataFrame | None:
    """The current-orders table: the newest base merged with the deltas written after it.

    With ``up_to`` only batches with ids up to and including it count.
    """
    base, deltas = _current_folders(spark, table_dir.rstrip("/"), up_to)
    paths = ([base] if base else []) + deltas
    if not paths:
        return None
    current = spark.read.schema(LANDED_SCHEMA).parquet(*paths)
    return latest_order_versions(current) if deltas else current


def _committed_before(spark: SparkSession, table_dir: str, batch_id: int) -> str | None:
    """Newest committed version of ``table_dir`` older than ``batch_id``."""
    names = sorted(d for d in list_dirs(spark, table_dir) if d.startswith("version="))
    for name in reversed(names):
        if int(name.split("=", 1)[1]) >= batch_id:
            continue
        path = f"{table_dir.rstrip('/')}/{name}"
        if is_committed(spark, path):
            return path
    return None


GOOD_ROWS = "orders"
QUARANTINE = "quarantine"
LAYOUTS = "layouts"
PENDING = "pending"


def stream_csv_ingest(lines: DataFrame, column_map: DataFrame, out_dir: str,
                      checkpoint_dir: str, available_now: bool = True):
    """Parse CSV lines as they arrive; hold lines whose file header has not arrived yet.

    Per micro-batch: the layouts of header lines in the batch are appended to
    the layout table (a file's header arrives once, so it only grows), which is
    merged every ``COMPACT_EVERY`` batches, so a late batch opens no more
    folders than an early one; the
    batch's lines plus the held lines are split into those whose file has a
    layout (parsed, then appended as good rows or quarantined) and those still
    waiting (the new held set, usually small). Outputs of batch ``b`` are
    written under ``batch=b`` and the held set as version ``b``, so a replayed
    batch rewrites exactly what it wrote before, and no batch rewrites what
    earlier batches appended. Both outputs come from one parse, which is saved
    first: a saved plan runs in as many tasks as its rows need, a cached one in
    all shuffle partitions, however few its rows.
    """
    spark = lines.sparkSession
    root = out_dir.rstrip("/")
    pending = Versions(f"{root}/{PENDING}")

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        done = f"{root}/{QUARANTINE}/batch={batch_id:08d}"
        if is_committed(spark, done):
            return
        pending_prev = _committed_before(spark, f"{root}/{PENDING}", batch_id)
        layouts = _add_layouts(csv_lines.file_layouts(batch, column_map), f"{root}/{LAYOUTS}", batch_id)
        waiting = batch.select("file_name", "line_no", "line")
        if pending_prev is not None:
            waiting = waiting.unionByName(spark.read.schema(waiting.schema).parquet(pending_prev))
        known = layouts.select("file_name")
        ready = waiting.join(known, "file_name", "left_semi")
        held = waiting.join(known, "file_name", "left_anti")
        pending.write(held, batch_id)
        saved = new_output_dir(spark, "parsed-lines")
        try:
            lines_parsed = csv_lines.parse_lines(ready, layouts)
            lines_parsed.write.parquet(saved)
            parsed = spark.read.schema(lines_parsed.schema).parquet(saved)
            write_table(parsed.where("_keep").select(*ORDER_COLUMNS, "file_name", "line_no"),
                        f"{root}/{GOOD_ROWS}/batch={batch_id:08d}")
            write_table(parsed.where("reason IS NOT NULL")
                        .select("file_name", "line_no", "line", "reason"), done)
        finally:
            delete_path(spark, saved)

    return _run(lines.writeStream.foreachBatch(ingest_batch), checkpoint_dir, available_now)


def _add_layouts(new: DataFrame, table_dir: str, batch_id: int) -> DataFrame:
    """Append the file layouts found in a batch to the layout table; return those of all files so far.

    Every ``COMPACT_EVERY`` batches they are also written together as a
    version, and later batches read that and the folders after it. A replayed
    batch starts from an older version than its own, so it writes the same rows.
    """
    spark = new.sparkSession
    write_table(new, f"{table_dir}/batch={batch_id:08d}")
    merged = _committed_before(spark, table_dir, batch_id)
    after = -1 if merged is None else int(merged.rsplit("=", 1)[1])
    paths = ([merged] if merged else []) + _batch_paths(spark, table_dir, batch_id, after)
    layouts = spark.read.schema(new.schema).parquet(*paths)
    if (batch_id + 1) % COMPACT_EVERY == 0:
        write_table(layouts, _version_path(table_dir, batch_id))
    return layouts


def _batch_paths(spark: SparkSession, table_dir: str, up_to: int | None = None, after: int = -1) -> list[str]:
    """Committed ``batch=`` folders of an appended output, later than batch ``after`` and up to batch ``up_to``."""
    names = sorted(d for d in list_dirs(spark, table_dir) if d.startswith("batch="))
    return [f"{table_dir.rstrip('/')}/{n}" for n in names
            if int(n.split("=", 1)[1]) > after and (up_to is None or int(n.split("=", 1)[1]) <= up_to)
            and is_committed(spark, f"{table_dir.rstrip('/')}/{n}")]


def read_batches(spark: SparkSession, table_dir: str, schema) -> DataFrame:
    """Union of the committed ``batch=`` folders of an appended output."""
    paths = _batch_paths(spark, table_dir)
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


__all__ = [
    "CSV_LINES_SCHEMA",
    "landing_stream",
    "read_batches",
    "read_current",
    "read_current_orders",
    "stream_category_margin",
    "stream_csv_ingest",
    "stream_current_orders",
    "stream_kpi_summary",
    "stream_request_kpis",
    "stream_monthly_revenue",
]
