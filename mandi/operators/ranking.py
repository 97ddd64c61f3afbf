"""Exact global tiles (``NTILE``) without a single-partition window.

There are two ways. :func:`ascending_tile` finds only the keys at which tiles
begin, so scoring is a comparison with a few constants and no ranked copy of
the rows is written. :func:`global_ntile` gives every row its position, in any
sort order.

A window ``ntile(n) OVER (ORDER BY ...)`` with no partition makes Spark move
every row into one task. Here the rows are range-partitioned on the full sort
key instead, sorted within each range, numbered locally, and the local numbers
are shifted by the row counts of all earlier ranges. Every row then knows its
global position ``i`` among ``N`` rows and its tile follows arithmetically,
with the standard rule: ``N`` rows cut into ``n`` runs whose sizes differ by
at most one, larger runs first.

The range boundaries come from sampling, so the ranged rows are checkpointed
to the shared folder before they are counted: counts and positions are then
read from the same materialised ranges and cannot disagree after a retry.
The sort key must be a total order (end it with a unique column); only then
is the result independent of partitioning.
"""

from __future__ import annotations

from bisect import bisect_right

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mandi.session import materialize

SKELETON = 4096  # about so many keys of known position are looked at, whatever the number of rows
_PART = "_rng_part"
_LOCAL = "_rng_local"


def global_positions(df: DataFrame, order: list[Column], partitions: int | None = None,
                     position: str = "_pos", total: str = "_total") -> DataFrame:
    """Add each row's 0-based position under ``order`` and the row count ``total``."""
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n_parts, *order)
        .sortWithinPartitions(*order)
        .withColumn(_PART, F.spark_partition_id())
        # monotonically_increasing_id is (partition index << 33) + row number
        # within the partition; rows are already in sort order here.
        .withColumn(
            _LOCAL,
            F.monotonically_increasing_id() - F.col(_PART).cast("long") * F.lit(1 << 33),
        )
    )
    ranged = materialize(ranged)
    # One row per range: at most ``n_parts`` rows, a bound we chose ourselves.
    sizes = ranged.groupBy(_PART).agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        _PART,
        (F.sum("_n").over(Window.orderBy(_PART)) - F.col("_n")).alias("_start"),
        F.sum("_n").over(Window.partitionBy()).alias(total),
    )
    return (
        ranged.join(F.broadcast(offsets), _PART)
        .withColumn(position, F.col("_start") + F.col(_LOCAL))
        .drop(_PART, _LOCAL, "_start")
    )


def _literal(df: DataFrame, keys: list[str], values: tuple) -> Column:
    """A constant key; keys compare column by column, NULL first."""
    return F.struct(*[F.lit(v).cast(df.schema[k].dataType).alias(k) for k, v in zip(keys, values, strict=True)])


def tile_starts(df: DataFrame, keys: list[str], tiles: int) -> list[tuple]:
    """The keys at which tiles 2, 3, ... begin when the rows are sorted ascending by ``keys``, NULL first.

    The keys must be unique together and ``df`` materialised. One range-wise
    sort counts the rows of each range and reports keys at regular distances,
    so their positions among all rows are known. The exact key then lies
    between two of them, among one :data:`SKELETON`-th of the rows. Tiles left
    empty by a small table have no key.
    """
    total = df.count()
    size, larger = divmod(total, tiles)
    starts = [t * size + min(t, larger) for t in range(1, tiles)]
    step = total // SKELETON + 1
    order = [F.col(k).asc_nulls_first() for k in keys]
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    local = F.monotonically_increasing_id() - F.col(_PART).cast("long") * F.lit(1 << 33)
    ranges = (df.select(*keys).repartitionByRange(parts, *order).sortWithinPartitions(*order)
              .withColumn(_PART, F.spark_partition_id()).withColumn(_LOCAL, local)
              .groupBy(_PART).agg(F.count("*").alias("n"), F.collect_list(
                  F.when(F.col(_LOCAL) % step == 0, F.struct(_LOCAL, *keys))).alias("some")).orderBy(_PART).collect())
    places, known, before = [], [], 0
    for part in ranges:
        for place, *key in sorted(part["some"], key=lambda row: row[0]):
            places.append(before + place)
            known.append(tuple(key))
        before += part["n"]
    found: dict[int, tuple] = {}
    gap = F.lit(None).cast("bigint")
    wanted = F.lit(False)
    key = F.struct(*keys)
    for start in {s for s in starts if s < total}:
        at = bisect_right(places, start) - 1
        if places[at] == start:
            found[start] = known[at]
            continue
        inside = key >= _literal(df, keys, known[at])
        if at + 1 < len(known):
            inside &= key < _literal(df, keys, known[at + 1])
        gap = F.when(inside, F.lit(places[at])).otherwise(gap)
        wanted |= (F.col("_gap") == places[at]) & (F.col("_nth") == start - places[at] + 1)
    if len(found) < len({s for s in starts if s < total}):
        nth = F.row_number().over(Window.partitionBy("_gap").orderBy(*order))
        between = df.select(*keys).withColumn("_gap", gap).where("_gap is not null").withColumn("_nth", nth)
        found |= {row["_gap"] + row["_nth"] - 1: tuple(row)[:len(keys)] for row in between.where(wanted).collect()}
    return [found[s] for s in starts if s < total]


def ascending_tile(df: DataFrame, keys: list[str], tiles: int) -> Column:
    """``ntile(tiles) OVER (ORDER BY keys)``, NULL first, as a column of ``df``; see :func:`tile_starts`."""
    tile = F.lit(1)
    for start in tile_starts(df, keys, tiles):
        tile = tile + (F.struct(*keys) >= _literal(df, keys, start)).cast("int")
    return tile


def tile_of(position: Column, total: Column, n: int) -> Column:
    """Tile 1..n of a 0-based position among ``total`` rows (larger runs first)."""
    q = F.call_function("div", total, F.lit(n).cast("long"))
    r = total % F.lit(n)
    big = r * (q + 1)
    first = F.call_function("div", position, q + 1) + 1
    rest = r + F.call_function("div", position - big, F.nullif(q, F.lit(0))) + 1
    return F.when(position < big, first).otherwise(rest).cast("int")


def global_ntile(df: DataFrame, order: list[Column], n: int, out: str,
                 partitions: int | None = None) -> DataFrame:
    """Add column ``out`` = ``ntile(n) OVER (ORDER BY order)``, computed in parallel."""
    positioned = global_positions(df, order, partitions, "_pos", "_total")
    return positioned.withColumn(out, tile_of(F.col("_pos"), F.col("_total"), n)).drop(
        "_pos", "_total")


def window_ntile(df: DataFrame, order: list[Column], n: int, out: str) -> DataFrame:
    """The same tiles with Spark's built-in window, which runs in one task.

    Kept as the check for :func:`global_ntile` on small inputs.
    """
    return df.withColumn(out, F.ntile(n).over(Window.orderBy(*order)))
