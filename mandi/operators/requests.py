"""Answer every recorded dashboard filter request at once.

A filter request selects an inclusive order-date range and three value lists
(categories, city tiers, customer segments). Evaluating each request against
the order table would cost requests × rows; joining requests to orders on
their lists would still pair every request with every order of its range.
Instead the work is split into two bounded sides that meet in one equi-join:

1. **Cells.** One scan of the orders builds additive measures per
   (order day, Category, City_Tier, Customer_Segment, view keys). Partial
   aggregation shrinks each task's rows before the shuffle, so a hot city or
   customer costs nothing extra. The cell count depends on the value domains
   and the calendar, not on the number of orders.
2. **Prefix sums.** The cells are rolled up over every subset of the three
   filter columns (a rolled-up column stands for "no list given") and summed
   cumulatively along the days of each key. Any date range is then two
   lookups: the running total at its last day minus the running total before
   its first day. Running totals are built only at the distinct days that
   lookups ask for, so their number per key is bounded both by the calendar
   span and by the requests. Orders without a date sit on one extra day after
   the last order day, reached only by requests without a date rule.
3. **Requests.** Each request expands into its chosen value combinations (a
   missing list is one wildcard), and each combination into two signed day
   lookups. The lookups join the running totals on (key id, day): one match
   per lookup and view-key value, never a pairing of requests with orders. AQE
   turns this join into a broadcast when the totals are small at run time and
   splits hot lookup keys otherwise.

The request rules: a date rule applies only when both ends are given (a
reversed range keeps nothing, NULL dates fail); a NULL list imposes nothing;
otherwise a value must be non-NULL and equal one element exactly, so an empty
list keeps nothing and repeated elements change nothing.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mandi.functions.exact import exact_mean, exact_ratio, money, sql_mean, sql_ratio
from mandi.operators.views import margin_extremes_of
from mandi.session import materialize

FILTER_COLUMNS = ("Category", "City_Tier", "Customer_Segment")
REQUEST_LISTS = ("categories", "tiers", "segments")
EPOCH = "1970-01-01"
TOP_CITIES = 10
MAX_DELIVERY_DAYS = 10


def _day_index(d: Column) -> Column:
    return F.datediff(d, F.lit(EPOCH).cast("date"))


def _all_flag(c: str) -> str:
    return f"_all_{c}"


Measure = tuple[Column, int]


def count_rows() -> Measure:
    """Measure: number of rows."""
    return F.lit(1), 0


def count_present(column: str) -> Measure:
    """Measure: number of rows where ``column`` is not NULL."""
    return F.col(column).isNotNull().cast("int"), 0


def total(value: Column | str, scale: int = 0) -> Measure:
    """Measure: sum of an exact number with ``scale`` fraction digits."""
    return (F.col(value) if isinstance(value, str) else value), scale


def _whole_units(value: Column, scale: int) -> Column:
    """An exact number as a count of its smallest units (long arithmetic stays in codegen)."""
    return (value * F.lit(10**scale)).cast("bigint") if scale else value.cast("bigint")


def _from_units(units: Column, scale: int) -> Column:
    if not scale:
        return units.cast("bigint")
    return (units.cast("decimal(38,0)") * F.lit(Decimal(1).scaleb(-scale))).cast(
        f"decimal(38,{scale})")


def base_cells(orders: DataFrame, view_keys: Sequence[tuple[str, Column]],
               measures: dict[str, Measure], where: Column | None = None) -> DataFrame:
    """Additive ``measures`` per (day, filter columns, view keys): the one scan of the orders.

    Measures are summed as whole units in 64-bit integers (money in paise),
    so the scan's partial aggregation and the running sums avoid wide-decimal
    arithmetic; they are turned back into decimals only on the final rows.
    ``_day`` is the order date as days since 1970-01-01 (NULL for a missing
    date). The same grouping works on a stream, where it is the state.
    """
    rows = orders if where is None else orders.where(where)
    keys = [_day_index(F.col("Order_Date")).alias("_day")]
    keys += [F.col(c) for c in FILTER_COLUMNS]
    keys += [expr.alias(name) for name, expr in view_keys]
    return rows.groupBy(*keys).agg(
        *[F.sum(_whole_units(v, sc)).alias(n) for n, (v, sc) in measures.items()])


def rollup_cells(base: DataFrame, view_keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Base cells rolled up over every subset of the three filter columns.

    ``_all_<column>`` is true on the rows where that filter column has been
    rolled up (summed over all its values, NULL included); it stands for a
    request that gives no list for that column.
    """
    fixed = ["_day", *view_keys]
    sets = []
    for k in range(len(FILTER_COLUMNS), -1, -1):
        for kept in combinations(FILTER_COLUMNS, k):
            sets.append(fixed + list(kept))
    return base.groupingSets(sets, *fixed, *FILTER_COLUMNS).agg(
        *[F.sum(n).alias(n) for n in measures],
        *[(F.grouping(c) == 1).alias(_all_flag(c)) for c in FILTER_COLUMNS],
    )


def order_cells(orders: DataFrame, view_keys: Sequence[tuple[str, Column]],
                measures: dict[str, Measure], where: Column | None = None) -> DataFrame:
    """Rolled-up cells of ``orders``: :func:`base_cells`, then :func:`rollup_cells`."""
    return rollup_cells(base_cells(orders, view_keys, measures, where),
                        [n for n, _ in view_keys], list(measures))


def key_dictionary(cells: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """The distinct rolled-up keys of ``cells`` with a compact numeric id ``_key``.

    The dictionary has one row per key (bounded by the value domains, not the
    order count) and is checkpointed, so its ids stay fixed for every use.
    """
    return materialize(
        cells.select(*key_cols).distinct().withColumn("_key", F.monotonically_increasing_id()))


def _null_safe_join(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> DataFrame:
    cond = [left[c].eqNullSafe(right[c]) for c in cols]
    return left.join(right, cond, "inner").drop(*[right[c] for c in cols])


def prefix_sums(cells: DataFrame, keys: DataFrame, key_cols: Sequence[str],
                measures: Sequence[str], bounds: tuple[int, int],
                days: Column | None = None) -> DataFrame:
    """Running totals of ``measures`` at the lookup days of every key id.

    ``days`` is an array of the days that lookups ask for (a scalar
    subquery); without it every day from the first to the last order day is
    used. Either way the extra day after the last one carries orders without
    a date. Cell rows and one seed row per key are hash-partitioned by key id
    once; each seed row then expands into its lookup days inside its own
    task, and the running-sum window reuses that partitioning. A key's window
    holds its cells and its lookup days, both bounded by the calendar span,
    and sorts only on numbers.
    """
    lo, hi = bounds
    null_day = hi + 1
    wanted = F.sequence(F.lit(lo), F.lit(null_day)) if days is None else days
    parts = int(cells.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = _null_safe_join(cells, keys, key_cols).select(
        "_key", F.array(F.coalesce(F.col("_day"), F.lit(null_day))).alias("_days"),
        F.lit(False).alias("_grid"), *measures)
    seeds = keys.select("_key", wanted.alias("_days"), F.lit(True).alias("_grid"),
                        *[F.lit(None).cast("bigint").alias(m) for m in measures])
    rows = keyed.unionByName(seeds).repartition(parts, "_key")
    expanded = rows.select("_key", F.explode("_days").alias("_day"), "_grid", *measures)
    # A range frame takes every cell of the same day, so each lookup row
    # carries the total of all cells up to and including its day.
    running = Window.partitionBy("_key").orderBy("_day").rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    return expanded.select(
        "_key", "_day", "_grid",
        *[F.coalesce(F.sum(m).over(running), F.lit(0)).alias(f"_cum_{m}") for m in measures],
    ).where(F.col("_grid")).drop("_grid")


def request_combinations(requests: DataFrame) -> DataFrame:
    """One row per request and chosen value combination, with its date rule.

    A NULL list becomes one wildcard (``_all_<column>`` true, value NULL);
    otherwise the list's distinct non-NULL elements are exploded, so an empty
    list yields no combination at all.
    """
    cols = [F.col("request_id"), F.col("date_from"), F.col("date_to")]
    for lst, c in zip(REQUEST_LISTS, FILTER_COLUMNS):
        chosen = F.array_distinct(F.filter(F.col(lst), lambda x: x.isNotNull()))
        cols.append(F.col(lst).isNull().alias(_all_flag(c)))
        cols.append(F.when(F.col(lst).isNull(), F.array(F.lit(None).cast("string")))
                    .otherwise(chosen).alias(lst))
    out = requests.select(*cols)
    for lst, c in zip(REQUEST_LISTS, FILTER_COLUMNS):
        out = out.withColumn(c, F.explode(lst)).drop(lst)
    return out


def _range_days(bounds: tuple[int, int]) -> tuple[Column, Column]:
    """First and last grid day a request covers (last < first when it keeps no date)."""
    lo, hi = bounds
    has_rule = F.col("date_from").isNotNull() & F.col("date_to").isNotNull()
    first = F.when(has_rule, F.greatest(_day_index(F.col("date_from")), F.lit(lo))) \
        .otherwise(F.lit(lo))
    # Without a date rule the range also takes the extra day of undated orders.
    last = F.when(has_rule, F.least(_day_index(F.col("date_to")), F.lit(hi))) \
        .otherwise(F.lit(hi + 1))
    return first, last


def _lookup(combos: DataFrame, cells: DataFrame, keys: DataFrame, key_cols: Sequence[str],
            bounds: tuple[int, int], view_keys: Sequence[str], measures: Sequence[str],
            group: Sequence[str]) -> DataFrame:
    """Sum ``measures`` over each combination's day range [_first, _last], per ``group`` keys.

    Each combination finds its key ids (one per view-key value) in the small
    key dictionary and becomes two signed lookups per key id. The running
    totals are built only at the distinct days those lookups ask for (at
    most the calendar span, far fewer when there are few requests) and meet
    the lookups in an equi-join on (key id, day).
    """
    filter_cols = [_all_flag(c) for c in FILTER_COLUMNS] + list(FILTER_COLUMNS)
    ranged = combos.where(F.col("_last") >= F.col("_first")).select(
        *group, *filter_cols, "_first", "_last")
    with_keys = _null_safe_join(ranged, keys, filter_cols)
    points = with_keys.select(
        *group, *view_keys, "_key",
        F.explode(F.array(
            F.struct(F.col("_last").alias("_day"), F.lit(1).alias("_sign")),
            F.struct((F.col("_first") - 1).alias("_day"), F.lit(-1).alias("_sign")),
        )).alias("_pt"),
    ).select(*group, *view_keys, "_key", "_pt._day", "_pt._sign")
    # Lookup days are clamped to the grid, so this set is bounded by the calendar.
    days = ranged.select(F.explode(F.array(F.col("_last"), F.col("_first") - 1)).alias("d")) \
        .agg(F.sort_array(F.collect_set("d"))).scalar()
    sums = prefix_sums(cells, keys, key_cols, measures, bounds, days)
    joined = points.join(sums, ["_key", "_day"], "inner")
    return joined.groupBy(*group, *view_keys).agg(
        *[F.sum(F.col("_sign") * F.col(f"_cum_{m}")).alias(m) for m in measures])


class Prepared:
    """Materialised rolled-up cells and their key dictionary, with the day bounds."""

    def __init__(self, base: DataFrame, view_keys: Sequence[str], measures: Sequence[str]):
        self.view_keys = list(view_keys)
        self.measures = list(measures)
        self.cells = materialize(rollup_cells(base, self.view_keys, self.measures))
        b = self.cells.where(F.col("_day").isNotNull()).agg(F.min("_day"), F.max("_day")).first()
        # With no dated order only requests without a date rule match, on the extra day.
        self.bounds = (0, -1) if b is None or b[0] is None else (int(b[0]), int(b[1]))
        self.key_cols = [_all_flag(c) for c in FILTER_COLUMNS] + list(FILTER_COLUMNS) \
            + self.view_keys
        self.keys = key_dictionary(self.cells, self.key_cols)

    def table_total(self, measure: str) -> Column:
        """Scalar subquery: ``measure`` summed over every order (the fully rolled-up cells)."""
        every = F.col(_all_flag(FILTER_COLUMNS[0]))
        for c in FILTER_COLUMNS[1:]:
            every = every & F.col(_all_flag(c))
        return self.cells.where(every).agg(F.coalesce(F.sum(measure), F.lit(0))).scalar()

    def answer(self, requests: DataFrame, by_month: bool = False) -> DataFrame:
        """Raw unit sums per request (and month) and view-key value, zero-count rows dropped."""
        combos = request_combinations(requests)
        first, last = _range_days(self.bounds)
        combos = combos.withColumn("_first", first).withColumn("_last", last)
        group = ["request_id"]
        if by_month:
            hi = self.bounds[1]
            last_dated = F.least(F.col("_last"), F.lit(hi))
            # Only months with orders: one stray date must not add the months up to it.
            month = F.trunc(F.date_add(F.lit(EPOCH).cast("date"), F.col("_day")), "month")
            present = self.cells.where(F.col("_day").isNotNull()).agg(F.collect_set(month)).scalar()
            combos = (
                combos.withColumn("_months", present).withColumn("_month", F.explode("_months"))
                .withColumn("_first", F.greatest(F.col("_first"), _day_index(F.col("_month"))))
                .withColumn("_last", F.least(last_dated, _day_index(F.last_day(F.col("_month")))))
                .withColumn("Month", F.date_format("_month", "yyyy-MM"))
            )
            group = ["request_id", "Month"]
        result = _lookup(combos, self.cells, self.keys, self.key_cols, self.bounds,
                         self.view_keys, self.measures, group)
        return result.where(F.col("n") > 0)


def _decimals(df: DataFrame, keep: Sequence[str], measures: dict[str, Measure]) -> DataFrame:
    return df.select(*keep, *[_from_units(F.col(n), sc).alias(n)
                              for n, (_, sc) in measures.items()])


def per_request(orders: DataFrame, requests: DataFrame, view_keys: Sequence[tuple[str, Column]],
                measures: dict[str, Measure], where: Column | None = None,
                by_month: bool = False) -> DataFrame:
    """Sum ``measures`` over each request's slice, per request and view-key values.

    Returns one row per request and view-key value with a nonzero ``n`` (the
    slice's row count must be one of the measures). With ``by_month`` the
    results are also split by calendar month of Order_Date (``Month``,
    'yyyy-MM'; undated orders are left out).
    """
    names = [n for n, _ in view_keys]
    prepared = Prepared(base_cells(orders, view_keys, measures, where), names, list(measures))
    group = ["request_id", "Month"] if by_month else ["request_id"]
    return _decimals(prepared.answer(requests, by_month), [*group, *names], measures)


def kpi_measures() -> dict[str, Measure]:
    """The measures behind the five KPIs."""
    return {
        "n": count_rows(),
        "rev": total("Sales_Amount", 2),
        "pr": total("Profit", 2),
        "n_sales": count_present("Sales_Amount"),
        "ret": total("Returned"),
        "n_ret": count_present("Returned"),
    }


def kpis_from_cells(base: DataFrame, requests: DataFrame) -> DataFrame:
    """Slice size, table size and the five KPIs of every request, from base KPI cells.

    ``base`` holds :func:`kpi_measures` per (day, filter columns), as
    :func:`base_cells` makes them from orders or a streaming aggregation keeps
    them. The table size comes from the cells too, not from another scan.
    """
    measures = kpi_measures()
    prepared = Prepared(base, [], list(measures))
    sliced = _decimals(prepared.answer(requests), ["request_id"], measures)
    table_rows = prepared.table_total("n")
    joined = requests.select("request_id").join(sliced, "request_id", "left")
    matched = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    zero = F.lit(0).cast("decimal(38,2)")
    return joined.select(
        "request_id",
        matched.alias("matched_orders"),
        table_rows.cast("bigint").alias("total_orders"),
        (matched == 0).alias("is_empty"),
        F.coalesce(money(F.col("rev")), zero).alias("total_revenue"),
        F.coalesce(money(F.col("pr")), zero).alias("total_profit"),
        F.coalesce(exact_ratio(F.col("pr"), F.col("rev"), 2, 2, 2, 100), zero).alias("margin_pct"),
        exact_mean(F.col("rev"), F.col("n_sales"), 2, 2).alias("avg_order_value"),
        exact_mean(F.col("ret"), F.col("n_ret"), 2, 0, 100).alias("return_rate_pct"),
    )


def filtered_kpis_per_request(orders: DataFrame, requests: DataFrame) -> DataFrame:
    """Slice size, table size and the five KPIs of every request's slice."""
    return kpis_from_cells(base_cells(orders, [], kpi_measures()), requests)


def filtered_monthly_revenue_per_request(orders: DataFrame, requests: DataFrame) -> DataFrame:
    """Revenue per request and calendar month of its slice."""
    measures = {"n": count_rows(), "rev": total("Sales_Amount", 2)}
    out = per_request(orders, requests, [], measures, by_month=True)
    return out.select("request_id", "Month", money(F.col("rev")).alias("Sales_Amount"))


def filtered_tier_revenue_per_request(orders: DataFrame, requests: DataFrame) -> DataFrame:
    """Revenue per request and city tier present in its slice."""
    measures = {"n": count_rows(), "rev": total("Sales_Amount", 2)}
    out = per_request(orders, requests, [("_v_tier", F.col("City_Tier"))], measures,
                      where=F.col("City_Tier").isNotNull())
    return out.select("request_id", F.col("_v_tier").alias("City_Tier"),
                      money(F.col("rev")).alias("Sales_Amount"))


def _category_margin_rows(orders: DataFrame, requests: DataFrame) -> DataFrame:
    measures = {"n": count_rows(), "rev": total("Sales_Amount", 2), "pr": total("Profit", 2)}
    out = per_request(orders, requests, [("_v_cat", F.col("Category"))], measures,
                      where=F.col("Category").isNotNull())
    return out.select(
        "request_id", F.col("_v_cat").alias("Category"),
        money(F.col("rev")).alias("Revenue"), money(F.col("pr")).alias("Profit"),
        exact_ratio(F.col("pr"), F.col("rev"), 2, 2, 2, 100).alias("Margin_Pct"))


def filtered_category_margin_per_request(orders: DataFrame, requests: DataFrame) -> DataFrame:
    """Revenue, profit and margin per request and category."""
    return _category_margin_rows(orders, requests)


def filtered_margin_extremes_per_request(orders: DataFrame, requests: DataFrame) -> DataFrame:
    """Best and worst margin category of every request with a category margin."""
    return margin_extremes_of(_category_margin_rows(orders, requests), ["request_id"])


def filtered_delivery_rating_per_request(orders: DataFrame, requests: DataFrame,
                                         max_days: int = MAX_DELIVERY_DAYS) -> DataFrame:
    """Mean rating per request and delivery time up to ``max_days``."""
    measures = {"n": count_rows(), "rt": total("Rating", 1), "n_rt": count_present("Rating")}
    out = per_request(orders, requests, [("_v_dd", F.col("Delivery_Days"))], measures,
                      where=F.col("Delivery_Days") <= max_days)
    return out.select("request_id", F.col("_v_dd").cast("int").alias("Delivery_Days"),
                      exact_mean(F.col("rt"), F.col("n_rt"), 4, 1).alias("Rating"))


def filtered_top_cities_per_request(orders: DataFrame, requests: DataFrame,
                                    k: int = TOP_CITIES) -> DataFrame:
    """The ``k`` highest-revenue cities of each request's slice.

    The ranking window is partitioned by request and holds one row per city
    of that request's slice.
    """
    measures = {"n": count_rows(), "rev": total("Sales_Amount", 2)}
    out = per_request(orders, requests, [("_v_city", F.col("City"))], measures,
                      where=F.col("City").isNotNull())
    rank = F.row_number().over(
        Window.partitionBy("request_id").orderBy(F.col("rev").desc(), F.col("_v_city")))
    return (
        out.withColumn("_rank", rank).where(F.col("_rank") <= k)
        .select("request_id", F.col("_v_city").alias("City"),
                money(F.col("rev")).alias("Sales_Amount"))
    )


def filtered_segment_mix_per_request(orders: DataFrame, requests: DataFrame) -> DataFrame:
    """Revenue, mean order value and orders per request and customer segment."""
    measures = {"n": count_rows(), "rev": total("Sales_Amount", 2),
                "n_sales": count_present("Sales_Amount")}
    out = per_request(orders, requests, [("_v_seg", F.col("Customer_Segment"))], measures,
                      where=F.col("Customer_Segment").isNotNull())
    return out.select(
        "request_id", F.col("_v_seg").alias("Customer_Segment"),
        money(F.col("rev")).alias("Revenue"),
        exact_mean(F.col("rev"), F.col("n_sales"), 2, 2).alias("AOV"),
        F.col("n").cast("bigint").alias("Orders"))


def filtered_returns_per_request(orders: DataFrame, requests: DataFrame) -> DataFrame:
    """Orders, returns, return rate and returned revenue per request and category."""
    measures = {
        "n": count_rows(),
        "ret": total("Returned"),
        "lost": total(F.when(F.col("Returned") == 1, F.col("Sales_Amount")), 2),
    }
    out = per_request(orders, requests, [("_v_cat", F.col("Category"))], measures,
                      where=F.col("Category").isNotNull())
    returned = F.coalesce(F.col("ret"), F.lit(0)).cast("bigint")
    return out.select(
        "request_id", F.col("_v_cat").alias("Category"),
        F.col("n").cast("bigint").alias("Orders"),
        returned.alias("Returned"),
        exact_ratio(returned, F.col("n"), 2, 0, 0, 100).alias("Return_Rate_Pct"),
        F.coalesce(money(F.col("lost")), F.lit(0).cast("decimal(38,2)")).alias("Revenue_Lost"))


# DuckDB statements of the same results, evaluated request by request; used by tests.

_SLICE_SQL = """
WITH s AS (
  SELECT r.request_id, o.* FROM dashboard_filters r JOIN shop_orders o ON
    (r.date_from IS NULL OR r.date_to IS NULL
     OR (o.Order_Date IS NOT NULL AND o.Order_Date BETWEEN r.date_from AND r.date_to))
    AND (r.categories IS NULL OR (o.Category IS NOT NULL AND list_contains(r.categories, o.Category)))
    AND (r.tiers IS NULL OR (o.City_Tier IS NOT NULL AND list_contains(r.tiers, o.City_Tier)))
    AND (r.segments IS NULL
         OR (o.Customer_Segment IS NOT NULL AND list_contains(r.segments, o.Customer_Segment))))
"""


def _sql(body: str) -> str:
    return _SLICE_SQL + body


FILTERED_KPIS_PER_REQUEST_SQL = _sql(f"""
SELECT r.request_id, count(s.Order_ID)::BIGINT AS matched_orders,
       (SELECT count(*) FROM shop_orders)::BIGINT AS total_orders,
       count(s.Order_ID) = 0 AS is_empty,
       coalesce(sum(s.Sales_Amount), 0)::DECIMAL(38,2) AS total_revenue,
       coalesce(sum(s.Profit), 0)::DECIMAL(38,2) AS total_profit,
       coalesce({sql_ratio('sum(s.Profit)', 'sum(s.Sales_Amount)', 2, 2, 2, 100)}, 0) AS margin_pct,
       {sql_mean('sum(s.Sales_Amount)', 'count(s.Sales_Amount)', 2, 2)} AS avg_order_value,
       {sql_mean('sum(s.Returned)', 'count(s.Returned)', 2, 0, 100)} AS return_rate_pct
FROM dashboard_filters r LEFT JOIN s ON s.request_id = r.request_id GROUP BY r.request_id
""")

FILTERED_MONTHLY_REVENUE_PER_REQUEST_SQL = _sql("""
SELECT request_id, strftime(Order_Date, '%Y-%m') AS Month,
       sum(Sales_Amount)::DECIMAL(38,2) AS Sales_Amount
FROM s WHERE Order_Date IS NOT NULL GROUP BY 1, 2
""")

FILTERED_TIER_REVENUE_PER_REQUEST_SQL = _sql("""
SELECT request_id, City_Tier, sum(Sales_Amount)::DECIMAL(38,2) AS Sales_Amount
FROM s WHERE City_Tier IS NOT NULL GROUP BY 1, 2
""")

_CATEGORY_MARGIN_BODY = f"""
SELECT request_id, Category, sum(Sales_Amount)::DECIMAL(38,2) AS Revenue,
       sum(Profit)::DECIMAL(38,2) AS Profit,
       {sql_ratio('sum(Profit)', 'sum(Sales_Amount)', 2, 2, 2, 100)} AS Margin_Pct
FROM s WHERE Category IS NOT NULL GROUP BY 1, 2
"""

FILTERED_CATEGORY_MARGIN_PER_REQUEST_SQL = _sql(_CATEGORY_MARGIN_BODY)

FILTERED_MARGIN_EXTREMES_PER_REQUEST_SQL = _sql(f"""
, m AS ({_CATEGORY_MARGIN_BODY}), k AS (SELECT * FROM m WHERE Margin_Pct IS NOT NULL)
SELECT request_id,
       arg_min(Category, (-Margin_Pct, Category)) AS top_category, max(Margin_Pct) AS top_margin_pct,
       arg_min(Category, (Margin_Pct, Category)) AS low_category, min(Margin_Pct) AS low_margin_pct
FROM k GROUP BY request_id
""")

FILTERED_DELIVERY_RATING_PER_REQUEST_SQL = _sql(f"""
SELECT request_id, Delivery_Days, {sql_mean('sum(Rating)', 'count(Rating)', 4, 1)} AS Rating
FROM s WHERE Delivery_Days <= 10 GROUP BY 1, 2
""")

FILTERED_SEGMENT_MIX_PER_REQUEST_SQL = _sql(f"""
SELECT request_id, Customer_Segment, sum(Sales_Amount)::DECIMAL(38,2) AS Revenue,
       {sql_mean('sum(Sales_Amount)', 'count(Sales_Amount)', 2, 2)} AS AOV,
       count(*)::BIGINT AS Orders
FROM s WHERE Customer_Segment IS NOT NULL GROUP BY 1, 2
""")

FILTERED_RETURNS_PER_REQUEST_SQL = _sql(f"""
SELECT request_id, Category, count(*)::BIGINT AS Orders,
       coalesce(sum(Returned), 0)::BIGINT AS Returned,
       {sql_ratio('coalesce(sum(Returned), 0)', 'count(*)', 2, 0, 0, 100)} AS Return_Rate_Pct,
       coalesce(sum(CASE WHEN Returned = 1 THEN Sales_Amount ELSE 0 END), 0)::DECIMAL(38,2)
         AS Revenue_Lost
FROM s WHERE Category IS NOT NULL GROUP BY 1, 2
""")

# Ties on the tenth place are open, so the statement keeps every city tied with it;
# tests check that the chosen cities are among these with the same amounts.
FILTERED_TOP_CITIES_PER_REQUEST_SQL = _sql("""
, c AS (SELECT request_id, City, sum(Sales_Amount)::DECIMAL(38,2) AS Sales_Amount
        FROM s WHERE City IS NOT NULL GROUP BY 1, 2)
SELECT request_id, City, Sales_Amount FROM (
  SELECT *, rank() OVER (PARTITION BY request_id ORDER BY Sales_Amount DESC) AS rk FROM c)
WHERE rk <= 10
""")
