"""Customer analytics over kept orders (Returned = 0).

Cohort retention, RFM scoring and segments, month-over-month growth, churn and
spend concentration. The as-of date is the latest order date of the whole
table, returns included, never today's date. Per-customer aggregation runs
with map-side partial aggregation, so a bulk-buying account holding a large
share of rows is reduced inside each task before the shuffle. Quintiles are
exact global tiles (:mod:`mandi.operators.ranking`), not a one-task window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mandi.functions.dates import month_index, month_key, month_key_from_index
from mandi.functions.exact import exact_ratio, money, sql_ratio
from mandi.functions.measures import kept_orders
from mandi.operators.quality import with_several_records
from mandi.operators.ranking import ascending_tile, global_ntile
from mandi.session import materialize

CHURN_DAYS = 90
RFM_MEASURES = ("recency_days", "frequency", "monetary")

# RFM segment labels, in rule priority order.
SEGMENT_LABELS = [
    "Champions",
    "Loyal Customers",
    "New Customers",
    "At Risk (High Value)",
    "Churned / Lost",
    "Needs Attention",
]


def as_of_date(df: DataFrame) -> Column:
    """The latest Order_Date of all rows, returns included, as a scalar subquery."""
    return df.agg(F.max("Order_Date")).scalar()


def _as_of(df: DataFrame, as_of) -> Column:
    if as_of is None:
        return as_of_date(df)
    return as_of if isinstance(as_of, Column) else F.lit(as_of).cast("date")


def segment_label(r: Column, f: Column, m: Column) -> Column:
    """First matching RFM rule wins."""
    return (
        F.when((r >= 4) & (f >= 4) & (m >= 4), F.lit(SEGMENT_LABELS[0]))
        .when((r >= 4) & (f >= 3), F.lit(SEGMENT_LABELS[1]))
        .when(r >= 4, F.lit(SEGMENT_LABELS[2]))
        .when((r <= 2) & (f >= 4) & (m >= 4), F.lit(SEGMENT_LABELS[3]))
        .when((r <= 2) & (f <= 2), F.lit(SEGMENT_LABELS[4]))
        .otherwise(F.lit(SEGMENT_LABELS[5]))
    )


SEGMENT_LABEL_SQL = """CASE
  WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 4 THEN 'Champions'
  WHEN r_score >= 4 AND f_score >= 3 THEN 'Loyal Customers'
  WHEN r_score >= 4 THEN 'New Customers'
  WHEN r_score <= 2 AND f_score >= 4 AND m_score >= 4 THEN 'At Risk (High Value)'
  WHEN r_score <= 2 AND f_score <= 2 THEN 'Churned / Lost'
  ELSE 'Needs Attention' END"""


def rfm_measures(df: DataFrame, as_of=None, days: int | None = None) -> DataFrame:
    """Per customer with a kept row: recency_days, frequency (distinct orders), monetary.

    With ``days`` the same measures follow once more, named ``earlier_*``, over
    the rows of at least ``days`` days before the as-of date and as of their
    own latest date. They are NULL for customers without such a row. Both sets
    come from the same grouping by customer. Only orders that may have several
    records are grouped by order first, so that each counts once.
    """
    as_of_col = _as_of(df, as_of)
    kept = kept_orders(df)
    if days is None:
        grouped = kept.groupBy("Customer_ID").agg(
            F.max("Order_Date").alias("last_date"),
            F.countDistinct("Order_ID").alias("frequency"),
            F.sum("Sales_Amount").alias("spend"))
        return grouped.select("Customer_ID", *_rfm_values(as_of_col))
    early = F.datediff(as_of_col, F.col("Order_Date")) >= days
    records = with_several_records(kept.select("Customer_ID", "Order_ID", "Order_Date", "Sales_Amount")).select(
        "Customer_ID", "Order_ID", "_several",
        F.col("Order_Date").alias("last_date"),
        F.col("Sales_Amount").alias("spend"),
        F.when(early, F.col("Order_Date")).alias("earlier_last_date"),
        F.when(early, F.col("Sales_Amount")).alias("earlier_spend"))
    several = records.where("_several = 1").groupBy("Customer_ID", "Order_ID").agg(
        *[F.max(name).alias(name) for name in ("last_date", "earlier_last_date")],
        *[F.sum(name).alias(name) for name in ("spend", "earlier_spend")])
    orders = records.where("_several = 0").drop("_several").unionByName(several)
    grouped = orders.groupBy("Customer_ID").agg(
        F.max("last_date").alias("last_date"),
        F.count("Order_ID").alias("frequency"),
        F.sum("spend").alias("spend"),
        F.max("earlier_last_date").alias("earlier_last_date"),
        F.count(F.when(F.col("earlier_last_date").isNotNull(), F.col("Order_ID"))).alias("earlier_frequency"),
        F.sum("earlier_spend").alias("earlier_spend"))
    scored_before = F.col("earlier_last_date").isNotNull()
    return grouped.select("Customer_ID", *_rfm_values(as_of_col), *[
        F.when(scored_before, value).alias(f"earlier_{name}")
        for name, value in zip(RFM_MEASURES, _rfm_values(as_of_date(df.where(early)), "earlier_"), strict=True)])


def _rfm_values(as_of: Column, prefix: str = "") -> list[Column]:
    """The three measures from a customer's last date, frequency and spend."""
    return [F.datediff(as_of, F.col(f"{prefix}last_date")).cast("int").alias("recency_days"),
            F.col(f"{prefix}frequency").cast("bigint").alias("frequency"),
            money(F.col(f"{prefix}spend")).alias("monetary")]


def _rfm_finish(scored: DataFrame, *others: str) -> DataFrame:
    return scored.select(
        "Customer_ID",
        "recency_days",
        "frequency",
        "monetary",
        "r_score",
        "f_score",
        "m_score",
        (F.col("r_score") + F.col("f_score") + F.col("m_score")).cast("int").alias("rfm_total"),
        segment_label(F.col("r_score"), F.col("f_score"), F.col("m_score")).alias("segment"),
        *others,
    )


def _quintile_scores(base: DataFrame, prefix: str = "") -> dict[str, Column]:
    recency, frequency, monetary = (prefix + name for name in RFM_MEASURES)
    return {
        f"{prefix}r_score": F.lit(6) - ascending_tile(base, [recency, frequency, monetary, "Customer_ID"], 5),
        f"{prefix}f_score": ascending_tile(base, [frequency, monetary, "Customer_ID"], 5),
        f"{prefix}m_score": ascending_tile(base, [monetary, "Customer_ID"], 5)}


def rfm_scores(df: DataFrame, as_of=None, days: int | None = None) -> DataFrame:
    """:func:`rfm_segments` in no particular order.

    With ``days`` a last column ``previous_segment`` holds the segment by the
    earlier measures of :func:`rfm_measures`, NULL for customers without them.
    """
    base = materialize(rfm_measures(df, as_of, days))
    scored = base.withColumns(_quintile_scores(base))
    if days is None:
        return _rfm_finish(scored)
    scored_before = F.col("earlier_frequency").isNotNull()
    scored = scored.withColumns(_quintile_scores(base.where(scored_before), "earlier_"))
    previous = segment_label(F.col("earlier_r_score"), F.col("earlier_f_score"), F.col("earlier_m_score"))
    return _rfm_finish(scored.withColumn("previous_segment", F.when(scored_before, previous)), "previous_segment")


def rfm_segments(df: DataFrame, as_of=None) -> DataFrame:
    """Recency, frequency and monetary quintile scores, their total and a named segment.

    Ties inside a measure are broken by the following measures and finally by
    Customer_ID, so every customer has one position under each ordering.
    Materialises the per-customer table (eager); the quintiles are found from
    its key ranges, without a ranked copy.
    """
    return rfm_scores(df, as_of).orderBy(F.col("rfm_total").desc(), F.col("Customer_ID"))


_RFM_BASE_SQL = """
WITH latest AS (SELECT max(Order_Date) AS d FROM shop_orders),
c AS (SELECT Customer_ID, max(Order_Date) AS last_date, count(DISTINCT Order_ID) AS frequency,
             sum(Sales_Amount) AS monetary
      FROM shop_orders WHERE Returned = 0 AND Customer_ID IS NOT NULL GROUP BY Customer_ID),
s AS (SELECT Customer_ID, CAST(date_diff('day', last_date, (SELECT d FROM latest)) AS INTEGER)
               AS recency_days,
             frequency::BIGINT AS frequency, monetary::DECIMAL(38,2) AS monetary FROM c),
t AS (SELECT *,
        CAST(6 - ntile(5) OVER (ORDER BY recency_days NULLS FIRST, frequency, monetary,
                                Customer_ID) AS INTEGER) AS r_score,
        CAST(ntile(5) OVER (ORDER BY frequency, monetary, Customer_ID) AS INTEGER) AS f_score,
        CAST(ntile(5) OVER (ORDER BY monetary, Customer_ID) AS INTEGER) AS m_score
      FROM s),
rfm AS (SELECT Customer_ID, recency_days, frequency, monetary, r_score, f_score, m_score,
               CAST(r_score + f_score + m_score AS INTEGER) AS rfm_total,
               """ + SEGMENT_LABEL_SQL + """ AS segment FROM t)
"""

RFM_SEGMENTS_SQL = _RFM_BASE_SQL + "SELECT * FROM rfm ORDER BY rfm_total DESC, Customer_ID"


def rfm_segment_moves(df: DataFrame, days: int = CHURN_DAYS) -> DataFrame:
    """How many customers moved from each RFM segment to each other one over the last ``days`` days.

    Customers are scored over all orders, and over those placed at least
    ``days`` days before the latest order date, each time as of that table's
    own latest date. ``previous_segment`` is NULL for customers won since.
    ``pct_of_previous`` is their share of all customers who were in that
    segment before.
    """
    moves = rfm_scores(df, days=days).groupBy("previous_segment", "segment").agg(F.count("*").alias("customers"))
    total = F.sum("customers").over(Window.partitionBy("previous_segment"))
    return moves.withColumn("pct_of_previous", exact_ratio(F.col("customers"), total, 1, 0, 0, 100)).orderBy(
        F.col("previous_segment").asc_nulls_first(), "segment")


_EARLIER_SQL = """(SELECT * FROM shop_orders WHERE Order_Date <= (SELECT max(Order_Date) FROM shop_orders) - 90)"""
RFM_SEGMENT_MOVES_SQL = f"""
WITH m AS (
  SELECT b.segment AS previous_segment, a.segment, count(*)::BIGINT AS customers
  FROM ({_RFM_BASE_SQL} SELECT Customer_ID, segment FROM rfm) a
  LEFT JOIN ({_RFM_BASE_SQL.replace("FROM shop_orders", f"FROM {_EARLIER_SQL} earlier")}
             SELECT Customer_ID, segment FROM rfm) b USING (Customer_ID)
  GROUP BY 1, 2)
SELECT *, {sql_ratio('customers', 'sum(customers) OVER (PARTITION BY previous_segment)', 1, 0, 0, 100)} AS pct_of_previous
FROM m
"""


def churn_by_rfm_segment(df: DataFrame, days: int = CHURN_DAYS, as_of=None,
                         rfm: DataFrame | None = None) -> DataFrame:
    """Churn rate (recency strictly over ``days``) within each RFM segment."""
    scored = rfm if rfm is not None else rfm_segments(df, as_of)
    churned = F.coalesce(F.col("recency_days") > days, F.lit(False))
    return (
        scored.groupBy("segment")
        .agg(F.count(F.lit(1)).alias("total_customers"),
             F.count_if(churned).alias("churned_customers"))
        .select("segment", "total_customers", "churned_customers",
                exact_ratio(F.col("churned_customers"), F.col("total_customers"), 1, 0, 0, 100)
                .alias("churn_rate_pct"))
        .orderBy(F.col("churn_rate_pct").desc(), F.col("segment"))
    )


CHURN_BY_RFM_SEGMENT_SQL = _RFM_BASE_SQL + f"""
SELECT segment, count(*)::BIGINT AS total_customers,
       count(*) FILTER (WHERE recency_days > 90)::BIGINT AS churned_customers,
       {sql_ratio('count(*) FILTER (WHERE recency_days > 90)', 'count(*)', 1, 0, 0, 100)}
         AS churn_rate_pct
FROM rfm GROUP BY segment ORDER BY churn_rate_pct DESC, segment
"""


def cohort_retention(df: DataFrame) -> DataFrame:
    """Monthly acquisition cohorts and the share still buying at each later month offset.

    Each customer's active months are gathered as a set (bounded by the number
    of months, however many rows the customer has; partial aggregation builds
    it map-side), the cohort is the smallest, and offsets are counted without
    any join or distinct count.
    """
    kept = kept_orders(df).where(F.col("Order_Date").isNotNull())
    per_customer = kept.groupBy("Customer_ID").agg(
        F.collect_set(month_index(F.col("Order_Date"))).alias("months"))
    activity = per_customer.select(
        F.array_min("months").alias("cohort"), F.explode("months").alias("m"))
    counts = activity.groupBy("cohort", (F.col("m") - F.col("cohort")).alias("month_number")) \
        .agg(F.count(F.lit(1)).alias("active_customers"))
    size = F.max(F.when(F.col("month_number") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort"))
    return (
        counts.select(
            month_key_from_index(F.col("cohort")).alias("cohort_month"),
            size.alias("cohort_size"),
            F.col("month_number").cast("int").alias("month_number"),
            "active_customers",
        )
        .withColumn("retention_pct",
                    exact_ratio(F.col("active_customers"), F.col("cohort_size"), 1, 0, 0, 100))
        .orderBy("cohort_month", "month_number")
    )


COHORT_RETENTION_SQL = f"""
WITH k AS (SELECT DISTINCT Customer_ID, year(Order_Date) * 12 + month(Order_Date) - 1 AS m
           FROM shop_orders
           WHERE Returned = 0 AND Customer_ID IS NOT NULL AND Order_Date IS NOT NULL),
f AS (SELECT Customer_ID, min(m) AS cohort FROM k GROUP BY Customer_ID),
a AS (SELECT f.cohort, k.m - f.cohort AS month_number, count(*) AS active
      FROM k JOIN f USING (Customer_ID) GROUP BY 1, 2),
s AS (SELECT cohort, active AS size FROM a WHERE month_number = 0)
SELECT strftime(make_date(CAST(a.cohort // 12 AS INTEGER), CAST(a.cohort % 12 + 1 AS INTEGER), 1),
                '%Y-%m') AS cohort_month,
       s.size::BIGINT AS cohort_size, a.month_number::INTEGER AS month_number,
       a.active::BIGINT AS active_customers,
       {sql_ratio('a.active', 's.size', 1, 0, 0, 100)} AS retention_pct
FROM a JOIN s USING (cohort) ORDER BY cohort_month, month_number
"""


def mom_growth(df: DataFrame) -> DataFrame:
    """Kept revenue per month, the previous present month's revenue and the growth percent.

    The lag runs over one row per month after aggregation, so its single
    window partition holds only as many rows as there are months.
    """
    monthly = (
        df.where((F.col("Returned") == 0) & F.col("Order_Date").isNotNull())
        .groupBy(month_key(F.col("Order_Date")).alias("month"))
        .agg(money(F.sum("Sales_Amount")).alias("revenue"))
    )
    prev = F.lag("revenue").over(Window.orderBy("month"))
    return (
        monthly.withColumn("prev_month_revenue", prev)
        .withColumn(
            "mom_growth_pct",
            exact_ratio(F.col("revenue") - F.col("prev_month_revenue"),
                        F.col("prev_month_revenue"), 1, 2, 2, 100),
        )
        .orderBy("month")
    )


MOM_GROWTH_SQL = f"""
WITH m AS (SELECT strftime(Order_Date, '%Y-%m') AS month, sum(Sales_Amount)::DECIMAL(38,2) AS revenue
           FROM shop_orders WHERE Returned = 0 AND Order_Date IS NOT NULL GROUP BY 1),
p AS (SELECT month, revenue, lag(revenue) OVER (ORDER BY month) AS prev_month_revenue FROM m)
SELECT month, revenue, prev_month_revenue,
       {sql_ratio('revenue - prev_month_revenue', 'prev_month_revenue', 1, 2, 2, 100)}
         AS mom_growth_pct
FROM p ORDER BY month
"""


def customer_spend_kept(df: DataFrame) -> DataFrame:
    """Each customer's summed kept Sales_Amount."""
    return kept_orders(df).groupBy("Customer_ID").agg(
        money(F.sum("Sales_Amount")).alias("spend"))


def spend_pareto(df: DataFrame, tiles: int = 5) -> DataFrame:
    """Equal-count spend tiers (1 = top spenders) and each tier's share of kept revenue."""
    spend = materialize(customer_spend_kept(df))
    ranked = global_ntile(spend, [F.col("spend").desc_nulls_last(), F.col("Customer_ID").asc()],
                          tiles, "spend_quintile")
    grouped = ranked.groupBy("spend_quintile").agg(
        F.count(F.lit(1)).alias("num_customers"),
        money(F.sum("spend")).alias("quintile_revenue"))
    total = F.sum("quintile_revenue").over(Window.partitionBy())
    return grouped.select(
        "spend_quintile", "num_customers", "quintile_revenue",
        exact_ratio(F.col("quintile_revenue"), total, 1, 2, 2, 100).alias("pct_of_total_revenue"),
    ).orderBy("spend_quintile")


SPEND_PARETO_SQL = f"""
WITH c AS (SELECT Customer_ID, sum(Sales_Amount) AS spend FROM shop_orders
           WHERE Returned = 0 AND Customer_ID IS NOT NULL GROUP BY Customer_ID),
t AS (SELECT *, ntile(5) OVER (ORDER BY spend DESC NULLS LAST, Customer_ID) AS tile FROM c),
g AS (SELECT tile, count(*) AS n, sum(spend) AS rev FROM t GROUP BY tile)
SELECT tile::INTEGER AS spend_quintile, n::BIGINT AS num_customers,
       rev::DECIMAL(38,2) AS quintile_revenue,
       {sql_ratio('rev', '(SELECT sum(rev) FROM g)', 1, 2, 2, 100)} AS pct_of_total_revenue
FROM g ORDER BY spend_quintile
"""


def churn_by_customer_segment(df: DataFrame, days: int = CHURN_DAYS, as_of=None) -> DataFrame:
    """Churn per recorded segment, counting each (customer, segment) pair once."""
    as_of_col = _as_of(df, as_of)
    pairs = kept_orders(df).groupBy("Customer_ID", "Customer_Segment").agg(
        F.max("Order_Date").alias("last_date"))
    churned = F.coalesce(F.datediff(as_of_col, F.col("last_date")) > days, F.lit(False))
    return (
        pairs.groupBy("Customer_Segment")
        .agg(F.count(F.lit(1)).alias("total_customers"), F.count_if(churned).alias("churned"))
        .select("Customer_Segment", "total_customers", "churned",
                exact_ratio(F.col("churned"), F.col("total_customers"), 1, 0, 0, 100)
                .alias("churn_rate_pct"))
        .orderBy(F.col("churn_rate_pct").desc(), F.col("Customer_Segment").asc_nulls_first())
    )


CHURN_BY_CUSTOMER_SEGMENT_SQL = f"""
WITH latest AS (SELECT max(Order_Date) AS d FROM shop_orders),
p AS (SELECT Customer_ID, Customer_Segment, max(Order_Date) AS last_date FROM shop_orders
      WHERE Returned = 0 AND Customer_ID IS NOT NULL GROUP BY 1, 2),
q AS (SELECT Customer_Segment,
             coalesce(date_diff('day', last_date, (SELECT d FROM latest)) > 90, false) AS ch FROM p)
SELECT Customer_Segment, count(*)::BIGINT AS total_customers,
       count(*) FILTER (WHERE ch)::BIGINT AS churned,
       {sql_ratio('count(*) FILTER (WHERE ch)', 'count(*)', 1, 0, 0, 100)} AS churn_rate_pct
FROM q GROUP BY 1 ORDER BY churn_rate_pct DESC, Customer_Segment NULLS FIRST
"""


# Approximate variants: sketches instead of exact distinct counts and global ranks.

APPROX_RSD = 0.01  # relative standard deviation of the distinct-count sketches
QUANTILE_ACCURACY = 10_000  # rank error of the quantile sketch is about N / accuracy


def approx_monthly_active_customers(df: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Estimated distinct customers with a kept order per month (HyperLogLog++)."""
    kept = kept_orders(df).where(F.col("Order_Date").isNotNull())
    return (
        kept.groupBy(month_key(F.col("Order_Date")).alias("month"))
        .agg(F.approx_count_distinct("Customer_ID", rsd).alias("active_customers"))
        .orderBy("month")
    )


def approx_cohort_retention(df: DataFrame) -> DataFrame:
    """Cohort retention from distinct (customer, month) pairs, for order tables of any size.

    The pairs are bounded by customers × months. A customer's cohort is the
    smallest of its months (a window over that customer's few pairs). The pairs
    are distinct already, so plain counts replace distinct ones.
    """
    kept = kept_orders(df).where(F.col("Order_Date").isNotNull())
    pairs = kept.select("Customer_ID", month_index(F.col("Order_Date")).alias("m")).distinct()
    with_cohort = pairs.withColumn("cohort", F.min("m").over(Window.partitionBy("Customer_ID")))
    counts = with_cohort.groupBy("cohort", (F.col("m") - F.col("cohort")).alias("month_number")) \
        .agg(F.count("Customer_ID").alias("active_customers"))
    size = F.max(F.when(F.col("month_number") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort"))
    return (
        counts.select(
            month_key_from_index(F.col("cohort")).alias("cohort_month"),
            size.alias("cohort_size"),
            F.col("month_number").cast("int").alias("month_number"),
            "active_customers",
        )
        .withColumn("retention_pct",
                    exact_ratio(F.col("active_customers"), F.col("cohort_size"), 1, 0, 0, 100))
        .orderBy("cohort_month", "month_number")
    )


def approx_spend_quintile_bounds(df: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Spend values cutting customers into five equal-count tiers, from a quantile sketch."""
    spend = customer_spend_kept(df)
    cuts = spend.agg(
        F.percentile_approx("spend", [0.2, 0.4, 0.6, 0.8], accuracy).alias("cuts"))
    return cuts.select(F.posexplode("cuts").alias("i", "spend_cut")).select(
        (F.col("i") + 1).cast("int").alias("q"), money(F.col("spend_cut")).alias("spend_cut"))


def _cut_tile(value: Column, cuts: Column, n_cuts: int = 4) -> Column:
    """1 plus the number of cut points strictly below ``value``."""
    below = [F.coalesce((F.element_at(cuts, k) < value).cast("int"), F.lit(0))
             for k in range(1, n_cuts + 1)]
    total = below[0]
    for b in below[1:]:
        total = total + b
    return (total + 1).cast("int")


def approx_rfm_scores(df: DataFrame, as_of=None, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """RFM scores from one set of approximate quintile cut points per measure.

    The three cut lists come from one aggregate over the customer table,
    attached as a scalar subquery; equal values always get equal tiles. The
    customer table is checkpointed first, so the orders are scanned once for
    both the cut points and the scored rows.
    """
    base = materialize(rfm_measures(df, as_of))
    qs = [0.2, 0.4, 0.6, 0.8]
    cuts = base.agg(
        F.struct(
            F.percentile_approx("recency_days", qs, accuracy).alias("r"),
            F.percentile_approx("frequency", qs, accuracy).alias("f"),
            F.percentile_approx("monetary", qs, accuracy).alias("m"),
        ).alias("cuts")
    ).scalar()
    scored = base.select(
        "*",
        F.when(F.col("recency_days").isNull(), F.lit(5))
        .otherwise(F.lit(6) - _cut_tile(F.col("recency_days"), cuts.getField("r")))
        .cast("int").alias("r_score"),
        _cut_tile(F.col("frequency"), cuts.getField("f")).alias("f_score"),
        _cut_tile(F.col("monetary"), cuts.getField("m")).alias("m_score"),
    )
    return _rfm_finish(scored)


def cohort_revenue_retention(df: DataFrame) -> DataFrame:
    """Kept revenue of each monthly acquisition cohort at each later calendar month.

    Cohorts are as in :func:`cohort_retention`. Rows are first summed per
    (customer, month), a table bounded by customers × months, with partial
    aggregation absorbing a bulk-buying account. The cohort is the smallest
    month in each customer's few rows (a window per customer), so no join
    back to the orders is needed. revenue_retention_pct is 100 × the offset's
    revenue / the cohort's revenue in its first month, rounded half away
    from zero to 1 decimal (NULL when that first-month revenue is 0).
    """
    kept = kept_orders(df).where(F.col("Order_Date").isNotNull())
    per_month = kept.groupBy("Customer_ID", month_index(F.col("Order_Date")).alias("m")).agg(
        F.sum("Sales_Amount").alias("rev"))
    with_cohort = per_month.withColumn(
        "cohort", F.min("m").over(Window.partitionBy("Customer_ID")))
    grouped = with_cohort.groupBy("cohort", (F.col("m") - F.col("cohort")).alias("month_number")) \
        .agg(money(F.sum("rev")).alias("revenue"), F.count(F.lit(1)).alias("active_customers"))
    first = F.max(F.when(F.col("month_number") == 0, F.col("revenue"))).over(
        Window.partitionBy("cohort"))
    return (
        grouped.select(
            month_key_from_index(F.col("cohort")).alias("cohort_month"),
            F.col("month_number").cast("int").alias("month_number"),
            "active_customers",
            "revenue",
            first.alias("first_month_revenue"),
        )
        .withColumn("revenue_retention_pct",
                    exact_ratio(F.col("revenue"), F.col("first_month_revenue"), 1, 2, 2, 100))
        .orderBy("cohort_month", "month_number")
    )


COHORT_REVENUE_RETENTION_SQL = f"""
WITH k AS (SELECT Customer_ID, year(Order_Date) * 12 + month(Order_Date) - 1 AS m,
                  sum(Sales_Amount) AS rev
           FROM shop_orders
           WHERE Returned = 0 AND Customer_ID IS NOT NULL AND Order_Date IS NOT NULL
           GROUP BY 1, 2),
c AS (SELECT *, min(m) OVER (PARTITION BY Customer_ID) AS cohort FROM k),
g AS (SELECT cohort, m - cohort AS month_number, sum(rev)::DECIMAL(38,2) AS revenue,
             count(*)::BIGINT AS active_customers FROM c GROUP BY 1, 2),
f AS (SELECT *, max(CASE WHEN month_number = 0 THEN revenue END)
                  OVER (PARTITION BY cohort) AS first_month_revenue FROM g)
SELECT strftime(make_date(CAST(cohort // 12 AS INTEGER), CAST(cohort % 12 + 1 AS INTEGER), 1),
                '%Y-%m') AS cohort_month,
       month_number::INTEGER AS month_number, active_customers, revenue, first_month_revenue,
       {sql_ratio('revenue', 'first_month_revenue', 1, 2, 2, 100)} AS revenue_retention_pct
FROM f ORDER BY cohort_month, month_number
"""
