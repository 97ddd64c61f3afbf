"""Cleaning of landed order records: one spelling per customer and city, ratings on the scale."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mandi.operators.quality import latest_order_versions

LEAST_RATING, MOST_RATING = 1, 5


def trimmed(text: Column) -> Column:
    """The text without white space of any kind at its ends."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def spelling_keys(city: Column) -> list[Column]:
    """Columns that agree for two spellings of one city name.

    Outer white space, case and Unicode composition don't count; accents do.
    The collation compares composed and decomposed letters as equal. It also
    skips control and format characters, which the second column holds.
    """
    name = trimmed(city)
    return [F.collate(F.lower(F.upper(name)), "UNICODE"), F.regexp_replace(name, r"[^\p{Cc}\p{Cf}]", "")]


def city_spellings(cities: DataFrame, city_tiers: DataFrame) -> DataFrame:
    """Each distinct ``City`` text that names a known city, with that city's row as ``known``.

    A text that fits several rows of ``city_tiers`` gets the one whose City
    comes first by code point.
    """
    def keyed(df: DataFrame) -> DataFrame:
        name, marks = spelling_keys(F.col("City"))
        return df.where(F.col("City").isNotNull()).withColumns({"_name": name, "_marks": marks})

    known = keyed(city_tiers).groupBy("_name", "_marks").agg(F.min(F.struct("City", "State", "City_Tier")).alias("known"))
    return keyed(cities.select("City").distinct()).join(known, ["_name", "_marks"]).select("City", "known")


def clean_orders(records: DataFrame, city_tiers: DataFrame, cities: DataFrame | None = None) -> DataFrame:
    """The current version of each order, with customer, city and rating variants set right.

    Customer_ID loses outer white space and becomes upper case. City, State
    and City_Tier come from ``city_tiers`` where the stored city is one of its
    names in any spelling (see :func:`spelling_keys`); an unknown or missing
    city leaves all three as they are. A rating off the 1 to 5 scale becomes
    NULL. All other columns stay as stored, and cleaning twice changes nothing.

    Spellings are matched once per distinct text, from a scan of the City
    column alone or from ``cities``, a smaller table with the same texts, so
    orders meet them by plain equality. Only spellings of
    known cities are left by then, a small table that goes to every task, so
    the orders are not shuffled by city.
    """
    current = latest_order_versions(records)
    spellings = city_spellings(records if cities is None else cities, city_tiers)
    cleaned = current.join(F.broadcast(spellings), "City", "left")
    place = {c: F.when(F.col("known").isNotNull(), F.col(f"known.{c}")).otherwise(F.col(c)) for c in ("City", "State", "City_Tier")}
    return cleaned.withColumns(place | {
        "Customer_ID": F.upper(trimmed(F.col("Customer_ID"))),
        "Rating": F.when(F.col("Rating").between(LEAST_RATING, MOST_RATING), F.col("Rating")),
    }).select(*records.columns)


CLEAN_ORDERS_SQL = r"""
WITH known AS (
  SELECT nfc_normalize(lower(trim(City))) AS name, arg_min(struct_pack(City, State, City_Tier), City) AS place
  FROM city_tiers GROUP BY 1)
SELECT DISTINCT o.* REPLACE (
  upper(trim(o.Customer_ID)) AS Customer_ID,
  CASE WHEN k.name IS NULL THEN o.City ELSE k.place.City END AS City,
  CASE WHEN k.name IS NULL THEN o.State ELSE k.place.State END AS State,
  CASE WHEN k.name IS NULL THEN o.City_Tier ELSE k.place.City_Tier END AS City_Tier,
  CASE WHEN o.Rating BETWEEN 1 AND 5 THEN o.Rating END AS Rating)
FROM (SELECT * FROM shop_orders QUALIFY ingested_at = max(ingested_at) OVER (PARTITION BY Order_ID)) o
LEFT JOIN known k ON nfc_normalize(lower(trim(o.City))) = k.name
"""
