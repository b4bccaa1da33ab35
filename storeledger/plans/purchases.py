"""Queries over purchase records and the shopper master.

Ids are compared exactly as stored: case, spaces and '' all matter.  Units
text is parsed strictly (see ``functions.numbers``).  Wherever per-customer
results meet the shopper master, purchases are first aggregated to one row
per customer id, so a hot shopper is combined on the map side and the join
that follows has unique keys on both sides.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.functions.numbers import exact_long_sum, strict_long
from storeledger.functions.text import canonical_code
from storeledger.operators import cleaning, totals
from storeledger.operators.ranking import top_k
from storeledger.plans import sqltext as sql
from storeledger.sources.tables import load

PLACEHOLDER_AS_OF = dt.date(2024, 6, 1)

# The fixed values the placeholder count job writes for every customer group.
PLACEHOLDER_VALUES = {
    "customer_id": 1,
    "total_purchases": 10,
    "total_quantity": 0,
    "total_spent": 0.0,
}


def _purchases(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "purchases")


def _shoppers(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "shoppers")


_UNITS = sql.strict_long()


# ------------------------------------------------------------------ cleaning


def drop_incomplete_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases whose customer, product and revenue are all present."""
    return totals.complete_purchases(_purchases(spark, folder))


DROP_INCOMPLETE_PURCHASES_SQL = """
SELECT * FROM purchases WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND revenue IS NOT NULL
"""


def project_rename(spark: SparkSession, folder: str) -> DataFrame:
    """Customer and product ids with revenue renamed to total_spent."""
    return cleaning.project(
        _purchases(spark, folder),
        {"customer_id": "customer_id", "product_id": "product_id", "revenue": "total_spent"},
    )


PROJECT_RENAME_SQL = "SELECT customer_id, product_id, revenue AS total_spent FROM purchases"


def parsed_units(spark: SparkSession, folder: str) -> DataFrame:
    """Customer id and parsed units of every purchase whose units text parses."""
    return cleaning.parse_or_drop(_purchases(spark, folder), "units_sold", ["customer_id"], "units")


PARSED_UNITS_SQL = f"SELECT customer_id, {_UNITS} AS units FROM purchases WHERE {_UNITS} IS NOT NULL"


def units_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases whose units text does not parse, with reason null/malformed/overflow."""
    return cleaning.parse_rejects(
        _purchases(spark, folder), "units_sold", ["purchase_id", "customer_id", "units_sold"]
    )


UNITS_REJECTS_SQL = f"""
SELECT purchase_id, customer_id, units_sold, {sql.parse_reason()} AS reason
FROM purchases WHERE {_UNITS} IS NULL
"""


def purchases_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One row per purchase id; repeated records (identical copies) are dropped.

    Rows sharing a purchase id are whole copies, so dropping duplicate rows
    keeps exactly one per id.  Spark plans that as a hash aggregate on the
    row; keeping the first row per id would need a sort-based aggregate,
    since the text columns cannot sit in a hash-aggregate buffer.
    """
    return _purchases(spark, folder).distinct()


PURCHASES_DEDUP_SQL = "SELECT DISTINCT * FROM purchases"


def usable_purchases(purchases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split purchases into usable rows with typed units and quarantined rows.

    A usable row has customer, product and revenue and parsable units; the
    quarantine carries the first failing reason.
    """
    good, bad = cleaning.split_by_checks(
        purchases,
        [
            ("missing_customer", F.col("customer_id").isNotNull()),
            ("missing_product", F.col("product_id").isNotNull()),
            ("missing_revenue", F.col("revenue").isNotNull()),
            ("bad_units", strict_long("units_sold").isNotNull()),
        ],
    )
    usable = good.select(
        "purchase_id", "customer_id", "product_id", "revenue", strict_long("units_sold").alias("units"), "date"
    )
    return usable, bad


PURCHASES_INGEST_SQL = f"""
SELECT purchase_id, customer_id, product_id, revenue, {_UNITS} AS units, date FROM purchases
WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND revenue IS NOT NULL AND {_UNITS} IS NOT NULL
"""


# ------------------------------------------------------------------ counts and totals


def count_per_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase rows per customer id (NULL is one group)."""
    return _purchases(spark, folder).groupBy("customer_id").agg(F.count(F.lit(1)).alias("purchases"))


COUNT_PER_CUSTOMER_SQL = "SELECT customer_id, CAST(COUNT(*) AS BIGINT) AS purchases FROM purchases GROUP BY 1"


def purchase_counts(purchases: DataFrame) -> DataFrame:
    """Per customer id, the number of purchases whose units text parses."""
    parsed = cleaning.parse_or_drop(purchases, "units_sold", ["customer_id"], "units")
    return parsed.groupBy("customer_id").agg(F.count(F.lit(1)).alias("total_purchases"))


def purchase_counts_query(spark: SparkSession, folder: str) -> DataFrame:
    """Per-customer counts of parsable purchases over the purchase table."""
    return purchase_counts(_purchases(spark, folder))


PURCHASE_COUNTS_SQL = f"""
SELECT customer_id, CAST(COUNT(*) AS BIGINT) AS total_purchases FROM purchases
WHERE {_UNITS} IS NOT NULL GROUP BY 1
"""


def placeholder_counts(purchases: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """The count job in its placeholder form: one constant row per counted group."""
    groups = purchase_counts(purchases)
    fixed = cleaning.project_constants(groups, PLACEHOLDER_VALUES, "last_purchase_date", as_of)
    return fixed.select(
        F.col("customer_id").cast("bigint"),
        F.col("total_purchases").cast("bigint"),
        F.col("total_quantity").cast("bigint"),
        F.col("total_spent").cast("double"),
        "last_purchase_date",
    )


def purchase_counts_placeholder(spark: SparkSession, folder: str) -> DataFrame:
    """Constant rows per counted customer group, dated 2024-06-01."""
    return placeholder_counts(_purchases(spark, folder), PLACEHOLDER_AS_OF)


PURCHASE_COUNTS_PLACEHOLDER_SQL = f"""
SELECT CAST(1 AS BIGINT) AS customer_id, CAST(10 AS BIGINT) AS total_purchases,
       CAST(0 AS BIGINT) AS total_quantity, CAST(0.0 AS DOUBLE) AS total_spent,
       DATE '2024-06-01' AS last_purchase_date
FROM (SELECT DISTINCT customer_id FROM purchases WHERE {_UNITS} IS NOT NULL)
"""


def customer_product_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Quantity, spend and last date per customer and product over complete purchases."""
    return totals.rollup(_purchases(spark, folder))


CUSTOMER_PRODUCT_ROLLUP_SQL = f"""
SELECT customer_id, product_id, TRY_CAST(SUM({_UNITS}) AS BIGINT) AS total_quantity, SUM(revenue) AS total_spent,
       MAX(date) AS last_purchase_date
FROM purchases WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND revenue IS NOT NULL
GROUP BY 1, 2
"""


def purchase_fact_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The fact rows the purchase-facts load appends: one per complete purchase."""
    return totals.purchase_facts(_purchases(spark, folder))


PURCHASE_FACT_ROWS_SQL = """
SELECT customer_id, product_id, CAST(NULL AS BIGINT) AS total_quantity, revenue AS total_spent,
       CAST(NULL AS DATE) AS last_purchase_date
FROM purchases WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND revenue IS NOT NULL
"""


def customer_product_compact(spark: SparkSession, folder: str) -> DataFrame:
    """The appended totals table collapsed to one row per customer and product."""
    return totals.compact(load(spark, folder, "patterns_prior"))


CUSTOMER_PRODUCT_COMPACT_SQL = """
SELECT customer_id, product_id, TRY_CAST(SUM(total_quantity) AS BIGINT) AS total_quantity, SUM(total_spent) AS total_spent,
       MAX(last_purchase_date) AS last_purchase_date
FROM patterns_prior GROUP BY 1, 2
"""


def customer_product_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Existing totals with new complete purchases accumulated, one row per key."""
    return totals.merge(load(spark, folder, "patterns_prior"), _purchases(spark, folder))


CUSTOMER_PRODUCT_UPSERT_SQL = f"""
SELECT customer_id, product_id, TRY_CAST(SUM(q) AS BIGINT) AS total_quantity, SUM(s) AS total_spent,
       MAX(d) AS last_purchase_date
FROM (SELECT customer_id, product_id, total_quantity AS q, total_spent AS s, last_purchase_date AS d
      FROM patterns_prior
      UNION ALL
      SELECT customer_id, product_id, {_UNITS}, revenue, date FROM purchases
      WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND revenue IS NOT NULL)
GROUP BY 1, 2
"""


# ------------------------------------------------------------------ customer reports


def customer_purchase_span(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer: first and last date, active days, rows and revenue."""
    p = _purchases(spark, folder).where(F.col("customer_id").isNotNull())
    per_day = p.groupBy("customer_id", "date").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("revenue").alias("_revenue")
    )
    return per_day.groupBy("customer_id").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count("date").alias("active_days"),
        F.sum("_rows").alias("purchase_rows"),
        F.sum("_revenue").alias("total_revenue"),
    )


CUSTOMER_PURCHASE_SPAN_SQL = """
SELECT customer_id, MIN(date) AS first_date, MAX(date) AS last_date,
       CAST(COUNT(DISTINCT date) AS BIGINT) AS active_days, CAST(COUNT(*) AS BIGINT) AS purchase_rows,
       SUM(revenue) AS total_revenue
FROM purchases WHERE customer_id IS NOT NULL GROUP BY 1
"""


def daily_distinct_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Per purchase date: distinct customers, rows and revenue."""
    p = _purchases(spark, folder).where(F.col("date").isNotNull())
    per_customer = p.groupBy("date", "customer_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("revenue").alias("_revenue")
    )
    return per_customer.groupBy("date").agg(
        F.count("customer_id").alias("customers"),
        F.sum("_rows").alias("purchase_rows"),
        F.sum("_revenue").alias("revenue"),
    )


DAILY_DISTINCT_CUSTOMERS_SQL = """
SELECT date, CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS customers, CAST(COUNT(*) AS BIGINT) AS purchase_rows,
       SUM(revenue) AS revenue
FROM purchases WHERE date IS NOT NULL GROUP BY 1
"""


def approx_distinct_customers_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per purchase date: HyperLogLog++ estimate of distinct customers (1% rsd), exact rows."""
    p = _purchases(spark, folder).where(F.col("date").isNotNull())
    return p.groupBy("date").agg(
        F.approx_count_distinct("customer_id", 0.01).cast("double").alias("customers_estimate"),
        F.count(F.lit(1)).alias("purchase_rows"),
    )


def product_daily_units(spark: SparkSession, folder: str) -> DataFrame:
    """Per product and date: rows, parsed units and revenue."""
    p = _purchases(spark, folder).where(F.col("product_id").isNotNull() & F.col("date").isNotNull())
    return p.groupBy("product_id", "date").agg(
        F.count(F.lit(1)).alias("rows"),
        exact_long_sum(strict_long("units_sold")).alias("units"),
        F.sum("revenue").alias("revenue"),
    )


PRODUCT_DAILY_UNITS_SQL = f"""
SELECT product_id, date, CAST(COUNT(*) AS BIGINT) AS rows, TRY_CAST(SUM({_UNITS}) AS BIGINT) AS units, SUM(revenue) AS revenue
FROM purchases WHERE product_id IS NOT NULL AND date IS NOT NULL GROUP BY 1, 2
"""


def customer_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's products ranked 1..3 by spend (rounded ties share a rank)."""
    spend = totals.complete_purchases(_purchases(spark, folder)).groupBy("customer_id", "product_id").agg(
        F.sum("revenue").alias("total_spent")
    )
    ranked = top_k(spend, ["customer_id"], "total_spent", 3)
    return ranked.select("customer_id", "rank", "product_id", "total_spent")


CUSTOMER_TOP_PRODUCTS_SQL = """
SELECT customer_id, CAST(rnk AS INTEGER) AS rank, product_id, total_spent FROM (
  SELECT customer_id, product_id, total_spent,
         RANK() OVER (PARTITION BY customer_id ORDER BY ROUND(total_spent, 2) DESC) AS rnk
  FROM (SELECT customer_id, product_id, SUM(revenue) AS total_spent FROM purchases
        WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND revenue IS NOT NULL GROUP BY 1, 2))
WHERE rnk <= 3
"""


def customer_retention_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Cohort retention: per first-purchase month, active customers in each later month.

    Purchases are reduced to distinct (customer, month) pairs first; the
    cohort of each customer is the smallest of its months.
    """
    p = _purchases(spark, folder).where(F.col("customer_id").isNotNull() & F.col("date").isNotNull())
    months = p.select("customer_id", F.trunc("date", "month").alias("activity_month")).distinct()
    cohorts = months.groupBy("customer_id").agg(F.min("activity_month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (
        months.join(cohorts, "customer_id")
        .groupBy("cohort_month", "activity_month")
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    return active.join(sizes, "cohort_month").select(
        "cohort_month",
        "activity_month",
        F.months_between("activity_month", "cohort_month").cast("int").alias("months_since"),
        "active_customers",
        "cohort_size",
    )


CUSTOMER_RETENTION_MONTHLY_SQL = """
WITH m AS (SELECT DISTINCT customer_id, date_trunc('month', date) :: DATE AS activity_month FROM purchases
           WHERE customer_id IS NOT NULL AND date IS NOT NULL),
     c AS (SELECT customer_id, MIN(activity_month) AS cohort_month FROM m GROUP BY 1),
     s AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM c GROUP BY 1)
SELECT c.cohort_month, m.activity_month,
       CAST(date_diff('month', c.cohort_month, m.activity_month) AS INTEGER) AS months_since,
       CAST(COUNT(*) AS BIGINT) AS active_customers, CAST(ANY_VALUE(s.cohort_size) AS BIGINT) AS cohort_size
FROM m JOIN c USING (customer_id) JOIN s USING (cohort_month)
GROUP BY 1, 2
"""


# ------------------------------------------------------------------ purchases against the shopper master


def _per_customer(purchases: DataFrame) -> DataFrame:
    return purchases.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("purchase_rows"),
        F.sum("revenue").alias("revenue"),
        F.max("date").alias("last_date"),
    )


def shopper_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Every shopper with purchase rows (0 if none), revenue and last purchase date."""
    per = _per_customer(_purchases(spark, folder))
    shoppers = _shoppers(spark, folder).select("customer_id")
    joined = shoppers.join(per, "customer_id", "left")
    return joined.select(
        "customer_id",
        F.coalesce(F.col("purchase_rows"), F.lit(0)).cast("bigint").alias("purchase_rows"),
        "revenue",
        "last_date",
    )


SHOPPER_ACTIVITY_SQL = """
SELECT s.customer_id, CAST(COUNT(p.customer_id) AS BIGINT) AS purchase_rows, SUM(p.revenue) AS revenue,
       MAX(p.date) AS last_date
FROM shoppers s LEFT JOIN purchases p ON p.customer_id = s.customer_id GROUP BY s.customer_id
"""


def shopper_spend_by_location(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase revenue by the buying shopper's home store."""
    per = _per_customer(_purchases(spark, folder))
    joined = per.join(_shoppers(spark, folder).select("customer_id", "location_id"), "customer_id")
    return joined.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("buying_shoppers"),
        F.sum("purchase_rows").alias("purchase_rows"),
        F.sum("revenue").alias("revenue"),
    )


SHOPPER_SPEND_BY_LOCATION_SQL = """
SELECT s.location_id, CAST(COUNT(DISTINCT p.customer_id) AS BIGINT) AS buying_shoppers,
       CAST(COUNT(*) AS BIGINT) AS purchase_rows, SUM(p.revenue) AS revenue
FROM purchases p JOIN shoppers s ON p.customer_id = s.customer_id GROUP BY 1
"""


def shopper_age_band_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase revenue and buyers by the shopper's ten-year age band (1..120; else NULL)."""
    per = _per_customer(_purchases(spark, folder))
    age = F.col("age")
    band = F.when((age >= 1) & (age <= 120), (F.floor(age / 10) * 10).cast("int"))
    shoppers = _shoppers(spark, folder).select("customer_id", band.alias("age_band"))
    joined = per.join(shoppers, "customer_id")
    return joined.groupBy("age_band").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.sum("purchase_rows").alias("purchase_rows"),
        F.sum("revenue").alias("revenue"),
    )


SHOPPER_AGE_BAND_SPEND_SQL = """
SELECT CAST(CASE WHEN s.age BETWEEN 1 AND 120 THEN floor(s.age / 10) * 10 END AS INTEGER) AS age_band,
       CAST(COUNT(DISTINCT p.customer_id) AS BIGINT) AS buyers, CAST(COUNT(*) AS BIGINT) AS purchase_rows,
       SUM(p.revenue) AS revenue
FROM purchases p JOIN shoppers s ON p.customer_id = s.customer_id GROUP BY 1
"""


def orphan_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase rows whose customer id matches no shopper exactly."""
    p = _purchases(spark, folder).where(F.col("customer_id").isNotNull())
    orphans = p.join(_shoppers(spark, folder).select("customer_id"), "customer_id", "left_anti")
    return orphans.select("purchase_id", "customer_id", "date")


ORPHAN_PURCHASES_SQL = """
SELECT purchase_id, customer_id, date FROM purchases p
WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shoppers s WHERE s.customer_id = p.customer_id)
"""


def customer_id_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases whose id misses the master only by case or edge spaces, with the right id."""
    p = _purchases(spark, folder).where(F.col("customer_id").isNotNull())
    shoppers = _shoppers(spark, folder).select("customer_id")
    canon = shoppers.select(canonical_code("customer_id").alias("canon"), "customer_id")
    unique = canon.groupBy("canon").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") == 1)
    by_canon = canon.join(unique, "canon").select(
        "canon", F.col("customer_id").alias("matched_customer_id")
    )
    ids = p.select("customer_id").distinct().join(shoppers, "customer_id", "left_anti")
    fixes = ids.join(by_canon, canonical_code("customer_id") == F.col("canon")).select(
        "customer_id", "matched_customer_id"
    )
    return p.join(fixes, "customer_id").select("purchase_id", "customer_id", "matched_customer_id")


def _duck_canon(col: str) -> str:
    return f"upper({sql.strip_space(col)})"


CUSTOMER_ID_VARIANTS_SQL = f"""
WITH canon AS (SELECT {_duck_canon('customer_id')} AS k, COUNT(*) AS n, MIN(customer_id) AS matched
               FROM shoppers GROUP BY 1 HAVING COUNT(*) = 1)
SELECT p.purchase_id, p.customer_id, c.matched AS matched_customer_id
FROM purchases p JOIN canon c ON {_duck_canon('p.customer_id')} = c.k
WHERE p.customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM shoppers s WHERE s.customer_id = p.customer_id)
"""
