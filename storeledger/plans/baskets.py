"""Queries that relate purchase records to one another and to transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storeledger.functions.dates import utc_date
from storeledger.plans import sqltext as sql
from storeledger.plans.purchases import purchases_dedup
from storeledger.sources.tables import load

#: Products of one basket whose pairs are counted in one task.
BASKET_PART = 500


def refund_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Every refund with the purchase that it most likely refunds.

    That is the latest sale of the same product to the same customer on or
    before the refund's date; of several on that date, the one with the highest
    id.  Sales are reduced to one per customer, product and date, and carried
    forward over those dates, so refunds and sales are never paired.
    """
    records = purchases_dedup(spark, folder)
    keys = ["customer_id", "product_id", "date"]
    sale = F.struct(F.col("purchase_id").alias("matched_purchase_id"), F.col("date").alias("matched_date"), F.col("revenue").alias("matched_revenue"))
    by_date = records.dropna(subset=keys).groupBy(*keys).agg(F.max(F.when(F.col("revenue") > 0, sale)).alias("sale"), F.min("revenue").alias("least"))
    until_now = Window.partitionBy("customer_id", "product_id").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    latest = by_date.select(*keys, "least", F.last("sale", ignorenulls=True).over(until_now).alias("sale")).where("least < 0")
    refunds = records.where("revenue < 0")
    return refunds.join(latest, keys, "left").select(
        F.col("purchase_id").alias("refund_id"), "customer_id", "product_id", F.col("date").alias("refund_date"), (-F.col("revenue")).alias("refund_amount"), "sale.*"
    )


REFUND_MATCHES_SQL = """
WITH p AS (SELECT DISTINCT * FROM purchases),
     m AS (SELECT r.purchase_id AS refund_id, s.purchase_id, s.date, s.revenue,
                  ROW_NUMBER() OVER (PARTITION BY r.purchase_id ORDER BY s.date DESC, s.purchase_id DESC) AS k
           FROM p r JOIN p s ON s.customer_id = r.customer_id AND s.product_id = r.product_id AND s.date <= r.date
           WHERE r.revenue < 0 AND s.revenue > 0)
SELECT r.purchase_id AS refund_id, r.customer_id, r.product_id, r.date AS refund_date, -r.revenue AS refund_amount,
       m.purchase_id AS matched_purchase_id, m.date AS matched_date, m.revenue AS matched_revenue
FROM p r LEFT JOIN m ON m.refund_id = r.purchase_id AND m.k = 1 WHERE r.revenue < 0
"""


def pair_counts(baskets: DataFrame) -> DataFrame:
    """(product_id, companion_id, baskets_together) for products that share a basket, in both orders.

    ``baskets`` has distinct (customer_id, date, product_id) rows.  The products
    of a large basket are dealt to parts, and each part meets the whole basket
    in a task of its own.
    """
    basket = ["customer_id", "date"]
    sizes = baskets.groupBy(*basket).agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    sized = baskets.join(sizes, basket).withColumn("parts", F.ceil(F.col("size") / BASKET_PART).cast("int"))
    own = sized.select(*basket, "product_id", F.pmod(F.xxhash64("product_id"), "parts").cast("int").alias("part"))
    others = sized.select(*basket, F.col("product_id").alias("companion_id"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    pairs = own.join(others, [*basket, "part"]).where("product_id < companion_id").groupBy("product_id", "companion_id").agg(F.count(F.lit(1)).alias("baskets_together"))
    return pairs.unionAll(pairs.select("companion_id", "product_id", "baskets_together"))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """The five products that customers most often buy on the same day as each product; ties all kept."""
    baskets = load(spark, folder, "purchases").select("customer_id", "date", "product_id").dropna().distinct()
    totals = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("baskets"))
    order = Window.partitionBy("product_id").orderBy(F.desc("baskets_together"))
    best = pair_counts(baskets).withColumn("companion_rank", F.rank().over(order).cast("bigint")).where("companion_rank <= 5")
    return best.join(totals, "product_id").select(
        "product_id", "companion_id", "companion_rank", "baskets_together", "baskets", (F.col("baskets_together") / F.col("baskets")).alias("share")
    )


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT customer_id, date, product_id FROM purchases
           WHERE customer_id IS NOT NULL AND date IS NOT NULL AND product_id IS NOT NULL),
     t AS (SELECT product_id, COUNT(*) AS baskets FROM b GROUP BY 1),
     c AS (SELECT x.product_id, y.product_id AS companion_id, COUNT(*) AS baskets_together
           FROM b x JOIN b y ON x.customer_id = y.customer_id AND x.date = y.date AND x.product_id <> y.product_id
           GROUP BY 1, 2),
     r AS (SELECT *, RANK() OVER (PARTITION BY product_id ORDER BY baskets_together DESC) AS companion_rank FROM c)
SELECT r.product_id, companion_id, companion_rank, baskets_together, baskets, baskets_together / baskets AS share
FROM r JOIN t ON r.product_id = t.product_id WHERE companion_rank <= 5
"""


def _numbered(rows: DataFrame, keys: list[str], id: str) -> DataFrame:
    """``rows`` with their place by ``id`` among those equal in ``keys``; rows with a NULL key stand alone."""
    alone = F.when(F.greatest(*(F.col(key).isNull() for key in keys)), F.col(id))
    return rows.withColumn("place", F.row_number().over(Window.partitionBy(*keys, alone).orderBy(id)))


def customer_sales_link(spark: SparkSession, folder: str) -> DataFrame:
    """Every purchase with the store transaction that recorded it.

    They agree in store (the shopper's home store), day and amount.  Where
    several do, the n-th purchase gets the n-th transaction, so both sides are
    numbered and joined one to one.
    """
    keys = ["location_id", "date", "revenue"]
    homes = load(spark, folder, "shoppers").select("customer_id", "location_id")
    bought = purchases_dedup(spark, folder).join(homes, "customer_id", "left")
    columns = ["txn_id", "division_id", "vendor_id", "class_id", "transaction_time"]
    txn = load(spark, folder, "store_txn").distinct().select("location_id", utc_date("transaction_time").alias("date"), F.col("sales").alias("revenue"), *columns)
    linked = _numbered(bought, keys, "purchase_id").join(_numbered(txn.dropna(subset=keys), keys, "txn_id"), [*keys, "place"], "left")
    return linked.select("purchase_id", "customer_id", "product_id", "date", "revenue", "location_id", *columns)


CUSTOMER_SALES_LINK_SQL = f"""
WITH p AS (SELECT b.*, location_id, ROW_NUMBER() OVER (PARTITION BY location_id, date, revenue ORDER BY purchase_id) AS k
           FROM (SELECT DISTINCT * FROM purchases) b LEFT JOIN shoppers s ON b.customer_id = s.customer_id),
     u AS (SELECT DISTINCT *, {sql.utc_date("transaction_time")} AS day FROM store_txn),
     t AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY location_id, day, sales ORDER BY txn_id) AS k FROM u)
SELECT purchase_id, customer_id, product_id, date, revenue, p.location_id, txn_id, division_id, vendor_id, class_id,
       transaction_time
FROM p LEFT JOIN t ON p.location_id = t.location_id AND p.date = t.day AND p.revenue = t.sales AND p.k = t.k
"""
