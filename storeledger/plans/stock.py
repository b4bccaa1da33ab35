"""Queries over stock levels and the shopper master."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storeledger.functions.numbers import strict_long
from storeledger.functions.text import gender_code
from storeledger.plans import sqltext as sql
from storeledger.sources.tables import load


def _stock(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "stock_levels")


def low_stock_report(spark: SparkSession, folder: str) -> DataFrame:
    """Stock rows at or below their reorder level, with the shortfall."""
    s = _stock(spark, folder)
    low = s.where(
        F.col("quantity_in_stock").isNotNull()
        & F.col("reorder_level").isNotNull()
        & (F.col("quantity_in_stock") <= F.col("reorder_level"))
    )
    return low.withColumn("shortfall", F.col("reorder_level") - F.col("quantity_in_stock"))


LOW_STOCK_REPORT_SQL = """
SELECT *, reorder_level - quantity_in_stock AS shortfall FROM stock_levels
WHERE quantity_in_stock IS NOT NULL AND reorder_level IS NOT NULL AND quantity_in_stock <= reorder_level
"""


def stock_coverage_by_location(spark: SparkSession, folder: str) -> DataFrame:
    """Per store: products stocked, units on hand and products needing a reorder."""
    s = _stock(spark, folder)
    needs = (
        F.col("quantity_in_stock").isNotNull()
        & F.col("reorder_level").isNotNull()
        & (F.col("quantity_in_stock") <= F.col("reorder_level"))
    )
    per_product = s.groupBy("location_id", "product_id").agg(
        F.sum("quantity_in_stock").alias("_units"), F.max(needs).alias("_needs")
    )
    return per_product.groupBy("location_id").agg(
        F.count("product_id").alias("products"),
        F.sum("_units").alias("total_units"),
        F.count_if(F.col("_needs")).alias("products_to_reorder"),
    )


STOCK_COVERAGE_BY_LOCATION_SQL = """
SELECT location_id, CAST(COUNT(DISTINCT product_id) AS BIGINT) AS products,
       SUM(quantity_in_stock) :: BIGINT AS total_units,
       CAST(COUNT(DISTINCT product_id) FILTER (WHERE quantity_in_stock <= reorder_level) AS BIGINT)
         AS products_to_reorder
FROM stock_levels GROUP BY 1
"""


def stock_duplicate_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Product and store pairs with two or more stock rows, and their quantity range."""
    s = _stock(spark, folder)
    agg = s.groupBy("product_id", "location_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("quantity_in_stock").alias("min_quantity"),
        F.max("quantity_in_stock").alias("max_quantity"),
    )
    return agg.where(F.col("records") >= 2)


STOCK_DUPLICATE_PAIRS_SQL = """
SELECT product_id, location_id, CAST(COUNT(*) AS BIGINT) AS records, MIN(quantity_in_stock) AS min_quantity,
       MAX(quantity_in_stock) AS max_quantity
FROM stock_levels GROUP BY 1, 2 HAVING COUNT(*) >= 2
"""


def stock_demand_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Products whose parsed units sold exceed their total units on hand.

    Purchases are first reduced to one units total per product text; only
    texts that are exactly the decimal form of a stocked product number
    (no spaces, no leading zeros) are matched.
    """
    p = load(spark, folder, "purchases")
    wide = "decimal(38,0)"
    sold = (
        p.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.sum(strict_long("units_sold").cast(wide)).alias("units"))
    )
    on_hand = _stock(spark, folder).groupBy("product_id").agg(
        F.coalesce(F.sum(F.col("quantity_in_stock").cast(wide)), F.lit(0).cast(wide)).alias("on_hand")
    )
    keyed = on_hand.withColumn("_text", F.col("product_id").cast("string"))
    joined = keyed.join(sold.withColumnRenamed("product_id", "_text"), "_text", "left")
    units = F.coalesce(F.col("units"), F.lit(0).cast(wide))
    # Totals are compared exactly; a total beyond 64 bits is reported as NULL.
    return joined.where(units > F.col("on_hand")).select(
        "product_id",
        units.try_cast("long").alias("units_sold_total"),
        F.col("on_hand").try_cast("long").alias("on_hand"),
        (units - F.col("on_hand")).try_cast("long").alias("gap"),
    )


STOCK_DEMAND_GAP_SQL = f"""
WITH h AS (SELECT product_id, COALESCE(SUM(quantity_in_stock), 0) AS on_hand FROM stock_levels GROUP BY 1),
     s AS (SELECT product_id, SUM({sql.strict_long()}) AS units FROM purchases
           WHERE product_id IS NOT NULL GROUP BY 1)
SELECT h.product_id, TRY_CAST(COALESCE(s.units, 0) AS BIGINT) AS units_sold_total,
       TRY_CAST(h.on_hand AS BIGINT) AS on_hand, TRY_CAST(COALESCE(s.units, 0) - h.on_hand AS BIGINT) AS gap
FROM h LEFT JOIN s ON s.product_id = CAST(h.product_id AS VARCHAR)
WHERE COALESCE(s.units, 0) > h.on_hand
"""


def shoppers_clean(spark: SparkSession, folder: str) -> DataFrame:
    """The shopper master with standard gender codes and implausible ages set to NULL."""
    s = load(spark, folder, "shoppers")
    age = F.col("age")
    return s.select(
        "customer_id",
        F.when((age >= 1) & (age <= 120), age).alias("age"),
        gender_code("gender").alias("gender"),
        "location_id",
    )


SHOPPERS_CLEAN_SQL = f"""
SELECT customer_id, CASE WHEN age BETWEEN 1 AND 120 THEN age END AS age,
       CASE lower({sql.strip_space('gender')})
            WHEN 'f' THEN 'F' WHEN 'female' THEN 'F' WHEN 'm' THEN 'M' WHEN 'male' THEN 'M' END AS gender,
       location_id
FROM shoppers
"""


def shoppers_unknown_store(spark: SparkSession, folder: str) -> DataFrame:
    """Shoppers whose home store appears in no stock record."""
    shoppers = load(spark, folder, "shoppers").where(F.col("location_id").isNotNull())
    stores = _stock(spark, folder).select("location_id").distinct()
    return shoppers.join(stores, "location_id", "left_anti").select("customer_id", "location_id")


SHOPPERS_UNKNOWN_STORE_SQL = """
SELECT customer_id, location_id FROM shoppers s
WHERE location_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stock_levels k WHERE k.location_id = s.location_id)
"""


def transfer_plan(stock: DataFrame) -> DataFrame:
    """Units of each product to move between stores so that spare stock fills shortages.

    Stores with spare units and stores in need are each lined up by size, and
    their units numbered along the line.  A sender serves the receivers whose
    numbers overlap its own.  The numbers at which either line changes store cut
    both into stretches, each of them one transfer.
    """
    keys = ["product_id", "location_id"]
    known = F.count(F.lit(1)) == 1
    pairs = stock.groupBy(*keys).agg(F.max("quantity_in_stock").alias("quantity"), F.max("reorder_level").alias("level"), known.alias("known")).where("known")
    extra = pairs.withColumn("extra", F.col("quantity").cast("decimal(38,0)") - F.col("level")).where("extra != 0")
    sends = F.col("extra") > 0
    line = Window.partitionBy("product_id", sends).orderBy(F.abs("extra").desc(), "location_id").rowsBetween(Window.unboundedPreceding, 0)
    ends = extra.select("product_id", F.when(sends, F.col("location_id")).alias("sender"), F.when(~sends, F.col("location_id")).alias("receiver"), F.sum(F.abs("extra")).over(line).alias("end"))
    # From the last number down, the store of a line that was seen last is the one at hand.
    down = Window.partitionBy("product_id").orderBy(F.desc("end"), F.col("sender").isNull())
    seen = down.rowsBetween(Window.unboundedPreceding, 0)
    return ends.select(
        "product_id",
        F.last("sender", ignorenulls=True).over(seen).alias("from_location_id"),
        F.last("receiver", ignorenulls=True).over(seen).alias("to_location_id"),
        (F.col("end") - F.coalesce(F.lead("end").over(down), F.lit(0))).cast("bigint").alias("units"),
    ).where("from_location_id IS NOT NULL AND to_location_id IS NOT NULL AND units > 0")


def stock_transfer_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Which stores send how many units of a product to which stores.

    Pairs of product and store with several stock rows, or with a NULL, take no part.
    """
    return transfer_plan(_stock(spark, folder))


STOCK_TRANSFER_PLAN_SQL = """
WITH s AS (SELECT product_id, location_id, MAX(quantity_in_stock) - MAX(reorder_level) AS extra
           FROM stock_levels GROUP BY 1, 2
           HAVING COUNT(*) = 1 AND COUNT(quantity_in_stock) = 1 AND COUNT(reorder_level) = 1),
     l AS (SELECT *, SUM(ABS(extra)) OVER (PARTITION BY product_id, extra > 0 ORDER BY ABS(extra) DESC, location_id
                                           ROWS UNBOUNDED PRECEDING) AS hi FROM s WHERE extra <> 0)
SELECT a.product_id, a.location_id AS from_location_id, b.location_id AS to_location_id,
       CAST(LEAST(a.hi, b.hi) - GREATEST(a.hi - ABS(a.extra), b.hi - ABS(b.extra)) AS BIGINT) AS units
FROM l a JOIN l b ON a.product_id = b.product_id AND a.extra > 0 AND b.extra < 0
 AND a.hi - ABS(a.extra) < b.hi AND b.hi - ABS(b.extra) < a.hi
"""


# ------------------------------------------------------------------ replay of demand


def _one_day(state: Column, day: Column, lead: int) -> Column:
    """The state of a product's stock after one more day."""
    arrived = (state["due"] == day["date"]).cast("int")
    held = state["stock"] + F.when(arrived == 1, state["ordered"]).otherwise(0)
    left = F.greatest(held - day["demand"], F.lit(0))
    wanted = 2 * state["level"] - left
    orders = (left <= state["level"]) & (state["due"].isNull() | (arrived == 1)) & (wanted > 0)
    units = F.when(orders, wanted).otherwise(state["ordered"])
    due = F.when(orders, F.date_add(day["date"], lead)).when(arrived == 1, F.lit(None)).otherwise(state["due"])
    exact = lambda value: value.cast("decimal(38,0)")
    return F.struct(
        exact(left).alias("stock"), state["level"].alias("level"), exact(units).alias("ordered"), due.cast("date").alias("due"),
        (state["short"] + (day["demand"] > held).cast("bigint")).alias("short"), (state["orders"] + orders.cast("bigint")).alias("orders"),
    )


def simulate_reorders(stock: DataFrame, purchases: DataFrame, lead: int = 7) -> DataFrame:
    """(product_id, days_short, orders, final_stock) after all days of ``purchases``, with reordering.

    A product's days are folded one after another: an order placed ``lead`` days
    ago arrives, demand is served as far as stock lasts, and once stock is at the
    reorder level, an order fills it up to twice that level, unless one is open.
    """
    first, last = purchases.agg(F.min("date"), F.max("date")).first()
    once = purchases.distinct().withColumn("units", strict_long("units_sold")).where("units > 0")
    demand = once.groupBy("product_id", "date").agg(F.sum(F.col("units").cast("decimal(38,0)")).alias("demand")).where("date is not null")
    by_product = demand.groupBy("product_id").agg(F.map_from_entries(F.collect_list(F.struct("date", "demand"))).alias("demands")).withColumnRenamed("product_id", "name")
    total = lambda name: F.coalesce(F.sum(F.col(name).cast("decimal(38,0)")), F.lit(0)).cast("decimal(38,0)")
    products = stock.groupBy("product_id").agg(F.greatest(total("quantity_in_stock"), F.lit(0)).cast("decimal(38,0)").alias("stock"), total("reorder_level").alias("level"))
    start = F.struct("stock", "level", F.lit(0).cast("decimal(38,0)").alias("ordered"), F.lit(None).cast("date").alias("due"), F.lit(0).cast("bigint").alias("short"), F.lit(0).cast("bigint").alias("orders"))
    dates = F.array().cast("array<date>") if first is None else F.sequence(F.lit(first), F.lit(last))
    demand_on = lambda date: F.coalesce(F.try_element_at("demands", date), F.lit(0)).cast("decimal(38,0)")
    days = F.transform(dates, lambda date: F.struct(date.alias("date"), demand_on(date).alias("demand")))
    after = products.join(by_product, F.col("product_id").cast("string") == F.col("name"), "left").select("product_id", F.aggregate(days, start, lambda state, day: _one_day(state, day, lead)).alias("end"))
    return after.select("product_id", F.col("end.short").alias("days_short"), "end.orders", F.col("end.stock").cast("bigint").alias("final_stock"))


def reorder_simulation(spark: SparkSession, folder: str) -> DataFrame:
    """Which products run short if the recorded purchases meet today's stock and reorder levels."""
    return simulate_reorders(_stock(spark, folder), load(spark, folder, "purchases"))
