"""Queries over the daily sales lines ``division_sales``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storeledger.functions.dates import weekday_number
from storeledger.functions.text import promotion_code
from storeledger.operators.cleaning import split_by_checks
from storeledger.plans import sqltext as sql
from storeledger.sources.tables import load

# A time of day written exactly as HH:mm:ss on a 24-hour clock.
TIME_OF_DAY = r"\A([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "division_sales")


def weekday_revenue_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, units and revenue by the weekday of the business date (Sunday = 1).

    The stored weekday is not trusted; lines where it disagrees are counted.
    """
    lines = _lines(spark, folder).where(F.col("date").isNotNull())
    wd = weekday_number("date")
    return lines.groupBy(wd.cast("int").alias("day_of_week")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("units_sold").alias("units"),
        F.sum("revenue").alias("revenue"),
        F.count_if(F.col("day_of_week").isNotNull() & (F.col("day_of_week") != wd)).alias("mismatched_lines"),
    )


WEEKDAY_REVENUE_PROFILE_SQL = """
SELECT CAST(dayofweek(date) + 1 AS INTEGER) AS day_of_week, CAST(COUNT(*) AS BIGINT) AS lines,
       SUM(units_sold) :: BIGINT AS units, SUM(revenue) AS revenue,
       CAST(COUNT(*) FILTER (WHERE day_of_week IS NOT NULL AND day_of_week <> dayofweek(date) + 1) AS BIGINT)
         AS mismatched_lines
FROM division_sales WHERE date IS NOT NULL GROUP BY 1
"""


def promotion_revenue_split(spark: SparkSession, folder: str) -> DataFrame:
    """Per vendor: promoted versus plain lines and revenue, and distinct promotion codes."""
    lines = _lines(spark, folder)
    per_code = lines.groupBy("vendor_id", promotion_code("promotion_id").alias("_code")).agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("revenue").alias("_revenue")
    )
    promoted = F.col("_code").isNotNull()
    return per_code.groupBy("vendor_id").agg(
        F.coalesce(F.sum(F.when(promoted, F.col("_lines"))), F.lit(0)).alias("promo_lines"),
        F.sum(F.when(promoted, F.col("_revenue"))).alias("promo_revenue"),
        F.coalesce(F.sum(F.when(~promoted, F.col("_lines"))), F.lit(0)).alias("plain_lines"),
        F.sum(F.when(~promoted, F.col("_revenue"))).alias("plain_revenue"),
        F.count("_code").alias("promotions"),
    )


PROMOTION_REVENUE_SPLIT_SQL = f"""
WITH l AS (SELECT vendor_id, revenue,
                  NULLIF(upper({sql.strip_space('promotion_id')}), '')
                    AS code
           FROM division_sales)
SELECT vendor_id, CAST(COUNT(*) FILTER (WHERE code IS NOT NULL) AS BIGINT) AS promo_lines,
       SUM(revenue) FILTER (WHERE code IS NOT NULL) AS promo_revenue,
       CAST(COUNT(*) FILTER (WHERE code IS NULL) AS BIGINT) AS plain_lines,
       SUM(revenue) FILTER (WHERE code IS NULL) AS plain_revenue,
       CAST(COUNT(DISTINCT code) AS BIGINT) AS promotions
FROM l GROUP BY 1
"""


def vendor_returns_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Per vendor: units sold, units returned and returned / sold."""
    lines = _lines(spark, folder).where(F.col("units_sold").isNotNull() & F.col("returns").isNotNull())
    agg = lines.groupBy("vendor_id").agg(F.sum("units_sold").alias("units"), F.sum("returns").alias("returned"))
    rate = F.when(F.col("units") > 0, F.col("returned").cast("double") / F.col("units"))
    return agg.withColumn("return_rate", rate)


VENDOR_RETURNS_RATE_SQL = """
SELECT vendor_id, SUM(units_sold) :: BIGINT AS units, SUM(returns) :: BIGINT AS returned,
       CASE WHEN SUM(units_sold) > 0 THEN SUM(returns) / SUM(units_sold) END AS return_rate
FROM division_sales WHERE units_sold IS NOT NULL AND returns IS NOT NULL GROUP BY 1
"""


def division_class_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, units and revenue per division and class, with division subtotals and a total."""
    lines = _lines(spark, folder)
    # Aggregate to one row per division and class first; the rollup then runs
    # over those rows instead of repeating every sales line per level.
    per_class = lines.groupBy("division_id", "class_id").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.sum("units_sold").alias("_units"),
        F.sum("revenue").alias("_revenue"),
    )
    agg = per_class.rollup("division_id", "class_id").agg(
        F.grouping_id().alias("_g"),
        F.sum("_lines").alias("lines"),
        F.sum("_units").alias("units"),
        F.sum("_revenue").alias("revenue"),
    )
    level = (
        F.when(F.col("_g") == 0, F.lit("class")).when(F.col("_g") == 1, F.lit("division")).otherwise(F.lit("total"))
    )
    return agg.select(level.alias("level"), "division_id", "class_id", "lines", "units", "revenue")


DIVISION_CLASS_ROLLUP_SQL = """
SELECT CASE GROUPING(division_id, class_id) WHEN 0 THEN 'class' WHEN 1 THEN 'division' ELSE 'total' END AS level,
       division_id, class_id, CAST(COUNT(*) AS BIGINT) AS lines, SUM(units_sold) :: BIGINT AS units,
       SUM(revenue) AS revenue
FROM division_sales GROUP BY ROLLUP (division_id, class_id)
"""


def vendor_daily_totals_from_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per date, vendor and store: lines, units, revenue, returns and average discount."""
    lines = _lines(spark, folder)
    return lines.groupBy("date", "vendor_id", "location_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("units_sold").alias("units"),
        F.sum("revenue").alias("revenue"),
        F.sum("returns").alias("returns"),
        F.avg("discount").alias("avg_discount"),
    )


VENDOR_DAILY_TOTALS_FROM_LINES_SQL = """
SELECT date, vendor_id, location_id, CAST(COUNT(*) AS BIGINT) AS lines, SUM(units_sold) :: BIGINT AS units,
       SUM(revenue) AS revenue, SUM(returns) :: BIGINT AS returns, AVG(discount) AS avg_discount
FROM division_sales GROUP BY 1, 2, 3
"""


def validate_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split sales lines into valid lines and quarantined lines with the first failing reason."""
    return split_by_checks(
        lines,
        [
            ("missing_date", F.col("date").isNotNull()),
            ("bad_time", F.col("time_of_day").isNull() | F.col("time_of_day").rlike(TIME_OF_DAY)),
            (
                "bad_day_of_week",
                F.col("day_of_week").isNull() | (F.col("day_of_week") == weekday_number("date")),
            ),
        ],
    )


def valid_sales_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The sales lines that pass the date, time and weekday checks."""
    return validate_lines(_lines(spark, folder))[0]


VALID_SALES_LINES_SQL = """
SELECT * FROM division_sales
WHERE date IS NOT NULL
  AND (time_of_day IS NULL OR regexp_full_match(time_of_day, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]'))
  AND (day_of_week IS NULL OR day_of_week = dayofweek(date) + 1)
"""


def promotion_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Per promotion: units sold against what the same vendors sell on lines without a promotion.

    Lines are reduced to one row per vendor and promotion first; a vendor's
    plain lines are one of its rows.
    """
    lines = load(spark, folder, "division_sales").where(F.col("vendor_id").isNotNull() & F.col("units_sold").isNotNull())
    sold = lines.groupBy("vendor_id", promotion_code("promotion_id").alias("promotion_code")).agg(F.count(F.lit(1)).alias("lines"), F.sum("units_sold").alias("units"))
    plain = F.when(F.col("promotion_code").isNull(), F.col("units") / F.col("lines"))
    usual = sold.withColumn("usual", F.max(plain).over(Window.partitionBy("vendor_id")))
    effect = usual.where("promotion_code IS NOT NULL AND usual IS NOT NULL").groupBy("promotion_code").agg(
        F.sum("lines").alias("lines"), F.sum("units").alias("units"), F.sum(F.col("lines") * F.col("usual")).alias("expected_units")
    )
    return effect.withColumn("effect", F.when(F.col("expected_units") > 0, F.col("units") / F.col("expected_units")))


PROMOTION_EFFECT_SQL = f"""
WITH l AS (SELECT vendor_id, units_sold, NULLIF(UPPER({sql.strip_space("promotion_id")}), '') AS promotion_code
           FROM division_sales WHERE vendor_id IS NOT NULL AND units_sold IS NOT NULL),
     u AS (SELECT vendor_id, AVG(units_sold) AS usual FROM l WHERE promotion_code IS NULL GROUP BY 1)
SELECT promotion_code, COUNT(*) AS lines, CAST(SUM(units_sold) AS BIGINT) AS units, SUM(usual) AS expected_units,
       CASE WHEN SUM(usual) > 0 THEN SUM(units_sold) / SUM(usual) END AS effect
FROM l JOIN u USING (vendor_id) WHERE promotion_code IS NOT NULL GROUP BY 1
"""
