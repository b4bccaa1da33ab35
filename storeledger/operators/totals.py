"""Customer-product totals: rollup, merge into an existing table, compaction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.functions.numbers import exact_long_sum, strict_long
from storeledger.operators.cleaning import complete

KEYS = ("customer_id", "product_id")
TOTALS_COLUMNS = ("customer_id", "product_id", "total_quantity", "total_spent", "last_purchase_date")

COMPLETE_PURCHASE = ("customer_id", "product_id", "revenue")


def complete_purchases(purchases: DataFrame) -> DataFrame:
    """Purchases whose customer, product and revenue are all present."""
    return purchases.where(complete(COMPLETE_PURCHASE))


def purchase_facts(purchases: DataFrame) -> DataFrame:
    """One totals-shaped fact row per complete purchase; no aggregation.

    total_spent is that one row's revenue; quantity and date stay NULL.
    """
    return complete_purchases(purchases).select(
        "customer_id",
        "product_id",
        F.lit(None).cast("bigint").alias("total_quantity"),
        F.col("revenue").alias("total_spent"),
        F.lit(None).cast("date").alias("last_purchase_date"),
    )


def _as_totals(purchases: DataFrame) -> DataFrame:
    """Complete purchases in the shape of totals rows, units parsed strictly."""
    return complete_purchases(purchases).select(
        "customer_id",
        "product_id",
        strict_long("units_sold").alias("total_quantity"),
        F.col("revenue").alias("total_spent"),
        F.col("date").alias("last_purchase_date"),
    )


def _combine(rows: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    return rows.groupBy(*KEYS, *extra_keys).agg(
        exact_long_sum("total_quantity").alias("total_quantity"),
        F.sum("total_spent").alias("total_spent"),
        F.max("last_purchase_date").alias("last_purchase_date"),
    )


def rollup(purchases: DataFrame) -> DataFrame:
    """Quantity, spend and last date per (customer_id, product_id) of complete purchases.

    Unparsable units are skipped (NULL when none parse).  Keys are compared as
    stored.  Partial aggregation combines hot shoppers before the shuffle.
    """
    return _combine(_as_totals(purchases))


def compact(totals: DataFrame, bucket_column: str | None = None) -> DataFrame:
    """Collapse appended totals rows to one row per key, every row counting.

    ``bucket_column`` (a function of the customer id) is carried through.
    """
    extra = (bucket_column,) if bucket_column else ()
    return _combine(totals.select(*TOTALS_COLUMNS, *extra), extra)


def merge(prior: DataFrame, purchases: DataFrame) -> DataFrame:
    """Accumulate new complete purchases into existing totals, one row per key.

    Both sides are reduced to rows of the same shape and combined in a single
    aggregation, so the merge is one shuffle and no join.
    """
    return _combine(prior.select(*TOTALS_COLUMNS).unionByName(_as_totals(purchases)))


def customer_bucket(customer_id, buckets: int):
    """Stable hash bucket of a customer id (NULL has its own bucket)."""
    return F.pmod(F.xxhash64(customer_id), F.lit(buckets)).cast("int")
