"""Declared schemas of every table the package reads or writes.

Reads always use these schemas, so a file whose columns differ fails instead
of yielding NULL columns (see ``sources.tables``).
"""

from __future__ import annotations

from pyspark.sql import types as T


_TYPES = {
    "BIGINT": T.LongType(),
    "INT": T.IntegerType(),
    "DOUBLE": T.DoubleType(),
    "STRING": T.StringType(),
    "DATE": T.DateType(),
    "TIMESTAMP": T.TimestampType(),
}


def _struct(spec: str) -> T.StructType:
    """A nullable StructType from ``"name TYPE, ..."`` (flat columns only)."""
    fields = []
    for item in spec.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


# Raw point-of-sale transactions as landed.
STORE_TXN = _struct(
    "txn_id BIGINT, division_id BIGINT, vendor_id BIGINT, class_id BIGINT, "
    "location_id BIGINT, cost DOUBLE, sales DOUBLE, transaction_time TIMESTAMP, "
    "landed_at TIMESTAMP"
)

# Purchase records for the customer jobs; units_sold is raw text.
PURCHASES = _struct(
    "purchase_id BIGINT, customer_id STRING, product_id STRING, revenue DOUBLE, "
    "units_sold STRING, date DATE"
)

# Daily sales lines by division, vendor, class and store.
DIVISION_SALES = _struct(
    "division_id BIGINT, vendor_id BIGINT, class_id BIGINT, location_id BIGINT, "
    "date DATE, time_of_day STRING, day_of_week BIGINT, units_sold BIGINT, "
    "cost_per_unit DOUBLE, revenue DOUBLE, returns BIGINT, discount DOUBLE, "
    "promotion_id STRING"
)

# Customer master.
SHOPPERS = _struct("customer_id STRING, age BIGINT, gender STRING, location_id BIGINT")

# On-hand stock per product and store.
STOCK_LEVELS = _struct(
    "product_id BIGINT, location_id BIGINT, quantity_in_stock BIGINT, reorder_level BIGINT"
)

# The daily summary target: one row per date, vendor and store.
SALES_SUMMARY = _struct(
    "date DATE, vendor_id BIGINT, location_id BIGINT, total_sales DOUBLE, "
    "max_sales DOUBLE, min_sales DOUBLE, transaction_count BIGINT, avg_cost DOUBLE"
)

# Customer-product totals target.
BUYING_PATTERNS = _struct(
    "customer_id STRING, product_id STRING, total_quantity BIGINT, "
    "total_spent DOUBLE, last_purchase_date DATE"
)

# Two text columns moved by the copy job.
COPY_TABLE = _struct("column1 STRING, column2 STRING")

# Per-customer counts of parsable purchases.
PURCHASE_COUNTS = _struct("customer_id STRING, total_purchases BIGINT")

# The fixed row the placeholder count job emits per customer group.
PLACEHOLDER_COUNTS = _struct(
    "customer_id BIGINT, total_purchases BIGINT, total_quantity BIGINT, "
    "total_spent DOUBLE, last_purchase_date DATE"
)

# Seeded model tables that no job reads.
SALES_LINES = DIVISION_SALES
CUSTOMERS = _struct("customer_id STRING, age BIGINT, gender STRING, location_id BIGINT")
INVENTORY = _struct(
    "product_id BIGINT, location_id BIGINT, quantity_in_stock BIGINT, reorder_level BIGINT"
)
SALES_TXN = _struct(
    "division_id BIGINT, vendor_id BIGINT, class_id BIGINT, location_id BIGINT, "
    "cost DOUBLE, sales DOUBLE, transaction_time TIMESTAMP"
)

# Table name -> schema for the folders of Parquet tables the queries read.
TABLES: dict[str, T.StructType] = {
    "store_txn": STORE_TXN,
    "purchases": PURCHASES,
    "division_sales": DIVISION_SALES,
    "shoppers": SHOPPERS,
    "stock_levels": STOCK_LEVELS,
    "summary_prior": SALES_SUMMARY,
    "patterns_prior": BUYING_PATTERNS,
    "copy_source": COPY_TABLE,
}

# The eight tables of the sales, customer, inventory, copy and summary model,
# with the column each is partitioned by (if any).
MODEL_TABLES: dict[str, tuple[T.StructType, tuple[str, ...]]] = {
    "sales_lines": (SALES_LINES, ()),
    "customers": (CUSTOMERS, ()),
    "inventory": (INVENTORY, ()),
    "buying_patterns": (BUYING_PATTERNS, ()),
    "source_table": (COPY_TABLE, ()),
    "target_table": (COPY_TABLE, ()),
    "sales_txn": (SALES_TXN, ()),
    "sales_summary": (SALES_SUMMARY, ("date",)),
}

# Targets of the ingest jobs: clean rows by day, and quarantines with a reason.
TXN_BY_DAY = T.StructType(STORE_TXN.fields + [T.StructField("date", T.DateType(), True)])
TXN_QUARANTINE = T.StructType(STORE_TXN.fields + [T.StructField("reason", T.StringType(), True)])
PURCHASES_USABLE = _struct(
    "purchase_id BIGINT, customer_id STRING, product_id STRING, revenue DOUBLE, units BIGINT, date DATE"
)
PURCHASES_QUARANTINE = T.StructType(PURCHASES.fields + [T.StructField("reason", T.StringType(), True)])
LINES_QUARANTINE = T.StructType(DIVISION_SALES.fields + [T.StructField("reason", T.StringType(), True)])
UNITS_REJECTS = _struct("purchase_id BIGINT, customer_id STRING, units_sold STRING, reason STRING")

# Stream targets: landed transaction history and updates of windowed sales.
TXN_HISTORY = T.StructType(TXN_BY_DAY.fields + [T.StructField("batch_id", T.LongType(), True)])
WINDOW_SALES = _struct("stretch_start TIMESTAMP, vendor_id BIGINT, transaction_count BIGINT, total_sales DOUBLE, window_micros BIGINT, slide_micros BIGINT")
STORE_SESSIONS = _struct("location_id BIGINT, opened_at TIMESTAMP, closed_at TIMESTAMP, transaction_count BIGINT, total_sales DOUBLE")
SESSION_PIECES = T.StructType(STORE_SESSIONS.fields + [T.StructField("batch_id", T.LongType(), True)])

# What an erasure of customers removes from each table.
ERASURES = _struct("customer_id STRING, last_seen DATE, master_rows BIGINT, purchase_rows BIGINT, total_rows BIGINT")
