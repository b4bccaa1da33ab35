"""Physical plans: pushed filters, pruned columns, one shuffle per aggregation, no Python."""

from __future__ import annotations

import datetime as dt
import math
import uuid

import pytest

from storeledger import schemas
from storeledger.operators.summary import filter_days, sales_summary
from storeledger.plans import purchases, sales_lines, stock, summary, transactions
from storeledger.sinks import tables as sinks
from storeledger.sources.tables import load

READ_QUERIES = [
    getattr(module, name)
    for module, names in [
        (
            transactions,
            [
                "sales_summary_all_days",
                "late_txn_report",
                "txn_dedup",
                "table_null_profile",
                "vendor_location_activity",
                "division_margin",
                "location_refunds",
                "top_vendors_per_day",
                "vendor_rank_per_location",
                "vendor_rolling_7day_sales",
                "vendor_day_over_day_change",
                "vendor_monthly_summary",
                "location_hourly_profile",
                "vendor_daily_share",
                "sales_outlier_days",
                "approx_sales_quantiles_vendor",
                "heavy_hitter_vendors",
                "txn_stratified_sample",
            ],
        ),
        (summary, ["summary_weekly_rollup", "summary_reconcile"]),
        (
            purchases,
            [
                "units_rejects",
                "customer_product_rollup",
                "customer_top_products",
                "customer_retention_monthly",
                "shopper_activity",
                "orphan_purchases",
                "customer_id_variants",
                "product_daily_units",
                "approx_distinct_customers_daily",
            ],
        ),
        (sales_lines, ["promotion_revenue_split", "division_class_rollup", "weekday_revenue_profile"]),
        (stock, ["stock_demand_gap", "shoppers_clean", "stock_coverage_by_location"]),
    ]
    for name in names
]


def plan(spark, df, mode="formatted") -> str:
    return spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), mode)


def test_day_filter_reaches_the_scan(spark, data_root):
    txn = load(spark, str(data_root / "sf0.001"), "store_txn")
    df = sales_summary(filter_days(txn, "transaction_time", dt.date(2024, 3, 5), dt.date(2024, 3, 7)))
    text = plan(spark, df)
    assert "GreaterThanOrEqual(transaction_time,2024-03-05" in text
    assert "LessThan(transaction_time,2024-03-08" in text
    assert "ReadSchema: struct<vendor_id:bigint,location_id:bigint,cost:double,sales:double,transaction_time:timestamp>" in text


def test_summary_is_one_shuffle_between_partial_and_final(spark, data_root):
    df = transactions.sales_summary_all_days(spark, str(data_root / "sf0.001"))
    text = plan(spark, df, "simple")
    assert text.count("Exchange hashpartitioning") == 1
    assert "partial_sum" in text and "partial_avg" in text


@pytest.mark.parametrize("query", READ_QUERIES, ids=[q.__name__ for q in READ_QUERIES])
def test_no_python_evaluation(spark, data_root, query):
    text = plan(spark, query(spark, str(data_root / "sf0.001")), "simple")
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in text


def test_scan_reads_only_needed_columns(spark, data_root):
    df = transactions.division_margin(spark, str(data_root / "sf0.001"))
    text = plan(spark, df)
    assert "ReadSchema: struct<division_id:bigint,cost:double,sales:double>" in text


def test_repartitioning_changes_nothing(spark, data_root):
    txn = load(spark, str(data_root / "odd"), "store_txn")
    a = {tuple(r[:3]): r for r in sales_summary(txn).collect()}
    b = {tuple(r[:3]): r for r in sales_summary(txn.repartition(7, "sales")).collect()}
    assert a.keys() == b.keys()
    for key, row in a.items():
        for x, y in zip(row[3:], b[key][3:]):
            if x is None or y is None:
                assert x is None and y is None
            elif isinstance(x, float) and math.isnan(x):
                assert math.isnan(y)
            else:
                assert math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6)


def test_refresh_from_day_partitions_prunes_them(spark, scratch):
    ns = f"p_{uuid.uuid4().hex[:10]}"
    spark.sql(f"CREATE DATABASE `{ns}` LOCATION '{scratch / ns}'")
    txn_table, target = f"{ns}.txn", f"{ns}.summary"
    sinks.create_table(spark, txn_table, schemas.TXN_BY_DAY, ("date",))
    sinks.create_table(spark, target, schemas.SALES_SUMMARY, ("date",))
    utc = dt.timezone.utc
    rows = [
        (i, 1, 7, 1, 2, 1.0, float(i), dt.datetime(2024, 3, d, 12, tzinfo=utc), dt.datetime(2024, 3, d, 13, tzinfo=utc),
         dt.date(2024, 3, d))
        for i, d in enumerate([1, 2, 2, 3], start=1)
    ]
    sinks.append(spark.createDataFrame(rows, schemas.TXN_BY_DAY), txn_table)
    txn = spark.table(txn_table)
    day = dt.date(2024, 3, 2)
    pruned = filter_days(txn, "transaction_time", day, day).where("date BETWEEN DATE'2024-03-02' AND DATE'2024-03-02'")
    assert "PartitionFilters: [isnotnull(date" in plan(spark, sales_summary(pruned))
    summary.refresh_daily_summary(txn, target, day, day_column="date")
    got = [tuple(r) for r in sinks.read_declared(spark, target, schemas.SALES_SUMMARY).collect()]
    assert got == [(day, 7, 2, 5.0, 3.0, 2.0, 2, 1.0)]


@pytest.mark.parametrize(
    "query",
    [
        transactions.vendor_location_activity,
        transactions.vendor_monthly_summary,
        transactions.location_daily_summary,
        purchases.customer_purchase_span,
        purchases.daily_distinct_customers,
        sales_lines.promotion_revenue_split,
        stock.stock_coverage_by_location,
    ],
    ids=lambda q: q.__name__,
)
def test_distinct_counts_do_not_duplicate_rows(spark, data_root, query):
    text = plan(spark, query(spark, str(data_root / "sf0.001")), "simple")
    assert "Expand" not in text


def test_purchase_dedup_is_a_hash_aggregate(spark, data_root):
    text = plan(spark, purchases.purchases_dedup(spark, str(data_root / "sf0.001")), "simple")
    assert "HashAggregate" in text and "SortAggregate" not in text


def test_sample_reads_full_rows_once_without_shuffling_them_by_stratum(spark, data_root):
    text = plan(spark, transactions.txn_stratified_sample(spark, str(data_root / "sf0.001")), "simple")
    full_scans = [line for line in text.splitlines() if "FileScan parquet" in line and "landed_at" in line]
    assert len(full_scans) == 1
    # Where a join shuffles, it does so by a salt too, so a hot stratum is spread.
    joins = [line for line in text.splitlines() if "SortMergeJoin" in line or "ShuffledHashJoin" in line]
    assert all("_salt" in line for line in joins)
