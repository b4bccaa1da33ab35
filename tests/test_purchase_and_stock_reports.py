"""Purchase, sales-line, stock and shopper queries against their DuckDB statements."""

from __future__ import annotations

import pytest

from storeledger.plans import baskets as B
from storeledger.plans import purchases as P
from storeledger.plans import sales_lines as L
from storeledger.plans import stock as K
from tests.oracle import assert_same

CASES = [
    (P.drop_incomplete_purchases, P.DROP_INCOMPLETE_PURCHASES_SQL),
    (P.project_rename, P.PROJECT_RENAME_SQL),
    (P.parsed_units, P.PARSED_UNITS_SQL),
    (P.units_rejects, P.UNITS_REJECTS_SQL),
    (P.purchases_dedup, P.PURCHASES_DEDUP_SQL),
    (P.count_per_customer, P.COUNT_PER_CUSTOMER_SQL),
    (P.purchase_counts_query, P.PURCHASE_COUNTS_SQL),
    (P.purchase_counts_placeholder, P.PURCHASE_COUNTS_PLACEHOLDER_SQL),
    (P.customer_product_rollup, P.CUSTOMER_PRODUCT_ROLLUP_SQL),
    (P.purchase_fact_rows, P.PURCHASE_FACT_ROWS_SQL),
    (P.customer_product_compact, P.CUSTOMER_PRODUCT_COMPACT_SQL),
    (P.customer_product_merge, P.CUSTOMER_PRODUCT_UPSERT_SQL),
    (P.customer_purchase_span, P.CUSTOMER_PURCHASE_SPAN_SQL),
    (P.daily_distinct_customers, P.DAILY_DISTINCT_CUSTOMERS_SQL),
    (P.product_daily_units, P.PRODUCT_DAILY_UNITS_SQL),
    (P.customer_top_products, P.CUSTOMER_TOP_PRODUCTS_SQL),
    (P.customer_retention_monthly, P.CUSTOMER_RETENTION_MONTHLY_SQL),
    (P.shopper_activity, P.SHOPPER_ACTIVITY_SQL),
    (P.shopper_spend_by_location, P.SHOPPER_SPEND_BY_LOCATION_SQL),
    (P.shopper_age_band_spend, P.SHOPPER_AGE_BAND_SPEND_SQL),
    (P.orphan_purchases, P.ORPHAN_PURCHASES_SQL),
    (P.customer_id_variants, P.CUSTOMER_ID_VARIANTS_SQL),
    (L.weekday_revenue_profile, L.WEEKDAY_REVENUE_PROFILE_SQL),
    (L.promotion_revenue_split, L.PROMOTION_REVENUE_SPLIT_SQL),
    (L.vendor_returns_rate, L.VENDOR_RETURNS_RATE_SQL),
    (L.division_class_rollup, L.DIVISION_CLASS_ROLLUP_SQL),
    (L.vendor_daily_totals_from_lines, L.VENDOR_DAILY_TOTALS_FROM_LINES_SQL),
    (L.valid_sales_lines, L.VALID_SALES_LINES_SQL),
    (K.low_stock_report, K.LOW_STOCK_REPORT_SQL),
    (K.stock_coverage_by_location, K.STOCK_COVERAGE_BY_LOCATION_SQL),
    (K.stock_duplicate_pairs, K.STOCK_DUPLICATE_PAIRS_SQL),
    (K.stock_demand_gap, K.STOCK_DEMAND_GAP_SQL),
    (K.shoppers_clean, K.SHOPPERS_CLEAN_SQL),
    (K.shoppers_unknown_store, K.SHOPPERS_UNKNOWN_STORE_SQL),
    (K.stock_transfer_plan, K.STOCK_TRANSFER_PLAN_SQL),
    (L.promotion_effect, L.PROMOTION_EFFECT_SQL),
    (B.refund_matches, B.REFUND_MATCHES_SQL),
    (B.customer_sales_link, B.CUSTOMER_SALES_LINK_SQL),
    (B.products_bought_together, B.PRODUCTS_BOUGHT_TOGETHER_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, folder, query, sql):
    assert_same(query(spark, folder), sql, folder)
