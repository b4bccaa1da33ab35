"""Transaction reports against their DuckDB statements, on odd and small tables."""

from __future__ import annotations

import pytest

from storeledger.plans import summary as S
from storeledger.plans import transactions as T
from tests.oracle import assert_same

CASES = [
    (T.sales_summary_all_days, T.SALES_SUMMARY_ALL_DAYS_SQL),
    (T.filter_day_rows, T.FILTER_DAY_ROWS_SQL),
    (T.txn_utc_dates, T.TXN_UTC_DATES_SQL),
    (T.late_txn_report, T.LATE_TXN_REPORT_SQL),
    (T.txn_dedup, T.TXN_DEDUP_SQL),
    (T.table_null_profile, T.TABLE_NULL_PROFILE_SQL),
    (T.vendor_location_activity, T.VENDOR_LOCATION_ACTIVITY_SQL),
    (T.division_margin, T.DIVISION_MARGIN_SQL),
    (T.location_refunds, T.LOCATION_REFUNDS_SQL),
    (T.top_vendors_per_day, T.TOP_VENDORS_PER_DAY_SQL),
    (T.vendor_rank_per_location, T.VENDOR_RANK_PER_LOCATION_SQL),
    (T.vendor_rolling_7day_sales, T.VENDOR_ROLLING_7DAY_SALES_SQL),
    (T.vendor_day_over_day_change, T.VENDOR_DAY_OVER_DAY_CHANGE_SQL),
    (T.vendor_monthly_summary, T.VENDOR_MONTHLY_SUMMARY_SQL),
    (T.location_hourly_profile, T.LOCATION_HOURLY_PROFILE_SQL),
    (T.vendor_daily_share, T.VENDOR_DAILY_SHARE_SQL),
    (T.sales_outlier_days, T.SALES_OUTLIER_DAYS_SQL),
    (T.heavy_hitter_vendors, T.HEAVY_HITTER_VENDORS_SQL),
    (T.location_daily_summary, T.LOCATION_DAILY_SUMMARY_SQL),
    (S.summary_weekly_rollup, S.SUMMARY_WEEKLY_ROLLUP_SQL),
    (S.summary_vendor_totals, S.SUMMARY_VENDOR_TOTALS_SQL),
    (S.summary_reconcile, S.SUMMARY_RECONCILE_SQL),
    (T.daily_sales_restatements, T.DAILY_SALES_RESTATEMENTS_SQL),
    (T.txn_gap_fill, T.TXN_GAP_FILL_SQL),
    (T.daily_interval_check, T.DAILY_INTERVAL_CHECK_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, folder, query, sql):
    assert_same(query(spark, folder), sql, folder)
