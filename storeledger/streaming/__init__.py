"""Structured Streaming jobs that keep tables current as files land."""

from storeledger.streaming.jobs import (
    dedup_transactions,
    maintain_daily_summary,
    maintain_purchase_counts,
    maintain_window_sales,
)

__all__ = [
    "dedup_transactions",
    "maintain_daily_summary",
    "maintain_purchase_counts",
    "maintain_window_sales",
]
