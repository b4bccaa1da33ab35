"""Seed rows of the sales, customer, inventory, copy and transaction model.

These are the retail model's sample rows; a fresh namespace created by
``plans.transfer.seed_model_tables`` without other
sources is loaded with them.  Values are kept exactly as published.
"""

from __future__ import annotations

import datetime as dt

_UTC = dt.timezone.utc

# sales_lines: division, vendor, class, store, date, time, weekday, units,
# cost per unit, revenue, returns, discount, promotion.
SALES_LINES = [
    (101, 201, 301, 401, dt.date(2023, 6, 21), "14:30:00", 4, 200, 10.00, 3000.00, 5, 0.10, "P01"),
    (102, 202, 302, 402, dt.date(2023, 6, 20), "10:15:00", 3, 150, 12.00, 2250.00, 3, 0.15, "P02"),
    (103, 203, 303, 403, dt.date(2023, 6, 19), "16:45:00", 2, 180, 11.00, 2700.00, 2, 0.20, "P03"),
    (104, 204, 304, 404, dt.date(2023, 6, 18), "13:30:00", 1, 210, 9.50, 3150.00, 4, 0.05, "P04"),
    (105, 205, 305, 405, dt.date(2023, 6, 17), "15:45:00", 7, 230, 13.00, 3450.00, 1, 0.10, "P05"),
]

# customers: id, age, gender, home store.
CUSTOMERS = [
    ("C001", 25, "F", 401),
    ("C002", 35, "M", 402),
    ("C003", 45, "F", 403),
    ("C004", 30, "M", 404),
    ("C005", 40, "F", 405),
]

# inventory: product, store, on hand, reorder level.
INVENTORY = [
    (301, 401, 500, 100),
    (302, 402, 400, 150),
    (303, 403, 600, 200),
    (304, 404, 350, 100),
    (305, 405, 550, 150),
]

# source_table: the two text columns of the copy job.
SOURCE_TABLE = [
    ("value11", "value12"),
    ("value21", "value22"),
    ("value31", "value32"),
    ("value41", "value42"),
    ("value51", "value52"),
]


def _t(day: int, hour: int) -> dt.datetime:
    return dt.datetime(2023, 7, day, hour, 0, 0, tzinfo=_UTC)


# sales_txn: four days of four transactions (division, vendor, class, store,
# cost, sales, time), loaded one day at a time with a refresh after each.
SALES_TXN = [
    (1, 100, 200, 300, 50.0, 100.0, _t(1, 12)),
    (1, 100, 200, 300, 60.0, 120.0, _t(1, 13)),
    (2, 101, 201, 301, 70.0, 150.0, _t(1, 14)),
    (2, 101, 201, 301, 80.0, 200.0, _t(1, 15)),
    (1, 100, 200, 300, 90.0, 200.0, _t(2, 12)),
    (1, 100, 200, 300, 100.0, 220.0, _t(2, 13)),
    (2, 101, 201, 301, 110.0, 250.0, _t(2, 14)),
    (2, 101, 201, 301, 120.0, 300.0, _t(2, 15)),
    (1, 100, 200, 300, 130.0, 300.0, _t(3, 12)),
    (1, 100, 200, 300, 140.0, 320.0, _t(3, 13)),
    (2, 101, 201, 301, 150.0, 350.0, _t(3, 14)),
    (2, 101, 201, 301, 160.0, 400.0, _t(3, 15)),
    (1, 100, 200, 300, 170.0, 400.0, _t(4, 12)),
    (1, 100, 200, 300, 180.0, 420.0, _t(4, 13)),
    (2, 101, 201, 301, 190.0, 450.0, _t(4, 14)),
    (2, 101, 201, 301, 200.0, 500.0, _t(4, 15)),
]

SEED_ROWS = {
    "sales_lines": SALES_LINES,
    "customers": CUSTOMERS,
    "inventory": INVENTORY,
    "source_table": SOURCE_TABLE,
    "sales_txn": SALES_TXN,
}
