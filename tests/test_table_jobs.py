"""Table jobs that break off, bad input lines, and plans against a plain greedy version."""

from __future__ import annotations

import datetime as dt
import random
import uuid
from collections import Counter

import pytest

from storeledger import schemas
from storeledger.operators.summary import SUMMARY_COLUMNS, sales_summary
from storeledger.plans import baskets, loads, nightly, transfer
from storeledger.plans.stock import simulate_reorders, transfer_plan
from storeledger.sinks import tables
from tests.oracle import assert_same


@pytest.fixture
def namespace(spark, scratch):
    name = f"jobs_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{scratch / name}'")
    return name


def rows_of(df):
    return Counter(map(tuple, df.collect()))


def test_nightly_run_that_breaks_off_is_completed(spark, namespace, monkeypatch):
    stored, target, quarantine = (f"{namespace}.{name}" for name in ("txn", "summary", "quarantine"))
    tables.create_table(spark, stored, schemas.TXN_BY_DAY, ["date"])
    tables.create_table(spark, target, schemas.SALES_SUMMARY, ["date"])
    tables.create_table(spark, quarantine, schemas.TXN_QUARANTINE)
    # Made-up transactions: two days, one replay, one without a time.
    at = lambda day: dt.datetime(2024, 3, day, 12, tzinfo=dt.timezone.utc)
    rows = [(1, 1, 1, 1, 1, 1.0, 5.0, at(1), at(1)), (2, 1, 1, 1, 1, 1.0, 6.0, at(1), at(3)), (2, 1, 1, 1, 1, 1.0, 6.0, at(1), at(3)), (3, 1, None, 1, 1, 1.0, None, at(2), at(3)), (4, 1, 1, 1, 1, 1.0, 1.0, None, at(3))]
    txn = spark.createDataFrame(rows, schemas.STORE_TXN)
    stale = [(dt.date(2024, 3, 1), 9, 9, 1.0, 1.0, 1.0, 1, 1.0), (dt.date(2024, 2, 1), 9, 9, 1.0, 1.0, 1.0, 1, 1.0)]
    tables.append(spark.createDataFrame(stale, schemas.SALES_SUMMARY), target)
    summary = lambda: rows_of(tables.read_declared(spark, target, schemas.SALES_SUMMARY))

    def broken(*_):
        raise OSError("made up for the test")

    with monkeypatch.context() as patch:
        patch.setattr(nightly, "replace_days", broken)
        with pytest.raises(OSError):
            nightly.run_nightly_sales(txn, stored, target, quarantine)
    assert summary() == Counter(stale)
    for _ in range(2):
        nightly.run_nightly_sales(txn, stored, target, quarantine)
        assert sorted(row["txn_id"] for row in spark.table(stored).collect()) == [1, 2, 3]
        assert [(row["txn_id"], row["reason"]) for row in spark.table(quarantine).collect()] == [(4, "null_time")]
        assert summary() == rows_of(sales_summary(txn.distinct()).where("date is not null").select(*SUMMARY_COLUMNS)) + Counter(stale[1:])


@pytest.mark.parametrize("line", ["2024-03-01,1,2,1.0,1.0,1.0,1", "2024-03-01,1,2,1.0,1.0,1.0,1,1.0,", "", "2024-02-30,1,2,,,,1,", "2024-03-01,9223372036854775808,2,,,,1,", "2024-03-01, 1,2,,,,1,", "2024-03-01,1,2,1.0d,,,1,", "2024-03-01,1.5,2,,,,1,"])
def test_a_bad_line_fails_the_whole_restore(spark, namespace, scratch, line):
    target, path = f"{namespace}.summary", str(scratch / uuid.uuid4().hex)
    tables.create_table(spark, target, schemas.SALES_SUMMARY, ["date"])
    good = "2024-03-01,-1,,1e3,Infinity,-0.5,7,"
    spark.createDataFrame([(good,)], "value string").write.text(path)
    transfer.restore_table(spark, path, target)
    restored = rows_of(tables.read_declared(spark, target, schemas.SALES_SUMMARY))
    assert restored == Counter([(dt.date(2024, 3, 1), -1, None, 1000.0, float("inf"), -0.5, 7, None)])
    spark.createDataFrame([(good,), (line,)], "value string").write.mode("append").text(path)
    with pytest.raises(Exception, match="a line needs 8 values|no (date|bigint|double) for"):
        transfer.restore_table(spark, path, target)
    assert rows_of(tables.read_declared(spark, target, schemas.SALES_SUMMARY)) == restored


def test_text_columns_are_not_exported(spark, tmp_path):
    with pytest.raises(TypeError, match="column1"):
        transfer.export_table(spark.createDataFrame([("a,b", "c")], schemas.COPY_TABLE), str(tmp_path / "export"))


def test_customer_master_grows_once(spark, namespace):
    master = f"{namespace}.customers"
    tables.create_table(spark, master, schemas.SHOPPERS)
    tables.append(spark.createDataFrame([(" c1", 30, "F", 1)], schemas.SHOPPERS), master)
    found = spark.createDataFrame([("C1 ",), ("c2",), (" C2\t",), (None,), (" ",)], "customer_id string")
    for _ in range(2):
        loads.complete_customer_master(master, found, found)
        assert rows_of(spark.table(master)) == Counter([(" c1", 30, "F", 1), ("C2", None, None, None)])


def test_report_of_an_empty_copy(spark, namespace):
    source, target = f"{namespace}.source", f"{namespace}.target"
    for table in (source, target):
        tables.create_table(spark, table, schemas.COPY_TABLE)
    assert rows_of(transfer.copy_report(spark, transfer.copy_table(spark, source, target))) == Counter([("column1", 0, 0), ("column2", 0, 0)])


def test_large_baskets_are_cut(spark, data_root, monkeypatch):
    monkeypatch.setattr(baskets, "BASKET_PART", 2)
    folder = str(data_root / "sf0.001")
    assert_same(baskets.products_bought_together(spark, folder), baskets.PRODUCTS_BOUGHT_TOGETHER_SQL, folder)


def greedy(stock):
    """(product, sender, receiver, units), by serving one receiver after the other."""
    for product in {row[0] for row in stock}:
        extra = sorted((-abs(quantity - level), store, quantity > level) for p, store, quantity, level in stock if p == product and quantity != level)
        spare, need = ([[store, -size] for size, store, sends in extra if sends is side] for side in (True, False))
        while spare and need:
            units = min(spare[0][1], need[0][1])
            yield product, spare[0][0], need[0][0], units
            for line in (spare, need):
                line[0][1] -= units
                if not line[0][1]:
                    line.pop(0)


def test_transfer_plan_is_greedy(spark):
    random.seed(3)
    stock = [(product, store, random.randint(-3, 12), random.randint(0, 9)) for product in range(40) for store in range(random.randint(1, 12))]
    odd = [(50, 1, 9, 1), (50, 1, 9, 1), (50, 2, 0, 5), (51, 1, None, 5), (51, 2, 9, 1), (52, 1, 2**62, -(2**62)), (52, 2, 0, 7)]
    plan = transfer_plan(spark.createDataFrame(stock + odd, schemas.STOCK_LEVELS))
    assert rows_of(plan) == Counter(greedy(stock)) + Counter([(52, 1, 2, 7)])


def test_an_erasure_that_breaks_off_is_completed(spark, namespace, monkeypatch):
    names = {"master": schemas.SHOPPERS, "bought": schemas.PURCHASES, "totals": schemas.BUYING_PATTERNS, "report": schemas.ERASURES}
    for name, schema in names.items():
        tables.create_table(spark, f"{namespace}.{name}", schema)
    old, new = dt.date(2024, 1, 1), dt.date(2024, 5, 1)
    # Made-up customers: one was seen long ago, one lately, one never.
    rows = [[("C1", 1, "F", 1), ("C2", 1, "F", 1), ("C3", 1, "F", 1)], [(1, " c1", "p", 1.0, "1", old), (2, "C2", "p", 1.0, "1", new), (3, None, "p", 1.0, "1", old)], [("C1", "p", 1, 1.0, None), ("c2", "p", 1, 1.0, old)]]
    for (name, schema), some in zip(names.items(), rows):
        tables.append(spark.createDataFrame(some, schema), f"{namespace}.{name}")
    run = lambda: loads.erase_customers(spark, *(f"{namespace}.{name}" for name in names), dt.date(2024, 4, 1))
    overwrite = loads.overwrite

    def broken(df, table):
        if table.endswith("totals"):
            raise OSError("made up for the test")
        overwrite(df, table)

    with monkeypatch.context() as patch:
        patch.setattr(loads, "overwrite", broken)
        with pytest.raises(OSError):
            run()
    for _ in range(2):
        run()
        ids = [sorted(str(row["customer_id"]) for row in spark.table(f"{namespace}.{name}").collect()) for name in names]
        assert ids == [["C2", "C3"], ["C2", "None"], ["c2"], ["C1"]]
        assert tuple(spark.table(f"{namespace}.report").first()) == ("C1", old, 1, 1, 1)


def replayed(start, level, demands, lead):
    stock, due, short, orders = max(start, 0), None, 0, 0
    for day, demand in enumerate(demands):
        if due and due[0] == day:
            stock, due = stock + due[1], None
        short += demand > stock
        stock = max(0, stock - demand)
        if stock <= level and not due and 2 * level - stock > 0:
            orders, due = orders + 1, (day + lead, 2 * level - stock)
    return short, orders, stock


def test_reorders_equal_a_plain_replay(spark):
    random.seed(4)
    days, products = 40, range(1, 30)
    demands = {product: [random.choice([0, 0, random.randint(1, 15)]) for _ in range(days)] for product in products}
    levels = {product: (random.randint(-5, 60), random.randint(0, 30)) for product in products}
    bought = [(product * 100 + day, "C1", str(product), 1.0, f"+{units}", dt.date(2024, 1, 1) + dt.timedelta(day)) for product in products for day, units in enumerate(demands[product])]
    odd = [(9001, "C1", "1", 1.0, "-5", dt.date(2024, 1, 1)), (9002, "C1", "01", 1.0, "500", dt.date(2024, 1, 1)), (9003, "C1", "1", 1.0, "5", None), bought[5]]
    stock = [(product, 1, *levels[product]) for product in products] + [(1, 2, None, None), (99, 1, None, None)]
    found = rows_of(simulate_reorders(spark.createDataFrame(stock, schemas.STOCK_LEVELS), spark.createDataFrame(bought + odd, schemas.PURCHASES)))
    assert found == Counter([(product, *replayed(*levels[product], demands[product], 7)) for product in products]) + Counter([(99, 0, 0, 0)])
