"""Strict parsing, completeness and quarantine splits on small built rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from storeledger import schemas
from storeledger.functions.numbers import exact_long_sum, parse_reason, strict_long
from storeledger.operators import cleaning, totals
from storeledger.plans.purchases import placeholder_counts, purchase_counts, usable_purchases

D = dt.date


def purchases_rows():
    # Dirty purchase records made up for the test: NULL ids, junk units text.
    return [
        (1, "A", "x", 10.0, "2", D(2024, 1, 1)),
        (2, "A", "x", 5.0, "+3", D(2024, 1, 3)),
        (3, "A", "y", None, "-1", D(2024, 1, 2)),
        (4, "B", "x", 7.5, "1.5", D(2024, 1, 2)),
        (5, "B", None, 1.0, " 4", D(2024, 1, 2)),
        (6, None, "x", 2.0, "1", D(2024, 1, 2)),
        (7, "C", "y", 0.0, None, D(2024, 1, 4)),
        (8, "C", "y", 3.0, "9223372036854775808", D(2024, 1, 5)),
    ]


@pytest.fixture()
def purchases(spark):
    return spark.createDataFrame(purchases_rows(), schemas.PURCHASES)


@pytest.mark.parametrize(
    "text,value,reason",
    [
        ("2", 2, None),
        ("+3", 3, None),
        ("-1", -1, None),
        ("0007", 7, None),
        ("-9223372036854775808", -9223372036854775808, None),
        ("9223372036854775807", 9223372036854775807, None),
        ("٣٤", 34, None),  # Arabic-Indic digits three, four
        ("１２", 12, None),  # full-width digits one, two
        ("\U0001d7cf\U0001d7d0", 12, None),  # mathematical bold digits one, two
        ("9223372036854775808", None, "overflow"),
        ("-9223372036854775809", None, "overflow"),
        ("1.5", None, "malformed"),
        (" 4", None, "malformed"),
        ("4 ", None, "malformed"),
        ("", None, "malformed"),
        ("n/a", None, "malformed"),
        ("--2", None, "malformed"),
        ("+", None, "malformed"),
        ("1_000", None, "malformed"),
        ("1e3", None, "malformed"),
        (None, None, "null"),
    ],
)
def test_strict_long(spark, text, value, reason):
    row = spark.createDataFrame([(text,)], "u string").select(
        strict_long("u").alias("v"), parse_reason("u").alias("r")
    ).first()
    assert row["v"] == value
    assert row["r"] == reason


def test_parsed_and_rejected_rows_partition_the_input(purchases):
    parsed = cleaning.parse_or_drop(purchases, "units_sold", ["purchase_id"], "units")
    rejects = cleaning.parse_rejects(purchases, "units_sold", ["purchase_id"])
    assert sorted(r[0] for r in parsed.collect()) == [1, 2, 3, 6]
    assert sorted((r[0], r[1]) for r in rejects.collect()) == [
        (4, "malformed"),
        (5, "malformed"),
        (7, "null"),
        (8, "overflow"),
    ]


def test_drop_incomplete_keeps_empty_zero_and_nan(spark):
    df = spark.createDataFrame(
        [("", "p", 0.0), ("c", "", float("nan")), ("c", None, 1.0), (None, "p", 1.0), ("c", "p", None)],
        "customer_id string, product_id string, revenue double",
    )
    kept = cleaning.drop_incomplete(df, ["customer_id", "product_id", "revenue"]).count()
    assert kept == 2


def test_purchase_counts_and_placeholder(purchases):
    counts = sorted(purchase_counts(purchases).collect(), key=lambda r: (r[0] is None, r[0]))
    assert [(r[0], r[1]) for r in counts] == [("A", 3), (None, 1)]
    fixed = placeholder_counts(purchases, D(2024, 6, 1)).collect()
    assert [tuple(r) for r in fixed] == [(1, 10, 0, 0.0, D(2024, 6, 1))] * 2


def test_rollup_matches_hand_worked_totals(purchases):
    got = {(r[0], r[1]): tuple(r[2:]) for r in totals.rollup(purchases).collect()}
    assert got == {
        ("A", "x"): (5, 15.0, D(2024, 1, 3)),
        ("B", "x"): (None, 7.5, D(2024, 1, 2)),
        ("C", "y"): (None, 3.0, D(2024, 1, 5)),
    }


def test_purchase_facts_keep_one_row_per_complete_purchase(purchases):
    facts = totals.purchase_facts(purchases).collect()
    assert sorted(r["total_spent"] for r in facts) == [0.0, 3.0, 5.0, 7.5, 10.0]
    assert all(r["total_quantity"] is None and r["last_purchase_date"] is None for r in facts)


def test_usable_split_reason_order(purchases):
    usable, bad = usable_purchases(purchases)
    assert sorted(r["purchase_id"] for r in usable.collect()) == [1, 2]
    reasons = {r["purchase_id"]: r["reason"] for r in bad.collect()}
    assert reasons == {
        3: "missing_revenue",
        4: "bad_units",
        5: "missing_product",
        6: "missing_customer",
        7: "bad_units",
        8: "bad_units",
    }


def test_merge_accumulates_prior_and_new(spark, purchases):
    prior = spark.createDataFrame(
        [("A", "x", 4, 1.0, D(2024, 2, 1)), ("A", "x", None, None, None), (None, None, 2, 2.0, None)],
        schemas.BUYING_PATTERNS,
    )
    got = {(r[0], r[1]): tuple(r[2:]) for r in totals.merge(prior, purchases).collect()}
    assert got[("A", "x")] == (9, 16.0, D(2024, 2, 1))
    assert got[(None, None)] == (2, 2.0, None)
    assert got[("C", "y")] == (None, 3.0, D(2024, 1, 5))


def test_exact_sum_is_null_only_when_total_overflows(spark):
    big = 9223372036854775807
    df = spark.createDataFrame([(1, big), (1, 1), (1, -2), (2, big), (2, 1)], "k int, v long")
    got = {r[0]: r[1] for r in df.groupBy("k").agg(exact_long_sum("v")).collect()}
    assert got == {1: big - 1, 2: None}


def test_split_by_checks_treats_null_condition_as_failed(spark):
    df = spark.createDataFrame([(1,), (None,)], "a int")
    good, bad = cleaning.split_by_checks(df, [("low", F.col("a") > 0)])
    assert good.count() == 1
    assert [r["reason"] for r in bad.collect()] == ["low"]
