"""Approximate and random queries checked against brute-force answers."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import pyarrow.parquet as pq
import pytest

from storeledger.operators.sampling import stratified_sample
from storeledger.plans import purchases, transactions


def table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def _naive(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def test_distinct_customer_estimates_within_five_percent(spark, folder):
    exact: dict = {}
    rows: Counter = Counter()
    for r in table(folder, "purchases"):
        if r["date"] is None:
            continue
        rows[r["date"]] += 1
        if r["customer_id"] is not None:
            exact.setdefault(r["date"], set()).add(r["customer_id"])
    got = purchases.approx_distinct_customers_daily(spark, folder).collect()
    assert len(got) == len(rows)
    for r in got:
        true = len(exact.get(r["date"], ()))
        assert abs(r["customers_estimate"] - true) <= 0.05 * true
        assert r["purchase_rows"] == rows[r["date"]]


def test_sales_quantiles_within_rank_tolerance(spark, folder):
    values: dict = {}
    for r in table(folder, "store_txn"):
        if r["vendor_id"] is not None and r["sales"] is not None:
            values.setdefault(r["vendor_id"], []).append(r["sales"])
    got = transactions.approx_sales_quantiles_vendor(spark, folder).collect()
    assert {r["vendor_id"] for r in got} == set(values)
    for r in got:
        xs = sorted(values[r["vendor_id"]])
        n = len(xs)
        assert r["n"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo = max(1, math.floor(q * n - 0.01 * n))
            hi = min(n, math.ceil(q * n + 0.01 * n))
            positions = [i + 1 for i, x in enumerate(xs) if x == r[name]]
            assert any(lo <= p <= hi for p in positions), (r["vendor_id"], name, r[name])


def test_heavy_hitters_bounds(spark, folder):
    rows = table(folder, "store_txn")
    n = len(rows)
    counts = Counter(r["vendor_id"] for r in rows if r["vendor_id"] is not None)
    got = {r["vendor_id"]: r for r in transactions.heavy_hitter_vendors(spark, folder).collect()}
    must = {v for v, c in counts.items() if c >= 0.01 * n}
    assert must <= set(got)
    for v, r in got.items():
        assert counts[v] >= 0.009 * n
        assert abs(r["est_rows"] - counts[v]) <= 0.001 * n
        assert r["share"] == pytest.approx(r["est_rows"] / n)


def test_stratified_sample_exact_counts_on_tables(spark, folder):
    rows = table(folder, "store_txn")
    sizes = Counter(r["vendor_id"] for r in rows)
    sample = transactions.txn_stratified_sample(spark, folder)
    got = sample.collect()
    per = Counter(r["vendor_id"] for r in got)
    assert per == {v: math.ceil(0.01 * m) for v, m in sizes.items()}
    source = Counter(tuple(_naive(v) for v in r.values()) for r in rows)
    drawn = Counter(tuple(r) for r in got)
    assert all(source[k] >= c for k, c in drawn.items())
    again = Counter(tuple(r) for r in transactions.txn_stratified_sample(spark, folder).collect())
    assert again == drawn


def test_stratified_sample_hot_stratum_spans_many_buckets(spark):
    # One stratum holds a third of the rows and is cut into many small buckets.
    rows = [(i, 1 if i % 3 == 0 else (i % 50) + 2) for i in range(30_000)]
    df = spark.createDataFrame(rows, "id long, s long").repartition(8)
    out = stratified_sample(df, "s", 0.01, seed=5, bucket_rows=200)
    per = Counter(r["s"] for r in out.collect())
    sizes = Counter(s for _, s in rows)
    assert per == {s: math.ceil(0.01 * m) for s, m in sizes.items()}
    assert out.select("id").distinct().count() == out.count()


def test_stratified_sample_counts_repeated_rows_separately(spark):
    df = spark.createDataFrame([(1, "a")] * 250 + [(None, "b")] * 3, "s long, v string")
    out = stratified_sample(df, "s", 0.01, seed=1).collect()
    assert Counter(r["s"] for r in out) == {1: 3, None: 1}


def test_sampling_draws_are_roughly_uniform(spark):
    df = spark.createDataFrame([(i % 2, i) for i in range(2000)], "s long, id long")
    hits: Counter = Counter()
    for seed in range(30):
        for r in stratified_sample(df, "s", 0.05, seed=seed).select("id").collect():
            hits[r[0] < 1000] += 1
    assert 0.35 < hits[True] / sum(hits.values()) < 0.65
