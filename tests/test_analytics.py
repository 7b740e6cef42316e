"""Analytics checked against brute-force versions computed in plain Python over the same rows."""

from __future__ import annotations

import collections
import datetime as dt
import math

import pytest

from tillroll.operators import baskets, matching, sketches
from tillroll.operators.staging import stg_lines
from tillroll.plans.tables import retail_landing
from tillroll.schema import LANDING_SCHEMA

T0 = dt.datetime(2021, 9, 1, 9, 0)


def rows_of(df):
    return [r.asDict() for r in df.collect()]


def brute_fifo(stg_rows):
    by_key = collections.defaultdict(list)
    for r in stg_rows:
        if r["customer_id"] is not None:
            by_key[(r["customer_id"], r["stock_code"])].append(r)
    out = {}
    for lines in by_key.values():
        sales = sorted(
            (r for r in lines if not r["is_cancellation"] and r["quantity"] > 0),
            key=lambda r: (r["invoice_date"], r["order_line_id"]),
        )
        left = [s["quantity"] for s in sales]
        for c in sorted((r for r in lines if r["is_cancellation"]), key=lambda r: (r["invoice_date"], r["order_line_id"])):
            want, taken = max(-c["quantity"], 0), 0
            for i, s in enumerate(sales):
                if s["invoice_date"] > c["invoice_date"] or taken == want:
                    break
                take = min(left[i], want - taken)
                left[i] -= take
                taken += take
            out[c["order_line_id"]] = (-c["quantity"], taken, -c["quantity"] - taken)
    return out


def brute_match(stg_rows, days=90):
    out = {}
    sales = [r for r in stg_rows if not r["is_cancellation"] and r["customer_id"] is not None]
    for c in stg_rows:
        if not c["is_cancellation"] or c["customer_id"] is None:
            continue
        found = [
            s
            for s in sales
            if s["customer_id"] == c["customer_id"]
            and s["stock_code"] == c["stock_code"]
            and c["invoice_date"] - dt.timedelta(days=days) <= s["invoice_date"] <= c["invoice_date"]
        ]
        best = max(found, key=lambda s: (s["invoice_date"], s["order_line_id"]), default=None)
        out[c["order_line_id"]] = (
            None if best is None else best["order_line_id"],
            None if best is None else (c["invoice_date"].date() - best["invoice_date"].date()).days,
        )
    return out


def made_up_lines(spark):
    """Sales and cancellations of two customers, with ties in time and quantities that do not fit."""

    def ln(inv, qty, ts, cust=5, code="P", price=1.0):
        return (inv, code, "x", qty, ts, price, cust, "UK", "s/f.csv", inv.startswith("C"))

    rows = [
        ln("1", 3, T0),
        ln("2", 2, T0 + dt.timedelta(hours=1)),
        ln("C3", -4, T0 + dt.timedelta(hours=1)),
        ln("C4", -1, T0 + dt.timedelta(hours=1)),
        ln("C5", -5, T0 + dt.timedelta(days=1)),
        ln("6", 10, T0 + dt.timedelta(days=2)),
        ln("C7", -2, T0 + dt.timedelta(days=200)),
        ln("C8", 3, T0 + dt.timedelta(days=201)),
        ln("9", 1, T0, cust=None),
        ln("C10", -1, T0 + dt.timedelta(hours=2), cust=None),
        ln("C11", -2, T0, cust=6, code="Q"),
    ]
    return stg_lines(spark.createDataFrame(rows, LANDING_SCHEMA))


@pytest.fixture(scope="module")
def small_stg(spark, small_dir):
    return stg_lines(retail_landing(spark, small_dir))


def test_fifo_on_made_up_lines(spark):
    stg = made_up_lines(spark)
    got = {r["order_line_id"]: (r["cancelled_units"], r["matched_units"], r["unmatched_units"]) for r in rows_of(matching.allocate_cancellations_fifo(stg))}
    assert got == brute_fifo(rows_of(stg))
    by_invoice = {r["invoice_no"]: got[r["order_line_id"]] for r in rows_of(stg) if r["order_line_id"] in got}
    assert by_invoice["C3"][1] + by_invoice["C4"][1] == 5 and by_invoice["C5"] == (5, 0, 5)


def test_fifo_on_landing_table(spark, small_stg):
    got = {r["order_line_id"]: (r["cancelled_units"], r["matched_units"], r["unmatched_units"]) for r in rows_of(matching.allocate_cancellations_fifo(small_stg))}
    assert got == brute_fifo(rows_of(small_stg))


def test_match_on_made_up_lines_and_landing_table(spark, small_stg):
    for stg in (made_up_lines(spark), small_stg):
        got = {r["cancel_order_line_id"]: (r["sale_order_line_id"], r["days_between"]) for r in rows_of(matching.match_cancellations(stg))}
        assert got == brute_match(rows_of(stg))


def brute_components(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = collections.defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_co_purchase_groups_match_union_find(spark, small_dir):
    landing = retail_landing(spark, small_dir)
    got = {r["stock_code"]: (r["group_id"], r["group_size"]) for r in rows_of(baskets.product_co_purchase_groups(landing, 2))}
    sales = [r for r in rows_of(landing.select("invoice_no", "stock_code", "is_cancellation")) if not r["is_cancellation"]]
    per_invoice = collections.defaultdict(set)
    for r in sales:
        per_invoice[r["invoice_no"]].add(r["stock_code"])
    pair_count = collections.Counter()
    for codes in per_invoice.values():
        ordered = sorted(codes)
        for i, a in enumerate(ordered):
            for b in ordered[i + 1 :]:
                pair_count[(a, b)] += 1
    nodes = {r["stock_code"] for r in sales}
    expected = brute_components(nodes, [p for p, n in pair_count.items() if n >= 2])
    assert got == expected
    assert any(size > 1 for _, size in got.values())


def test_sketch_bounds(spark, small_dir):
    landing = retail_landing(spark, small_dir)
    rows = rows_of(landing)
    exact = collections.defaultdict(set)
    for r in rows:
        if r["customer_id"] is not None:
            exact[(r["invoice_date"].year, r["invoice_date"].month)].add(r["customer_id"])
    approx = {(r["year"], r["month"]): r["n_customers"] for r in rows_of(sketches.approx_distinct_customers_by_month(landing))}
    assert set(approx) == set(exact)
    assert all(abs(approx[k] - len(v)) <= 0.05 * len(v) for k, v in exact.items())

    prices = collections.defaultdict(list)
    for r in rows:
        if not r["is_cancellation"] and r["unit_price"] is not None:
            prices[r["stock_code"]].append(r["unit_price"])
    for r in rows_of(sketches.approx_price_quantiles(landing)):
        values = sorted(prices[r["stock_code"]])
        n = len(values)
        assert r["n_lines"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - math.ceil(q * n)) for k in ranks) <= 0.01 * n + 1

    counts = collections.Counter(r["stock_code"] for r in rows if not r["is_cancellation"])
    top = rows_of(sketches.approx_top_products(landing, 20))
    total = sum(counts.values())
    twentieth = sorted(counts.values(), reverse=True)[19]
    assert len(top) == 20
    assert all(abs(r["n_lines"] - counts[r["stock_code"]]) <= 0.001 * total for r in top)
    returned = {r["stock_code"] for r in top}
    assert all(c in returned for c, n in counts.items() if n > twentieth + 0.002 * total)
    assert all(counts[c] >= twentieth - 0.002 * total for c in returned)
