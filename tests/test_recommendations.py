"""Recommendations and repeat purchases, measured on purchases that the jobs did not see."""

from __future__ import annotations

import bisect
import datetime as dt
import random
import re

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tillroll.operators import cleaning, recommendations
from tillroll.operators.baskets import baskets
from tillroll.plans import landing, reports
from tillroll.plans.tables import retail_landing

COLUMNS = "customer_id long, invoice_no string, stock_code string, invoice_date timestamp_ntz, is_cancellation boolean"


def made_up_shoppers(seed=3):
    """Made-up purchases: each customer buys within one of eight ranges, plus products that everybody buys.

    Returns the lines and, per customer, later purchases that the lines do not hold.
    """
    rng = random.Random(seed)
    lines, later = [], {}
    for customer in range(320):
        taste = [f"T{customer % 8}-{i}" for i in range(12)]
        wanted = rng.sample(taste, 9)
        later[customer] = set(wanted[6:])
        for order in range(2):
            day = dt.datetime(2021, 3, 1 + rng.randrange(28), 12)
            products = wanted[order * 3 : order * 3 + 3] + [f"ALL-{rng.randrange(20)}"]
            lines += [(customer, f"{customer}-{order}", code, day, False) for code in products]
    return lines, later


def test_recommendations_beat_the_most_popular_products(spark):
    lines, later = made_up_shoppers()
    df = spark.createDataFrame(lines, COLUMNS).cache()
    rows = recommendations.recommendations_of(recommendations.owned_products(df), baskets(df), k=5).collect()
    hits = sum(r.stock_code in later[r.customer_id] for r in rows)

    counts = {}
    owned = {}
    for customer, _, code, _, _ in lines:
        counts[code] = counts.get(code, 0) + 1
        owned.setdefault(customer, set()).add(code)
    popular = sorted(counts, key=lambda code: (-counts[code], code))
    popular_hits = sum(
        code in later[c] for c in owned for code in [p for p in popular if p not in owned[c]][:5]
    )
    assert len(rows) == 5 * len(owned)
    assert hits > 3 * popular_hits and hits > 0.4 * sum(map(len, later.values()))


def test_more_purchases_are_dealt_over_more_tasks(spark, monkeypatch):
    lines, _ = made_up_shoppers()
    df = spark.createDataFrame(lines, COLUMNS).cache()
    owned = recommendations.owned_products(df)
    expected = recommendations.recommendations_of(owned, baskets(df), k=5).collect()
    monkeypatch.setattr(cleaning, "LINES_PER_PARTITION", 1000)
    result = recommendations.recommendations_of(owned, baskets(df), k=5)
    tasks = -(-10 * owned.count() // 1000)
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert tasks > 8
    assert re.search(rf"hashpartitioning\(customer_id#\d+L?, {tasks}\)", plan)
    assert re.search(rf"hashpartitioning\(customer_id#\d+L?, stock_code#\d+, {tasks}\)", plan)
    assert {(r.customer_id, r.stock_code) for r in result.collect()} == {(r.customer_id, r.stock_code) for r in expected}


def test_customers_without_links_get_best_sellers_they_lack(spark):
    day = dt.datetime(2021, 3, 1)
    lines = [
        (1, "a", "X", day, False),
        (None, "b", "X", day, False),
        (None, "b", "Y", day, False),
        (None, "c", "Y", day, False),
        (None, "d", "Z", day, False),
        (2, "Ce", "Y", day, True),  # returned, so known to the customer
    ]
    df = spark.createDataFrame(lines, COLUMNS)
    rows = recommendations.recommendations_of(recommendations.owned_products(df), baskets(df), k=2).collect()
    assert {(r.customer_id, r.rank, r.stock_code) for r in rows} == {(1, 1, "Y"), (1, 2, "Z"), (2, 1, "X"), (2, 2, "Z")}


def test_every_identified_customer_gets_ten_new_products(spark, small_dir):
    lines = retail_landing(spark, small_dir)
    result = reports.product_recommendations(spark, small_dir).cache()
    per_customer = result.groupBy("customer_id").agg(F.sort_array(F.collect_list("rank")).alias("ranks")).collect()
    assert len(per_customer) == lines.agg(F.count_distinct("customer_id")).first()[0]
    n_sold = lines.where("NOT is_cancellation").select("stock_code").distinct().count()
    for r in per_customer:
        assert r.ranks == list(range(1, len(r.ranks) + 1)) and len(r.ranks) <= 10
    assert n_sold < 20 or sum(len(r.ranks) == 10 for r in per_customer) > 0.9 * len(per_customer)
    assert result.join(recommendations.owned_products(lines), ["customer_id", "stock_code"]).isEmpty()


def share_of_pairs_in_order(scored):
    """Share of (buyer, non-buyer) pairs in which the buyer scores higher; ties count half."""
    buyers = [s for s, bought in scored if bought]
    others = sorted(s for s, bought in scored if not bought)
    wins = sum((bisect.bisect_left(others, s) + bisect.bisect_right(others, s)) / 2 for s in buyers)
    return wins / (len(buyers) * len(others))


def test_propensity_on_the_following_month(spark):
    folder = f"{data_root()}/sf0.1"
    chances = reports.purchase_propensity(spark, folder)
    lines = retail_landing(spark, folder).where("customer_id IS NOT NULL AND NOT is_cancellation")
    as_of = retail_landing(spark, folder).agg(F.max("invoice_date").cast("date")).first()[0]
    orders = lines.groupBy("customer_id").agg(F.count_distinct("invoice_no").alias("n_orders"))
    after = F.datediff(F.col("invoice_date").cast("date"), F.lit(as_of)).between(1, 30)
    buyers = landing.cleaned(spark, folder).where(~F.col("is_cancellation") & after).select("customer_id").distinct()
    rows = (
        chances.join(orders, "customer_id")
        .join(buyers.withColumn("bought", F.lit(True)), "customer_id", "left")
        .collect()
    )
    assert len(rows) == orders.count()
    by_chance = share_of_pairs_in_order([(r.buy_probability, r.bought) for r in rows])
    by_orders = share_of_pairs_in_order([(r.n_orders, r.bought) for r in rows])
    assert by_chance >= by_orders - 0.02, (by_chance, by_orders)
    share = sum(bool(r.bought) for r in rows) / len(rows)
    assert sum(r.buy_probability for r in rows) / len(rows) == pytest.approx(share, abs=0.05)


def test_propensity_without_a_past(spark):
    lines = [(1, "a", "X", dt.datetime(2021, 3, 1), False), (2, "Cb", "X", dt.datetime(2021, 3, 1), True)]
    history = recommendations.purchase_history(spark.createDataFrame(lines, COLUMNS))
    assert [tuple(r) for r in recommendations.propensities_of(history).collect()] == [(1, 0.5)]
    nothing = recommendations.purchase_history(spark.createDataFrame([], COLUMNS))
    assert recommendations.propensities_of(nothing).isEmpty()
