"""Recommendations, forecasts, balances and misspelt names against plain versions."""

import collections
import datetime
import itertools
import math
import os
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from emporium.operators import recommendations
from emporium.operators.forecast import demand_forecast
from emporium.plans import insights, sales
from emporium.sources.tables import read_table
from tests.helpers import assert_same_rows


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01", "odd"])
def test_bought_together_matches_sql(spark, sf):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], sf)
    assert_same_rows(sales.bought_together(spark, folder), sales.BOUGHT_TOGETHER_SQL, folder)


def test_partners_equal_brute_force(spark, monkeypatch):
    draw = random.Random(3)
    baskets = [{1, *draw.sample(range(1, 40), draw.choice([1, 2, 5, 30]))} for _ in range(60)]
    lines = [(order, product) for order, basket in enumerate(baskets) for product in basket]
    df = spark.createDataFrame(lines + lines[:50] + [(None, 1), (5, None)], "order_id long, product_id long")
    orders = collections.Counter(p for _, p in lines)
    together = collections.Counter(pair for b in baskets for pair in itertools.permutations(b, 2))
    want = []
    for own in orders:
        partners = sorted((-Fraction(n * n, orders[own] * orders[q]), q, n) for (p, q), n in together.items() if p == own and n >= 3)
        want += [(own, rank, q, n, pytest.approx(math.sqrt(-s))) for rank, (s, q, n) in enumerate(partners[:5], 1)]
    assert sorted(map(tuple, recommendations.bought_together(df, min_together=3).collect())) == sorted(want, key=lambda r: r[:2])
    once = df.where("order_id is not null and product_id is not null").distinct()
    for block in (4, 64):
        pairs = recommendations.product_pairs(once, ["product_id"], block).groupBy("p.product_id", F.col("q.product_id").alias("q")).count()
        assert {(r.product_id, r.q): r["count"] for r in pairs.collect()} == {k: n for k, n in together.items() if k[0] < k[1]}


@pytest.mark.parametrize("month", [None, datetime.date(2026, 7, 15), datetime.date(2026, 3, 1)])
def test_forecast_beats_the_limit(spark, mid_dir, month):
    lines, orders = read_table(spark, mid_dir, "order_lines"), read_table(spark, mid_dir, "shop_orders")
    got = {r.product_id: r.forecast for r in sales.demand_forecast(spark, mid_dir, month).collect()}
    created = {r.order_id: r.created_at for r in orders.collect()}
    start = (month or max(created.values()).date()).replace(day=1)
    months = start.month - min(created.values()).month
    actual, before = collections.Counter(), collections.Counter()
    for r in lines.collect():
        day = created[r.order_id].date()
        if day < start:
            before[r.product_id] += r.quantity
        elif (day.year, day.month) == (start.year, start.month):
            actual[r.product_id] += r.quantity
    assert got.keys() == before.keys() and min(got.values()) > 0

    def deviance(forecast):
        return sum((actual[p] * math.log(actual[p] / f) if actual[p] else 0) - actual[p] + f for p, f in forecast.items())

    assert deviance(got) <= 1.05 * deviance({p: n / months for p, n in before.items()})
    # later orders change nothing
    early = {i for i, day in created.items() if day.date() < start}
    some = orders.where(F.col("order_id").isin(list(early)))
    assert {r.product_id: pytest.approx(r.forecast) for r in demand_forecast(lines, some, start).collect()} == got


def test_no_forecast_without_earlier_orders(spark, small_dir):
    assert sales.demand_forecast(spark, small_dir, datetime.date(2025, 1, 1)).count() == 0


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01", "odd"])
def test_balances_match_sql(spark, sf):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], sf)
    assert_same_rows(insights.account_balances(spark, folder), insights.ACCOUNT_BALANCES_SQL, folder)


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))
