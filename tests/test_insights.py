import os

import pytest

from emporium.plans import insights as plans
from tests.helpers import assert_same_rows, duck_rows


@pytest.mark.parametrize("name", ["LEDGER_TRANSACTIONS", "ADDRESS_NET_FLOWS_ETHER", "LEDGER_DAILY_VOLUME",
                                  "CONSTRAINT_VIOLATIONS"])
def test_matches_sql(spark, small_dir, odd_dir, name):
    job = getattr(plans, name.lower())
    for d in (small_dir, odd_dir):
        assert_same_rows(job(spark, d), getattr(plans, name + "_SQL"), d)


def test_orders_snapshot_is_an_exact_copy(spark, small_dir, tmp_path):
    df = plans.orders_snapshot_load(spark, small_dir, str(tmp_path), parts=3)
    assert [f.dataType.simpleString() for f in df.schema.fields] == [
        "bigint", "decimal(18,4)", "string", "timestamp_ntz", "string", "string"]
    assert_same_rows(df, plans.ORDERS_SNAPSHOT_LOAD_SQL, small_dir)
    assert len([p for p in os.listdir(next((tmp_path / "shop_orders").iterdir())) if p.endswith(".parquet")]) == 3


def test_schema_mismatch_fails_fast(spark, tmp_path):
    from emporium.sources.tables import SchemaMismatch, read_table
    spark.createDataFrame([(1, "x")], "order_id int, price string").write.parquet(str(tmp_path / "shop_orders.parquet"))
    with pytest.raises(SchemaMismatch):
        read_table(spark, str(tmp_path), "shop_orders", strict=True)


def test_id_range_predicates_cover_every_id_once():
    from emporium.sources.jdbc import even_cut_points, id_range_predicates
    cuts = even_cut_points(5, 1000, 4)
    preds = id_range_predicates("id", cuts)
    ids = [None, -3, 5, 7, 250, 251, 500, 999, 1000, 5000]

    def holds(pred, v):
        if pred.endswith("IS NULL"):
            return v is None
        if v is None:
            return False
        return eval(pred.replace("id", "v").replace("AND", "and"))

    for v in ids:
        assert sum(holds(p, v) for p in preds) == 1


def test_sketches_within_tolerance(spark, mid_dir):
    exact = dict(duck_rows("""SELECT l.product_id, COUNT(DISTINCT o.customer_email) FROM order_lines l
                              JOIN shop_orders o USING (order_id) GROUP BY 1""", mid_dir))
    est = {r.product_id: r.buyers for r in plans.approx_distinct_buyers_per_product(spark, mid_dir).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[k] - v) <= 0.1 * v for k, v in exact.items())
    exact_dac = dict(duck_rows("""SELECT CAST(received_at AS DATE), COUNT(DISTINCT customer_email)
                                  FROM order_requests GROUP BY 1""", mid_dir))
    dac = {r.day: r.customers for r in plans.approx_daily_active_customers(spark, mid_dir).collect()}
    assert set(dac) == set(exact_dac) and all(abs(dac[k] - v) <= 0.1 * v for k, v in exact_dac.items())


def test_quantiles_rank_within_one_percent(spark, mid_dir):
    prices = {}
    for month, price in duck_rows("SELECT CAST(date_trunc('month', created_at) AS DATE), price FROM shop_orders",
                                  mid_dir):
        prices.setdefault(month, []).append(price)
    for r in plans.order_value_quantiles(spark, mid_dir).collect():
        values = sorted(prices[r.month])
        n = len(values)
        assert r.orders == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_heavy_hitters_rule(spark, mid_dir):
    shares = dict(duck_rows("""SELECT product_id, COUNT(*) / (SELECT COUNT(*) FROM order_lines)
                               FROM order_lines GROUP BY 1""", mid_dir))
    got = {r.product_id: r.share for r in plans.heavy_hitter_products(spark, mid_dir).collect()}
    assert {k for k, s in shares.items() if s >= 0.01} <= set(got)
    assert all(shares[k] >= 0.009 and abs(s - shares[k]) <= 0.1 * shares[k] for k, s in got.items())
