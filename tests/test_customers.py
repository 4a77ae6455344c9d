"""Customer, courier-queue and quarantine reports, against SQL, plain Python and rows worked out by hand."""

import datetime
from collections import defaultdict
from decimal import Decimal

import pyarrow.parquet as pq

from emporium.operators import catalog as catalog_ops
from emporium.operators import customers as ops
from emporium.operators import orders as order_ops
from emporium.plans import customers, insights
from tests.helpers import assert_same_rows

ORDERS = "order_id long, price decimal(18,4), status string, created_at timestamp_ntz, customer_email string, buyer_address string"


def made_up_orders(spark, rows):
    """Orders from ``(id, price, status, time, email, address)``."""
    return spark.createDataFrame([(i, p and Decimal(p), s, t and datetime.datetime.fromisoformat(t), e, a)
                                  for i, p, s, t, e, a in rows], ORDERS)


def groups_by_search(rows):
    """Emails that reach each other through shared accounts, by walking from every email."""
    accounts, emails = defaultdict(set), defaultdict(set)
    for r in rows:
        if r["customer_email"] is not None:
            email = r["customer_email"].lower()
            accounts[email] |= {r["buyer_address"].lower()} if r["buyer_address"] else set()
            for a in accounts[email]:
                emails[a].add(email)
    group = {}
    for start in sorted(accounts):
        todo = [start]
        while todo:
            email = todo.pop()
            if email not in group:
                group[email] = start
                todo += [e for a in accounts[email] for e in emails[a]]
    return group, accounts


def test_retention_matches_sql(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        assert_same_rows(customers.customer_retention(spark, folder), customers.CUSTOMER_RETENTION_SQL, folder)


def test_retention_counts_quiet_months_and_ignores_case(spark):
    orders = made_up_orders(spark, [
        (1, "5", "CREATED", "2026-01-31 23:59:59", "a@x.com", None), (2, "7", "COMPLETE", "2026-03-01", "A@x.com", None),
        (3, "1", "PENDING", "2026-03-05", "b@x.com", None), (4, None, "PENDING", "2026-03-06", None, None)])
    got = {(r.cohort.month, r.month.month): (r.customers, r.active, r.spend) for r in ops.customer_retention(orders).collect()}
    assert got == {(1, 1): (1, 1, 5), (1, 2): (1, 0, 0), (1, 3): (1, 1, 7), (3, 3): (1, 1, 1)}
    assert ops.customer_retention(orders.limit(0)).collect() == []


def test_identity_groups_match_a_plain_search(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        rows = pq.read_table(f"{folder}/shop_orders.parquet").to_pylist()
        group, accounts = groups_by_search(rows)
        got = customers.customer_identity_groups(spark, folder).collect()
        assert {r.email: r.group_email for r in got} == group and len(got) == len(group)
        for r in got:
            members = [e for e, g in group.items() if g == r.group_email]
            theirs = [o for o in rows if o["customer_email"] is not None and group[o["customer_email"].lower()] == r.group_email]
            assert (r.emails, r.orders) == (len(members), len(theirs))
            assert r.accounts == len(set().union(*(accounts[e] for e in members)))
            assert r.spend == sum(o["price"] or 0 for o in theirs)


def test_identity_groups_follow_chains(spark):
    orders = made_up_orders(spark, [
        (1, "1", "CREATED", None, "c@x.com", "0xAA"), (2, "2", "CREATED", None, "B@x.com", "0xaa"),
        (3, "3", "CREATED", None, "b@x.com", "0xbb"), (4, "4", "CREATED", None, "a@x.com", "0xBB"),
        (5, "5", "CREATED", None, "alone@x.com", None), (6, "6", "CREATED", None, "other@x.com", None)])
    got = {r.email: tuple(r)[1:] for r in ops.customer_identity_groups(orders).collect()}
    assert got == {e: ("a@x.com", 3, 2, 4, 10) for e in ("a@x.com", "b@x.com", "c@x.com")} | {
        "alone@x.com": ("alone@x.com", 1, 0, 1, 5), "other@x.com": ("other@x.com", 1, 0, 1, 6)}


def test_waiting_hours_keep_fractions_in_any_time_zone(spark):
    orders = made_up_orders(spark, [
        (1, "1", "CREATED", "2026-03-08 01:30:00", "a", None), (2, "1", "CREATED", "2026-03-08 03:00:00", "a", None),
        (3, "1", "PENDING", "2026-03-08 01:00:00", "a", None), (4, "1", "CREATED", "2026-03-08 03:00:01", "a", None)])
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")  # clocks go forward at two on that day
        got = {r.order_id: r.hours_waiting for r in order_ops.queue_ageing(orders, "2026-03-08 03:00:00").collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == {1: 1.5, 2: 0.0}


def test_quarantine_report(spark):
    day = datetime.datetime(2026, 5, 1, 23, 0)
    quarantine = spark.createDataFrame([("b.csv", "second"), ("a.csv", "first"), ("c.csv", "lost")], "file string, error string")
    lines = spark.createDataFrame([("a.csv", day), ("b.csv", day), ("b.csv", day + datetime.timedelta(hours=2)), ("c.csv", day),
                                   ("good.csv", day)], "file string, uploaded_at timestamp_ntz")
    uploads = spark.createDataFrame([(2, "a.csv", "z@x.com"), (1, "a.csv", "Me@x.com"), (3, "b.csv", "me@X.com"),
                                     (4, "good.csv", "me@x.com")], "upload_id long, file string, uploader_email string")
    got = {tuple(r) for r in catalog_ops.quarantine_report(quarantine, lines, uploads).collect()}
    assert got == {("me@x.com", day.date(), 2, "first"), (None, day.date(), 1, "lost")}


def test_duplicate_names(spark):
    parsed = spark.createDataFrame([("a", 0, 3, "Tea"), ("a", 1, 3, "tea"), ("b", 0, 4, "Stored"), ("b", 1, 3, "Once"),
                                    ("b", 2, 2, "Once")], "file string, line_no long, n_fields int, name string")
    products = spark.createDataFrame([(1, "STORED")], "product_id long, name string")
    got = {tuple(r) for r in catalog_ops.duplicate_names(parsed, products).collect()}
    assert got == {("tea", 2, 1, False), ("stored", 1, 1, True)}


def test_snapshot_of_sparse_ids_is_read_without_a_shuffle(spark, tmp_path):
    ids = [None, -5, 1, 2, 3, 10**6, 10**12, 10**15, 10**15]
    source = made_up_orders(spark, [(i, "1", "CREATED", None, "a", None) for i in ids])
    source.write.parquet(str(tmp_path / "shop_orders.parquet"))
    copied = insights.orders_snapshot_load(spark, str(tmp_path), str(tmp_path / "out"), parts=4)
    assert sorted(r.order_id or 0 for r in copied.collect()) == sorted(i or 0 for i in ids)
