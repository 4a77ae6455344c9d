"""The user-service replay against a sequential loop over the same log, and running totals against a plain sum."""

import collections
import datetime
import os
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from emporium.operators.running import with_running_totals
from emporium.plans.users import user_service_replay
from emporium.sources.snapshots import read_latest
from emporium.sources.tables import SCHEMAS
from tests.test_users import py_registration_error, py_valid_email


def test_running_totals_of_a_hot_key(spark):
    draw = random.Random(1)
    rows = [(draw.choice("aaaaaabcdefgh"), draw.choice("xy"), i, draw.randrange(-9, 9)) for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, l string, i long, v long")
    got = with_running_totals(df, ["k", "l"], ["i"], {"total": F.col("v"), "rank": F.lit(1)}, blocks=7)
    assert got.columns == ["k", "l", "i", "v", "total", "rank"]
    sums, want = collections.defaultdict(lambda: (0, 0)), []
    for k, own, i, v in rows:
        total, rank = sums[k, own]
        sums[k, own] = total + v, rank + 1
        want.append((k, own, i, v, *sums[k, own]))
    assert sorted(map(tuple, got.collect())) == sorted(want)


def sequential(requests, users, user_roles, roles):
    """Outcomes by seq, and the accounts left, one request after the other."""
    names = {r["role_id"]: r["role"] for r in roles}
    role_of = {}
    for link in sorted(user_roles, key=lambda r: -r["role_id"]):
        if link["role_id"] in names:
            role_of[link["user_id"]] = names[link["role_id"]]
    accounts = {u["user_id"]: (u["email"], u["credential_digest"]) for u in users}
    by_email = collections.defaultdict(set)
    for i, (email, _) in accounts.items():
        by_email[(email or "").lower()].add(i)
    next_id, out = max(accounts, default=0) + 1, {}
    for r in sorted(requests, key=lambda r: r["seq"]):
        if r["seq"] in out or r["kind"] not in ("login", "delete", "register_customer", "register_courier"):
            continue
        email, found, error = r["email"], None, None
        same = sorted(by_email[email.lower()]) if email else []
        if r["kind"] == "login":
            if not email:
                error = "Field email is missing."
            elif not r["credential_digest"]:
                error = "Field password is missing."
            elif not py_valid_email(email):
                error = "Invalid email."
            else:
                found = next((i for i in same if accounts[i][1] == r["credential_digest"]), None)
                error = None if found else "Invalid credentials."
        elif r["kind"] == "delete":
            found = same[0] if same else None
            error = None if found else "Unknown user."
            if found:
                by_email[email.lower()].remove(found)
                del accounts[found]
        else:
            error = py_registration_error(r) or ("Email already exists." if same else None)
            if not error:
                found, next_id = next_id, next_id + 1
                accounts[found] = (email, r["credential_digest"])
                by_email[email.lower()].add(found)
                role_of[found] = r["kind"].removeprefix("register_")
        out[r["seq"]] = (r["seq"], r["kind"], error, found, role_of.get(found))
    return out, accounts


def check(spark, folder, out, cuts=(None,)):
    requests, *stored = (pq.read_table(os.path.join(folder, f"{t}.parquet")).to_pylist()
                         for t in ("user_requests", "users", "user_roles", "roles"))
    want, accounts = sequential(requests, *stored)
    got = [tuple(r) for cut in cuts for r in user_service_replay(spark, folder, out, cut).collect()]
    assert sorted(got) == sorted(want.values())
    left = read_latest(spark, out, "users")
    assert {r.user_id: (r.email, r.credential_digest) for r in left.collect()} == accounts
    links = read_latest(spark, out, "user_roles").select("user_id").distinct()
    assert links.join(left, "user_id", "left_anti").count() == 0
    return want


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01", "odd"])
def test_replay_equals_a_sequential_loop(spark, tmp_path, sf):
    check(spark, os.path.join(os.environ["TEST_DATA_DIR"], sf), str(tmp_path))


def test_busy_email_and_later_runs(spark, tmp_path):
    """A made-up log in which one email is registered, used and deleted again and again."""
    draw, day = random.Random(2), datetime.datetime(2026, 3, 1)
    rows = [(i, day, draw.choice(["register_customer", "register_courier", "login", "login", "delete", "other"]), "A", "B",
             draw.choice(["busy@shop.example"] * 8 + ["BUSY@shop.example", "b@shop.example", "c@shop.example", "bad", "", None]),
             draw.choice([8, 8, 8, 7]), draw.choice("pq")) for i in range(2000)]
    tables = {"user_requests": rows + rows[:50],
              "users": [(5, "Busy@shop.example", "p", "", ""), (7, "busy@shop.example", "q", "", ""),
                        (9, "busy@shop.example", "p", "", ""), (8, "b@shop.example", "p", "", "")],
              "user_roles": [(5, 2), (5, 1), (9, 3), (8, 77)], "roles": [(1, "owner"), (2, "courier"), (3, "customer")]}
    for name, data in tables.items():
        spark.createDataFrame(data, SCHEMAS[name]).coalesce(1).write.parquet(f"{tmp_path}/in/{name}.parquet")
    want = check(spark, f"{tmp_path}/in", f"{tmp_path}/whole")
    assert len({r[3] for r in want.values()}) > 50
    # cut anywhere, and a repeated run at the end settles nothing
    check(spark, f"{tmp_path}/in", f"{tmp_path}/cut", cuts=(300, 301, 1200, None, None))
