"""Escrow jobs against a plain sequential simulation of the contract rules."""

import datetime
import decimal
import math
import os

import pyarrow.parquet as pq
import pytest

from emporium.operators import escrow as escrow_ops
from emporium.plans import escrow as plans
from emporium.sources.tables import read_table
from tests.helpers import assert_same_rows

ZERO = "0x" + "0" * 40


def _order_id(raw, known):
    if raw is None:
        return None
    text = raw.strip(" \t\n\r\f\v")
    if text.startswith("+"):
        text = text[1:]
    if not text or not text.isascii() or not text.isdigit():
        return None
    value = int(text)
    return value if value in known else None


def _valid_address(a):
    if a is None:
        return False
    body = a[2:] if a.startswith(("0x", "0X")) else a
    return len(body) == 40 and all(c in "0123456789abcdefABCDEF" for c in body)


def _key_error(cs):
    if cs is None or cs == "NO_KEYS":
        return "Missing keys."
    if cs == "NO_PASSPHRASE":
        return "Missing passphrase."
    if cs == "BAD_JSON":
        return "Invalid customer account."
    if cs != "OK":
        return "Invalid credentials."
    return None


def simulate(data_dir):
    orders = pq.read_table(f"{data_dir}/shop_orders.parquet").to_pylist()
    actions = pq.read_table(f"{data_dir}/order_actions.parquet").to_pylist()
    return simulate_rows(orders, actions)


def simulate_rows(orders, actions):
    unique = {a["seq"]: a for a in actions}
    state = {}
    for o in orders:
        buyer = o["buyer_address"].lower()
        buyer = buyer if buyer.startswith("0x") else "0x" + buyer
        due = decimal.Decimal(math.floor(o["price"]))
        state[o["order_id"]] = dict(status="CREATED", due=due, paid=decimal.Decimal(0), courier=ZERO,
                                    closed=False, buyer=buyer, price=o["price"])
    verdicts = {}
    for seq in sorted(unique):
        a = unique[seq]
        oid = _order_id(a["order_id_raw"], state)
        if a["order_id_raw"] is None:
            verdicts[seq] = (None, "Missing order id.", None)
            continue
        if oid is None:
            verdicts[seq] = (None, "Invalid order id.", None)
            continue
        s = state[oid]
        same = a["address"] is not None and a["address"].lower() == s["buyer"]
        err = None
        if a["action"] == "pay":
            err = _key_error(a["credential_state"])
            if err is None and (a["balance"] is None or a["balance"] < s["price"]):
                err = "Insufficient funds."
            if err is None and s["closed"]:
                err = "The contract has been closed."
            if err is None and not same:
                err = "Invalid customer account."
            if err is None and s["paid"] == s["due"]:
                err = "Transfer already complete."
            if err is None:
                s["paid"] = s["due"]
        elif a["action"] == "pick_up":
            if s["status"] != "CREATED":
                err = "Invalid order id."
            elif a["address"] is None or a["address"] == "":
                err = "Missing address."
            elif not _valid_address(a["address"]):
                err = "Invalid address."
            elif s["paid"] != s["due"]:
                err = "Transfer not complete."
            elif s["closed"]:
                err = "The contract has been closed."
            else:
                s["courier"] = "0x" + a["address"][-40:].lower()
                s["status"] = "PENDING"
        else:
            if s["status"] != "PENDING":
                err = "Invalid order id."
            else:
                err = _key_error(a["credential_state"])
            if err is None and s["paid"] != s["due"]:
                err = "Transfer not complete."
            if err is None and s["closed"]:
                err = "The contract has been closed."
            if err is None and not same:
                err = "Invalid customer account."
            if err is None and s["courier"] == ZERO:
                err = "Delivery not complete."
            if err is None:
                s["closed"] = True
                s["status"] = "COMPLETE"
        if err is None:
            s.setdefault("times", {})[a["action"]] = a["sent_at"]
        verdicts[seq] = (oid, err, dict(s))
    return state, verdicts, unique


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, spark):
    import os
    folder = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    return folder, simulate(folder)


def test_final_state_matches_simulation(spark, case):
    folder, (state, _, _) = case
    got = {r.order_id: (r.status, r.due, r.paid, r.courier, r.closed)
           for r in plans.escrow_final_state(spark, folder).collect()}
    want = {k: (s["status"], s["due"], s["paid"], s["courier"], s["closed"]) for k, s in state.items()}
    assert got == want


def test_outcomes_match_simulation(spark, case):
    folder, (_, verdicts, unique) = case
    pay = {r.seq: (r.order_id, r.error, r.paid_after) for r in plans.payment_outcomes(spark, folder).collect()}
    want_pay = {q: (v[0], v[1], v[2]["paid"] if v[2] else None)
                for q, v in verdicts.items() if unique[q]["action"] == "pay"}
    assert pay == want_pay
    pick = {r.seq: (r.order_id, r.error, r.courier, r.status_after)
            for r in plans.pickup_outcomes(spark, folder).collect()}
    want_pick = {q: (v[0], v[1], v[2]["courier"] if v[2] and v[1] is None else None,
                     v[2]["status"] if v[2] else None)
                 for q, v in verdicts.items() if unique[q]["action"] == "pick_up"}
    assert pick == want_pick
    conf = {r.seq: (r.order_id, r.error, r.status_after) for r in plans.delivery_outcomes(spark, folder).collect()}
    want_conf = {q: (v[0], v[1], v[2]["status"] if v[2] else None)
                 for q, v in verdicts.items() if unique[q]["action"] == "confirm"}
    assert conf == want_conf


def test_payouts_and_derived_views(spark, case):
    folder, (state, _, _) = case
    payouts = {r.order_id: (r.courier, r.paid, r.owner_share, r.courier_share, r.residual)
               for r in plans.settlement_payouts(spark, folder).collect()}
    want = {}
    for k, s in state.items():
        if s["closed"]:
            paid = int(s["paid"])
            want[k] = (s["courier"], s["paid"], decimal.Decimal(4 * paid // 5), decimal.Decimal(paid // 5),
                       decimal.Decimal(paid - 4 * paid // 5 - paid // 5))
    assert payouts == want
    earn = {r.courier: (r.deliveries, r.earned) for r in plans.courier_earnings(spark, folder).collect()}
    want_earn = {}
    for k, s in state.items():
        if s["closed"]:
            d, e = want_earn.get(s["courier"], (0, 0))
            want_earn[s["courier"]] = (d + 1, e + int(s["paid"]) // 5)
    assert earn == {c: (d, decimal.Decimal(e)) for c, (d, e) in want_earn.items()}
    stored = {r["order_id"]: r["status"] for r in pq.read_table(f"{folder}/shop_orders.parquet").to_pylist()}
    drift = {r.order_id: (r.stored_status, r.derived_status) for r in plans.order_status_drift(spark, folder).collect()}
    assert drift == {k: (stored[k], s["status"]) for k, s in state.items() if stored[k] != s["status"]}


def test_status_updates_move_only_accepted(spark, case, tmp_path):
    folder, (state, _, _) = case
    stored = {r["order_id"]: r for r in pq.read_table(f"{folder}/shop_orders.parquet").to_pylist()}
    got = {r.order_id: r.status for r in plans.order_status_updates(spark, folder, str(tmp_path)).collect()}
    want = {k: (s["status"] if s["status"] != "CREATED" else stored[k]["status"]) for k, s in state.items()}
    assert got == want


def test_wei_split_is_exact_above_two_to_the_63(spark):
    from emporium.operators.escrow import settlement_payouts
    df = spark.createDataFrame([(1, "0xc", decimal.Decimal("100000000000000000003"), True),
                                (2, "0xc", decimal.Decimal("0"), True), (3, "0xc", decimal.Decimal("10"), False)],
                               "order_id long, courier string, paid decimal(30,0), closed boolean")
    rows = {r.order_id: (r.owner_share, r.courier_share, r.residual) for r in settlement_payouts(df).collect()}
    assert rows == {1: (decimal.Decimal("80000000000000000002"), decimal.Decimal("20000000000000000000"),
                        decimal.Decimal(1)), 2: (0, 0, 0)}


@pytest.mark.parametrize("name", ["ESCROW_OPENING_STATE", "ADDRESS_NORMALIZATION", "ORDER_ACTION_PRECHECK"])
def test_stateless_views_match_sql(spark, small_dir, odd_dir, name):
    job = getattr(plans, name.lower())
    for folder in (small_dir, odd_dir):
        assert_same_rows(job(spark, folder), getattr(plans, name + "_SQL"), folder)


def test_lead_times_match_simulation(spark, case):
    folder, (state, _, _) = case
    created = {r["order_id"]: r["created_at"] for r in pq.read_table(f"{folder}/shop_orders.parquet").to_pylist()}
    rows = plans.delivery_lead_times(spark, folder).collect()
    got = {r.order_id: (r.paid_at, r.picked_at, r.confirmed_at) for r in rows}
    hours = {r.order_id: r.hours_to_confirm for r in rows}
    want = {}
    for k, s in state.items():
        if s["closed"]:
            times = s["times"]
            want[k] = (times.get("pay"), times["pick_up"], times["confirm"])
            assert abs(hours[k] - (times["confirm"] - created[k]).total_seconds() / 3600) < 1e-9
    assert got == want


@pytest.mark.parametrize("name", ["ESCROW_FINAL_STATE", "PAYMENT_OUTCOMES", "PICKUP_OUTCOMES", "DELIVERY_OUTCOMES",
                                  "SETTLEMENT_PAYOUTS", "ORDER_STATUS_DRIFT", "COURIER_EARNINGS",
                                  "DELIVERY_LEAD_TIMES", "ESCROW_MONTHLY_FUNNEL", "ACTION_REJECTION_COUNTS"])
def test_escrow_jobs_match_sql(spark, small_dir, odd_dir, name):
    job = getattr(plans, name.lower())
    for folder in (small_dir, odd_dir):
        assert_same_rows(job(spark, folder), getattr(plans, name + "_SQL"), folder)


def test_written_escrow_tables_match_sql(spark, small_dir, tmp_path):
    assert_same_rows(plans.order_status_updates(spark, small_dir, str(tmp_path / "u")),
                     plans.ORDER_STATUS_UPDATES_SQL, small_dir)
    assert_same_rows(plans.request_log_dedup(spark, small_dir, str(tmp_path / "d")),
                     plans.REQUEST_LOG_DEDUP_SQL, small_dir)


def test_funnel_and_rejections_match_simulation(spark, case):
    folder, (state, verdicts, unique) = case
    created = {r["order_id"]: r["created_at"] for r in pq.read_table(f"{folder}/shop_orders.parquet").to_pylist()}
    funnel = {}
    for k, s in state.items():
        month = created[k].date().replace(day=1)
        row = funnel.setdefault(month, [0, 0, 0, 0])
        row[0] += 1
        row[1] += s["paid"] == s["due"]
        row[2] += s["status"] in ("PENDING", "COMPLETE")
        row[3] += s["closed"]
    got = {r.month: [r.orders, r.paid, r.picked_up, r.delivered]
           for r in plans.escrow_monthly_funnel(spark, folder).collect()}
    assert got == funnel
    counts = {}
    for q, (_, err, _) in verdicts.items():
        if err is not None:
            key = (unique[q]["action"], err)
            counts[key] = counts.get(key, 0) + 1
    got_counts = {(r.action, r.error): r.actions for r in plans.action_rejection_counts(spark, folder).collect()}
    assert got_counts == counts


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_daily_position_equals_a_count_per_day(spark, sf):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], sf)
    actions, orders = read_table(spark, folder, "order_actions"), read_table(spark, folder, "shop_orders")
    stones = escrow_ops.milestones(actions, orders).join(orders.select("order_id", "created_at"), "order_id").collect()
    got = plans.escrow_daily_position(spark, folder).orderBy("day").collect()
    times = [t for r in stones for t in (r.created_at, r.paid_at, r.picked_at, r.confirmed_at) if t]
    first, last = min(r.created_at for r in stones).date(), max(times).date()
    assert [r.day for r in got] == [first + datetime.timedelta(n) for n in range((last - first).days + 1)]
    for row in got:
        def by_now(time):
            return time is not None and time.date() <= row.day
        there = [r for r in stones if by_now(r.created_at)]
        done = [r for r in there if by_now(r.confirmed_at)]
        travelling = [r for r in there if by_now(r.picked_at) and not by_now(r.confirmed_at)]
        held = sum(r.due for r in there if by_now(r.paid_at) and not by_now(r.confirmed_at))
        assert tuple(row)[1:] == (len(there) - len(done) - len(travelling), len(travelling), len(done), held)
