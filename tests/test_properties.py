"""Randomised logs: the aggregate formulations equal plain sequential processing."""

import datetime
import decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.test_catalog import py_error, py_price
from tests.test_escrow import simulate_rows

# made-up accounts for generated logs
BUYERS = ["0x" + c * 40 for c in "abc"]
COURIERS = ["0x" + "d" * 40, "0X" + "E" * 40, "f" * 40, "0x" + "0" * 40, "0x12", "", None]
T0 = datetime.datetime(2026, 1, 1)

ORDER_SCHEMA = ("order_id long, price decimal(18,4), status string, created_at timestamp_ntz, "
                "customer_email string, buyer_address string")
ACTION_SCHEMA = ("seq long, sent_at timestamp_ntz, action string, order_id_raw string, address string, "
                 "credential_state string, balance decimal(30,0), role string")

action = st.fixed_dictionaries({
    "order": st.sampled_from(["1", "1", "1", "2", " 3", "+2", "9", "x", None]),
    "action": st.sampled_from(["pay", "pick_up", "confirm"]),
    "who": st.integers(0, 2),
    "courier": st.sampled_from(COURIERS),
    "cred": st.sampled_from(["OK", "OK", "OK", "NO_KEYS", "BAD_JSON", "BAD_KEY", None]),
    "balance": st.sampled_from([None, 0, 5, 1000, 10 ** 21]),
})


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(log=st.lists(action, min_size=1, max_size=40), prices=st.lists(
    st.sampled_from(["0.5000", "7.2500", "12.0000"]), min_size=3, max_size=3))
def test_escrow_milestones_equal_sequential_fold(spark, log, prices):
    from emporium.operators import escrow as ops
    orders = [{"order_id": i + 1, "price": decimal.Decimal(p), "status": "CREATED", "created_at": T0,
               "customer_email": f"c{i}@shop.example", "buyer_address": BUYERS[i].upper().replace("0X", "0x")}
              for i, p in enumerate(prices)]
    actions = []
    for seq, a in enumerate(log, start=1):
        address = a["courier"] if a["action"] == "pick_up" else BUYERS[a["who"]]
        actions.append({"seq": seq * 10, "sent_at": T0 + datetime.timedelta(minutes=seq), "action": a["action"],
                        "order_id_raw": a["order"], "address": address,
                        "credential_state": a["cred"] if a["action"] != "pick_up" else None,
                        "balance": None if a["balance"] is None else decimal.Decimal(a["balance"]),
                        "role": "customer"})
    actions += actions[:3]  # redelivered copies
    state, verdicts, unique = simulate_rows(orders, actions)
    odf = spark.createDataFrame([tuple(o.values()) for o in orders], ORDER_SCHEMA)
    adf = spark.createDataFrame([tuple(a.values()) for a in actions], ACTION_SCHEMA)
    final = {r.order_id: (r.status, r.paid, r.courier, r.closed)
             for r in ops.final_state(ops.milestones(adf, odf)).collect()}
    assert final == {k: (s["status"], s["paid"], s["courier"], s["closed"]) for k, s in state.items()}
    got = {r.seq: (r.order_id, r.error) for r in ops.action_outcomes(adf, odf).collect()}
    assert got == {q: (v[0], v[1]) for q, v in verdicts.items()}


names = st.sampled_from(["Tea", "tea", "Cup", "Pot", "Mug", "Jar"])
line = st.tuples(names, st.sampled_from(["1.00", "2.5", "0", "x", " 3 "]), st.sampled_from([3, 3, 3, 2]))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(files=st.lists(st.lists(line, min_size=1, max_size=4), min_size=1, max_size=7))
def test_catalog_import_equals_file_by_file_loop(spark, files):
    from emporium.operators.catalog import import_catalog
    rows = []
    for f, lines in enumerate(files):
        for n, (name, price, fields) in enumerate(lines):
            text = f"Kitchen|Home,{name},{price}" if fields == 3 else f"Kitchen,{name}"
            rows.append((f"up/{f:02d}.csv", n, text, T0))
    stored = [(1, "Mug", decimal.Decimal("1.0000"))]
    taken = {"mug"}
    want = {}
    for f in sorted({r[0] for r in rows}):
        mine = sorted((r[1], r[2]) for r in rows if r[0] == f)
        err = None
        for n, text in mine:
            parts = text.split(",")
            err = py_error(len(parts), parts[1] if len(parts) > 1 else None,
                           parts[2] if len(parts) > 2 else None, n, taken)
            if err:
                break
        added = {t.split(",")[1].lower() for _, t in mine} if err is None else set()
        want[f] = (err, len(added))
        taken |= added
    lines_df = spark.createDataFrame(rows, "file string, line_no long, text string, uploaded_at timestamp_ntz")
    products = spark.createDataFrame(stored, "product_id long, name string, price decimal(18,4)")
    links = spark.createDataFrame([(1, "Kitchen")], "product_id long, category string")
    result = import_catalog(lines_df, products, links)
    got = {r.file: (r.error, r.new_products) for r in result.verdicts.collect()}
    assert got == want
    assert py_price(" 3 ") == decimal.Decimal("3.0000")
