"""User-service jobs against sequential Python processing of the same log."""

import datetime
import os
import string

import pyarrow.parquet as pq
import pytest

from emporium.plans import users as plans
from tests.helpers import assert_same_rows

_ALNUM = set(string.ascii_letters + string.digits)
_JOINERS = set("./:;<=>?@[\\]^_")


def _local_ok(local):
    if not local or local[0] not in _ALNUM or local[-1] not in _ALNUM:
        return False
    prev_joiner = False
    for ch in local:
        if ch in _ALNUM:
            prev_joiner = False
        elif ch in _JOINERS and not prev_joiner:
            prev_joiner = True
        else:
            return False
    return True


def _domain_ok(domain):
    label, dot, rest = domain.partition(".")
    if not label or any(c not in _ALNUM and c != "-" for c in label) or not dot:
        return False
    groups = rest.split(".")
    return all(len(g) >= 2 and all(c in string.ascii_letters or c == "|" for c in g) for g in groups)


def py_valid_email(value):
    return any(value[i] == "@" and _local_ok(value[:i]) and _domain_ok(value[i + 1:])
               for i in range(len(value)))


def _missing(v):
    return v is None or v == ""


def py_registration_error(r):
    if _missing(r["forename"]):
        return "Field forename is missing."
    if _missing(r["surname"]):
        return "Field surname is missing."
    if _missing(r["email"]):
        return "Field email is missing."
    if not r["password_length"]:
        return "Field password is missing."
    if not py_valid_email(r["email"]):
        return "Invalid email."
    if r["password_length"] < 8:
        return "Invalid password."
    return None


def load(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def unique_requests(folder):
    return sorted({r["seq"]: r for r in load(folder, "user_requests")}.values(), key=lambda r: r["seq"])


def test_email_rule_cases(spark):
    from pyspark.sql import functions as F
    from emporium.functions.email import is_valid_email
    # made-up addresses
    cases = {"a.b_c@shop.example": True, "a@b@shop.example": True, "a@shop.c|m": True,
             "a-b@x.example": False, "a+b@x.example": False, "a..b@x.example": False,
             "a@shop.c": False, "a@mail.s3.example": False, "1" * 250: False,
             "a@x.example\n": False, " a@x.example": False, "a@x-y.example.org": True,
             "a" * 5000 + "@" + "b" * 5000: False}
    df = spark.createDataFrame([(k,) for k in cases], "email string")
    got = {r.email: r.valid for r in df.select("email", is_valid_email(F.col("email")).alias("valid")).collect()}
    assert got == cases
    assert all(py_valid_email(k) == v for k, v in cases.items())


def test_email_validity_matches_rule(spark, folder):
    want = {r["email"]: py_valid_email(r["email"]) for r in load(folder, "user_requests") if r["email"] is not None}
    got = {r.email: r.valid for r in plans.email_validity(spark, folder).collect()}
    assert got == want


def test_registrations_match_sequential_processing(spark, folder, tmp_path):
    users = load(folder, "users")
    taken = {u["email"].lower() for u in users}
    next_id = max(u["user_id"] for u in users) + 1
    want = {}
    for r in unique_requests(folder):
        if r["kind"] not in ("register_customer", "register_courier"):
            continue
        err = py_registration_error(r)
        if err is None and r["email"].lower() in taken:
            err = "Email already exists."
        if err is None:
            taken.add(r["email"].lower())
            want[r["seq"]] = (None, next_id, "customer" if r["kind"] == "register_customer" else "courier")
            next_id += 1
        else:
            want[r["seq"]] = (err, None, None)
    got = {r.seq: (r.error, r.user_id, r.role) for r in plans.register_users(spark, folder, str(tmp_path)).collect()}
    assert got == want
    stateless = {r.seq: r.error for r in plans.registration_errors(spark, folder).collect()}
    assert stateless == {r["seq"]: py_registration_error(r) for r in unique_requests(folder)
                         if r["kind"] in ("register_customer", "register_courier")}
    links = spark.read.parquet(str(next((tmp_path / "user_roles_added").iterdir())))
    added = sum(1 for v in want.values() if v[0] is None)
    assert links.count() == added


def _role_of(folder):
    roles = {r["role_id"]: r["role"] for r in load(folder, "roles")}
    best = {}
    for link in load(folder, "user_roles"):
        if link["role_id"] in roles:
            best[link["user_id"]] = min(best.get(link["user_id"], link["role_id"]), link["role_id"])
    return {u: roles[r] for u, r in best.items()}


def test_logins_match_sequential_processing(spark, folder):
    users = load(folder, "users")
    by_key = {(u["email"].lower(), u["credential_digest"]): u["user_id"] for u in users}
    role = _role_of(folder)
    want = {}
    for r in unique_requests(folder):
        if r["kind"] != "login":
            continue
        if _missing(r["email"]):
            err = "Field email is missing."
        elif _missing(r["credential_digest"]):
            err = "Field password is missing."
        elif not py_valid_email(r["email"]):
            err = "Invalid email."
        elif (r["email"].lower(), r["credential_digest"]) not in by_key:
            err = "Invalid credentials."
        else:
            err = None
        uid = by_key[(r["email"].lower(), r["credential_digest"])] if err is None else None
        want[r["seq"]] = (err, uid, role.get(uid) if uid else None,
                          r["received_at"] + datetime.timedelta(hours=1) if err is None else None)
    got = {r.seq: (r.error, r.user_id, r.role, r.expires_at) for r in plans.classify_logins(spark, folder).collect()}
    assert got == want
    counts = {}
    for seq, (err, *_rest) in want.items():
        if err is not None:
            r = next(x for x in unique_requests(folder) if x["seq"] == seq)
            key = (r["received_at"].replace(minute=0, second=0, microsecond=0),
                   r["email"].lower() if r["email"] is not None else None)
            counts[key] = counts.get(key, 0) + 1
    got_counts = {(r.hour, r.email_key): r.failures for r in plans.hourly_login_failures(spark, folder).collect()}
    assert got_counts == counts


@pytest.mark.parametrize("name", ["USERS_WITH_ROLE", "ROLE_ACCESS_CHECK", "DELETE_USERS"])
def test_views_match_sql(spark, small_dir, odd_dir, name, tmp_path):
    job = getattr(plans, name.lower())
    for d in (small_dir, odd_dir):
        df = job(spark, d, str(tmp_path / os.path.basename(d))) if name == "DELETE_USERS" else job(spark, d)
        assert_same_rows(df, getattr(plans, name + "_SQL"), d)


@pytest.mark.parametrize("name", ["EMAIL_VALIDITY", "REGISTRATION_ERRORS", "CLASSIFY_LOGINS",
                                  "HOURLY_LOGIN_FAILURES"])
def test_user_jobs_match_sql(spark, small_dir, odd_dir, name):
    job = getattr(plans, name.lower())
    for d in (small_dir, odd_dir):
        assert_same_rows(job(spark, d), getattr(plans, name + "_SQL"), d)


def test_register_users_matches_sql(spark, small_dir, odd_dir, tmp_path):
    for d in (small_dir, odd_dir):
        assert_same_rows(plans.register_users(spark, d, str(tmp_path / os.path.basename(d))),
                         plans.REGISTER_USERS_SQL, d)
