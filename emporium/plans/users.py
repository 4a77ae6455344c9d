"""User-service jobs over the request log and the stored accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.operators import accounts
from emporium.operators import users as ops
from emporium.session import work_folder
from emporium.sources.progress import finish_run, read_progress
from emporium.sources.snapshots import write_added, write_snapshot
from emporium.sources.tables import read_table


def register_users(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Register valid customers and couriers; the new users and their role
    links are written as ``users_added`` and ``user_roles_added`` snapshots."""
    users = read_table(spark, data_dir, "users")
    result = ops.register_users(read_table(spark, data_dir, "user_requests"), users)
    root = output_dir or work_folder(spark, "register_users")
    outcomes = spark.read.parquet(write_snapshot(result["outcomes"], root, "registration_outcomes"))
    new_users = result["new_users"]
    write_added(new_users.drop("role"), root, "users")
    write_added(ops.role_links(new_users, read_table(spark, data_dir, "roles")), root, "user_roles")
    write_snapshot(result["quarantine"], root, "registration_quarantine")
    return outcomes


def registration_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stateless checks of each registration."""
    return ops.registrations(read_table(spark, data_dir, "user_requests")).select("seq", "error")


def email_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every email seen by the user service, valid or not under the email rule."""
    return ops.email_validity(read_table(spark, data_dir, "user_requests"))


def _classified(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.classify_logins(read_table(spark, data_dir, "user_requests"),
                               read_table(spark, data_dir, "users"),
                               read_table(spark, data_dir, "user_roles"),
                               read_table(spark, data_dir, "roles"))


def classify_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each login accepted or rejected, with user, role and token expiry."""
    return _classified(spark, data_dir).select("seq", "error", "user_id", "role", "expires_at")


def hourly_login_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed logins per lower-cased email and hour."""
    return ops.hourly_failures(_classified(spark, data_dir))


def delete_users(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply deletions and publish users and user_roles without the removed accounts."""
    users = read_table(spark, data_dir, "users")
    user_roles = read_table(spark, data_dir, "user_roles")
    outcomes = ops.delete_users(read_table(spark, data_dir, "user_requests"), users)
    root = output_dir or work_folder(spark, "delete_users")
    outcomes = spark.read.parquet(write_snapshot(outcomes, root, "deletion_outcomes"))
    kept_users, kept_links = ops.remaining_accounts(users, user_roles, outcomes)
    write_snapshot(kept_users, root, "users")
    write_snapshot(kept_links, root, "user_roles")
    return outcomes


def user_service_replay(spark: SparkSession, data_dir: str, output_dir: str | None = None, up_to: int | None = None) -> DataFrame:
    """Settle the whole user-service log in arrival order, each request against the accounts that earlier ones left.

    Writes the users and role links left at the end and the quarantine of
    rejected registrations under ``output_dir``. A later run into the same folder
    starts from these accounts and takes only requests after the last ``seq``
    settled. ``up_to`` ends a run at that ``seq``. Returns the run's outcomes.
    """
    root = output_dir or work_folder(spark, "user_service_replay")
    before = read_progress(spark, root, "user_requests")
    users = before.newest(read_table(spark, data_dir, "users"), "users")
    user_roles = before.newest(read_table(spark, data_dir, "user_roles"), "user_roles")
    roles = read_table(spark, data_dir, "roles")
    requests = read_table(spark, data_dir, "user_requests")
    if before.position is not None:
        requests = requests.where(F.col("seq") > int(before.position))
    if up_to is not None:
        requests = requests.where(F.col("seq") <= up_to)
    last_id = max(users.agg(F.max("user_id")).first()[0] or 0, before.counters.get("last_user_id", 0))
    replay = accounts.replay_requests(requests, users, user_roles, roles, last_id)
    outcomes = spark.read.parquet(write_snapshot(replay.outcomes, root, "replay_outcomes"))
    new_users = spark.read.parquet(write_snapshot(replay.new_users, root, "replay_new_users"))
    kept_users, kept_links = accounts.accounts_after(outcomes, new_users, users, user_roles, roles)
    folders = {"users": write_snapshot(kept_users, root, "users"),
               "user_roles": write_snapshot(kept_links, root, "user_roles")}
    write_snapshot(outcomes.where("kind like 'register%' and error is not null")
                   .select("seq", "received_at", "kind", "email", "error"), root, "registration_quarantine")
    reached = outcomes.agg(F.max("seq"), F.max(F.when(F.col("kind").like("register%"), F.col("user_id")))).first()
    if reached[0] is not None:
        finish_run(spark, root, "user_requests", str(reached[0]), folders, {"last_user_id": reached[1] or last_id})
    return outcomes.select("seq", "kind", "error", "user_id", "role")


def users_with_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user with the role of its lowest existing role id."""
    return ops.users_with_role(read_table(spark, data_dir, "users"),
                               read_table(spark, data_dir, "user_roles"),
                               read_table(spark, data_dir, "roles"))


def role_access_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each shop request's caller role may perform its action."""
    return ops.role_access(read_table(spark, data_dir, "order_requests"),
                           read_table(spark, data_dir, "order_actions"))


USERS_WITH_ROLE_SQL = """
SELECT u.user_id, u.email, u.forename, u.surname, arg_min(r.role, r.role_id) AS role
FROM users u JOIN user_roles ur ON ur.user_id = u.user_id JOIN roles r ON r.role_id = ur.role_id
GROUP BY u.user_id, u.email, u.forename, u.surname
"""

ROLE_ACCESS_CHECK_SQL = """
SELECT DISTINCT 'order_requests' AS source, seq, 'order' AS action, COALESCE(role = 'customer', false) AS allowed
FROM order_requests
UNION ALL
SELECT DISTINCT 'order_actions', seq, action,
       COALESCE(role = CASE action WHEN 'pick_up' THEN 'courier' ELSE 'customer' END, false)
FROM order_actions
"""

DELETE_USERS_SQL = """
WITH d AS (SELECT DISTINCT seq, email FROM user_requests WHERE kind = 'delete'),
m AS (SELECT d.seq, u.user_id FROM d LEFT JOIN users u
      ON d.email IS NOT NULL AND d.email <> '' AND lower(u.email) = lower(d.email)),
f AS (SELECT user_id, MIN(seq) AS first_seq FROM m WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT m.seq, CASE WHEN m.seq = f.first_seq THEN NULL ELSE 'Unknown user.' END AS error,
       CASE WHEN m.seq = f.first_seq THEN m.user_id END AS user_id
FROM m LEFT JOIN f ON f.user_id = m.user_id
"""

# The email rule in RE2 syntax (matches the same strings; RE2 never backtracks).
_EMAIL_RE2 = r"[A-Za-z0-9]+([./:;<=>?@\[\\\]^_][A-Za-z0-9]+)*@[A-Za-z0-9-]+(\.[A-Za-z|]{2,})+"

EMAIL_VALIDITY_SQL = f"""
SELECT DISTINCT email, regexp_full_match(email, '{_EMAIL_RE2}') AS valid
FROM user_requests WHERE email IS NOT NULL
"""

_REGISTRATIONS_CTE = f"""
WITH regs AS (
  SELECT DISTINCT seq, kind, forename, surname, email, password_length FROM user_requests
  WHERE kind IN ('register_customer', 'register_courier')
), checked AS (
  SELECT *, CASE
    WHEN forename IS NULL OR forename = '' THEN 'Field forename is missing.'
    WHEN surname IS NULL OR surname = '' THEN 'Field surname is missing.'
    WHEN email IS NULL OR email = '' THEN 'Field email is missing.'
    WHEN password_length IS NULL OR password_length = 0 THEN 'Field password is missing.'
    WHEN NOT regexp_full_match(email, '{_EMAIL_RE2}') THEN 'Invalid email.'
    WHEN password_length < 8 THEN 'Invalid password.' END AS error
  FROM regs
)
"""

REGISTRATION_ERRORS_SQL = _REGISTRATIONS_CTE + "SELECT seq, error FROM checked"

REGISTER_USERS_SQL = _REGISTRATIONS_CTE + """
, ranked AS (
  SELECT c.*, ROW_NUMBER() OVER (PARTITION BY lower(c.email) ORDER BY c.seq) AS nth,
         EXISTS (SELECT 1 FROM users u WHERE lower(u.email) = lower(c.email)) AS stored
  FROM checked c WHERE c.error IS NULL
), accepted AS (
  SELECT seq, kind, (SELECT MAX(user_id) FROM users) + ROW_NUMBER() OVER (ORDER BY seq) AS user_id
  FROM ranked WHERE nth = 1 AND NOT stored
)
SELECT c.seq, COALESCE(c.error, CASE WHEN a.seq IS NULL THEN 'Email already exists.' END) AS error,
       a.user_id, CASE WHEN a.seq IS NULL THEN NULL WHEN c.kind = 'register_customer' THEN 'customer'
                       ELSE 'courier' END AS role
FROM checked c LEFT JOIN accepted a ON a.seq = c.seq
"""

_LOGINS_CTE = f"""
WITH logins AS (
  SELECT DISTINCT seq, received_at, email, credential_digest FROM user_requests WHERE kind = 'login'
), roles_of AS (
  SELECT ur.user_id, arg_min(r.role, r.role_id) AS role
  FROM user_roles ur JOIN roles r ON r.role_id = ur.role_id GROUP BY ur.user_id
), classified AS (
  SELECT l.*, u.user_id AS matched,
         CASE WHEN l.email IS NULL OR l.email = '' THEN 'Field email is missing.'
              WHEN l.credential_digest IS NULL OR l.credential_digest = '' THEN 'Field password is missing.'
              WHEN NOT regexp_full_match(l.email, '{_EMAIL_RE2}') THEN 'Invalid email.'
              WHEN u.user_id IS NULL THEN 'Invalid credentials.' END AS error
  FROM logins l LEFT JOIN users u
    ON lower(u.email) = lower(l.email) AND u.credential_digest = l.credential_digest
)
"""

CLASSIFY_LOGINS_SQL = _LOGINS_CTE + """
SELECT c.seq, c.error, CASE WHEN c.error IS NULL THEN c.matched END AS user_id,
       CASE WHEN c.error IS NULL THEN r.role END AS role,
       CASE WHEN c.error IS NULL THEN c.received_at + INTERVAL 1 HOUR END AS expires_at
FROM classified c LEFT JOIN roles_of r ON r.user_id = c.matched
"""

HOURLY_LOGIN_FAILURES_SQL = _LOGINS_CTE + """
SELECT date_trunc('hour', received_at) AS hour, lower(email) AS email_key, COUNT(*) AS failures
FROM classified WHERE error IS NOT NULL GROUP BY 1, 2
"""

LOGIN_FAILURE_ALERTS_SQL = f"SELECT * FROM ({HOURLY_LOGIN_FAILURES_SQL}) WHERE failures >= 5"
