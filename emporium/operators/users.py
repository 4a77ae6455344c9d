"""User service: registrations, logins, deletions, roles and access checks.

Requests come from a log with a unique ``seq`` giving the arrival order; the
result equals processing them one at a time in that order. Emails compare
ignoring case (lower-case mapping). A text field counts as missing when it is
null or empty; blanks count as present.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.functions.email import is_valid_email
from emporium.functions.text import text_key
from emporium.functions.timefmt import hour_start
from emporium.operators.numbering import with_row_numbers

REGISTRATION_ROLES = {"register_customer": "customer", "register_courier": "courier"}

# Role each shop action requires; there is no hierarchy between roles.
REQUIRED_ROLES = {"order": "customer", "pay": "customer", "confirm": "customer", "pick_up": "courier"}


def dedupe_user_requests(requests: DataFrame) -> DataFrame:
    """One row per ``seq``: rows sharing a seq are redelivered copies."""
    return requests.dropDuplicates(["seq"])


def _missing(col: Column) -> Column:
    return col.isNull() | (col == "")


def _spread_key(key: Column, *spread_cols: str) -> tuple[Column, Column]:
    """A join key plus a second key that spreads rows whose key is null."""
    return key, F.when(key.isNull(), F.xxhash64(*spread_cols)).otherwise(F.lit(0))


def registration_error(forename: Column, surname: Column, email: Column, password_length: Column) -> Column:
    """Stateless checks of a registration, first failure wins."""
    return (F.when(_missing(forename), "Field forename is missing.")
            .when(_missing(surname), "Field surname is missing.")
            .when(_missing(email), "Field email is missing.")
            .when(password_length.isNull() | (password_length == 0), "Field password is missing.")
            .when(~F.coalesce(is_valid_email(email), F.lit(False)), "Invalid email.")
            .when(password_length < 8, "Invalid password."))


def login_form_error(email: Column, credential_digest: Column) -> Column:
    """Stateless checks of a login, first failure wins."""
    return (F.when(_missing(email), "Field email is missing.")
            .when(_missing(credential_digest), "Field password is missing.")
            .when(~F.coalesce(is_valid_email(email), F.lit(False)), "Invalid email."))


def registrations(requests: DataFrame) -> DataFrame:
    regs = dedupe_user_requests(requests.where(F.col("kind").isin(*REGISTRATION_ROLES)))
    return regs.withColumn("error", registration_error(F.col("forename"), F.col("surname"),
                                                       F.col("email"), F.col("password_length")))


def register_users(requests: DataFrame, users: DataFrame, first_user_id: int | None = None) -> dict:
    """Accept registrations whose email is new: not stored and not taken by an
    accepted registration with a smaller seq.

    Returns ``outcomes`` (seq, error, user_id, role), ``new_users`` and
    ``quarantine``.
    """
    checked = registrations(requests).withColumn("email_key", text_key("email"))
    stored = users.select(text_key("email").alias("email_key")).distinct().withColumn("_stored", F.lit(True))
    valid = checked.where(F.col("error").isNull()).join(stored, "email_key", "left")
    fresh = valid.where(F.col("_stored").isNull())
    firsts = fresh.groupBy("email_key").agg(F.min("seq").alias("seq"))
    accepted = fresh.join(firsts, ["email_key", "seq"]).select("seq")
    if first_user_id is None:
        first_user_id = (users.agg(F.max("user_id")).first()[0] or 0) + 1
    numbered = with_row_numbers(accepted, [F.col("seq")], "user_id", start=first_user_id)
    role = F.when(F.col("kind") == "register_customer", "customer").otherwise("courier")
    outcomes = checked.join(numbered, "seq", "left").select(
        "seq",
        F.coalesce(F.col("error"), F.when(F.col("user_id").isNull(), F.lit("Email already exists."))).alias("error"),
        "user_id", F.when(F.col("user_id").isNotNull(), role).alias("role"),
        "email", "credential_digest", "forename", "surname", "received_at", "kind")
    new_users = outcomes.where(F.col("error").isNull()).select(
        "user_id", "email", "credential_digest", "forename", "surname", "role")
    quarantine = outcomes.where(F.col("error").isNotNull()).select("seq", "received_at", "kind", "email", "error")
    return {"outcomes": outcomes.select("seq", "error", "user_id", "role"),
            "new_users": new_users, "quarantine": quarantine}


def role_links(new_users: DataFrame, roles: DataFrame) -> DataFrame:
    """One user_roles row per new user, by role name (roles is a fixed small table)."""
    return new_users.join(roles, "role").select("user_id", "role_id")


def users_with_role(users: DataFrame, user_roles: DataFrame, roles: DataFrame) -> DataFrame:
    """Users with the name of their lowest existing role id; users without one are absent."""
    first = (user_roles.join(roles, "role_id").groupBy("user_id")
             .agg(F.min_by("role", "role_id").alias("role")))
    return users.join(first, "user_id").select("user_id", "email", "forename", "surname", "role")


def classify_logins(requests: DataFrame, users: DataFrame, user_roles: DataFrame,
                    roles: DataFrame, deduplicate: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """Accept or reject each login; accepted ones get user, role and a one-hour expiry.

    ``deduplicate=False`` is for inputs already free of redelivered rows (a
    stream de-duplicated within its watermark). ``keep`` names input columns
    to carry through.
    """
    logins = requests.where(F.col("kind") == "login")
    logins = dedupe_user_requests(logins) if deduplicate else logins
    form_error = login_form_error(F.col("email"), F.col("credential_digest"))
    key, spread = _spread_key(F.when(form_error.isNull(), text_key("email")), "seq")
    left = logins.withColumn("_form_error", form_error).withColumn("_key", key).withColumn("_spread", spread)
    accounts = users.select(text_key("email").alias("_key"), "credential_digest", "user_id") \
        .withColumn("_spread", F.lit(0).cast("bigint"))
    matched = left.join(accounts, ["_key", "_spread", "credential_digest"], "left")
    error = F.coalesce(F.col("_form_error"), F.when(F.col("user_id").isNull(), F.lit("Invalid credentials.")))
    with_role = users_with_role(users, user_roles, roles).select("user_id", "role")
    classified = matched.withColumn("error", error).join(with_role, "user_id", "left")
    ok = F.col("error").isNull()
    return classified.select(
        "seq", "error", F.when(ok, F.col("user_id")).alias("user_id"), F.when(ok, F.col("role")).alias("role"),
        F.when(ok, F.col("received_at") + F.expr("INTERVAL 1 HOUR")).cast("timestamp_ntz").alias("expires_at"),
        "received_at", "email", *keep)


def delete_users(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Settle deletions in seq order: the first deletion naming a user removes it."""
    deletions = dedupe_user_requests(requests.where(F.col("kind") == "delete"))
    key, spread = _spread_key(F.when(~_missing(F.col("email")), text_key("email")), "seq")
    left = deletions.withColumn("_key", key).withColumn("_spread", spread)
    accounts = users.select(text_key("email").alias("_key"), F.col("user_id").alias("_target")) \
        .withColumn("_spread", F.lit(0).cast("bigint"))
    matched = left.join(accounts, ["_key", "_spread"], "left")
    firsts = matched.where(F.col("_target").isNotNull()).groupBy("_target").agg(F.min("seq").alias("_first"))
    settled = matched.join(firsts, "_target", "left")
    ok = F.coalesce(F.col("seq") == F.col("_first"), F.lit(False))
    return settled.select("seq", F.when(~ok, F.lit("Unknown user.")).alias("error"),
                          F.when(ok, F.col("_target")).alias("user_id"))


def remaining_accounts(users: DataFrame, user_roles: DataFrame, removed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Users and role links without the removed user ids."""
    gone = removed.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    return users.join(gone, "user_id", "left_anti"), user_roles.join(gone, "user_id", "left_anti")


def role_access(order_requests: DataFrame, order_actions: DataFrame) -> DataFrame:
    """Whether each shop request's caller role may perform its action."""
    reqs = (order_requests.select("seq", "role").dropDuplicates(["seq"])
            .select(F.lit("order_requests").alias("source"), "seq", F.lit("order").alias("action"), "role"))
    acts = (order_actions.select("seq", "action", "role").dropDuplicates(["seq"])
            .select(F.lit("order_actions").alias("source"), "seq", "action", "role"))
    required = F.create_map(*[F.lit(x) for pair in REQUIRED_ROLES.items() for x in pair])
    both = reqs.unionByName(acts)
    allowed = F.coalesce(F.col("role") == required[F.col("action")], F.lit(False))
    return both.select("source", "seq", "action", allowed.alias("allowed"))


def hourly_failures(classified: DataFrame) -> DataFrame:
    """Failed logins per lower-cased email and clock hour."""
    failed = classified.where(F.col("error").isNotNull())
    hour = hour_start(F.col("received_at")).alias("hour")
    return failed.groupBy(hour, text_key("email").alias("email_key")).agg(
        F.count(F.lit(1)).alias("failures"))


def email_validity(requests: DataFrame) -> DataFrame:
    emails = requests.where(F.col("email").isNotNull()).select("email").distinct()
    return emails.select("email", is_valid_email(F.col("email")).alias("valid"))
