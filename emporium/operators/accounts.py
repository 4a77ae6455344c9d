"""The user-service log settled in arrival order, each request seeing what earlier ones left.

Deletions cut the history of an email into epochs, numbered by the deletions
before them. In each epoch at most one account answers: the stored accounts of
the email go first, one per epoch from the lowest id on; after them, an epoch
has the account that its first valid registration adds. So all that a request
needs to know of its past is its epoch, which is a running count, and no email's
requests have to be stepped through in one place.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions.text import text_key
from emporium.operators.numbering import with_row_numbers
from emporium.operators.running import with_running_totals
from emporium.operators.users import (REGISTRATION_ROLES, dedupe_user_requests, login_form_error, registration_error,
                                      remaining_accounts, role_links, users_with_role)

REQUEST_KINDS = (*REGISTRATION_ROLES, "login", "delete")


@dataclass(frozen=True)
class Replay:
    outcomes: DataFrame      # seq, kind, error, user_id, role, and the request's email and received_at
    new_users: DataFrame     # accounts added, also those deleted again, with their role


def replay_requests(requests: DataFrame, users: DataFrame, user_roles: DataFrame, roles: DataFrame,
                    last_user_id: int) -> Replay:
    """Settle registrations, logins and deletions by ascending ``seq``, starting from ``users``.

    New accounts get the ids after ``last_user_id`` in ``seq`` order. Rows of
    other kinds are left out and redelivered rows count once.
    """
    kind = F.col("kind")
    is_registration = kind.isin(*REGISTRATION_ROLES)
    no_email = F.col("email").isNull() | (F.col("email") == "")
    form_error = (F.when(is_registration, registration_error(F.col("forename"), F.col("surname"), F.col("email"),
                                                             F.col("password_length")))
                  .when(kind == "login", login_form_error(F.col("email"), F.col("credential_digest")))
                  .when(no_email, "Unknown user."))
    checked = (dedupe_user_requests(requests.where(kind.isin(*REQUEST_KINDS)))
               .withColumn("error", form_error).withColumn("email_key", text_key("email")))
    deletion = (kind == "delete").cast("bigint")
    settled = (with_running_totals(checked.where("error is null").drop("error", "password_length"), ["email_key"], ["seq"],
                                   {"epoch": deletion})
               .withColumn("epoch", F.col("epoch") - deletion))

    asked = settled.select("email_key").distinct()
    stored = users.select("user_id", "credential_digest", text_key("email").alias("email_key")).join(asked, "email_key", "left_semi")
    stored = (with_running_totals(stored, ["email_key"], ["user_id"], {"epoch": F.lit(1).cast("bigint")})
              .withColumn("epoch", F.col("epoch") - 1))
    stored = stored.join(users_with_role(users, user_roles, roles).select("user_id", "role"), "user_id", "left")

    # the first registration of each epoch that no stored account answers in
    stored_epochs = stored.groupBy("email_key").agg(F.max("epoch").alias("last_stored"))
    firsts = (settled.where(is_registration).groupBy("email_key", "epoch").agg(F.min("seq").alias("seq"))
              .join(stored_epochs, "email_key", "left").where("last_stored is null or epoch > last_stored"))
    ids = with_row_numbers(firsts.select("seq"), [F.col("seq")], "user_id", start=last_user_id + 1)
    role = F.when(kind == "register_customer", "customer").otherwise("courier")
    created = settled.join(ids, "seq").withColumn("role", role)

    # who answers in each epoch, and from which request on
    answering = (stored.select("email_key", "epoch", F.lit(None).cast("bigint").alias("since"), "user_id", "role",
                               F.lit(None).cast("string").alias("digest"))
                 .unionByName(created.select("email_key", "epoch", F.col("seq").alias("since"), "user_id", "role",
                                             F.col("credential_digest").alias("digest"))))
    # a login finds any stored account left with its digest, lowest id first: each serves the epochs since the one before it
    same_digest = Window.partitionBy("email_key", "credential_digest").orderBy("epoch")
    by_digest = stored.select("email_key", "credential_digest", F.col("user_id").alias("login_id"), F.col("role").alias("login_role"),
                              F.coalesce(F.lag("epoch").over(same_digest) + 1, F.lit(0)).alias("from_epoch"),
                              F.col("epoch").alias("to_epoch"))
    others = (settled.where(kind != "login").join(answering.drop("digest"), ["email_key", "epoch"], "left")
              .withColumn("done", F.when(is_registration, F.col("seq") == F.col("since")).otherwise(F.col("user_id").isNotNull())))
    logins = settled.where(kind == "login").alias("l").join(
        by_digest.alias("s"), (F.col("l.email_key") == F.col("s.email_key"))
        & (F.col("l.credential_digest") == F.col("s.credential_digest"))
        & F.col("l.epoch").between(F.col("s.from_epoch"), F.col("s.to_epoch")), "left").select("l.*", "login_id", "login_role")
    added = answering.where("since is not null").withColumnRenamed("digest", "credential_digest")
    logins = (logins.join(added, ["email_key", "epoch", "credential_digest"], "left")
              .withColumn("user_id", F.coalesce("login_id", F.when(F.col("since") < F.col("seq"), F.col("user_id"))))
              .withColumn("role", F.when(F.col("login_id").isNotNull(), F.col("login_role")).otherwise(F.col("role")))
              .withColumn("done", F.col("user_id").isNotNull()))
    refusal = (F.when(is_registration, "Email already exists.").when(kind == "login", "Invalid credentials.")
               .otherwise("Unknown user."))
    done = F.coalesce(F.col("done"), F.lit(False))
    columns = ["seq", "kind", F.when(~done, refusal).alias("error"), F.when(done, F.col("user_id")).alias("user_id"),
               F.when(done, F.col("role")).alias("role"), "email", "received_at"]
    refused = checked.where("error is not null").select(
        "seq", "kind", "error", F.lit(None).cast("bigint").alias("user_id"), F.lit(None).cast("string").alias("role"),
        "email", "received_at")
    outcomes = others.select(*columns).unionByName(logins.select(*columns)).unionByName(refused)
    return Replay(outcomes, created.select("user_id", "email", "credential_digest", "forename", "surname", "role"))


def accounts_after(replay_outcomes: DataFrame, new_users: DataFrame, users: DataFrame, user_roles: DataFrame,
                   roles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Users and role links that are left once all outcomes have taken effect."""
    removed = replay_outcomes.where("kind = 'delete' and error is null").select("user_id")
    return remaining_accounts(users.unionByName(new_users.drop("role")),
                              user_roles.unionByName(role_links(new_users, roles)), removed)
