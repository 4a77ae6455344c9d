"""Per-order escrow: payments, courier pick-ups and delivery confirmations.

Each order opens an escrow with ``due = floor(price)``, nothing paid, the zero
address as courier and status CREATED. Actions are applied per order in
ascending ``seq``; a rejected action changes nothing. The rules are monotone:
``paid`` only moves from 0 to ``due``, the status only moves
CREATED -> PENDING -> COMPLETE, and the courier is set once. Therefore the
whole history of an order is fixed by three milestones:

* the accepted pay: the first pay that passes its own checks (credentials,
  balance, buyer's account) while the order is unpaid;
* the accepted pick-up: the first pick-up with a well-formed address after the
  order is paid;
* the accepted confirm: the first confirm by the buyer with good credentials
  after the pick-up, provided the courier is not the zero address.

Each milestone is a conditional ``min(seq)`` per order, so the fold is a short
chain of aggregations and joins on ``order_id`` with map-side partial
aggregation, instead of collecting each order's log into one task. Every
action's verdict and the state around it then follow from comparing its
``seq`` with the milestones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions.identifiers import (ZERO_ADDRESS, canonical_account, is_valid_address,
                                            normalize_address, parse_order_id)
from emporium.functions.money import WEI_TYPE, floor_div5
from emporium.functions.timefmt import hours_between

CREATED, PENDING, COMPLETE = "CREATED", "PENDING", "COMPLETE"

MISSING_ORDER_ID = "Missing order id."
INVALID_ORDER_ID = "Invalid order id."


def dedupe_actions(actions: DataFrame) -> DataFrame:
    """One row per ``seq``: rows sharing a seq are redelivered copies."""
    return actions.dropDuplicates(["seq"])


def opening_state(orders: DataFrame) -> DataFrame:
    """The escrow each order opens with."""
    return orders.select(
        "order_id", "price",
        F.lit(CREATED).alias("status"),
        canonical_account(F.col("buyer_address")).alias("buyer"),
        F.lit(ZERO_ADDRESS).alias("courier"),
        F.floor(F.col("price")).cast(WEI_TYPE).alias("due"),
        F.lit(0).cast(WEI_TYPE).alias("paid"),
        F.lit(False).alias("closed"))


def key_error(credential_state: Column) -> Column:
    """Message for the customer's key material, null when it is usable."""
    return (F.when(credential_state.isNull() | (credential_state == "NO_KEYS"), "Missing keys.")
            .when(credential_state == "NO_PASSPHRASE", "Missing passphrase.")
            .when(credential_state == "BAD_JSON", "Invalid customer account.")
            .when(credential_state != "OK", "Invalid credentials."))


def courier_address_error(address: Column) -> Column:
    return (F.when(address.isNull() | (address == ""), "Missing address.")
            .when(~is_valid_address(address), "Invalid address."))


def resolve_orders(actions: DataFrame, orders: DataFrame) -> DataFrame:
    """Actions with ``order_id`` set when the raw id names an existing order.

    Actions whose id does not parse are joined under a distinct negative key
    (no order has one), so they neither match nor gather on one null key.
    """
    parsed = parse_order_id(F.col("order_id_raw"))
    keyed = actions.withColumn("_key", F.coalesce(parsed, -1 - F.col("seq")))
    known = orders.select(F.col("order_id").alias("_key"), F.col("order_id"))
    return keyed.join(known, "_key", "left").drop("_key")


def precheck(actions: DataFrame, orders: DataFrame) -> DataFrame:
    """Stateless checks of each action: order id, then credentials or courier address."""
    resolved = resolve_orders(actions, orders)
    id_error = (F.when(F.col("order_id_raw").isNull(), MISSING_ORDER_ID)
                .when(F.col("order_id").isNull(), INVALID_ORDER_ID))
    field_error = (F.when(F.col("action") == "pick_up", courier_address_error(F.col("address")))
                   .otherwise(key_error(F.col("credential_state"))))
    return resolved.select("seq", "action", "order_id", id_error.alias("id_error"),
                           F.when(id_error.isNull(), field_error).alias("field_error"))


def _same_account(address: Column, buyer: Column) -> Column:
    return F.coalesce(F.lower(address) == buyer, F.lit(False))


def unsettled(orders: DataFrame) -> DataFrame:
    """The opening escrow of each order, with none of the three milestones reached."""
    reached = {"pay_seq": "bigint", "paid_at": "timestamp_ntz", "pickup_seq": "bigint", "courier": "string",
               "picked_at": "timestamp_ntz", "confirm_seq": "bigint", "confirmed_at": "timestamp_ntz"}
    return opening_state(orders).select("order_id", "price", "buyer", "due",
                                        *(F.lit(None).cast(kind).alias(name) for name, kind in reached.items()))


def milestones(actions: DataFrame, orders: DataFrame) -> DataFrame:
    """Per order of ``orders``: its opening escrow plus the three milestones.

    Columns: order_id, price, buyer, due, pay_seq, paid_at, pickup_seq, courier,
    picked_at, confirm_seq, confirmed_at. Redelivered copies of an action do
    not need removing here: they cannot move a minimum.
    """
    return advance(actions, unsettled(orders))


def _pays() -> Column:
    """Whether an action beside its order's escrow is a pay that passes its own checks."""
    return ((F.col("action") == "pay") & (F.col("credential_state") == "OK")
            & F.coalesce(F.col("balance") >= F.col("price"), F.lit(False))
            & _same_account(F.col("address"), F.col("buyer")) & (F.col("due") != 0))


def _picks_up() -> Column:
    return (F.col("action") == "pick_up") & is_valid_address(F.col("address"))


def _confirms() -> Column:
    return ((F.col("action") == "confirm") & (F.col("credential_state") == "OK")
            & _same_account(F.col("address"), F.col("buyer")))


def advance(actions: DataFrame, escrows: DataFrame) -> DataFrame:
    """``escrows`` with the milestones that they reach by later ``actions``; those reached before stay."""
    usable = (actions.select("seq", "sent_at", "action", "address", "credential_state", "balance",
                             parse_order_id(F.col("order_id_raw")).alias("order_id"))
              .where(F.col("order_id").isNotNull())
              .join(escrows.withColumnRenamed("courier", "_courier"), "order_id"))

    pays = (usable.where(_pays() & F.col("pay_seq").isNull()).groupBy("order_id")
            .agg(F.min("seq").alias("new_pay_seq"), F.min_by("sent_at", "seq").alias("new_paid_at")))

    paid_then = (F.col("due") == 0) | (F.col("seq") > F.coalesce("pay_seq", "new_pay_seq"))
    pickups = (usable.where(_picks_up() & F.col("pickup_seq").isNull()).join(pays, "order_id", "left").where(paid_then)
               .groupBy("order_id")
               .agg(F.min("seq").alias("new_pickup_seq"),
                    F.min_by(normalize_address(F.col("address")), "seq").alias("new_courier"),
                    F.min_by("sent_at", "seq").alias("new_picked_at")))

    confirms = (usable.where(_confirms() & F.col("confirm_seq").isNull()).join(pickups, "order_id", "left")
                .where((F.col("seq") > F.coalesce("pickup_seq", "new_pickup_seq"))
                       & (F.coalesce("_courier", "new_courier") != ZERO_ADDRESS))
                .groupBy("order_id")
                .agg(F.min("seq").alias("new_confirm_seq"), F.min_by("sent_at", "seq").alias("new_confirmed_at")))

    return (escrows.join(pays, "order_id", "left")
            .join(pickups, "order_id", "left")
            .join(confirms, "order_id", "left")
            .select("order_id", "price", "buyer", "due", *(F.coalesce(name, f"new_{name}").alias(name) for name in (
                "pay_seq", "paid_at", "pickup_seq", "courier", "picked_at", "confirm_seq", "confirmed_at"))))


def settle(actions: DataFrame, escrows: DataFrame) -> DataFrame:
    """Every new action beside its order's escrow, with the milestones that the order has reached after all of them.

    ``actions`` hold the parsed order id as ``_key``, and a key that no order has
    where there is none. ``escrows`` have the milestones reached before and
    ``last_seq``; copies and actions up to it are left out. All is settled within
    the one layout by order that the join leaves, so an action moves once. ``latest``
    marks the last action of each order.
    """
    of_order = Window.partitionBy("_key")
    in_turn = of_order.orderBy("seq")
    previous = F.lag("seq").over(in_turn)
    rows = (actions.join(escrows.withColumn("_key", F.col("order_id")), "_key", "left")
            .where("last_seq IS NULL OR seq > last_seq").drop("last_seq")
            .withColumn("_previous", previous).where("_previous IS NULL OR _previous < seq").drop("_previous")
            .withColumn("latest", F.lead("seq").over(in_turn).isNull()))

    def reach(rows: DataFrame, reached: Column, **columns: Column) -> DataFrame:
        seq_column = next(iter(columns))
        first = F.min(F.when(reached & F.col(seq_column).isNull(), F.struct(*(
            value.alias(name) for name, value in columns.items())))).over(of_order)
        return (rows.withColumn("_first", first)
                .withColumns({name: F.coalesce(name, f"_first.{name}") for name in columns}).drop("_first"))

    seq, sent_at = F.col("seq"), F.col("sent_at")
    rows = reach(rows, _pays(), pay_seq=seq, paid_at=sent_at)
    rows = reach(rows, _picks_up() & ((F.col("due") == 0) | (seq > F.col("pay_seq"))),
                 pickup_seq=seq, courier=normalize_address(F.col("address")), picked_at=sent_at)
    rows = reach(rows, _confirms() & (seq > F.col("pickup_seq")) & (F.col("courier") != ZERO_ADDRESS),
                 confirm_seq=seq, confirmed_at=sent_at)
    return rows.drop("_key")


def _status(after_pickup: Column, after_confirm: Column) -> Column:
    return F.when(after_confirm, COMPLETE).when(after_pickup, PENDING).otherwise(CREATED)


def final_state(stones: DataFrame, *more: str) -> DataFrame:
    """Escrow state of each order after its whole log, and the columns ``more`` of ``stones``."""
    return stones.select(
        "order_id",
        _status(F.col("pickup_seq").isNotNull(), F.col("confirm_seq").isNotNull()).alias("status"),
        "due",
        F.when((F.col("due") == 0) | F.col("pay_seq").isNotNull(), F.col("due"))
        .otherwise(F.lit(0)).cast(WEI_TYPE).alias("paid"),
        F.coalesce(F.col("courier"), F.lit(ZERO_ADDRESS)).alias("courier"),
        F.col("confirm_seq").isNotNull().alias("closed"), *more)


def _after(seq: Column, milestone: Column, inclusive: bool) -> Column:
    """Whether the milestone happened before (or at) ``seq``; false when it never happened."""
    test = seq >= milestone if inclusive else seq > milestone
    return F.coalesce(test, F.lit(False))


def action_outcomes(actions: DataFrame, orders: DataFrame, only: str | None = None) -> DataFrame:
    """Verdict, message and escrow state around every action (one row per seq).

    ``only`` restricts the reported rows to one action kind; the milestones
    still come from the whole log.

    Columns: seq, sent_at, action, order_id, error, accepted, status_before,
    status_after, paid_before, paid_after, courier_after, closed_after,
    address, due.
    """
    reported = actions if only is None else actions.where(F.col("action") == only)
    return judge(dedupe_actions(reported), milestones(actions, orders))


def judge(unique: DataFrame, stones: DataFrame) -> DataFrame:
    """The columns of :func:`action_outcomes` for actions without copies, by the milestones of their orders."""
    parsed = parse_order_id(F.col("order_id_raw"))
    rows = (unique.withColumn("_key", F.coalesce(parsed, -1 - F.col("seq")))
            .join(stones.withColumn("_key", F.col("order_id")), "_key", "left")
            .drop("_key"))
    return verdicts(rows)


def verdicts(rows: DataFrame) -> DataFrame:
    """The columns of :func:`action_outcomes` for actions that stand beside the milestones of their orders."""
    seq = F.col("seq")
    has_order = F.col("order_id").isNotNull()
    due = F.col("due")

    def paid(inclusive):
        return (due == 0) | _after(seq, F.col("pay_seq"), inclusive)

    def status(inclusive):
        return _status(_after(seq, F.col("pickup_seq"), inclusive),
                       _after(seq, F.col("confirm_seq"), inclusive))

    closed_before = _after(seq, F.col("confirm_seq"), False)
    courier_before = F.when(_after(seq, F.col("pickup_seq"), False), F.col("courier")).otherwise(ZERO_ADDRESS)
    same_buyer = _same_account(F.col("address"), F.col("buyer"))
    action = F.col("action")

    id_error = (F.when(F.col("order_id_raw").isNull(), MISSING_ORDER_ID)
                .when(~has_order, INVALID_ORDER_ID))
    pay_error = (F.when(key_error(F.col("credential_state")).isNotNull(), key_error(F.col("credential_state")))
                 .when(~F.coalesce(F.col("balance") >= F.col("price"), F.lit(False)), "Insufficient funds.")
                 .when(closed_before, "The contract has been closed.")
                 .when(~same_buyer, "Invalid customer account.")
                 .when(paid(False), "Transfer already complete."))
    pickup_error = (F.when(status(False) != CREATED, INVALID_ORDER_ID)
                    .when(courier_address_error(F.col("address")).isNotNull(),
                          courier_address_error(F.col("address")))
                    .when(~paid(False), "Transfer not complete.")
                    .when(closed_before, "The contract has been closed."))
    confirm_error = (F.when(status(False) != PENDING, INVALID_ORDER_ID)
                     .when(key_error(F.col("credential_state")).isNotNull(), key_error(F.col("credential_state")))
                     .when(~paid(False), "Transfer not complete.")
                     .when(closed_before, "The contract has been closed.")
                     .when(~same_buyer, "Invalid customer account.")
                     .when(courier_before == ZERO_ADDRESS, "Delivery not complete."))
    error = F.coalesce(id_error, F.when(action == "pay", pay_error)
                       .when(action == "pick_up", pickup_error)
                       .when(action == "confirm", confirm_error))
    return rows.select(
        "seq", "sent_at", "action", "order_id", error.alias("error"),
        (has_order & error.isNull()).alias("accepted"),
        F.when(has_order, status(False)).alias("status_before"),
        F.when(has_order, status(True)).alias("status_after"),
        F.when(has_order, F.when(paid(False), due).otherwise(0)).cast(WEI_TYPE).alias("paid_before"),
        F.when(has_order, F.when(paid(True), due).otherwise(0)).cast(WEI_TYPE).alias("paid_after"),
        F.when(has_order, F.when(_after(seq, F.col("pickup_seq"), True), F.col("courier"))
               .otherwise(ZERO_ADDRESS)).alias("courier_after"),
        F.when(has_order, _after(seq, F.col("confirm_seq"), True)).alias("closed_after"),
        "address", "due")


def payment_outcomes(outcomes: DataFrame) -> DataFrame:
    return (outcomes.where(F.col("action") == "pay")
            .select("seq", "order_id", "error", "paid_after"))


def pickup_outcomes(outcomes: DataFrame) -> DataFrame:
    courier = F.when(F.col("accepted"), normalize_address(F.col("address")))
    return (outcomes.where(F.col("action") == "pick_up")
            .select("seq", "order_id", "error", courier.alias("courier"), "status_after"))


def delivery_outcomes(outcomes: DataFrame) -> DataFrame:
    return (outcomes.where(F.col("action") == "confirm")
            .select("seq", "order_id", "error", "status_after"))


def settlement_payouts(final: DataFrame) -> DataFrame:
    """80/20 split of the paid amount of every closed escrow, in whole wei."""
    paid = F.col("paid")
    courier_share = floor_div5(paid)
    owner_share = floor_div5(paid * 4)
    return (final.where(F.col("closed"))
            .select("order_id", "courier", paid.cast(WEI_TYPE).alias("paid"),
                    owner_share.cast(WEI_TYPE).alias("owner_share"),
                    courier_share.cast(WEI_TYPE).alias("courier_share"),
                    (paid - owner_share - courier_share).cast(WEI_TYPE).alias("residual")))


def status_updates(orders: DataFrame, stones: DataFrame) -> DataFrame:
    """Orders with status COMPLETE after an accepted confirm, else PENDING after
    an accepted pick-up, else unchanged."""
    moved = stones.select("order_id", _status(F.col("pickup_seq").isNotNull(),
                                              F.col("confirm_seq").isNotNull()).alias("_derived"),
                          F.col("pickup_seq").isNotNull().alias("_moved"))
    status = F.when(F.col("_moved"), F.col("_derived")).otherwise(F.col("status"))
    return (orders.join(moved, "order_id", "left")
            .select("order_id", "price", status.alias("status"), "created_at",
                    "customer_email", "buyer_address"))


def status_drift(orders: DataFrame, final: DataFrame) -> DataFrame:
    """Orders whose stored status differs from the status the log implies."""
    joined = orders.select("order_id", F.col("status").alias("stored_status")).join(
        final.select("order_id", F.col("status").alias("derived_status")), "order_id")
    return joined.where(~F.col("stored_status").eqNullSafe(F.col("derived_status")))


def courier_earnings(final: DataFrame) -> DataFrame:
    closed = final.where(F.col("closed"))
    return closed.groupBy("courier").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.sum(floor_div5(F.col("paid"))).cast("decimal(38,0)").alias("earned"))


def delivery_lead_times(stones: DataFrame, orders: DataFrame) -> DataFrame:
    closed = stones.where(F.col("confirm_seq").isNotNull())
    joined = closed.join(orders.select("order_id", "created_at"), "order_id")
    hours = hours_between(F.col("created_at"), F.col("confirmed_at"))
    return joined.select("order_id", "created_at", "paid_at", "picked_at", "confirmed_at",
                         hours.alias("hours_to_confirm"))


def daily_position(stones: DataFrame, orders: DataFrame) -> DataFrame:
    """``day, created, pending, complete, held_wei`` at the end of every day, days without events included.

    Each order adds and takes away its share on the days on which it changes;
    these changes are summed per day and then over the days, of which there are
    only as many as the calendar has. An action takes effect when it was sent,
    but not before its order exists.
    """
    created = F.to_date("created_at")
    days = stones.join(orders.select("order_id", "created_at"), "order_id").select(
        "due", created.alias("created"), *(F.greatest(created, F.when(F.col(at).isNotNull(), F.to_date(at))).alias(name)
                                           for at, name in (("paid_at", "paid"), ("picked_at", "picked"), ("confirmed_at", "done"))),
        *(F.col(at).isNotNull().alias(f"is_{name}") for at, name in (("paid_at", "paid"), ("picked_at", "picked"), ("confirmed_at", "done"))))
    travels = F.col("is_picked") & (~F.col("is_done") | (F.col("picked") < F.col("done")))
    held = F.col("is_paid") & (~F.col("is_done") | (F.col("paid") < F.col("done")))

    def change(day: str, created: Column, pending: Column, complete: Column, money: Column) -> Column:
        return F.struct(F.col(day).alias("day"), *(c.cast("bigint").alias(n) for c, n in
                                                   ((created, "created"), (pending, "pending"), (complete, "complete"))),
                        money.cast("decimal(38,0)").alias("held_wei"))

    none, one, due = F.lit(0), F.lit(1), F.col("due")
    changes = F.explode(F.array(
        change("created", one, none, none, none),
        F.when(F.col("is_paid"), change("paid", none, none, none, F.when(held, due).otherwise(0))),
        F.when(F.col("is_picked"), change("picked", F.when(travels, -1).otherwise(0), F.when(travels, 1).otherwise(0), none, none)),
        F.when(F.col("is_done"), change("done", F.when(travels, 0).otherwise(-1), F.when(travels, -1).otherwise(0), one,
                                        F.when(held, -due).otherwise(0)))))
    names = ["created", "pending", "complete", "held_wei"]
    daily = (days.select(changes.alias("x")).where("x is not null").select("x.*").groupBy("day")
             .agg(*(F.sum(n).alias(n) for n in names)))
    calendar = daily.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first is not null").select(
        F.explode(F.sequence("first", "last")).alias("day"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    kinds = dict.fromkeys(names[:3], "bigint") | {"held_wei": "decimal(38,0)"}
    return calendar.join(daily, "day", "left").select("day", *(
        F.coalesce(F.sum(n).over(so_far), F.lit(0)).cast(kind).alias(n) for n, kind in kinds.items()))


def monthly_funnel(stones: DataFrame, orders: DataFrame) -> DataFrame:
    """Per calendar month of order creation: orders, and how many the log saw
    paid (or owing nothing), picked up and delivered."""
    joined = stones.join(orders.select("order_id", "created_at"), "order_id")
    month = F.trunc(F.to_date("created_at"), "month").alias("month")
    return joined.groupBy(month).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if((F.col("due") == 0) | F.col("pay_seq").isNotNull()).alias("paid"),
        F.count_if(F.col("pickup_seq").isNotNull()).alias("picked_up"),
        F.count_if(F.col("confirm_seq").isNotNull()).alias("delivered"))


def rejection_counts(outcomes: DataFrame) -> DataFrame:
    """Rejected actions per action kind and message."""
    return (outcomes.where(F.col("error").isNotNull())
            .groupBy("action", "error").agg(F.count(F.lit(1)).alias("actions")))
