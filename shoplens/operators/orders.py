"""Order and payment rules, applied to whole tables of orders, payments and commands.

Order statuses: NOT_STARTED, PENDING, EXECUTING, and the terminal COMPLETED,
CANCELED, EXPIRED.  Payment statuses: NOT_STARTED and EXECUTING (active),
SUCCESS, FAILED, EXPIRED.  An order has at most one payment.  Commands of one
order apply in (issued_at, command_id) order; a command id delivered twice is
the same command.  Command names must match exactly; any other name is not a
command and changes nothing.

The order-only replay is expressed with window functions over each order's
commands: every rule depends on the order's history only through "does the
order exist yet", "has a terminal command been applied" and "what did the
last status-setting command set", which are running aggregates.  The coupled
order-and-payment replay is a fold over each order's sorted commands, run
batch by batch inside the executors (see ``replay_commands``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ORDER_TERMINAL = ("COMPLETED", "CANCELED", "EXPIRED")
ORDER_OPENABLE = ("NOT_STARTED", "PENDING")
PAYMENT_ACTIVE = ("NOT_STARTED", "EXECUTING")
ORDER_COMMANDS = ("CREATE_ORDER", "OPEN_PAYMENT", "MARK_PENDING", "COMPLETE_ORDER",
                  "CANCEL_ORDER", "EXPIRE_ORDER")
# Status set by each order command that moves an order to a fixed status.
STATUS_OF_COMMAND = {"MARK_PENDING": "PENDING", "COMPLETE_ORDER": "COMPLETED",
                     "CANCEL_ORDER": "CANCELED", "EXPIRE_ORDER": "EXPIRED"}
TERMINAL_COMMANDS = ("COMPLETE_ORDER", "CANCEL_ORDER", "EXPIRE_ORDER")
ORDER_LIFETIME = dt.timedelta(minutes=30)
PAYMENT_LIFETIME = dt.timedelta(minutes=5)
# Units of the gateway's currency per unit of the order's currency.
GATEWAY_RATE = 1400
DEFAULT_NOW = dt.datetime(2026, 6, 7, 6, 0, 0)

ORDER_COLUMNS = ("id", "status", "user_id", "total_amount", "created_at", "expires_at",
                 "completed_at")
PAYMENT_COLUMNS = ("id", "order_id", "payment_key", "status", "amount", "created_at",
                   "expires_at", "completed_at")


def _minutes(delta: dt.timedelta) -> Column:
    return F.expr(f"INTERVAL {int(delta.total_seconds() // 60)} MINUTES")


def distinct_commands(commands: DataFrame, names: tuple[str, ...]) -> DataFrame:
    """Commands with one of the exact names, one row per command_id.

    Repeated deliveries are copies, so any one row stands for the command;
    the aggregate is partial, so redeliveries collapse before the shuffle.
    """
    cols = [c for c in commands.columns if c != "command_id"]
    return (commands.where(F.col("command").isin(*names))
            .groupBy("command_id")
            .agg(*[F.first(c).alias(c) for c in cols])
            .select("command_id", *cols))


def _first_per_order(cmds: DataFrame) -> DataFrame:
    """The first command per order by (issued_at, command_id), as a partial min."""
    first = F.min(F.struct("issued_at", "command_id"))
    return (cmds.groupBy("order_id").agg(first.alias("f"))
            .select("order_id", F.col("f.issued_at").alias("issued_at"),
                    F.col("f.command_id").alias("command_id")))


def open_payments(orders: DataFrame, payments: DataFrame, commands: DataFrame) -> DataFrame:
    """Answer each order's first payment request.

    UNKNOWN_ORDER, REFUSED (terminal order), RESOLVE (executing order or one
    that already has a payment) or OPENED (a NOT_STARTED payment for the
    order's total, valid five minutes from the request).
    """
    requests = _first_per_order(
        commands.where(F.col("command") == "OPEN_PAYMENT").select("order_id", "issued_at",
                                                                   "command_id"))
    paid = payments.select(F.col("order_id"), F.lit(True).alias("has_payment")).distinct()
    status = F.col("status")
    outcome = (F.when(F.col("id").isNull(), F.lit("UNKNOWN_ORDER"))
               .when(status.isin(*ORDER_TERMINAL), F.lit("REFUSED"))
               .when((status == "EXECUTING") | F.col("has_payment"), F.lit("RESOLVE"))
               .otherwise(F.lit("OPENED")))
    joined = (requests
              .join(orders.select("id", "status", "total_amount"),
                    requests.order_id == orders.id, "left")
              .join(paid, "order_id", "left")
              .withColumn("has_payment", F.coalesce("has_payment", F.lit(False)))
              .withColumn("outcome", outcome))
    opened = F.col("outcome") == "OPENED"
    return joined.select(
        "order_id", "command_id", "outcome",
        F.when(opened, F.col("total_amount")).cast("decimal(13,4)").alias("amount"),
        F.when(opened, F.col("issued_at") + _minutes(PAYMENT_LIFETIME))
        .cast("timestamp_ntz").alias("expires_at"))


def resolve_active_payments(orders: DataFrame, payments: DataFrame,
                            now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Per executing order: REUSE, EXPIRE, RECOVER or ERROR, from its active payments."""
    active = (payments.where(F.col("status").isin(*PAYMENT_ACTIVE))
              .groupBy("order_id")
              .agg(F.count(F.lit(1)).alias("n_active"),
                   F.min_by(F.struct(F.col("id"), F.col("expires_at")), F.col("id")).alias("p")))
    n = F.coalesce(F.col("n_active"), F.lit(0))
    expired = F.col("p.expires_at").isNotNull() & (F.col("p.expires_at") <= F.lit(now).cast("timestamp_ntz"))
    outcome = (F.when(n > 1, F.lit("ERROR")).when(n == 0, F.lit("RECOVER"))
               .when(expired, F.lit("EXPIRE")).otherwise(F.lit("REUSE")))
    return (orders.where(F.col("status") == "EXECUTING").select(F.col("id").alias("order_id"))
            .join(active, "order_id", "left")
            .select("order_id", outcome.alias("outcome"),
                    F.when(n == 1, F.col("p.id")).alias("payment_id")))


def confirmation_check(payment_found: Column, payment_status: Column, key: Column,
                       payment_order: Column, command_order: Column, amount: Column,
                       payment_amount: Column) -> Column:
    """First failing confirmation rule, or OK.

    The amount must equal the payment's amount times the gateway rate,
    compared as exact decimals.
    """
    expected = payment_amount * F.lit(GATEWAY_RATE).cast("decimal(10,0)")
    return (F.when(~payment_found, F.lit("NO_PAYMENT"))
            .when(~payment_status.eqNullSafe("NOT_STARTED"), F.lit("NOT_STARTED"))
            .when(key.isNull() | (F.regexp_replace(key, r"(?U)\s", "") == ""), F.lit("BLANK_KEY"))
            .when(payment_order != command_order, F.lit("ORDER_MISMATCH"))
            .when(amount.isNull() | (amount < 0), F.lit("NEGATIVE_AMOUNT"))
            .when(amount != expected, F.lit("AMOUNT_MISMATCH"))
            .otherwise(F.lit("OK")))


def check_confirmations(commands: DataFrame, payments: DataFrame) -> DataFrame:
    """Each distinct confirmation with the first rule it fails against stored payments."""
    confirms = distinct_commands(commands, ("CONFIRM_PAYMENT",))
    p = payments.select(F.col("id").alias("p_id"), F.col("order_id").alias("p_order"),
                        F.col("status").alias("p_status"), F.col("amount").alias("p_amount"))
    joined = confirms.join(p, confirms.payment_id == p.p_id, "left")
    result = confirmation_check(F.col("p_id").isNotNull(), F.col("p_status"),
                                F.col("payment_key"), F.col("p_order"), F.col("order_id"),
                                F.col("amount"), F.col("p_amount"))
    return joined.select("command_id", result.alias("result"))


def _status_map() -> Column:
    return F.create_map(*[F.lit(x) for kv in STATUS_OF_COMMAND.items() for x in kv])


def order_replay(orders: DataFrame, commands: DataFrame) -> DataFrame:
    """Every order command with its outcome and the order state it leads to.

    One row per (order, command); an order without commands has one row with
    a null command.  Orders and commands meet in one join on the order key;
    the window and the final aggregate reuse that partitioning.
    """
    cmds = distinct_commands(commands, ORDER_COMMANDS).select(
        "order_id", "command_id", "issued_at", "command", "user_id", "amount")
    stored = orders.select(
        F.col("id").alias("order_id"), F.col("status").alias("s_status"),
        F.col("user_id").alias("s_user_id"), F.col("total_amount").alias("s_total_amount"),
        F.col("created_at").alias("s_created_at"), F.col("expires_at").alias("s_expires_at"),
        F.col("completed_at").alias("s_completed_at"), F.lit(True).alias("stored"))
    rows = stored.join(cmds, "order_id", "full_outer").withColumn(
        "stored", F.coalesce("stored", F.lit(False)))

    cmd = F.col("command")
    ordered = Window.partitionBy("order_id").orderBy("issued_at", "command_id")
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    is_create = cmd == "CREATE_ORDER"
    creates_before = F.count_if(is_create).over(before)
    create_applied = is_create & ~F.col("stored") & (creates_before == 0)
    exists = F.col("stored") | (creates_before > 0)
    initially_terminal = F.col("stored") & F.col("s_status").isin(*ORDER_TERMINAL)
    terminal_cmd = cmd.isin(*TERMINAL_COMMANDS)
    rows = (rows.withColumn("exists", exists).withColumn("create_applied", create_applied)
            .withColumn("terminal_cmd", terminal_cmd))
    terminal_before = F.count_if(F.col("exists") & F.col("terminal_cmd")).over(before)
    rows = rows.withColumn("live", F.col("exists") & ~initially_terminal & (terminal_before == 0))
    # The status each command leaves when it applies; refused commands set nothing.
    setter = (F.when(F.col("create_applied"), F.lit("NOT_STARTED"))
              .when(F.col("live") & (cmd == "OPEN_PAYMENT"), F.lit("EXECUTING"))
              .when(F.col("live"), F.element_at(_status_map(), cmd)))
    rows = rows.withColumn("setter", setter)
    prev_state = F.coalesce(F.last("setter", ignorenulls=True).over(before), F.col("s_status"))
    rows = rows.withColumn("prev_state", prev_state)
    applied = (F.col("create_applied")
               | (F.col("live") & cmd.isin("MARK_PENDING", *TERMINAL_COMMANDS))
               | (F.col("live") & (cmd == "OPEN_PAYMENT")
                  & F.col("prev_state").isin(*ORDER_OPENABLE)))
    after = F.when(applied, F.col("setter")).otherwise(F.col("prev_state"))
    return (rows.withColumn("applied", F.when(cmd.isNotNull(), applied))
            .withColumn("status_after", F.when(cmd.isNotNull(), after)))


def final_orders(orders: DataFrame, commands: DataFrame) -> DataFrame:
    """Every stored or created order after its commands.

    An order's commands need not be put in order for that.  Three facts settle
    its end: its creation, the first command that closes it, and the last
    status set in between.  Each is a least or greatest value, so even an
    order with very many commands is summed up before it is shuffled.
    """
    at = F.struct("issued_at", "command_id")
    cmds = distinct_commands(commands, ORDER_COMMANDS).select("order_id", at.alias("at"), "command", "user_id", "amount")
    stored = orders.select(F.col("id").alias("order_id"), *[c for c in ORDER_COLUMNS if c != "id"], F.lit(None).cast(cmds.schema["at"].dataType).alias("since"))
    first = (cmds.where(F.col("command") == "CREATE_ORDER").groupBy("order_id").agg(F.min(F.struct("at", "user_id", "amount")).alias("c"))
             .join(stored.select("order_id"), "order_id", "left_anti"))
    issued = F.col("c.at.issued_at")
    created = first.select("order_id", F.lit("NOT_STARTED").alias("status"), "c.user_id", F.col("c.amount").cast("decimal(13,4)").alias("total_amount"),
                           issued.cast("timestamp_ntz").alias("created_at"), (issued + _minutes(ORDER_LIFETIME)).cast("timestamp_ntz").alias("expires_at"),
                           F.lit(None).cast("timestamp_ntz").alias("completed_at"), F.col("c.at").alias("since"))
    known = stored.unionByName(created, allowMissingColumns=True)

    open_ = known.where(~F.col("status").isin(*ORDER_TERMINAL) | F.col("status").isNull()).select("order_id", "since")
    after = cmds.join(open_, "order_id").where(F.col("since").isNull() | (F.col("at") > F.col("since"))).select("order_id", "at", "command")
    closed = after.where(F.col("command").isin(*TERMINAL_COMMANDS)).groupBy("order_id").agg(F.min(F.struct("at", "command")).alias("closing"))
    between = (after.where(F.col("command").isin("MARK_PENDING", "OPEN_PAYMENT")).join(closed, "order_id", "left")
               .where(F.col("closing").isNull() | (F.col("at") < F.col("closing.at"))).groupBy("order_id").agg(F.max(F.struct("at", "command")).alias("last")))
    left_by = lambda c: F.when(F.col(c) == "OPEN_PAYMENT", "EXECUTING").otherwise(F.element_at(_status_map(), F.col(c)))
    done = F.when(F.col("closing.command") == "COMPLETE_ORDER", F.col("closing.at.issued_at")).cast("timestamp_ntz")
    return known.join(closed, "order_id", "left").join(between, "order_id", "left").select(
        F.col("order_id").alias("id"), F.coalesce(left_by("closing.command"), left_by("last.command"), "status").alias("status"),
        "user_id", "total_amount", "created_at", "expires_at", F.coalesce(done, "completed_at").alias("completed_at"))


def order_outcomes(replay: DataFrame) -> DataFrame:
    """One row per command: APPLIED or REFUSED, and the status it leaves."""
    return (replay.where(F.col("command").isNotNull())
            .select("command_id", "order_id", "issued_at", "command",
                    F.when(F.col("applied"), F.lit("APPLIED")).otherwise(F.lit("REFUSED"))
                    .alias("outcome"),
                    F.col("status_after").alias("status")))


# --- coupled order and payment replay ------------------------------------------

PAYMENT_COMMANDS = ("OPEN_PAYMENT", "CONFIRM_PAYMENT", "EXPIRE_PAYMENT")
ALL_COMMANDS = ORDER_COMMANDS + ("CONFIRM_PAYMENT", "EXPIRE_PAYMENT")
COMMAND_COLUMNS = ("command_id", "order_id", "issued_at", "command", "user_id", "payment_id",
                   "payment_key", "amount", "gateway_approved")

REPLAY_SCHEMA = (
    "kind string, order_id bigint, command_id bigint, issued_at timestamp_ntz, "
    "command string, outcome string, order_status string, payment_status string, "
    "user_id bigint, total_amount decimal(13,4), created_at timestamp_ntz, "
    "expires_at timestamp_ntz, completed_at timestamp_ntz, payment_id bigint, "
    "payment_key string, payment_amount decimal(13,4), payment_created_at timestamp_ntz, "
    "payment_expires_at timestamp_ntz, payment_completed_at timestamp_ntz")


def payment_owners(payments: DataFrame, payment_ids: DataFrame) -> DataFrame:
    """The order (``p_order``) of every stored payment and of every id drawn for a payment."""
    stored = payments.select(F.col("id").alias("payment_id"), F.lit(0).alias("drawn"), "order_id")
    drawn = payment_ids.select("payment_id", F.lit(1).alias("drawn"), "order_id")
    return (stored.unionByName(drawn).groupBy("payment_id")
            .agg(F.min(F.struct("drawn", "order_id")).alias("o"))
            .select("payment_id", F.col("o.order_id").alias("p_order")))


def replay_input(orders: DataFrame, payments: DataFrame, commands: DataFrame,
                 payment_ids: DataFrame) -> DataFrame:
    """Stored state and commands of each order, as one table keyed by order.

    Row kind 0 carries the stored order and its stored payment (o_ and p_
    columns; joined on the order key, as an order has at most one payment)
    and the id drawn for a payment that the log may open (drawn_id); kind 1
    rows are the distinct commands (c_ columns).  A payment command that
    names a stored payment or a drawn id is keyed by that payment's order,
    so it meets the payment it acts on.
    """
    o = orders.select(F.col("id").alias("order_id"),
                      *[F.col(c).alias(f"o_{c}") for c in ORDER_COLUMNS])
    p = payments.select("order_id", *[F.col(c).alias(f"p_{c}") for c in PAYMENT_COLUMNS])
    drawn = payment_ids.groupBy("order_id").agg(F.min("payment_id").alias("drawn_id"))
    state = (o.join(p, "order_id", "full_outer").join(drawn, "order_id", "full_outer")
             .withColumn("kind", F.lit(0)))
    cmds = distinct_commands(commands, ALL_COMMANDS)
    key = (F.when(F.col("command").isin("CONFIRM_PAYMENT", "EXPIRE_PAYMENT"),
                  F.coalesce("p_order", "order_id"))
           .otherwise(F.col("order_id")))
    c = (cmds.join(payment_owners(payments, payment_ids), "payment_id", "left")
         .select(key.alias("key"), F.lit(1).alias("kind"),
                 *[F.col(n).alias(f"c_{n}") for n in COMMAND_COLUMNS])
         .withColumnRenamed("key", "order_id"))
    return state.unionByName(c, allowMissingColumns=True)


def replay_commands(orders: DataFrame, payments: DataFrame, commands: DataFrame,
                    payment_ids: DataFrame) -> DataFrame:
    """Apply the command log to stored orders and payments.

    Returns one table of three row kinds: ``outcome`` (one per command),
    ``order`` and ``payment`` (final rows).  Rows are hash-partitioned by
    order and sorted by (order, kind, issued_at, command_id) inside each
    partition; each executor then folds its partition batch by batch, holding
    the state of one order at a time, so memory does not grow with the
    number of commands of an order.  A payment opened by the log takes the
    id that ``payment_ids`` holds for its order, which later confirmations
    and expiries name; without one it takes the id of the opening command.
    """
    rows = replay_input(orders, payments, commands, payment_ids)
    ordered = (rows.repartition("order_id")
               .sortWithinPartitions("order_id", "kind", "c_issued_at", "c_command_id"))
    return ordered.mapInArrow(_fold_batches, REPLAY_SCHEMA)


def _arrow_schema():
    import pyarrow as pa
    ts, money = pa.timestamp("us"), pa.decimal128(13, 4)
    types = {"kind": pa.string(), "order_id": pa.int64(), "command_id": pa.int64(),
             "issued_at": ts, "command": pa.string(), "outcome": pa.string(),
             "order_status": pa.string(), "payment_status": pa.string(),
             "user_id": pa.int64(), "total_amount": money, "created_at": ts,
             "expires_at": ts, "completed_at": ts, "payment_id": pa.int64(),
             "payment_key": pa.string(), "payment_amount": money,
             "payment_created_at": ts, "payment_expires_at": ts, "payment_completed_at": ts}
    return pa.schema(list(types.items()))


def _fold_batches(batches):
    """Fold Arrow batches of sorted rows; Arrow keeps 64-bit ids and decimals exact."""
    import pyarrow as pa
    from shoplens.operators.order_fold import OrderFold
    schema = _arrow_schema()
    fold = OrderFold()
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            out.extend(fold.feed(row))
        if out:
            yield pa.RecordBatch.from_pylist(out, schema=schema)
    tail = fold.finish()
    if tail:
        yield pa.RecordBatch.from_pylist(tail, schema=schema)


def split_replay(replay: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(orders, payments, outcomes) from a stored replay result."""
    final_orders = replay.where(F.col("kind") == "order").select(
        F.col("order_id").alias("id"), F.col("order_status").alias("status"), "user_id",
        "total_amount", "created_at", "expires_at", "completed_at")
    final_payments = replay.where(F.col("kind") == "payment").select(
        F.col("payment_id").alias("id"), "order_id", "payment_key",
        F.col("payment_status").alias("status"), F.col("payment_amount").alias("amount"),
        F.col("payment_created_at").alias("created_at"),
        F.col("payment_expires_at").alias("expires_at"),
        F.col("payment_completed_at").alias("completed_at"))
    outcomes = replay.where(F.col("kind") == "outcome").select(
        "command_id", "order_id", "issued_at", "command", "outcome", "order_status",
        "payment_status", "payment_id")
    return final_orders, final_payments, outcomes


def charge_differences(final_orders: DataFrame, final_payments: DataFrame, outcomes: DataFrame, commands: DataFrame) -> DataFrame:
    """Orders whose customer was charged more (REFUND) or less (COLLECT) than the order is worth, in the gateway's currency.

    Charged: the payment if it succeeded, and every confirmation that the
    gateway approved although the order was closed.  Owed: the total of a completed order.
    """
    money, rate = "decimal(38,4)", F.lit(GATEWAY_RATE).cast("decimal(10,0)")
    paid = final_payments.where(F.col("status") == "SUCCESS").select("order_id", (F.col("amount") * rate).cast(money).alias("charged"))
    amounts = distinct_commands(commands, ("CONFIRM_PAYMENT",)).select("command_id", F.col("amount").cast(money).alias("charged"))
    late = outcomes.where(F.col("outcome") == "APPROVED_ON_CLOSED_ORDER").select("command_id", "order_id").join(amounts, "command_id")
    charged = paid.unionByName(late.select("order_id", "charged")).groupBy("order_id").agg(F.sum("charged").cast(money).alias("charged"))
    nothing = F.lit(0).cast(money)
    owed = F.when(F.col("status") == "COMPLETED", F.coalesce((F.col("total_amount") * rate).cast(money), nothing)).otherwise(nothing)
    both = final_orders.select(F.col("id").alias("order_id"), owed.alias("owed")).join(charged, "order_id", "left").withColumn(
        "charged", F.coalesce("charged", nothing))
    return both.where("charged <> owed").select(
        "order_id", F.when(F.col("charged") > F.col("owed"), "REFUND").otherwise("COLLECT").alias("action"), "charged", "owed")
