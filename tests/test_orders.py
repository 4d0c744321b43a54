"""Order and payment rules against their SQL statements and a plain-Python replay."""

import datetime as dt

import pytest

from shoplens.operators import orders
from shoplens.operators.order_fold import OrderFold
from shoplens.plans import ordering
from shoplens.plans.reference_sql import reference_sql
from tests.compare import assert_same

TERMINAL = ("COMPLETED", "CANCELED", "EXPIRED")
TARGET = {"MARK_PENDING": "PENDING", "COMPLETE_ORDER": "COMPLETED",
          "CANCEL_ORDER": "CANCELED", "EXPIRE_ORDER": "EXPIRED"}


@pytest.mark.parametrize("name", ["open_payments", "resolve_active_payments",
                                  "check_confirmations"])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, name, which):
    tables_dir = request.getfixturevalue(which)
    assert_same(getattr(ordering, name)(spark, tables_dir), tables_dir, reference_sql(name))


def py_replay_orders(stored, commands):
    """Plain fold of the order commands, one order at a time."""
    state = {o.id: o.asDict() for o in stored}
    seen, outcomes = set(), {}
    cmds = []
    for c in commands:
        if c.command in orders.ORDER_COMMANDS and c.command_id not in seen:
            seen.add(c.command_id)
            cmds.append(c)
    cmds.sort(key=lambda c: (c.order_id, c.issued_at, c.command_id))
    for c in cmds:
        o = state.get(c.order_id)
        ok = False
        if c.command == "CREATE_ORDER":
            if o is None:
                state[c.order_id] = {"id": c.order_id, "status": "NOT_STARTED",
                                     "user_id": c.user_id, "total_amount": c.amount,
                                     "created_at": c.issued_at,
                                     "expires_at": c.issued_at + dt.timedelta(minutes=30),
                                     "completed_at": None}
                ok = True
        elif o is not None and o["status"] not in TERMINAL:
            if c.command == "OPEN_PAYMENT":
                if o["status"] in ("NOT_STARTED", "PENDING"):
                    o["status"], ok = "EXECUTING", True
            else:
                o["status"], ok = TARGET[c.command], True
                if c.command == "COMPLETE_ORDER":
                    o["completed_at"] = c.issued_at
        outcomes[c.command_id] = "APPLIED" if ok else "REFUSED"
    return state, outcomes


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_replay_orders_equals_a_plain_fold(spark, request, which, tmp_path):
    d = request.getfixturevalue(which)
    stored = spark.read.parquet(f"{d}/shop_orders.parquet")
    commands = spark.read.parquet(f"{d}/order_commands.parquet")
    want, want_outcomes = py_replay_orders(stored.collect(), commands.collect())
    out = ordering.store_order_replay(spark, d, str(tmp_path / "replay"))
    got = {r.id: r.asDict() for r in out["orders"].collect()}
    assert set(got) == set(want)
    for i, row in want.items():
        g = got[i]
        assert (g["status"], g["user_id"], g["completed_at"], g["created_at"]) == \
            (row["status"], row["user_id"], row["completed_at"], row["created_at"]), i
        def num(v):
            return None if v is None else round(float(v), 4)
        assert num(g["total_amount"]) == num(row["total_amount"])
    got_outcomes = {r.command_id: r.outcome for r in out["outcomes"].collect()}
    assert got_outcomes == want_outcomes


def _cmd(cid, order, minute, name, **kw):
    """A made-up command for the fold tests."""
    base = {"command_id": cid, "order_id": order, "issued_at": dt.datetime(2026, 6, 1, 0, minute),
            "command": name, "user_id": 7, "payment_id": None, "payment_key": None,
            "amount": None, "gateway_approved": None}
    base.update(kw)
    return base


def _run(rows):
    fold, out = OrderFold(), []
    for r in rows:
        out += fold.feed(r)
    return out + fold.finish()


def test_fold_open_confirm_and_closed_orders():
    import decimal
    amount = decimal.Decimal("2.5000")
    cmds = [
        _cmd(1, 10, 0, "CREATE_ORDER", amount=amount),
        _cmd(2, 10, 1, "OPEN_PAYMENT"),
        _cmd(3, 10, 2, "OPEN_PAYMENT"),
        _cmd(4, 10, 3, "CONFIRM_PAYMENT", payment_id=2, payment_key="  "),
        _cmd(5, 10, 4, "CONFIRM_PAYMENT", payment_id=2, payment_key="k",
             amount=amount * 1400, gateway_approved=True),
        _cmd(6, 10, 5, "CANCEL_ORDER"),
    ]
    rows = [{"order_id": 10, "kind": 1, **{f"c_{k}": v for k, v in c.items()}} for c in cmds]
    out = _run(rows)
    outcomes = [r["outcome"] for r in out if r["kind"] == "outcome"]
    assert outcomes == ["APPLIED", "OPENED", "REUSE", "BLANK_KEY", "SUCCESS", "REFUSED"]
    final = {r["kind"]: r for r in out if r["kind"] != "outcome"}
    assert final["order"]["order_status"] == "COMPLETED"
    assert final["payment"]["payment_status"] == "SUCCESS"
    assert final["payment"]["payment_id"] == 2


def test_fold_failures_expiry_and_recovery():
    import decimal
    amount = decimal.Decimal("1.0000")
    cmds = [
        _cmd(1, 20, 0, "CREATE_ORDER", amount=amount),
        _cmd(2, 20, 1, "OPEN_PAYMENT"),
        _cmd(3, 20, 2, "CONFIRM_PAYMENT", payment_id=2, payment_key="k",
             amount=decimal.Decimal("1399"), gateway_approved=True),
        _cmd(4, 20, 3, "OPEN_PAYMENT"),
        _cmd(5, 20, 4, "COMPLETE_ORDER"),
        _cmd(6, 20, 5, "CONFIRM_PAYMENT", payment_id=99, payment_key="k", amount=amount),
    ]
    rows = [{"order_id": 20, "kind": 1, **{f"c_{k}": v for k, v in c.items()}} for c in cmds]
    out = _run(rows)
    outcomes = [r["outcome"] for r in out if r["kind"] == "outcome"]
    assert outcomes == ["APPLIED", "OPENED", "AMOUNT_MISMATCH", "RECOVER", "APPLIED",
                        "NO_PAYMENT"]
    final = {r["kind"]: r for r in out if r["kind"] != "outcome"}
    assert final["payment"]["payment_status"] == "FAILED"
    assert final["order"]["order_status"] == "COMPLETED"


def test_log_payments_are_confirmed_and_expired_by_their_drawn_ids(spark):
    import decimal
    amount = decimal.Decimal("2.5000")
    paid = {"payment_key": "k", "amount": amount * 1400, "gateway_approved": True}
    # Made-up log: order 10 is paid, 20's payment expires, 30's is confirmed under order 10,
    # and order 40 has no drawn id.
    log = [_cmd(n, order, 0, "CREATE_ORDER", amount=amount)
           for n, order in enumerate((10, 20, 30, 40), 1)]
    log += [_cmd(n, order, 1, "OPEN_PAYMENT") for n, order in enumerate((10, 20, 30, 40), 5)]
    log += [_cmd(11, 10, 2, "CONFIRM_PAYMENT", payment_id=910, **paid),
            _cmd(12, 20, 2, "EXPIRE_PAYMENT", payment_id=920),
            _cmd(13, 10, 3, "CONFIRM_PAYMENT", payment_id=930, **paid)]
    schema = ("command_id bigint, order_id bigint, issued_at timestamp_ntz, command string, "
              "user_id bigint, payment_id bigint, payment_key string, amount decimal(18,4), "
              "gateway_approved boolean")
    commands = spark.createDataFrame([tuple(c.values()) for c in log], schema)
    ids = spark.createDataFrame([(910, 10), (920, 20), (930, 30), (950, 50)],
                                "payment_id bigint, order_id bigint")
    stored = spark.createDataFrame([], "id bigint, status string, user_id bigint, total_amount "
                                   "decimal(13,4), created_at timestamp_ntz, expires_at "
                                   "timestamp_ntz, completed_at timestamp_ntz")
    payments = spark.createDataFrame([], "id bigint, order_id bigint, payment_key string, status "
                                     "string, amount decimal(13,4), created_at timestamp_ntz, "
                                     "expires_at timestamp_ntz, completed_at timestamp_ntz")
    final_orders, final_payments, outcomes = orders.split_replay(
        orders.replay_commands(stored, payments, commands, ids))
    assert {r.command_id: r.outcome for r in outcomes.where("command_id > 10").collect()} == \
        {11: "SUCCESS", 12: "APPLIED", 13: "ORDER_MISMATCH"}
    assert {r.id: r.status for r in final_payments.collect()} == \
        {910: "SUCCESS", 920: "EXPIRED", 930: "FAILED", 8: "NOT_STARTED"}
    assert {r.id: r.status for r in final_orders.collect()} == \
        {10: "COMPLETED", 20: "EXECUTING", 30: "PENDING", 40: "EXECUTING"}


def test_whole_command_replay_accounts_for_every_command(spark, odd, tmp_path):
    out = ordering.store_command_replay(spark, odd, str(tmp_path / "all"))
    commands = spark.read.parquet(f"{odd}/order_commands.parquet")
    known = commands.where(commands.command.isin(*orders.ALL_COMMANDS))
    assert out["outcomes"].count() == known.select("command_id").distinct().count()
    assert out["orders"].select("id").distinct().count() == out["orders"].count()
    assert out["payments"].groupBy("order_id").count().where("count > 1").count() == 0


def test_streamed_replay_equals_batch_replay(spark, odd, tmp_path):
    from pyspark.sql import functions as F
    from shoplens.streaming import orders as sorders
    from shoplens.streaming.sources import event_file_stream
    stored_orders = spark.read.parquet(f"{odd}/shop_orders.parquet")
    payments = spark.read.parquet(f"{odd}/payments.parquet")
    commands = spark.read.parquet(f"{odd}/order_commands.parquet")
    payment_ids = spark.read.parquet(f"{odd}/payment_ids.parquet")
    # The command log arrives in three parts cut by issue time, so no order's
    # commands arrive out of order across parts.
    micros = F.unix_micros(F.col("issued_at").cast("timestamp"))
    lo, hi = commands.agg(F.min(micros), F.max(micros)).first()
    part = F.floor((micros - lo) * 3 / (hi - lo + 1))
    inbox, state = str(tmp_path / "inbox"), str(tmp_path / "state")
    for k in range(3):
        commands.where(part == k).coalesce(1).write.mode("append").parquet(inbox)
        stream = event_file_stream(spark, inbox, commands.schema)
        sorders.start_order_replay(stream, stored_orders, payments, payment_ids, state,
                                   str(tmp_path / "ckpt"), {"availableNow": True}).awaitTermination()
    got_orders, got_payments = sorders.current_state(spark, stored_orders, payments, state)
    want = ordering.store_command_replay(spark, odd, str(tmp_path / "batch"))
    cols = list(orders.ORDER_COLUMNS)
    assert sorted(map(tuple, got_orders.select(*cols).collect())) == \
        sorted(map(tuple, want["orders"].select(*cols).collect()))
    pcols = list(orders.PAYMENT_COLUMNS)
    assert sorted(map(tuple, got_payments.select(*pcols).collect())) == \
        sorted(map(tuple, want["payments"].select(*pcols).collect()))
