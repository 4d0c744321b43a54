"""The order-and-payment state machine, folded over one order's sorted rows.

Used inside ``orders.replay_commands``: each executor feeds the rows of its
partition, sorted by order and then by (issued_at, command_id), one at a
time.  The fold keeps only the current order's state and emits an outcome
per command and the final order and payment rows when the order changes.

Rules, per command:

- CREATE_ORDER: a new NOT_STARTED order for the command's user and amount,
  expiring 30 minutes after issue, when the order does not exist yet.
- OPEN_PAYMENT: refused for an unknown or terminal order.  A NOT_STARTED or
  PENDING order becomes EXECUTING; without a payment it gets a NOT_STARTED
  payment for its total, valid five minutes (OPENED), under the id drawn for
  the order or, without one, the command's id.  An order that was
  already EXECUTING, or already had a payment, is resolved: no active
  payment sends the order back to PENDING (RECOVER); an active payment past
  its expiry becomes EXPIRED (EXPIRE); otherwise it is reused (REUSE).
- CONFIRM_PAYMENT: refused without change when the payment is unknown
  (NO_PAYMENT), not NOT_STARTED, or the key is blank.  Otherwise the payment
  starts (EXECUTING, key stored) and fails (FAILED, its order back to
  PENDING) on an order mismatch, a negative amount, an amount other than
  1400 times the payment's, or a gateway refusal.  An approval completes
  both (SUCCESS, COMPLETED) unless the order is already closed, in which
  case neither changes (APPROVED_ON_CLOSED_ORDER).
- EXPIRE_PAYMENT: an active payment becomes EXPIRED.
- MARK_PENDING, COMPLETE_ORDER, CANCEL_ORDER, EXPIRE_ORDER: from any
  non-terminal status; completion stamps completed_at.
"""

from __future__ import annotations

import datetime as dt
import decimal

TERMINAL = ("COMPLETED", "CANCELED", "EXPIRED")
ACTIVE = ("NOT_STARTED", "EXECUTING")
TARGET = {"MARK_PENDING": "PENDING", "COMPLETE_ORDER": "COMPLETED",
          "CANCEL_ORDER": "CANCELED", "EXPIRE_ORDER": "EXPIRED"}
RATE = decimal.Decimal(1400)
ORDER_LIFETIME = dt.timedelta(minutes=30)
PAYMENT_LIFETIME = dt.timedelta(minutes=5)


def _present(v) -> bool:
    if v is None:
        return False
    try:
        return v == v  # NaN and NaT are not equal to themselves
    except (TypeError, ValueError):
        return True


def _value(v):
    return v if _present(v) else None


def _blank(key) -> bool:
    return key is None or key.strip() == ""


class OrderFold:
    COLUMNS = ["kind", "order_id", "command_id", "issued_at", "command", "outcome",
               "order_status", "payment_status", "user_id", "total_amount", "created_at",
               "expires_at", "completed_at", "payment_id", "payment_key", "payment_amount",
               "payment_created_at", "payment_expires_at", "payment_completed_at"]

    def __init__(self):
        self.key = None
        self.order = None
        self.payment = None
        self.drawn_id = None

    # -- rows in, rows out -------------------------------------------------

    def feed(self, row: dict) -> list[dict]:
        out = []
        if row["order_id"] != self.key:
            out.extend(self.finish())
            self.key = row["order_id"]
        if row["kind"] == 0:
            if _present(row.get("o_id")):
                self.order = {k: _value(row.get(f"o_{k}")) for k in
                              ("id", "status", "user_id", "total_amount", "created_at",
                               "expires_at", "completed_at")}
            if _present(row.get("p_id")):
                self.payment = {k: _value(row.get(f"p_{k}")) for k in
                                ("id", "order_id", "payment_key", "status", "amount",
                                 "created_at", "expires_at", "completed_at")}
            self.drawn_id = _value(row.get("drawn_id"))
        else:
            cmd = {k: _value(row.get(f"c_{k}")) for k in
                   ("command_id", "order_id", "issued_at", "command", "user_id", "payment_id",
                    "payment_key", "amount", "gateway_approved")}
            outcome = self.apply(cmd)
            out.append(self._outcome_row(cmd, outcome))
        return out

    def finish(self) -> list[dict]:
        out = []
        if self.order is not None:
            o = self.order
            out.append(self._row("order", order_id=o["id"], order_status=o["status"],
                                 user_id=o["user_id"], total_amount=o["total_amount"],
                                 created_at=o["created_at"], expires_at=o["expires_at"],
                                 completed_at=o["completed_at"]))
        if self.payment is not None:
            p = self.payment
            out.append(self._row("payment", order_id=p["order_id"], payment_id=p["id"],
                                 payment_status=p["status"], payment_key=p["payment_key"],
                                 payment_amount=p["amount"], payment_created_at=p["created_at"],
                                 payment_expires_at=p["expires_at"],
                                 payment_completed_at=p["completed_at"]))
        self.key, self.order, self.payment, self.drawn_id = None, None, None, None
        return out

    def _row(self, kind, **values) -> dict:
        row = dict.fromkeys(self.COLUMNS)
        row["kind"] = kind
        row.update(values)
        return row

    def _outcome_row(self, cmd, outcome) -> dict:
        return self._row("outcome", order_id=cmd["order_id"], command_id=cmd["command_id"],
                         issued_at=cmd["issued_at"], command=cmd["command"], outcome=outcome,
                         order_status=self.order["status"] if self.order else None,
                         payment_status=self.payment["status"] if self.payment else None,
                         payment_id=self.payment["id"] if self.payment else None)

    # -- the rules -----------------------------------------------------------

    def _live(self) -> bool:
        return self.order is not None and self.order["status"] not in TERMINAL

    def apply(self, cmd: dict) -> str:
        name = cmd["command"]
        if name == "CREATE_ORDER":
            if self.order is not None:
                return "REFUSED"
            at = cmd["issued_at"]
            self.order = {"id": cmd["order_id"], "status": "NOT_STARTED",
                          "user_id": cmd["user_id"], "total_amount": cmd["amount"],
                          "created_at": at, "expires_at": at + ORDER_LIFETIME,
                          "completed_at": None}
            return "APPLIED"
        if name in TARGET:
            if not self._live():
                return "REFUSED"
            self.order["status"] = TARGET[name]
            if name == "COMPLETE_ORDER":
                self.order["completed_at"] = cmd["issued_at"]
            return "APPLIED"
        if name == "OPEN_PAYMENT":
            return self._open(cmd)
        if name == "CONFIRM_PAYMENT":
            return self._confirm(cmd)
        if name == "EXPIRE_PAYMENT":
            p = self.payment
            if p is None or p["id"] != cmd["payment_id"] or p["status"] not in ACTIVE:
                return "REFUSED"
            p["status"] = "EXPIRED"
            return "APPLIED"
        return "IGNORED"

    def _open(self, cmd) -> str:
        if self.order is None:
            return "UNKNOWN_ORDER"
        if self.order["status"] in TERMINAL:
            return "REFUSED"
        was_executing = self.order["status"] == "EXECUTING"
        self.order["status"] = "EXECUTING"
        if not was_executing and self.payment is None:
            at = cmd["issued_at"]
            payment_id = cmd["command_id"] if self.drawn_id is None else self.drawn_id
            self.payment = {"id": payment_id, "order_id": self.order["id"],
                            "payment_key": None, "status": "NOT_STARTED",
                            "amount": self.order["total_amount"], "created_at": at,
                            "expires_at": at + PAYMENT_LIFETIME, "completed_at": None}
            return "OPENED"
        p = self.payment
        if p is None or p["status"] not in ACTIVE:
            self.order["status"] = "PENDING"
            return "RECOVER"
        if p["expires_at"] is not None and p["expires_at"] <= cmd["issued_at"]:
            p["status"] = "EXPIRED"
            return "EXPIRE"
        return "REUSE"

    def _confirm(self, cmd) -> str:
        p = self.payment
        if p is None or p["id"] != cmd["payment_id"]:
            return "NO_PAYMENT"
        if p["status"] != "NOT_STARTED":
            return "NOT_STARTED"
        if _blank(cmd["payment_key"]):
            return "BLANK_KEY"
        old_key = p["payment_key"]
        p["status"] = "EXECUTING"
        p["payment_key"] = cmd["payment_key"]
        amount = cmd["amount"]
        if p["order_id"] != cmd["order_id"]:
            failure = "ORDER_MISMATCH"
        elif amount is None or amount < 0:
            failure = "NEGATIVE_AMOUNT"
        elif p["amount"] is None or decimal.Decimal(amount) != decimal.Decimal(p["amount"]) * RATE:
            failure = "AMOUNT_MISMATCH"
        elif not cmd["gateway_approved"]:
            failure = "GATEWAY_REFUSED"
        else:
            failure = None
        if failure is not None:
            p["status"] = "FAILED"
            if self._live():
                self.order["status"] = "PENDING"
            return failure
        if not self._live():
            p["status"] = "NOT_STARTED"
            p["payment_key"] = old_key
            return "APPROVED_ON_CLOSED_ORDER"
        p["status"] = "SUCCESS"
        p["completed_at"] = cmd["issued_at"]
        self.order["status"] = "COMPLETED"
        self.order["completed_at"] = cmd["issued_at"]
        return "SUCCESS"
