"""Order states and payments of a made-up change feed."""

import decimal

import pytest

from shoppulse.operators import changefeed as CF
from shoppulse.operators import orders as O
from tests.helpers import T0, binlog, order_row, ts


def state(oid, status, amount):
    return [("id", oid), ("order_status", status), ("total_amount", amount)]


@pytest.fixture(scope="module")
def feed(spark):
    # All orders and payments here are invented.
    def order(seq, kind, *rows):
        return (seq, "shop", "order_info", "ROWDATA", kind, list(rows))

    def payment(seq, *rows):
        return (seq, "shop", "payment_info", "ROWDATA", "INSERT", [list(zip(("id", "order_id", "total_amount"), r)) for r in rows])

    placed = [order_row(oid, amount=amount) for oid, amount in (("a", "5.00"), ("b", "7"), ("c", "1"), ("d", "x"))]
    entries = [
        order(2, "INSERT", *placed), order(4, "UPDATE", state("a", "1002", "5")), order(4, "UPDATE", state("a", "1002", "5")),
        order(6, "UPDATE", state("a", "1002", "5.00"), state("b", "1004", "7")), order(8, "UPDATE", state("a", "1001", "5")),
        order(10, "UPDATE", state("", "1002", "5"), state(None, "1002", "5"), state("d", "1002", "junk")),
        order(12, "DELETE", []), (14, "shop", None, "TRANSACTIONEND", None, None),
        payment(16, ("p1", "a", "2.50"), ("p2", "a", "1")), payment(18, ("p2", "a", "2.5")), payment(18, ("p2", "a", "2.5")),
        payment(20, ("p3", "c", "1"), ("p4", "gone", None), ("", "a", "9"), ("p5", None, "9"), ("p6", "d", "3")),
    ]
    return binlog(spark, entries)


def test_each_change_of_state_or_amount_begins_a_version(feed):
    found = O.status_history(CF.order_changes(feed)).orderBy("id", "version").collect()
    of_a = [(r["version"], r["order_status"], r["valid_from"], r["valid_to"]) for r in found if r["id"] == "a"]
    times = [ts(T0 + seq).replace(tzinfo=None) for seq in (2, 4, 8)]
    assert of_a == [(1, "1001", times[0], times[1]), (2, "1002", times[1], times[2]), (3, "1001", times[2], None)]
    assert {r["id"] for r in found} == {"a", "b", "c", "d"}
    assert sorted(r["id"] for r in found if r["valid_to"] is None) == ["a", "b", "c", "d"]
    assert {r["total_amount"] for r in found if r["id"] == "d"} == {None}


def test_payments_are_matched_with_orders(feed):
    payments = CF.payments(feed)
    orders = O.order_table(O.order_fields(CF.order_messages(feed)))
    found = {r["order_id"]: (r["payments"], r["received"], r["result"])
             for r in O.reconcile_payments(payments, orders, CF.order_images(feed)).collect()}
    number = decimal.Decimal
    assert found == {"a": (2, number("5.00"), "ok"), "b": (0, None, "no_payment"), "gone": (1, None, "no_order"),
                     "c": (1, number("1.00"), "not_paid"), "d": (1, number("3.00"), "amount_differs")}
    assert payments.where(~O.is_payment(payments)).count() == 2
