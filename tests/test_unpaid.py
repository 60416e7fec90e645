"""Orders without a later payment."""

import datetime as dt

from clicklens.operators.ingest import typed_actions
from clicklens.operators.unpaid import unpaid_orders
from tests.factories import actions


def test_a_payment_settles_earlier_orders_only(spark):
    row = lambda time, **values: {"action_time": f"2026-03-01 {time}", **values}
    rows = typed_actions(actions(spark, [
        row("10:00:00", order_product_ids="7, 7,x,8"),
        row("11:00:00", pay_product_ids="7", session_id="another"),
        row("12:00:00", order_product_ids="7"),
        row("12:00:00", order_product_ids="7"),                             # a repeated row
        row("12:00:00", order_product_ids="7", session_id="another"),
        row("13:00:00", order_product_ids="9", pay_product_ids="9"),        # paid at once
        row("14:00:00", pay_product_ids="8", user_id=2),                    # another user's payment
        row("15:00:00", order_product_ids="5", user_id=None), row("16:00:00", click_product_id=7)]))
    at = lambda hour: dt.datetime(2026, 3, 1, hour)
    assert {tuple(r) for r in unpaid_orders(rows).collect()} == {(1, 7, 2, at(12), at(12)), (1, 8, 1, at(10), at(10))}
    assert unpaid_orders(rows.limit(0)).collect() == []
