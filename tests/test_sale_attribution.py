"""Last actions before a sale against a plain search, over made-up lines and actions."""

import random

from shoppulse.operators.sales import last_actions
from tests.helpers import T0, ts


def test_last_action_before_each_line(spark):
    pick = random.Random(5)
    users, items = ["u1", "u2", "U1", "", None], ["1", "2", None]
    acts = [(i, f"m{i}", pick.choice(users), pick.choice(items), pick.choice(["clickItem", "addCart", None]), T0 + pick.randrange(40))
            for i in range(300)]
    lines = [(f"{i}", "day", pick.choice(users), pick.choice(items), T0 + pick.randrange(-5, 45)) for i in range(200)]
    sold = spark.createDataFrame([(*line[:4], ts(line[4])) for line in lines],
                                 "order_detail_id string, dt string, user_id string, sku_id string, create_time timestamp")
    frame = spark.createDataFrame(acts, "seq long, mid string, uid string, itemid string, evid string, ts long")
    want = {}
    for line, _, user, item, at in lines:
        own = [(a[5], a[0], a) for a in acts if None not in (user, item) and (a[2], a[3]) == (user, item) and a[5] <= at]
        last = max(own)[2] if own else None
        want[line] = (last[4], last[5], last[1], at - last[5]) if last else (None,) * 4
    found = last_actions(sold, frame).collect()
    assert len(found) == 200 and {r[0]: tuple(r)[2:] for r in found} == want
    assert any(row[3] == 0 for row in want.values())
