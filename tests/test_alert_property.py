"""The alert rule against a brute-force Python version on random made-up action sequences."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shoppulse.operators import alerts as AL
from shoppulse.operators import parse
from tests.helpers import T0, action, topic_rows

EVIDS = ["coupon", "clickItem", "addCart", "Coupon", None]
UIDS = ["u1", "u2", "u3", "u4", None]


def brute_force(events, min_accounts=3):
    """events: list of (seq, mid, ts, evid, uid, itemid). Returns {(mid, start): (uids, items, evids)}."""
    out = {}
    for mid in {e[1] for e in events}:
        mine = [e for e in events if e[1] == mid]
        starts = {(e[2] // AL.SLIDE_MS) * AL.SLIDE_MS - k * AL.SLIDE_MS for e in mine for k in range(6)}
        for s in starts:
            inside = sorted((e for e in mine if s <= e[2] < s + AL.WINDOW_MS), key=lambda e: (e[2], e[0]))
            if not inside:
                continue
            pos = next((i for i, e in enumerate(inside) if e[3] == "clickItem"), None)
            prefix = inside if pos is None else inside[:pos + 1]
            coupons = [e for e in prefix if e[3] == "coupon"]
            uids = sorted({e[4] for e in coupons}, key=lambda u: (u is None, u or ""))
            items = sorted({e[5] for e in coupons}, key=lambda u: (u is None, u or ""))
            if len(uids) >= min_accounts:
                out[(mid, T0 + s)] = (uids, items, [e[3] for e in prefix])
    return out


event = st.tuples(st.sampled_from(["m1", "m2"]), st.integers(0, 40_000), st.sampled_from(EVIDS),
                  st.sampled_from(UIDS), st.integers(1, 3))


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(event, min_size=1, max_size=14))
def test_alerts_match_brute_force(spark, draws):
    events = [(i + 1, mid, ts, evid, uid, str(item)) for i, (mid, ts, evid, uid, item) in enumerate(draws)]
    msgs = []
    for seq, mid, ts, evid, uid, item in events:
        a = action(mid, T0 + ts, evid, uid=uid, itemid=int(item))
        msgs.append((seq, T0 + ts, a))
    got = {(r["mid"], r["window_start"]): (r["uids"], r["item_ids"], r["events"])
           for r in AL.alerts(parse.parse_actions(topic_rows(spark, msgs))).collect()}
    assert got == brute_force(events)
