"""DAU rules against brute-force Python versions on random made-up starts (with copies)."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shoppulse.operators import activity as A
from shoppulse.operators import parse
from tests.helpers import T0, start, topic_rows

DAY = 86_400_000


def _day(ms):
    return dt.datetime.fromtimestamp(ms / 1000, tz=dt.timezone.utc).strftime("%Y-%m-%d")


start_draw = st.tuples(st.sampled_from(["m1", "m2", "m3"]), st.integers(0, 2 * DAY),
                       st.integers(0, 60_000), st.booleans())


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(start_draw, min_size=1, max_size=12))
def test_dau_rules_match_brute_force(spark, draws):
    msgs, starts = [], []
    for i, (mid, ts, delay, copy) in enumerate(draws):
        seq, at, arrive = 100 - i, T0 + ts, T0 + ts + delay
        msgs.append((seq, arrive, start(mid, at)))
        if copy:
            msgs.append((seq, arrive, start(mid, at)))
        starts.append((seq, mid, at, arrive))
    rows = parse.parse_starts(topic_rows(spark, msgs), dedup=False, with_arrival=True)

    want_dau = {}
    for seq, mid, at, _ in starts:
        key = (_day(at), mid)
        if key not in want_dau or (at, seq) < want_dau[key]:
            want_dau[key] = (at, seq)
    got_dau = {(r["log_date"], r["mid"]): r["ts"] for r in A.dau_rows(rows).collect()}
    assert got_dau == {k: v[0] for k, v in want_dau.items()}

    first_ever = {}
    for _, mid, at, _ in starts:
        first_ever[mid] = min(first_ever.get(mid, at), at)
    want_new = {}
    for at in first_ever.values():
        want_new[_day(at)] = want_new.get(_day(at), 0) + 1
    assert {r["log_date"]: r["new_devices"] for r in A.new_devices(rows).collect()} == want_new

    batches = {}
    first_batch = {}
    for seq, mid, at, arrive in starts:
        b = (arrive // 10_000) * 10_000
        key = (_day(at), mid)
        first_batch[key] = min(first_batch.get(key, b), b)
        batches.setdefault(b, []).append(key)
    want_counts = {b: (len(keys), sum(1 for k in keys if first_batch[k] == b),
                       len({k for k in keys if first_batch[k] == b})) for b, keys in batches.items()}
    deduped = parse.parse_starts(topic_rows(spark, msgs), with_arrival=True)
    got_counts = {r["batch_start"]: (r["incoming"], r["after_seen"], r["after_first"])
                  for r in A.dedup_counts(deduped).collect()}
    assert got_counts == want_counts
