"""Coupon rings against a plain union-find over made-up alerts."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shoppulse.operators import alerts as AL

NAMES = st.sampled_from(["a", "b", "c", "d", "e", "", "é", "Z"])
ALERTS = st.lists(st.tuples(NAMES, st.lists(st.one_of(st.none(), NAMES), max_size=3)), max_size=8)


def expected(found):
    sets = []
    for mid, uids in found:
        tied = {("account", u) for u in uids if u is not None}
        if tied:
            tied.add(("device", mid))
            for other in [s for s in sets if s & tied]:
                sets.remove(other)
                tied |= other
            sets.append(tied)
    rows = []
    for ring in sets:
        accounts = sorted(n for kind, n in ring if kind == "account")
        devices = {n for kind, n in ring if kind == "device"}
        fired = sum(mid in devices for mid, _ in found)
        rows += [(u, accounts[0], len(accounts), len(devices), fired) for u in accounts]
    return sorted(rows)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(ALERTS)
def test_rings(spark, found):
    rows = AL.rings(spark.createDataFrame(found, "mid string, uids array<string>")).collect()
    assert sorted(map(tuple, rows)) == expected(found)


def test_devices_and_accounts_of_one_chain(spark):
    found = [("d1", ["a", "b", "c"]), ("d2", ["c", "d", "e"])]
    rows = AL.rings(spark.createDataFrame(found, "mid string, uids array<string>")).collect()
    assert sorted(map(tuple, rows)) == [(u, "a", 5, 2, 2) for u in "abcde"]
