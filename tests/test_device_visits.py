"""Device visits against a plain walk through each device's made-up events."""

import random

import pytest

from shoppulse.operators.activity import device_visits

GAPS = [0, 7, 50]


@pytest.mark.parametrize("gap", GAPS)
def test_visits_match_a_walk(spark, gap):
    pick = random.Random(gap)
    # Times around zero, with ties, and the ends of the number range.
    events = [(pick.choice(["a", "b", "A"]), pick.choice(["u1", "u2", None]), pick.randrange(-400, 400), seq,
               pick.choice(["1", "2", None]), pick.choice(["3", None]), pick.random() < 0.3) for seq in range(120)]
    events += [("far", "u1", ts, 200 + n, "1", "2", False) for n, ts in enumerate((-2**63, 0, 2**63 - 1))]
    schema = "mid string, uid string, ts long, seq long, pgid string, npgid string, is_start boolean"
    frame = spark.createDataFrame(events, schema)
    want = []
    for mid in {e[0] for e in events}:
        visit = []
        for event in sorted((e for e in events if e[0] == mid), key=lambda e: (e[2], e[3])) + [None]:
            if visit and (event is None or event[2] - visit[-1][2] > gap):
                acts = [e for e in visit if not e[6]]
                want.append((mid, visit[0][2], visit[-1][2], len(visit) - len(acts), len(acts), len({e[1] for e in visit} - {None}),
                             acts[0][4] if acts else None, acts[-1][5] if acts else None))
                visit = []
            visit.append(event)
    found = device_visits(frame.where("is_start"), frame.where("not is_start"), gap)
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(want, key=repr)
