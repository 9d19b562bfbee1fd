"""Overlapping deposits and the partner change log against plain loops over small made-up rows."""

import json
import random
from datetime import datetime, timedelta

from compare import diff, rows_of
from sluice.plans.overlaps import overlapping_deposits

START = datetime(2026, 1, 1, 22)
DEPOSITS = "ta_id string, box_id string, user_id string, ta_start_time timestamp, ta_end_time timestamp"


def test_overlaps_equal_a_loop_over_pairs(spark):
    rng = random.Random(5)
    at = lambda: rng.choice([None, *[START + timedelta(minutes=10 * i) for i in range(40)]])
    # Made-up deposits around midnight; one box has half of them, and some lack ids or times.
    rows = [(f"t{i}", rng.choice(["busy", "busy", "b1", None]), rng.choice(["u1", "u2", "u3", None]), at(), at()) for i in range(400)]
    found = overlapping_deposits(spark.createDataFrame(rows, DEPOSITS))
    valid, expected = [r for r in rows if r[3] and r[4] and r[3] < r[4]], []
    for a in valid:
        near = [b for b in valid if b is not a and a[3] < b[4] and b[3] < a[4]]
        same_box = sum(a[1] is not None and a[1] == b[1] for b in near)
        same_user = sum(None not in (a[1], b[1], a[2]) and a[2] == b[2] and a[1] != b[1] for b in near)
        if same_box or same_user:
            expected.append((*a, same_box, same_user))
    assert len(expected) > 50 and any(r[6] for r in expected)
    assert diff(rows_of(found), expected) == ([], [])
    assert overlapping_deposits(spark.createDataFrame([], DEPOSITS)).count() == 0
