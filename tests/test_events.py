"""The last step before a purchase, with one user spread over many partitions."""

from __future__ import annotations

import datetime as dt
import random

from ledgerline.operators import events
from ledgerline.operators.keys import last_before


def test_steps_of_a_hot_user_match_brute_force(spark):
    rng = random.Random(4)
    start = dt.datetime(2024, 1, 1)
    # Made-up events: a third by one user, many at equal times, long stretches of purchases only.
    rows = [(i, start + dt.timedelta(minutes=rng.randrange(200)) if i % 19 else None,
             1 if i % 3 == 0 else rng.choice([2, 3, 4, None]), rng.choice(["purchase"] * 4 + ["view", "cart", None]))
            for i in range(600)]
    rows += rows[:5]
    expected = []
    for i, ts, user, kind in rows:
        if kind == "purchase":
            steps = [(t, e, k) for e, t, u, k in rows if None not in (u, t, k, user, ts) and u == user and t < ts and k != "purchase"]
            t, e, k = max(steps, default=(None, None, None))
            expected.append((i, user, ts, e, k, t))
    table = spark.createDataFrame(rows, "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string")
    found = [tuple(r) for r in events.last_step_before_purchase(table).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert events.last_step_before_purchase(table.limit(0)).count() == 0


def test_last_value_is_carried_over_partitions_without_one(spark):
    rows = [("a", i, "x" if i == 3 else None) for i in range(40)] + [(None, 1, "y"), (None, 2, None)]
    table = spark.createDataFrame(rows, "k string, o int, v string")
    found = {(r.k, r.o): r.last for r in last_before(table, ["k"], ["o"], "v", "last", num_partitions=16).collect()}
    assert found == {**{("a", i): "x" if i > 3 else None for i in range(40)}, (None, 1): None, (None, 2): "y"}
