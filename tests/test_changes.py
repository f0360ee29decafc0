"""Change feeds between two deliveries, and overlapping product versions."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from ledgerline.operators import changes, versions
from ledgerline.sources.schemas import RAW_SCHEMAS


def test_a_feed_leads_from_the_old_delivery_to_the_new(spark, monkeypatch):
    monkeypatch.setattr(changes, "COPIES_AT_ONCE", 3)
    schema = "k string, v int"
    old = [("a", 1)] * 4 + [("a ", 1), (None, None), (None, None), ("b", None)]
    new = [("a", 1)] * 12 + [(None, None), ("b", 2), ("A", 1)]
    before, after = spark.createDataFrame(old, schema), spark.createDataFrame(new, schema)
    feed = changes.change_feed(before, after)
    assert Counter(tuple(r) for r in feed.collect()) == Counter([
        ("a", 1, "insert", 8), ("a ", 1, "delete", 1), (None, None, "delete", 1), ("b", None, "delete", 1),
        ("b", 2, "insert", 1), ("A", 1, "insert", 1)])
    applied = changes.apply_changes(before, feed)
    assert Counter(tuple(r) for r in applied.collect()) == Counter(new)
    assert changes.change_feed(after, after.repartition(3)).count() == 0
    assert changes.change_feed(before.limit(0), before.limit(0)).count() == 0


def test_deliveries_are_shuffled_before_their_rows_are_counted(spark):
    """Counting before the shuffle would hold a task's whole share of the lines in memory."""
    lines = spark.range(100).selectExpr("id", "id % 7 AS v")
    plan = changes.change_feed(lines.where("id > 3"), lines)._jdf.queryExecution().executedPlan().toString()
    counting, reading = plan.split("Exchange")
    assert "HashAggregate" in counting
    assert "HashAggregate" not in reading


def test_overlaps_of_one_product_match_all_pairs(spark):
    rng = random.Random(2)
    first = dt.datetime(2001, 1, 1)
    rows = set()
    for i in range(150):
        start = first + dt.timedelta(days=rng.randrange(4000), hours=5)
        end = rng.choice([None, start + dt.timedelta(days=rng.randrange(-5, 900))])
        rows.add((rng.choice([None, i, 7]), "P" if i % 3 else rng.choice(["Q", "q", None]), start if i % 20 else None, end))

    def day(t):
        return t and t.date()

    valid = {(k, day(s), e is None, day(e) or dt.date.max, -1 if p is None else p)
             for p, k, s, e in rows if k and s and (e is None or day(e) >= day(s))}
    expected = Counter()
    for a in valid:
        for b in valid:
            if a[0] == b[0] and a[1:] < b[1:] and b[1] <= a[3]:
                both_open = a[2] and b[2]
                expected[a[0], a[1], b[1], None if both_open else (min(a[3], b[3]) - b[1]).days + 1] += 1
    table = spark.createDataFrame([(p, k, "name", 1, "R", s, e) for p, k, s, e in [*rows, *list(rows)[:9]]],
                                  RAW_SCHEMAS["crm_prd_info"])
    found = versions.check_version_overlaps(table, bin_days=100).collect()
    assert Counter((r.prd_key, r.first_start, r.second_start, r.overlap_days) for r in found) == expected
