"""The distributed rewrites agree with brute force on rows built here."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerline.operators.keys import assign_surrogate_key
from ledgerline.operators.reports import count_strictly_below, order_cadence, rfm_scores, values_below


def test_surrogate_keys_are_dense_and_ordered(spark):
    rng = random.Random(7)
    rows = [(rng.choice([None, *range(50)]), rng.choice([None, "a", "b", "c"]), i % 3)
            for i in range(2000)]
    df = spark.createDataFrame(rows, "k int, s string, x int")
    for parts in (1, 3, 16):
        keyed = assign_surrogate_key(df, ["k", "s", "x"], "key", num_partitions=parts)
        got = sorted((r.key, r.k, r.s, r.x) for r in keyed.collect())
        assert [g[0] for g in got] == list(range(1, len(rows) + 1))

        def order(t):
            return tuple((v is not None, v) for v in t[1:])
        assert [order(g) for g in got] == sorted(order(g) for g in got)


def test_count_strictly_below_matches_brute_force(spark):
    rng = random.Random(3)
    values = [rng.choice([None, *range(-5, 30)]) for _ in range(500)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v int")
    present = [v for v in values if v is not None]
    got = {r.id: r.w for r in count_strictly_below(df, "v", "w", num_partitions=4).collect()}
    for i, v in enumerate(values):
        want = None if v is None else sum(1 for u in present if u < v)
        assert got[i] == want


def test_order_cadence_telescopes(spark):
    d0 = dt.date(2013, 1, 1)
    fact = spark.createDataFrame([
        ("SO1", 1, d0, 5000), ("SO2", 1, d0 + dt.timedelta(10), 1),
        ("SO3", 1, d0 + dt.timedelta(30), 1),
        ("SO1", 2, d0, 4000), ("SO2", 2, d0 + dt.timedelta(10), 1),
        ("SO3", 2, d0 + dt.timedelta(30), 1), ("SO4", 2, None, 1),
        ("SO9", 3, d0, 4000), ("SO9", 3, d0, 1),
    ], "order_number string, customer_key long, order_date date, sales_amount long")
    hv = fact.select("customer_key").distinct()
    got = {r.customer_key: r.average_order_duration for r in order_cadence(fact, hv).collect()}
    assert got == {1: 15.0, 2: 10.0, 3: None}


def test_rfm_scores_match_rank_formula(spark):
    rng = random.Random(11)
    d0 = dt.date(2013, 6, 1)
    rows = [(f"SO{rng.randrange(400)}", rng.randrange(60), d0 + dt.timedelta(rng.randrange(200)),
             rng.choice([None, rng.randrange(1, 900)])) for _ in range(1500)]
    fact = spark.createDataFrame(rows, "order_number string, customer_key long, order_date date, "
                                       "sales_amount long")
    got = rfm_scores(fact, "2014-02-01")
    w = Window.orderBy
    brute = (fact.groupBy("customer_key").agg(
        F.datediff(F.lit(dt.date(2014, 2, 1)), F.max("order_date")).alias("r"),
        F.count_distinct("order_number").alias("f"),
        F.coalesce(F.sum("sales_amount"), F.lit(0)).alias("m"))
        .select("customer_key",
                (F.rank().over(w(F.col("r").desc())) - 1).alias("wr"),
                (F.rank().over(w("f")) - 1).alias("wf"),
                (F.rank().over(w("m")) - 1).alias("wm"),
                F.count(F.lit(1)).over(Window.partitionBy()).alias("n")))
    expect = {r.customer_key: "".join(str(1 + 5 * x // r.n) for x in (r.wr, r.wf, r.wm))
              for r in brute.collect()}
    assert {r.customer_key: r.rfm_cell for r in got.collect()} == expect


def test_values_below_counts_every_measure(spark):
    rng = random.Random(9)
    rows = [(i, rng.choice([None, *range(40)]), rng.randrange(-3, 500)) for i in range(700)]
    df = spark.createDataFrame(rows, "id int, a int, b long")
    got = {(r._m, r._v): (r._c, r._w) for r in values_below(df, [F.col("a"), F.col("b")], 5).collect()}
    want = {}
    for m in (0, 1):
        values = [r[m + 1] for r in rows if r[m + 1] is not None]
        want |= {(m, v): (values.count(v), sum(u < v for u in values)) for v in values}
    assert got == want


def test_next_within_key_with_a_hot_key(spark):
    from ledgerline.operators.keys import next_within

    rng = random.Random(4)
    # One key holds about half of the rows; NULL keys form a key of their own.
    rows = [(i, rng.choice(["hot"] * 6 + ["a", "b", None, "c"]), rng.choice([None, *range(60)]))
            for i in range(900)]
    df = spark.createDataFrame(rows, "id int, k string, t int")

    def brute():
        out = {}
        for key in {r[1] for r in rows}:
            group = sorted((r for r in rows if r[1] == key),
                           key=lambda r: ((r[2] is not None, r[2]), r[0]))
            for here, nxt in zip(group, group[1:] + [None]):
                out[here[0]] = None if nxt is None else nxt[2]
        return out

    want = brute()
    got = {r.id: r.nt for r in next_within(df, ["k"], ["t", "id"], "t", "nt",
                                           num_partitions=6).collect()}
    assert got == want
