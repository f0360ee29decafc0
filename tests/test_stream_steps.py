"""Visits and alerts of streams that stop, start again and get late rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest

from ledgerline import streaming
from ledgerline.streaming import steps
from ledgerline.sources.schemas import RAW_SCHEMAS

EVENT_SCHEMA = "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string"


def brute_force_visits(rows, gap):
    visits = []
    for _, ts, user, kind in sorted((r for r in rows if r[1] and r[2]), key=lambda r: (r[2], r[1])):
        if not visits or visits[-1][0] != user or ts - visits[-1][2] > gap:
            visits.append([user, ts, ts, 0, 0])
        visits[-1][2] = ts
        visits[-1][3] += 1
        visits[-1][4] += kind == "purchase"
    return Counter(map(tuple, visits))


def store(spark, rows, schema, folder, number):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/part{number:02d}")


def test_visits_do_not_depend_on_arrival(spark, tmp_path):
    rng = random.Random(8)
    start, gap = dt.datetime(2024, 3, 1), dt.timedelta(hours=2)
    # Made-up events: half by one user, some exactly one gap apart, repeated or without user or time.
    rows = [(i, start + dt.timedelta(minutes=30 * rng.randrange(600)) if i % 31 else None,
             1 if i % 2 else rng.choice([2, 3, None]), rng.choice(["view", "purchase", None])) for i in range(400)]
    rows = sorted(rows, key=lambda r: (r[1] or start) + dt.timedelta(hours=rng.choice([0, 0, 0, 90])))
    source, tables, ckpt = (str(tmp_path / name) for name in ("in", "tables", "ckpt"))
    for number in range(4):
        store(spark, rows[100 * number:100 * number + 103], EVENT_SCHEMA, source, number)
        stream = spark.readStream.schema(EVENT_SCHEMA).parquet(source + "/*")
        streaming.run_user_sessions(stream, tables, ckpt, gap)  # each run continues where the last one stopped
        arrived = [r for n in range(number + 1) for r in rows[100 * n:100 * n + 103]]
        found = Counter(tuple(r) for r in streaming.read_user_sessions(spark, tables, gap).collect())
        assert found == brute_force_visits(arrived, gap)
    assert steps.read_steps(spark, tables, "late_events").count() > 0
    assert steps.read_steps(spark, tables, "sessions").where("closed").count() > 0


def test_a_batch_that_failed_midway_counts_once(spark, tmp_path, monkeypatch):
    start = dt.datetime(2024, 3, 1)
    source, tables, ckpt = (str(tmp_path / name) for name in ("in", "tables", "ckpt"))
    rows = [(i, start + dt.timedelta(hours=5 * i), 1, "view") for i in range(40)]
    store(spark, rows[:20], EVENT_SCHEMA, source, 0)
    stream = spark.readStream.schema(EVENT_SCHEMA).parquet(source + "/*")
    streaming.run_user_sessions(stream, tables, ckpt)
    store(spark, rows[20:], EVENT_SCHEMA, source, 1)

    from pyspark.sql.readwriter import DataFrameWriter
    write = DataFrameWriter.parquet

    def stop_before_progress(self, path, *args, **kwargs):
        if f"/{steps.PROGRESS}/" in path:
            raise OSError("stopped")
        return write(self, path, *args, **kwargs)

    with monkeypatch.context() as broken:
        broken.setattr(DataFrameWriter, "parquet", stop_before_progress)
        with pytest.raises(Exception):
            streaming.run_user_sessions(spark.readStream.schema(EVENT_SCHEMA).parquet(source + "/*"), tables, ckpt)
    assert streaming.read_user_sessions(spark, tables).first().event_count == 20
    streaming.run_user_sessions(spark.readStream.schema(EVENT_SCHEMA).parquet(source + "/*"), tables, ckpt)
    assert [r.event_count for r in streaming.read_user_sessions(spark, tables).collect()] == [40]


def test_alerts_are_raised_once_and_withdrawn_by_late_lines(spark, tmp_path):
    def line(customer, day):
        return ("SO1", "P", customer, day, day, day, 10, 1, 10)

    # Made-up order lines: customer 1 falls silent, a late line breaks that silence, customer 2 keeps ordering.
    batches = [[line(1, 20240101), line(1, 20240101), line(2, 20240102), line(None, 20240103), line(3, 0)],
               [line(2, 20240331), line(2, 20240331)],
               [line(1, 20240215), line(1, 20240801)],
               [line(2, 20240401)]]
    source, tables, ckpt = (str(tmp_path / name) for name in ("in", "tables", "ckpt"))
    standing = []
    for number, rows in enumerate(batches):
        store(spark, rows, RAW_SCHEMAS["crm_sales_details"], source, number)
        streaming.run_silent_customers(streaming.read_sales_stream(spark, source + "/*"), tables, ckpt)
        standing.append({(r.customer_id, str(r.last_order_date), str(r.returned_date))
                         for r in streaming.read_silences(spark, tables).collect()})
    assert standing == [
        set(), {(1, "2024-01-01", "None")},
        {(1, "2024-02-15", "2024-08-01"), (2, "2024-03-31", "None")},
        {(1, "2024-02-15", "2024-08-01"), (2, "2024-04-01", "None")}]
    alerts = Counter((r.batch_id, r.customer_id, str(r.last_order_date), r.change)
                     for r in steps.read_steps(spark, tables, "alerts").collect())
    assert alerts == Counter([
        (1, 1, "2024-01-01", "raised"), (2, 1, "2024-01-01", "withdrawn"), (2, 1, "2024-02-15", "raised"),
        (2, 2, "2024-03-31", "raised"), (3, 2, "2024-03-31", "withdrawn"), (3, 2, "2024-04-01", "raised")])
