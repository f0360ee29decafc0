"""User events grouped into visits while they arrive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.streaming.steps import PROGRESS, Previous, last_batch, read_steps, run_steps

GAP = dt.timedelta(hours=6)
#: How far an event may lie behind the newest one and still join its visit at once.
PATIENCE = dt.timedelta(hours=1)
SESSION_COLUMNS = ("user_id", "session_start", "session_end", "event_count", "purchases")


def short_visits(events: DataFrame, gap: dt.timedelta) -> DataFrame:
    """Events of one user in the same stretch of clock time as long as ``gap``.

    They are never more than ``gap`` apart, so they belong to one visit. This partial
    aggregate leaves few rows even of a user with a large share of all events.
    """
    stretch = F.window("ts", f"{gap // dt.timedelta(microseconds=1)} microseconds")
    bought = F.coalesce(F.col("event_type") == "purchase", F.lit(False))
    return events.groupBy("user_id", stretch).agg(
        F.min("ts").alias("session_start"), F.max("ts").alias("session_end"),
        F.count(F.lit(1)).alias("event_count"), F.count_if(bought).alias("purchases")).select(*SESSION_COLUMNS)


def merge_sessions(parts: DataFrame, gap: dt.timedelta) -> DataFrame:
    """Join the parts of a visit: a new one begins more than ``gap`` after all earlier parts end."""
    earlier = Window.partitionBy("user_id").orderBy("session_start", "session_end").rowsBetween(
        Window.unboundedPreceding, -1)
    begins = F.coalesce(F.col("session_start") > F.max("session_end").over(earlier) + F.lit(gap), F.lit(True))
    so_far = Window.partitionBy("user_id").orderBy("session_start", "session_end").rowsBetween(
        Window.unboundedPreceding, 0)
    numbered = parts.withColumn("begins", begins.cast("long")).withColumn("visit", F.sum("begins").over(so_far))
    return numbered.groupBy("user_id", "visit").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        F.sum("event_count").alias("event_count"), F.sum("purchases").alias("purchases")).select(*SESSION_COLUMNS)


def run_user_sessions(stream: DataFrame, folder: str, checkpoint: str, gap: dt.timedelta = GAP,
                      patience: dt.timedelta = PATIENCE, available_now: bool = True) -> None:
    """Keep visits up to date under ``folder`` as events arrive.

    ``sessions`` gets the visits of each batch: those still open and those just closed,
    because the newest event is more than ``gap`` and ``patience`` after their end. An event
    more than ``patience`` behind the newest one of earlier batches goes to ``late_events``.
    Events without user or time are left out.
    """
    def moment(value: dt.datetime | None) -> Column:
        return F.lit(value and value.isoformat(" ")).cast("timestamp_ntz")

    def step(batch: DataFrame, previous: Previous) -> dict[str, DataFrame]:
        known = batch.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
        newest = known.agg(F.max("ts").alias("newest"))
        before = None
        if previous:
            before = previous(PROGRESS).first().newest
            newest = newest.unionByName(previous(PROGRESS)).agg(F.max("newest").alias("newest"))
        late = F.coalesce(known["ts"] < moment(before) - F.lit(patience), F.lit(False))
        parts = short_visits(known.where(~late), gap)
        if previous:
            parts = parts.unionByName(previous("sessions").where(~F.col("closed")).drop("closed"))
        over = F.col("session_end") + F.lit(gap) < moment(newest.first().newest) - F.lit(patience)
        return {"late_events": known.where(late),
                "sessions": merge_sessions(parts, gap).withColumn("closed", F.coalesce(over, F.lit(False))),
                PROGRESS: newest}

    run_steps(stream, folder, checkpoint, step, available_now)


def read_user_sessions(spark: SparkSession, folder: str, gap: dt.timedelta = GAP) -> DataFrame:
    """All visits so far, late events merged in: one may lengthen a visit or join two.

    The result doesn't depend on the order in which the events arrived.
    """
    sessions = read_steps(spark, folder, "sessions")
    valid = sessions.where(F.col("closed") | (F.col("batch_id") == last_batch(spark, folder)))
    late = short_visits(read_steps(spark, folder, "late_events"), gap)
    return merge_sessions(valid.select(*SESSION_COLUMNS).unionByName(late), gap)
