"""Deliveries as stretches of time: how many are under way at once, and runners' shifts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import parse_timestamp_text, whole_minutes
from tillroll.operators.ordered import totals_before
from tillroll.plans.delivery.common import runner_rows

# A pause of more than this many minutes ends a shift.
SHIFT_PAUSE = 120
_DAY = 86_400
_MONTH = 30 * _DAY


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _time(seconds: Column | str) -> Column:
    return F.timestamp_add("SECOND", seconds, _epoch())


def picked_up_trips(runner_orders: DataFrame) -> DataFrame:
    """Rows with a readable pickup time -> ``runner_id, start, minutes``; ``start`` in seconds since 1970.

    ``minutes`` is NULL where the duration is no whole number.
    """
    pickup = F.timestamp_diff("SECOND", _epoch(), parse_timestamp_text("pickup_time"))
    return runner_rows(runner_orders).select(
        "runner_id", pickup.alias("start"), whole_minutes("duration").cast("bigint").alias("minutes")
    ).where("start is not null")


def peak_load(runner_orders: DataFrame) -> DataFrame:
    """The most deliveries under way at one moment of each day, and the first such moment.

    -> ``delivery_day, peak_deliveries, peak_time``.  A delivery counts from its pickup
    until just before its minutes are over.  Every pickup adds one and every end takes
    one away; the running sum of these changes is the load.  Days on which deliveries
    run on get their midnight as a moment of its own.
    """
    trips = picked_up_trips(runner_orders).where("minutes >= 1").select(
        "start", (F.col("start") + F.col("minutes") * 60).alias("end")
    )
    change = lambda at, by: F.struct(F.col(at).alias("at"), F.lit(by).alias("change"))
    changes = trips.select(F.inline(F.array(change("start", 1), change("end", -1))))
    midnights = (
        trips.select(F.floor(F.col("start") / _DAY).alias("first"), F.floor((F.col("end") - 1) / _DAY).alias("last"))
        .distinct().select(F.explode(F.sequence("first", "last")).alias("day")).distinct()
        .select((F.col("day") * _DAY).alias("at"), F.lit(0).alias("change"))
    )
    moments = changes.unionByName(midnights).groupBy("at").agg(F.sum("change").alias("change"))
    load = totals_before(moments, [], "at", F.col("change"), "before", width=_DAY).select(
        F.floor(F.col("at") / _DAY).cast("int").alias("day"), "at", (F.col("before") + F.col("change")).alias("load")
    )
    peak = F.max(F.struct("load", (-F.col("at")).alias("early"))).alias("peak")
    return load.groupBy("day").agg(peak).where("peak.load > 0").select(
        F.date_add(F.lit("1970-01-01").cast("date"), F.col("day")).alias("delivery_day"),
        F.col("peak.load").alias("peak_deliveries"), _time(-F.col("peak.early")).alias("peak_time"),
    )


def runner_shifts(runner_orders: DataFrame, pause_minutes: int = SHIFT_PAUSE) -> DataFrame:
    """Each runner's shifts -> ``runner_id, shift_start, shift_end, deliveries``.

    A delivery that is picked up more than ``pause_minutes`` after the latest end of all
    earlier ones starts a new shift.  Without a readable duration it ends at once.
    """
    end = F.col("start") + F.greatest(F.coalesce("minutes", F.lit(0)), F.lit(0)) * 60
    pickups = picked_up_trips(runner_orders).where("runner_id is not null").groupBy("runner_id", "start").agg(
        F.max(end).alias("end"), F.count("*").alias("deliveries")
    )
    after = totals_before(pickups, ["runner_id"], "start", F.col("end"), "free", F.max, _MONTH)
    begins = F.isnull("free") | (F.col("start") > F.col("free") + pause_minutes * 60)
    marked = after.withColumn("begins", begins.cast("int"))
    numbered = totals_before(marked, ["runner_id"], "start", F.col("begins"), "shifts", width=_MONTH)
    return (
        numbered.groupBy("runner_id", (F.col("shifts") + F.col("begins")).alias("shift"))
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum("deliveries").alias("deliveries"))
        .select("runner_id", _time("start").alias("shift_start"), _time("end").alias("shift_end"), "deliveries")
    )
