"""Sales as series of weeks: level shifts and forecasts.

A series has one value for each week, so it stays short however many records there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.ratios import WIDE

AREAS = ("region", "platform", "customer_type", "age_band", "demographic")
# Fewest weeks on each side of a break.
SIDE_WEEKS = 4
# Weeks that are forecast, and known weeks kept to test the forecast.
AHEAD = 4
# Weight of the newest week when the level moves on.
NEWEST_WEIGHT = 0.2


def level_shifts(clean: DataFrame, side_weeks: int = SIDE_WEEKS) -> DataFrame:
    """When the weekly sales of each business area changed their level most.

    -> ``area, area_value, break_week, mean_before, mean_after``.  The strongest break
    leaves the smallest squared differences from the means of its two sides, each of at
    least ``side_weeks`` weeks; of equal ones the earliest counts.  Areas with fewer
    weeks, or equal sales in all of them, have none.

    With ``n`` weeks that sum up to ``S``, ``m`` of them before the break with sum ``s``,
    the best break has the largest ``(n * s - m * S)^2 / (m * (n - m))``.
    """
    weekly = (
        clean.groupBy("week_date", *AREAS).agg(F.sum("sales").alias("sales"))
        .unpivot(["week_date", "sales"], list(AREAS), "area", "area_value")
        .groupBy("area", "area_value", "week_date").agg(F.sum("sales").cast(WIDE).alias("sales"))
    )
    series = Window.partitionBy("area", "area_value")
    earlier = series.orderBy("week_date").rowsBetween(Window.unboundedPreceding, -1)
    sides = weekly.select(
        "area", "area_value", "week_date", F.count("*").over(series).alias("n"), F.sum("sales").over(series).alias("all"),
        F.count("*").over(earlier).alias("m"), F.sum("sales").over(earlier).alias("before"),
        (F.min("sales").over(series) < F.max("sales").over(series)).alias("varies"),
    ).where(F.col("varies") & (F.col("m") >= side_weeks) & (F.col("n") - F.col("m") >= side_weeks))
    lean = (F.col("n") * F.col("before") - F.col("m") * F.col("all")).cast(WIDE)
    gain = (lean * lean).cast(WIDE) / (F.col("m") * (F.col("n") - F.col("m")))
    mean = lambda total, weeks: (total.cast("double") / weeks.cast("double"))
    best = F.max(F.struct(
        gain.alias("gain"), (-F.unix_date("week_date")).alias("early"), F.col("week_date").alias("break_week"),
        mean(F.col("before"), F.col("m")).alias("mean_before"),
        mean(F.col("all") - F.col("before"), F.col("n") - F.col("m")).alias("mean_after"),
    )).alias("best")
    return sides.groupBy("area", "area_value").agg(best).select(
        "area", "area_value", "best.break_week", "best.mean_before", "best.mean_after"
    )


def _level(values: Column) -> Column:
    """Exponential smoothing along an array, starting from its mean."""
    total = F.aggregate(values, F.lit(0.0), lambda level, value: level + value)
    step = lambda level, value: level + (value - level) * F.lit(NEWEST_WEIGHT)
    return F.greatest(F.aggregate(values, total / F.size(values), step), F.lit(0.0))


def forecast(clean: DataFrame) -> DataFrame:
    """Expected weekly sales of every region, and a test on weeks that the forecast did not see.

    -> ``region, kind, week_date, actual_sales, forecast_sales, error``.  ``next`` rows are
    the four weeks after the table's latest, ``test`` rows each region's last four known
    ones.  Regions with fewer than twice as many known weeks are left out.
    """
    weekly = clean.groupBy("region", "week_date").agg(F.sum("sales").alias("sales"))
    weeks = F.sort_array(F.collect_list(F.struct("week_date", "sales")))  # one entry for each week
    latest = F.max(F.max("week_date")).over(Window.partitionBy())  # over regions only
    regions = weekly.groupBy("region").agg(weeks.alias("weeks"), latest.alias("latest")).where(
        F.size("weeks") >= 2 * AHEAD
    )
    values = F.transform("weeks", lambda week: week["sales"].cast("double"))
    known = F.size("weeks") - AHEAD
    row = lambda kind, date, actual, level: F.struct(
        F.lit(kind).alias("kind"), date.alias("week_date"), actual.cast("bigint").alias("actual_sales"),
        level.alias("forecast_sales"),
    )
    tested = F.transform(
        F.slice("weeks", known + 1, F.lit(AHEAD)), lambda week: row("test", week["week_date"], week["sales"], F.col("seen"))
    )
    coming = F.array(*[
        row("next", F.date_add("latest", 7 * step), F.lit(None), F.col("level")) for step in range(1, AHEAD + 1)
    ])
    return (
        regions.select("region", "weeks", "latest", _level(values).alias("level"), _level(F.slice(values, F.lit(1), known)).alias("seen"))
        .select("region", F.inline(F.concat(tested, coming)))
        .withColumn("error", F.col("forecast_sales") - F.col("actual_sales"))
    )
