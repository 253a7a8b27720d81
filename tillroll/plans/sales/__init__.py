"""Weekly retail sales: cleaning the raw records and the reports built on them.

``clean_weekly_sales`` turns each raw record into typed columns in one
projection (no shuffle).  Every report reads those clean rows; the reports
aggregate first (partial aggregation map-side, then one shuffle on the small
group key) and apply windows only to the aggregated rows, whose number is
bounded by years x months x groups, never by the data size.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions import (
    iso_week,
    ordinal_week,
    padded_day_name,
    parse_short_date,
    percentage,
    rounded_ratio,
)
from tillroll.operators.relational import not_in, top_rows
from tillroll.plans.sales.names import misspelt_names
from tillroll.plans.sales.series import forecast, level_shifts
from tillroll.session import FileSystem, fresh_run_dir
from tillroll.sources.sinks import create_table_as, read_table_at
from tillroll.sources.tables import read_table

CLEAN_TABLE = "clean_weekly_sales"

# Age band by the last character of the segment code.
AGE_BANDS = {"1": "Young Adults", "2": "Middle Aged", "3": "Retirees", "4": "Retirees"}
# Demographic by the first character of the segment code.
DEMOGRAPHICS = {"C": "Couples", "F": "Families"}
UNKNOWN = "unknown"
RETAIL = "Retail"
SHOPIFY = "Shopify"
# The week in which the business change takes effect, and the weeks compared on each side.
CHANGE_WEEK = 25
CHANGE_SPAN = 12
CHANGE_AREAS = ("region", "platform", "customer_type", "age_band", "demographic")
# The week numbers a year is checked against; week 53 is never reported missing.
REPORTED_WEEKS = (1, 52)


def _decode(code: Column, mapping: dict[str, str]) -> Column:
    out = F.lit(UNKNOWN)
    for key, label in reversed(list(mapping.items())):
        out = F.when(code == F.lit(key), F.lit(label)).otherwise(out)
    return out


def age_band(segment: Column | str = "segment") -> Column:
    seg = F.col(segment) if isinstance(segment, str) else segment
    return _decode(F.right(seg, F.lit(1)), AGE_BANDS)


def demographic(segment: Column | str = "segment") -> Column:
    seg = F.col(segment) if isinstance(segment, str) else segment
    return _decode(F.left(seg, F.lit(1)), DEMOGRAPHICS)


def clean_weekly_sales(weekly_sales: DataFrame, week: str = "iso") -> DataFrame:
    """Typed and decoded weekly sales, one row per raw record.

    ``week="iso"`` numbers weeks by ISO-8601; ``week="ordinal"`` counts
    seven-day blocks from 1 January.  -> ``week_date, week_number,
    month_number, calendar_year, region, platform, segment, age_band,
    demographic, customer_type, transactions, sales, avg_transaction``
    """
    week_fn = {"iso": iso_week, "ordinal": ordinal_week}[week]
    parsed = weekly_sales.withColumn("_date", parse_short_date("week_date"))
    return parsed.select(
        F.col("_date").alias("week_date"),
        week_fn("_date").cast("int").alias("week_number"),
        F.month("_date").alias("month_number"),
        F.year("_date").alias("calendar_year"),
        "region",
        "platform",
        F.when(F.col("segment") == F.lit("null"), F.lit(UNKNOWN))
        .otherwise(F.col("segment"))
        .alias("segment"),
        age_band().alias("age_band"),
        demographic().alias("demographic"),
        "customer_type",
        "transactions",
        "sales",
        rounded_ratio("sales", "transactions").alias("avg_transaction"),
    )


def weekdays(clean: DataFrame) -> DataFrame:
    """Distinct padded weekday names of the week dates -> ``day_of_week``."""
    return clean.select(padded_day_name("week_date").alias("day_of_week")).distinct()


def missing_weeks(clean: DataFrame) -> DataFrame:
    """Week numbers 1-52 with no record in any year -> ``week_number``, ascending.

    Null-aware like SQL ``NOT IN``: one record without a week number empties
    the result.
    """
    lo, hi = REPORTED_WEEKS
    weeks = clean.sparkSession.range(lo, hi + 1).select(F.col("id").cast("int").alias("week_number"))
    return not_in(weeks, "week_number", clean, "week_number").orderBy("week_number")


def yearly_transactions(clean: DataFrame) -> DataFrame:
    """-> ``calendar_year, total_transactions``"""
    return clean.groupBy("calendar_year").agg(
        F.sum("transactions").cast("bigint").alias("total_transactions")
    )


def region_month(clean: DataFrame) -> DataFrame:
    """Sales per region and month, years pooled -> ``region, month_number, total_sales``."""
    return clean.groupBy("region", "month_number").agg(
        F.sum("sales").cast("bigint").alias("total_sales")
    )


def platform_transactions(clean: DataFrame) -> DataFrame:
    """-> ``platform, total_transactions``; platform text exactly as given."""
    return clean.groupBy("platform").agg(
        F.sum("transactions").cast("bigint").alias("total_transactions")
    )


def platform_share(clean: DataFrame) -> DataFrame:
    """Retail and Shopify percentages of each month's sales over all platforms.

    -> ``calendar_year, month_number, retail_percentage, shopify_percentage``
    """

    def sales_of(name: str) -> Column:
        return F.sum(F.when(F.col("platform") == F.lit(name), F.col("sales")).otherwise(F.lit(0)))

    monthly = clean.groupBy("calendar_year", "month_number").agg(
        sales_of(RETAIL).alias("_retail"),
        sales_of(SHOPIFY).alias("_shopify"),
        F.sum("sales").alias("_total"),
    )
    return monthly.select(
        "calendar_year",
        "month_number",
        percentage("_retail", "_total").alias("retail_percentage"),
        percentage("_shopify", "_total").alias("shopify_percentage"),
    )


def demographic_share(clean: DataFrame) -> DataFrame:
    """Each demographic's percentage of its year's sales -> ``calendar_year, demographic, percentage``."""
    per_group = clean.groupBy("calendar_year", "demographic").agg(F.sum("sales").alias("_sales"))
    year_total = F.sum("_sales").over(Window.partitionBy("calendar_year"))
    return per_group.select(
        "calendar_year", "demographic", percentage("_sales", year_total).alias("percentage")
    )


def top_retail_segments(clean: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` age band and demographic pairs with most Retail sales, with their share.

    -> ``age_band, demographic, total_sales, percentage``; the share is of all
    Retail sales, taken before the top ``k`` are cut.
    """
    groups = (
        clean.filter(F.col("platform") == F.lit(RETAIL))
        .groupBy("age_band", "demographic")
        .agg(F.sum("sales").cast("bigint").alias("total_sales"))
    )
    grand = F.sum("total_sales").over(Window.partitionBy())
    shared = groups.select(
        "age_band", "demographic", "total_sales", percentage("total_sales", grand).alias("percentage")
    )
    return top_rows(
        shared,
        k,
        [F.col("total_sales").desc(), F.col("age_band").asc(), F.col("demographic").asc()],
    )


def avg_transaction(clean: DataFrame, weighted: bool = False) -> DataFrame:
    """Average transaction size per year and platform, to 2 places.

    By default the mean of each record's rounded average, each record weighing
    the same; with ``weighted`` total sales over total transactions.
    -> ``calendar_year, platform, avg_transaction_size``
    """
    if weighted:
        size = rounded_ratio(F.sum("sales"), F.sum("transactions"))
    else:
        cents = (F.col("avg_transaction") * F.lit(100)).cast("decimal(38,0)")
        size = rounded_ratio(F.sum(cents), F.count("avg_transaction") * F.lit(100))
    return clean.groupBy("calendar_year", "platform").agg(size.alias("avg_transaction_size"))


def segment_growth(clean: DataFrame) -> DataFrame:
    """Year-over-year sales change per age band and demographic.

    -> ``age_band, demographic, calendar_year, total_sales, previous_sales,
    growth_percentage``: ``previous_sales`` is the same group's sales in the
    calendar year before (NULL if it has none) and ``growth_percentage`` is
    ``100 * (total - previous) / previous`` rounded exactly to 2 places (NULL
    without a previous year or when it sold nothing).  The previous year is
    matched by an equi-join of the yearly aggregates on ``year - 1``.
    """
    keys = ["age_band", "demographic"]
    yearly = clean.groupBy(*keys, "calendar_year").agg(F.sum("sales").cast("bigint").alias("total_sales"))
    previous = yearly.select(
        *keys,
        (F.col("calendar_year") + 1).alias("calendar_year"),
        F.col("total_sales").alias("previous_sales"),
    )
    joined = yearly.join(previous, [*keys, "calendar_year"], "left")
    return joined.select(
        *keys,
        "calendar_year",
        "total_sales",
        "previous_sales",
        percentage(F.col("total_sales") - F.col("previous_sales"), "previous_sales").alias(
            "growth_percentage"
        ),
    )


def change_impact(clean: DataFrame, change_week: int = CHANGE_WEEK, span: int = CHANGE_SPAN) -> DataFrame:
    """Sales in the ``span`` weeks before and after a business change, by year and area.

    -> ``calendar_year, area, area_value, sales_before, sales_after,
    change_percentage``.  The change takes effect in ``change_week``, and the same weeks
    of other years show what would have been usual.  Records are summed once, by
    all areas together, and those few sums are then regrouped for each area.
    """
    week, sales = F.col("week_number"), F.col("sales")
    sums = clean.where(week.between(change_week - span, change_week + span - 1)).groupBy(
        "calendar_year", *CHANGE_AREAS
    ).agg(
        F.sum(F.when(week < change_week, sales).otherwise(0)).alias("before"),
        F.sum(F.when(week >= change_week, sales).otherwise(0)).alias("after"),
    )
    by_area = sums.unpivot(["calendar_year", "before", "after"], list(CHANGE_AREAS), "area", "area_value")
    return (
        by_area.groupBy("calendar_year", "area", "area_value")
        .agg(F.sum("before").alias("sales_before"), F.sum("after").alias("sales_after"))
        .withColumn("change_percentage", percentage(F.col("sales_after") - F.col("sales_before"), "sales_before"))
    )


REPORTS = {
    "sales_weekdays": weekdays,
    "sales_missing_weeks": missing_weeks,
    "sales_yearly_transactions": yearly_transactions,
    "sales_region_month": region_month,
    "sales_platform_transactions": platform_transactions,
    "sales_platform_share": platform_share,
    "sales_demographic_share": demographic_share,
    "sales_top_retail_segments": top_retail_segments,
    "sales_avg_transaction": avg_transaction,
}
REPORT_COLUMNS = (
    "report", "day_of_week", "week_number", "calendar_year", "month_number", "region", "platform", "age_band",
    "demographic", "total_transactions", "total_sales", "retail_percentage", "shopify_percentage", "percentage",
    "avg_transaction_size",
)


def all_reports(clean: DataFrame) -> DataFrame:
    """The rows of all sales reports in one table, named in ``report``.

    A column that a report does not have is NULL in its rows.
    """
    named = [make(clean).withColumn("report", F.lit(name)) for name, make in REPORTS.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), named).select(*REPORT_COLUMNS)


# Jobs of (spark, data_dir) -------------------------------------------------


def _clean(spark: SparkSession, data_dir: str, week: str = "iso") -> DataFrame:
    return clean_weekly_sales(read_table(spark, data_dir, "weekly_sales"), week)


def store_clean_weekly_sales(spark: SparkSession, data_dir: str, table_path: str) -> DataFrame:
    """Write the clean rows as a new table at ``table_path`` and return it.

    Fails without writing when the table exists; a stopped run leaves no table.
    """
    create_table_as(_clean(spark, data_dir), table_path)
    return read_table_at(spark, table_path)


def run_clean_store(spark: SparkSession, data_dir: str) -> DataFrame:
    path = f"{fresh_run_dir(spark, CLEAN_TABLE)}/{CLEAN_TABLE}"
    return store_clean_weekly_sales(spark, data_dir, path)


def run_clean_ordinal_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean(spark, data_dir, "ordinal")


def run_weekdays(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekdays(_clean(spark, data_dir))


def run_missing_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    return missing_weeks(_clean(spark, data_dir))


def run_yearly_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return yearly_transactions(_clean(spark, data_dir))


def run_region_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return region_month(_clean(spark, data_dir))


def run_platform_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return platform_transactions(_clean(spark, data_dir))


def run_platform_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return platform_share(_clean(spark, data_dir))


def run_demographic_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return demographic_share(_clean(spark, data_dir))


def run_top_retail_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_retail_segments(_clean(spark, data_dir))


def run_avg_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    return avg_transaction(_clean(spark, data_dir))


def run_avg_transaction_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    return avg_transaction(_clean(spark, data_dir), weighted=True)


def run_segment_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return segment_growth(_clean(spark, data_dir))


def run_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return change_impact(_clean(spark, data_dir))


def reports_from_store(spark: SparkSession, data_dir: str, table_path: str) -> DataFrame:
    """All sales reports over the clean table at ``table_path``, which is built first if absent."""
    if not FileSystem(spark, table_path).exists(table_path):
        store_clean_weekly_sales(spark, data_dir, table_path)
    return all_reports(read_table_at(spark, table_path))


def run_reports_from_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports_from_store(spark, data_dir, f"{fresh_run_dir(spark, CLEAN_TABLE)}/{CLEAN_TABLE}")


def run_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    return level_shifts(_clean(spark, data_dir))


def run_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast(_clean(spark, data_dir))


def run_misspelt_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return misspelt_names(read_table(spark, data_dir, "weekly_sales"))
