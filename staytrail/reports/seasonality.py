"""Monthly and daily seasonality of bookings, carts and failed searches. All reports take ``booking_facts`` output."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_format,
    dayofmonth,
    floor,
    isnotnull,
    month,
    trunc,
    try_divide,
    weekday,
    when,
)

from staytrail.names import CART, FACT_TABLES, NO_AVAILABILITY, PURCHASE
from staytrail.operators.intervals import count_covered_days
from staytrail.operators.summaries import create_small_df
from staytrail.tables.hotels import fill_unknown_hotel


def monthly_counts(facts: DataFrame) -> DataFrame:
    """Count rows by fact type and check-in month."""
    return (
        facts.filter(isnotnull("check_in"))
        .groupBy("fact", trunc("check_in", "month").alias("month"))
        .agg(count("*").alias("row_count"))
        .select(
            "fact",
            "month",
            date_format("month", "MMM yyyy").alias("month_label"),
            "row_count",
        )
    )


def stay_day_counts(facts: DataFrame, *group_cols: str) -> DataFrame:
    """Count the stays covering each ``stay_day`` as ``stay_count``, grouped by fact type and ``group_cols``.

    The check-out date is inclusive. Carts and failed searches are not counted on their own event date.
    """
    excluded_day = when(col("fact") != PURCHASE, col("event_date"))
    counts = count_covered_days(
        facts,
        ["fact", *group_cols],
        col("check_in"),
        col("check_out"),
        skip=excluded_day,
    )
    return counts.withColumnsRenamed({"day": "stay_day", "count": "stay_count"})


def daily_bookings(facts: DataFrame) -> DataFrame:
    """Count the purchased stays that cover each day."""
    counts = stay_day_counts(facts.filter(col("fact") == PURCHASE))
    return counts.select("stay_day", col("stay_count").alias("bookings"))


def daily_demand(facts: DataFrame) -> DataFrame:
    """Count carts and failed searches per requested stay day."""
    return stay_day_counts(facts.filter(col("fact") != PURCHASE)).withColumnRenamed(
        "stay_count", "requests"
    )


def calendar_grid(facts: DataFrame, year: int) -> DataFrame:
    """Return stay counts for every fact type and day of a year, with positions in a Monday-first month grid."""
    start, end = date(year, 1, 1), date(year, 12, 31)
    spine_rows = [
        (fact, start + timedelta(days), 0)
        for fact in FACT_TABLES
        for days in range((end - start).days + 1)
    ]
    date_spine = create_small_df(
        facts.sparkSession, spine_rows, "fact string, stay_day date, stay_count bigint"
    )
    week_row = floor(
        (dayofmonth("stay_day") - 1 + weekday(trunc("stay_day", "month"))) / 7
    )
    return (
        stay_day_counts(facts)
        .filter(F.year("stay_day") == year)
        .unionByName(date_spine)
        .groupBy("fact", "stay_day")
        .agg(F.sum("stay_count").alias("stay_count"))
        .select(
            "fact",
            "stay_day",
            month("stay_day").alias("month_no"),
            week_row.cast("int").alias("week_row"),
            weekday("stay_day").alias("weekday"),
            "stay_count",
        )
    )


def unmet_demand(facts: DataFrame) -> DataFrame:
    """Count bookings, carts and failed searches per hotel and day, and compute the share of unmet demand."""

    def sum_stay_counts(fact_type: str) -> Column:
        return F.sum(when(col("fact") == fact_type, col("stay_count")).otherwise(0))

    return (
        stay_day_counts(fill_unknown_hotel(facts), "hotel_name")
        .groupBy("hotel_name", "stay_day")
        .agg(
            sum_stay_counts(PURCHASE).alias("bookings"),
            sum_stay_counts(CART).alias("carts"),
            sum_stay_counts(NO_AVAILABILITY).alias("failed_searches"),
        )
        .withColumn(
            "unmet_share",
            try_divide("failed_searches", col("failed_searches") + col("bookings")),
        )
    )
