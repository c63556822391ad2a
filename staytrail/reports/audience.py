"""Audience reports: visitor geography, devices and activity."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
    xxhash64,
)

from staytrail.functions.dates import SECONDS_PER_DAY, utc_day
from staytrail.names import (
    ACTIVITY_METRICS,
    CONVERSION_EVENTS,
    KEY_EVENTS,
    PURCHASE,
    USER,
)
from staytrail.operators.categories import rank_by_frequency, bucket_rare_categories
from staytrail.operators.lineage import materialize
from staytrail.operators.profile import profile_tables
from staytrail.operators.quantiles import (
    QUARTILES,
    approximate_quartiles,
    compute_distribution_stats,
)
from staytrail.tables.events import (
    enrich,
    filter_identified_events,
    with_user_attributes,
)
from staytrail.tables.users import converted

# Number of top values per dimension that get their own bucket in the audience report.
AUDIENCE_BUCKETS = {"country": 10, "brand": 15}

_METRIC_GROUPS = ["group_by", "group_value", "metric"]

# The theta sketch retains 2 ** 14 hashes: counts are exact up to that size, with a 0.8% standard error above it.
_SKETCH_BITS = 14


def profile_event_log(events: DataFrame, users: DataFrame) -> DataFrame:
    """Profile row counts, column types and non-null counts of the raw events, enriched events and user table."""
    return profile_tables(
        {"web_events": events, "enrich_events": enrich(events), "build_users": users}
    )


def events_by_country(events: DataFrame, top_n: int = 10) -> DataFrame:
    """Count identified visitors' events for the ``top_n`` countries, grouping the rest into one bucket."""
    # Pre-aggregate on the raw geo string so it is parsed once per distinct value instead of once per event.
    geo_counts = (
        filter_identified_events(events).groupBy("geo").agg(count("*").alias("events"))
    )
    counts = materialize(
        with_user_attributes(geo_counts, ["country"])
        .groupBy("country")
        .agg(F.sum("events").alias("events"))
    )
    bucket = bucket_rare_categories(counts, "country", "events", top_n)
    return counts.groupBy(bucket.alias("country_bucket")).agg(
        F.sum("events").alias("events")
    )


def event_name_counts(events: DataFrame) -> DataFrame:
    """Count identified visitors' events by name, ranked by descending frequency."""
    return rank_by_frequency(
        filter_identified_events(events), "event_name", count="events", rank="name_rank"
    )


def audience_by_bucket(
    users: DataFrame, bucket_limits: Mapping[str, int] = AUDIENCE_BUCKETS
) -> DataFrame:
    """Compute visitor count and mean event count for each dimension's top values, grouping the rest into one bucket."""
    totals = materialize(
        users.unpivot("num_events", list(bucket_limits), "dimension", "value")
        .groupBy("dimension", "value")
        .agg(count("*").alias("visitors"), F.sum("num_events").alias("events"))
    )

    def bucket_dimension(dimension: str) -> DataFrame:
        counts = totals.filter(col("dimension") == dimension)
        return counts.withColumn(
            "bucket",
            bucket_rare_categories(
                counts, "value", "visitors", bucket_limits[dimension]
            ),
        )

    return (
        reduce(DataFrame.unionByName, map(bucket_dimension, bucket_limits))
        .groupBy("dimension", "bucket")
        .agg(
            F.sum("visitors").alias("visitors"),
            (F.sum("events") / F.sum("visitors")).alias("mean_events"),
        )
    )


def purchasers_by_country(users: DataFrame) -> DataFrame:
    """Compute the number of purchasers and their mean days since first touch per country."""
    mean_days = avg("seconds_since_first_touch") / SECONDS_PER_DAY
    return (
        users.filter(col(PURCHASE))
        .groupBy("country")
        .agg(
            count("*").alias("purchasers"),
            mean_days.alias("mean_days_since_first_touch"),
        )
    )


def country_conversion(users: DataFrame) -> DataFrame:
    """Compute visitor count, converter count, mean event count and conversion rate per country."""
    return users.groupBy("country").agg(
        count("*").alias("visitors"),
        count_if(converted()).alias("converters"),
        avg("num_events").alias("mean_events"),
        (count_if(converted()) / count("*")).alias("conversion_rate"),
    )


def activity_box_stats(users: DataFrame) -> DataFrame:
    """Compute exact box-plot statistics for each activity metric, by purchase flag and by device category."""
    return compute_distribution_stats(_unpivot_metrics(users), _METRIC_GROUPS).select(
        *_METRIC_GROUPS,
        col("size").alias("visitors"),
        *QUARTILES,
        "lower_whisker",
        "upper_whisker",
        "outliers"
    )


def approximate_activity_quartiles(users: DataFrame) -> DataFrame:
    """Estimate quartiles for the same groups as ``activity_box_stats``, without ranking every value."""
    return approximate_quartiles(
        _unpivot_metrics(users), _METRIC_GROUPS
    ).withColumnRenamed("size", "visitors")


def _unpivot_metrics(users: DataFrame) -> DataFrame:
    return (
        users.select(col(PURCHASE).cast("string"), "device_category", *ACTIVITY_METRICS)
        .unpivot(list(ACTIVITY_METRICS), None, "group_by", "group_value")
        .unpivot(["group_by", "group_value"], None, "metric", "value")
    )


def approximate_daily_audience(events: DataFrame) -> DataFrame:
    """Compute exact event counts and approximate distinct visitors, key-event visitors and converters per UTC day.

    A theta sketch retains the smallest hashes, so the estimates are independent of duplicates and row order.
    """

    def estimate_distinct_visitors(condition: Column) -> Column:
        # Sketches ignore empty strings. Hash first so that an empty user ID still counts as a visitor.
        return theta_sketch_estimate(
            theta_sketch_agg(when(condition, xxhash64(USER)), _SKETCH_BITS)
        )

    event_name = col("event_name")
    return (
        filter_identified_events(events)
        .filter(isnotnull("event_timestamp"))
        .groupBy(utc_day(col("event_timestamp")).alias("event_day"))
        .agg(
            count("*").alias("events"),
            estimate_distinct_visitors(lit(True)).alias("visitors"),
            estimate_distinct_visitors(event_name.isin(*KEY_EVENTS)).alias(
                "key_event_visitors"
            ),
            estimate_distinct_visitors(event_name.isin(*CONVERSION_EVENTS)).alias(
                "converters"
            ),
        )
    )
