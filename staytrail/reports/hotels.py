"""Price, purchase and cart completion reports per hotel. Hotel aliases must already be resolved in the input."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, count_if, isnotnull, try_divide, when

from staytrail.names import PURCHASE, USER
from staytrail.operators.categories import rank_by_frequency
from staytrail.tables.hotels import fill_unknown_hotel


def price_per_night() -> Column:
    """Return the booking value divided by the number of nights, or null if that number is zero or null."""
    return try_divide("booking_value", "total_nights").alias("price_per_night")


def nightly_prices(purchases: DataFrame) -> DataFrame:
    """Compute the mean nightly price per hotel. Purchases are weighted equally, regardless of length of stay."""
    return (
        purchases.filter(isnotnull("hotel_name"))
        .groupBy("hotel_name")
        .agg(
            count("*").alias("purchases"),
            count(price_per_night()).alias("priced_purchases"),
            avg(price_per_night()).alias("mean_price_per_night"),
        )
    )


def purchases_by_hotel(purchases: DataFrame) -> DataFrame:
    """Rank hotels by purchase count."""
    return rank_by_frequency(
        purchases, "hotel_name", count="purchases", rank="hotel_rank"
    )


def purchases_excluding_hotel(purchases: DataFrame, excluded_hotel: str) -> DataFrame:
    """Return purchases with their nightly price, excluding one hotel. Rows with a null hotel are kept."""
    return purchases.filter(~col("hotel_name").eqNullSafe(excluded_hotel)).select(
        USER,
        "hotel_name",
        "room_code",
        "booking_value",
        "check_in",
        "total_nights",
        price_per_night(),
        "event_ts_us",
    )


def cart_completion_by_hotel(dataset: DataFrame) -> DataFrame:
    """Aggregate a cart completion dataset by hotel: completion rate and mean lead time of buyers and abandoners."""
    is_buyer = col(PURCHASE) == 1
    return (
        fill_unknown_hotel(dataset)
        .groupBy("hotel_name")
        .agg(
            count("*").alias("visitors"),
            count_if(is_buyer).alias("buyers"),
            avg(PURCHASE).alias("completion_rate"),
            avg(when(is_buyer, col("days_to_check_in"))).alias("buyer_lead_days"),
            avg(when(~is_buyer, col("days_to_check_in"))).alias("abandoner_lead_days"),
        )
    )
