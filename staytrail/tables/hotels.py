"""Resolve the hotel name for each event."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from staytrail.functions.text import url_host
from staytrail.names import UNKNOWN
from staytrail.operators.joins import LookupTable
from staytrail.tables.parameters import booking_parameter


def with_hotel(events: DataFrame, hosts: LookupTable) -> DataFrame:
    """Add ``hotel_name`` from ``parameters``, even if it is an empty string, falling back to a lookup by page host."""
    joined_df = hosts.translate(
        events, url_host(booking_parameter("page_location")), "hotel_name"
    )
    return joined_df.withColumn(
        "hotel_name", coalesce(booking_parameter("hotel_name_text"), "hotel_name")
    )


def resolve_hotel_aliases(df: DataFrame, aliases: LookupTable) -> DataFrame:
    """Map ``hotel_name`` aliases to their canonical names. Aliases are not resolved transitively."""
    joined_df = aliases.translate(df, col("hotel_name"), "_preferred")
    return joined_df.withColumn(
        "hotel_name", coalesce("_preferred", "hotel_name")
    ).drop("_preferred")


def fill_unknown_hotel(df: DataFrame) -> DataFrame:
    """Fill null hotel names with ``UNKNOWN`` so that reports do not drop those rows."""
    return df.fillna(UNKNOWN, ["hotel_name"])
