"""Parse event parameters into long or wide format."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    explode_outer,
    lit,
    map_filter,
    map_keys,
    monotonically_increasing_id,
    size,
    try_element_at,
)

from staytrail.functions.envelope import parameter_map
from staytrail.functions.literals import constant
from staytrail.functions.reuse import built_once
from staytrail.functions.text import slot_text, url_host
from staytrail.names import USER
from staytrail.operators.lineage import materialize, with_columns_once
from staytrail.operators.profile import profile_columns
from staytrail.tables.events import event_ts_us, seconds_since_first_touch

# Maps each booking column to its source parameter key.
BOOKING_PARAMETERS = {
    "hotel_name_text": "hotelName",
    "page_location": "page_location",
    "check_in_text": "checkinDate",
    "check_out_text": "checkoutDate",
    "room_occupancy": "room1_occupancy",
}

# Base event columns. These take precedence over parameters with the same name.
EVENT_COLUMNS = (USER, "event_name", "event_date", "items", "seconds_since_first_touch")

# Maximum parameter columns per table. Much wider tables are slow to plan and memory-intensive to write.
KEYS_PER_GROUP = 500


@built_once
def parameters() -> Column:
    """Parse the event parameters into a map from key to non-null value slots. Return null if they are malformed."""
    return parameter_map(col("event_params"))


@built_once
def booking_parameter(name: str) -> Column:
    """Extract one of the ``BOOKING_PARAMETERS`` from ``parameters`` as cleaned text, or null if it has no value."""
    return slot_text(try_element_at("parameters", lit(BOOKING_PARAMETERS[name])))


def explode_parameters(events: DataFrame) -> DataFrame:
    """Return one row per event and parameter key, with the cleaned text and the number of non-null slots."""
    params = events.select(
        USER,
        "event_name",
        event_ts_us(),
        explode(parameters()).alias("param_key", "slots"),
    )
    return params.withColumns(
        {"param_text": slot_text(col("slots")), "slot_count": size("slots")}
    ).drop("slots")


def booking_parameter_columns(events: DataFrame) -> DataFrame:
    """Return every event with its booking parameters and page host as string columns."""
    param_cols = [booking_parameter(name).alias(name) for name in BOOKING_PARAMETERS]
    return (
        with_columns_once(events, parameters=parameters())
        .select(USER, "event_name", "event_date", event_ts_us(), *param_cols)
        .withColumn("host", url_host(col("page_location")))
    )


def parameter_column_groups(
    events: DataFrame, keys_per_group: int = KEYS_PER_GROUP
) -> list[DataFrame]:
    """Pivot every distinct parameter key into a column of value slots, with at most ``keys_per_group`` keys per table.

    Each table includes the base event columns and a ``row_id`` join key. Parameter keys may differ only in case or
    contain arbitrary characters, so columns are numbered and the original key is stored in the column metadata under
    ``param_key``.
    """
    keys_df = events.select(
        explode_outer(map_keys(parameters())).alias("key")
    ).distinct()
    keys = sorted(
        row["key"] for row in keys_df.filter(~col("key").isin(*EVENT_COLUMNS)).collect()
    )
    row_id = monotonically_increasing_id().alias("row_id")
    parsed_df = events.select(
        *_base_event_columns(), parameters().alias("parameters"), row_id
    )
    parsed_df = materialize(parsed_df) if len(keys) > keys_per_group else parsed_df
    offsets = range(0, max(1, len(keys)), keys_per_group)
    return [
        _with_key_columns(parsed_df, keys[offset : offset + keys_per_group], offset)
        for offset in offsets
    ]


def profile_wide_events(events: DataFrame) -> DataFrame:
    """Compute ``profile_columns`` for the wide event table without building it, using raw keys as column names."""
    base_profile = materialize(profile_columns(events.select(*_base_event_columns())))
    param_profile = (
        events.select(explode(parameters()).alias("column_name", "slots"))
        .filter(~col("column_name").isin(*EVENT_COLUMNS))
        .groupBy("column_name")
        .agg(count_if(size("slots") > 0).alias("non_null_count"))
    )
    constant_cols = {
        "data_type": lit("array<string>"),
        "row_count": lit(base_profile.first()["row_count"]),
    }
    return base_profile.unionByName(param_profile.withColumns(constant_cols))


def _base_event_columns() -> list[Column | str]:
    return [
        seconds_since_first_touch() if name == "seconds_since_first_touch" else name
        for name in EVENT_COLUMNS
    ]


def _with_key_columns(parsed_df: DataFrame, keys: list[str], offset: int) -> DataFrame:
    col_names = [
        f"param_{index}_{re.sub('[^0-9A-Za-z]+', '_', key)}"
        for index, key in enumerate(keys, offset)
    ]
    # SQL strings need one JVM call per column instead of dozens. Hex-encode the keys to avoid escaping.
    slot_exprs = [
        f"try_element_at(filled, CAST(X'{key.encode().hex()}' AS STRING))"
        for key in keys
    ]
    filtered_df = with_columns_once(
        parsed_df, filled=map_filter("parameters", lambda _, values: size(values) > 0)
    )
    wide_df = filtered_df.selectExpr(
        *EVENT_COLUMNS,
        "row_id",
        *map(" AS ".join, zip(slot_exprs, col_names, strict=True)),
    )
    schema = wide_df.schema
    for name, key in zip(col_names, keys, strict=True):
        schema[name].metadata = {"param_key": key}
    return wide_df.to(schema)


def count_non_null_parameters(wide_df: DataFrame) -> DataFrame:
    """Count the non-null values for each parameter key in a table from ``parameter_column_groups``."""
    keys = {
        field.name: field.metadata["param_key"]
        for field in wide_df.schema
        if "param_key" in field.metadata
    }
    return (
        profile_columns(wide_df.select(USER, *keys))
        .filter(col("column_name") != USER)
        .select(
            try_element_at(constant(keys, "map<string,string>"), "column_name").alias(
                "param_key"
            ),
            col("non_null_count").alias("filled_rows"),
            "row_count",
        )
    )
