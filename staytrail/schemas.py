"""Explicit schemas for the raw event log, the hotel lookup tables and the stored tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _build_schema(**columns: type[DataType]) -> StructType:
    return StructType(
        [StructField(name, data_type()) for name, data_type in columns.items()]
    )


def _drop_fields(schema: StructType, *names: str) -> StructType:
    return StructType([field for field in schema if field.name not in names])


EVENTS = _build_schema(
    user_pseudo_id=StringType,
    event_name=StringType,
    event_params=StringType,
    device=StringType,
    geo=StringType,
    event_date=StringType,
    event_timestamp=LongType,
    user_first_touch_timestamp=LongType,
    items=StringType,
)

HOTEL_HOSTS = _build_schema(host=StringType, hotel_name=StringType)

HOTEL_ALIASES = _build_schema(alias_name=StringType, hotel_name=StringType)

USERS = _build_schema(
    user_pseudo_id=StringType,
    city=StringType,
    country=StringType,
    device_category=StringType,
    brand=StringType,
    purchase=BooleanType,
    no_availability=BooleanType,
    refund=BooleanType,
    add_to_cart=BooleanType,
    num_views=LongType,
    num_events=LongType,
    num_engagement=LongType,
    num_scrolls=LongType,
    seconds_since_first_touch=DoubleType,
    first_event_date=DateType,
    last_event_date=DateType,
)

PURCHASES = _build_schema(
    user_pseudo_id=StringType,
    event_name=StringType,
    hotel_name=StringType,
    room_name=StringType,
    room_code=StringType,
    room_occupancy=StringType,
    booking_value=DoubleType,
    seconds_since_first_touch=DoubleType,
    check_in=DateType,
    check_out=DateType,
    event_date=DateType,
    total_nights=IntegerType,
    days_to_check_in=IntegerType,
    event_ts_us=LongType,
)

CARTS = _drop_fields(PURCHASES, "booking_value")

NO_AVAILABILITY = _drop_fields(CARTS, "event_name", "room_name", "room_code")

HOLDOUT_SCORES = _build_schema(
    user_pseudo_id=StringType,
    model_name=StringType,
    conversion=IntegerType,
    score=DoubleType,
)

# Tables published by a full load and updated by an incremental refresh.
STORED_TABLES = {
    "users": USERS,
    "purchases": PURCHASES,
    "carts": CARTS,
    "no_availability": NO_AVAILABILITY,
}
