"""Test the enriched events, user table and fact tables against hand-computed results."""

from datetime import date

from staytrail import schemas
from staytrail.plans.queries import widen_all_event_params
from staytrail.sources.store import TableStore
from staytrail.tables import bookings, events, parameters, queries
from staytrail.tables.users import user_table
from tests.builders import (
    make_edge_case_events,
    make_lookup_table,
    make_event,
    make_events_df,
    items,
    make_params,
    record,
    room,
    search,
    write_folder,
)
from tests.checks import collect_sorted_rows


def make_city_events(user_id, *cities):
    return [
        make_event(user_id, at=timestamp, geo=record(city, city))
        for timestamp, city in enumerate(cities)
    ]


def test_counters_aggregate_per_visitor_and_skip_anonymous_events(spark):
    event_names = [
        "page_view",
        "page_view",
        "scroll",
        "purchase",
        "views",
        "cancel_booking_error",
        None,
    ]
    enriched_df = events.enrich(
        make_events_df(
            spark, [*[make_event(name=name) for name in event_names], make_event(None)]
        )
    )
    counters = collect_sorted_rows(
        enriched_df,
        "user_pseudo_id",
        "num_views",
        "num_scrolls",
        "num_clicks",
        "num_events",
    )
    assert counters == [("ann", 2, 1, 0, 5)] * 7 + [(None, None, None, None, None)]


def test_most_frequent_location_breaks_ties_and_falls_back_on_blank_city(spark):
    event_rows = [
        *make_city_events("tie", "b", "a", "b", "a", None),
        *make_city_events("nulls", None),
        *make_city_events("blank wins", "", "", "", "Vigo", "Leon", "Leon"),
        *make_city_events("only blank", ""),
    ]
    assert collect_sorted_rows(
        user_table(make_events_df(spark, event_rows)),
        "user_pseudo_id",
        "city",
        "country",
    ) == [
        ("blank wins", "Vigo", ""),
        ("nulls", "Unknown", "Unknown"),
        ("only blank", "Unknown", ""),
        ("tie", "a", "a"),
    ]


def test_missing_devices_count_as_unknown_when_computing_mode(spark):
    devices = [
        record("None", None),
        record("Unknown", "Unknown"),
        record("Desktop", "Acme"),
        "not json",
    ]
    user = user_table(
        make_events_df(spark, [make_event(device=device) for device in devices])
    ).first()
    assert (user.device_category, user.brand) == ("Unknown", "Unknown")


def test_first_and_last_event_dates_are_compared_as_strings_before_parsing(spark):
    user = user_table(
        make_events_df(
            spark,
            [make_event(event_date=day) for day in ("20250105", "2025-03-01", None)],
        )
    ).first()
    assert (user.first_event_date, user.last_event_date) == (None, date(2025, 1, 5))


def test_user_table_is_independent_of_row_order_partitioning_and_selected_attributes(
    spark, many_partitions
):
    events_df = make_events_df(spark, make_edge_case_events())
    users_df = user_table(events_df)
    assert users_df.schema.toNullable().simpleString() == schemas.USERS.simpleString()
    assert collect_sorted_rows(
        user_table(make_events_df(spark, make_edge_case_events()[::-1]).repartition(5))
    ) == collect_sorted_rows(users_df)
    for attributes in ([], ["brand"], ["event_date"]):
        projected_df = user_table(events_df, attributes)
        assert collect_sorted_rows(projected_df) == collect_sorted_rows(
            users_df, *projected_df.columns
        )


def test_hotel_name_falls_back_to_host_lookup(spark):
    page_url = "https://harbour.example/book"
    payloads = [
        make_params(hotelName="L'Inn", page_location=page_url),
        make_params(hotelName=""),
        make_params(page_location=page_url),
        make_params(),
    ]
    events_df = make_events_df(
        spark,
        [
            make_event(str(i), "purchase", event_params=payload)
            for i, payload in enumerate(payloads)
        ],
    )
    facts_df = bookings.booking_facts(
        events_df, make_lookup_table(spark, {"harbour.example": "Harbour"})
    )
    assert collect_sorted_rows(facts_df, "user_pseudo_id", "hotel_name") == [
        ("0", "LInn"),
        ("1", ""),
        ("2", "Harbour"),
        ("3", None),
    ]


def test_stay_parsing_depends_on_fact_type(spark):
    day_first_items = items(room("10/03/2025", "13.03.2025"))
    event_rows = [
        make_event("1", "purchase"),
        make_event("2", "purchase", items=day_first_items),
        make_event("3", "add_to_cart", items=day_first_items),
        make_event("4", "add_to_cart", items=items()),
        search("5", "2025-02-27", "2025-2-26", items=items(room())),
        make_event("no value", "purchase", items=items(room(value=None))),
        make_event(None, "purchase"),
    ]
    facts_df = bookings.booking_facts(make_events_df(spark, event_rows))
    assert collect_sorted_rows(
        facts_df,
        "user_pseudo_id",
        "room_code",
        "booking_value",
        "total_nights",
        "days_to_check_in",
    ) == [
        ("1", "DBL", 300.0, 3, 9),
        ("2", "DBL", 300.0, None, None),
        ("3", "DBL", None, 3, 9),
        ("4", None, None, None, None),
        ("5", None, None, -1, -2),
    ]


def test_keys_differing_only_in_case_get_separate_columns(spark):
    colliding_params = make_params(
        ("a.b", ["1", None, "2"]), ("A.B", [None]), ("items", ["clash"])
    )
    events_df = make_events_df(
        spark,
        [make_event(event_params=colliding_params), make_event(event_params=None)],
    )
    (wide_df,) = parameters.parameter_column_groups(events_df)
    assert collect_sorted_rows(wide_df.drop("row_id", *parameters.EVENT_COLUMNS)) == [
        (None, None),
        (None, ["1", "2"]),
    ]
    assert collect_sorted_rows(parameters.count_non_null_parameters(wide_df)) == [
        ("A.B", 0, 2),
        ("a.b", 1, 2),
    ]


def test_thousands_of_keys_are_written_as_joinable_column_groups(spark, tmp_path):
    keys = [f"key {i}" for i in range(6000)]
    event_rows = [
        make_event(event_params=make_params(**dict.fromkeys(keys[start::60], "x")))
        for start in range(60)
    ]
    input_dir = write_folder(tmp_path, {"web_events": event_rows})
    output_dir = str(tmp_path / "target")
    assert collect_sorted_rows(
        widen_all_event_params(spark, input_dir, output_dir)
    ) == sorted([(key, 1, 60) for key in keys], key=repr)
    column_groups = TableStore(spark, output_dir).current().read_all()
    assert len(column_groups) == 12
    assert (
        column_groups["wide_events"]
        .select("row_id")
        .join(column_groups["wide_events_12"], "row_id")
        .count()
        == 60
    )
