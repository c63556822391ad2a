"""Builders for small test inputs. All visitors, hotels and malformed values are synthetic."""

import json
from datetime import datetime, timezone

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from staytrail import schemas
from staytrail.operators.joins import LookupTable
from staytrail.operators.summaries import create_small_df

INPUT_TABLES = {
    "web_events": schemas.EVENTS,
    "hotel_hosts": schemas.HOTEL_HOSTS,
    "hotel_aliases": schemas.HOTEL_ALIASES,
    "holdout_scores": schemas.HOLDOUT_SCORES,
    **{f"stored_{name}": schema for name, schema in schemas.STORED_TABLES.items()},
}


def to_epoch_micros(iso_timestamp):
    return (
        int(
            datetime.fromisoformat(iso_timestamp)
            .replace(tzinfo=timezone.utc)
            .timestamp()
        )
        * 1_000_000
    )


def _record(fields):
    return {"f": [{"v": field} for field in fields]}


def _to_compact_json(payload):
    return json.dumps({"v": payload}, separators=(",", ":"), ensure_ascii=False)


def record(*fields):
    return _to_compact_json(_record(fields))


def make_params(*entries, **scalar_params):
    """Build event parameter JSON from (key, value slots) pairs and single-valued keyword arguments."""
    entries = [
        *entries,
        *[(key, [value, None, None, None]) for key, value in scalar_params.items()],
    ]
    return _to_compact_json(
        [{"v": _record([key, _record(slots)])} for key, slots in entries]
    )


def room(check_in="2025-03-10", check_out="2025-03-13", value="300.0", code="DBL"):
    return [code, "Double", None, None, None, "2", check_in, check_out, None, value]


def items(*rooms):
    return _to_compact_json([{"v": _record(fields)} for fields in rooms])


def make_event(user_id="ann", name="page_view", at="2025-03-01 10:00", **columns):
    return {
        "user_pseudo_id": user_id,
        "event_name": name,
        "event_params": make_params(),
        "device": record("mobile", "Acme"),
        "geo": record("Leon", "Spain"),
        "event_date": "20250301",
        "event_timestamp": to_epoch_micros(at) if isinstance(at, str) else at,
        "user_first_touch_timestamp": None,
        "items": (
            items(room()) if name in ("purchase", "add_to_cart", "refund") else items()
        ),
        **columns,
    }


def search(
    user_id="ann",
    check_in="2025-03-10",
    check_out="2025-03-13",
    hotel="Harbour",
    **columns,
):
    search_params = make_params(
        hotelName=hotel,
        checkinDate=check_in,
        checkoutDate=check_out,
        room1_occupancy="2",
    )
    return make_event(user_id, "no_availability", event_params=search_params, **columns)


def make_arrow_table(rows, schema=schemas.EVENTS):
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_events_df(spark, rows):
    return spark.createDataFrame(make_arrow_table(rows), schemas.EVENTS)


def from_pandas(spark, pdf):
    return spark.createDataFrame(pa.Table.from_pandas(pdf, preserve_index=False))


def make_lookup_table(spark, entries):
    return LookupTable(
        create_small_df(spark, entries.items(), "term string, translation string")
    )


def write_folder(folder, tables):
    """Write every input table to ``folder`` as Parquet and return its path. Omitted tables are written empty."""
    for name, schema in INPUT_TABLES.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def make_edge_case_events():
    """Build events with ties, blanks, duplicates, nulls and deliberately malformed strings."""
    return [
        dict.fromkeys(schemas.EVENTS.names),
        {**dict.fromkeys(schemas.EVENTS.names), "user_pseudo_id": "only an id"},
        make_event(
            "", "purchase", "2025-04-30 00:00", event_params=make_params(hotelName="")
        ),
        make_event("Ann", "Purchase", "2025-04-30 09:00"),
        make_event("ann ", "purchase ", "2025-04-30 09:00"),
        make_event(
            "late",
            "add_to_cart",
            "2025-05-01 00:00",
            items=items(room("03/04/2025", "04/23/2025")),
        ),
        make_event(
            "untimed",
            "refund",
            None,
            event_params=make_params(("items", ["x"]), ("a", ["1"]), ("a", [None])),
        ),
        make_event(
            "before 1970",
            at=-1500,
            user_first_touch_timestamp=-2001,
            event_date="19691231",
        ),
        make_event(
            "tie", geo=record("\U0001f600", "\U0001f600"), device=record("None", None)
        ),
        make_event(
            "tie",
            geo=record("\uffee", "\uffee"),
            device=record("", "Other"),
            event_date="2025-03-01",
        ),
        make_event("blank", geo=record("\u2003", "Other")),
        make_event("blank", at=None, geo=record("Vigo", None)),
        make_event("blank", at="2025-03-02 10:00", geo=record("\u2003", "Other")),
        make_event(
            "broken",
            "purchase",
            geo=record("a", "b")[:-1],
            device="[]",
            event_params=make_params(a="1") + "}",
        ),
        make_event(
            "broken",
            "purchase",
            items=items(room(value="120,5")),
            event_params='{"error":"too large"}',
        ),
        make_event(
            "broken",
            "purchase",
            items=items(room("2025-02-30", "2025-3-1", "['7.5']")),
            event_date="20250230",
        ),
        make_event(
            "years", "purchase", items=items(room("2024-12-30", "2026-01-02"), room())
        ),
        search("same day", "2025-03-01", "2025-03-01"),
        search("reversed", "2025-03-13", "2025-03-10", hotel=None),
        *[make_event("desk", "add_to_cart", "2025-04-30 12:00")] * 1000,
    ]


def make_edge_case_tables(folder):
    tables = {
        name: pq.read_table(f"{folder}/{name}.parquet").to_pylist()
        for name in INPUT_TABLES
    }
    tables["web_events"] += make_edge_case_events()
    single_class_scores = [
        ("none", 0, 0.2),
        ("none", 0, 0.5),
        ("all", 1, 1.0),
        ("all", 1, 0.0),
    ]
    edge_case_scores = [*single_class_scores, ("all", 2, 0.5), ("all", 0, 1.5)]
    tables["holdout_scores"] += [
        dict(zip(schemas.HOLDOUT_SCORES.names, (f"odd {i}", *row)))
        for i, row in enumerate(edge_case_scores)
    ]
    return tables


def make_labelled_visitors(count, seed=0):
    """Generate labelled visitors whose conversion probability increases with activity and is higher on desktop."""
    rng = np.random.default_rng(seed)
    views, engagement, scrolls, other_events = rng.geometric(
        [[0.2], [0.4], [0.5], [0.5]], (4, count)
    )
    country_probs = {
        "Spain": 0.6,
        "spain": 0.02,
        "": 0.03,
        "Peru": 0.2,
        "Türkiye": 0.15,
    }
    visitors = pd.DataFrame(
        {
            "user_pseudo_id": [f"visitor {i}" for i in range(count)],
            "country": rng.choice(
                list(country_probs), count, p=list(country_probs.values())
            ),
            "device_category": rng.choice(["desktop", "mobile", "Unknown"], count),
            "brand": rng.choice(["Acme", "Bolt", "Crux"], count),
            "no_availability": rng.binomial(1, 0.2, count).astype("int32"),
            "refund": np.zeros(count, "int32"),
            "num_views": views,
            "num_events": views + engagement + scrolls + other_events,
            "num_engagement": engagement,
            "num_scrolls": scrolls,
            "seconds_since_first_touch": rng.exponential(600, count).round(3),
        }
    )
    log_odds = 0.6 * (visitors.num_events - 17) + (
        visitors.device_category == "desktop"
    )
    return visitors.assign(
        conversion=(rng.logistic(size=count) < log_odds).astype("int32")
    )
