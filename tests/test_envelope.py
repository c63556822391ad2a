import json

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from staytrail.functions.envelope import (
    first_record_fields,
    leading_fields,
    parameter_map,
)
from staytrail.operators.summaries import create_small_df
from tests.builders import items, make_params, record, room

# Mostly strings that resemble the envelope syntax, plus some that need escaping.
TEXT_STRATEGY = st.one_of(
    st.text("vf{}[]:, é", max_size=5),
    st.sampled_from(["a", "A", "null", '"v":{', "\\", "\n", "😀"]),
)
LEAVES_STRATEGY = st.lists(st.none() | TEXT_STRATEGY, max_size=4)
HYPOTHESIS_SETTINGS = settings(
    max_examples=8,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)


def read(spark, reader, texts):
    df = create_small_df(spark, [(text,) for text in texts], "text string")
    return [row[0] for row in df.select(reader(col("text"))).collect()]


def json_format_variants(text):
    """Return the same JSON in three formats: unchanged, with spaces and ASCII escapes, and pretty-printed."""
    return [text, json.dumps(json.loads(text)), json.dumps(json.loads(text), indent=1)]


@HYPOTHESIS_SETTINGS
@given(st.lists(LEAVES_STRATEGY, min_size=30, max_size=30))
def test_leading_fields_ignores_json_formatting(spark, records):
    texts = [
        text for fields in records for text in json_format_variants(record(*fields))
    ]
    expected = [
        fields[:2] if len(fields) >= 2 else None for fields in records for _ in range(3)
    ]
    assert read(spark, lambda text: leading_fields(text, 2), texts) == expected


@HYPOTHESIS_SETTINGS
@given(st.lists(st.lists(LEAVES_STRATEGY, max_size=3), min_size=30, max_size=30))
def test_first_record_fields_ignores_json_formatting(spark, record_lists):
    texts = [
        text
        for records in record_lists
        for text in json_format_variants(items(*records))
    ]
    expected = [
        records[0][:2] if records and len(records[0]) >= 2 else None
        for records in record_lists
    ]
    assert read(spark, lambda text: first_record_fields(text, 2), texts) == [
        fields for fields in expected for _ in range(3)
    ]


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.lists(
            st.tuples(
                TEXT_STRATEGY, LEAVES_STRATEGY | st.tuples(st.none(), TEXT_STRATEGY)
            ),
            max_size=4,
        ),
        min_size=30,
        max_size=30,
    )
)
def test_parameter_map_ignores_json_formatting(spark, entry_lists):
    texts = [
        text
        for entries in entry_lists
        for text in json_format_variants(make_params(*entries))
    ]
    expected = [
        {
            key: [value for value in values if value is not None]
            for key, values in entries
        }
        for entries in entry_lists
    ]
    assert read(spark, parameter_map, texts) == [
        params for params in expected for _ in range(3)
    ]


def test_parameter_map_keeps_last_entry_per_key_and_skips_null_keys(spark):
    texts = [
        make_params(("a", ["x"]), ("a", ["y"])),
        make_params(("a", ["x"]), ("A", ["z"]), (None, ["n"]), ("a", [None])),
    ]
    assert read(spark, parameter_map, texts) == [{"a": ["y"]}, {"A": ["z"], "a": []}]


@pytest.mark.parametrize(
    ("reader", "whole", "other_shape"),
    [
        (
            lambda text: leading_fields(text, 2),
            record("a", "b", "c"),
            items(["a", "b"]),
        ),
        (
            lambda text: first_record_fields(text, 10),
            items(room(), room()),
            record(*room()),
        ),
        (parameter_map, make_params(a="1", b="2"), items(["key without slots"])),
    ],
)
def test_malformed_input_returns_null(spark, reader, whole, other_shape):
    # These inputs are deliberately malformed for the test.
    truncated = [whole[:length] for length in range(len(whole))]
    corrupted = [
        whole + "}",
        whole + " x",
        whole + whole,
        f"[{whole}]",
        whole.replace('"', "'"),
    ]
    wrong_schema = [
        None,
        "null",
        "7",
        "{}",
        '{"v":null}',
        '{"v":""}',
        '{"error":"too large"}',
        other_shape,
    ]
    assert read(spark, reader, [whole]) != [None]
    assert all(
        value is None
        for value in read(spark, reader, [*truncated, *corrupted, *wrong_schema])
    )


def test_json_that_only_parses_when_wrapped_returns_null(spark):
    # These inputs are deliberately malformed for the test.
    valid_json = record("A", "B")
    suffixes = [
        ',"x":1',
        ",1",
        '],"x":[1',
        ',{"seal":0}]} junk',
        ',"closed":true} junk',
    ]
    texts = [
        *[valid_json + suffix for suffix in suffixes],
        '1],"parts":[{"seal":0},' + valid_json,
    ]
    assert read(spark, lambda text: leading_fields(text, 2), texts) == [None] * len(
        texts
    )


@pytest.mark.parametrize("leaf", ["1", "true", '{"f":[{"v":"A"}]}', '["A"]'])
def test_extracted_fields_must_be_string_or_null(spark, leaf):
    def substitute_leaf(*texts):
        return [text.replace('"?"', leaf) for text in texts]

    records = substitute_leaf(
        record("?", "B"), record("A", "?"), record("=A", None, "?")
    )
    assert read(spark, lambda text: leading_fields(text, 2), records) == [
        None,
        None,
        ["=A", None],
    ]
    assert read(
        spark,
        lambda text: first_record_fields(text, 10),
        substitute_leaf(items(room(value="?"))),
    ) == [None]
    assert read(
        spark,
        parameter_map,
        substitute_leaf(make_params(("?", ["x"])), make_params(("a", ["x", "?"]))),
    ) == [None, None]


def test_parses_very_long_values_and_lists_without_truncation(spark):
    params = {"long": "x" * 200_000, **{f"key {i}": "value" for i in range(2000)}}
    expected = {key: [value] for key, value in params.items()}
    assert (
        read(spark, parameter_map, json_format_variants(make_params(**params)))
        == [expected] * 3
    )
    fields = list(params.values())
    assert (
        read(
            spark,
            lambda text: leading_fields(text, 2),
            json_format_variants(record(*fields)),
        )
        == [fields[:2]] * 3
    )


def test_returns_first_room_only_if_complete(spark):
    texts = [items(room(code="A"), room(code="B")), items(room()[:9], room()), items()]
    assert read(spark, lambda text: first_record_fields(text, 10), texts) == [
        room(code="A"),
        None,
        None,
    ]
