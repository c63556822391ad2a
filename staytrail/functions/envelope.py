"""Parsers for the positional JSON that the log uses for nested records and lists.

A record is ``{"v":{"f":[{"v":x0},{"v":x1}]}}`` and a list is ``{"v":[record,record]}``. Input that is null, is invalid
JSON or does not match the schema is *malformed*, and every parser returns null for it instead of failing the job.
Extracted fields must be strings or null.

Parsing dominates the cost of scanning the log. Most values are *plain*: written without whitespace or escapes. These
take a fast path that matches a regex and extracts fields directly. All others fall back to ``from_json``.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_position,
    coalesce,
    concat,
    forall,
    from_json,
    get,
    lit,
    map_from_arrays,
    map_from_entries,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    struct,
    substr,
    substring_index,
    transform,
    when,
    xxhash64,
)

# Schemas of the top-level "v" field of a record and of a list.
_RECORD_SCHEMA = "struct<f:array<struct<v:string>>>"
_RECORD_LIST_SCHEMA = f"array<struct<v:{_RECORD_SCHEMA}>>"

# A parameter holds a string in one field and a record in the next, which no single Spark type can represent. Renaming
# each record's "v" key to "r" puts them in separate struct fields, so the whole list can be parsed in one pass.
_RECORD_TAG_PATTERN = r'"v"(?=\s*:\s*\{)'
_SLOTS_SCHEMA = "struct<f:array<struct<v:string,r:string>>>"
_PARAMETER_LIST_SCHEMA = (
    f"array<struct<r:struct<f:array<struct<v:string,r:{_SLOTS_SCHEMA}>>>>>"
)

# Spark coerces numbers and nested values to strings. Prefixing actual JSON strings with a marker distinguishes them.
_TEXT_START = r'"(?:v|\\u0076)"\s*:\s*"'
_TEXT_MARK = "="

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}

# Regex fragments for the fast path. A plain parameter has a key and exactly one non-null slot.
_OPEN, _CLOSE = r'\{"v":\{"f":\[', r"\]\}\}"
_NULL_PATTERN = r'\{"v":null\}'
_TEXT_PATTERN = r'\{"v":"[^"\\\x00-\x1f]*+"\}'
_FIELD_PATTERN = f"(?:{_TEXT_PATTERN}|{_NULL_PATTERN})"
_PARAMETER_PATTERN = f"{_OPEN}{_TEXT_PATTERN},{_OPEN}(?:{_NULL_PATTERN},)*+{_TEXT_PATTERN}(?:,{_NULL_PATTERN})*+{_CLOSE}{_CLOSE}"
_PLAIN_PARAMETERS_PATTERN = (
    rf'\A\{{"v":\[{_PARAMETER_PATTERN}(?:,{_PARAMETER_PATTERN})*+\]\}}\z'
)
_EMPTY_LIST = '{"v":[]}'


def leading_fields(text: Column, count: int) -> Column:
    """Return a record's first ``count`` fields as a string array; null if it is malformed or has too few fields."""
    is_plain = text.rlike(
        rf"\A{_OPEN}{','.join([_TEXT_PATTERN] * count)}(?:,{_TEXT_PATTERN}|,{_NULL_PATTERN})*+{_CLOSE}\z"
    )
    # The first field ends at the eighth double quote, and each subsequent field ends four quotes later.
    extracted = [
        substring_index(substring_index(text, '"', 8 + 4 * i), '"', -1)
        for i in range(count)
    ]
    return when(is_plain, array(*extracted)).otherwise(
        _leading_strings(_parse_envelope(text, _RECORD_SCHEMA)["f"]["v"], count)
    )


def first_record_fields(text: Column, count: int) -> Column:
    """Return the first ``count`` fields of a list's first record.

    The result is null if the list is malformed or empty, or if the record has too few fields.
    """
    first_pattern, rest_pattern = (
        f"{_OPEN}{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{min_fields - 1},}}+{_CLOSE}"
        for min_fields in (count, 1)
    )
    is_plain = text.rlike(rf'\A\{{"v":\[{first_pattern}(?:,{rest_pattern})*+\]\}}\z')
    leaves = F.slice(regexp_extract_all(text, lit(r'\{"v":(null|"[^"]*+)')), 1, count)
    extracted = transform(
        leaves, lambda leaf: when(leaf != "null", substr(leaf, lit(2)))
    )
    parsed = _leading_strings(
        get(_parse_envelope(text, _RECORD_LIST_SCHEMA), 0)["v"]["f"]["v"], count
    )
    return when(is_plain, extracted).when(text != _EMPTY_LIST, parsed)


def parameter_map(text: Column) -> Column:
    """Parse a parameter list into a map from key to non-null value slots. Duplicate keys keep the last entry."""
    extracted = _evaluate_once(
        regexp_extract_all(text, lit(r'\{"v":"([^"]*+)')), _map_from_flat_pairs
    )
    return coalesce(
        when(text.rlike(_PLAIN_PARAMETERS_PATTERN), extracted),
        _parse_parameters_json(text),
    )


def _map_from_flat_pairs(texts: Column) -> Column:
    """Build a map from ``[key, slot, key, slot, ...]``; null if there are duplicate keys."""
    keys = F.filter(texts, lambda _, i: i % 2 == 0)
    slots = transform(
        F.filter(texts, lambda _, i: i % 2 == 1), lambda slot: array(slot)
    )
    return when(
        2 * size(array_distinct(keys)) == size(texts), map_from_arrays(keys, slots)
    )


def _parse_parameters_json(text: Column) -> Column:
    entries = _parse_envelope(
        regexp_replace(text, _RECORD_TAG_PATTERN, '"r"'), _PARAMETER_LIST_SCHEMA
    )
    pairs = transform(entries, lambda entry: _key_and_slots(entry["r"]["f"]))
    return _evaluate_once(
        pairs,
        lambda items: when(
            forall(items, _has_slots), map_from_entries(_keep_last_per_key(items))
        ),
    )


def _key_and_slots(fields: Column) -> Column:
    key = get(fields, 0)
    slots = get(fields, 1)["r"]["f"]

    def is_leaf(field: Column) -> Column:
        return field["r"].isNull() & _is_text_or_null(field["v"])

    values = when(
        is_leaf(key) & forall(slots, is_leaf),
        transform(array_compact(slots["v"]), _strip_text_marker),
    )
    return struct(_strip_text_marker(key["v"]).alias("key"), values.alias("slots"))


def _has_slots(pair: Column) -> Column:
    return pair["slots"].isNotNull()


def _keep_last_per_key(pairs: Column) -> Column:
    reversed_keys = reverse(pairs["key"])
    return F.filter(
        pairs,
        lambda pair, i: array_position(reversed_keys, pair["key"]) == size(pairs) - i,
    )


def _leading_strings(leaves: Column, count: int) -> Column:
    leading = _keep_if(
        F.slice(leaves, 1, count),
        lambda arr: (size(arr) == count) & forall(arr, _is_text_or_null),
    )
    return transform(leading, _strip_text_marker)


def _is_text_or_null(leaf: Column) -> Column:
    return leaf.isNull() | leaf.startswith(_TEXT_MARK)


def _strip_text_marker(leaf: Column) -> Column:
    return substr(leaf, lit(len(_TEXT_MARK) + 1))


def _parse_envelope(text: Column, schema: str) -> Column:
    """Parse the top-level "v" field, adding a marker to its strings; null unless the input is exactly one JSON value."""
    # Spark ignores anything after the first complete value, so wrap the input in two sentinels and require both.
    # The sentinel is a hash of the input, so the input cannot spoof it.
    sentinel = xxhash64(text).cast("string")
    marked = regexp_replace(text, _TEXT_START, f"$0{_TEXT_MARK}")
    sentinel_json = concat(lit('{"seal":"'), sentinel, lit('"}'))
    wrapped = concat(
        lit('{"parts":['),
        sentinel_json,
        lit(","),
        marked,
        lit(","),
        sentinel_json,
        lit("]}"),
    )
    parsed = from_json(
        wrapped,
        f"parts array<struct<seal:string,v:{schema}>>, broken string",
        _STRICT_JSON_OPTIONS,
    )
    expected_sentinels = array(sentinel, lit(None), sentinel)
    validated = _keep_if(
        parsed,
        lambda root: root["broken"].isNull()
        & (root["parts"]["seal"] == expected_sentinels),
    )
    return get(validated["parts"], 1)["v"]


def _keep_if(value: Column, predicate: Callable[[Column], Column]) -> Column:
    return _evaluate_once(value, lambda x: when(predicate(x), x))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once regardless of how often it is referenced."""
    return transform(array(value), func)[0]
