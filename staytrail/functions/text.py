"""Helpers for cleaning the free text that booking sites send in parameters and items."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    get,
    lit,
    regexp_extract_all,
    size,
    translate,
    when,
)

# Brackets and quotes around a value that a site sent as a stringified list, such as ['120.5'].
_LIST_PUNCTUATION = "[]'"

_HOST_PATTERN = r"https?://([^/]+)"
_DECIMAL_PATTERN = r"\A\s*[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\s*\z"


def slot_text(slots: Column) -> Column:
    """Join a parameter's value slots into one string and strip list punctuation; null if there are no slots."""
    return when(
        size(slots) > 0, translate(array_join(slots, ", "), _LIST_PUNCTUATION, "")
    )


def parse_amount(text: Column) -> Column:
    """Strip list punctuation and parse a finite decimal number; null for anything else, including decimal commas."""
    cleaned = translate(text, _LIST_PUNCTUATION, "")
    amount = cleaned.try_cast("double")
    return when(
        cleaned.rlike(_DECIMAL_PATTERN) & (F.abs(amount) < float("inf")), amount
    )


def url_host(url: Column) -> Column:
    """Extract the host of the first URL in a string, preserving port and case; null if there is no URL."""
    return get(regexp_extract_all(url, lit(_HOST_PATTERN)), 0)


def is_blank(text: Column) -> Column:
    """Check whether a string is empty or contains only Unicode whitespace."""
    return ~text.rlike(r"\P{IsWhite_Space}")
