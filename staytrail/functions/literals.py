"""Helpers for embedding small Python collections as literals in a query plan."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def constant(value: Sequence | Mapping, data_type: str) -> Column:
    """Convert a list or dict to a single literal. ``lit`` would need an expression and a JVM call per element."""
    return from_json(lit(json.dumps(value)), data_type)
