"""Helpers for applying a Python function to each document's text in Arrow batches."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce, col, explode, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from staytrail.functions.naming import unique_column_name


def text_bytes() -> Column:
    """Return ``text`` as UTF-8 bytes, treating null as empty. Using binary also supports invalid Unicode."""
    return coalesce(col("text").cast("string"), lit("")).cast("binary")


def measure_texts(
    docs: DataFrame, measure: Callable[[bytes], tuple], columns: str
) -> DataFrame:
    """Apply ``measure`` to each text and add the results as ``columns``, a DDL schema like ``"n long, share double"``.

    Only the text is sent to the Python worker and only the results are returned. Texts are processed one at a time, so
    a task needs memory for one batch plus the working memory for one text.
    """
    schema = StructType.fromDDL(columns)
    result_type = to_arrow_type(schema)

    @arrow_udf(schema)
    def measure_batch(texts: pa.Array) -> pa.Array:
        return pa.array([measure(text.as_py()) for text in texts], result_type)

    # Wrap the UDF in explode so that a downstream filter on its results cannot make Spark evaluate it twice.
    result_col = unique_column_name("_results", docs)
    result_df = docs.withColumn(result_col, explode(array(measure_batch(text_bytes()))))
    return result_df.withColumns(
        {name: col(result_col)[name] for name in schema.names}
    ).drop(result_col)
