import pytest
from pyspark.sql.functions import lit

from staytrail.operators.summaries import create_small_df
from tests.llm.plain import generate_text

# Names that collide with the operators' internal columns or require quoting.
CONFLICTING_COLUMN_NAMES = (
    "_salt",
    "_cell",
    "_key",
    "_results",
    "_others",
    "record",
    "bucket",
    "words",
    "lane",
    "a.b",
    "back`tick",
)


@pytest.fixture(scope="session")
def documents(spark):
    """Return a factory that builds a DataFrame from a list of texts (ids start at 0) or an id-to-text dict."""

    def make_documents_df(texts):
        rows = texts.items() if isinstance(texts, dict) else enumerate(texts)
        return create_small_df(spark, rows, "doc_id long, text string")

    return make_documents_df


@pytest.fixture(scope="session")
def awkward_rows():
    """Return edge-case rows: nulls in every column, empty and very long texts, a duplicate row and a duplicate id."""
    return [
        (1, None, "web"),
        (2, "", "web"),
        (3, " \n\t ", None),
        (4, generate_text(60_000, "long"), "web"),
        *[(5, generate_text(80, "repeated"), "books")] * 2,
        (6, generate_text(80, "one"), "books"),
        (6, generate_text(80, "other"), "books"),
        (None, generate_text(80, "anonymous"), None),
        (None, None, None),
    ]


@pytest.fixture(scope="session")
def awkward(spark, awkward_rows):
    """Return the edge-case rows as a DataFrame, adding columns with conflicting names, each set to its own name."""
    df = create_small_df(spark, awkward_rows, "doc_id long, text string, source string")
    return df.select("*", *[lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES])


@pytest.fixture(scope="session")
def added_to_awkward(awkward):
    """Return a helper that collects a column-adding operator's output and checks it preserves all rows and columns."""

    def apply_and_check(operator, overwritten_column):
        rows = operator(
            awkward.withColumn(overwritten_column.upper(), lit("stale"))
        ).collect()
        passthrough_rows = [
            tuple(row[name] for name in awkward.columns) for row in rows
        ]
        assert sorted(passthrough_rows, key=repr) == sorted(
            map(tuple, awkward.collect()), key=repr
        )
        assert not any("stale" in tuple(row) for row in rows)
        assert operator(awkward.limit(0)).collect() == []
        return rows

    return apply_and_check
