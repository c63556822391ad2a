"""Result comparison helpers and single-machine reference implementations of the Spark computations."""

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa

from tests.builders import INPUT_TABLES


def collect_sorted_rows(df, *columns):
    """Collect rows as sorted tuples for order-independent comparison."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()), key=repr
    )


def to_pandas(df):
    return df.toArrow().to_pandas()


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def sum_plan_metric(df, operator, metric):
    """Sum a metric over plan nodes whose name starts with ``operator``. ``df`` must already have been collected."""

    def sum_subtree(node):
        name = node.nodeName()
        if name == "AdaptiveSparkPlan" or name.endswith("QueryStage"):
            return sum_subtree(
                node.plan() if name.endswith("QueryStage") else node.executedPlan()
            )
        node_value = (
            node.metrics().apply(metric).value() if name.startswith(operator) else 0
        )
        return node_value + sum(
            sum_subtree(node.children().apply(i)) for i in range(node.children().size())
        )

    return sum_subtree(df._jdf.queryExecution().executedPlan())


def run_sql(sql, folder):
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual, expected):
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if name in float_columns:
            assert actual[name].null_count == expected[name].null_count, name
            np.testing.assert_allclose(
                actual[name].to_numpy(),
                expected[name].to_numpy(),
                1e-9,
                1e-9,
                err_msg=name,
            )
        elif pa.types.is_timestamp(actual[name].type):
            assert actual[name].cast("int64").equals(expected[name].cast("int64")), name
        else:
            assert actual[name].equals(expected[name]), name


def feature_matrix(pdf, train_pdf, features):
    """Encode ``pdf`` as named feature columns, using categories and scaling statistics from ``train_pdf``."""
    columns = {
        f"{name}_{value}": (pdf[name] == value).astype(float)
        for name in features.categories
        for value in sorted(train_pdf[name].dropna().unique())[features.drop_first :]
    }
    for name in features.numbers:
        values = pdf[name].astype(float)
        train = train_pdf[name].astype(float)
        columns[name] = (
            (values - train.mean()) / (train.std(ddof=0) or np.inf)
            if features.standardize
            else values
        )
    return pd.DataFrame(columns)


def pairwise_distances(points):
    return np.array([np.sqrt(((points - point) ** 2).sum(axis=1)) for point in points])


def auc(labels, scores):
    differences = np.subtract.outer(
        np.asarray(scores[labels == 1]), np.asarray(scores[labels == 0])
    )
    return (np.sign(differences).mean() + 1) / 2
