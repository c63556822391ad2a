"""Column name helpers for operators that pass through arbitrarily named input columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col


def quoted(name: str) -> str:
    """Quote a column name so that Spark resolves it even if it contains dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def quoted_columns(df: DataFrame) -> list[Column]:
    return [col(quoted(name)) for name in df.columns]


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Prefix ``name`` with underscores until it does not collide with any column in ``dfs``."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name
