"""Readers for the input tables, stored as ``<name>.parquet`` in one folder and always read with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from staytrail import schemas
from staytrail.operators.joins import LookupTable


class SchemaMismatchError(ValueError):
    """Raised when an expected column is missing from a stored table or has a different type."""


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def read_table(
    spark: SparkSession, path: str, schema: StructType, verify: bool = False
) -> DataFrame:
    """Read Parquet with an explicit schema. Spark fills missing columns with nulls; set ``verify`` to raise instead."""
    if verify:
        actual_types = dict(
            spark.read.option("mergeSchema", "true").parquet(path).dtypes
        )
        mismatches = [
            f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
            for field in schema
            if actual_types.get(field.name) != field.dataType.simpleString()
        ]
        if mismatches:
            raise SchemaMismatchError(f"{path}: {'; '.join(mismatches)}")
    return spark.read.schema(schema).parquet(path)


def read_events(spark: SparkSession, folder: str, verify: bool = False) -> DataFrame:
    """Read the raw event log. Files are listed once, so every action on the result sees the same snapshot."""
    return read_table(spark, table_path(folder, "web_events"), schemas.EVENTS, verify)


def stream_events(
    spark: SparkSession, input_path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream raw events from the Parquet files that arrive in ``input_path``."""
    reader = spark.readStream.schema(schemas.EVENTS).option(
        "recursiveFileLookup", "true"
    )
    # By default Spark ignores files over a week older than the newest one. Late-arriving files must still be read.
    reader = reader.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(input_path)


def read_hosts(spark: SparkSession, folder: str) -> LookupTable:
    """Read the lookup table that maps booking site hosts to hotel names."""
    return LookupTable(
        read_table(spark, table_path(folder, "hotel_hosts"), schemas.HOTEL_HOSTS)
    )


def read_aliases(spark: SparkSession, folder: str) -> LookupTable:
    """Read the lookup table that maps hotel aliases to canonical names."""
    return LookupTable(
        read_table(spark, table_path(folder, "hotel_aliases"), schemas.HOTEL_ALIASES)
    )


def read_stored_tables(
    spark: SparkSession, folder: str, *names: str
) -> dict[str, DataFrame]:
    """Read the named user and fact tables written by previous runs. Defaults to all four."""
    return {
        name: read_table(
            spark, table_path(folder, f"stored_{name}"), schemas.STORED_TABLES[name]
        )
        for name in names or schemas.STORED_TABLES
    }


def read_holdout_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Read the holdout set scores of previously trained models."""
    return read_table(
        spark, table_path(folder, "holdout_scores"), schemas.HOLDOUT_SCORES
    )
