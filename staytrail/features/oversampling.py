"""Synthetic minority oversampling (SMOTE; Chawla, Bowyer, Hall and Kegelmeyer, JAIR 2002)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, explode_outer, lit, map_zip_with, pmod

from staytrail.features.datasets import class_sizes
from staytrail.features.encoding import Encoding
from staytrail.features.neighbours import NEIGHBOURS, nearest_neighbours
from staytrail.features.splits import lot
from staytrail.names import SEED, USER
from staytrail.operators.joins import KeyedTable
from staytrail.operators.lineage import materialize
from staytrail.operators.ordering import with_row_number
from staytrail.operators.summaries import create_small_df

_SAMPLES_PER_TASK = 1_000_000
_GAP_STEPS = 2**53


def synthetic_samples(
    df: DataFrame, encoding: Encoding, label_col: str, seed: int = SEED
) -> DataFrame:
    """Generate enough minority samples to balance the classes, or none if that class has fewer than two visitors.

    Each sample's ``entries`` are interpolated by a random fraction ``gap`` between a random visitor and one of their
    nearest neighbours. All three draws are determined by ``sample_no`` and the seed. ``df`` should be stored or
    materialized.
    """
    spark = df.sparkSession
    counts = class_sizes(df, label_col)
    minority = min(counts, key=counts.get)
    num_samples = counts[1 - minority] - counts[minority]
    if counts[minority] < 2 or num_samples == 0:
        id_schema = f"sample_no bigint, {label_col} int, base_user_id string, neighbour_user_id string"
        return create_small_df(
            spark, [], f"{id_schema}, gap double, entries map<int,double>"
        )

    num_partitions = max(
        spark.sparkContext.defaultParallelism, num_samples // _SAMPLES_PER_TASK
    )
    draws = spark.range(1, num_samples + 1, numPartitions=num_partitions).select(
        col("id").alias("sample_no"),
        (pmod(lot("id", "base", seed), counts[minority]) + 1).alias("member_no"),
        (pmod(lot("id", "rank", seed), min(NEIGHBOURS, counts[minority] - 1)) + 1)
        .cast("int")
        .alias("neighbour_rank"),
        (pmod(lot("id", "gap", seed), _GAP_STEPS) / _GAP_STEPS).alias("gap"),
    )

    def interpolate(_: Column, start: Column, end: Column) -> Column:
        start = coalesce(start, lit(0.0))
        end = coalesce(end, lit(0.0))
        return start + col("gap") * (end - start)

    pairs = _neighbour_pairs(
        df.filter(col(label_col) == minority), counts[minority], encoding
    )
    return (
        KeyedTable(pairs, ["member_no", "neighbour_rank"])
        .attach(draws)
        .select(
            "sample_no",
            lit(minority).alias(label_col),
            "base_user_id",
            "neighbour_user_id",
            "gap",
            map_zip_with("base", "neighbour", interpolate).alias("entries"),
        )
    )


def synthetic_feature_rows(
    df: DataFrame, encoding: Encoding, label_col: str, seed: int = SEED
) -> DataFrame:
    """Return ``synthetic_samples`` in long format, with one row per feature present in either source visitor."""
    samples = synthetic_samples(df, encoding, label_col, seed)
    entries = encoding.with_name(
        samples.select("*", explode_outer("entries").alias("index", "value")), "index"
    )
    return entries.select(
        "sample_no",
        "feature",
        label_col,
        "base_user_id",
        "neighbour_user_id",
        "gap",
        "value",
    )


def _neighbour_pairs(
    minority_df: DataFrame, num_rows: int, encoding: Encoding
) -> DataFrame:
    """Return the ids and entries of the base visitor and neighbour for each ``member_no`` and ``neighbour_rank``."""
    numbered = with_row_number(
        encoding.encode(minority_df).select(USER, "entries"), [USER], "member_no"
    )
    # A visitor is a neighbour only within their own search blocks, so neither join has a hot key.
    return materialize(
        nearest_neighbours(minority_df, encoding, size=num_rows)
        .join(numbered, USER)
        .withColumnsRenamed({USER: "base_user_id", "entries": "base"})
        .join(
            numbered.drop("member_no").toDF("neighbour_user_id", "neighbour"),
            "neighbour_user_id",
        )
        .drop("distance")
    )
