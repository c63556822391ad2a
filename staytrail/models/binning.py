"""Speed up gradient boosting by merging training examples that fall into the same feature bins.

MLlib splits each feature only at a few candidate thresholds, computed from a sample. Examples with the same label and
the same bin for every feature have the same leaf and gradient in every tree. Merging them into weighted rows produces
the same trees, so the hundreds of training passes scale with the number of distinct bin combinations.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    col,
    count,
    explode,
    get,
    inline,
    least,
    lit,
    sequence,
    size,
    struct,
    transform,
    when,
)

from staytrail.features.encoding import sparse_vector
from staytrail.features.splits import repartition_deterministically, lot
from staytrail.functions.literals import constant
from staytrail.functions.matrices import feature_parts
from staytrail.operators.lineage import materialize, new_scratch_path

# MLlib samples this many rows to find thresholds, or the number of bins squared if that is larger.
_SAMPLE_ROWS = 10_000


def fit_merged(
    booster: GBTClassifier,
    df: DataFrame,
    num_rows: int,
    total_weight: float,
    get_num_partitions: Callable[[int], int],
) -> GBTClassificationModel:
    """Fit ``booster`` on binned and merged rows, producing the same trees as ``booster.fit(df)``.

    Floating-point rounding may break ties between equally good splits differently.

    ``df`` holds the ``num_rows`` rows of a ``TrainingSet``. Every row contributes to the fit; in the worst case, none
    are merged. ``get_num_partitions`` maps the merged row count to the number of partitions to use.
    """
    bins = Bins.fit(booster, df, num_rows, total_weight)
    binned_df = df.select("label", "weight", *feature_parts()).mapInArrow(
        partial(_bin_batches, bins.width, bins.thresholds),
        "label double, weight double, indices array<int>, bins array<short>",
    )
    groups_df = materialize(
        binned_df.groupBy(*binned_df.columns).agg(count("*").alias("size"))
    )
    min_instances = booster.getMinInstancesPerNode()
    group_size = col("size")
    num_groups, max_merged_rows, has_uniform_weights = groups_df.agg(
        count("*"),
        F.sum(least(group_size, lit(min_instances))),
        F.min("weight") == F.max("weight"),
    ).first()
    # Preserve the minInstancesPerNode constraint. With uniform weights, a leaf's weight determines its example count.
    # Otherwise, keep up to min_instances rows per group, so a leaf has enough rows exactly when it has enough examples.
    booster = booster.copy()
    num_copies = least(group_size, lit(min_instances))
    num_merged_rows = max_merged_rows
    if has_uniform_weights and num_rows >= 2 * min_instances:
        booster.setMinInstancesPerNode(1).setMinWeightFractionPerNode(
            (min_instances - 0.5) / num_rows
        )
        num_copies, num_merged_rows = lit(1), num_groups
    copies_df = groups_df.withColumn("copy", explode(sequence(lit(1), num_copies)))
    copies_df = copies_df.withColumn("lot", lot(struct(*copies_df.columns), "layout"))
    merged_df = repartition_deterministically(
        copies_df, "lot", get_num_partitions(num_merged_rows)
    ).select(
        sparse_vector(col("indices"), col("bins").cast("array<double>"), bins.width),
        col("label").alias("label", metadata=df.schema["label"].metadata),
        (
            col("weight")
            * when(col("copy") == 1, group_size - num_copies + 1).otherwise(1)
        ).alias("weight"),
    )
    # Raise maxBins so MLlib computes thresholds from all merged rows instead of a sample, which could miss a bin.
    booster.setMaxBins(max(booster.getMaxBins(), math.isqrt(num_merged_rows) + 1))
    return bins.restore(df.sparkSession, booster.fit(materialize(merged_df)))


@dataclass(frozen=True)
class Bins:
    """Ascending bin ``thresholds`` for ``width`` features, keyed by index. Features without thresholds are omitted.

    Bins are numbered so that the value 0 falls in bin 0, which keeps sparse rows sparse.
    """

    width: int
    thresholds: dict[int, list[float]]

    @classmethod
    def fit(
        cls, booster: GBTClassifier, df: DataFrame, num_rows: int, total_weight: float
    ) -> "Bins":
        """Compute the same bin thresholds that ``booster`` would choose."""
        max_bins = min(booster.getMaxBins(), num_rows)
        fraction = min(1.0, max(_SAMPLE_ROWS, max_bins**2) / num_rows)
        sample_df = _sample_like_mllib(
            df.select("weight", *feature_parts()), fraction, booster.getSeed()
        )
        values_df = sample_df.select(
            "weight", inline(arrays_zip("indices", "values"))
        ).filter(col("values") != 0)
        weights: dict[int, dict[float, float]] = {}
        for feature, value, weight in (
            values_df.groupBy("indices", "values").sum("weight").collect()
        ):
            weights.setdefault(feature, {})[value] = weight
        splits = {
            idx: _find_bin_thresholds(weights[idx], fraction * total_weight, max_bins)
            for idx in sorted(weights)
        }
        num_features = df.schema["features"].metadata["ml_attr"]["num_attrs"]
        return cls(
            num_features,
            {
                feature: thresholds
                for feature, thresholds in splits.items()
                if thresholds
            },
        )

    def restore(
        self, spark: SparkSession, model: GBTClassificationModel
    ) -> GBTClassificationModel:
        """Convert a model's split thresholds from bin indices back to feature values.

        Fitted trees cannot be edited in memory, so the model is saved, rewritten and reloaded.
        """
        scratch_dir = new_scratch_path(spark, "trees")
        src_dir = f"{scratch_dir}/binned"
        dest_dir = f"{scratch_dir}/restored"
        model.save(src_dir)
        lookup = constant(
            [self.thresholds.get(feature, []) for feature in range(self.width)],
            "array<array<double>>",
        )
        field = "split.leftCategoriesOrThreshold"
        thresholds = get(lookup, col("nodeData.split.featureIndex"))
        zero_bin = size(F.filter(thresholds, lambda threshold: threshold < 0))
        value = transform(
            f"nodeData.{field}",
            lambda split: thresholds[ceil(split).cast("int") - 1 + zero_bin],
        )
        nodes_df = spark.read.parquet(f"{src_dir}/data")
        nodes_df.withColumn(
            "nodeData", col("nodeData").withField(field, value)
        ).write.parquet(f"{dest_dir}/data")
        spark.read.parquet(f"{src_dir}/treesMetadata").write.parquet(
            f"{dest_dir}/treesMetadata"
        )
        spark.read.text(f"{src_dir}/metadata").write.text(f"{dest_dir}/metadata")
        return GBTClassificationModel.load(dest_dir)


def _bin_batches(
    width: int, of_each: dict[int, list[float]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace each row's ``values`` with its non-zero ``bins``. ``of_each`` maps feature indices to thresholds."""
    table_rows = np.zeros(width, int)
    threshold_table = np.full(
        (len(of_each) + 1, max(map(len, of_each.values()), default=0)), np.inf
    )
    for table_row, (feature, thresholds) in enumerate(of_each.items(), 1):
        table_rows[feature], threshold_table[table_row, : len(thresholds)] = (
            table_row,
            thresholds,
        )
    zero_bins = (threshold_table < 0).sum(axis=1)
    for batch in batches:
        indices, values = (
            batch[name].flatten().to_numpy() for name in ("indices", "values")
        )
        bins = (threshold_table[table_rows[indices]] < values[:, None]).sum(
            axis=1
        ) - zero_bins[table_rows[indices]]
        nonzero = np.flatnonzero(bins)
        row_indices = pc.list_parent_indices(batch["indices"]).to_numpy()[nonzero]
        offsets = row_indices.searchsorted(np.arange(len(batch) + 1)).astype(np.int32)
        list_arrays = [
            pa.ListArray.from_arrays(offsets, array[nonzero])
            for array in (indices, bins.astype(np.int16))
        ]
        yield pa.record_batch(
            [batch["label"], batch["weight"], *list_arrays],
            ["label", "weight", "indices", "bins"],
        )


def _sample_like_mllib(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Reproduce MLlib's sample for this seed. ``DataFrame.sample`` would pick other rows and shift the thresholds."""
    spark = df.sparkSession
    derived_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(
        seed
    ).nextInt()
    sampled_rdd = df._jdf.javaRDD().sample(False, fraction, derived_seed)
    return DataFrame(
        spark._jsparkSession.createDataFrame(sampled_rdd, df._jdf.schema()), spark
    )


def _find_bin_thresholds(
    weights: dict[float, float], total_weight: float, max_bins: int
) -> list[float]:
    """Return thresholds that divide weighted values into up to ``max_bins`` bins of roughly equal weight.

    Any part of ``total_weight`` not covered by ``weights`` is assigned to the value 0.
    """
    zero_weight = total_weight - math.fsum(weights.values())
    values, weight = np.array(
        sorted(
            (weights | {0.0: zero_weight} if zero_weight > 1e-8 else weights).items()
        )
    ).T
    midpoints = ((values[:-1] + values[1:]) / 2).tolist()
    if len(midpoints) < max_bins:
        return midpoints
    thresholds = []
    cum_weights = np.cumsum(weight)
    target_weight = total_weight / max_bins
    for midpoint, cum_weight, next_cum_weight in zip(
        midpoints, cum_weights, cum_weights[1:]
    ):
        if abs(cum_weight - target_weight) < abs(next_cum_weight - target_weight):
            thresholds.append(midpoint)
            target_weight += total_weight / max_bins
    return thresholds
