"""K-means clustering of visitors by activity, country, device and brand. Conversion is not used as a feature."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    create_map,
    explode_outer,
    get,
    isnotnull,
    lit,
    theta_sketch_agg,
    theta_sketch_estimate,
    transform,
    try_element_at,
    xxhash64,
    zip_with,
)

from staytrail.features.encoding import Encoding, FeatureSet, as_features
from staytrail.features.splits import repartition_deterministically, lot
from staytrail.functions.literals import constant
from staytrail.names import ACTIVITY_METRICS, SEED, USER
from staytrail.operators.categories import bucket_rare_categories_by_column
from staytrail.operators.concurrency import run_concurrently, task_count
from staytrail.operators.lineage import materialize
from staytrail.tables.users import converted

# Feature column for each user attribute. Infrequent countries and brands are each grouped into one bucket.
SEGMENT_ATTRIBUTES = {
    "country": "country_bucket",
    "device_category": "device_category",
    "brand": "brand_bucket",
}
TOP_CATEGORY_COUNT = 10

CANDIDATE_CLUSTER_COUNTS = range(2, 11)

_FEATURES = FeatureSet(
    tuple(SEGMENT_ATTRIBUTES.values()), ACTIVITY_METRICS, drop_first=True
)
_MAX_INITIALIZATIONS = 10


@dataclass(frozen=True)
class Audience:
    """Materialized visitors with ``features`` standardized to zero mean and, unless constant, unit variance."""

    rows: DataFrame
    visitors: int
    different_visitors: int
    varying_features: int

    @classmethod
    def of(cls, users: DataFrame) -> "Audience":
        users = materialize(
            users.select(
                USER,
                converted().alias("converted"),
                *SEGMENT_ATTRIBUTES,
                *ACTIVITY_METRICS,
            )
        )
        buckets = bucket_rare_categories_by_column(
            users, ("country", "brand"), TOP_CATEGORY_COUNT
        )
        users = users.withColumns(
            {SEGMENT_ATTRIBUTES[attr]: bucket for attr, bucket in buckets.items()}
        ).drop(*buckets)
        encoding = Encoding.fit(users, _FEATURES)
        # The sketch is exact at low cardinality, the only case where the number of distinct vectors can limit k.
        feature_sketch = theta_sketch_agg(
            xxhash64(*_FEATURES.categories, *_FEATURES.numbers)
        )
        num_visitors, num_distinct = users.agg(
            count("*"), theta_sketch_estimate(feature_sketch)
        ).first()

        # The encoding standardizes numeric features. A one-hot feature's mean and stddev follow from its frequency.
        category_counts = dict(encoding.vocabulary.select("index", "rows").collect())
        means = [
            category_counts.get(index, 0) / max(num_visitors, 1)
            for index in range(encoding.width)
        ]
        mean_array = constant(means, "array<double>")
        stddev_array = constant(
            [math.sqrt(mean * (1 - mean)) or 1.0 for mean in means], "array<double>"
        )

        def standardize(mean: Column, index: Column) -> Column:
            return (
                coalesce(try_element_at("entries", index), lit(0.0)) - mean
            ) / stddev_array[index]

        scaled = array_to_vector(transform(mean_array, standardize))
        encoded_df = encoding.encode(users).withColumn("lot", lot(USER, "layout"))
        partitioned_df = repartition_deterministically(
            encoded_df, "lot", task_count(num_visitors, rows_per_task=10_000)
        )
        features_df = materialize(
            partitioned_df.select(
                *users.columns, "lot", as_features(scaled, len(means))
            )
        )
        num_constant_features = sum(
            not scaling.spread for scaling in encoding.numbers.values()
        )
        return cls(
            features_df, num_visitors, num_distinct, len(means) - num_constant_features
        )

    def possible_counts(self, k_values: Sequence[int]) -> list[int]:
        """Return the ``k_values`` that do not exceed the number of distinct feature vectors."""
        return [k for k in k_values if k <= self.different_visitors]

    def clustered(self, k_values: Sequence[int]) -> DataFrame:
        """Add ``clusters``, a map from each k to the visitor's cluster. All ``k_values`` must be feasible."""
        predictions = self.rows
        for model in self._best_models(k_values):
            predictions = model.transform(predictions)
        clusters = create_map(
            *[column for k in k_values for column in (lit(k), f"cluster_of_{k}")]
        )
        return predictions.select(
            *self.rows.columns, clusters.cast("map<int,int>").alias("clusters")
        )

    def _best_models(self, k_values: Sequence[int]) -> list[KMeansModel]:
        """Fit one model per k, retrying poor initializations with a new seed and keeping the lowest-cost model.

        An initialization is poor if it leaves a cluster empty or its cost is no lower than that of a smaller k.
        """
        models = {}
        costs = dict.fromkeys(k_values, math.inf)
        for attempt in range(_MAX_INITIALIZATIONS):
            pending = [
                k
                for k in k_values
                if k not in models
                or any(
                    costs[smaller_k] <= costs[k]
                    for smaller_k in k_values
                    if smaller_k < k
                )
            ]
            fitted = run_concurrently(
                self.rows.sparkSession,
                partial(self._fit, attempt=attempt),
                pending,
                at_once=10,
            )
            for k, model in zip(pending, fitted, strict=True):
                cost, sizes = model.summary.trainingCost, model.summary.clusterSizes
                if cost < costs[k] and sum(size > 0 for size in sizes) == k:
                    models[k], costs[k] = model, cost
        if len(models) < len(k_values):
            raise RuntimeError(
                f"No start filled all clusters for k in {sorted(set(k_values) - set(models))}."
            )
        return list(models.values())

    def _fit(self, k: int, attempt: int) -> KMeansModel:
        # Retries use more initialization steps, because rare feature vectors are easily missed among many duplicates.
        init_params = {"seed": SEED + attempt, "initSteps": 2 + attempt}
        return KMeans(
            k=k, predictionCol=f"cluster_of_{k}", maxIter=300, **init_params
        ).fit(self.rows)


def assign_segments(audience: Audience, k: int = 2) -> DataFrame:
    """Assign each visitor a ``cluster``. ``k`` is capped at the number of distinct feature vectors."""
    k_values = audience.possible_counts(range(2, k + 1))[-1:]
    if not k_values:
        return audience.rows.withColumn("cluster", lit(0))
    return (
        audience.clustered(k_values)
        .withColumn("cluster", col("clusters")[k_values[0]])
        .drop("clusters")
    )


def with_centre_distance(segmented_df: DataFrame) -> DataFrame:
    """Add each visitor's ``squared_distance`` to their cluster centroid."""
    centroids = (
        segmented_df.groupBy("cluster")
        .agg(vector_to_array(Summarizer.mean(col("features"))))
        .collect()
    )
    centroid = get(
        constant([mean for _, mean in sorted(centroids)], "array<array<double>>"),
        "cluster",
    )
    diffs = zip_with(
        vector_to_array("features"), centroid, lambda value, mean: value - mean
    )
    return segmented_df.withColumn(
        "squared_distance", aggregate(diffs, lit(0.0), lambda acc, x: acc + x * x)
    )


def compute_elbow_curve(
    audience: Audience, k_values: Sequence[int] = CANDIDATE_CLUSTER_COUNTS
) -> DataFrame:
    """Compute the min and max cluster size and the within-cluster sum of squares (``inertia``) for each ``k``."""
    assignments = audience.clustered(audience.possible_counts(k_values)).select(
        "features", explode_outer("clusters").alias("k", "cluster")
    )
    variances = vector_to_array(Summarizer.variance(col("features")))
    return (
        assignments.filter(isnotnull("k"))
        .groupBy("k", "cluster")
        .agg(
            count("*").alias("size"),
            aggregate(variances, lit(0.0), lambda acc, x: acc + x).alias("variance"),
        )
        .groupBy("k")
        .agg(
            F.sum("size").alias("visitors"),
            F.min("size").alias("smallest_cluster"),
            F.max("size").alias("largest_cluster"),
            (F.sum("size") * float(audience.varying_features)).alias(
                "total_sum_squares"
            ),
            F.sum((col("size") - 1) * col("variance")).alias("inertia"),
        )
    )
