"""Encode rows as sparse vectors: one-hot categorical features followed by the numeric features."""

import json
from dataclasses import asdict, dataclass
from functools import cached_property

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    array_remove,
    array_repeat,
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    from_json,
    isnotnull,
    lit,
    map_entries,
    map_from_arrays,
    map_keys,
    map_values,
    posexplode,
    size,
    sort_array,
    stddev_pop,
    struct,
    to_json,
)
from pyspark.sql.types import StructType

from staytrail.functions.literals import constant
from staytrail.functions.matrices import FEATURE_PARTS
from staytrail.names import USER
from staytrail.operators.joins import MAX_INLINE_ENTRIES, LookupTable
from staytrail.operators.lineage import with_columns_once
from staytrail.operators.ordering import with_row_number
from staytrail.operators.summaries import create_small_df
from staytrail.sources.files import FileSystemClient

_VOCABULARY_SCHEMA = "category int, value string, rows bigint, index int"


@dataclass(frozen=True)
class FeatureSet:
    """A model's input columns and encoding options. ``drop_first`` omits each categorical column's smallest value."""

    categories: tuple[str, ...]
    numbers: tuple[str, ...]
    drop_first: bool = False
    standardize: bool = True


@dataclass(frozen=True)
class Scaling:
    """Scaling for one numeric column: ``(value - centre) / spread``, after imputing nulls with ``missing``."""

    centre: float
    spread: float
    missing: float

    def apply(self, value: Column) -> Column:
        if not self.spread:
            return lit(0.0)
        return (
            coalesce(value.cast("double"), lit(self.missing)) - self.centre
        ) / self.spread


@dataclass(frozen=True, eq=False)
class Encoding:
    """A fitted feature encoder. Null and unseen categorical values set no one-hot indicator.

    Categorical values are free text from the log, so ``vocabulary`` is a DataFrame of unbounded size. It has one row
    per indicator: column position (``category``), ``value``, training row count (``rows``) and feature ``index``.
    """

    categories: tuple[str, ...]
    vocabulary: DataFrame
    indicator_count: int
    numbers: dict[str, Scaling]

    @classmethod
    def fit(cls, df: DataFrame, features: FeatureSet) -> "Encoding":
        # Add an extra group of all rows so that one aggregation yields both the vocabulary and the numeric statistics.
        category_values = posexplode(array(lit(""), *features.categories)).alias(
            "category", "value"
        )
        numeric_values = array(
            *[col(name).cast("double") for name in features.numbers]
        ).alias("numbers")
        moments = array(
            *[_moments(col("numbers")[i]) for i in range(len(features.numbers))]
        ).alias("moments")
        groups = (
            df.select(category_values, numeric_values)
            .filter(isnotnull("value"))
            .groupBy((col("category") - 1).alias("category"), "value")
            .agg(count("*").alias("rows"), moments)
        )
        inline_limit = MAX_INLINE_ENTRIES * len(features.categories)
        head = groups.orderBy("category", "value").limit(inline_limit + 2).collect()
        global_stats = (
            head[0].moments if head else [Row(0, 0, 0, 0)] * len(features.numbers)
        )
        scalings = {
            name: _fit_scaling(stats, features.standardize)
            for name, stats in zip(features.numbers, global_stats)
        }
        if len(head[1:]) <= inline_limit:
            adjacent_rows = zip(head, head[1:])
            entries = [
                row[:3]
                for prev, row in adjacent_rows
                if prev.category == row.category or not features.drop_first
            ]
            inline_vocabulary = create_small_df(
                df.sparkSession,
                [(*row, index) for index, row in enumerate(entries)],
                _VOCABULARY_SCHEMA,
            )
            return cls(features.categories, inline_vocabulary, len(entries), scalings)
        vocabulary = _index_categories(
            groups.filter(col("category") >= 0).drop("moments"), features.drop_first
        )
        return cls(features.categories, vocabulary, vocabulary.count(), scalings)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Encoding":
        metadata = json.loads(FileSystemClient(spark).read(f"{folder}/encoding.json"))
        vocabulary = spark.read.schema(_VOCABULARY_SCHEMA).parquet(
            f"{folder}/vocabulary"
        )
        scalings = {
            name: Scaling(**fields) for name, fields in metadata["numbers"].items()
        }
        return cls(
            tuple(metadata["categories"]),
            vocabulary,
            metadata["indicator_count"],
            scalings,
        )

    def save(self, folder: str) -> None:
        self.vocabulary.hint("rebalance").write.parquet(f"{folder}/vocabulary")
        scalings = {name: asdict(scaling) for name, scaling in self.numbers.items()}
        metadata = {
            "categories": self.categories,
            "indicator_count": self.indicator_count,
            "numbers": scalings,
        }
        FileSystemClient(self.vocabulary.sparkSession).create(
            f"{folder}/encoding.json", json.dumps(metadata)
        )

    @property
    def width(self) -> int:
        return self.indicator_count + len(self.numbers)

    @cached_property
    def names(self) -> list[str]:
        """All feature names in vector order. To add feature names to a DataFrame, use ``with_name``."""
        return [
            name
            for _, name in sorted(
                self._names.table.collect(), key=lambda row: int(row[0])
            )
        ]

    def with_name(
        self, df: DataFrame, index_col: str, output_col: str = "feature"
    ) -> DataFrame:
        """Look up the feature name for the index in ``index_col`` and add it as ``output_col``."""
        return self._names.translate(df, col(index_col).cast("string"), output_col)

    def encode(self, df: DataFrame) -> DataFrame:
        """Add ``indicators`` (each categorical column's one-hot index, or -1), the scaled ``values``, and ``entries``.

        ``entries`` holds the whole row as a map from feature index to value, in index order, omitting unset indicators.
        """
        index_cols = [f"_index_of_{name}" for name in self.categories]
        indexed = df
        for name, index_col, lookup in zip(
            self.categories, index_cols, self._indexes, strict=True
        ):
            indexed = lookup.translate(indexed, col(name), index_col)
        encoded = with_columns_once(
            indexed,
            indicators=array(
                *[
                    coalesce(col(index_col).cast("int"), lit(-1))
                    for index_col in index_cols
                ]
            ),
            values=array(
                *[scaling.apply(col(name)) for name, scaling in self.numbers.items()]
            ),
        )
        active_indices = array_remove(col("indicators").cast("array<int>"), -1)
        indices = concat(
            active_indices,
            constant(list(range(self.indicator_count, self.width)), "array<int>"),
        )
        entries = map_from_arrays(
            indices, concat(array_repeat(lit(1.0), size(active_indices)), "values")
        )
        return encoded.withColumn("entries", entries).drop(*index_cols)

    def with_features(self, df: DataFrame) -> DataFrame:
        """Add the MLlib ``features`` vector column."""
        return self.encode(df).select(
            *df.columns, sparse_features(col("entries"), self.width)
        )

    def with_parts(self, df: DataFrame) -> DataFrame:
        """Add the ``FEATURE_PARTS`` struct of sparse vector indices and values."""
        parts = struct(
            map_keys("entries").alias("indices"), map_values("entries").alias("values")
        )
        return self.encode(df).select(*df.columns, parts.alias(FEATURE_PARTS))

    @cached_property
    def _indexes(self) -> list[LookupTable]:
        vocabularies = [
            self.vocabulary.filter(col("category") == i)
            for i in range(len(self.categories))
        ]
        return [
            LookupTable(vocabulary.select("value", col("index").cast("string")))
            for vocabulary in vocabularies
        ]

    @cached_property
    def _names(self) -> LookupTable:
        column_name = constant(self.categories, "array<string>")[col("category")]
        indicators = self.vocabulary.select(
            col("index").cast("string"), concat_ws("_", column_name, "value")
        )
        numeric_names = [
            (str(index), name)
            for index, name in enumerate(self.numbers, self.indicator_count)
        ]
        return LookupTable(
            create_small_df(
                indicators.sparkSession, numeric_names, "at string, name string"
            ).union(indicators)
        )


def sparse_features(entries: Column, num_features: int) -> Column:
    """Convert an index-to-value map to MLlib ``features``. Cost scales with the entry count, not the vector size."""
    ordered = sort_array(map_entries(entries))
    return sparse_vector(ordered["key"], ordered["value"], num_features)


def to_sparse_parts(entries: Column) -> Column:
    """Convert an index-to-value map, in any order, to a ``FEATURE_PARTS`` struct sorted by index."""
    ordered = sort_array(map_entries(entries))
    return struct(
        ordered["key"].alias("indices"), ordered["value"].alias("values")
    ).alias(FEATURE_PARTS)


def sparse_vector(indices: Column, values: Column, num_features: int) -> Column:
    """Build a sparse MLlib ``features`` vector from ascending indices and their values."""
    fields = {
        "type": lit(0),
        "size": lit(num_features),
        "indices": indices,
        "values": values,
    }
    # Parsing the serialized form is the only way to construct a sparse vector in the JVM.
    serialized = to_json(
        struct(
            struct(*[value.alias(name) for name, value in fields.items()]).alias(
                "vector"
            )
        )
    )
    return as_features(
        from_json(serialized, StructType().add("vector", VectorUDT()))["vector"],
        num_features,
    )


def as_features(vector: Column, num_features: int) -> Column:
    """Alias a vector as ``features`` with size metadata, so MLlib does not run a job to infer the size."""
    return vector.alias("features", metadata={"ml_attr": {"num_attrs": num_features}})


def feature_rows(df: DataFrame, encoding: Encoding) -> DataFrame:
    """Return one row per visitor and feature, omitting unset one-hot indicators."""
    entries = encoding.encode(df).select(
        USER, explode("entries").alias("feature_index", "value")
    )
    return encoding.with_name(entries, "feature_index").select(
        USER, "feature_index", "feature", "value"
    )


def quadratic_term_rows(df: DataFrame, encoding: Encoding) -> DataFrame:
    """Return one row per visitor and term of degree one or two. A linear term has an empty ``right_feature``."""
    constant_term = struct(lit(-1).alias("key"), lit(1.0).alias("value"))
    right_factors = array_prepend(
        F.slice("factors", col("at") + 1, size("factors")), constant_term
    )
    left_factors = (
        encoding.encode(df)
        .select(USER, map_entries("entries").alias("factors"))
        .select("*", posexplode("factors").alias("at", "left"))
    )
    pairs = encoding.with_name(left_factors, "left.key", "left_feature").withColumn(
        "right", explode(right_factors)
    )
    return encoding.with_name(pairs, "right.key", "right_feature").select(
        USER,
        "left_feature",
        coalesce("right_feature", lit("")).alias("right_feature"),
        (col("left.value") * col("right.value")).alias("value"),
    )


def _index_categories(values: DataFrame, drop_first: bool) -> DataFrame:
    if drop_first:
        first_values = values.groupBy("category").agg(F.min("value").alias("value"))
        values = values.join(first_values, ["category", "value"], "left_anti")
    return with_row_number(values, ["category", "value"], "index").withColumn(
        "index", (col("index") - 1).cast("int")
    )


def _moments(value: Column) -> Column:
    return struct(avg(value), stddev_pop(value), F.min(value), F.max(value))


def _fit_scaling(stats: Row, standardize: bool) -> Scaling:
    mean, stddev, minimum, maximum = (stat or 0.0 for stat in stats)
    # MLlib does not accept nulls. A sentinel below the observed minimum lets a tree split off the missing values.
    sentinel = minimum - 1 - (maximum - minimum)
    if not standardize:
        return Scaling(0.0, 1.0, sentinel)
    return Scaling(
        _round_for_determinism(mean),
        _round_for_determinism(stddev) if minimum < maximum else 0.0,
        sentinel,
    )


def _round_for_determinism(value: float) -> float:
    """Round to 12 significant digits, since a float sum's last digits depend on the merge order of task results."""
    return float(f"{value:.12g}")
