"""Seeded train/test splits and cross-validation folds with exact stratification."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when, xxhash64

from staytrail.features.datasets import value_by_class, class_sizes
from staytrail.names import SEED, USER
from staytrail.operators.ordering import with_row_number


def lot(key: Column | str, salt: str, seed: int = SEED) -> Column:
    """Hash the seed, salt and key to a pseudo-random integer that is stable across tasks and retries."""
    return xxhash64(lit(seed), lit(salt), key)


def repartition_deterministically(
    df: DataFrame, hash_col: str, num_partitions: int
) -> DataFrame:
    """Repartition and sort rows so that their layout depends only on ``hash_col``.

    Estimators sample by partition and row position. A fixed layout makes training independent of how the input
    was stored.
    """
    return df.repartition(num_partitions, hash_col).sortWithinPartitions(hash_col)


@dataclass(frozen=True)
class ShuffledClasses:
    """A labelled dataset in seeded random order within each class. Splits and folds are assigned by row position."""

    rows: DataFrame
    label: str
    sizes: Mapping[int, int]

    @classmethod
    def of(cls, df: DataFrame, label_col: str, seed: int = SEED) -> "ShuffledClasses":
        shuffled_df = with_row_number(
            df, [label_col, lot(USER, "split", seed), USER], "position"
        )
        return cls(shuffled_df, label_col, class_sizes(shuffled_df, label_col))

    def split(self, test_share: float) -> Column:
        """Assign ``test_share`` of each class, rounded to the nearest row, to ``test`` and the rest to ``train``."""
        test_size = value_by_class(self.label, self.test_sizes(test_share))
        return when(self._place() < test_size, "test").otherwise("train").alias("split")

    def test_sizes(self, test_share: float) -> dict[int, int]:
        return {label: round(size * test_share) for label, size in self.sizes.items()}

    def fold(self, num_folds: int) -> Column:
        """Assign a fold from 1 to ``num_folds``. Within a class, fold sizes differ by at most one."""
        return (self._place() % num_folds + 1).cast("int").alias("fold")

    def _place(self) -> Column:
        return (
            col("position") - 1 - value_by_class(self.label, {0: 0, 1: self.sizes[0]})
        )
