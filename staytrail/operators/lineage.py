"""Reliable checkpointing, so that intermediate results survive executor loss."""

import re
import threading
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, struct

_SETUP_LOCK = threading.Lock()


def shared_folder(spark: SparkSession) -> str:
    """This application's folder below ``spark.checkpoint.dir``.

    A session without that setting uses its warehouse instead, unless that is a local disk of a cluster's machine.
    """
    sc = spark.sparkContext
    with _SETUP_LOCK:
        if sc.getCheckpointDir() is None:
            checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
            if not checkpoint_dir:
                checkpoint_dir = (
                    f"{spark.conf.get('spark.sql.warehouse.dir')}/_checkpoints"
                )
                if checkpoint_dir.startswith("file:") and not re.fullmatch(
                    r"local(\[.*\])?", sc.master
                ):
                    raise RuntimeError(
                        "Set spark.checkpoint.dir to a folder that every executor can reach."
                    )
            sc.setCheckpointDir(checkpoint_dir)
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` so that they can be reused without recomputation."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def with_columns_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, evaluating each only once per row.

    Predicate pushdown inlines projected expressions into filters, which would parse the same JSON again for every
    reference. Wrapping the expressions in a generator prevents this.
    """
    return rows.select(
        "*",
        inline(array(struct(*[expr.alias(name) for name, expr in columns.items()]))),
    )
