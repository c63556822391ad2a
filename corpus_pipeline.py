"""Build shuffled training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Run it as ``spark-submit corpus_pipeline.py SOURCE TARGET``. SOURCE is a folder with the tables ``documents``,
``labels`` and ``benchmark``. Each stage writes its output under TARGET, and the next stage reads it from there.

Every stage preserves its input columns regardless of their names, processes texts of any length without truncation,
and returns an empty table for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from staytrail.llm import corpus
from staytrail.llm.decontamination import drop_leaks
from staytrail.llm.dedup.duplicates import drop_near_duplicates
from staytrail.llm.dedup.minhash import MinHash
from staytrail.llm.mixing import select_mix, tempered_weights
from staytrail.llm.quality.rules import drop_low_quality, fit_quality_model
from staytrail.llm.queries import MIX_BLOCK_ROWS, SHARDS
from staytrail.llm.sharding import shuffle_into_shards
from staytrail.operators.lineage import new_scratch_path
from staytrail.session import build_session
from staytrail.sources.files import FileSystemClient


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and those that a model trained on the labels classifies as low quality.

    Each row is evaluated on its text alone. Unless the labels cover both classes, only the heuristic rules apply.
    """
    labelled = corpus.training_texts(
        docs, corpus.read(spark, sf_dir, "labels"), "quality"
    )
    return drop_low_quality(docs, fit_quality_model(labelled))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each cluster of near-duplicates, linked by 80% overlap of their five-word shingles.

    Keeps one row per duplicate id. Rows without an id or without words never match and are retained.
    """
    return drop_near_duplicates(docs, MinHash(percent=80, shingle_words=5))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop all rows of each document that contains a benchmark item. Rows without an id or without words are kept."""
    return drop_leaks(docs, corpus.read(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Select the largest mix that weights sources by the square root of their size, downsampling the dominant ones.

    Text is ignored. Null is treated as a regular source. Duplicate rows count once and are kept or dropped together.
    """
    return select_mix(
        docs,
        tempered_weights(docs.select("doc_id", "source").distinct()),
        MIX_BLOCK_ROWS,
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shuffle all rows, including nulls and duplicates, into equal shards. Adds or replaces ``shard`` and ``slot``."""
    return shuffle_into_shards(docs, SHARDS)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    target: str | None = None,
    resume: str | None = None,
) -> DataFrame:
    """Run all stages on ``documents`` and return the shards. ``target`` is a new folder (default: shared scratch).

    ``resume`` is the target of an interrupted run over the same tables. The pipeline resumes after that run's last
    completed stage and treats its folder as read-only.
    """
    target = target or new_scratch_path(spark, "corpus")
    completed = _last_completed_stage(spark, resume) if resume else 0
    docs = (
        spark.read.parquet(f"{resume}/{STAGES[completed - 1][0]}")
        if completed
        else corpus.read(spark, sf_dir, "documents")
    )
    for name, stage in STAGES[completed:]:
        stage(spark, docs, sf_dir).write.parquet(f"{target}/{name}")
        docs = spark.read.parquet(f"{target}/{name}")
    return docs


def _last_completed_stage(spark: SparkSession, target: str) -> int:
    """Return the 1-based number of the last stage under ``target`` with a ``_SUCCESS`` marker, or 0 if none has one."""
    fs = FileSystemClient(spark)
    if not fs.exists(target):
        raise FileNotFoundError(f"There is no run to resume in {target}.")
    completed = [
        number
        for number, (name, _) in enumerate(STAGES, 1)
        if fs.exists(f"{target}/{name}/_SUCCESS")
    ]
    return max(completed, default=0)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("source")
    parser.add_argument("target")
    parser.add_argument(
        "--resume",
        help="the target of an interrupted run, whose finished stages are not repeated",
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.source, arguments.target, arguments.resume)
