"""Cluster near-duplicate documents and deduplicate a corpus to one document per cluster."""

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, max_by, struct

from staytrail.llm.batches import measure_texts
from staytrail.llm.dedup.components import connected_components
from staytrail.llm.dedup.linking import BlockSize, verified_links
from staytrail.llm.dedup.minhash import MinHash
from staytrail.llm.groups import with_group_aggregates
from staytrail.operators.joins import KeyedTable
from staytrail.operators.lineage import materialize


def group_near_duplicates(
    docs: DataFrame, minhash: MinHash, block_size: BlockSize = BlockSize()
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    ``component_id`` is the smallest id in the document's connected component, and ``kept`` flags the document with that
    id. Every link is verified against the full shingle sets. Documents with identical sets are linked by digest, and
    only one of them enters the candidate search. Texts are read twice and are never truncated.

    Texts that are null or contain no words have no shingles and no links. Rows with a null id are never linked and are
    always kept. Rows with the same id are deduplicated to the one whose text sorts last. Other columns are ignored.
    The result is empty if the input is empty.
    """
    return _assign_components(
        _deduplicate_by_id(docs.select("doc_id", "text")), minhash, block_size
    )


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHash, block_size: BlockSize = BlockSize()
) -> DataFrame:
    """Return one row per document that ``group_near_duplicates`` flags as ``kept``, preserving all columns."""
    docs = _deduplicate_by_id(docs)
    duplicate_ids = (
        _assign_components(docs, minhash, block_size)
        .filter(~col("kept"))
        .select("doc_id")
    )
    return KeyedTable(materialize(duplicate_ids), ["doc_id"]).remove(docs)


def _assign_components(
    docs: DataFrame, minhash: MinHash, block_size: BlockSize
) -> DataFrame:
    def compute_sketch(text: bytes) -> tuple:
        shingles = minhash.shingles(text)
        return (
            len(shingles),
            xxhash.xxh3_128_digest(shingles.tobytes()),
            minhash.band_keys(minhash.signature(shingles)),
        )

    texts = docs.select(col("doc_id").cast("long"), "text")
    sketches = measure_texts(
        texts, compute_sketch, "n_shingles long, digest binary, buckets array<long>"
    )
    sketches = materialize(sketches.drop("text"))
    valid_sketches = sketches.filter(
        col("doc_id").isNotNull() & (col("n_shingles") > 0)
    )

    digest_roots = with_group_aggregates(
        valid_sketches.select("doc_id", "digest"),
        "digest",
        "doc_id",
        root=(F.min, "doc_id"),
    )
    exact_duplicates = materialize(
        digest_roots.filter(col("doc_id") != col("root")).select("doc_id", "root")
    )
    unique_sketches = KeyedTable(exact_duplicates.select("doc_id"), ["doc_id"]).remove(
        valid_sketches
    )

    links = exact_duplicates.union(
        verified_links(unique_sketches, texts, minhash, block_size)
    )
    roots = connected_components(links).toDF("doc_id", "root")
    return sketches.join(roots, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        coalesce("root", "doc_id").alias("component_id"),
        isnull("root").alias("kept"),
    )


def _deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep one row per non-null id. Count ids first so only rows with duplicate ids (usually none) are shuffled."""
    id_counts = docs.filter(col("doc_id").isNotNull()).groupBy("doc_id").count()
    duplicate_ids = KeyedTable(
        materialize(id_counts.filter(col("count") > 1).select("doc_id")), ["doc_id"]
    )
    if duplicate_ids.is_empty:
        return docs
    deduplicated = (
        duplicate_ids.keep(docs)
        .groupBy("doc_id")
        .agg(max_by(struct("*"), struct("text")).alias("row"))
    )
    return duplicate_ids.remove(docs).union(deduplicated.select("row.*"))
