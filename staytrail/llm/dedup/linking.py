"""Build verified near-duplicate links from LSH band keys without materializing all pairs in a bucket.

Each bucket uses its best-connected member as a pivot, and buckets with the same pivot form a neighbourhood. Documents
that share a bucket therefore share a neighbourhood, and a near-duplicate cluster is processed once, not once per band.

Each neighbourhood is split into blocks of bounded size, with the pivot replicated to every block. A task compares the
signatures within its block, verifies matches against the full shingle sets, and returns only a spanning forest. Nearly
all neighbourhoods fit in one block. In larger ones, members connected to the pivot (``settled``) need not be compared
with each other, so a large cluster takes linear time. Shingles unique to one member prune further pairs: a member with
many of them cannot match anything, and two members with half as many, such as pages generated from the same template,
cannot match each other. The remaining pairs are compared block against block. No candidate is dropped because its
bucket is too large.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    greatest,
    inline,
    least,
    lit,
    pmod,
    struct,
    transform,
    when,
    xxhash64,
)

from staytrail.llm.arrays import index_range
from staytrail.llm.batches import measure_texts
from staytrail.llm.dedup.minhash import MinHash
from staytrail.llm.groups import with_group_aggregates
from staytrail.operators.joins import KeyedTable
from staytrail.operators.lineage import materialize

# A member's kind is a bitmask of these flags. Members that share a flag do not need to be compared.
_SETTLED, _PERIPHERAL = 1, 2
_KINDS = 4


@dataclass(frozen=True)
class BlockSize:
    """Approximate size limits for one block. These do not affect the results."""

    documents: int = 512
    shingles: int = 2**20

    def load(self) -> Column:
        """Return the block capacity that a member uses, measured in shingles."""
        return greatest("n_shingles", lit(self.shingles // self.documents))

    def blocks(self, load: str) -> Column:
        return ceil(col(load) / self.shingles).cast("int")


def verified_links(
    sketches: DataFrame, texts: DataFrame, minhash: MinHash, size: BlockSize
) -> DataFrame:
    """Return (``doc_id``, ``root``) links that connect all similar documents sharing an LSH bucket.

    ``sketches`` must contain ``doc_id``, ``n_shingles`` and ``buckets``. Only documents that share a bucket are joined
    back to ``texts``, so the shingle sets of other documents are never stored or shuffled.
    """

    def extract_features(text: bytes) -> tuple:
        shingles = minhash.shingles(text)
        return shingles, minhash.signature(shingles)

    candidate_texts = KeyedTable(
        _assign_neighbourhoods(sketches, size), ["doc_id"]
    ).match(texts)
    features = measure_texts(
        candidate_texts, extract_features, "shingles array<long>, signature array<int>"
    )
    shingle_sets = materialize(features.filter(F.size("shingles") > 0).drop("text"))

    members = shingle_sets.select(
        "doc_id", "shingles", "signature", inline("neighbourhoods")
    )
    linked = materialize(_link_within_blocks(members, minhash))
    links = linked.select("doc_id", "root")
    multi_block = linked.filter((col("blocks") > 1) & (col("doc_id") != col("pivot")))
    if multi_block.filter(~col("settled")).isEmpty():
        return links
    shingle_sets = KeyedTable(multi_block.select("doc_id").distinct(), ["doc_id"]).keep(
        shingle_sets.drop("neighbourhoods")
    )
    multi_block = materialize(
        multi_block.join(shingle_sets, "doc_id").withColumn(
            "n_shingles", F.size("shingles")
        )
    )
    return links.union(
        _link_across_blocks(
            _filter_linkable_members(multi_block, minhash), minhash, size
        )
    )


def _assign_neighbourhoods(sketches: DataFrame, size: BlockSize) -> DataFrame:
    """Return the ``neighbourhoods`` of each ``doc_id`` (at most one per band) as a ``pivot`` and a ``blocks`` count."""
    entries = sketches.select(
        "doc_id", "n_shingles", explode("buckets").alias("bucket")
    )
    shared_buckets = (
        entries.groupBy("bucket")
        .agg(count("*").alias("members"))
        .filter(col("members") > 1)
    )
    entries = KeyedTable(materialize(shared_buckets), ["bucket"]).match(entries)
    entries = materialize(
        entries.withColumn("reach", F.sum("members").over(Window.partitionBy("doc_id")))
    )
    with_pivots = with_group_aggregates(
        entries, "bucket", "doc_id", best=(F.max, struct("reach", "doc_id"))
    )
    members = materialize(
        with_pivots.select(
            col("best.doc_id").alias("pivot"), "doc_id", "n_shingles"
        ).distinct()
    )
    with_loads = with_group_aggregates(
        members, "pivot", "doc_id", load=(F.sum, size.load())
    )
    neighbourhood = struct("pivot", size.blocks("load").alias("blocks"))
    return materialize(
        with_loads.groupBy("doc_id").agg(
            collect_list(neighbourhood).alias("neighbourhoods")
        )
    )


def _hash_to_block(n_blocks: Column) -> Column:
    return pmod(xxhash64("pivot", "doc_id"), n_blocks).cast("int")


def _link_within_blocks(members: DataFrame, minhash: MinHash) -> DataFrame:
    """Return each member's smallest connected id within its block, and whether it is connected to the pivot."""

    def link_block(block: pa.Table) -> pa.Table:
        doc_ids = block["doc_id"].to_numpy()
        roots = _merge_components(block, doc_ids, minhash)
        connected_to_pivot = np.isin(roots, roots[doc_ids == block["pivot"][0].as_py()])
        passthrough_cols = {name: block[name] for name in ("pivot", "blocks", "doc_id")}
        return pa.table(
            {**passthrough_cols, "root": roots, "settled": connected_to_pivot}
        )

    n_blocks = col("blocks")
    block_ids = when(col("doc_id") == col("pivot"), index_range(n_blocks)).otherwise(
        array(_hash_to_block(n_blocks))
    )
    by_block = members.withColumn("block", explode(block_ids)).groupBy("pivot", "block")
    return by_block.applyInArrow(
        link_block, "pivot long, blocks int, doc_id long, root long, settled boolean"
    )


def _filter_linkable_members(members: DataFrame, minhash: MinHash) -> DataFrame:
    """Keep members that share enough shingles with the rest of their neighbourhood combined to possibly match.

    This prunes large neighbourhoods of documents that share only boilerplate. A member is ``peripheral`` if it would
    not match a document that has all of its shared shingles and an equal number of unique ones. Unique shingles on
    either side of a pair add to the union but not the intersection, so two peripheral members can never match.
    """
    unique_counts = (
        members.select("pivot", "doc_id", explode("shingles").alias("shingle"))
        .groupBy("pivot", "shingle")
        .agg(count("*").alias("holders"), F.min("doc_id").alias("doc_id"))
        .filter(col("holders") == 1)
        .groupBy("pivot", "doc_id")
        .agg(count("*").alias("own"))
    )
    n_total = col("n_shingles").cast("long")
    n_unique = coalesce("own", lit(0))
    linkable = members.join(unique_counts, ["pivot", "doc_id"], "left").filter(
        minhash.similar(n_total - n_unique, n_total)
    )
    return materialize(
        linkable.withColumn(
            "peripheral", ~minhash.similar(n_total - n_unique, n_total + n_unique)
        ).drop("own")
    )


def _in_pairs_of_blocks(members: DataFrame, size: BlockSize) -> DataFrame:
    """Replicate each member to every block pair (``first``, ``second``) in which it could gain a new link.

    All members of a block have the same kind, which equals the block id modulo ``_KINDS``.
    """
    settled, kind = col("settled"), col("kind")
    flags = settled.cast("int") * _SETTLED + col("peripheral").cast("int") * _PERIPHERAL
    load_aggregates = {
        f"load_{k}": (F.sum, when(kind == k, size.load()).otherwise(0))
        for k in range(_KINDS)
    }
    with_loads = with_group_aggregates(
        members.withColumn("kind", flags), "pivot", "doc_id", **load_aggregates
    )
    block_counts = array(*map(size.blocks, load_aggregates))

    def get_partner_blocks(n_blocks: Column, other_kind: Column) -> Column:
        n_partners = when(kind.bitwiseAND(other_kind) == 0, n_blocks)
        return transform(
            index_range(n_partners), lambda index: index * _KINDS + other_kind
        )

    return with_loads.select(
        "pivot",
        "shingles",
        "signature",
        when(settled, col("pivot")).otherwise(col("root")).alias("root"),
        (_hash_to_block(block_counts[kind]) * _KINDS + kind).alias("block"),
        explode(flatten(transform(block_counts, get_partner_blocks))).alias("partner"),
    ).withColumns(
        {"first": least("block", "partner"), "second": greatest("block", "partner")}
    )


def _link_across_blocks(
    members: DataFrame, minhash: MinHash, size: BlockSize
) -> DataFrame:
    """Compare all candidate block pairs to find additional links for members not connected to their pivot."""

    def link_block_pair(pair: pa.Table) -> pa.Table:
        old_roots = pair["root"].to_numpy()
        block_ids = (
            None if pair["first"][0] == pair["second"][0] else pair["block"].to_numpy()
        )
        new_roots = _merge_components(pair, old_roots, minhash, block_ids)
        new_links = np.unique(
            np.stack([old_roots, new_roots])[:, old_roots != new_roots], axis=1
        )
        return pa.table({"doc_id": new_links[0], "root": new_links[1]})

    by_block_pair = _in_pairs_of_blocks(members, size).groupBy(
        "pivot", "first", "second"
    )
    return by_block_pair.applyInArrow(link_block_pair, "doc_id long, root long")


def _merge_components(
    members: pa.Table,
    roots: np.ndarray,
    minhash: MinHash,
    block_ids: np.ndarray | None = None,
) -> np.ndarray:
    """Return the roots after merging similar members. If ``block_ids`` is given, compare only cross-block pairs."""
    roots = roots.copy()
    block_ids = np.arange(len(roots)) if block_ids is None else block_ids
    signatures = (
        members["signature"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(roots), -1)
    )
    shingles = members["shingles"].combine_chunks()
    sizes = shingles.value_lengths().to_numpy().astype(np.int64)
    vocabulary, codes = np.unique(shingles.flatten().to_numpy(), return_inverse=True)
    shingle_sets = np.split(codes, np.cumsum(sizes)[:-1])
    last_seen_in = np.full(len(vocabulary), -1, np.int32)

    for i in range(1, len(roots)):
        candidates = np.flatnonzero(
            (roots[:i] != roots[i]) & (block_ids[:i] != block_ids[i])
        )
        candidates = candidates[
            (signatures[candidates] == signatures[i]).sum(axis=1)
            >= minhash.least_agreement
        ]
        if not len(candidates):
            continue
        last_seen_in[shingle_sets[i]] = i
        is_shared = (
            last_seen_in[np.concatenate([shingle_sets[j] for j in candidates])] == i
        )
        n_shared = np.add.reduceat(
            is_shared, np.cumsum(sizes[candidates]) - sizes[candidates], dtype=np.int64
        )
        matched_roots = roots[
            np.append(
                candidates[
                    minhash.similar(n_shared, sizes[candidates] + sizes[i] - n_shared)
                ],
                i,
            )
        ]
        roots[np.isin(roots, matched_roots)] = matched_roots.min()
    return roots
