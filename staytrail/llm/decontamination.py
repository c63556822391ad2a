"""Benchmark decontamination: detect benchmark items in documents using only built-in DataFrame functions.

1. Compute a 64-bit word-level SimHash (Charikar 2002) for each document window whose word count equals that of an item.
2. Split the fingerprints into blocks. Two fingerprints within Hamming distance ``radius`` differ by at most
   ``radius // blocks`` bits in at least one block, so an equi-join on the item blocks and their bit-flipped variants
   finds every such pair (multi-index hashing, Norouzi et al. 2012).
3. Verify each candidate by computing the exact weighted shingle similarity between the window and the item.

Fingerprinting is far more expensive than reading, so a prefilter skips windows whose total weight of benchmark shingles
is too low to pass step 3. The prefilter never changes the result.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_prepend,
    bit_count,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    element_at,
    explode,
    flatten,
    floor,
    getbit,
    greatest,
    inline,
    least,
    length,
    lit,
    lower,
    map_from_entries,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    transform,
    try_element_at,
    xxhash64,
    zip_with,
)

from staytrail.functions.literals import constant
from staytrail.llm.arrays import index_range, let, prefix_scan, total
from staytrail.operators.joins import KeyedTable
from staytrail.operators.lineage import materialize, with_columns_once
from staytrail.operators.sieve import BloomFilter

_BITS = 64
_BLOCKS = 4
_BLOCK_BITS = _BITS // _BLOCKS

# Approximate number of window start positions per chunk. Chunking spreads a long document across tasks.
_CHUNK_WORDS = 256

_MATCHES_SCHEMA = (
    "doc_id long, item_id long, similarity double, distance int, word_offset int"
)


@dataclass(frozen=True)
class MatchConfig:
    """Criteria for matching a document window to a benchmark item.

    Words are lowercased runs of letters and digits, so matching ignores case, punctuation and whitespace. Words and
    shingles are weighted by character length, which downweights short, common words. Similarity is the weight of the
    intersection of the two shingle sets divided by the larger of the two set weights. The fingerprints must also be
    within Hamming distance ``radius``. The distance is 0 for an exact copy, about 6 with every 25th word replaced,
    about 11 with the last seventh of the words replaced, and about 32 for unrelated texts.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    radius: int = 15


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per ``doc_id`` and ``item_id`` pair where a window of the document matches the item.

    ``similarity``, the Hamming ``distance`` and ``word_offset`` describe the most similar window, with ties broken by
    the lowest offset. A window starts at every word of the full text and is truncated at the end of the text.

    Texts and items that are null or shorter than one shingle never match, nor do documents with a null id. In both
    inputs, rows with the same id are searched separately and their results are aggregated. Other columns are ignored.
    The result is empty if either input is empty.
    """
    items = _prepare_benchmark_items(benchmark, config)
    # Collects one row per distinct item length. A benchmark of n words has fewer than sqrt(2n) distinct lengths.
    min_weights = dict(items.groupBy("size").agg(F.min("weight")).collect())
    if not min_weights:
        return docs.sparkSession.range(0).select(
            inline(constant([], f"array<struct<{_MATCHES_SCHEMA}>>"))
        )
    thresholds = {
        size: int(config.similarity * weight)
        for size, weight in sorted(min_weights.items())
    }

    chunks = _find_candidate_chunks(
        docs.select("doc_id", "text"), items, thresholds, config
    )
    candidates = _join_within_hamming_radius(
        _fingerprint_windows(chunks, thresholds, config), items, config.radius
    )
    best_match = F.max(
        struct(
            "similarity",
            (-col("word_offset")).alias("earliness"),
            "distance",
            "word_offset",
        )
    )
    return (
        _verify_candidates(candidates, chunks, items, config)
        .groupBy("doc_id", "item_id")
        .agg(best_match.alias("best"))
        .select(
            "doc_id", "item_id", "best.similarity", "best.distance", "best.word_offset"
        )
    )


def mark_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add ``contaminated``, ``n_items`` and the maximum ``similarity`` (0 if no match) based on ``find_leaks``."""
    leaks_by_doc = find_leaks(docs, benchmark, config).groupBy("doc_id")
    leak_stats = materialize(
        leaks_by_doc.agg(
            count("*").alias("n_items"), F.max("similarity").alias("similarity")
        )
    )
    marked = KeyedTable(leak_stats, ["doc_id"]).attach(
        docs.drop("n_items", "similarity")
    )
    return marked.withColumns(
        {
            "contaminated": col("n_items").isNotNull(),
            "n_items": coalesce("n_items", lit(0)),
            "similarity": coalesce("similarity", lit(0.0)),
        }
    )


def drop_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the documents that ``find_leaks`` reports as contaminated, preserving all columns."""
    contaminated_ids = find_leaks(docs, benchmark, config).select("doc_id").distinct()
    return KeyedTable(materialize(contaminated_ids), ["doc_id"]).remove(docs)


def _tokenize() -> Column:
    return regexp_extract_all(lower("text"), lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def _shingles(words: Column, width: int) -> Column:
    starts = index_range(F.size(words) - width + 1)
    return array_distinct(
        transform(
            starts, lambda start: array_join(F.slice(words, start + 1, width), " ")
        )
    )


def _total_shingle_weight(shingles: Column) -> Column:
    return total(transform(shingles, lambda shingle: length(shingle)))


def _zero_simhash_votes() -> Column:
    return constant([0] * _BITS, "array<bigint>")


def _add_simhash_votes(votes: Column, word: Column) -> Column:
    """Add the word's weight to each SimHash counter whose bit is set in the word's hash; subtract it from the rest."""

    def update_votes(word_hash: Column, weight: Column) -> Column:
        return transform(
            votes, lambda acc, bit: acc + weight * (2 * getbit(word_hash, bit) - 1)
        )

    return let(
        xxhash64(word),
        lambda word_hash: let(
            length(word), lambda weight: update_votes(word_hash, weight)
        ),
    )


def _simhash_fingerprint(votes: Column, start_votes: Column) -> Column:
    """Build the SimHash of the span between two prefix sums, setting each bit whose net vote is positive."""
    bits = zip_with(
        votes,
        start_votes,
        lambda end_sum, start_sum: (end_sum > start_sum).cast("long"),
    )
    return aggregate(
        bits, lit(0).cast("long"), lambda acc, bit: shiftleft(acc, 1).bitwiseOR(bit)
    )


def _explode_fingerprint_blocks(fingerprint_col: str) -> Column:
    shifted = [
        shiftrightunsigned(fingerprint_col, block * _BLOCK_BITS)
        for block in range(_BLOCKS)
    ]
    return posexplode(
        array(*[bits.bitwiseAND(2**_BLOCK_BITS - 1) for bits in shifted])
    ).alias("block", "bits")


def _prepare_benchmark_items(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Fingerprint the items with at least one shingle. ``item`` is a surrogate key, since ``item_id`` may repeat."""
    words = col("words")
    items = (
        benchmark.select("item_id", _tokenize().alias("words"))
        .distinct()
        .filter(F.size(words) >= config.shingle_words)
    )
    return materialize(
        with_columns_once(
            items, shingles=_shingles(words, config.shingle_words)
        ).select(
            "*",
            monotonically_increasing_id().alias("item"),
            F.size(words).alias("size"),
            _total_shingle_weight(col("shingles")).alias("weight"),
            _simhash_fingerprint(
                aggregate(words, _zero_simhash_votes(), _add_simhash_votes),
                _zero_simhash_votes(),
            ).alias("item_fingerprint"),
        )
    )


def _explode_shingles(df: DataFrame, width: int, *keep_cols: str) -> DataFrame:
    """Explode ``words`` into one row per shingle, with offset ``at``, hash ``shingle`` and ``weight``. Uses codegen."""
    tokens = [col("words")[col("at") + offset] for offset in range(width)]
    starts = df.select(
        *keep_cols,
        "words",
        explode(index_range(F.size("words") - width + 1)).alias("at"),
    )
    weight = length(concat_ws(" ", *tokens)).cast("long")
    return starts.select(
        *keep_cols, "at", xxhash64(*tokens).alias("shingle"), weight.alias("weight")
    )


def _find_candidate_chunks(
    texts: DataFrame, items: DataFrame, thresholds: dict[int, int], config: MatchConfig
) -> DataFrame:
    """Return the text chunks in which a window may contain enough benchmark shingle weight to match.

    Each chunk has its ``words``, beginning at document offset ``first``, the number of window ``starts``, and
    ``known``, a map from benchmark shingle position to weight. Only candidate shingles and chunks are shuffled.
    """
    max_item_size = max(thresholds)
    width = config.shingle_words
    chunk_size = max(_CHUNK_WORDS, max_item_size)
    lookback = max_item_size - width
    texts = texts.withColumn("version", xxhash64("text"))
    tokenized = texts.select(
        "doc_id", "version", explode(array(_tokenize())).alias("words")
    )
    hits = BloomFilter(_explode_shingles(items, width), ["shingle"]).passing(
        _explode_shingles(tokenized, width, "doc_id", "version")
    )

    # Assign each shingle to every chunk in which a window containing it can start.
    pos, chunk_index = col("at"), col("part")
    chunk_indices = sequence(
        floor(greatest(pos - lookback, lit(0)) / chunk_size), floor(pos / chunk_size)
    )
    chunk_struct = struct(
        greatest(F.min(pos) - lookback, chunk_index * chunk_size)
        .cast("int")
        .alias("first"),
        least(F.max(pos), (chunk_index + 1) * chunk_size - 1).cast("int").alias("last"),
        map_from_entries(collect_set(struct("at", "weight"))).alias("known"),
    )
    candidate_docs = (
        hits.withColumn("part", explode(chunk_indices))
        .groupBy("doc_id", "version", "part")
        .agg(chunk_struct.alias("stretch"), F.sum("weight").alias("weight"))
        .filter(col("weight") >= min(thresholds.values()))
        .groupBy("doc_id", "version")
        .agg(collect_list("stretch").alias("stretches"))
    )

    def slice_chunks(words: Column) -> Column:
        def with_words(chunk: Column) -> Column:
            n_starts = chunk["last"] - chunk["first"] + 1
            chunk_words = F.slice(words, chunk["first"] + 1, n_starts + max_item_size)
            return chunk.withField("starts", n_starts).withField("words", chunk_words)

        return transform("stretches", with_words)

    candidate_texts = KeyedTable(
        materialize(candidate_docs), ["doc_id", "version"]
    ).match(texts)
    n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = candidate_texts.select(
        "doc_id", inline(let(_tokenize(), slice_chunks))
    ).repartition(n_partitions, "doc_id", "first")
    return materialize(chunks.withColumn("stretch", monotonically_increasing_id()))


def _fingerprint_windows(
    chunks: DataFrame, thresholds: dict[int, int], config: MatchConfig
) -> DataFrame:
    """Return each window's ``stretch``, ``start``, ``size`` and ``fingerprint``, in O(1) per window via prefix sums."""
    cumulative_votes = aggregate(
        "words",
        array(_zero_simhash_votes()),
        lambda acc, word: concat(
            acc, array(_add_simhash_votes(element_at(acc, -1), word))
        ),
    )
    weights = transform(
        "words",
        lambda _, pos: coalesce(try_element_at("known", col("first") + pos), lit(0)),
    )
    cumulative_weights = array_prepend(
        prefix_scan(weights, lambda left, right: left + right), lit(0).cast("long")
    )

    def build_windows(size_spec: Column) -> Column:
        """Build the windows of one size in a single expression to avoid copying the prefix sums to every window row."""

        def get_end(start: Column) -> Column:
            return least(start + size_spec["size"], F.size("votes") - 1)

        def meets_threshold(start: Column) -> Column:
            shingle_end = greatest(start, get_end(start) - config.shingle_words + 1)
            return (
                col("known_before")[shingle_end] - col("known_before")[start]
                >= size_spec["needed"]
            )

        def fingerprint_window(start: Column) -> Column:
            fingerprint = _simhash_fingerprint(
                col("votes")[get_end(start)], col("votes")[start]
            )
            return struct(
                start.alias("start"),
                size_spec["size"].alias("size"),
                fingerprint.alias("fingerprint"),
            )

        return transform(
            F.filter(index_range(col("starts")), meets_threshold), fingerprint_window
        )

    size_specs = constant(
        [{"size": size, "needed": weight} for size, weight in thresholds.items()],
        "array<struct<size:int,needed:bigint>>",
    )
    eligible_specs = F.filter(
        size_specs,
        lambda size_spec: size_spec["needed"] <= element_at("known_before", -1),
    )
    with_prefix_sums = with_columns_once(
        chunks, votes=cumulative_votes, known_before=cumulative_weights
    )
    return with_prefix_sums.select(
        "stretch", inline(flatten(transform(eligible_specs, build_windows)))
    )


def _join_within_hamming_radius(
    windows: DataFrame, items: DataFrame, radius: int
) -> DataFrame:
    """Join windows to items of the same size whose fingerprints are within Hamming distance ``radius``."""
    flip_masks = [
        sum(1 << bit for bit in bits)
        for n_flips in range(radius // _BLOCKS + 1)
        for bits in combinations(range(_BLOCK_BITS), n_flips)
    ]
    join_keys = ["size", "block", "bits"]
    index = (
        items.select(
            "item",
            "size",
            "item_fingerprint",
            _explode_fingerprint_blocks("item_fingerprint"),
        )
        .withColumn("flip", explode(constant(flip_masks, "array<bigint>")))
        .select(
            "item",
            "item_fingerprint",
            "size",
            "block",
            col("bits").bitwiseXOR(col("flip")).alias("bits"),
        )
    )
    probes = materialize(windows).select(
        "*", _explode_fingerprint_blocks("fingerprint")
    )
    # Each item expands to thousands of keys, so shuffle only those a window may probe and never broadcast the index.
    pruned_index = BloomFilter(probes, join_keys).passing(index)
    entries = pruned_index.groupBy(*join_keys).agg(
        collect_list(struct("item", "item_fingerprint")).alias("entries")
    )
    joined = (
        KeyedTable(materialize(entries), join_keys, broadcast_bytes=0)
        .match(probes)
        .select("*", inline("entries"))
    )
    distance = bit_count(col("fingerprint").bitwiseXOR(col("item_fingerprint"))).alias(
        "distance"
    )
    return (
        joined.select("stretch", "start", "item", distance)
        .filter(col("distance") <= radius)
        .distinct()
    )


def _verify_candidates(
    candidates: DataFrame, chunks: DataFrame, items: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return the candidates that meet the similarity threshold, comparing the exact shingle strings."""
    with_chunks = candidates.join(
        chunks.select("stretch", "doc_id", "first", "words"), "stretch"
    )
    pairs = KeyedTable(
        items.select("item", "item_id", "size", "shingles", "weight"), ["item"]
    ).attach(with_chunks)

    def compute_similarity(shingles: Column) -> Column:
        return _total_shingle_weight(array_intersect(shingles, "shingles")) / greatest(
            _total_shingle_weight(shingles), "weight"
        )

    window_words = F.slice("words", col("start") + 1, col("size"))
    similarity = let(
        let(window_words, lambda words: _shingles(words, config.shingle_words)),
        compute_similarity,
    )
    scored = with_columns_once(
        pairs, similarity=similarity, word_offset=col("first") + col("start")
    )
    return scored.filter(col("similarity") >= config.similarity)
