"""Sample weights that count each near-duplicate cluster once, so that repeated text cannot dominate training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, xxhash64

from staytrail.llm.batches import measure_texts, text_bytes
from staytrail.llm.dedup.minhash import MinHash
from staytrail.llm.groups import with_group_aggregates
from staytrail.operators.joins import KeyedTable
from staytrail.operators.lineage import materialize


def with_family_weights(
    df: DataFrame, label_col: str, minhash: MinHash = MinHash(85, miss=1e-3)
) -> DataFrame:
    """Return each row's ``text``, label, sample ``weight`` and whether the text is its family's ``representative``.

    A text's family (near-duplicate cluster) is the largest MinHash bucket it shares with texts of the same label.
    Weights within a family, including exact duplicates, sum to about 1, and a text with no duplicates has weight 1.
    Families are approximate and are not verified. Only hashes are shuffled, so families may be arbitrarily large. Null
    and empty texts are treated as duplicates of each other.
    """

    def compute_band_keys(text: bytes) -> tuple:
        return (minhash.band_keys(minhash.signature(minhash.shingles(text))),)

    texts = df.select(
        "text", label_col, xxhash64(text_bytes(), label_col).alias("variant")
    )
    bands = measure_texts(texts, compute_band_keys, "bands array<long>").select(
        "variant", label_col, explode("bands").alias("band")
    )
    entries = materialize(
        bands.groupBy("variant", xxhash64("band", label_col).alias("bucket")).count()
    )
    with_bucket_stats = with_group_aggregates(
        entries, "bucket", "variant", variants=(F.sum, lit(1)), first=(F.min, "variant")
    )
    duplicate_weights = (
        with_bucket_stats.groupBy("variant")
        .agg(
            (1 / (F.max("count") * F.max("variants"))).alias("weight"),
            F.min("first").alias("first"),
        )
        .filter(col("weight") < 1)
    )
    return (
        KeyedTable(materialize(duplicate_weights), ["variant"])
        .attach(texts)
        .select(
            "text",
            label_col,
            coalesce("weight", lit(1.0)).alias("weight"),
            (coalesce("first", "variant") == col("variant")).alias("representative"),
        )
    )
