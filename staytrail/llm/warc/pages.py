"""Archive web pages with payload deduplication, and read them back."""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    length,
    lit,
    regexp_replace,
    sha2,
    try_element_at,
    when,
)

from staytrail.llm.warc.source import read_warc, write_warc
from staytrail.operators.joins import KeyedTable
from staytrail.operators.lineage import materialize

# Smaller payloads are not deduplicated, because a revisit record would save no space.
MIN_REVISIT_BYTES = 100

_PAGE_HEADER = "Page-ID"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADERS = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)


def archive_pages(
    pages_df: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html``, dated ``captured_at`` (default: now).

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest ID is written as a
    response record and the rest as revisit records that refer to it. The aggregation groups digests only, so it scales
    to any number of duplicates.

    A null ``html`` becomes an empty payload and a null ``url`` becomes ``about:blank``. Pages with a null ID are always
    written as responses. Duplicate rows produce duplicate records. Other columns are ignored. An empty DataFrame
    produces an empty directory.
    """
    payload = coalesce("html", lit("")).cast("binary")
    pages_df = pages_df.select(
        "page_id", "url", payload.alias("payload"), sha2(payload, 256).alias("digest")
    )
    canonical_ids_df = (
        pages_df.filter(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.max("page_id").alias("last_id"))
        .filter(col("first_id") < col("last_id"))
        .drop("last_id")
    )
    is_revisit = col("page_id") > col("first_id")
    captured_at_utc = (captured_at or datetime.now(timezone.utc)).astimezone(
        timezone.utc
    )
    records_df = (
        KeyedTable(materialize(canonical_ids_df), ["digest"])
        .attach(pages_df)
        .select(
            when(is_revisit, "revisit").otherwise("response").alias("record_type"),
            _record_id("page_id").alias("record_id"),
            lit(f"{captured_at_utc:%Y-%m-%dT%H:%M:%SZ}").alias("date"),
            coalesce("url", lit("about:blank")).alias("target_uri"),
            when(is_revisit, _record_id("first_id")).alias("refers_to"),
            concat(lit("sha256:"), "digest").alias("payload_digest"),
            lit("application/http; msgtype=response").alias("content_type"),
            create_map(
                lit(_PAGE_HEADER),
                col("page_id").cast("string"),
                lit("WARC-Profile"),
                when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE),
            ).alias("headers"),
            concat(lit(_HTTP_HEADERS), length("payload").cast("string")).alias(
                "http_headers"
            ),
            when(is_revisit, None).otherwise(col("payload")).alias("payload"),
        )
    )
    write_warc(records_df, path)


def list_pages(
    spark: SparkSession, path: str, partition_bytes: int = 32 * 2**20
) -> DataFrame:
    """List each page's ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to`` and ``url``.

    The size and SHA-256 digest are computed from the stored payload. A revisit inherits both from the response it
    references, and ``refers_to`` is that response's page ID. All three are null if the response is missing from the
    archive. Each payload is decompressed only once.
    """
    page_id = (
        try_element_at("headers", lit(_PAGE_HEADER.lower()))
        .try_cast("long")
        .alias("page_id")
    )
    url = col("target_uri").alias("url")

    def scan(record_type: str, include_payloads: bool) -> DataFrame:
        return read_warc(
            spark,
            path,
            col("record_type") == record_type,
            include_payloads,
            partition_bytes,
        )

    size = length("payload").cast("long").alias("payload_bytes")
    digest = sha2("payload", 256).alias("payload_digest")
    referenced_id = col("refers_to").alias("record_id")
    responses_df = materialize(
        scan("response", True).select(
            page_id, size, digest, "record_type", url, "record_id"
        )
    )
    revisits_df = materialize(
        scan("revisit", False).select(page_id, "record_type", url, referenced_id)
    )
    originals_df = (
        responses_df.join(
            revisits_df.select("record_id").distinct(), "record_id", "left_semi"
        )
        .select(
            "record_id",
            "payload_bytes",
            "payload_digest",
            col("page_id").alias("refers_to"),
        )
        .distinct()
    )
    resolved_df = KeyedTable(materialize(originals_df), ["record_id"]).attach(
        revisits_df
    )
    pages_df = responses_df.unionByName(resolved_df, allowMissingColumns=True)
    return pages_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def _record_id(page_id_column: str) -> Column:
    """Derive a UUID from the page ID and payload digest, so a revisit can reference its response without a lookup."""
    hex_digest = sha2(concat_ws(" ", col(page_id_column).cast("string"), "digest"), 256)
    return regexp_replace(
        hex_digest, "^(.{8})(.{4})(.{3})(.{3})(.{12}).*", "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )
