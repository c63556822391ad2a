"""Detect and redact PII spans in text. Each row is processed independently, in the JVM."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_prepend,
    coalesce,
    col,
    concat,
    element_at,
    get,
    greatest,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    substr,
    substring,
    transform,
    upper,
    when,
)

from staytrail.llm.arrays import let, prefix_scan
from staytrail.llm.pii.candidates import (
    STRICT_GENERATORS,
    AMBIGUOUS_GENERATORS,
    find_candidates,
)
from staytrail.llm.pii.model import SpanModel
from staytrail.operators.lineage import with_columns_once

# Spark scans a string from the start to find an offset, so texts are rebuilt from chunks of this many characters.
_CHUNK_CHARS = 256


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Add ``spans``, an array of ``kind``, ``start``, ``end`` and ``certain``, sorted by start and then longest first.

    Strict-format matches are always included and flagged ``certain``. Ambiguous-format matches are included if the
    model selects them and they are not contained in another span. For identical ranges, the alphabetically first kind
    is kept. Offsets are zero-based, in code points, and end-exclusive.

    No shuffle is required. Null or empty text has no spans, long texts are searched without truncation, and duplicate
    rows get the same spans.
    """
    text = coalesce("text", lit(""))
    predicted_spans = F.filter(
        find_candidates(text, AMBIGUOUS_GENERATORS), model.selects
    )
    sorted_spans = sort_array(
        concat(
            _to_sortable_spans(find_candidates(text, STRICT_GENERATORS), False),
            _to_sortable_spans(predicted_spans, True),
        )
    )

    def drop_nested_ambiguous(spans: Column, max_ends: Column) -> Column:
        return F.filter(
            spans, lambda span, i: ~span["doubtful"] | (span["end"] > max_ends[i])
        )

    def to_output_span(span: Column) -> Column:
        fields = [span[name].alias(name) for name in ("kind", "start", "end")]
        return struct(*fields, (~span["doubtful"]).alias("certain"))

    filtered_spans = let(
        sorted_spans,
        lambda spans: let(
            _running_max_end(spans),
            lambda max_ends: drop_nested_ambiguous(spans, max_ends),
        ),
    )
    return with_columns_once(
        docs.drop("spans"), spans=transform(filtered_spans, to_output_span)
    )


def redact(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Add ``spans`` from ``find_personal_data`` and ``redacted``, the text with each span replaced by a tag.

    Tags look like ``<EMAIL>``. Every character of every span is removed, even when spans overlap. Null text stays null.
    The cost per span is independent of the text length.
    """

    def replace_spans(chunks: Column, max_ends: Column) -> Column:
        def replace_span(span: Column, i: Column) -> Column:
            gap = _substring_from_chunks(chunks, max_ends[i], span["start"])
            return when(
                span["end"] > max_ends[i],
                concat(gap, lit("<"), upper(span["kind"]), lit(">")),
            )

        trailing_text = substr("text", element_at(max_ends, -1) + 1)
        return concat(array_join(transform("spans", replace_span), ""), trailing_text)

    text_chunks = regexp_extract_all("text", lit(f"(?s).{{1,{_CHUNK_CHARS}}}+"), 0)
    tagged_text = let(
        text_chunks,
        lambda chunks: let(
            _running_max_end(col("spans")),
            lambda max_ends: replace_spans(chunks, max_ends),
        ),
    )
    redacted = when(size("spans") > 0, tagged_text).otherwise(col("text"))
    return find_personal_data(docs, model).withColumn("redacted", redacted)


def _substring_from_chunks(chunks: Column, start: Column, end: Column) -> Column:
    """Return the substring ``[start, end)`` from the chunks that cover it, or an empty string if ``end <= start``."""
    chunk_indices = sequence(
        (start / _CHUNK_CHARS).cast("int"),
        (greatest(start, end) / _CHUNK_CHARS).cast("int"),
    )
    joined = array_join(transform(chunk_indices, lambda i: get(chunks, i)), "")
    return substring(joined, start % _CHUNK_CHARS + 1, end - start)


def _to_sortable_spans(candidates: Column, is_ambiguous: bool) -> Column:
    return transform(
        candidates,
        lambda span: struct(
            span["start"].alias("start"),
            (-span["end"]).alias("shortness"),
            lit(is_ambiguous).alias("doubtful"),
            span["kind"].alias("kind"),
            span["end"].alias("end"),
        ),
    )


def _running_max_end(spans: Column) -> Column:
    """Return the maximum end offset of the spans preceding each span, followed by the overall maximum."""
    return array_prepend(
        prefix_scan(transform(spans, lambda span: span["end"]), greatest), 0
    )
