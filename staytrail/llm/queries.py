"""Predefined corpus queries. Each applies one operator with production settings to a full table in a corpus folder."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from staytrail.llm import corpus
from staytrail.llm.batches import text_bytes
from staytrail.llm.decontamination import mark_leaks
from staytrail.llm.dedup.duplicates import group_near_duplicates
from staytrail.llm.dedup.minhash import MinHash
from staytrail.llm.mixing import mix_sources, tempered_weights
from staytrail.llm.pii.candidates import STRICT_GENERATORS, KINDS
from staytrail.llm.pii.examples import generate_synthetic_examples
from staytrail.llm.pii.model import fit_span_model
from staytrail.llm.pii.redaction import find_personal_data
from staytrail.llm.quality.rules import fit_quality_model, evaluate_quality
from staytrail.llm.quality.unlabelled import fit_classifier, score_quality
from staytrail.llm.sharding import write_shards
from staytrail.llm.tokens import Vocabulary, count_tokens
from staytrail.llm.toxicity.lexicon import learn_insults
from staytrail.llm.toxicity.scoring import score_toxicity
from staytrail.llm.warc.pages import archive_pages, list_pages
from staytrail.operators.lineage import new_scratch_path

SHARDS = 16
MIX_BLOCK_ROWS = 4
TOKENIZER_FILE = "piece_bpe_32k.model"


def toxicity_scores(
    spark: SparkSession, folder: str, threshold: float = 0.3
) -> DataFrame:
    """Score each document's toxicity with the clause grammar and an insult lexicon learned from the training split."""
    docs = _read_texts(spark, folder)
    insults = learn_insults(
        corpus.training_texts(docs, corpus.read(spark, folder, "labels"), "toxic")
    )
    return score_toxicity(docs, insults).select(*_prediction(threshold), "n_clauses")


def quality_decisions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, calibrated quality probability and filter decision."""
    docs = _read_texts(spark, folder)
    model = fit_quality_model(
        corpus.training_texts(docs, corpus.read(spark, folder, "labels"), "quality")
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return evaluate_quality(docs, model).select(
        "doc_id", *count_cols, "base_failed", "kept", "probability"
    )


def shuffled_shards(
    spark: SparkSession, folder: str, shards: int = SHARDS, target: str | None = None
) -> DataFrame:
    """Write all documents in random order to shards of equal row counts, and return their positions as read back."""
    sharded_df = write_shards(
        corpus.read(spark, folder, "documents"),
        target or new_scratch_path(spark, "shards"),
        shards,
    )
    return sharded_df.select(
        "doc_id",
        (length(text_bytes()).cast("long") + 1).alias("size"),
        crc32(text_bytes()).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def source_mix(
    spark: SparkSession, folder: str, block_rows: int = MIX_BLOCK_ROWS
) -> DataFrame:
    """Mix sources weighted by the square root of their size, and return each document's position and inclusion flag."""
    docs = corpus.read(spark, folder, "documents").select("doc_id", "source")
    return mix_sources(docs, tempered_weights(docs), block_rows)


def archived_pages(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, storing duplicate payloads as revisit records, and list the archived pages."""
    target = target or new_scratch_path(spark, "archive")
    archive_pages(corpus.read(spark, folder, "pages"), target)
    return list_pages(spark, target)


def token_counts(
    spark: SparkSession, folder: str, tokenizer: str | None = None
) -> DataFrame:
    """Count each document's unigram tokens using a SentencePiece model file, by default from ``TOKENIZER_DIR``."""
    vocabulary = Vocabulary.from_sentencepiece(
        tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    return count_tokens(_read_texts(spark, folder), vocabulary).select(
        "doc_id", "n_tokens"
    )


def near_duplicate_groups(
    spark: SparkSession, folder: str, percent: int = 85
) -> DataFrame:
    """Group near-duplicate documents by five-word shingles, and flag the document to retain in each group."""
    return group_near_duplicates(_read_texts(spark, folder), MinHash(percent))


def quality_scores(
    spark: SparkSession, folder: str, threshold: float = 0.7
) -> DataFrame:
    """Score each document's quality with a positive-unlabelled classifier. Negative labels are not used."""
    docs = _read_texts(spark, folder)
    positive_labels = corpus.read(spark, folder, "labels").filter(col("quality") == 1)
    classifier = fit_classifier(
        corpus.training_texts(docs, positive_labels, "quality"),
        docs.filter(~corpus.held_out()),
    )
    return score_quality(docs, classifier).select(
        *_prediction(threshold), lit(classifier.prior).alias("class_prior")
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the spans in strict formats."""
    pii_df = find_personal_data(
        _read_texts(spark, folder), fit_span_model(generate_synthetic_examples(spark))
    )
    strict_spans = F.filter("spans", lambda span: span["certain"])

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return pii_df.select(
        "doc_id",
        *[count_spans(generator.kind) for generator in STRICT_GENERATORS],
        sha2(_format_spans(strict_spans), 256).alias("base_sha256"),
        _format_spans(col("spans")).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag, number of matched benchmark items and similarity to the closest."""
    flagged_df = mark_leaks(
        _read_texts(spark, folder), corpus.read(spark, folder, "benchmark")
    )
    return flagged_df.select("doc_id", "contaminated", "n_items", "similarity")


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return corpus.read(spark, folder, "documents").select("doc_id", "text")


def _prediction(threshold: float) -> list[Column | str]:
    predicted = (col("score") >= threshold).cast("int")
    return [
        "doc_id",
        corpus.held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    ]


def _format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries, sorted by kind (in generator order), then start."""

    def to_sortable_struct(span: Column) -> Column:
        formatted = concat_ws(
            ":", span["kind"], span["start"].cast("string"), span["end"].cast("string")
        )
        return struct(
            array_position(lit(list(KINDS)), span["kind"]),
            span["start"],
            formatted.alias("written"),
        )

    return array_join(sort_array(transform(spans, to_sortable_struct))["written"], ",")
