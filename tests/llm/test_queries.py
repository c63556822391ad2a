"""Tests for the built-in corpus queries and the pipeline, using the sample tables."""

import hashlib
import os
import zlib
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pandas as pd
import pytest
from pyspark.sql.functions import concat, lit

import corpus_pipeline
from staytrail.crosscheck import build_statement
from staytrail.llm import corpus, queries
from staytrail.operators.summaries import create_small_df
from tests.checks import assert_same_table, auc, collect_sorted_rows, to_pandas
from tests.llm import plain

PER_DOCUMENT_QUERIES = (
    queries.personal_data,
    queries.benchmark_leaks,
    queries.near_duplicate_groups,
    queries.quality_scores,
    queries.quality_decisions,
    queries.toxicity_scores,
    queries.shuffled_shards,
    queries.source_mix,
    queries.token_counts,
)


@pytest.fixture(scope="module")
def sample(sample_folder):
    """Return the sample documents joined with their labels, indexed by doc_id."""
    tables = [
        pd.read_parquet(f"{sample_folder}/{name}.parquet")
        for name in ("documents", "labels")
    ]
    return pd.merge(*tables, how="left").set_index("doc_id").sort_index()


@pytest.fixture(scope="module")
def result(spark, sample_folder, sample):
    """Return a function that gets a query's result, indexed by doc_id.

    The queries run concurrently because they spend most of their time waiting on a table this small.
    """

    def run_query(query):
        return to_pandas(query(spark, sample_folder))

    with ThreadPoolExecutor(5) as pool:
        futures = {
            query: pool.submit(run_query, query) for query in PER_DOCUMENT_QUERIES
        }

    def get_result(query):
        actual = futures[query].result().set_index("doc_id").sort_index()
        assert actual.index.equals(sample.index)
        return actual

    return get_result


def run_reference_sql(name, folder):
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        return connection.sql(build_statement(name)).to_arrow_table()


def contains_benchmark_item(texts, folder):
    items = pd.read_parquet(f"{folder}/benchmark.parquet").text
    return texts.map(lambda text: any(item in text for item in items))


def test_training_texts_exclude_held_out_docs_and_conflicting_labels(spark, documents):
    docs = documents(map(str, range(40)))
    labels = create_small_df(
        spark,
        [*[(doc_id, 1) for doc_id in range(30)] * 2, (0, 0), (35, None)],
        "doc_id long, toxic int",
    )
    expected = [
        (str(doc_id), 1)
        for doc_id in range(1, 30)
        if zlib.crc32(str(doc_id).encode()) % 4 != 2
    ]
    assert collect_sorted_rows(corpus.training_texts(docs, labels, "toxic")) == sorted(
        expected
    )


def test_toxicity_on_held_out_documents(result, sample):
    actual = result(queries.toxicity_scores)
    assert list(actual.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in actual.index
    ]
    assert (actual.predicted == (actual.score >= 0.3)).all()
    test_set = actual.join(sample).query("held_out and toxic >= 0")
    assert (test_set.predicted == test_set.toxic).mean() > 0.93 and auc(
        test_set.toxic, test_set.score
    ) > 0.8


def test_quality_on_held_out_documents(result, sample):
    test_set = (
        result(queries.quality_scores).join(sample).query("held_out and quality >= 0")
    )
    assert (test_set.predicted == (test_set.score >= 0.7)).all()
    assert (test_set.predicted == test_set.quality).mean() > 0.95 and auc(
        test_set.quality, test_set.score
    ) > 0.99


def test_quality_decisions(result, sample):
    actual = result(queries.quality_decisions)
    assert list(actual.iloc[:, :5].itertuples(index=False)) == list(
        sample.text.map(plain.text_counts)
    )
    evaluated = actual.join(sample).query("not base_failed and quality >= 0")
    assert (evaluated.kept == evaluated.quality).mean() > 0.98 and not actual.kept[
        actual.base_failed
    ].any()


def test_near_duplicate_groups(result, sample, sample_folder):
    actual = result(queries.near_duplicate_groups)
    assert {
        row[0]: row[1:] for row in actual.itertuples()
    } == plain.near_duplicate_groups(sample.text.to_dict(), 85)
    assert actual.equals(
        run_reference_sql("near_duplicate_groups", sample_folder)
        .to_pandas()
        .set_index("doc_id")
        .sort_index()
    )


def test_shuffled_shards(result, sample):
    actual = result(queries.shuffled_shards)
    encoded = sample.text.map(str.encode)
    assert (actual["size"] == encoded.map(len) + 1).all() and (
        actual.text_crc32 == encoded.map(zlib.crc32)
    ).all()
    assert sorted(actual.groupby("shard").slot.nunique()) == [62] * 8 + [63] * 8


def test_source_mix(result):
    mix = result(queries.source_mix).query("selected")
    expected = mix.groupby("source").target_weight.first() * len(mix)
    assert (
        len(mix) > 900
        and (
            abs(mix.groupby("source").size() - expected) < queries.MIX_BLOCK_ROWS
        ).all()
    )


def test_token_counts(result, sample):
    assert (
        result(queries.token_counts)
        .n_tokens.between(sample.text.str.count(" "), 2 * sample.n_chars)
        .all()
    )


def test_personal_data(result, sample):
    for row in result(queries.personal_data).itertuples():
        strict_spans = [
            ":".join(map(str, span))
            for span in plain.find_strict_spans(sample.text[row.Index])
        ]
        pii_types = [span.split(":")[0] for span in strict_spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(strict_spans).encode()).hexdigest()
        )
        assert row[1:5] == tuple(map(pii_types.count, ("email", "ip", "card", "phone")))
        assert row.spans.startswith(",".join(strict_spans))


def test_benchmark_leaks(result, sample, sample_folder):
    is_contaminated = contains_benchmark_item(sample.text, sample_folder)
    assert (
        is_contaminated.any()
        and (result(queries.benchmark_leaks).contaminated == is_contaminated).all()
    )


def test_archived_pages(spark, sample_folder):
    assert_same_table(
        queries.archived_pages(spark, sample_folder).toArrow(),
        run_reference_sql("archived_pages", sample_folder),
    )


def test_each_pipeline_stage_processes_full_output_of_previous_stage(
    spark, sample_folder, sample, tmp_path
):
    shards_df = corpus_pipeline.run(spark, sample_folder, str(tmp_path))
    outputs = [
        pd.read_parquet(tmp_path / name).set_index("doc_id").sort_index()
        for name, _ in corpus_pipeline.STAGES
    ]
    filtered, deduplicated, decontaminated, mixed, sharded = outputs
    documents = sample.drop(columns=["quality", "toxic"])
    assert all(output.equals(documents.loc[output.index]) for output in outputs[:-1])

    long_docs = sample[sample.text.str.split().str.len() >= 50]
    retention_rate = (
        long_docs.assign(kept=long_docs.index.isin(filtered.index))
        .groupby("quality")
        .kept.mean()
    )
    assert retention_rate[0] < 0.1 and retention_rate[1] > 0.99
    groups = plain.near_duplicate_groups(filtered.text.to_dict(), 80)
    assert list(deduplicated.index) == [
        doc_id for doc_id, (*_, is_retained) in groups.items() if is_retained
    ]
    assert decontaminated.index.equals(
        deduplicated.index[~contains_benchmark_item(deduplicated.text, sample_folder)]
    )
    assert set(mixed.index) < set(decontaminated.index) and len(mixed) > 0.8 * len(
        decontaminated
    )
    assert (
        sharded.index.equals(mixed.index)
        and shards_df.select("shard").distinct().count() == 16
    )


def test_interrupted_pipeline_resumes_after_last_completed_stage(
    spark, documents, tmp_path, monkeypatch
):
    started_stages, failing_stages = [], {"b"}

    def make_append_stage(suffix):
        def stage(_spark, docs, _folder):
            started_stages.append(suffix)
            suffixed_text = concat("text", lit(suffix))
            return docs.withColumn(
                "text",
                (
                    suffixed_text.cast("int")
                    if suffix in failing_stages
                    else suffixed_text
                ),
            )

        return suffix, stage

    monkeypatch.setattr(corpus_pipeline, "STAGES", list(map(make_append_stage, "abc")))
    documents(["-"]).write.parquet(str(tmp_path / "documents.parquet"))
    source_dir, first_run_dir, second_run_dir, third_run_dir = (
        str(tmp_path / name) for name in ("", "first", "second", "third")
    )
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        corpus_pipeline.run(spark, source_dir, first_run_dir)
    failing_stages.clear()
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, source_dir, second_run_dir, resume=first_run_dir)
    ) == [(0, "-abc")]
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, source_dir, third_run_dir, resume=second_run_dir)
    ) == [(0, "-abc")]
    assert started_stages == ["a", "b", "b", "c"]
    with pytest.raises(FileNotFoundError):
        corpus_pipeline.run(spark, source_dir, resume=third_run_dir)


@pytest.mark.parametrize("rows", [10, 0])
def test_stages_handle_edge_case_and_empty_input(spark, awkward, tmp_path, rows):
    docs = awkward.limit(rows)
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, folder).write.parquet(str(tmp_path / name))
        output_df = spark.read.parquet(str(tmp_path / name)).drop("shard", "slot")
        assert output_df.dtypes == awkward.dtypes
        assert set(collect_sorted_rows(output_df)) <= set(
            collect_sorted_rows(docs)
        ) and output_df.isEmpty() == (rows == 0)
