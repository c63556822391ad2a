"""Tests that results are unchanged when tasks fail partway and are retried, as on executor loss."""

import pytest

from staytrail.llm.dedup.duplicates import drop_near_duplicates
from staytrail.llm.dedup.minhash import MinHash
from staytrail.llm.sharding import shuffle_into_shards
from staytrail.llm.warc.pages import archive_pages
from staytrail.llm.warc.source import read_warc
from tests.checks import collect_sorted_rows
from tests.llm.plain import replace_random_words, generate_text
from tests.test_retries import inject_task_failure_once


@pytest.fixture
def docs(documents):
    return documents(
        [
            replace_random_words(generate_text(200, seed % 10), 1, seed)
            for seed in range(40)
        ]
    )


def test_shuffle_is_deterministic_under_task_retry(docs):
    retried_df = inject_task_failure_once(
        shuffle_into_shards(inject_task_failure_once(docs), 3, bucket_bytes=20_000)
    )
    assert collect_sorted_rows(retried_df) == collect_sorted_rows(
        shuffle_into_shards(docs, 3, bucket_bytes=20_000)
    )


def test_deduplication_is_deterministic_under_task_retry(docs):
    assert collect_sorted_rows(
        inject_task_failure_once(
            drop_near_duplicates(inject_task_failure_once(docs), MinHash())
        )
    ) == collect_sorted_rows(docs.filter("doc_id < 10"))


def test_archives_each_page_exactly_once_under_task_retry(spark, docs, tmp_path):
    archive_pages(
        inject_task_failure_once(
            docs.selectExpr("doc_id AS page_id", "text AS url", "text AS html")
        ),
        str(tmp_path),
    )
    assert collect_sorted_rows(
        read_warc(spark, str(tmp_path)).selectExpr("string(payload)")
    ) == collect_sorted_rows(docs, "text")
