"""Tests that results are unchanged when tasks fail partway through and are retried, as on executor loss."""

import pytest
from pyspark import TaskContext
from staytrail.tables.events import enrich, in_time_order
from staytrail.tables.users import user_table
from tests.builders import make_edge_case_events, make_events_df
from tests.checks import collect_sorted_rows


@pytest.fixture
def log(spark):
    return make_events_df(spark, make_edge_case_events())


def inject_task_failure_once(df):
    def fail_on_first_attempt(batches):
        for batch in batches:
            if TaskContext.get().attemptNumber() == 0:
                yield batch.slice(0, batch.num_rows // 2)
                raise OSError("This failure is part of the test.")
            yield batch

    return df.mapInArrow(fail_on_first_attempt, df.schema)


@pytest.mark.parametrize("job", [user_table, enrich, in_time_order])
def test_job_publishes_same_rows_after_task_retry(log, store, many_partitions, job):
    store.publish(
        {"result": inject_task_failure_once(job(inject_task_failure_once(log)))}
    )
    assert collect_sorted_rows(store.read("result")) == collect_sorted_rows(job(log))
