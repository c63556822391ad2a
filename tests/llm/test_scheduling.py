import random

from staytrail.llm.scheduling import assign_slots
from staytrail.operators.summaries import create_small_df


def test_assigns_each_slot_to_highest_priority_released_job(spark, many_partitions):
    rng = random.Random(1)
    release_times = [
        rng.choice([3, 10**12, rng.randrange(900), rng.randrange(900)])
        for _ in range(700)
    ]
    pending, expected, slot = dict(enumerate(release_times)), {}, -1
    while pending:
        slot = max(slot + 1, min(pending.values()))
        job = min(job for job, release_time in pending.items() if release_time <= slot)
        expected[job] = slot
        del pending[job]
    jobs_df = create_small_df(spark, enumerate(release_times), "job long, release long")
    assert (
        dict(
            assign_slots(jobs_df, ["job"], piece_rows=50)
            .select("job", "slot")
            .collect()
        )
        == expected
    )
