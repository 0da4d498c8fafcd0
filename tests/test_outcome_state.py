from datetime import UTC, datetime

from ratewright.functions.features import SECONDS_PER_DAY as DAY
from ratewright.sources.dataset import FEED_SCHEMA, REQUESTS_SCHEMA
from ratewright.streaming.scoring import RequestOutcomesJob
from tests.support import assert_rows


def test_deduplicates_events_with_join_as_only_stateful_operator(
    spark, frame, tmp_path
):
    job = RequestOutcomesJob(
        spark, tmp_path / "feed", tmp_path / "output", tmp_path / "requests"
    )
    requests = [(day, 1, 10, day * DAY) for day in range(10)]
    events = [
        (day, 1, 10, 4.0, day * DAY, datetime(2024, 1, 1, tzinfo=UTC))
        for day in range(9)
    ]
    frame(requests, REQUESTS_SCHEMA).write.parquet(job.request_inbox)
    for batch_index, batch_events in enumerate([events[:6] * 2, events[3:]]):
        frame(batch_events, FEED_SCHEMA).write.parquet(f"{job.inbox}/{batch_index}")
        query = job.start(1, availableNow=True)
        query.awaitTermination()
    matches = [
        (day, day + delay, 4.0, delay * DAY)
        for day in range(9)
        for delay in (0, 1)
        if day + delay < 9
    ]
    assert_rows(job.result(), [*matches, (9, None, None, None)])
    assert [state.operatorName for state in query.lastProgress.stateOperators] == [
        "symmetricHashJoin"
    ]
