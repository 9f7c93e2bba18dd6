"""After each micro-batch, a streaming job must match its batch equivalent on all input so far."""

import random
from datetime import datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

import tallyglass as tg
from tallyglass.streaming import replay
from tallyglass.streaming.feed_histogram import HistogramJob
from tallyglass.streaming.feed_profiles import DailyProfileJob, ProfileJob, TopValuesJob
from tallyglass.streaming.job import ClockError
from tallyglass.streaming.upload_progress import UploadProgressJob
from tests.comparing import assert_same_rows, collect_rows
from tests.sessions import create_session, table

FEED_SCHEMA = "id bigint, town string, amount double"
FEED_BATCHES = [
    [
        (1, "a", 5.0),
        (2, "a", 9.5),
        (3, "b", None),
        (4, "c", 1.0),
        (5, "d", -0.0),
        (1, "a", 5.0),
    ],
    [(1, "a", 5.0), (6, "d", 0.0), (7, "d", 3.0), (8, " ", float("nan"))],
    [(2, "a", 9.5)],
    [(9, None, -250.0), (10, "c", 7.0), (11, "Other", float("inf"))],
]
RECORDS_SCHEMA = (
    "job_id bigint, record_no bigint, sent_at timestamp_ntz, record_text string"
)
NOON = datetime(2024, 3, 9, 12)


def delete_last_checkpoint_commit(job):
    """Simulate a crash after publishing results but before committing the checkpoint."""
    commits_dir = Path(job.path, "progress", "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for path in list(commits_dir.iterdir()):
        if path.name.strip(".").split(".")[0] == str(last_batch_id):
            path.unlink()


def fail_before_publishing(job, stream_df):
    """Run the next micro-batch and inject a failure just before its final commit."""
    with (
        patch.object(
            job.published, "replace", create=True, side_effect=InterruptedError
        ),
        patch.object(
            job.published, "upsert", create=True, side_effect=InterruptedError
        ),
        pytest.raises(StreamingQueryException, match="InterruptedError"),
    ):
        job.catch_up(stream_df)


def feed(job, input_dir, schema, batches):
    """Run each batch through the job and yield the deduplicated input so far.

    The second batch simulates two crashes: one before publishing and one after.
    """
    spark = job.spark
    for batch_index, rows in enumerate(batches):
        table(spark, schema, rows).coalesce(1).write.mode("append").parquet(
            str(input_dir)
        )
        stream_df = spark.readStream.schema(schema).parquet(str(input_dir))
        if batch_index == 1:
            fail_before_publishing(job, stream_df)
            job.catch_up(stream_df)
            delete_last_checkpoint_commit(job)
        job.catch_up(stream_df)
        yield spark.read.parquet(str(input_dir)).distinct()


@pytest.mark.parametrize(
    ("job_class", "argument", "in_batch"),
    [
        (ProfileJob, None, tg.profile_columns),
        (TopValuesJob, ["town"], lambda df: tg.top_k_share(df, ["town"])),
        (
            HistogramJob,
            "amount",
            lambda df: tg.numeric_histogram(df, ["amount"]).drop("column_name"),
        ),
    ],
    ids=["profile", "top values", "histogram"],
)
def test_streaming_matches_batch_after_each_micro_batch(
    spark, tmp_path, job_class, argument, in_batch
):
    job = job_class(spark, str(tmp_path / "job"), "id", argument)
    for cumulative_df in feed(job, tmp_path / "inbox", FEED_SCHEMA, FEED_BATCHES):
        assert_same_rows(job.result().collect(), in_batch(cumulative_df).collect())


def test_late_row_updates_its_event_day_profile(crowded, tmp_path):
    schema = "id bigint, town string, happened timestamp_ntz, arrived timestamp_ntz"
    next_noon = NOON + timedelta(days=1)
    late_arrival = NOON + timedelta(days=1, microseconds=1)
    batches = [
        [(1, "a", NOON, next_noon), (2, "a", None, NOON)],
        [(3, "b", next_noon, next_noon), (1, "a", NOON, next_noon)],
        [(4, None, NOON, late_arrival), (5, "a", NOON, NOON)],
    ]
    job = DailyProfileJob(
        crowded, str(tmp_path / "job"), "id", ["town"], "happened", "arrived"
    )
    count_columns = ["row_count", "late_count", "null_count", "distinct_count"]
    snapshots = [
        collect_rows(job.result().orderBy("event_day").select(count_columns))
        for _ in feed(job, tmp_path / "inbox", schema, batches)
    ]
    assert snapshots == [
        [(1, 0, 0, 1)],
        [(1, 0, 0, 1)] * 2,
        [(3, 1, 1, 2), (1, 0, 0, 1)],
    ]


def test_tracks_sequence_gaps_for_out_of_order_records(spark, tmp_path):
    sent_by_job = {
        1: range(200),
        2: range(62),
        3: [*range(62), 10**15],
        4: [1],
        5: [0],
        6: [124],
    }
    rows = [
        (job_id, record_no, NOON, "")
        for job_id, record_nos in sent_by_job.items()
        for record_no in record_nos
    ] * 2
    random.Random(9).shuffle(rows)
    job = UploadProgressJob(spark, str(tmp_path / "job"))
    for cumulative_df in feed(
        job, tmp_path / "inbox", RECORDS_SCHEMA, [rows[0::3], rows[1::3], rows[2::3]]
    ):
        received_by_job = {}
        for row in cumulative_df.collect():
            received_by_job.setdefault(row.job_id, set()).add(row.record_no)
        expected = []
        for job_id, record_nos in received_by_job.items():
            first_gap = next(
                (
                    record_no
                    for record_no in range(max(record_nos))
                    if record_no not in record_nos
                ),
                None,
            )
            expected.append(
                (
                    job_id,
                    len(record_nos),
                    max(record_nos),
                    NOON,
                    first_gap,
                    first_gap is None,
                )
            )
        assert_same_rows(job.result().collect(), expected)


def test_pre_deduplicates_rows_before_state_store(spark, tmp_path):
    spark.range(90_000).selectExpr("least(id, 99) AS id").write.parquet(
        str(tmp_path / "inbox")
    )
    job = HistogramJob(spark, str(tmp_path / "job"), "id", "id")
    stream_df = spark.readStream.schema("id bigint").parquet(str(tmp_path / "inbox"))
    original_conf = spark.conf.getAll

    query = job.start(stream_df, state_partitions=2, availableNow=True)
    query.awaitTermination()

    (state_operator,) = query.lastProgress.stateOperators
    assert state_operator.customMetrics["numDroppedDuplicateRows"] < 100
    assert sum(row.cnt for row in job.result().collect()) == 100
    assert spark.conf.getAll == original_conf


def test_new_max_within_bin_range_does_not_rescan_history(spark, tmp_path):
    job = HistogramJob(spark, str(tmp_path / "job"), "id", "amount")
    input_dir = str(tmp_path / "inbox")
    full_scan_counts = []
    for rows in ([(1, "a", 2.0), (2, "a", 5.0)], [(3, "a", 9.0)]):
        table(spark, FEED_SCHEMA, rows).write.mode("append").parquet(input_dir)
        with patch.object(job._values, "read", wraps=job._values.read) as read_spy:
            job.catch_up(spark.readStream.schema(FEED_SCHEMA).parquet(input_dir))
        full_scan_counts.append(sum(not call.args for call in read_spy.call_args_list))
    assert full_scan_counts == [1, 0]
    assert collect_rows(job.result().filter("cnt > 0"), "position") == [
        (n, f"{n}.0", 1) for n in (2, 5, 9)
    ]


def test_rejects_non_increasing_batch_timestamps(spark, tmp_path):
    job = ProfileJob(spark, str(tmp_path / "job"), "id")
    input_dir = str(tmp_path / "inbox")
    table(spark, FEED_SCHEMA, FEED_BATCHES[0]).write.parquet(input_dir)
    stream_df = spark.readStream.schema(FEED_SCHEMA).parquet(input_dir)
    job.catch_up(stream_df)
    published_rows = job.result().collect()
    table(spark, FEED_SCHEMA, FEED_BATCHES[1]).write.mode("append").parquet(input_dir)

    with patch.object(job, "_batch_millis", return_value=2**62), pytest.raises(
        ClockError
    ):
        job.catch_up(stream_df)
    with (
        patch.object(job, "_batch_millis", return_value=0),
        pytest.raises(StreamingQueryException, match="ClockError"),
    ):
        job.catch_up(stream_df)
    assert_same_rows(job.result().collect(), published_rows)


def test_replay_limits_state_partition_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(replay, "_ROWS_PER_STATE_PARTITION", 12)
    session = create_session(spark, {"spark.sql.shuffle.partitions": "200"})
    feed_df = session.range(240).selectExpr("id", "string(id * id % 7) AS town")
    shares_df = replay.replay(
        TopValuesJob(session, str(tmp_path), "id", ["town"]), feed_df, "id"
    )
    assert_same_rows(shares_df.collect(), tg.top_k_share(feed_df, ["town"]).collect())
    partition_dirs = list((tmp_path / "progress" / "state" / "0").glob("[0-9]*"))
    assert len(partition_dirs) == session.sparkContext.defaultParallelism


def test_state_partition_count_scales_with_square_root_of_row_count(spark):
    session = create_session(spark, {"spark.sql.shuffle.partitions": "200"})
    row_counts = [0, 30_000, 300_000, 3_000_000, 30_000_000, 300_000_000, 3_000_000_000]
    partition_counts = [
        replay._num_state_partitions(session, row_count) for row_count in row_counts
    ]
    assert partition_counts == [1, 4, 8, 16, 48, 168, 200]
