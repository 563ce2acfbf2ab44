"""Test that streaming results are unaffected by restarts and micro-batch boundaries."""

import pytest
from pyspark.errors import StreamingQueryException

from likeminded.plans import streams, streams_sql
from likeminded.plans.inputs_sql import RATING_EVENTS
from likeminded.sources import store
from likeminded.sources.tables import SCHEMAS, read_table
from likeminded.streaming.activity import RatingSessions, TrendingMovies
from likeminded.streaming.job import STREAM_DEFAULTS
from likeminded.streaming.ratings import (
    CurrentRatings,
    LiveSimilarity,
    RatingFileIngest,
    UserStats,
)
from likeminded.streaming.replay import replay
from tests.odd_tables import DAY, BASE_TIMESTAMP, YEAR
from tests.support import (
    assert_rows,
    assert_same_table,
    run_sql,
    crash_on_append,
    table,
)


def write_events(job, *events):
    """Append (id, user, movie, kind, rating, rated offset, logged offset) events to the job's stream."""
    input_dir = f"{job.folder}/inbox"
    schema = SCHEMAS["rating_feed"]
    rows = [
        (*fields, BASE_TIMESTAMP + rated_offset, BASE_TIMESTAMP + logged_offset)
        for *fields, rated_offset, logged_offset in events
    ]
    table(job.spark, rows, schema).write.parquet(input_dir, mode="append")
    return job.spark.readStream.schema(schema).parquet(input_dir)


def write_and_process_events(job, *events):
    job.catch_up(write_events(job, *events))


@pytest.fixture(scope="module")
def session(spark):
    streaming_session = spark.newSession()
    streaming_session.conf.set("spark.sql.shuffle.partitions", "2")
    return streaming_session


@pytest.mark.parametrize(
    "job, table_name",
    [
        (streams.stream_ingest_rating_files, "audit"),
        (streams.stream_user_stats, "user_stats"),
        (streams.stream_current_ratings, "ratings"),
        (streams.stream_user_similarity, "ratings"),
        (streams.stream_score_ratings, "scored_events"),
        (streams.stream_daily_accuracy, "daily_totals"),
        (streams.stream_trending_movies, "charts"),
        (streams.stream_rating_sessions, "closed_sessions"),
    ],
)
def test_recovers_from_crash_between_write_and_checkpoint(
    session, odd_dir, tmp_path, job, table_name
):
    with crash_on_append(table_name, "batch-1", written=True), pytest.raises(
        StreamingQueryException
    ):
        job(session, odd_dir, str(tmp_path))
    resumed = job(session, odd_dir, str(tmp_path))
    expected = run_sql(getattr(streams_sql, job.__name__.upper()), odd_dir)
    assert_same_table(resumed.toArrow(), expected)


def test_each_line_is_ingested_exactly_once_across_replays(session, odd_dir, tmp_path):
    job = RatingFileIngest(session, str(tmp_path))
    for _ in range(2):
        audit = replay(
            job, read_table(session, odd_dir, "rating_lines"), "line_id", 2
        ).toPandas()
    assert job.ratings.read().count() == audit.n_accepted.sum() == 6
    assert job.quarantine.read().count() == audit.n_rejected.sum() == 23


def test_event_redelivered_years_later_is_deduplicated(session, tmp_path):
    job = UserStats(session, str(tmp_path))
    write_and_process_events(
        job, (1, 7, 1, "rate", 4.0, 0, 0), (2, 7, 1, "rate", 1.0, 5, 9 * YEAR)
    )
    assert_rows(job.result(), [(7, 2, 5.0, 2.5)])
    write_and_process_events(
        job, (1, 7, 1, "rate", 4.0, 0, 0), (3, 7, 2, "rate", 4.0, 0, 0)
    )
    assert_rows(job.result(), [(7, 3, 9.0, 3.0)])
    assert all(session.conf.get(key, None) is None for key in STREAM_DEFAULTS)


def test_running_query_updates_table_as_events_arrive(session, tmp_path):
    job = UserStats(session, str(tmp_path))
    [query] = job.start(write_events(job, (1, 7, 1, "rate", 4.0, 0, 0)))
    try:
        query.processAllAvailable()
        assert_rows(job.result(), [(7, 1, 4.0, 4.0)])
        write_events(job, (2, 7, 2, "rate", 1.0, 5, 5))
        query.processAllAvailable()
        assert_rows(job.result(), [(7, 2, 5.0, 2.5)])
    finally:
        query.stop()


def test_out_of_order_event_does_not_restore_retracted_rating(session, tmp_path):
    job = CurrentRatings(session, str(tmp_path))
    write_and_process_events(job, (1, 7, 1, "retract", None, 50, 50))
    write_and_process_events(job, (2, 7, 1, "rate", 4.0, 49, 60))
    assert_rows(job.result(), [])
    write_and_process_events(job, (3, 7, 1, "rate", 2.0, 50, 70))
    assert_rows(job.result(), [(7, 1, 2.0, BASE_TIMESTAMP + 50, 3)])


def test_high_volume_user_event_rewrites_only_pairs_sharing_the_movie(
    session, tmp_path
):
    job = LiveSimilarity(session, str(tmp_path))
    rating_keys = [
        (user, movie) for movie in range(4, 40) for user in (1, movie // 2)
    ] + [(5, 99)]
    write_and_process_events(
        job,
        *(
            (event_id, *key, "rate", 1.0 + key[1] % 2, 0, 0)
            for event_id, key in enumerate(rating_keys)
        ),
    )
    write_and_process_events(job, (1000, 1, 99, "rate", 1.0, 9, 9))
    [commit_dir] = tmp_path.glob("similarities/*batch-1")
    assert_rows(session.read.parquet(str(commit_dir)), [(5, 1, 0.5, 3)])
    assert job.result().count() == 18


def test_late_event_merges_sessions_and_expired_sessions_close(session, tmp_path):
    job = RatingSessions(session, str(tmp_path))
    write_and_process_events(
        job, (1, 7, 1, "rate", 1.0, 0, 0), (2, 7, 1, "rate", 2.0, 3600, 3600)
    )
    assert job.result().count() == 2
    write_and_process_events(job, (3, 7, 2, "rate", 3.0, 1800, DAY + 1800))
    write_and_process_events(job, (4, 8, 1, "rate", 3.0, 3 * DAY, 3 * DAY))
    assert_rows(
        job.closed.read(), [(7, BASE_TIMESTAMP, BASE_TIMESTAMP + 3600, 3, 2, 2.0)]
    )
    assert_rows(job.open.read().select("user_id"), [(8,)])


def test_rankings_and_side_output_are_independent_of_batch_boundaries(
    session, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(store, "MAX_UNFOLDED_COMMITS", 2)
    job = TrendingMovies(session, str(tmp_path))
    rankings = replay(
        job, read_table(session, odd_dir, "rating_feed"), "logged_at", instalments=5
    )
    assert_same_table(
        rankings.toArrow(), run_sql(streams_sql.STREAM_TRENDING_MOVIES, odd_dir)
    )
    on_time_condition = "abs(rated_at::HUGEINT - logged_at) <= 3600"
    side_output_sql = f"FROM {RATING_EVENTS} WHERE ({on_time_condition}) IS NOT TRUE"
    assert_same_table(job.untimely.read().toArrow(), run_sql(side_output_sql, odd_dir))
