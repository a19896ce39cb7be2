"""Test that streaming and merge jobs produce the same tables regardless of batching, duplicates and restarts."""

from datetime import UTC, date, datetime, timedelta

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import brute_force
from tests.brute_force import Dense
from tests.support import assert_same_rows, make_cohort, generate_people, run_sql
from widescore import read_cohort
from widescore.cohort import COHORT_SCORES
from widescore.jobs.merge import merge_arrivals, store_cohort
from widescore.queries import arrivals_sql
from widescore.queries.inputs import scoring_cohort, train_cohort
from widescore.sources.folders import VersionedFolder
from widescore.sources.tables import read_table
from widescore.streaming import monitoring, scoring
from widescore.streaming.feeds import read_arrivals_stream, read_cohort_stream


def make_overlapping_batches(table: pa.Table) -> list[pa.Table]:
    """Return four batches of shuffled rows, where later batches duplicate rows from earlier ones."""
    a, b, c = np.array_split(np.random.default_rng(8).permutation(len(table)), 3)
    return [table.take(indices) for indices in (a, np.concatenate([b, a[:20]]), c, b)]


def run_stream_with_restart(table: pa.Table, input_dir, start_query) -> None:
    input_dir.mkdir()
    for index, batch in enumerate(make_overlapping_batches(table)):
        pq.write_table(batch, input_dir / f"{index}.parquet")
        if index % 2:
            start_query().awaitTermination()


@pytest.fixture
def run_on_arrivals(spark, data_dir, tmp_path):
    def run(start_query) -> str:
        input_dir = tmp_path / "feed"
        output_dir = f"{tmp_path}/output"
        arrivals = pq.read_table(f"{data_dir}/sample_arrivals.parquet")
        run_stream_with_restart(
            arrivals,
            input_dir,
            lambda: start_query(
                read_arrivals_stream(spark, str(input_dir), files_per_batch=1),
                output_dir,
            ),
        )
        return output_dir

    return run


@pytest.fixture
def scored(spark, data_dir):
    return lambda stream: scoring.score_arrivals(
        stream, read_table(spark, data_dir, "model_terms"), COHORT_SCORES
    )


def test_outcome_sink_records_each_arrival_exactly_once(
    spark, data_dir, run_on_arrivals, scored
):
    output_dir = run_on_arrivals(
        lambda stream, path: scoring.start_outcome_sink(scored(stream), path)
    )
    outcomes_df = scoring.read_outcomes(spark, output_dir)
    expected = run_sql(arrivals_sql.STREAM_SCORE_ARRIVALS, data_dir)
    assert_same_rows(outcomes_df.select(expected.column_names), expected)
    assert all(
        (row.status == "rejected") == (row.reason is not None)
        for row in outcomes_df.collect()
    )


def test_latest_risk_upsert_matches_sql_after_compaction(
    spark, data_dir, run_on_arrivals, scored, monkeypatch
):
    monkeypatch.setattr(scoring, "MAX_UNMERGED_BATCHES", 2)
    output_dir = run_on_arrivals(
        lambda stream, path: scoring.start_latest_risk_upsert(scored(stream), path)
    )
    assert len(VersionedFolder(spark, output_dir).current()) == 2
    assert_same_rows(
        scoring.read_latest_risks(spark, output_dir),
        run_sql(arrivals_sql.STREAM_LATEST_RISK, data_dir),
    )


def test_drift_statistics_match_sql(spark, data_dir, run_on_arrivals):
    train = train_cohort(spark, data_dir)
    output_dir = run_on_arrivals(
        lambda stream, path: monitoring.start_drift_monitor(stream, train, path)
    )
    assert_same_rows(
        VersionedFolder(spark, output_dir).read(),
        run_sql(arrivals_sql.STREAM_SCALER_STATS, data_dir),
    )


def test_daily_audit_is_idempotent_on_batch_replay(
    spark, data_dir, run_on_arrivals, monkeypatch
):
    def fail_before_commit(_):
        raise ConnectionError(
            "stopped on purpose, after publishing and before committing"
        )

    def crash_then_restart(stream, path):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(VersionedFolder, "discard_own_history", fail_before_commit)
            monitoring.start_daily_audit(stream, 128, path).awaitTermination()
        return monitoring.start_daily_audit(stream, 128, path)

    output_dir = run_on_arrivals(crash_then_restart)
    assert_same_rows(
        VersionedFolder(spark, output_dir).read(),
        run_sql(arrivals_sql.STREAM_DAILY_AUDIT, data_dir),
    )


def test_daily_audit_uses_utc_dates_and_one_day_lateness_threshold(
    spark, tmp_path, configure
):
    configure("spark.sql.session.timeZone", "Pacific/Auckland")
    sampled_at = datetime(1969, 12, 31, 23, 59, 59, tzinfo=UTC)
    received_times = [
        sampled_at + timedelta(days=1, microseconds=offset) for offset in (0, 1, 1)
    ]
    arrivals = pa.table(
        {
            "arrival_id": [1, 2, 3],
            "sampled_at": [sampled_at, sampled_at, None],
            "received_at": received_times,
        }
    )
    pq.write_table(arrivals, tmp_path / "feed.parquet")
    stream = read_arrivals_stream(spark, f"{tmp_path}/feed.parquet")
    monitoring.start_daily_audit(stream, 128, f"{tmp_path}/audit").awaitTermination()
    assert sorted(VersionedFolder(spark, f"{tmp_path}/audit").read().collect()) == [
        (date(1969, 12, 31), 2, 2, 2, 1),
        (date(1970, 1, 1), 1, 1, 1, 0),
    ]


def test_streaming_feature_screening_auc_is_within_tolerance(spark, tmp_path):
    people = generate_people(24_000)
    input_dir = tmp_path / "feed"
    output_dir = f"{tmp_path}/screen"
    score_names = make_cohort(spark, people.slice(0, 1)).score_names
    dense = Dense.of(people)

    def start_query():
        return monitoring.start_feature_screening(
            read_cohort_stream(spark, str(input_dir), score_names, files_per_batch=1),
            output_dir,
        )

    run_stream_with_restart(people, input_dir, start_query)
    actual = (
        VersionedFolder(spark, output_dir)
        .read()
        .toPandas()
        .set_index("feature")
        .loc[list(score_names)]
    )
    assert (set(actual.n_cases), set(actual.n_controls)) == (
        {dense.y.sum()},
        {(1 - dense.y).sum()},
    )
    assert actual.auc.to_numpy() == pytest.approx(
        brute_force.aucs(dense.x[:, : len(score_names)], dense.y), abs=0.001
    )
    assert actual.auc["constant"] == 0.5


def test_streaming_feature_screening_returns_null_auc_without_cases(spark, tmp_path):
    pq.write_table(
        generate_people(40).filter(pa.compute.field("breast_cancer") == 0),
        tmp_path / "feed.parquet",
    )
    stream = read_cohort_stream(spark, f"{tmp_path}/feed.parquet", ["strong"])
    monitoring.start_feature_screening(stream, f"{tmp_path}/screen").awaitTermination()
    row = VersionedFolder(spark, f"{tmp_path}/screen").read().first()
    assert (row.n_cases, row.auc, row.selected) == (0, None, False)


def test_incremental_merge_is_idempotent_and_atomic(spark, data_dir, tmp_path):
    store_cohort(scoring_cohort(spark, data_dir), str(tmp_path))
    for batch in make_overlapping_batches(
        pq.read_table(f"{data_dir}/sample_arrivals.parquet")
    ):
        merged_df = merge_arrivals(spark.createDataFrame(batch), str(tmp_path))
    expected = run_sql(arrivals_sql.COHORT_MERGE, data_dir)
    assert_same_rows(merged_df.select(expected.column_names), expected)

    failing_df = read_table(spark, data_dir, "sample_arrivals").where(
        "raise_error('stopped on purpose') IS NULL"
    )
    with pytest.raises(Exception, match="stopped on purpose"):
        merge_arrivals(failing_df, str(tmp_path))
    assert read_cohort(spark, str(tmp_path)).rows.count() == len(expected)
