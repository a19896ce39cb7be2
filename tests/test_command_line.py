"""End-to-end CLI tests for the train-and-score job and related commands."""

import logging
from datetime import UTC, datetime
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests import brute_force
from tests.support import generate_people, generate_noise_cohort
from widescore import cli, read_cohort
from widescore.sources.folders import VersionedFolder
from widescore.streaming.scoring import read_latest_risks

CUSTOM_COLUMN_NAMES = {
    "id": "person",
    "predicted_ancestry": "site",
    "breast_cancer": "outcome",
}
ROLE_OPTIONS = [
    "--id-column",
    "person",
    "--ancestry-column",
    "site",
    "--label-column",
    "outcome",
]


def read_published_csv(spark, output_dir: Path, **options) -> pd.DataFrame:
    (version_dir,) = VersionedFolder(spark, f"{output_dir}/predictions").current()
    (csv_path,) = Path(version_dir).glob("*.csv")
    return pd.read_csv(csv_path, **options)


@pytest.fixture
def train_csv(tmp_path) -> str:
    generate_people().to_pandas().rename(columns=CUSTOM_COLUMN_NAMES).to_csv(
        tmp_path / "train.csv", index=False
    )
    return f"{tmp_path}/train.csv"


def test_trains_from_csv_and_saved_model_reproduces_predictions(
    spark, tmp_path, train_csv, caplog
):
    test_table = (
        generate_people(200, seed=1, dirty=False)
        .sort_by("id")
        .rename_columns(CUSTOM_COLUMN_NAMES)
    )
    test_path = f"{tmp_path}/test.parquet"
    pq.write_table(test_table.select(test_table.column_names[-2::-1]), test_path)
    with caplog.at_level(logging.INFO, "widescore"):
        cli.main(
            [
                *ROLE_OPTIONS,
                "train-and-score",
                train_csv,
                test_path,
                f"{tmp_path}/a",
                "--single-file",
            ]
        )
    assert "Best candidate" in caplog.text
    predictions = read_published_csv(spark, tmp_path / "a")
    assert list(predictions.columns) == ["person", "outcome_prob"]
    assert list(predictions.person) == test_table["person"].to_pylist()
    assert (
        brute_force.auc(
            predictions.outcome_prob.to_numpy(), test_table["outcome"].to_numpy()
        )
        > 0.8
    )

    cli.main(
        [
            *ROLE_OPTIONS,
            "score",
            f"{tmp_path}/a/model",
            test_path,
            f"{tmp_path}/b",
            "--single-file",
        ]
    )
    pd.testing.assert_frame_equal(
        read_published_csv(spark, tmp_path / "b"), predictions
    )


def test_prints_report_and_exits_with_message_when_no_features_are_selected(
    spark, train_csv, capsys
):
    cli.main([*ROLE_OPTIONS, "pca-linear", train_csv, "--components", "3"])
    assert "auc_mean" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="widescore: No feature is kept"):
        cli.main([*ROLE_OPTIONS, "tune-logistic", train_csv, "--threshold", "0.99"])


def test_preserves_string_ids_and_quarantines_null_ids(spark, tmp_path, train_csv):
    ids = ["7", "007", "P,1", 'say "x"', " padded ", "back\\"]
    test_pdf = (
        generate_people(9, seed=1, dirty=False)
        .to_pandas()
        .assign(id=[*ids, None, None, None])
    )
    test_pdf.rename(columns=CUSTOM_COLUMN_NAMES).to_csv(
        tmp_path / "test.csv", index=False
    )
    cli.main(
        [
            *ROLE_OPTIONS,
            "train-and-score",
            train_csv,
            f"{tmp_path}/test.csv",
            f"{tmp_path}/out",
            "--single-file",
        ]
    )
    assert sorted(
        read_published_csv(spark, tmp_path / "out", dtype=str).person
    ) == sorted(ids)
    quarantined_df = (
        VersionedFolder(spark, f"{tmp_path}/out/quarantine")
        .read()
        .where("dataset = 'test'")
    )
    assert (
        quarantined_df.select("id", "n_copies", "status").collect()
        == [(None, 1, "bad_id")] * 3
    )


def test_streaming_and_delivery_commands_use_all_scores_in_wide_cohort(spark, tmp_path):
    people = pa.table(generate_noise_cohort(20, 140))
    commands = cli.Commands(spark, cli.DEFAULT_ROLES)
    timestamps = [datetime(2025, 1, 1, tzinfo=UTC)] * 20
    scores = np.column_stack(people.columns[3:])
    arrival_columns = {
        "arrival_id": range(20),
        "sampled_at": timestamps,
        "received_at": timestamps,
        "scores": list(scores),
    }
    model_term = {
        "model_name": ["current"],
        "feature": ["prs_0139"],
        "center": [0.0],
        "spread": [1.0],
        "coefficient": [1.0],
    }
    cohort_path, arrivals_path, terms_path, delivery_path = (
        f"{tmp_path}/{name}" for name in ("cohort", "feed", "terms", "test_1.csv")
    )
    for table, path in [
        (people, cohort_path),
        (pa.table(generate_noise_cohort(20, 0) | arrival_columns), arrivals_path),
        (pa.table(model_term), terms_path),
    ]:
        pq.write_table(table, path)
    people.to_pandas().to_csv(delivery_path, index=False)
    expected_risks = pytest.approx(1 / (1 + np.exp(-scores[:, -1])))

    assert commands.stream_screen(cohort_path, f"{tmp_path}/screen").count() == 140
    assert (
        commands.stream_drift(arrivals_path, cohort_path, f"{tmp_path}/drift").count()
        == 140
    )
    assert (
        commands.stream_audit(arrivals_path, f"{tmp_path}/audit").first().n_bad_scores
        == 0
    )
    assert commands.stream_scores(
        arrivals_path, terms_path, f"{tmp_path}/scores"
    ).collect() == [("scored", None, 20)]
    commands.stream_risks(arrivals_path, terms_path, f"{tmp_path}/risks")
    assert [
        row.probability
        for row in sorted(read_latest_risks(spark, f"{tmp_path}/risks").collect())
    ] == expected_risks
    commands.ingest(delivery_path, f"{tmp_path}/loaded")
    ingested_cohort = read_cohort(spark, f"{tmp_path}/loaded/train")
    assert [
        row.scores for row in sorted(ingested_cohort.rows.collect())
    ] == scores.tolist()
    commands.score_deliveries(delivery_path, terms_path, f"{tmp_path}/scored")
    scored_df = VersionedFolder(spark, f"{tmp_path}/scored").read(part="scored")
    assert [row.probability for row in sorted(scored_df.collect())] == expected_risks
