"""Tests for reading cohorts from CSV and publishing predictions and tables."""

import math
from pathlib import Path

import pytest

from widescore import InputError, MissingColumnError, read_cohort
from widescore.jobs.submissions import export_submissions
from widescore.sources.folders import VersionedFolder
from widescore.sources.tables import ingest_csv

HEADER = "b,id,predicted_ancestry,a.x,breast_cancer\n"
INVALID_NUMBER_LINES = [
    f"{field},2,EUR,1,0" for field in ("high", "5f", "1d", "0x1p3", " 1", "1e", "+-1")
]


def test_ingest_csv_parses_values_and_null_markers(spark, tmp_path):
    records = [
        '1e-3,4000000000,"x, ""y""\nz",-0.1,1',
        'N/A,2,NA,"",null',
        "NaN,3, EUR,7,0",
    ]
    (tmp_path / "people.csv").write_text(HEADER + "\n".join(records))
    cohort = ingest_csv(spark, f"{tmp_path}/people.csv", f"{tmp_path}/table")
    assert cohort.score_names == ("a.x", "b")
    assert dict(cohort.rows.dtypes) == {
        "id": "bigint",
        "ancestry": "string",
        "label": "int",
        "scores": "array<double>",
    }
    assert sorted(cohort.rows.collect()) == [
        (2, None, None, [None, None]),
        (3, " EUR", 0, [7.0, None]),
        (4_000_000_000, 'x, "y"\nz', 1, [-0.1, 0.001]),
    ]


# Each of these lines is intentionally corrupted.
@pytest.mark.parametrize(
    "line",
    ["1,2,EUR,1", "1,2,EUR,1,0,9", "1,,EUR,1,0", "1,2,EUR,1,yes", "1,2,EUR,1,1f"]
    + INVALID_NUMBER_LINES,
)
def test_invalid_csv_line_fails_ingest_but_yields_nulls_on_direct_read(
    spark, tmp_path, line
):
    (tmp_path / "people.csv").write_text(f"{HEADER}1,1,EUR,1,0\n{line}\n")
    with pytest.raises(Exception, match="does not fit its header"):
        ingest_csv(spark, f"{tmp_path}/people.csv", f"{tmp_path}/table")
    assert not VersionedFolder(spark, f"{tmp_path}/table").current()
    valid_row, invalid_row = read_cohort(spark, f"{tmp_path}/people.csv").rows.collect()
    assert valid_row == ("1", "EUR", 0, [1.0, 1.0])
    assert None in (invalid_row.id, invalid_row.label, *(invalid_row.scores or [None]))


def test_rejects_csv_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "first.csv").write_text("id,predicted_ancestry,a,b\n1,EUR,1,2\n")
    (tmp_path / "second.csv").write_text("id,predicted_ancestry,b,a\n2,EUR,2,1\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_cohort(spark, str(tmp_path)).rows.collect()


def test_rejects_csv_without_id_column(spark, tmp_path):
    (tmp_path / "people.csv").write_text("predicted_ancestry,a\nEUR,1\n")
    with pytest.raises(MissingColumnError, match="'id'"):
        read_cohort(spark, str(tmp_path))


@pytest.mark.parametrize("single_file", [False, True])
def test_export_submissions_preserves_model_names_and_precision(
    spark, tmp_path, single_file, as_if_large
):
    schema = "model_name string, id long, probability double"
    names = ["model", "Model", "étude/2 ..", "", "007", "x" * 400, "_hidden\n"]
    valid_rows = [
        (name, 1, value) for name in names for value in (0.1 + 0.2, 5e-324, 1.0)
    ]
    predictions_df = spark.createDataFrame(
        [*valid_rows, *valid_rows, ("bad", 1, 0.5), ("bad", 2, None)], schema
    )
    export = export_submissions(predictions_df, str(tmp_path), single_file=single_file)
    assert sorted(export.read_back().collect()) == sorted(valid_rows)
    assert [(row.model_name, row.n_null) for row in export.refused().collect()] == [
        ("bad", 1)
    ]
    folders = list(Path(export.path).glob("submissions/name=*"))
    assert len({folder.name.lower() for folder in folders}) == len(names)
    assert not single_file or all(
        len(list(folder.glob("*.csv"))) == 1 for folder in folders
    )

    rerun = export_submissions(
        spark.createDataFrame([("model", 1, 2.0)], schema), str(tmp_path)
    )
    assert VersionedFolder(spark, str(tmp_path)).current() == [rerun.path]
    assert rerun.read_back().isEmpty()


def test_versioned_folder_replace_and_append(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    assert folder.read("id long").isEmpty()
    with pytest.raises(InputError, match="Nothing has been published"):
        folder.read()
    folder.append(spark.range(0, 1))
    folder.replace(spark.range(1, 2))
    folder.append(spark.range(2, 3))
    spark.range(9, 10).write.parquet(f"{tmp_path}/v000004-full-unfinished")
    assert sorted(row.id for row in folder.read().collect()) == [1, 2]


def test_writer_deletes_only_its_own_versions(spark, tmp_path):
    VersionedFolder(spark, str(tmp_path)).replace(spark.range(1))
    (tmp_path / "notes.txt").write_text("kept")
    second_writer = VersionedFolder(spark, str(tmp_path))
    for size in (2, 3, 4):
        second_writer.replace(spark.range(size))
        second_writer.discard_own_history()
    assert sorted(path.name[:7] for path in tmp_path.glob("[nv]*")) == [
        "notes.t",
        "v000001",
        "v000003",
        "v000004",
    ]
    assert second_writer.read().count() == 4
