import csv
import io
import random
from pathlib import Path

import pytest
from pyspark.sql.functions import col, length

from tests.support import assert_same_rows
from widescore import InputError, read_cohort
from widescore.jobs import deliveries as jobs
from widescore.sources.csv_fields import split_fields
from widescore.sources.deliveries import (
    infer_column_types,
    parse_lines,
    read_deliveries,
)
from widescore.sources.folders import VersionedFolder

SCORES = ("s", "t")
UNPARSED_FIELDS = (None, None, None, None)

# Synthetic, intentionally corrupted files. Each data line is paired with its expected parse result.
FILES = {
    "train 1+%.csv": [
        ('t,"id",extra,predicted_ancestry,s,breast_cancer\r', None),
        ("1.5,1,any,EUR,-2e-1,1\r\r", ("ok", 1, "EUR", 1, [-0.2, 1.5])),
        ('"NA",+2,,"a, ""b""",.5,"null"', ("ok", 2, 'a, "b"', None, [0.5, None])),
        (
            "5.,-9223372036854775808,, EUR,nan,-9",
            ("ok", -(2**63), " EUR", -9, [None, 5.0]),
        ),
        ("", None),
        ("\r", None),
        (" ", ("malformed", *UNPARSED_FIELDS)),
        (
            't,"id",extra,predicted_ancestry,s,breast_cancer',
            ("bad_value", *UNPARSED_FIELDS),
        ),
        ("1,9223372036854775808,,EUR,1,1", ("bad_value", *UNPARSED_FIELDS)),
        ("1,,,EUR,1,1", ("bad_value", *UNPARSED_FIELDS)),
        ("1,3,,EUR,1,1.0", ("bad_value", *UNPARSED_FIELDS)),
        ("1,3,,EUR,1,2147483648", ("bad_value", *UNPARSED_FIELDS)),
        ("1,3,,EUR, 1,1", ("bad_value", *UNPARSED_FIELDS)),
        ("1,3,,EUR,Infinity,1", ("bad_value", *UNPARSED_FIELDS)),
        ("1,3,,EUR,1d,1", ("bad_value", *UNPARSED_FIELDS)),
        ("1,3,,EUR,٣,1", ("bad_value", *UNPARSED_FIELDS)),
        ('1,3,,EUR,"0,4",1', ("bad_value", *UNPARSED_FIELDS)),
        ('1,3,,"EUR,1,1', ("malformed", *UNPARSED_FIELDS)),
        ('1,3,,"EUR"x,1,1', ("malformed", *UNPARSED_FIELDS)),
        ("1,3,,EUR,1", ("malformed", *UNPARSED_FIELDS)),
        ('"1",' * 20_000, ("malformed", *UNPARSED_FIELDS)),
    ],
    "test_a.csv": [
        ("id,s,predicted_ancestry", None),
        ("4,1,EUR", ("ok", 4, "EUR", None, [1.0, None])),
        ("4,1,EUR", ("ok", 4, "EUR", None, [1.0, None])),
        ("5,,EUR", ("ok", 5, "EUR", None, [None, None])),
        ("6,1,N/A", ("ok", 6, None, None, [1.0, None])),
    ],
    "test_no_id.csv": [("ID,s", None), ("7,1", ("bad_header", *UNPARSED_FIELDS))],
    "test_repeats.csv": [
        ('id,s,"s"', None),
        ("7,1,1", ("bad_header", *UNPARSED_FIELDS)),
    ],
    "test_broken.csv": [('id,"s', None), ("7,1", ("bad_header", *UNPARSED_FIELDS))],
    "test_blank.csv": [("", None), ("7,1", ("bad_header", *UNPARSED_FIELDS))],
}
LINES = [
    (name, line_no, *line)
    for name, lines in FILES.items()
    for line_no, line in enumerate(lines, start=1)
]
EXPECTED = sorted(
    (name, line_no, *parsed) for name, line_no, _, parsed in LINES if parsed
)


@pytest.fixture
def lines(spark):
    return spark.createDataFrame(
        [line[:3] for line in LINES], "file_name string, line_no long, line_text string"
    )


@pytest.fixture
def terms(spark):
    columns = ["model_name", "feature", "center", "spread", "coefficient"]
    return spark.createDataFrame([("current", "s", 1.0, 1.0, 1.0)], columns)


def test_split_fields_round_trips_standard_csv_quoting(spark):
    rng = random.Random(0)
    records = [
        ["".join(rng.choices('a",\\ é', k=rng.randrange(5))) for _ in range(3)]
        for _ in range(300)
    ]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    lines_df = spark.createDataFrame(zip(buffer.getvalue().splitlines()), "line string")
    assert [
        row[0] for row in lines_df.select(split_fields(col("line"))).collect()
    ] == records


def test_parse_lines_uses_per_file_headers(lines, at_any_size):
    assert (
        sorted(parse_lines(lines, SCORES).drop("line_text", "labelled").collect())
        == EXPECTED
    )


def test_infers_column_types(lines):
    actual = {row.column_name: row[1:] for row in infer_column_types(lines).collect()}
    assert actual["ID"] == (1, 0, 1, 0, 0, "integer")
    assert actual["t"] == (1, 1, 9, 2, 0, "numeric")
    assert actual["s"] == (3, 2, 8, 2, 5, "text")


def test_read_deliveries_preserves_lines_across_file_splits(
    spark, lines, tmp_path, configure
):
    for name, content in FILES.items():
        (tmp_path / name).write_bytes(
            "".join(text + "\n" for text, _ in content if len(text) < 100).encode()
        )
    configure("spark.sql.files.maxPartitionBytes", 50)
    assert_same_rows(
        read_deliveries(spark, str(tmp_path)), lines.where(length("line_text") < 100)
    )


def test_ingest_is_incremental_and_idempotent(spark, lines, tmp_path):
    jobs.ingest(lines.where("line_no < 3"), str(tmp_path), SCORES)
    jobs.ingest(lines, str(tmp_path), SCORES)
    files = set(tmp_path.rglob("*"))
    assert sorted(jobs.ingest(lines, str(tmp_path), SCORES).collect()) == EXPECTED
    with pytest.raises(InputError, match="holds other scores"):
        jobs.ingest(lines, str(tmp_path), (*SCORES, "u"))
    assert set(tmp_path.rglob("*")) == files

    train, test = (
        read_cohort(spark, f"{tmp_path}/{name}") for name in ("train", "test")
    )
    assert (train.labelled, train.score_names, train.rows.count()) == (True, SCORES, 3)
    assert (test.labelled, test.rows.count()) == (False, 4)
    quarantine_df = VersionedFolder(spark, f"{tmp_path}/quarantine").read()
    assert quarantine_df.where("file_name = 'test_no_id.csv'").collect() == [
        ("test_no_id.csv", 2, "7,1", "bad_header")
    ]


def test_scoring_resumes_without_duplicate_output(
    spark, lines, terms, tmp_path, monkeypatch
):
    original_write = jobs.write_named_predictions
    calls = []

    def fail_on_second_batch(*args):
        original_write(*args)
        calls.append(None)
        if len(calls) == 2:
            raise ConnectionError("stopped on purpose")

    monkeypatch.setattr(jobs, "LINES_PER_WAVE", 12)
    monkeypatch.setattr(jobs, "write_named_predictions", fail_on_second_batch)
    with pytest.raises(ConnectionError):
        jobs.score_deliveries(lines, terms, str(tmp_path), score_names=SCORES)
    folder = VersionedFolder(spark, str(tmp_path))
    assert len(folder.current()) == 1
    scored_df = jobs.score_deliveries(lines, terms, str(tmp_path), score_names=SCORES)

    assert sorted(row[:3] for row in scored_df.collect()) == [
        (*line[:2], line[3]) for line in EXPECTED if line[2] == "ok"
    ]
    part_files = [
        path.read_text().splitlines()
        for path in Path(tmp_path).glob("*/predictions/name=test_a.csv-*/*.csv")
    ]
    assert {part[0] for part in part_files} == {"id,breast_cancer_prob"}
    assert [line for part in part_files for line in part[1:]] == ["4,0.5", "4,0.5"]
    reasons_df = (
        folder.read(part="quarantine")
        .where("file_name = 'test_a.csv'")
        .select("line_no", "reason")
    )
    assert sorted(reasons_df.collect()) == [
        (4, "missing_model_input"),
        (5, "unknown_ancestry"),
    ]
