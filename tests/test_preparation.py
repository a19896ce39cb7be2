import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests import brute_force
from tests.brute_force import Dense
from tests.support import (
    TINY_COHORT,
    make_cohort,
    generate_people,
    generate_noise_cohort,
    physical_plan,
)
from widescore import Cohort, MissingColumnError, feature_table, read_cohort
from widescore.jobs.validate import validate_cohorts
from widescore.operators import encoding
from widescore.operators.features import scorable_features
from widescore.operators.scaling import fit_scaler
from widescore.operators.validation import bad_column


def test_levels_are_exact_strings_in_code_point_order(spark):
    ancestries = ["eur", "EUR ", "EUR", "EUR", "", "\U0001f600", "Ａ", None]
    cohort = make_cohort(spark, TINY_COHORT | {"predicted_ancestry": ancestries})
    assert encoding.learn_levels(cohort) == (
        "",
        "EUR",
        "EUR ",
        "eur",
        "Ａ",
        "\U0001f600",
    )
    first, second = encoding.vocabulary(cohort).orderBy("level_idx").take(2)
    assert (first.is_baseline, first.output_name) == (True, None)
    assert (second.output_name, second.n_ids) == ("predicted_ancestry_EUR", 2)


def test_unknown_ancestries_are_not_encoded_as_baseline(spark):
    cohort = make_cohort(
        spark, {"id": [1, 2, 3, 4], "predicted_ancestry": ["AFR", "EUR", "SAS", None]}
    )
    two_levels_df, one_level_df = (
        encoding.vocabulary(cohort.where(col("id") <= max_id)) for max_id in (2, 1)
    )
    assert sorted(encoding.encode_ancestry(cohort, two_levels_df).collect()) == [
        (1, "ok", [0.0]),
        (2, "ok", [1.0]),
        (3, "unseen", None),
        (4, "missing", None),
    ]
    assert sorted(encoding.encode_ancestry(cohort, one_level_df).collect())[0] == (
        1,
        "ok",
        [],
    )


def test_encoding_supports_high_cardinality(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    levels = [f"it's {index:05d}" for index in range(10_001)]
    cohort = make_cohort(
        spark, generate_noise_cohort(10_001, 1) | {"predicted_ancestry": levels}
    )
    vocab_df = encoding.vocabulary(cohort)
    assert sorted(row[:2] for row in vocab_df.collect()) == [
        (level, index) for index, level in enumerate(levels)
    ]
    last_person = cohort.where(col("id") == 10_000)
    assert encoding.encode_ancestry(last_person, vocab_df).first().indicators == [
        0.0
    ] * 9999 + [1.0]
    with feature_table(cohort) as table:
        assert scorable_features(last_person, table.space).first().features[1:] == [
            0.0
        ] * 9999 + [1.0]


@pytest.mark.parametrize(
    "broadcast_ids", [100, 0], ids=["few repeated ids", "many repeated ids"]
)
def test_deduplicates_rows_except_those_with_null_id(spark, monkeypatch, broadcast_ids):
    monkeypatch.setattr("widescore.cohort.MAX_BROADCAST_IDS", broadcast_ids)
    cohort = make_cohort(
        spark,
        {
            "id": [1, 2, 1, None, None, 1],
            "predicted_ancestry": list("abacca"),
            "x": [0.5] * 6,
        },
    )
    people = cohort.people().select("ancestry", "n_copies", "scores").collect()
    assert sorted(people) == [
        ("a", 3, [0.5]),
        ("b", 1, [0.5]),
        ("c", 1, [0.5]),
        ("c", 1, [0.5]),
    ]


def test_score_arrays_require_expected_length_and_finite_values(spark):
    arrays = [
        [1.0, 2.0],
        None,
        [],
        [1.0],
        [1.0, 2.0, 3.0],
        [1.0, None],
        [np.nan, 2.0],
        [1.0, -np.inf],
        [1e308, 1e308],
    ]
    people = pa.table(
        {
            "id": range(9),
            "scores": arrays,
            "predicted_ancestry": ["EUR"] * 9,
            "breast_cancer": [0] * 9,
        }
    )
    with feature_table(
        Cohort.from_lists(spark.createDataFrame(people), ["x", "y"])
    ) as table:
        validation_rows = (
            table.checked.orderBy("id")
            .select("status", bad_column(table.space))
            .collect()
        )
    assert [row.status for row in validation_rows] == ["ok"] + ["bad_score"] * 7 + [
        "ok"
    ]
    assert [row.bad_column for row in validation_rows] == [
        None,
        "x",
        "x",
        "y",
        None,
        "y",
        "x",
        "y",
        None,
    ]


def test_scaler_uses_population_stddev_and_zeroes_constant_features(spark, at_any_size):
    people = generate_people()
    with feature_table(make_cohort(spark, people)) as table:
        scaler = fit_scaler(table).scaler
    x = Dense.of(people).x
    assert scaler(x) == pytest.approx(brute_force.standardize(x), abs=1e-8)
    assert not scaler(x)[:, table.names.index("constant")].any()


def test_validation_publishes_tables_readable_by_downstream_jobs(spark, tmp_path):
    train = generate_people(40)
    test = generate_people(20, seed=1).drop_columns("breast_cancer")
    test = test.select(test.column_names[::-1])
    for _ in range(2):
        validation_df = validate_cohorts(
            make_cohort(spark, train), make_cohort(spark, test), str(tmp_path)
        )
    assert validation_df.where("dataset = 'train'").groupBy().sum("n_copies").first()[
        0
    ] == len(train)
    assert {
        tuple(row)
        for row in validation_df.where("dataset = 'test'")
        .select("status", "bad_column")
        .collect()
    } == {
        ("ok", None),
        ("null_ancestry", "predicted_ancestry"),
        *(("bad_score", name) for name in ("weak", "strong", "skewed", "inverse")),
    }
    valid_cohort = read_cohort(spark, f"{tmp_path}/train")
    assert valid_cohort.score_names == make_cohort(spark, train).score_names
    assert sorted(row.id for row in valid_cohort.rows.collect()) == list(
        Dense.of(train).ids
    )
    assert not read_cohort(spark, f"{tmp_path}/test").labelled
    assert "Exchange" not in physical_plan(valid_cohort.people())
    with feature_table(valid_cohort) as table:
        assert table.height == 40


def test_validation_reports_missing_column_before_writing(spark, tmp_path):
    with pytest.raises(MissingColumnError, match="'c'"):
        validate_cohorts(
            make_cohort(spark, TINY_COHORT),
            make_cohort(spark, pa.table(TINY_COHORT).drop_columns("c")),
            str(tmp_path),
        )
    assert not list(tmp_path.iterdir())
