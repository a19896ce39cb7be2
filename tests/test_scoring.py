"""Tests for scoring new cohorts with fitted and stored models."""

import math

import pyarrow as pa
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer

from tests.support import assert_same_rows, make_cohort, generate_people
from widescore import (
    Boosting,
    Cohort,
    Forest,
    InputError,
    Inputs,
    Logistic,
    MissingColumnError,
    Pca,
    Pls,
    Recipe,
    RiskModel,
    feature_table,
    fit,
)
from widescore.models import stored_terms
from widescore.models.pipeline import RiskClassifier

TERMS_SCHEMA = "model_name string, feature string, center double, spread double, coefficient double"


@pytest.mark.parametrize(
    "recipe",
    [
        Recipe(Logistic(), Inputs(screen=0.52, reducer=Pls(2))),
        Recipe(Forest(n_trees=11, max_depth=3)),
        Recipe(Boosting(n_trees=3, max_depth=2), Inputs(reducer=Pca(3))),
    ],
    ids=["linear", "forest", "boosting"],
)
def test_save_load_round_trip_preserves_predictions(spark, tmp_path, recipe):
    with feature_table(make_cohort(spark, generate_people())) as table:
        model = fit(table, recipe)
    model.save(spark, str(tmp_path))
    test = generate_people(30, seed=9).drop_columns("breast_cancer")
    reordered = make_cohort(spark, test.select(test.column_names[::-1]))
    assert sorted(
        RiskModel.load(spark, str(tmp_path)).score(reordered).collect()
    ) == sorted(model.score(make_cohort(spark, test)).collect())


def test_risk_classifier_works_as_spark_pipeline_stage(spark, tmp_path):
    people_df = spark.createDataFrame(generate_people())
    recipe = Recipe(
        Logistic(), Inputs(features=("strong", "inverse", "predicted_ancestry_EUR"))
    )
    drop_skewed = SQLTransformer(statement="SELECT * EXCEPT (skewed) FROM __THIS__")
    Pipeline(stages=[drop_skewed, RiskClassifier(recipe)]).fit(people_df).save(
        f"{tmp_path}/pipeline"
    )
    transformed_df = PipelineModel.load(f"{tmp_path}/pipeline").transform(people_df)
    assert transformed_df.count() == people_df.count()

    cohort = Cohort.from_columns(people_df.drop("skewed"))
    with feature_table(cohort) as table:
        expected_df = (
            fit(table, recipe)
            .score(cohort)
            .selectExpr("id", "probability AS breast_cancer_prob")
        )
    assert_same_rows(
        transformed_df.select(expected_df.columns).dropDuplicates(["id"]), expected_df
    )


def test_load_from_empty_directory_raises_input_error(spark, tmp_path):
    with pytest.raises(InputError, match="No model"):
        RiskModel.load(spark, str(tmp_path))


def test_scoring_requires_only_features_used_by_model(spark):
    with feature_table(make_cohort(spark, generate_people())) as table:
        model = fit(
            table,
            Recipe(Logistic(), Inputs(features=("weak", "predicted_ancestry_EUR"))),
        )
    ancestries = ["EUR", "AFR", "eur", "EUR"]
    test = pa.table(
        {
            "id": [1, 2, 3, 4],
            "predicted_ancestry": ancestries,
            "weak": [1, 1, 1, math.nan],
        }
    )
    scored = sorted(model.score(make_cohort(spark, test)).collect())
    assert [(row.status, row.bad_column) for row in scored[1:]] == [
        ("ok", None),
        ("unseen_ancestry", "predicted_ancestry"),
        ("bad_score", "weak"),
    ]
    assert scored[0].probability == pytest.approx(
        1 / (1 + math.exp(-sum(model.coefficients().values())))
    )
    assert [row.probability for row in scored[2:]] == [None, None]
    with pytest.raises(MissingColumnError, match="'weak'"):
        model.score(make_cohort(spark, test.drop_columns("weak")))


@pytest.fixture
def people_and_terms(spark):
    people = {
        "id": [1, 2, 3, 4, 5, 5],
        "predicted_ancestry": ["EUR", "AFR", "SAS", "EUR", "EAS", "EAS"],
        "x": [3.0, 1e308, 3.0, math.inf, 1.0, 1.0],
        "y": [None, 1e308, 0.0, 0.0, -1e300, -1e300],
    }
    terms = [
        ("plain", "intercept", 0.0, 1.0, -1.0),
        ("plain", "x", 1.0, 0.0, 0.5),
        ("plain", "predicted_ancestry_EUR", 0.5, 0.25, 1.0),
        ("overflowing", "x", 0.0, 1e-9, 1.0),
        ("overflowing", "y", 0.0, 1e-9, -1.0),
        ("weightless", "x", 0.0, 1.0, 0.0),
        ("unknown feature", "z", 0.0, 1.0, 1.0),
        ("bad number", "intercept", 0.0, math.inf, 1.0),
    ]
    return make_cohort(spark, people), spark.createDataFrame(terms, TERMS_SCHEMA)


def test_stored_models_return_expected_probabilities(people_and_terms):
    probabilities_by_model = {}
    for row in sorted(stored_terms.score_with_all_models(*people_and_terms).collect()):
        probabilities_by_model.setdefault(row.model_name, []).append(row.probability)
    assert probabilities_by_model == {
        "plain": [
            pytest.approx(1 / (1 + math.exp(-2))),
            1.0,
            None,
            None,
            pytest.approx(1 / (1 + math.exp(3))),
        ],
        "overflowing": [None, 0.5, None, None, 1.0],
        "weightless": [0.5, 0.5, None, None, 0.5],
        "unknown feature": [None] * 5,
        "bad number": [None] * 5,
    }


def test_large_finite_terms_are_not_clipped(spark):
    cohort = make_cohort(
        spark, {"id": [1], "predicted_ancestry": ["EUR"], "x": [5e300], "y": [2e300]}
    )
    terms_df = spark.createDataFrame(
        [("m", "x", 0.0, 1.0, 1.0), ("m", "y", 0.0, 1.0, -1.0)], TERMS_SCHEMA
    )
    assert stored_terms.score_with_all_models(cohort, terms_df).first().probability == 1


def test_batched_model_scoring_matches_single_batch(people_and_terms, monkeypatch):
    single_batch_df = stored_terms.score_with_all_models(*people_and_terms)
    monkeypatch.setattr(stored_terms, "MAX_TERMS_AT_ONCE", 4)
    assert_same_rows(
        stored_terms.score_with_all_models(*people_and_terms), single_batch_df
    )


def test_model_without_terms_returns_null_probabilities(people_and_terms):
    cohort, terms_df = people_and_terms
    scored_df = cohort.rows.select(
        stored_terms.model_probability(terms_df, cohort.score_names, "absent")
    )
    assert set(scored_df.collect()) == {(None,)}
