import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests import brute_force
from widescore.operators import auc


@pytest.fixture(scope="module")
def predictions() -> pa.Table:
    """Predictions skewed toward one model; the others have tied, constant or extreme values, or no cases."""
    rng = np.random.default_rng(1)
    scores_by_model = {
        "hot": rng.normal(size=700),
        "tied": rng.integers(-2, 3, 120) * -1.0,
        "constant": np.full(40, 0.25),
        "extreme": rng.choice([-1e308, -0.0, 0.0, 5e-324, 1e308], 40),
        "controls": rng.random(10),
    }
    models = np.repeat(
        list(scores_by_model), [len(scores) for scores in scores_by_model.values()]
    )
    labels = (rng.random(len(models)) < 0.3) & (models != "controls")
    return pa.table(
        {
            "model": models,
            "value": np.concatenate(list(scores_by_model.values())),
            "label": labels.astype(int),
        }
    )


def test_grouped_auc_matches_brute_force(spark, predictions, at_any_size):
    result = auc.grouped_auc(spark.createDataFrame(predictions), ["model"], "value")
    rows_by_model = {row.model: row for row in result.collect()}
    assert rows_by_model.pop("controls").auc is None
    assert rows_by_model["constant"].auc == 0.5
    for model, group in (
        predictions.to_pandas().query("model != 'controls'").groupby("model")
    ):
        assert rows_by_model[model].auc == brute_force.auc(
            group.value.to_numpy(), group.label.to_numpy()
        )
        assert (rows_by_model[model].n_cases, rows_by_model[model].n_controls) == (
            group.label.sum(),
            (1 - group.label).sum(),
        )


def test_pair_counts_do_not_overflow(spark):
    large_count = 10**11
    assert auc._count_concordant_pairs(
        np.array([0, large_count]), np.array([large_count, large_count])
    ) == (large_count, 2 * large_count, 3 * large_count**2)
    counts = [
        ("all", 0, large_count, 3 * large_count),
        ("all", 1, 3 * large_count, large_count),
    ]
    range_counts_df = spark.createDataFrame(
        counts, "g string, place int, n_cases long, n_controls long"
    )
    tied_df = range_counts_df.withColumn(
        "half_wins", col("n_cases").cast(auc.PAIR_COUNT_TYPE) * col("n_controls")
    )
    assert auc._finalize_auc(tied_df, ["g"], "place").first().auc == 0.75


@given(st.lists(st.tuples(st.integers(0, 9), st.integers(0, 9)), min_size=1))
def test_reversing_order_swaps_concordant_and_discordant_pairs(counts):
    cases, controls = np.array(counts).T
    n_cases, n_controls, doubled_u_statistic = auc._count_concordant_pairs(
        cases, controls
    )
    assert (
        doubled_u_statistic
        + auc._count_concordant_pairs(cases[::-1], controls[::-1])[2]
        == 2 * n_cases * n_controls
    )
