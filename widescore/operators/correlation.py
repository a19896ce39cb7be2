"""Pairwise feature correlations, for identifying related and redundant scores."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, nanvl, posexplode

from widescore.functions.columns import name_at
from widescore.operators.features import FeatureTable
from widescore.operators.scaling import fit_scaler
from widescore.session import create_local_dataframe


def compute_correlations(table: FeatureTable) -> DataFrame:
    """Compute the Pearson correlation of each distinct feature pair; null if either feature is constant.

    Correlations are derived from the covariance matrix, which avoids a self-join.
    """
    matrix = np.full((table.width, table.width), np.nan)
    if table.height:
        covariance = fit_scaler(table, pairwise=True).covariance()[:-1, :-1]
        norms = np.sqrt(np.outer(covariance.diagonal(), covariance.diagonal()))
        np.divide(covariance, norms, out=matrix, where=norms > 0)
    rows = (
        (name, i, matrix[i, i + 1 :].clip(-1, 1)) for i, name in enumerate(table.names)
    )
    return (
        create_local_dataframe(
            table.spark, rows, "feature_a string, place int, with_later array<double>"
        )
        .select("feature_a", "place", posexplode("with_later"))
        .withColumn("later", col("place") + 1 + col("pos"))
        .select(
            "feature_a",
            name_at(table.names, "later").alias("feature_b"),
            nanvl("col", lit(None)).alias("correlation"),
        )
    )
