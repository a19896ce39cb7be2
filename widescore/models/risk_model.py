"""A fitted model with everything needed to score a new cohort from its raw columns."""

import io
import json
from collections.abc import Callable
from dataclasses import asdict, dataclass, replace
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_repeat, col, lit, when

from widescore.cohort import Cohort, Roles
from widescore.errors import InputError
from widescore.functions.arrays import map_lists
from widescore.models.linear import LinearModel
from widescore.models.stored_terms import INTERCEPT
from widescore.models.trees import Ensemble
from widescore.operators.encoding import FeatureSpace
from widescore.operators.scaling import Projection
from widescore.operators.validation import bad_column, validate_scoring_cohort, is_ok
from widescore.session import create_local_dataframe
from widescore.sources.folders import VersionedFolder

PARTS_SCHEMA = "part string, content binary"
TREES_DIR = "_trees"


@dataclass(frozen=True, eq=False)
class RiskModel:
    """A fitted classifier with the vocabulary, feature order, scaling and components it was trained with."""

    space: FeatureSpace
    projection: Projection
    predictor: LinearModel | Ensemble

    @property
    def feature_names(self) -> tuple[str, ...]:
        """Names of the features the model uses."""
        names = self.space.names
        return tuple(names[position] for position in self.projection.positions)

    def block_scorer(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that computes a linear model's case probabilities for a block of ``space`` features.

        The closure captures only the model parameters, so tasks need not import the rest of the library or MLlib.
        """
        linear_model, projection = self.predictor, self.projection
        if projection.rotation is not None:
            linear_model = LinearModel(
                projection.rotation @ linear_model.coefficients, linear_model.intercept
            )
            projection = projection.rotated(None)
        return lambda features: linear_model.probabilities(projection(features))

    def with_probability(
        self, df: DataFrame, features: Column, is_scorable: Column, output_col: str
    ) -> DataFrame:
        """Add the case probability, computed from the ``features`` of ``space``, to a batch or streaming DataFrame.

        Rows that fail ``is_scorable`` get a null probability and may contain invalid features.
        """
        n_features = len(self.space.names)
        features = when(is_scorable, features).otherwise(
            array_repeat(lit(0.0), n_features)
        )
        if isinstance(self.predictor, LinearModel):
            scorer = self.block_scorer()
            probability = map_lists(
                lambda block: scorer(block)[:, None], features, n_features
            )[0]
            return df.withColumn(output_col, when(is_scorable, probability))
        scored_df = self.predictor.with_probability(
            df, map_lists(self.projection, features, n_features), "_probability"
        )
        return scored_df.withColumn(
            output_col, when(is_scorable, col("_probability"))
        ).drop("_probability")

    def score(self, cohort: Cohort) -> DataFrame:
        """Return each person's ``id``, ``n_copies``, ``status``, ``bad_column`` and, for status 'ok', ``probability``.

        Columns are matched by name, and only those the model uses have to be present and finite.
        """
        model = self.trimmed()
        validated_df = validate_scoring_cohort(cohort, model.space)
        scored_df = model.with_probability(
            validated_df, model.space.features(), is_ok(), "probability"
        )
        return scored_df.select(
            "id", "n_copies", "status", bad_column(model.space), "probability"
        )

    def coefficients(self, standardized: bool = False) -> dict[str, float]:
        """Return a linear model's intercept and log-odds per unit of each feature (scaled, if ``standardized``)."""
        if not isinstance(self.predictor, LinearModel):
            raise InputError("Only a linear model has coefficients")
        weights = self.predictor.coefficients
        intercept = self.predictor.intercept
        if self.projection.rotation is not None:
            weights = self.projection.rotation @ weights
        if not standardized:
            weights = weights / self.projection.spread
            intercept -= float(self.projection.center @ weights)
        return {**dict(zip(self.feature_names, weights.tolist())), INTERCEPT: intercept}

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a new version at ``path``."""
        with VersionedFolder(spark, path).new_version() as folder:
            self.write(spark, folder)

    def write(self, spark: SparkSession, folder: str) -> None:
        """Write a small table of JSON metadata and NumPy arrays, plus any trees, to a new folder without pickling."""
        metadata = {"space": asdict(self.space)}
        arrays = {
            name: values
            for name, values in vars(self.projection).items()
            if values is not None
        }
        if isinstance(self.predictor, LinearModel):
            metadata["intercept"] = self.predictor.intercept
            arrays["coefficients"] = self.predictor.coefficients
        else:
            metadata["ensemble"] = {
                name: value
                for name, value in vars(self.predictor).items()
                if name != "folder"
            }
        parts = [
            ("description", json.dumps(metadata).encode()),
            *zip(arrays, map(_to_npy, arrays.values())),
        ]
        create_local_dataframe(spark, parts, PARTS_SCHEMA).write.parquet(folder)
        if isinstance(self.predictor, Ensemble):
            self.predictor.copy_to(spark, f"{folder}/{TREES_DIR}")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the latest model saved at ``path``. No training data is needed, and trees are loaded lazily."""
        if not (versions := VersionedFolder(spark, path).current()):
            raise InputError(f"No model has been saved at {path}")
        parts = dict(
            spark.read.schema(PARTS_SCHEMA).parquet(versions[-1]).dropna().collect()
        )
        if "description" not in parts:
            raise InputError(f"What has been saved at {path} is no model")
        metadata = json.loads(parts.pop("description"))
        arrays = {
            name: np.load(io.BytesIO(content), allow_pickle=False)
            for name, content in parts.items()
        }
        roles = Roles(**metadata["space"].pop("roles"))
        space = FeatureSpace(
            **{name: tuple(values) for name, values in metadata["space"].items()},
            roles=roles,
        )
        projection = Projection(
            arrays["positions"],
            arrays["center"],
            arrays["spread"],
            arrays.get("rotation"),
        )
        if "coefficients" in arrays:
            return cls(
                space,
                projection,
                LinearModel(arrays["coefficients"], metadata["intercept"]),
            )
        return cls(
            space,
            projection,
            Ensemble(f"{versions[-1]}/{TREES_DIR}", **metadata["ensemble"]),
        )

    def trimmed(self) -> Self:
        """Return an equivalent model with unused features pruned from its feature space."""
        projection = replace(
            self.projection, positions=np.arange(len(self.projection.positions))
        )
        return replace(
            self, space=self.space.keep(self.feature_names), projection=projection
        )


def _to_npy(values: np.ndarray) -> bytes:
    buffer = io.BytesIO()
    np.save(buffer, values, allow_pickle=False)
    return buffer.getvalue()
