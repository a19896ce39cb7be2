"""``pyspark.ml`` stages that wrap recipes for use in a ``Pipeline`` or with Spark's hyperparameter tuners."""

from typing import Self

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat

from widescore.cohort import DEFAULT_ROLES, Cohort, Roles, packed
from widescore.functions.columns import all_finite, is_in_set, quote_identifier
from widescore.models.recipes import Recipe
from widescore.models.risk_model import RiskModel
from widescore.models.training import fit
from widescore.operators.encoding import indicators
from widescore.operators.features import feature_table


class RiskClassifierModel(Model, MLWritable, MLReadable):
    """Adds the case probability to a batch or streaming DataFrame with a column per score; null for unscorable rows."""

    def __init__(self, model: RiskModel | None = None):
        super().__init__()
        self.model = model

    def _transform(self, dataset: DataFrame) -> DataFrame:
        model = self.model.trimmed()
        space = model.space
        ancestry = col(quote_identifier(space.roles.ancestry))
        scores = packed(dataset, space.scores)
        is_scorable = is_in_set(space.roles.ancestry, space.levels) & all_finite(
            scores, len(space.scores)
        )
        features = concat(scores, indicators(space.indicated, ancestry))
        return model.with_probability(
            dataset, features, is_scorable, space.roles.probability
        )

    def write(self) -> MLWriter:
        return _RiskModelWriter(self)

    @classmethod
    def read(cls) -> MLReader[Self]:
        return _RiskModelReader(cls)


class RiskClassifier(Estimator[RiskClassifierModel]):
    """Cleans and encodes a labelled DataFrame with a column per score, and fits a recipe on it."""

    recipe = Param(
        Params._dummy(), "recipe", "the classifier and the preparation of its inputs"
    )

    def __init__(self, recipe: Recipe, roles: Roles = DEFAULT_ROLES):
        super().__init__()
        self._set(recipe=recipe)
        self.roles = roles

    def _fit(self, dataset: DataFrame) -> RiskClassifierModel:
        with feature_table(Cohort.from_columns(dataset, self.roles)) as table:
            return RiskClassifierModel(fit(table, self.getOrDefault(self.recipe)))


class _RiskModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.model.save(self.sparkSession, f"{path}/data")


class _RiskModelReader(DefaultParamsReader):
    def load(self, path: str) -> RiskClassifierModel:
        stage = super().load(path)
        stage.model = RiskModel.load(self.sparkSession, f"{path}/data")
        return stage
