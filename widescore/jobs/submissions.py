"""Export predictions as one CSV submission per model."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from widescore.cohort import DEFAULT_ROLES, Roles
from widescore.operators.evaluation import check_probability_range
from widescore.sources.folders import VersionedFolder
from widescore.sources.predictions import (
    FOLDER_COLUMN,
    folder_name,
    read_predictions,
    write_named_predictions,
)

log = logging.getLogger(__name__)

MAX_LOGGED_REJECTIONS = 20


@dataclass(frozen=True)
class Export:
    """A published export, with CSV folders in ``path/submissions`` and validation results in ``path/models``."""

    spark: SparkSession
    path: str
    roles: Roles

    def models(self) -> DataFrame:
        """Return each model's invalid value counts, ``passed`` flag and output folder name."""
        return self.spark.read.parquet(f"{self.path}/models")

    def refused(self) -> DataFrame:
        return self.models().where(~col("passed")).drop("passed", FOLDER_COLUMN)

    def read_back(self) -> DataFrame:
        """Read the exported predictions, restoring each row's original model name."""
        exported_df = read_predictions(
            self.spark, f"{self.path}/submissions", self.roles, named=True
        )
        return exported_df.join(self.models(), FOLDER_COLUMN).select(
            "model_name", self.roles.id, self.roles.probability
        )


def export_submissions(
    predictions: DataFrame,
    output: str,
    roles: Roles = DEFAULT_ROLES,
    single_file: bool = False,
) -> Export:
    """Export the distinct (id, probability) pairs of each model whose predictions are all valid probabilities.

    Any previous export is fully replaced. Validation results are written first so Spark knows their
    actual size and can broadcast them if small, or otherwise split skewed join partitions for large models.
    """
    with VersionedFolder(
        predictions.sparkSession, output
    ).new_version() as version_path:
        export = Export(predictions.sparkSession, version_path, roles)
        check_probability_range(predictions).withColumn(
            FOLDER_COLUMN, folder_name("model_name")
        ).write.parquet(f"{version_path}/models")
        valid_df = predictions.join(
            export.models().where("passed"), "model_name", "left_semi"
        )
        deduplicated_df = valid_df.select("model_name", "id", "probability").distinct()
        write_named_predictions(
            deduplicated_df,
            "model_name",
            f"{version_path}/submissions",
            roles,
            single_file,
        )
    for rejected_model in export.refused().take(MAX_LOGGED_REJECTIONS):
        log.warning("Refused for invalid probabilities: %s", rejected_model.asDict())
    log.info(
        "The submissions are in %s/submissions, and every model's verdict in %s/models",
        version_path,
        version_path,
    )
    return export
