"""Validate the train and test cohorts before modelling, splitting them into valid and quarantined records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from widescore.cohort import Cohort
from widescore.functions.columns import quote_identifier
from widescore.operators.features import feature_table
from widescore.operators.profiling import union_by_dataset
from widescore.operators.validation import (
    OK,
    bad_column,
    validate_scoring_cohort,
    is_ok,
)
from widescore.session import cached, map_concurrently
from widescore.sources.folders import VersionedFolder


def validate_cohorts(train: Cohort, test: Cohort, output: str) -> DataFrame:
    """Write ``train``, ``test`` and ``quarantine`` as one version of ``output`` and return all validation results.

    The first two tables hold one row per valid id and can be passed to any other job. Test ancestries
    must appear in the valid training records. Nothing is written if ``test`` is missing a score column.
    """
    cohorts = {"train": train, "test": test.with_scores(train.score_names)}
    with feature_table(train) as table, cached(
        validate_scoring_cohort(test, table.space)
    ) as validated_test_df:
        validated_dfs = {"train": table.checked, "test": validated_test_df}
        output_dfs = {
            name: validated_dfs[name]
            .where(is_ok())
            .select(*cohort.stored_columns(unique_ids=True), "n_copies")
            for name, cohort in cohorts.items()
        }
        output_dfs["quarantine"] = (
            union_by_dataset(validated_dfs)
            .where(~is_ok())
            .select("*", bad_column(table.space))
        )
        with VersionedFolder(train.spark, output).new_version() as version_path:
            map_concurrently(
                train.spark,
                lambda name: output_dfs[name].write.parquet(f"{version_path}/{name}"),
                output_dfs,
                len(output_dfs),
            )
    written_dfs = {
        name: train.spark.read.schema(df.schema).parquet(f"{version_path}/{name}")
        for name, df in output_dfs.items()
    }
    result_columns = (
        col(quote_identifier(train.roles.id)).alias("id"),
        "n_copies",
        lit(OK).alias("status"),
    )
    valid_df = union_by_dataset(
        {name: written_dfs[name].select(*result_columns) for name in cohorts}
    )
    return valid_df.unionByName(
        written_dfs["quarantine"].select(*valid_df.columns, "bad_column"),
        allowMissingColumns=True,
    )
