"""Ingest and score delivered CSV files. Both jobs are incremental and idempotent."""

import math
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from widescore.cohort import DEFAULT_ROLES, NAMES_METADATA, Cohort, Roles
from widescore.errors import InputError
from widescore.functions.columns import checked_probability
from widescore.models.stored_terms import (
    PRODUCTION_MODEL,
    model_probability,
    unscorable_reason,
)
from widescore.operators.validation import OK, is_ok
from widescore.session import cached, map_concurrently, run_concurrently
from widescore.sources.deliveries import parse_lines
from widescore.sources.folders import VersionedFolder
from widescore.sources.predictions import write_named_predictions

LINE_KEY = ["file_name", "line_no"]
LINE_KEY_SCHEMA = "file_name string, line_no bigint"
SCORED_SCHEMA = f"{LINE_KEY_SCHEMA}, id bigint, probability double"
UNSCORED_SCHEMA = f"{LINE_KEY_SCHEMA}, id bigint, line_text string, reason string"

# Below this size, a batch's startup overhead exceeds the cost of reprocessing it.
LINES_PER_WAVE = 20_000
# Cap the number of batches, since each one rescans the input.
MAX_WAVES = 8


def ingest(
    lines: DataFrame,
    output: str,
    score_names: Sequence[str],
    roles: Roles = DEFAULT_ROLES,
) -> DataFrame:
    """Append new lines to the ``train``, ``test`` and ``quarantine`` tables under ``output``.

    Valid lines go to ``train`` if their header includes the label, and to ``test`` otherwise. Return all
    lines in the three tables with their status. Raise ``InputError`` if an existing table has different scores.
    """
    spark = lines.sparkSession
    folders = {
        name: VersionedFolder(spark, f"{output}/{name}")
        for name in ("train", "test", "quarantine")
    }
    for target in (folders["train"], folders["test"]):
        if target.current() and target.read().schema["scores"].metadata[
            NAMES_METADATA
        ] != list(score_names):
            raise InputError(
                f"{target.path} holds other scores than these files; load them into a new folder"
            )
    new_lines = _drop_processed_lines(
        lines,
        (
            folder.read(LINE_KEY_SCHEMA)
            for folder in folders.values()
            if folder.current()
        ),
    )
    destination = (
        when(~is_ok(), "quarantine").when(col("labelled"), "train").otherwise("test")
    )
    routing_columns = {
        "destination": destination,
        "line_text": when(~is_ok(), col("line_text")),
    }
    with cached(
        parse_lines(new_lines, score_names, roles).withColumns(routing_columns)
    ) as parsed_df:
        columns = {
            "train": Cohort(
                parsed_df, tuple(score_names), True, roles
            ).stored_columns(),
            "test": Cohort(
                parsed_df, tuple(score_names), False, roles
            ).stored_columns(),
            "quarantine": ["line_text", "status"],
        }
        output_dfs = {
            name: parsed_df.where(col("destination") == name).select(
                *LINE_KEY, *columns[name]
            )
            for name in folders
        }
        nonempty_destinations = [
            row.destination
            for row in parsed_df.select("destination").distinct().collect()
        ]
        map_concurrently(
            spark,
            lambda name: folders[name].append(output_dfs[name]),
            nonempty_destinations,
            len(folders),
        )
    train_df, test_df, quarantine_df = (
        folder.read(output_dfs[name].schema) for name, folder in folders.items()
    )
    valid_df = train_df.unionByName(test_df, allowMissingColumns=True).withColumn(
        "status", lit(OK)
    )
    return valid_df.unionByName(
        quarantine_df.drop("line_text"), allowMissingColumns=True
    ).select(
        *LINE_KEY,
        "status",
        roles.id,
        roles.ancestry,
        roles.label,
        col("scores").alias("scores", metadata={}),
    )


def score_deliveries(
    lines: DataFrame,
    terms: DataFrame,
    output: str,
    score_names: Sequence[str],
    model_name: str = PRODUCTION_MODEL,
    roles: Roles = DEFAULT_ROLES,
) -> DataFrame:
    """Score delivered lines with a stored model and return every parseable line with its probability or null.

    Files are processed in batches. Each batch commits one version under ``output``, containing a CSV folder
    per input file in ``predictions``, the scored lines in ``scored``, and rejected lines with a reason in
    ``quarantine``. An interrupted batch commits nothing, and completed batches are skipped on rerun.
    """
    folder = VersionedFolder(lines.sparkSession, output)
    processed_keys = (
        [
            folder.read(LINE_KEY_SCHEMA, table_name)
            for table_name in ("scored", "quarantine")
        ]
        if folder.current()
        else []
    )
    new_lines = _drop_processed_lines(lines, processed_keys)
    probability = model_probability(terms, score_names, model_name, roles)
    n_batches = min(MAX_WAVES, math.ceil(new_lines.count() / LINES_PER_WAVE))
    for batch_index in range(n_batches):
        batch_lines = new_lines.where(
            pmod(xxhash64("file_name"), lit(n_batches)) == batch_index
        )
        _publish_wave(
            parse_lines(batch_lines, score_names, roles).withColumn(
                "probability", probability
            ),
            folder,
            roles,
        )
    unscorable_df = (
        folder.read(UNSCORED_SCHEMA, "quarantine")
        .dropna(subset="id")
        .select(*LINE_KEY, "id")
    )
    result_df = folder.read(SCORED_SCHEMA, "scored").unionByName(
        unscorable_df, allowMissingColumns=True
    )
    return result_df.withColumnRenamed("probability", roles.probability)


def _publish_wave(batch_df: DataFrame, folder: VersionedFolder, roles: Roles) -> None:
    is_unscored = col("probability").isNull()
    result_df = batch_df.select(
        *LINE_KEY,
        "id",
        when(~is_unscored, checked_probability(col("probability"))).alias(
            "probability"
        ),
        when(is_unscored, col("line_text")).alias("line_text"),
        when(~is_ok(), col("status"))
        .when(is_unscored, unscorable_reason())
        .alias("reason"),
    )
    with cached(result_df):
        if not result_df.count():
            return
        scored_df = result_df.where(~is_unscored).drop("line_text", "reason")
        with folder.new_version(full=False) as version_path:
            run_concurrently(
                folder.spark,
                lambda: write_named_predictions(
                    scored_df, "file_name", f"{version_path}/predictions", roles
                ),
                lambda: scored_df.write.parquet(f"{version_path}/scored"),
                lambda: result_df.where(is_unscored)
                .drop("probability")
                .write.parquet(f"{version_path}/quarantine"),
            )


def _drop_processed_lines(
    lines: DataFrame, processed_keys: Iterable[DataFrame]
) -> DataFrame:
    """Drop lines processed by previous runs. Headers are never marked as processed, so new lines can still be parsed."""
    processed_keys = list(processed_keys)
    return (
        lines.join(reduce(DataFrame.union, processed_keys), LINE_KEY, "left_anti")
        if processed_keys
        else lines
    )
