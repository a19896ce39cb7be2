"""Cohort readers for Parquet tables and CSV files with a common header."""

import csv
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    array_size,
    col,
    format_string,
    get,
    lit,
    nanvl,
    raise_error,
    regexp_count,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import StringType, StructField, StructType

from widescore.cohort import DEFAULT_ROLES, UNIQUE_METADATA, Cohort, Roles
from widescore.errors import InputError, MissingColumnError
from widescore.functions.columns import all_finite, array_literal, quote_identifier
from widescore.sources.csv_fields import (
    parse_double,
    parse_double_array,
    parse_integer,
    null_if_missing,
    split_fields,
)
from widescore.sources.folders import VersionedFolder, is_csv_path

CORRUPT_RECORD_COLUMN = "_unreadable_line"
# A Unicode noncharacter, which should never occur in text.
NO_SEPARATOR = "\uffff"


def read_cohort(spark: SparkSession, path: str, roles: Roles = DEFAULT_ROLES) -> Cohort:
    """Read a cohort from a CSV or Parquet file or folder, or from a versioned table published by a widescore job."""
    if is_csv_path(spark, path):
        return read_csv_cohort(spark, path, roles)
    versions = VersionedFolder(spark, path).current()
    df = spark.read.parquet(*(versions or [path]))
    cohort = Cohort.from_frame(df, roles)
    has_unique_ids = len(versions) == 1 and df.schema[roles.id].metadata.get(
        UNIQUE_METADATA, False
    )
    return replace(cohort, deduplicated=has_unique_ids)


def read_csv_cohort(
    spark: SparkSession,
    path: str,
    roles: Roles = DEFAULT_ROLES,
    strict: bool = False,
    multiline: bool = False,
    integer_ids: bool = False,
) -> Cohort:
    """Read CSV with a header into a cohort with an integer label, string ancestry and double scores.

    IDs are read as strings, so "007" and "7" remain distinct, unless ``integer_ids`` is set.
    Non-numeric values are read as null, and lines that do not match the header get null scores, so
    both are rejected downstream; with ``strict`` they fail the job instead. ``multiline`` allows
    line breaks inside quoted fields, which is slower and makes files non-splittable.
    Files with different headers are rejected; use ``sources.deliveries`` to parse each with its own header.
    """
    header, records = (
        _read_multiline_records(spark, path)
        if multiline
        else _read_single_line_records(spark, path)
    )
    col_indices = {name: index for index, name in enumerate(header)}
    if missing := [
        name for name in (roles.id, roles.ancestry) if name not in col_indices
    ]:
        raise MissingColumnError(missing)
    if len(col_indices) < len(header):
        raise InputError(f"The header of {path} repeats a column name")
    score_names = roles.scores_among(header)
    has_label = roles.label in col_indices
    score_indices = array_literal(map(col_indices.get, score_names), "int")
    # Duplicate detection reads only the ID, so extract it without splitting thousands of fields.
    id_field = get(
        "fields" if multiline else split_fields(col("line"), col_indices[roles.id] + 1),
        col_indices[roles.id],
    )
    fields_df = records.select(
        id_field.alias("id_field"),
        (
            parse_integer(id_field, "bigint")
            if integer_ids
            else null_if_missing(id_field)
        ).alias("id"),
        get("fields", col_indices[roles.ancestry]).alias("ancestry_field"),
        get("fields", col_indices.get(roles.label, -1)).alias("label_field"),
        transform(score_indices, lambda index: get("fields", index)).alias(
            "score_fields"
        ),
        array_size("fields").eqNullSafe(len(header)).alias("fits_header"),
    )
    typed_df = fields_df.withColumn(
        "scores", when(col("fits_header"), parse_double_array(col("score_fields")))
    )
    cohort_df = typed_df.select(
        col("id").alias(roles.id),
        null_if_missing(col("ancestry_field")).alias(roles.ancestry),
        *([_parse_label().alias(roles.label)] if has_label else []),
        _parse_scores(len(score_names), strict).alias("scores"),
    )
    return Cohort.from_lists(cohort_df, score_names, roles)


def ingest_csv(
    spark: SparkSession, csv_path: str, output_path: str, roles: Roles = DEFAULT_ROLES
) -> Cohort:
    """Convert CSV files with integer IDs into a typed table. Nothing is committed if any line fails to parse.

    The slower multiline reader is used only if a line has unbalanced quotes.
    """
    quoted_lines = spark.read.text(csv_path).where(col("value").contains('"'))
    unbalanced_lines = quoted_lines.where(regexp_count("value", lit('"')) % 2 == 1)
    cohort = read_csv_cohort(
        spark,
        csv_path,
        roles,
        strict=True,
        multiline=not unbalanced_lines.isEmpty(),
        integer_ids=True,
    )
    VersionedFolder(spark, output_path).replace(
        cohort.rows.select(cohort.stored_columns())
    )
    return read_cohort(spark, output_path, roles)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``folder``."""
    return spark.read.parquet(get_table_path(folder, name))


def get_table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def _read_single_line_records(
    spark: SparkSession, path: str
) -> tuple[list[str], DataFrame]:
    """Return the header and a DataFrame with each raw ``line`` and its ``fields``.

    Spark's reader skips and validates the headers, but its field splitting is disabled: a single loop
    over a line's fields is several times faster than generated code for thousands of columns.
    """
    lines = spark.read.csv(
        path,
        sep=NO_SEPARATOR,
        quote="",
        header=True,
        enforceSchema=False,
        mode="FAILFAST",
    )
    if not lines.columns:
        raise InputError(f"{path} has no header")
    return next(csv.reader(lines.columns)), lines.toDF("line").withColumn(
        "fields", split_fields(col("line"))
    )


def _read_multiline_records(
    spark: SparkSession, path: str
) -> tuple[list[str], DataFrame]:
    reader = spark.read.options(
        header=True, escape='"', multiLine=True, enforceSchema=False, maxColumns=100_000
    )
    header = reader.csv(path).columns
    schema = StructType(
        [StructField(name, StringType()) for name in (*header, CORRUPT_RECORD_COLUMN)]
    )
    records = reader.csv(path, schema, columnNameOfCorruptRecord=CORRUPT_RECORD_COLUMN)
    fields = ", ".join(map(quote_identifier, header))
    return header, records.selectExpr(
        f"if({CORRUPT_RECORD_COLUMN} IS NULL, array({fields}), NULL) AS fields"
    )


def _parse_label() -> Column:
    return parse_double(col("label_field"))


def _parse_scores(n_scores: int, strict: bool) -> Column:
    """Return the scores with NaN replaced by null. Only the few incomplete rows are processed element by element."""

    def is_parse_failure(field: Column, value: Column) -> Column:
        return value.isNull() & null_if_missing(field).isNotNull()

    is_complete = all_finite("scores", n_scores)
    scores = when(is_complete, col("scores")).otherwise(
        transform("scores", lambda x: nanvl(x, lit(None)))
    )
    if not strict:
        return scores
    is_malformed = (
        ~col("fits_header")
        | col("id").isNull()
        | is_parse_failure(col("label_field"), _parse_label())
        | (
            ~is_complete
            & array_contains(zip_with("score_fields", "scores", is_parse_failure), True)
        )
    )
    error_message = format_string(
        "The CSV line with id '%s' does not fit its header", "id_field"
    )
    return when(is_malformed, raise_error(error_message)).otherwise(scores)
