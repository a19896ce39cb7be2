"""Parsing of delivered CSV files that may have different headers and malformed records.

Spark's CSV reader applies one header to all files and does not report the location of bad lines.
Deliveries are therefore loaded as a table of ``file_name``, ``line_no`` and ``line_text``. Each
line is joined to its file's header and parsed with built-in expressions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_position,
    array_size,
    arrays_zip,
    col,
    count_if,
    exists,
    explode,
    expr,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    replace,
    row_number,
    transform,
    url_decode,
    when,
)

from widescore.cohort import DEFAULT_ROLES, Roles
from widescore.functions.columns import array_literal
from widescore.operators.validation import OK, is_ok
from widescore.plans.segments import sum_preceding
from widescore.session import new_scratch_path
from widescore.sources.csv_fields import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    parse_integer,
    null_if_missing,
    split_fields,
)
from widescore.sources.folders import is_csv_path

# Lines are joined to their header in chunks of this size so that large files do not skew the join.
LINES_PER_STRETCH = 4096


def read_deliveries(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines table from ``path``, which contains either that table as Parquet or the raw CSV files.

    CSV lines are numbered once and staged in a scratch table, so header lookups do not rescan all the text.
    """
    if not is_csv_path(spark, path):
        return spark.read.parquet(path)
    lines = read_numbered_lines(spark, path)
    staging_path = new_scratch_path(spark, "lines")
    lines.write.parquet(staging_path)
    return spark.read.schema(lines.schema).parquet(staging_path)


def read_numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files in a folder as one row per line, numbered from 1 within each file.

    Large files are read in multiple splits. Lines are numbered within their split and offset by the
    line counts of the preceding splits.
    """
    lines = spark.read.text(folder, lineSep="\n").select(
        url_decode(replace("_metadata.file_name", lit("+"), lit("%2B"))).alias(
            "file_name"
        ),
        col("_metadata.file_block_start").alias("split"),
        col("value").alias("line_text"),
    )
    split_keys = ["file_name", "split"]
    line_offset = sum_preceding(
        "count", Window.partitionBy("file_name").orderBy("split")
    ).alias("earlier")
    split_line_no = row_number().over(
        Window.partitionBy(split_keys).orderBy("read_order")
    )
    return (
        lines.withColumn("read_order", monotonically_increasing_id())
        .withColumn("within", split_line_no)
        .join(
            lines.groupBy(split_keys).count().select(*split_keys, line_offset),
            split_keys,
        )
        .select(
            "file_name", (col("earlier") + col("within")).alias("line_no"), "line_text"
        )
    )


def discover_score_columns(
    lines: DataFrame, prefix: str, roles: Roles = DEFAULT_ROLES
) -> tuple[str, ...]:
    """Return the score columns in any valid header: those that start with ``prefix`` and have no other role."""
    names = (
        _parse_valid_headers(lines)
        .select(explode("names").alias("name"))
        .where(col("name").startswith(prefix))
    )
    return roles.scores_among(row.name for row in names.distinct().collect())


def parse_lines(
    lines: DataFrame, score_names: Sequence[str], roles: Roles = DEFAULT_ROLES
) -> DataFrame:
    """Parse non-empty data lines, adding ``status`` and ``labelled`` (whether the header has a label column).

    The status is the first match among 'bad_header', 'malformed' (invalid quoting or wrong field
    count), 'bad_value' and 'ok'. For 'ok' lines, ``id``, ``ancestry``, ``label`` and ``scores``
    are populated, with null for missing values and for columns absent from the file.
    """
    names = col("names")

    def get_column_index(name: Column | str) -> Column:
        return (array_position(names, name) - 1).cast("int")

    layouts = (
        _parse_valid_headers(lines)
        .where(array_contains(names, roles.id))
        .select(
            "file_name",
            array_size(names).alias("n_columns"),
            get_column_index(roles.id).alias("id_place"),
            get_column_index(roles.ancestry).alias("ancestry_place"),
            get_column_index(roles.label).alias("label_place"),
            transform(array_literal(score_names, "string"), get_column_index).alias(
                "score_places"
            ),
        )
    )

    def get_field(index: Column | str) -> Column:
        return null_if_missing(get("fields", index))

    parsed_df = _join_headers(lines, layouts, "left").withColumns(
        {
            "id": parse_integer(get_field("id_place"), "bigint"),
            "ancestry": get_field("ancestry_place"),
            "label": parse_integer(get_field("label_place"), "int"),
            "scores": transform("score_places", get_field),
        }
    )
    has_bad_value = (
        col("id").isNull()
        | (col("label").isNull() & get_field("label_place").isNotNull())
        | exists("scores", lambda score: ~score.rlike(DECIMAL_PATTERN))
    )
    status = (
        when(col("n_columns").isNull(), "bad_header")
        .when(~array_size("fields").eqNullSafe(col("n_columns")), "malformed")
        .when(has_bad_value, "bad_value")
        .otherwise(OK)
    )
    return parsed_df.withColumn("status", status).select(
        "file_name",
        "line_no",
        "line_text",
        "status",
        (col("label_place") >= 0).alias("labelled"),
        *(when(is_ok(), col(name)).alias(name) for name in ("id", "ancestry", "label")),
        when(is_ok(), col("scores").try_cast("array<double>")).alias("scores"),
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Return the file count, value counts by type and inferred type for each column in a valid header."""
    headers = _parse_valid_headers(lines)
    is_valid_row = (array_size("fields") == array_size("names")) & (
        col("text") != col("header")
    )
    cells = _join_headers(lines, headers, "inner").select(
        inline(when(is_valid_row, arrays_zip("names", "fields")))
    )
    field = col("fields")
    count_columns = ("n_files", "n_missing", "n_integer", "n_decimal", "n_text")
    type_code = (
        when(null_if_missing(field).isNull(), 1)
        .when(field.rlike(INTEGER_PATTERN), 2)
        .when(field.rlike(DECIMAL_PATTERN), 3)
        .otherwise(4)
    )
    inferred_type = (
        when(col("n_text") > 0, "text")
        .when((col("n_decimal") > 0) | (col("n_integer") == 0), "numeric")
        .otherwise("integer")
    )
    return (
        cells.select(col("names").alias("column_name"), type_code.alias("kind"))
        .unionByName(
            headers.select(explode("names").alias("column_name"), lit(0).alias("kind"))
        )
        .groupBy("column_name")
        .agg(
            *(
                count_if(col("kind") == code).alias(name)
                for code, name in enumerate(count_columns)
            )
        )
        .withColumn("inferred_type", inferred_type)
    )


def _strip_trailing_cr() -> Column:
    return expr(r"TRIM(TRAILING '\r' FROM line_text)")


def _parse_valid_headers(lines: DataFrame) -> DataFrame:
    """Return the ``header`` text and column ``names`` of each file whose first line is a valid header."""
    first_lines = lines.where(col("line_no") == 1).select(
        "file_name", _strip_trailing_cr().alias("header")
    )
    headers = first_lines.withColumn("names", split_fields(col("header")))
    return headers.where(
        (col("header") != "")
        & (array_size(array_distinct("names")) == array_size("names"))
    )


def _join_headers(lines: DataFrame, headers: DataFrame, how: str) -> DataFrame:
    """Join non-empty data lines to their file's row in ``headers`` and add ``text`` and ``fields`` columns."""
    data_lines = lines.where(col("line_no") > 1).withColumn(
        "stretch", expr(f"line_no div {LINES_PER_STRETCH}")
    )
    join_keys = ["file_name", "stretch"]
    chunk_headers = data_lines.select(join_keys).distinct().join(headers, "file_name")
    joined_df = data_lines.where(_strip_trailing_cr() != "").join(
        chunk_headers, join_keys, how
    )
    return joined_df.withColumn("text", _strip_trailing_cr()).withColumn(
        "fields", split_fields(col("text"))
    )
