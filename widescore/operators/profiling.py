"""Cohort profiling: shape, label counts, missing values and score distributions."""

import math
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count_distinct,
    count_if,
    exists,
    floor,
    greatest,
    inline,
    isnan,
    isnull,
    least,
    lit,
    posexplode,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from widescore.cohort import Cohort
from widescore.functions.columns import (
    all_finite,
    array_literal,
    count_mean_std,
    is_finite,
    name_at,
)
from widescore.operators.features import task_count
from widescore.plans.matrix import Matrix
from widescore.plans.segments import sum_preceding
from widescore.plans.value_ranges import (
    RANGE_KEYS,
    map_ranges,
    choose_range_count,
    build_sorted_runs,
    merge_value_counts,
)
from widescore.session import cached, checkpointed, create_local_dataframe

QUARTILES = {"q25": 0.25, "median": 0.5, "q75": 0.75}


def union_by_dataset(dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union per-cohort results, tagging each with its cohort name in a leading ``dataset`` column."""
    if len({dict(df.dtypes).get("id") == "string" for df in dfs.values()}) > 1:
        dfs = {
            name: df.withColumn("id", col("id").cast("string"))
            for name, df in dfs.items()
        }
    tagged_dfs = (
        df.select(lit(name).alias("dataset"), "*") for name, df in dfs.items()
    )
    return reduce(DataFrame.unionByName, tagged_dfs)


def shape(cohort: Cohort, train: Cohort) -> DataFrame:
    """Return one row of row, label and column counts, before and after encoding with the ancestries of ``train``."""
    n_indicators = train.rows.agg(
        greatest(count_distinct("ancestry") - 1, lit(0)).cast("int")
    ).scalar()
    return cohort.rows.agg(
        F.count("*").alias("n_rows"), F.count("label").alias("n_labels")
    ).withColumns(
        {
            "n_columns": lit(cohort.n_columns),
            "n_columns_encoded": cohort.n_columns - 1 + n_indicators,
        }
    )


def count_ids(cohorts: Mapping[str, Cohort]) -> DataFrame:
    """Count each cohort's distinct ids, duplicated ids and surplus rows, and the ids shared by all cohorts."""
    ids_df = union_by_dataset(
        {name: cohort.rows.select("id") for name, cohort in cohorts.items()}
    )
    per_id_df = ids_df.groupBy("id").agg(
        array(*(count_if(col("dataset") == name) for name in cohorts)).alias("copies")
    )
    row_counts = col("copies")
    reports = (
        struct(
            lit(name).alias("dataset"),
            count_if(row_counts[i] > 0).alias("n_ids"),
            count_if(row_counts[i] > 1).alias("n_repeated_ids"),
            zeroifnull(F.sum(greatest(row_counts[i] - 1, lit(0)))).alias(
                "n_surplus_rows"
            ),
            count_if(array_min(row_counts) > 0).alias("n_shared_ids"),
        )
        for i, name in enumerate(cohorts)
    )
    return per_id_df.agg(array(*reports).alias("reports")).select(inline("reports"))


def label_counts(cohort: Cohort) -> DataFrame:
    """Count distinct ids per label, including null and invalid labels. Labels 0 and 1 appear even with a zero count."""
    samples_df = (
        cohort.rows.select("id", "label")
        .distinct()
        .select("label", lit(1).alias("n_ids"))
    )
    valid_labels_df = create_local_dataframe(
        cohort.spark, [(0, 0), (1, 0)], "label int, n_ids int"
    )
    counts_df = (
        samples_df.unionByName(valid_labels_df)
        .groupBy("label")
        .agg(F.sum("n_ids").alias("n_ids"))
    )
    return counts_df.select(
        col("label").alias(cohort.roles.label),
        "n_ids",
        try_divide("n_ids", counts_df.agg(F.sum("n_ids")).scalar()).alias("share"),
        coalesce(col("label").isin(0, 1), lit(False)).alias("is_valid"),
    )


def count_missing_values(cohort: Cohort) -> DataFrame:
    """Count null, NaN and infinite values per non-id column over all rows. Only rows with such values are exploded."""
    roles = cohort.roles
    width = len(cohort.score_names)
    names = [
        roles.ancestry,
        *([roles.label] if cohort.labelled else []),
        *cohort.score_names,
    ]
    non_score_cols = [
        when(col("ancestry").isNotNull(), 0.0),
        *([col("label")] if cohort.labelled else []),
    ]
    rows = cohort.rows.select(concat(array(*non_score_cols), "scores").alias("cells"))
    invalid_df = rows.select(
        posexplode(
            when(~all_finite("cells", width + len(non_score_cols)), col("cells"))
        )
    )
    counts_df = (
        invalid_df.unionByName(
            _build_position_rows(cohort.spark, len(names)).withColumn("col", lit(0.0))
        )
        .groupBy("pos")
        .agg(
            count_if(isnull("col")).alias("n_null"),
            count_if(isnan("col")).alias("n_nan"),
            count_if(F.abs("col") == np.inf).alias("n_infinite"),
        )
        .select(
            name_at(names, "pos").alias("column_name"), "n_null", "n_nan", "n_infinite"
        )
        .withColumn("has_missing", col("n_null") + col("n_nan") > 0)
    )
    any_missing = bool_or(
        col("has_missing") & (col("column_name") != roles.label)
    ).alias("any_feature_missing")
    audit_df = counts_df.agg(collect_list(struct("*")).alias("columns"), any_missing)
    return audit_df.select(inline("columns"), "any_feature_missing")


def compute_control_totals(cohort: Cohort) -> DataFrame:
    """Compute control totals for each score over all rows, to verify that a load did not drop or alter data."""
    cells_df = cohort.rows.select(posexplode("scores")).withColumn("is_cell", lit(True))
    totals_df = (
        cells_df.unionByName(
            _build_position_rows(cohort.spark, len(cohort.score_names)),
            allowMissingColumns=True,
        )
        .groupBy("pos")
        .agg(
            F.count("col").alias("n_values"),
            (F.count("is_cell") - F.count("col")).alias("n_missing"),
            F.min("col").alias("min_value"),
            F.max("col").alias("max_value"),
            F.sum(col("col") * col("col")).alias("sum_squares"),
        )
    )
    return _with_score_names(totals_df, cohort.score_names)


def explode_scores(df: DataFrame, *keys: str) -> DataFrame:
    """Explode ``scores`` into rows of ``pos`` and ``value``, replacing non-finite values with null."""
    cells_df = df.select(*keys, posexplode("scores"))
    return cells_df.select(
        *keys, "pos", when(is_finite("col"), col("col")).alias("value")
    )


def moments_by_ancestry(cohort: Cohort) -> DataFrame:
    """Compute the count, mean and standard deviation of each score's finite values per ancestry group."""
    cells_df = explode_scores(
        cohort.where(col("ancestry").isNotNull()).people(), "ancestry"
    )
    stats_df = cells_df.groupBy(
        "pos", col("ancestry").alias(cohort.roles.ancestry)
    ).agg(*count_mean_std("value"))
    return _with_score_names(stats_df, cohort.score_names)


def compute_histograms(
    cohort: Cohort, bins_per_unit: int = 4, limit: int = 4
) -> DataFrame:
    """Count each score's finite values by class in equal-width bins, with overflow bins beyond +/-``limit``."""
    cells_df = explode_scores(
        cohort.where(col("label").isin(0, 1)).people(), "label"
    ).dropna(subset="value")
    clamped = greatest(least("value", lit(limit)), lit(-limit - 0.5 / bins_per_unit))
    counts_df = cells_df.groupBy(
        "pos", "label", floor(bins_per_unit * clamped).cast("int").alias("bin")
    ).agg(F.count("*").alias("n_values"))
    shares_df = counts_df.withColumn(
        "share",
        col("n_values") / F.sum("n_values").over(Window.partitionBy("pos", "label")),
    )
    return _with_score_names(shares_df, cohort.score_names).withColumnRenamed(
        "label", cohort.roles.label
    )


def summarize_distributions(
    cohort: Cohort, probabilities: Mapping[str, float] = QUARTILES
) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quantiles of each score's finite values."""
    width = len(cohort.score_names)
    with cached(cohort.people().select("scores")) as scores_df:
        height = scores_df.count()
        n_tasks = task_count(scores_df, height * width)
        matrix = Matrix(
            scores_df.withColumnRenamed("scores", "features").coalesce(n_tasks),
            width,
            height,
            n_tasks,
        )
        quantiles_df = exact_quantiles(
            matrix, {"min_value": 0.0, **probabilities, "max_value": 1.0}
        )
        cells_df = explode_scores(scores_df).unionByName(
            _build_position_rows(cohort.spark, width), allowMissingColumns=True
        )
        stats_df = cells_df.groupBy("pos").agg(*count_mean_std("value"))
        return checkpointed(
            _with_score_names(
                stats_df.join(quantiles_df, "pos", "left"), cohort.score_names
            )
        )


def exact_quantiles(matrix: Matrix, probabilities: Mapping[str, float]) -> DataFrame:
    """Compute the named quantiles by linear interpolation, with one row per column ``pos`` that has finite values.

    The sizes of the value ranges determine which ranges contain a target rank. There are at most two
    per column and quantile, so their keys are broadcast and only those ranges are shuffled.
    """
    runs = build_sorted_runs(matrix, choose_range_count(matrix))
    feature_window = Window.partitionBy("feature_idx")
    size = col("size")
    rank_offset = sum_preceding("size", feature_window.orderBy("value_range"))
    target_ranges_df = (
        runs.groupBy(*RANGE_KEYS)
        .agg(F.sum("n_cells").alias("size"))
        .withColumns(
            {"skipped": rank_offset, "last": F.sum(size).over(feature_window) - 1}
        )
        .withColumn(
            "places",
            transform(
                array_literal(probabilities.values(), "double"),
                lambda p: p * col("last") - col("skipped"),
            ),
        )
        .where(
            exists("places", lambda local_rank: (local_rank > -1) & (local_rank < size))
        )
        .select(*RANGE_KEYS, "places")
    )

    def find_quantile_bounds(
        range_info: dict, chunks: Iterator[np.ndarray]
    ) -> Iterator[tuple]:
        values, counts = merge_value_counts(chunks)
        cum_counts = np.cumsum(counts)
        for quantile_idx, local_rank in enumerate(range_info["places"]):
            ranks = (math.floor(local_rank), math.ceil(local_rank))
            bounds = (
                (
                    values[cum_counts.searchsorted(rank, "right")]
                    if 0 <= rank < cum_counts[-1]
                    else None
                )
                for rank in ranks
            )
            yield range_info["feature_idx"], quantile_idx, local_rank % 1, *bounds

    def interpolate_quantile(quantile_idx: int) -> Column:
        is_target = col("number") == quantile_idx
        weight, lower, upper = (
            F.max(when(is_target, col(field))) for field in ("weight", "below", "above")
        )
        return lower + weight * (upper - lower)

    schema = "pos int, number int, weight double, below double, above double"
    bounds_df = map_ranges(
        runs.join(broadcast(target_ranges_df), list(RANGE_KEYS)),
        find_quantile_bounds,
        schema,
    )
    return bounds_df.groupBy("pos").agg(
        *(interpolate_quantile(i).alias(name) for i, name in enumerate(probabilities))
    )


def _build_position_rows(spark: SparkSession, count: int) -> DataFrame:
    """Build one placeholder row per ``pos``, to union in before grouping so that empty columns stay in the result."""
    return spark.range(count, numPartitions=1).select(
        col("id").cast("int").alias("pos")
    )


def _with_score_names(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Replace score positions with names. Positions are used upstream because they are cheaper to shuffle."""
    return df.select(name_at(names, "pos").alias("feature"), "*").drop("pos")
