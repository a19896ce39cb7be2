"""Cohort data model: individuals with an id, an ancestry, many scores and an optional label.

The wide layout (one column per score) is only used in files. Scores are packed into a single array
column on read, so the size of the query plan does not grow with the number of scores.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    col,
    expr,
    first,
    lit,
    mode,
    when,
)
from pyspark.sql.types import ArrayType

from widescore.errors import MissingColumnError
from widescore.functions.columns import select_elements, quote_identifier
from widescore.plans.joins import aggregate_for_skew_join

SCORE_PREFIX = "prs_"
NAMES_METADATA = "score_names"
UNIQUE_METADATA = "unique"
MAX_BROADCAST_IDS = 100_000


def make_score_names(count: int) -> tuple[str, ...]:
    """Generate default names for scores supplied as an array: ``prs_0000``, ``prs_0001`` and so on."""
    return tuple(f"{SCORE_PREFIX}{index:04d}" for index in range(count))


COHORT_SCORES = make_score_names(128)
PANEL_SCORES = make_score_names(5460)

# Ancestry codes supported by the stored risk models.
KNOWN_ANCESTRIES = ("AFR", "AMR", "EAS", "EUR")


@dataclass(frozen=True)
class Roles:
    """Names of the non-score input columns."""

    id: str = "id"
    ancestry: str = "predicted_ancestry"
    label: str = "breast_cancer"

    @property
    def probability(self) -> str:
        """Name of the prediction output column."""
        return f"{self.label}_prob"

    def indicator(self, level: str) -> str:
        """Return the one-hot feature name for an ancestry level."""
        return f"{self.ancestry}_{level}"

    def scores_among(self, columns: Iterable[str]) -> tuple[str, ...]:
        """Return the sorted score column names: all columns except id, ancestry and label."""
        return tuple(sorted(set(columns) - {self.id, self.ancestry, self.label}))


DEFAULT_ROLES = Roles()


def packed(df: DataFrame, names: Sequence[str]) -> Column:
    """Pack the named columns of ``df`` into an array of doubles. Non-numeric values become null."""
    dtypes = dict(df.dtypes)
    if missing := [name for name in names if name not in dtypes]:
        raise MissingColumnError(missing)
    exprs = (
        (
            quote_identifier(name)
            if dtypes[name] == "double"
            else f"try_cast({quote_identifier(name)} AS double)"
        )
        for name in names
    )
    return expr(f"CAST(array({', '.join(exprs)}) AS array<double>)")


@dataclass(frozen=True)
class Cohort:
    """Raw ``id``, ``ancestry``, ``label`` and ``scores`` rows, including duplicates and invalid values.

    Rows with the same id are assumed to be exact duplicates; a ``deduplicated`` cohort is known to have none.
    All labels are null unless ``labelled`` is true.
    """

    rows: DataFrame
    score_names: tuple[str, ...]
    labelled: bool
    roles: Roles = DEFAULT_ROLES
    deduplicated: bool = False
    n_input_columns: int = 0

    @classmethod
    def from_frame(cls, df: DataFrame, roles: Roles = DEFAULT_ROLES) -> Self:
        """Build a cohort from a DataFrame with either one column per score or a ``scores`` array.

        If the array has no score names in its metadata, names are generated for the most common array length.
        """
        if "scores" not in df.columns or not isinstance(
            df.schema["scores"].dataType, ArrayType
        ):
            return cls.from_columns(df, roles)
        names = df.schema["scores"].metadata.get(NAMES_METADATA)
        if names is None:
            names = make_score_names(
                df.agg(mode(array_size("scores"), deterministic=True)).first()[0] or 0
            )
        return cls.from_lists(df, names, roles)

    @classmethod
    def from_columns(cls, df: DataFrame, roles: Roles = DEFAULT_ROLES) -> Self:
        """Build a cohort from a DataFrame with one column per score, in any order."""
        names = roles.scores_among(df.columns)
        return cls.from_lists(df, names, roles, packed(df, names))

    @classmethod
    def from_lists(
        cls,
        df: DataFrame,
        score_names: Sequence[str],
        roles: Roles = DEFAULT_ROLES,
        scores: Column | None = None,
    ) -> Self:
        """Build a cohort from score arrays ordered by ``score_names``, using the ``scores`` column by default."""
        columns = set(df.columns)
        if missing := [
            name for name in (roles.id, roles.ancestry) if name not in columns
        ]:
            raise MissingColumnError(missing)
        labelled = roles.label in columns
        label = col(quote_identifier(roles.label)) if labelled else lit(None)
        if dict(df.dtypes).get(roles.label) != "int":
            numeric_label = label.try_cast("double")
            label = when(
                numeric_label == numeric_label.try_cast("int"),
                numeric_label.try_cast("int"),
            )
        cohort_df = df.select(
            col(quote_identifier(roles.id)).alias("id"),
            col(quote_identifier(roles.ancestry)).cast("string").alias("ancestry"),
            label.alias("label"),
            (col("scores").cast("array<double>") if scores is None else scores).alias(
                "scores"
            ),
        )
        return cls(
            cohort_df, tuple(score_names), labelled, roles, n_input_columns=len(columns)
        )

    @property
    def spark(self) -> SparkSession:
        return self.rows.sparkSession

    @property
    def n_columns(self) -> int:
        """Number of columns in the wide layout (one column per score)."""
        return len(self.score_names) + 2 + self.labelled

    def where(self, condition: Column) -> Self:
        """Filter rows. Duplicates are identical, so filtering before ``people`` is safe and allows predicate pushdown."""
        return replace(self, rows=self.rows.where(condition))

    def people(self) -> DataFrame:
        """Deduplicate by id and add an ``n_copies`` count. Each row with a null id is a separate person.

        Duplicates are detected from the id column alone, and only their rows are sorted and aggregated. The
        remaining rows avoid a shuffle unless there are too many duplicate ids to broadcast.
        """
        default_count = lit(1).cast("long")
        if self.deduplicated:
            return self.rows.withColumn("n_copies", default_count)
        duplicate_ids = self._repeated_ids()
        first_values = (
            first(name).alias(name) for name in ("ancestry", "label", "scores")
        )
        deduplicated_df = (
            self.rows.join(duplicate_ids, "id", "left_semi")
            .groupBy("id")
            .agg(*first_values, F.count("*").alias("n_copies"))
        )
        return (
            self.rows.join(duplicate_ids, "id", "left_anti")
            .withColumn("n_copies", default_count)
            .unionByName(deduplicated_df)
        )

    def _repeated_ids(self) -> DataFrame:
        id_counts = aggregate_for_skew_join(
            self.rows.where(col("id").isNotNull()), "id", F.count("*").alias("n_copies")
        )
        duplicate_ids = id_counts.where(col("n_copies") > 1).select("id")
        collected_ids = duplicate_ids.limit(MAX_BROADCAST_IDS + 1).toArrow()
        if len(collected_ids) > MAX_BROADCAST_IDS:
            return duplicate_ids.hint("shuffle_hash")
        return broadcast(
            self.spark.createDataFrame(collected_ids, duplicate_ids.schema)
        )

    def outcomes(self) -> DataFrame:
        """Return the distinct ``id`` and ``label`` pairs for cases (1) and controls (0)."""
        return self.rows.where(col("label").isin(0, 1)).select("id", "label").distinct()

    def with_scores(self, names: Sequence[str]) -> Self:
        """Select the named scores in the given order. Raise ``MissingColumnError`` if any are missing."""
        if tuple(names) == self.score_names:
            return self
        index_by_name = {name: index for index, name in enumerate(self.score_names)}
        if missing := [name for name in names if name not in index_by_name]:
            raise MissingColumnError(missing)
        selected_df = self.rows.withColumn(
            "scores", select_elements("scores", map(index_by_name.get, names))
        )
        return replace(self, rows=selected_df, score_names=tuple(names))

    def stored_columns(self, unique_ids: bool = False) -> list[Column]:
        """Return the output columns for a self-describing table, with score names in the column metadata.

        Marking a table with ``unique_ids`` lets downstream jobs skip the deduplication shuffle.
        """
        return [
            col("id").alias(self.roles.id, metadata={UNIQUE_METADATA: unique_ids}),
            col("ancestry").alias(self.roles.ancestry),
            *([col("label").alias(self.roles.label)] if self.labelled else []),
            col("scores").alias(
                "scores", metadata={NAMES_METADATA: list(self.score_names)}
            ),
        ]
