"""One-hot encoding of ancestry and the resulting ordered feature list.

Levels are sorted by code point and the first is the all-zero baseline. Spark's built-in encoder orders
by frequency and drops the last level, so its column order would change with the ancestry distribution.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_repeat, col, concat, lit, transform, when

from widescore.cohort import DEFAULT_ROLES, Cohort, Roles
from widescore.errors import MissingColumnError
from widescore.functions.columns import MAX_SPELLED_OUT, array_literal, quote_identifier
from widescore.plans.segments import with_segment_ids, with_running_totals
from widescore.session import checkpointed


@dataclass(frozen=True)
class FeatureSpace:
    """A model's ordered features: its ``scores``, followed by an indicator for each level in ``indicated``.

    ``levels`` holds every ancestry seen in training, including those without an indicator.
    """

    scores: tuple[str, ...]
    levels: tuple[str, ...]
    indicated: tuple[str, ...]
    roles: Roles = DEFAULT_ROLES

    @property
    def names(self) -> tuple[str, ...]:
        return self.scores + tuple(map(self.roles.indicator, self.indicated))

    def positions(self, names: Iterable[str]) -> list[int]:
        """Return the indices of the named features in ascending order."""
        index_by_name = {name: i for i, name in enumerate(self.names)}
        requested = set(names)
        if missing := sorted(requested - index_by_name.keys()):
            raise MissingColumnError(missing)
        return sorted(index_by_name[name] for name in requested)

    def keep(self, names: Iterable[str]) -> Self:
        """Return a copy with only the named features, preserving their order."""
        selected = set(names)
        return replace(
            self,
            scores=tuple(name for name in self.scores if name in selected),
            indicated=tuple(
                level
                for level in self.indicated
                if self.roles.indicator(level) in selected
            ),
        )

    def features(self) -> Column:
        """Build the ``features`` array column. The ``scores`` column must already match this feature space."""
        return concat("scores", indicators(self.indicated, col("ancestry"))).alias(
            "features"
        )


def indicators(levels: Sequence[str], ancestry: Column) -> Column:
    """One-hot encode ``ancestry`` as an array of doubles with one element per level."""
    if len(levels) > MAX_SPELLED_OUT:
        return transform(
            array_literal(levels, "string"),
            lambda level: (ancestry == level).cast("double"),
        )
    return array(*(ancestry == level for level in levels)).cast("array<double>")


def learn_levels(cohort: Cohort) -> tuple[str, ...]:
    """Return the distinct non-null ancestries in sorted order."""
    distinct_levels = (
        cohort.rows.where(col("ancestry").isNotNull()).select("ancestry").distinct()
    )
    return tuple(sorted(row.ancestry for row in distinct_levels.collect()))


def vocabulary(cohort: Cohort) -> DataFrame:
    """Return one row per level with its index, indicator name and distinct ID count. Scales to any cardinality."""
    level = col("ancestry")
    people = cohort.rows.where(level.isNotNull()).select("id", level).distinct()
    level_counts = checkpointed(
        with_segment_ids(
            people.groupBy("ancestry").agg(F.count("*").alias("n_ids")), [], level
        )
    )
    level_idx = (col("rank") - 1).cast("int")
    return with_running_totals(level_counts, [], level, {"rank": lit(1)}).select(
        level.alias(cohort.roles.ancestry),
        level_idx.alias("level_idx"),
        (level_idx == 0).alias("is_baseline"),
        when(level_idx > 0, concat(lit(cohort.roles.indicator("")), level)).alias(
            "output_name"
        ),
        "n_ids",
    )


def encode_ancestry(cohort: Cohort, vocab_df: DataFrame) -> DataFrame:
    """Return each person's encoding ``status`` and one-hot ``indicators``, using the output of ``vocabulary``.

    A missing or unseen ancestry is encoded as null, since all zeros would be indistinguishable from the baseline.
    """
    level_idx = col("level_idx")
    n_levels = vocab_df.count()
    status = (
        when(col("ancestry").isNull(), "missing")
        .when(level_idx.isNull(), "unseen")
        .otherwise("ok")
    )
    leading_zeros, trailing_zeros = (
        array_repeat(lit(0.0), count) for count in (level_idx, n_levels - 1 - level_idx)
    )
    one_hot = concat(leading_zeros, lit([1.0]), trailing_zeros)
    lookup_df = vocab_df.select(
        col(quote_identifier(cohort.roles.ancestry)).alias("ancestry"), level_idx
    )
    people = (
        cohort.rows.select("id", "ancestry")
        .distinct()
        .join(lookup_df, "ancestry", "left")
    )
    return people.select(
        "id", status.alias("status"), F.slice(one_hot, 2, n_levels).alias("indicators")
    )
