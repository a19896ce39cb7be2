"""Linear risk models obtained elsewhere, stored as rows of ``model_name``, ``feature``, ``center``,
``spread`` and ``coefficient``.

A model becomes a constant in a built-in expression, so scoring needs neither a join nor Python
and works the same on tables and on streams.
"""

import math
import sys
from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    aggregate,
    col,
    exp,
    get,
    greatest,
    inline,
    least,
    lit,
    nanvl,
    pmod,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from widescore.cohort import DEFAULT_ROLES, KNOWN_ANCESTRIES, Cohort, Roles
from widescore.functions.columns import array_literal
from widescore.session import checkpointed

INTERCEPT = "intercept"
PRODUCTION_MODEL = "current"
MAX_TERMS_AT_ONCE = 200_000
# A term that overflows counts as the largest number, so that two of opposite signs cannot add up to NaN.
MAX_TERM_VALUE = sys.float_info.max

COMPILED_MODEL_SCHEMA = (
    "struct<model_name: string, baselines: map<string, double>, "
    "terms: array<struct<position: int, center: double, spread: double, coefficient: double>>>"
)


def model_probability(
    terms: DataFrame,
    score_names: Sequence[str],
    model_name: str = PRODUCTION_MODEL,
    roles: Roles = DEFAULT_ROLES,
) -> Column:
    """One model's case probability for a row with an ``ancestry`` and with ``scores`` in the order of ``score_names``.

    It is null for an unknown ancestry, if a number that the model needs is missing or not finite,
    and throughout if there is no such model.
    """
    rows = terms.where(col("model_name") == model_name).collect()
    positions = {name: position for position, name in enumerate(score_names)}
    return _probability(
        array_literal(
            [_compile_model(model_name, rows, positions, roles)], COMPILED_MODEL_SCHEMA
        )[0]
    )


def unscorable_reason() -> Column:
    """Why a row got no probability."""
    return when(
        col("ancestry").isin(*KNOWN_ANCESTRIES), "missing_model_input"
    ).otherwise("unknown_ancestry")


def score_with_all_models(cohort: Cohort, terms: DataFrame) -> DataFrame:
    """A row per stored model and person, with the ``probability`` that ``model_probability`` describes.

    Normally one pass scores all models. More than fit in a plan are scored in several groups.
    """
    rows = terms.take(MAX_TERMS_AT_ONCE + 1)
    if len(rows) <= MAX_TERMS_AT_ONCE:
        return _score_model_batch(cohort, rows)
    n_groups = math.ceil(2 * terms.count() / MAX_TERMS_AT_ONCE)
    group = pmod(xxhash64("model_name"), lit(n_groups))
    scored = (
        checkpointed(_score_model_batch(cohort, terms.where(group == number).collect()))
        for number in range(n_groups)
    )
    return reduce(DataFrame.unionByName, scored)


def _score_model_batch(cohort: Cohort, terms: Sequence[Row]) -> DataFrame:
    needed = cohort.with_scores(
        sorted({term.feature for term in terms} & set(cohort.score_names))
    )
    positions = {name: position for position, name in enumerate(needed.score_names)}
    by_model = groupby(
        sorted(terms, key=lambda term: term.model_name),
        key=lambda term: term.model_name,
    )
    models = array_literal(
        (
            _compile_model(name, rows, positions, cohort.roles)
            for name, rows in by_model
        ),
        COMPILED_MODEL_SCHEMA,
    )
    scored = transform(
        models, lambda model: struct(model["model_name"], _probability(model))
    )
    pairs = needed.people().select(
        "id", inline(scored).alias("model_name", "probability")
    )
    return pairs.select("model_name", "id", "probability")


def _compile_model(
    name: str, terms: Iterable[Row], positions: dict[str, int], roles: Roles
) -> dict:
    """Fold the intercept and the indicators into a baseline per ancestry. An unusable model has no baselines."""
    unusable = {"model_name": name, "baselines": {}, "terms": []}
    baselines = dict.fromkeys(KNOWN_ANCESTRIES, 0.0)
    score_terms = []
    terms = sorted(terms, key=lambda term: term.feature)
    for term in terms:
        spread = 1.0 if term.spread == 0 else term.spread
        numbers = {
            "center": term.center,
            "spread": spread,
            "coefficient": term.coefficient,
        }
        if not all(
            number is not None and math.isfinite(number) for number in numbers.values()
        ):
            return unusable
        if term.feature == INTERCEPT or term.feature.startswith(roles.indicator("")):
            for level in baselines:
                value = float(term.feature in (INTERCEPT, roles.indicator(level)))
                effect = term.coefficient * (value - term.center) / spread
                baselines[level] += max(-MAX_TERM_VALUE, min(effect, MAX_TERM_VALUE))
        elif term.feature in positions:
            score_terms.append({"position": positions[term.feature], **numbers})
        else:
            return unusable
    return (
        {"model_name": name, "baselines": baselines, "terms": score_terms}
        if terms
        else unusable
    )


def _probability(model: Column) -> Column:
    def add_term(total: Column, term: Column) -> Column:
        value = get("scores", term["position"])
        effect = term["coefficient"] * (value - term["center"]) / term["spread"]
        # value * 0 is null or NaN unless the value is finite, and that carries through the sum.
        return (
            total
            + greatest(least(effect, lit(MAX_TERM_VALUE)), lit(-MAX_TERM_VALUE))
            + value * 0
        )

    log_odds = aggregate(
        model["terms"], try_element_at(model["baselines"], col("ancestry")), add_term
    )
    return nanvl(1 / (1 + exp(-log_odds)), lit(None))
