"""Column expressions shared by the operators.

Expressions over thousands of scores are built as a single SQL string, because the Column API
would need a JVM round trip for every column.
"""

import json
import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_size,
    avg,
    coalesce,
    count,
    expr,
    format_string,
    from_json,
    get,
    lit,
    raise_error,
    stddev_pop,
    transform,
    when,
)

MAX_SPELLED_OUT = 256


def quote_identifier(name: str) -> str:
    """Quote a column name as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def is_finite(column: Column | str) -> Column:
    """Check that a number is not null, NaN or infinite. The result is never null."""
    return coalesce(F.abs(column) < math.inf, lit(False))


def all_finite(array_col: Column | str, length: int) -> Column:
    """Check that an array has exactly ``length`` elements, all finite. The result is never null.

    Unlike ``forall``, this supports codegen. NaN sorts above infinity, and ``array_contains``
    returns null when a null element is present, so two scans catch every invalid value.
    """
    finite = ~array_contains(array_col, -math.inf) & (
        coalesce(array_max(array_col), lit(0.0)) < math.inf
    )
    return coalesce((array_size(array_col) == length) & finite, lit(False))


def array_literal(values: Iterable, element_type: str) -> Column:
    """Build an array literal of any length, which the optimizer folds into a single constant."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def is_in_set(column: str, values: Iterable[str]) -> Column:
    """Test a string column for membership in a set of any size, using a hash lookup."""
    literals = ", ".join(f"string(X'{value.encode().hex()}')" for value in values)
    return (
        expr(f"string({quote_identifier(column)}) IN ({literals})")
        if literals
        else lit(False)
    )


def name_at(names: Iterable[str], index_col: str) -> Column:
    """Look up the element of ``names`` at the zero-based index in ``index_col``."""
    return get(array_literal(names, "string"), index_col)


def select_elements(array_col: str, indices: Iterable[int]) -> Column:
    """Select the array elements at ``indices``, returning null for out-of-bounds indices.

    Short selections are unrolled into individual lookups so Spark can skip unused scores on read.
    """
    indices = [int(index) for index in indices]
    if len(indices) > MAX_SPELLED_OUT:
        return transform(
            array_literal(indices, "int"), lambda index: get(array_col, index)
        )
    elements_sql = ", ".join(
        f"get({quote_identifier(array_col)}, {index})" for index in indices
    )
    return expr(f"CAST(array({elements_sql}) AS array<double>)")


def count_mean_std(column: str) -> list[Column]:
    """Build ``n_values``, ``mean`` and population ``std`` aggregates, avoiding rounding error for constant input."""
    is_constant = F.min(column) == F.max(column)
    return [
        count(column).alias("n_values"),
        when(is_constant, F.min(column)).otherwise(avg(column)).alias("mean"),
        when(is_constant, 0.0).otherwise(stddev_pop(column)).alias("std"),
    ]


def is_probability(column: Column) -> Column:
    """Check that a value is in [0, 1]. Null and NaN evaluate to false."""
    return coalesce(column.between(0.0, 1.0), lit(False))


def checked_probability(column: Column) -> Column:
    """Return the values unchanged, raising an error at execution time if any is not a valid probability."""
    error_message = format_string(
        "A prediction is not a probability in [0, 1]: %s", column
    )
    return when(is_probability(column), column).otherwise(raise_error(error_message))
