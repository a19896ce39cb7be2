"""Test helpers for generating synthetic cohorts and comparing results against DuckDB."""

import datetime
import io
import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from widescore import Cohort

# Small enough to check by hand: "a" has ties across the classes, "b" is a perfect inverse predictor,
# "c" is constant, and the id would be a perfect predictor if it leaked into the features.
TINY_COHORT = {
    "id": [1, 2, 3, 4, 5, 6, 7, 8],
    "predicted_ancestry": ["EUR", "EUR", "AFR", "EAS", "AMR", "EUR", "EAS", "EUR"],
    "a": [1.0, 2.0, 3.0, 4.0, 5.0, 3.0, 5.0, 6.0],
    "b": [8.0, 7.0, 6.0, 5.0, 4.0, 3.0, 2.0, 1.0],
    "c": [7.0] * 8,
    "d": [0.0, 1.0, 0.0, 1.0, 0.0, 1.0, 1.0, 0.0],
    "breast_cancer": [0, 0, 0, 0, 0, 1, 1, 1],
}


def make_cohort(
    spark: SparkSession, columns: Mapping[str, Sequence] | pa.Table
) -> Cohort:
    return Cohort.from_columns(spark.createDataFrame(pa.table(columns)))


def generate_people(n: int = 300, seed: int = 0, dirty: bool = True) -> pa.Table:
    """Generate a cohort with edge-case score distributions. If ``dirty``, append duplicate and invalid rows."""
    rng = np.random.default_rng(seed)
    label = (rng.random(n) < 0.3).astype(np.int32)
    strong_score = rng.normal(size=n) + 1.5 * label
    people = pa.table(
        {
            "id": rng.choice(2 * 10**12, n, replace=False) - 10**12,
            "strong": strong_score,
            "strong_copy": strong_score,
            "weak": (rng.normal(size=n) + 0.5 * label + 0.3 * strong_score).round(1),
            "inverse": rng.normal(size=n) - label,
            "constant": np.full(n, 0.1),
            "few_values": rng.integers(0, 3, n) * 0.5 - 0.5,
            "far_from_zero": 1e6 + rng.normal(size=n) + 0.4 * label,
            "skewed": np.exp(2 * rng.normal(size=n)),
            "two_tailed": rng.normal(size=n) * (1 + 3 * label),
            "predicted_ancestry": rng.choice(
                ["EUR", "EAS", "AFR"], n, p=[0.6, 0.2, 0.2]
            ),
            "breast_cancer": label,
        }
    )
    if not dirty:
        return people
    invalid_values = [
        ("breast_cancer", None),
        ("breast_cancer", -9),
        ("predicted_ancestry", None),
        ("weak", None),
        ("strong", math.nan),
        ("skewed", math.inf),
        ("inverse", -math.inf),
    ]
    template = people.slice(0, 1).to_pylist()[0]
    invalid_rows = [
        {**template, "id": 10**13 + index, column: value}
        for index, (column, value) in enumerate(invalid_values)
    ]
    duplicates = people.take([0] * (n // 2) + [1, 2])
    return pa.concat_tables(
        [people, pa.Table.from_pylist(invalid_rows, people.schema), duplicates]
    )


def generate_noise_cohort(n_rows: int, n_scores: int) -> dict:
    """Generate a cohort whose score columns (``prs_0000`` onward) are random noise, independent of the label."""
    rng = np.random.default_rng(6)
    labels = np.arange(n_rows, dtype=np.int32) % 2
    people = {
        "id": np.arange(n_rows),
        "predicted_ancestry": ["EUR"] * n_rows,
        "breast_cancer": labels,
    }
    return people | {
        f"prs_{index:04d}": rng.normal(size=n_rows) for index in range(n_scores)
    }


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def run_concurrently(
    spark: SparkSession, queries: Iterable[Callable], data_dir: str
) -> Callable[[Callable], DataFrame]:
    """Run queries concurrently, since small queries spend most of their time waiting.

    Return a lookup function that gives a query's result or re-raises its exception.
    """
    with ThreadPoolExecutor(5) as pool:
        futures = {
            query: pool.submit(
                lambda query_fn: query_fn(spark, data_dir).toArrow(), query
            )
            for query in queries
        }
    return lambda query: spark.createDataFrame(futures[query].result())


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(sql))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point rounding error."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} differs from {expected_row}"


def _sorted_rows(table: pa.Table) -> list[list]:
    def sort_key(row: list) -> tuple:
        exact_values = [
            repr(value) for value in row if not isinstance(value, float | list)
        ]
        return exact_values, [value for value in row if isinstance(value, float)]

    def strip_timezone(value: object) -> object:
        return (
            value.replace(tzinfo=None)
            if isinstance(value, datetime.datetime)
            else value
        )

    return sorted(
        (
            [strip_timezone(value) for value in row.values()]
            for row in table.to_pylist()
        ),
        key=sort_key,
    )


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and all(map(_values_match, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-10) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return type(got) is type(wanted) and got == wanted
