"""Run vectorized text functions on executors over size-limited blocks."""

import uuid
from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20
BLOCK_BYTES = 1 << 20

Columns = Mapping[str, np.ndarray | pa.Array | list]


def sanitized_text() -> Column:
    """Sanitize ``text`` for Python UDFs, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).alias("text")


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size in bytes to handle long texts, unless the session already sets a limit."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def map_blocks(
    df: DataFrame,
    func: Callable[..., Columns],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each block and return its output rows. It receives the columns of ``df``; text must be first."""
    limit_arrow_batch_size(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in _split_batch(batch.columns, block_bytes):
                yield pa.RecordBatch.from_pydict(func(*block), arrow_schema)

    return df.mapInArrow(process_partition, schema)


def with_computed_columns(
    df: DataFrame,
    input_columns: list[Column],
    func: Callable[..., Columns],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema``, replacing existing columns with the same name.

    Only ``input_columns`` are serialized to Python. ``func`` is called per block and must return one value per row.
    """
    limit_arrow_batch_size(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batch(*columns: pa.Array) -> pa.Array:
        output_batches = [
            pa.RecordBatch.from_pydict(func(*block), arrow_schema)
            for block in _split_batch(columns, block_bytes)
        ]
        return pa.chunked_array(
            [batch.to_struct_array() for batch in output_batches],
            pa.struct(arrow_schema),
        ).combine_chunks()

    # Mark as nondeterministic, or a filter on the output would be pushed down and evaluate the UDF twice.
    udf = arrow_udf(process_batch, spark_schema).asNondeterministic()
    result_col = temp_column_name()
    result_df = df.withColumn(result_col, udf(*input_columns))
    return result_df.withColumns(
        {name: col(result_col)[name] for name in spark_schema.names}
    ).drop(result_col)


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def _split_batch(columns: list[pa.Array], block_bytes: int) -> Iterator[list[pa.Array]]:
    """Split a batch by the size of its first column. Rows are never split, so a block may exceed the limit by one row."""
    first_column = columns[0]
    row_sizes = (
        pc.list_value_length(first_column)
        if pa.types.is_list(first_column.type)
        else pc.binary_length(first_column)
    )
    row_sizes = row_sizes.fill_null(0).to_numpy().astype(np.int64) + 1
    block_ids = (np.cumsum(row_sizes) - row_sizes) // block_bytes
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(block_ids, prepend=-1)), len(first_column)]
    ):
        yield [column.slice(start, end - start) for column in columns]
    # Python workers are reused across tasks, so Arrow's memory pool would otherwise retain its peak allocation.
    pa.default_memory_pool().release_unused()
