"""Parquet streaming sources and helpers for starting streaming queries."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from widescore.cohort import DEFAULT_ROLES, Cohort, Roles
from widescore.functions.columns import quote_identifier
from widescore.session import is_local, with_default_settings
from widescore.sources.folders import VersionedFolder

# Duplicates can arrive arbitrarily late, so deduplication state can never be evicted. RocksDB keeps
# that state on disk rather than on the heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_arrivals_stream(
    spark: SparkSession,
    path: str,
    files_per_batch: int | None = None,
    roles: Roles = DEFAULT_ROLES,
) -> DataFrame:
    """Stream new samples with ``arrival_id``, ``id``, ``sampled_at``, ``received_at``, ``ancestry`` and ``scores``."""
    schema = (
        f"arrival_id bigint, {quote_identifier(roles.id)} bigint, sampled_at timestamp, received_at timestamp, "
        f"{quote_identifier(roles.ancestry)} string, scores array<double>"
    )
    return _read_parquet_stream(
        spark, path, schema, files_per_batch
    ).withColumnsRenamed({roles.id: "id", roles.ancestry: "ancestry"})


def read_cohort_stream(
    spark: SparkSession,
    path: str,
    score_names: Sequence[str] | None = None,
    files_per_batch: int | None = None,
    roles: Roles = DEFAULT_ROLES,
) -> Cohort:
    """Read labelled records with one column per score as a streaming cohort.

    If ``score_names`` is omitted, it is inferred from the non-role columns of the files present at startup.
    """
    if score_names is None:
        score_names = roles.scores_among(
            spark.read.parquet(path, mergeSchema=True).columns
        )
    column_types = {
        roles.id: "bigint",
        roles.ancestry: "string",
        roles.label: "int",
        **dict.fromkeys(score_names, "double"),
    }
    schema = ", ".join(
        f"{quote_identifier(name)} {data_type}"
        for name, data_type in column_types.items()
    )
    return Cohort.from_columns(
        _read_parquet_stream(spark, path, schema, files_per_batch), roles
    )


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream on ``key``, regardless of how late duplicates arrive.

    Streaming deduplication shuffles every row by key, so each Arrow batch is deduplicated locally first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(pc.unique(batch[key]), batch[key]))

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [key]
    )


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    output: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a streaming query with its checkpoint stored under ``output``."""
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    settings = dict(STATE_STORE_SETTINGS)
    if is_local(spark):
        # Streaming queries keep one state store per shuffle partition and cannot coalesce small partitions.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with with_default_settings(spark, settings):
        return (
            writer.option("checkpointLocation", f"{output}/_progress")
            .trigger(**trigger)
            .start()
        )


def start_snapshot_sink(
    aggregate_df: DataFrame,
    output: str,
    trigger_interval: str | None,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamingQuery:
    """Write a full snapshot of a small streaming aggregate after each micro-batch, so replays are idempotent."""

    def write_snapshot(batch_df: DataFrame, _: int) -> None:
        folder.replace(transform(batch_df))
        folder.discard_own_history()

    folder = VersionedFolder(aggregate_df.sparkSession, output)
    return start(
        aggregate_df.sparkSession,
        aggregate_df.writeStream.outputMode("complete").foreachBatch(write_snapshot),
        output,
        trigger_interval,
    )


def _read_parquet_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None
) -> DataFrame:
    """Read a Parquet directory or file as a stream. Spark accepts a single file only as a glob, hence the braces."""
    parent, separator, name = str(path).rstrip("/").rpartition("/")
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return (
        spark.readStream.schema(schema)
        .options(**options)
        .parquet(f"{parent}{separator}{{{name}}}")
    )
