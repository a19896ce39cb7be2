"""Versioned output folders with atomic commits, on any file system that Spark can write to.

Each write goes to a new subfolder and becomes visible only once its commit marker exists. A job that
is interrupted or fails validation therefore leaves the previous output readable, and data written by
other runs is never deleted. Each folder supports one writing application at a time::

    risk/_published/v000001-full-3f9c2a7e     commit marker
    risk/v000001-full-3f9c2a7e/               replaces all previous versions
    risk/v000002-added-b41d07c5/              appends to previous versions

Related outputs are stored as subfolders of one version. Each can still be read by its logical path:
``risk/model`` resolves to the ``model`` subfolder of the current version of ``risk``.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from widescore.errors import InputError
from widescore.session import new_scratch_path

COMMIT_MARKER_DIR = "_published"


class VersionedFolder:
    """A versioned table or set of files, made up of the latest full version and any subsequent appends."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._written: list[str] = []

    def current(self) -> list[str]:
        """Return the subfolders that make up the current snapshot, oldest first."""
        parent, _, part = self.path.rpartition("/")
        parent_versions = (
            VersionedFolder(self.spark, parent)._own_versions()
            if parent and not parent.endswith("/")
            else []
        )
        return [
            f"{path}/{part}"
            for path in parent_versions
            if part in list_folder(self.spark, path)
        ] or self._own_versions()

    def _own_versions(self) -> list[str]:
        names = self._published()
        start = max(
            (index for index, name in enumerate(names) if _is_full_version(name)),
            default=0,
        )
        return [f"{self.path}/{name}" for name in names[start:]]

    @contextmanager
    def new_version(self, full: bool = True) -> Iterator[str]:
        """Yield a new version path to write to, and commit it if the block exits without an error."""
        version_number = 1 + max(
            map(_parse_version_number, self._published()), default=0
        )
        name = f"v{version_number:06d}-{'full' if full else 'added'}-{uuid.uuid4().hex[:8]}"
        try:
            yield f"{self.path}/{name}"
        except BaseException:
            _delete_path(self.spark, f"{self.path}/{name}")
            raise
        file_system, marker = _get_fs_and_path(
            self.spark, f"{self.path}/{COMMIT_MARKER_DIR}/{name}"
        )
        file_system.create(marker, False).close()
        self._written.append(name)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table by committing ``rows`` as a full version."""
        with self.new_version() as folder:
            rows.write.parquet(folder)

    def append(self, rows: DataFrame) -> None:
        """Append to the table by committing ``rows`` as an incremental version."""
        with self.new_version(full=False) as folder:
            rows.write.parquet(folder)

    def read(self, schema: StructType | str | None = None, part: str = "") -> DataFrame:
        """Read the current snapshot, optionally from each version's ``part`` subfolder.

        If nothing has been committed yet and ``schema`` is given, return an empty DataFrame.
        """
        if folders := [f"{folder}/{part}" for folder in self.current()]:
            return (
                self.spark.read.schema(schema) if schema else self.spark.read
            ).parquet(*folders)
        if schema is None:
            raise InputError(f"Nothing has been published at {self.path}")
        return self.spark.createDataFrame([], schema)

    def discard_own_history(self) -> None:
        """Delete obsolete versions written by this instance so that long-running streams do not accumulate them.

        The snapshot before the latest full version is retained for in-flight readers.
        """
        full_indices = [
            index for index, name in enumerate(self._written) if _is_full_version(name)
        ]
        for name in self._written[: full_indices[-2] if len(full_indices) > 1 else 0]:
            _delete_path(self.spark, f"{self.path}/{COMMIT_MARKER_DIR}/{name}")
            _delete_path(self.spark, f"{self.path}/{name}")
            self._written.remove(name)

    def _published(self) -> list[str]:
        return sorted(
            list_folder(self.spark, f"{self.path}/{COMMIT_MARKER_DIR}"),
            key=_parse_version_number,
        )


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a temporary folder path in the cluster's shared scratch space and delete it on exit."""
    folder = new_scratch_path(spark, purpose)
    try:
        yield folder
    finally:
        _delete_path(spark, folder)


def list_folder(spark: SparkSession, path: str) -> Iterator[str]:
    """Lazily yield the entry names in a folder, or nothing if it does not exist."""
    file_system, folder = _get_fs_and_path(spark, path)
    if file_system.isDirectory(folder):
        entries = file_system.listStatusIterator(folder)
        while entries.hasNext():
            yield entries.next().getPath().getName()


def rename_part_files(
    spark: SparkSession, folder: str, suffix: str, new_suffix: str
) -> None:
    """Change the extension of newly written Spark part files to match their actual format."""
    for name in list(list_folder(spark, folder)):
        if name.endswith(suffix):
            file_system, source = _get_fs_and_path(spark, f"{folder}/{name}")
            _, target = _get_fs_and_path(
                spark, f"{folder}/{name.removesuffix(suffix)}{new_suffix}"
            )
            if not file_system.rename(source, target):
                raise OSError(f"Could not rename {name} in {folder}")


def is_csv_path(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is CSV, based on its first non-hidden file name or, if there is none, its own name."""
    visible_names = (
        name for name in list_folder(spark, path) if not name.startswith(("_", "."))
    )
    return ".csv" in next(visible_names, path.rstrip("/").rpartition("/")[2]).lower()


def _parse_version_number(name: str) -> int:
    return int(name[1:].partition("-")[0])


def _is_full_version(name: str) -> bool:
    return "-full-" in name


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _delete_path(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    file_system.delete(hadoop_path, True)
