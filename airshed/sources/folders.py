"""Folder utilities for Hadoop-compatible file systems, and atomic publishing of outputs.

Outputs are never overwritten in place. Each run writes the next numbered revision, which becomes visible
to readers only once it is complete. A failed run therefore leaves the last successful output intact.
"""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from airshed.errors import NotFound, WriteConflictError
from airshed.session import get_shared_folder

_REVISION_PREFIX = "revision-"
_COMPLETE_MARKER = "_PUBLISHED"


@dataclass(frozen=True)
class Location:
    """A file or folder accessed through the session's Hadoop FileSystem API."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        """Return whether this path exists."""
        file_system, path = self._resolve()
        return file_system.exists(path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        file_system, path = self._resolve()
        if not file_system.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in file_system.listStatus(path)
        )

    def read_text(self) -> str:
        """Read the contents of a small text file."""
        file_system, path = self._resolve()
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a small text file. The file must not already exist."""
        file_system, path = self._resolve()
        temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if file_system.exists(path) or not file_system.rename(temp_path, path):
            raise WriteConflictError(f"another writer created {self.path}")

    def _resolve(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


def create_scratch_folder(spark: SparkSession, label: str) -> Location:
    """Create a scratch folder under the shared checkpoint folder. It is deleted when the application exits."""
    folder = (
        Location(spark, get_shared_folder(spark))
        / f"airshed-{label}-{uuid.uuid4().hex}"
    )
    file_system, path = folder._resolve()
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[Location]:
    """Yield a folder from :func:`create_scratch_folder` and delete it when the ``with`` block exits."""
    folder = create_scratch_folder(spark, label)
    try:
        yield folder
    finally:
        file_system, path = folder._resolve()
        file_system.delete(path, True)
        file_system.cancelDeleteOnExit(path)


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` as temporary Parquet files for the duration of the ``with`` block.

    Parquet takes a fraction of the space of a checkpoint and supports column pruning.
    """
    with temporary_folder(rows.sparkSession, "staged") as folder:
        rows.write.parquet((folder / "rows").path)
        yield rows.sparkSession.read.schema(rows.schema).parquet((folder / "rows").path)


def publish(output: Location, write: Callable[[str], None]) -> Location:
    """Call ``write`` with the path of the output's next revision, then mark that revision as published."""
    number = (
        max(
            (
                int(name.removeprefix(_REVISION_PREFIX))
                for name in _list_revisions(output)
            ),
            default=0,
        )
        + 1
    )
    revision = output / f"{_REVISION_PREFIX}{number:08d}"
    write(revision.path)
    (revision / _COMPLETE_MARKER).create_text("")
    return revision


def find_revision(output: Location) -> Location | None:
    """Return the latest published revision of an output, or None if there is none."""
    revisions_desc = (output / name for name in reversed(_list_revisions(output)))
    return next(
        (
            revision
            for revision in revisions_desc
            if (revision / _COMPLETE_MARKER).exists()
        ),
        None,
    )


def get_current_revision(output: Location) -> Location:
    """Return the latest published revision of an output, raising :class:`NotFound` if there is none."""
    revision = find_revision(output)
    if revision is None:
        raise NotFound(f"nothing has been published at {output.path}")
    return revision


def list_superseded_revisions(output: Location) -> list[str]:
    """List the paths of revisions older than the current one, which a retention job may delete."""
    current = find_revision(output)
    paths = [(output / name).path for name in _list_revisions(output)]
    return paths[: paths.index(current.path)] if current else []


def _list_revisions(output: Location) -> list[str]:
    return [name for name in output.names() if name.startswith(_REVISION_PREFIX)]
