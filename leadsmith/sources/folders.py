"""Publish outputs atomically so that readers never see a partial write.

Everything is written to a hidden staging directory and renamed into place, so the file system must
support atomic renames, as Structured Streaming checkpoints also require. Previous output is never
deleted; cleanup is left to the storage retention policy.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from leadsmith.errors import MissingInputError


def _resolve_path(spark: SparkSession, location: str):
    """Return the Hadoop FileSystem and Path. Local files skip checksums so they can be edited by hand."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return (fs.getRawFileSystem() if fs.getUri().getScheme() == "file" else fs), path


def mounted_path(spark: SparkSession, location: str) -> str | None:
    """Return the local file system path for a location, or None if it is only accessible through Hadoop."""
    fs, path = _resolve_path(spark, location)
    uri = fs.makeQualified(path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = _resolve_path(spark, location)
    return fs.exists(path)


def require_path(spark: SparkSession, location: str, description: str) -> str:
    if not exists(spark, location):
        raise MissingInputError(f"No {description} at {location}.")
    return location


def is_file(spark: SparkSession, location: str) -> bool:
    fs, path = _resolve_path(spark, location)
    return fs.getFileStatus(path).isFile()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    fs, path = _resolve_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(path) or []]


def read_text(spark: SparkSession, location: str) -> str:
    fs, path = _resolve_path(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, location: str, text: str) -> None:
    fs, path = _resolve_path(spark, location)
    stream = fs.create(path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, location: str):
    return json.loads(read_text(spark, location))


def write_json(spark: SparkSession, location: str, document) -> None:
    write_text(spark, location, json.dumps(document, default=str) + "\n")


def _rename(spark: SparkSession, source: str, target: str) -> None:
    fs, path = _resolve_path(spark, target)
    fs.mkdirs(path.getParent())
    if fs.exists(path) or not fs.rename(_resolve_path(spark, source)[1], path):
        raise OSError(
            f"Could not move {source} to {target}. Is another job writing there?"
        )


@contextmanager
def staging(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique, hidden staging directory and delete it with any remaining contents on exit."""
    staging_dir = f"{parent}/_staging-{uuid.uuid4().hex}"
    fs, path = _resolve_path(spark, staging_dir)
    fs.mkdirs(path)
    try:
        yield staging_dir
    finally:
        fs.delete(path, True)


@contextmanager
def replacing(spark: SparkSession, output: str) -> Iterator[str]:
    """Yield a staging directory and, on success, move each of its entries into ``output``.

    An existing entry with the same name is archived under ``_replaced``, which Spark's
    readers ignore. Other entries in ``output`` are untouched.
    """
    with staging(spark, output) as staging_dir:
        yield staging_dir
        archive_dir = f"{output}/_replaced/{uuid.uuid4().hex}"
        for entry in glob_paths(spark, f"{staging_dir}/[^_.]*"):
            name = entry.rsplit("/", 1)[1]
            if exists(spark, f"{output}/{name}"):
                _rename(spark, f"{output}/{name}", f"{archive_dir}/{name}")
            _rename(spark, entry, f"{output}/{name}")


class VersionedFolder:
    """A directory of immutable versions ``version=1``, ``version=2``, ... Supports one writer at a time."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")

    def path(self, version: int) -> str:
        return f"{self.location}/version={version}"

    def versions(self) -> list[int]:
        return self._numbers("version=*")

    def newest(self) -> int:
        """Return the latest version number, or 0 if there is none."""
        return max(self.versions(), default=0)

    def latest(self, description: str) -> str:
        version = self.newest()
        if not version:
            raise MissingInputError(f"No {description} at {self.location}.")
        return self.path(version)

    def version_of(self, run_id: str | None) -> int | None:
        """Return the version committed by a run, if any."""
        return (
            next(iter(self._numbers(f"version=*/{self._marker(run_id)}")), None)
            if run_id
            else None
        )

    def commit(self, write_fn: Callable[[str], None], run_id: str | None = None) -> int:
        """Call ``write_fn`` to create a directory, then publish it as the next version. Idempotent per ``run_id``."""
        version = self.version_of(run_id)
        if version is None:
            with staging(self.spark, self.location) as staging_dir:
                write_fn(f"{staging_dir}/new")
                if run_id:
                    write_text(
                        self.spark, f"{staging_dir}/new/{self._marker(run_id)}", run_id
                    )
                version = self.newest() + 1
                _rename(self.spark, f"{staging_dir}/new", self.path(version))
        return version

    def _numbers(self, pattern: str) -> list[int]:
        paths = glob_paths(self.spark, f"{self.location}/{pattern}")
        return sorted(int(re.findall(r"/version=(\d+)", path)[-1]) for path in paths)

    @staticmethod
    def _marker(run_id: str) -> str:
        return f"_run-{uuid.uuid5(uuid.NAMESPACE_OID, run_id).hex}"
