"""Versioned output directories, updated by writing a new numbered version alongside the old ones.

Nothing is overwritten or deleted. A write is committed once Spark creates its ``_SUCCESS`` marker,
so partial writes are invisible and the last committed output stays readable. Each directory
supports only one writer at a time.
"""

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import substring, substring_index

from riskloom.operators.skew import join_lookup

_VERSION_NAME_PATTERN = re.compile(r"v(\d{8})(?:-since-(\d+))?")


class Version(NamedTuple):
    """A version directory that supersedes all versions from ``since`` up to its own ``number``."""

    number: int
    since: int
    path: str


class Versions:
    """Manages the versions in a directory on any Hadoop-compatible file system.

    When a version contains multiple outputs, ``subdir`` selects the one that must be committed.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder.rstrip("/")
        self._hadoop = spark._jvm.org.apache.hadoop
        self._root = self._hadoop.fs.Path(folder)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def next_number(self) -> int:
        return max((version.number for version in self._newest_first()), default=-1) + 1

    def new(self, since: int | None = None) -> str:
        """Return the next version's path. With ``since=0`` it supersedes all earlier versions."""
        number = self.next_number()
        suffix = "" if since in (None, number) else f"-since-{since}"
        return f"{self.folder}/v{number:08}{suffix}"

    def latest(self, subdir: str = ".") -> Version | None:
        return next(
            (
                version
                for version in self._newest_first()
                if self._is_finished(version, subdir)
            ),
            None,
        )

    def in_force(self, subdir: str = ".") -> list[Version]:
        """Return the active versions (committed and not superseded), oldest first."""
        active: list[Version] = []
        for version in self._newest_first():
            if (not active or version.number < active[-1].since) and self._is_finished(
                version, subdir
            ):
                active.append(version)
        return active[::-1]

    def find(self, version_path: str, pattern: str) -> list[str]:
        """List the paths directly under ``version_path`` whose names match a glob pattern."""
        version_dir = self._hadoop.fs.Path(version_path)
        glob_filter = self._hadoop.fs.GlobFilter(pattern)
        statuses = self._files.listStatus(version_dir, glob_filter)
        return [f"{version_path}/{status.getPath().getName()}" for status in statuses]

    def mark(self, version_path: str, label: str) -> None:
        """Tag a version with a marker file for ``label``, such as a digest of its inputs."""
        self._files.create(self._hadoop.fs.Path(f"{version_path}/_{label}")).close()

    def is_marked(self, version_path: str, label: str) -> bool:
        return self._files.exists(self._hadoop.fs.Path(f"{version_path}/_{label}"))

    def _is_finished(self, version: Version, subdir: str) -> bool:
        return self._files.exists(
            self._hadoop.fs.Path(f"{version.path}/{subdir}/_SUCCESS")
        )

    def _newest_first(self) -> list[Version]:
        if not self._files.exists(self._root):
            return []
        statuses = self._files.listStatus(
            self._root, self._hadoop.fs.GlobFilter("v[0-9]*")
        )
        matches = (
            _VERSION_NAME_PATTERN.fullmatch(status.getPath().getName())
            for status in statuses
        )
        versions = (
            Version(
                int(match[1]), int(match[2] or match[1]), f"{self.folder}/{match[0]}"
            )
            for match in matches
            if match
        )
        return sorted(versions, reverse=True)


def writer_with_success_marker(df: DataFrame) -> DataFrameWriter:
    """Return a writer that creates a ``_SUCCESS`` marker regardless of the cluster default."""
    return df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)


def extract_folder_name(file_path: Column, levels_up: int) -> Column:
    """Extract the name of the directory ``levels_up`` levels above a file."""
    return substring_index(substring_index(file_path, "/", -levels_up - 1), "/", 1)


def extract_version(file_path: Column, levels_up: int = 1) -> Column:
    """Extract the version number from the directory ``levels_up`` levels above a file."""
    return substring(extract_folder_name(file_path, levels_up), 2, 8).cast("int")


def filter_latest_version(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the rows from the latest ``version`` of each key."""
    latest_versions = df.groupBy(*keys).agg(F.max("version").alias("version"))
    return join_lookup(df, latest_versions, [*keys, "version"], "left_semi").drop(
        "version"
    )
