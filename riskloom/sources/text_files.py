"""Text file discovery and line-based reads, including CSV files that Spark treats as hidden."""

from contextlib import AbstractContextManager
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    replace,
    substring_index,
    timestamp_millis,
    url_decode,
)

from riskloom.session import preferring
from riskloom.workspace import new_run_dir

# Spark skips file names with a leading dot or underscore, which some tickers have.
_HIDDEN_CSV_GLOB = "[._]*.csv"


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager:
    """Temporarily cap file listing parallelism to avoid one task per small directory."""
    max_tasks = str(2 * spark.sparkContext.defaultParallelism)
    return preferring(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": max_tasks}
    )


def coalesce_small_files(spark: SparkSession) -> AbstractContextManager:
    """Temporarily pack hundreds of small files into each scan task instead of a few dozen."""
    return preferring(spark, {"spark.sql.files.openCostInBytes": "128k"})


class TextFiles:
    """Reader for text files given as file paths, directories (searched recursively) or globs.

    Names with a leading dot or underscore indicate non-data files such as checksums and partial
    uploads, unless they end in ``.csv``. Spark cannot open those CSV files either, so with
    ``hidden_too`` they are read from copies in the shared directory and reported under their
    original names.
    """

    def __init__(self, spark: SparkSession, paths: list[str], hidden_too: bool = True):
        self._spark, self._paths = spark, paths
        self._hidden = HiddenFiles(spark, paths if hidden_too else [])

    def lines(self) -> DataFrame:
        """Return each ``line_text`` with its ``file_path`` and ``file_name``.

        Sort by ``block`` and then ``position`` to recover the line order within a file.
        """
        lines = self._plain.select(*_line_columns(), *_order_columns())
        return lines.unionByName(self._hidden.lines()) if self._hidden else lines

    def stamps(self) -> DataFrame:
        """Return ``file_path``, ``file_size`` and ``modified_at`` without opening any file.

        Scans skip empty files, so those come from the listing and have no modification time. Call
        this before :meth:`lines`, so a file modified in between can be detected by its stale metadata.
        """
        non_empty_files = self._scan("binaryFile").select(
            _normalise_path("_metadata.file_path").alias("file_path"),
            col("length").alias("file_size"),
            col("modificationTime").alias("modified_at"),
        )
        paths = pa.table({"path": pa.array(self._plain.inputFiles(), pa.string())})
        listed_files = self._spark.createDataFrame(paths).select(
            _normalise_path("path").alias("file_path")
        )
        metadata = listed_files.join(non_empty_files, "file_path", "full").fillna(
            0, "file_size"
        )
        return (
            metadata.unionByName(self._hidden.stamps().drop("copy"))
            if self._hidden
            else metadata
        )

    @cached_property
    def _plain(self) -> DataFrame:
        return self._scan("text")

    def _scan(self, file_format: str) -> DataFrame:
        with limit_listing_parallelism(self._spark):
            return self._spark.read.load(
                self._paths, file_format, recursiveFileLookup=True
            )


class HiddenFiles:
    """Reader for the hidden ``.csv`` files that Spark's file listing skips."""

    def __init__(self, spark: SparkSession, paths: list[str]):
        self._spark = spark
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._settings = spark._jsc.hadoopConfiguration()
        self._found = [status for path in paths for status in self._search(path)]

    def __bool__(self) -> bool:
        return bool(self._found)

    def listing(self) -> list[tuple[str, int, int]]:
        """Return each file's path, size and modification time in epoch milliseconds."""
        return [
            (
                status.getPath().toUri().toString(),
                status.getLen(),
                status.getModificationTime(),
            )
            for status in self._found
        ]

    def stamps(self) -> DataFrame:
        """Return the :meth:`TextFiles.stamps` columns plus ``copy``, each file's staged name."""
        rows = [(str(index), *entry) for index, entry in enumerate(self.listing())]
        schema = "copy string, file_path string, file_size long, modified_at long"
        return self._spark.createDataFrame(rows, schema).withColumns(
            {
                "file_path": _normalise_path("file_path"),
                "modified_at": timestamp_millis("modified_at"),
            }
        )

    def lines(self) -> DataFrame:
        """Stage the files and read them like :meth:`TextFiles.lines`. Requires at least one file."""
        staging_dir = self._hadoop.Path(new_run_dir(self._spark, "hidden-files"))
        target_fs = staging_dir.getFileSystem(self._settings)
        for index, status in enumerate(self._found):
            source_path = status.getPath()
            target_path = staging_dir.suffix(f"/{index}")
            source_fs = source_path.getFileSystem(self._settings)
            self._hadoop.FileUtil.copy(
                source_fs, source_path, target_fs, target_path, False, self._settings
            )
        staged_lines = self._spark.read.text(staging_dir.toString()).select(
            "value", col("_metadata.file_name").alias("copy"), *_order_columns()
        )
        lines_with_metadata = staged_lines.join(self.stamps(), "copy")
        return lines_with_metadata.select(
            *_line_columns("file_path"), "block", "position"
        )

    def _search(self, pattern: str) -> list:
        """Search breadth-first for hidden CSV files, stopping at a level with no visible entries."""
        fs = self._hadoop.Path(pattern).getFileSystem(self._settings)
        hidden_csv_filter = self._hadoop.GlobFilter(_HIDDEN_CSV_GLOB)
        statuses = []
        candidate_glob = visible_glob = pattern.rstrip("/")
        while True:
            matches = (
                fs.globStatus(self._hadoop.Path(candidate_glob), hidden_csv_filter)
                or []
            )
            statuses += [status for status in matches if status.isFile()]
            if not fs.globStatus(self._hadoop.Path(visible_glob)):
                return statuses
            candidate_glob = f"{visible_glob}/{_HIDDEN_CSV_GLOB}"
            visible_glob = f"{visible_glob}/[!._]*"


def stream_lines(
    spark: SparkSession, path: str, max_files_per_batch: int = 10_000
) -> DataFrame:
    """Stream lines from files as they arrive in a directory, excluding :class:`HiddenFiles`."""
    reader = spark.readStream.option("maxFilesPerTrigger", max_files_per_batch)
    # By default, streams skip files over a week older than the newest, which would drop backfills.
    reader = reader.option("maxFileAge", "36500d").option("recursiveFileLookup", True)
    return reader.text(path).select(*_line_columns())


def _line_columns(path_col: str = "_metadata.file_path") -> list[Column]:
    # Spark paths are URI-encoded, so "+" is literal. Escape it or url_decode turns it into a space.
    encoded_name = replace(substring_index(path_col, "/", -1), lit("+"), lit("%2B"))
    return [
        _normalise_path(path_col).alias("file_path"),
        url_decode(encoded_name).alias("file_name"),
        col("value").alias("line_text"),
    ]


def _order_columns() -> list[Column]:
    block = col("_metadata.file_block_start").alias("block")
    return [block, monotonically_increasing_id().alias("position")]


def _normalise_path(path_col: str) -> Column:
    """Normalise ``scheme:///`` to ``scheme:/``, since URIs without a host appear in both forms."""
    return replace(path_col, lit(":///"), lit(":/"))
