"""Direct binary file I/O from Spark tasks, on any file system that Arrow supports.

Each task attempt writes to unique file names, and a file is valid only once it is listed in a table
that Spark has committed. A failed or retried task therefore leaves at most unread orphan files.
"""

import posixpath
import uuid

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


class SharedDirectory:
    """A directory with a fully qualified URI, so executors don't need Hadoop's default file system."""

    def __init__(self, spark: SparkSession, path: str):
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._uri = fs.makeQualified(hadoop_path).toUri().toASCIIString()

    def create(self, suffix: str) -> tuple[str, pa.NativeFile]:
        """Create a uniquely named file and return its name and output stream."""
        name = uuid.uuid4().hex + suffix
        fs, directory = FileSystem.from_uri(self._uri)
        fs.create_dir(directory)
        return name, fs.open_output_stream(
            posixpath.join(directory, name), compression=None
        )

    def open(self, name: str) -> pa.NativeFile:
        fs, directory = FileSystem.from_uri(self._uri)
        return fs.open_input_file(posixpath.join(directory, name))
