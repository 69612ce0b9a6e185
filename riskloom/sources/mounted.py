"""Write many small CSV files directly to a mounted filesystem, using the ``partitionBy`` layout.

On such a filesystem, Hadoop may spawn a process to set permissions on every subdirectory, file and
checksum, and then commits the subdirectories one at a time. That costs far more than the write itself.
"""

import os
import re
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from pathlib import Path
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

# Characters that Spark escapes in partition directory names, plus bytes that are not valid UTF-8.
_RESERVED_CHARS = r"""\x01-\x1f"#%'*/:=?\\\x7f{\[\]^\udc80-\udcff"""
_NON_ASCII_CHARS = r"\x80-\U0010ffff"


def new_mounted_path(spark: SparkSession, output_dir: str) -> str | None:
    """Return the OS path for ``output_dir``, or None if it is not local or already exists."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(output_dir)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.getUri().getScheme() != "file" or fs.exists(hadoop_path):
        return None
    return fs.makeQualified(hadoop_path).toUri().getPath()


def write_lines(lines: DataFrame, root: str, key: str, header: str) -> None:
    """Write each ``line_text`` under ``root/KEY=VALUE``.

    Rows must be sorted by ``key`` within each Spark partition. Each file is written to a temporary
    path and atomically renamed, and task retries use the same final name. The ``_SUCCESS`` marker
    is written last.
    """
    # The JVM cannot list file names that its locale's charset cannot represent.
    charset = lines.sparkSession._jvm.java.lang.System.getProperty("sun.jnu.encoding")
    unsafe_pattern = re.compile(
        f"[{_RESERVED_CHARS}{'' if charset == 'UTF-8' else _NON_ASCII_CHARS}]"
    )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_context = TaskContext.get()
        file_name = f"part-{task_context.partitionId():05}.csv"
        temp_name = f".attempt-{task_context.taskAttemptId()}"
        chunks = (
            chunk
            for batch in batches
            for chunk in _iter_chunks_by_key(batch[key], batch["line_text"])
        )
        for value, file_chunks in groupby(chunks, itemgetter(0)):
            partition_dir = Path(
                root, f"{key}={_escape_partition_value(value, unsafe_pattern)}"
            )
            partition_dir.mkdir(exist_ok=True)
            with open(partition_dir / temp_name, "wb") as file:
                file.write(f"{header}\n".encode())
                file.writelines(text + b"\n" for _, text in file_chunks)
            os.replace(partition_dir / temp_name, partition_dir / file_name)
        yield from ()

    os.makedirs(root)
    binary_df = lines.select(
        *(lines[name].cast("binary") for name in (key, "line_text"))
    )
    binary_df.mapInArrow(write_partition, "nothing int").collect()
    Path(root, "_SUCCESS").touch()


def _iter_chunks_by_key(
    keys: pa.Array, lines: pa.Array
) -> Iterator[tuple[bytes, bytes]]:
    """Yield (key, joined lines) for each run of equal keys, avoiding per-line Python overhead."""
    runs = pc.run_end_encode(keys)
    lines_by_run = pa.ListArray.from_arrays([0, *runs.run_ends.tolist()], lines)
    chunks = pc.binary_join(lines_by_run, pa.scalar(b"\n", lines.type))
    return zip(runs.values.tolist(), chunks.tolist(), strict=True)


def _escape_partition_value(value: bytes, unsafe_pattern: re.Pattern) -> str:
    text = value.decode(errors="surrogateescape")
    return unsafe_pattern.sub(
        lambda match: quote(match[0], safe="", errors="surrogateescape"), text
    )
