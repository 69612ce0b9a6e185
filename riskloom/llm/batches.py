"""Running numpy on the rows of a Spark task, a chunk of bounded size at a time."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.llm.arrays import lengths_to_offsets, find_run_offsets

Columns = Mapping[str, Any]

CHUNK_BYTES = 1 << 20
# Rows count for at least this much, which bounds the rows of a chunk however short their texts are.
_MIN_ROW_BYTES = 1024
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def chunk_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Slices that each hold at most ``chunk_bytes`` of ``column`` before their last row."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        chunk_of_row = (
            lengths_to_offsets(sizes.clip(min=_MIN_ROW_BYTES))[:-1] // chunk_bytes
        )
        for start, end in pairwise(find_run_offsets(chunk_of_row)):
            yield batch.slice(start, end - start)


def map_arrow_partitions(
    rows: DataFrame,
    function: Callable[[Iterable[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Let ``function`` turn all batches of a task into any number of sets of columns."""
    layout = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in function(batches):
            yield pa.RecordBatch.from_pydict(columns, schema=layout)

    run.__name__ = function.__name__
    _limit_arrow_batch_size(rows.sparkSession)
    return rows.mapInArrow(run, schema)


def apply_struct_udf(
    rows: DataFrame, function: Callable[..., Columns], schema: str, **inputs: Column
) -> Column:
    """A struct for each of ``rows``, which ``function`` computes from Arrow arrays of ``inputs``.

    One of the inputs is ``text``, by whose size the rows are chunked.
    """
    fields = StructType.fromDDL(schema)
    layout = to_arrow_schema(fields)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in chunk_batches(map(pa.RecordBatch.from_struct_array, batches)):
            columns = function(**dict(zip(chunk.schema.names, chunk.columns)))
            yield pa.RecordBatch.from_pydict(columns, schema=layout).to_struct_array()

    run.__name__ = function.__name__
    _limit_arrow_batch_size(rows.sparkSession)
    # Spark would push a filter on a deterministic function below it, and so run it twice.
    udf = arrow_udf(run, fields).asNondeterministic()
    return udf(struct(*(value.alias(name) for name, value in inputs.items())))


def broadcast_by_value(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a bounded object with its class, so executors need no copy of this package.

    Each Python worker loads it once and keeps it from task to task.
    """
    return spark.sparkContext.broadcast(_PickleByValue(cloudpickle.dumps(value)))


class _PickleByValue(bytes):
    """Unpickles as the object in it. A broadcast's own pickling would only name the class."""

    def __reduce__(self) -> tuple:
        return pickle.loads, (bytes(self),)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Spark's default of 64 MB needs fresh buffers for every batch of texts, at twice the time.

    The setting is read only when a plan runs, so it has to stay. A session's own choice is kept.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, "4m")
