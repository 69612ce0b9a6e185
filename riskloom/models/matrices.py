"""Convert between packed Spark series and NumPy matrices, and process them in Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, unix_date, xxhash64

from riskloom.operators.skew import estimate_task_count

_ROWS_PER_MATRIX = 512


def build_calendar(packed: DataFrame) -> np.ndarray:
    """Return the sorted distinct dates of all series, as days since 1970-01-01."""
    days = (
        packed.select(explode("dates").alias("date"))
        .select(unix_date("date"))
        .distinct()
    )
    return np.array(sorted(day for (day,) in days.collect()), dtype=np.int32)


def flatten_lists(lists: pa.ListArray) -> np.ndarray:
    """Flatten the lists into one array, converting dates to days since 1970-01-01."""
    values = lists.flatten()
    return (
        values.cast(pa.int32()) if pa.types.is_date(values.type) else values
    ).to_numpy()


def to_numpy_arrays(lists: pa.ListArray) -> list[np.ndarray]:
    """Convert each list to a NumPy array."""
    end_offsets = lists.value_lengths().to_numpy().cumsum()
    return np.split(flatten_lists(lists), end_offsets)[:-1]


def to_padded_matrix(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the lists as zero-padded matrix rows, along with their original lengths."""
    lengths = lists.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = flatten_lists(lists)
    return matrix, lengths


def align_to_calendar(
    packed: pa.RecordBatch,
    calendar: np.ndarray | None = None,
    column: str = "returns",
    fill: float = np.nan,
) -> np.ndarray:
    """Build a matrix with one row per series and one column per day of ``calendar``.

    The calendar must contain every date in the batch, and defaults to exactly those dates.
    """
    dates = packed["dates"]
    days = flatten_lists(dates)
    min_day = days.min()
    is_quoted = np.bincount(days - min_day) > 0
    if calendar is None:
        calendar = min_day + np.flatnonzero(is_quoted)
    column_by_offset = np.searchsorted(calendar, min_day + np.arange(len(is_quoted)))
    matrix = np.full((len(dates), len(calendar)), fill)
    row_idx = np.repeat(np.arange(len(dates)), dates.value_lengths().to_numpy())
    matrix[row_idx, column_by_offset[days - min_day]] = flatten_lists(packed[column])
    return matrix


def as_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def map_slices(
    df: DataFrame, func: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Apply ``func``, which returns a dict of columns, to bounded-size slices of ``df``."""

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (pa.record_batch(func(chunk)) for chunk in _slice_batches(batches))

    return _repartition_across_cores(df).mapInArrow(map_partition, schema)


def sum_slices(
    df: DataFrame, func: Callable[[pa.RecordBatch], np.ndarray]
) -> np.ndarray:
    """Sum the fixed-size matrices that ``func`` returns for each slice of a non-empty ``df``.

    Partial sums are shuffled and merged by matrix row, so only the total reaches the driver.
    """
    schema = "row_no long, values array<double>"

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(func(chunk) for chunk in _slice_batches(batches))
        if isinstance(total, np.ndarray):
            yield pa.record_batch(
                {"row_no": np.arange(len(total)), "values": as_lists(total)}
            )

    def merge_sums(partial_sums: pa.Table) -> pa.Table:
        matrix, _ = to_padded_matrix(partial_sums["values"].combine_chunks())
        total = as_lists(matrix.sum(axis=0, keepdims=True))
        return pa.table({"row_no": partial_sums["row_no"][:1], "values": total})

    summed = (
        _repartition_across_cores(df)
        .mapInArrow(sum_partition, schema)
        .groupBy("row_no")
        .applyInArrow(merge_sums, schema)
    )
    return to_padded_matrix(
        summed.toArrow().sort_by("row_no")["values"].combine_chunks()
    )[0]


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch, list[slice]], dict],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to batches of complete, bounded-size groups, passing each group's row slice.

    ``df`` must be partitioned and sorted by the integer ``keys``. Most groups have only a few rows,
    so the per-group batch overhead of ``applyInArrow`` would far exceed the computation itself.
    """

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for chunk in _slice_batches(batches):
            batch = pa.concat_batches([*pending, chunk])
            key_values = np.column_stack([batch[key].to_numpy() for key in keys])
            starts = [
                0,
                *(
                    np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
                ).tolist(),
            ]
            if groups := [slice(*bounds) for bounds in pairwise(starts)]:
                yield pa.record_batch(func(batch.slice(0, starts[-1]), groups))
            pending = [batch.slice(starts[-1])]
        for last_group in pending:
            yield pa.record_batch(func(last_group, [slice(0, last_group.num_rows)]))

    return df.mapInArrow(map_partition, schema)


def nullable(values: np.ndarray) -> pa.Array:
    """Convert floats to an Arrow array, replacing NaN with null."""
    return pa.array(values, from_pandas=True)


def _slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS_PER_MATRIX):
            yield batch.slice(start, _ROWS_PER_MATRIX)


def _repartition_across_cores(df: DataFrame) -> DataFrame:
    """Hash-partition by the first column to use every core, as rows are small but CPU-intensive."""
    return df.repartition(estimate_task_count(df.sparkSession), xxhash64(df.columns[0]))
