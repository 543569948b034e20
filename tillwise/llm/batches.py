"""Apply vectorised functions to each partition in small Arrow record batch slices."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwise.llm.arrays import lengths_to_offsets, find_runs

# Intermediate arrays are tens of times larger than the text. This size keeps them in the CPU cache.
SLICE_SIZE = 256 * 1024


def map_slices(
    df: DataFrame,
    compute: Callable[[pa.RecordBatch], Sequence],
    schema: str | StructType,
    size_col: str = "text",
    size: int = SLICE_SIZE,
) -> DataFrame:
    """Apply ``compute`` to each slice, producing any number of rows matching ``schema``.

    Each slice contains whole rows totalling about ``size`` bytes or list elements in ``size_col``.
    """
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in _iter_slices(batch, size_col, size):
                yield record_batch(compute(batch_slice), arrow_schema)

    return df.mapInArrow(process_batches, spark_schema)


def with_computed_columns(
    df: DataFrame,
    compute: Callable[..., Sequence],
    schema: str,
    input_cols: Sequence[str] = ("text",),
) -> DataFrame:
    """Add or replace the columns in ``schema``, computing them from ``input_cols``."""
    computed_schema = StructType.fromDDL(schema)
    passthrough_indices = [
        i
        for i, name in enumerate(df.columns)
        if name.lower() not in computed_schema.names
    ]
    input_indices = [
        [name.lower() for name in df.columns].index(input_col)
        for input_col in input_cols
    ]

    def append_columns(batch: pa.RecordBatch) -> list:
        return [
            *map(batch.column, passthrough_indices),
            *compute(*map(batch.column, input_indices)),
        ]

    # Rename columns by position, since Spark parses dotted names as nested field paths.
    renamed_df = df.toDF(*(f"c{i}" for i in range(len(df.columns))))
    fields = [df.schema[i] for i in passthrough_indices] + computed_schema.fields
    return map_slices(
        renamed_df, append_columns, StructType(fields), f"c{input_indices[0]}"
    )


def record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch with the given schema from Arrow arrays, NumPy arrays or lists."""
    arrays = [
        column.cast(dtype) if isinstance(column, pa.Array) else pa.array(column, dtype)
        for column, dtype in zip(columns, schema.types, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def list_column(lengths: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow list array from flat values and list lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def list_lengths(lists: pa.Array) -> np.ndarray:
    """Return the length of each list, or 0 for nulls."""
    return pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)


def _iter_slices(
    batch: pa.RecordBatch, size_col: str, size: int
) -> Iterator[pa.RecordBatch]:
    if not batch.num_rows:
        return
    column = batch[size_col]
    if pa.types.is_list(column.type):
        lengths = list_lengths(column)
    else:
        lengths = pc.binary_length(column).fill_null(0).to_numpy()
    slice_ids = lengths_to_offsets(lengths)[:-1] // size
    for start, length in zip(*find_runs(slice_ids[1:] != slice_ids[:-1])):
        yield batch.slice(start, length)
