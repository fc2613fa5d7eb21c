"""Run Python generators as Spark tasks. Rows are transferred as Arrow batches and converted to Python in chunks."""

from collections.abc import Callable, Iterable, Iterator
from itertools import batched, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

_ROW_BATCH_SIZE = 256


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition's rows through ``func`` in order. Numeric arrays are passed as NumPy arrays."""
    row_type = to_arrow_type(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        input_rows = (
            row
            for batch in batches
            for row in zip(*map(_iter_arrow_values, batch.columns))
        )
        for output_rows in batched(func(input_rows), _ROW_BATCH_SIZE):
            yield pa.RecordBatch.from_struct_array(pa.array(output_rows, row_type))

    return df.mapInArrow(process_partition, schema)


def map_values(
    column: Column, func: Callable[[Iterator], Iterable[tuple]], schema: str
) -> Column:
    """Return a struct column computed by ``func``, which must yield one tuple per input value in a partition."""
    struct_type = StructType.fromDDL(schema)
    row_type = to_arrow_type(struct_type)

    def run(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        input_values = (
            value for array in arrays for value in _iter_arrow_values(array)
        )
        for output_rows in batched(func(input_values), _ROW_BATCH_SIZE):
            yield pa.array(output_rows, row_type)

    # Mark the UDF nondeterministic so Spark does not evaluate it a second time when filtering on its result.
    return F.arrow_udf(run, struct_type).asNondeterministic()(column)


def _iter_arrow_values(array: pa.Array) -> Iterator:
    if (
        pa.types.is_list(array.type)
        and pa.types.is_primitive(array.type.value_type)
        and not array.null_count
    ):
        elements = array.values.to_numpy(zero_copy_only=False)
        yield from (
            elements[start:stop] for start, stop in pairwise(array.offsets.to_pylist())
        )
    else:
        for start in range(0, len(array), _ROW_BATCH_SIZE):
            yield from array.slice(start, _ROW_BATCH_SIZE).to_pylist()
