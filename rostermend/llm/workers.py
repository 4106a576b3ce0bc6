"""Helpers for running Python functions in Spark tasks over Arrow batches of bounded size."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from rostermend import llm

_ROWS_PER_SLICE = 256
_ROWS_PER_OUTPUT = 65_536

# Pickle task code by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(llm)


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(DataType.fromDDL(ddl))


def apply_arrow_udf(
    func: Callable[..., Any], ddl: str, *input_cols: Column | str
) -> Column:
    """Apply ``func`` row by row to ``input_cols`` as an Arrow UDF with return type ``ddl``."""
    return_type = to_arrow_type(DataType.fromDDL(ddl))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_SLICE):
                fields = batch.slice(start, _ROWS_PER_SLICE).flatten()
                yield pa.array(
                    list(map(func, *map(_to_python_list, fields))), return_type
                )

    # Mark the UDF nondeterministic, or Spark re-evaluates it in every filter that uses its result.
    return arrow_udf(process_batches, ddl).asNondeterministic()(struct(*input_cols))


def flat_map(
    df: DataFrame, func: Callable[..., Iterable[tuple]], ddl: str
) -> DataFrame:
    """Call ``func`` with each row's values and flatten the blocks of rows it yields.

    A block has one item per column of ``ddl``: a NumPy array, or a scalar repeated for every row.
    """
    schema = arrow_schema(ddl)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks, sizes, n_rows = [], [], 0
        for row in (row for batch in batches for row in iter_row_tuples(batch)):
            for block in func(*row):
                blocks.append(block)
                sizes.append(
                    next((len(item) for item in block if type(item) is np.ndarray), 1)
                )
                n_rows += sizes[-1]
                if n_rows >= _ROWS_PER_OUTPUT or len(blocks) >= _ROWS_PER_SLICE:
                    yield _concat_blocks(blocks, sizes, schema)
                    blocks, sizes, n_rows = [], [], 0
        if blocks:
            yield _concat_blocks(blocks, sizes, schema)

    return df.mapInArrow(process_batches, ddl)


def iter_row_tuples(table: pa.Table | pa.RecordBatch) -> Iterator[tuple]:
    """Yield each row as a tuple of Python values."""
    for start in range(0, len(table), _ROWS_PER_SLICE):
        columns = table.slice(start, _ROWS_PER_SLICE).columns
        yield from zip(*map(_to_python_list, columns), strict=True)


def share(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast an object from this package. Each worker caches its copy across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


class _PickleByValue:
    """Wrapper that unpickles to the wrapped value.

    A plain broadcast would require workers to import the value's class.
    """

    def __init__(self, value: Any):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def _to_python_list(column: pa.Array | pa.ChunkedArray) -> list:
    """Like ``to_pylist``, but convert numeric lists through NumPy, which is ten times as fast."""
    is_numeric = isinstance(column, pa.ListArray) and pa.types.is_primitive(
        column.type.value_type
    )
    if not is_numeric or column.null_count or column.flatten().null_count:
        return column.to_pylist()
    return [array.tolist() for array in column.to_numpy(zero_copy_only=False)]


def _concat_blocks(
    blocks: list[tuple], sizes: list[int], schema: pa.Schema
) -> pa.RecordBatch:
    block_indices = np.repeat(np.arange(len(blocks)), sizes)
    columns = [
        (
            pa.array(np.concatenate(items), field.type)
            if type(items[0]) is np.ndarray
            else pa.array(items, field.type).take(block_indices)
        )
        for items, field in zip(zip(*blocks, strict=True), schema, strict=True)
    ]
    return pa.record_batch(columns, schema=schema)
