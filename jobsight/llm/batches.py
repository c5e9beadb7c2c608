"""Running Python functions over Arrow batches of a DataFrame."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from jobsight.session import prepare_workers

Rows = Iterator[tuple]


_clearing: list[Callable[[], None]] = []
_owner = [""]


def keep_between_tasks(clear: Callable[[], None]) -> None:
    """Say how to clear what a module keeps in a worker process from one task to the next."""
    _clearing.append(clear)


def take_over(owner: str) -> None:
    """Called as a task begins: what another operator kept in this worker goes."""
    if _owner[0] != owner:
        for clear in _clearing:
            clear()
        _owner[0] = owner


def map_rows(df: DataFrame, schema: str, function: Callable[[Rows], Rows],
             rows_per_batch: int = 2000) -> DataFrame:
    """Apply ``function`` (an iterator of tuples to an iterator of tuples) per partition.

    Input rows arrive column-wise in Arrow batches and are converted one value
    at a time; output tuples are gathered into batches of ``rows_per_batch``.
    Binary columns arrive as ``bytes``.
    """
    prepare_workers(df.sparkSession)
    fields = df.sparkSession.createDataFrame([], schema).schema
    from pyspark.sql.pandas.types import to_arrow_schema

    arrow = to_arrow_schema(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        take_over(function.__module__)

        def rows() -> Rows:
            for batch in batches:
                yield from zip(*[_values(column) for column in batch.columns], strict=True)

        held: list[tuple] = []
        for row in function(rows()):
            held.append(row)
            if len(held) == rows_per_batch:
                yield _batch(held, arrow)
                held = []
        if held:
            yield _batch(held, arrow)
        # The worker lives on: what this task no longer needs goes to the next one.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(run, fields)


def map_column(df: DataFrame, column: str, function: Callable) -> DataFrame:
    """``df`` with ``function`` applied to each value of one column; the rest is passed on as it is."""
    prepare_workers(df.sparkSession)
    at = df.columns.index(column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        take_over(function.__module__)
        for batch in batches:
            values = pa.array([function(v) for v in _values(batch.column(at))],
                              type=batch.schema.field(at).type)
            yield batch.set_column(at, batch.schema.field(at), values)

    return df.mapInArrow(run, df.schema)


def _values(column: pa.Array) -> Iterator:
    return (value.as_py() for value in column)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = [pa.array(values, type=field.type)
               for values, field in zip(zip(*rows, strict=True), schema, strict=True)]
    return pa.RecordBatch.from_arrays(columns, schema=schema)
