"""Row-wise and group-wise Arrow work inside Spark tasks.

Every operator here hands Spark a plain function over Python values; this
module turns it into a ``mapInArrow`` stage.  Rows leave a task in batches of
bounded size, so a task holds one input batch and one output batch at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from escrutinio.session import configure

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "array<bigint>": pa.list_(pa.int64()),
    "array<int>": pa.list_(pa.int32()),
    "array<string>": pa.list_(pa.string()),
}

OUTPUT_ROWS = 1024


def arrow_type(kind: str) -> pa.DataType:
    """The Arrow type of a column whose Spark type is written as ``kind``."""
    return ARROW_TYPES.get(kind) or to_arrow_type(StructType.fromDDL(f"x {kind}")[0].dataType)


def map_partitions(
    frame: DataFrame, columns: dict[str, str], start: Callable[[], Callable[[Iterator[tuple]], Iterable[tuple]]]
) -> DataFrame:
    """Run ``start()(rows)`` once per partition over the rows as tuples.

    ``columns`` names the output columns and their Spark types.  ``start`` runs
    in the worker, so models and caches are built there once per task.
    """
    schema = pa.schema([(name, arrow_type(kind)) for name, kind in columns.items()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in _tuples(batch))
        out: list[tuple] = []
        for row in start()(rows):
            out.append(row)
            if len(out) >= OUTPUT_ROWS:
                yield _batch(out, schema)
                out = []
        if out:
            yield _batch(out, schema)

    configure(frame.sparkSession)  # bounds the rows of an input batch
    # Only positions count, so input columns may share a name.
    frame = frame.toDF(*(f"_{at}" for at in range(len(frame.columns))))
    return frame.mapInArrow(run, ", ".join(f"`{name}` {kind}" for name, kind in columns.items()))


def map_rows(frame: DataFrame, columns: dict[str, str], start: Callable[[], Callable[..., tuple]]) -> DataFrame:
    """One output row per input row: ``start()`` returns the function of a row's values."""

    def per_partition():
        convert = start()
        return lambda rows: (convert(*row) for row in rows)

    return map_partitions(frame, columns, per_partition)


def _tuples(batch: pa.RecordBatch, step: int = 256) -> Iterator[tuple]:
    """Rows of a batch, decoded a few at a time so that long texts don't pile up."""
    for at in range(0, batch.num_rows, step):
        yield from zip(*(column.to_pylist() for column in batch.slice(at, step).columns))


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(values, kind) for values, kind in zip(zip(*rows), schema.types)], schema=schema
    )
