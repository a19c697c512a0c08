"""Helpers for the Python steps, which map Arrow record batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Text bytes worked on at a time, whatever the number of rows in Spark's batches.
PORTION_BYTES = 8_000_000


def portions(batches: Iterator[pa.RecordBatch], column: str,
             most: int = PORTION_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches where the values of ``column`` add up to ``most`` bytes; a row is never cut."""
    for batch in batches:
        lengths = pc.binary_length(batch.column(column)).fill_null(0).to_pylist()
        start = size = 0
        for i, n in enumerate(lengths):
            if size and size + n > most:
                yield batch.slice(start, i - start)
                start, size = i, 0
            size += n
        if start < len(lengths):
            yield batch.slice(start)


def map_portions(df: DataFrame, column: str, schema: str | StructType,
                 start: Callable[[], Callable[[pa.RecordBatch], dict[str, list]]]) -> DataFrame:
    """Map ``df`` in portions of bounded text size.

    ``start`` runs once in each task and returns the function that maps a
    portion to the columns of ``schema``, by name.
    """
    arrow = to_arrow_schema(StructType.fromDDL(schema) if isinstance(schema, str) else schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for portion in portions(batches, column):
            columns = work(portion)
            yield pa.RecordBatch.from_arrays(
                [c if isinstance(c, pa.Array) else pa.array(c, f.type)
                 for f in arrow for c in (columns[f.name],)], arrow.names)

    return df.mapInArrow(run, schema)
