"""Run a function over a DataFrame in blocks of bounded text size.

The operators that work in numpy or plain Python receive Arrow batches. A
batch holds thousands of rows whatever their length, so it is cut further:
a block has at most ``BLOCK_CHARS`` bytes of text, or a single longer row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

BLOCK_CHARS = 2_000_000


def cut(batch: pa.RecordBatch, column: str, size: int) -> Iterator[pa.RecordBatch]:
    """Slices of a batch whose text column holds about ``size`` bytes each."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0)
    ends = np.cumsum(np.asarray(lengths, dtype=np.int64))
    start = 0
    while start < batch.num_rows:
        limit = (ends[start - 1] if start else 0) + size
        stop = max(start + 1, int(np.searchsorted(ends, limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def map_blocks(df: DataFrame, schema: str, make: Callable[[], Callable[[dict], dict]],
               text: str = "text", size: int = BLOCK_CHARS) -> DataFrame:
    """Apply a column function to every block of rows.

    ``make`` runs once per task and returns the function; that one takes the
    block's columns as lists by name and returns the output columns by name.
    """
    struct = _parse_datatype_string(schema)
    assert isinstance(struct, StructType)
    arrow = to_arrow_schema(struct)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for batch in batches:
            for block in cut(batch, text, size):
                out = work(block.to_pydict())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(out[f.name], type=f.type) for f in arrow], schema=arrow)

    return df.mapInArrow(run, schema)
