"""Arrow batches of bounded size, however long the texts are."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
#: What a session says that does not set it.
DEFAULT_BYTES = "67108864b"
TEXT_BYTES = 4 << 20


def limit_batches(spark: SparkSession) -> None:
    """Let the session hand texts to Python workers in batches of 4 MB instead of up to 64 MB.

    An executor holds a batch several times for each of its tasks, outside the heap and in the
    worker. The setting is read when a job runs, so it stays; one that the session made itself is kept.
    """
    if spark.conf.get(BATCH_BYTES) == DEFAULT_BYTES:
        spark.conf.set(BATCH_BYTES, str(TEXT_BYTES))


def slices(batch: pa.RecordBatch, column: int, limit: int) -> Iterator[pa.RecordBatch]:
    """The batch's rows in order, in slices with about ``limit`` bytes of a text or binary column, or one longer value."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    numbers = np.cumsum(sizes, dtype=np.int64) // limit
    bounds = [0, *(np.flatnonzero(np.diff(numbers)) + 1), batch.num_rows]
    for start, end in zip(bounds, bounds[1:]):
        yield batch.slice(start, end - start)
