"""Arrow batches small enough to work on in Python objects."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa


def in_slices(batches: Iterator[pa.RecordBatch], rows: int = 100) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of ``rows`` at most: what a task holds as Python objects then depends on single texts only."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)
