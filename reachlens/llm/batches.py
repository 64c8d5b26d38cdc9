"""Moving columns between Arrow batches and plain Python or numpy values."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def slices(batches: Iterator[pa.RecordBatch], text: str = "text",
           chars: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``chars`` bytes of text, or one row."""
    for batch in batches:
        sizes = np.cumsum([len(v) for v in as_bytes(batch[text])], dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = sizes[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(sizes, before + chars, "right")))
            yield batch.slice(start, end - start)
            start = end


def as_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of a text column; null counts as empty."""
    return [v or b"" for v in column.cast(pa.binary()).to_pylist()]


def as_text(column: pa.Array) -> list[str]:
    """Values of a text column; null counts as empty."""
    return [v or "" for v in column.to_pylist()]
