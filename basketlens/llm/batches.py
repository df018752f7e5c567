"""Arrow batches of texts, cut to sizes that a task can hold."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc


def slices_by_size(texts: pa.Array, limit: int) -> Iterator[tuple[int, int]]:
    """Cut a batch into runs of rows of about ``limit`` bytes; a longer text is alone."""
    start, size = 0, 0
    for row, length in enumerate(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)):
        if row > start and size + length > limit:
            yield start, row
            start, size = row, 0
        size += int(length)
    if start < len(texts):
        yield start, len(texts)
