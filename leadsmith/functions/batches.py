"""Arrow batches inside a task."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], size: int = 32 << 20
) -> Iterator[pa.RecordBatch]:
    """Join batches into ones of about ``size`` bytes, for work that has a high cost per batch."""
    pending, held = [], 0
    for batch in filter(len, batches):
        pending.append(batch)
        if (held := held + batch.nbytes) >= size:
            yield from pa.Table.from_batches(pending).combine_chunks().to_batches()
            pending, held = [], 0
    if pending:
        yield from pa.Table.from_batches(pending).combine_chunks().to_batches()
