"""Groups of consecutive rows in Arrow batches."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def runs(batches, keys: int):
    """Tables of consecutive rows that are equal in the first ``keys`` integer
    columns, for batches sorted by them.  Holds one group at a time."""
    held, last = [], None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.stack([np.asarray(batch.column(i), dtype=np.int64) for i in range(keys)], axis=1)
        borders = np.flatnonzero((values[1:] != values[:-1]).any(1)) + 1
        for at, end in zip([0, *borders], [*borders, batch.num_rows], strict=True):
            if last is not None and (values[at] != last).any():
                yield pa.Table.from_batches(held)
                held = []
            last = values[at]
            held.append(batch.slice(at, end - at))
    if held:
        yield pa.Table.from_batches(held)
