"""Columns of numbers packed into one compressed value.

A row of a few numbers takes several times their size when it is shuffled;
thousands of them in one value take less than their size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def packed(*columns: np.ndarray) -> bytes:
    """Arrays of equal length in one value.  The bytes of a column are kept by
    place, lowest first, so that unused high bytes cost nothing."""
    n = len(columns[0])
    data = b"".join(np.ascontiguousarray(c).view(np.uint8).reshape(n, -1).T.tobytes() for c in columns)
    return n.to_bytes(4, "little") + pa.compress(data, "zstd", asbytes=True)


def unpacked(value: bytes, *kinds: str) -> list[np.ndarray]:
    """The arrays in a value of ``packed``, of these numpy types."""
    n, sizes = int.from_bytes(value[:4], "little"), [np.dtype(k).itemsize for k in kinds]
    data = np.frombuffer(pa.decompress(value[4:], n * sum(sizes), "zstd"), np.uint8)
    parts = np.split(data, np.cumsum(sizes)[:-1] * n)
    return [p.reshape(-1, n).T.copy().view(k).ravel() for p, k in zip(parts, kinds, strict=True)]
