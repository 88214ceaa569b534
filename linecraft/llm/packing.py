"""Arrays of 64-bit numbers as short byte strings, for columns that are shuffled in bulk."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def pack(values: np.ndarray) -> bytes:
    """Compress 64-bit numbers; the bytes of equal weight stand together, so small numbers take little room."""
    planes = np.ascontiguousarray(np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8).T)
    return len(values).to_bytes(4, "little") + pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unpack(data: bytes, dtype: type = np.int64) -> np.ndarray:
    """The numbers that ``pack`` was given."""
    size = int.from_bytes(data[:4], "little")
    planes = pa.decompress(data[4:], decompressed_size=8 * size, codec="zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, dtype=np.uint8).reshape(8, size).T).view(dtype).reshape(size)
