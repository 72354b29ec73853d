"""NumPy helpers for executor-side code. They are serialized with tasks, so they import nothing from the library."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split Arrow batches to at most `max_bytes` of the non-null `column` plus one row, to bound task memory."""
    for batch in batches:
        chunk_ids = (
            np.cumsum(pc.binary_length(batch[column]).to_numpy() + 1) // max_bytes
        )
        starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
        for start, length in zip(starts, np.diff(starts, append=len(batch))):
            yield batch.slice(start, length)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length) into one array."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(
        starts - ends + lengths, lengths
    )


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null strings or binaries, and their start offsets plus the end offset."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective bit-mixing function to unsigned 64-bit values."""
    mixed = hashes * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return mixed
