"""NumPy and Arrow array utilities used in executor tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# 2**64 divided by the golden ratio: adding multiples of it spreads counters over all 64 bits.
SPLITMIX_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_runs(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each item's run index and its position within that run."""
    run_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        run_indices,
        np.arange(len(run_indices)) - counts_to_offsets(counts)[run_indices],
    )


def to_list_array(offsets: np.ndarray, items: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), items)


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield row slices whose total size is at most ``max_size``. An oversized row gets its own slice."""
    offsets, start = counts_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def slice_by_text_bytes(texts: pa.Array, max_bytes: int = 2**20) -> Iterator[slice]:
    """Apply ``slice_by_size`` to the byte lengths of the texts, to bound memory usage per batch."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), max_bytes)


def iter_utf8_bytes(texts: pa.Array) -> Iterator[bytes]:
    """Iterate over the texts as UTF-8 byte strings."""
    return (text.as_py() for text in texts.cast(pa.binary()))


def to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    """Build a string array from a UTF-8 buffer and offsets, without copying the buffer."""
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


def split_before_delimiters(
    texts: pa.Array, is_delimiter: np.ndarray
) -> tuple[pa.StringArray, np.ndarray]:
    """Split texts before each run of bytes flagged in the 256-entry ``is_delimiter`` lookup table.

    Delimiters are preserved. Returns the parts of all texts in order, and the number of parts per text.
    """
    texts = texts.cast(pa.string())
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32, len(texts) + 1, 4 * texts.offset)
    data = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    split_points = np.append(is_delimiter[data], True)
    split_points[1:] &= ~split_points[:-1]
    split_points[offsets] = True
    split_points = np.flatnonzero(split_points)
    return to_string_array(data, split_points), np.diff(
        np.searchsorted(split_points, offsets)
    )
