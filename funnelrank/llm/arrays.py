"""NumPy helpers for ragged arrays and 64-bit hashing."""

import numpy as np
import pyarrow as pa

# xxHash64 prime constants.
PRIME_1 = np.uint64(0x9E3779B185EBCA87)
PRIME_2 = np.uint64(0xC2B2AE3D27D4EB4F)
PRIME_3 = np.uint64(0x165667B19E3779F9)
PRIME_4 = np.uint64(0x85EBCA77C2B2AE63)
PRIME_5 = np.uint64(0x27D4EB2F165667C5)

SPARK_HASH_SEED = 42

# Entry n is the bitmask for the n least significant bytes.
LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, with the total size as the last element."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def sizes_to_segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Expand segment sizes into one segment id per element."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    indices = np.repeat(starts - offsets[:-1], sizes)
    indices += np.arange(offsets[-1])
    return indices


def gather(values: np.ndarray, indices: np.ndarray | int) -> np.ndarray:
    """Return ``values[..., indices]`` about twice as fast as regular indexing. Indices must be in bounds."""
    return values.take(indices, axis=-1, mode="wrap")


def segment_sum(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of ``values``. Empty segments sum to 0."""
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty_segments = np.flatnonzero(np.diff(offsets))
    sums[non_empty_segments] = np.add.reduceat(
        values, offsets[non_empty_segments], dtype=sums.dtype
    )
    return sums


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one in any column."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode ``values``, returning the distinct values in first-seen order and the inverse indices."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def is_duplicated(values: np.ndarray) -> np.ndarray:
    """Return a mask marking every occurrence of a duplicated value."""
    sort_indices = np.argsort(values)
    duplicate_mask = np.empty(len(values), bool)
    is_start = is_run_start(values[sort_indices])
    duplicate_mask[sort_indices] = ~(is_start & np.roll(is_start, -1))
    return duplicate_mask


def merge_spans(
    starts: np.ndarray, ends: np.ndarray, *, touching: bool = True
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping half-open spans, sorted by start. Adjacent spans are merged only if ``touching`` is true."""
    sort_indices = np.argsort(starts)
    starts = starts[sort_indices]
    max_ends = np.maximum.accumulate(ends[sort_indices])
    is_start = np.ones(len(starts), bool)
    is_start[1:] = starts[1:] >= max_ends[:-1] + touching
    return starts[is_start], max_ends[np.roll(is_start, -1)]


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow list array with one list per segment of ``values``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def binary_array(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of each segment of ``values``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def sliding_uint64(data: bytes, byte_order: str = "<") -> np.ndarray:
    """Read a zero-padded 8-byte sliding window as uint64 at each offset from 0 through ``len(data)``."""
    return np.ndarray(len(data) + 1, f"{byte_order}u8", data + bytes(8), strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the xxHash64 avalanche step, a bijection in which every input bit affects every output bit."""
    values = values.astype(np.uint64)
    values ^= values >> 33
    values *= PRIME_2
    values ^= values >> 29
    values *= PRIME_3
    values ^= values >> 32
    return values


def xxhash64(*columns: np.ndarray) -> np.ndarray:
    """Compute row hashes that match Spark's ``xxhash64`` for ``bigint`` columns."""
    state = np.full(len(columns[0]), SPARK_HASH_SEED, np.uint64)
    for column in columns:
        lane = _rotate_left(column.astype(np.uint64) * PRIME_2, 31) * PRIME_1
        state = mix64(
            _rotate_left((state + PRIME_5 + 8) ^ lane, 27) * PRIME_1 + PRIME_4
        )
    return state.view(np.int64)


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return (values << bits) | (values >> (64 - bits))
