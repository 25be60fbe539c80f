"""Compact binary serialization for the numbers and words that shards store and exchange.

As the shard count grows, messages between shards become smaller and more numerous. Small payloads
are therefore left uncompressed, and cost only a few microseconds each.
"""

import struct
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lexigraph.llm.arrays import to_list_array

SMALL_BLOB_BYTES = 1024

_SIZE_FORMAT = "<I"
_SHAPE_FORMAT = "<BBI"
_ARRAY_HEADER_FORMAT = "<3sI"


def compressed(data: bytes) -> bytes:
    """Return the original size followed by the data, Zstandard-compressed unless it is small."""
    payload = (
        data
        if len(data) < SMALL_BLOB_BYTES
        else pa.compress(data, "zstd", asbytes=True)
    )
    return struct.pack(_SIZE_FORMAT, len(data)) + payload


def decompress_blob(blob: bytes) -> bytes:
    """Restore the original bytes from the output of ``compressed``."""
    (size,), payload = (
        struct.unpack_from(_SIZE_FORMAT, blob),
        blob[struct.calcsize(_SIZE_FORMAT) :],
    )
    return (
        payload
        if size < SMALL_BLOB_BYTES
        else pa.decompress(payload, size, "zstd", asbytes=True)
    )


def to_blob(*arrays: np.ndarray) -> bytes:
    """Serialize numeric arrays of any length and dtype into one blob that Spark only copies."""
    parts = []
    for array in arrays:
        payload = compressed(array.tobytes())
        parts += [
            struct.pack(_ARRAY_HEADER_FORMAT, array.dtype.str.encode(), len(payload)),
            payload,
        ]
    return b"".join(parts)


def from_blob(blob: bytes) -> list[np.ndarray]:
    """Deserialize the arrays encoded by ``to_blob``."""
    arrays, offset = [], 0
    while offset < len(blob):
        dtype, size = struct.unpack_from(_ARRAY_HEADER_FORMAT, blob, offset)
        offset += struct.calcsize(_ARRAY_HEADER_FORMAT) + size
        arrays.append(
            np.frombuffer(decompress_blob(blob[offset - size : offset]), dtype)
        )
    return arrays


def pack_numbers(matrix: np.ndarray) -> bytes:
    """Serialize a few rows of non-negative integers, using byte planes for better compression."""
    matrix = np.ascontiguousarray(matrix, "<i8")
    if matrix.nbytes < SMALL_BLOB_BYTES:
        return (
            struct.pack(_SHAPE_FORMAT, len(matrix), 8, matrix.shape[1])
            + matrix.tobytes()
        )
    byte_width = -(-int(matrix.max()).bit_length() // 8)
    planes = (
        matrix.view(np.uint8)
        .reshape(*matrix.shape, 8)[:, :, :byte_width]
        .swapaxes(1, 2)
    )
    return struct.pack(_SHAPE_FORMAT, *planes.shape) + compressed(
        planes.ravel().tobytes()
    )


def unpack_numbers(blob: bytes) -> np.ndarray:
    """Deserialize the matrix encoded by ``pack_numbers``."""
    n_rows, byte_width, n_cols = shape = struct.unpack_from(_SHAPE_FORMAT, blob)
    payload = blob[struct.calcsize(_SHAPE_FORMAT) :]
    if 8 * n_rows * n_cols < SMALL_BLOB_BYTES:
        return np.frombuffer(payload, "<i8").reshape(n_rows, n_cols)
    planes = np.frombuffer(decompress_blob(payload), np.uint8).reshape(shape)
    matrix = np.zeros((n_rows, n_cols, 8), np.uint8)
    for byte_idx in range(byte_width):
        matrix[:, :, byte_idx] = planes[:, byte_idx]
    return matrix.view("<i8").reshape(n_rows, n_cols)


def pack_words(words: pa.Array, offsets: Sequence[int] | None = None) -> list[bytes]:
    """Serialize whitespace-free words into one blob, or one per segment if offsets are given."""
    offsets = np.array([0, len(words)] if offsets is None else offsets)
    lines = pc.binary_join(to_list_array(offsets, words), " ").cast(pa.binary())
    return [*map(compressed, lines.to_pylist())]


def unpack_words(*blobs: bytes) -> tuple[pa.Array, np.ndarray]:
    """Deserialize the blobs, returning the concatenated words and each blob's offset into them."""
    lines = pa.array([decompress_blob(blob) or None for blob in blobs], pa.binary())
    words = pc.split_pattern(lines, " ")
    return words.values.view(pa.string()), words.offsets.to_numpy()
