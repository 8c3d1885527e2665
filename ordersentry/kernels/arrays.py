"""Conversions between Arrow list columns and NumPy matrices."""

import io
import zipfile

import numpy as np
import pyarrow as pa


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def vector_entries(
    vectors: pa.StructArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Return the row indices, column indices, values and dimension of Spark ML vectors.

    Each vector is either sparse (with ``indices``) or dense (without).
    """
    _, sizes, indices, values = vectors.flatten()
    lengths = values.value_lengths().to_numpy()
    rows = np.repeat(np.arange(len(vectors)), lengths)
    cols = indices.flatten().to_numpy()
    if indices.null_count:
        sparse_cols = cols
        cols = np.arange(len(rows)) - (np.cumsum(lengths) - lengths)[rows]
        cols[indices.is_valid().to_numpy(zero_copy_only=False)[rows]] = sparse_cols
    return rows, cols, values.flatten().to_numpy(), sizes[0].as_py() or int(lengths[0])


def vector_matrix(vectors: pa.StructArray) -> np.ndarray:
    """Convert a non-empty column of Spark ML vectors to a dense matrix with one row per vector."""
    rows, cols, values, num_cols = vector_entries(vectors)
    matrix = np.zeros(len(vectors) * num_cols)
    matrix[rows * num_cols + cols] = values
    return matrix.reshape(len(vectors), num_cols)


def rows_per_batch(vectors: pa.StructArray, target_elements: int) -> int:
    """Return how many vectors fit in a matrix of about ``target_elements`` elements."""
    return max(target_elements // max(vector_entries(vectors[:1])[3], 1), 1)


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Build a list column from consecutive slices of ``values`` with the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values.ravel())


def split_batches(batches, max_rows: int):
    """Split batches into non-empty slices of at most ``max_rows`` rows to bound memory usage."""
    for batch in batches:
        for start in range(0, batch.num_rows, max_rows):
            yield batch.slice(start, max_rows)


def to_bytes(arrays: tuple) -> bytes:
    """Serialize a named tuple of arrays to ``.npz`` format, which loads without executing code."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED, compresslevel=1) as archive:
        for name, array in arrays._asdict().items():
            with archive.open(f"{name}.npy", "w", force_zip64=True) as member:
                np.save(member, array)
    return buffer.getvalue()


def bundle_archives(archives: list[bytes]) -> bytes:
    """Bundle ``to_bytes`` outputs into one archive without deserializing them."""
    if len(archives) == 1:
        return bytes(archives[0])
    buffer = io.BytesIO()
    np.savez(buffer, *(np.frombuffer(archive, np.uint8) for archive in archives))
    return buffer.getvalue()


def unbundle_archives(bundle: bytes):
    """Yield the named arrays of each archive in a bundle, loading one archive at a time."""
    arrays = np.load(io.BytesIO(bundle))
    if "arr_0" not in arrays:
        yield dict(arrays)
        return
    for archive in arrays.values():
        yield dict(np.load(io.BytesIO(archive)))
