"""Conversions between Arrow list columns and NumPy matrices, for code that runs on executors."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import col, unwrap_udt

# Column that holds a row's features as index and value arrays, since building a vector from them is expensive.
FEATURE_PARTS = "feature_parts"


class SparseRows(NamedTuple):
    """Sparse vectors stored as index and value matrices, one row per vector. Shorter rows are zero-padded."""

    indices: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, table: pa.Table | pa.RecordBatch) -> "SparseRows":
        """Build from a non-empty table with the columns returned by ``sparse_parts``."""
        lengths = np.asarray(pc.list_value_length(table["indices"]))
        mask = np.arange(lengths.max()) < lengths[:, None]
        indices = np.zeros(mask.shape, np.int32)
        values = np.zeros(mask.shape)
        indices[mask], values[mask] = pc.list_flatten(
            table["indices"]
        ), pc.list_flatten(table["values"])
        return cls(indices, values)

    def take(self, rows: np.ndarray | slice) -> "SparseRows":
        return SparseRows(self.indices[rows], self.values[rows])

    def compact(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of features with any non-zero value, and a dense matrix of only those features."""
        row, position = np.nonzero(self.values)
        active_features, column = np.unique(
            self.indices[row, position], return_inverse=True
        )
        dense = np.zeros((len(self.values), len(active_features)))
        dense[row, column] = self.values[row, position]
        return active_features.astype(int), dense


def sparse_parts(vector_col: str) -> tuple[Column, Column]:
    """Extract ``indices`` and ``values`` from a sparse vector column."""
    vector_struct = unwrap_udt(vector_col)
    return vector_struct["indices"].alias("indices"), vector_struct["values"].alias(
        "values"
    )


def feature_parts() -> tuple[Column, Column]:
    """Extract ``indices`` and ``values`` from the ``FEATURE_PARTS`` column."""
    return col(FEATURE_PARTS)["indices"].alias("indices"), col(FEATURE_PARTS)[
        "values"
    ].alias("values")


def to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    combined = (
        list_array.combine_chunks()
        if isinstance(list_array, pa.ChunkedArray)
        else list_array
    )
    return combined.flatten().to_numpy().reshape(len(combined), -1)


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    num_rows, num_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * num_cols, matrix.ravel()
    )


def serialize_batch(batch: pa.RecordBatch) -> bytes:
    """Serialize a batch to one binary value, which Spark stores and transfers much faster than individual rows."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write(batch)
    return sink.getvalue().to_pybytes()


def deserialize_batch(buffer: pa.Buffer) -> pa.Table:
    return pa.ipc.open_stream(
        buffer, options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()


def deterministic_matmul(rows: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Multiply two matrices. Unlike with BLAS, rounding does not depend on a row's position in the batch."""
    return np.einsum("ri,io->ro", rows, np.ascontiguousarray(matrix))
