"""Moving between Arrow batches and NumPy matrices inside tasks."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def columns_to_matrix(batch: pa.RecordBatch, names: Sequence[str]) -> np.ndarray:
    """A matrix with one row per batch row and one column per name."""
    return np.column_stack(
        [batch[name].to_numpy(zero_copy_only=False) for name in names]
    ).astype(float)


def list_array_to_matrix(lists: pa.ListArray) -> np.ndarray:
    """A column of equally long arrays as a matrix; null elements become NaN."""
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """A matrix as a column of arrays, one per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def repartition_across_cores(rows: DataFrame, *columns: str) -> DataFrame:
    """Distribute rows evenly over all cores, for work that costs far more than the rows' size suggests."""
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism, *columns)
