"""Gram matrix (sum of row outer products) of a tall, sparse matrix."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum vector dimension; the Gram matrix takes 32 MB at this size.
MAX_WIDTH = 2000

_DENSE_ROWS = 2000


def gram_matrix(
    rows: DataFrame, indices: Column, values: Column, width: int
) -> np.ndarray:
    """Sum ``v v'`` over the sparse row vectors ``v``, given as ``indices`` and ``values`` arrays.

    Each task multiplies its rows in dense blocks and emits one partial matrix, regardless of its
    row count.
    """
    if width > MAX_WIDTH:
        raise ValueError(f"Vectors may be {MAX_WIDTH} wide, not {width}")

    def compute_partial_gram(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((width, width))
        for batch in batches:
            for start in range(0, len(batch), _DENSE_ROWS):
                col_idx, data = batch.slice(start, _DENSE_ROWS).columns
                row_idx = np.repeat(
                    np.arange(len(col_idx)), col_idx.value_lengths().to_numpy()
                )
                block = np.zeros((len(col_idx), width))
                block[row_idx, col_idx.flatten().to_numpy()] = data.flatten().to_numpy()
                gram += block.T @ block
        i, j = np.nonzero(np.triu(gram))
        yield pa.record_batch({"i": i, "j": j, "product": gram[i, j]})

    vectors = rows.select(
        indices.alias("indices"), values.cast("array<double>").alias("values")
    )
    entries = (
        vectors.mapInArrow(compute_partial_gram, "i bigint, j bigint, product double")
        .groupBy("i", "j")
        .agg(F.sum("product"))
        .toArrow()
    )
    i, j, products = (column.to_numpy() for column in entries.columns)
    gram = np.zeros((width, width))
    gram[i, j] = gram[j, i] = products
    return gram
