"""Pack vectors as binary so Spark sorts, shuffles and passes them to Python as single values."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from blotter.llm import ragged
from blotter.llm.frames import quoted_col
from blotter.llm.words import utf8_bytes


class VectorSpace(NamedTuple):
    """Metadata for a set of vectors: row count, maximum dimension, maximum L2 norm and dtype."""

    rows: int
    components: int
    longest: float
    precision: np.dtype

    def matrix(self, packed: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Unpack vectors into the rows of a matrix, zero-padding shorter vectors."""
        if isinstance(packed, pa.ChunkedArray):
            packed = (
                packed.chunk(0) if packed.num_chunks == 1 else packed.combine_chunks()
            )
        data, offsets = utf8_bytes(packed)
        values = data.view(self.precision)
        shape = (len(packed), self.components)
        if len(values) == len(packed) * self.components:
            return values.reshape(shape)
        padded = np.zeros(shape, self.precision)
        padded[
            np.arange(self.components) * values.itemsize < np.diff(offsets)[:, None]
        ] = values
        return padded


def common_precision(vector_col: str, *dfs: DataFrame) -> np.dtype:
    """Return float32 if `vector_col` is `array<float>` in every DataFrame, otherwise float64."""
    dtypes = {df.select(quoted_col(vector_col)).dtypes[0][1] for df in dfs}
    return np.dtype(np.float32 if dtypes == {"array<float>"} else np.float64)


def pack_vectors(
    df: DataFrame, id_col: str, vector_col: str, precision: np.dtype
) -> DataFrame:
    """Pack vectors as binary, keeping rows with a non-null id and a positive, finite norm.

    Returns `id`, `vector`, `components` (the dimension) and `length` (the L2 norm).
    """
    array_type = "array<float>" if precision == np.float32 else "array<double>"
    return (
        df.select(
            quoted_col(id_col).cast("bigint"), quoted_col(vector_col).cast(array_type)
        )
        .toDF("id", "vector")
        .filter("id IS NOT NULL")
        .mapInArrow(
            _pack_batches, "id bigint, vector binary, components bigint, length double"
        )
    )


def _pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack the vectors in each batch, dropping those with a zero or non-finite norm.

    Null vectors are read as empty and null components as NaN, so the same filter handles both.
    """
    for batch in batches:
        values, offsets = ragged.from_lists(batch["vector"])
        with np.errstate(over="ignore"):
            norms = np.sqrt(
                ragged.reduce_rows(np.add, np.square(values, dtype=float), offsets)
            )
        byte_offsets = (offsets * values.itemsize).astype(np.int32)
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)]
        packed = {
            "id": batch["id"],
            "vector": pa.Array.from_buffers(pa.binary(), len(batch), buffers),
            "components": np.diff(offsets),
            "length": norms,
        }
        yield pa.record_batch(packed).filter((norms > 0) & np.isfinite(norms))
