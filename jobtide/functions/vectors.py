"""Helpers for embeddings, as Spark array columns and as NumPy matrices inside a task."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def is_valid_vector(vector: str) -> str:
    """Return true unless the vector is null, empty, all zero, or has a null or non-finite value."""
    return f"(forall({vector}, x -> abs(x) < float('inf')) AND exists({vector}, x -> x != 0))"


def dot(left: str, right: str) -> str:
    """Return the dot product in double precision, or null if the dimensions differ."""
    return f"aggregate(zip_with({left}, {right}, (a, b) -> double(a) * b), 0D, (s, x) -> s + x)"


def norm(vector: str) -> str:
    """Return the Euclidean (L2) norm."""
    return f"sqrt({dot(vector, vector)})"


def normalize_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """L2-normalize one or more valid vectors of equal dimension and return them as matrix rows."""
    matrix = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    return matrix / np.sqrt((matrix * matrix).sum(axis=1, keepdims=True))
