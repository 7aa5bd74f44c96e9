"""Helpers for operators on embedding vectors: which rows take part, and exact arithmetic on whole numbers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: str, length: int) -> Column:
    """True for vectors of ``length`` components, none of them null, NaN or infinite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(F.lit(length > 0) & (F.size(vector) == length) & finite, F.lit(False))


def common_length(vectors: DataFrame, vector: str) -> int:
    """The number of components that most vectors have; 0 if there is no vector."""
    sizes = vectors.where(F.size(vector) > 0).groupBy(F.size(vector).alias("length")).count()
    first = sizes.orderBy(F.desc("count"), "length").first()
    return first["length"] if first else 0


def whole(vector: str, scale: int) -> Column:
    """Each component times ``scale``, rounded down."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def matrix(column: pa.Array) -> np.ndarray:
    """A list column of equally long vectors, one row each."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1) if len(column) else np.zeros((0, 0))


def lists(rows: np.ndarray, kind: pa.DataType) -> pa.Array:
    """The opposite of ``matrix``."""
    n, width = rows.shape
    return pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * width, pa.int32()), pa.array(rows.ravel(), kind))


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distance of every point to every centre, exact for whole numbers.

    Sums of doubles are exact below 2**53, which allows components up to about
    four million in 64 dimensions. Larger ones raise ``ValueError``.
    """
    p, c = points.astype(np.float64), centres.astype(np.float64)
    far = max(np.abs(p).max(initial=0), np.abs(c).max(initial=0))
    if 4 * far * far * p.shape[1] >= 2**53:
        raise ValueError(f"vector components of up to {far:.0f} after scaling are too large for exact distances")
    return ((p * p).sum(axis=1)[:, None] - 2 * (p @ c.T) + (c * c).sum(axis=1)).astype(np.int64)


def group_sums(points: np.ndarray, groups: np.ndarray, n_groups: int) -> tuple[np.ndarray, np.ndarray]:
    """Componentwise sums and sizes of the groups that ``points`` (whole numbers) belong to."""
    sums = np.stack([np.bincount(groups, weights=column, minlength=n_groups) for column in points.T], axis=1)
    return sums.astype(np.int64), np.bincount(groups, minlength=n_groups)


def sums_batch(sums: np.ndarray, sizes: np.ndarray) -> pa.RecordBatch:
    """A task's sums as rows ``group_id, size, sums``, for groups that have members."""
    used = np.flatnonzero(sizes)
    return pa.record_batch(
        [pa.array(used, pa.int64()), pa.array(sizes[used], pa.int64()), lists(sums[used], pa.int64())], ["group_id", "size", "sums"]
    )


SUMS = "group_id bigint, size bigint, sums array<bigint>"


def floored_means(sums: DataFrame, centres: np.ndarray) -> np.ndarray:
    """New centres: the members' mean, rounded down by component; a centre without members stays.

    ``sums`` has the columns of ``SUMS``, several rows a group. What reaches the
    driver is as large as ``centres``.
    """
    parts = sums.select("group_id", "size", F.posexplode("sums").alias("place", "part"))
    totals = parts.groupBy("group_id", "place").agg(F.sum("part").alias("total"), F.sum("size").alias("size")).toArrow()
    group, place, total, size = (totals.column(c).to_numpy() for c in ("group_id", "place", "total", "size"))
    moved = centres.copy()
    moved[group, place] = total // size
    return moved
