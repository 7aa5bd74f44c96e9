"""K-means with exact whole-number arithmetic and bounds from centroid history.

A vector is compared with all centroids only when it may have changed sides. From
its last full comparison it keeps the distance of the nearest other centroid, and
from its last own measurement the distance of its centroid. Since then centroids
have moved, and a distance changes by no more than its centroid's displacement.
That displacement is taken between the two positions in the kept history, as the
norm of the total movement, which is at most (and often far less than) the sum of
the steps. If the loosened bounds still separate the vector's own centroid from
all others, its cluster stands; else all distances are measured again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levyaudit.llm.vectors import SUMS, common_length, floored_means, group_sums, matrix, squared_distances, sums_batch, usable, whole
from levyaudit.sources.sinks import fresh_output

NO_RIVAL = 1 << 62
_STATE = {"cluster": pa.int32(), "distance": pa.int64(), "measured": pa.int32(), "rival": pa.int64(), "compared": pa.int32()}
_COLUMNS = "cluster int, distance bigint, measured int, rival bigint, compared int"


def _own_distance(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((points - centres) ** 2).sum(axis=1)


def compare_all(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nearest centroid (the first of equals), its squared distance, and that of the nearest other one."""
    distances = squared_distances(points, centres)
    rows, nearest = np.arange(len(points)), distances.argmin(axis=1)
    own = distances[rows, nearest]
    distances[rows, nearest] = NO_RIVAL
    return nearest, own, distances.min(axis=1, initial=NO_RIVAL)


def reassign(points: np.ndarray, state: dict[str, np.ndarray], history: np.ndarray) -> int:
    """Bring ``state`` from earlier centroids to the last ones of ``history``; returns how many points were compared with all."""
    now = len(history) - 1
    moved = np.sqrt(((history - history[now]) ** 2).sum(axis=2))
    others = np.repeat(moved[:, None, :], moved.shape[1], axis=1)
    others[:, np.arange(moved.shape[1]), np.arange(moved.shape[1])] = 0
    others_moved = others.max(axis=2)  # by round and own cluster

    # a relative margin far above the rounding of square roots leaves near ties to the exact comparison
    floor = np.sqrt(state["rival"]) * (1 - 1e-9) - others_moved[state["compared"], state["cluster"]] - 1e-6
    ceiling = np.sqrt(state["distance"]) + moved[state["measured"], state["cluster"]]
    doubtful = np.flatnonzero(ceiling >= floor)
    state["distance"][doubtful] = _own_distance(points[doubtful], history[now][state["cluster"][doubtful]])
    state["measured"][doubtful] = now
    failed = doubtful[np.sqrt(state["distance"][doubtful]) >= floor[doubtful]]
    if len(failed):
        state["cluster"][failed], state["distance"][failed], state["rival"][failed] = compare_all(points[failed], history[now])
        state["compared"][failed] = now
    return len(failed)


def _assign(history: np.ndarray, last: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    now = len(history) - 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            points = matrix(batch.column("vector"))
            if now:
                state = {name: batch.column(name).to_numpy().copy() for name in _STATE}
                reassign(points, state, history)
            else:
                cluster, distance, rival = compare_all(points, history[0])
                first = np.zeros(len(points), dtype=np.int32)
                state = {"cluster": cluster, "distance": distance, "measured": first, "rival": rival, "compared": first}
            if last:
                state["distance"] = _own_distance(points, history[now][state["cluster"]])
            columns = [pa.array(state[name], kind) for name, kind in _STATE.items()]
            yield pa.record_batch([batch.column("id"), batch.column("vector"), *columns], ["id", "vector", *_STATE])

    return run


def _cluster_sums(k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = group_sums(matrix(batch.column("vector")), batch.column("cluster").to_numpy(), k)
                total = part if total is None else (total[0] + part[0], total[1] + part[1])
        if total is not None:
            yield sums_batch(*total)

    return run


def cluster_vectors(
    vectors: DataFrame, k: int, rounds: int, scale: int, seed: str = "1", length: int | None = None
) -> tuple[DataFrame, np.ndarray]:
    """Clusters of ``vectors`` (``id``, ``vector``) and the final centroids.

    Components are multiplied by ``scale`` and rounded down; all later arithmetic
    is exact. The ``k`` vectors whose ids have the smallest SHA-256 after
    ``seed`` and a colon are the first centroids. Each round assigns every vector
    to its nearest centroid (ties: the smaller number) and moves centroids to
    their members' mean, rounded down. Returns ``id, cluster, distance`` (squared),
    one row per vector, and the centroids as rows.

    Null vectors, those with a null or non-finite component, and those without
    ``length`` components (by default, the commonest length) are left out.
    Repeated rows count as often as they occur. A row without an id is assigned
    but never starts as a centroid. With fewer than ``k`` vectors there are fewer
    centroids, and with none the result is empty. Other columns are ignored.

    Each round is written under the session's checkpoint folder. The driver
    holds ``rounds`` times ``k`` centroids.
    """
    spark = vectors.sparkSession
    rows = vectors.select("id", "vector")
    length = length or common_length(rows, "vector")
    rows = rows.where(usable("vector", length)).select("id", whole("vector", scale).alias("vector"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = rows.where("id is not null").orderBy(order, "vector").limit(k).collect()
    if not first:
        return rows.where("false").selectExpr("id", "0 as cluster", "0L as distance"), np.zeros((0, length), dtype=np.int64)

    history = np.array([[row["vector"] for row in first]], dtype=np.int64)
    schema = f"id {rows.schema['id'].dataType.simpleString()}, vector array<bigint>, {_COLUMNS}"
    out = fresh_output(spark, "clusters")
    for number in range(rounds + 1):
        rows.mapInArrow(_assign(history, last=number == rounds), schema).write.parquet(f"{out}/{number}")
        rows = spark.read.parquet(f"{out}/{number}")
        if number < rounds:
            sums = rows.select("vector", "cluster").mapInArrow(_cluster_sums(len(first)), SUMS)
            history = np.concatenate([history, floored_means(sums, history[-1])[None]])
    return rows.select("id", "cluster", "distance"), history[-1]
