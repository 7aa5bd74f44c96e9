"""Short codes for vectors: each part is replaced by the number of its nearest codebook entry.

Parts are sorted along a Hilbert curve, so that neighbours in the order are
neighbours in space, and written once in flat blocks. A block holds its parts,
their number, the box they lie in (least and greatest value by component) and
their sum. In every round the distances from a block's box to all entries give
the few entries that can be nearest to any part in it. If one is left, the whole
block belongs to it and its stored sum is all that is needed; else the parts are
compared with that shortlist alone. All arithmetic is on whole numbers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levyaudit.llm.vectors import SUMS, common_length, floored_means, group_sums, lists, matrix, squared_distances, sums_batch, usable, whole
from levyaudit.sources.sinks import fresh_output

BLOCK = 64
CURVE_BITS = 4


def hilbert_keys(cells: np.ndarray, bits: int = CURVE_BITS) -> list[bytes]:
    """Position of each row of ``cells`` (whole numbers below ``2**bits``) on the Hilbert curve, as sortable bytes.

    Works on one bit plane after another, from the top: a set bit reflects the
    lower bits of the first axis, an unset one exchanges them with the first
    axis; a Gray code over the axes then numbers the corners.
    """
    axes = cells.T.astype(np.uint8)
    for plane in range(bits - 1, 0, -1):
        low = np.uint8((1 << plane) - 1)
        for axis in range(len(axes)):
            is_set = (axes[axis] >> plane) & 1 == 1
            swap = np.where(is_set, 0, (axes[0] ^ axes[axis]) & low).astype(np.uint8)
            axes[0] ^= np.where(is_set, low, swap).astype(np.uint8)
            axes[axis] ^= swap
    axes = np.bitwise_xor.accumulate(axes, axis=0)
    flips = np.zeros(axes.shape[1], dtype=np.uint8)
    for plane in range(bits - 1, 0, -1):
        flips ^= np.where((axes[-1] >> plane) & 1 == 1, (1 << plane) - 1, 0).astype(np.uint8)
    axes ^= flips
    planes = [(axes >> plane) & 1 for plane in range(bits - 1, -1, -1)]
    return [row.tobytes() for row in np.packbits(np.concatenate(planes), axis=0).T]


def _curve(low: int, high: int) -> Callable[[pa.Array], pa.Array]:
    def keys(part: pa.Array) -> pa.Array:
        if not len(part):
            return pa.array([], pa.binary())
        cells = (matrix(part) - low) * (1 << CURVE_BITS) // (high - low + 1)
        return pa.array(hilbert_keys(cells), pa.binary())

    return keys


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted parts to blocks of at most ``BLOCK`` parts of one position."""
    for batch in batches:
        if not batch.num_rows:
            continue
        position, points = batch.column("position").to_numpy(), matrix(batch.column("part"))
        changes = np.flatnonzero(np.diff(position)) + 1
        runs = zip([0, *changes], [*changes, len(position)], strict=True)
        starts = np.concatenate([np.arange(a, b, BLOCK) for a, b in runs])
        ends = np.append(starts[1:], len(position))
        offsets = pa.array(np.append(starts, len(position)), pa.int32())
        yield pa.record_batch(
            {
                "position": pa.array(position[starts], pa.int32()),
                "size": pa.array(ends - starts, pa.int32()),
                "low": lists(np.minimum.reduceat(points, starts), pa.int32()),
                "high": lists(np.maximum.reduceat(points, starts), pa.int32()),
                "total": lists(np.add.reduceat(points, starts), pa.int64()),
                "parts": pa.ListArray.from_arrays(pa.array(np.append(starts, len(position)) * points.shape[1], pa.int32()), pa.array(points.ravel(), pa.int32())),
                "rows": pa.ListArray.from_arrays(offsets, batch.column("row")),
            }
        )


BLOCKS = "position int, size int, low array<int>, high array<int>, total array<bigint>, parts array<int>, rows array<bigint>"


def shortlists(low: np.ndarray, high: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """For each box, which entries can be nearest to a point in it.

    An entry is out if even the box's nearest point is farther from it than
    every point of the box is from some other entry.
    """
    below, above = low[:, None] - entries, entries - high[:, None]
    nearest = (np.maximum(np.maximum(below, above), 0) ** 2).sum(axis=2)
    farthest = (np.maximum(np.abs(below), np.abs(above)) ** 2).sum(axis=2)
    return nearest <= farthest.min(axis=1)[:, None]


def _each_block(batch: pa.RecordBatch, codebooks: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Number in the batch, part position, parts and shortlist of every block."""
    position, size = batch.column("position").to_numpy(), batch.column("size").to_numpy()
    points, ends = batch.column("parts").flatten().to_numpy().reshape(-1, codebooks.shape[2]), np.cumsum(size)
    low, high = (matrix(batch.column(c)).astype(np.int64) for c in ("low", "high"))
    for first in range(0, len(size), BLOCK):
        for p in np.unique(position[first : first + BLOCK]):
            chosen = first + np.flatnonzero(position[first : first + BLOCK] == p)
            for n, near in zip(chosen, shortlists(low[chosen], high[chosen], codebooks[p]), strict=True):
                yield n, p, points[ends[n] - size[n] : ends[n]], np.flatnonzero(near)


def _entry_sums(codebooks: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    positions, entries, width = codebooks.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, sizes = np.zeros((positions * entries, width), dtype=np.int64), np.zeros(positions * entries, dtype=np.int64)
        for batch in batches:
            total = matrix(batch.column("total"))
            for n, p, points, near in _each_block(batch, codebooks):
                groups = p * entries + near
                if len(near) == 1:
                    sums[groups[0]] += total[n]
                    sizes[groups[0]] += len(points)
                else:
                    labels = squared_distances(points, codebooks[p][near]).argmin(axis=1)
                    part_sums, part_sizes = group_sums(points, labels, len(near))
                    sums[groups] += part_sums
                    sizes[groups] += part_sizes
        yield sums_batch(sums, sizes)

    return run


def _encode(codebooks: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            size, ends = batch.column("size").to_numpy(), np.cumsum(batch.column("size").to_numpy())
            entry, error = np.zeros(ends[-1], dtype=np.int32), np.zeros(ends[-1], dtype=np.int64)
            for n, p, points, near in _each_block(batch, codebooks):
                distances = squared_distances(points, codebooks[p][near])
                best, own = distances.argmin(axis=1), slice(ends[n] - size[n], ends[n])
                entry[own], error[own] = near[best], distances[np.arange(len(points)), best]
            position = np.repeat(batch.column("position").to_numpy(), size)
            yield pa.record_batch([batch.column("rows").flatten(), pa.array(position), pa.array(entry), pa.array(error)], ["row", "position", "entry", "error"])

    return run


def compress_vectors(
    vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024
) -> tuple[DataFrame, np.ndarray]:
    """Codes of ``vectors`` (``id``, ``vector``) and the codebooks they refer to.

    Components are multiplied by ``scale`` and rounded down, and each vector is
    cut into ``parts`` equal consecutive parts. The codebook of a part position
    starts as that part of the ``entries`` vectors with the smallest ids. Each
    round assigns all parts to their nearest entry (ties: the lower number) and
    moves entries to their parts' mean, rounded down; unused entries stay.

    Returns the input columns without ``vector``, plus ``code`` (an array of entry
    numbers, one per part) and ``error`` (squared distance to what the code stands
    for), and the codebooks as an array by part, entry and component. Input
    columns named ``code`` or ``error`` are replaced.

    Null vectors, those with a null or non-finite component, and those without
    the commonest number of components are left out. That number must be a
    multiple of ``parts``. Repeated rows count as often as they occur. Vectors
    without an id are coded but start no codebook. With fewer than ``entries``
    vectors the codebooks are shorter; with none the result is empty.

    The numbered rows, the blocks and the codes are written under the session's
    checkpoint folder. The driver holds the codebooks.
    """
    spark = vectors.sparkSession
    length = common_length(vectors, "vector")
    if length % parts:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    width, out = length // parts, fresh_output(spark, "vector-codes")
    others = [c for c in vectors.columns if c not in ("vector", "code", "error")]
    record = F.struct(*(F.col(f"`{c}`") for c in others)).alias("record")
    numbered = vectors.where(usable("vector", length)).select(
        F.monotonically_increasing_id().alias("row"), record, whole("vector", scale).alias("vector")
    )
    numbered.write.parquet(f"{out}/rows")
    rows = spark.read.parquet(f"{out}/rows")

    first = rows.where("record.id is not null").orderBy("record.id", "vector").limit(entries).select("vector").toArrow()
    if not first.num_rows:
        empty = rows.where("false").select("record.*", F.array().cast("array<int>").alias("code"), F.lit(0).cast("bigint").alias("error"))
        return empty, np.zeros((parts, 0, width), dtype=np.int64)
    start = matrix(first.column("vector").combine_chunks())
    codebooks = start.reshape(len(start), parts, width).transpose(1, 0, 2).copy()

    limits = rows.agg(F.min(F.array_min("vector")), F.max(F.array_max("vector"))).first()
    cut = F.transform(F.sequence(F.lit(0), F.lit(parts - 1)), lambda p: F.slice("vector", p * width + 1, width))
    pieces = rows.select("row", F.posexplode(cut).alias("position", "part"))
    keyed = pieces.withColumn("curve", F.arrow_udf(_curve(*limits), "binary")("part"))
    # equal parts share a key; the row number lets a frequent one spread over several tasks
    order = ("position", "curve", "row")
    keyed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_blocks, BLOCKS).write.parquet(f"{out}/blocks")
    blocks = spark.read.parquet(f"{out}/blocks")

    for _ in range(rounds):
        sums = blocks.drop("rows").mapInArrow(_entry_sums(codebooks), SUMS)
        codebooks = floored_means(sums, codebooks.reshape(-1, width)).reshape(codebooks.shape)

    coded = blocks.mapInArrow(_encode(codebooks), "row bigint, position int, entry int, error bigint")
    codes = coded.groupBy("row").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("position", "entry"))), lambda x: x["entry"]).alias("code"),
        F.sum("error").alias("error"),
    )
    rows.select("row", "record").join(codes, "row").select("record.*", "code", "error").write.parquet(f"{out}/codes")
    return spark.read.parquet(f"{out}/codes"), codebooks
