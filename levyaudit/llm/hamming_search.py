"""Exact k nearest binary codes by incremental multi-index hashing.

Codes are cut into 16-bit segments and indexed by each. If two codes differ in at
most ``m * (r + 1) - 1`` bits, then one of their ``m`` segments differs in at
most ``r``. A search looks up all segment values within radius 0, 1, 2, ... and
stops as soon as the k-th best verified distance is covered by that bound, so
nothing nearer can be missing.

Rows and queries are dealt into blocks of bounded size, each pair of blocks is
searched in one task, and the blocks' best are merged by query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROW_BLOCK, QUERY_BLOCK = 1 << 16, 1 << 11
SEGMENT_BITS = 16

_VALUES = np.arange(1 << SEGMENT_BITS, dtype=np.uint16)
_WITHIN = [_VALUES[np.bitwise_count(_VALUES) == r] for r in range(SEGMENT_BITS + 1)]


class SegmentIndex:
    """Multi-index over codes given as rows of 16-bit segments."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.orders = [np.argsort(segment, kind="stable") for segment in codes.T]
        self.starts = [
            np.concatenate([[0], np.cumsum(np.bincount(segment, minlength=1 << SEGMENT_BITS))]) for segment in codes.T
        ]

    def nearest(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows and distances of all codes no farther than the ``k``-th nearest (all codes, if fewer)."""
        seen = np.zeros(len(self.codes), dtype=bool)
        rows, distances = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
        for radius in range(SEGMENT_BITS + 1):
            for value, order, starts in zip(query, self.orders, self.starts, strict=True):
                near = (value ^ _WITHIN[radius]).astype(np.int64)
                first, count = starts[near], starts[near + 1] - starts[near]
                first, count = first[count > 0], count[count > 0]
                at = np.repeat(first - np.concatenate([[0], np.cumsum(count)[:-1]]), count) + np.arange(count.sum()) if len(count) else count
                new = order[at]
                new = new[~seen[new]]
                seen[new] = True
                rows.append(new)
                distances.append(np.bitwise_count(self.codes[new] ^ query).sum(axis=1, dtype=np.int64))
            found = np.concatenate(distances)
            covered = len(query) * (radius + 1) - 1
            if np.count_nonzero(found <= covered) >= k or len(found) == len(self.codes):
                break
        place = np.concatenate(rows)
        if len(found) > k:
            kept = found <= np.partition(found, k - 1)[k - 1]
            place, found = place[kept], found[kept]
        return place, found


def _segments(codes: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(codes), dtype="<u2").reshape(len(codes), -1)


def sign_codes(column: pa.Array) -> pa.Array:
    """One bit per dimension, set where it is positive, padded to whole segments; null for a null or empty vector."""
    out = []
    for vector in column:
        values = np.array(vector.as_py() or [], dtype=np.float64)
        bits = np.packbits(values > 0, bitorder="little").tobytes()
        out.append(bits + b"\0" * (len(bits) % 2) if len(values) else None)
    return pa.array(out, pa.binary())


def _search(k: int, id_type: pa.DataType):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, names, codes, index = None, [], [], None
        for batch in batches:
            out: dict[str, list] = {"query_id": [], "id": [], "distance": []}
            for key, is_query, name, code in zip(*(batch.column(c).to_pylist() for c in ("cell", "is_query", "id", "code")), strict=True):
                if key != cell:
                    cell, names, codes, index = key, [], [], None
                if not is_query:
                    names.append(name)
                    codes.append(code)
                    continue
                if not codes:
                    continue
                index = index or SegmentIndex(_segments(codes))
                rows, distances = index.nearest(np.frombuffer(code, dtype="<u2"), k)
                best = sorted((d, names[r]) for r, d in zip(rows.tolist(), distances.tolist(), strict=True))[:k]
                out["query_id"] += [name] * len(best)
                out["id"] += [n for _, n in best]
                out["distance"] += [d for d, _ in best]
            yield pa.record_batch([pa.array(out["query_id"], id_type), pa.array(out["id"], id_type), pa.array(out["distance"], pa.int64())], list(out))

    return run


def nearest_codes(queries: DataFrame, rows: DataFrame, k: int = 10) -> DataFrame:
    """``(query_id, id, distance, rank)``: the ``k`` rows nearest to each query, itself excepted.

    Both inputs have a ``bigint`` ``id`` and a binary ``code`` of one length, a
    multiple of two bytes. Ties are broken by the lower id. Rows without an id
    or code are neither found nor searched for; rows that repeat an id and code
    count once; a query has fewer results only if there are fewer rows.
    """
    rows = rows.select("id", "code").where("id is not null and code is not null").distinct()
    queries = queries.select("id", "code").where("id is not null and code is not null").distinct()
    # of equal codes only the first k + 1 can be among a query's k nearest others
    first = rows.withColumn("_n", F.row_number().over(Window.partitionBy("code").orderBy("id"))).where(F.col("_n") <= k + 1).drop("_n").checkpoint()
    row_blocks = max(1, -(-first.count() // ROW_BLOCK))
    query_blocks = max(1, -(-queries.count() // QUERY_BLOCK))

    def dealt(df: DataFrame, own: int, other: int, is_query: bool) -> DataFrame:
        block = F.pmod(F.xxhash64("id"), F.lit(own))
        each = F.explode(F.sequence(F.lit(0), F.lit(other - 1)))
        cells = df.select("id", "code", block.alias("_own"), each.alias("_other"))
        r, q = ("_other", "_own") if is_query else ("_own", "_other")
        return cells.select((F.col(r) * query_blocks + F.col(q)).cast("bigint").alias("cell"), F.lit(is_query).alias("is_query"), "id", "code")

    cells = dealt(first, row_blocks, query_blocks, False).unionByName(dealt(queries, query_blocks, row_blocks, True))
    found = cells.repartition("cell").sortWithinPartitions("cell", "is_query").mapInArrow(
        _search(k + 1, pa.int64()), "query_id bigint, id bigint, distance bigint"
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "id"))
    return found.where("id != query_id").withColumn("rank", rank).where(F.col("rank") <= k)
