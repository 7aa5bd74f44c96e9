"""Approximate nearest neighbours by largest inner product, with multiprobe p-stable hashing.

A hash function projects a vector on a random normal direction and cuts the line
into slots. Several functions make a bucket, and a few tables have buckets of
their own. Where a query's neighbour may lie on each line is a normal
distribution around the query's own place, so every bucket has an estimated
chance of holding the neighbour. Buckets are visited in the order of that chance
until those visited are expected to hold the wanted share of neighbours. All
vectors in them are compared exactly, and the tables' best are merged.

Inner products become distances by one more component that brings all vectors to
the length of the longest. Buckets with equal first bits share a cell, which one
task searches; large cells are divided. A query goes only to cells with a bucket
to visit.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from levyaudit.llm.vectors import common_length, matrix, usable
from levyaudit.sources.sinks import fresh_output

CELL_ROWS, LEAST_CELLS = 1 << 17, 8
BUCKET_ROWS = 64
SAMPLE = 1 << 15
QUERY_BATCH = 64
DRAWS = 1024
#: Slot width in standard deviations of the projections; with an edge near the middle two slots hold nearly all rows.
WIDTH = 3.0


def _log_normal_cdf(z: np.ndarray) -> np.ndarray:
    """Logarithm of the normal distribution function, by its logistic approximation."""
    return -np.logaddexp(0, -(1.5976 * z + 0.07056 * z**3))


@dataclass
class HashTables:
    """Hash functions of all tables, fitted to a sample of the vectors.

    ``directions`` has the shape (tables, functions, components + 1) and
    ``offsets`` (tables, functions). ``cells`` holds for each table and
    leading bits of a code its first cell and, in the last column, the end.
    """

    length: float
    likeness: float
    directions: np.ndarray
    offsets: np.ndarray
    width: float
    prefix_bits: int
    cells: np.ndarray

    def lengthened(self, vectors: np.ndarray) -> np.ndarray:
        rest = self.length**2 - (vectors**2).sum(axis=1)
        return np.column_stack([vectors, np.sqrt(np.maximum(rest, 0))])

    def codes(self, vectors: np.ndarray, table: int) -> np.ndarray:
        """Bucket of each vector: one bit a function. Slots beyond the two middle ones count as the nearer of these."""
        slots = np.floor((self.lengthened(vectors) @ self.directions[table].T + self.offsets[table]) / self.width)
        return (np.clip(slots, -1, 0).astype(np.int64) + 1) @ (1 << np.arange(slots.shape[1])[::-1])

    def chances(self, queries: np.ndarray, table: int) -> tuple[np.ndarray, np.ndarray]:
        """Log chance that a query's neighbour lies below and above each function's edge."""
        scaled = queries * (self.length / np.linalg.norm(queries, axis=1))[:, None]
        middle = self.likeness * (scaled @ self.directions[table][:, :-1].T) + self.offsets[table]
        z = middle / (self.length * math.sqrt(1 - self.likeness**2))
        return _log_normal_cdf(-z), _log_normal_cdf(z)

    def least_chance(self, below: np.ndarray, above: np.ndarray, share: float) -> np.ndarray:
        """For each query, the log chance of the last bucket to visit.

        Neighbours are drawn from the estimated distribution; the buckets at
        least as likely as the returned chance hold ``share`` of them.
        """
        draws = np.log(np.random.default_rng(1).random((DRAWS, below.shape[1])))
        out = np.empty(len(below))
        for n, (b, a) in enumerate(zip(below, above, strict=True)):
            out[n] = np.quantile(np.where(draws < a, a, b).sum(axis=1), 1 - share)
        return out - 1e-9


def _bits(numbers: np.ndarray, width: int) -> np.ndarray:
    return (numbers[:, None] >> np.arange(width)[::-1]) & 1


def fit_tables(sample: np.ndarray, n_rows: int, longest: float, k: int, tables: int) -> HashTables:
    """Hash tables for ``n_rows`` vectors of which ``sample`` is a random part."""
    rng = np.random.default_rng(0)
    functions = max(LEAST_CELLS.bit_length() - 1, math.ceil(math.log2(max(1, n_rows / BUCKET_ROWS))))
    prefix_bits = min(functions, max(LEAST_CELLS.bit_length() - 1, math.ceil(math.log2(n_rows / CELL_ROWS))))
    directions = rng.normal(size=(tables, functions, sample.shape[1] + 1))
    index = HashTables(longest, 0, directions, np.zeros((tables, functions)), 1, prefix_bits, np.zeros((0, 0)))

    probes = sample[:256] / np.linalg.norm(sample[:256], axis=1)[:, None]
    products = np.sort(probes @ sample.T, axis=1)[:, ::-1]  # the first is the probe itself
    rank = min(products.shape[1] - 1, max(1, round(k * len(sample) / n_rows)))
    index.likeness = float(np.clip(np.median(products[:, rank]) / longest, 0, 0.999))

    places = index.lengthened(sample) @ directions.reshape(-1, directions.shape[2]).T
    spread = places.std(axis=0).mean() or 1.0
    index.width = WIDTH * spread
    index.offsets = (rng.uniform(-0.1, 0.1, places.shape[1]) * spread - np.median(places, axis=0)).reshape(tables, functions)

    rows_of = np.stack([np.bincount(index.codes(sample, t) >> (functions - prefix_bits), minlength=1 << prefix_bits) for t in range(tables)])
    slices = np.maximum(1, np.ceil(rows_of / len(sample) * n_rows / CELL_ROWS)).astype(np.int64)
    index.cells = np.concatenate([[0], np.cumsum(slices)])
    return index


def _deal_rows(index: HashTables) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    tables, functions = index.offsets.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = matrix(batch.column("vector")).astype(np.float64)
            for table in range(tables):
                code = index.codes(vectors, table)
                place = (table << index.prefix_bits) + (code >> (functions - index.prefix_bits))
                first, end = index.cells[place], index.cells[place + 1]
                cell = first + batch.column("deal").to_numpy() % (end - first)
                columns = [pa.array(cell), pa.array(np.zeros(len(cell), dtype=bool)), batch.column("id"), batch.column("vector"), pa.array(code), pa.array(np.zeros(len(cell)))]
                yield pa.record_batch(columns, ["cell", "is_query", "id", "vector", "code", "least"])

    return run


def _deal_queries(index: HashTables, share: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    tables, _ = index.offsets.shape
    prefixes = _bits(np.arange(1 << index.prefix_bits), index.prefix_bits).astype(np.float64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 1024):
                batch = whole.slice(start, 1024)
                queries = matrix(batch.column("vector")).astype(np.float64)
                for table in range(tables):
                    below, above = index.chances(queries, table)
                    least = index.least_chance(below, above, share)
                    head, tail = slice(0, index.prefix_bits), slice(index.prefix_bits, None)
                    best = below[:, head].sum(axis=1)[:, None] + (above - below)[:, head] @ prefixes.T + np.maximum(below, above)[:, tail].sum(axis=1)[:, None]
                    query, prefix = np.nonzero(best >= least[:, None])
                    place = (table << index.prefix_bits) + prefix
                    slices = index.cells[place + 1] - index.cells[place]
                    query, cell = np.repeat(query, slices), np.repeat(index.cells[place] - np.cumsum(slices) + slices, slices) + np.arange(slices.sum())
                    chosen = batch.take(pa.array(query))
                    columns = [pa.array(cell), pa.array(np.ones(len(cell), dtype=bool)), chosen.column("id"), chosen.column("vector"), pa.array(np.full(len(cell), table)), pa.array(least[query])]
                    yield pa.record_batch(columns, ["cell", "is_query", "id", "vector", "code", "least"])

    return run


class Cell:
    """The vectors of one cell, sorted by bucket."""

    def __init__(self, index: HashTables, ids: np.ndarray, vectors: np.ndarray, codes: np.ndarray):
        order = np.lexsort((ids, codes))
        self.index, self.ids, self.vectors = index, ids[order], vectors[order]
        self.buckets, self.starts = np.unique(codes[order], return_index=True)
        self.ends = np.append(self.starts[1:], len(codes))
        self.bits = _bits(self.buckets, index.offsets.shape[1]).astype(np.float64)

    def nearest(self, queries: np.ndarray, table: int, least: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids and inner products of the ``k`` best vectors in each query's buckets."""
        below, above = self.index.chances(queries, table)
        visited = below.sum(axis=1)[:, None] + (above - below) @ self.bits.T >= least[:, None]
        scores = np.full((len(queries), len(self.ids)), -np.inf)
        for n in np.flatnonzero(visited.any(axis=0)):
            visitors, rows = np.flatnonzero(visited[:, n]), slice(self.starts[n], self.ends[n])
            scores[visitors, rows] = queries[visitors] @ self.vectors[rows].astype(np.float64).T
        for query, found in zip(queries, scores, strict=True):
            kth = np.partition(found, -k)[-k] if len(found) > k else -np.inf
            # matrix products may round equal vectors apart; sums by row don't
            near = np.flatnonzero((found >= kth - 1e-9 * (1 + abs(kth)) if np.isfinite(kth) else found > -np.inf))
            exact = (self.vectors[near].astype(np.float64) * query).sum(axis=1)
            best = np.lexsort((self.ids[near], -exact))[:k]
            yield self.ids[near][best], exact[best]


def _search(index: HashTables, k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def answers(cell: Cell, queries: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        vectors, names, least = matrix(queries.column("vector")).astype(np.float64), queries.column("id").to_numpy(), queries.column("least").to_numpy()
        table = queries.column("code")[0].as_py()
        out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for start in range(0, len(names), QUERY_BATCH):
            some = slice(start, start + QUERY_BATCH)
            for name, (ids, scores) in zip(names[some], cell.nearest(vectors[some], table, least[some], k), strict=True):
                out.append((np.full(len(ids), name), ids, scores))
        yield pa.record_batch([pa.array(np.concatenate(c)) for c in zip(*out, strict=True)], ["query_id", "id", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, rows, cell = None, [], None
        for batch in batches:
            key = batch.column("cell").to_numpy() * 2 + batch.column("is_query").to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero(np.diff(key, prepend=-1))
            for start, end in zip(cuts, np.append(cuts[1:], len(key)), strict=True):
                part = batch.slice(start, end - start)
                if key[start] // 2 != number:
                    number, rows, cell = key[start] // 2, [], None
                if key[start] % 2 == 0:
                    rows.append((part.column("id").to_numpy(), matrix(part.column("vector")), part.column("code").to_numpy()))
                elif rows or cell:
                    cell = cell or Cell(index, *(np.concatenate(c) for c in zip(*rows, strict=True)))
                    rows = []
                    yield from answers(cell, part)

    return run


def nearest_by_product(queries: DataFrame, vectors: DataFrame, k: int = 20, recall: float = 0.94, tables: int = 2) -> DataFrame:
    """``(query_id, rank, id, score)``: for each query the ``k`` vectors of largest inner product that were found.

    Both inputs have a whole-number ``id`` and a ``vector`` of floats or doubles.
    ``score`` is the inner product in double precision; equal scores rank by id.
    A query's own id is not among its results. About ``recall`` of the true
    nearest are expected to be found; more tables make the share steadier.

    Null and zero vectors, those with a null or non-finite component, those
    without the commonest number of components and rows without an id take no
    part. Repeated rows count once. Other columns are ignored.

    Every vector is indexed. The hash functions are fitted to a random sample
    of about 32,768 vectors, which is all that reaches the driver.
    """
    spark = vectors.sparkSession
    length = common_length(vectors, "vector")

    def clean(df: DataFrame) -> DataFrame:
        return df.select("id", "vector").where(F.col("id").isNotNull() & usable("vector", length) & F.exists("vector", lambda x: x != 0))

    # of equal vectors only the k + 1 with the lowest ids can be among the nearest
    rank = F.dense_rank().over(Window.partitionBy("vector").orderBy("id"))
    out = fresh_output(spark, "vector-search")
    clean(vectors).distinct().withColumn("place", rank).where(F.col("place") <= k + 1).drop("place").write.parquet(out)
    rows = spark.read.parquet(out)
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    n_rows, longest = rows.agg(F.count("*"), F.sqrt(F.max(square))).first()
    if not n_rows:
        return rows.where("false").selectExpr("id as query_id", "0 as rank", "id", "0D as score")

    deal = F.pmod(F.xxhash64("id"), F.lit(1 << 40))
    sampled = rows.where(deal < int(min(1, SAMPLE / n_rows) * (1 << 40))).select("vector").toArrow()
    sample = matrix(sampled.column("vector").combine_chunks()).astype(np.float64)
    index = fit_tables(sample[np.random.default_rng(2).permutation(len(sample))], n_rows, longest, k, tables)

    kind = rows.schema["vector"].dataType.simpleString()
    schema = f"cell bigint, is_query boolean, id bigint, vector {kind}, code bigint, least double"
    dealt = rows.select(F.col("id").cast("bigint"), "vector", deal.alias("deal")).mapInArrow(_deal_rows(index), schema)
    asked = clean(queries).select(F.col("id").cast("bigint"), F.col("vector").cast(kind)).mapInArrow(_deal_queries(index, 1 - (1 - recall) ** (1 / tables)), schema)
    cells = dealt.unionByName(asked).repartition("cell").sortWithinPartitions("cell", "is_query")
    found = cells.mapInArrow(_search(index, k + 1), "query_id bigint, id bigint, score double").where("id != query_id")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    merged = found.repartition("query_id").dropDuplicates(["query_id", "id"])
    return merged.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
