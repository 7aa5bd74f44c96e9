"""Near-duplicate documents by b-bit MinHash, confirmed on full shingle sets.

1. One pass over the texts gives each document the size and a 128-bit key of
   its set of word shingles, the keys of its MinHash bands, and a packed
   signature that keeps only the low two bits of every minimum.
2. Documents with equal sets are one class from here on, so groups of exact
   copies of any size cost one row per copy and no comparison.
3. Classes that share a band are joined to one representative per band value
   (never to each other), and the connected groups of that graph hold every
   pair of classes that share a band.
4. Each group is searched for links in blocks of bounded size: a search from
   document to document compares only with those not reached yet, first by the
   bit counts of packed signatures, corrected for chance agreement, then by the
   exact Jaccard similarity of the full sets.
5. Connected components of the confirmed links give the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levyaudit.llm.words import chunks, mix, shingle_sets
from levyaudit.operators.components import connected_components

#: 40 bands of 6 minima: two sets with Jaccard similarity 0.8 share a band with probability 0.999995.
BANDS, ROWS = 40, 6
#: Shingles in one block of a group; two blocks are in memory at once, 8 bytes a shingle.
BLOCK_SHINGLES = 1_000_000
#: A pair is confirmed on its full sets unless its estimate is lower than the threshold by this
#: much, five standard errors of the estimate.
MARGIN = 0.16

_MULTIPLIERS = (mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def minima(shingles: np.ndarray) -> np.ndarray:
    """Minimum of every hash function over one set, as 32-bit integers."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    best = np.full(len(_MULTIPLIERS), 0xFFFFFFFF, dtype=np.uint32)
    for at in range(0, len(low), 2048):
        np.minimum(best, (_MULTIPLIERS[:, None] * low[None, at : at + 2048]).min(axis=1), out=best)
    return best


def pack_low_bits(best: np.ndarray) -> np.ndarray:
    """Two bits of each minimum, four to a byte.

    The minima of large sets are all small numbers, so the bits are taken after scrambling.
    """
    bits = (mix(best.astype(np.uint64)) & np.uint64(3)).astype(np.uint8).reshape(-1, 4)
    return bits[:, 0] | bits[:, 1] << 2 | bits[:, 2] << 4 | bits[:, 3] << 6


def estimated_similarity(one: np.ndarray, many: np.ndarray) -> np.ndarray:
    """Jaccard estimates of one packed signature with each row of ``many``.

    Two unequal minima agree in two bits by chance a quarter of the time, which the estimate takes off.
    """
    differ = one[None, :] ^ many
    differ = (differ | differ >> 1) & 0x55
    unequal = np.bitwise_count(differ).sum(axis=1, dtype=np.int64)
    return 1 - unequal / (4 * many.shape[1]) / 0.75


def _set_key(shingles: np.ndarray) -> bytes:
    other = mix(shingles ^ np.uint64(0xA5A5A5A5A5A5A5A5))
    return np.array([shingles.sum(dtype=np.uint64), other.sum(dtype=np.uint64)], dtype=np.uint64).tobytes()


def _sketches(size: int):
    numbers = np.arange(BANDS, dtype=np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column(1), lower=True):
                counts, keys, bands = [], [], []
                for shingles in shingle_sets(chunk, size):
                    counts.append(len(shingles))
                    keys.append(_set_key(shingles) if len(shingles) else None)
                    if len(shingles):
                        parts = minima(shingles).astype(np.uint64).reshape(BANDS, ROWS)
                        made = numbers
                        for k in range(ROWS):
                            made = mix(made * np.uint64(0x9E3779B97F4A7C15) + parts[:, k])
                        bands.append(made.view(np.int64))
                    else:
                        bands.append(None)
                yield pa.record_batch(
                    [batch.column(0).slice(chunk.first, chunk.n), pa.array(counts, pa.int64()), pa.array(keys, pa.binary()),
                     pa.array(bands, pa.list_(pa.int64()))],
                    ["doc_id", "n_shingles", "set_key", "bands"],
                )

    return run


def _with_sets(size: int):
    """Add each text's shingle set and packed signature, and send it to the block pairs of its group."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column("text"), lower=True):
                rest = batch.select(["grp", "n_blocks", "set_key"]).slice(chunk.first, chunk.n).to_pylist()
                rows: dict[str, list] = {"grp": [], "lo": [], "hi": [], "set_key": [], "packed": [], "shingles": []}
                for row, shingles in zip(rest, shingle_sets(chunk, size), strict=True):
                    if not len(shingles) or _set_key(shingles) != row["set_key"]:
                        continue  # another row with the same id and another text
                    n, packed = row["n_blocks"], pack_low_bits(minima(shingles)).tobytes()
                    own = int(shingles.sum(dtype=np.uint64) >> np.uint64(16)) % n
                    for other in range(n) if n > 1 else [own]:
                        if other == own and n > 1:
                            continue
                        values = (row["grp"], min(own, other), max(own, other), row["set_key"], packed, shingles.tobytes())
                        for column, value in zip(rows.values(), values, strict=True):
                            column.append(value)
                        if sum(map(len, rows["shingles"][-1:])) * len(rows["shingles"]) > 1 << 23:
                            yield _block_rows(rows)
                            rows = {k: [] for k in rows}
                yield _block_rows(rows)

    return run


def _block_rows(rows: dict[str, list]) -> pa.RecordBatch:
    kinds = {"lo": pa.int32(), "hi": pa.int32()}
    return pa.record_batch([pa.array(v, kinds.get(k, pa.binary())) for k, v in rows.items()], list(rows))


def links_within(sets: list[np.ndarray], packed: np.ndarray, threshold: float) -> list[tuple[int, int]]:
    """Links that connect what is connected at ``threshold``: one per document reached, not one per pair."""
    percent = round(100 * threshold)
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    joined = np.concatenate(sets)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    left = np.arange(len(sets))
    links: list[tuple[int, int]] = []
    while len(left):
        queue, left = [int(left[0])], left[1:]
        while queue and len(left):
            at = queue.pop()
            small, large = np.minimum(sizes[at], sizes[left]), np.maximum(sizes[at], sizes[left])
            likely = left[100 * small >= percent * large]
            likely = likely[estimated_similarity(packed[at], packed[likely]) >= threshold - MARGIN]
            found = []
            for some in np.array_split(likely, max(1, len(likely) // 64)):
                if not len(some):
                    continue
                theirs = np.concatenate([joined[starts[i] : starts[i + 1]] for i in some])
                spots = np.searchsorted(sets[at], theirs)
                spots[spots == len(sets[at])] = 0
                common = np.add.reduceat((sets[at][spots] == theirs).astype(np.int64), np.cumsum(sizes[some]) - sizes[some])
                found.append(some[100 * common >= percent * (sizes[at] + sizes[some] - common)])
            reached = np.concatenate(found) if found else likely[:0]
            links += [(at, int(i)) for i in reached]
            queue += reached.tolist()
            left = np.setdiff1d(left, reached, assume_unique=True)
    return links


def _confirm(threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, held = None, {}

        def links() -> pa.RecordBatch:
            keys = list(held)
            packed = np.stack([np.frombuffer(held[k][0], dtype=np.uint8) for k in keys])
            found = links_within([np.frombuffer(held[k][1], dtype=np.uint64) for k in keys], packed, threshold)
            return pa.record_batch(
                [pa.array([keys[a] for a, _ in found], pa.binary()), pa.array([keys[b] for _, b in found], pa.binary())], ["src", "dst"]
            )

        for batch in batches:
            columns = [batch.column(n).to_pylist() for n in ("grp", "lo", "hi", "set_key", "packed", "shingles")]
            for grp, lo, hi, key, packed, shingles in zip(*columns, strict=True):
                if (grp, lo, hi) != at:
                    if len(held) > 1:
                        yield links()
                    at, held = (grp, lo, hi), {}
                held[key] = (packed, shingles)
        if len(held) > 1:
            yield links()

    return run


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every row of ``docs``.

    Texts are compared in lower case (A-Z only) by their distinct shingles of
    ``shingle_words`` words; a shorter text has its whole word sequence as one
    shingle. Two documents are linked if the Jaccard similarity of their sets
    is at least ``threshold`` (in whole percent); ``component_id`` is the least
    id reachable over links and ``kept`` marks the document with that id. A
    null, empty or blank text has no shingle and is linked with nothing. Rows
    that repeat an id and text fall into one group; a null id is never the id
    of a group that has another. Other columns of ``docs`` are ignored.

    Intermediate tables are checkpointed in the session's checkpoint folder.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    sketches = texts.mapInArrow(
        _sketches(shingle_words), f"doc_id {id_type}, n_shingles bigint, set_key binary, bands array<bigint>"
    ).checkpoint()
    classes = sketches.where("n_shingles > 0").groupBy("set_key").agg(
        F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands")
    )
    members = classes.select("set_key", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.min("set_key").alias("src"), F.max("set_key").alias("_other")).where("src != _other")
    candidates = members.join(shared, "band").where("set_key != src").select("src", F.col("set_key").alias("dst")).distinct().checkpoint()
    nodes = candidates.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    groups = connected_components(nodes, candidates).withColumnsRenamed({"node": "set_key", "component": "grp"})
    ids = classes.select("set_key", "first_id", "n_shingles").join(groups, "set_key")
    blocks = ids.groupBy("grp").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("n_blocks"))
    wanted = ids.join(blocks, "grp").select("grp", "n_blocks", "set_key", "first_id")
    compared = texts.join(wanted, texts.doc_id.eqNullSafe(wanted.first_id)).select("grp", "n_blocks", "set_key", "text").mapInArrow(
        _with_sets(shingle_words), "grp binary, lo int, hi int, set_key binary, packed binary, shingles binary"
    )
    links = compared.repartition("grp", "lo", "hi").sortWithinPartitions("grp", "lo", "hi").mapInArrow(
        _confirm(threshold), "src binary, dst binary"
    ).checkpoint()
    linked = connected_components(links.select(F.explode(F.array("src", "dst")).alias("node")).distinct(), links)
    linked = linked.withColumnRenamed("node", "set_key").join(classes.select("set_key", "first_id"), "set_key")
    least = linked.groupBy("component").agg(F.min("first_id").alias("least_id"))
    component = linked.join(least, "component").select("set_key", "least_id")
    alone = classes.select("set_key", "first_id").join(component, "set_key", "left").select(
        "set_key", F.coalesce("least_id", "first_id").alias("component_id")
    )
    return sketches.select("doc_id", "n_shingles", "set_key").join(alone, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
