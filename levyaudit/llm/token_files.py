"""Token ids on disk, compressed by a range asymmetric numeral system (rANS).

Documents are written in ascending id order. A row of the files is a stripe of
about a million tokens with one frequency table, shared by all its blocks. Each
block of 32,768 tokens is coded on its own by 256 interleaved lanes, and carries
its lanes' final states (the checkpoint a reader starts from) and the CRC-32 of
its ids. A reader can therefore decode any stripe or block alone and in parallel,
and a damaged block is found, not returned.

The container is Parquet, so files are written and committed by Spark and can
lie in any store that Spark reaches.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from levyaudit.llm.tokens import encoder, slices

STRIPE_TOKENS = 1 << 20
LANES, STEPS = 256, 128
BLOCK_TOKENS = LANES * STEPS
#: Frequencies of a table sum to 2**BITS, so a stripe has fewer distinct ids than that.
BITS = 16
_LOW = np.uint64(1 << 16)


def frequency_table(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ids and their frequencies, at least 1 each, scaled to sum to ``2**BITS``."""
    counts = np.bincount(ids)
    symbols = np.flatnonzero(counts)
    counts = counts[symbols]
    total = 1 << BITS
    scaled = 1 + np.floor(counts * ((total - len(symbols)) / counts.sum())).astype(np.int64)
    scaled[np.argmax(scaled)] += total - scaled.sum()
    return symbols, scaled


def encode_blocks(ids: np.ndarray, symbols: np.ndarray, frequencies: np.ndarray) -> list[dict]:
    """Code ids in blocks; each has ``n_tokens``, ``states``, ``words`` and ``crc32``."""
    n_blocks = -(-len(ids) // BLOCK_TOKENS)
    coded = np.full(n_blocks * BLOCK_TOKENS, np.argmax(frequencies), dtype=np.int64)
    places = np.zeros(int(symbols[-1]) + 1, dtype=np.int64)
    places[symbols] = np.arange(len(symbols))
    coded[: len(ids)] = places[ids]
    steps = np.ascontiguousarray(coded.reshape(n_blocks, STEPS, LANES).transpose(1, 0, 2))
    own = frequencies.astype(np.uint64)
    below = np.concatenate([[0], np.cumsum(frequencies)[:-1]]).astype(np.uint64)
    state = np.full((n_blocks, LANES), _LOW, dtype=np.uint64)
    numbers = np.broadcast_to(np.arange(n_blocks, dtype=np.int32)[:, None], state.shape)
    words, blocks = [], []
    for step in steps[::-1]:
        f = own[step]
        full = state >= f << np.uint64(16)
        words.append((state[full] & np.uint64(0xFFFF)).astype("<u2"))
        blocks.append(numbers[full])
        state = np.where(full, state >> np.uint64(16), state)
        times = state // f
        state = (times << np.uint64(BITS)) + (state - times * f) + below[step]
    stream, block = np.concatenate(words[::-1]), np.concatenate(blocks[::-1])
    stream = stream[np.argsort(block, kind="stable")]
    ends = np.cumsum(np.bincount(block, minlength=n_blocks))
    return [
        {
            "n_tokens": min(BLOCK_TOKENS, len(ids) - k * BLOCK_TOKENS),
            "states": state[k].astype("<u4").tobytes(),
            "words": stream[ends[k - 1] if k else 0 : ends[k]].tobytes(),
            "crc32": zlib.crc32(ids[k * BLOCK_TOKENS : (k + 1) * BLOCK_TOKENS].astype("<u4")),
        }
        for k in range(n_blocks)
    ]


def decode_blocks(blocks: list[dict], symbols: np.ndarray, frequencies: np.ndarray) -> np.ndarray:
    """Ids of the given blocks of one stripe, in order; raises ``ValueError`` where a checksum differs."""
    own = frequencies.astype(np.uint64)
    below = np.concatenate([[0], np.cumsum(frequencies)[:-1]]).astype(np.uint64)
    at_slot = np.repeat(np.arange(len(symbols)), frequencies)
    state = np.stack([np.frombuffer(b["states"], dtype="<u4") for b in blocks]).astype(np.uint64)
    stream = np.frombuffer(b"".join(b["words"] for b in blocks), dtype="<u2").astype(np.uint64)
    lengths = np.array([len(b["words"]) // 2 for b in blocks])
    at = np.cumsum(lengths) - lengths
    found = np.empty((STEPS, len(blocks), LANES), dtype=np.int64)
    for step in found:
        slot = state & np.uint64((1 << BITS) - 1)
        step[:] = at_slot[slot.astype(np.int64)]
        state = own[step] * (state >> np.uint64(BITS)) + slot - below[step]
        low = state < _LOW
        place = at[:, None] + np.cumsum(low, axis=1) - 1
        state[low] = (state[low] << np.uint64(16)) | stream[np.minimum(place[low], len(stream) - 1)]
        at = at + low.sum(axis=1)
    ids = symbols[found.transpose(1, 0, 2).reshape(len(blocks), BLOCK_TOKENS)].astype("<u4")
    kept = [row[: b["n_tokens"]] for row, b in zip(ids, blocks, strict=True)]
    for row, block in zip(kept, blocks, strict=True):
        if zlib.crc32(row) != block["crc32"]:
            raise ValueError("a block of token ids does not match its checksum")
    return np.concatenate(kept)


_BLOCK = pa.struct([("n_tokens", pa.int32()), ("states", pa.binary()), ("words", pa.binary()), ("crc32", pa.int64())])
_STRIPE = (
    "part int, first_token bigint, doc_ids array<{id}>, doc_tokens array<bigint>, symbols binary, frequencies binary, "
    "blocks array<struct<n_tokens:int,states:binary,words:binary,crc32:bigint>>"
)


def _stripes(part: int, first: int, names: list, ids: list[np.ndarray], id_type: pa.DataType) -> Iterator[pa.RecordBatch]:
    joined = np.concatenate(ids)
    if np.count_nonzero(np.bincount(joined)) >= 1 << (BITS - 1) and len(ids) > 1:  # too many distinct ids for one table
        half = len(ids) // 2
        yield from _stripes(part, first, names[:half], ids[:half], id_type)
        yield from _stripes(part, first + sum(map(len, ids[:half])), names[half:], ids[half:], id_type)
        return
    symbols, frequencies = frequency_table(joined)
    yield pa.record_batch(
        [
            pa.array([part], pa.int32()), pa.array([first], pa.int64()), pa.array([names], pa.list_(id_type)),
            pa.array([[len(x) for x in ids]], pa.list_(pa.int64())), pa.array([symbols.astype("<u4").tobytes()], pa.binary()),
            pa.array([frequencies.astype("<u4").tobytes()], pa.binary()),
            pa.array([encode_blocks(joined, symbols, frequencies)], pa.list_(_BLOCK)),
        ],
        ["part", "first_token", "doc_ids", "doc_tokens", "symbols", "frequencies", "blocks"],
    )


def write_token_files(
    docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text", control_ids: bool = False,
) -> None:
    """Tokenize every text, append ``end_id`` and write the ids to a new folder in ascending id order.

    ``tokenizer`` is a definition from :func:`levyaudit.llm.tokens.read_definition`.
    Control strings inside a text are ordinary text, or control ids with ``control_ids``.
    Null and empty texts have the end id alone; a null id comes first; rows that
    repeat an id stay and are ordered by their text. Other columns are ignored.
    Fails if ``path`` exists.
    """
    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = encoder(tokenizer, control_ids).encode, TaskContext.get().partitionId()
        first, names, ids, size, kind = 0, [], [], 0, None
        for batch in batches:
            kind = batch.schema.field("doc_id").type
            for at, texts in slices(batch.column("text")):
                for name, text in zip(batch.column("doc_id").slice(at, len(texts)).to_pylist(), encode(texts), strict=True):
                    names.append(name)
                    ids.append(np.frombuffer(text + end, dtype="<u4"))
                    size += len(ids[-1])
                    if size >= STRIPE_TOKENS:
                        yield from _stripes(part, first, names, ids, kind)
                        first, names, ids, size = first + size, [], [], 0
        if ids:
            yield from _stripes(part, first, names, ids, kind)

    id_type = source.schema["doc_id"].dataType.simpleString()
    source.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text").mapInArrow(run, _STRIPE.format(id=id_type)).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` of every document: ``start`` counts the ids of all documents before it.

    ``ids`` are little-endian unsigned 32-bit integers. Raises if a block does not match its checksum.
    """
    stripes = spark.read.parquet(path)
    sizes = stripes.select("part", F.explode("doc_tokens").alias("n")).groupBy("part").agg(F.sum("n").alias("n"))
    # one row for each task that wrote
    before = sizes.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("_before"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = {name: batch.column(name)[k] for name in batch.schema.names}
                symbols, frequencies = (np.frombuffer(row[n].as_py(), dtype="<u4") for n in ("symbols", "frequencies"))
                ids = decode_blocks(row["blocks"].as_py(), symbols, frequencies)
                lengths = row["doc_tokens"].values.to_numpy()
                bounds = np.concatenate([[0], np.cumsum(lengths)])
                yield pa.record_batch(
                    [
                        pa.array(np.full(len(lengths), row["part"].as_py()), pa.int32()), row["doc_ids"].values,
                        pa.array(row["first_token"].as_py() + bounds[:-1], pa.int64()), pa.array(lengths, pa.int64()),
                        pa.array([ids[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.binary()),
                    ],
                    ["part", "doc_id", "_within", "n_tokens", "ids"],
                )

    id_type = stripes.schema["doc_ids"].dataType.elementType.simpleString()
    decoded = stripes.mapInArrow(run, f"part int, doc_id {id_type}, _within bigint, n_tokens bigint, ids binary")
    return decoded.join(F.broadcast(before), "part").select("doc_id", (F.col("_before") + F.col("_within")).alias("start"), "n_tokens", "ids")
