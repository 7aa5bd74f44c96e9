"""Pack tokenized examples into training sequences of a fixed length.

Each sequence has three limits at once: tokens, segments (examples or parts of
them) and tokens that bear loss. An open sequence takes the waiting example
whose demand has the largest dot product with the room left, both as shares of
the limits, until nothing fits whole; the last gap is then filled by the start
of one more example, whose rest waits for another sequence.

Every task packs what it reads, so the job needs no shuffle; only the last
sequence of a task is padded for want of examples.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levyaudit.llm.tokens import encoder, slices

#: Examples among which the next one is chosen; more where these can't fill a sequence.
WAITING = 256


@dataclass(frozen=True)
class Limits:
    """What one sequence holds at most."""

    tokens: int = 4096
    segments: int = 4096
    loss_tokens: int = 4096


@dataclass
class Example:
    """The part of an example not placed yet: ``ids[start:]``, of which ``prompt`` ids at the front bear no loss."""

    doc_id: object
    ids: np.ndarray
    prompt: int
    start: int = 0

    @property
    def length(self) -> int:
        return len(self.ids) - self.start

    def loss(self, length: int) -> int:
        return length - min(length, max(0, self.prompt - self.start))


Segment = tuple[Example, int, int]  # example, start, length


def pack(examples: Iterator[Example], limits: Limits = Limits(), waiting: int = WAITING) -> Iterator[list[Segment]]:
    """Yield sequences as lists of segments; every id of every example is in exactly one."""
    most = np.array([limits.tokens, limits.segments, limits.loss_tokens], dtype=np.float64)
    held: list[Example] = []
    needs = np.zeros((0, 3))
    more = True
    while more or held:
        fresh, length = [], int(needs[:, 0].sum())
        while more and (len(held) + len(fresh) < waiting or length < limits.tokens):
            example = next(examples, None)
            if example is None:
                more = False
            elif example.length:
                fresh.append(example)
                length += example.length
        if fresh:
            held += fresh
            needs = np.concatenate([needs, [(e.length, 1, e.loss(e.length)) for e in fresh]])
        if not held:
            return
        room, sequence, taken = most.copy(), [], np.zeros(len(held), dtype=bool)
        while room[0] and room[1]:
            fits = ~taken & (needs <= room).all(axis=1)
            if fits.any():
                at = int(np.argmax(np.where(fits, (needs / most) @ (room / most), -1)))
                length = held[at].length
            else:
                rest = np.flatnonzero(~taken)
                if not len(rest):
                    break
                at = int(rest[np.argmax((needs[rest] / most) @ (room / most))])
                length = int(min(room[0], max(0, held[at].prompt - held[at].start) + room[2]))
                if not length:
                    break
            example = held[at]
            sequence.append((example, example.start, length))
            room -= (length, 1, example.loss(length))
            if length == example.length:
                taken[at] = True
            else:
                example.start += length
                needs[at] = example.length, 1, example.loss(example.length)
        yield sequence
        held = [e for e, gone in zip(held, taken, strict=True) if not gone]
        needs = needs[~taken]


_SEGMENT = [("start", pa.int64()), ("length", pa.int64()), ("offset", pa.int64()), ("doc_tokens", pa.int64()), ("loss_tokens", pa.int64())]


def _rows(first: int, sequences: list[list[Segment]], id_type: pa.DataType) -> pa.RecordBatch:
    ids, counts, flat = [], [], []
    for sequence in sequences:
        ids.append(np.concatenate([e.ids[s : s + n] for e, s, n in sequence]).astype("<u4").tobytes())
        counts.append(len(sequence))
        offset = 0
        for example, start, length in sequence:
            bare = min(length, max(0, example.prompt - start))
            flat.append((example.doc_id, start, length, offset, len(example.ids), length - bare))
            offset += length
    columns = list(zip(*flat, strict=True))
    segments = pa.StructArray.from_arrays(
        [pa.array(columns[0], id_type), *(pa.array(c, t) for c, (_, t) in zip(columns[1:], _SEGMENT, strict=True))],
        ["doc_id", *(n for n, _ in _SEGMENT)],
    )
    return pa.record_batch(
        [
            pa.array(range(first, first + len(sequences)), pa.int64()),
            pa.array(ids, pa.binary()),
            pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), segments),
        ],
        ["sequence_id", "ids", "segments"],
    )


def pack_examples(
    examples: DataFrame,
    tokenizer: str,
    end_id: int,
    limits: Limits = Limits(),
    id_col: str = "doc_id",
    text_col: str = "text",
    prompt_col: str | None = None,
    control_ids: bool = False,
) -> DataFrame:
    """Tokenize every example and pack all of them: ``(sequence_id, ids, segments)``.

    ``tokenizer`` is a definition from :func:`levyaudit.llm.tokens.read_definition`.
    An example's ids are those of its prompt, if any, then of its text, then
    ``end_id``; prompt ids bear no loss. Control strings inside a text are
    ordinary text, or control ids with ``control_ids``. ``ids`` holds a sequence's ids as
    little-endian unsigned 32-bit integers. Each segment names its example,
    where it starts in the example (``start``) and in the sequence
    (``offset``), its ``length``, its ``loss_tokens`` and the example's
    ``doc_tokens``.

    Null and empty texts are examples of one id, the end id. Examples longer
    than a sequence continue in others. Repeated rows are examples of their
    own. Sequence ids are unique and follow from the partitioning of the
    input; an empty input gives no sequence. Other columns are ignored.
    """
    columns = [F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")]
    if prompt_col:
        columns.append(F.col(prompt_col).alias("prompt"))
    source = examples.select(*columns)
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer, control_ids).encode
        kinds: list[pa.DataType] = []

        def tokenized() -> Iterator[Example]:
            for batch in batches:
                kinds[:] = [batch.schema.field("doc_id").type]
                for first, texts in slices(batch.column("text")):
                    names = batch.column("doc_id").slice(first, len(texts)).to_pylist()
                    prompts = encode(batch.column("prompt").slice(first, len(texts)).to_pylist()) if prompt_col else [b""] * len(texts)
                    for name, prompt, text in zip(names, prompts, encode(texts), strict=True):
                        yield Example(name, np.frombuffer(prompt + text + end, dtype="<u4"), len(prompt) // 4)

        first, full = TaskContext.get().partitionId() << 33, []
        for sequence in pack(tokenized(), limits):
            full.append(sequence)
            if len(full) == 128:
                yield _rows(first, full, kinds[0])
                first, full = first + len(full), []
        if full:
            yield _rows(first, full, kinds[0])

    id_type = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(
        run,
        f"sequence_id bigint, ids binary, segments array<struct<doc_id:{id_type},start:bigint,length:bigint,offset:bigint,"
        "doc_tokens:bigint,loss_tokens:bigint>>",
    )


def packed_pieces(sequences: DataFrame) -> DataFrame:
    """One row per segment of packed sequences, with the checksum of its ids as read from the sequence."""
    pieces = sequences.select("sequence_id", "ids", F.explode("segments").alias("s"))
    return pieces.select(
        "s.doc_id", "s.start", "s.length",
        F.crc32(F.expr("substring(ids, cast(s.offset * 4 + 1 as int), cast(s.length * 4 as int))")).alias("ids_crc32"),
        "s.doc_tokens", "sequence_id", "s.offset", "s.loss_tokens",
    )
