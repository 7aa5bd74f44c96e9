"""Rule-based quality filter that asks the most useful rule first.

The counts that a report needs are taken from every text. The rules that decide
whether a document stays run as a cascade: each looks only at documents that
earlier ones let through. Their cost and how much they reject are measured on a
sample, and the rules run in order of rejection per cost. The order changes how
long the filter takes, never what it keeps.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levyaudit.llm.words import SPACES, Chunk, chunks, mix

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOL, _SPACE, _STARTS, _UPPER, _LOWER = (np.zeros(256, dtype=bool) for _ in range(5))
_SYMBOL[list(b"#*$%&|<>")] = True
_SPACE[list(SPACES)] = True
_STARTS[:0x80] = _STARTS[0xC0:] = True  # first bytes of UTF-8 characters
_UPPER[ord("A") : ord("Z") + 1] = True
_LOWER[ord("a") : ord("z") + 1] = True


def _per_text(chunk: Chunk, flags: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return np.diff(sums[chunk.bounds])


def _again(texts: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order that brings equal entries of one text together, and where an entry equals the one before it."""
    keys = mix(hashes + texts.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys, kind="stable")
    return order, np.concatenate([[False], keys[order][1:] == keys[order][:-1]])


def text_counts(chunk: Chunk) -> dict[str, np.ndarray]:
    """The five counts of every text of a chunk."""
    starts, ends, texts = chunk.words()
    hashes = chunk.hashes(starts, ends)
    out = {
        "n_words": np.bincount(texts, minlength=chunk.n),
        "word_chars": _per_text(chunk, _STARTS[chunk.data] & ~_SPACE[chunk.data]),
        "n_symbols": _per_text(chunk, _SYMBOL[chunk.data]),
    }
    filled = np.concatenate([[0], np.cumsum(~_SPACE[chunk.data], dtype=np.int64)])
    breaks = np.flatnonzero(chunk.data == ord("\n"))
    line_starts = np.unique(np.concatenate([chunk.bounds[:-1], breaks + 1]))
    line_starts = line_starts[line_starts < len(chunk.data)]
    line_ends = np.minimum(np.append(line_starts[1:], len(chunk.data)), len(chunk.data))
    line_ends = line_ends - ((line_ends > line_starts) & (chunk.data[line_ends - 1] == ord("\n"))) if len(line_starts) else line_ends
    used = filled[line_ends] > filled[line_starts]
    line_starts, line_ends = line_starts[used], line_ends[used]
    line_texts = chunk.text_of(line_starts)
    order, same = _again(line_texts, chunk.hashes(line_starts, line_ends))
    out["n_dup_lines"] = np.bincount(line_texts[order][same], minlength=chunk.n)
    covered = np.zeros(len(starts), dtype=bool)
    if len(starts) > 2:
        windows = np.flatnonzero(texts[2:] == texts[:-2])
        made = mix(mix(hashes[windows]) + hashes[windows + 1]) + hashes[windows + 2]
        order, same = _again(texts[windows], made)
        twice = windows[order][same | np.append(same[1:], False)]
        for k in range(3):
            covered[twice + k] = True
    out["n_repeat_words"] = np.bincount(texts[covered], minlength=chunk.n)
    return out


@dataclass(frozen=True)
class Rule:
    """``passes(chunk, counts, rows)`` tells which of the given rows of a chunk may stay."""

    name: str
    passes: Callable[[Chunk, dict[str, np.ndarray], np.ndarray], np.ndarray]


def _word_length(chunk: Chunk, counts: dict[str, np.ndarray], rows: np.ndarray) -> np.ndarray:
    mean = counts["word_chars"][rows] / np.maximum(1, counts["n_words"][rows])
    return (mean >= 2) & (mean <= 15)


def _symbols(chunk: Chunk, counts: dict[str, np.ndarray], rows: np.ndarray) -> np.ndarray:
    return counts["n_symbols"][rows] <= 0.1 * counts["n_words"][rows]


def _repeated_lines(chunk: Chunk, counts: dict[str, np.ndarray], rows: np.ndarray) -> np.ndarray:
    lines = [1 + np.count_nonzero(chunk.data[chunk.bounds[i] : chunk.bounds[i + 1]] == ord("\n")) for i in rows]
    return counts["n_dup_lines"][rows] <= 0.3 * np.array(lines, dtype=np.int64)


def _capitals(chunk: Chunk, counts: dict[str, np.ndarray], rows: np.ndarray) -> np.ndarray:
    texts = [chunk.data[chunk.bounds[i] : chunk.bounds[i + 1]] for i in rows]
    upper = np.array([np.count_nonzero(_UPPER[t]) for t in texts], dtype=np.int64)
    return upper <= np.array([np.count_nonzero(_LOWER[t]) for t in texts], dtype=np.int64)


RULES = (Rule("word length", _word_length), Rule("symbols", _symbols), Rule("repeated lines", _repeated_lines), Rule("capitals", _capitals))


def rule_order(docs: DataFrame, rules: Sequence[Rule] = RULES, sample: int = 2000, id_col: str = "doc_id", text_col: str = "text") -> list[int]:
    """Numbers of the rules in order of rejection per second on about ``sample`` documents, ties as given.

    The documents are those with the least hashes, measured where they are read.
    """
    part = sample / max(sample, docs.count())
    chosen = docs.where(F.pmod(F.xxhash64(F.lit(3), F.col(id_col), F.col(text_col)), F.lit(1 << 32)) < int(part * (1 << 32)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spent, gone = np.zeros(len(rules)), np.zeros(len(rules))
        for batch in batches:
            for chunk in chunks(batch.column(0)):
                counts, rows = text_counts(chunk), np.arange(chunk.n)
                for k, rule in enumerate(rules):
                    began = time.perf_counter()
                    gone[k] += np.count_nonzero(~rule.passes(chunk, counts, rows))
                    spent[k] += time.perf_counter() - began
        yield pa.record_batch([pa.array(range(len(rules)), pa.int32()), pa.array(gone), pa.array(spent)], ["rule", "gone", "spent"])

    measured = chosen.select(text_col).mapInArrow(run, "rule int, gone double, spent double")
    totals = {r["rule"]: r["gone"] / max(r["spent"], 1e-9) for r in measured.groupBy("rule").agg(F.sum("gone").alias("gone"), F.sum("spent").alias("spent")).collect()}
    return sorted(range(len(rules)), key=lambda k: -totals.get(k, 0))


def apply_quality_rules(docs: DataFrame, rules: Sequence[Rule] = RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept)`` for every row.

    Words are runs of anything but ASCII white space; ``word_chars`` counts
    their code points; ``n_symbols`` counts ``# * $ % & | < >``;
    ``n_dup_lines`` counts lines with a word that equal an earlier line of the
    text; ``n_repeat_words`` counts words in three-word windows found at least
    twice in it. ``base_failed`` marks texts of fewer than 50 words or with more
    than half their words repeated; they never stay. The rest stay if every
    rule lets them through. Null and empty texts have no words. Repeated rows
    are judged each; other columns are ignored.
    """
    order = rule_order(docs, rules, id_col=id_col, text_col=text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column(1)):
                counts = text_counts(chunk)
                failed = (counts["n_words"] < 50) | (100 * counts["n_repeat_words"] > 50 * counts["n_words"])
                rows = np.flatnonzero(~failed)
                for k in order:
                    if len(rows):
                        rows = rows[rules[k].passes(chunk, counts, rows)]
                kept = np.zeros(chunk.n, dtype=bool)
                kept[rows] = True
                yield pa.record_batch(
                    [batch.column(0).slice(chunk.first, chunk.n), *(pa.array(counts[c], pa.int64()) for c in COUNTS), pa.array(failed), pa.array(kept)],
                    ["doc_id", *COUNTS, "base_failed", "kept"],
                )

    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(run, f"doc_id {id_type}, " + ", ".join(f"{c} bigint" for c in COUNTS) + ", base_failed boolean, kept boolean")
