"""Token ids of whole texts, with the work for repeated words done once.

A text is cut where every tokenizer used here starts a new word anyway: before
white space that follows other characters, and between a Latin letter and ASCII
punctuation. The pieces are encoded by the ``tokenizers`` library and remembered,
so that joining the pieces' ids gives the same ids as encoding the text at once.
"""

from __future__ import annotations

import functools
import os
import re
import struct
from collections.abc import Iterator, Sequence
from pathlib import Path

#: Distinct pieces that one Python worker remembers (about 250 MB); the rest are encoded when met.
REMEMBERED = 1_000_000

#: Unicode white space.
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_LATIN = "A-Za-zÀ-ÖØ-öø-ÿ"
_PIECE = re.compile(rf"[{_SPACE}]*[{_LATIN}]+(?=[{_SPACE}!-&(-/:-@\[-`{{-~])|[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")


class TextEncoder:
    """Encodes texts with one tokenizer definition (the JSON of the ``tokenizers`` library).

    A control string inside a text, such as an end-of-text mark, is ordinary
    text, or becomes the control id itself with ``control_ids``.
    """

    def __init__(self, definition: str, control_ids: bool = False):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task a core already
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = not control_ids
        self._known: dict[str, bytes] = {}

    def _new_pieces(self, pieces: list[str]) -> dict[str, bytes]:
        made = self._tokenizer.encode_batch_fast(pieces, add_special_tokens=False)
        return {piece: struct.pack(f"<{len(ids)}I", *ids) for piece, ids in zip(pieces, (m.ids for m in made), strict=True)}

    def encode(self, texts: Sequence[str | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers; a null text has none."""
        out: list[bytes] = []
        waiting: list[tuple[int, list[str], list[bytes | None]]] = []
        new: dict[str, None] = {}
        for text in texts:
            pieces = _PIECE.findall(text) if text else []
            found = list(map(self._known.get, pieces))
            try:
                out.append(b"".join(found))
            except TypeError:  # some piece is not known yet
                new.update((piece, None) for piece, ids in zip(pieces, found, strict=True) if ids is None)
                waiting.append((len(out), pieces, found))
                out.append(b"")
        made = self._new_pieces(list(new)) if new else {}
        for at, pieces, found in waiting:
            out[at] = b"".join([made[piece] if ids is None else ids for piece, ids in zip(pieces, found, strict=True)])
        if len(self._known) + len(made) <= REMEMBERED:
            self._known.update(made)
        return out


@functools.lru_cache(maxsize=2)
def encoder(definition: str, control_ids: bool = False) -> TextEncoder:
    """The worker's encoder for a definition, kept from task to task."""
    return TextEncoder(definition, control_ids)


def read_definition(path: str | os.PathLike[str]) -> str:
    """Read a tokenizer file once, where the job is planned; tasks get its text."""
    return Path(path).read_text(encoding="utf-8")


def slices(texts, size: int = 1 << 20) -> Iterator[tuple[int, list[str | None]]]:
    """Cut an Arrow string column into lists of about ``size`` characters, each with its first row's number."""
    first, held, length = 0, [], 0
    for at, text in enumerate(texts):
        held.append(text.as_py())
        length += len(held[-1] or "")
        if length >= size:
            yield first, held
            first, held, length = at + 1, [], 0
    if held:
        yield first, held
