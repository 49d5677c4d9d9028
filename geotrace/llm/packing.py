"""Packs tokenised documents into training sequences of a fixed width."""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotrace.llm.text import byte_bpe, frugal, slices, vocabulary

PIECES = "doc_id long, start long, length long, tokens binary, doc_tokens long, sequence_id long, offset long"
ARROW_PIECES = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("tokens", pa.binary()),
    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
])


class SequencePacker:
    """Online packing by the sum-of-squares rule.

    ``levels[h]`` counts the partly filled windows that hold ``h`` tokens.  A
    piece goes where the sum of the squared counts grows least, which keeps
    windows of every level at hand and so makes exact fits likely.  Ties go to
    the fullest window.  Pieces of open windows are held back; at most
    ``max_open`` windows are open, so memory is bounded by their tokens.
    """

    def __init__(self, width: int, first_id: int, max_open: int = 1024):
        self.width, self.next_id, self.max_open = width, first_id, max_open
        self.levels = np.zeros(width + 1, dtype=np.int64)
        self.open: dict[int, list[list[tuple]]] = {}
        self.n_open = 0

    def add(self, doc_id: int | None, tokens: bytes) -> Iterator[tuple]:
        """Takes a document (little-endian 32-bit ids) and yields finished pieces.
        Full windows are cut from its front; the rest is placed whole."""
        total, width = len(tokens) // 4, self.width
        full = total - total % width
        for start in range(0, full, width):
            yield from self._sequence([(doc_id, start, tokens[4 * start : 4 * (start + width)], total)])
        if full < total:
            yield from self._place((doc_id, full, tokens[4 * full :], total), total - full)
        if self.n_open > self.max_open:
            yield from self._settle(last=False)

    def _place(self, piece: tuple, size: int) -> Iterator[tuple]:
        levels, room = self.levels, self.width - size
        used = np.flatnonzero(levels[1 : room + 1]) + 1
        best, cost = 0, 2 * int(levels[size]) + 1
        if used.size:
            after = np.where(used + size < self.width, 2 * levels[used + size] + 1, 0)
            change = after - 2 * levels[used] + 1
            at = used.size - 1 - int(np.argmin(change[::-1]))
            if change[at] <= cost:
                best = int(used[at])
        window = []
        if best:
            window = self.open[best].pop()
            levels[best] -= 1
            self.n_open -= 1
        window.append(piece)
        if best + size == self.width:
            yield from self._sequence(window)
        else:
            self.open.setdefault(best + size, []).append(window)
            levels[best + size] += 1
            self.n_open += 1

    def _sequence(self, window: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for doc_id, start, tokens, total in window:
            yield doc_id, start, len(tokens) // 4, tokens, total, self.next_id, offset
            offset += len(tokens) // 4
        self.next_id += 1

    def _settle(self, last: bool) -> Iterator[tuple]:
        """Closes the open windows by cutting their pieces to fill whole windows.
        At the end, what remains is cut into powers of two, which need no padding."""
        pieces = [p for level in sorted(self.open, reverse=True) for window in self.open[level] for p in window]
        self.open, self.n_open = {}, 0
        self.levels[:] = 0
        left = sum(len(p[2]) for p in pieces) // 4
        pieces.reverse()
        while left >= self.width or last and left:
            size = self.width if left >= self.width else 1 << (left.bit_length() - 1)
            window, need = [], size
            while need:
                doc_id, start, tokens, total = pieces.pop()
                window.append((doc_id, start, tokens[: 4 * need], total))
                if len(tokens) > 4 * need:
                    pieces.append((doc_id, start + need, tokens[4 * need :], total))
                need -= len(window[-1][2]) // 4
            left -= size
            yield from self._sequence(window)
        if left:
            self.open[left] = [pieces[::-1]]
            self.levels[left] = self.n_open = 1

    def finish(self) -> Iterator[tuple]:
        yield from self._settle(last=True)


def _batches(pieces: Iterator[tuple], rows: int = 1024) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for piece in pieces:
        held.append(piece)
        if len(held) == rows:
            yield _batch(held)
            held = []
    if held:
        yield _batch(held)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(column, field.type) for column, field in zip(zip(*rows), ARROW_PIECES)], schema=ARROW_PIECES
    )


# White space this long overflows the stack of the fast encoder.
LONG_SPACE = re.compile(r"\s{50000}")


def _encoder(ranks: bytes, tokenizer: bytes) -> Callable[[str], list[int]]:
    """Token ids of a text as the tokenizer file defines them.

    The fast encoder of the rank file gives the same ids, but doesn't know the special
    tokens and can't read very long white space; texts with either take the slower way."""
    fast, special = byte_bpe(ranks).encode_ordinary, [t["content"] for t in json.loads(tokenizer)["added_tokens"]]
    slow = None

    def encode(text: str) -> list[int]:
        nonlocal slow
        if not any(t in text for t in special) and (len(text) < 50_000 or not LONG_SPACE.search(text)):
            return fast(text)
        if slow is None:
            from tokenizers import Tokenizer

            slow = Tokenizer.from_buffer(tokenizer)
        return slow.encode(text, add_special_tokens=False).ids

    return encode


def pack(docs: DataFrame, width: int = 2048, end_id: int = 1, folder: str | None = None) -> DataFrame:
    """Every document's tokens, then ``end_id``, as pieces of training sequences.

    Returns one row per piece: ``doc_id``, ``start`` (tokens of the document
    before it), ``length``, ``tokens`` (little-endian unsigned 32-bit ids),
    ``doc_tokens``, ``sequence_id`` and ``offset`` (position in the sequence).
    Each token of the input lies in exactly one piece.  Sequences hold ``width``
    tokens except for a few per task, whose lengths are powers of two.

    Each task packs its own rows in their order, without a shuffle, so the same
    files give the same sequences.  Only ``doc_id`` and ``text`` are read.  A
    null or empty text is the single token ``end_id``; repeated rows are packed
    each; an empty table gives no rows.  ``folder`` holds the tokenizer files
    (``TOKENIZER_DIR`` if not given).
    """
    ranks, tokenizer = vocabulary("byte_bpe_50k.tiktoken", folder), vocabulary("byte_bpe_50k.json", folder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(ranks, tokenizer)
        packer = SequencePacker(width, TaskContext.get().partitionId() << 33)

        def pieces() -> Iterator[tuple]:
            for batch in slices(batches, "text"):
                for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                    ids = array("I", encode(text.as_py() or ""))
                    ids.append(end_id)
                    yield from packer.add(doc_id, ids.tobytes())
            yield from packer.finish()

        yield from _batches(pieces())

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(lambda batches: frugal(run(batches)), PIECES)
