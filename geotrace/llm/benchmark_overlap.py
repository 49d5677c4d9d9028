"""Finds and removes passages of test items in training documents.

The words of all items form one suffix automaton.  A document's words run through it,
and after each word the automaton knows the longest stretch ending there that some item
contains.  Stretches of ``window`` words count as contamination, and so do whole items
that are shorter than that.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geotrace.llm.tables import materialize
from geotrace.llm.text import frugal, slices
from geotrace.session import tidy

WINDOW = 10
# Item text in one automaton.  More items than that are matched in several passes.
BLOCK_BYTES = 2 << 20
PIECE_WORDS = 10_000

# A-Z become a-z; every other byte outside 0-9, a-z and multi-byte characters ends a word.
_NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
_WORD = re.compile(rb"[^ ]+")

_FOUND = "n_words long, spans array<struct<first:long,last:long>>, items array<string>"


def words(text: str | None) -> list[bytes]:
    """Lower-cased words: runs of letters, digits and non-ASCII characters."""
    return (text or "").encode().translate(_NORMAL).split()


class _Hits(NamedTuple):
    spans: list[tuple[int, int]]
    items: set[str]


class ItemAutomaton:
    """Suffix automaton of the words of many items.

    Items are read one after another with a mark between them that no document has, so
    no stretch runs from one item into the next.
    """

    def __init__(self, items: list[tuple[str | None, list[bytes]]], window: int = WINDOW):
        self.ids: dict[bytes, int] = {}
        self._next: list[dict[int, int]] = [{}]
        self._link, self._length = [-1], [0]
        pairs: set[int] = set()
        read = []
        for item, item_words in items:
            numbers = [self.ids.setdefault(w, len(self.ids)) for w in item_words]
            read.append((item, numbers))
        self._size = len(self.ids) + 1
        last = 0
        for k, (_, numbers) in enumerate(read):
            pairs.update(a * self._size + b for a, b in zip(numbers, numbers[1:]))
            for word in [*numbers, -1 - k]:
                last = self._extend(last, word)
        self._pairs = np.array(sorted(pairs), np.int64)
        self._add_windows(read, window)

    def _extend(self, last: int, word: int) -> int:
        follow, link, length = self._next, self._link, self._length
        new = len(follow)
        follow.append({})
        length.append(length[last] + 1)
        link.append(0)
        state = last
        while state != -1 and word not in follow[state]:
            follow[state][word] = new
            state = link[state]
        if state == -1:
            return new
        target = follow[state][word]
        if length[target] == length[state] + 1:
            link[new] = target
            return new
        copy = len(follow)
        follow.append(dict(follow[target]))
        length.append(length[state] + 1)
        link.append(link[target])
        while state != -1 and follow[state].get(word) == target:
            follow[state][word] = copy
            state = link[state]
        link[target] = link[new] = copy
        return new

    def _add_windows(self, read: list[tuple[str | None, list[int]]], window: int) -> None:
        """Marks the states where a window ends, and links each state to the marked
        ones among its suffixes."""
        self._windows: dict[int, dict[int, set[str | None]]] = {}
        for item, numbers in read:
            size = min(window, len(numbers))
            state = length = 0
            for word in numbers:
                state, length = self._step(state, length, word)
                while self._length[self._link[state]] >= size:
                    state = self._link[state]
                length = min(length, self._length[state])
                if length >= size:
                    self._windows.setdefault(state, {}).setdefault(size, set()).add(item)
        self.shortest = min((s for marked in self._windows.values() for s in marked), default=1)
        self._marked = [-1] * len(self._next)
        for state in sorted(range(len(self._next)), key=self._length.__getitem__):
            self._marked[state] = state if state in self._windows else self._marked[self._link[state]] if state else -1

    def _step(self, state: int, length: int, word: int) -> tuple[int, int]:
        """The longest known stretch that ends with ``word``, after the one before it."""
        while state and word not in self._next[state]:
            state = self._link[state]
            length = self._length[state]
        after = self._next[state].get(word)
        return (0, 0) if after is None else (after, length + 1)

    def find(self, text_words: list[bytes]) -> _Hits:
        """Spans of words (first and last, merged) inside windows, and the items hit."""
        numbers = np.fromiter(map(self.ids.get, text_words, repeat(-1)), np.int64, len(text_words))
        spans: list[tuple[int, int]] = []
        items: set[str] = set()
        for start, end in self._known_stretches(numbers):
            state = length = 0
            for at, word in enumerate(numbers[start:end].tolist(), start):
                state, length = self._step(state, length, word)
                marked, reach = self._marked[state], 0
                while marked != -1:
                    for size, hit in self._windows[marked].items():
                        if size <= length:
                            reach = max(reach, size)
                            items |= hit
                    marked = self._marked[self._link[marked]] if marked else -1
                if reach:
                    first = at - reach + 1
                    while spans and spans[-1][1] >= first - 1:
                        first = min(first, spans.pop()[0])
                    spans.append((first, at))
        return _Hits(spans, items - {None})

    def _known_stretches(self, numbers: np.ndarray) -> Iterator[tuple[int, int]]:
        """Stretches in which every two neighbours also are neighbours in some item, if
        long enough for a window.  Nothing outside them can be in one."""
        if not len(numbers) or not self._windows:
            return
        pairs = numbers[:-1] * self._size + numbers[1:]
        at = np.minimum(np.searchsorted(self._pairs, pairs), max(len(self._pairs) - 1, 0))
        joined = (numbers[:-1] >= 0) & (numbers[1:] >= 0) & (self._pairs[at] == pairs if len(self._pairs) else False)
        cuts = np.concatenate([[0], np.flatnonzero(~joined) + 1, [len(numbers)]])
        for k in np.flatnonzero(np.diff(cuts) >= self.shortest).tolist():
            if numbers[cuts[k]] >= 0:
                yield int(cuts[k]), int(cuts[k + 1])


def _pieces(items: DataFrame, window: int) -> DataFrame:
    """``item, words, size``: the items' words, long items in pieces that overlap so
    that every window lies in one of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, text in zip(batch.column("item").to_pylist(), batch.column("text").to_pylist()):
                found = words(text)
                cut = [b" ".join(found[k : k + PIECE_WORDS + window - 1]) for k in range(0, max(len(found) - window + 1, 1 if found else 0), PIECE_WORDS)]
                yield pa.RecordBatch.from_arrays([pa.array([item] * len(cut), pa.string()), pa.array(cut, pa.binary())], ["item", "words"])

    return items.select(F.col("item_id").cast("string").alias("item"), F.col("text").cast("string")).mapInArrow(run, "item string, words binary")


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        if merged and merged[-1][1] >= first - 1:
            merged[-1] = (merged[-1][0], max(last, merged[-1][1]))
        else:
            merged.append((first, last))
    return merged


def _match(docs: DataFrame, items: list[tuple[str | None, list[bytes]]], window: int, schema: T.StructType, first: bool, last: bool) -> DataFrame:
    """One pass of the documents through the automaton of ``items``, adding to what
    earlier passes found.  The last pass leaves the text out unless it is a column asked for."""
    automaton = docs.sparkSession.sparkContext.broadcast(ItemAutomaton(items, window))
    out = T.StructType([f for f in schema if not (last and f.name == "_text")])
    spans_type = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(frugal(batches), "_text"):
            n_words, spans, hit = [], [], []
            for k, text in enumerate(batch.column("_text").to_pylist()):
                text_words = words(text)
                found = automaton.value.find(text_words)
                before = [] if first else [(s["first"], s["last"]) for s in batch.column("spans")[k].as_py()]
                known = set() if first else set(batch.column("items")[k].as_py())
                n_words.append(len(text_words))
                spans.append([{"first": a, "last": b} for a, b in _merged([*before, *found.spans])])
                hit.append(sorted(known | found.items))
            made = {"n_words": pa.array(n_words, pa.int64()), "spans": pa.array(spans, spans_type), "items": pa.array(hit, pa.list_(pa.string()))}
            yield pa.RecordBatch.from_arrays([made[f.name] if f.name in made else batch.column(f.name) for f in out], [f.name for f in out])

    return docs.mapInArrow(run, out)


@tidy
def find(docs: DataFrame, items: DataFrame, keep: list[str] | None = None, window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``row`` (a struct of the ``keep`` columns, ``doc_id`` if none are named),
    ``n_words``, ``spans`` (first and last word of each contaminated stretch, counted
    from 0) and ``items`` (ids, as text and sorted, of the items it repeats) of every document.

    A stretch is contaminated where it repeats ``window`` consecutive words of an item
    (``item_id``, ``text``), or a whole item of fewer words.  Null texts have no
    words; items without an id count but are not listed; repeated rows are searched
    each; an empty table gives no rows.

    Items enter the tasks as one automaton of at most ``block_bytes`` of text.  If
    there are more, the documents are matched with one block after another, and what
    was found is written in between, so memory stays the same for any number of items.
    """
    pieces = materialize(_pieces(items, window), "item-words")
    n_blocks = max(1, -(-(pieces.agg(F.sum(F.octet_length("words"))).first()[0] or 0) // block_bytes))
    row = F.struct(*[F.col(f"`{c}`") for c in keep or ["doc_id"]]).alias("row")
    marked = docs.select(row, F.col("text").cast("string").alias("_text"))
    schema = T.StructType([*marked.schema, *T.StructType.fromDDL(_FOUND)])
    for block in range(n_blocks):
        part = pieces.where(F.pmod(F.xxhash64("item", "words"), F.lit(n_blocks)) == block).collect()
        if block:
            marked = materialize(marked, "overlap")
        marked = _match(marked, [(p["item"], p["words"].split()) for p in part], window, schema, not block, block == n_blocks - 1)
    return marked


@tidy
def remove(docs: DataFrame, items: DataFrame, max_words: int = 0, max_share: float = 0.5, window: int = WINDOW) -> DataFrame:
    """The documents without their contaminated stretches, columns unchanged.

    Stretches of more than ``max_words`` words are cut from the text, together with what
    stands between their words.  Documents of which contaminated stretches hold more
    than ``max_share`` of the words are left out.  See :func:`find` for odd input.
    """
    found = find(docs, items, docs.columns, window)
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)
    kept = found.where(hit <= F.col("n_words") * max_share)
    text = F.when(F.size("spans") > 0, _without(max_words)(F.col("row.text"), F.col("spans"))).otherwise(F.col("row.text"))
    return kept.select(*[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def _without(max_words: int):
    def cut(text: str | None, spans) -> str | None:
        raw = (text or "").encode()
        places = [m.span() for m in _WORD.finditer(raw.translate(_NORMAL))]
        left, start = [], 0
        for span in spans:
            first, last = span["first"], span["last"]
            if last - first + 1 > max_words:
                left.append(raw[start : places[first][0]])
                start = places[last][1]
        return b"".join([*left, raw[start:]]).decode()

    return F.udf(cut, T.StringType(), useArrow=True)
