"""Quality rules from how well public vocabularies fit a text.

Natural prose needs few tokens per word.  Markup debris, shouting, foreign
bytes or repeated filler move the characters per token, the share of bytes the
vocabulary had to spell out, or the entropy of the tokens away from what other
documents of the same script and length show.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geotrace.llm.text import byte_bpe, frugal, piece_bpe, slices, vocabulary
from geotrace.llm.tables import materialize

# First bytes of UTF-8 characters by script.
SCRIPT_BYTES = {
    "latin": [*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC3, 0xCA)],
    "greek": [*range(0xCD, 0xD0)],
    "cyrillic": [*range(0xD0, 0xD4)],
    "hebrew": [*range(0xD6, 0xD8)],
    "arabic": [*range(0xD8, 0xDC)],
    "indic": [0xE0],
    "kana": [0xE3],
    "han": [*range(0xE4, 0xEA)],
    "hangul": [*range(0xEA, 0xEE)],
}
SCRIPTS = np.zeros((256, len(SCRIPT_BYTES)), dtype=np.int64)
for _column, _bytes in enumerate(SCRIPT_BYTES.values()):
    SCRIPTS[_bytes, _column] = 1
SPACES = list(b" \t\n\v\f\r")
SYMBOLS = list(b"#*$%&|<>")

MEASURES = ["chars_per_token", "byte_share", "token_entropy"]
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
FIELDS = ", ".join([*(f"{c} long" for c in COUNTS), "text_hash long", "script string", "n_pieces long", *(f"{m} double" for m in MEASURES)])


def repeated_words(words: np.ndarray, width: int = 5) -> int:
    """Words covered by ``width``-word windows that occur twice or more."""
    n = len(words) - width + 1
    if n < 2:
        return 0
    windows = words[:n].astype(np.int64)
    for k in range(1, width):
        base = int(words.max()) + 1
        if int(windows.max()) >= (1 << 62) // base:
            windows = np.unique(windows, return_inverse=True)[1]
        windows = windows * base + words[k : k + n]
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    if not same.any():
        return 0
    again = np.zeros(n, dtype=bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    covered = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(covered, np.flatnonzero(again), 1)
    np.add.at(covered, np.flatnonzero(again) + width, -1)
    return int((np.cumsum(covered) > 0).sum())


class WordTable:
    """How the vocabularies cut each word seen so far.  No token spans two words, so
    each distinct word is tokenised once; the table starts anew beyond ``most`` words
    to bound its memory."""

    def __init__(self, pieces, tokens, most: int = 100_000):
        self.pieces, self.tokens, self.most = pieces, tokens, most
        self.is_byte = np.fromiter(map(pieces.is_byte, range(pieces.vocab_size())), bool)
        self.clear()

    def clear(self) -> None:
        self.index: dict[bytes, int] = defaultdict()
        self.index.default_factory = self.index.__len__
        self.sizes = self.plain = self.in_bytes = self.flat = np.zeros(0, np.int32)

    def add(self, texts: list[bytes]) -> list[np.ndarray]:
        """The words of each text as row numbers of the table."""
        if len(self.index) > self.most:
            self.clear()
        known = len(self.index)
        words = [np.fromiter(map(self.index.__getitem__, split), np.int64, len(split)) for split in map(bytes.split, texts)]
        new = [w.decode("utf-8", "replace") for w in islice(self.index, known, None)]
        if new:
            ids = self.pieces.encode(new, num_threads=1)
            sizes = np.fromiter(map(len, ids), np.int32, len(ids))
            flat = np.fromiter(chain.from_iterable(ids), np.int32, int(sizes.sum()))
            before = np.concatenate([[0], np.cumsum(self.is_byte[flat])])
            ends = np.cumsum(sizes)
            self.sizes = np.concatenate([self.sizes, sizes])
            self.in_bytes = np.concatenate([self.in_bytes, before[ends] - before[ends - sizes]])
            self.plain = np.concatenate([self.plain, np.fromiter((len(self.tokens(" " + w)) for w in new), np.int32, len(new))])
            self.flat = np.concatenate([self.flat, flat])
            self.ends = np.cumsum(self.sizes, dtype=np.int64)
        return words

    def measures(self, words: np.ndarray, chars: int) -> tuple:
        """Number of pieces, then ``MEASURES``, of a text."""
        sizes = self.sizes[words].astype(np.int64)
        n = int(sizes.sum())
        if not n:
            return (0, *[None] * len(MEASURES))
        at = np.repeat(self.ends[words] - np.cumsum(sizes), sizes) + np.arange(n)
        often = np.bincount(self.flat[at])
        often = often[often > 0]
        entropy = float(np.log2(n) - (often * np.log2(often)).sum() / n)
        return n, chars / int(self.plain[words].sum()), float(self.in_bytes[words].sum()) / n, entropy


def _describe(texts: list[bytes], table: WordTable) -> Iterator[tuple]:
    """Counts, hash, script and measures of each text."""
    for text, words in zip(texts, table.add(texts)):
        seen = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        chars = len(text) - int(seen[0x80:0xC0].sum()) - int(seen[SPACES].sum())
        lines = [line for line in text.split(b"\n") if line.strip()] if b"\n" in text else []
        letters = seen @ SCRIPTS
        script = list(SCRIPT_BYTES)[int(letters.argmax())] if letters.any() else "none"
        counts = (len(words), chars, int(seen[SYMBOLS].sum()), len(lines) - len(set(lines)), repeated_words(words))
        yield (*counts, xxhash.xxh64_intdigest(text) - (1 << 63), script, *table.measures(words, chars))


def measure(docs: DataFrame, keep: list[str], folder: str | None = None) -> DataFrame:
    """The ``keep`` columns of every document as struct ``row``, with word counts
    and vocabulary measures of its whole ``text`` (null counts as empty)."""
    model, ranks = vocabulary("piece_bpe_32k.model", folder), vocabulary("byte_bpe_multi_50k.tiktoken", folder)
    alone = "text" not in keep
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"), *["text"] * alone)
    schema = T.StructType([rows.schema["row"], *T.StructType.fromDDL(FIELDS)])
    kinds = [pa.int64()] * (len(COUNTS) + 1) + [pa.string(), pa.int64()] + [pa.float64()] * len(MEASURES)
    names = ["row", *COUNTS, "text_hash", "script", "n_pieces", *MEASURES]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordTable(piece_bpe(model), byte_bpe(ranks).encode_ordinary)
        whole = batches if alone else (b.append_column("text", pc.struct_field(b.column("row"), "text")) for b in batches)
        for batch in slices(whole, "text"):
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            found = list(zip(*_describe([t or b"" for t in texts], table)))
            yield pa.RecordBatch.from_arrays([batch.column("row"), *map(pa.array, found, kinds)], names)

    return rows.mapInArrow(lambda batches: frugal(run(batches)), schema)


def judge(measured: DataFrame, min_words: int = 10, max_repeats: int = 20, fence: float = 1.5) -> DataFrame:
    """Adds ``base_failed`` and ``kept`` to measured documents.

    ``base_failed``: fewer than ``min_words`` words, or more than ``max_repeats``
    percent of the words in repeated five-word windows.  Other documents are
    rejected when a measure lies outside the band of their script and length class
    (powers of two of the word count).  A band reaches ``fence`` quartile
    distances beyond the quartiles of all texts there that pass the base rules, at
    least 5% of the median, plus what chance moves in a text of that many tokens.

    Bands come from every text, and each text counts once however many copies it
    has, so that copies can't narrow a band to themselves.  There are at most ten scripts times 63 length
    classes of them, which is why they may be broadcast.
    """
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeats * F.col("n_words"))
    pieces = F.greatest("n_pieces", F.lit(1))
    marked = measured.withColumn("base_failed", failed).withColumn("size_class", F.floor(F.log2(F.greatest("n_words", F.lit(1)))).cast("int"))
    points = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    bands = (
        marked.where(~F.col("base_failed"))
        .select("script", "size_class", "text_hash", *MEASURES)
        .distinct()
        .groupBy("script", "size_class")
        .agg(*[F.percentile_approx(m, points, 1000).alias(f"{m}_q") for m in MEASURES])
    )
    judged = marked.join(F.broadcast(bands), ["script", "size_class"], "left")
    inside = F.lit(True)
    for m in MEASURES:
        low, mid, high = (F.col(f"{m}_q")[i] for i in range(3))
        chance = 0.5 * F.when(F.lit(m == "byte_share"), 1.0).otherwise(mid) / F.sqrt(pieces)
        reach = F.greatest(fence * (high - low), 0.05 * mid) + chance
        inside = inside & F.col(m).between(low - reach, high + reach)
    kept = ~F.col("base_failed") & F.coalesce(inside, F.lit(False))
    return judged.withColumn("kept", kept).drop("size_class", "text_hash", *[f"{m}_q" for m in MEASURES])


def rate(docs: DataFrame, keep: list[str], folder: str | None = None) -> DataFrame:
    """Verdict on every document: ``row`` (the ``keep`` columns), the counts, the
    measures, ``base_failed`` and ``kept``.

    Texts are tokenised once; the measured rows are written to the shared work
    folder and read back for the bands and the verdict.  Null and empty texts
    fail the base rules; repeated rows are judged alike; an empty table gives no
    rows; columns of any name may be kept, since they travel inside ``row``.
    """
    return judge(materialize(measure(docs, keep, folder), "fertility"))


def keep_natural(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """The documents that pass, with their columns unchanged."""
    return rate(docs, docs.columns, folder).where("kept").select("row.*")
