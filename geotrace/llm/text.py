"""Shared text helpers for tasks that work on Arrow batches of documents."""

from __future__ import annotations

import base64
import ctypes
import gc
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# What separates words: space and the control characters \t \n \v \f \r, the
# same set on which bytes.split() splits.
WORD = r"[^\x20\x09-\x0D]++"

# How byte-level BPE vocabularies cut a text before merging bytes.
BYTE_BPE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``limit`` bytes of ``column``, so that
    memory does not depend on how long the texts are.  A row is never cut."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)


def frugal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same batches; afterwards the worker, which Spark keeps for later tasks,
    gives the memory it no longer needs back to the machine."""
    try:
        yield from batches
    finally:
        gc.collect()
        pa.default_memory_pool().release_unused()
        libc = ctypes.CDLL(None)
        if hasattr(libc, "malloc_trim"):
            libc.malloc_trim(0)


def vocabulary(name: str, folder: str | None = None) -> bytes:
    """A tokenizer file as bytes, read once where the job is planned and sent to
    the tasks with their code, so that workers need no copy of the folder."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def byte_bpe(ranks: bytes):
    """Encoder of a rank file; text that looks like a special token is plain text."""
    import tiktoken

    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("bytes", pat_str=BYTE_BPE_PATTERN, mergeable_ranks=table, special_tokens={})


def piece_bpe(model: bytes):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_proto=model)
