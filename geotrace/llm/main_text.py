"""Main text of web pages: the article without menus, adverts, notices, forms and comments."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotrace.llm.block_labeller import Labeller, label, trained
from geotrace.llm.page_blocks import blocks
from geotrace.llm.text import slices


def extract(pages: DataFrame, labeller: Labeller | None = None) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every page: its main blocks in page order,
    joined by a space; empty if there are none.

    Whole pages are read, whatever their length.  Null html counts as empty;
    repeated rows are extracted each; an empty table gives no rows; other columns
    are not read.
    """
    labeller = labeller or trained()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html", 4 << 20):
            found = [blocks(page or "") for page in batch.column("html").to_pylist()]
            texts = [" ".join(b.text for b, main in zip(page, kept) if main) for page, kept in zip(found, label(labeller, found))]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), "html").mapInArrow(run, "page_id long, url string, text string")
