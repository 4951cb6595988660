"""Bounded samples of labelled documents to train classifiers on."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_ROWS = 6000
SAMPLE_BYTES = 1 << 15


def held_out(parts: int, part: int) -> Column:
    """Whether a document is kept from training: CRC-32 of its id as text, modulo ``parts``, is ``part``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, rows: int = SAMPLE_ROWS,
                   max_bytes: int = SAMPLE_BYTES) -> tuple[pa.Array, np.ndarray]:
    """Texts and labels of at most ``rows`` labelled documents of up to ``max_bytes`` each.

    The bounds hold what the driver gathers to ``rows * max_bytes`` at any input
    size.  The same documents are chosen on every run, by a hash of their id.
    Labels that are null or not 0 or 1 don't count; of several labels of one
    document the largest does.
    """
    chosen = (labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    found = (docs.select("doc_id", "text").where(F.octet_length("text") <= max_bytes).join(chosen, "doc_id")
             .orderBy(F.xxhash64("doc_id"), "doc_id", "text").limit(rows).select("text", "label").toArrow())
    texts = found["text"].combine_chunks()
    return texts, found["label"].to_numpy()
