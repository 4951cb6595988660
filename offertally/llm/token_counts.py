"""Token counts of whole texts, without keeping the tokens.

Texts are encoded in batches of about equal bytes inside Arrow functions that
return only a number per document, so no token list ever leaves a task.  A long
text is cut where no token can cross the cut, its parts are encoded like any
other text, and their counts are added up.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offertally.llm.staging import table
from offertally.llm.textarrays import flat

MODEL_FILE = "piece_bpe_32k.model"
BATCH_BYTES = 1 << 18
PART_BYTES = 1 << 15
CONTEXT_TOKENS = 4096


def parts(text: str, size: int = PART_BYTES) -> Iterator[str]:
    """Cut ``text`` before words, about every ``size`` characters.

    The tokenizer writes each space as a mark that opens a token and puts one
    such mark before every text it is given.  So a text may be cut at a space
    that follows another character: the space is left out, and the mark that
    opens the next part stands for it.  Counts of the parts add up to the count
    of the whole.  A text without such a space stays in one piece.  A mark that a
    text itself holds counts as a space.
    """
    start = 0
    while len(text) - start > size:
        cut = text.find(" ", start + size)
        while cut > 0 and text[cut - 1] in " \u2581":
            cut = text.find(" ", cut + 1)
        if cut < 0 or cut + 1 >= len(text):
            break
        yield text[start:cut]
        start = cut + 1
    yield text[start:]


def balanced(texts: list[str], size: int = BATCH_BYTES) -> Iterator[tuple[list[int], list[str]]]:
    """Groups of text parts of about ``size`` characters, each part with the row it belongs to."""
    rows, group, held = [], [], 0
    for row, text in enumerate(texts):
        for part in parts(text) if text else ():
            rows.append(row)
            group.append(part)
            held += len(part)
            if held >= size:
                yield rows, group
                rows, group, held = [], [], 0
    if group:
        yield rows, group


def piece_lengths(model_path: str) -> Callable[[list[str]], list[int]]:
    """A function giving the number of SentencePiece tokens of each text of a batch."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    return lambda texts: [len(ids) for ids in model.encode(texts, num_threads=1)]


def count_tokens(docs: DataFrame, model_path: str, limit: int = CONTEXT_TOKENS,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, UTF-8 bytes, tokens, and whether they exceed ``limit``.

    Null and empty texts count zero bytes and zero tokens.  Repeated rows each
    give a row; other columns of ``docs`` are not read.  ``model_path`` is a
    file on the driver; Spark ships it to the executors.
    """
    spark = docs.sparkSession
    spark.sparkContext.addFile(model_path)
    name = os.path.basename(model_path)

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = piece_lengths(SparkFiles.get(name))
        for batch in batches:
            _, bounds = flat(batch.column(1))
            tokens = np.zeros(batch.num_rows, np.int64)
            for rows, group in balanced(batch.column(1).to_pylist()):
                np.add.at(tokens, rows, count(group))
            yield pa.record_batch(
                [batch.column(0), pa.array(np.diff(bounds)), pa.array(tokens)],
                names=["doc_id", "n_bytes", "n_tokens"])

    return (docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
            .mapInArrow(lengths, "doc_id long, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document under the 32k-piece vocabulary named by ``TOKENIZER_DIR``."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    return count_tokens(table(spark, tables_dir, "documents"), model)
