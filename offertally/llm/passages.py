"""Remove passages that already stand in an earlier document.

A passage counts as repeated when ``window`` consecutive words of it also occur
in a document with a smaller id.  Comparing all windows of a corpus would move
several times its size, so windows grow level by level.  At the first level only
short runs of words are compared, and of those just the one with the smallest
hash in every full window: a repeated window has a repeated short run.  Runs that
stand in one document alone are dropped; those that repeat are extended to twice
their length, or to the full window if that is shorter, and compared again.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offertally.llm.staging import table
from offertally.llm.textarrays import flat, hashes, joined, slices, words

WINDOW_WORDS = 13
FULL = WHOLE = (1 << 32) - 1
# Short runs are compared by 44 bits of their hash; rows about the document itself
# stand above them: that a text is a copy (with its tag), or that an id has several texts.
_DROPPED_BITS = np.uint64(20)
COPY, MIXED = 1 << 44, 1 << 46


def run_hashes(word: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` words, built by doubling; the last level overlaps."""
    held, now = word, 1
    while now < length:
        step = min(now, length - now)
        held = joined(held[:len(held) - step], held[step:])
        now += step
    return held


def least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbours."""
    now = 1
    while now < width:
        step = min(now, width - now)
        values = np.minimum(values[:len(values) - step], values[step:])
        now += step
    return values


class Windows:
    """All full windows of some texts: their rows, their positions, and hashes on demand."""

    def __init__(self, texts: pa.Array, window: int):
        data, bounds = flat(texts)
        starts, ends, first = words(data, bounds)
        self.window, self.word = window, hashes(data, starts, ends)
        row = np.repeat(np.arange(len(texts)), np.diff(first))
        count = max(0, len(row) - window + 1)
        self.at = np.flatnonzero(row[:count] == row[len(row) - count:])
        self.row = row[self.at]
        self.place = self.at - first[self.row]

    def seeds(self) -> np.ndarray:
        """Per window the smallest hash of a short run in it, in 44 bits."""
        short = -(-self.window // 2)
        if not len(self.at):
            return np.zeros(0, np.int64)
        return (least(run_hashes(self.word, short), self.window - short + 1)[self.at] >> _DROPPED_BITS).view(np.int64)

    def whole(self, chosen: np.ndarray) -> np.ndarray:
        """A 64-bit hash of the words of each chosen window."""
        if not len(self.at):
            return np.zeros(0, np.int64)
        return run_hashes(self.word, self.window)[self.at[chosen]].view(np.int64)


def _seeds(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = Windows(batch.column("text"), window)
            row, seed = found.row, found.seeds()
            fresh = np.ones(len(row), bool)
            fresh[1:] = (seed[1:] != seed[:-1]) | (row[1:] != row[:-1])
            row, seed = row[fresh], seed[fresh]
            order = np.lexsort((seed, row))  # a run that a text repeats within itself counts once
            row, seed = row[order], seed[order]
            fresh = np.ones(len(row), bool)
            fresh[1:] = (seed[1:] != seed[:-1]) | (row[1:] != row[:-1])
            yield pa.record_batch([pa.array(seed[fresh]), batch.column("doc_id").take(pa.array(row[fresh]))],
                                  names=["seed", "doc_id"])
    return run


def _owners(lists: pa.ListArray) -> np.ndarray:
    return np.repeat(np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy())


def _candidates(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = Windows(batch.column("text"), window)
            tag = batch.column("tag").to_numpy().astype(np.int64)
            hints, owner = batch.column("hints").flatten().to_numpy(), _owners(batch.column("hints"))
            copied, mixed = np.zeros(batch.num_rows, bool), np.zeros(batch.num_rows, bool)
            copied[owner[hints == (COPY | tag[owner] & FULL)]] = True
            mixed[owner[hints == MIXED]] = True
            known = np.unique(hints * 31 + owner)
            asked = found.seeds() * 31 + found.row
            chosen = ~copied[found.row]
            chosen &= known[np.minimum(np.searchsorted(known, asked), len(known) - 1)] == asked if len(known) else False
            row = found.row[chosen]
            tag = np.where(mixed, tag, 0).astype(np.int32)
            place = tag[row].astype(np.int64) << 32 | found.place[chosen]
            yield pa.record_batch([pa.array(found.whole(chosen)), batch.column("doc_id").take(pa.array(row)), pa.array(place)],
                                  names=["whole", "doc_id", "place"])
    return run


def _without(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            kept, total, gone = [], [], []
            lists, tags = batch.column("places"), batch.column("tag").to_numpy()
            owner, spots = _owners(lists), lists.flatten()
            spots = spots.to_numpy(zero_copy_only=False).astype(np.int64)
            mine = (spots >> 32 == 0) | (spots >> 32 == tags[owner])
            place, owner = spots[mine] & WHOLE, owner[mine]
            bounds = np.searchsorted(owner, np.arange(batch.num_rows + 1))
            for i, text in enumerate(batch.column("text").cast(pa.binary()).to_pylist()):
                word = (text or b"").split()
                total.append(len(word))
                starts = place[bounds[i]:bounds[i + 1]]
                if len(starts) and starts.max() == WHOLE:
                    word = word if len(word) < window else []
                elif len(starts):
                    cover = np.zeros(len(word) + 1, np.int64)
                    cover[starts] += 1
                    np.add.at(cover, starts + window, -1)
                    word = list(compress(word, np.cumsum(cover)[:-1] == 0))
                gone.append(total[-1] - len(word))
                kept.append(b" ".join(word))
            yield pa.record_batch([batch.column("doc_id"), pa.array(total, pa.int64()), pa.array(gone, pa.int64()),
                                   pa.array(kept, pa.binary()).cast(pa.string())],
                                  names=["doc_id", "n_words", "n_removed", "kept"])
    return run


def drop_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """doc_id, n_words, n_removed and the kept words, joined by a space, of every row of ``docs``.

    Every word is removed that lies in a window of which the words, unchanged,
    also stand in a document with a smaller doc_id.  Windows are judged on the
    input.  Rows with the same id don't remove from each other; rows with a null
    id neither remove nor lose anything.  A null text has no words.

    Texts that are whole copies of an earlier one are known by their hash and
    take no part in the comparison of windows.  Levels end at the full window,
    since a longer repeat is covered by repeated windows.  Windows are compared by
    a 64-bit hash.  The upper half of a ``place`` holds the text's ``tag`` where
    different texts share an id, and else zero, which keeps the compared rows short.
    """
    if dict(docs.dtypes)["doc_id"] != "bigint":  # an idle cast would keep Spark from shuffling texts only once
        docs = docs.withColumn("doc_id", F.col("doc_id").cast("long"))
    docs = docs.select("doc_id", "text", F.hash("text").alias("tag"))
    named = docs.where("doc_id is not null")
    texts = named.repartition("doc_id")
    bodies = named.select("doc_id", "tag", F.xxhash64("text").alias("body"))
    first = bodies.groupBy("body", "tag").agg(F.min("doc_id").alias("first_id"))
    copies = bodies.join(first, ["body", "tag"]).where("first_id < doc_id").select("doc_id", "tag")

    mixed = bodies.groupBy("doc_id").agg(F.min("tag").alias("low"), F.max("tag").alias("high")).where("low < high")

    seeds = named.select("doc_id", "text").mapInArrow(_seeds(window), "seed long, doc_id long")
    repeated = seeds.groupBy("seed").agg(F.count("*").alias("times")).where("times > 1").select("seed")
    own_tag = F.col("tag").cast("long").bitwiseAND(F.lit(FULL))
    hints = (seeds.join(repeated, "seed").select("doc_id", "seed")
             .union(copies.select("doc_id", F.lit(COPY).bitwiseOR(own_tag)))
             .union(mixed.select("doc_id", F.lit(MIXED)))
             .groupBy("doc_id").agg(F.collect_set("seed").alias("hints")))
    long_runs = (texts.join(hints, "doc_id").select("doc_id", "tag", "text", "hints")
                 .mapInArrow(_candidates(window), "whole long, doc_id long, place long"))
    owners = long_runs.groupBy("whole").agg(F.min("doc_id").alias("first_id"))
    places = (long_runs.join(owners, "whole").where("first_id < doc_id").select("doc_id", "place")
              .union(copies.select("doc_id", F.shiftleft(F.col("tag").cast("long"), 32) + WHOLE))
              .groupBy("doc_id").agg(F.collect_set("place").alias("places")))
    unnamed = docs.where("doc_id is null").withColumn("places", F.lit(None).cast("array<long>"))
    return (texts.join(places, "doc_id", "left").select("doc_id", "text", "tag", "places")
            .union(unnamed.select("doc_id", "text", "tag", "places"))
            .mapInArrow(_without(window), "doc_id long, n_words long, n_removed long, kept string"))


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the 13-word windows of earlier ones, as a digest."""
    return drop_repeated_passages(table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
