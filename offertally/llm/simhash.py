"""Near-duplicate documents by SimHash fingerprints compared bit plane by bit plane.

A document's fingerprint sums up its word shingles in 64 bits; texts that share
most shingles differ in few bits.  Fingerprints are put next to each other when
two of five stretches of their bits agree, which holds for every pair within
three bits.  Inside such a group the fingerprints are turned on their side: one
machine word holds the same bit of 64 of them, so that a few logical operations
add a bit of difference to 64 distances at once, and a word is left as soon as
all of its distances exceed the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offertally.llm.components import components
from offertally.llm.staging import staged, table
from offertally.llm.textarrays import slices

SHINGLE_WORDS = 3
RADIUS = 3
SEED = 42
CELL_ROWS = 8192
ROUND_PAIRS = 1 << 18
PLANES_PER_ROUND = 8


def shingle_hashes(text: bytes, width: int = SHINGLE_WORDS) -> np.ndarray:
    """XXH64 of every run of ``width`` lower-cased words, or of all words if there are fewer."""
    words = text.lower().split()
    runs = zip(*(words[i:] for i in range(min(width, len(words)))))
    count = max(len(words) - width + 1, min(len(words), 1))
    return np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(SEED)), np.uint64, count)


def fingerprints(texts: list[bytes], width: int = SHINGLE_WORDS) -> np.ndarray:
    """A 64-bit fingerprint per text: each bit is what over half of its shingle hashes have there."""
    hashes = [shingle_hashes(text, width) for text in texts]
    counts = np.array([len(h) for h in hashes], np.int64)
    prints = np.zeros(len(texts), np.uint64)
    if counts.any():
        bits = np.unpackbits(np.concatenate(hashes).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        full = np.flatnonzero(counts)
        first = np.cumsum(counts[full]) - counts[full]
        sums = np.add.reduceat(bits, first, axis=0, dtype=np.int64)
        packed = np.packbits(2 * sums > counts[full, None], axis=1, bitorder="little")
        prints[full] = packed.view(np.uint64)[:, 0]
    return prints


def document_fingerprints(docs: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, text_hash and fingerprint (as a signed long) of every row; a null text is empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts = [text or b"" for text in batch.column("text").cast(pa.binary()).to_pylist()]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(fingerprints(texts, width).view(np.int64))],
                                  names=["doc_id", "text_hash", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
        run, "doc_id long, text_hash long, fingerprint long")


def stretch_masks(radius: int = RADIUS, agree: int = 2) -> list[int]:
    """Masks of bits such that two fingerprints within ``radius`` bits agree under one of them."""
    cuts = np.linspace(0, 64, radius + agree + 1).round().astype(int)
    stretch = [(1 << int(b)) - (1 << int(a)) for a, b in zip(cuts[:-1], cuts[1:])]
    masks = [sum(chosen) for chosen in combinations(stretch, agree)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def planes(prints: np.ndarray) -> np.ndarray:
    """Bit planes: row w, column b holds bit b of fingerprints 64w to 64w + 63."""
    padded = np.zeros(-(-len(prints) // 64) * 64, np.uint64)
    padded[:len(prints)] = prints
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(np.uint64).T.copy()


def close_pairs(prints: np.ndarray, ends: np.ndarray, radius: int = RADIUS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs i < j < ends[i] whose fingerprints differ in at most ``radius`` bits.

    Each fingerprint meets the words of planes that hold its group's later
    members.  Distances are counted in binary, one plane per digit, starting so
    high that the counter runs over exactly when a distance exceeds the radius.
    """
    sideways = planes(prints)
    own = np.arange(len(prints))
    first, last = (own + 1) // 64, (ends - 1) // 64
    spans = np.where(ends > own + 1, last - first + 1, 0)
    digits = max(1, int(radius).bit_length())
    head = (1 << digits) - 1 - radius
    upto = np.cumsum(spans)
    start = 0
    while start < len(prints):
        stop = max(start + 1, int(np.searchsorted(upto, (upto[start - 1] if start else 0) + ROUND_PAIRS, "right")))
        n = spans[start:stop]
        left = np.repeat(own[start:stop], n)
        word = np.arange(len(left)) - np.repeat(np.cumsum(n) - n, n) + np.repeat(first[start:stop], n)
        low = np.clip(left + 1 - word * 64, 0, 63).astype(np.uint64)
        high = np.clip((word + 1) * 64 - ends[left], 0, 63).astype(np.uint64)
        full = np.uint64(2**64 - 1)
        over = ~((full << low) & (full >> high))
        counter = [np.full(len(left), full if head >> d & 1 else np.uint64(0)) for d in range(digits)]
        for begin in range(0, 64, PLANES_PER_ROUND):
            for b in range(begin, begin + PLANES_PER_ROUND):
                carry = sideways[word, b] ^ (np.uint64(0) - (prints[left] >> np.uint64(b) & np.uint64(1)))
                for digit in counter:
                    digit ^= carry
                    carry &= ~digit
                over |= carry
            alive = over != full
            left, word, over = left[alive], word[alive], over[alive]
            counter = [digit[alive] for digit in counter]
        if len(left):
            lanes = np.unpackbits((~over).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            row, lane = np.nonzero(lanes)
            yield left[row], word[row] * 64 + lane
        start = stop


def forest(count: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The smallest index each of ``count`` items is joined to by ``pairs``, directly or not."""
    root = np.arange(count)
    for a, b in pairs:
        while len(a):
            ra, rb = root[a], root[b]
            differ = ra != rb
            a, b, ra, rb = a[differ], b[differ], ra[differ], rb[differ]
            np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
            while not np.array_equal(root, root[root]):
                root = root[root]
    return root


def _cell_links(radius: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def links(rows: pa.Table) -> pa.RecordBatch:
            prints = rows["fingerprint"].to_numpy().view(np.uint64)
            keys = np.stack([rows[c].to_numpy() for c in ("mask", "masked", "cell")])
            new = np.flatnonzero(np.r_[True, (keys[:, 1:] != keys[:, :-1]).any(0), True])
            ends = np.repeat(new[1:], np.diff(new))
            root = forest(len(prints), close_pairs(prints, ends, radius))
            hung = np.flatnonzero(root != np.arange(len(prints)))
            return pa.record_batch([pa.array(prints[hung].view(np.int64)), pa.array(prints[root[hung]].view(np.int64))],
                                   names=["a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            last = [batch.column(c)[batch.num_rows - 1].as_py() for c in ("mask", "masked", "cell")]
            same = np.all([batch.column(c).to_numpy() == v for c, v in zip(("mask", "masked", "cell"), last)], axis=0)
            cut = int(np.argmax(same))
            if cut:
                yield links(pa.Table.from_batches([*held, batch.slice(0, cut)]))
                held = []
            held.append(batch.slice(cut))
        if held:
            yield links(pa.Table.from_batches(held))

    return run


def close_links(prints: DataFrame, radius: int = RADIUS, cell_rows: int = CELL_ROWS) -> DataFrame:
    """Links a, b that connect every two distinct fingerprints within ``radius`` bits, directly or by others.

    Groups larger than ``cell_rows`` are dealt out as blocks, and every two
    blocks meet in a cell of their own, so no group has to fit in one task.
    Each cell returns a link per fingerprint at most, never all pairs.
    """
    masks = F.explode(F.array(*[F.struct(F.lit(i).alias("mask"), F.lit(m).cast("long").alias("bits"))
                                for i, m in enumerate(stretch_masks(radius))]))
    keyed = (prints.select("fingerprint", masks.alias("m"))
             .select("fingerprint", "m.mask", F.col("fingerprint").bitwiseAND(F.col("m.bits")).alias("masked")))
    groups = keyed.groupBy("mask", "masked").agg(F.count("*").alias("rows")).where("rows > 1")
    blocks = F.ceil(F.col("rows") / cell_rows)
    own, other = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")), F.col("other")
    cells = (keyed.join(groups, ["mask", "masked"]).withColumn("blocks", blocks)
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .select("mask", "masked", (F.least(own, other) * F.col("blocks") + F.greatest(own, other)).alias("cell"),
                     "fingerprint"))
    return (cells.repartition("mask", "masked", "cell").sortWithinPartitions("mask", "masked", "cell", "fingerprint")
            .mapInArrow(_cell_links(radius), "a long, b long").distinct())


def near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """doc_id, text_hash, fingerprint, root and component_id of every row of ``docs``.

    ``root`` is a fingerprint that stands for the whole component.
    ``component_id`` is the smallest doc_id that can be reached over fingerprints
    within ``radius`` bits.  Texts without words have fingerprint zero and are
    linked like any other.  Rows with a null doc_id get a component but never
    name one, unless no row of the component has an id: then it is null.
    """
    prints = staged(document_fingerprints(docs, width), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = components(close_links(distinct, radius))
    rooted = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = rooted.join(named, "root").select("fingerprint", "root", "component_id")
    return prints.join(classes, "fingerprint").select("doc_id", "text_hash", "fingerprint", "root", "component_id")


def drop_near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """One row of ``docs`` per component, unchanged: the one with the smallest doc_id."""
    keys = ["kept_id", "kept_hash"]
    kept = (near_duplicates(docs, width, radius).groupBy("root")
            .agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")).alias("first"))
            .select(F.coalesce("first.doc_id", F.lit(-1)).alias(keys[0]), F.col("first.text_hash").alias(keys[1])))
    rows = docs.select(F.struct("*").alias("row"), F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias(keys[0]),
                       F.xxhash64("text").alias(keys[1]))
    return rows.join(kept, keys, "left_semi").withColumn(
        "n", F.row_number().over(Window.partitionBy(*keys).orderBy(*keys))).where("n = 1").select("row.*")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint, in hexadecimal, and near-duplicate component of every document."""
    return near_duplicates(table(spark, tables_dir, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
