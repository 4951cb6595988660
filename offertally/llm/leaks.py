"""Passages of benchmark items inside documents, edits included.

A passage is any 80 bytes of an item in a row, or the whole of a shorter one, so
every excerpt of that length is found wherever in the item it starts.

A passage copied with at most k edits still shares most of its character
q-grams with the original, and shares them at about the same offset.  So a
document is searched in three steps, each exact for the edits allowed: stretches
dense in q-grams of any item are found first; there, shared q-grams are counted
per item in overlapping bands of offsets; passages that reach the count the
edit budget guarantees are aligned with the text.

Items under 24 bytes allow no edits: they are found as they stand, between word
bounds.  A document that holds a one-word item as a word counts as a leak.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offertally.llm.staging import table
from offertally.llm.textarrays import GAP, flat, hashes, slices, text_function

GRAM = 8
EDIT_RATE = 0.05
PASSAGE_BYTES = 80
LEAST_BYTES = 24
BLOCK_BYTES = 4 << 20
MAP_BITS = 22
CHANCE = 0.25
ALIGNED_AT_ONCE = 2048
PAIRS_AT_ONCE = 1 << 22
DROP_WORDS = 3

_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[65:91] += 32
_PLAIN[GAP] = 32

# First bytes of characters that words with spaces between them are made of, after plain().
_LETTER = np.zeros(256, bool)
_LETTER[[*range(48, 58), *range(97, 123), *range(0xC3, 0xE2), *range(0xEA, 0xEE)]] = True


def plain(data: np.ndarray) -> np.ndarray:
    """Bytes with A-Z in lower case and every white space character as a space."""
    return _PLAIN[data]


def gram_codes(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number."""
    if len(text) < GRAM:
        return np.zeros(0, np.uint64)
    return np.lib.stride_tricks.as_strided(text, (len(text) - GRAM + 1, GRAM), (1, 1)).copy().view(np.uint64)[:, 0]


def _slots(codes: np.ndarray) -> np.ndarray:
    return (codes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - MAP_BITS)


@dataclass
class PassageIndex:
    """Q-grams of a block of items, with the passage length, edit budget and guaranteed count of each item."""

    items: np.ndarray
    texts: list[np.ndarray]
    sizes: np.ndarray
    budgets: np.ndarray
    least: np.ndarray
    grams: np.ndarray
    first: np.ndarray
    owner: np.ndarray
    offset: np.ndarray
    present: np.ndarray
    span: int
    dense: int
    short: dict[bytes, list[int]]
    short_hashes: np.ndarray


def index(items: list[tuple[int, str]], edit_rate: float = EDIT_RATE) -> PassageIndex:
    """Index some benchmark items.

    A passage of m bytes with k edits keeps at least m - q + 1 - k * q q-grams.
    For the first step, cut every passage in stretches of one length: one of them
    holds no more than its share of the edits.  The length is the one that
    asks for most q-grams beyond those found by chance.
    """
    short: dict[bytes, list[int]] = {}
    numbers, texts = [], []
    for item, text in items:
        data = plain(np.frombuffer(text.encode(), np.uint8))
        bare = data.tobytes().strip()
        if len(bare) >= LEAST_BYTES:
            numbers.append(item)
            texts.append(data)
        elif bare:
            short.setdefault(bare, []).append(item)
    ends = np.cumsum([len(t) for t in short], dtype=np.int64)
    short_hashes = hashes(np.frombuffer(b"".join(short), np.uint8), np.r_[0, ends][:-1].astype(np.int64), ends)
    sizes = np.array([min(len(t), PASSAGE_BYTES) for t in texts], np.int64)
    budgets = np.minimum((sizes * edit_rate).astype(np.int64), (sizes - GRAM) // GRAM)
    codes = [gram_codes(t) for t in texts]
    every = np.concatenate(codes) if codes else np.zeros(0, np.uint64)
    owner = np.repeat(np.arange(len(texts)), np.array([len(c) for c in codes], np.int64))
    offset = np.concatenate([np.arange(len(c)) for c in codes]) if codes else np.zeros(0, np.int64)
    order = np.argsort(every, kind="stable")
    grams, first = np.unique(every[order], return_index=True)
    present = np.zeros(1 << MAP_BITS, bool)
    present[_slots(grams)] = True
    lengths = np.arange(GRAM, int(sizes.min(initial=PASSAGE_BYTES)) + 1)
    edits = np.array([int((budgets // (sizes // length)).max(initial=0)) for length in lengths])
    dense = lengths - GRAM + 1 - edits * GRAM
    best = int(np.argmax(dense - CHANCE * (lengths + edits)))
    return PassageIndex(np.array(numbers, np.int64), texts, sizes, budgets, sizes - GRAM + 1 - budgets * GRAM, grams,
                        np.r_[first, len(every)], owner[order], offset[order], present,
                        int(lengths[best] + edits[best]), max(1, int(dense[best])), short, short_hashes)


def dense_stretches(text: np.ndarray, known: PassageIndex) -> Iterator[tuple[int, int]]:
    """Stretches around which any passage within its edit budget must lie."""
    hits = known.present[_slots(gram_codes(text))]
    sums = np.zeros(len(hits) + 1, np.int32)
    np.cumsum(hits, out=sums[1:])
    if sums[-1] < known.dense:
        return
    span = min(known.span, len(hits))
    starts = np.flatnonzero(sums[span:] - sums[:len(sums) - span] >= known.dense)
    if len(starts):
        reach = PASSAGE_BYTES + int(known.budgets.max()) + known.span
        breaks = np.flatnonzero(np.diff(starts) > 2 * reach)
        for a, b in zip(starts[np.r_[0, breaks + 1]], starts[np.r_[breaks, len(starts) - 1]]):
            yield max(0, int(a) - reach), min(len(text), int(b) + span + reach)


def short_items(text: np.ndarray, known: PassageIndex) -> Iterator[tuple[int, int, int, int]]:
    """Item, start, end and 0 for every short item that stands in ``text`` between word bounds."""
    if not known.short or not len(text):
        return
    begins = (text & 0xC0) != 0x80
    letter = _LETTER[text[np.maximum.accumulate(np.where(begins, np.arange(len(text)), 0))]]
    bound = np.ones(len(text) + 1, bool)
    bound[1:-1] = begins[1:] & ~(letter[:-1] & letter[1:])
    sizes = [size for size in sorted({len(item) for item in known.short}) if size <= len(text)]
    places = [np.flatnonzero(bound[:len(bound) - size] & bound[size:]) for size in sizes]
    if not places:
        return
    starts = np.concatenate(places)
    ends = starts + np.repeat(sizes, [len(p) for p in places])
    for i in np.flatnonzero(np.isin(hashes(text, starts, ends), known.short_hashes)):
        for item in known.short.get(text[starts[i]:ends[i]].tobytes(), ()):
            yield item, int(starts[i]), int(ends[i]), 0


def banded_distances(text: np.ndarray, passages: np.ndarray, starts: np.ndarray, band: int) -> tuple[np.ndarray, np.ndarray]:
    """Fewest edits that turn each passage into a stretch of ``text``, and where that stretch ends.

    Each alignment stays within ``band`` bytes of the diagonal through its
    start; it may begin at any column of the band.
    """
    width, size = 2 * band + 1, passages.shape[1]
    columns = starts[:, None] - band + np.arange(size + width)
    around = np.where((columns >= 0) & (columns < len(text)), text[np.clip(columns, 0, len(text) - 1)], np.int16(-1))
    steps = np.arange(width, dtype=np.int16)
    row = np.zeros((len(passages), width), np.int16)
    for i in range(size):
        change = row + (around[:, i:i + width] != passages[:, i:i + 1])
        change[:, :-1] = np.minimum(change[:, :-1], row[:, 1:] + 1)
        row = np.minimum.accumulate(change - steps, axis=1) + steps
    best = row.argmin(1)
    return row[np.arange(len(row)), best], starts - band + size + best


def find_leaks(text: np.ndarray, known: PassageIndex) -> Iterator[tuple[int, int, int, int]]:
    """Item, start, end (in bytes) and fewest edits of the passages found in one plain text."""
    yield from short_items(text, known)
    for begin, end in dense_stretches(text, known):
        part = text[begin:end]
        codes = gram_codes(part)
        at = np.minimum(np.searchsorted(known.grams, codes), len(known.grams) - 1)
        place = np.flatnonzero(known.grams[at] == codes)
        times = known.first[at[place] + 1] - known.first[at[place]]
        for some in _pieces(place, times, PASSAGE_BYTES + int(known.budgets.max())):
            for item, start, stop, edits in _shared_leaks(part, known, place[some], at[place[some]], times[some]):
                yield item, begin + start, begin + stop, edits


def _pieces(place: np.ndarray, times: np.ndarray, reach: int) -> Iterator[slice]:
    """Cut the q-grams of a text where they stand in too many places of the items to be held at once.

    Pieces overlap, so that every passage, ``reach`` bytes at most, lies whole in one of them.
    """
    pairs, start = np.cumsum(times), 0
    while start < len(place):
        stop = max(int(np.searchsorted(pairs, pairs[start] - times[start] + PAIRS_AT_ONCE, "right")),
                   int(np.searchsorted(place, place[start] + 2 * reach)))
        yield slice(start, stop)
        if stop >= len(place):
            return
        start = int(np.searchsorted(place, place[stop] - reach))


def _shared_leaks(part: np.ndarray, known: PassageIndex, place: np.ndarray, at: np.ndarray,
                  times: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    """Leaks in a text, given its q-grams' places, their numbers in the index and how often items hold them."""
    entry = np.repeat(known.first[at], times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    owner, offset = known.owner[entry], known.offset[entry]
    longest, most = max(map(len, known.texts)), int(known.budgets.max())
    diagonal = np.repeat(place, times) - offset + longest
    width = 2 * most + 1
    for shift in (0, width):
        keys, back, count = np.unique(owner << 32 | (diagonal + shift) // (2 * width), return_inverse=True, return_counts=True)
        enough = np.flatnonzero(count >= known.least[keys >> 32])
        if not len(enough):
            continue
        order, last = np.argsort(back, kind="stable"), np.cumsum(count)
        for group in enough:
            number = int(keys[group] >> 32)
            middle = int(keys[group] & 0xFFFFFFFF) * 2 * width + width - shift - longest
            leak = _aligned(part, known, number, offset[order[last[group] - count[group]:last[group]]], middle, width + most)
            if leak:
                yield int(known.items[number]), max(0, leak[0]), leak[1], leak[2]


def _aligned(text: np.ndarray, known: PassageIndex, number: int, shared: np.ndarray, diagonal: int,
             band: int) -> tuple[int, int, int] | None:
    """Start, end and fewest edits of an item's passages found around one diagonal, given the offsets of shared q-grams.

    Passages that reach over either end of a copied excerpt pay an edit for each
    byte, so the excerpt starts and ends where moving on stops saving edits.
    """
    item, size = known.texts[number], int(known.sizes[number])
    sums = np.zeros(len(item) - GRAM + 2, np.int64)
    sums[np.unique(shared) + 1] = 1
    sums = np.cumsum(sums)
    starts = np.flatnonzero(sums[size - GRAM + 1:] - sums[:len(item) - size + 1] >= known.least[number])
    if not len(starts):
        return None
    passages = np.lib.stride_tricks.sliding_window_view(item, size)
    parts = [banded_distances(text, passages[some], some + diagonal, band)
             for some in np.split(starts, range(ALIGNED_AT_ONCE, len(starts), ALIGNED_AT_ONCE))]
    edits, stops = (np.concatenate(p).astype(np.int64) for p in zip(*parts))
    found = edits <= known.budgets[number]
    if not found.any():
        return None
    starts, edits, stops = starts[found], edits[found], stops[found]
    first = len(starts) - 1 - int(np.argmin((starts + edits)[::-1]))
    return int(stops[first]) - size, int(stops[np.argmax(starts - edits)]), int(edits.min())


def benchmark_blocks(benchmark: DataFrame, max_bytes: int = BLOCK_BYTES) -> Iterator[list[tuple[int, str]]]:
    """The distinct items in blocks of bounded size, without null and blank ones."""
    block, held = [], 0
    rows = benchmark.select(F.col("item_id").cast("long"), "text").where(
        F.octet_length(F.trim("text")) > 0).distinct()
    for item, text in rows.toLocalIterator():
        block.append((item if item is not None else -1, text))
        held += len(text)
        if held >= max_bytes:
            yield block
            block, held = [], 0
    if block:
        yield block


LEAKS = "doc_id long, text_hash long, item_id long, start long, end long, edits long"


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, edit_rate: float = EDIT_RATE) -> DataFrame:
    """One row per document and benchmark item of which a passage is found in it.

    ``start`` and ``end`` bound the passages found, in UTF-8 bytes of the text;
    ``edits`` is the fewest of any of them.  Items come in blocks of bounded
    size, each of which is sent to all tasks and held against all documents.
    Null and empty texts hold no passage.
    """
    spark = docs.sparkSession
    found = spark.createDataFrame([], LEAKS)
    for block in benchmark_blocks(benchmark):
        shared = spark.sparkContext.broadcast(index(block, edit_rate))

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, "text"):
                data, bounds = flat(batch.column("text"))
                data, rows = plain(data), []
                ids, hashed = batch.column(0).to_pylist(), batch.column(1).to_pylist()
                for i in range(batch.num_rows):
                    rows += [(ids[i], hashed[i], *leak) for leak in find_leaks(data[bounds[i]:bounds[i + 1]], shared.value)]
                if rows:
                    yield pa.record_batch([pa.array(column, pa.int64()) for column in zip(*rows)],
                                          names=["doc_id", "text_hash", "item_id", "start", "end", "edits"])

        found = found.union(docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text")
                            .mapInArrow(run, LEAKS))
    return found.groupBy("doc_id", "text_hash", "item_id").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.min("edits").alias("edits"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame, edit_rate: float = EDIT_RATE,
               least_words: int = DROP_WORDS) -> DataFrame:
    """The rows of ``docs`` in which no passage of a benchmark item is found, unchanged.

    Items under 24 bytes count only if they have ``least_words`` words, since a document
    isn't a leak for saying ``yes``.
    """
    item = F.trim("text")
    benchmark = benchmark.where((F.octet_length(item) >= LEAST_BYTES) | (F.size(F.split(item, r"\s+")) >= least_words))
    for block in benchmark_blocks(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(index(block, edit_rate))

        def clean(texts: pa.Array, shared=shared) -> pa.Array:
            data, bounds = flat(texts)
            data = plain(data)
            return pa.array([not any(True for _ in find_leaks(data[a:b], shared.value))
                             for a, b in zip(bounds[:-1], bounds[1:])], pa.bool_())

        docs = docs.where(text_function(clean, "boolean")("text"))
    return docs


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a passage of a benchmark item, with the item and where it lies."""
    return benchmark_leaks(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark")).drop("text_hash")
