"""Find the phrases whose words stand together more often than chance.

Phrases are counted in counting quotient filters.  A word's id is a 64-bit hash
that no other word of the corpus has, which is checked.  The ids of a phrase, side
by side, are permuted by a step that can be undone: its first number then spreads
evenly, its upper bits (the quotient) name a filter row, and the rest stays in full
(the remainder), in order, with a counter each.  So a filter is exact, and filters of
many tasks merge row by row.

Longer phrases are counted only where both shorter ones inside them are frequent,
which tasks look up in a bitmap of at most 16 MiB.  The bitmap may let a rare phrase
pass but never stops a frequent one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from offertally.llm.staging import staged, table
from offertally.llm.textarrays import joined

MIN_COUNT = 100
MAX_WORDS = 5
TOP = 2000
TASK_TEXTS = 500
TASK_PHRASES = 1 << 19
ROW_PHRASES = 1 << 21
BITMAP_BITS = 27
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
BREAKS = ".,;:!?\n\x0b\f\r"
BREAK, NOTHING = 0, 1

_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 2**64)


def _tokens(text: str) -> Column:
    """Words in lower case, with a line feed where a piece ends and empty strings between spaces."""
    plain = F.translate(F.concat(F.coalesce(F.col(text), F.lit("")), F.lit("\n")), CAPITALS + BREAKS + "\t",
                        CAPITALS.lower() + "\n" * len(BREAKS) + " ")
    return F.split(F.replace(plain, F.lit("\n"), F.lit(" \n ")), " ")


def _rest(ids: np.ndarray) -> np.ndarray:
    return reduce(joined, ids[1:], np.zeros(ids.shape[1], np.uint64))


def permuted(ids: np.ndarray) -> np.ndarray:
    """Phrases, one column each, with the first word's id exchanged for a number that depends on all."""
    return np.vstack([ids[:1] * np.uint64(_STEP) + _rest(ids), ids[1:]])


def restored(entries: np.ndarray) -> np.ndarray:
    """The word ids of permuted phrases."""
    return np.vstack([(entries[:1] - _rest(entries)) * np.uint64(_BACK), entries[1:]])


def merged(entries: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each different entry once, in order of its first number, with its counts added up."""
    if not len(counts):
        return entries, counts
    order = np.argsort(entries[0], kind="stable")
    if np.any((np.diff(entries[0][order]) == 0) & (np.diff(entries[1:][:, order]) != 0).any(0)):
        order = np.lexsort(entries[::-1])  # different phrases that share their first number
    entries = entries[:, order]
    first = np.ones(len(order), bool)
    first[1:] = (entries[:, 1:] != entries[:, :-1]).any(0)
    starts = np.flatnonzero(first)
    return entries[:, starts], np.add.reduceat(counts[order], starts)


class Bitmap:
    """A set of 64-bit numbers that may hold more than it should, but never less."""

    def __init__(self, marks: DataFrame):
        """From the column ``mark``; the size follows the number of rows up to a fixed bound."""
        bits = min(max(15, (32 * marks.count()).bit_length()), BITMAP_BITS)
        slot = F.pmod("mark", F.lit(1 << bits)) + 1
        rows = marks.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("held")).collect()
        self.mask = np.uint64((1 << bits) - 1)
        self.held = np.zeros((1 << bits) // 8, np.uint8)
        for row in rows:
            start = (row.part - 1) * 4096
            self.held[start:start + 4096] = np.frombuffer(row.held, np.uint8)

    def has(self, marks: np.ndarray) -> np.ndarray:
        slots = marks & self.mask
        return self.held[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8) & 1 == 1


def _frequent_runs(frequent: Bitmap) -> Callable:
    """Word ids of some texts at a time in one row, with a break for rare words and where a piece ends."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, TASK_TEXTS) for b in batches for at in range(0, b.num_rows, TASK_TEXTS)):
            ids = batch.column("ids").flatten().to_numpy().view(np.uint64)
            ids = ids[ids != NOTHING]
            ids = np.where(frequent.has(ids), ids, np.uint64(BREAK))
            word = np.concatenate([[False], ids != BREAK, [False]])
            ids = ids[(word[1:-1] & (word[:-2] | word[2:])) | (~word[1:-1] & word[:-2])]
            for start in range(0, len(ids), TASK_PHRASES):  # neighbouring rows overlap by the longest phrase less a word
                yield pa.record_batch([pa.array([ids[start:start + TASK_PHRASES + MAX_WORDS - 1].view(np.int64)]),
                                       pa.array([min(TASK_PHRASES, len(ids) - start)], pa.int64())], names=["ids", "own"])
    return run


def _phrases_at(ids: np.ndarray, own: int, length: int, shorter: Bitmap | None) -> np.ndarray:
    """Permuted phrases of ``length`` words that start among the first ``own`` ids and may be frequent."""
    def runs(n: int) -> np.ndarray:
        return np.lib.stride_tricks.sliding_window_view(ids, n) if len(ids) >= n else np.zeros((0, n), np.uint64)

    whole = (runs(length) != BREAK).all(1)
    whole[own:] = False
    at = np.flatnonzero(whole)
    if shorter is not None:
        for step in (0, 1):
            at = at[shorter.has(permuted(runs(length - 1)[at + step].T)[0])]
    return permuted(runs(length)[at].T)


def _filters(length: int, shorter: Bitmap | None, quotient_bits: int) -> Callable:
    """Filter rows of the phrases of ``length`` words in some runs of word ids."""
    def rows(held: list[np.ndarray]) -> pa.RecordBatch:
        entries = np.concatenate(held, axis=1)
        entries, counts = merged(entries, np.ones(entries.shape[1], np.int64))
        quotient = (entries[0] >> np.uint64(63 - quotient_bits) >> np.uint64(1)).astype(np.int64)
        starts = np.flatnonzero(np.diff(quotient, prepend=-1))
        ends = [*starts[1:], len(quotient)]
        return pa.record_batch([
            pa.array(quotient[starts]),
            pa.array([entries[:, a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
            pa.array([counts[a:b].astype(np.uint32).tobytes() for a, b in zip(starts, ends)], pa.binary())],
            names=["quotient", "entries", "counts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for ids, own in zip(batch.column("ids"), batch.column("own").to_pylist()):
                held.append(_phrases_at(ids.values.to_numpy().view(np.uint64), own, length, shorter))
                size += held[-1].shape[1]
                if size >= TASK_PHRASES:
                    yield rows(held)
                    held, size = [], 0
        if size:
            yield rows(held)
    return run


def _frequent(length: int, min_count: int) -> Callable[[pa.Table], pa.Table]:
    """Merge one row of all filters and keep the frequent phrases."""
    def run(rows: pa.Table) -> pa.Table:
        entries = np.concatenate([np.frombuffer(e.as_buffer(), np.uint64).reshape(length, -1)
                                  for e in rows.column("entries")], axis=1)
        counts = np.concatenate([np.frombuffer(c.as_buffer(), np.uint32) for c in rows.column("counts")])
        entries, counts = merged(entries, counts.astype(np.int64))
        entries, counts = entries[:, counts >= min_count], counts[counts >= min_count]
        ids = np.ascontiguousarray(restored(entries).T).view(np.int64).reshape(-1)
        ends = np.arange(0, len(ids) + 1, length, dtype=np.int32)
        return pa.table({"ids": pa.ListArray.from_arrays(pa.array(ends), pa.array(ids)),
                         "a": pa.array(counts), "mark": pa.array(entries[0].view(np.int64))})
    return run


def word_counts(docs: DataFrame) -> DataFrame:
    """lang, word, a (occurrences) and id, which is another for each word of each language."""
    found = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
                        F.explode(_tokens("text")).alias("word"))
    words = staged(found.where("word not in ('', '\\n')").groupBy("lang", "word").agg(F.count("*").alias("a")), "words")
    seed = 0
    while True:
        named = words.withColumn("id", F.xxhash64(F.lit(seed), "lang", "word"))
        shared = named.groupBy("id").count().where(F.col("count") > 1).select("id")
        if shared.union(named.where(F.col("id").isin(BREAK, NOTHING)).select("id")).isEmpty():
            return named.withColumn("seed", F.lit(seed))
        seed += 1


def frequent_phrases(docs: DataFrame, words: DataFrame, min_count: int = MIN_COUNT,
                     max_words: int = MAX_WORDS) -> DataFrame:
    """ids and a (occurrences) of all phrases of 2 to ``max_words`` words with at least ``min_count``."""
    if max_words > MAX_WORDS:
        raise ValueError(f"phrases have at most {MAX_WORDS} words")
    common = words.where(F.col("a") >= min_count)
    seed, total = words.agg(F.coalesce(F.max("seed"), F.lit(0)), F.coalesce(F.sum("a"), F.lit(0))).first()
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("und"))
    ids = F.transform(_tokens("text"), lambda w: F.when(w == "", F.lit(NOTHING).cast("long")).when(
        w == "\n", F.lit(BREAK).cast("long")).otherwise(F.xxhash64(F.lit(seed), lang, w)))
    runs = staged(docs.select(ids.alias("ids")).mapInArrow(
        _frequent_runs(Bitmap(common.select(F.col("id").alias("mark")))), "ids array<long>, own long"), "word-runs")
    levels, shorter = [], None
    for length in range(2, max_words + 1):
        filters = runs.mapInArrow(_filters(length, shorter, (total // ROW_PHRASES).bit_length()),
                                  "quotient long, entries binary, counts binary")
        levels.append(staged(filters.groupBy("quotient").applyInArrow(
            _frequent(length, min_count), "ids array<long>, a long, mark long"), "phrases"))
        if length < max_words:
            shorter = Bitmap(levels[-1])
    return reduce(DataFrame.union, levels).select("ids", "a")


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS,
                 top: int = TOP, cover_percent: int = 100) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n, score.

    A-Z count as lower case.  Texts are cut into pieces at ``.,;:!?`` and line ends, pieces
    into words at spaces and tabs, and a phrase is ``a`` times some neighbouring words of a
    piece, ``min_count`` times at least.  Cutting it in two parts that occur ``l`` and ``r``
    times among ``n`` words gives the score 1000 a n / (l r), rounded down; the cut with the
    lowest score counts, the first of them on ties.  A phrase is left out if ``cover_percent``
    or more of its occurrences lie in one longer phrase.

    A null language is ``und``; a null text has no words.  Rows with the same id all
    count.  Ties in score go to the more frequent phrase, then by the bytes of its text.
    """
    words = word_counts(docs)
    phrases = frequent_phrases(docs, words, min_count, max_words)
    parts = phrases.union(words.where(F.col("a") >= min_count).select(F.array("id"), "a"))

    longer = (phrases.where(F.size("ids") > 2)
              .select(F.explode(F.expr("array(slice(ids, 1, size(ids) - 1), slice(ids, 2, size(ids) - 1))")).alias("ids"), "a")
              .groupBy("ids").agg(F.max("a").alias("inside")))
    alone = phrases.join(longer, "ids", "left").where(
        F.col("inside").isNull() | (F.col("inside") * 100 < F.col("a") * cover_percent)).select("ids", "a")

    spelt = (alone.select("ids", F.posexplode("ids").alias("place", "id"))
             .join(words.select("id", "lang", "word"), "id")
             .groupBy("ids").agg(F.first("lang").alias("lang"), F.array_sort(F.collect_list(F.struct("place", "word"))).alias("spelt"))
             .select("ids", "lang", F.array_join(F.col("spelt.word"), " ").alias("phrase")))
    sizes = words.groupBy("lang").agg(F.sum("a").alias("n"))
    score = F.expr("1000 * cast(a as decimal(17, 0)) * cast(n as decimal(15, 0))"
                   " div (cast(l as decimal(18, 0)) * cast(r as decimal(18, 0)))")
    cut = (alone.join(spelt, "ids").join(sizes, "lang")
           .withColumn("k", F.explode(F.expr("sequence(1, size(ids) - 1)")))
           .join(parts.select(F.col("ids").alias("left"), F.col("a").alias("l")), F.expr("slice(ids, 1, k) = left"))
           .join(parts.select(F.col("ids").alias("right"), F.col("a").alias("r")),
                 F.expr("slice(ids, k + 1, size(ids)) = right"))
           .groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
    return (cut.withColumn("rank", rank).where(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest phrases of all documents, per language."""
    return collocations(table(spark, tables_dir, "documents"))
