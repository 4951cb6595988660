"""Mix sources to target weights by thresholds on a hash of each document.

Every document gets a fixed 60-bit hash.  A source's share is met by taking its
documents below a threshold hash; to find the threshold, words are summed per
source and hash bucket, and only the bucket in which the budget runs out is
split further.  Nothing is sorted, and a rerun takes the same documents.

A source may be asked for more words than it has.  Then its documents repeat:
all of them as often as the target holds the whole source, and those below the
threshold once more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offertally.llm.staging import staged, table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHT_CYCLE = 3
MAX_REPEATS = 3
LEVEL_BITS = 12
HASH_BITS = 60


def cycled_weights(sources: DataFrame, cycle: int = WEIGHT_CYCLE) -> DataFrame:
    """Add ``weight`` 1, 2, ... ``cycle``, repeating, over the sources by code point, null last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    return sources.withColumn("weight", (F.row_number().over(order) - 1) % cycle + 1)


def source_targets(sources: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``target``: each source's share of all words by ``weight``, at most ``max_repeats`` times its size.

    What a full source cannot take goes to the others by weight.  The result is
    the level L at which the sum of min(L * weight, cap) is the total; going
    through the sources in order of cap / weight, the first that is not filled
    at the level left for it fixes L.  ``sources`` has one row per source.
    """
    cap = F.lit(max_repeats) * F.col("source_size")
    everything = Window.partitionBy()
    filling = Window.orderBy(F.col("fills_at"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    after = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0))
    return (sources.withColumn("cap", cap).withColumn("fills_at", F.col("cap") / F.col("weight"))
            .withColumn("level_here", left / F.sum("weight").over(after))
            .withColumn("level", F.max(F.when(F.col("fills_at") >= F.col("level_here"),
                                              F.col("level_here"))).over(everything))
            .withColumn("target", F.least(F.col("cap").cast("double"),
                                          F.coalesce(F.col("level"), F.lit(0.0)) * F.col("weight")))
            .select("source", "source_size", "weight", "target"))


def _thresholds(sizes: DataFrame, budgets: DataFrame) -> DataFrame:
    """Per source the hash up to which documents are taken to meet ``budget`` words most closely.

    Each level sums the words of one stretch of hashes in 4096 buckets, keeps
    the buckets that fit into what is left of the budget, and hands the first
    that doesn't fit to the next level.  At the last level a bucket holds one
    document or identical rows, taken if that comes nearer to the budget.
    """
    found = budgets.select("source", F.lit(0).cast("long").alias("threshold"),
                           F.col("budget").alias("left"))
    for shift in range(HASH_BITS - LEVEL_BITS, -1, -LEVEL_BITS):
        same = F.col("s.source").eqNullSafe(F.col("f.source"))
        inside = F.shiftright(F.col("s.hash"), shift + LEVEL_BITS) == F.shiftright(
            F.col("f.threshold"), shift + LEVEL_BITS)
        buckets = (sizes.alias("s").join(found.alias("f"), same & inside)
                   .groupBy("s.source", F.shiftright("s.hash", shift).alias("bucket"))
                   .agg(F.sum("s.size").alias("words")))
        running = Window.partitionBy("source").orderBy("bucket")
        sums = buckets.withColumn("upto", F.sum("words").over(running))
        over = F.col("b.upto") - F.when(F.lit(shift == 0), F.col("b.words") / 2).otherwise(0) > F.col("f.left")
        found = (found.alias("f").join(sums.alias("b"), F.col("b.source").eqNullSafe(F.col("f.source")), "left")
                 .groupBy("f.source", "f.threshold", "f.left")
                 .agg(F.min(F.when(over, F.col("b.bucket"))).alias("edge"),
                      F.max(F.when(~over, F.col("b.upto"))).alias("used"))
                 .select("source",
                         F.coalesce(F.shiftleft("edge", shift),
                                    F.shiftleft(F.shiftright("threshold", shift + LEVEL_BITS) + 1,
                                                shift + LEVEL_BITS)).alias("threshold"),
                         (F.col("left") - F.coalesce("used", F.lit(0))).alias("left")))
        found = staged(found, "mixture-thresholds")
    return found.select("source", "threshold")


def _hash() -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit("mix"), "doc_id", "text"), 64 - HASH_BITS)


def _sizes(docs: DataFrame) -> DataFrame:
    """Id, source, words and hash of every row."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return staged(docs.select("doc_id", "source", size.alias("size"), _hash().alias("hash")), "mixture-sizes")


def mix_plan(sizes: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Per source: source_size, target, how often it is taken whole, and the hash below which once more."""
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    plan = source_targets(cycled_weights(sources), max_repeats)
    plan = staged(plan.withColumn("passes", F.when(
        F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)), "mixture-targets")
    budgets = plan.select("source", (F.col("target") - F.col("passes") * F.col("source_size")).alias("budget"))
    once_more = F.when(F.col("passes") < max_repeats, F.col("threshold")).otherwise(0)
    return plan.alias("p").join(
        _thresholds(sizes, budgets).alias("t"), F.col("p.source").eqNullSafe(F.col("t.source"))
    ).select("p.*", once_more.alias("threshold"))


def _planned(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Join rows that have a source and a hash to their source's plan and add ``copies``."""
    return (rows.alias("d").join(plan.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source")))
            .select("d.*", "p.source_size", "p.target",
                    (F.col("p.passes") + (F.col("d.hash") < F.col("p.threshold")).cast("int")).cast("int").alias("copies")))


def mix(docs: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Decide how often the mix takes each document.

    Returns one row per input row: doc_id, source, size, source_size, target,
    copies and taken (``size * copies``).  A null or empty text has size 0 and
    adds nothing; a null source is a source of its own.  Rows that are equal in
    id and text are taken or left together.  Columns of ``docs`` other than
    doc_id, source and text are not read.
    """
    sizes = _sizes(docs)
    return _planned(sizes, mix_plan(sizes, max_repeats)).drop("hash").withColumn("taken", F.col("size") * F.col("copies"))


def take_mix(docs: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as :func:`mix` takes it."""
    plan = mix_plan(_sizes(docs), max_repeats)
    rows = docs.select("source", _hash().alias("hash"), F.struct("*").alias("row"))
    return (_planned(rows, plan).where("copies > 0")
            .select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")).select("row.*"))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mix over all documents: how many words it takes from each."""
    return mix(table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies")
