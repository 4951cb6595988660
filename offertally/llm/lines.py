"""Drop lines that many documents share, such as menus, licence notes and footers.

Every line is known by a 128-bit hash.  The hashes are dealt to tasks by range and
sorted by document and position, so that each task reads the lines in order and
keeps a line's first occurrence in every document.  A line that half of a corpus
shares is cut into slices by document, each of them sorted by its own task.  What
comes back is one small bitmap per document instead of its text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offertally.llm.staging import staged, table

MIN_CHARS = 20
MIN_DOCUMENTS = 3
BLANKS = " \t\n\x0b\f\r"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _lines(text: str) -> Column:
    return F.split(F.coalesce(F.col(text), F.lit("")), "\n", -1)


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("body"))


def keep_bitmaps(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Which lines stay, for every document that loses some: doc_id, body, keep.

    A line is compared without blanks at its ends and with A-Z in lower case.  If it
    then has at least ``min_chars`` characters and stands in at least
    ``min_documents`` documents, it stays only in the one with the largest doc_id.

    ``keep`` lists blocks of 64 lines in order, each with its number and a bit per
    line, set where the line stays.  Blocks that lose nothing are left out.  ``body``
    is the hash of the text, since rows that share an id may differ in text; they
    count as one document.  Rows with a null id neither count nor lose lines.
    """
    slices = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    line = F.btrim("line", F.lit(BLANKS))
    found = staged(_texts(docs).where("doc_id is not null")
                   .select("doc_id", "body", F.posexplode(_lines("text")).alias("place", "line"))
                   .where(F.char_length(line) >= min_chars)
                   .select("doc_id", "body", "place", F.translate(line, CAPITALS, CAPITALS.lower()).alias("line"))
                   .select(F.xxhash64("line").alias("high"), F.xxhash64(F.lit("low"), "line").alias("low"),
                           F.pmod(F.xxhash64("doc_id"), F.lit(slices)).alias("slice"), "doc_id", "body", "place"), "line-hashes")
    in_document = Window.partitionBy("high", "low", "slice", "doc_id").orderBy("place")
    whole_line = Window.partitionBy("high", "low")
    in_order = (found.repartitionByRange("high", "low", "slice")
                .sortWithinPartitions("high", "low", "slice", "doc_id", "place"))
    repeated = (in_order.withColumn("nth", F.row_number().over(in_document)).where("nth = 1")
                .groupBy("high", "low", "slice").agg(F.count("*").alias("documents"), F.max("doc_id").alias("last_id"))
                .select("high", "low", "slice", F.sum("documents").over(whole_line).alias("documents"),
                        F.max("last_id").over(whole_line).alias("last_id"))
                .where(F.col("documents") >= min_documents).drop("documents"))
    dropped = found.join(repeated, ["high", "low", "slice"]).where("doc_id < last_id")
    return (dropped.groupBy("doc_id", "body", F.expr("place div 64").alias("block"))
            .agg(F.bitwise_not(F.bit_or(F.expr("shiftleft(1L, place % 64)"))).alias("bits"))
            .groupBy("doc_id", "body").agg(F.array_sort(F.collect_list(F.struct("block", "bits"))).alias("keep")))


def _dense(keep: str) -> Column:
    """One number per block, those left out included up to the last listed one."""
    return F.expr(f"""flatten(transform({keep}, (x, i) -> concat(
        array_repeat(-1L, cast(x.block - if(i = 0, 0, {keep}[greatest(i - 1, 0)].block + 1) as int)), array(x.bits))))""")


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """doc_id, n_lines (before), n_dropped and the kept text of every row of ``docs``.

    Lines end at a line feed; a null or empty text is one empty line.  Which lines
    go is told at ``keep_bitmaps``; the others stay unchanged and in order.
    """
    bitmaps = keep_bitmaps(docs, min_chars, min_documents).withColumn("keep", _dense("keep"))
    stays = F.expr("filter(lines, (x, i) -> coalesce(getbit(get(keep, cast(i div 64 as int)), i % 64), 1) = 1)")
    return (_texts(docs).join(bitmaps, ["doc_id", "body"], "left")
            .select("doc_id", "keep", _lines("text").alias("lines"))
            .select("doc_id", F.size("lines").cast("long").alias("n_lines"),
                    F.when(F.col("keep").isNull(), F.col("lines")).otherwise(stays).alias("kept"))
            .select("doc_id", "n_lines", (F.col("n_lines") - F.size("kept")).alias("n_dropped"),
                    F.array_join("kept", "\n").alias("kept")))


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the lines it shares with others, as a digest."""
    return drop_repeated_lines(table(spark, tables_dir, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
