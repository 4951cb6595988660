"""Statistics that stay right while offers are corrected or withdrawn.

The input is a log of offer versions, in any order and with repeats; an offer's highest
version holds.  Two queries follow each other:

1. Keyed state remembers each offer's version in force.  A higher one takes back what
   the old one had added (a row of weight -1) and adds its own values (weight 1),
   under another key if the key was corrected.  Offers share the state in groups, so
   that Python is called once per group and not once per offer.
2. A streaming ``groupBy`` adds these rows to the totals per key.  The totals are exact
   sums (see ``operators.exact_sums``), so what is taken back leaves no rounding error,
   and an infinite or undefined ratio leaves together with its offer.

Totals are never counted again from the offers, and groups without a new entry are not
read.  Both queries keep their place and
their state in their checkpoints.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from offertally.functions.measures import price_per_sqm
from offertally.functions.predicates import is_kept
from offertally.operators.aggregates import averages
from offertally.operators.exact_sums import exact_parts, exact_sums
from offertally.schema import DEFAULT_KEYS
from offertally.streaming.keyed_stream import packed, rocksdb_state, unpacked

MEASURES = ["price", "living_area"]
# The state of a job depends on this number: a checkpoint goes on only with the one it began with.
OFFER_GROUPS = 4096


class OfferVersions(StatefulProcessor):
    """The versions that hold in one group of offers, and what changes when higher ones come."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._held = handle.getValueState("held", "offers binary")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        new = pd.concat(list(rows), ignore_index=True).drop(columns="offer_group")
        new = new.sort_values("version", kind="stable").drop_duplicates("offer_id", keep="last")
        held = unpacked(self._held.get()[0]) if self._held.exists() else new.iloc[:0]
        at = pd.Index(held["offer_id"]).get_indexer(new["offer_id"])
        known = at >= 0
        higher = ~known
        higher[known] = new["version"].to_numpy()[known] > held["version"].to_numpy()[at[known]]
        if not higher.any():
            return
        new, replaced = new[higher], at[higher & known]
        moves = pd.concat([held.iloc[replaced].assign(weight=-1), new.assign(weight=1)])
        yield moves[moves["counts"]].drop(columns=["offer_id", "version", "counts"])
        self._held.update((packed(pd.concat([held.drop(index=held.index[replaced]), new], ignore_index=True)),))

    def close(self) -> None:
        pass


def start_changes(log: DataFrame, root: str, keys: Sequence[str] = DEFAULT_KEYS):
    """Turn a stream of offer versions into rows that come and go, under ``root/moves``.

    ``log`` has offer_id, version, withdrawn, the keys, price and living_area.  Offers
    without a price or an area never count, so they give no rows.
    """
    names = ", ".join(f"{k} string" for k in keys)
    offer = F.col("offer_id")
    no_id = F.lit(0).cast(log.schema["offer_id"].dataType)
    # Entries without an id are versions of one offer, in a group of its own.
    group = F.when(offer.isNull(), -1).otherwise(F.pmod(F.xxhash64(offer), F.lit(OFFER_GROUPS)))
    counts = ~F.coalesce("withdrawn", F.lit(False)) & F.col("price").isNotNull() & F.col("living_area").isNotNull()
    rows = log.select(group.alias("offer_group"), F.coalesce(offer, no_id).alias("offer_id"), "version", counts.alias("counts"),
                      *keys, *[F.col(c).cast("double").alias(c) for c in MEASURES])
    moves = rows.groupBy("offer_group").transformWithStateInPandas(
        OfferVersions(), f"{names}, price double, living_area double, weight long", "Append", "None")
    # pandas has one value for null and NaN; no null is left among the offers that count.
    moves = moves.withColumns({c: F.coalesce(c, F.lit(float("nan"))) for c in MEASURES})
    with rocksdb_state(log.sparkSession):
        return (moves.writeStream.format("parquet").option("path", f"{root}/moves")
                .option("checkpointLocation", f"{root}/checkpoint-moves").trigger(availableNow=True).start())


def start_totals(spark: SparkSession, root: str, keys: Sequence[str] = DEFAULT_KEYS, match: str = "any"):
    """Add the rows under ``root/moves`` to the totals; changed sums go to ``root/totals`` with their batch."""
    names = ", ".join(f"{k} string" for k in keys)
    moves = spark.readStream.schema(f"{names}, price double, living_area double, weight long").parquet(f"{root}/moves")
    measures = [F.col("price"), F.col("living_area"), price_per_sqm()]
    parts = exact_parts(moves.where(is_kept(match)), keys, measures, F.col("weight"))

    def write(changed: DataFrame, batch_id: int) -> None:
        changed.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(f"{root}/totals")

    return (parts.writeStream.outputMode("update").foreachBatch(write)
            .option("checkpointLocation", f"{root}/checkpoint-totals").trigger(availableNow=True).start())


def apply_changes(log: DataFrame, root: str, keys: Sequence[str] = DEFAULT_KEYS, match: str = "any") -> DataFrame:
    """Apply all new entries of the log and return the statistics per key that now hold.

    A batch that is repeated after a failure writes the same sums again, so of each sum
    the one of the latest batch counts.
    """
    start_changes(log, root, keys).awaitTermination()
    start_totals(log.sparkSession, root, keys, match).awaitTermination()
    held = log.sparkSession.read.parquet(f"{root}/totals").groupBy(*keys, "measure", "bucket").agg(
        F.max_by("amount", "batch_id").alias("amount"))
    totals = exact_sums(held, keys, ["sum_price", "sum_area", "sum_ratio"])
    return totals.select(*keys, *averages(totals))
