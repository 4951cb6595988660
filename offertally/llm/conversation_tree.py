"""The tree of shared beginnings of conversations, with totals for every branch.

Conversations that start with the same turns share a path from the root, so the
tree tells how much of a corpus a model could read once instead of many times.

Totals of whole branches are added up by centroid decomposition.  A component of
the tree is split at its centroid, the deepest node that holds more than half of
the component's turns: all that lies under it is added up once and credited to the
nodes between it and the component's top.  What remains are components of at most
half the size, which are split in turn.  So the number of rounds grows with the
logarithm of the corpus, however long or lopsided its conversations are.  Components
of a bounded size are finished inside tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offertally.llm.staging import staged

BLOCK_BITS = 16
TASK_TURNS = 20_000
NODE = "struct<a: long, b: long>"


def _root() -> Column:
    return F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))


def _running(rows: DataFrame, block: Column, order: list, values: dict[str, Column]) -> DataFrame:
    """Add running aggregates along each conversation, and the number of its turns as ``turns``.

    Rows are added up in blocks, so that a very long conversation is no single task's work.
    """
    rows = rows.withColumn("_block", block)
    blocks = rows.groupBy("conv_id", "_block").agg(F.count("*").alias("_n"), *[v.alias(f"_{k}") for k, v in values.items()])
    whole = Window.partitionBy("conv_id")
    before = whole.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    merge = {k: (F.sum if k == "place" else F.bit_xor)(f"_{k}").over(before) for k in values}
    blocks = blocks.select("conv_id", "_block", F.sum("_n").over(whole).alias("turns"),
                           *[F.coalesce(v, F.lit(0)).alias(f"_{k}") for k, v in merge.items()])
    inside = Window.partitionBy("conv_id", "_block").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.select("*", *[v.over(inside).alias(k) for k, v in values.items()])
    both = {k: F.col(k) + F.col(f"_{k}") if k == "place" else F.col(k).bitwiseXOR(F.col(f"_{k}")) for k in values}
    return rows.drop("turns").join(blocks, ["conv_id", "_block"]).withColumns(both).drop("_block", *[f"_{k}" for k in values])


def numbered(turns: DataFrame) -> DataFrame:
    """conv_id, place (from 1), turns (in all), role and text of every turn, null role or text being empty.

    Turns come in the order of ``turn``, null first; ties in the order of role and text.
    Rows with a null conv_id are left out.
    """
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")])
    block = F.coalesce(F.shiftright("turn", BLOCK_BITS), F.lit(-2**62))
    return _running(rows, block, [F.asc_nulls_first("turn"), "role", "text"], {"place": F.count("*")}).drop("turn")


def prefix_paths(turns: DataFrame) -> DataFrame:
    """The node after every turn: conv_id, depth, node, parent, bytes (of the text) and left (turns from here on).

    A node is known by 128 bits that depend on all turns up to it and on their places.
    """
    marks = numbered(turns).select(
        "conv_id", "place", "turns", F.octet_length("text").cast("long").alias("bytes"),
        F.xxhash64("place", "role", "text").alias("own_a"), F.xxhash64(F.lit("b"), "place", "role", "text").alias("own_b"))
    rows = _running(marks.withColumnRenamed("place", "depth"), F.shiftright("depth", BLOCK_BITS), ["depth"],
                    {"a": F.bit_xor("own_a"), "b": F.bit_xor("own_b")})
    return rows.select(
        "conv_id", "depth", F.struct("a", "b").alias("node"),
        F.struct(F.col("a").bitwiseXOR(F.col("own_a")).alias("a"), F.col("b").bitwiseXOR(F.col("own_b")).alias("b")).alias("parent"),
        "bytes", (F.col("turns") - F.col("depth") + 1).alias("left"))


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 over the id lists of each node, whose rows follow one another in order."""
    node, digest = None, None
    for batch in batches:
        done = []
        for a, b, ids in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "ids"))):
            if (a, b) == node:
                digest.update(b"," + ids.encode())
                continue
            if node:
                done.append((*node, digest.hexdigest()))
            node, digest = (a, b), hashlib.sha256(ids.encode())
        yield _digests(done)
    if node:
        yield _digests([(*node, digest.hexdigest())])


def _digests(rows: list[tuple]) -> pa.RecordBatch:
    a, b, digest = zip(*rows) if rows else ((), (), ())
    return pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(digest, pa.string())],
                           names=["a", "b", "ends_sha256"])


def ends(members: DataFrame) -> DataFrame:
    """node and ends_sha256 for rows of (node, conv_id): the hash of the ids in order, joined by commas.

    Ids are joined in ranges of 65,536 first, so a node at which very many
    conversations end reaches its last task as a few long texts, hashed one by one.
    """
    parts = (members.groupBy("node", F.shiftright("conv_id", 16).alias("part"))
             .agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))
    return (parts.select("node.a", "node.b", "part", "ids").repartition("a", "b").sortWithinPartitions("a", "b", "part")
            .mapInArrow(_joined_ids, "a long, b long, ends_sha256 string")
            .select(F.struct("a", "b").alias("node"), "ends_sha256"))


def _finish(rows: pa.Table) -> pa.Table:
    """Add up small components from the bottom to the top, many at a time."""
    rows = rows.combine_chunks()
    keys = {c: np.rec.fromarrays([rows.column(f"{c}_{x}").to_numpy() for x in "ab"], names="a,b") for c in ("node", "parent")}
    order = np.argsort(keys["node"])
    above = order[np.minimum(np.searchsorted(keys["node"][order], keys["parent"]), len(order) - 1)]
    depth, top = rows.column("depth").to_numpy(), rows.column("is_top").to_numpy(zero_copy_only=False)
    sums = np.stack([rows.column(c).to_numpy() for c in ("leaf", "saved")])
    by_depth = np.argsort(-depth, kind="stable")
    for level in np.split(by_depth, np.flatnonzero(np.diff(depth[by_depth])) + 1):
        level = level[~top[level]]
        np.add.at(sums, (slice(None), above[level]), sums[:, level])
    return pa.table({"node": pa.StructArray.from_arrays([rows.column(f"node_{x}").combine_chunks() for x in "ab"], ["a", "b"]),
                     "n_leaves": rows.column("leaves").to_numpy() + sums[0], "saved": rows.column("saving").to_numpy() + sums[1]})


def branch_totals(nodes: DataFrame, paths: DataFrame, task_turns: int = TASK_TURNS) -> DataFrame:
    """node, n_leaves and saved, added up over everything under each node, itself included.

    ``nodes`` has node, parent, depth, conv_id (of any conversation through it), weight
    (turns under it, repeats counted), and the values leaf and saved.  ``paths`` tells the
    node of each conversation at each depth.
    """
    state = nodes.select(
        "*", _root().alias("top"), F.lit(0).cast("long").alias("leaves"), F.lit(0).cast("long").alias("saving"), F.lit(True).alias("open"))
    columns = state.columns
    steps = paths.select("conv_id", F.col("depth").alias("below"), F.col("node").alias("step"), F.col("parent").alias("above"))
    while True:
        large = state.where(F.col("open") & (F.col("node") == F.col("top")) & (F.col("weight") > task_turns)).select(
            "top", F.col("weight").alias("whole"))
        if large.isEmpty():
            break
        on_path = F.col("open") & (2 * F.col("weight") > F.col("whole"))
        centres = state.join(large, "top").where(on_path).groupBy("top", "whole").agg(
            F.max_by(F.struct("node", "depth", "weight"), "depth").alias("centre"))
        inside = F.col("open") & (F.col("depth") > F.col("centre.depth"))
        split = staged(
            state.join(centres, "top", "left").withColumn("below", F.when(inside, F.col("centre.depth") + 1))
            .join(steps, ["conv_id", "below"], "left")
            .withColumn("new_top", F.when(F.col("above") == F.col("centre.node"), F.col("step")))
            .select(*columns, "whole", "centre", "new_top"), "branches")
        is_centre = F.col("open") & (F.col("node") == F.col("centre.node"))
        under = split.where(is_centre | F.col("new_top").isNotNull()).groupBy("top").agg(
            F.sum("leaf").alias("more_leaves"), F.sum("saved").alias("more_saved"))
        credited = F.coalesce(on_path, F.lit(False))
        state = split.join(under, "top", "left").withColumns({
            "leaves": F.col("leaves") + F.when(credited, F.col("more_leaves")).otherwise(0),
            "saving": F.col("saving") + F.when(credited, F.col("more_saved")).otherwise(0),
            "weight": F.col("weight") - F.when(credited, F.col("centre.weight")).otherwise(0),
            "open": F.col("open") & ~F.coalesce(is_centre, F.lit(False)),
            "top": F.coalesce("new_top", "top")}).select(columns)
    state = staged(state, "branches")
    groups = 1 + state.where("open").count() // task_turns
    rest = (state.where("open").select(
        "node.*", F.col("parent.a").alias("parent_a"), F.col("parent.b").alias("parent_b"), "depth", "leaf", "saved",
        "leaves", "saving", (F.col("node") == F.col("top")).alias("is_top"),
        F.pmod(F.xxhash64("top"), F.lit(groups)).alias("batch"))
        .withColumnsRenamed({"a": "node_a", "b": "node_b"}))
    return (rest.groupBy("batch").applyInArrow(_finish, f"node {NODE}, n_leaves long, saved long")
            .union(state.where("not open").select("node", "leaves", "saving")))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, task_turns: int = TASK_TURNS) -> DataFrame:
    """One row per different beginning of a conversation, the empty one included.

    ``turns`` has conv_id, turn, role and text; ``conversations`` may name further
    conv_ids, which have no turns.  How turns are ordered is told at ``numbered``.
    Returns

    - conv_id, the smallest one that starts this way, and depth, the number of turns;
    - parent_conv_id, the same for the beginning that is one turn shorter (root: null);
    - n_convs, how many conversations start this way, and n_children, how they go on;
    - n_leaves, the beginnings under this one, or it itself, that nothing follows;
    - saved_bytes, text bytes under this one, its own last turn included, that repeat others;
    - ends_sha256, the hash of the ids of the conversations that end here.

    Without conversations there are no rows.
    """
    ids = turns.select(F.col("conv_id").cast("long").alias("conv_id"))
    if conversations is not None:
        ids = ids.union(conversations.select(F.col("conv_id").cast("long")))
    ids = ids.where("conv_id is not null").distinct()
    paths = staged(prefix_paths(turns), "paths")
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    root = (ids.select("conv_id", one.alias("convs"), none.alias("turns")).union(paths.select("conv_id", none, one))
            .agg(F.min("conv_id").alias("conv_id"), F.sum("convs").alias("n_convs"), F.sum("turns").alias("n_turns"))
            .where("n_convs > 0").select(_root().alias("node"), F.lit(None).cast(NODE).alias("parent"), none.alias("depth"), "conv_id",
                    "n_convs", none.alias("bytes"), (F.col("n_turns") + F.col("n_convs")).alias("weight")))
    nodes = staged(paths.groupBy("node").agg(
        F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        F.count("*").alias("n_convs"), F.first("bytes").alias("bytes"), F.sum("left").alias("weight")).union(root), "nodes")
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    tree = staged(nodes.join(children, "node", "left").join(
        nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")), "parent", "left")
        .withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long"))), "tree")
    valued = tree.select("node", "parent", "depth", "conv_id", "weight", (F.col("n_children") == 0).cast("long").alias("leaf"),
                         ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved"))
    totals = branch_totals(valued, paths, task_turns)
    silent = ids.join(paths.select("conv_id").distinct(), "conv_id", "left_anti").select(_root().alias("node"), "conv_id")
    ended = ends(paths.where(F.col("left") == 1).select("node", "conv_id").union(silent))
    return (tree.join(totals, "node").join(ended, "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved").alias("saved_bytes"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")))
