"""The tree of all conversations that share their first turns, with what training on each shared turn once would save.

Each distinct sequence of first turns is a node, below the node with one turn less. A node is known by a 128-bit digest of its
sequence, so that texts leave the scan only as hashes and lengths.

Numbers of a whole subtree are summed in two steps. Every task takes whole conversations and gives each distinct digest among
them a slot of a flat table, by a hash without collisions. It scatters what each node adds into arrays, then adds every slot to
its parent's, the deepest first. A node's partial sums from all tasks are then added up, so a first turn that a third of all
conversations share costs each task one row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratescope.llm.staging import stage
from ratescope.llm.words import mix

NODE = ["high", "low"]
_TABLE_ROWS = 1_000_000  # turns that share a table; a longer conversation has one of its own


def node_slots(high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, int]:
    """A slot for every row, the same for equal digests and another for different ones, and the number of slots.

    The slots have no gaps. Rows are thrown into a table as large as their number; each place keeps one of its rows, and all rows
    with exactly that row's digest are settled. The others are thrown again, with another hash.
    """
    high, low = high.astype(np.uint64), low.astype(np.uint64)
    slots, rest, used, throw = np.empty(len(high), np.int64), np.arange(len(high)), 0, 0
    while len(rest):
        place = (mix(high[rest] ^ mix(low[rest] + np.uint64(throw))) % np.uint64(len(rest))).astype(np.int64)
        keeper = np.full(len(rest), -1)
        keeper[place] = rest
        kept = keeper[place]
        settled = (high[kept] == high[rest]) & (low[kept] == low[rest])
        number = np.cumsum(keeper >= 0) - 1 + used
        slots[rest[settled]] = number[place[settled]]
        used += int((keeper >= 0).sum())
        rest, throw = rest[~settled], throw + 1
    return slots, used


def _subtree_sums(rows: pd.DataFrame) -> pd.DataFrame:
    """Sums over the subtrees of the nodes in ``rows``: whole conversations, each from its root on, and the nodes that add something."""
    slot, slots = node_slots(rows["high"].to_numpy(), rows["low"].to_numpy())
    depth = rows["depth"].to_numpy()
    at = np.empty(slots, np.int64)
    at[slot] = np.arange(len(rows))
    parent = np.full(slots, -1)
    below = np.flatnonzero(~rows["adds"].to_numpy() & (depth > 0))
    parent[slot[below]] = slot[below - 1]
    sums = {}
    for name in ("n_leaves", "saved_tokens"):
        sums[name] = np.zeros(slots, np.int64)
        np.add.at(sums[name], slot, rows[name].to_numpy())
    own = rows["adds"].to_numpy() & (depth > 0)
    sums["n_children"] = np.bincount(parent[slot[own]], minlength=slots)
    deepest_first = np.argsort(-depth[at], kind="stable")
    ends = np.flatnonzero(np.diff(depth[at][deepest_first])) + 1
    for level in np.split(deepest_first, ends)[:-1]:
        for name in ("n_leaves", "saved_tokens"):
            np.add.at(sums[name], parent[level], sums[name][level])
    return rows[NODE].iloc[at].assign(**sums)


def _in_tables(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Cuts rows in order of conversation into tables of whole ones."""
    waiting: list[pd.DataFrame] = []
    for frame in frames:
        waiting.append(frame)
        if sum(map(len, waiting)) >= _TABLE_ROWS:
            rows = pd.concat(waiting, ignore_index=True)
            start = int(rows["conv_id"].searchsorted(rows["conv_id"].iloc[-1]))
            if start:
                yield _subtree_sums(rows[:start].reset_index(drop=True))
            waiting = [rows[start:]]
    if waiting:
        yield _subtree_sums(pd.concat(waiting, ignore_index=True))


def _digest_ends(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of each node's sorted ids. Ids of a node pass by in order and are never held together."""
    node, digest = None, None
    for frame in frames:
        done = []
        keys = frame[NODE].to_numpy()
        starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)]) if len(keys) else []
        for a, b in zip(starts, [*starts[1:], len(keys)]):
            text = ",".join(map(str, frame["conv_id"].iloc[a:b].tolist())).encode()
            if node == tuple(keys[a]):
                digest.update(b"," + text)
                continue
            if node:
                done.append((*node, digest.hexdigest()))
            node, digest = tuple(keys[a]), hashlib.sha256(text)
        yield pd.DataFrame(done, columns=[*NODE, "ends_sha256"])
    if node:
        yield pd.DataFrame([(*node, digest.hexdigest())], columns=[*NODE, "ends_sha256"])


def _paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """A row for each conversation and depth from 0 on: the node's digest, its parent's, and its last text's bytes."""
    said = [F.coalesce(c, F.lit("")) for c in ("role", "text")]
    rows = turns.select("conv_id", F.lit(True).alias("said"), "turn", F.xxhash64(*said).alias("a"), F.xxhash64(F.lit(1), *said).alias("b"), F.octet_length(said[1]).cast("long").alias("n_bytes"))
    none = F.lit(0).cast("long")
    roots = conversations.select("conv_id").distinct().select("conv_id", F.lit(False).alias("said"), F.lit(None).cast(turns.schema["turn"].dataType).alias("turn"), none.alias("a"), none.alias("b"), none.alias("n_bytes"))
    by_turn = Window.partitionBy("conv_id").orderBy("said", F.asc_nulls_first("turn"), "a", "b")
    so_far = by_turn.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def digest(part: str) -> Column:
        return F.bit_xor(F.when(F.col("said"), F.xxhash64(part, "depth")).otherwise(none)).over(so_far)

    return (
        rows.unionByName(roots)
        .where(F.col("conv_id").isNotNull())
        .withColumn("depth", F.row_number().over(by_turn).cast("long") - 1)
        .withColumns({"high": digest("a"), "low": digest("b")})
        .withColumns({f"parent_{c}": F.lag(c).over(by_turn) for c in NODE} | {"ends": F.lead("depth").over(by_turn).isNull()})
        .select("conv_id", "depth", *NODE, *[f"parent_{c}" for c in NODE], "n_bytes", "ends")
    )


def conversation_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the tree of ``turns`` (conv_id, turn, role, text).

    Turns stand in order of ``turn``, null first and equal ones in a fixed order. A null role or text counts as an empty one, and a
    repeated row as a further turn. Rows without conv_id belong to no conversation and are left out. ``conversations`` may name
    conversations without turns in its conv_id; they end at the root. Without conversations there are no rows. Other columns are ignored.

    Columns: conv_id, the smallest id among the conversations that start with the node's turns (members); depth, the number of these
    turns; parent_conv_id, the same id of the node above, null for the root; n_convs, members; n_children; n_leaves, nodes without
    children in the subtree, the node included; saved_tokens, UTF-8 bytes of last texts in the subtree that are needless if each node is
    trained on once; ends_sha256, a digest of the sorted ids of members that end here.

    A conversation's turns are put in order by one task, and so are the ids of conversations that end at one node.
    """
    paths = stage(_paths(turns, turns if conversations is None else conversations), "conversation-paths")
    nodes = stage(
        paths.groupBy(*NODE).agg(
            F.min("conv_id").alias("conv_id"),
            F.count(F.lit(1)).alias("n_convs"),
            F.count_if("ends").alias("n_ends"),
            *[F.max(c).alias(c) for c in ("depth", "n_bytes", "parent_high", "parent_low")],
        ),
        "conversation-nodes",
    )
    # The smallest member of a node brings the node's own figures, and its path says to which nodes they are added.
    none = F.lit(0).cast("long")
    steps = paths.select("conv_id", "depth", *NODE, F.lit(False).alias("adds"), none.alias("n_leaves"), none.alias("saved_tokens"))
    figures = nodes.select(
        "conv_id", "depth", *NODE, F.lit(True).alias("adds"),
        (F.col("n_ends") == F.col("n_convs")).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("saved_tokens"),
    )
    sums = (
        steps.unionByName(figures)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "adds", "depth")
        .mapInPandas(_in_tables, "high long, low long, n_leaves long, saved_tokens long, n_children long")
        .groupBy(*NODE)
        .agg(*[F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")])
    )
    ends = (
        paths.where("ends").select(*NODE, "conv_id").repartition(*NODE).sortWithinPartitions(*NODE, "conv_id")
        .mapInPandas(_digest_ends, "high long, low long, ends_sha256 string")
    )
    above = nodes.select(F.col("high").alias("parent_high"), F.col("low").alias("parent_low"), F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.join(above, ["parent_high", "parent_low"], "left")
        .join(sums, NODE)
        .join(ends, NODE, "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
            F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
        )
    )
