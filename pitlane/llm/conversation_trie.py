"""The prefix trie of conversations: which first turns they share, and what sharing saves.

A node stands for a sequence of first turns; the conversations that begin with it are its
members.  The trie is built by peeling from the greatest depth: the nodes there and the
conversations that end there are merged, the last turn is stripped, and what is left is
regrouped one level higher, so nodes are found and summed up in the same pass.

Equal conversations are merged first.  Branches of bounded size are then peeled whole, each
in one task.  Above them stand only nodes that very many different conversations share;
these are peeled level by level with grouped aggregation, which no hot node overloads.

Defined results: rows without a conversation id take no part; a null role or text is empty;
turns are ordered by their number (null first), role and text; an empty table has no nodes.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: A branch is peeled in one task unless it has both more turns and more different conversations.
BRANCH_TURNS, BRANCH_CONVERSATIONS = 20_000, 100

#: Ids that are joined to text at once.
_IDS = 256

#: Up to so many crowded nodes are broadcast.
_MOST_BROADCAST = 100_000

_NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"


def threads(conversations: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, and in turn order the ``digests`` of role and text and the texts' ``sizes`` in characters."""
    rows = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", *(F.coalesce(F.col(name), F.lit("")).alias(name) for name in ("role", "text")))
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text"))
    whole = F.concat(F.char_length("role").cast("string"), F.lit(":"), "role", "text").cast("binary")
    turn = F.struct(place.alias("place"), F.substring(F.sha2(whole, 256), 1, 32).alias("digest"), F.char_length("text").cast("long").alias("size"))
    ordered = rows.select("conv_id", turn.alias("turn")).groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return ordered.select("conv_id", F.col("turns.digest").alias("digests"), F.col("turns.size").alias("sizes"))


def _id_hashes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each thread's comma-joined ids, read in order, a part at a time."""
    thread, digest = None, hashlib.sha256()
    for batch in batches:
        done = []
        for own, ids in zip(batch.column("thread").to_pylist(), batch.column("ids").to_pylist(), strict=True):
            if own == thread:
                digest.update(b"," + ids.encode())
                continue
            if thread is not None:
                done.append((thread, digest.hexdigest()))
            thread, digest = own, hashlib.sha256(ids.encode())
        yield pa.record_batch({"thread": pa.array([t for t, _ in done], pa.string()), "ends": pa.array([d for _, d in done], pa.string())})
    if thread is not None:
        yield pa.record_batch({"thread": [thread], "ends": [digest.hexdigest()]})


def _distinct(conversations: DataFrame) -> DataFrame:
    """Equal conversations merged: ``digests``, ``sizes``, smallest ``conv_id``, their number and the hash of their ids."""
    named = conversations.withColumn("thread", F.sha2(F.array_join("digests", "").cast("binary"), 256))
    parts = named.groupBy("thread", F.floor(F.col("conv_id") / _IDS).alias("part")).agg(
        F.first("digests").alias("digests"), F.first("sizes").alias("sizes"), F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    hashes = parts.select("thread", "part", "ids").repartition("thread").sortWithinPartitions("thread", "part").mapInArrow(_id_hashes, "thread string, ends string")
    merged = parts.groupBy("thread").agg(
        F.first("digests").alias("digests"), F.first("sizes").alias("sizes"), F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"))
    return merged.join(hashes, "thread").drop("thread")


@dataclass
class Node:
    """A node while it is peeled, with the prefixes and text sizes of one of its members."""

    prefixes: list[bytes]
    sizes: list[int]
    above: list[dict] | None
    conv_id: int
    n_convs: int = 0
    saved: int = 0
    leaves: int = 0
    ends: str = hashlib.sha256().hexdigest()
    children: list[Node] = field(default_factory=list)

    def row(self, depth: int, parent: int | None, above: list[dict] | None = None) -> tuple:
        return self.conv_id, depth, parent, self.n_convs, len(self.children), self.leaves, self.saved, self.ends, above


def peel(table: pa.Table) -> pa.Table:
    """All nodes of some branches, given the different conversations of each.

    ``depth`` is that of the branch's top, ``top`` names it and ``above`` are the nodes over it.
    """
    ended: dict[int, list[tuple[int, Node]]] = defaultdict(list)
    for row in table.to_pylist():
        prefixes = [b""] * row["depth"] + [row["top"].encode()]
        for digest in row["digests"][row["depth"]:]:
            prefixes.append(hashlib.blake2b(prefixes[-1] + digest.encode(), digest_size=16).digest())
        own = Node(prefixes, row["sizes"], row["above"], row["conv_id"], row["n_convs"], ends=row["ends"])
        ended[len(row["digests"])].append((row["depth"], own))
    out, survivors = [], []
    for depth in range(max(ended, default=-1), -1, -1):
        nodes: dict[bytes, tuple[int, Node]] = {}
        for top, conversation in ended[depth]:
            nodes[conversation.prefixes[depth]] = top, conversation  # different conversations end at different nodes
        for top, child in survivors:
            _, node = nodes.setdefault(child.prefixes[depth], (top, Node(child.prefixes, child.sizes, child.above, child.conv_id)))
            node.children.append(child)
            node.conv_id = min(node.conv_id, child.conv_id)
            node.n_convs += child.n_convs
            node.leaves += child.leaves
            node.saved += child.saved
        survivors = []
        for top, node in nodes.values():
            node.leaves = node.leaves or 1
            node.saved += (node.n_convs - 1) * node.sizes[depth - 1] if depth else 0
            out += [child.row(depth + 1, node.conv_id) for child in node.children]
            if top < depth:
                survivors.append((top, node))
            else:
                out.append(node.row(depth, node.above[-1]["conv_id"] if node.above else None, node.above))
            for child in node.children:
                child.children = []
    names = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256", "above"]
    kinds = [pa.int64()] * 7 + [pa.string(), table.schema.field("above").type]
    return pa.table([pa.array(column, kind) for column, kind in zip(zip(*out, strict=True) if out else [[]] * 9, kinds, strict=True)], names)


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """All nodes of the trie over conversations as ``threads`` returns them.

    A node is named by ``conv_id``, its smallest member, and its ``depth``.  ``n_leaves``
    counts the childless nodes of its subtree, ``saved_tokens`` the characters there that need
    not be stored again for further members, and ``ends_sha256`` identifies the
    conversations that end at the node: it is the hash of their ids, ascending and joined by commas.
    """
    above = "array<struct<top:string,conv_id:bigint,size:bigint>>"
    level = _distinct(conversations).select("*", F.lit("").alias("top"), F.lit(0).alias("depth"), F.array().cast(above).alias("above")).checkpoint()
    turns = level.agg(F.sum(F.size("digests") + 1)).first()[0] or 0
    branches, ended = [], []
    for depth in range(turns):
        left = F.size("digests") - depth
        crowded = level.groupBy("top").agg(F.sum(left + 1).alias("turns"), F.count("*").alias("different"), F.min("conv_id").alias("_first")).where(
            (F.col("turns") > BRANCH_TURNS) & (F.col("different") > BRANCH_CONVERSATIONS)).select("top", "_first").checkpoint()
        number = crowded.count()
        if not number:
            break
        told = level.join(F.broadcast(crowded) if number <= _MOST_BROADCAST else crowded, "top", "left")
        size = F.get("sizes", F.lit(depth - 1)) if depth else F.lit(0).cast("long")
        node = F.struct("top", F.col("_first").alias("conv_id"), size.alias("size"))
        within = told.where("_first is not null").withColumn("above", F.concat("above", F.array(node)).cast(above)).drop("_first")
        branches.append(told.where("_first is null").drop("_first"))
        ended.append(within.where(left == 0))
        next_top = F.substring(F.sha2(F.concat("top", F.get("digests", F.lit(depth))).cast("binary"), 256), 1, 32)
        level = within.where(left > 0).withColumn("top", next_top).withColumn("depth", F.lit(depth + 1)).checkpoint()
    branches.append(level)

    whole = branches[0]
    for more in branches[1:]:
        whole = whole.unionByName(more)
    tasks = max(1, -(-turns // BRANCH_TURNS))
    peeled = whole.groupBy(F.pmod(F.xxhash64("top"), F.lit(tasks)).alias("task")).applyInArrow(
        lambda table: peel(table.drop_columns("task") if "task" in table.column_names else table), f"{_NODE}, above {above}")
    if not ended:
        return peeled.drop("above")
    peeled = peeled.checkpoint()

    nodes = peeled.drop("above")
    columns = ["above", "conv_id", "n_convs", "n_leaves", "saved_tokens", "ends_sha256", "child"]
    none = F.lit(None).cast("string")
    children = peeled.where("size(above) > 0").withColumn("ends_sha256", none).withColumn("child", F.lit(1)).select(*columns)
    for depth in range(len(ended) - 1, -1, -1):
        closed = ended[depth].select("above", "conv_id", "n_convs", F.lit(0).cast("long").alias("n_leaves"), F.lit(0).cast("long").alias("saved_tokens"),
                                     F.col("ends").alias("ends_sha256"), F.lit(0).alias("child"))
        here = F.size("above") == depth + 1
        grouped = children.where(here).unionByName(closed).groupBy("above").agg(
            F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.sum("child").alias("n_children"), F.sum("n_leaves").alias("n_leaves"),
            F.sum("saved_tokens").alias("below"), F.max("ends_sha256").alias("ends"))
        merged = grouped.select(
            "*", F.lit(depth).cast("long").alias("depth"), F.get("above", F.lit(depth - 1))["conv_id"].alias("parent_conv_id") if depth else F.lit(None).cast("long").alias("parent_conv_id"),
            (F.col("below") + (F.col("n_convs") - 1) * F.get("above", F.lit(depth))["size"]).alias("saved_tokens"),
            F.coalesce("ends", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")).checkpoint()
        nodes = nodes.unionByName(merged.select(*nodes.columns))
        stripped = merged.withColumn("above", F.slice("above", 1, depth)).withColumn("ends_sha256", none).withColumn("child", F.lit(1))
        children = children.where(~here).unionByName(stripped.select(*columns))
    return nodes
