"""A trie of conversations by their turns, to see which beginnings they share.

A node is a distinct sequence of first turns; what its conversations share needs to be tokenized, stored
or computed once. The trie is built as a burst trie. Conversations that begin alike lie in a container
under their common node, the container's head. While a container is too large for one task, it is burst:
the turns that all of its conversations share become nodes at once, the last of them a new head, and the
next turn's id deals the conversations out to containers below it. The containers that remain are
sorted, and one sweep over the sorted rows finds their nodes.

A turn is known by its id, a hash of role and text with the text's length, so texts are read once. How
often containers are burst depends on how many times conversations part while still many, not on how
long they are. All conversations begin with a turn without text, the root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from habitscope.llm.store import map_batches, stored

#: A turn's id: 16 bytes of hash, and the number of code points in its text.
TURN = np.dtype([("a", ">u8"), ("b", ">u8"), ("size", ">u4")])
#: A container is burst when the ids of its conversations take more bytes.
CONTAINER_BYTES = 1 << 20

NODE_COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")
NODE = ", ".join(f"{name} long" for name in NODE_COLUMNS)


@dataclass
class Trie:
    """``nodes``, a row per node, and ``ends``: for each conversation (``conv_id``) the node of its last
    turn, by that node's ``node_conv_id`` and ``depth``."""

    nodes: DataFrame
    ends: DataFrame


def sequences(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Each conversation's turn ids in order, one after another, behind the root's."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    content = F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256)
    turn = F.concat(F.substring(content, 1, 32), F.lpad(F.hex(F.length(text)), 8, "0"))
    rows = turns.select("conv_id", F.struct("turn", turn.alias("id")).alias("t"))
    if ids is not None:
        rows = rows.unionByName(ids.select("conv_id", F.lit(None).cast(rows.schema["t"].dataType).alias("t")))
    # A struct's order has null first, and collect_list leaves out the null structs.
    joined = F.array_join(F.sort_array(F.collect_list("t"))["id"], "")
    rest = F.unhex(F.concat(F.lit("0" * 2 * TURN.itemsize), joined))
    return rows.where("conv_id is not null").groupBy("conv_id").agg(rest.alias("rest"))


def _turns(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The turns of a column of sequences, one after another, and the bounds of each row's."""
    bounds = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[bounds[0]:bounds[-1]].view(TURN)
    return data, (bounds - bounds[0]) // TURN.itemsize


def shared_turns(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many first turns each row shares with the row before it."""
    size = np.diff(bounds)
    row = np.repeat(np.arange(len(size)), size)
    place = np.arange(len(data)) - bounds[row]
    before = np.maximum(row - 1, 0)
    other = data[np.minimum(bounds[before] + place, len(data) - 1)]
    differs = (row == 0) | (place >= size[before]) | (other["a"] != data["a"]) | (other["b"] != data["b"]) | (other["size"] != data["size"])
    shared = size.copy()
    np.minimum.at(shared, row[differs], place[differs])
    return shared


def sweep(conv: np.ndarray, head: np.ndarray, data: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
    """The nodes of whole containers, whose rows are sorted by head and turns. ``parent`` is a node's index,
    or -1 right below the head; ``row`` is the first row that runs through a node, and ``end`` the node
    where each row ends."""
    size = np.diff(bounds)
    row = np.repeat(np.arange(len(size)), size)
    place = np.arange(len(data)) - bounds[row]
    shared = shared_turns(data, bounds)
    shared[1:][head[1:] != head[:-1]] = 0
    new = place >= shared[row]
    first = np.flatnonzero(new)
    # At each place, a turn that is not new belongs to the node that was last new there.
    order = np.argsort(place, kind="stable")
    node = np.empty(len(data), np.int64)
    node[order] = np.cumsum(new[order]) - 1
    index = np.empty(len(first), np.int64)
    index[node[first]] = np.arange(len(first))
    node = index[node]

    parent = np.where(place[first] > 0, node[first - 1], -1)
    convs = np.bincount(node, minlength=len(first))
    least = np.full(len(first), np.iinfo(np.int64).max)
    np.minimum.at(least, node, conv[row])
    children = np.bincount(parent[parent >= 0], minlength=len(first))
    # Nodes are in the order in which the rows bring them, so a subtree is a run of nodes: it ends with
    # the last node that the rows of its top bring.
    brought = np.append(0, np.cumsum(np.bincount(row[first], minlength=len(size))))
    after = brought[row[first] + convs]

    def below(values: np.ndarray) -> np.ndarray:
        sums = np.append(0, np.cumsum(values))
        return sums[after] - sums[:-1]

    return {"conv_id": least, "depth": place[first] + 1, "parent": parent, "n_convs": convs, "n_children": children, "n_leaves": below(children == 0),
            "saved_tokens": below((convs - 1) * data["size"][first].astype(np.int64)), "row": row[first], "end": node[bounds[1:] - 1]}


def _whole_containers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Sorted rows in tables that end where a container does."""
    waiting = []
    for batch in batches:
        key = batch.column("container").to_numpy()
        last = int(np.searchsorted(key, key[-1]))  # where the container starts that may go on
        if sum(b.nbytes for b in waiting) > CONTAINER_BYTES and (last or waiting[-1].column("container")[-1].as_py() != key[0]):
            yield pa.Table.from_batches([*waiting, batch.slice(0, last)])
            waiting, batch = [], batch.slice(last)
        waiting.append(batch)
    if waiting:
        yield pa.Table.from_batches(waiting)


def _swept(closed: DataFrame) -> DataFrame:
    """The nodes of all containers, each with the conversations that end there, and with ``head`` where it
    lies right below one."""
    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_containers(batches):
            conv, head, head_conv, head_depth = (rows[name].to_numpy() for name in ("conv_id", "head", "head_conv", "head_depth"))
            found = sweep(conv, head, *_turns(rows["rest"].combine_chunks()))
            row, parent = found["row"], found["parent"]
            top = parent < 0
            order = np.lexsort((conv, found["end"]))
            ends = pa.ListArray.from_arrays(pa.array(np.searchsorted(found["end"][order], np.arange(len(row) + 1)), pa.int32()), pa.array(conv[order]))
            found |= {"depth": found["depth"] + head_depth[row], "parent_conv_id": np.where(top, head_conv[row], found["conv_id"][parent])}
            yield pa.RecordBatch.from_arrays([*(pa.array(found[name]) for name in NODE_COLUMNS), pa.array(head[row], mask=~top), ends], [*NODE_COLUMNS, "head", "ends"])

    dealt = closed.repartition("container").sortWithinPartitions("container", "head", "rest")
    return stored(map_batches(dealt, nodes, f"{NODE}, head long, ends array<long>"), "trie-nodes")


def _common(extremes: DataFrame) -> DataFrame:
    """For each head, the turns that all of its conversations share: those that the first and the last in
    sorted order share."""
    def chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for first, last in zip(batch.column("first"), batch.column("last"), strict=True):
                data, bounds = _turns(pa.array([first.as_py(), last.as_py()], pa.binary()))
                found.append(data[:shared_turns(data, bounds)[1]])
            yield pa.RecordBatch.from_arrays([batch.column("head"), pa.array([c.tobytes() for c in found], pa.binary()), pa.array([int(c["size"].sum()) for c in found], pa.int64())], ["head", "chain", "chain_size"])

    return map_batches(extremes, chains, "head long, chain binary, chain_size long")


def _unrolled(heads: DataFrame) -> DataFrame:
    """The nodes of the turns that lead to each head."""
    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for h in batch.to_pylist():
                size = np.frombuffer(h["chain"], TURN)["size"].astype(np.int64)
                n, last = len(size), np.arange(len(size)) == len(size) - 1
                saved = h["saved_below"] + (h["n_convs"] - 1) * np.cumsum(size[::-1])[::-1]
                parent = pa.array([h["parent_conv_id"], *[h["conv_id"]] * (n - 1)], pa.int64())
                columns = [np.full(n, h["conv_id"]), h["head_depth"] + 1 + np.arange(n), parent, np.full(n, h["n_convs"]), np.where(last, h["n_children"], 1), np.full(n, h["n_leaves"]), saved]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], list(NODE_COLUMNS))

    return map_batches(heads, nodes, NODE)


def build_trie(turns: DataFrame, ids: DataFrame | None = None) -> Trie:
    """The trie of all conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    A conversation's turns are ordered by ``turn``, null first and equal ones by a hash of their content. A
    null role or text is empty. A node has:

    - ``conv_id``, the smallest conversation that begins with its turns, and ``depth``, their number (0 for
      the root); the two together name the node,
    - ``parent_conv_id`` (null for the root), ``n_convs``, ``n_children``, and ``n_leaves``, the nodes without
      children in its subtree (itself included),
    - ``saved_tokens``, the code points that sharing saves: over its subtree, each node's last text times
      its conversations but one.

    ``ids`` may name further conversations; those without rows in ``turns`` have no turn. Rows without a
    ``conv_id`` take no part, repeated rows are turns of their own, and other columns are not read. Without
    any conversation there are no nodes. The turn ids of one conversation are held together, 20 bytes a turn."""
    width = TURN.itemsize
    next_turn = F.substring("rest", 1, width)
    # The rows of a level lie below its heads; at first there is no head.
    rows = stored(sequences(turns, ids), "trie-rows").select("conv_id", "rest", F.lit(0).cast("long").alias("head"), F.lit(None).cast("long").alias("head_conv"), F.lit(-1).cast("long").alias("head_depth"))
    levels, closed, ends = [], [], []
    while True:
        rows = rows.withColumn("next", next_turn)
        sizes = rows.groupBy("head", "next").agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.sum(F.octet_length("rest")).alias("bytes"))
        burst = sizes.where((F.col("bytes") > CONTAINER_BYTES) & (F.col("n_convs") > 1)) if levels else sizes
        burst = stored(burst.select(F.xxhash64("head", "next").alias("new"), "next", "n_convs", F.col("head").alias("above"), F.col("conv_id").alias("least")), "trie-burst")
        rows = rows.join(burst, (rows["head"] == burst["above"]) & (rows["next"] == burst["next"]), "left").drop(burst["next"])
        rows = stored(rows, "trie-rows")
        closed.append(rows.where("new is null").select("conv_id", "head", "head_conv", "head_depth", F.xxhash64("head", "next").alias("container"), "rest"))
        if burst.isEmpty():
            break
        rows = rows.where("new is not null")
        extremes = rows.groupBy(F.col("new").alias("head")).agg(F.min("rest").alias("first"), F.max("rest").alias("last"))
        common = stored(_common(extremes), "trie-chains")
        about = rows.groupBy(F.col("new").alias("head")).agg(*[F.first(old).alias(name) for old, name in (("above", "above"), ("least", "conv_id"), ("head_conv", "parent_conv_id"), ("n_convs", "n_convs"), ("head_depth", "head_depth"))])
        levels.append(stored(common.join(about, "head"), "trie-heads"))
        skip = common.select(F.col("head").alias("new"), F.octet_length("chain").alias("skip"))
        moved = rows.join(skip, "new").select("conv_id", F.expr("substring(rest, skip + 1)").alias("rest"), F.col("new").alias("head"), F.col("least").alias("head_conv"), (F.col("head_depth") + F.expr(f"skip div {width}")).alias("head_depth"))
        moved = stored(moved, "trie-moved")
        ends.append(moved.where(F.octet_length("rest") == 0).select("conv_id", F.col("head_conv").alias("node_conv_id"), F.col("head_depth").alias("depth")))
        rows = moved.where(F.octet_length("rest") > 0)

    swept = _swept(reduce(DataFrame.unionByName, closed))
    ends.append(swept.select(F.explode("ends").alias("conv_id"), F.col("conv_id").alias("node_conv_id"), "depth"))
    # What lies below the heads, from the lowest level up.
    below = swept.where("head is not null").select("head", "n_leaves", "saved_tokens")
    nodes, under = [swept.select(*NODE_COLUMNS)], below.limit(0)
    for level in reversed(levels):
        sums = below.join(level.select("head"), "head", "left_semi").unionByName(under).groupBy("head").agg(F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_below"))
        heads = stored(level.join(sums, "head", "left").fillna({"n_children": 0, "n_leaves": 1, "saved_below": 0}), "trie-totals")
        under = heads.select(F.col("above").alias("head"), "n_leaves", (F.col("saved_below") + (F.col("n_convs") - 1) * F.col("chain_size")).alias("saved_tokens"))
        nodes.append(_unrolled(heads))
    return Trie(reduce(DataFrame.unionByName, nodes), reduce(DataFrame.unionByName, ends))


def nodes_with_checksums(trie: Trie) -> DataFrame:
    """The nodes with ``ends_sha256``, the SHA-256 of the ids of the conversations that end there, ascending
    and joined by commas. Ids are joined in runs first, and a node's runs are hashed as they come, so a
    node where very many conversations end takes no more memory than others."""
    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for *own, text in zip(*(c.to_pylist() for c in batch.columns[:2]), batch.column("text").to_pylist(), strict=True):
                if own != node:
                    if digest:
                        done.append((*node, digest.hexdigest()))
                    node, digest = own, hashlib.sha256(text.encode())
                else:
                    digest.update(f",{text}".encode())
            yield pa.RecordBatch.from_pylist([dict(zip(names, row, strict=True)) for row in done], schema)
        if digest:
            yield pa.RecordBatch.from_pylist([dict(zip(names, (*node, digest.hexdigest()), strict=True))], schema)

    names = ["conv_id", "depth", "ends_sha256"]
    schema = pa.schema(zip(names, (pa.int64(), pa.int64(), pa.string()), strict=True))
    run = F.shiftright("conv_id", 16).alias("run")
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    runs = trie.ends.groupBy("node_conv_id", "depth", run).agg(ids.alias("text"))
    runs = runs.repartition("node_conv_id", "depth").sortWithinPartitions("node_conv_id", "depth", "run").select("node_conv_id", "depth", "text")
    digests = map_batches(runs, hashes, "conv_id long, depth long, ends_sha256 string")
    return trie.nodes.join(digests, ["conv_id", "depth"], "left").fillna({"ends_sha256": hashlib.sha256().hexdigest()})
