"""A trie of conversation openings: which conversations share their first turns.

A node stands for a sequence of turns that at least one conversation starts
with. Training on each node once, instead of once per conversation, saves the
tokens that shared openings repeat.

Conversations are sorted by their turns and cut into shards. A shard indexes
its conversations vertically: for each pair of position and turn, a bitset of
the conversations that have it there. From the root down, the bitset of a node
is intersected with the bitsets of the next position, which yields its
children; a bitset also tells how many conversations pass a node and which of
them end there.

Sorting puts the conversations of a node side by side. So only the nodes on a
shard's first and last conversation may go on in other shards; all others are
complete. These open nodes are few, and are added up across shards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segmentry.llm.tables import staged

SHARD_CONVERSATIONS = 2048
SHARD_TURNS = 500_000

# ``path`` numbers the first and last conversation of each shard, in order. An open node has a row on
# either. Of a complete node, ``path`` is the one that its parent lies on if that is open, else null.
NODES = (
    "path long, open boolean, key binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_ends long, "
    "n_children long, n_leaves long, saved_tokens long, n_bytes long, ends string"
)
ARROW_NODES = pa.schema(
    [(name, {"long": pa.int64(), "boolean": pa.bool_(), "binary": pa.binary(), "string": pa.string()}[kind])
     for name, kind in (field.split() for field in NODES.split(", "))]
)


def turn_lists(conversations: DataFrame) -> DataFrame:
    """One row per ``conv_id`` with its ``turns`` in order: a ``digest`` of role and text, and the text's ``n_bytes``.

    Null roles and texts count as empty. Turns come in the order of ``turn``,
    null first; turns with an equal number are ordered by digest.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(" "), role, text).cast("binary")))
    turn = F.struct("turn", digest.alias("digest"), F.octet_length(text).cast("long").alias("n_bytes"))
    lists = conversations.select("conv_id", turn.alias("t")).groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("ts"))
    return lists.select("conv_id", F.transform("ts", lambda t: F.struct(t["digest"].alias("digest"), t["n_bytes"].alias("n_bytes"))).alias("turns"))


def _shard_nodes(ids: list[int], turns: list[list[bytes]], sizes: list[list[int]]) -> list[dict]:
    """The nodes of one shard of sorted conversations, as rows of NODES with ``path`` 0 or 1."""
    postings: list[dict[bytes, int]] = [{} for _ in range(max(map(len, turns)))]
    ending = [0] * (len(postings) + 1)
    for i, own in enumerate(turns):
        ending[len(own)] |= 1 << i
        for position, turn in enumerate(own):
            postings[position][turn] = postings[position].get(turn, 0) | 1 << i
    first, last = 1, 1 << len(ids) - 1
    nodes, todo = [], [((1 << len(ids)) - 1, 0, -1)]
    while todo:
        members, depth, parent = todo.pop()
        some = (members & -members).bit_length() - 1
        ends, left = members & ending[depth], members & ~ending[depth]
        ended = []
        rest = ends
        while rest:
            ended.append(ids[(rest & -rest).bit_length() - 1])
            rest &= rest - 1
        n_convs = members.bit_count()
        is_open = bool(members & (first | last))
        n_bytes = sizes[some][depth - 1] if depth else 0
        nodes.append({
            "members": members, "parent": parent, "open": is_open, "conv_id": min(ended, default=None), "depth": depth,
            "n_convs": n_convs, "n_ends": len(ended), "ended": ended, "n_children": 0, "n_bytes": n_bytes,
            "n_leaves": 0 if is_open or left else 1, "saved_tokens": 0 if is_open else (n_convs - 1) * n_bytes,
        })
        own = len(nodes) - 1
        while left:
            turn = turns[(left & -left).bit_length() - 1][depth]
            child = left & postings[depth][turn]
            todo.append((child, depth + 1, own))
            left &= ~child
    # Children follow their parents, so going backwards completes a node before it is added to its parent.
    for node in reversed(nodes):
        if node["parent"] >= 0:
            above = nodes[node["parent"]]
            above["conv_id"] = node["conv_id"] if above["conv_id"] is None else min(above["conv_id"], node["conv_id"])
            if not node["open"]:
                above["n_children"] += 1
                above["n_leaves"] += node["n_leaves"]
                above["saved_tokens"] += node["saved_tokens"]
    return nodes


def _rows(nodes: list[dict], ids: list[int], turns: list[list[bytes]], first_path: int) -> Iterator[dict]:
    """``nodes`` as rows of NODES."""
    keys = []
    for conversation in (turns[0], turns[-1]):
        chain = [b""]
        for turn in conversation:
            chain.append(hashlib.blake2b(chain[-1] + turn, digest_size=16).digest())
        keys.append(chain)
    last = 1 << len(ids) - 1
    for node in nodes:
        above = nodes[node["parent"]] if node["parent"] >= 0 else None
        row = {name: node[name] for name in ARROW_NODES.names if name in node}
        joined = ",".join(map(str, node["ended"]))
        if node["open"]:
            on_first, on_last = node["members"] & 1, node["members"] & last
            row.update(path=first_path + (not on_first), key=keys[not on_first][node["depth"]], ends=joined or None)
            yield row
            if on_first and on_last and len(ids) > 1:  # counted on the first path, and only passed by the last
                nothing = dict.fromkeys(("n_convs", "n_ends", "n_children", "n_leaves", "saved_tokens"), 0)
                yield {**row, **nothing, "path": first_path + 1, "ends": None}
        else:
            row.update(parent_conv_id=above["conv_id"], ends=hashlib.sha256(joined.encode()).hexdigest())
            if above["open"]:
                row["path"] = first_path + (not above["members"] & 1)
            yield row


def shard_nodes(lists: DataFrame) -> DataFrame:
    """The nodes of all shards of ``lists`` (``conv_id``, ``turns``), as rows of NODES."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_shards = 0
        for batch in batches:
            partition = batch.column("part")[0].as_py()
            ids = batch.column("conv_id").to_pylist()
            digests, sizes = batch.column("digests").to_pylist(), batch.column("sizes").to_pylist()
            start = 0
            while start < len(ids):
                end, n_turns = start + 1, len(sizes[start])
                while end < len(ids) and end - start < SHARD_CONVERSATIONS and n_turns + len(sizes[end]) <= SHARD_TURNS:
                    n_turns += len(sizes[end])
                    end += 1
                shard = ids[start:end], digests[start:end], sizes[start:end]
                path = (partition << 40) + 2 * n_shards
                yield pa.RecordBatch.from_pylist(list(_rows(_shard_nodes(*shard), shard[0], shard[1], path)), ARROW_NODES)
                start, n_shards = end, n_shards + 1

    n = int(lists.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    flat = lists.select("conv_id", F.col("turns.digest").alias("digests"), F.col("turns.n_bytes").alias("sizes"))
    dealt = flat.repartitionByRange(n, "digests", "conv_id").sortWithinPartitions("digests", "conv_id")
    return dealt.withColumn("part", F.spark_partition_id()).mapInArrow(index, NODES)


def _end_digests(open_nodes: DataFrame) -> DataFrame:
    """``ends_sha256`` of each open node (``key``) that conversations end at; its ids stream through the digest."""

    def as_batch(done: list[tuple[bytes, str]]) -> pa.RecordBatch:
        keys, digests = pa.array([k for k, _ in done], pa.binary()), pa.array([d for _, d in done], pa.string())
        return pa.RecordBatch.from_arrays([keys, digests], ["key", "ends_sha256"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, sha = None, None
        for batch in batches:
            done = []
            for own, ends in zip(batch.column("key").to_pylist(), batch.column("ends").to_pylist()):
                if own == key:
                    sha.update(b"," + ends.encode())
                else:
                    if sha is not None:
                        done.append((key, sha.hexdigest()))
                    key, sha = own, hashlib.sha256(ends.encode())
            yield as_batch(done)
        if sha is not None:
            yield as_batch([(key, sha.hexdigest())])

    ends = open_nodes.filter("ends is not null").select("key", "path", "ends")
    return ends.repartition("key").sortWithinPartitions("key", "path").mapInArrow(digest, "key binary, ends_sha256 string")


def _added_up(open_nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Open nodes added up across shards, and the smallest member of each on every path (``path``, ``depth``, ``conv_id``).

    What lies below a node is summed along paths: each open node is new on
    one path, the first that it lies on, and counts there for all nodes above.
    """
    totals = open_nodes.groupBy("key").agg(
        F.min("path").alias("new_on"), F.min("conv_id").alias("conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_ends", "n_children", "n_leaves", "saved_tokens")], F.max("n_bytes").alias("n_bytes"),
    )
    leaves = F.col("n_leaves") + (F.col("n_ends") == F.col("n_convs")).cast("long")
    saved = F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("n_bytes")
    totals = totals.withColumn("n_leaves", leaves).withColumn("saved_tokens", saved)
    placed = open_nodes.select("path", "depth", "key").join(totals, "key")
    upward = Window.partitionBy("path").orderBy(F.desc("depth"))
    is_new = F.col("new_on") == F.col("path")
    so_far = upward.rowsBetween(Window.unboundedPreceding, 0)
    placed = placed.select(
        "path", "depth", "key", "conv_id", "n_convs", "n_children",
        F.lead("conv_id").over(upward).alias("parent_conv_id"),
        F.lag(is_new.cast("long"), 1, 0).over(upward).alias("new_children"),
        F.sum(F.when(is_new, F.col("n_leaves")).otherwise(0)).over(so_far).alias("n_leaves"),
        F.sum(F.when(is_new, F.col("saved_tokens")).otherwise(0)).over(so_far).alias("saved_tokens"),
    )
    placed = staged(placed, "open-nodes")
    nodes = placed.groupBy("key").agg(
        *[F.max(c).alias(c) for c in ("conv_id", "depth", "parent_conv_id", "n_convs")],
        (F.max("n_children") + F.sum("new_children")).alias("n_children"),
        F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"),
    )
    return nodes, placed.select("path", "depth", "conv_id")


def conversation_nodes(lists: DataFrame) -> DataFrame:
    """All nodes of the trie of ``lists``, which has one row per conversation (``conv_id``, ``turns`` as in turn_lists).

    ``conv_id`` is a node's smallest member and ``depth`` its number of turns;
    both identify it. ``n_convs`` conversations start with its turns,
    ``n_children`` nodes extend it by one turn, ``n_leaves`` childless nodes
    are in its subtree, and ``saved_tokens`` are the bytes that need no second
    training in its subtree. ``ends_sha256`` is a digest of the ids of the
    conversations that end there, ascending and joined by commas.

    A conversation without turns belongs to the root alone. Without any
    conversation there is no node. One conversation is handled whole, as
    digests of its turns.
    """
    nodes = staged(shard_nodes(lists), "shard-nodes")
    open_nodes = nodes.filter("open")
    added_up, on_paths = _added_up(open_nodes)
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    no_ends = F.lit(hashlib.sha256(b"").hexdigest())
    added_up = added_up.join(_end_digests(open_nodes), "key", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", no_ends))
    complete = nodes.filter("not open").withColumnRenamed("ends", "ends_sha256")
    below_open = complete.filter("path is not null").drop("parent_conv_id").join(
        on_paths.select("path", (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("parent_conv_id")), ["path", "depth"]
    )
    return added_up.select(columns).unionByName(below_open.select(columns)).unionByName(complete.filter("path is null").select(columns))


def opening_nodes(conversations: DataFrame) -> DataFrame:
    """The trie of ``conversations`` (``conv_id``, ``turn``, ``role``, ``text``); see conversation_nodes."""
    return conversation_nodes(turn_lists(conversations))
