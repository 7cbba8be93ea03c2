"""The prefix trie of conversations: which of them begin with the same turns.

Conversations are sorted by their first turns and cut into shards of bounded
size.  A shard keeps, for every position and turn, the set of its
conversations that have this turn there, as a bitmap.  Walking the trie depth
first, the bitmap of a node intersected with those of the next turns gives its
children, their number of bits the conversations below, and what is left the
conversations that end there.

A node whose conversations lie in several shards is merged from its parts.
Such nodes form the top of the trie.  Sums over their subtrees are found by
doubling: in each round every node hands what it has gathered to an ancestor
twice as far up, so a trie of depth n takes about log(n) rounds.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almacen.session import checkpoint_lineage, stored

#: Conversations and turns of one shard; a longer conversation is a shard of its own.
SHARD_CONVERSATIONS, SHARD_TURNS = 4096, 1 << 18
#: First turns by which conversations are sorted, so that like ones meet in a shard.
SORTED_TURNS = 4

_NODES = pa.schema([
    ("node", pa.binary()), ("parent", pa.binary()), ("depth", pa.int64()), ("last_bytes", pa.int64()),
    ("conv_id", pa.int64()), ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()),
    ("n_leaves", pa.int64()), ("saved_bytes", pa.int64()), ("ends", pa.list_(pa.int64())),
])
_NODE_COLUMNS = (
    "node binary, parent binary, depth long, last_bytes long, conv_id long, parent_conv_id long, "
    "n_convs long, n_children long, n_leaves long, saved_bytes long, ends array<long>"
)


def _bits(members: int) -> list[int]:
    """The places of the set bits, ascending."""
    packed = np.frombuffer(members.to_bytes((members.bit_length() + 7) // 8, "little"), dtype=np.uint8)
    return np.flatnonzero(np.unpackbits(packed, bitorder="little")).tolist()


def shard_trie(conversations: list[tuple[int, list[bytes], list[int]]]) -> list[tuple]:
    """The trie of some conversations (id, names of the turns, bytes of their texts), in the columns of ``_NODES``."""
    conversations = sorted(conversations, key=lambda c: c[0])  # so the lowest bit is the smallest id
    postings: dict[tuple[int, bytes], int] = {}
    longer: list[int] = []
    for i, (_, turns, _) in enumerate(conversations):
        bit = 1 << i
        for position, turn in enumerate(turns):
            postings[position, turn] = postings.get((position, turn), 0) | bit
            if position == len(longer):
                longer.append(0)
            longer[position] |= bit
    longer.append(0)
    nodes: list[list] = []
    open_nodes = [(-1, 0, b"", (1 << len(conversations)) - 1)]
    while open_nodes:
        above, depth, name, members = open_nodes.pop()
        first = conversations[(members & -members).bit_length() - 1]
        n, last = members.bit_count(), first[2][depth - 1] if depth else 0
        parent = nodes[above] if above >= 0 else None
        going = members & longer[depth]
        ends = [conversations[i][0] for i in _bits(members ^ going)]
        place, children = len(nodes), 0
        while going:
            turn = conversations[(going & -going).bit_length() - 1][1][depth]
            child = going & postings[depth, turn]
            going ^= child
            children += 1
            open_nodes.append((place, depth + 1, hashlib.blake2b(name + turn, digest_size=16).digest(), child))
        nodes.append([
            name, parent and parent[0], depth, last, first[0], parent and parent[4], n, children,
            int(not children), (n - 1) * last, ends, above,
        ])
    # Children stand after their parents, so from the end each subtree is complete when it is handed up.
    for node in reversed(nodes):
        if node[11] >= 0:
            above = nodes[node[11]]
            above[8] += node[8]
            above[9] += node[9]
    return [tuple(node[:11]) for node in nodes]


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple[int, list[bytes], list[int]]]]:
    held, turns = [], 0
    for batch in batches:
        for row in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
            if held and (len(held) == SHARD_CONVERSATIONS or turns + len(row[1]) > SHARD_TURNS):
                yield held
                held, turns = [], 0
            held.append(row)
            turns += len(row[1])
    if held:
        yield held


def _tries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for shard in _shards(batches):
        columns = zip(*shard_trie(shard), strict=True)
        arrays = [pa.array(column, field.type) for column, field in zip(columns, _NODES, strict=True)]
        yield pa.RecordBatch.from_arrays(arrays, schema=_NODES)


def _subtree_sums(nodes: DataFrame, sums: list[str]) -> DataFrame:
    """``node`` and, for each of ``sums``, its total over the node and all below it (linked by ``parent``)."""
    state = checkpoint_lineage(nodes.select("node", F.col("parent").alias("up"), *sums))
    while not state.filter("up is not null").isEmpty():
        gained = state.filter("up is not null").groupBy("up").agg(*[F.sum(s).alias(f"more_{s}") for s in sums])
        further = state.select(F.col("node").alias("up"), F.col("up").alias("next"))
        state = checkpoint_lineage(
            state.join(further, "up", "left")
            .join(gained.withColumnRenamed("up", "node"), "node", "left")
            .select("node", F.col("next").alias("up"), *[(F.col(s) + F.coalesce(f"more_{s}", F.lit(0))).alias(s) for s in sums])
        )
    return state.drop("up")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and which conversations end at each.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  A conversation
    is its turns in order of ``turn``, null first, equal ones by role and then by
    a digest of the text; repeated rows are turns of their own.  A null role or text counts as
    empty, and rows without a ``conv_id`` are left out.  Other columns are
    ignored.  ``conversations`` may name further ids in ``conv_id``, which have
    no turns and end at the root.  Without any conversation there is no node.

    A node stands for conversations that share their first ``depth`` turns:
    ``conv_id`` is the smallest of them and ``n_convs`` their number,
    ``parent_conv_id`` the smallest of the parent's.  ``n_children`` are its
    direct children, ``n_leaves`` the nodes without children in its subtree,
    and ``saved_bytes`` what a cache of shared turns saves there: for each
    node of the subtree, the bytes of its last text for all conversations but
    one.  The second table has ``node`` and ``conv_id``, one row per conversation.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    # Role and text are hashed apart, so that no other two give the same name together.
    name = F.unhex(F.md5(F.concat(F.unhex(F.sha2(role, 256)), F.unhex(F.sha2(text, 256)))))
    named = turns.filter("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.struct("turn", role.alias("role"), name.alias("name"), F.octet_length(text).cast("long").alias("bytes")).alias("turn"),
    )
    if conversations is not None:
        without = F.lit(None).cast(named.schema["turn"].dataType)
        ids = conversations.filter("conv_id is not null").select(F.col("conv_id").cast("long"), without.alias("turn"))
        named = named.unionByName(ids)
    # Texts stay behind: a conversation is a list of names and lengths.
    gathered = named.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    key = [F.get("turns.name", F.lit(i)) for i in range(SORTED_TURNS)]
    n = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = gathered.repartitionByRange(n, *key, "conv_id").sortWithinPartitions(*key, "conv_id")
    parts = stored(
        ordered.select("conv_id", "turns.name", "turns.bytes").mapInArrow(_tries, _NODE_COLUMNS), "conversation-tries"
    )
    ends = parts.select("node", F.explode("ends").alias("conv_id"))

    merged = stored(
        parts.groupBy("node").agg(
            F.count(F.lit(1)).alias("parts"),
            *[F.first(c).alias(c) for c in ("parent", "depth", "last_bytes")],
            *[F.min(c).alias(c) for c in ("conv_id", "parent_conv_id")],
            *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_bytes")],
        ),
        "conversation-nodes",
    )
    # What a shard says of the subtree holds only for nodes that no other shard has.
    top = merged.filter("parts > 1")
    below = (
        merged.join(top.select(F.col("node").alias("parent")), "parent")
        .groupBy("parent")
        .agg(
            F.count(F.lit(1)).alias("children"),
            *[F.sum(F.when(F.col("parts") == 1, F.col(c)).otherwise(0)).alias(f"whole_{c}") for c in ("n_leaves", "saved_bytes")],
        )
        .withColumnRenamed("parent", "node")
    )
    own = top.join(below, "node", "left").select(
        "node", "parent", F.coalesce("children", F.lit(0)).alias("children"),
        F.coalesce("whole_n_leaves", F.lit(1)).alias("leaves"),
        (F.coalesce("whole_saved_bytes", F.lit(0)) + (F.col("n_convs") - 1) * F.col("last_bytes")).alias("saved"),
    )
    own = stored(own, "conversation-top")
    sums = _subtree_sums(own, ["leaves", "saved"]).join(own.select("node", "children"), "node")
    parents = top.select(F.col("node").alias("parent"), F.col("conv_id").alias("top_conv_id"))
    nodes = merged.join(sums, "node", "left").join(parents, "parent", "left").select(
        "node", "conv_id", "depth", F.coalesce("top_conv_id", "parent_conv_id").alias("parent_conv_id"), "n_convs",
        F.coalesce("children", "n_children").alias("n_children"),
        F.coalesce("leaves", "n_leaves").alias("n_leaves"),
        F.coalesce("saved", "saved_bytes").alias("saved_bytes"),
    )
    return nodes, ends


def digest_ends(ends: DataFrame) -> DataFrame:
    """``node`` and ``ends_sha256``: the SHA-256 of its conversations' ids, ascending and joined by commas.

    The ids of a node pass by in order and are never held together, so a node
    may have any number of them.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("node", pa.binary()), ("ends_sha256", pa.string())])
        node = running = None
        for batch in batches:
            done = []
            for name, rows in groupby(zip(*(batch.column(i).to_pylist() for i in (0, 1)), strict=True), itemgetter(0)):
                ids = ",".join(str(row[1]) for row in rows).encode()
                if name == node:
                    running.update(b"," + ids)
                else:
                    if running:
                        done.append({"node": node, "ends_sha256": running.hexdigest()})
                    node, running = name, hashlib.sha256(ids)
            yield pa.RecordBatch.from_pylist(done, schema)
        if running:
            yield pa.RecordBatch.from_pylist([{"node": node, "ends_sha256": running.hexdigest()}], schema)

    n = int(ends.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = ends.repartition(n, "node").sortWithinPartitions("node", "conv_id")
    return ordered.select("node", "conv_id").mapInArrow(digest, "node binary, ends_sha256 string")
