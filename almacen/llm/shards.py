"""Even and stable placement of documents on shards with a permutation-filled lookup table.

Each shard prefers the slots of a table of prime size in an order of its own.
The shards take turns, each claiming the first free slot it prefers, until
the table is full.  So shares differ by one slot at most, and a shard that
goes or comes moves hardly any slot between the others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TABLE_SIZE = 65_537


def _preferences(shard: str, size: int) -> Iterator[int]:
    """All slots, in the shard's own order."""
    digest = hashlib.sha256(shard.encode()).digest()
    start, step = int.from_bytes(digest[:8]) % size, int.from_bytes(digest[8:16]) % (size - 1) + 1
    return ((start + i * step) % size for i in range(size))


def lookup_table(shards: Sequence[str], size: int = TABLE_SIZE) -> list[int]:
    """The index of the owning shard for each slot; ``size`` must be a prime above the number of shards."""
    if not shards or len(set(shards)) < len(shards) or size <= len(shards):
        raise ValueError("shards must be distinct, at least one, and fewer than the slots")
    if any(size % d == 0 for d in range(2, int(size**0.5) + 1)):
        raise ValueError("the size must be a prime")
    orders = [_preferences(shard, size) for shard in shards]
    owner = [-1] * size
    free = size
    while free:
        for shard, order in enumerate(orders[:free]):
            owner[next(slot for slot in order if owner[slot] < 0)] = shard
            free -= 1
    return owner


def place_on_shards(
    documents: DataFrame, shards: Sequence[str], key_column: str = "doc_id", size: int = TABLE_SIZE
) -> DataFrame:
    """``documents`` with ``slot`` and ``shard``, which depend on the key and the shards' names only.

    The table has ``size`` rows whatever the data, so it is broadcast.  Rows
    with equal keys share a shard, null keys too.  Existing columns of these
    names are replaced.
    """
    owners = lookup_table(shards, size)
    table = documents.sparkSession.createDataFrame(
        [(slot, shards[owner]) for slot, owner in enumerate(owners)], "slot int, shard string"
    )
    slotted = documents.drop("slot", "shard").withColumn("slot", F.pmod(F.xxhash64(key_column), F.lit(size)).cast("int"))
    return slotted.join(F.broadcast(table), "slot").select(*slotted.columns, "shard")
