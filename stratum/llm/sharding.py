"""Shard placement by a permutation-filled lookup table (Eisenbud et al., "Maglev", NSDI 2016).

Every shard walks its own permutation of the slots of a prime-sized table, and
the shards take turns claiming the next free slot.  Shards end up with equal
shares to within one slot, and adding or removing a shard moves little more
than its own share.  The finished table has a fixed number of rows, is
broadcast, and places a document with one hash and one lookup.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm import table

SLOTS = 65_537
SHARDS = tuple(f"shard-{n:04d}" for n in range(256))


def fill_slots(shards: Sequence[str], slots: int = SLOTS) -> list[str]:
    """The shard of each slot.  ``slots`` must be a prime well above the number of shards."""
    if not shards or len(set(shards)) != len(shards) or len(shards) > slots:
        raise ValueError("shards must be distinct, at least one and at most one per slot")
    if slots < 3 or any(slots % d == 0 for d in range(2, int(slots ** 0.5) + 1)):
        raise ValueError("slots must be an odd prime, so that every step visits every slot")
    places, steps = [], []
    for shard in shards:
        digest = hashlib.sha256(shard.encode()).digest()
        places.append(int.from_bytes(digest[:8], "big") % slots)
        steps.append(int.from_bytes(digest[8:16], "big") % (slots - 1) + 1)
    owner: list[str | None] = [None] * slots
    free = slots
    while free:
        for n, shard in enumerate(shards):
            while owner[places[n]] is not None:
                places[n] = (places[n] + steps[n]) % slots
            owner[places[n]] = shard
            free -= 1
            if not free:
                break
    return owner


def place(rows: DataFrame, key: str, shards: Sequence[str] = SHARDS, slots: int = SLOTS) -> DataFrame:
    """(key, slot, shard) for every row, from the hash of its key.

    Equal keys share a shard, so ``key`` should be an id and not a column such
    as the source, whose largest value can hold a third of all rows.  Null
    keys count as one key.  Repeated rows stay repeated.
    """
    owners = rows.sparkSession.createDataFrame(list(enumerate(fill_slots(shards, slots))), "slot INT, shard STRING")
    hashed = rows.select(F.col(key), F.pmod(F.xxhash64(F.col(key)), F.lit(slots)).cast("int").alias("slot"))
    return hashed.join(F.broadcast(owners), "slot").select(key, "slot", "shard")


def document_shards_from(spark: SparkSession, folder: str) -> DataFrame:
    """The training shard of every document."""
    return place(table.read(spark, folder, "documents"), "doc_id")
