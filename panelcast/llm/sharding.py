"""Stable placement of rows on shards through a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a prime-sized table.  Shards take turns
claiming their next free slot until the table is full, so each holds the same number of slots within
one, and adding or removing a shard moves few slots between the others.  A row's key hashes to a
slot; a broadcast of the table answers in constant time.  Placement uses DataFrame functions only.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS = 65_537  # prime, and the size bound of the broadcast table


def claim_slots(shards: list[str], slots: int = SLOTS) -> list[int]:
    """Position in ``shards`` of the owner of each slot.  ``slots`` must be prime, so that every step
    width visits all of them."""
    if not 0 < len(set(shards)) == len(shards) <= slots:
        raise ValueError("shards must be distinct, at least one and at most one per slot")
    place, step = [], []
    for name in shards:
        digest = hashlib.sha256(name.encode()).digest()
        place.append(int.from_bytes(digest[:8], "big") % slots)
        step.append(int.from_bytes(digest[8:16], "big") % (slots - 1) + 1)
    owner, free = [-1] * slots, slots
    while free:
        for i in range(min(len(shards), free)):
            while owner[place[i]] >= 0:
                place[i] = (place[i] + step[i]) % slots
            owner[place[i]] = i
            free -= 1
    return owner


def assign_shards(rows: DataFrame, key: Column, shards: list[str]) -> DataFrame:
    """``rows`` with two more columns, slot and shard, by a hash of ``key``.  Existing columns of those
    names are replaced; equal keys meet on one shard, and null keys share a slot."""
    spark = rows.sparkSession
    table = spark.createDataFrame([(i, shards[o]) for i, o in enumerate(claim_slots(shards))], "slot int, shard string")
    placed = rows.drop("slot", "shard").withColumn("slot", F.pmod(F.xxhash64(key), F.lit(SLOTS)).cast("int"))
    return placed.join(F.broadcast(table), "slot").select(*[c for c in placed.columns if c != "slot"], "slot", "shard")
