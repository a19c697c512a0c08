"""Place rows on shards by a permutation-filled lookup table.

The shards take turns claiming free slots of a table with a prime number of
slots, each in its own order of preference.  A row's key is hashed to a slot,
and the slot names the shard.  Every shard gets an almost equal number of
slots, and adding or removing a shard moves few rows between the others.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS = 65_537  # prime, and far more than there are shards


def lookup_table(shards: list[str], slots: int = SLOTS) -> list[int]:
    """For each slot the number of its shard in ``shards``.

    ``slots`` must be prime, so that every shard's order of preference visits
    all slots.
    """
    if not shards or len(set(shards)) != len(shards) or len(shards) > slots:
        raise ValueError("shards must be distinct names, at least one and at most one per slot")
    if slots < 3 or any(slots % d == 0 for d in range(2, int(slots**0.5) + 1)):
        raise ValueError("slots must be an odd prime")
    wanted, steps = [], []
    for name in shards:
        digest = hashlib.sha256(name.encode()).digest()
        wanted.append(int.from_bytes(digest[:8], "big") % slots)
        steps.append(int.from_bytes(digest[8:16], "big") % (slots - 1) + 1)
    owner = [-1] * slots
    free = slots
    while free:
        for i in range(len(shards)):
            while owner[wanted[i]] >= 0:
                wanted[i] = (wanted[i] + steps[i]) % slots
            owner[wanted[i]] = i
            free -= 1
            if not free:
                break
    return owner


def slot_of(keys: list[Column], slots: int = SLOTS) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(slots)).cast("int")


def place(docs: DataFrame, shards: list[str], keys: list[str], slots: int = SLOTS) -> DataFrame:
    """Add ``slot`` and ``shard`` to every row, from a hash of the ``keys`` columns.

    The table of slots is broadcast: it holds ``slots`` short rows, however
    many rows are placed.  No row is shuffled, so a frequent value of another
    column does not matter.  Rows with equal keys share a shard; null keys are
    hashed like any value.  ``slot`` or ``shard`` columns that the input has
    are replaced.
    """
    spark = docs.sparkSession
    names = F.split(F.lit("\n".join(shards)), "\n")
    owners = F.split(F.lit(",".join(map(str, lookup_table(shards, slots)))), ",")
    table = (spark.range(1).select(F.posexplode(owners).alias("slot", "owner"))
             .select("slot", F.element_at(names, F.col("owner").cast("int") + 1).alias("shard")))
    rows = docs.drop("slot", "shard").withColumn("slot", slot_of([docs[k] for k in keys], slots))
    return rows.join(F.broadcast(table), "slot").select(*[c for c in rows.columns if c != "slot"], "slot", "shard")
