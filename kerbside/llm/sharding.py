"""Placement of documents on shards through a permutation-filled lookup table.

Each shard has a preference order over the slots of a table of prime size,
given by an offset and a step derived from its name.  The shards take turns,
each claiming its most preferred free slot, until the table is full.  Shares
differ by one slot at most, and when a shard is added or removed, few
documents move beyond those that must.  A document's place is then one look
into the table.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def table_size(shards: int, slots_each: int = 100) -> int:
    """The smallest prime with at least ``slots_each`` slots a shard."""
    n = max(shards * slots_each, 3) | 1
    while any(n % d == 0 for d in range(3, int(n**0.5) + 1, 2)):
        n += 2
    return n


def fill_table(shards: list[str], size: int) -> np.ndarray:
    """Number of the shard that holds each slot."""
    if len(set(shards)) != len(shards) or not 0 < len(shards) <= size:
        raise ValueError("shards must have distinct names, and the table a slot for each")
    place = [xxhash.xxh3_64_intdigest(s, 1) % size for s in shards]
    step = [xxhash.xxh3_64_intdigest(s, 2) % (size - 1) + 1 for s in shards]
    table, free = [-1] * size, size
    while free:
        for shard in range(len(shards)):
            while table[place[shard]] >= 0:
                place[shard] = (place[shard] + step[shard]) % size
            table[place[shard]] = shard
            free -= 1
            if not free:
                break
    return np.array(table, np.int32)


def shard_documents(
    docs: DataFrame, shards: list[str], key: str = "doc_id", spread: tuple[str, ...] = ("source", "lang", "n_chars"), slots_each: int = 100
) -> DataFrame:
    """All rows and columns of ``docs`` with ``slot`` and ``shard``, the name of the row's shard.

    Rows with equal keys share a shard.  Rows whose key is NULL are placed by
    the columns in ``spread``, as far as ``docs`` has them, so they don't all
    meet in one shard.  Columns already called ``slot`` or ``shard`` are
    replaced.  The broadcast table has about ``slots_each`` small rows a shard,
    whatever the number of documents.
    """
    size = table_size(len(shards), slots_each)
    held = [(slot, shards[shard]) for slot, shard in enumerate(fill_table(shards, size).tolist())]
    table = docs.sparkSession.createDataFrame(held, "slot int, shard string")
    others = [F.col(c) for c in spread if c in docs.columns and c != key]
    hashed = F.when(F.col(key).isNull() & F.lit(bool(others)), F.xxhash64(*others or [key])).otherwise(F.xxhash64(key))
    columns = [c for c in docs.columns if c not in ("slot", "shard")]
    return (
        docs.select(*columns, F.pmod(hashed, F.lit(size)).cast("int").alias("slot"))
        .join(F.broadcast(table), on="slot")
        .select(*columns, "slot", "shard")
    )
