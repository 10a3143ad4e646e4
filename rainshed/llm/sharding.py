"""Balanced shard assignment using Maglev consistent hashing (Eisenbud et al., NSDI 2016).

A row's shard depends only on its key and on the set of shards. Adding or removing a shard reassigns
only slightly more than that shard's share of the rows.
"""

from collections.abc import Iterable
from hashlib import blake2b
from itertools import count, cycle, islice
from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit, pmod, xxhash64

from rainshed.functions.literals import literal_table
from rainshed.llm.rows import BROADCAST_ROWS

# Must be prime. With 100 or more slots per shard, the imbalance between shards is under 1%.
DEFAULT_NUM_SLOTS = 65_537


def build_lookup_table(
    shards: Iterable[int], slots: int = DEFAULT_NUM_SLOTS
) -> list[int]:
    """Build the slot-to-shard lookup table. Slot counts per shard differ by at most one.

    Each shard has its own preference list of slots. In round-robin order, each shard is assigned
    the first free slot in its list.
    """
    shards = sorted(set(shards))
    if not 2 <= slots <= BROADCAST_ROWS or any(
        slots % n == 0 for n in range(2, isqrt(slots) + 1)
    ):
        raise ValueError(
            f"The number of slots must be a prime of at most {BROADCAST_ROWS}"
        )
    if not 1 <= len(shards) <= slots:
        raise ValueError(f"There must be from 1 to {slots} shards")
    preferences = {shard: _slot_permutation(shard, slots) for shard in shards}
    table = [None] * slots
    for shard in islice(cycle(shards), slots):
        table[next(slot for slot in preferences[shard] if table[slot] is None)] = shard
    return table


def _slot_permutation(shard: int, slots: int) -> Iterable[int]:
    """Return a shard's slot preference order. Any step visits all slots, as ``slots`` is prime."""
    digest = blake2b(str(shard).encode(), digest_size=16).digest()
    offset = int.from_bytes(digest[:8]) % slots
    step = int.from_bytes(digest[8:]) % (slots - 1) + 1
    return (slot % slots for slot in count(offset, step))


def assign_shards(
    df: DataFrame,
    shards: Iterable[int],
    key: str = "doc_id",
    slots: int = DEFAULT_NUM_SLOTS,
) -> DataFrame:
    """Add a ``shard`` column without a shuffle, replacing any existing column of that name.

    Rows with equal keys share a shard, as do all rows with a null key. Other columns do not affect
    the assignment, and empty input returns no rows.
    """
    lookup = literal_table(
        df.sparkSession,
        slot=list(range(slots)),
        shard=build_lookup_table(shards, slots),
    )
    df = df.drop("shard")
    slot = pmod(xxhash64(df[key]), lit(slots))
    joined = df.join(broadcast(lookup), slot == lookup["slot"])
    return joined.select(df["*"], lookup["shard"].cast("int").alias("shard"))


def write_shards(
    df: DataFrame,
    folder: str,
    shards: Iterable[int],
    key: str = "doc_id",
    slots: int = DEFAULT_NUM_SLOTS,
) -> DataFrame:
    """Write the rows to ``{folder}/shard={n}`` and read them back. ``folder`` must not exist.

    A large shard, such as one caused by a hot key, is split across multiple tasks and files.
    """
    sharded = assign_shards(df, shards, key, slots)
    sharded.hint("rebalance", "shard").write.parquet(
        folder, partitionBy="shard", compression="zstd"
    )
    return df.sparkSession.read.schema(sharded.schema).parquet(folder)
