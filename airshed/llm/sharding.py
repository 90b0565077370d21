"""Hash-based sharding with a fixed number of virtual slots.

Each document is hashed by id into one of several thousand virtual slots, and a small versioned map
assigns each slot to a shard. Rebalancing updates the map, so only documents in reassigned slots move.
Rows are processed with built-in Spark functions; the map is computed from per-slot aggregates.
"""

import heapq
import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    octet_length,
    pmod,
    row_number,
    split,
    struct,
    xxhash64,
)

from airshed.llm.corpus import text_or_empty
from airshed.operators.reshape import unique_column_name
from airshed.sources.files import list_names, write_text_atomically, read_text

VIRTUAL_SLOTS = 8192


@dataclass(frozen=True)
class SlotLoads:
    """Row count and size in bytes of each virtual slot."""

    rows: list[int]
    sizes: list[int]


@dataclass(frozen=True)
class ShardMap:
    """A versioned slot-to-shard mapping: ``owners[slot]`` is the shard assigned to a virtual slot."""

    version: int
    shards: int
    owners: list[int]

    def shard(self) -> Column:
        """Return a column expression for each document's shard."""
        return _lookup_by_index(self.owners, virtual_slot(len(self.owners))).cast("int")


class ShardMapStore:
    """Stores each shard map version as an immutable JSON file in a directory."""

    def __init__(self, spark: SparkSession, directory: str):
        self._spark, self._folder = spark, directory

    def versions(self) -> list[int]:
        """List the stored versions, oldest first."""
        names = list_names(self._spark, self._folder)
        return [
            int(name.removeprefix("map-").removesuffix(".json"))
            for name in names
            if name.startswith("map-")
        ]

    def read(self, version: int | None = None) -> ShardMap | None:
        """Read the given version, or by default the latest (``None`` if no map exists yet)."""
        version = version or max(self.versions(), default=None)
        if version is None:
            return None
        return ShardMap(
            **json.loads(
                read_text(self._spark, f"{self._folder}/map-{version:08d}.json")
            )
        )

    def rebalance(
        self, loads: SlotLoads, num_shards: int, tolerance: float = 0.01
    ) -> ShardMap:
        """Save and return a map that distributes bytes roughly evenly across ``num_shards`` shards.

        Slots are reassigned only from shards that were removed or exceed their target size by more
        than ``tolerance``. If nothing changes, the latest version is returned and no new one is written.
        """
        if not 1 <= num_shards <= len(loads.sizes):
            raise ValueError(
                f"There can be 1 to {len(loads.sizes)} shards, not {num_shards}."
            )
        old_map = self.read() or ShardMap(0, 0, [num_shards] * len(loads.sizes))
        if len(old_map.owners) != len(loads.sizes):
            raise ValueError(
                f"The stored map has {len(old_map.owners)} virtual slots, and their number is fixed."
            )
        owners = _rebalance_slots(old_map.owners, loads.sizes, num_shards, tolerance)
        if (num_shards, owners) == (old_map.shards, old_map.owners):
            return old_map
        new_map = ShardMap(old_map.version + 1, num_shards, owners)
        write_text_atomically(
            self._spark,
            self._folder,
            f"map-{new_map.version:08d}.json",
            json.dumps(asdict(new_map)),
        )
        return new_map


def record_size() -> Column:
    """Return a document's size in bytes within a shard: its UTF-8 text (empty if null) plus a separator."""
    return octet_length(text_or_empty()).cast("bigint") + 1


def virtual_slot(num_slots: int) -> Column:
    """Hash a row to a virtual slot by id, so duplicate texts spread out. Fall back to the text if the id is null."""
    return pmod(xxhash64(coalesce("doc_id", xxhash64("text"))), lit(num_slots)).cast(
        "int"
    )


def compute_slot_loads(
    documents_df: DataFrame, num_slots: int = VIRTUAL_SLOTS
) -> SlotLoads:
    """Aggregate row counts and sizes by virtual slot. Collects at most ``num_slots`` rows to the driver."""
    totals_df = documents_df.groupBy(virtual_slot(num_slots)).agg(
        count("*"), F.sum(record_size())
    )
    loads = SlotLoads([0] * num_slots, [0] * num_slots)
    for slot, row_count, size in totals_df.collect():
        loads.rows[slot], loads.sizes[slot] = row_count, size
    return loads


def assign_shards(
    documents_df: DataFrame,
    shard_map: ShardMap,
    loads: SlotLoads,
    passthrough_cols: Sequence[Column | str] = ("doc_id", "text"),
) -> DataFrame:
    """Return ``passthrough_cols`` with each row's ``size``, ``virtual_slot``, ``shard`` and ``position``.

    Positions start at 0 in each shard and are ordered by virtual slot, then by ``passthrough_cols``.
    ``loads`` must be computed from the same documents. Every row gets a unique position in its shard,
    including duplicates and rows with nulls. Other columns are ignored, and empty input returns no rows.
    """
    shard_row_counts = [0] * shard_map.shards
    slot_offsets = []
    for shard, row_count in zip(shard_map.owners, loads.rows, strict=True):
        slot_offsets.append(shard_row_counts[shard])
        shard_row_counts[shard] += row_count
    slotted_df = documents_df.select(
        struct(*passthrough_cols).alias("carried"),
        record_size().alias("size"),
        virtual_slot(len(loads.rows)).alias("virtual_slot"),
        shard_map.shard().alias("shard"),
    )
    position_in_slot = (
        row_number().over(Window.partitionBy("virtual_slot").orderBy("carried")) - 1
    )
    position = _lookup_by_index(slot_offsets, col("virtual_slot")) + position_in_slot
    return slotted_df.select(
        "carried.*", "size", "virtual_slot", "shard", position.alias("position")
    )


def find_moved_documents(
    documents_df: DataFrame, old_map: ShardMap, new_map: ShardMap
) -> DataFrame:
    """Return ``doc_id``, ``from_shard`` and ``to_shard`` for rows whose shard differs between the two maps."""
    assignments_df = documents_df.select(
        "doc_id", old_map.shard().alias("from_shard"), new_map.shard().alias("to_shard")
    )
    return assignments_df.filter("from_shard != to_shard")


def write_shards(documents_df: DataFrame, shard_map: ShardMap, directory: str) -> None:
    """Write all columns as Parquet to a new directory, partitioned as ``shard=N``. Multiple tasks write each shard.

    If the input already has a ``shard`` column, it is preserved and the partitions are named ``shard_=N``.
    """
    shard_col = unique_column_name(documents_df, "shard")
    sharded_df = documents_df.withColumn(shard_col, shard_map.shard())
    sharded_df.repartitionByRange(
        shard_col, virtual_slot(len(shard_map.owners))
    ).write.partitionBy(shard_col).parquet(directory)


def _rebalance_slots(
    owners: Sequence[int], sizes: Sequence[int], num_shards: int, tolerance: float
) -> list[int]:
    """Greedily reassign slots from removed or overloaded shards to the least-loaded shard, largest slot first."""
    # Give empty slots a small weight so that they, and any future documents, are distributed evenly.
    weights = [size * len(sizes) + 1 for size in sizes]
    target_load = sum(weights) / num_shards
    shard_loads = [0] * num_shards
    for owner, weight in zip(owners, weights):
        if owner < num_shards:
            shard_loads[owner] += weight
    is_overloaded = [load > target_load * (1 + tolerance) for load in shard_loads]

    slots_to_reassign = []
    for slot in sorted(range(len(weights)), key=lambda slot: -weights[slot]):
        owner = owners[slot]
        if owner >= num_shards:
            slots_to_reassign.append(slot)
        elif (
            is_overloaded[owner]
            and sizes[slot]
            and shard_loads[owner] - weights[slot] >= target_load
        ):
            shard_loads[owner] -= weights[slot]
            slots_to_reassign.append(slot)

    new_owners = list(owners)
    load_heap = sorted((load, shard) for shard, load in enumerate(shard_loads))
    for slot in slots_to_reassign:
        load, new_owners[slot] = load_heap[0]
        heapq.heapreplace(load_heap, (load + weights[slot], new_owners[slot]))
    return new_owners


def _lookup_by_index(values: Sequence[int], index: Column) -> Column:
    """Return ``values[index]``. The list is passed as one string literal, which Spark constant-folds into an array."""
    return split(lit(",".join(map(str, values))), ",").cast("array<bigint>")[index]
