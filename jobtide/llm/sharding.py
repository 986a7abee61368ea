"""Partition records into shards of near-equal byte size, using a fixed number of virtual slots.

A record's *virtual slot* is a hash of its key columns and never changes. A small, versioned map
assigns each slot to a shard. Adding or rebalancing shards updates the map, and only the records in
reassigned slots have to move. The default key is the id and the text; use the id alone as the key
to support shard lookups by id.

Edge cases: a null or empty text counts as one byte, for the separator that follows every text. Long
texts are never split. Duplicate texts are spread across slots, as are rows with a null or duplicate
id. Rows with identical keys share a slot and are not deduplicated. An empty table gives no rows and
a map with the slots divided evenly among the shards.

Only one number per slot is collected to the driver, regardless of table size.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from jobtide.operators.joins import join_lookup
from jobtide.session import materialize
from jobtide.sources.filesystem import FileSystem

KEY_COLUMNS = ("doc_id", "text")
VIRTUAL_SLOTS = 4096
TOLERANCE = 0.01
FILE_BYTES = 64 * 2**20

_NO_SHARD = -1


@dataclass(frozen=True)
class SlotMap:
    """A versioned slot-to-shard mapping. ``owners`` holds the shard of each virtual slot."""

    version: int
    shards: int
    owners: tuple[int, ...]

    @classmethod
    def unassigned(cls, num_slots: int = VIRTUAL_SLOTS) -> "SlotMap":
        """Return the initial map (version 0), with all slots unassigned."""
        return cls(0, 0, (_NO_SHARD,) * num_slots)

    def rebalanced(
        self, loads: Sequence[int], num_shards: int, tolerance: float = TOLERANCE
    ) -> "SlotMap":
        """Return the next version, balanced for the given bytes per slot, or ``self`` if unchanged.

        Unassigned slots go to the least loaded shard, largest first. Slots then move from the most
        loaded shard to the least loaded until the two differ by at most ``tolerance`` times the
        mean load, or no move would narrow the gap.
        """
        if not 0 < num_shards <= len(self.owners) == len(loads):
            raise ValueError(
                f"{len(loads)} loads and {num_shards} shards do not suit this map"
            )
        shard_slots: list[list[int]] = [[] for _ in range(num_shards)]
        unassigned_slots = []
        for slot, owner in enumerate(self.owners):
            (
                shard_slots[owner] if 0 <= owner < num_shards else unassigned_slots
            ).append(slot)
        totals = [sum(loads[slot] for slot in slots) for slots in shard_slots]

        def assign_slot(slot: int, shard: int) -> None:
            shard_slots[shard].append(slot)
            totals[shard] += loads[slot]

        for slot in sorted(unassigned_slots, key=lambda slot: -loads[slot]):
            # Balance empty slots by count, since future records will fill them evenly.
            usage = totals if loads[slot] else [len(slots) for slots in shard_slots]
            assign_slot(slot, usage.index(min(usage)))
        mean = sum(totals) / num_shards
        while (gap := max(totals) - min(totals)) > tolerance * mean:
            source, target = totals.index(max(totals)), totals.index(min(totals))
            if not (
                candidates := [
                    slot for slot in shard_slots[source] if 0 < loads[slot] < gap
                ]
            ):
                break
            bytes_to_move = min(totals[source] - mean, mean - totals[target])
            _, slot = min(
                (abs(loads[slot] - bytes_to_move), slot) for slot in candidates
            )
            shard_slots[source].remove(slot)
            totals[source] -= loads[slot]
            assign_slot(slot, target)
        slot_to_shard = {
            slot: shard for shard, slots in enumerate(shard_slots) for slot in slots
        }
        owners = tuple(slot_to_shard[slot] for slot in range(len(loads)))
        is_unchanged = (num_shards, owners) == (self.shards, self.owners)
        return self if is_unchanged else SlotMap(self.version + 1, num_shards, owners)

    def moved_since(self, previous: "SlotMap") -> list[int]:
        """Return the virtual slots assigned to a different shard than in ``previous``."""
        pairs = zip(previous.owners, self.owners, strict=True)
        return [
            slot
            for slot, (old_shard, new_shard) in enumerate(pairs)
            if old_shard != new_shard
        ]


class SlotMapStore:
    """Stores each version of a slot map as an immutable JSON file."""

    def __init__(self, spark: SparkSession, path: str, num_slots: int = VIRTUAL_SLOTS):
        self._files = FileSystem(spark, path)
        self._folder = path
        self._slots = num_slots

    def load(self, version: int | None = None) -> SlotMap:
        """Load the given version, or by default the latest (unassigned if the store is empty)."""
        path = (
            self._path(version)
            if version
            else self._files.last_match(f"{self._folder}/v*.json")
        )
        if path is None:
            return SlotMap.unassigned(self._slots)
        stored = json.loads(self._files.read_text(path))
        return SlotMap(stored["version"], stored["shards"], tuple(stored["owners"]))

    def rebalance(
        self, loads: Sequence[int], num_shards: int, tolerance: float = TOLERANCE
    ) -> SlotMap:
        """Rebalance the latest map and save it as a new version if it changed."""
        latest = self.load()
        updated = latest.rebalanced(loads, num_shards, tolerance)
        if updated != latest:
            self._files.create_text(
                self._path(updated.version), json.dumps(asdict(updated))
            )
        return updated

    def _path(self, version: int) -> str:
        return f"{self._folder}/v{version:08d}.json"


def record_size(text: Column | str) -> Column:
    """Return the UTF-8 byte length of a text, plus one for the trailing separator."""
    return F.zeroifnull(F.octet_length(text)).cast("long") + 1


def slot_loads(
    records: DataFrame,
    num_slots: int = VIRTUAL_SLOTS,
    *,
    key_columns: Sequence[str] = KEY_COLUMNS,
    text_column: str = "text",
) -> list[int]:
    """Return the total bytes in each virtual slot."""
    slot_totals = records.groupBy(_virtual_slot(key_columns, num_slots)).agg(
        F.sum(record_size(text_column))
    )
    loads = dict(slot_totals.collect())
    return [loads.get(slot, 0) for slot in range(num_slots)]


def with_shard(
    records: DataFrame, slot_map: SlotMap, *, key_columns: Sequence[str] = KEY_COLUMNS
) -> DataFrame:
    """Add ``virtual_slot`` and ``shard`` columns without a shuffle."""
    slot = _virtual_slot(key_columns, len(slot_map.owners))
    return records.withColumns(
        {"virtual_slot": slot, "shard": _shard_for_slot(slot_map, slot)}
    )


def records_to_move(sharded: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Return the records that ``slot_map`` reassigns, with the destination in ``new_shard``.

    Uses the stored ``virtual_slot``, so no rehashing or shuffle is needed.
    """
    new_shard = _shard_for_slot(slot_map, F.col("virtual_slot"))
    return sharded.withColumn("new_shard", new_shard).filter("new_shard != shard")


def write_shards(
    records: DataFrame,
    store: SlotMapStore,
    num_shards: int,
    path: str,
    *,
    key_columns: Sequence[str] = KEY_COLUMNS,
    text_column: str = "text",
    file_bytes: int = FILE_BYTES,
) -> SlotMap:
    """Rebalance the stored map for the records, and write them to a new directory as Parquet.

    Each shard is a ``shard=<n>`` partition directory. The number of writer tasks per shard scales
    with shard size.
    """
    column_kwargs = {"key_columns": key_columns, "text_column": text_column}
    loads = slot_loads(records, len(store.load().owners), **column_kwargs)
    slot_map = store.rebalance(loads, num_shards)
    tasks_per_shard = max(math.ceil(sum(loads) / num_shards / file_bytes), 1)
    partition_id = F.col("shard") * tasks_per_shard + F.pmod(
        F.hash(*key_columns, text_column), F.lit(tasks_per_shard)
    )
    sharded = with_shard(records, slot_map, key_columns=key_columns)
    partitioned = sharded.repartitionById(num_shards * tasks_per_shard, partition_id)
    partitioned.sortWithinPartitions("shard", *key_columns).write.parquet(
        path, partitionBy="shard"
    )
    manifest = {"map_version": slot_map.version, "schema": sharded.schema.jsonValue()}
    FileSystem(records.sparkSession, path).create_text(
        f"{path}/_shards.json", json.dumps(manifest)
    )
    return slot_map


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read the records and add ``position``, a gapless 0-based index across each shard's files."""
    manifest = json.loads(FileSystem(spark, path).read_text(f"{path}/_shards.json"))
    stored = spark.read.schema(StructType.fromJson(manifest["schema"])).parquet(path)
    file_metadata = stored.metadataColumn("_metadata")
    rows = stored.select(
        "shard",
        file_metadata["file_name"].alias("file"),
        file_metadata["row_index"].alias("row_no"),
        F.struct("*").alias("row"),
    )
    running_count = F.sum("count").over(Window.partitionBy("shard").orderBy("file"))
    file_offsets = (
        rows.groupBy("shard", "file")
        .count()
        .withColumn("first", running_count - F.col("count"))
    )
    row_with_position = F.col("row").withField(
        "position", F.col("first") + F.col("row_no")
    )
    joined = join_lookup(rows, materialize(file_offsets), ["shard", "file"])
    return joined.select(row_with_position.alias("row")).select("row.*")


def _shard_for_slot(slot_map: SlotMap, slot: Column) -> Column:
    return F.from_json(F.lit(json.dumps(slot_map.owners)), "array<int>")[slot]


def _virtual_slot(key_columns: Sequence[str], num_slots: int) -> Column:
    return F.pmod(F.xxhash64(*key_columns), F.lit(num_slots)).cast("int")
