"""Sharding through fixed virtual slots and a stored, versioned slot-to-shard map."""

from __future__ import annotations

import heapq
import json
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.tables import read, written
from kestrel.sources.store import latest_version, load_version, save_version

SLOTS = 8192
ROW_OVERHEAD = 16
"""Bytes that a record takes besides its text."""


def assign_slots(sizes: dict[int, int], shards: int, current: dict[int, int] | None = None, slack: float = 0.001) -> dict[int, int]:
    """A map of slots to shards whose byte totals are near equal.

    Slots stay where ``current`` has them, unless their shard is gone or holds
    more than the mean and ``slack``.  Slots to be moved go, largest first, to
    the shard that holds least.
    """
    mean = sum(sizes.values()) / shards
    held: dict[int, list[int]] = {shard: [] for shard in range(shards)}
    moving = []
    for slot in sizes:
        shard = (current or {}).get(slot)
        (held[shard] if shard in held else moving).append(slot)
    loads = {shard: sum(sizes[slot] for slot in slots) for shard, slots in held.items()}
    for shard, slots in held.items():
        for slot in sorted(slots, key=lambda s: (-sizes[s], s)):
            if loads[shard] <= mean * (1 + slack):
                break
            slots.remove(slot)
            moving.append(slot)
            loads[shard] -= sizes[slot]
    out = {slot: shard for shard, slots in held.items() for slot in slots}
    heap = [(load, shard) for shard, load in loads.items()]
    heapq.heapify(heap)
    for slot in sorted(moving, key=lambda s: (-sizes[s], s)):
        load, shard = heapq.heappop(heap)
        out[slot] = shard
        heapq.heappush(heap, (load + sizes[slot], shard))
    return out


def shard_records(docs: DataFrame, shards: int, map_name: str, slots: int = SLOTS) -> DataFrame:
    """Put every row into a shard so that the shards' byte totals are near equal.

    A row's id picks one of ``slots`` virtual slots for good.  Only the bytes
    and rows of each slot reach the driver, at most ``slots`` rows.  The newest
    stored map named ``map_name`` is edited where shards have grown uneven, and
    saved as a new version if that changed it.  Within its shard a row's
    position is the rows of the slots before its own, plus its rank in its
    slot, so no task sorts more than one slot.

    A NULL text has no bytes; rows with equal or NULL ids share a slot and are
    counted one by one.  Extra columns are ignored.

    Returns doc_id, size, text_crc32, law, shard, slot (the position),
    grown_shard (NULL: byte totals decide, not the number of shards alone)
    and virtual_slot.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + F.lit(ROW_OVERHEAD)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.pmod(F.xxhash64("doc_id"), F.lit(slots)).cast("int").alias("virtual_slot"),
    )
    rows = written(rows, "sharding")
    totals = {r[0]: (r[1], r[2]) for r in rows.groupBy("virtual_slot").agg(F.sum("size"), F.count("*")).collect()}
    version = latest_version(spark, map_name)
    current = None
    if version is not None:
        current = {r["virtual_slot"]: r["shard"] for r in load_version(spark, map_name, version).collect()}
    placed = assign_slots({slot: size for slot, (size, _) in totals.items()}, shards, current)

    filled = dict.fromkeys(range(shards), 0)
    entries = []
    for slot in sorted(placed):
        entries.append({"virtual_slot": slot, "shard": placed[slot], "before": filled[placed[slot]]})
        filled[placed[slot]] += totals[slot][1]
    slot_map = spark.sql(
        "SELECT inline(from_json(:entries, 'array<struct<virtual_slot: int, shard: int, before: bigint>>'))",
        args={"entries": json.dumps(entries)},
    )
    if placed != current:
        save_version(slot_map.select("virtual_slot", "shard"), map_name)

    in_slot = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32")
    return (
        rows.withColumn("rank", F.row_number().over(in_slot))
        .join(F.broadcast(slot_map), "virtual_slot")
        .select(
            "doc_id",
            "size",
            "text_crc32",
            F.lit("bytes").alias("law"),
            "shard",
            (F.col("before") + F.col("rank") - 1).alias("slot"),
            F.lit(None).cast("int").alias("grown_shard"),
            "virtual_slot",
        )
    )


def shard_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """``documents`` in 40 shards of near equal size."""
    return shard_records(read(spark, base_dir, "documents"), 40, f"slot_map_{crc32(base_dir.encode()):08x}")
