"""Versioned mapping from a fixed number of virtual slots to shards."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from tallylog.sources.files import Folder


@dataclass(frozen=True)
class SlotMap:
    """Assignment of virtual slots to shards.

    ``owners`` holds the shard for each slot. ``crowded`` holds the hot keys: hashes of texts whose
    duplicates would overload a single slot.
    """

    version: int
    shards: int
    owners: tuple[int, ...]
    crowded: tuple[int, ...] = ()

    @classmethod
    def round_robin(cls, shards: int, slots: int) -> SlotMap:
        """Create version 0, assigning slots round-robin regardless of data distribution."""
        return cls(0, shards, tuple(slot % shards for slot in range(slots)))

    @classmethod
    def load(cls, folder: Folder, version: int | None = None) -> SlotMap | None:
        """Load a stored version (the latest by default), or return None if it does not exist."""
        if version is None:
            matches = (
                re.fullmatch(r"version-(\d+)\.json", name) for name in folder.children()
            )
            version = max((int(match[1]) for match in matches if match), default=0)
        data = folder.read_note(f"version-{version}.json")
        return data and cls(
            version, data["shards"], tuple(data["owners"]), tuple(data["crowded"])
        )

    def save(self, folder: Folder) -> None:
        """Save this version. Existing versions are never overwritten."""
        folder.write_note(f"version-{self.version}.json", asdict(self))

    def rebalanced(
        self, sizes: Sequence[int], shards: int, tolerance: float
    ) -> SlotMap:
        """Return a copy rebalanced across ``shards`` shards for the given slot ``sizes``.

        Slots from removed shards are reassigned to the least-loaded shard. Slots then move one at a
        time from overloaded shards to the least-loaded one, until loads differ by at most
        ``tolerance`` times the mean or no move improves the balance. All other slots, and their
        records, stay in place.
        """
        slots_by_shard: list[set[int]] = [set() for _ in range(shards)]
        loads = [0] * shards
        owners = list(self.owners)

        def assign_slot(slot: int, shard: int) -> None:
            owners[slot] = shard
            slots_by_shard[shard].add(slot)
            loads[shard] += sizes[slot]

        for slot in sorted(
            range(len(owners)), key=lambda i: (owners[i] >= shards, -sizes[i])
        ):
            assign_slot(
                slot, owners[slot] if owners[slot] < shards else loads.index(min(loads))
            )

        mean_load = sum(sizes) / shards
        while True:
            target = loads.index(min(loads))
            for source in sorted(range(shards), key=lambda shard: -loads[shard]):
                imbalance = loads[source] - loads[target]
                if imbalance <= tolerance * mean_load:
                    return replace(self, shards=shards, owners=tuple(owners))
                ideal_size = min(loads[source] - mean_load, mean_load - loads[target])
                if candidates := [
                    slot
                    for slot in slots_by_shard[source]
                    if 0 < sizes[slot] < imbalance
                ]:
                    slot = min(
                        candidates, key=lambda i: (abs(sizes[i] - ideal_size), i)
                    )
                    slots_by_shard[source].remove(slot)
                    loads[source] -= sizes[slot]
                    assign_slot(slot, target)
                    break

    def moves_to(self, other: SlotMap) -> list[tuple[int, int, int]]:
        """Return ``(slot, old_shard, new_shard)`` for each slot reassigned in ``other``."""
        pairs = enumerate(zip(self.owners, other.owners, strict=True))
        return [(slot, old, new) for slot, (old, new) in pairs if old != new]
