"""Parquet tables with atomic commits: every write goes to a new folder.

A folder becomes visible only after it is committed, so an interrupted write leaves the table unchanged.
Each table supports one writer at a time, and writes never list the table's history.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace
from itertools import chain, count
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemetrics.config import SettingError
from coursemetrics.operators.joins import semi_join, replace_groups
from coursemetrics.storage import folders
from coursemetrics.storage.buckets import BucketLayout

PARTITION_BYTES = 128 << 20

_COMMIT_MARKER = "_COMMITTED"
_SNAPSHOT = "snapshot"
_CHANGE = "change"
_PARTITION = "partition"
_EMPTY_SNAPSHOT = f"empty_{_SNAPSHOT}"


class AppendTable:
    """An append-only table of named batches. Appends are idempotent per batch name."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def exists(self) -> bool:
        return any(map(self._is_committed, folders.children(self.spark, self.path)))

    def append(self, rows: DataFrame, batch_id: str | int) -> DataFrame:
        """Append a batch and return its rows, read back from storage."""
        return self.spark.read.schema(rows.schema).parquet(self.begin(rows, batch_id))

    def begin(self, rows: DataFrame, batch_id: str | int) -> str:
        """Append a batch and return its folder. Complete Parquet files moved there later become part of the batch."""
        for attempt in count(1):
            name = f"batch-{batch_id}_attempt-{attempt}"
            if not folders.exists(self.spark, f"{self.path}/{name}"):
                rows.write.parquet(f"{self.path}/{name}")
                folders.touch(self.spark, f"{self.path}/{name}/{_COMMIT_MARKER}")
            if self._is_committed(name):
                return f"{self.path}/{name}"

    def read(self, prefix: str = "") -> DataFrame:
        """Read the committed batches whose names start with ``prefix``."""
        names = (
            name
            for name in folders.children(self.spark, self.path)
            if name.startswith(f"batch-{prefix}")
        )
        return self.spark.read.parquet(
            *(f"{self.path}/{name}" for name in filter(self._is_committed, names))
        )

    def _is_committed(self, name: str) -> bool:
        return folders.exists(self.spark, f"{self.path}/{name}/{_COMMIT_MARKER}")


class _PartitionSizes(NamedTuple):
    """Sizes in bytes of a partition's snapshot, its subsequent changes, and its initial data after a split."""

    snapshot: int = 0
    changes: int = 0
    at_split: int = 0


@dataclass(frozen=True)
class _Commit:
    """The state of a keyed table. ``live`` maps each partition subfolder to its active commit folders, oldest first."""

    number: int = 0
    name: str | None = None
    schema: str = ""
    partitions: int = 0
    split: Sequence[int] = ()
    live: dict[str, list[str]] = field(default_factory=dict)
    sizes: dict[str, Sequence[int]] = field(default_factory=dict)

    @property
    def buckets(self) -> BucketLayout:
        return BucketLayout(self.partitions, self.split)

    def parts(self) -> list[str]:
        return [
            f"{_PARTITION}={partition_id}" for partition_id in self.buckets.numbers()
        ] or [""]

    def folders(self, part: str, commit_type: str) -> list[str]:
        return [
            f"{name}/{part}"
            for name in self.live.get(part, [])
            if name.endswith(commit_type)
        ]

    def size(self, part: str) -> _PartitionSizes:
        return _PartitionSizes(*self.sizes.get(part, ()))


class KeyedTable:
    """A merge-on-read table in which an upsert replaces all rows for a key.

    A change writes only the affected keys. Readers merge changes with the latest snapshot, and every
    ``max_changes`` changes are compacted into a new snapshot. Until a snapshot exists, the rows returned
    by ``seed`` serve as the base, so an existing table can be updated without copying it first.

    A table may be hash-partitioned on the key columns in ``partitioned_by``. Each partition is then read,
    compacted and migrated from the seed independently, and is split once it reaches twice ``partition_bytes``.
    This keeps the cost of a change independent of table size. ``seed_bytes`` determines the initial partition count.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        seed: Callable[[], DataFrame | None] = lambda: None,
        seed_bytes: Callable[[], int] = lambda: 0,
        max_changes: int = 16,
        partitioned_by: Sequence[str] = (),
        partition_bytes: int | None = None,
    ):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.seed = seed
        self.seed_bytes = seed_bytes
        self.max_changes = max_changes
        self.partitioned_by = list(partitioned_by)
        self.partition_bytes = partition_bytes or PARTITION_BYTES
        self._known = _Commit()

    def exists(self) -> bool:
        return self.version() is not None

    def version(self) -> str | None:
        """Return the name of the latest commit."""
        return self._latest().name

    def write(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows`` and return them, read back from storage."""
        state = self._writable()
        written = self._snapshot(state, rows, state.parts())
        self._split_grown()
        return written

    def replace(self, rows: DataFrame, cleared: DataFrame | None = None) -> DataFrame:
        """Upsert ``rows`` by key and return them, read back from storage.

        Existing rows for the keys in ``cleared`` are deleted even if there are no replacements.
        """
        if not self.exists() and self.seed() is None:
            return self.write(rows)
        change = rows.withColumn("_removed", F.lit(False))
        if cleared is not None:
            tombstones = cleared.select(*self.keys, F.lit(True).alias("_removed"))
            change = change.unionByName(tombstones, allowMissingColumns=True)
        written = self._commit(self._writable(), change, _CHANGE, ends=())
        if parts_to_compact := list(filter(self._is_due, self._known.live)):
            self._snapshot(self._known, self._read(parts_to_compact), parts_to_compact)
            self._split_grown()
        return written.filter("NOT _removed").drop("_removed")

    def read(self, around: DataFrame | None = None) -> DataFrame:
        """Read the table, optionally pruned to the partitions that the keys in ``around`` hash to."""
        parts = self._latest().parts()
        if around is not None and len(parts) > 1:
            partition_ids = around.agg(
                F.collect_set(self._known.buckets.of(self.partitioned_by))
            ).first()[0]
            parts = [f"{_PARTITION}={partition_id}" for partition_id in partition_ids]
        return self._read(parts)

    def has_snapshot(self) -> bool:
        """Return whether every partition has a snapshot, so the seed is no longer needed."""
        return all(
            self._known.folders(part, _SNAPSHOT) for part in self._latest().parts()
        )

    def superseded(self) -> list[str]:
        """Return the folders that readers no longer need, so the table's owner can expire them."""
        latest = self._latest()
        live_names = {name for names in latest.live.values() for name in names}
        written_names = [
            name
            for name in folders.children(self.spark, self.path)
            if name[0].isdigit()
        ]
        stale_commits = [
            name
            for name in written_names
            if name < (latest.name or "") and name not in live_names
        ]
        candidates = [
            (name, part)
            for name in live_names.intersection(written_names)
            for part in self._parts_in(name, latest)
        ]
        stale_parts = [
            f"{name}/{part}"
            for name, part in sorted(candidates)
            if name not in latest.live.get(part, [])
        ]
        return [f"{self.path}/{folder}" for folder in stale_commits + stale_parts]

    def _read(self, parts: Collection[str]) -> DataFrame:
        state = self._known
        seed_parts = [part for part in parts if not state.folders(part, _SNAPSHOT)]
        seed = self.seed() if seed_parts else None
        if not state.number:
            if seed is None:
                raise SettingError(f"there is no table at {self.path}")
            return seed
        rows = self._load(
            folder for part in parts for folder in state.folders(part, _SNAPSHOT)
        ).drop("_removed")
        if seed is not None:
            if len(seed_parts) < len(state.parts()):
                seed = seed.filter(
                    state.buckets.of(self.partitioned_by).isin(
                        *map(_parse_partition_id, seed_parts)
                    )
                )
            rows = seed.unionByName(rows) if len(seed_parts) < len(parts) else seed
        change_folders = [state.folders(part, _CHANGE) for part in parts]
        if not any(change_folders):
            return rows
        # Data files are either directly in the commit folder or in one of its partition subfolders.
        commit_number = F.substring(
            F.substring_index(
                "_metadata.file_path", "/", -3 if state.partitions else -2
            ),
            1,
            8,
        )
        changes = self._load(chain.from_iterable(change_folders)).withColumn(
            "_commit", commit_number.cast("int")
        )
        latest_commits = changes.groupBy(*self.keys).agg(
            F.max("_commit").alias("_commit")
        )
        if max(map(len, change_folders)) > 1:
            changes = semi_join(changes, latest_commits, [*self.keys, "_commit"])
        return replace_groups(
            rows,
            changes.filter("NOT _removed").drop("_commit", "_removed"),
            latest_commits,
            self.keys,
        )

    def _load(self, names: Iterable[str]) -> DataFrame:
        paths = (
            f"{self.path}/{name}"
            for name in names
            if not name.startswith(_EMPTY_SNAPSHOT)
        )
        return self.spark.read.schema(self._known.schema).parquet(*paths)

    def _is_due(self, part: str) -> bool:
        """Return whether a partition needs compaction, based on the count and total size of its changes."""
        size = self._known.size(part)
        change_folders = self._known.folders(part, _CHANGE)
        return len(change_folders) >= self.max_changes or size.changes > max(
            size.snapshot, self.partition_bytes
        )

    def _split_grown(self) -> None:
        """Split oversized partitions. Each must also have doubled since its last split, as one hot key cannot be split."""
        state = self._known
        buckets, oversized_parts = state.buckets, []
        for part in filter(None, state.live):
            size = state.size(part)
            if (
                split_factor := size.snapshot
                // max(size.at_split, self.partition_bytes)
            ) > 1:
                buckets = buckets.divided(_parse_partition_id(part), split_factor)
                oversized_parts.append(part)
        if oversized_parts:
            new_state = replace(state, split=buckets.split)
            self._snapshot(
                new_state,
                self._read(oversized_parts),
                set(new_state.parts()) - set(state.parts()),
                by_split=True,
            )

    def _snapshot(
        self,
        state: _Commit,
        rows: DataFrame,
        parts: Collection[str],
        by_split: bool = False,
    ) -> DataFrame:
        written = self._commit(
            state, rows.withColumn("_removed", F.lit(False)), _SNAPSHOT, parts, by_split
        )
        return written.drop("_removed")

    def _commit(
        self,
        state: _Commit,
        rows: DataFrame,
        commit_type: str,
        ends: Collection[str],
        by_split: bool = False,
    ) -> DataFrame:
        """Commit ``rows`` as a new folder, superseding all earlier folders for the partitions in ``ends``."""
        name = f"{state.number + 1:08d}-{folders.generate_unique_name()}_{commit_type}"
        if len(state.parts()) > 1:
            partitioned = rows.withColumn(
                _PARTITION, state.buckets.of(self.partitioned_by)
            ).hint("rebalance", _PARTITION)
            partitioned.write.partitionBy(_PARTITION).parquet(f"{self.path}/{name}")
        else:
            rows.write.parquet(f"{self.path}/{name}/{state.parts()[0]}")
        written_parts = self._parts_in(name, state)
        retained_parts = set(state.parts()).intersection(state.live).difference(ends)
        live = {part: state.live[part] for part in retained_parts} | {
            part: [_EMPTY_SNAPSHOT] for part in set(ends).difference(written_parts)
        }
        sizes = {part: state.size(part) for part in retained_parts}
        for part in written_parts:
            prev_size = state.size(part)
            added_bytes = folders.count_bytes(self.spark, f"{self.path}/{name}/{part}")
            live[part] = [*live.get(part, []), name]
            if commit_type == _CHANGE:
                sizes[part] = prev_size._replace(
                    changes=prev_size.changes + added_bytes
                )
            else:
                sizes[part] = _PartitionSizes(
                    snapshot=added_bytes,
                    at_split=added_bytes if by_split else prev_size.at_split,
                )
        commit = replace(
            state,
            number=state.number + 1,
            name=name,
            schema=rows.schema.toDDL(),
            live=live,
            sizes=sizes,
        )
        folders.write_text_atomic(
            self.spark, self._entry(commit.number), json.dumps(asdict(commit))
        )
        self._known = commit
        return self._load(f"{name}/{part}" for part in written_parts)

    def _parts_in(self, name: str, state: _Commit) -> list[str]:
        if not state.partitions:
            return [""]
        return [
            part
            for part in folders.children(self.spark, f"{self.path}/{name}")
            if part.startswith(_PARTITION)
        ]

    def _writable(self) -> _Commit:
        """Return the latest state or, before the first commit, an empty state with the initial partition count."""
        if self.exists() or not self.partitioned_by:
            return self._known
        return _Commit(partitions=self.seed_bytes() // self.partition_bytes + 1)

    def _latest(self) -> _Commit:
        """Find the latest commit by exponential search from the cached one. Relies on contiguous commit numbers."""
        commit_number = self._known.number
        step = 1
        expanding = True
        while step:
            if folders.exists(self.spark, self._entry(commit_number + step)):
                commit_number += step
            else:
                expanding = False
            step = 2 * step if expanding else step // 2
        if commit_number > self._known.number:
            self._known = _Commit(
                **json.loads(folders.read_text(self.spark, self._entry(commit_number)))
            )
        return self._known

    def _entry(self, commit_number: int) -> str:
        return f"{self.path}/_commits/{commit_number:08d}.json"


def _parse_partition_id(part: str) -> int:
    return int(part.partition("=")[2])
