"""Persistent store of activity rows from previous exports, with one table per activity kind."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from coursemetrics.model import ACTIVITY_KEY, KINDS, LINEAGE_SCHEMA, Facts, Kind
from coursemetrics.storage import folders
from coursemetrics.storage.table import KeyedTable


class Store:
    """Activity ``tables``, ingested file records (``taken_in``) and ``erased`` user pseudonyms under ``folder``.

    Each table is seeded from the read-only Parquet table ``<seed>/<table>.parquet``, if it exists.
    ``seed`` defaults to ``folder``. Tables are partitioned by course, so ingesting files for active
    courses rewrites data for past courses only when they share a partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        seed: str | None = None,
        partition_bytes: int | None = None,
    ):
        self.spark = spark
        self._seeds = {kind: f"{seed or folder}/{kind.table}.parquet" for kind in KINDS}
        make_table = partial(
            KeyedTable,
            spark,
            partitioned_by=["course_id"],
            partition_bytes=partition_bytes,
        )
        self.tables = {
            kind: make_table(
                f"{folder}/{kind.table}",
                ACTIVITY_KEY,
                partial(self._seed, kind),
                partial(folders.count_bytes, spark, path),
            )
            for kind, path in self._seeds.items()
        }
        self.taken_in = {
            kind: make_table(f"{folder}/taken_in/{kind.plural}", ACTIVITY_KEY)
            for kind in KINDS
        }
        self.erased = KeyedTable(spark, f"{folder}/erased", ["anon_user"])

    def kinds(self) -> list[Kind]:
        """Return the activity kinds that have a committed table or a seed."""
        return [
            kind
            for kind, table in self.tables.items()
            if table.exists() or table.seed() is not None
        ]

    def read(self, kind: Kind) -> DataFrame:
        return self.tables[kind].read()

    def read_all(self, kinds: Iterable[Kind] = KINDS) -> Facts:
        return {kind: self.read(kind) for kind in kinds}

    def superseded(self) -> list[str]:
        """Return the paths of seeds and old versions that are no longer read, so the owner can expire them."""
        seeds = [
            self._seeds[kind]
            for kind, table in self.tables.items()
            if table.has_snapshot()
        ]
        versions = [
            folder for table in self.tables.values() for folder in table.superseded()
        ]
        return [seed for seed in seeds if folders.exists(self.spark, seed)] + versions

    def _seed(self, kind: Kind) -> DataFrame | None:
        if not folders.exists(self.spark, self._seeds[kind]):
            return None
        return self.spark.read.schema(f"{kind.schema}, {LINEAGE_SCHEMA}").parquet(
            self._seeds[kind]
        )
