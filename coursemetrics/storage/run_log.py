"""Per-run job logs, stored as one numbered folder of JSON Lines files per step and written in parallel."""

from __future__ import annotations

import json
from datetime import datetime, timezone
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemetrics.storage import folders

ENTRY_SCHEMA = "time timestamp, course_id bigint, event string, kind string, cmid bigint, n bigint, detail string"


class RunLog:
    """Event log for one run. Sorting ``folder/*/*.json`` by path gives the entries in event order."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._steps = (f"{folder}/{step:06d}" for step in count(1))

    def note(self, event: str) -> None:
        """Log a run-level event."""
        entry = {
            "time": f"{datetime.now(timezone.utc):%Y-%m-%dT%H:%M:%S.%f}"[:-3] + "Z",
            "event": event,
        }
        folders.write_text_atomic(
            self.spark, f"{next(self._steps)}/run.json", json.dumps(entry) + "\n"
        )

    def add(self, entries: DataFrame) -> None:
        """Log ``entries`` with the current timestamp. Their columns must be a subset of ``ENTRY_SCHEMA``."""
        entries.select(F.current_timestamp().alias("time"), "*").write.option(
            "timeZone", "UTC"
        ).json(next(self._steps))


def read_logs(spark: SparkSession, pattern: str) -> DataFrame:
    """Read log entries from the folders matching ``pattern``, adding a ``place`` column as the sort key."""
    entries = spark.read.schema(ENTRY_SCHEMA).json(f"{pattern}/*")
    line_id = F.monotonically_increasing_id().alias("line")
    return entries.withColumn(
        "place", F.struct("_metadata.file_path", "_metadata.file_block_start", line_id)
    )
