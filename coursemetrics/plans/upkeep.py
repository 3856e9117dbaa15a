"""Table maintenance jobs: upserts, incremental summaries, data erasure and CSV re-export."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemetrics.analysis.statistics import compute_activity_statistics
from coursemetrics.config import SettingError, Site
from coursemetrics.functions.rounding import percentage
from coursemetrics.model import ACTIVITY_KEY, QUIZ, Facts, Kind
from coursemetrics.operators.joins import semi_join, union_all, anti_join
from coursemetrics.session import map_concurrently
from coursemetrics.storage import folders
from coursemetrics.storage.csv_files import write_activity_csv
from coursemetrics.storage.store import Store
from coursemetrics.storage.table import AppendTable, KeyedTable
from coursemetrics.storage.workspace import staging

SUBMISSION_KEY = [*ACTIVITY_KEY, "submissionid"]
# Versions of a submission are ordered by these columns, with nulls sorting lowest.
SUBMISSION_VERSION_ORDER = [
    "loaded_at",
    "submitted_unix",
    "status",
    "grade",
    "anon_user",
]


def split_backfill_batches(df: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split stored rows into backfill batches that cover equal ``loaded_at`` intervals."""
    loaded_seconds = F.unix_seconds("loaded_at")
    min_ts, max_ts = df.select(
        F.zeroifnull(F.min(loaded_seconds)), F.zeroifnull(F.max(loaded_seconds))
    ).first()
    boundaries = [
        F.timestamp_seconds(F.lit(min_ts + (max_ts + 1 - min_ts) * n // num_batches))
        for n in range(num_batches + 1)
    ]
    return [
        df.filter((F.col("loaded_at") >= start) & (F.col("loaded_at") < end))
        for start, end in pairwise(boundaries)
    ]


def upsert_submissions(
    batch: DataFrame, batch_name: str, target: KeyedTable, quarantine: AppendTable
) -> None:
    """Upsert the latest version of each submission into ``target``; rows without an id go to ``quarantine``.

    Only versions newer than the stored one are written, so batches can be replayed or arrive out of order.
    """
    quarantine.append(batch.filter("submissionid IS NULL"), batch_name)
    version = F.struct(*SUBMISSION_VERSION_ORDER)
    updates = (
        batch.filter("submissionid IS NOT NULL")
        .groupBy(*SUBMISSION_KEY)
        .agg(F.max(version).alias("version"))
    )
    if target.exists():
        stored_versions = target.read(around=batch).select(
            *SUBMISSION_KEY, version.alias("stored")
        )
        updates = updates.join(stored_versions, SUBMISSION_KEY, "left").filter(
            "stored IS NULL OR version > stored"
        )
    target.replace(updates.select(*SUBMISSION_KEY, "version.*"))


def refresh_quiz_summary(attempts: DataFrame, summary: KeyedTable) -> None:
    """Build the summary or, if it exists, recompute only the quizzes with newly loaded attempts.

    ``loaded_through`` is each row's high-water mark, which assumes that loads become visible
    atomically and in order. ``refreshed`` flags rows written after the initial build.
    """
    is_incremental = summary.exists()
    watermark = (
        summary.read().agg(F.unix_micros(F.max("loaded_through"))).first()[0]
        if is_incremental
        else None
    )
    new_rows = (
        attempts
        if watermark is None
        else attempts.filter(F.col("loaded_at") > F.timestamp_micros(F.lit(watermark)))
    )
    with staging(attempts.sparkSession) as stage:
        changed_quizzes = stage(
            new_rows.groupBy(*ACTIVITY_KEY).agg(
                F.max("loaded_at").alias("loaded_through")
            )
        )
        if is_incremental:
            if changed_quizzes.isEmpty():
                return
            attempts = semi_join(attempts, changed_quizzes, ACTIVITY_KEY)
        updates = compute_activity_statistics(attempts, QUIZ, stage=stage).select(
            *ACTIVITY_KEY,
            F.col("n_rows").alias("attempts"),
            F.col("students").alias("unique_students"),
            F.try_divide("total_value", "n_values").alias("mean_score_pct"),
            F.col("median_value").alias("median_score_pct"),
            percentage(F.col("n_pass"), F.col("n_values")).alias("pass_rate_pct"),
            F.lit(is_incremental).alias("refreshed"),
        )
        summary.replace(updates.join(changed_quizzes, ACTIVITY_KEY))


def erase_students(store: Store, erasure_requests: DataFrame, site: Site) -> DataFrame:
    """Rewrite the store's tables without the given users' rows and return audit counts per kind and course.

    The erased rows remain in ``store.superseded()`` until the store's owner deletes those folders.
    The store retains the users' pseudonyms to exclude their rows from future ingestion.
    """
    kinds = store.kinds()
    if not kinds:
        raise SettingError("the store has no tables")
    requested_users = erasure_requests.filter("userid IS NOT NULL").select(
        site.code("userid").alias("anon_user")
    )
    erased_users = store.erased.replace(requested_users.distinct())

    def erase_from_table(kind: Kind) -> DataFrame:
        before_df = store.read(kind)
        stages = {
            "before": before_df.select("course_id"),
            "erased": semi_join(before_df, erased_users, ["anon_user"]).select(
                "course_id", "anon_user"
            ),
            "after": store.tables[kind]
            .write(anti_join(before_df, erased_users, ["anon_user"]))
            .select("course_id"),
        }
        return union_all(
            df.selectExpr("*", f"'{kind.name}' AS kind", f"'{name}' AS stage")
            for name, df in stages.items()
        )

    audit_df = union_all(
        map_concurrently(store.spark, erase_from_table, kinds).values()
    )
    return audit_df.groupBy("kind", "course_id").agg(
        *(
            F.expr(f"count_if(stage = '{name}') AS rows_{name}")
            for name in ("before", "erased", "after")
        ),
        F.count_distinct("anon_user").alias("students_erased"),
    )


def write_activity_files(
    facts: Facts, output: str, folder_name: str = "activities"
) -> str:
    """Overwrite ``output/folder_name`` with one CSV file per stored activity and return its path."""
    spark = next(iter(facts.values())).sparkSession
    with folders.publishing(spark, output, folder_name) as draft_dir:

        def write_kind(kind: Kind) -> None:
            # The generated id breaks ties between duplicate rows.
            position = F.struct(
                "loaded_at", "file_row", F.monotonically_increasing_id().alias("number")
            )
            write_activity_csv(
                facts[kind].select(*kind.columns, position.alias("position")),
                kind,
                draft_dir,
            )

        map_concurrently(spark, write_kind, facts)
    return f"{output}/{folder_name}"
