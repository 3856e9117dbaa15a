"""Data quality checks to run on pending files and stored rows before relying on their metrics."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemetrics.functions.measures import null_if_empty
from coursemetrics.functions.parsing import parse_as_type, as_whole_number
from coursemetrics.functions.times import DAY
from coursemetrics.model import (
    ACTIVITY_KEY,
    FORUM,
    KINDS,
    KIND_ACTIVITY_KEY,
    QUIZ,
    Facts,
    Kind,
)
from coursemetrics.operators.joins import semi_join, union_all
from coursemetrics.operators.ranking import last_per_key
from coursemetrics.sources.activity_files import (
    FILE_RECENCY_ORDER,
    CurrentFiles,
    explode_cell_rows,
    split_and_deduplicate_chunks,
    with_activity,
    with_header,
)

LATE_LOAD_SECONDS = 2 * DAY


def validate_export_files(export_files: DataFrame) -> DataFrame:
    """Classify each file as ``current``, ``superseded`` or ``ignored`` and validate it against its kind's schema."""
    files = with_activity(export_files)
    file_metadata = files.drop("content").distinct()
    current_files = file_metadata.groupBy(*KIND_ACTIVITY_KEY).agg(
        F.max(F.struct(*FILE_RECENCY_ORDER))["file_id"].alias("file_id")
    )
    schema_checks = _check_file_schemas(
        files.filter("kind IS NOT NULL").select("file_id", "kind", "cmid", "content")
    )
    return (
        file_metadata.join(
            current_files.selectExpr("file_id", "true AS is_current"), "file_id", "left"
        )
        .join(schema_checks, "file_id", "left")
        .selectExpr(
            "file_id",
            "course_id",
            "file_name",
            "CASE WHEN kind IS NULL THEN 'ignored' WHEN is_current THEN 'current' ELSE 'superseded' END AS status",
            "kind",
            "cmid",
            *schema_checks.columns[1:],
        )
    )


def export_changes(files: CurrentFiles, stored_attempts: DataFrame) -> DataFrame:
    """Diff the current files against the stored quiz attempts and return those added, removed or changed."""
    attempt_key = [*ACTIVITY_KEY, "attemptid"]

    def get_latest_versions(
        df: DataFrame, alias: str, order_by: list[str]
    ) -> DataFrame:
        versions = df.filter("attemptid IS NOT NULL").select(
            *attempt_key, "state", "score_pct", "loaded_at", "file_row"
        )
        return last_per_key(versions, attempt_key, order_by).selectExpr(
            *attempt_key, f"struct(state, score_pct) AS {alias}"
        )

    affected_attempts = semi_join(stored_attempts, files.of(QUIZ), ACTIVITY_KEY)
    return (
        get_latest_versions(
            affected_attempts, "old", ["loaded_at", "score_pct", "state"]
        )
        .join(
            get_latest_versions(files.rows(QUIZ), "new", ["file_row"]),
            attempt_key,
            "full",
        )
        .filter("NOT old <=> new")
        .selectExpr(
            *attempt_key,
            "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change_type",
            "old.state AS old_state",
            "new.state AS new_state",
            "old.score_pct AS old_score_pct",
            "new.score_pct AS new_score_pct",
        )
    )


def store_quality(facts: Facts) -> DataFrame:
    """Count duplicates, conflicting versions, missing values and late-arriving rows per activity kind and course."""
    versions = union_all(_distinct_versions(df, kind) for kind, df in facts.items())
    count_columns = [
        "n_rows",
        "repeated_rows",
        "missing_user",
        "missing_time",
        "late_rows",
    ]
    sum_exprs = [F.sum(name).alias(name) for name in count_columns]
    return (
        versions.groupBy(*KIND_ACTIVITY_KEY, "record_id")
        .agg(F.count("*").alias("versions"), *sum_exprs)
        .groupBy("kind", "course_id")
        .agg(
            *sum_exprs[:2],
            F.expr(
                "count_if(record_id IS NOT NULL AND versions > 1) AS conflicting_ids"
            ),
            F.expr("sum(if(record_id IS NULL, n_rows, 0)) AS missing_id"),
            *sum_exprs[2:],
        )
    )


def control_totals(facts: Facts) -> DataFrame:
    """Compute per-activity control totals that must be preserved by a round trip through an export file."""
    all_rows = union_all(
        df.select(
            F.lit(kind.name).alias("kind"),
            *ACTIVITY_KEY,
            null_if_empty("anon_user").alias("anon_user"),
            null_if_empty(kind.title_column).alias("title"),
            (F.length("subject") if kind is FORUM else F.lit(0)).alias("subject_chars"),
        )
        for kind, df in facts.items()
    )
    return all_rows.groupBy(*KIND_ACTIVITY_KEY).agg(
        F.expr("count(*) AS n_rows"),
        F.expr("count(DISTINCT anon_user) AS students"),
        F.expr("min(title) AS activity_name"),
        F.expr(
            "sum(zeroifnull(length(title)) + zeroifnull(subject_chars)) AS text_chars"
        ),
    )


def _check_file_schemas(files: DataFrame) -> DataFrame:
    schemas_by_kind = F.from_json(
        F.lit(json.dumps({kind.name: kind.types for kind in KINDS})),
        "map<string, map<string, string>>",
    )
    chunks = (
        split_and_deduplicate_chunks(with_header(files))
        .withColumn("layout", schemas_by_kind[F.col("kind")])
        .selectExpr(
            "file_id",
            "cmid",
            "array_join(sort_array(array_except(map_keys(layout), header)), ',') AS missing_columns",
            "array_join(sort_array(array_except(header, map_keys(layout))), ',') AS extra_columns",
            "transform(header, (name, n) -> if(array_position(header, name) = n + 1, layout[name], NULL)) AS types",
            "int(array_position(header, 'cmid')) - 1 AS cmid_place",
            "rows",
        )
    )
    when_clauses = " ".join(
        f"WHEN '{sql_type}' THEN {parse_as_type('cell', sql_type)} IS NULL"
        for sql_type in ("bigint", "double")
    )
    invalid_cells_sql = f"filter(cells, (cell, n) -> cell != '' AND CASE get(types, n) {when_clauses} END)"
    return (
        explode_cell_rows(chunks, chunks.columns[:-1])
        .groupBy("file_id", "missing_columns", "extra_columns")
        .agg(
            F.expr("count(row_index) AS n_rows"),
            F.expr("count_if(array_size(cells) < array_size(types)) AS short_rows"),
            F.expr(f"zeroifnull(sum(array_size({invalid_cells_sql}))) AS bad_cells"),
            F.expr(
                f"count_if({as_whole_number('get(cells, cmid_place)')} != cmid) AS foreign_rows"
            ),
        )
        .select(
            "file_id",
            "n_rows",
            "missing_columns",
            "extra_columns",
            "short_rows",
            "bad_cells",
            "foreign_rows",
        )
    )


def _distinct_versions(df: DataFrame, kind: Kind) -> DataFrame:
    """Deduplicate rows by content, ignoring load time, and return data quality counts for each version."""
    time_column = kind.time_column
    is_late_sql = f"CASE WHEN {time_column} > 0 THEN unix_micros(loaded_at) > try_multiply({time_column} + {LATE_LOAD_SECONDS}, 1000000) END"
    # Distinguish a record's versions by two 64-bit hashes to avoid shuffling wide rows.
    # xxhash64 skips nulls, so each column's null flag is hashed as well.
    hash_inputs = ", ".join(f"{name}, {name} IS NULL" for name in kind.columns)
    digests = (
        F.expr(f"xxhash64({seed}, {hash_inputs}) AS digest_{seed}") for seed in (1, 2)
    )
    return (
        df.groupBy(*ACTIVITY_KEY, kind.id_column, "anon_user", time_column, *digests)
        .agg(
            F.count("*").alias("n_rows"),
            F.expr(f"count_if({is_late_sql}) AS late_rows"),
        )
        .selectExpr(
            f"'{kind.name}' AS kind",
            *ACTIVITY_KEY,
            f"{kind.id_column} AS record_id",
            "n_rows",
            "n_rows - 1 AS repeated_rows",
            "if(anon_user IS NULL, n_rows, 0) AS missing_user",
            f"if({time_column} > 0, 0, n_rows) AS missing_time",
            "late_rows",
        )
    )
