"""The five activity kinds and their schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

ACTIVITY_KEY = ["course_id", "cmid"]
KIND_ACTIVITY_KEY = ["kind", *ACTIVITY_KEY]
ENROLMENT_KEY = ["course_id", "anon_user"]

# Lineage columns stored alongside each kind's own columns. Every row records its load time. Rows imported
# from a file also record their position in it and whether the file lacked a user column.
LINEAGE_SCHEMA = "loaded_at timestamp, file_row bigint, users_unknown boolean"


def column_types(schema: str) -> dict[str, str]:
    """Parse a flat DDL schema into an ordered mapping of column name to SQL type."""
    return dict(column.split() for column in schema.split(","))


@dataclass(frozen=True)
class Kind:
    """An activity kind's schema and the names used for it in settings, files and tables."""

    name: str
    plural: str
    table: str
    selection_column: str
    file_name: str
    schema: str
    title_column: str
    untitled: str
    id_column: str
    time_column: str

    @property
    def types(self) -> dict[str, str]:
        return column_types(self.schema)

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def instance_column(self) -> str:
        """Name of the kind-specific instance ID column, which follows ``course_id`` and ``cmid`` in the schema."""
        return self.columns[2]


# Fact DataFrames keyed by activity kind; may cover only some kinds.
Facts = dict[Kind, DataFrame]


QUIZ = Kind(
    name="quiz",
    plural="quizzes",
    table="stored_quiz_attempts",
    selection_column="quiz_cmids",
    file_name="quiz_%s.csv",
    schema="""
        course_id bigint, cmid bigint, quizid bigint, quiz_name string, anon_user string,
        attemptid bigint, attempt_no bigint, state string, timestart string, timefinish string,
        started_unix bigint, finished_unix bigint, duration_seconds bigint, duration_minutes double,
        raw_score double, raw_max double, scaled_max double, score_pct double, scaled_grade double,
        timeopen bigint, timeclose bigint, timelimit_seconds bigint, attempts_allowed bigint""",
    title_column="quiz_name",
    untitled="Unknown Quiz",
    id_column="attemptid",
    time_column="started_unix",
)

ASSIGNMENT = Kind(
    name="assign",
    plural="assignments",
    table="stored_submissions",
    selection_column="assign_cmids",
    file_name="assign_%s.csv",
    schema="""
        course_id bigint, cmid bigint, assignid bigint, assign_name string, anon_user string,
        submissionid bigint, status string, submitted_unix bigint, submitted_at string,
        allowsubmissionsfromdate bigint, duedate bigint, cutoffdate bigint,
        time_to_submit_seconds bigint, time_to_submit_hours double, grade string""",
    title_column="assign_name",
    untitled="Unknown Assignment",
    id_column="submissionid",
    time_column="submitted_unix",
)

H5P = Kind(
    name="h5pactivity",
    plural="h5p",
    table="stored_h5p_attempts",
    selection_column="h5p_cmids",
    file_name="h5p_%s.csv",
    schema="""
        course_id bigint, cmid bigint, h5pactivityid bigint, h5p_name string, anon_user string,
        attemptid bigint, timestart string, timefinish string, started_unix bigint,
        finished_unix bigint, duration_seconds bigint, score double, maxscore double,
        score_pct double""",
    title_column="h5p_name",
    untitled="Unknown H5P",
    id_column="attemptid",
    time_column="started_unix",
)

FORUM = Kind(
    name="forum",
    plural="forums",
    table="stored_posts",
    selection_column="forum_cmids",
    file_name="forum_%s_posts.csv",
    schema="""
        course_id bigint, cmid bigint, forumid bigint, forum_name string, discussionid bigint,
        postid bigint, parentid bigint, anon_user string, created_unix bigint, created_at string,
        subject string""",
    title_column="forum_name",
    untitled="Unknown Forum",
    id_column="postid",
    time_column="created_unix",
)

DATABASE = Kind(
    name="data",
    plural="databases",
    table="stored_entries",
    selection_column="data_cmids",
    file_name="data_%s.csv",
    schema="""
        course_id bigint, cmid bigint, databaseid bigint, database_name string, entryid bigint,
        anon_user string, created_unix bigint, created_at string, approved boolean""",
    title_column="database_name",
    untitled="Unknown Database",
    id_column="entryid",
    time_column="created_unix",
)

KINDS = (QUIZ, ASSIGNMENT, H5P, FORUM, DATABASE)
GRADED_KINDS = (QUIZ, ASSIGNMENT, H5P)
CHARTED_KINDS = (*GRADED_KINDS, FORUM)
