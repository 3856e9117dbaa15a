"""Reporting queries over the stored tables, across activities, students and courses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coursemetrics.config import get_configured_time_zone
from coursemetrics.model import ASSIGNMENT, FORUM, H5P, GRADED_KINDS, QUIZ
from coursemetrics.reports import (
    assignments,
    courses,
    forums,
    paths,
    quizzes,
    students,
    synchronised,
)
from coursemetrics.storage.store import Store


def student_course_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one profile per student and course across all five activity kinds."""
    return students.student_course_profile(Store(spark, data_dir).read_all())


def course_gradebook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each student's best marks into a course total, with class rank and percentile."""
    return students.course_gradebook(Store(spark, data_dir).read_all(GRADED_KINDS))


def students_needing_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find students flagged on at least two risk indicators in a course: pass rate, grades or timeliness."""
    store = Store(spark, data_dir)
    return students.students_needing_support(store.read(QUIZ), store.read(ASSIGNMENT))


def study_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise each student's events, ending a session after more than 30 minutes of inactivity."""
    return students.study_sessions(Store(spark, data_dir).read_all())


def activity_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report transitions between a course's activities, with frequency, student count and elapsed time."""
    return paths.activity_paths(Store(spark, data_dir).read_all())


def practice_before_quiz(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each first quiz attempt to the student's latest preceding H5P attempt."""
    store = Store(spark, data_dir)
    return students.practice_before_quiz(store.read(QUIZ), store.read(H5P))


def student_pass_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute first-attempt and eventual student pass rates for each quiz."""
    return quizzes.student_pass_rates(Store(spark, data_dir).read(QUIZ))


def retake_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the score gain and time between attempts for each successive quiz retake."""
    return quizzes.retake_gains(Store(spark, data_dir).read(QUIZ))


def hardest_quizzes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three quizzes with the lowest pass rate in each course."""
    return quizzes.hardest_quizzes(Store(spark, data_dir).read(QUIZ))


def quiz_limit_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find students who violated a quiz's time limit, availability window or attempt limit."""
    return quizzes.quiz_limit_breaches(Store(spark, data_dir).read(QUIZ))


def peak_concurrent_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent quiz attempts per day."""
    return quizzes.peak_concurrent_attempts(Store(spark, data_dir).read(QUIZ))


def quiz_difficulty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each quiz's mean first-attempt score, adjusted for student ability."""
    return quizzes.quiz_difficulty(Store(spark, data_dir).read(QUIZ))


def approx_quiz_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of quiz scores and durations per course and site-wide."""
    return quizzes.approx_quiz_quantiles(Store(spark, data_dir).read(QUIZ))


def synchronised_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of students who repeatedly start and finish quizzes together with the same score."""
    return synchronised.synchronised_attempts(Store(spark, data_dir).read(QUIZ))


def deadline_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise submissions and their grades by submission time relative to each deadline."""
    return assignments.deadline_profile(Store(spark, data_dir).read(ASSIGNMENT))


def grading_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each assignment's ungraded submission count and oldest ungraded submission time."""
    return assignments.grading_backlog(Store(spark, data_dir).read(ASSIGNMENT))


def forum_score_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the quiz results of non-posting, single-post and active forum users in each course."""
    store = Store(spark, data_dir)
    return forums.forum_score_link(store.read(QUIZ), store.read(FORUM))


def discussion_response_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each forum's unanswered discussion count and response times for answered discussions."""
    return forums.discussion_response_times(Store(spark, data_dir).read(FORUM))


def reply_tree_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each post's root, depth and descendant count in its reply tree."""
    return forums.reply_tree_depth(Store(spark, data_dir).read(FORUM))


def forum_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each student's influence within a course based on the replies their posts generate."""
    return forums.forum_influence(Store(spark, data_dir).read(FORUM))


def discussion_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of students connected by forum replies in each course."""
    return forums.discussion_circles(Store(spark, data_dir).read(FORUM))


def course_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per course with its size, results, timeliness, forum engagement and flagged activities."""
    return courses.course_scorecard(Store(spark, data_dir).read_all())


def score_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact score statistics at activity, course and site level."""
    return courses.score_rollup(Store(spark, data_dir).read_all(GRADED_KINDS))


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention for each cohort of students who started a course in the same week."""
    return courses.weekly_retention(Store(spark, data_dir).read_all())


def activity_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate student events by activity kind, weekday and local hour."""
    return courses.activity_heatmap(
        Store(spark, data_dir).read_all(), get_configured_time_zone()
    )


def approx_active_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and four-week active student counts per activity kind and site-wide."""
    return courses.approx_active_students(Store(spark, data_dir).read_all())


def approx_course_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of courses with high student overlap."""
    return courses.course_overlap(Store(spark, data_dir).read(QUIZ))
