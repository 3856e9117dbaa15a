"""Reports on forum engagement, reply graphs and response times."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemetrics.analysis.statistics import MIN_ACTIVE_POSTS
from coursemetrics.functions.times import DAY
from coursemetrics.model import ACTIVITY_KEY, ENROLMENT_KEY
from coursemetrics.operators.components import connected_components
from coursemetrics.operators.distribution import exact_median
from coursemetrics.operators.joins import lookup_join
from coursemetrics.operators.pagerank import pagerank
from coursemetrics.operators.ranking import top_per_key
from coursemetrics.operators.trees import tree_positions
from coursemetrics.storage.workspace import materialise

DISCUSSION_KEY = [*ACTIVITY_KEY, "discussionid"]


def forum_score_link(attempts: DataFrame, posts: DataFrame) -> DataFrame:
    """Compare the quiz level (mean of best scores) of silent, single-post and active students in each course."""
    group_key = ["course_id", "engagement"]
    quiz_levels = (
        attempts.filter("anon_user IS NOT NULL AND score_pct IS NOT NULL")
        .groupBy(*ENROLMENT_KEY, "cmid")
        .agg(F.max("score_pct").alias("best"))
        .groupBy(*ENROLMENT_KEY)
        .agg(F.avg("best").alias("level"))
    )
    engagement_sql = f"CASE WHEN posts >= {MIN_ACTIVE_POSTS} THEN 'active' WHEN posts > 0 THEN 'single' ELSE 'silent' END"
    # Materialise because the median scans the levels twice and both scans must see identical values.
    students = materialise(
        quiz_levels.join(
            posts.groupBy(*ENROLMENT_KEY).agg(
                F.count_distinct("postid").alias("posts")
            ),
            ENROLMENT_KEY,
            "left",
        )
        .fillna(0, ["posts"])
        .withColumn("engagement", F.expr(engagement_sql))
    )
    means = students.groupBy(*group_key).agg(
        F.count("*").alias("students"),
        F.avg("posts").alias("mean_posts"),
        F.avg("level").alias("mean_level"),
    )
    return means.join(
        exact_median(students, group_key, "level", "median_level"), group_key
    )


def discussion_response_times(posts: DataFrame) -> DataFrame:
    """Summarise, per forum, unanswered discussions and the time to the first post by a second student."""
    first_posts = (
        posts.filter("anon_user IS NOT NULL AND created_unix > 0")
        .groupBy(*DISCUSSION_KEY, "anon_user")
        .agg(F.min("created_unix").alias("joined"))
    )
    response_times = (
        top_per_key(first_posts, DISCUSSION_KEY, ["joined"], 2)
        .groupBy(*DISCUSSION_KEY)
        .agg(F.expr("if(count(*) = 2, max(joined) - min(joined), NULL) AS wait"))
    )
    return (
        response_times.groupBy(*ACTIVITY_KEY)
        .agg(
            F.expr("count(*) AS discussions"),
            F.expr("count_if(wait IS NULL) AS unanswered"),
            F.expr(f"count_if(wait <= {DAY}) AS within_day"),
            F.expr("max(wait) AS max_wait_seconds"),
        )
        .join(
            exact_median(response_times, ACTIVITY_KEY, "wait", "median_wait_seconds"),
            ACTIVITY_KEY,
            "left",
        )
        .select(
            *ACTIVITY_KEY,
            "discussions",
            "unanswered",
            "within_day",
            "median_wait_seconds",
            "max_wait_seconds",
        )
    )


def reply_tree_depth(posts: DataFrame) -> DataFrame:
    """Return each post's root, depth and descendant count, or nulls for posts in or descended from a cycle."""
    nodes = _deduplicate_posts(posts).selectExpr(
        *DISCUSSION_KEY,
        "postid AS node",
        "coalesce(nullifzero(parentid), postid) AS parent",
    )
    return tree_positions(nodes, DISCUSSION_KEY).withColumnsRenamed(
        {"node": "postid", "root": "root_postid"}
    )


def forum_influence(posts: DataFrame) -> DataFrame:
    """Compute each student's PageRank in the course's reply graph, where edges point to the student replied to."""
    ranks = pagerank(build_reply_edges(posts), ["course_id"])
    return ranks.selectExpr(
        "course_id",
        "node AS anon_user",
        "sent AS replies_sent",
        "received AS replies_received",
        "rank AS influence",
    )


def discussion_circles(posts: DataFrame) -> DataFrame:
    """Assign each author to a circle: a connected component of the course's graph of mutual replies."""
    mutual_edges = materialise(
        build_reply_edges(posts)
        .groupBy(
            "course_id",
            F.expr("least(source, target) AS source"),
            F.expr("greatest(source, target) AS target"),
        )
        .count()
        .filter("count = 2")
        .drop("count")
    )
    degrees = (
        mutual_edges.selectExpr(
            "course_id", "explode(array(source, target)) AS anon_user"
        )
        .groupBy(*ENROLMENT_KEY)
        .agg(F.count("*").alias("partners"))
    )
    members = materialise(
        connected_components(mutual_edges, ["course_id"]).withColumnsRenamed(
            {"node": "anon_user", "component": "circle_id"}
        )
    )
    component_sizes = members.groupBy("course_id", "circle_id").agg(
        F.count("*").alias("circle_size")
    )
    authors = (
        _deduplicate_posts(posts)
        .filter("anon_user IS NOT NULL")
        .select(*ENROLMENT_KEY)
        .distinct()
    )
    connected_authors = lookup_join(
        members, component_sizes, ["course_id", "circle_id"]
    ).join(degrees, ENROLMENT_KEY)
    return authors.join(connected_authors, ENROLMENT_KEY, "left").selectExpr(
        *ENROLMENT_KEY,
        "zeroifnull(partners) AS partners",
        "ifnull(circle_id, anon_user) AS circle_id",
        "ifnull(circle_size, 1) AS circle_size",
    )


def build_reply_edges(posts: DataFrame) -> DataFrame:
    """Build per-course edges whose ``weight`` counts replies from ``source`` to ``target``, excluding self-replies."""
    authored_posts = _deduplicate_posts(posts).filter("anon_user IS NOT NULL")
    parent_posts = authored_posts.selectExpr(
        *DISCUSSION_KEY, "postid AS parentid", "anon_user AS target"
    )
    return (
        lookup_join(authored_posts, parent_posts, [*DISCUSSION_KEY, "parentid"])
        .filter("anon_user != target")
        .groupBy("course_id", F.col("anon_user").alias("source"), "target")
        .agg(F.count("*").alias("weight"))
    )


def _deduplicate_posts(posts: DataFrame) -> DataFrame:
    """Return one row per post ID, resolving conflicting versions by taking the maximum author and parent ID."""
    return (
        posts.filter("postid IS NOT NULL")
        .groupBy(*DISCUSSION_KEY, "postid")
        .agg(F.max("anon_user").alias("anon_user"), F.max("parentid").alias("parentid"))
    )
