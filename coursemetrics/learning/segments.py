"""Segment students by their usage of each activity kind."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemetrics.analysis.rows import get_distinct_actions
from coursemetrics.model import Facts
from coursemetrics.reports.students import ROW_COUNT_COLUMNS
from coursemetrics.session import map_concurrently
from coursemetrics.storage.workspace import materialise


def cluster_students(
    facts: Facts, num_segments: int = 5, num_restarts: int = 3
) -> DataFrame:
    """Return each student's action counts per kind and their k-means segment, fitted on standardised log counts.

    Many students have the same counts, so points are deduplicated and weighted by frequency.
    """
    columns = list(ROW_COUNT_COLUMNS.values())
    students = materialise(
        get_distinct_actions(facts)
        .groupBy("anon_user")
        .agg(
            *(
                F.expr(f"count_if(kind = '{kind.name}') AS {name}")
                for kind, name in ROW_COUNT_COLUMNS.items()
            )
        )
    )
    stats = students.select(
        *(
            F.array(F.avg(F.log1p(name)), F.stddev_pop(F.log1p(name)))
            for name in columns
        )
    ).first()
    z_scores = [
        (F.log1p(name) - mean) / stddev
        for name, (mean, stddev) in zip(columns, stats)
        if stddev
    ]
    if not z_scores:
        return students.withColumn("segment", F.lit(0))
    features = array_to_vector(F.array(*z_scores))
    points = materialise(
        students.groupBy(*columns).count().orderBy(*columns)
    ).withColumn("features", features)

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=num_segments,
            seed=seed,
            weightCol="count",
            predictionCol="segment",
            tol=0.01,
            maxIter=50,
        ).fit(points)

    models = map_concurrently(students.sparkSession, fit, range(num_restarts)).values()
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(students.withColumn("features", features)).drop(
        "features"
    )
