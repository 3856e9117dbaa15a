"""Fit and apply linear models with a time-based train/test split.

The boolean column ``is_earlier`` marks the training examples. Unlabelled examples are excluded from training.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursemetrics.storage.workspace import materialise

_REG_PARAM = 0.01


def predict_probability(
    df: DataFrame, features: Mapping[str, str], label: str, output_col: str
) -> DataFrame:
    """Return the test examples with the predicted probability that the boolean ``label`` is true.

    Falls back to the Laplace-smoothed positive rate if the training set does not contain both classes.
    """
    train_df, test_df = _train_test_split(df, features, label)
    count, positives = train_df.selectExpr("count(*)", "count_if(label = 1)").first()
    if positives in (0, count):
        return test_df.withColumn(output_col, F.lit((positives + 1) / (count + 2)))
    model = LogisticRegression(regParam=_REG_PARAM, tol=1e-4).fit(train_df)
    return test_df.withColumn(
        output_col, 1 / (1 + F.exp(-_linear_score(model, features)))
    )


def predict_value(
    df: DataFrame,
    features: Mapping[str, str],
    label: str,
    output_col: str,
    default: float,
) -> DataFrame:
    """Return the test examples with a prediction of the numeric ``label``, or ``default`` without training data."""
    train_df, test_df = _train_test_split(df, features, label)
    min_label, max_label = train_df.selectExpr("min(label)", "max(label)").first()
    if min_label == max_label:
        return test_df.withColumn(
            output_col, F.lit(default if min_label is None else min_label)
        )
    model = LinearRegression(regParam=_REG_PARAM, solver="normal").fit(train_df)
    return test_df.withColumn(output_col, _linear_score(model, features))


def _train_test_split(
    df: DataFrame, features: Mapping[str, str], label: str
) -> tuple[DataFrame, DataFrame]:
    """Return the training and test sets. ``features`` maps names to SQL expressions that must never be null."""
    df = materialise(
        df.withColumns(
            {name: F.expr(f"double({sql})") for name, sql in features.items()}
        )
    )
    labelled_df = df.filter(f"is_earlier AND {label} IS NOT NULL").selectExpr(
        *features, f"double({label}) AS label"
    )
    train_df = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(labelled_df)
    return train_df, df.filter("NOT is_earlier")


def _linear_score(model, features: Mapping[str, str]) -> Column:
    """Return the model's linear predictor as a column expression, so that scoring needs no feature vectors."""
    terms = (
        F.col(name) * float(weight)
        for name, weight in zip(features, model.coefficients.toArray())
    )
    return sum(terms, F.lit(model.intercept))
