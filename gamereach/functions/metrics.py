"""Confusion labels and the eight evaluation metrics as column expressions.

A scored label is positive when its rating is above 0 and predicted positive
when its score is at least 0.5.  Spark orders NaN above every number, so NaN
is tested first: a NaN on either side is a true negative, as in the JVM's
IEEE comparisons.  Ratios with a zero denominator are NaN.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Score at or above which a label is predicted positive.
POSITIVE_SCORE = 0.5

METRIC_NAMES = [
    "mse",
    "accuracy",
    "precision",
    "recall",
    "fallout",
    "sensitivity",
    "specificity",
    "f",
]



def nan() -> Column:
    """A NaN double literal."""
    return F.lit(float("nan"))


def _undefined(c: Column) -> Column:
    return c.isNull() | F.isnan(c)


def outcome(rating: str | Column = "rating", prediction: str | Column = "prediction",
            threshold: float = POSITIVE_SCORE) -> Column:
    """'tp', 'fn', 'fp' or 'tn' for one scored label."""
    r = F.col(rating) if isinstance(rating, str) else rating
    p = F.col(prediction) if isinstance(prediction, str) else prediction
    actual = r > 0
    predicted = p >= F.lit(threshold)
    return (
        F.when(_undefined(r) | _undefined(p), F.lit("tn"))
        .when(actual & predicted, F.lit("tp"))
        .when(actual, F.lit("fn"))
        .when(predicted, F.lit("fp"))
        .otherwise(F.lit("tn"))
    )


def ratio(num: Column, den: Column) -> Column:
    """num / den in double precision, NaN when den is 0 (or NaN propagates)."""
    n = num.cast("double")
    d = den.cast("double")
    return F.when(d == 0.0, nan()).otherwise(n / d)


def f_score(precision: Column, recall: Column) -> Column:
    """2 * ((p * r) / (p + r)), NaN when undefined."""
    return F.lit(2.0) * ratio(precision * recall, precision + recall)


def count_aggs(label: str = "outcome") -> list[Column]:
    """Aggregates for tp, fp, fn, tn over an outcome column (always bigint, 0 when empty)."""
    return [
        F.count_if(F.col(label) == F.lit(name)).cast("bigint").alias(name)
        for name in ("tp", "fp", "fn", "tn")
    ]


def mean_squared(rating: str = "rating", prediction: str = "prediction") -> Column:
    """Mean of (rating - prediction)^2; NaN when there is no row or a term is NaN."""
    return F.coalesce(F.avg(F.pow(F.col(rating) - F.col(prediction), 2)), nan())


def metric_columns(n: str = "n") -> list[Column]:
    """The eight metrics from columns tp, fp, fn, tn, mse (and the row count ``n``)."""
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    precision = ratio(tp, tp + fp)
    recall = ratio(tp, tp + fn)
    return [
        F.col("mse").cast("double").alias("mse"),
        ratio(tp + tn, F.col(n)).alias("accuracy"),
        precision.alias("precision"),
        recall.alias("recall"),
        ratio(fp, fp + tn).alias("fallout"),
        recall.alias("sensitivity"),
        ratio(tn, fp + tn).alias("specificity"),
        f_score(precision, recall).alias("f"),
    ]
