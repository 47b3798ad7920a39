"""Turning model scores into risks that match how often something really happens."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Score ranges the curve is fitted on; it stays this small however many rows there are.
SCORE_RANGES = 1000


def calibrated(scored: DataFrame, known: DataFrame, score: str, outcome: str, risk: str = "risk") -> DataFrame:
    """scored with `risk` added, the share of positive outcomes to expect at the row's score.

    The curve is an isotonic regression on `known`, rows whose 0 or 1 in `outcome` the model has
    not learned from. So a higher score never has a lower risk, and equal scores have equal risk.
    Scores lie in 0 to 1. Without known outcomes the score itself is the risk.
    """
    ranges = known.where(F.col(score).isNotNull() & F.col(outcome).isNotNull()).groupBy(F.floor(F.col(score) * SCORE_RANGES))
    points = ranges.agg(F.avg(score).alias("_score"), F.avg(outcome).alias("_share"), F.count("*").cast("double").alias("_rows"))
    points = points.select("_score", "_share", "_rows").persist()
    try:
        if not points.take(1):
            return scored.withColumn(risk, F.col(score))
        assembler = VectorAssembler(inputCols=["_score"], outputCol="_scores")
        curve = IsotonicRegression(featuresCol="_scores", labelCol="_share", weightCol="_rows", predictionCol=risk)
        model = curve.fit(assembler.transform(points))
    finally:
        points.unpersist()
    found = model.transform(assembler.transform(scored.withColumn("_score", F.col(score))))
    return found.withColumn(risk, F.greatest(F.lit(0.0), F.least(F.lit(1.0), risk))).drop("_score", "_scores")
