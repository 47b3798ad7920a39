"""Calibrated risks against the chances that drew the outcomes, and how many files filters read, on made-up rows."""

import random

from pyspark.sql import functions as F

from churnlens.operators.calibration import calibrated
from churnlens.plans import churn_model, usage_ingest
from churnlens.sources.sinks import cluster_table


def test_risk_follows_the_observed_share_and_never_falls(spark):
    draw = random.Random(5)
    # A score that overstates: the chance is its square.
    rows = [(k, s, int(draw.random() < s * s)) for k, s in enumerate(draw.randrange(101) / 100 for _ in range(20_000))]
    df = spark.createDataFrame(rows, "id long, score double, churned int")
    found = calibrated(df, df.where("id % 2 = 0"), "score", "churned").collect()
    by_score = {}
    for r in found:
        assert 0 <= r.risk <= 1 and by_score.setdefault(r.score, r.risk) == r.risk
    risks = [by_score[s] for s in sorted(by_score)]
    assert risks == sorted(risks) and len(found) == len(rows)
    assert sum(abs(by_score[s] - s * s) for s in by_score) / len(by_score) < 0.04


def test_without_known_outcomes_the_score_is_the_risk(spark):
    df = spark.createDataFrame([(0.25, None), (0.75, None)], "score double, churned int")
    assert [r.risk for r in calibrated(df, df, "score", "churned").orderBy("score").collect()] == [0.25, 0.75]


def test_every_customer_gets_a_calibrated_risk(spark, sf001):
    found = churn_model.calibrated_churn_risk(spark, sf001)
    rows = found.orderBy("score").collect()
    assert len(rows) == found.select("area_code", "phone_number").distinct().count() > 0
    assert [r.risk for r in rows] == sorted(r.risk for r in rows) and {r.side for r in rows} == {"train", "test"}


def shares_read(df, column_sets):
    """For each set of columns, the mean share of files that a filter on one of its values has to read."""
    files = df.groupBy("file").agg(*[f(c).alias(f"{n}_{c}") for c in sum(column_sets, []) for n, f in (("min", F.min), ("max", F.max))]).collect()
    shares = []
    for columns in column_sets:
        values = df.select(*columns).distinct().dropna().collect()
        read = sum(all(f[f"min_{c}"] is not None and f[f"min_{c}"] <= v[c] <= f[f"max_{c}"] for c in columns) for v in values for f in files)
        shares.append(read / len(values) / len(files))
    return shares


def test_filters_on_state_and_on_customer_skip_most_files(spark, scratch):
    draw = random.Random(2)
    # One state and one customer hold a third of all rows.
    rows = [(None if k % 97 == 0 else f"S{draw.randrange(50):02}", draw.choice([408, 415, 510]), f"{draw.randrange(3000):04}", k) for k in range(12_000)]
    rows += [("S07", 415, "0001", k) for k in range(6_000)]
    df = spark.createDataFrame(rows, "state string, area_code int, phone_number string, n int")
    cluster_table(df, scratch, "state", ["area_code", "phone_number"], 64)
    found = spark.read.parquet(scratch).select("*", F.col("_metadata.file_name").alias("file"))
    assert sorted(map(str, found.drop("file").collect())) == sorted(map(str, df.collect()))
    sizes = [r["count"] for r in found.groupBy("file").count().collect()]
    assert len(sizes) <= 64 and max(sizes) <= 3 * sum(sizes) / len(sizes)
    by_state, by_customer = shares_read(found, [["state"], ["area_code", "phone_number"]])
    assert by_state <= 0.25 and by_customer <= 0.5


def test_clustering_keeps_all_rows(spark, odd, scratch):
    found = usage_ingest.cluster_usage_by_state_and_customer(spark, odd, k=5, out_path=scratch)
    assert found.select("file").distinct().count() <= 5
    usage = spark.read.parquet(f"{odd}/phone_usage.parquet").select(*found.drop("file").columns)
    assert found.drop("file").exceptAll(usage).count() == usage.exceptAll(found.drop("file")).count() == 0
