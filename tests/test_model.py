"""AUC against a brute-force count of pairs, splits, and laws of the trained model."""

import random

from pyspark.sql import functions as F

from churnlens.operators.auc import binned_auc, exact_auc
from churnlens.operators import churn_model as churn_model_ops
from churnlens.operators.churn_model import keyed_split_score
from churnlens.plans import churn_model
from churnlens.streaming import jobs as streaming


def brute_auc(pairs):
    pos = [s for s, y in pairs if y == 1 and s is not None]
    neg = [s for s, y in pairs if y == 0 and s is not None]
    if not pos or not neg:
        return None
    credit = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return credit / (len(pos) * len(neg))


def test_auc_small_cases(spark):
    df = spark.createDataFrame([(0.1, 0), (0.4, 0), (0.4, 1), (0.8, 1)], "s double, y int")
    assert exact_auc(df, "s", "y").first()["auc"] == 0.875
    one_class = spark.createDataFrame([(0.1, 1), (0.4, 1)], "s double, y int")
    assert exact_auc(one_class, "s", "y").first()["auc"] is None


def test_auc_matches_brute_force(spark):
    rng = random.Random(7)
    pairs = [(float(rng.randint(0, 40)) if rng.random() > 0.05 else None, rng.choice([0, 1, 1, 0, 0, 2])) for _ in range(600)]
    df = spark.createDataFrame(pairs, "s double, y int")
    want = brute_auc([(s, y) for s, y in pairs if y in (0, 1)])
    got = exact_auc(df, "s", "y", ranges=7).first()
    assert abs(got["auc"] - want) < 1e-12
    assert got["positives"] == sum(1 for s, y in pairs if s is not None and y == 1)
    assert abs(binned_auc(df, "s", "y", bins=1000).first()["auc"] - want) < 0.005


def test_keyed_split_matches_md5_rule(spark):
    import hashlib

    # made-up customer keys for the test
    df = spark.createDataFrame([(415, "382-4657"), (408, "")], "area_code int, phone_number string")
    got = [r[0] for r in df.select(keyed_split_score(42)).collect()]
    want = [int(hashlib.md5(f"42|{a}|{p}".encode()).hexdigest()[:8], 16) / 2**32 for a, p in [(415, "382-4657"), (408, "")]]
    assert got == want


def test_splits_are_complete(spark, sf001):
    sides = {r["side"]: r["rows"] for r in churn_model.split_usage_random(spark, sf001).collect()}
    total = spark.read.parquet(f"{sf001}/phone_usage.parquet").count()
    assert sides["train"] + sides["test"] == total and 0.6 < sides["train"] / total < 0.8
    keyed = churn_model.split_usage_keyed(spark, sf001)
    assert keyed.count() == keyed.select("area_code", "phone_number").distinct().count()


def test_training_run_laws(spark, sf001):
    run, runs_path = churn_model.run_training(spark, sf001)
    r = run.record
    assert r["max_depth"] == 10 and r["num_trees"] == 10 and len(r["features"]) == 13 and r["seed"] == 42
    assert r["train_rows"] > 0 and r["test_rows"] > 0 and r["auc"] is not None
    assert len(run.model.stages[-1].trees) == 10
    scored = churn_model.score_with_saved_model(spark, sf001, model_path=r["model_path"])
    again = churn_model.score_with_saved_model(spark, sf001, model_path=r["model_path"])
    assert sorted(map(tuple, scored.collect())) == sorted(map(tuple, again.collect()))
    assert scored.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
    logged = churn_model.log_run(spark, runs_path, r)
    assert logged.count() == 1 and logged.first()["run_id"] == r["run_id"]


def test_runs_of_chosen_settings_share_a_folder(spark, sf0001, scratch):
    small, runs_path = churn_model.run_training(spark, sf0001, out_dir=scratch, features=["total_day_minutes", "account_length"], max_depth=3, num_trees=2)
    assert len(small.model.stages[-1].trees) == 2 and small.model.stages[-1].numFeatures == 2
    # made-up record of a run that was trained elsewhere
    other = {"experiment": "e", "run_id": "r1", "max_depth": 5, "num_trees": 4, "features": ["a", "b"], "seed": 7, "auc": 0.5, "model_path": "m"}
    assert churn_model.log_training_run(spark, sf0001, other, runs_path).count() == 2
    rows = {r["run_id"]: r.asDict() for r in churn_model.log_training_run(spark, sf0001, other | {"auc": 0.75}, runs_path).collect()}
    assert set(rows) == {"r1", small.record["run_id"]} and rows["r1"] == other | {"auc": 0.75}
    assert rows[small.record["run_id"]]["max_depth"] == 3


def test_repeated_rows_are_split_one_by_one(spark):
    same = spark.createDataFrame([(1, "a")] * 1000, "area_code int, phone_number string").repartition(3)
    train, test = churn_model_ops.random_split(same)
    assert 670 <= train.count() <= 730 and train.count() + test.count() == 1000


def test_tuning_keeps_all_runs_and_tests_one_setting(spark, sf0001, scratch):
    settings = [churn_model_ops.ForestSetting(2, 3), churn_model_ops.ForestSetting(4, 2, ("total_day_minutes", "number_customer_service_calls"))]
    for runs in (3, 6):
        rows = churn_model.tune_churn_model(spark, sf0001, settings, out_dir=scratch).collect()
        assert [(r["max_depth"], r["num_trees"], len(r["features"])) for r in rows] == [(2, 3, 13), (4, 2, 2)]
        chosen = [r for r in rows if r["chosen"]]
        assert len(chosen) == 1 and chosen[0]["validation_auc"] == max((r["validation_auc"] for r in rows if r["validation_auc"] is not None), default=None)
        assert all(r["test_auc"] is None for r in rows if not r["chosen"])
        logged = churn_model_ops.read_runs(spark, f"{scratch}/runs").collect()
        assert len(logged) == len({r["run_id"] for r in logged}) == runs and {r["run_id"] for r in rows} <= {r["run_id"] for r in logged}
    models = {r["model_path"] for r in logged if r["model_path"]}
    assert len(models) == 2 and all(churn_model_ops.load_model(m).stages for m in models)


def test_streaming_fact_resumes_without_duplicates(spark, sf0001, scratch):
    first = streaming.stream_checkout_fact(spark, sf0001, out_dir=scratch).count()
    second = streaming.stream_checkout_fact(spark, sf0001, out_dir=scratch).count()
    source = spark.read.parquet(f"{sf0001}/checkout_events.parquet").count()
    assert first == second == source


def test_streaming_merge_resumes_without_reapplying(spark, sf0001, scratch):
    merged = streaming.stream_usage_updates_merge(spark, sf0001, out_dir=scratch)
    rows = sorted(map(tuple, merged.collect()), key=repr)
    from churnlens.sources.versioned_table import VersionedTable

    table = VersionedTable(spark, f"{scratch}/table")
    versions = table.latest_version()
    again = table.merge_batches(spark.read.parquet(f"{sf0001}/usage_updates.parquet"))
    assert again == [] and table.latest_version() == versions
    assert sorted(map(tuple, table.current().collect()), key=repr) == rows
    resumed = streaming.stream_usage_updates_merge(spark, sf0001, out_dir=scratch)
    assert sorted(map(tuple, resumed.collect()), key=repr) == rows and table.latest_version() == versions


def test_feature_importances_cover_the_13_features(spark, sf001):
    rows = churn_model.forest_feature_importances(spark, sf001).collect()
    assert [r["position"] for r in rows] == list(range(13))
    assert abs(sum(r["importance"] for r in rows) - 1.0) < 1e-9
    assert all(r["importance"] >= 0 for r in rows)


def test_hourly_counts_resume_from_checkpoint(spark, sf0001, scratch):
    first = sorted(map(tuple, streaming.stream_checkout_counts_by_hour(spark, sf0001, out_dir=scratch).collect()))
    again = sorted(map(tuple, streaming.stream_checkout_counts_by_hour(spark, sf0001, out_dir=scratch).collect()))
    assert first == again and sum(r[1] for r in first) > 0


def test_reloaded_model_scores_like_the_fitted_one(spark, sf0001):
    from churnlens.operators.churn_model import churn_probability, features_complete, load_model, score

    run, _ = churn_model.run_training(spark, sf0001)
    rows = spark.read.parquet(f"{sf0001}/phone_usage.parquet").where(features_complete())
    before = score(run.model, rows).select("area_code", "phone_number", churn_probability().alias("p"))
    after = score(load_model(run.record["model_path"]), rows).select("area_code", "phone_number", churn_probability().alias("p"))
    assert sorted(map(tuple, before.collect())) == sorted(map(tuple, after.collect()))
