"""Importance of features by exchanging their values, and models put into use."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from churnlens.operators.auc import auc_by_group, exact_auc
from churnlens.operators.churn_model import churn_pipeline, model_in_use, put_into_use, read_runs
from churnlens.operators.importance import feature_importance, with_drawn_row
from churnlens.plans import churn_model


def test_areas_of_groups_equal_those_of_each_alone(spark):
    draw = random.Random(3)
    rows = [(draw.choice("ab"), draw.randrange(30) / 7, draw.randrange(2)) for _ in range(500)] + [("c", 1.0, 1), ("d", None, 1)]
    df = spark.createDataFrame(rows, "g string, s double, y int")
    found = auc_by_group(df, ["g"], "s", "y")
    assert found.keys() == {("a",), ("b",), ("c",)} and found["c",] is None
    for g in "ab":
        assert found[g,] == pytest.approx(exact_auc(df.where(F.col("g") == g), "s", "y").first()["auc"], abs=1e-12)


@pytest.mark.parametrize(("n", "block_rows"), [(1, 10), (200, 1000), (200, 30)])
def test_every_row_is_drawn_once_a_repeat(spark, n, block_rows):
    drawn = with_drawn_row(spark.range(n), ["id"], 3, 1, block_rows).collect()
    for repeat in (1, 2, 3):
        mine = [r for r in drawn if r["repeat"] == repeat]
        assert Counter(r.other.id for r in mine) == Counter(range(n)) == Counter(r.id for r in mine)
        assert n == 1 or all(r.other.id != r.id for r in mine)
    assert n == 1 or len({r.other.id for r in drawn if r.id == 7}) > 1


def test_only_a_feature_the_model_uses_matters(spark):
    draw = random.Random(4)
    # Made-up rows: `told` decides the label, `same` never changes.
    rows = [(x, draw.random(), 1.0, int(x > 0.6)) for x in (draw.random() for _ in range(600))]
    df = spark.createDataFrame(rows, "told double, noise double, same double, churned int").repartition(4, "told").cache()
    features = ["told", "noise", "same"]
    model = churn_pipeline(features, max_depth=3, num_trees=3, split_features="all").fit(df)
    found = {r.feature: r for r in feature_importance(model, df, features, "churned").collect()}
    assert found["told"].importance > 0.3 and abs(found["noise"].importance) < 0.05 and found["same"].importance == 0
    assert len({r.auc for r in found.values()}) == 1
    one_class = feature_importance(model, df.where("churned = 1"), features, "churned").collect()
    assert [tuple(r) for r in one_class] == [(f, None, None, None) for f in features]


def test_importances_repeat(spark, sf0001):
    first, again = (churn_model.feature_importance_by_shuffling(spark, sf0001, repeats=2).collect() for _ in range(2))
    assert first == again and len(first) == 13


def test_the_better_model_scores_from_then_on(spark, sf0001, scratch):
    put_into_use(spark, f"{scratch}/in_use", "made-up earlier choice")
    current, new = churn_model.refresh_churn_model(spark, sf0001, out_dir=scratch).orderBy("model").collect()
    assert (current.model, new.model, current.trained_version) == ("current", "new", 1) and new.trained_version > 1
    assert current.test_rows == new.test_rows and current.in_use != new.in_use
    assert new.in_use == (new.auc is not None and (current.auc is None or new.auc > current.auc))
    runs = {r.model_path: r.auc for r in read_runs(spark, f"{scratch}/runs").collect()}
    used = model_in_use(spark, f"{scratch}/in_use")
    assert len(runs) == 2 and runs[used] == (new if new.in_use else current).auc
    scored = churn_model.score_with_saved_model(spark, sf0001, models_dir=scratch)
    assert sorted(scored.collect()) == sorted(churn_model.score_with_saved_model(spark, sf0001, used).collect())
