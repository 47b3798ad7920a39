"""The churn random forest: eligible rows, splits, the fitted pipeline, scoring,
evaluation and the runs table.

The pipeline is the one the training job has always used: a VectorAssembler of the
13 features, a frequency-ordered StringIndexer of the label and a random forest on
`churned`. Training, scoring and evaluation are MLlib and DataFrame jobs; the only
values that reach the driver are row counts, the area under the curve and the run
record.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens.operators.auc import exact_auc
from churnlens.schemas import CHURN_FEATURES, CHURN_LABEL, CUSTOMER_KEY
from churnlens.sources.sinks import partition_overwrite

EXPERIMENT = "churn_random_forest"
TUNING_EXPERIMENT = "churn_forest_tuning"
SPLIT_WEIGHTS = (0.7, 0.3)
# Rows per partition of the training rows, and the fewest partitions. The forest's bootstrap
# draws per partition, so a layout that follows from the rows alone makes a run repeatable.
ROWS_PER_PARTITION = 250_000
FEWEST_PARTITIONS = 8
# About how many labelled training rows choose the forest's leaf size and features per split,
# and the choices.
TUNING_ROWS = 100_000
LEAF_ROWS = (1, 5, 15, 30)
SPLIT_FEATURES = ("auto", "all")
# Choices fitted at the same time; each is a row of small jobs that leaves most cores idle.
PARALLEL_FITS = 4
SPLIT_SEED = 42
# Share of the training customers whose rows a forest learns from when the others calibrate its scores.
FITTED_SHARE = 0.7
# Multiples of it, without their whole part, fill 0 to 1 more evenly than random numbers.
GOLDEN_RATIO = 0.6180339887498949
MAX_DEPTH = 10
NUM_TREES = 10

# The models put into use, numbered in order.
CHOICES = "number long, model_path string"
RUNS_SCHEMA = T.StructType(
    [
        T.StructField("experiment", T.StringType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("max_depth", T.IntegerType()),
        T.StructField("num_trees", T.IntegerType()),
        T.StructField("features", T.ArrayType(T.StringType())),
        T.StructField("seed", T.LongType()),
        T.StructField("auc", T.DoubleType()),
        T.StructField("model_path", T.StringType()),
    ]
)
RECORD_SCHEMA = T.StructType(
    RUNS_SCHEMA.fields[:6]
    + [
        T.StructField("train_rows", T.LongType()),
        T.StructField("test_rows", T.LongType()),
        T.StructField("left_out_rows", T.LongType()),
    ]
    + RUNS_SCHEMA.fields[6:]
)


def _all(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, conds)


def usable(c: str) -> Column:
    """Not NULL and not NaN."""
    return F.col(c).isNotNull() & ~F.isnan(F.col(c))


def features_complete(features: list[str] = CHURN_FEATURES) -> Column:
    """True when none of the features is NULL or NaN."""
    return _all([usable(c) for c in features])


def eligible(df: DataFrame, features: list[str] = CHURN_FEATURES, label: str = CHURN_LABEL) -> DataFrame:
    """Rows with every feature and the label present."""
    return df.where(features_complete(features) & F.col(label).isNotNull())


def feature_array(features: list[str] = CHURN_FEATURES) -> Column:
    """The features, in order, as array<double>."""
    return F.array(*[F.col(c).cast("double") for c in features])


def keyed_split_score(seed: int = SPLIT_SEED, keys: list[str] = CUSTOMER_KEY) -> Column:
    """A number in [0, 1) from the first 8 hex digits of md5('seed|key1|key2')."""
    text = F.concat_ws("|", F.lit(str(seed)), *[F.col(k).cast("string") for k in keys])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double") / float(1 << 32)


def keyed_side(seed: int = SPLIT_SEED, share: float = SPLIT_WEIGHTS[0], keys: list[str] = CUSTOMER_KEY) -> Column:
    """'train' or 'test' for a row, decided by its customer key alone."""
    return F.when(keyed_split_score(seed, keys) < F.lit(share), F.lit("train")).otherwise(F.lit("test"))


def keyed_split(df: DataFrame, seed: int = SPLIT_SEED, share: float = SPLIT_WEIGHTS[0]) -> tuple[DataFrame, DataFrame]:
    """Train and test rows, every customer's rows on one side; repeatable on any cluster layout."""
    sided = df.withColumn("_side", keyed_side(seed, share))
    return (
        sided.where(F.col("_side") == "train").drop("_side"),
        sided.where(F.col("_side") == "test").drop("_side"),
    )


def fixed_layout(df: DataFrame) -> DataFrame:
    """df in partitions that depend only on its rows, not on how they were read or coalesced.

    Rows are spread and ordered by a hash of all columns, so one customer's rows may fill
    many partitions.
    """
    partitions = max(FEWEST_PARTITIONS, -(-df.count() // ROWS_PER_PARTITION))
    code = F.xxhash64(*df.columns)
    return df.repartition(partitions, code).sortWithinPartitions(code)


def random_side(weights=SPLIT_WEIGHTS, seed: int = SPLIT_SEED) -> Column:
    """'train' or 'test' for a row, drawn whatever it holds, so repeated rows are split too.

    Draws of neighbouring rows are spread evenly from a random start for every 128 rows, which
    keeps the shares close to the weights in small tables as well.
    """
    row = F.monotonically_increasing_id()
    start = F.pmod(F.xxhash64(F.lit(seed), F.shiftright(row, 7)), F.lit(1_000_000)) / 1_000_000
    draw = F.pmod(start + row.bitwiseAND(F.lit(127)) * GOLDEN_RATIO, F.lit(1.0))
    return F.when(draw < weights[0] / sum(weights), F.lit("train")).otherwise(F.lit("test"))


def random_split(df: DataFrame, weights=SPLIT_WEIGHTS, seed: int = SPLIT_SEED) -> tuple[DataFrame, DataFrame]:
    """Train and test rows, drawn row by row without a shuffle.

    The draws follow the order of rows within partitions, so both sides must be read from the
    same layout (see `fixed_layout`), which also makes the split repeatable.
    """
    sided = df.withColumn("_side", random_side(weights, seed))
    return tuple(sided.where(F.col("_side") == side).drop("_side") for side in ("train", "test"))


def churn_pipeline(
    features: list[str] = CHURN_FEATURES,
    max_depth: int = MAX_DEPTH,
    num_trees: int = NUM_TREES,
    seed: int = SPLIT_SEED,
    leaf_rows: int = 1,
    split_features: str = "auto",
) -> Pipeline:
    """Assembler, label indexer and a Gini random forest of 32 bins on `churned`."""
    assembler = VectorAssembler(inputCols=features, outputCol="features", handleInvalid="error")
    indexer = StringIndexer(inputCol=CHURN_LABEL, outputCol="label", stringOrderType="frequencyDesc", handleInvalid="keep")
    forest = RandomForestClassifier(
        labelCol=CHURN_LABEL,
        featuresCol="features",
        maxDepth=max_depth,
        numTrees=num_trees,
        impurity="gini",
        maxBins=32,
        minInstancesPerNode=leaf_rows,
        featureSubsetStrategy=split_features,
        seed=seed,
    )
    return Pipeline(stages=[assembler, indexer, forest])


def churn_probability(probability: str = "probability") -> Column:
    """P(churned = 1) from the forest's probability vector, which ends at class 0 if no training row churned."""
    return F.coalesce(F.get(vector_to_array(F.col(probability)), F.lit(1)), F.lit(0.0))


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """df with features, label, rawPrediction, probability and prediction added."""
    return model.transform(df)


def save_model(model: PipelineModel, path: str) -> None:
    """Save the fitted pipeline; fails if `path` already holds something."""
    model.write().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def held_out_auc(model: PipelineModel, rows: DataFrame, ranges: int | None = None) -> float | None:
    """Exact area under the curve of the model on rows, which are scored once."""
    scored = score(model, rows).select(churn_probability().alias("p"), CHURN_LABEL).persist()
    try:
        return exact_auc(scored, "p", CHURN_LABEL, ranges).first()["auc"]
    finally:
        scored.unpersist()


def choose_forest(train: DataFrame, train_rows: int, features: list[str], max_depth: int, num_trees: int, seed: int) -> dict:
    """The leaf size and features per split that rank customers best whom the forest has not seen.

    Customers of the training rows are split once more; each choice is fitted on one side
    and measured on the other. About TUNING_ROWS rows, chosen by a hash, take part.
    """
    draw = F.pmod(F.xxhash64(F.lit("tuning"), *train.columns), F.lit(1_000_000)) / 1_000_000
    sample = train.where(draw < TUNING_ROWS / max(train_rows, 1)).coalesce(FEWEST_PARTITIONS)
    # Another seed, or the customers left would all fall on the training side again.
    fitted, measured = (side.persist() for side in keyed_split(sample, seed + 1))
    try:
        if not fitted.take(1):
            return {}
        choices = [{"leaf_rows": rows, "split_features": tried} for rows in LEAF_ROWS for tried in SPLIT_FEATURES]

        def area(choice: dict) -> float:
            model = churn_pipeline(features, max_depth, num_trees, seed, **choice).fit(fitted)
            return held_out_auc(model, measured, ranges=2) or 0.0

        with ThreadPoolExecutor(PARALLEL_FITS) as pool:
            areas = list(pool.map(area, choices))
        return choices[areas.index(max(areas))]
    finally:
        fitted.unpersist()
        measured.unpersist()


@dataclass(frozen=True)
class ForestSetting:
    """What a tuning run may vary."""

    max_depth: int = MAX_DEPTH
    num_trees: int = NUM_TREES
    features: tuple[str, ...] = tuple(CHURN_FEATURES)


@dataclass
class TrainingRun:
    """A fitted model, its held-out rows and the record of the run."""

    model: PipelineModel
    test: DataFrame
    record: dict = field(default_factory=dict)

    def record_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame([tuple(self.record[f.name] for f in RECORD_SCHEMA.fields)], RECORD_SCHEMA)


def train_churn_forest(
    usage: DataFrame,
    model_path: str,
    keyed: bool = False,
    features: list[str] = CHURN_FEATURES,
    max_depth: int = MAX_DEPTH,
    num_trees: int = NUM_TREES,
    seed: int = SPLIT_SEED,
    experiment: str = EXPERIMENT,
) -> TrainingRun:
    """Fit on the training rows only, evaluate on the test rows only, save the model.

    With `keyed`, customers are split instead of rows, and the training customers also choose
    the forest's leaf size and features per split. The input is persisted (memory and disk)
    for the run: it is counted, split, fitted and evaluated, and would otherwise be
    recomputed for each of those jobs.
    """
    usage = fixed_layout(usage).persist()
    try:
        rows = eligible(usage, features)
        left_out = usage.where(~(features_complete(features) & F.col(CHURN_LABEL).isNotNull())).count()
        train, test = keyed_split(rows, seed) if keyed else random_split(rows, seed=seed)
        train_rows = train.count()
        chosen = choose_forest(train, train_rows, features, max_depth, num_trees, seed) if keyed else {}
        model = churn_pipeline(features, max_depth, num_trees, seed, **chosen).fit(train)
        scored = score(model, test)
        auc = held_out_auc(model, test)
        test_rows = test.count()
    finally:
        usage.unpersist()
    save_model(model, model_path)
    record = {
        "experiment": experiment,
        "run_id": uuid.uuid4().hex,
        "max_depth": max_depth,
        "num_trees": num_trees,
        "features": list(features),
        "seed": seed,
        "train_rows": train_rows,
        "test_rows": test_rows,
        "left_out_rows": left_out,
        "auc": auc,
        "model_path": model_path,
    }
    return TrainingRun(model=model, test=scored, record=record)


def customer_scores(usage: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """Per customer with complete rows: side, held_back, churned (0 or 1) and score, the mean P(churned = 1).

    The forest learns from training customers that are not held back. Those held back can
    calibrate its scores, and the test customers play no part in either.
    """
    usage = fixed_layout(usage).persist()
    try:
        side, fitted = keyed_side(seed), keyed_side(seed + 2, FITTED_SHARE)
        rows = eligible(usage)
        train = rows.where((side == "train") & (fitted == "train"))
        chosen = choose_forest(train, train.count(), CHURN_FEATURES, MAX_DEPTH, NUM_TREES, seed)
        model = churn_pipeline(seed=seed, **chosen).fit(train)
    finally:
        usage.unpersist()
    return (
        score(model, rows)
        .groupBy(*CUSTOMER_KEY)
        .agg(F.max((F.col(CHURN_LABEL) == 1).cast("int")).alias("churned"), F.avg(churn_probability()).alias("score"))
        .select(*CUSTOMER_KEY, side.alias("side"), ((side == "train") & (fitted == "test")).alias("held_back"), "churned", "score")
    )


def tune_churn_forest(usage: DataFrame, settings: list[ForestSetting], model_path: str, seed: int = SPLIT_SEED) -> tuple[list[dict], dict]:
    """Try settings on customers held back from training, then fit the best on all training customers and save it.

    Returns a record per setting, whose auc is that on the customers held back, and the record of
    the saved model, whose auc is that on the test customers. They play no part before that.
    """
    usage = fixed_layout(usage).persist()
    try:
        trained, tested = keyed_split(usage, seed)
        # Another seed, or the customers held back would all fall on the training side again.
        fitted, held_back = keyed_split(trained, seed + 1)
        # Leaf size and features per split are chosen once, for all settings.
        first = list(settings[0].features)
        rows = eligible(fitted, first)
        shape = choose_forest(rows, rows.count(), first, settings[0].max_depth, NUM_TREES, seed + 2)

        def fit(setting: ForestSetting, rows: DataFrame) -> PipelineModel:
            features = list(setting.features)
            return churn_pipeline(features, setting.max_depth, setting.num_trees, seed, **shape).fit(eligible(rows, features))

        def area(setting: ForestSetting) -> float | None:
            return held_out_auc(fit(setting, fitted), eligible(held_back, list(setting.features)))

        with ThreadPoolExecutor(PARALLEL_FITS) as pool:
            areas = list(pool.map(area, settings))
        best = max(range(len(settings)), key=lambda k: -1.0 if areas[k] is None else areas[k])
        model = fit(settings[best], trained)
        test_auc = held_out_auc(model, eligible(tested, list(settings[best].features)))
    finally:
        usage.unpersist()
    save_model(model, model_path)

    def record(experiment: str, setting: ForestSetting, auc: float | None, path: str | None) -> dict:
        own = {"max_depth": setting.max_depth, "num_trees": setting.num_trees, "features": list(setting.features)}
        return {"experiment": experiment, "run_id": uuid.uuid4().hex, **own, "seed": seed, "auc": auc, "model_path": path}

    tried = [record(TUNING_EXPERIMENT, s, a, None) for s, a in zip(settings, areas, strict=True)]
    return tried, record(EXPERIMENT, settings[best], test_auc, model_path) | {"chosen": best}


def refresh_churn_forest(current: DataFrame, new: DataFrame, models_path: str, seed: int = SPLIT_SEED) -> list[dict]:
    """Fit a forest on the training customers of each usage table and judge both on the test customers of `new`.

    Returns a record for `current` and one for `new`, with train_rows and test_rows. The models are
    saved in folders of their own under models_path; auc and model_path are None where no row can
    be learned from.
    """
    tables = [fixed_layout(usage).persist() for usage in (current, new)]
    records = []
    try:
        test = keyed_split(eligible(tables[1]), seed)[1]
        test_rows = test.count()
        for usage in tables:
            train = keyed_split(eligible(usage), seed)[0]
            rows, run_id, auc, path = train.count(), uuid.uuid4().hex, None, None
            if rows:
                chosen = choose_forest(train, rows, CHURN_FEATURES, MAX_DEPTH, NUM_TREES, seed)
                model = churn_pipeline(seed=seed, **chosen).fit(train)
                auc, path = held_out_auc(model, test), f"{models_path}/{run_id}"
                save_model(model, path)
            settings = {"max_depth": MAX_DEPTH, "num_trees": NUM_TREES, "features": list(CHURN_FEATURES), "seed": seed}
            counts = {"train_rows": rows, "test_rows": test_rows}
            records.append({"experiment": EXPERIMENT, "run_id": run_id, **settings, **counts, "auc": auc, "model_path": path})
    finally:
        for usage in tables:
            usage.unpersist()
    return records


def put_into_use(spark: SparkSession, path: str, model_path: str) -> None:
    """Make a saved model the one that batch scoring loads; earlier choices stay on record in the table at path."""
    number = (_choices(spark, path).agg(F.max("number")).first()[0] or 0) + 1
    spark.createDataFrame([(number, model_path)], CHOICES).coalesce(1).write.mode("append").parquet(path)


def model_in_use(spark: SparkSession, path: str) -> str | None:
    """Where the model last put into use is saved."""
    return _choices(spark, path).agg(F.max_by("model_path", "number")).first()[0]


def _choices(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(CHOICES).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], CHOICES)


def log_runs(spark: SparkSession, runs_path: str, records: list[dict]) -> DataFrame:
    """Append runs to the runs table (created if absent); the same run_id replaces its row.

    The table is partitioned by run_id and written with a dynamic partition overwrite,
    so a run only ever touches its own partition.
    """
    rows = spark.createDataFrame([tuple(r[f.name] for f in RUNS_SCHEMA.fields) for r in records], RUNS_SCHEMA)
    partition_overwrite(rows, runs_path, ["run_id"])
    return read_runs(spark, runs_path)


def log_run(spark: SparkSession, runs_path: str, record: dict) -> DataFrame:
    """Append one run to the runs table."""
    return log_runs(spark, runs_path, [record])


def read_runs(spark: SparkSession, runs_path: str) -> DataFrame:
    return spark.read.schema(RUNS_SCHEMA).parquet(runs_path).select(*RUNS_SCHEMA.fieldNames())
