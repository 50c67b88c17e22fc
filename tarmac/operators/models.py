"""Delay classifiers: feature rows, the four model families, evaluation.

Models learn whether a departure is at least 15 minutes late from seven
values: arrival delay, the day's weather at the origin, and distance.  They
train on one year and are tested on the next.  Arrival delay is not known
before departure, so it inflates accuracy; it stays in the feature list to
keep the models comparable with the scoring rows callers send, which carry
it (as a placeholder for upcoming flights).

Every model is a ``pyspark.ml`` ``PipelineModel`` whose first stage
assembles the named feature columns into a vector, so a saved model scores
any table that has those columns, whatever their order.  Training runs on
the executors (L-BFGS, OWL-QN and tree growing are distributed in
``pyspark.ml``); only model parameters reach the driver.

Scoring never drops a row: a row with a missing feature is scored with the
vector kept as-is and its prediction is then set to NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LinearSVC,
    LogisticRegression,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac import TEST_YEAR, TRAIN_YEAR
from tarmac.functions.columns import all_not_null, model_label, percent, variant_label

# Feature order of the main models and of the variant model.
FEATURES = ("arr_delay", "avg_wind", "precip", "snow", "max_temp", "min_temp", "distance")
VARIANT_FEATURES = (
    "avg_wind",
    "precip",
    "snow",
    "max_temp",
    "min_temp",
    "dep_delay",
    "arr_delay",
    "distance",
)

# What is known of a flight before it leaves.
CHANCE_FEATURES = ("avg_wind", "precip", "snow", "max_temp", "min_temp", "distance")

LOGISTIC = "logistic_regression"
SVM = "linear_svm"
TREE = "decision_tree"
FOREST = "random_forest"
SAVED_MODELS = (LOGISTIC, SVM, FOREST)
ALL_MODELS = (LOGISTIC, SVM, TREE, FOREST)

SEED = 42

# Rows that one task of a training pass holds; some 200 bytes each.
PART_ROWS = 500_000

_ROW = "_row"
_VEC = "_features"
_SCALED = "_scaled"
_PRED = "_prediction"
_RAW = "_raw"
_PROB = "_probability"
_INTERMEDIATE = (_VEC, _SCALED, _PRED, _RAW, _PROB)


# ------------------------------------------------------------ model rows


def assemble_features(
    features: DataFrame,
    train_year: int = TRAIN_YEAR,
    test_year: int = TEST_YEAR,
    feature_cols: Sequence[str] = FEATURES,
) -> DataFrame:
    """Model rows: split, model label and the features as doubles.

    Rows with a NULL feature are left out; repeats stay.
    """
    year = F.year("flight_date")
    split = F.when(year == train_year, F.lit("train")).when(year == test_year, F.lit("test"))
    return (
        features.where(all_not_null(feature_cols))
        .select(
            "flight_date",
            "airport",
            split.alias("split"),
            model_label("dep_delay").alias("label"),
            *[F.col(c).cast("double").alias(c) for c in feature_cols],
        )
        .where(F.col("split").isNotNull())
    )


def train_rows(assembled: DataFrame) -> DataFrame:
    return assembled.where(F.col("split") == "train")


def test_rows(assembled: DataFrame) -> DataFrame:
    return assembled.where(F.col("split") == "test")


def in_even_parts(rows: DataFrame) -> DataFrame:
    """``rows`` in partitions of about ``PART_ROWS`` rows at most; fewer rows stay as they are.

    Stored feature rows are so small that one scan task takes many millions of them.
    Training passes over its rows again and again, so each pass would have a few
    huge tasks.  Rows keep their order, on which the forest's samples depend.
    """
    parts = -(-rows.count() // PART_ROWS)
    if parts <= 1:
        return rows
    parts = max(parts, rows.sparkSession.sparkContext.defaultParallelism)
    numbered = rows.withColumn(_ROW, F.monotonically_increasing_id())
    return numbered.repartition(parts, _ROW).sortWithinPartitions(_ROW).drop(_ROW)


def standardize(assembled: DataFrame, feature_cols: Sequence[str] = FEATURES) -> DataFrame:
    """z-scores with the training rows' mean and sample standard deviation.

    The fourteen statistics come from one aggregation over the training rows
    and reach the driver as a single row; they are then applied as literals,
    so the second pass is a plain projection with no join.
    """
    train = train_rows(assembled)
    stats = train.agg(
        *[F.avg(c).alias(f"m_{c}") for c in feature_cols],
        *[F.stddev_samp(c).alias(f"s_{c}") for c in feature_cols],
    ).first()

    def z(c: str) -> Column:
        mean, sd = stats[f"m_{c}"], stats[f"s_{c}"]
        if mean is None:
            return F.lit(None).cast("double")
        if sd is None or sd == 0.0:
            return F.lit(0.0)
        return (F.col(c) - F.lit(mean)) / F.lit(sd)

    return assembled.select(
        "flight_date",
        "airport",
        "split",
        "label",
        *[z(c).alias(f"z_{c}") for c in feature_cols],
    )


# ---------------------------------------------------------------- models


def _assembler(feature_cols: Sequence[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=list(feature_cols), outputCol=_VEC, handleInvalid="keep")


def _outputs(est):
    return est.setPredictionCol(_PRED).setRawPredictionCol(_RAW)


def logistic_pipeline(
    feature_cols: Sequence[str] = FEATURES, intercept: bool = False, weight: str | None = None
) -> Pipeline:
    """Logistic regression without penalty, fitted by L-BFGS; rows may carry a ``weight``."""
    lr = LogisticRegression(
        featuresCol=_VEC,
        labelCol="label",
        fitIntercept=intercept,
        regParam=0.0,
        elasticNetParam=0.0,
        maxIter=500,
        tol=1e-10,
        family="binomial",
    )
    _outputs(lr).setProbabilityCol(_PROB)
    if weight:
        lr.setWeightCol(weight)
    return Pipeline(stages=[_assembler(feature_cols), lr])


def svm_pipeline(feature_cols: Sequence[str] = FEATURES) -> Pipeline:
    """Linear SVM with hinge loss: no intercept, L2 penalty 1.0, 100 iterations.

    Features are not standardized.  Spark's LinearSVC minimizes this
    objective with OWL-QN, a quasi-Newton method that chooses its own steps,
    so there is no step size to set.
    """
    svm = LinearSVC(
        featuresCol=_VEC,
        labelCol="label",
        fitIntercept=False,
        regParam=1.0,
        maxIter=100,
        standardization=False,
    )
    _outputs(svm)
    return Pipeline(stages=[_assembler(feature_cols), svm])


def tree_pipeline(feature_cols: Sequence[str] = FEATURES) -> Pipeline:
    """Gini tree, depth 5, 50 bins, on features standardized by the training rows."""
    scaler = StandardScaler(inputCol=_VEC, outputCol=_SCALED, withMean=True, withStd=True)
    tree = DecisionTreeClassifier(
        featuresCol=_SCALED,
        labelCol="label",
        impurity="gini",
        maxDepth=5,
        maxBins=50,
        seed=SEED,
    )
    _outputs(tree).setProbabilityCol(_PROB)
    return Pipeline(stages=[_assembler(feature_cols), scaler, tree])


def forest_pipeline(feature_cols: Sequence[str] = FEATURES) -> Pipeline:
    """20 Gini trees, depth 5, 64 bins, square-root feature subsets, fixed seed."""
    forest = RandomForestClassifier(
        featuresCol=_VEC,
        labelCol="label",
        numTrees=20,
        maxDepth=5,
        maxBins=64,
        impurity="gini",
        featureSubsetStrategy="auto",
        seed=SEED,
    )
    _outputs(forest).setProbabilityCol(_PROB)
    return Pipeline(stages=[_assembler(feature_cols), forest])


PIPELINES = {
    LOGISTIC: logistic_pipeline,
    SVM: svm_pipeline,
    TREE: tree_pipeline,
    FOREST: forest_pipeline,
}


def fit(name: str, train: DataFrame, feature_cols: Sequence[str] = FEATURES) -> PipelineModel:
    """Fit model family ``name`` on the training rows."""
    return PIPELINES[name](feature_cols).fit(train)


def feature_columns(model: PipelineModel) -> list[str]:
    """Names of the columns a fitted pipeline reads, in vector order."""
    return list(model.stages[0].getInputCols())


# ---------------------------------------------------------------- scoring


def _forest_votes(forest: RandomForestClassificationModel, df: DataFrame) -> DataFrame:
    """Majority vote of the forest's trees; a tied vote follows the mean probability."""
    votes = F.lit(0.0)
    cols = []
    for i, tree in enumerate(forest.trees):
        col = f"_tree{i}"
        tree.setFeaturesCol(forest.getFeaturesCol()).setPredictionCol(col)
        tree.setRawPredictionCol("").setProbabilityCol("")
        df = tree.transform(df)
        votes = votes + F.col(col)
        cols.append(col)
    n = float(len(cols))
    df = forest.transform(df)
    decided = (
        F.when(votes * 2.0 > n, F.lit(1.0))
        .when(votes * 2.0 < n, F.lit(0.0))
        .otherwise(F.col(_PRED))
    )
    return df.withColumn(_PRED, decided).drop(*cols)


def score(model: PipelineModel, df: DataFrame, out: str = "prediction") -> DataFrame:
    """Add the model's 0.0/1.0 prediction as column ``out``.

    NULL when any feature the model reads is NULL.  Every input row is kept
    and no helper column is left behind.
    """
    stages = list(model.stages)
    last = stages[-1]
    if isinstance(last, RandomForestClassificationModel):
        scored = _forest_votes(last, PipelineModel(stages[:-1]).transform(df))
    else:
        scored = model.transform(df)
    complete = all_not_null(feature_columns(model))
    return scored.withColumn(out, F.when(complete, F.col(_PRED))).drop(
        *[c for c in _INTERMEDIATE if c != out]
    )


def late_chance(model: PipelineModel, df: DataFrame) -> DataFrame:
    """``df`` with ``chance``, a logistic model's probability of a late departure.

    NULL when any feature the model reads is NULL; every row is kept.
    """
    chance = F.when(all_not_null(feature_columns(model)), F.get(vector_to_array(_PROB), F.lit(1)))
    return model.transform(df).withColumn("chance", chance).drop(*_INTERMEDIATE)


# -------------------------------------------------------------- evaluation


def confusion_counts(scored: DataFrame, prediction: str = "prediction", label: str = "label"):
    """Aggregates tp, tn, fp, fn with positive = 1.0, for use in ``agg``."""
    p, y = F.col(prediction), F.col(label)

    def n(cond: Column) -> Column:
        return F.count(F.when(cond, F.lit(1)))

    return [
        n((p == 1.0) & (y == 1.0)).alias("tp"),
        n((p == 0.0) & (y == 0.0)).alias("tn"),
        n((p == 1.0) & (y == 0.0)).alias("fp"),
        n((p == 0.0) & (y == 1.0)).alias("fn"),
    ]


def confusion_metrics(scored: DataFrame, prediction: str = "prediction") -> DataFrame:
    """One row: tp, tn, fp, fn, total and accuracy in percent (NULL when empty)."""
    return scored.agg(*confusion_counts(scored, prediction), F.count(F.lit(1)).alias("total")).select(
        "tp",
        "tn",
        "fp",
        "fn",
        "total",
        percent(F.col("tp") + F.col("tn"), F.col("total")).alias("accuracy_pct"),
    )


def compare(scored_by_model: DataFrame) -> DataFrame:
    """Confusion counts and accuracy per ``model`` of a union of scored rows."""
    return (
        scored_by_model.groupBy("model")
        .agg(*confusion_counts(scored_by_model), F.count(F.lit(1)).alias("_n"))
        .select(
            "model",
            "tp",
            "tn",
            "fp",
            "fn",
            percent(F.col("tp") + F.col("tn"), F.col("_n")).alias("accuracy_pct"),
        )
    )


def rule_predictions(test: DataFrame, minutes: float = 15.0) -> DataFrame:
    """A fixed rule instead of a model: late when arrival was ``minutes`` late."""
    return test.withColumn(
        "prediction", F.when(F.col("arr_delay") >= minutes, F.lit(1.0)).otherwise(F.lit(0.0))
    )


def coefficients(model: PipelineModel) -> list[tuple[int, str, float]]:
    """(position, feature, coefficient) of a fitted linear model, positions from 1."""
    values = [float(v) for v in model.stages[-1].coefficients.toArray()]
    return [(i + 1, n, v) for i, (n, v) in enumerate(zip(feature_columns(model), values))]


def variant_rows(
    features: DataFrame, train_year: int = TRAIN_YEAR, test_year: int = TEST_YEAR
) -> DataFrame:
    """Rows of the variant model: label 20 minutes or more, eight features."""
    year = F.year("flight_date")
    split = F.when(year == train_year, F.lit("train")).when(year == test_year, F.lit("test"))
    return (
        features.where(all_not_null(VARIANT_FEATURES))
        .select(
            "flight_date",
            "airport",
            split.alias("split"),
            variant_label("dep_delay").alias("label"),
            *[F.col(c).cast("double").alias(c) for c in VARIANT_FEATURES],
        )
        .where(F.col("split").isNotNull())
    )
