"""Mushroom class models: MLlib pipelines tuned by five-fold area under the ROC curve.

Every model is a whole pipeline refitted inside each fold -- label codes
(fixed order e 0, p 1), frequency codes of the features with one extra code
for unseen levels, optionally chi-square selection of 15 features, then the
classifier -- so no fold sees statistics of its held-out rows.  Folds are
keyed by row id (``foldCol``), so cross-validation does not depend on
partitioning.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.tuning import CrossValidator, CrossValidatorModel, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabstat.operators import metrics
from tabstat.operators.sampling import assign_folds
from tabstat.operators.selection import ChiSquareTopK, TopIndicators, chi_square_scores, top_by_chi_square
from tabstat.plans import mushrooms as mu

FOLDS = 5
SELECTED = 15
LOGISTIC_REG_PARAMS = (0.01, 0.1)
FOREST_TREES = 50
FOREST_DEPTH = 5
BOOST_ROUNDS = 20
BOOST_DEPTH = 3
BOOST_STEP = 0.1
PARALLELISM = 4


def _idx(c: str) -> str:
    return f"{c}__code"


def prepared(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, list[str]]:
    """(training rows with folds, test rows, feature names): constant columns dropped."""
    s = mu.with_split(spark, data_dir)
    feats = mu.feature_columns(s, mu.constant_names(spark, data_dir))
    train = assign_folds(s.filter(F.col("split") == F.lit("train")), "row_id", k=FOLDS, seed=mu.SEED)
    test = s.filter(F.col("split") == F.lit("test"))
    return train, test, feats


def code_stages(feats: list[str]) -> list:
    """Label codes in their fixed order, and frequency codes of the features with one more for unseen levels."""
    label = StringIndexerModel.from_labels(list(mu.LABEL_ORDER), inputCol=mu.LABEL, outputCol="label", handleInvalid="error")
    codes = StringIndexer(
        inputCols=feats, outputCols=[_idx(c) for c in feats], stringOrderType="frequencyDesc", handleInvalid="keep"
    )
    return [label, codes]


def coding_stages(feats: list[str], select: bool) -> list:
    """Label codes, frequency codes, assembly and (optionally) chi-square selection."""
    assembled = "features" if not select else "all_features"
    stages = [*code_stages(feats), VectorAssembler(inputCols=[_idx(c) for c in feats], outputCol=assembled)]
    if select:
        stages.append(ChiSquareTopK(featuresCol="all_features", labelCol="label", outputCol="features", k=SELECTED))
    return stages


def indicator_stages(feats: list[str]) -> list:
    """Label codes, and indicators of every level of the features most associated with the class."""
    return [*code_stages(feats), TopIndicators(inputCols=[_idx(c) for c in feats], labelCol="label", outputCol="features", k=SELECTED)]


def _auc() -> BinaryClassificationEvaluator:
    return BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction", metricName="areaUnderROC", numBins=0)


def _tune(train: DataFrame, pipeline: Pipeline, grid) -> CrossValidatorModel:
    cv = CrossValidator(estimator=pipeline, estimatorParamMaps=grid, evaluator=_auc(), foldCol="fold", numFolds=FOLDS,
                        parallelism=PARALLELISM, seed=mu.SEED)
    # Every fold and the final refit read the training rows: keep them cached for the search.
    train = train.persist()
    try:
        return cv.fit(train)
    finally:
        train.unpersist()


def logistic_search(spark: SparkSession, data_dir: str):
    train, test, feats = prepared(spark, data_dir)
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, elasticNetParam=0.0)
    pipe = Pipeline(stages=coding_stages(feats, select=True) + [lr])
    grid = ParamGridBuilder().addGrid(lr.regParam, list(LOGISTIC_REG_PARAMS)).build()
    return _tune(train, pipe, grid), test, feats


def forest_pipeline(feats: list[str]) -> Pipeline:
    rf = RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=FOREST_TREES,
                                maxDepth=FOREST_DEPTH, seed=mu.SEED)
    return Pipeline(stages=coding_stages(feats, select=False) + [rf])


def boosted_pipeline(feats: list[str]) -> Pipeline:
    gbt = GBTClassifier(featuresCol="features", labelCol="label", maxIter=BOOST_ROUNDS, maxDepth=BOOST_DEPTH,
                        stepSize=BOOST_STEP, lossType="logistic", seed=mu.SEED)
    return Pipeline(stages=coding_stages(feats, select=True) + [gbt])


def checked_auc(spark: SparkSession, data_dir: str, pipeline: Callable[[list[str]], Pipeline]) -> float:
    """Mean held-out area under the ROC curve of a pipeline without settings to choose."""
    train, _, feats = prepared(spark, data_dir)
    return float(_tune(train, pipeline(feats), ParamGridBuilder().build()).avgMetrics[0])


def indicator_search(train: DataFrame, feats: list[str]) -> list[tuple[float, float, PipelineModel]]:
    """(penalty, mean held-out AUC, model refitted on all rows) of logistic regression on level indicators.

    Features, levels and indicators are learnt once per fold from the other folds' rows, and serve
    every penalty.
    """
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, elasticNetParam=0.0)
    grid = [{lr.regParam: r} for r in LOGISTIC_REG_PARAMS]

    def fit(rows: DataFrame) -> tuple[PipelineModel, list]:
        coded = Pipeline(stages=indicator_stages(feats)).fit(rows)
        x = coded.transform(rows).select("features", "label").persist()
        try:
            return coded, lr.fit(x, grid)
        finally:
            x.unpersist()

    def held_out(k: int) -> list[float]:
        coded, models = fit(train.filter(F.col("fold") != F.lit(k)))
        rest = coded.transform(train.filter(F.col("fold") == F.lit(k)))
        return [_auc().evaluate(m.transform(rest)) for m in models]

    train = train.persist()
    try:
        with ThreadPoolExecutor(PARALLELISM) as pool:
            aucs = list(pool.map(held_out, range(FOLDS)))
        coded, models = fit(train)
    finally:
        train.unpersist()
    means = [sum(fold[i] for fold in aucs) / FOLDS for i in range(len(grid))]
    return [(r, a, PipelineModel([*coded.stages, m])) for r, a, m in zip(LOGISTIC_REG_PARAMS, means, models)]


def mushroom_onehot_logistic_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2 logistic regression on indicators of the levels of 15 selected features: CV AUC and test scores by penalty."""
    train, test, feats = prepared(spark, data_dir)
    found = indicator_search(train, feats)
    best = max(range(len(found)), key=lambda i: (found[i][1], -i))
    rows = []
    for i, (reg, auc, model) in enumerate(found):
        _, test_auc, accuracy, _ = test_scores(model, test)
        rows.append((reg, auc, i == best, test_auc, accuracy))
    return spark.createDataFrame(rows, "reg_param double, cv_auc double, best boolean, test_auc double, test_accuracy double")


def mushroom_logistic_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2 logistic regression on 15 chi-square-selected frequency codes; regParam by CV AUC."""
    cvm, _, _ = logistic_search(spark, data_dir)
    aucs = list(cvm.avgMetrics)
    best = max(range(len(aucs)), key=lambda i: (aucs[i], -i))
    rows = [(float(r), float(a), i == best) for i, (r, a) in enumerate(zip(LOGISTIC_REG_PARAMS, aucs))]
    return spark.createDataFrame(rows, "reg_param double, cv_auc double, best boolean")


def mushroom_forest_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """A forest of 50 depth-5 trees on all frequency codes (categorical), checked by CV AUC."""
    return spark.createDataFrame([(FOREST_TREES, FOREST_DEPTH, checked_auc(spark, data_dir, forest_pipeline))],
                                 "num_trees int, max_depth int, cv_auc double")


def mushroom_boosted_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """20 rounds of boosted depth-3 trees (step 0.1) on 15 selected codes, checked by CV AUC."""
    return spark.createDataFrame([(BOOST_ROUNDS, BOOST_DEPTH, BOOST_STEP, checked_auc(spark, data_dir, boosted_pipeline))],
                                 "rounds int, max_depth int, step double, cv_auc double")


def test_scores(model: PipelineModel, test: DataFrame) -> tuple[int, float, float, float]:
    scored = model.transform(test).select("label", "rawPrediction", "prediction").persist()
    try:
        n = scored.count()
        return n, metrics.area_under_roc(scored), metrics.accuracy(scored), metrics.weighted_f1(scored)
    finally:
        scored.unpersist()


def mushroom_classifier_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test AUC, accuracy and support-weighted F1 of the logistic (on level indicators), forest and boosted models."""
    train, test, feats = prepared(spark, data_dir)
    _, _, logistic = max(indicator_search(train, feats), key=lambda found: (found[1], -found[0]))
    train = train.persist()
    try:
        models = {"logistic": logistic, "forest": forest_pipeline(feats).fit(train), "boosted": boosted_pipeline(feats).fit(train)}
    finally:
        train.unpersist()
    rows = [(name, *test_scores(model, test)) for name, model in models.items()]
    return spark.createDataFrame(rows, "model string, n_test bigint, auc double, accuracy double, f1 double")


def mushroom_forest_importances(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k features the fitted forest relies on most (importances sum to 1)."""
    train, _, feats = prepared(spark, data_dir)
    imp = forest_pipeline(feats).fit(train).stages[-1].featureImportances.toArray()
    total = float(imp.sum()) or 1.0
    ranked = sorted(((feats[i], float(v) / total) for i, v in enumerate(imp)), key=lambda t: (-t[1], t[0]))[:k]
    rows = [(i + 1, n, v) for i, (n, v) in enumerate(ranked)]
    return spark.createDataFrame(rows, "rank int, column_name string, importance double")


def mushroom_chi_square_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square statistic, degrees of freedom and p-value of each coded feature against the class.

    The test runs on the training rows with MLlib's ``ChiSquareTest``
    (contingency counts are aggregated on the executors); the 15 features
    with the smallest p-values are selected, ties to the larger statistic,
    then the name.
    """
    train, _, feats = prepared(spark, data_dir)
    coded = Pipeline(stages=coding_stages(feats, select=False)).fit(train).transform(train)
    scores = chi_square_scores(coded, "features", "label")
    chosen = set(top_by_chi_square(scores, SELECTED, feats))
    rows = [(feats[i], stat, dof, p, i in chosen) for i, stat, dof, p in scores]
    return spark.createDataFrame(rows, "column_name string, chi_square double, dof int, p_value double, selected boolean")
