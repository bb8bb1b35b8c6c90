"""Predicting students' final grade from their record and earlier grades.

Text and number predictors stand side by side in one design: each level of a
text column is an indicator.  A ridge regression and a regression tree are
tuned on the same folds and compared with the plain mean on the same
held-out students.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabstat.functions.terms import level_indicators
from tabstat.operators import linear as lin
from tabstat.operators.metrics import regression_scores
from tabstat.operators.sampling import assign_folds, bernoulli_split
from tabstat.plans import wine_trees as wt
from tabstat.plans.ingest import student_checks
from tabstat.plans.students import students
from tabstat.plans.wine_regression import ALPHAS

CATEGORIES = ("school", "sex", "address", "guardian", "internet")
MEASURES = ("age", "absences", "G1", "G2")
LABEL = "G3"
TEST_SHARE = 0.2
FOLDS = 5
SEED = 7


def student_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid students with every predictor known, each marked 'train' or 'test' by its student_id."""
    df = students(spark, data_dir)
    df = df.filter(student_checks(df).isNull()).dropna(subset=[*CATEGORIES, *MEASURES])
    return bernoulli_split(df, "student_id", test=TEST_SHARE, seed=SEED)


def levels_of(df: DataFrame, columns=CATEGORIES) -> dict[str, list[str]]:
    """The sorted levels of each text column (one small row reaches the driver)."""
    row = df.agg(*[F.sort_array(F.collect_set(c)).alias(c) for c in columns]).first()
    return {c: row[c] for c in columns}


def tune_ridge(grams: dict[int, np.ndarray], alphas=ALPHAS) -> tuple[float, float, np.ndarray]:
    """(penalty, mean fold MSE, intercept and coefficients) of ridge regression on standardised terms.

    Means and deviations come from the rows that train each model, never from the held-out ones;
    the refitted coefficients are given for the terms as they are in the data.
    """
    whole = sum(grams.values())

    def fit(gram: np.ndarray, alpha: float) -> np.ndarray:
        scale = lin.standardizing(gram)
        icpt, coef = lin.ridge(scale.T @ gram @ scale, alpha)
        return (scale @ np.concatenate([[icpt], coef, [0.0]]))[:-1]

    def mse(alpha: float) -> float:
        fits = [(fit(whole - held, alpha), held) for held in grams.values()]
        return float(np.mean([lin.heldout_sse(held, b[0], b[1:]) / held[0, 0] for b, held in fits]))

    scores = [mse(a) for a in alphas]
    best = int(np.argmin(scores))
    return alphas[best], scores[best], fit(whole, alphas[best])


def mean_mse(grams: dict[int, np.ndarray]) -> float:
    """Mean fold MSE of predicting the other folds' mean label."""
    whole = sum(grams.values())
    none = np.zeros(whole.shape[0] - 2)
    means = {k: lin.Moments(whole - g).my for k, g in grams.items()}
    return float(np.mean([lin.heldout_sse(g, means[k], none) / g[0, 0] for k, g in grams.items()]))


def student_final_grade_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated and test error of the mean, a tuned ridge regression and a tuned tree for G3."""
    rows = student_rows(spark, data_dir)
    indicators = level_indicators(levels_of(rows.filter(F.col("split") == F.lit("train"))))
    names = [*indicators, *MEASURES]
    coded = rows.select("student_id", "split", LABEL, *MEASURES, *[c.alias(n) for n, c in indicators.items()]).persist()
    try:
        train = assign_folds(coded.filter(F.col("split") == F.lit("train")), "student_id", k=FOLDS, seed=SEED)
        terms = lin.plain(names)
        grams = lin.design_grams(train, {"all": terms}, LABEL, "fold")["all"]
        alpha, ridge_mse, ridge = tune_ridge(grams)

        vector = VectorAssembler(inputCols=names, outputCol="features")
        grid = wt.tree_search(spark, vector.transform(train), LABEL, names)
        depth, leaf, tree_mse = min(grid[["depth", "min_leaf", "mean_loss"]].itertuples(index=False, name=None), key=lambda g: g[2])
        tree = DecisionTreeRegressor(featuresCol="features", labelCol=LABEL, predictionCol="tree", maxDepth=int(depth),
                                     minInstancesPerNode=int(leaf), seed=SEED).fit(vector.transform(train))

        found = {
            "mean": (None, mean_mse(grams)),
            "ridge": (f"alpha={alpha}", ridge_mse),
            "tree": (f"max_depth={int(depth)}, min_leaf={int(leaf)}", tree_mse),
        }
        test = tree.transform(vector.transform(coded.filter(F.col("split") == F.lit("test")))).withColumns({
            "mean": F.lit(float(lin.Moments(sum(grams.values())).my)),
            "ridge": lin.prediction(ridge[0], ridge[1:], terms),
        })
        long = test.select(LABEL, F.inline(F.array(*[
            F.struct(F.lit(m).alias("model"), F.col(m).cast("double").alias("prediction")) for m in found
        ])))
        scores = {r["model"]: r for r in regression_scores(long, LABEL, "prediction", ["model"]).collect()}
    finally:
        coded.unpersist()
    out = [(m, params, math.sqrt(mse), scores[m]["n_test"], scores[m]["rmse"], scores[m]["mae"]) for m, (params, mse) in found.items()]
    return spark.createDataFrame(
        out, "model string, best_params string, cv_rmse double, n_test bigint, test_rmse double, test_mae double"
    )
