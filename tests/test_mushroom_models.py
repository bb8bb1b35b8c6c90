import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from tabstat.operators.selection import ChiSquareTopK, TopIndicators, top_by_chi_square
from tabstat.plans import mushroom_models as mm


def test_chi_square_scores_match_contingency_tables(spark, sf01):
    out = mm.mushroom_chi_square_selection(spark, sf01).toPandas().set_index("column_name")
    train, _, feats = mm.prepared(spark, sf01)
    pdf = train.select("class", *feats).toPandas()
    assert sorted(out.index) == sorted(feats)
    assert out.selected.sum() == mm.SELECTED
    for c in feats:
        tab = pdf.groupby([c, "class"]).size().unstack(fill_value=0).to_numpy(float)
        exp = tab.sum(1, keepdims=True) * tab.sum(0, keepdims=True) / tab.sum()
        stat = ((tab - exp) ** 2 / exp).sum()
        assert out.loc[c, "chi_square"] == pytest.approx(stat, rel=1e-9)
        assert out.loc[c, "dof"] == (tab.shape[0] - 1) * (tab.shape[1] - 1)
    ranked = out.sort_values(["p_value", "chi_square"], ascending=[True, False])
    assert set(ranked.index[: mm.SELECTED]) == set(out.index[out.selected])


def test_top_by_chi_square_breaks_ties_by_statistic():
    scores = [(0, 5.0, 1, 0.0), (1, 9.0, 1, 0.0), (2, 7.0, 1, 0.0), (3, 1.0, 1, 0.3)]
    assert top_by_chi_square(scores, 2) == [1, 2]
    assert top_by_chi_square(scores, 4) == [0, 1, 2, 3]


def test_split_folds_are_keyed(spark, sf01):
    train, test, _ = mm.prepared(spark, sf01)
    a = train.select("row_id", "fold").toPandas().set_index("row_id").sort_index()
    b = train.repartition(5).select("row_id", "fold").toPandas().set_index("row_id").sort_index()
    assert (a.fold == b.fold).all()
    assert train.join(test, "row_id").count() == 0
    sizes = np.bincount(a.fold)
    assert sizes.max() - sizes.min() <= 1
    assert test.filter(F.col("split") != "test").count() == 0


def test_equal_columns_tie_by_name(spark):
    # Levels made up for the test: b and a are the same column under two names.
    rows = [("e" if i % 2 else "p", str(i % 4), str(i % 4), str(i % 3)) for i in range(24)]
    df = spark.createDataFrame(rows, "class string, b string, a string, c string")
    coded = Pipeline(stages=mm.coding_stages(["b", "a", "c"], select=False)).fit(df).transform(df)
    assert ChiSquareTopK(featuresCol="features", labelCol="label", k=1).fit(coded).getIndices() == [1]


def test_indicators_cover_seen_levels_only(spark):
    train = spark.createDataFrame(
        [("e", "x", "1"), ("p", "y", "2"), ("e", "x", "1"), ("p", "?", "1"), ("p", "y", "1")], "class string, odor string, habitat string"
    )
    later = spark.createDataFrame([("e", "x", "1"), ("p", "new", "2"), ("p", None, "1")], train.schema)
    stages = mm.code_stages(["odor", "habitat"]) + [TopIndicators(inputCols=["odor__code", "habitat__code"], k=1)]
    model = Pipeline(stages=stages).fit(train)
    x = [list(r[0]) for r in model.transform(train).select(vector_to_array("features")).collect()]
    assert all(sum(v) == 1 and len(v) == 3 for v in x) and x[0] == x[2] and x[1] == x[4]
    assert [sum(r[0]) for r in model.transform(later).select(vector_to_array("features")).collect()] == [1, 0, 0]


def _rank_auc(y, score):
    """Share of (1, 0) pairs whose 1 has the higher score; equal scores count half."""
    above = (score[y == 1][:, None] > score[y == 0][None, :]).mean()
    return above + 0.5 * (score[y == 1][:, None] == score[y == 0][None, :]).mean()


def test_onehot_logistic_scores(spark, sf01):
    train, test, feats = mm.prepared(spark, sf01)
    found = mm.indicator_search(train, feats)
    assert [reg for reg, _, _ in found] == list(mm.LOGISTIC_REG_PARAMS)
    for _, cv_auc, model in found:
        n, auc, accuracy, f1 = mm.test_scores(model, test)
        scored = model.transform(test).select("label", "prediction", vector_to_array("probability")[1].alias("p")).toPandas()
        y, guess = scored.label.to_numpy(), scored.prediction.to_numpy()
        assert n == len(y) and auc > 0.98 and cv_auc > 0.98
        assert auc == pytest.approx(_rank_auc(y, scored.p.to_numpy()), abs=1e-9)
        assert accuracy == pytest.approx((y == guess).mean())
        assert ((scored.p > 0.5) == (guess == 1)).all()
        shares = [((y == c).mean(), 2 * ((y == c) & (guess == c)).sum() / ((y == c).sum() + (guess == c).sum())) for c in (0, 1)]
        assert f1 == pytest.approx(sum(w * v for w, v in shares))


def test_classifier_comparison_and_importances(spark, sf01):
    out = mm.mushroom_classifier_comparison(spark, sf01).toPandas().set_index("model")
    assert sorted(out.index) == ["boosted", "forest", "logistic"]
    assert (out.auc > 0.98).all() and (out.accuracy > 0.96).all() and out.n_test.nunique() == 1
    top = mm.mushroom_forest_importances(spark, sf01).toPandas()
    assert list(top["rank"]) == list(range(1, 11)) and top.importance.is_monotonic_decreasing and top.importance.sum() <= 1
    informative = mm.mushroom_chi_square_selection(spark, sf01).filter("selected").toPandas().column_name
    assert set(top.column_name[:5]) <= set(informative)
