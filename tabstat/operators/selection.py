"""Feature selection stages for MLlib pipelines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import keyword_only
from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, VectorAssembler, VectorSlicer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasInputCols, HasLabelCol, HasOutputCol
from pyspark.ml.stat import ChiSquareTest
from pyspark.sql import DataFrame


def chi_square_scores(df: DataFrame, features: str, label: str) -> list[tuple[int, float, int, float]]:
    """(index, statistic, degrees of freedom, p-value) of each categorical feature against the label.

    The contingency counts are aggregated on the executors by MLlib's
    ``ChiSquareTest``; only one small row per feature reaches the driver.
    """
    res = ChiSquareTest.test(df, features, label).first()
    stats = res["statistics"].toArray()
    pvals = res["pValues"].toArray()
    dofs = list(res["degreesOfFreedom"])
    return [(i, float(stats[i]), int(dofs[i]), float(pvals[i])) for i in range(len(stats))]


def top_by_chi_square(
    scores: list[tuple[int, float, int, float]], k: int, names: Sequence[str] | None = None
) -> list[int]:
    """Indices of the k most associated features: smallest p-value, then larger statistic, then name or position.

    Strong associations all underflow to p = 0, so the statistic decides among them.
    """
    ranked = sorted(scores, key=lambda s: (s[3], -s[1], names[s[0]] if names else s[0]))
    return sorted(s[0] for s in ranked[:k])


def attribute_names(df: DataFrame, features: str) -> list[str] | None:
    """Names of the parts of an assembled vector column, where its metadata has them all."""
    attributes = df.schema[features].metadata.get("ml_attr", {})
    names = {a["idx"]: a.get("name") for group in attributes.get("attrs", {}).values() for a in group}
    ordered = [names.get(i) for i in range(attributes.get("num_attrs", 0))]
    return ordered if ordered and None not in ordered else None


class ChiSquareTopK(Estimator, HasFeaturesCol, HasLabelCol, HasOutputCol):
    """Keep the k categorical features most associated with the label (a pipeline stage).

    Fitting scores the features on the rows it is given -- inside cross-
    validation, the training folds only -- and yields a ``VectorSlicer``.
    """

    k = Param(Params._dummy(), "k", "number of features to keep", typeConverter=TypeConverters.toInt)

    @keyword_only
    def __init__(self, *, featuresCol: str = "features", labelCol: str = "label", outputCol: str = "selected", k: int = 15):
        super().__init__()
        self._setDefault(outputCol="selected", k=15)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> VectorSlicer:
        scores = chi_square_scores(dataset, self.getFeaturesCol(), self.getLabelCol())
        keep = top_by_chi_square(scores, self.getOrDefault(self.k), attribute_names(dataset, self.getFeaturesCol()))
        return VectorSlicer(inputCol=self.getFeaturesCol(), outputCol=self.getOutputCol(), indices=keep)


class TopIndicators(Estimator, HasInputCols, HasLabelCol, HasOutputCol):
    """Indicators of the levels of the k coded columns most associated with the label (a pipeline stage).

    ``inputCols`` are codes from a ``StringIndexer`` that keeps unseen levels as one more code.  Whole
    columns are chosen before they are encoded; ties go to the larger statistic, then the column
    name.  Every level seen in fitting gets an indicator, an unseen one sets none.
    """

    k = Param(Params._dummy(), "k", "number of columns to keep", typeConverter=TypeConverters.toInt)

    @keyword_only
    def __init__(self, *, inputCols: Sequence[str] = (), labelCol: str = "label", outputCol: str = "features", k: int = 15):
        super().__init__()
        self._setDefault(labelCol="label", outputCol="features", k=15)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> PipelineModel:
        names = self.getInputCols()
        codes = VectorAssembler(inputCols=names, outputCol="_codes").transform(dataset)
        scores = chi_square_scores(codes, "_codes", self.getLabelCol())
        kept = [names[i] for i in top_by_chi_square(scores, self.getOrDefault(self.k), names)]
        levels = [f"{c}__levels" for c in kept]
        # The last code of each column stands for unseen levels, so dropping it leaves them without an indicator.
        encode = OneHotEncoder(inputCols=kept, outputCols=levels, dropLast=True)
        return Pipeline(stages=[encode, VectorAssembler(inputCols=levels, outputCol=self.getOutputCol())]).fit(dataset)
