"""The sparse logistic model as Spark ML stages: they join a Pipeline, and a
fitted pipeline can be saved, loaded and applied without refitting."""

from __future__ import annotations

import numpy as np
from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasInputCols, HasLabelCol, HasMaxIter, HasOutputCol, HasTol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparselogit.operators.prepare import all_finite
from sparselogit.operators.scoring import with_prediction
from sparselogit.operators.training import Layout, fit_many


class FeatureArray(Transformer, HasInputCols, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Packs a constant 1 and the input columns into one array<double>, which is
    NULL when an input is NULL, NaN or infinite."""

    def __init__(self, inputCols: list[str] | None = None, outputCol: str = "features"):
        super().__init__()
        self._set(outputCol=outputCol)
        if inputCols is not None:
            self._set(inputCols=inputCols)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        names = self.getInputCols()
        packed = F.array(F.lit(1.0), *[F.col(c).cast("double") for c in names])
        return dataset.withColumn(self.getOutputCol(), F.when(all_finite(names), packed))


class SparseLogisticClassifierModel(Model, HasFeaturesCol, DefaultParamsReadable, DefaultParamsWritable):
    """Adds margin, probability and prediction (+1 or -1); all NULL where the
    features are NULL."""

    coefficients = Param(Params._dummy(), "coefficients", "fitted coefficients, the constant's first",
                         typeConverter=TypeConverters.toListFloat)

    def __init__(self, coefficients: list[float] | None = None, featuresCol: str = "features"):
        super().__init__()
        self._set(featuresCol=featuresCol)
        if coefficients is not None:
            self._set(coefficients=coefficients)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        # One array expression: the features' own checks are evaluated once, not per coefficient.
        weights = F.array(*[F.lit(b) for b in self.getOrDefault(self.coefficients)])
        terms = F.zip_with(F.col(self.getFeaturesCol()), weights, lambda x, b: x * b)
        return with_prediction(dataset.withColumn("margin", F.aggregate(terms, F.lit(0.0), lambda a, t: a + t)))


class SparseLogisticClassifier(Estimator, HasFeaturesCol, HasLabelCol, HasMaxIter, HasTol,
                               DefaultParamsReadable, DefaultParamsWritable):
    """Minimises the summed logistic loss plus `penalty` times the absolute
    coefficients over rows with an array<double> of features and a label of +1
    or -1.  Rows without features are left out."""

    penalty = Param(Params._dummy(), "penalty", "weight of the absolute coefficients",
                    typeConverter=TypeConverters.toFloat)

    def __init__(self, penalty: float = 1.0, featuresCol: str = "features", labelCol: str = "label",
                 maxIter: int = 500, tol: float = 1e-4):
        super().__init__()
        self._set(penalty=penalty, featuresCol=featuresCol, labelCol=labelCol, maxIter=maxIter, tol=tol)

    def _fit(self, dataset: DataFrame) -> SparseLogisticClassifierModel:
        rows = dataset.select(F.lit(0).alias("model_key"), F.col(self.getLabelCol()).alias("label"),
                              F.col(self.getFeaturesCol()).alias("features")).filter("features is not null")
        width = rows.select(F.max(F.size("features")).alias("d")).first()["d"]
        if width is None:
            raise ValueError("no rows to train on")
        fitted = fit_many(rows, Layout(width), self.getOrDefault(self.penalty), max_iter=self.getMaxIter(),
                          tol=self.getTol())[0]
        return SparseLogisticClassifierModel(np.asarray(fitted.beta).tolist(), self.getFeaturesCol())
