"""Custom pipeline stages that MLlib lacks, persistable with the pipeline.

* ``FillMissing``: median imputation for numbers (exact, unlike ``Imputer``'s
  approximate median) and most-frequent value for strings.
* ``PopulationScaler``: z-scores with the population standard deviation (``StandardScaler``
  uses the sample deviation); a constant column scales to 0.
* ``RandomFourierFeatures``: an explicit feature map whose inner products approximate a
  Gaussian (RBF) kernel (Rahimi and Recht, 2007), so a linear SVM on it approximates a
  kernel SVM. The map is a dense matrix product applied per Arrow batch.
* ``VectorElement``: one element of a vector column as a 1-d vector (for calibration).

Fitted values are kept as JSON string params, so ``DefaultParamsWritable`` saves them.
"""

from __future__ import annotations

import json

import numpy as np
import pandas as pd
from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from donorscope.ml.preparation import apply_fill_values, fit_fill_values, fit_standardizer, standardize_column
from donorscope.session import ship_package


class _HasColumns(Params):
    numericCols = Param(Params._dummy(), "numericCols", "numeric input columns", TypeConverters.toListString)
    categoricalCols = Param(Params._dummy(), "categoricalCols", "string input columns", TypeConverters.toListString)
    rowsCol = Param(Params._dummy(), "rowsCol", "column that says how many equal rows a row stands for", TypeConverters.toString)

    def __init__(self):
        super().__init__()
        self._setDefault(numericCols=[], categoricalCols=[])

    def _rows_column(self) -> str | None:
        return self.getOrDefault(self.rowsCol) if self.isDefined(self.rowsCol) else None


class FillMissingModel(Model, _HasColumns, DefaultParamsReadable, DefaultParamsWritable):
    fills = Param(Params._dummy(), "fills", "fitted fill values as JSON", TypeConverters.toString)

    @keyword_only
    def __init__(self, numericCols=None, categoricalCols=None, fills=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        fills = json.loads(self.getOrDefault(self.fills))
        return apply_fill_values(dataset, fills, self.getOrDefault(self.numericCols))


class FillMissing(Estimator, _HasColumns, DefaultParamsReadable, DefaultParamsWritable):
    @keyword_only
    def __init__(self, numericCols=None, categoricalCols=None, rowsCol=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> FillMissingModel:
        numeric = self.getOrDefault(self.numericCols)
        categorical = self.getOrDefault(self.categoricalCols)
        fills = fit_fill_values(dataset, numeric, categorical, self._rows_column())
        return FillMissingModel(numericCols=numeric, categoricalCols=categorical, fills=json.dumps(fills))


class PopulationScalerModel(Model, _HasColumns, DefaultParamsReadable, DefaultParamsWritable):
    stats = Param(Params._dummy(), "stats", "fitted means and deviations as JSON", TypeConverters.toString)

    @keyword_only
    def __init__(self, numericCols=None, categoricalCols=None, stats=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        stats = json.loads(self.getOrDefault(self.stats))
        out = dataset
        for c in self.getOrDefault(self.numericCols):
            out = out.withColumn(f"{c}_z", standardize_column(c, *stats[c]))
        return out


class PopulationScaler(Estimator, _HasColumns, DefaultParamsReadable, DefaultParamsWritable):
    @keyword_only
    def __init__(self, numericCols=None, categoricalCols=None, rowsCol=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> PopulationScalerModel:
        cols = self.getOrDefault(self.numericCols)
        stats = fit_standardizer(dataset, cols, self._rows_column())
        return PopulationScalerModel(numericCols=cols, stats=json.dumps(stats))


class _RffParams(Params):
    inputCol = Param(Params._dummy(), "inputCol", "input vector column", TypeConverters.toString)
    outputCol = Param(Params._dummy(), "outputCol", "output vector column", TypeConverters.toString)
    numFeatures = Param(Params._dummy(), "numFeatures", "number of random features", TypeConverters.toInt)
    seed = Param(Params._dummy(), "seed", "random seed", TypeConverters.toInt)
    weightCol = Param(Params._dummy(), "weightCol", "column that says how many rows a point stands for", TypeConverters.toString)


class RandomFourierFeaturesModel(Model, _RffParams, DefaultParamsReadable, DefaultParamsWritable):
    gamma = Param(Params._dummy(), "gamma", "kernel width exp(-gamma |x - y|^2)", TypeConverters.toFloat)
    inputDim = Param(Params._dummy(), "inputDim", "input dimension", TypeConverters.toInt)

    @keyword_only
    def __init__(self, inputCol=None, outputCol=None, numFeatures=None, seed=None, gamma=None, inputDim=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def weights(self) -> tuple[np.ndarray, np.ndarray]:
        """The projection matrix and phases, regenerated from the seed."""
        rng = np.random.default_rng(self.getOrDefault(self.seed))
        d, n = self.getOrDefault(self.inputDim), self.getOrDefault(self.numFeatures)
        w = rng.normal(0.0, np.sqrt(2.0 * self.getOrDefault(self.gamma)), size=(d, n))
        b = rng.uniform(0.0, 2.0 * np.pi, size=n)
        return w, b

    def _transform(self, dataset: DataFrame) -> DataFrame:
        ship_package(dataset.sparkSession)
        w, b = self.weights()
        scale = np.sqrt(2.0 / w.shape[1])

        @F.pandas_udf("array<double>")
        def project(x: pd.Series) -> pd.Series:
            if len(x) == 0:
                return pd.Series([], dtype=object)
            z = scale * np.cos(np.vstack(x.to_numpy()) @ w + b)
            return pd.Series(list(z))

        arr = vector_to_array(F.col(self.getOrDefault(self.inputCol)))
        return dataset.withColumn(self.getOrDefault(self.outputCol), array_to_vector(project(arr)))


class RandomFourierFeatures(Estimator, _RffParams, DefaultParamsReadable, DefaultParamsWritable):
    @keyword_only
    def __init__(self, inputCol=None, outputCol=None, numFeatures=500, seed=42, weightCol=None):
        super().__init__()
        self._setDefault(numFeatures=500, seed=42)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> RandomFourierFeaturesModel:
        # gamma = 1 / (d * Var(X)), the variance taken over every entry of the feature matrix.
        weight = F.col(self.getOrDefault(self.weightCol)) if self.isDefined(self.weightCol) else F.lit(1.0)
        values = dataset.select(weight.alias("w"), F.explode(vector_to_array(F.col(self.getOrDefault(self.inputCol)))).alias("v"))
        mean = values.agg(F.sum(F.col("w") * F.col("v")) / F.sum("w")).first()[0] or 0.0
        var = values.agg(F.sum(F.col("w") * (F.col("v") - mean) ** 2) / F.sum("w")).first()[0] or 0.0
        dim = len(dataset.select(self.getOrDefault(self.inputCol)).first()[0])
        gamma = 1.0 / (dim * var) if var > 0 else 1.0
        return RandomFourierFeaturesModel(
            inputCol=self.getOrDefault(self.inputCol), outputCol=self.getOrDefault(self.outputCol),
            numFeatures=self.getOrDefault(self.numFeatures), seed=self.getOrDefault(self.seed),
            gamma=gamma, inputDim=dim)


class VectorElement(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    inputCol = Param(Params._dummy(), "inputCol", "input vector column", TypeConverters.toString)
    outputCol = Param(Params._dummy(), "outputCol", "output 1-d vector column", TypeConverters.toString)
    index = Param(Params._dummy(), "index", "element index", TypeConverters.toInt)

    @keyword_only
    def __init__(self, inputCol=None, outputCol=None, index=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        element = vector_to_array(F.col(self.getOrDefault(self.inputCol)))[self.getOrDefault(self.index)]
        return dataset.withColumn(self.getOrDefault(self.outputCol), array_to_vector(F.array(element)))
