"""The model and learner protocols, and adapters that implement them for MLlib regressors."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

import numpy as np
from pyspark.ml import PredictionModel, Predictor
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covercast.functions.numbers import feature_array
from covercast.models.batches import ModelLoader
from covercast.sources.scratch import materialize

logger = logging.getLogger(__name__)

PREDICTED = "predicted"
_WEIGHT_COL = "_weight"
_FEATURES_COL = "_features"


class Model(Protocol):
    """A fitted model. Features are resolved by name, so column order does not matter."""

    features: Sequence[str]

    def predict(self, df: DataFrame) -> DataFrame:
        """Return ``df`` with a ``predicted`` column added."""


class Learner(Protocol):
    """A training algorithm and its hyperparameters."""

    def fit(self, train_df: DataFrame, features: Sequence[str], label: str) -> Model:
        """Fit a model that predicts ``label`` from ``features``. All values must be finite."""


def assemble_features(
    df: DataFrame, features: Sequence[str], output_col: str = _FEATURES_COL
) -> DataFrame:
    """Assemble the features, in the given order, into an MLlib vector column."""
    return df.withColumn(output_col, array_to_vector(feature_array(features, "double")))


@dataclass(frozen=True)
class MLlibModel:
    """A fitted MLlib regressor and its feature names in training order."""

    features: Sequence[str]
    fitted: PredictionModel

    def predict(self, df: DataFrame) -> DataFrame:
        """Return ``df`` with a ``predicted`` column added."""
        return self.fitted.transform(assemble_features(df, self.features)).drop(
            _FEATURES_COL
        )


@dataclass(frozen=True)
class MLlibLearner:
    """Adapts any MLlib regressor, such as ``LinearRegression()``, to the :class:`Learner` protocol.

    With ``merge_equal_rows``, rows with identical features are aggregated into one weighted row with
    their mean label. This changes the squared error only by a constant and speeds up every pass.
    """

    regressor: Predictor
    merge_equal_rows: bool = False

    def fit(
        self, train_df: DataFrame, features: Sequence[str], label: str
    ) -> MLlibModel:
        """Fit the regressor on ``features`` and ``label``. With no training rows it predicts 0."""
        if train_df.isEmpty():
            logger.warning("there are no training rows, so every prediction will be 0")
            zeros = dict.fromkeys([*features, label], F.lit(0.0))
            train_df = train_df.sparkSession.range(1).withColumns(zeros)
        regressor = self.regressor.copy()
        regressor.setFeaturesCol(_FEATURES_COL).setLabelCol(label).setPredictionCol(
            PREDICTED
        )
        samples_df = train_df.select(
            feature_array(features, "double").alias(_FEATURES_COL), label
        )
        if self.merge_equal_rows:
            regressor.setWeightCol(_WEIGHT_COL)
            agg_exprs = [F.avg(label).alias(label), F.count("*").alias(_WEIGHT_COL)]
            samples_df = materialize(
                samples_df.groupBy(_FEATURES_COL).agg(*agg_exprs), "samples"
            )
        fitted = regressor.fit(
            samples_df.withColumn(_FEATURES_COL, array_to_vector(_FEATURES_COL))
        )
        return MLlibModel(tuple(features), fitted)


class LinearModel(MLlibModel):
    """A fitted linear regression."""

    def loader(self) -> ModelLoader:
        """Return a model loader for ``score_batches`` and ``forecast_recursively``."""
        coefficients = self.fitted.coefficients.toArray()
        intercept = self.fitted.intercept

        def predict(samples: np.ndarray) -> np.ndarray:
            return samples.reshape(len(samples), -1) @ coefficients + intercept

        return lambda: predict


@dataclass(frozen=True)
class LeastSquaresLearner:
    """Fits a linear model in one pass. The L2 ``penalty`` stabilises collinear features."""

    penalty: float = 1e-6

    def fit(
        self, train_df: DataFrame, features: Sequence[str], label: str
    ) -> LinearModel:
        """Fit a linear regression of ``label`` on ``features``."""
        regressor = LinearRegression(regParam=self.penalty, solver="normal")
        model = MLlibLearner(regressor).fit(train_df, features, label)
        return LinearModel(model.features, model.fitted)
