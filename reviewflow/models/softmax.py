"""MLlib's multinomial logistic regression over arbitrary integer labels."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseMatrix, DenseVector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_max, array_position, col, get, lit

from reviewflow.functions.confidence import argmax_position
from reviewflow.operators.sampling import ClassSizes, class_sizes

# Every iteration is a Spark job. Below this task size, scheduling overhead exceeds compute time.
MIN_ROWS_PER_TASK = 10_000


@dataclass(frozen=True)
class SoftmaxClassifier:
    """A fitted classifier whose classes are exactly the labels seen in training.

    MLlib treats labels as zero-based indices, so ratings 1 to 5 would add a spurious class 0 with
    nonzero probability. With fewer than two classes, training is skipped and ``pipeline`` is None.
    """

    classes: tuple[int, ...]
    pipeline: PipelineModel | None

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        label_column: str,
        max_iterations: int,
        l2_penalty: float = 0.0,
        feature_stages: Sequence[Estimator | Transformer] = (),
        weight_column: str | None = None,
        sizes: ClassSizes | None = None,
    ) -> Self:
        """Fit ``label_column`` on the ``features`` vector, optionally built by ``feature_stages``.

        ``df`` is scanned several times and should be materialized. Passing precomputed class
        ``sizes`` saves one scan.
        """
        sizes = class_sizes(df, label_column) if sizes is None else sizes
        classes = tuple(sizes)
        if len(classes) < 2:
            return cls(classes, None)
        regression = LogisticRegression(
            family="multinomial",
            labelCol="class_index",
            maxIter=max_iterations,
            regParam=l2_penalty,
            probabilityCol="class_chances",
            rawPredictionCol="",
            predictionCol="",
        )
        if weight_column:
            regression.setWeightCol(weight_column)
        index = array_position(_classes_array(classes), df[label_column]) - 1
        n_tasks = math.ceil(sum(sizes.values()) / MIN_ROWS_PER_TASK)
        pipeline = Pipeline(stages=[*feature_stages, regression])
        return cls(
            classes, pipeline.fit(df.withColumn("class_index", index).coalesce(n_tasks))
        )

    @classmethod
    def from_parameters(
        cls,
        classes: Sequence[int],
        feature_stages: Sequence[Transformer],
        parameters: np.ndarray,
    ) -> Self:
        """Build a classifier from fitted ``feature_stages`` and a :meth:`parameters` matrix."""
        intercepts = parameters[:, 0]
        coefficients = parameters[:, 1:]
        # Use the JVM constructor, since PySpark cannot build a model from existing coefficients.
        regression = LogisticRegressionModel(
            LogisticRegressionModel._new_java_obj(
                "org.apache.spark.ml.classification.LogisticRegressionModel",
                LogisticRegression().uid,
                DenseMatrix(
                    *coefficients.shape, coefficients.ravel(), isTransposed=True
                ),
                DenseVector(intercepts),
                len(classes),
                True,
            )
        )
        regression.setProbabilityCol("class_chances").setRawPredictionCol(
            ""
        ).setPredictionCol("")
        return cls(tuple(classes), PipelineModel([*feature_stages, regression]))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the most probable label as ``ml_prediction`` and its probability as ``confidence``.

        Both are null if the classifier had no training data.
        """
        if self.pipeline:
            scored_df = self.pipeline.transform(df)
            probs = vector_to_array("class_chances")
        else:
            scored_df = df
            probs = lit([1.0] if self.classes else None).cast("array<double>")
        return scored_df.withColumn("class_chances", probs).select(
            *df.columns,
            get(
                _classes_array(self.classes), argmax_position(col("class_chances")) - 1
            ).alias("ml_prediction"),
            array_max("class_chances").alias("confidence"),
        )

    def parameters(self, n_features: int) -> np.ndarray:
        """Return a matrix with one row per class: the intercept, then the feature coefficients."""
        if not self.pipeline:
            return np.zeros((len(self.classes), 1 + n_features))
        regression = self.pipeline.stages[-1]
        return np.column_stack(
            [
                regression.interceptVector.toArray(),
                regression.coefficientMatrix.toArray(),
            ]
        )


def _classes_array(classes: Sequence[int]) -> Column:
    return lit(list(classes)).cast("array<int>")
