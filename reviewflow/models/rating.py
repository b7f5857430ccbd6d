"""The first-stage model: logistic regression on hashed TF-IDF of one or more text columns."""

import json
import uuid
from dataclasses import asdict, dataclass
from functools import reduce
from operator import and_
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import IDF, IDFModel, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from reviewflow.functions.text import MIN_TOKENS, has_min_tokens
from reviewflow.models.fold_models import Trial, fit_trials
from reviewflow.models.softmax import SoftmaxClassifier
from reviewflow.operators.features import N_BUCKETS, add_term_counts
from reviewflow.operators.sampling import ClassSizes, class_sizes
from reviewflow.sources.filesystem import glob_paths
from reviewflow.sources.journal import Journal
from reviewflow.sources.scratch import materialize

INTERCEPT_BUCKET = -1


@dataclass(frozen=True)
class ModelSettings:
    """Feature extraction settings and hyperparameters, saved with the model."""

    stop_words: tuple[str, ...]
    text_columns: tuple[str, ...] = ("text",)
    long_columns: tuple[str, ...] = ("text",)
    """Text columns that need at least ``min_tokens`` for a row to be trained on or scored."""
    min_tokens: int = MIN_TOKENS
    n_buckets: int = N_BUCKETS
    max_iterations: int = 20
    l2_penalty: float = 0.0

    @property
    def count_columns(self) -> list[str]:
        """Names of the term frequency columns added by :meth:`count_terms`."""
        return [f"{name}_tf" for name in self.text_columns]

    def count_terms(self, df: DataFrame) -> DataFrame:
        """Add a term frequency vector ``c_tf`` for each text column ``c``."""
        return add_term_counts(df, self.text_columns, self.stop_words, self.n_buckets)


@dataclass(frozen=True)
class RatingModel:
    """A fitted model whose text settings, IDF weights and coefficients must be used together."""

    settings: ModelSettings
    classifier: SoftmaxClassifier

    @classmethod
    def fit(cls, train_df: DataFrame, settings: ModelSettings) -> Self:
        """Train on all rows of ``train_df`` to predict ``rating`` from the text columns."""
        counts_df = settings.count_terms(
            train_df.select("rating", *settings.text_columns)
        )
        return cls.fit_counts(
            materialize(counts_df.drop(*settings.text_columns)), settings
        )

    @classmethod
    def fit_counts(
        cls,
        counts_df: DataFrame,
        settings: ModelSettings,
        weight_column: str | None = None,
        sizes: ClassSizes | None = None,
    ) -> Self:
        """Like :meth:`fit`, but on the materialized output of :meth:`ModelSettings.count_terms`."""
        sizes = class_sizes(counts_df, "rating") if sizes is None else sizes
        if len(sizes) < 2:
            return cls(settings, SoftmaxClassifier(tuple(sizes), None))
        stages = Pipeline(stages=_tfidf_stages(settings)).fit(counts_df).stages
        idf = np.hstack(
            [stage.idf.toArray() for stage in stages if isinstance(stage, IDFModel)]
        )
        weights = fit_trials(
            counts_df.withColumn("fold", lit(0)),
            {settings.n_buckets: settings.count_columns},
            [Trial(settings.n_buckets, settings.l2_penalty)],
            settings.max_iterations,
            weight_column,
            sizes,
        ).weights[0]
        parameters = np.column_stack(
            [weights[-1], weights[:-1].T / np.where(idf > 0, idf, 1)]
        )
        return cls(
            settings, SoftmaxClassifier.from_parameters(list(sizes), stages, parameters)
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``scorable``, ``ml_prediction`` and ``confidence`` to a batch or streaming DataFrame.

        Texts below the minimum token count used in training are not scorable and get nulls.
        """
        settings = self.settings
        length_checks = [
            has_min_tokens(col(name), settings.min_tokens)
            for name in settings.long_columns
        ]
        flagged_df = df.withColumn("scorable", reduce(and_, length_checks, lit(True)))
        prediction_columns = [
            when(col("scorable"), col(name)).alias(name)
            for name in ("ml_prediction", "confidence")
        ]
        scored_df = self.classifier.predict(settings.count_terms(flagged_df))
        return scored_df.select(*flagged_df.columns, *prediction_columns)

    def coefficients(self, spark: SparkSession) -> DataFrame:
        """Return ``(rating, bucket, coefficient, idf)`` with intercepts at ``INTERCEPT_BUCKET``."""
        n_features = self.settings.n_buckets * len(self.settings.text_columns)
        ratings = np.array(self.classifier.classes, dtype=np.int32)
        buckets = np.arange(INTERCEPT_BUCKET, n_features, dtype=np.int32)
        stages = self.classifier.pipeline.stages if self.classifier.pipeline else []
        idf_weights = [
            stage.idf.toArray() for stage in stages if isinstance(stage, IDFModel)
        ]
        columns = {
            "rating": np.repeat(ratings, len(buckets)),
            "bucket": np.tile(buckets, len(ratings)),
            "coefficient": self.classifier.parameters(n_features).ravel(),
            "idf": np.tile(
                np.append(1.0, idf_weights or np.zeros(n_features)), len(ratings)
            ),
        }
        return spark.createDataFrame(pa.table(columns))

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the model to ``model_dir``, which must not already contain one.

        Each attempt uses a unique subfolder and writes the settings last, so a partial write is
        never loaded and does not block a retry.
        """
        if self.is_saved(spark, model_dir):
            raise FileExistsError(f"{model_dir} already holds a model")
        path = f"{model_dir}/{uuid.uuid4().hex}"
        if self.classifier.pipeline:
            self.classifier.pipeline.save(f"{path}/stages")
        metadata = {
            "settings": asdict(self.settings),
            "classes": self.classifier.classes,
        }
        metadata_df = spark.range(0, 1, 1, 1).select(lit(json.dumps(metadata)))
        metadata_df.write.text(f"{path}/settings")

    @staticmethod
    def publish(spark: SparkSession, model_dir: str, subfolder: str) -> None:
        """Atomically make the model saved in ``subfolder`` the active model for ``model_dir``."""
        Journal(spark, f"{model_dir}/published").add({"subfolder": subfolder})

    @staticmethod
    def is_saved(spark: SparkSession, model_dir: str) -> bool:
        """Return whether ``model_dir`` contains a fully written model."""
        return _find_model_path(spark, model_dir) is not None

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Self:
        """Load a model written by :meth:`save`."""
        path = _find_model_path(spark, model_dir)
        if path is None:
            raise FileNotFoundError(f"{model_dir} holds no model")
        metadata = json.loads(spark.read.text(f"{path}/settings").first().value)
        settings = {
            name: tuple(value) if isinstance(value, list) else value
            for name, value in metadata["settings"].items()
        }
        classes = tuple(metadata["classes"])
        pipeline = PipelineModel.load(f"{path}/stages") if len(classes) > 1 else None
        return cls(ModelSettings(**settings), SoftmaxClassifier(classes, pipeline))


def _find_model_path(spark: SparkSession, model_dir: str) -> str | None:
    if published := Journal(spark, f"{model_dir}/published").latest():
        model_dir = f"{model_dir}/{published['subfolder']}"
    settings_files = glob_paths(spark, f"{model_dir}/*/settings/part-*")
    return settings_files[0].rsplit("/", 2)[0] if settings_files else None


def _tfidf_stages(settings: ModelSettings) -> list[Estimator | Transformer]:
    """Build one IDF stage per text column, with the outputs concatenated into ``features``."""
    if len(settings.text_columns) == 1:
        return [IDF(inputCol=f"{settings.text_columns[0]}_tf", outputCol="features")]
    idf_stages = [
        IDF(inputCol=f"{name}_tf", outputCol=f"{name}_tf_idf")
        for name in settings.text_columns
    ]
    tfidf_columns = [stage.getOutputCol() for stage in idf_stages]
    return [*idf_stages, VectorAssembler(inputCols=tfidf_columns, outputCol="features")]
