"""Classify documents by topic mix, using multinomial logistic regression trained on manually assigned labels."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.models.features import feature_vector
from topicmill.operators.bounds import collect_bounded, create_local_dataframe
from topicmill.operators.vectors import TopicAxis, as_vectors
from topicmill.operators.weights import document_mixes
from topicmill.storage import files
from topicmill.storage.parquet import write_parquet
from topicmill.storage.scratch import materialize

MAX_LABELS = 1000
TEST_EVERY = 5
"""Labelled documents whose id is divisible by this value are held out as the test set for measuring accuracy."""

_MODEL_SCHEMA = (
    "label string, intercept double, topic_ids array<long>, coefficients array<double>"
)


@dataclass(frozen=True, eq=False)
class SubjectModel:
    """Logistic regression on square-rooted topic weights, with an intercept and a coefficient vector per label."""

    labels: list[str]
    axis: TopicAxis
    intercepts: np.ndarray
    coefficients: np.ndarray

    @classmethod
    def fit(cls, train_df: DataFrame, penalty: float = 0.002) -> "SubjectModel":
        """Fit the model on topic mix vectors labelled with a ``subject``."""
        subjects = collect_bounded(
            train_df.select("subject").distinct(), MAX_LABELS, "labels"
        )
        labels = sorted(row.subject for row in subjects)
        axis = TopicAxis.of(train_df.select(F.inline("entries")))
        if len(labels) < 2:
            return cls(
                labels, axis, np.zeros(len(labels)), np.zeros((len(labels), len(axis)))
            )
        label_index = (F.array_position(F.lit(labels), F.col("subject")) - 1).alias(
            "label"
        )
        estimator = LogisticRegression(
            family="multinomial",
            regParam=penalty,
            standardization=False,
            maxIter=30,
            tol=1e-4,
        )
        model = estimator.fit(
            train_df.select(label_index, feature_vector(axis, F.sqrt))
        )
        return cls(
            labels,
            axis,
            model.interceptVector.toArray(),
            model.coefficientMatrix.toArray(),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "SubjectModel":
        """Load a model written by :meth:`save`."""
        rows = sorted(
            collect_bounded(
                spark.read.schema(_MODEL_SCHEMA).parquet(files.escape_glob(folder)),
                MAX_LABELS,
                "labels",
            )
        )
        axis = TopicAxis.from_ids(rows[0].topic_ids if rows else [])
        intercepts, coefficients = (
            np.array([row[name] for row in rows])
            for name in ("intercept", "coefficients")
        )
        return cls([row.label for row in rows], axis, intercepts, coefficients)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model as a Parquet table with one row per label."""
        topic_ids = [self.axis.ids.tolist()] * len(self.labels)
        rows = zip(
            self.labels, self.intercepts.tolist(), topic_ids, self.coefficients.tolist()
        )
        write_parquet(
            create_local_dataframe(spark, rows, _MODEL_SCHEMA).coalesce(1), folder
        )

    def predict(self, vectors: DataFrame) -> DataFrame:
        """Replace ``entries`` with the ``predicted`` label and its probability, ``confidence``.

        Both columns are null if the model has no labels.
        """
        passthrough_df = vectors.drop("entries")
        if not self.labels:
            return passthrough_df.withColumns(
                {
                    "predicted": F.lit(None).cast("string"),
                    "confidence": F.lit(None).cast("double"),
                }
            )

        def predict_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows, block in self.axis.blocks(batches, width=len(self.labels)):
                logits = np.sqrt(block) @ self.coefficients.T + self.intercepts
                confidence = 1 / np.exp(logits - logits.max(axis=1, keepdims=True)).sum(
                    axis=1
                )
                predicted = pa.array(self.labels).take(logits.argmax(axis=1))
                predictions = rows.drop_columns(["entries"]).append_column(
                    "predicted", predicted
                )
                yield predictions.append_column("confidence", pa.array(confidence))

        return vectors.mapInArrow(
            predict_batches,
            f"{passthrough_df.schema.toDDL()}, predicted string, confidence double",
        )


def classify_documents(
    states: DataFrame, document_index: DataFrame, model_folder: str
) -> DataFrame:
    """Fit a ``subject`` classifier on the training split, save it, and score every document with the saved model."""
    spark = states.sparkSession
    is_held_out = F.col("document_id") % TEST_EVERY == 0
    role = (
        F.when(F.col("subject").isNull(), "unlabelled")
        .when(is_held_out, "test")
        .otherwise("train")
    )
    vectors = as_vectors(document_mixes(states), "document_id")
    documents = vectors.join(
        document_index.select("document_id", "subject"), "document_id", "left"
    )
    documents = materialize(documents.withColumn("role", role))
    SubjectModel.fit(documents.filter(F.col("role") == "train")).save(
        spark, model_folder
    )
    return SubjectModel.load(spark, model_folder).predict(documents.drop("subject"))
