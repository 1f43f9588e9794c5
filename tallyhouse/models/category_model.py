"""Train an account category classifier on labels from accountants' reviews."""

from __future__ import annotations

import logging
from datetime import datetime
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.periods import timestamp_ntz_literal
from tallyhouse.functions.text import words
from tallyhouse.operators.categories import get_latest_decisions
from tallyhouse.sources.scratch import materialize

logger = logging.getLogger(__name__)

# Feature hashing bounds the model size without dropping any terms.
NUM_FEATURES = 2**15
MAX_ITERATIONS = 20
REGULARIZATION = 1e-4


class TrainingResult(NamedTuple):
    """Predictions for all accounts, and their accuracy on the held-out test set."""

    proposals: DataFrame
    test_accuracy: float | None


def _feature_terms() -> Column:
    """Build the model's only inputs: account type and the words of the account and parent names."""
    parent_words = words(F.coalesce("parent_account_name", F.lit("")))
    return F.concat(
        F.array(F.concat(F.lit("type:"), "account_type")),
        words("account_name"),
        F.transform(parent_words, lambda word: F.concat(F.lit("parent:"), word)),
    )


class CategoryModel:
    """A multinomial logistic regression that predicts an account's category from its terms."""

    def __init__(self, stages: PipelineModel):
        self._stages = stages

    @classmethod
    def fit(
        cls, train_df: DataFrame, num_features: int = NUM_FEATURES
    ) -> CategoryModel:
        """Train on accounts with a ``label``. A larger ``num_features`` reduces hash collisions."""
        stages = [
            # 'keep' adds an extra class, so the regression also runs with only one distinct label.
            StringIndexer(inputCol="label", outputCol="class", handleInvalid="keep"),
            HashingTF(
                inputCol="terms",
                outputCol="features",
                numFeatures=num_features,
                binary=True,
            ),
            LogisticRegression(
                labelCol="class",
                family="multinomial",
                maxIter=MAX_ITERATIONS,
                regParam=REGULARIZATION,
                standardization=False,
            ),
        ]
        return cls(
            Pipeline(stages=stages).fit(
                train_df.select("label", _feature_terms().alias("terms"))
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> CategoryModel:
        return cls(PipelineModel.read().session(spark).load(path))

    def save(self, path: str) -> None:
        self._stages.save(path)

    def predict(self, accounts: DataFrame) -> DataFrame:
        """Add ``predicted_category``, one of the training labels, and its ``confidence``."""
        indexer, vectorizer, regression = self._stages.stages
        scored = regression.transform(
            vectorizer.transform(accounts.withColumn("terms", _feature_terms()))
        )
        probabilities = F.slice(
            vector_to_array(F.col("probability")), 1, len(indexer.labels)
        )
        best_index = F.array_position("chances", F.array_max("chances")).cast("int")
        return scored.withColumn("chances", probabilities).select(
            *accounts.columns,
            F.element_at(F.lit(indexer.labels), best_index).alias("predicted_category"),
            F.array_max("chances").alias("confidence"),
        )


def label_accounts(
    accounts: DataFrame, reviews: DataFrame, test_start: datetime
) -> DataFrame:
    """Add each account's latest reviewed category as ``label``, and assign its ``split``.

    Labels from ``test_start`` on are held out, so that accuracy is measured on later decisions.
    """
    split = (
        F.when(F.isnull("label"), "unlabelled")
        .when(F.col("reviewed_at") < timestamp_ntz_literal(test_start), "train")
        .otherwise("test")
    )
    labelled = accounts.join(get_latest_decisions(reviews), "account_key", "left")
    return labelled.select(*accounts.columns, split.alias("split"), "label")


def train_category_model(
    accounts: DataFrame, reviews: DataFrame, test_start: datetime, model_path: str
) -> TrainingResult:
    """Train on labels before ``test_start``, save the model, and predict every account's category.

    If the training set is empty, no model is saved and all predictions are null.
    """
    inputs = accounts.select(
        "account_key", "account_name", "account_type", "parent_account_name"
    )
    labelled = materialize(label_accounts(inputs, reviews, test_start), "labels")
    base_cols = ["account_key", "split", "label"]
    train_df = labelled.where(F.col("split") == "train")
    if train_df.isEmpty():
        null_predictions = [
            "string(NULL) AS predicted_category",
            "double(NULL) AS confidence",
        ]
        return TrainingResult(labelled.selectExpr(*base_cols, *null_predictions), None)

    model = CategoryModel.fit(train_df)
    model.save(model_path)
    predictions = model.predict(labelled).select(
        *base_cols, "predicted_category", "confidence"
    )
    is_correct = (F.col("predicted_category") == F.col("label")).cast("double")
    accuracy = (
        predictions.where(F.col("split") == "test").agg(F.avg(is_correct)).first()[0]
    )
    logger.info(
        "category model saved in %s; accuracy on test accounts: %s",
        model_path,
        accuracy,
    )
    return TrainingResult(predictions, accuracy)
