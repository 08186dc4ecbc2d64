"""Binary classification with logistic regression: training, saving, scoring and evaluation."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_repeat, avg, col, count, lit

from cartwake.learning.reports import report_metrics
from cartwake.plans.lineage import literal_dataframe
from cartwake.sources.warehouse import Warehouse

_PRIOR_WEIGHT = 0.01


@dataclass(frozen=True)
class Classifier:
    """A named model in a warehouse that predicts a boolean ``label`` from numeric ``features``."""

    warehouse: Warehouse
    name: str
    features: Sequence[Column]
    label: str

    def fit(self, train_df: DataFrame) -> None:
        """Train the model, save it to a new directory and register it as the current version."""
        weighted = train_df.select(
            self._vector(), col(self.label).cast("double"), lit(1.0)
        )
        # One low-weight pseudo-example per class keeps the fit defined without training data.
        zero_vector = array_to_vector(array_repeat(lit(0.0), len(self.features)))
        labels = self.warehouse.spark.range(2, numPartitions=1)
        prior = labels.select(zero_vector, "id", lit(_PRIOR_WEIGHT))
        regression = LogisticRegression(weightCol="weight", regParam=1e-3, tol=1e-4)
        model = regression.fit(
            weighted.union(prior).toDF("features", "label", "weight")
        )

        model_dir = f"models/{self.name}/{uuid.uuid4().hex}"
        model.save(self.warehouse.path(model_dir))
        model_pointer = literal_dataframe(
            self.warehouse.spark, [[model_dir]], "folder STRING"
        )
        self.warehouse.table(f"{self.name}_model").snapshot().replace(model_pointer)

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``score``, the saved model's predicted probability of the positive class."""
        model_dir = self.warehouse.table(f"{self.name}_model").read().first().folder
        model = LogisticRegressionModel.load(self.warehouse.path(model_dir))
        predictions = model.transform(df.withColumn("features", self._vector()))
        return predictions.select(
            *df.columns, vector_to_array("probability")[1].alias("score")
        )

    def report(self, test_df: DataFrame) -> None:
        """Record AUC and calibration metrics for a scored holdout set."""
        predictions = test_df.select(
            "score", col(self.label).cast("double").alias("label")
        )
        row_count, mean_score, positive_rate = predictions.agg(
            count("*"), avg("score"), avg("label")
        ).first()
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="score")
        auc = (
            evaluator.evaluate(predictions)
            if row_count and 0 < positive_rate < 1
            else None
        )
        report_metrics(
            self.warehouse,
            self.name,
            rows=row_count,
            auc=auc,
            mean_score=mean_score,
            share_true=positive_rate,
        )

    def _vector(self) -> Column:
        return array_to_vector(
            array(*(feature.cast("double") for feature in self.features))
        )
