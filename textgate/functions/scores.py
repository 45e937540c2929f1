"""Classification metrics as aggregate expressions, usable with any grouping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, count, count_if, lit, try_divide

from textgate.corpus import COMPLAINTS, CorpusSpec
from textgate.functions.logic import null_as_zero


class ClassificationMetrics:
    """Metrics that compare a prediction column with the label column.

    All metrics are built from conditional counts, which Spark computes in one pass and partially
    aggregates before the shuffle. Ratios with a zero denominator are null.
    """

    def __init__(
        self, spec: CorpusSpec = COMPLAINTS, prediction: Column | None = None
    ) -> None:
        self.classes = spec.classes
        self.label = col(spec.label)
        self.prediction = col("prediction") if prediction is None else prediction

    def cell(self, label: str, prediction: str) -> Column:
        """Return the confusion matrix count for the given label and prediction."""
        return count_if((self.label == label) & (self.prediction == prediction))

    def support(self, class_name: str) -> Column:
        """Count the rows labeled as the class."""
        return count_if(self.label == class_name)

    def predicted(self, class_name: str) -> Column:
        """Count the rows predicted as the class."""
        return count_if(self.prediction == class_name)

    def precision(self, class_name: str) -> Column:
        """Return the fraction of predictions of the class that are correct."""
        return try_divide(self.cell(class_name, class_name), self.predicted(class_name))

    def recall(self, class_name: str) -> Column:
        """Return the fraction of rows labeled as the class that are predicted correctly."""
        return try_divide(self.cell(class_name, class_name), self.support(class_name))

    def f1(self, class_name: str) -> Column:
        """Return the harmonic mean of precision and recall."""
        return try_divide(
            2 * self.cell(class_name, class_name),
            self.support(class_name) + self.predicted(class_name),
        )

    def macro_f1(self) -> Column:
        """Return the unweighted mean F1 over classes present in the labels or predictions."""
        scores = [self.f1(class_name) for class_name in self.classes]
        num_present = sum(score.isNotNull().cast("int") for score in scores)
        return try_divide(sum(null_as_zero(score) for score in scores), num_present)

    def accuracy(self) -> Column:
        """Return the fraction of rows predicted correctly."""
        return try_divide(count_if(self.label == self.prediction), count("*"))


def constant_baseline_f1(
    predicted_class: str | None, spec: CorpusSpec = COMPLAINTS
) -> Column:
    """Return the macro-F1 of a baseline that always predicts the same class."""
    return ClassificationMetrics(spec, lit(predicted_class)).macro_f1()
