"""Predict the format of a log line from its text.

Formats differ in structure rather than content. Each line is therefore normalized to a shape, with
one placeholder per word or number, and naive Bayes is trained on the character n-grams of the whole
shape. Shapes have low cardinality, so they are deduplicated for both training and prediction.
"""

from dataclasses import dataclass

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    collect_set,
    concat,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
)

from signalyard.operators.joins import skew_join
from signalyard.scratch import materialize_with_metrics

GRAM_LENGTH = 8
FEATURES = 1 << 15


def line_shape(message: Column | str) -> Column:
    """Mask the words and numbers in a line: ``[INFO] 12:05 Disk full`` becomes ``[a] 0:0 a a``."""
    return regexp_replace(regexp_replace(message, r"\p{L}+", "a"), "[0-9]+", "0")


def _with_features(shapes: DataFrame) -> DataFrame:
    # Pad with boundary markers so the start and end of a line get their own n-grams.
    padded = concat(lit("S" * (GRAM_LENGTH - 1)), "shape", lit("E" * (GRAM_LENGTH - 1)))
    ngrams = regexp_extract_all(padded, lit(rf"(?s)(?=(.{{{GRAM_LENGTH}}}))"), 1)
    hashing_tf = HashingTF(
        inputCol="grams", outputCol="features", numFeatures=FEATURES, binary=True
    )
    return hashing_tf.transform(shapes.withColumn("grams", ngrams))


@dataclass(frozen=True)
class FormatClassifier:
    """A trained log format classifier. If trained on empty data, it has no labels and predicts null."""

    labels: list[str]
    model: NaiveBayesModel | None

    @classmethod
    def train(cls, examples: DataFrame) -> "FormatClassifier":
        """Train a model to predict ``log_host`` from ``shape``, the ``line_shape`` of each example."""
        shapes, metrics = materialize_with_metrics(
            examples.groupBy("log_host", "shape").count(),
            labels=collect_set("log_host"),
        )
        labels = sorted(metrics["labels"])
        if not labels:
            return cls(labels, None)
        label_index = array_position(lit(labels), col("log_host")) - 1
        training_df = _with_features(shapes).withColumn("label", label_index)
        return cls(
            labels, NaiveBayes(weightCol="count", smoothing=0.01).fit(training_df)
        )

    def predict(self, lines: DataFrame) -> DataFrame:
        """Add a ``predicted`` column with the most likely label for each line's ``shape``."""
        if self.model is None:
            return lines.withColumn("predicted", lit(None).cast("string"))
        scored = self.model.transform(_with_features(lines.select("shape").distinct()))
        predicted = get(lit(self.labels), col("prediction").cast("int"))
        return skew_join(
            lines,
            scored.select("shape", predicted.alias("predicted")),
            ["shape"],
            "left",
        )
