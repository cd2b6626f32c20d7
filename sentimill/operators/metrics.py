"""Classification metrics over a table of true and predicted labels.

Everything is derived from the confusion counts, one ``groupBy(label,
prediction)`` with map-side combining, so the corpus is read once and only a
classes x classes table moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentimill.functions.formatting import format_score


def confusion_matrix(pred: DataFrame, label_col: str = "label", prediction_col: str = "prediction") -> DataFrame:
    """Rows per (true label, predicted label) pair that occurs."""
    return pred.groupBy(F.col(label_col).alias("label"), F.col(prediction_col).alias("prediction")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def per_class_metrics(pred: DataFrame, label_col: str = "label", prediction_col: str = "prediction") -> DataFrame:
    """Support, predicted count, precision, recall and F1 per true label
    value; precision is 0 for a never-predicted class, F1 is 0 when
    precision and recall are both 0."""
    cm = confusion_matrix(pred, label_col, prediction_col)
    support = cm.groupBy("label").agg(
        F.sum("rows").alias("support"),
        F.sum(F.when(F.col("label") == F.col("prediction"), F.col("rows")).otherwise(0)).alias("correct"),
    )
    predicted = cm.groupBy(F.col("prediction").alias("label")).agg(F.sum("rows").alias("predicted"))
    m = support.join(predicted, "label", "left").fillna(0, subset=["predicted"])
    precision = F.when(F.col("predicted") > 0, F.col("correct") / F.col("predicted")).otherwise(F.lit(0.0))
    recall = F.col("correct") / F.col("support")
    m = m.withColumn("precision", precision).withColumn("recall", recall)
    f1 = F.when(
        F.col("precision") + F.col("recall") > 0,
        2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")),
    ).otherwise(F.lit(0.0))
    return m.select(
        "label",
        F.col("support").cast("bigint").alias("support"),
        F.col("predicted").cast("bigint").alias("predicted"),
        "precision", "recall", f1.alias("f1"),
    )


def weighted_f1(pred: DataFrame, label_col: str = "label", prediction_col: str = "prediction") -> DataFrame:
    """Support-weighted mean of per-class F1, the model-tuning metric."""
    pc = per_class_metrics(pred, label_col, prediction_col)
    return pc.agg((F.sum(F.col("support") * F.col("f1")) / F.sum("support")).alias("weighted_f1"))


def accuracy(pred: DataFrame, label_col: str = "label", prediction_col: str = "prediction") -> DataFrame:
    """Rows, correct rows, accuracy as a percentage (divide, then multiply)
    and its five-character printed form; both are null without rows."""
    agg = pred.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col(label_col) == F.col(prediction_col)).alias("correct"),
    )
    pct = F.try_divide("correct", "n") * 100.0
    return agg.select("n", "correct", pct.alias("accuracy_pct")).withColumn("result", format_score("accuracy_pct"))
