"""Exact binary classification metrics for scores against a 0/1 ``label`` column."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct

from playtally.operators.ordering import add_running_total

# Class names, indexed by label.
CLASS_NAMES = ("retained", "churned")


def roc_auc(scored: DataFrame, score_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute the exact ROC AUC and each class's count and mean score, per group.

    AUC is the fraction of (churned, retained) player pairs in which the churned player scores
    higher, with ties counting as half. It is computed from a running count of retained players
    ordered by score, which avoids generating the pairs. It is null unless both classes are present.
    """
    histogram = scored.groupBy(*by, score_col).agg(
        F.expr("count_if(label = 1)").alias("ones"),
        F.expr("count_if(label = 0)").alias("zeros"),
    )
    metric_exprs = {
        "churned": "sum(ones)",
        "retained": "sum(zeros)",
        "churned_mean": f"try_divide(sum(ones * {score_col}), sum(ones))",
        "retained_mean": f"try_divide(sum(zeros * {score_col}), sum(zeros))",
        "roc_auc": "try_divide(sum(ones * (running - zeros / 2)), double(sum(ones)) * sum(zeros))",
    }
    return (
        add_running_total(histogram, col("zeros"), [score_col], by)
        .groupBy(*by)
        .agg(*[F.expr(expr).alias(name) for name, expr in metric_exprs.items()])
    )


def feature_auc(labelled_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's univariate ROC AUC. Values near 0 or 1 suggest target leakage."""
    feature_values = labelled_df.unpivot("label", list(features), "feature", "value")
    return roc_auc(feature_values, "value", ["feature"])


def classification_report(
    scored: DataFrame, score_col: str, threshold: float = 0.5
) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, plus accuracy and macro/weighted means."""
    class_counts = [
        struct(
            lit(name).alias("name"),
            F.expr(f"count_if(label = {label})").alias("support"),
            F.expr(f"count_if(predicted = {label})").alias("claimed"),
            F.expr(f"count_if(label = {label} AND predicted = {label})").alias("hits"),
        )
        for label, name in enumerate(CLASS_NAMES)
    ]
    metric_exprs = {
        "precision": "zeroifnull(try_divide(hits, claimed))",
        "recall": "zeroifnull(try_divide(hits, support))",
        "f1": "zeroifnull(try_divide(2 * hits, claimed + support))",
    }
    # Every report row is a weighted mean over classes. Accuracy is recall weighted by support.
    stack_expr = """stack(4,
        name,           1L,      precision, recall, f1,
        'accuracy',     support, recall,    recall, recall,
        'macro avg',    1L,      precision, recall, f1,
        'weighted avg', support, precision, recall, f1
    ) AS (report_row, weight, precision, recall, f1)"""
    weighted_means = [
        F.expr(f"zeroifnull(try_divide(sum(weight * {metric}), sum(weight)))").alias(
            metric
        )
        for metric in metric_exprs
    ]
    return (
        scored.withColumn("predicted", (col(score_col) > threshold).cast("int"))
        .agg(array(*class_counts).alias("classes"))
        .select(inline("classes"))
        .withColumns({name: F.expr(expr) for name, expr in metric_exprs.items()})
        .selectExpr("support", stack_expr)
        .groupBy("report_row")
        .agg(*weighted_means, F.sum("support").alias("support"))
    )
