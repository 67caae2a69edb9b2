"""Classifier evaluation metrics, computed from ``true_class`` and ``probabilities`` in class order.

Rows whose true class is null or unknown are excluded. All metrics are exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatelens.domain import CLASSES, NORMAL
from gatelens.functions.labels import class_index, argmax_class, true_class
from gatelens.functions.numbers import safe_divide
from gatelens.operators.slices import Slices

_METRICS = ("precision", "recall", "f1")


def from_model_outputs(outputs: DataFrame) -> DataFrame:
    """Add ``true_class`` and ``probabilities`` to rows that have one ``p_<class>`` column per class."""
    return outputs.withColumns(
        {
            "true_class": true_class(),
            "probabilities": F.array(*[f"p_{c}" for c in CLASSES]),
        }
    )


def from_decisions(df: DataFrame, prediction_col: str) -> DataFrame:
    """Add one-hot ``probabilities`` for a classifier that only outputs a class name in ``prediction_col``."""
    one_hot = F.transform(
        F.lit(list(CLASSES)),
        lambda name: (name == F.col(prediction_col)).cast("double"),
    )
    return df.withColumn("probabilities", one_hot)


def _filter_labelled(predictions: DataFrame) -> DataFrame:
    return predictions.filter(F.col("true_class").isin(*CLASSES))


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _f1(tp: Column, n_predicted: Column, n_actual: Column) -> Column:
    return safe_divide(2 * tp, n_predicted + n_actual)


def _confusion_summary(predictions: DataFrame) -> DataFrame:
    """Return one row with the observed (true or predicted) classes, their confusion matrix and binary metrics."""
    predicted_class = argmax_class(F.col("probabilities")).alias("predicted_class")
    cells = _filter_labelled(predictions).groupBy("true_class", predicted_class).count()

    def count(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0))

    is_attack = F.col("true_class") != NORMAL
    is_alarm = F.col("predicted_class") != NORMAL
    tp = count(is_attack & is_alarm)
    n_attacks = count(is_attack)
    n_alarms = count(is_alarm)
    total = count(F.lit(True))
    observed_classes = F.concat(
        F.collect_set("true_class"), F.collect_set("predicted_class")
    )
    summary = cells.agg(
        total.alias("n_test"),
        safe_divide(
            count(F.col("true_class") == F.col("predicted_class")), total
        ).alias("overall_accuracy"),
        F.struct(
            safe_divide(tp, n_alarms).alias("precision"),
            safe_divide(tp, n_attacks).alias("recall"),
            _f1(tp, n_alarms, n_attacks).alias("f1"),
            safe_divide(n_alarms - tp, total - n_attacks).alias("false_positive_rate"),
        ).alias("binary_attack_detection"),
        F.array_intersect(F.lit(list(CLASSES)), observed_classes).alias("labels"),
        F.map_from_entries(
            F.collect_list(F.struct(F.array("true_class", "predicted_class"), "count"))
        ).alias("cells"),
    )

    def build_matrix_row(actual: Column) -> Column:
        return F.transform(
            "labels",
            lambda predicted: F.coalesce(
                F.col("cells")[F.array(actual, predicted)], F.lit(0)
            ),
        )

    return summary.withColumn("matrix", F.transform("labels", build_matrix_row)).drop(
        "cells"
    )


def _class_reports() -> Column:
    """Build an array of precision, recall, F1 and support per observed class from a confusion summary."""

    def build_report(row: Column, class_idx: Column) -> Column:
        tp, support = row[class_idx], _array_sum(row)
        n_predicted = _array_sum(
            F.transform("matrix", lambda matrix_row: matrix_row[class_idx])
        )
        return F.struct(
            F.col("labels")[class_idx].alias("class_name"),
            safe_divide(tp, n_predicted).alias("precision"),
            safe_divide(tp, support).alias("recall"),
            _f1(tp, n_predicted, support).alias("f1"),
            support.cast("long").alias("support"),
        )

    return F.transform("matrix", build_report)


def attack_detection(predictions: DataFrame) -> DataFrame:
    """Return one row with precision, recall, F1 and false-positive rate, treating any attack class as positive."""
    return _confusion_summary(predictions).select("binary_attack_detection.*")


def confusion_cells(predictions: DataFrame) -> DataFrame:
    """Return each confusion matrix cell, including empty ones, with its count and its ratio to the largest count."""
    max_count = F.array_max(F.flatten("matrix")).alias("fullest")
    rows = _confusion_summary(predictions).select(
        "labels", max_count, F.posexplode("matrix").alias("actual", "counts")
    )
    return rows.select(
        "labels", "fullest", "actual", F.posexplode("counts").alias("guess", "n_events")
    ).select(
        F.get("labels", F.col("actual")).alias("true_class"),
        F.get("labels", F.col("guess")).alias("predicted_class"),
        "n_events",
        (F.col("n_events") / F.col("fullest")).alias("intensity"),
    )


def _with_averages(report_col: str) -> Column:
    """Append the macro and support-weighted averages to an array of class reports."""

    def build_avg(name: str, weighted: bool) -> Column:
        def mean(metric: str) -> Column:
            values = F.transform(
                report_col,
                lambda report: report[metric] * (report["support"] if weighted else 1),
            )
            return safe_divide(
                _array_sum(values), F.col("n_test") if weighted else F.size(report_col)
            ).alias(metric)

        return F.struct(
            F.lit(name).alias("class_name"),
            *map(mean, _METRICS),
            F.col("n_test").alias("support"),
        )

    return F.concat(
        report_col,
        F.array(
            build_avg("macro avg", weighted=False),
            build_avg("weighted avg", weighted=True),
        ),
    )


def class_report(predictions: DataFrame) -> DataFrame:
    """Return precision, recall, F1 and support per observed class, plus macro and support-weighted averages."""
    return (
        _confusion_summary(predictions)
        .withColumn("reports", _class_reports())
        .select(F.inline(_with_averages("reports")))
    )


def _outcome_counts(df: DataFrame, *keys: str) -> DataFrame:
    is_positive = F.col("is_positive")
    return df.groupBy(*keys).agg(
        F.count_if(is_positive).alias("positives"),
        F.count_if(~is_positive).alias("negatives"),
    )


def auc_by_class(predictions: DataFrame) -> DataFrame:
    """Compute the one-vs-rest ROC AUC for each class, or null where it is undefined.

    To avoid pairwise comparisons, rows are counted per distinct score. A cumulative sum then gives
    the number of negatives ranked below each positive, with ties counting as half.
    """
    scores = _filter_labelled(predictions).select(
        class_index(F.col("true_class")).alias("actual"),
        F.posexplode("probabilities").alias("place", "score"),
    )
    counts = _outcome_counts(
        scores.withColumn("is_positive", F.col("actual") == F.col("place")),
        "place",
        "score",
    )
    counts = Slices.of(scores, ["place"], ["score"]).running(
        counts, sums={"negatives_so_far": F.col("negatives")}
    )
    concordant = F.col("positives") * (
        F.col("negatives_so_far") - F.col("negatives") / 2
    )
    zeros_df = predictions.sparkSession.range(
        0, len(CLASSES), numPartitions=1
    ).selectExpr("id", "0", "0", "0")
    totals = (
        counts.select("place", "positives", "negatives", concordant.alias("wins"))
        .union(zeros_df)
        .groupBy("place")
    )
    positives = F.sum("positives")
    negatives = F.sum("negatives")
    return totals.agg(
        F.get(F.lit(list(CLASSES)), F.col("place").cast("int")).alias("class_name"),
        positives.alias("positives"),
        negatives.alias("negatives"),
        F.try_divide(F.sum("wins"), positives.cast("double") * negatives).alias(
            "roc_auc"
        ),
    ).drop("place")


def normal_probability() -> Column:
    """Return the predicted probability that a row is normal traffic."""
    return F.col("probabilities")[CLASSES.index(NORMAL)]


def attack_outcomes(predictions: DataFrame) -> DataFrame:
    """Return each row's ``p_normal`` and an ``is_positive`` flag that is true for attacks."""
    is_attack = F.col("true_class") != NORMAL
    return _filter_labelled(predictions).select(
        normal_probability().alias("p_normal"), is_attack.alias("is_positive")
    )


def alarms_by_threshold(predictions: DataFrame) -> DataFrame:
    """Return each distinct ``p_normal`` with its ``position`` and the true and false positives at or below it."""
    outcomes = attack_outcomes(predictions)
    running_sums = {
        "position": F.lit(1),
        "true_positives": F.col("positives"),
        "false_positives": F.col("negatives"),
    }
    return Slices.of(outcomes, [], ["p_normal"]).running(
        _outcome_counts(outcomes, "p_normal"), sums=running_sums
    )


def roc_curve(predictions: DataFrame) -> DataFrame:
    """Return every point of the attack-vs-normal ROC curve, numbered from the highest alarm threshold down."""
    points = alarms_by_threshold(predictions)
    n_positives, n_negatives = _outcome_counts(attack_outcomes(predictions)).first()
    return points.select(
        "position",
        (1 - F.col("p_normal")).alias("threshold"),
        "true_positives",
        "false_positives",
        safe_divide(F.col("true_positives"), F.lit(n_positives)).alias(
            "true_positive_rate"
        ),
        safe_divide(F.col("false_positives"), F.lit(n_negatives)).alias(
            "false_positive_rate"
        ),
    )


def metrics_document(
    predictions: DataFrame, model_kind: str | None = None, n_train: int | None = None
) -> DataFrame:
    """Return one nested row with all classifier metrics shown on the analytics page."""
    aucs = auc_by_class(predictions).agg(
        F.map_from_entries(F.collect_list(F.struct("class_name", "roc_auc")))
    )
    summary = _confusion_summary(predictions).withColumns(
        {"per_class_report": _class_reports(), "areas": aucs.scalar()}
    )
    observed_aucs = F.map_values(
        F.map_filter("areas", lambda name, _: F.array_contains("labels", name))
    )
    return summary.select(
        F.lit(model_kind).cast("string").alias("model_kind"),
        F.lit(n_train).cast("long").alias("n_train"),
        "n_test",
        "overall_accuracy",
        safe_divide(_array_sum(F.col("per_class_report.f1")), F.size("labels")).alias(
            "macro_f1"
        ),
        F.try_divide(_array_sum(observed_aucs), F.size("labels")).alias(
            "roc_auc_macro_ovr"
        ),
        "binary_attack_detection",
        "per_class_report",
        F.col("matrix").alias("confusion_matrix"),
        F.col("labels").alias("confusion_matrix_labels"),
    )


def summary_metrics() -> list[Column | str]:
    """Return the scalar metrics of a :func:`metrics_document` as flat columns."""
    detection = F.col("binary_attack_detection")
    attack_metrics = [
        detection[metric].alias(f"attack_{metric}") for metric in _METRICS
    ]
    false_positive_rate = detection["false_positive_rate"].alias("false_positive_rate")
    return [
        "n_test",
        "overall_accuracy",
        "macro_f1",
        "roc_auc_macro_ovr",
        *attack_metrics,
        false_positive_rate,
    ]


def analytics_page(metrics_df: DataFrame) -> DataFrame:
    """Format a :func:`metrics_document` for the analytics page."""
    classes = F.col("confusion_matrix_labels").alias("classes")
    report = _with_averages("per_class_report")
    return metrics_df.select(
        "n_train",
        *summary_metrics(),
        classes,
        "confusion_matrix",
        report.alias("class_report"),
    )


def backtest_metrics(predictions: DataFrame) -> DataFrame:
    """Return one row of comparison metrics. The confusion matrix covers all classes so it aligns across models."""

    def align_to_classes(values: Column, default: Column) -> Column:
        by_class = F.map_from_arrays("labels", values)
        return F.transform(
            F.lit(list(CLASSES)),
            lambda name: F.coalesce(F.try_element_at(by_class, name), default),
        )

    zero = F.lit(0).cast("long")
    aligned_rows = F.transform("matrix", lambda row: align_to_classes(row, zero))
    matrix = align_to_classes(aligned_rows, F.array_repeat(zero, len(CLASSES)))
    # The attack-vs-normal AUC on 1 - p_normal equals the one-vs-rest AUC of the normal class.
    auc_df = (
        auc_by_class(predictions)
        .filter(F.col("class_name") == NORMAL)
        .select("roc_auc")
    )
    detection = F.col("binary_attack_detection")
    return _confusion_summary(predictions).select(
        "n_test",
        matrix.alias("confusion_matrix"),
        safe_divide(_array_sum(_class_reports()["f1"]), F.size("labels")).alias(
            "macro_f1"
        ),
        *[
            detection[metric].alias(f"attack_{metric}")
            for metric in ("precision", "recall")
        ],
        detection["false_positive_rate"].alias("false_positive_rate"),
        auc_df.scalar().alias("attack_auc"),
    )
