"""Tuning of the classifier's alarm threshold on labelled events."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatelens.domain import CLASSES, NORMAL
from gatelens.functions.labels import argmax_class
from gatelens.functions.numbers import safe_divide
from gatelens.models.evaluation import (
    alarms_by_threshold,
    attack_outcomes,
    normal_probability,
)
from gatelens.sources.files import Folder

_FILE = "alarm_rule.json"


@dataclass(frozen=True)
class AlarmRule:
    """Raises an alarm when the probability of normal traffic is at most ``cut``; never if ``cut`` is ``None``."""

    cut: float | None
    min_precision: float

    @classmethod
    def tune(cls, predictions: DataFrame, min_precision: float) -> AlarmRule:
        """Choose the threshold that maximises recall subject to ``min_precision``. Ties go to the smallest.

        Precision is not monotonic in the threshold, so every distinct probability is evaluated.
        """
        tp = F.col("true_positives")
        candidates_df = alarms_by_threshold(predictions).filter(
            tp / (tp + F.col("false_positives")) >= min_precision
        )
        return cls(
            candidates_df.agg(F.min(F.struct(-tp, "p_normal"))["p_normal"]).first()[0],
            min_precision,
        )

    def _alarms(self, p_normal: Column) -> Column:
        return F.lit(False) if self.cut is None else p_normal <= self.cut

    def apply(self, predictions: DataFrame) -> DataFrame:
        """Add ``attack_probability``, the ``threshold`` it must reach, ``alarm``, and the most likely attack class."""
        attack_classes = [name for name in CLASSES if name != NORMAL]
        attack_probabilities = F.array(
            *[F.col("probabilities")[CLASSES.index(name)] for name in attack_classes]
        )
        is_alarm = self._alarms(normal_probability())
        return predictions.withColumns(
            {
                "attack_probability": 1 - normal_probability(),
                "threshold": 1 - F.lit(self.cut).cast("double"),
                "alarm": is_alarm,
                "alarm_class": F.when(
                    is_alarm, argmax_class(attack_probabilities, attack_classes)
                ).otherwise(NORMAL),
            }
        )

    def quality(self, predictions: DataFrame) -> dict[str, float]:
        """Compute the rule's metrics on rows with a known class. Undefined metrics are reported as 0."""
        is_alarm = self._alarms(F.col("p_normal"))
        is_attack = F.col("is_positive")
        metrics_df = attack_outcomes(predictions).agg(
            F.count("*").alias("n_events"),
            safe_divide(F.count_if(is_alarm & is_attack), F.count_if(is_alarm)).alias(
                "precision"
            ),
            safe_divide(F.count_if(is_alarm & is_attack), F.count_if(is_attack)).alias(
                "recall"
            ),
            safe_divide(
                F.count_if(is_alarm & ~is_attack), F.count_if(~is_attack)
            ).alias("false_positive_rate"),
        )
        return metrics_df.first().asDict()

    def save(self, folder: Folder) -> None:
        """Save the rule as JSON."""
        folder.write_json(_FILE, asdict(self))

    @classmethod
    def load(cls, folder: Folder) -> AlarmRule:
        """Load a rule written by :meth:`save`."""
        return cls(**folder.read_json(_FILE))
