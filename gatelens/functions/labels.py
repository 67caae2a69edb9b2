"""Column expressions for class labels, risk levels and login outcomes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from gatelens.domain import CLASSES, LEVEL_THRESHOLDS, LOW, NORMAL, SERIOUS_LEVELS


def true_class() -> Column:
    """Return an event's ground-truth class: its ``attack_type``, with ``none`` mapped to ``normal``."""
    attack_type = F.col("attack_type")
    return F.when(attack_type == "none", NORMAL).otherwise(attack_type)


def class_index(class_name: Column, classes: Sequence[str] = CLASSES) -> Column:
    """Return the zero-based index of ``class_name`` in ``classes``, or null if it is not found."""
    return F.nullif(
        F.array_position(F.lit(list(classes)), class_name) - 1, F.lit(-1)
    ).cast("int")


def argmax_class(probabilities: Column, classes: Sequence[str] = CLASSES) -> Column:
    """Return the class with the highest probability. Ties go to the earlier class."""
    position = F.array_position(probabilities, F.array_max(probabilities)).cast("int")
    return F.element_at(F.lit(list(classes)), position)


def score_to_level(score: Column) -> Column:
    """Map a score from 0 to 100 to its risk level."""
    level_cases = [
        F.when(score >= threshold, level)
        for level, threshold in LEVEL_THRESHOLDS.items()
        if level != LOW
    ]
    return F.coalesce(*level_cases, F.lit(LOW))


def is_flagged() -> Column:
    """Return whether a scored event is an alert, i.e. above the lowest risk level."""
    return F.col("risk_level") != LOW


def is_serious() -> Column:
    """Return whether a scored event's risk level counts as an active threat."""
    return F.col("risk_level").isin(*SERIOUS_LEVELS)


def has_failed() -> Column:
    """Return whether a login failed. An unknown status yields false."""
    return F.col("login_status").eqNullSafe("failed")


def has_succeeded() -> Column:
    """Return whether a login succeeded. An unknown status yields false."""
    return F.col("login_status").eqNullSafe("success")
