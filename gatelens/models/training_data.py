"""Classifier training data: input features, class weights and the stratified train/test split."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatelens.domain import FEATURES, SEED
from gatelens.functions.labels import class_index, true_class
from gatelens.models.autoencoders import EMBEDDING_COLUMNS
from gatelens.operators.payload import pack, unpack
from gatelens.operators.slices import Slices

# Classifier input columns, in feature vector order. Label columns are excluded.
INPUTS = (*FEATURES, "anomaly_score", "reconstruction_error", *EMBEDDING_COLUMNS)

TRAIN, TEST = "train", "test"


def with_split(
    labelled_df: DataFrame, seed: int = SEED, test_every: int = 4
) -> DataFrame:
    """Deduplicate events and add a train/test ``split`` column, stratified by ``true_class``.

    Each class is ordered by a seeded hash of the event id, and one in every ``test_every`` events is held
    out. This makes the test fraction exact and the split deterministic for the same set of events.
    """
    hashed_df = labelled_df.withColumn("_draw", F.xxhash64(F.lit(seed), "event_id"))
    slices = Slices.of(hashed_df, ["true_class"], ["_draw", "event_id"])
    numbered_df = unpack(
        slices.number(
            slices.distinct(pack(hashed_df, [*slices.keys, *slices.order])), "_place"
        )
    )
    split = F.when(F.col("_place") % test_every == 0, TEST).otherwise(TRAIN)
    return numbered_df.select(*labelled_df.columns, split.alias("split"))


def balancing_weights(counts: Sequence[int]) -> list[float]:
    """Return class weights that give every observed class the same total weight. Absent classes get 0."""
    n_classes = sum(count > 0 for count in counts)
    return [sum(counts) / (n_classes * count) if count else 0.0 for count in counts]


def class_balance(events: DataFrame) -> DataFrame:
    """Return each class's distinct event count, share of all events and balancing weight."""
    distinct_events = events.select("event_id", "label", "attack_type").distinct()
    counts = (
        distinct_events.groupBy(
            F.coalesce(true_class(), F.lit("unlabelled")).alias("true_class")
        )
        .agg(
            F.count("*").alias("n_events"),
            F.count_if(F.col("label") == "anomaly").alias("n_anomalies"),
        )
        .withColumn("class_index", class_index(F.col("true_class")))
    )
    n_trainable = F.when(F.col("class_index").isNotNull(), F.col("n_events"))
    totals = counts.agg(
        F.struct(
            F.sum("n_events").alias("events"),
            F.avg(n_trainable).alias("mean_class_size"),
        )
    )
    return counts.withColumn("whole", totals.scalar()).select(
        "true_class",
        "class_index",
        "n_events",
        "n_anomalies",
        (F.col("n_events") / F.col("whole.events")).alias("share"),
        (F.col("whole.mean_class_size") / n_trainable).alias("class_weight"),
    )
