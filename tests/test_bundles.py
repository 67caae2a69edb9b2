"""Tests that sequence windows built from batches inside tasks match those built with window functions."""

from pyspark.sql import functions as F

from gatelens.domain import FEATURES
from gatelens.features.bundles import ROW, SequenceBatches
from gatelens.features.scaling import Scaler
from gatelens.features.sequences import EventSequences
from gatelens.models.arrays import window_table
from tests.test_data_movement import make_random_events_df

SCALER = Scaler(FEATURES, [0.3] * 21, [1.7] * 21, 200)


def test_batched_windows_match_event_sequence_windows(spark, any_slicing):
    events = make_random_events_df(spark, FEATURES)
    events = events.union(events.filter("event_id < '15'")).localCheckpoint()
    predicate = F.nullif(F.col("attack_type"), F.lit("brute_force")) == "none"
    expected = window_table(
        EventSequences.of(events, SCALER).with_windows().filter(predicate)
    ).collect()
    assert sorted(
        window_table(SequenceBatches.of(events, SCALER).filter(predicate)).collect()
    ) == sorted(expected)
    assert len(expected) == 133


def test_results_join_back_to_source_events_including_null_entities(spark):
    events = make_random_events_df(spark, FEATURES).withColumn(
        "entity_id", F.nullif(F.col("entity_id"), F.lit("3"))
    )
    windows = SequenceBatches.of(events, SCALER)
    ids_df = (
        windows.apply(lambda _: {}, [], [ROW, "event_id"])
        .toDF(ROW, "again")
        .orderBy("again")
        .localCheckpoint()
    )
    joined_rows = windows.apply(lambda _: {}, [], ["event_id"], ids_df).collect()
    assert len(joined_rows) == 200 and all(
        row.event_id == row.again for row in joined_rows
    )
    assert window_table(windows.filter(F.lit(False))).count() == 0
