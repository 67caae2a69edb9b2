"""Tests for how neural network training is distributed across Spark tasks."""

from pyspark.sql import functions as F

from gatelens.features.sequences import WINDOW
from gatelens.models import autoencoders
from gatelens.models.arrays import add_up


def test_replicas_share_tasks_and_epoch_covers_all_rows(spark, monkeypatch):
    window_col = F.array_repeat(F.col("id") / 1000, 105).alias(WINDOW)
    windows_df = spark.range(1000).select(
        F.col("id").cast("string").alias("event_id"), window_col
    )
    round_stats = []

    def add_up_spy(partials):
        total = add_up(partials)
        round_stats.append((partials.getNumPartitions(), total["rows"]))
        return total

    monkeypatch.setattr(autoencoders, "add_up", add_up_spy)
    autoencoders.Autoencoder.fit(windows_df, 1000, "dense", passes=1, replica_rows=5)
    task_counts, row_counts = zip(*round_stats)
    assert (
        task_counts == (24,) * autoencoders.AVERAGES_PER_PASS
        and sum(row_counts) == 1000
    )
