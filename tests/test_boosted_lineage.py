"""Tests for the RDD lineage of the many small jobs run during boosting."""

from pyspark.sql import functions as F

from gatelens.models import boosting
from gatelens.models.arrays import add_up


def test_tree_building_lineage_excludes_training_data_plan(spark, monkeypatch):
    target = (F.col("id") % 2).cast("int")
    lineages = []
    train_df = spark.range(200).select(
        F.col("id").cast("string").alias("event_id"),
        F.array(target.cast("double"), F.col("id") / 7).alias("vector"),
        target.alias("target"),
        F.lit(1.0).alias("weight"),
    )

    def spy_add_up(partials, *args):
        lineages.append(partials.toDebugString().decode())
        return add_up(partials, *args)

    monkeypatch.setattr(boosting, "add_up", spy_add_up)
    model = boosting.BoostedTrees.fit(train_df, [100, 100], trees=3, depth=2)
    assert (
        model.inputs[:, 1].tolist() == [0, 0, 0]
        and model.leaf_rows.sum(axis=1).tolist() == [200] * 3
    )
    assert ["SQLExecutionRDD" in lineage for lineage in lineages] == [True] + [
        False
    ] * 6
