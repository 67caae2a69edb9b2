"""Validate the models against linear algebra, numerical gradients, brute-force references and held-out data."""

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from gatelens.domain import CLASSES, FEATURES
from gatelens.features.scaling import Scaler
from gatelens.features.sequences import WINDOW
from gatelens.models import boosting
from gatelens.models.arrays import add_up
from gatelens.models.autoencoders import NETWORKS, Autoencoder
from gatelens.models.baseline import Baseline, BaselineSpec
from gatelens.models.boosting import LEARNING_RATE, softmax
from gatelens.models.classifier import (
    BOOSTED_TREES,
    RANDOM_FOREST,
    Classifier,
    ClassifierSpec,
)
from gatelens.models.isolation import (
    IsolationForest,
    draw_candidates,
    expected_path_length,
    grow_tree,
)
from gatelens.models.shapley import shapley_values
from gatelens.models.training_data import balancing_weights, with_split
from gatelens.models.trees import traverse_trees
from tests.support import assert_same_rows, make_df, collect_by_key, roc_auc, settings

N_NORMAL, N_ODD = 9000, 40
TOY_INPUTS = ["x0", "x1", "x2", "x3", "x4"]
TOY_CLASSES = [0, 1, 3]
BOOSTED = 64


def make_windows_df(spark, matrix, n_normal):
    rows = [
        {
            "event_id": f"e{index:05d}",
            "label": "normal" if index < n_normal else None,
            WINDOW: values,
        }
        for index, values in enumerate(matrix)
    ]
    return make_df(
        spark, rows, f"event_id string, label string, {WINDOW} array<double>"
    ).repartition(4)


@pytest.fixture(scope="module")
def matrix():
    """Normal windows with a repeated low-rank pattern, followed by anomalies and a duplicate of the first window."""
    rng = np.random.default_rng(0)
    normal = np.tile(rng.normal(size=(N_NORMAL, 4)) @ rng.normal(size=(4, 21)) / 2, 5)
    noisy = normal + rng.normal(1, 0.1, normal.shape)
    return np.vstack([noisy, rng.normal(0, 4, (N_ODD, 105)), noisy[:1]])


@pytest.fixture(scope="module")
def windows(spark, matrix):
    return make_windows_df(spark, matrix, N_NORMAL).cache()


def test_linear_autoencoder_matches_svd(windows, matrix):
    model = Autoencoder.fit(windows.filter("label = 'normal'"), N_NORMAL)
    errors, embedding = model.score(matrix)

    centred = matrix - matrix[:N_NORMAL].mean(axis=0)
    coordinates = centred @ np.linalg.svd(centred[:N_NORMAL], full_matrices=False)[2].T
    assert np.abs(embedding) == pytest.approx(np.abs(coordinates[:, :16]), abs=1e-6)
    assert errors == pytest.approx((coordinates[:, 16:] ** 2).sum(axis=1) / 105)
    assert model.training_errors == pytest.approx([errors[:N_NORMAL].mean()])


@pytest.mark.parametrize("kind", NETWORKS)
def test_network_gradients_match_finite_differences(kind):
    rng = np.random.default_rng(1)
    network = NETWORKS[kind]
    initial = network.initial(steps=5, width=3, embedding=2, random=rng)
    weights = {
        name: values + rng.normal(0, 0.1, values.shape)
        for name, values in initial.items()
    }
    batch, direction = rng.normal(size=(2, 4, 15))
    gradients = network.run(weights, batch).gradients(direction)

    for name, values in weights.items():
        delta = rng.normal(size=values.shape) * 1e-6
        plus, minus = (
            network.run(weights | {name: values + sign * delta}, batch).reconstruction
            for sign in (1, -1)
        )
        assert np.sum(gradients[name] * delta) == pytest.approx(
            np.sum((plus - minus) * direction) / 2, rel=1e-5
        )


@pytest.mark.parametrize(
    "spec",
    [
        BaselineSpec(),
        BaselineSpec("dense", False, 6),
        BaselineSpec("recurrent", False, 6),
    ],
    ids=repr,
)
def test_baselines_detect_anomalous_windows_after_save_and_load(
    windows, matrix, folder, spec
):
    baseline = Baseline.fit(
        windows, Scaler(FEATURES, [0.0] * 21, [1.0] * 21, len(matrix)), N_NORMAL, spec
    )
    baseline.save(folder)
    scores = collect_by_key(Baseline.load(folder).score(windows))
    rows = [scores[event_id] for event_id in sorted(scores)]

    for name in {"reconstruction_error", "isolation_score"} & set(rows[0]):
        values = [row[name] for row in rows]
        assert roc_auc(values[N_NORMAL:-1], values[:N_NORMAL]) > 0.99
        assert values[0] == values[-1], "equal windows must get equal scores"
    in_memory_errors, _ = baseline.autoencoder.score(matrix)
    assert [row["reconstruction_error"] for row in rows] == pytest.approx(
        in_memory_errors, rel=1e-4
    )
    errors = folder.read_json("metadata.json")["training_errors"]
    assert (
        errors == sorted(errors, reverse=True)
        and errors[-1] < np.mean(matrix[:N_NORMAL] ** 2) / 10
    )


def test_network_weights_are_independent_of_cluster_size(spark, windows, monkeypatch):
    def fit_weights(cores):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
        conf = {
            "spark.sql.shuffle.partitions": cores,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 4000 // cores,
        }
        with settings(spark, conf):
            normal_df = windows.filter("label = 'normal'").repartition(cores)
            return Autoencoder.fit(
                normal_df, N_NORMAL, "dense", passes=2, replica_rows=900
            ).weights

    single_core = fit_weights(1)
    multi_core = fit_weights(8)
    assert all(
        np.allclose(single_core[name], multi_core[name], atol=1e-6)
        for name in single_core
    )


def test_isolation_tree_path_lengths_match_recursive_reference():
    sample = np.random.default_rng(2).integers(0, 4, (64, 3)).astype(float)
    tree = grow_tree(sample, 6, np.random.default_rng(3))

    def path_length(row, node=1, node_rows=sample):
        if node >= 64 or np.isinf(tree["thresholds"][node]):
            assert node >= 64 or len(np.unique(node_rows, axis=0)) == 1
            return expected_path_length(len(node_rows))
        column = tree["inputs"][node]
        threshold = tree["thresholds"][node]
        right = row[column] > threshold
        return 1 + path_length(
            row,
            2 * node + int(right),
            node_rows[(node_rows[:, column] > threshold) == right],
        )

    forest = IsolationForest(
        *[values[None] for values in tree.values()], sample_size=64
    )
    expected = [2 ** (-path_length(row) / expected_path_length(64)) for row in sample]
    assert forest.score(sample) == pytest.approx(expected)


def test_each_tree_samples_independently_from_all_rows(spark):
    df = spark.range(400_000).withColumn("event_id", F.col("id").cast("string"))
    candidates_df = draw_candidates(
        df, 400_000, trees=200, sample_size=256, seed=42
    ).cache()
    tree_stats = candidates_df.groupBy("tree").agg(F.count("*"), F.avg("id")).collect()

    assert len(tree_stats) == 200
    assert all(
        256 <= size < 600 and 170_000 < mean_id < 230_000
        for _, size, mean_id in tree_stats
    )
    # Expected distinct rows if each tree independently samples about 448; a shared pool would yield far fewer.
    expected_distinct = 400_000 * (1 - (1 - 448 / 400_000) ** 200)
    assert candidates_df.select("id").distinct().count() == pytest.approx(
        expected_distinct, rel=0.015
    )


@pytest.mark.parametrize("n_normal", [1, 3])
def test_baseline_trains_on_very_few_normal_events(spark, matrix, n_normal):
    small_df = make_windows_df(spark, matrix[:5], n_normal)
    scaler = Scaler(FEATURES, [0.0] * 21, [1.0] * 21, 5)
    for row in (
        Baseline.fit(small_df, scaler, n_normal, BaselineSpec())
        .score(small_df)
        .collect()
    ):
        assert (
            0 < row.isolation_score <= 1
            and row.reconstruction_error >= 0
            and math.isfinite(row.embed_15)
        )
    with pytest.raises(ValueError, match="normal"):
        Baseline.fit(small_df, scaler, 0, BaselineSpec())


def test_stratified_split_is_exact_deterministic_and_shuffled(spark, any_slicing):
    sizes = {"large": 2001, "small": 7, "single": 1}
    rows = [
        {"event_id": f"{name}-{n:04d}", "true_class": name}
        for name, size in sizes.items()
        for n in range(size)
    ]
    schema = "event_id string, true_class string"
    split = collect_by_key(with_split(make_df(spark, rows + rows[:50], schema)))
    held_out = [row for row in split.values() if row["split"] == "test"]

    assert Counter(row["true_class"] for row in held_out) == {"large": 500, "small": 1}
    assert 200 < sum(row["event_id"] < "large-1000" for row in held_out) < 300
    assert_same_rows(
        with_split(make_df(spark, reversed(rows), schema).repartition(3)),
        list(split.values()),
    )


@pytest.fixture(scope="module")
def toy():
    """Toy dataset with three classes (two rare) determined by the first three of five features."""
    vectors = np.random.default_rng(4).uniform(size=(12_000, 5)).round(2)
    targets = np.select(
        [(vectors[:, 0] > 0.8) & (vectors[:, 1] > 0.7), vectors[:, 2] < 0.04],
        TOY_CLASSES[1:],
        0,
    )
    return vectors, targets


@pytest.fixture(scope="module")
def toy_table(spark, toy):
    rows = [
        (f"e{n:05d}", CLASSES[target], *map(float, vector))
        for n, (vector, target) in enumerate(zip(*toy))
    ]
    return spark.createDataFrame(rows, ["event_id", "true_class", *TOY_INPUTS]).cache()


def fit_toy_classifier(df, kind, trees, depth):
    return Classifier.fit(
        df.filter("event_id < 'e09000'"), ClassifierSpec(kind, trees, depth), TOY_INPUTS
    )


@pytest.fixture(scope="module")
def boosted(toy_table):
    return fit_toy_classifier(toy_table, BOOSTED_TREES, trees=BOOSTED, depth=4)


@pytest.fixture(scope="module")
def forest(toy_table):
    return fit_toy_classifier(toy_table, RANDOM_FOREST, trees=10, depth=6)


@pytest.mark.parametrize("name", ["forest", "boosted"])
def test_classifiers_detect_rare_classes_in_held_out_rows(
    request, toy, toy_table, folder, name
):
    request.getfixturevalue(name).save(folder)
    held_out_df = toy_table.filter("event_id >= 'e09000'").select(
        *reversed(toy_table.columns)
    )
    scored_df = Classifier.load(folder).with_probabilities(held_out_df).sort("event_id")
    probabilities = np.array([row.probabilities for row in scored_df.collect()])
    targets = toy[1][9000:]

    assert probabilities.shape == (3000, len(CLASSES)) and probabilities.min() >= 0
    assert probabilities[:, TOY_CLASSES].sum(axis=1) == pytest.approx(1)
    assert not np.delete(probabilities, TOY_CLASSES, axis=1).any()
    assert all(
        np.mean(probabilities[targets == target].argmax(axis=1) == target) > 0.9
        for target in TOY_CLASSES
    )


def test_each_boosted_tree_takes_a_newton_step_on_all_rows(toy, boosted):
    model = boosted.ensemble
    vectors = toy[0][:9000]
    targets = toy[1][:9000]
    weights = np.array(balancing_weights(np.bincount(targets, minlength=8)))[
        targets, None
    ]
    margins = np.tile(model.start.astype(float), (9000, 1))

    assert model.steps.shape == (BOOSTED, 16, 8)
    leaves_by_tree = traverse_trees(model.inputs, model.thresholds, vectors, depth=4)
    for leaves, leaf_values, leaf_counts in zip(
        leaves_by_tree, model.steps, model.leaf_rows
    ):
        probabilities = softmax(margins)
        in_leaf = np.eye(16)[leaves].T
        gradient = in_leaf @ ((probabilities - np.eye(8)[targets]) * weights)
        hessian = in_leaf @ (probabilities * (1 - probabilities) * weights)
        assert leaf_values == pytest.approx(
            -LEARNING_RATE * gradient / (hessian + 1), abs=1e-5
        )
        assert list(leaf_counts) == list(in_leaf.sum(axis=1))
        margins += leaf_values[leaves]


def test_each_root_split_maximizes_gain_over_all_features(spark):
    vectors = np.random.default_rng(5).integers(0, 4, (600, 5)).astype(float)
    targets = np.array([0, 1] * 300)
    vectors += targets[:, None] * (np.random.default_rng(6).random((600, 5)) < 0.7)
    rows = [
        (str(n), CLASSES[target], *map(float, vector))
        for n, (vector, target) in enumerate(zip(vectors, targets))
    ]
    df = spark.createDataFrame(rows, ["event_id", "true_class", *TOY_INPUTS])
    model = Classifier.fit(
        df, ClassifierSpec(BOOSTED_TREES, trees=12, depth=1), TOY_INPUTS
    ).ensemble

    margins = np.zeros((600, 2))
    for split_features, thresholds, leaf_values in zip(
        model.inputs, model.thresholds, model.steps
    ):
        probabilities = softmax(margins)
        gradients, hessians = probabilities - np.eye(2)[targets], probabilities * (
            1 - probabilities
        )
        gains = {
            (column, threshold): sum(
                (
                    gradients[mask].sum(axis=0) ** 2 / (hessians[mask].sum(axis=0) + 1)
                ).sum()
                for mask in (
                    vectors[:, column] <= threshold,
                    vectors[:, column] > threshold,
                )
            )
            for column in range(5)
            for threshold in range(4)
        }
        assert (split_features[1], thresholds[1]) == max(gains, key=gains.get)
        margins += leaf_values[
            (vectors[:, split_features[1]] > thresholds[1]).astype(int), :2
        ]


def test_boosting_is_independent_of_partitioning(toy_table, boosted):
    refitted = fit_toy_classifier(
        toy_table.repartition(3), BOOSTED_TREES, trees=26, depth=4
    ).ensemble
    assert np.array_equal(refitted.steps, boosted.ensemble.steps[:26])


def test_boosting_collects_only_aggregates_and_recovers_from_block_loss(
    spark, toy_table, boosted, monkeypatch
):
    def get_persisted_rdds() -> dict:
        return dict(spark.sparkContext._jsc.getPersistentRDDs())

    initial_rdd_ids = set(get_persisted_rdds())
    partition_counts = []
    max_dims = []

    def aggregate_and_evict_blocks(partials, *args):
        total = add_up(partials, *args)
        partition_counts.append(partials.getNumPartitions())
        max_dims.append(max(max(values.shape) for values in total.values()))
        if len(partition_counts) % 17 == 0:
            for rdd_id, rdd in get_persisted_rdds().items():
                if rdd_id not in initial_rdd_ids:
                    rdd.unpersist(True)
        return total

    monkeypatch.setattr(boosting, "add_up", aggregate_and_evict_blocks)
    refitted = fit_toy_classifier(toy_table, BOOSTED_TREES, trees=23, depth=4).ensemble
    assert np.array_equal(refitted.steps, boosted.ensemble.steps[:23])
    assert (
        min(partition_counts) > 1
        and max(max_dims) < 200
        and set(get_persisted_rdds()) <= initial_rdd_ids
    )


def test_only_classes_above_row_limit_are_downsampled(toy, toy_table):
    spec = ClassifierSpec(BOOSTED_TREES, trees=1, depth=1, rows_per_class=2000)
    n_training_rows = Classifier.fit(
        toy_table, spec, TOY_INPUTS
    ).ensemble.leaf_rows.sum()
    assert n_training_rows - np.count_nonzero(toy[1]) == pytest.approx(2000, abs=150)


def test_shapley_values_match_coalition_enumeration(toy, boosted):
    model = boosted.ensemble
    row_indices = [np.flatnonzero(toy[1] == target)[0] for target in TOY_CLASSES]
    values = shapley_values(model, toy[0][row_indices], toy[1][row_indices])

    def count_rows(tree, node):
        return (
            model.leaf_rows[tree, node - 16]
            if node >= 16
            else sum(count_rows(tree, 2 * node + s) for s in (0, 1))
        )

    def expectation(row, subset, tree, node=1):
        if node >= 16:
            return float(model.steps[tree, node - 16, toy[1][row]])
        column = model.inputs[tree, node]
        if column in subset:
            return expectation(
                row,
                subset,
                tree,
                2 * node + int(toy[0][row, column] > model.thresholds[tree, node]),
            )
        weights = {
            child: count_rows(tree, child) / count_rows(tree, node)
            for child in (2 * node, 2 * node + 1)
        }
        return sum(
            weight * expectation(row, subset, tree, child)
            for child, weight in weights.items()
            if weight
        )

    coalitions = [
        frozenset(subset)
        for size in range(6)
        for subset in combinations(range(5), size)
    ]
    for row, actual in zip(row_indices, values):
        payoff = {
            subset: sum(expectation(row, subset, tree) for tree in range(BOOSTED))
            for subset in coalitions
        }
        expected = [
            sum(
                (payoff[k | {i}] - payoff[k]) / (5 * math.comb(4, len(k)))
                for k in coalitions
                if i not in k
            )
            for i in range(5)
        ]
        assert actual == pytest.approx(expected, abs=1e-9)
        assert payoff[frozenset()] + actual.sum() == pytest.approx(
            model.margins(toy[0][[row]])[0, toy[1][row]]
        )
