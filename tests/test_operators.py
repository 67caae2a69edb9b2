"""Test the generic operators against brute-force references and check their handling of key skew."""

import random
import re
import statistics
from collections import Counter
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from gatelens.operators.bursts import BURST, Bursts
from gatelens.operators.components import connected_components
from gatelens.operators.frames import with_frame_totals
from gatelens.operators.history import (
    Lookback,
    distinct_before,
    is_first,
    drop_lookback_rows,
    with_history,
)
from gatelens.operators.lookups import (
    MAX_BROADCAST_SETTING,
    MAX_LOOKUP_ROWS,
    broadcast_if_small,
    join_side,
)
from gatelens.operators.quantiles import exact_medians, sketch_quantiles, value_counts
from gatelens.operators.ranks import (
    FROZEN_LAYOUT,
    freeze_distribution,
    frozen_ranks,
    with_approximate_ranks,
    with_percentile_ranks,
)
from gatelens.operators.slices import Slices
from gatelens.operators.top import newest
from gatelens.sources.scratch import materialize
from gatelens.sources.tables import Table
from tests.support import (
    assert_same_rows,
    make_df,
    collect_by_key,
    rows_of,
    collect_with_scan_count,
    settings,
)

SCHEMA = "key string, time long, id long, amount long, colour string"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    keys = ["hot"] * 400 + ["warm"] * 80 + [f"cold-{index % 30}" for index in range(90)]
    return [
        {
            "key": key,
            "time": rng.choice([rng.randrange(-20, 60), rng.randrange(2000)]),
            "id": index,
            "amount": rng.randrange(-5, 20),
            "colour": rng.choice(["red", None, "", f"rare-{rng.randrange(60)}"]),
        }
        for index, key in enumerate(keys)
    ]


def group_and_sort_rows(rows, reverse=False):
    """Return one list of rows per key, sorted by time and id."""
    sorted_rows = sorted(
        rows, key=lambda row: (row["key"], row["time"], row["id"]), reverse=reverse
    )
    return [
        list(group) for _, group in groupby(sorted_rows, key=lambda row: row["key"])
    ]


def make_df_and_slices(spark, rows):
    df = make_df(spark, rows, SCHEMA)
    return df, Slices.of(df, ["key"], ["time", "id"])


def test_hot_key_is_split_evenly_across_slices(spark):
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 5000)
    # The hot key holds a third of the rows, and half of those have the same timestamp.
    df = spark.range(1_500_000).select(
        key.alias("key"), (F.col("id") % 2 * F.col("id")).alias("time"), "id"
    )
    slices = Slices.of(df, ["key"], ["time", "id"])
    slice_sizes_df = slices.tag(df).groupBy(*slices.group).count()

    assert slice_sizes_df.agg(F.max("count")).first()[0] < 100_000
    assert slice_sizes_df.filter("key >= 0").count() == 5000


@pytest.mark.parametrize("descending", [False, True])
def test_running_totals(spark, rows, any_slicing, descending):
    df, slices = make_df_and_slices(spark, rows)
    result_df = slices.running(
        df, {"total": F.col("amount")}, {"peak": F.col("amount")}, descending
    )
    expected = []
    for group in group_and_sort_rows(rows, reverse=descending):
        amounts = [row["amount"] for row in group]
        totals = zip(group, accumulate(amounts), accumulate(amounts, max))
        expected += [
            row | {"total": total, "peak": peak} for row, total, peak in totals
        ]
    assert_same_rows(result_df, expected)


def test_head_returns_top_n_per_key_across_slices(spark, rows, any_slicing):
    df, slices = make_df_and_slices(spark, rows)
    expected = [
        row | {"place": rank}
        for group in group_and_sort_rows(rows, True)
        for rank, row in enumerate(group[:40], start=1)
    ]
    assert_same_rows(slices.head(df, 40, "place", descending=True), expected)


def test_join_does_not_drop_or_duplicate_rows(spark, rows, any_slicing):
    df, slices = make_df_and_slices(spark, rows)
    notes = {"hot": "h", "cold-3": "c", "absent": "a"}
    lookup_df = spark.createDataFrame(list(notes.items()), "key string, note string")
    assert_same_rows(
        slices.join(df, lookup_df, "left"),
        [row | {"note": notes.get(row["key"])} for row in rows],
    )


@pytest.mark.parametrize("null_is_value", [True, False])
def test_history_lookback_spans_many_slices(spark, rows, cut_keys, null_is_value):
    df, slices = make_df_and_slices(spark, rows + rows[::7])
    is_rare = F.col("amount") == 19
    window = slices.window()
    history_df = with_history(
        df,
        slices,
        [Lookback(30), Lookback(2, among=is_rare)],
        ["colour"],
        null_is_value,
    )
    result_df = drop_lookback_rows(
        history_df.withColumns(
            {
                "far": F.lag("id", 30).over(window),
                "rare": F.collect_list(F.when(is_rare, F.col("id"))).over(
                    window.rowsBetween(-1000, -1)
                ),
                "first": is_first("colour"),
                "known": distinct_before("colour", window),
            }
        )
    )
    actual = collect_by_key(result_df, "id")

    assert len(slices.cuts) > 30 and len(actual) == len(rows)
    for group in group_and_sort_rows(rows):
        for index, row in enumerate(group):
            result = actual[row["id"]]
            is_counted = null_is_value or row["colour"] is not None
            colours = {prior["colour"] for prior in group[:index]} - (
                set() if null_is_value else {None}
            )
            assert result["far"] == (group[index - 30]["id"] if index >= 30 else None)
            assert (
                result["rare"][-2:]
                == [prior["id"] for prior in group[:index] if prior["amount"] == 19][
                    -2:
                ]
            )
            assert (result["first"], result["known"]) == (
                is_counted and row["colour"] not in colours,
                len(colours),
            )


@pytest.mark.parametrize("gap", [0, 7])
def test_bursts_span_slices(spark, rows, any_slicing, gap):
    df, slices = make_df_and_slices(spark, rows + rows[::5])
    expected = {}
    for group in group_and_sort_rows(rows):
        for previous, row in zip([None, *group], group):
            is_same_burst = (
                previous is not None and row["time"] - previous["time"] <= gap
            )
            expected[row["id"]] = (
                expected[previous["id"]] if is_same_burst else row["time"]
            )
    assert {
        id_: row[BURST]
        for id_, row in collect_by_key(
            Bursts.find(df, slices, gap).members, "id"
        ).items()
    } == expected


@pytest.fixture(scope="module")
def scores():
    rng = random.Random(5)
    values = [
        rng.choice(
            [0.5, 0.5, 0.0, -0.0, 1e300, rng.random(), round(rng.gauss(0, 2), 1)]
        )
        for _ in range(1500)
    ]
    return [
        {"event_id": f"e{index}", "value": value} for index, value in enumerate(values)
    ]


def exact_ranks(scores):
    counts = Counter(row["value"] for row in scores)
    n_below = dict(
        zip(
            sorted(counts),
            accumulate((counts[value] for value in sorted(counts)), initial=0),
        )
    )
    return [
        row
        | {
            "rank": (n_below[row["value"]] + (counts[row["value"]] + 1) / 2)
            / len(scores)
        }
        for row in scores
    ]


@pytest.mark.parametrize("size", [0, 1, 40, 1500])
def test_percentile_ranks_average_ties(spark, scores, size):
    df = make_df(spark, scores[:size], "event_id string, value double")
    assert_same_rows(
        with_percentile_ranks(df, {"rank": "value"}), exact_ranks(scores[:size])
    )


def test_approximate_ranks_are_within_tolerance_and_monotonic(spark, scores):
    ranked = collect_by_key(
        with_approximate_ranks(
            make_df(spark, scores, "event_id string, value double"), {"rank": "value"}
        )
    )
    pairs = sorted({(row["value"], row["rank"]) for row in ranked.values()})

    assert all(
        abs(ranked[row["event_id"]]["rank"] - row["rank"]) < 0.003
        for row in exact_ranks(scores)
    )
    assert all(
        low[0] < high[0] and low[1] <= high[1] for low, high in zip(pairs, pairs[1:])
    )


@pytest.mark.parametrize("frozen_size", [0, 1000])
@pytest.mark.parametrize("max_sent_rows", [0, 10_000])
def test_frozen_ranks_use_only_the_reference_distribution(
    spark, scores, cut_keys, frozen_size, max_sent_rows
):
    reference = scores[:frozen_size]
    batch = [*scores[1000:], {"event_id": "least", "value": -1e9}]
    reference_df, batch_df = (
        make_df(spark, records, "event_id string, value double")
        for records in (reference, batch)
    )

    def empirical_cdf(value):
        return (
            sum(row["value"] <= value for row in reference) / len(reference)
            if reference
            else None
        )

    distribution_df = materialize(
        freeze_distribution(value_counts(reference_df, ["value"]))
    )
    result_df = frozen_ranks(
        batch_df, distribution_df, {"rank": "value"}, max_sent_rows=max_sent_rows
    )
    assert_same_rows(
        result_df,
        [
            {"event_id": row["event_id"], "rank": empirical_cdf(row["value"])}
            for row in batch
        ],
    )


def test_small_batch_is_ranked_across_ranges_without_sorting_the_distribution(spark):
    distribution_df = materialize(
        freeze_distribution(value_counts(spark.range(0, 6000, 2), ["id"]))
    )
    ranked_df = frozen_ranks(
        spark.range(-1, 6001).withColumn("event_id", F.col("id")),
        distribution_df,
        {"rank": "id"},
    )
    plan = ranked_df._jdf.queryExecution().executedPlan().toString()

    assert distribution_df.count() == 3 and not re.search(
        "Sort|Exchange", plan[plan.index("MapInArrow") :]
    )
    assert dict(ranked_df.collect()) == {
        value: min(value // 2 + 1, 3000) / 3000 for value in range(-1, 6001)
    }


def test_small_batch_scans_only_matching_ranges_of_stored_distribution(spark, folder):
    distribution_df = Table(folder, layout=FROZEN_LAYOUT).replace(
        freeze_distribution(value_counts(spark.range(0, 204_800, 2), ["id"]))
    )
    batch_df = make_df(
        spark,
        [{"event_id": n, "id": n} for n in (-1, 2047, 2048, 999_999)],
        "event_id long, id long",
    )
    ranked, n_scanned = collect_with_scan_count(
        lambda: frozen_ranks(batch_df, distribution_df, {"rank": "id"}), spark
    )

    assert dict(ranked) == {
        -1: 0,
        2047: 1024 / 102_400,
        2048: 1025 / 102_400,
        999_999: 1,
    }
    assert distribution_df.count() == 100 and n_scanned < 20


@pytest.mark.parametrize("span", [0, 5])
def test_frame_totals_match_brute_force(spark, cut_keys, span):
    rng = random.Random(span)
    rows = [
        {
            "key": rng.choice("aaaab"),
            "time": rng.choice([7, rng.randint(-30, 60)]),
            "id": f"r{n}",
            "weight": n % 3,
        }
        | {"value": rng.choice(["hot", "hot", None, *"uvwxyz"])}
        for n in range(400)
    ]
    df = make_df(
        spark, rows, "key string, time long, id string, weight int, value string"
    )
    result_df = with_frame_totals(
        df,
        ["key"],
        ("time", "id"),
        span,
        {"load": F.col("weight")},
        {"n_values": "value"},
    )

    def with_expected_totals(row):
        start = (row["key"], row["time"] - span, "")
        end = (row["key"], row["time"], row["id"])
        frame_rows = [
            other
            for other in rows
            if start <= (other["key"], other["time"], other["id"]) <= end
        ]
        values = {other["value"] for other in frame_rows} - {None}
        return row | {
            "load": sum(other["weight"] for other in frame_rows),
            "n_values": len(values),
        }

    assert_same_rows(result_df, list(map(with_expected_totals, rows)))
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert "_slice" in plan and "collect_" not in plan


def test_quantile_sketches_preserve_scan_partitions_and_accuracy(spark):
    probabilities = [0, 0.013, 0.5, 0.98, 1]
    sketch_df = sketch_quantiles(
        spark.range(0, 100_000, numPartitions=150), ["id"], probabilities, accuracy=100
    )
    _, n_rows, quantiles = sketch_df.first()

    assert "Coalesce" not in sketch_df._jdf.queryExecution().executedPlan().toString()
    assert n_rows == 100_000 and quantiles == pytest.approx(
        [100_000 * p for p in probabilities], abs=1000
    )


@pytest.mark.parametrize(
    "limit, join", [("100000", "BroadcastHashJoin"), ("1000", "SortMergeJoin")]
)
def test_side_table_is_broadcast_only_within_size_limit(spark, cut_keys, limit, join):
    df = spark.range(300).withColumn("key", F.least("id", F.lit(5)))
    side_df = spark.range(3, 9).selectExpr(
        "id AS key", "array(struct(repeat('x', 200))) AS wide"
    )
    with settings(
        spark,
        {MAX_BROADCAST_SETTING: limit, "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        joined_df = join_side(df, side_df, ["key"], "inner", spread_by="id")
        assert join in joined_df._jdf.queryExecution().executedPlan().toString()
        assert sorted(row.id for row in joined_df.collect()) == list(range(3, 300))


@pytest.mark.parametrize("size", [1, 2, 5001, 6000])
def test_medians_are_exact(spark, size):
    rng = random.Random(size)
    records = [
        {"smooth": rng.lognormvariate(0, 9), "halves": index % 2, "flat": -7}
        for index in range(size)
    ]
    df = make_df(spark, records, "smooth double, halves int, flat long").repartition(5)
    expected = {
        name: statistics.median(row[name] for row in records) for name in df.columns
    }
    assert exact_medians(df, df.columns) == expected


def test_connected_components_of_long_path_and_star_graphs(spark):
    path = random.Random(2).sample(range(1000, 1120), 120)
    edges = [
        *zip(path, path[1:]),
        *[(500, leaf) for leaf in range(100, 300)],
        (1, 2),
        (2, 3),
        (3, 1),
        (9, 9),
    ]
    actual = dict(
        connected_components(
            spark.createDataFrame(edges, "one int, other int")
        ).collect()
    )

    expected = (
        dict.fromkeys(range(1001, 1120), 1000)
        | dict.fromkeys([*range(101, 300), 500], 100)
        | {2: 1, 3: 1}
    )
    assert actual == expected


def test_newest_keeps_entire_latest_row_and_ranks_null_lowest(spark):
    versions = [
        ("a", None, "stored"),
        ("a", 2, None),
        ("a", 1, "older"),
        ("b", None, "only"),
    ]
    df = spark.createDataFrame(versions, "key string, version long, note string")
    result = sorted(
        tuple(row.values())
        for row in rows_of(newest(df, ["key"], ["version"], n=F.count("*")))
    )
    assert result == [("a", 2, None, 3), ("b", None, "only", 1)]


@pytest.mark.parametrize(
    "n_rows, width, is_sent",
    [
        (0, 1, True),
        (40, 100, True),
        (40, 1 << 20, False),
        (MAX_LOOKUP_ROWS + 1, 1, False),
    ],
)
def test_lookup_is_broadcast_only_within_row_and_byte_limits(
    spark, n_rows, width, is_sent
):
    df = spark.range(n_rows).select(
        "id", F.array(F.rpad(F.col("id").cast("string"), width, "x")).alias("notes")
    )
    assert (
        "broadcast"
        in broadcast_if_small(df)._jdf.queryExecution().analyzed().toString()
    ) == is_sent
