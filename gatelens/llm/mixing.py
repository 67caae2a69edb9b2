"""Sampling of sources to target mixture weights, using only DataFrame operations.

Documents are grouped into a tree, for example by domain, language and source. A token budget is
allocated top-down in proportion to sibling weights. A node's capacity is its token count times the
maximum number of epochs. Any shortfall is redistributed to its siblings, and reaches its parent's
siblings only once those are also at capacity. Each leaf then contributes as many full epochs as fit
in its budget, plus a prefix of the next epoch in seeded order. The prefix may end mid-document,
so a leaf meets its budget regardless of document length.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatelens.llm.corpus import join_derived_columns
from gatelens.operators.lookups import join_side
from gatelens.operators.slices import Slices
from gatelens.sources.scratch import materialize, scratch_scope

# Weights are fixed-point integers (millionths), so budgets are exact and independent of summation order.
_WEIGHT_UNITS = 1_000_000
_RANGE_BITS = 8


def count_words(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the tree: ``value`` assigns a document to a node, and ``weights`` are relative to siblings.

    Unlisted and null-valued nodes get the ``default`` weight. Nodes with zero weight are never sampled.
    """

    name: str
    value: Column
    weights: Mapping[str, float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self):
        if not all(
            0 <= weight <= 1000 for weight in (self.default, *self.weights.values())
        ):
            raise ValueError("weights must lie between 0 and 1000")

    def weight(self, node: Column) -> Column:
        """Return the node's weight as a fixed-point integer."""
        weight = F.lit(round(self.default * _WEIGHT_UNITS))
        if self.weights:
            map_args = [
                F.lit(item)
                for name, node_weight in self.weights.items()
                for item in (name, round(node_weight * _WEIGHT_UNITS))
            ]
            weight = F.coalesce(F.try_element_at(F.create_map(*map_args), node), weight)
        return weight.cast("long")


@dataclass(frozen=True)
class Mixture:
    """Samples ``total_tokens`` (default: the corpus size), using each document at most ``max_epochs`` times.

    ``tokens`` is a document's token count and defaults to its word count. Documents with no tokens are
    never sampled. Rows with the same id (including null) and leaf are all counted and sampled together.
    If the cutoff falls within such rows, each contributes the same fraction of its tokens, rounded down.
    Empty input produces empty output.
    """

    levels: Sequence[MixtureLevel]
    total_tokens: int | None = None
    max_epochs: int = 3
    seed: int = 42
    tokens: Column | None = None

    def __post_init__(self):
        if not self.levels or self.max_epochs < 1 or (self.total_tokens or 0) < 0:
            raise ValueError(
                "a mixture needs a level, an epoch and a budget that is not negative"
            )

    def plan(self, docs: DataFrame) -> DataFrame:
        """Build the sampling plan: one row per leaf with its ``path``, available ``tokens``, ``budget`` and cutoff.

        A leaf contributes ``whole_epochs`` full epochs. From the next epoch it contributes the documents
        before the sort key ``stop``, plus ``stop_taken`` of the ``stop_tokens`` at that key.
        """
        with scratch_scope() as persist_result:
            doc_sizes = docs.select(
                "doc_id",
                F.to_json(self._path()).alias("leaf"),
                self._size().alias("size"),
            )
            doc_sizes = materialize(doc_sizes).filter("size > 0")
            leaves = materialize(
                doc_sizes.groupBy("leaf").agg(F.sum("size").alias("tokens"))
            )
            leaves = self._budgets(
                leaves.withColumn("path", F.from_json("leaf", "array<string>"))
            )
            leaves = leaves.withColumnRenamed("node", "leaf").withColumn(
                "whole_epochs", F.expr("budget DIV tokens")
            )

            path = F.from_json("leaf", "array<string>").alias("path")
            leaf_plans = leaves.join(self._stops(doc_sizes, leaves), "leaf", "left")
            cutoff_cols = "whole_epochs", "stop", "stop_taken", "stop_tokens"
            return persist_result(
                leaf_plans.select("leaf", path, "tokens", "budget", *cutoff_cols)
            )

    def draw(self, docs: DataFrame, plan: DataFrame | None = None) -> DataFrame:
        """Return a row of ``docs`` each time it is sampled, with a zero-based ``epoch``, ``n_tokens`` and its levels.

        The first ``tokens_taken`` tokens of each row belong to the mixture; only a leaf's last document can
        be partial. Sort by ``epoch`` and ``place`` to get each leaf's seeded order. Pass an existing
        :meth:`plan` of ``docs`` to avoid recomputing it.
        """

        def build_sampling_columns(leaf_plan: Column) -> dict[str, Column]:
            sort_key = self._place(leaf_plan["whole_epochs"])
            full_epochs = leaf_plan["whole_epochs"] + F.coalesce(
                sort_key < leaf_plan["stop"], F.lit(False)
            ).cast("long")
            cutoff_fraction = F.struct(
                leaf_plan["stop_taken"].alias("taken"),
                leaf_plan["stop_tokens"].alias("of"),
            )
            count_cols = {
                "n_tokens": self._size(),
                "epoch": full_epochs,
                "tokens_taken": F.when(sort_key == leaf_plan["stop"], cutoff_fraction),
            }
            return {level.name: level.value for level in self.levels} | count_cols

        plan = self.plan(docs) if plan is None else plan
        with_counts = join_derived_columns(
            docs,
            F.to_json(self._path()),
            plan,
            build_sampling_columns,
            "inner",
            spread_by="doc_id",
        )
        prior_tokens = F.col("epoch") * F.col("n_tokens")
        partial_tokens = F.call_function(
            "div",
            _as_decimal("n_tokens") * _as_decimal("tokens_taken.taken"),
            _as_decimal("tokens_taken.of"),
        )
        # Until rows are exploded by epoch, ``tokens_taken`` holds the total across all epochs.
        with_counts = with_counts.withColumn(
            "tokens_taken", prior_tokens + F.coalesce(partial_tokens, F.lit(0))
        )
        last_epoch = F.expr("(tokens_taken - 1) DIV greatest(n_tokens, 1)").cast("int")
        exploded_epochs = F.explode_outer(
            F.when(F.col("tokens_taken") > 0, F.sequence(F.lit(0), last_epoch))
        )
        sampled = with_counts.withColumn("epoch", exploded_epochs).dropna(
            subset="epoch"
        )
        tokens_taken = F.least("n_tokens", F.col("tokens_taken") - prior_tokens)
        return sampled.withColumns(
            {"tokens_taken": tokens_taken, "place": self._place(F.col("epoch"))}
        )

    def report(self, plan: DataFrame, sampled: DataFrame) -> DataFrame:
        """Return ``path``, ``tokens``, ``budget``, ``drawn_tokens`` and ``drawn_rows`` for each leaf of a :meth:`plan`."""
        leaf = F.to_json(
            F.array(*[F.col(level.name).cast("string") for level in self.levels])
        ).alias("leaf")
        totals = sampled.groupBy(leaf).agg(
            F.sum("tokens_taken").alias("drawn_tokens"),
            F.count("*").alias("drawn_rows"),
        )
        return (
            plan.select("leaf", "path", "tokens", "budget")
            .join(totals, "leaf", "left")
            .drop("leaf")
            .fillna(0)
        )

    def _path(self) -> Column:
        return F.array(*[level.value.cast("string") for level in self.levels])

    def _size(self) -> Column:
        return (
            count_words(F.col("text")) if self.tokens is None else self.tokens
        ).cast("long")

    def _place(self, epoch: Column) -> Column:
        return F.xxhash64(
            F.lit(self.seed), epoch.cast("long"), F.col("doc_id").cast("long")
        )

    def _stops(self, doc_sizes: DataFrame, leaves: DataFrame) -> DataFrame:
        """Find each leaf's cutoff: the first sort key in its last epoch to exceed the budget, and how many tokens fit.

        Token totals per key range locate the range that contains the cutoff, so only that range is sorted.
        """
        remainders = leaves.select(
            "leaf", "whole_epochs", (F.col("budget") % F.col("tokens")).alias("rest")
        )
        keyed_docs = join_side(
            doc_sizes,
            remainders.filter("rest > 0"),
            ["leaf"],
            "inner",
            spread_by="doc_id",
        )
        sort_key = self._place(F.col("whole_epochs"))
        keyed_docs = keyed_docs.withColumns(
            {"place": sort_key, "range": F.shiftright(sort_key, 64 - _RANGE_BITS)}
        )

        range_totals = keyed_docs.groupBy("leaf", "rest", "range").agg(
            F.sum("size").alias("size")
        )
        prior_tokens = F.sum("size").over(
            Window.partitionBy("leaf").orderBy("range")
        ) - F.col("size")
        cutoff_ranges = range_totals.withColumn(
            "room", F.col("rest") - prior_tokens
        ).filter("room >= 0 AND room < size")
        candidates = join_side(
            keyed_docs,
            materialize(cutoff_ranges.select("leaf", "range", "room")),
            ["leaf", "range"],
            "inner",
            "doc_id",
        )
        candidates = materialize(
            candidates.groupBy("leaf", "room", "place").agg(F.sum("size").alias("size"))
        )
        running_totals = Slices.of(candidates, ["leaf"], ["place"]).running(
            candidates, sums={"so_far": F.col("size")}
        )
        tokens_taken = F.expr("room - (so_far - size)").alias("stop_taken")
        cutoffs = running_totals.select(
            "leaf",
            F.col("place").alias("stop"),
            tokens_taken,
            F.col("size").alias("stop_tokens"),
        )
        return cutoffs.filter("stop_taken >= 0 AND stop_taken < stop_tokens")

    def _budgets(self, leaves: DataFrame) -> DataFrame:
        """Allocate budgets level by level and return ``node``, ``tokens`` and ``budget`` for the leaves."""
        total_budget = (
            F.sum("tokens")
            if self.total_tokens is None
            else F.lit(self.total_tokens).cast("long")
        )
        # Materialize, or Spark would constant-fold the root key and use a nested loop join for its children.
        budgets = materialize(
            leaves.groupBy(F.lit("[]").alias("node")).agg(total_budget.alias("budget"))
        )
        for depth, level in enumerate(self.levels):
            nodes = leaves.groupBy(
                F.to_json(F.slice("path", 1, depth)).alias("parent"),
                F.to_json(F.slice("path", 1, depth + 1)).alias("node"),
                level.weight(F.col("path")[depth]).alias("weight"),
            )
            path_weights = [
                level.weight(F.col("path")[i]) for i, level in enumerate(self.levels)
            ]
            leaf_capacity = F.when(
                F.array_min(F.array(*path_weights)) > 0,
                F.col("tokens") * self.max_epochs,
            )
            nodes = nodes.agg(
                F.sum("tokens").alias("tokens"), F.sum(leaf_capacity).alias("capacity")
            ).filter("capacity > 0")
            parent_budgets = budgets.select(
                F.col("node").alias("parent"), F.col("budget").alias("shared")
            )
            budgets = _allocate_budget(
                materialize(nodes.join(parent_budgets, "parent"))
            )
        return budgets


def _as_decimal(col_name: str) -> Column:
    """Cast an integer column to decimal so that the product of two cannot overflow."""
    return F.col(col_name).cast("decimal(18, 0)")


def _allocate_budget(nodes: DataFrame) -> DataFrame:
    """Split each parent's ``shared`` budget in proportion to ``weight``, capping each node at its ``capacity``.

    This is weighted water-filling: with siblings ordered by capacity / weight, the first few saturate
    and the rest split the remaining budget. Allocations are rounded so that they sum exactly.
    """
    nodes = nodes.withColumn("runs_out_at", F.col("capacity") / F.col("weight"))
    siblings = Slices.of(nodes, ["parent"], ["runs_out_at", "node"])
    nodes = siblings.running(nodes, sums={"capacity_so_far": F.col("capacity")})
    nodes = siblings.running(
        nodes, sums={"weight_from_here": F.col("weight")}, descending=True
    )
    nodes = nodes.withColumn(
        "left", F.col("shared") - F.col("capacity_so_far") + F.col("capacity")
    )
    is_saturated = _as_decimal("capacity") * _as_decimal(
        "weight_from_here"
    ) <= _as_decimal("left") * _as_decimal("weight")

    first_unsaturated = nodes.filter(~is_saturated).groupBy("parent")
    first_unsaturated = first_unsaturated.agg(
        F.max("weight_from_here").alias("open_weight"),
        F.max("left").alias("open_budget"),
    )
    nodes = siblings.join(nodes, first_unsaturated, "left").withColumn(
        "weight_after", F.expr("weight_from_here - weight")
    )

    def prorate_budget(weight_col: str) -> Column:
        return F.call_function(
            "div",
            _as_decimal("open_budget") * _as_decimal(weight_col),
            _as_decimal("open_weight"),
        )

    is_unsaturated = F.col("weight_from_here") <= F.col("open_weight")
    budget = F.least(
        F.when(
            is_unsaturated,
            prorate_budget("weight_from_here") - prorate_budget("weight_after"),
        ),
        "capacity",
    )
    return materialize(nodes.select("node", "tokens", budget.alias("budget")))
