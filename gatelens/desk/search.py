"""Dashboard search backed by a persisted trigram index.

An *item* is a distinct value of a searchable field, with its aggregates. The inverted index maps each
trigram to the items whose lowercased value contains it. The literals in a pattern determine trigrams that
every match must contain, so only items with those trigrams are read and tested; see Cox, "Regular Expression
Matching with a Trigram Index" (2012). Patterns without enough literal text fall back to a full scan of the items.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatelens.functions.labels import is_flagged
from gatelens.functions.search import array_literal
from gatelens.operators.lookups import collect_pushdown_values
from gatelens.operators.slices import Slices
from gatelens.sources.files import Folder
from gatelens.sources.layouts import Layout
from gatelens.sources.scratch import materialize
from gatelens.sources.tables import Table, CommitLog

SEARCH_FIELDS = ("entity_id", "source_ip", "resource_accessed")
_AGGREGATE_COLUMNS = ("n_events", "n_alerts", "n_entities", "max_risk", "last_seen")
_NGRAM_SIZE = 3

# One token of a simple regex: an alternation operator, or a literal or non-literal atom with an optional quantifier.
_REGEX_TOKEN = re.compile(
    r"""(?P<bar>\|)
    | (?: (?P<literal> [^\\\[\](){}|.^$?*+] | \\[^\w\s] | \[[^\\\[\]^]\] )
        | \[(?!\^\])[^\\\[\]]+\] | \((?!\?)[^\\\[\]()]*\) | \\[dwsb] | [.^$] )
      (?P<repeat> (?: [?*+] | \{\d+(?:,\d*)?\} ) [?+]? )?""",
    re.VERBOSE,
)


def extract_required_trigrams(pattern: str) -> list[set[str]] | None:
    """Return, for each alternative of a regular expression, the trigrams that every match must contain.

    Returns ``None`` if any alternative has no required trigrams or the pattern uses unsupported syntax.
    """
    branches, pos = [[""]], 0
    while pos < len(pattern):
        token = _REGEX_TOKEN.match(pattern, pos)
        if token is None:
            return None
        if token["bar"]:
            branches.append([""])
        elif token["literal"] and not token["repeat"]:
            branches[-1][-1] += token["literal"][:2][-1]
        else:
            branches[-1].append("")
        pos = token.end()
    trigrams = [
        {
            run[i : i + _NGRAM_SIZE]
            for run in runs
            for i in range(len(run) - _NGRAM_SIZE + 1)
        }
        for runs in branches
    ]
    return trigrams if all(trigrams) else None


class SearchIndex:
    """A trigram index made up of the ``items`` and ``postings`` tables, written in a single commit."""

    def __init__(self, folder: Folder):
        self._items = Table(
            folder / "items", layout=Layout(bucket_of="item", order=["item"])
        )
        self._postings = Table(
            folder / "postings", layout=Layout(bucket_of="trigram", order=["trigram"])
        )

    @classmethod
    def build(
        cls, alerts: DataFrame, location: Folder, fields: Sequence[str] = SEARCH_FIELDS
    ) -> SearchIndex:
        """Index the non-null values of ``fields``. Values that differ in case are separate items."""
        values = F.explode(
            F.map_from_arrays(F.lit(list(fields)), F.array(*fields))
        ).alias("field", "value")
        occurrences = alerts.select("*", values).filter(F.col("value").isNotNull())
        items = occurrences.groupBy("field", "value").agg(
            F.count("*").alias("n_events"),
            F.count_if(is_flagged()).alias("n_alerts"),
            F.count_distinct("entity_id").alias("n_entities"),
            F.max("risk_score").alias("max_risk"),
            F.max("event_ts").alias("last_seen"),
        )
        with CommitLog(location).commit() as folder:
            index = cls(folder)
            items = index._items.replace(items.withColumn("item", F.xxhash64("value")))
            texts = items.select("item", F.lower("value").alias("text")).filter(
                F.length("text") >= _NGRAM_SIZE
            )
            starts = F.sequence(F.lit(1), F.length("text") - _NGRAM_SIZE + 1)
            trigrams = F.array_distinct(
                F.transform(
                    starts, lambda start: F.substring("text", start, _NGRAM_SIZE)
                )
            )
            index._postings.replace(
                texts.select(F.explode(trigrams).alias("trigram"), "item")
            )
        return index

    @classmethod
    def open(cls, location: Folder) -> SearchIndex:
        """Open the latest index committed at ``location``."""
        return cls(CommitLog(location).latest())

    def search(self, patterns: Sequence[str]) -> DataFrame:
        """Return one row per distinct ``search_text`` and matching item, ranked by descending risk.

        Patterns are regular expressions. Both pattern and value are lowercased, and matching is unanchored.
        """
        match_exprs = [
            F.when(F.lower("value").rlike(pattern.lower()), pattern)
            for pattern in dict.fromkeys(patterns)
        ]
        search_text = F.explode(
            F.array_compact(F.array(*match_exprs).cast("array<string>"))
        )
        matches = self.candidates(patterns).withColumn("search_text", search_text)
        matches = materialize(matches).withColumn("_calm", -F.col("max_risk"))
        ranked = Slices.of(
            matches, ["search_text"], ["_calm", "field", "value"]
        ).number(matches, "position")
        return ranked.select(
            "search_text", "field", "value", "position", *_AGGREGATE_COLUMNS
        )

    def candidates(self, patterns: Sequence[str]) -> DataFrame:
        """Return the items that may match at least one of ``patterns``, according to the postings."""
        required_trigrams = [
            extract_required_trigrams(pattern.lower()) for pattern in patterns
        ]
        if not required_trigrams or None in required_trigrams:
            return self._items.read()
        branches = [
            sorted(branch)
            for pattern_branches in required_trigrams
            for branch in pattern_branches
        ]
        postings = self._postings.read_keys(sorted(set().union(*branches)))
        item_trigrams = postings.groupBy("item").agg(
            F.collect_set("trigram").alias("trigrams")
        )
        has_all = [
            F.size(F.array_except(array_literal(branch, "string"), "trigrams")) == 0
            for branch in branches
        ]
        candidate_ids = materialize(
            item_trigrams.filter(reduce(or_, has_all)).select("item")
        )
        if (pushdown_ids := collect_pushdown_values(candidate_ids)) is not None:
            return self._items.read_keys(pushdown_ids)
        return self._items.read().join(candidate_ids, "item", "left_semi")
