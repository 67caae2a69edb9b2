"""Rule-based classifier combining all seven detectors, for deployments without labels or models."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatelens.detectors.guessing import BruteForce, CredentialStuffing
from gatelens.detectors.reach import InsiderDrift, LateralMovement, LowAndSlow
from gatelens.detectors.takeover import DeviceSpoofing, ImpossibleTravel
from gatelens.domain import NORMAL
from gatelens.features.behaviour import COORDINATE_COLUMNS, previous_event_columns
from gatelens.features.log import EVENT_ORDER, with_event_micros, with_sensitivity
from gatelens.operators.history import (
    Lookback,
    is_first,
    drop_lookback_rows,
    with_history,
)
from gatelens.operators.slices import Slices
from gatelens.sources.scratch import materialize, scratch_scope


@dataclass(frozen=True)
class RuleSet:
    """The detectors with their thresholds, in order of precedence."""

    brute_force: BruteForce = BruteForce()
    credential_stuffing: CredentialStuffing = CredentialStuffing()
    impossible_travel: ImpossibleTravel = ImpossibleTravel()
    device_spoofing: DeviceSpoofing = DeviceSpoofing()
    lateral_movement: LateralMovement = LateralMovement()
    low_and_slow: LowAndSlow = LowAndSlow()
    insider_drift: InsiderDrift = InsiderDrift()

    def matched_rules(self, events: DataFrame, catalog: DataFrame) -> DataFrame:
        """Return one row per matched event, with the names of its matching rules in order of precedence."""
        with scratch_scope() as persist_result:
            return persist_result(self._matched_rules(events, catalog))

    def _matched_rules(self, events: DataFrame, catalog: DataFrame) -> DataFrame:
        key_sets = [["entity_id"], self.brute_force.KEYS, self.credential_stuffing.KEYS]
        entity_slices, brute_force_slices, stuffing_slices = Slices.of_each(
            with_event_micros(events), key_sets, EVENT_ORDER
        )
        candidates = materialize(self._notable_events(events, catalog, entity_slices))
        first_accesses = candidates.filter("first_touch")
        matches = {
            "brute_force": self.brute_force.matches(events, brute_force_slices),
            "credential_stuffing": self.credential_stuffing.matches(
                events, stuffing_slices
            ),
            "impossible_travel": candidates.filter("too_fast"),
            "device_spoofing": candidates.filter("spoofed"),
            "lateral_movement": self.lateral_movement.matches(
                first_accesses, entity_slices
            ),
            "low_and_slow_exfiltration": self.low_and_slow.matches(
                candidates, catalog, entity_slices
            ),
            "insider_drift": self.insider_drift.matches(first_accesses, entity_slices),
        }
        tagged_matches = [
            df.select("event_id", F.lit(name).alias("rule"))
            for name, df in matches.items()
        ]
        ordered_rules = F.array_intersect(F.lit(list(matches)), F.collect_set("rule"))
        return (
            reduce(DataFrame.union, tagged_matches)
            .groupBy("event_id")
            .agg(ordered_rules.alias("matched_rules"))
        )

    def _notable_events(
        self, events: DataFrame, catalog: DataFrame, slices: Slices
    ) -> DataFrame:
        """Select the small set of candidate events for the five per-entity rules, shuffling the log once."""
        output_columns = ["event_id", "entity_id", "event_ts", "resource_accessed"]
        hardware_columns = self.device_spoofing.HARDWARE
        projected = with_event_micros(
            events.select(*output_columns, *COORDINATE_COLUMNS, *hardware_columns)
        )
        history = with_history(
            projected,
            slices,
            [Lookback(1)],
            [*hardware_columns, "resource_accessed"],
            null_is_value=False,
        )
        enriched = with_sensitivity(
            drop_lookback_rows(
                history.withColumns(previous_event_columns(slices.window()))
            ),
            catalog,
        )
        flags = {
            "too_fast": self.impossible_travel.applies(),
            "spoofed": self.device_spoofing.applies(),
            "first_touch": is_first("resource_accessed"),
            "night_hit": self.low_and_slow.is_hit(),
        }
        return (
            enriched.withColumns(flags)
            .filter(F.greatest(*flags))
            .select(*output_columns, *flags)
        )


def with_rule_class(events: DataFrame, matched_rules: DataFrame) -> DataFrame:
    """Add ``matched_rules`` and ``rule_class``, which is the first matched rule or ``normal`` if none match."""
    return events.join(matched_rules, "event_id", "left").select(
        *events.columns,
        F.coalesce(F.get("matched_rules", 0), F.lit(NORMAL)).alias("rule_class"),
        F.coalesce("matched_rules", F.array().cast("array<string>")).alias(
            "matched_rules"
        ),
    )
