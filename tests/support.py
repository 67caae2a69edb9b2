"""Test data builders and helpers for comparing results."""

from __future__ import annotations

import datetime as dt
import math
import random
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gatelens.operators.slices import MIN_ROWS_SETTING
from gatelens.sources import schemas
from gatelens.sources.tables import Table

# A Monday. Six days later, a DST transition in the test session's time zone skips 02:00-03:00.
START = dt.datetime(2025, 3, 3)

# Session config that forces keys to be split into slices even for tiny inputs.
KEY_SPLITTING_CONF = {MIN_ROWS_SETTING: "3"}

SENSITIVE = ("payroll", "vault")
CATALOG = [
    {"resource_name": name, "is_sensitive": name in SENSITIVE}
    for name in (*SENSITIVE, "wiki", "mail")
]


def at(**offset: float) -> dt.datetime:
    """Return ``START`` plus the given ``timedelta`` offset."""
    return START + dt.timedelta(**offset)


def make_event(event_number: int, timestamp: dt.datetime, **overrides) -> dict:
    """Build an access event. All names and addresses are synthetic."""
    defaults = {
        "event_id": f"e{event_number:05d}",
        "entity_id": "ann",
        "event_ts": timestamp,
        "received_at": timestamp,
        "source_ip": "192.0.2.1",
        "resource_accessed": "wiki",
        "authentication_method": "password",
        "device_id": "laptop",
        "operating_system": "os-1",
        "session_duration": 60.0,
        "login_status": "success",
        "label": "normal",
        "attack_type": "none",
    }
    return dict.fromkeys(schemas.ACCESS_EVENTS.names) | defaults | overrides


def make_log_line(**overrides: str) -> str:
    """Build a valid CSV line for one event, optionally overriding fields with raw text."""
    defaults = make_event(99, START)
    return ",".join(
        overrides.get(name, str(defaults[name] or "")) for name in schemas.EVENT.names
    )


def make_alert(
    event_number: int,
    timestamp: dt.datetime,
    risk_score: float,
    risk_level: str,
    **overrides,
) -> dict:
    """Build an alert archive row."""
    defaults = {
        "event_id": f"e{event_number:05d}",
        "entity_id": "ann",
        "event_ts": timestamp,
        "resource_accessed": "wiki",
        "authentication_method": "password",
        "session_duration": 60.0,
        "anomaly_score": 0.5,
        "reconstruction_error": 0.25,
        "predicted_attack_type": "normal",
        "prediction_confidence": 0.75,
        "attack_probability": 0.25,
        "risk_score": risk_score,
        "risk_level": risk_level,
    }
    return dict.fromkeys(schemas.ALERT_ARCHIVE.names) | defaults | overrides


def generate_edge_case_log(seed: int, burst_size: int = 700) -> list[dict]:
    """Generate an unordered log with ties, window-boundary gaps, nulls, duplicates and a burst over every limit."""
    rng = random.Random(seed)
    gaps = [0, 0, 0.05, 0.25, 8, 20, 900, 3600, 3600.000001, 86400, 7 * 86400]
    gaps_by_entity = {
        "flood": [86400 * 6]
        + [rng.choice([0, 0, 1, 3, 9]) for _ in range(burst_size)]
        + rng.choices(gaps, k=60)
    }
    gaps_by_entity |= {
        name: rng.choices(gaps, k=size)
        for name, size in (("ann", 90), ("ANN", 55), ("", 4), ("zoë", 1))
    }
    rows = []
    for entity, entity_gaps in gaps_by_entity.items():
        seconds = 0.0
        for index, gap in enumerate(entity_gaps):
            seconds += gap
            # Sensitive accesses start dense and become sparse, so their lookback spans many other events.
            sensitive_rate = 0.7 if index < 350 else 0.02
            resources = (
                SENSITIVE
                if rng.random() < sensitive_rate
                else ["wiki", "mail", f"rare-{rng.randrange(40)}"]
            )
            rows.append(
                make_event(
                    rng.randrange(100) * 1000 + len(rows),
                    at(seconds=seconds),
                    entity_id=entity,
                    received_at=at(
                        seconds=seconds + rng.choice([1, 1, 1, 5000, 250000])
                    ),
                    source_ip=rng.choice(["192.0.2.1"] * 8 + ["192.0.2.2", None]),
                    latitude=rng.choice([40.7, 40.7, -33.9, 0.0, None]),
                    longitude=rng.choice([-74.0, -74.0, 151.2, 180.0]),
                    resource_accessed=rng.choice(resources),
                    authentication_method=rng.choice(
                        ["password"] * 30 + ["Password", "token", f"key-{index // 200}"]
                    ),
                    device_id=rng.choice(
                        ["laptop"] * 9
                        + [f"phone-{rng.randrange(25)}", None if index > 60 else ""]
                    ),
                    operating_system=rng.choice(
                        ["os-1", None, f"os-{rng.randrange(300)}"]
                    ),
                    session_duration=(
                        0.1
                        if entity == "ANN" and index < 52
                        else round(rng.uniform(1, 900), 1)
                    ),
                    command_sequence=rng.choice(
                        [
                            None,
                            "",
                            "|",
                            "read",
                            "read|read",
                            "a||b|a",
                            "a|A| a|b|c|d|e|a",
                        ]
                    ),
                    login_status=rng.choice(
                        [
                            "failed",
                            "failed",
                            "failed",
                            "failed",
                            "success",
                            "FAILED",
                            None,
                        ]
                    ),
                    ip_reputation_sim=rng.choice([None, 0.125, 0.9]),
                    label=rng.choice(["normal"] * 8 + ["anomaly", None]),
                )
            )
    rows += rng.choices(rows, k=40)
    rng.shuffle(rows)
    return rows


def make_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from row mappings; missing keys become nulls."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def write_data_folder(path: Path, **tables: Iterable[Mapping]) -> str:
    """Write the given tables and the test resource catalog as Parquet; all other tables are written empty."""
    path.mkdir(parents=True, exist_ok=True)
    tables = {"resource_catalog": CATALOG} | tables
    for name, schema in schemas.SCHEMAS_BY_TABLE.items():
        arrow_table = pa.Table.from_pylist(
            list(tables.get(name, [])), to_arrow_schema(schema)
        )
        pq.write_table(arrow_table, path / f"{name}.parquet")
    return str(path)


def rows_of(result: DataFrame) -> list[dict]:
    """Collect all rows as dicts of Python values."""
    return result.toArrow().to_pylist()


def collect_by_key(result: DataFrame | Sequence[dict], key: str = "event_id") -> dict:
    """Collect rows into a dict indexed by ``key``, asserting that the key is unique."""
    rows = rows_of(result) if isinstance(result, DataFrame) else result
    by_key = {row[key]: row for row in rows}
    assert len(by_key) == len(rows), f"{key} is not unique"
    return by_key


def run_queries_concurrently(
    request: pytest.FixtureRequest, run_query: Callable[[str], DataFrame]
) -> dict[str, Future]:
    """Collect ``run_query(name)`` for the ``name`` parameter of each selected test using the calling fixture.

    Planning dominates the runtime of small queries, so running them concurrently is much faster. Each
    query's exception is raised by its own future, so it fails only the corresponding test.
    """
    dependent_tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    names = dict.fromkeys(test.callspec.params["name"] for test in dependent_tests)
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {
            name: pool.submit(lambda name: rows_of(run_query(name)), name)
            for name in names
        }


def collect_with_scan_count(
    build_query: Callable[[], DataFrame], spark: SparkSession
) -> tuple[list, int]:
    """Return a query's rows and the number of rows output by its file scans, taken from Spark's plan metrics."""
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        result = build_query()
        rows = result.collect()
        leaves = result._jdf.queryExecution().executedPlan().collectLeaves()
    return rows, sum(
        leaves.apply(n).metrics().apply("numOutputRows").value()
        for n in range(leaves.size())
    )


def replay_with_failure(
    job, *source_batches: Sequence[DataFrame], after_table: str
) -> None:
    """Replay the batches, injecting one failure right after the second batch writes to ``after_table``."""
    original_append = Table.append

    def append_and_fail(table, *args):
        original_append(table, *args)
        if table.location.name == after_table:
            raise RuntimeError("machine lost")

    job.replay(*[batches[:1] for batches in source_batches])
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="machine lost"
    ):
        patch.setattr(Table, "append", append_and_fail)
        job.replay(*[batches[:2] for batches in source_batches])
    job.replay(*source_batches)


def make_overlapping_batches(
    spark: SparkSession, log: Sequence[dict], time_col: str
) -> list[DataFrame]:
    """Split the log into three batches by ``time_col`` and event ID. Consecutive batches overlap by one row."""
    sorted_rows = sorted(log, key=lambda row: (row[time_col], row["event_id"]))
    batches = [sorted_rows[:300], sorted_rows[299:700], sorted_rows[699:]]
    return [make_df(spark, reversed(batch), schemas.ACCESS_EVENTS) for batch in batches]


def run_sql(sql: str, data_dir: str) -> list[dict]:
    """Run ``sql`` in DuckDB against the tables in ``data_dir`` and return the rows as dicts."""
    with duckdb.connect() as connection:
        for name in schemas.SCHEMAS_BY_TABLE:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = connection.execute(sql)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row)) for row in result.fetchall()]


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, (float, int)):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(one, dict) and isinstance(other, dict):
        return one.keys() == other.keys() and all(
            _values_match(one[name], other[name]) for name in one
        )
    if isinstance(one, list) and isinstance(other, list):
        return len(one) == len(other) and all(map(_values_match, one, other))
    return one == other


def assert_same_rows(
    actual: DataFrame | Sequence[dict], expected: DataFrame | Sequence[dict]
) -> None:
    """Assert that the rows are equal within floating-point tolerance, ignoring order."""

    def sort_rows(rows) -> list[dict]:
        def sort_key(row: dict) -> str:
            return repr(
                [
                    row[name]
                    for name in sorted(row)
                    if not isinstance(row[name], (float, list, dict))
                ]
            )

        return sorted(
            rows_of(rows) if isinstance(rows, DataFrame) else rows, key=sort_key
        )

    actual, expected = sort_rows(actual), sort_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    mismatches = [
        (left, right)
        for left, right in zip(actual, expected)
        if not _values_match(left, right)
    ]
    if mismatches:
        left, right = mismatches[0]
        value_pairs = {name: (left.get(name), right.get(name)) for name in left | right}
        diffs = {
            name: pair for name, pair in value_pairs.items() if not _values_match(*pair)
        }
        raise AssertionError(
            f"{len(mismatches)} of {len(actual)} rows differ; (actual, expected) {diffs} in {left}"
        )


def roc_auc(positives: Sequence[float], negatives: Sequence[float]) -> float:
    """Compute ROC AUC as the fraction of pairs where the positive outscores the negative; ties count as half."""
    sorted_negatives = sorted(negatives)
    u_statistic = (
        sum(
            bisect_left(sorted_negatives, score) + bisect_right(sorted_negatives, score)
            for score in positives
        )
        / 2
    )
    return u_statistic / (len(positives) * len(negatives))


def compute_anomaly_auc(rows: Sequence[Mapping], score_col: str) -> float:
    """Compute the ROC AUC of ``score_col`` for rows labelled ``anomaly`` versus ``normal``."""
    return roc_auc(
        *[
            [row[score_col] for row in rows if row["label"] == label]
            for label in ("anomaly", "normal")
        ]
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring it on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
