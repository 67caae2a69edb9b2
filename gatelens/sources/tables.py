"""Tables with atomic, idempotent writes.

Every write is a regular Spark write to a new numbered subdirectory, which becomes visible only once it
contains a ``_COMMITTED`` marker. Readers never see partial writes, and a failed job can safely be rerun::

    alerts/000001-full/part_day=2025-03-01/
    alerts/000002-part-batch-0/part_day=2025-03-02/

A ``full`` commit is a complete snapshot, and a ``part`` commit appends to the preceding commits. The
optional tag suffix is an idempotency key for a unit of work, such as a micro-batch; a second write with
the same tag is a no-op. Concurrent writers to one location are not supported.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gatelens.functions.search import array_literal, is_one_of
from gatelens.sources.files import Folder
from gatelens.sources.layouts import BUCKET, DAY, Layout, bucket, default_buckets

_COMMIT_MARKER = "_COMMITTED"
_METADATA_FILE = "_table.json"
_COMMIT_NAME_PATTERN = re.compile(
    r"(?P<number>\d+)-(?P<kind>full|part)(?:-(?P<tag>\w[\w.-]*))?"
)

# Preserve nulls and microsecond precision so that rows round-trip through JSON unchanged.
JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

REVISION = "revision"


def _is_full_commit(commit: Folder) -> bool:
    return _COMMIT_NAME_PATTERN.fullmatch(commit.name)["kind"] == "full"


class CommitLog:
    """The ordered commits at one location. A commit can contain table data, a model or an entire release."""

    def __init__(self, location: Folder):
        self.location = location
        self._known_finished: set[str] = set()

    def _attempts(self) -> list[re.Match]:
        return sorted(
            filter(None, map(_COMMIT_NAME_PATTERN.fullmatch, self.location.names())),
            key=lambda match: int(match["number"]),
        )

    def _newest_first(self, tag: str | None = None) -> Iterator[Folder]:
        for match in reversed(self._attempts()):
            commit = self.location / match[0]
            if tag in (None, match["tag"]) and (
                commit.name in self._known_finished or commit.has(_COMMIT_MARKER)
            ):
                self._known_finished.add(commit.name)
                yield commit

    def next_number(self) -> int:
        """Return the sequence number of the next commit."""
        return 1 + max((int(match["number"]) for match in self._attempts()), default=0)

    def live(self) -> list[Folder]:
        """Return the commits in the current snapshot, oldest first."""
        commits = []
        for commit in self._newest_first():
            commits.append(commit)
            if _is_full_commit(commit):
                break
        return commits[::-1]

    def superseded(self) -> list[Folder]:
        """Return the commit directories whose data files can be deleted once in-flight reads have finished.

        Their commit markers should be retained, since they record which loads and batches have been applied.
        """
        names = [match[0] for match in self._attempts()]
        live_commits = self.live()
        return [
            self.location / name
            for name in names[
                : names.index(live_commits[0].name) if live_commits else 0
            ]
        ]

    def exists(self) -> bool:
        """Return whether any commit has completed."""
        return any(self._newest_first())

    def has(self, tag: str) -> bool:
        """Return whether a commit with this tag has completed."""
        return any(self._newest_first(tag))

    def latest(self) -> Folder:
        """Return the latest completed commit."""
        for commit in self._newest_first():
            return commit
        raise FileNotFoundError(f"nothing has been committed at {self.location.path}")

    @contextmanager
    def commit(self, *, full: bool = True, tag: str | None = None) -> Iterator[Folder]:
        """Yield a new commit directory, which becomes visible to readers when the block exits without an error."""
        name = f"{self.next_number():06d}-{'full' if full else 'part'}" + (
            f"-{tag}" if tag else ""
        )
        if not _COMMIT_NAME_PATTERN.fullmatch(name):
            raise ValueError(
                f"a tag may hold only letters, digits, '_', '.' and '-', not {tag!r}"
            )
        commit_dir = self.location / name
        yield commit_dir
        commit_dir.write_bytes(_COMMIT_MARKER, b"")


class Table(CommitLog):
    """A table stored as Parquet or JSON Lines. Reads apply filters that let Spark prune the ``layout``'s partitions."""

    def __init__(
        self, location: Folder, file_format: str = "parquet", layout: Layout = Layout()
    ):
        super().__init__(location)
        self._format, self._layout = file_format, layout
        self._options = JSON_OPTIONS if file_format == "json" else {}

    def replace(
        self,
        rows: DataFrame,
        tag: str | None = None,
        annotate: Callable[[DataFrame, Folder], None] | None = None,
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and return a scan of the table.

        ``annotate`` is called with the written rows and their directory, and can add files to the same commit.
        """
        self._write(rows, tag, full=True, annotate=annotate)
        return self.read()

    def append(self, rows: DataFrame, tag: str | None = None) -> None:
        """Append ``rows`` to the table."""
        self._write(rows, tag, full=False)

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the table, optionally pruned to the day or bucket partitions that occur in ``near``."""
        return self._scan(self.live(), near)

    def read_commit(self, tag: str) -> DataFrame:
        """Read the rows committed with ``tag``."""
        return self._scan(list(self._newest_first(tag)))

    def read_since(self, start_ts: Column) -> DataFrame:
        """Read the stored rows at or after the constant ``start_ts``. The table must be partitioned by day."""
        df, _ = self._load(self.live())
        return df.filter(
            (F.col(DAY) >= start_ts.cast("date"))
            & (F.col(self._layout.day_of) >= start_ts)
        ).drop(DAY)

    def read_keys(self, keys: Sequence) -> DataFrame:
        """Read the stored rows for a small set of ``keys``. The table must be bucketed."""
        (df, n_buckets), key_col = self._load(self.live()), self._layout.bucket_of
        buckets = F.transform(
            array_literal(keys, dict(df.dtypes)[key_col]),
            lambda key: bucket(key, n_buckets),
        )
        return df.filter(
            F.array_contains(buckets, F.col(BUCKET)) & is_one_of(key_col, keys)
        ).drop(BUCKET)

    def _write(
        self,
        rows: DataFrame,
        tag: str | None,
        full: bool,
        annotate: Callable | None = None,
    ) -> None:
        if tag is not None and self.has(tag):
            return
        is_new = full or not self.exists()
        n_buckets = (
            default_buckets(rows.sparkSession)
            if is_new
            else self.latest().read_json(_METADATA_FILE)["buckets"]
        )
        with self.commit(full=full, tag=tag) as commit_dir:
            self._layout.writer(rows, n_buckets).options(**self._options).save(
                commit_dir.path, self._format
            )
            schema = rows.withColumns(self._layout.partitions(n_buckets)).schema
            commit_dir.write_json(
                _METADATA_FILE, {"schema": schema.jsonValue(), "buckets": n_buckets}
            )
            if annotate:
                annotate(self._scan([commit_dir]), commit_dir)

    def _load(self, commits: Sequence[Folder]) -> tuple[DataFrame, int]:
        """Return the commits' rows, including partition columns, and the bucket count."""
        if not commits:
            raise FileNotFoundError(
                f"nothing has been committed at {self.location.path}"
            )
        metadata = commits[-1].read_json(_METADATA_FILE)
        # This option lets a single scan discover partitions under multiple root directories.
        reader = self.location.spark.read.options(
            ignoreInvalidPartitionPaths=True, **self._options
        )
        paths = [commit.path for commit in commits]
        schema = StructType.fromJson(metadata["schema"])
        return reader.load(paths, self._format, schema), metadata["buckets"]

    def _scan(
        self, commits: Sequence[Folder], near: DataFrame | None = None
    ) -> DataFrame:
        df, n_buckets = self._load(commits)
        if near is not None:
            for name, partition_expr in self._layout.partitions(n_buckets).items():
                df = df.filter(
                    F.array_contains(
                        near.agg(F.collect_set(partition_expr)).scalar(), F.col(name)
                    )
                )
        return df.drop(DAY, BUCKET)


class MergeOnReadTable(Table):
    """A table that supports upserts without a full rewrite on each one.

    Changes are appended as deltas, and ``merge_fn`` reduces each key's stored rows to its current ones, for
    example by keeping the latest. Its result must not depend on how the rows are split across calls.
    Every ``rewrite_after`` upserts, the table is compacted if the deltas are at least a third of its size.
    """

    def __init__(
        self,
        location: Folder,
        key: Sequence[str],
        merge_fn: Callable[[DataFrame], DataFrame],
        layout: Layout = Layout(),
        rewrite_after: int = 16,
    ):
        super().__init__(location, layout=layout)
        self._key = list(key)
        self._fold = merge_fn
        self._rewrite_after = rewrite_after

    def upsert(self, changes: DataFrame, tag: str | None = None) -> None:
        """Merge ``changes`` into the table."""
        self.append(changes, tag)
        base, *deltas = self.live()
        if (
            deltas
            and not len(deltas) % self._rewrite_after
            and base.size() <= 2 * sum(map(Folder.size, deltas))
        ):
            self.replace(self.read())

    def read_unfolded(self, near: DataFrame | None = None) -> DataFrame:
        """Read the unmerged rows, including superseded versions. This is a plain scan with no shuffle."""
        return super().read(near)

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the merged table. Rows from the last full commit are merged only if their key appears in a delta."""
        commits = self.live()
        if not any(map(_is_full_commit, commits)):
            return self._fold(self._scan(commits, near))
        base = self._scan(commits[:1], near)
        if len(commits) == 1:
            return base
        deltas = self._scan(commits[1:], near)
        changed_keys = deltas.select(*self._key).distinct()
        affected = base.join(changed_keys, self._key, "left_semi")
        unchanged = base.join(changed_keys, self._key, "left_anti")
        return unchanged.unionByName(self._fold(affected.unionByName(deltas))).select(
            *base.columns
        )


def _get_latest_revisions(rows: DataFrame, key: str) -> DataFrame:
    """Return the latest revision per key. Unlike a whole-row aggregate, this shuffles only columns used downstream."""
    next_revision = F.lead(REVISION).over(Window.partitionBy(key).orderBy(REVISION))
    return (
        rows.withColumn("_following", next_revision)
        .filter("_following IS NULL")
        .drop("_following")
    )


class RevisedTable(Table):
    """A log with one row per ``key`` and occasional corrections or late inserts. Original versions are retained."""

    def __init__(self, location: Folder, key: str, layout: Layout = Layout()):
        super().__init__(location, layout=layout)
        self._key = key
        merge_fn = partial(_get_latest_revisions, key=key)
        self.revisions = MergeOnReadTable(
            location / "revisions", [key], merge_fn, layout
        )

    def revise(self, rows: DataFrame, tag: str | None = None) -> None:
        """Upsert ``rows`` as a new revision."""
        self.revisions.upsert(
            rows.withColumn(REVISION, F.lit(self.revisions.next_number())), tag
        )

    def read_unrevised(self, near: DataFrame | None = None) -> DataFrame:
        """Read the rows as originally appended, without revisions."""
        return super().read(near)

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the latest version of each row."""
        original = self.read_unrevised(near)
        if not self.revisions.exists():
            return original
        revised = self.revisions.read(near).select(*original.columns)
        return (
            original.join(revised, self._key, "left_anti")
            .select(*original.columns)
            .union(revised)
        )

    def read_with_changes(self, action_col: str, **original_cols: str) -> DataFrame:
        """Read the table with each row's change type in ``action_col``: ``kept``, ``restated`` or ``inserted``.

        Each ``alias=column`` keyword argument adds a column ``alias`` with the row's original value of ``column``.
        """
        original = self.read_unrevised()
        original_values = [
            F.col(column).alias(name) for name, column in original_cols.items()
        ]
        base = original.select("*", F.lit("kept").alias(action_col), *original_values)
        if not self.revisions.exists():
            return base
        newer = {name: F.col(f"newer.`{name}`") for name in original.columns}
        older = {name: F.col(f"older.`{name}`") for name in base.columns}
        newer[action_col] = F.when(older[action_col].isNull(), "inserted").otherwise(
            "restated"
        )
        revised = self.revisions.read().alias("newer")
        is_revised = F.col(f"newer.{REVISION}").isNotNull()
        joined = base.alias("older").join(
            revised, older[self._key] == newer[self._key], "full"
        )
        current = older | {
            name: F.when(is_revised, value).otherwise(older[name])
            for name, value in newer.items()
        }
        return joined.select(*[value.alias(name) for name, value in current.items()])


def read_rows(location: Folder, schema: StructType | None = None) -> DataFrame:
    """Read the :class:`Table` at ``location``, falling back to plain Parquet files with the given ``schema``."""
    table = Table(location)
    if table.exists():
        return table.read()
    reader = location.spark.read
    return (reader.schema(schema) if schema else reader).parquet(location.path)
