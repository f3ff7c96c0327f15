"""Versioned snapshots of tables: write new versions, verify them, then switch all current pointers at once.

Parquet files cannot be updated in place, and overwriting a path while reading
it fails. A store is therefore a folder of immutable versions plus a small
commit log (itself a Parquet dataset that only grows by whole files). An edit
may cover several tables: all of them are written and verified first, and one
file of the log then makes them current together, with the label that the
replaced version is kept under. So a job that stops at any step leaves either
all tables old or all new, and its next try finds nothing in the way. This
assumes one writer at a time; concurrent writers need a table format with
optimistic commits.

A table may be kept in numbered parts. A new version then writes only the parts
that an edit touched and takes the files of all others from the version before.
"""

from __future__ import annotations

import datetime as dt
import json
import logging
import sys
import uuid
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

log = logging.getLogger(__name__)

_LOG_SCHEMA = (
    "seq long, kind string, label string, path string, n_rows long, created_at timestamp, table string, "
    "n_parts int, parts array<struct<part int, path string, n_rows long>>, columns string"
)
#: Column that numbers the parts of a table while it is written.
PART = "part"
#: The table that a store is about, where no other one is named.
MAIN = "main"


class SnapshotError(RuntimeError):
    """A commit was refused: empty input, a used or unknown label, or a failed verification."""


@dataclass
class Commit:
    seq: int
    label: str
    path: str
    n_rows: int
    table: str = MAIN
    #: Of a table in parts: how many there may be, (number, path, rows) of those that have rows, and the schema as JSON.
    n_parts: int | None = None
    parts: list[tuple[int, str, int]] | None = None
    columns: str | None = None


@dataclass
class Parts:
    """New rows for some parts of a table; its other parts stay as they are.

    ``rows`` carries the number of its part, from 0 to ``n_parts - 1``, in the column ``part``, which is not stored.
    ``replaced`` lists the parts that ``rows`` replaces, also those that end up empty; None means the whole table.
    """

    rows: DataFrame
    n_parts: int
    replaced: set[int] | None = None


class SnapshotStore:
    """One or several tables kept as immutable versions under ``root`` with one commit log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def _log_path(self) -> str:
        return f"{self.root}/_commits"

    def log(self) -> DataFrame:
        """All commit-log entries (empty when the store has no version yet)."""
        try:
            return self.spark.read.schema(_LOG_SCHEMA).parquet(self._log_path)
        except AnalysisException:
            return self.spark.createDataFrame([], _LOG_SCHEMA)

    def _entries(self, table: str | None = None) -> list:
        # The log has one row per commit and table: small and bounded by the number of edits.
        entries = self.log().orderBy("seq", "created_at").collect()
        return [e for e in entries if table is None or (e.table or MAIN) == table]

    def current(self, table: str = MAIN) -> Commit | None:
        versions = [e for e in self._entries(table) if e.kind == "version"]
        return self._commit(versions[-1]) if versions else None

    @staticmethod
    def _commit(entry) -> Commit:
        parts = None if entry.parts is None else [tuple(p) for p in entry.parts]
        return Commit(entry.seq, entry.label, entry.path, entry.n_rows, entry.table or MAIN, entry.n_parts, parts, entry.columns)

    def read(self, version: Commit, only: set[int] | None = None) -> DataFrame:
        """The rows of a version; of a table in parts, ``only`` some of them, whose files alone are read."""
        if version.parts is None:
            return self.spark.read.parquet(version.path)
        schema = T.StructType.fromJson(json.loads(version.columns))
        paths = [path for part, path, _ in version.parts if only is None or part in only]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def read_current(self, table: str = MAIN) -> DataFrame:
        c = self.current(table)
        if c is None:
            raise SnapshotError(f"{self.root} has no committed version")
        return self.read(c)

    def version(self, which: str | int, table: str = MAIN) -> Commit:
        """A stored version by the label it was committed or archived under, or by its number."""
        found = [e for e in self._entries(table) if e.path and which == (e.label if isinstance(which, str) else e.seq)]
        if not found:
            raise SnapshotError(f"{self.root} has no version {which!r} of table {table!r}")
        return self._commit(found[0])

    def read_version(self, which: str | int, table: str = MAIN) -> DataFrame:
        """The rows of a stored version, current or not."""
        return self.read(self.version(which, table))

    def labels(self) -> set[str]:
        return {e.label for e in self._entries()}

    def _append(self, entries: list[tuple[str, Commit]]) -> None:
        """Add entries of a kind ("version", "archive", ...): one file, so readers see all of them or none."""
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        rows = [(c.seq, kind, c.label, c.path, c.n_rows, now, c.table, c.n_parts, c.parts, c.columns) for kind, c in entries]
        self.spark.createDataFrame(rows, _LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self._log_path)

    def _next(self, *labels: str) -> int:
        """The number of the next commit; refuses labels that the log has."""
        entries = self._entries()
        if used := {e.label for e in entries}.intersection(labels):
            raise SnapshotError(f"label {min(used)!r} is already used in {self.root}")
        return max((e.seq for e in entries), default=0) + 1

    def _write(self, df: DataFrame | Parts, seq: int, label: str, table: str) -> Commit:
        """Write a version and verify its columns and rows; no reader sees it yet."""
        # A name of its own for every attempt: what a failed one left behind is in nobody's way.
        path = f"{self.root}/v{seq:06d}-{table}-{label}-{uuid.uuid4().hex[:8]}"
        if isinstance(df, Parts):
            return self._write_parts(df, Commit(seq, label, path, 0, table))
        df.write.mode("errorifexists").parquet(path)
        written = self.spark.read.parquet(path)
        if written.columns != df.columns:
            raise SnapshotError(f"version {path} has columns {written.columns}, expected {df.columns}")
        return Commit(seq, label, path, written.count(), table)

    def _write_parts(self, change: Parts, version: Commit) -> Commit:
        """Write the changed parts into a folder each and list them beside the unchanged ones."""
        kept, schema = [], change.rows.drop(PART).schema
        if change.replaced is not None:
            before = self.current(version.table)
            if before is None or before.n_parts != change.n_parts or T.StructType.fromJson(json.loads(before.columns)).names != schema.names:
                raise SnapshotError(f"table {version.table!r} is not kept in {change.n_parts} parts with columns {schema.names}")
            kept = [p for p in before.parts if p[0] not in change.replaced]
        # Rebalancing gives a part few files, and splits one that is much larger than others.
        change.rows.hint("rebalance", PART).write.mode("errorifexists").partitionBy(PART).parquet(version.path)
        layout = T.StructType([*schema.fields, T.StructField(PART, T.IntegerType())])
        counts = self.spark.read.schema(layout).parquet(version.path).groupBy(PART).count().collect()
        if change.replaced is not None and (stray := {r[0] for r in counts} - change.replaced):
            raise SnapshotError(f"rows of part {min(stray)} of table {version.table!r}, which is not to be replaced")
        parts = sorted(kept + [(r[0], f"{version.path}/{PART}={r[0]}", r[1]) for r in counts])
        return replace(version, n_rows=sum(p[2] for p in parts), n_parts=change.n_parts, parts=parts, columns=schema.json())

    def commit(self, df: DataFrame, label: str) -> Commit:
        """Write ``df`` as a new version, verify its row count and columns, then make it current."""
        return self.commit_tables({MAIN: df}, label)[MAIN]

    def commit_tables(
        self, tables: dict[str, DataFrame | Parts], label: str, archive_label: str | None = None
    ) -> dict[str, Commit]:
        """Write new versions of several tables, whole or in parts, and make them current together.

        ``archive_label`` names the versions that they replace; a version also keeps the label it came with.
        """
        labels = [label, archive_label] if archive_label else [label]
        seq = self._next(*labels)
        written = {name: self._write(df, seq, label, name) for name, df in tables.items()}
        replaced = [c for name in tables if archive_label and (c := self.current(name))]
        self._append(
            [("archive", replace(c, label=archive_label)) for c in replaced] + [("version", c) for c in written.values()]
        )
        return written

    def adopt(self, path: str, label: str, table: str = MAIN) -> Commit:
        """Register an existing, never-modified table at ``path`` as the current version, without a copy."""
        seq = self._next(label)
        adopted = Commit(seq, label, path, self.spark.read.parquet(path).count(), table)
        self._append([("version", adopted)])
        return adopted

    def record(self, label: str, kind: str) -> None:
        """Log a decision that changes no data (such as a rejected edit) under ``label``."""
        self._append([(kind, Commit(self._next(label), label, "", 0))])

    def settle(self, kinds: dict[str, str], df: DataFrame | None = None) -> None:
        """Log several decisions in one step, each label with its kind.

        ``df`` is the new version that some of them made together; the one of kind "version" gives it its label.
        """
        seq = self._next(*kinds)
        self._append([
            (kind, self._write(df, seq, label, MAIN) if kind == "version" else Commit(seq, label, "", 0)) for label, kind in kinds.items()
        ])

    def restore(self, which: str | int, label: str, table: str = MAIN) -> Commit:
        """Make an older version current again, as a new entry under ``label``; the replaced one stays readable.

        The version is read and counted before the pointer moves. An unknown version, an empty one, or one whose rows
        are not all there is refused, and nothing changes. Its files are used as they are, without a copy.
        """
        seq, old = self._next(label), self.version(which, table)
        n = self.read(old).count()
        if n == 0 or n != old.n_rows:
            raise SnapshotError(f"version {which!r} has {n} rows, {old.n_rows} were written; the table stays as it is")
        restored = replace(old, seq=seq, label=label)
        self._append([("version", restored)])
        return restored

    def archive_and_replace(self, staged: DataFrame, label: str, new_label: str | None = None) -> Commit:
        """Keep the current version under ``label`` and make ``staged`` current.

        Refuses empty input and a label already used. The staged rows are
        written and verified before the log changes, so a failure leaves the
        current version and both labels free for another try.
        """
        if staged.isEmpty():
            raise SnapshotError("refusing to replace the table with an empty input")
        return self.commit_tables({MAIN: staged}, new_label or f"{label}-replacement", label)[MAIN]


def validate_replacement(spark: SparkSession, live_path: str, staged_path: str) -> DataFrame:
    """One row: do both tables exist with the same column names in the same order? Row counts are reported."""
    found = {}
    for name, path in (("live", live_path), ("staged", staged_path)):
        try:
            df = spark.read.parquet(path)
            found[name] = (df.columns, df.count())
        except AnalysisException:
            found[name] = None
    live, staged = found["live"], found["staged"]
    messages = []
    if live is None:
        messages.append(f"live table missing: {live_path}")
    if staged is None:
        messages.append(f"staged table missing: {staged_path}")
    same = bool(live and staged and live[0] == staged[0])
    if live and staged and not same:
        only_live = [c for c in live[0] if c not in staged[0]]
        only_staged = [c for c in staged[0] if c not in live[0]]
        messages.append(
            f"column lists differ (live only: {only_live}; staged only: {only_staged}; order differs: "
            f"{not only_live and not only_staged})"
        )
    row = (
        live is not None,
        staged is not None,
        same,
        live[1] if live else None,
        staged[1] if staged else None,
        bool(live is not None and staged is not None and same),
        messages,
    )
    schema = (
        "live_exists boolean, staged_exists boolean, same_columns boolean, live_rows long, "
        "staged_rows long, valid boolean, messages array<string>"
    )
    return spark.createDataFrame([row], schema)


def exit_status(report: DataFrame) -> int:
    """Exit status of a validate-only run: 0 when valid, 4 when not."""
    return 0 if report.select(F.col("valid")).first()[0] else 4


def main(arguments: list[str]) -> int:
    """Validate-only run: ``python -m refcurate.sources.snapshots LIVE STAGED`` prints the report and exits with 0 or 4."""
    spark = SparkSession.builder.appName("validate-replacement").getOrCreate()
    report = validate_replacement(spark, *arguments)
    print(report.toJSON().first())
    return exit_status(report)


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
