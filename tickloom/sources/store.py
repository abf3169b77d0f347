"""Versioned Parquet tables with atomic commits for streaming and batch jobs.

Plain Parquet cannot be overwritten while it is being read, and an interrupted write leaves the table
inconsistent. Each write therefore goes to new partition directories, one per time period, and is committed
by publishing a small version manifest that lists the active directories::

    <table>/write-<id>/period=2024-10-21/part-*.parquet
    <table>/_versions/000000000007.json

The manifest also holds metadata (``notes``), such as a stream's last batch, so it commits atomically with the data.
"""

import json
import time
from collections.abc import Callable, Iterable, Mapping
from contextlib import suppress
from dataclasses import asdict, dataclass, field
from datetime import datetime, timedelta
from math import inf
from threading import Lock
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    explode,
    lit,
    pmod,
    substring_index,
    translate,
    xxhash64,
)
from pyspark.sql.types import StructType

from tickloom.functions.columns import ColumnOrName
from tickloom.functions.text import format_iso_timestamp
from tickloom.functions.times import (
    ALL_TIME,
    DAY,
    SECOND,
    Span,
    floor_timestamp,
    merge_adjacent_spans,
    interval_index,
    interval_start,
)
from tickloom.plans.joins import fits_broadcast
from tickloom.sources import schemas
from tickloom.sources.files import Draft, Location

# Retention in seconds for replaced data and superseded manifests, so that in-flight readers can finish.
GRACE_SECONDS = {"write": 3600, "_version": 300}

_VERSIONS_DIR = "_versions"
# Salt buckets per period: how many tasks can write one partition before Spark has to split it.
_LANES = 8

_publish_lock = Lock()

CommitMetadata = Mapping[str, Any]
Transform = Callable[[DataFrame], DataFrame]


class WriteConflictError(RuntimeError):
    """A concurrent writer replaced the same rows first. Nothing was committed, so the job is safe to retry."""


@dataclass(frozen=True)
class TableLayout:
    """A table's schema, the timestamp column it is partitioned by, and the partition granularity."""

    schema: str
    time: str | None = None
    period: timedelta = DAY


TRADE_LOG = TableLayout(schemas.TRADE_SCHEMA, "currenttimestamp")
ROLLUP_TABLE = TableLayout(schemas.ROLLUP_SCHEMA, "hour_start")
# Store each price's feed position as a tie-breaker, so that results do not depend on batch order.
PRICE_TABLE = TableLayout(
    f"{schemas.PRICE_SCHEMA}, seq bigint, pos int", "currenttimestamp"
)


@dataclass(frozen=True)
class TableVersion:
    """A snapshot of a table's active partition directories and commit metadata."""

    number: int = 0
    period_seconds: int = 0
    folders: list[str] = field(default_factory=list)
    notes: CommitMetadata = field(default_factory=dict)


def source_folder() -> Column:
    """Return the partition directory of a row read directly from :meth:`Table.scan`."""
    return substring_index(substring_index("_metadata.file_path", "/", -3), "/", 2)


class Table:
    """A versioned table at ``path``. It reads as empty until the first write, which fixes its partition period."""

    def __init__(self, spark: SparkSession, path: str, layout: TableLayout):
        self.spark = spark
        self.time = layout.time
        self.schema = StructType.fromDDL(layout.schema)
        self.root = Location(spark, path)
        self._versions = self.root / _VERSIONS_DIR
        self._last_seen = TableVersion(), -inf
        version = self.version()
        if not version.number and not all(
            name.startswith("write-") for name in self.root.names()
        ):
            raise ValueError(
                f"{path} holds other files; load them into a table in a new folder"
            )
        self.period = version.period_seconds * SECOND or layout.period
        self._own_writes: dict[str, Draft] = {}
        self._unused_since: dict[str, float] = {}

    @staticmethod
    def is_at(spark: SparkSession, path: str) -> bool:
        """Return whether ``path`` contains a versioned table rather than plain files."""
        return Location(spark, f"{path}/{_VERSIONS_DIR}").exists()

    def version(self) -> TableVersion:
        """Return the latest version by probing forward from the cached version.

        If the cache is old enough that subsequent manifests may have been deleted, list all versions instead.
        """
        (cached_version, cached_at), now = self._last_seen, time.monotonic()
        number = cached_version.number
        if now - cached_at >= GRACE_SECONDS["_version"] / 2:
            number = int(max(self._versions.names(), default="0").removesuffix(".json"))
        while self._version_file(number + 1).exists():
            number += 1
        if number != cached_version.number:
            cached_version = TableVersion(
                **json.loads(self._version_file(number).read_text())
            )
        self._last_seen = cached_version, now
        return cached_version

    def _version_file(self, number: int) -> Location:
        return self._versions / f"{number:012d}.json"

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return self.version().number > 0

    def note(self, key: str) -> Any:
        """Return the latest commit metadata value for ``key``, or ``None`` if it is not set."""
        return self.version().notes.get(key)

    def span_of(self, partition_dir: str) -> Span:
        """Return a partition directory's time span, or ``ALL_TIME`` if its timestamp is missing or out of range."""
        try:
            start = datetime.fromisoformat(partition_dir.rpartition("=")[2])
            return Span(start, start + self.period)
        except (ValueError, OverflowError):
            return ALL_TIME

    def folders(self, spans: Iterable[Span] = (ALL_TIME,)) -> list[str]:
        """Return the active partition directories that overlap any of ``spans``."""
        spans = list(spans)
        return [
            directory
            for directory in self.version().folders
            if any(map(self.span_of(directory).overlaps, spans))
        ]

    def periods(self, rows: DataFrame, *time_cols: ColumnOrName) -> list[Span]:
        """Return the merged periods covering all ``time_cols`` values. The date range bounds how many are collected."""
        indexes = rows.select(
            explode(
                array(*(interval_index(col, self.period) for col in time_cols))
            ).alias("index")
        )
        period_starts = (
            indexes.dropna()
            .distinct()
            .select(format_iso_timestamp(interval_start("index", self.period)))
            .collect()
        )
        return merge_adjacent_spans(
            self.span_of(start) for (start,) in sorted(period_starts)
        )

    def scan(self, partition_dirs: Iterable[str]) -> DataFrame:
        """Read all rows in the given partition directories."""
        paths = [f"{self.root.path}/{directory}" for directory in partition_dirs]
        if not paths:
            return schemas.create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def read(self, span: Span = ALL_TIME) -> DataFrame:
        """Read the rows in ``span``. Partitions outside it are pruned before file listing."""
        return self.scan(self.folders([span])).filter(span.holds(self.time))

    def create(self, rows: DataFrame | None = None) -> "Table":
        """Create the table if it does not exist, optionally with initial ``rows``."""
        if not self.exists():
            self.load(rows)
        return self

    def load(self, rows: DataFrame | None) -> None:
        """Overwrite the table with ``rows``. The write does not shuffle, which suits time-ordered input."""
        self._publish(self._write(rows, rebalance=False), self.folders(), {})

    def commit(
        self,
        rows: DataFrame | None,
        replaced_dirs: Iterable[str] = (),
        notes: CommitMetadata | None = None,
    ) -> None:
        """Atomically add ``rows``, remove ``replaced_dirs`` from the table and set the metadata in ``notes``."""
        self._publish(self._write(rows, rebalance=True), replaced_dirs, notes or {})

    def replace(self, rows: DataFrame, span: Span = ALL_TIME) -> None:
        """Overwrite ``span`` with ``rows``, even if ``rows`` is empty. Data outside the span is preserved."""
        partition_dirs = self.folders([span])
        self.commit(
            self.scan(partition_dirs).filter(~span.holds(self.time)).unionByName(rows),
            partition_dirs,
        )

    def append_missing(
        self, rows: DataFrame, keys_df: DataFrame, spans: Iterable[Span] | None = None
    ) -> None:
        """Append rows whose key is not already stored. ``keys_df`` is their key column and should be cheap to reread.

        Existing keys are looked up in ``spans``, which defaults to the periods covered by ``rows``. Only the table's
        key column is read, and it is shuffled only if ``keys_df`` is too large to broadcast.
        """
        partition_dirs = (
            self._folders_of(rows) if spans is None else self.folders(spans)
        )
        existing_keys = self.scan(partition_dirs).select(*keys_df.columns)
        if partition_dirs and fits_broadcast(keys_df):
            existing_keys = existing_keys.join(
                broadcast(keys_df), keys_df.columns, "left_semi"
            )
        self.commit(rows.join(existing_keys, keys_df.columns, "left_anti"))

    def merge(
        self, rows: DataFrame, merge_fn: Transform, notes: CommitMetadata | None = None
    ) -> None:
        """Rewrite the partitions covered by ``rows``, applying ``merge_fn`` to the union of existing and new rows."""
        partition_dirs = self._folders_of(rows)
        self.commit(
            merge_fn(
                self.scan(partition_dirs).unionByName(rows, allowMissingColumns=True)
            ),
            partition_dirs,
            notes,
        )

    def upsert(self, rows: DataFrame, key_col: str, merge_fn: Transform) -> None:
        """Like :meth:`merge`, but rewrite the directories with matching keys, for rows whose timestamp can change.

        Old partitions that contain only inactive keys are not rewritten.
        """
        partition_dirs = self.folders()
        if partition_dirs:
            existing_keys = self.scan(partition_dirs).select(
                key_col, source_folder().alias("folder")
            )
            matched_df = existing_keys.join(
                rows.select(key_col).distinct(), key_col, "left_semi"
            ).select("folder")
            partition_dirs = [
                directory for (directory,) in matched_df.distinct().collect()
            ]
        self.commit(
            merge_fn(
                self.scan(partition_dirs).unionByName(rows, allowMissingColumns=True)
            ),
            partition_dirs,
        )

    def unlisted(self) -> list[str]:
        """Return the paths of orphaned partition directories. They are safe to delete once no job uses the table."""
        write_dirs = (name for name in self.root.names() if name.startswith("write-"))
        stored_dirs = {
            f"{write_dir}/{period}"
            for write_dir in write_dirs
            for period in (self.root / write_dir).names()
        }
        return [
            f"{self.root.path}/{directory}"
            for directory in sorted(stored_dirs.difference(self.folders()))
        ]

    def _folders_of(self, rows: DataFrame) -> list[str]:
        """Return the active directories for the periods covered by ``rows``. Runs no Spark job for an empty table."""
        return self.folders(self.periods(rows, self.time)) if self.folders() else []

    def _period_name(self) -> Column:
        if self.time is None:
            return lit("all")
        if self.period == DAY:
            return F.col(self.time).cast("date")
        return translate(
            format_iso_timestamp(floor_timestamp(self.time, self.period)), ":", ""
        )

    def _write(self, rows: DataFrame | None, rebalance: bool) -> list[str]:
        if rows is None:
            return []
        output_df = rows.to(self.schema).withColumn("period", self._period_name())
        if rebalance and self.time is not None:
            # AQE coalesces the salted partitions of a small write and further splits those of a large one.
            salt = pmod(xxhash64(*output_df.columns[:2]), _LANES)
            output_df = (
                output_df.withColumn("lane", salt)
                .hint("rebalance", "period", "lane")
                .drop("lane")
            )
        staging_dir = self._own(Draft(self.spark, self.root.path, "write"))
        output_df.write.partitionBy("period").parquet(staging_dir.path)
        return [f"{staging_dir.name}/{name}" for name in staging_dir.names()]

    def _publish(
        self, added_dirs: list[str], replaced_dirs: Iterable[str], notes: CommitMetadata
    ) -> None:
        removed_dirs = set(replaced_dirs)
        # Optimistic concurrency: if another writer commits the next version first, retry on top of that version.
        while True:
            with _publish_lock, suppress(FileExistsError):
                current = self.version()
                if not removed_dirs.issubset(current.folders):
                    raise WriteConflictError(self.root.path)
                active_dirs = [
                    directory
                    for directory in current.folders
                    if directory not in removed_dirs
                ] + added_dirs
                return self._save(
                    TableVersion(
                        current.number + 1,
                        self.period // SECOND,
                        active_dirs,
                        {**current.notes, **notes},
                    )
                )

    def _save(self, version: TableVersion) -> None:
        manifest = self._own(Draft(self.spark, self._versions.path, "_version"))
        with manifest.create() as stream:
            stream.write(json.dumps(asdict(version)).encode())
        manifest.publish(self._version_file(version.number))
        self._discard_unused(
            in_use={
                manifest.name,
                *(directory.partition("/")[0] for directory in version.folders),
            }
        )

    def _own(self, draft: Draft) -> Draft:
        self._own_writes[draft.name] = draft
        return draft

    def _discard_unused(self, in_use: set[str]) -> None:
        """Delete expired, unreferenced writes to bound a stream's disk usage. Other runs' files are never deleted."""
        now = time.monotonic()
        for name in self._own_writes.keys() - in_use:
            if (
                now - self._unused_since.setdefault(name, now)
                >= GRACE_SECONDS[name.partition("-")[0]]
            ):
                self._own_writes.pop(name).discard()
                del self._unused_since[name]


def read_stored(
    spark: SparkSession, path: str, layout: TableLayout, span: Span = ALL_TIME
) -> DataFrame:
    """Read a time span from a :class:`Table`, or from plain Parquet with the same schema."""
    if Table.is_at(spark, path):
        return Table(spark, path, layout).read(span)
    return (
        spark.read.schema(layout.schema).parquet(path).filter(span.holds(layout.time))
    )
