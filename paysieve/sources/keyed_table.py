"""Tables with one row per key, stored as plain Parquet and partitioned by date."""

from collections.abc import Collection, Iterable, Iterator
from datetime import datetime
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, timestamp_micros

from paysieve import schemas
from paysieve.functions.clock import HOUR, bucket_start, to_utc, utc_date, within
from paysieve.operators.overlap import KeyFilter, find_candidate_matches
from paysieve.operators.upsert import get_latest_per_key
from paysieve.schemas import ARRIVAL_ORDER, TableLayout
from paysieve.sources import files
from paysieve.sources.versions import Version, VersionStore, read_versions
from paysieve.sources.workspace import ScratchSpace

DATE = "created_date"

# Metadata columns: the revision that wrote a row's values, and the revision that backfilled the row, if any.
_REVISION, _LOADED_IN = "_revision", "_loaded_in"
_NEVER = 2**63 - 1

# Merge factor: this many change sets are merged into one, and likewise at each higher level.
_FOLD = 8

# Superseded change sets are retained for this many upserts, for readers that have already listed them.
_GRACE_REVISIONS = 64

# Each task writes one file per date in its changes. Above this many dates, the changes are repartitioned first.
_MAX_FILES_PER_TASK = 8


class KeyedTable(Protocol):
    """Interface for the jobs' output tables. Implement it to write to a table format with native MERGE support."""

    def read(
        self, start: datetime | None = None, end: datetime | None = None
    ) -> DataFrame:
        """Read the current rows, optionally only those created from `start` to `end`, inclusive."""

    def upsert(self, rows: DataFrame) -> None:
        """Insert or update `rows`, which must have unique keys. The operation is idempotent."""


class _Snapshot(NamedTuple):
    """Table state as of `revision`: the current version of each date partition, and the uncompacted change sets."""

    revision: int
    dates: dict[str, Version]
    pending: list[Version]


class ParquetTable:
    """A merge-on-read keyed table, stored as one partition per UTC date plus a few pending change sets.

    Upserts never read or shuffle the date partitions; changes are applied at read time. Small change sets are merged
    incrementally, so a reader opens a few dozen at most. `compact` applies them to the affected partitions.
    Only rows whose key is written more than once are merged by a shuffle; for the rest, only a hash is shuffled.
    There must be only one writer, but compaction may run concurrently with it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: TableLayout,
        compact_every: int | None = _FOLD**3,
    ):
        """Configure the table to auto-compact every `compact_every` upserts. Pass None to disable auto-compaction."""
        self._spark = spark
        self._layout = layout
        self._compact_every = compact_every
        revision_columns = dict.fromkeys([_REVISION, _LOADED_IN], schemas.LONG)
        self._schema = schemas.build_schema(
            layout.schema, schemas.ENVELOPE, **revision_columns
        )
        self._snapshots = VersionStore(spark, f"{path}/snapshots")
        self._changes = VersionStore(spark, f"{path}/changes")

    def is_new(self) -> bool:
        """Return whether the table has never been written to."""
        return self._snapshots.latest() is None

    def read(
        self, start: datetime | None = None, end: datetime | None = None
    ) -> DataFrame:
        """Read the current rows, optionally only those created from `start` to `end`, inclusive.

        Partitions outside the range are pruned, but are still scanned for the keys of any pending changes.
        """
        snapshot = self._content()
        first, last = (
            to_utc(ts).date().isoformat() if ts else None for ts in (start, end)
        )
        df = self._stored(
            snapshot,
            [
                date
                for date in snapshot.dates
                if (first or date) <= date <= (last or date)
            ],
        )
        if snapshot.pending:
            changes = read_versions(self._spark, self._schema, *snapshot.pending)
            candidates = self._dates_with_keys_of(changes, snapshot)
            conflicts = KeyFilter.of_conflicts(candidates, changes, self._layout.keys)
            updates = conflicts.hits(changes)
            inserts = conflicts.misses(changes)
            merged = self._resolve(
                self._by_keys(
                    conflicts.hits(candidates), updates, "left_semi"
                ).unionByName(updates)
            )
            df = (
                self._without(df, updates, conflicts)
                .unionByName(merged)
                .unionByName(inserts)
            )
        return df.filter(within(self._created(), start, end)).selectExpr(
            *self._layout.schema.names
        )

    def look_up(self, lookup_keys: DataFrame) -> DataFrame:
        """Return the current rows matching `lookup_keys`, which is evaluated more than once. Null keys never match."""
        snapshot = self._content()
        keys = list(self._layout.keys)
        lookup_keys = lookup_keys.select(
            *[col(key).cast(self._schema[key].dataType) for key in keys]
        )
        candidates = self._dates_with_keys_of(lookup_keys, snapshot)
        df = KeyFilter.of_conflicts(candidates, lookup_keys, keys).hits(candidates)
        if snapshot.pending:
            df = self._resolve(
                df.unionByName(
                    read_versions(self._spark, self._schema, *snapshot.pending)
                )
            )
        return df.join(lookup_keys, keys, "left_semi").selectExpr(
            *self._layout.schema.names
        )

    def upsert(self, rows: DataFrame) -> None:
        """Insert or update `rows`, which must have unique keys. The operation is idempotent.

        Rows with `arrival_ts` and `row_id` are applied in that order, regardless of upsert order. Rows without them
        are treated as a backfill: they are applied in upsert order, before all other rows.
        """
        snapshot = self._content()
        revision = snapshot.revision + 1
        rows = self._stamped(rows, revision)
        if revision == 1:
            self._write_dates(revision, self._by_hour(rows), dates=())
            return
        to_merge = [
            change
            for change in snapshot.pending
            if change.number > revision - _change_set_size(revision)
        ]
        if to_merge:
            rows = self._resolve(
                rows.unionByName(read_versions(self._spark, self._schema, *to_merge))
            )
        self._changes.write(revision, rows)
        retention_cutoff = revision - _GRACE_REVISIONS
        self._changes.discard_before(
            retention_cutoff, keep=set(_iter_change_set_ids(retention_cutoff))
        )
        if self._compact_every and revision % self._compact_every == 0:
            self.compact()

    def compact(self) -> None:
        """Rewrite the partitions affected by pending changes. Their previous versions are kept for active readers."""
        snapshot = self._content()
        if not snapshot.pending:
            return
        changes = read_versions(self._spark, self._schema, *snapshot.pending)
        with ScratchSpace() as scratch:
            candidates = self._dates_with_keys_of(changes, snapshot)
            conflicts = KeyFilter.of_conflicts(
                candidates, changes, self._layout.keys
            ).stored_in(scratch)
            updates = conflicts.hits(changes)
            inserts = conflicts.misses(changes)
            preimage = scratch.store(
                self._by_keys(conflicts.hits(candidates), updates, "left_semi")
            )
            postimage = scratch.store(self._resolve(preimage.unionByName(updates)))
            combined = preimage.unionByName(postimage).drop(_REVISION)
            diff = (
                combined.groupBy(*combined.columns)
                .agg(count("*").alias("_versions"))
                .filter("_versions = 1")
            )
            dates = _collect_distinct_dates(
                diff.select(self._date()).union(inserts.select(self._date()))
            )
            changed = postimage.filter(self._date().isin(dates)).unionByName(inserts)
            if len(dates) > _MAX_FILES_PER_TASK:
                changed = self._by_hour(changed)
            unchanged = self._without(
                self._stored(snapshot, dates), postimage, conflicts
            )
            self._write_dates(snapshot.revision, unchanged.unionByName(changed), dates)
        self._snapshots.discard_before(
            snapshot.revision,
            keep={version.number for version in snapshot.dates.values()},
        )

    def _stamped(self, rows: DataFrame, revision: int) -> DataFrame:
        if set(ARRIVAL_ORDER) <= set(rows.columns):
            arrival_exprs = ARRIVAL_ORDER
            backfill_revision = _NEVER
        else:
            arrival_exprs = (
                "CAST(NULL AS TIMESTAMP_LTZ) AS arrival_ts",
                "bigint(NULL) AS row_id",
            )
            backfill_revision = revision
        revision_exprs = (
            f"{revision}L AS {_REVISION}",
            f"{backfill_revision}L AS {_LOADED_IN}",
        )
        return rows.selectExpr(
            *self._layout.schema.names, *arrival_exprs, *revision_exprs
        )

    def _content(self) -> _Snapshot:
        # List change sets before snapshots: a change set merged after a compaction omits the compacted changes.
        change_sets = {
            version.number: version for version in self._changes.newest_first()
        }
        snapshots = self._snapshots.newest_first()
        compacted_revision = snapshots[0].number if snapshots else 0
        revision = max([compacted_revision, *change_sets])
        pending = [
            change_sets[number]
            for number in _iter_change_set_ids(revision)
            if number > compacted_revision
        ]
        return _Snapshot(
            revision, self._snapshots.newest_partitions(snapshots, DATE), pending
        )

    def _by_hour(self, rows: DataFrame) -> DataFrame:
        return (
            rows.withColumn("_hour", bucket_start(self._created(), HOUR))
            .hint("rebalance", "_hour")
            .drop("_hour")
        )

    def _write_dates(
        self, revision: int, rows: DataFrame, dates: Iterable[str]
    ) -> None:
        # Sort files by timestamp so that a report over a few minutes can also skip most of a date partition.
        sorted_df = rows.withColumn(DATE, self._date()).sortWithinPartitions(
            DATE, self._created()
        )
        with self._snapshots.writing(revision) as version_dir:
            sorted_df.write.mode("append").partitionBy(DATE).parquet(version_dir)
            # A partition that is now empty still needs a directory to supersede its previous version.
            for date in dates:
                files.make_folder(self._spark, f"{version_dir}/{DATE}={date}")

    def _stored(self, snapshot: _Snapshot, dates: Collection[str]) -> DataFrame:
        return read_versions(self._spark, self._schema, *map(snapshot.dates.get, dates))

    def _dates_with_keys_of(self, changes: DataFrame, snapshot: _Snapshot) -> DataFrame:
        """Read the partitions that may contain the keys in `changes`, found by scanning only keys and timestamps."""
        existing = self._stored(snapshot, snapshot.dates)
        matches = find_candidate_matches(
            existing, changes, self._layout.keys, self._date().alias(DATE)
        )
        return self._stored(snapshot, _collect_distinct_dates(matches.select(DATE)))

    def _without(
        self, existing: DataFrame, updates: DataFrame, conflicts: KeyFilter
    ) -> DataFrame:
        return conflicts.misses(existing).unionByName(
            self._by_keys(conflicts.hits(existing), updates, "left_anti")
        )

    def _by_keys(self, existing: DataFrame, changes: DataFrame, how: str) -> DataFrame:
        join_condition = [
            col(f"stored.{key}").eqNullSafe(col(f"changes.{key}"))
            for key in self._layout.keys
        ]
        return existing.alias("stored").join(
            changes.alias("changes"), join_condition, how
        )

    def _resolve(self, row_versions: DataFrame) -> DataFrame:
        return get_latest_per_key(
            row_versions,
            self._layout,
            last=[*ARRIVAL_ORDER, _REVISION],
            first=[_LOADED_IN],
        )

    def _created(self) -> Column:
        return (
            col(self._layout.dated_by)
            if self._layout.dated_by
            else timestamp_micros(lit(0))
        )

    def _date(self) -> Column:
        return coalesce(utc_date(self._created()).cast("string"), lit("unknown"))


def _collect_distinct_dates(dates: DataFrame) -> list[str]:
    return [date for (date,) in dates.distinct().collect()]


def _change_set_size(revision: int) -> int:
    """Return the number of upserts in change set `revision`: the largest power of `_FOLD` that divides `revision`."""
    return 1 if revision % _FOLD else _FOLD * _change_set_size(revision // _FOLD)


def _iter_change_set_ids(revision: int) -> Iterator[int]:
    """Yield the IDs of the change sets that together cover all upserts up to `revision`."""
    while revision > 0:
        yield revision
        revision -= _change_set_size(revision)
