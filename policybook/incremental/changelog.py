"""Apply a changelog (CDC) to a persisted table idempotently and in any order.

Each row stores the version of the change that wrote it, and deletes are kept as tombstones. A
change is applied only if it is newer or corrects the values of the stored version, so stale and
duplicate changes are no-ops.
"""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnull, lit, struct

from policybook.functions import labels
from policybook.functions.logic import all_not_null
from policybook.functions.sketches import checksum
from policybook.operators.frames import first_per_key
from policybook.operators.joins import skew_safe_join
from policybook.sources.schemas import Feed
from policybook.sources.scratch import materialize
from policybook.sources.warehouse import Snapshot, Transaction

CHANGE_ORDER_COLUMNS = ("changed_at", "update_id")


@dataclass(frozen=True)
class ChangeDelta:
    """Records removed from and added to a table by a batch of changes."""

    removed: DataFrame
    added: DataFrame


@dataclass(frozen=True)
class PendingChanges:
    """Unprocessed ``updates`` and the ``progress`` checkpoint to save after applying them."""

    updates: DataFrame
    progress: dict[str, object]


@dataclass(frozen=True)
class TrackedTable:
    """A persisted table of one feed's current records, using staging column names.

    ``only`` restricts the table to the id plus the given columns, for jobs that need a subset.
    """

    name: str
    feed: Feed
    only: tuple[str, ...] = ()

    def starting_rows(self, staged_df: DataFrame) -> DataFrame:
        """Build the initial table state from the staged rows, preserving duplicates."""
        return staged_df.select(
            *self._columns,
            lit(None).cast("timestamp_ntz").alias("changed_at"),
            lit(None).cast("bigint").alias("update_id"),
            lit(False).alias("is_deleted"),
        )

    def read(self, snapshot: Snapshot) -> DataFrame:
        """Return non-deleted records, each with the ``update_id`` of its last change, if any."""
        return self._live(snapshot.read(self.name))

    def backlog(
        self, snapshot: Snapshot, changelog_df: DataFrame
    ) -> PendingChanges | None:
        """Return changelog entries added or corrected since the last run, or None if unchanged.

        Update ids follow arrival order, so this is normally everything above the high-water mark.
        If any value at or below that mark has changed, the full changelog is replayed. Updates
        removed from the changelog stay applied. Raises ``ValueError`` if a correction cannot be
        applied.
        """
        progress_key = f"{self.name} log"
        update_id = col("update_id")
        last_id, last_checksum = snapshot.progress.get(progress_key, (None, None))
        was_seen = lit(False) if last_id is None else update_id <= last_id
        seen_expr, full_expr = (
            checksum(changelog_df.columns, cond) for cond in (was_seen, lit(True))
        )
        seen_checksum, *checkpoint = changelog_df.agg(
            seen_expr, F.max(update_id), full_expr
        ).first()
        if checkpoint == [last_id, last_checksum]:
            return None
        is_pending = ~was_seen if seen_checksum == last_checksum else lit(True)
        if self.name in snapshot:
            self._check_corrections(
                snapshot.read(self.name).filter(is_pending), changelog_df
            )
        return PendingChanges(
            changelog_df.filter(is_pending), {progress_key: checkpoint}
        )

    def apply(self, txn: Transaction, updates_df: DataFrame) -> ChangeDelta:
        """Upsert the latest update per id, replacing all its stored rows unless they are newer."""
        key = self.feed.id
        incoming_df = self._as_stored(updates_df)
        version = struct(*CHANGE_ORDER_COLUMNS)
        row = struct(*incoming_df.columns)
        stored_version = struct(
            *[f"stored.{column}" for column in CHANGE_ORDER_COLUMNS]
        )
        matched_df = txn.matching(self.name, incoming_df.select(key))
        versioned_df = matched_df.filter(all_not_null("update_id"))
        # Both sides of this join have at most one row per id.
        upserts_df = materialize(
            get_latest_changes(incoming_df, key)
            .join(versioned_df.select(key, row.alias("stored")), key, "left")
            .filter(
                isnull("stored")
                | ((version >= stored_version) & (row != col("stored")))
            )
            .select(*incoming_df.columns)
        )
        txn.upsert(self.name, upserts_df, [key])
        superseded_df = skew_safe_join(
            matched_df, upserts_df.select(key), key, "left_semi", null_safe=True
        )
        return ChangeDelta(
            removed=self._live(superseded_df), added=self._live(upserts_df)
        )

    @property
    def _columns(self) -> list[str]:
        columns = (self.feed.id, *self.only) if self.only else self.feed.columns
        return [self.feed.staged_name(column) for column in columns]

    def _as_stored(self, updates_df: DataFrame) -> DataFrame:
        return updates_df.withColumnsRenamed(dict(self.feed.renames)).select(
            *self._columns,
            *CHANGE_ORDER_COLUMNS,
            labels.is_delete().alias("is_deleted"),
        )

    def _check_corrections(self, stored_df: DataFrame, changelog_df: DataFrame) -> None:
        """Raise ``ValueError`` if the changelog would leave any stored row incorrect.

        An update reassigned to another key or an earlier timestamp cannot be rolled back, because
        the values it overwrote are lost. An update logged with conflicting values is ambiguous.
        """
        key = self.feed.id
        version = struct(*CHANGE_ORDER_COLUMNS)
        applied_df = stored_df.filter(all_not_null("update_id")).select(
            key, *CHANGE_ORDER_COLUMNS
        )
        if applied_df.isEmpty():
            return
        replayed_df = skew_safe_join(
            applied_df, changelog_df.select("update_id"), "update_id", "left_semi"
        )
        variant_counts_df = (
            self._as_stored(changelog_df)
            .distinct()
            .groupBy(key, *CHANGE_ORDER_COLUMNS)
            .count()
        )
        latest_df = get_latest_changes(variant_counts_df, key).select(
            key, version.alias("latest"), "count"
        )
        is_reassigned = isnull("latest") | (col("latest") < version)
        is_ambiguous = (col("latest") == version) & (col("count") > 1)
        if (
            conflict := skew_safe_join(replayed_df, latest_df, key, null_safe=True)
            .filter(is_reassigned | is_ambiguous)
            .first()
        ):
            raise ValueError(
                f"update {conflict.update_id} is stored in {self.name!r}, but the log now has it "
                f"under another {key}, at an earlier time or with conflicting values; "
                "load a consistent log into a new target"
            )

    def _live(self, df: DataFrame) -> DataFrame:
        return df.filter(~col("is_deleted")).select(*self._columns, "update_id")


def get_latest_changes(updates_df: DataFrame, *keys: str) -> DataFrame:
    """Return the latest change per key, breaking timestamp ties by highest ``update_id``."""
    return first_per_key(
        updates_df, keys, [desc(column) for column in CHANGE_ORDER_COLUMNS]
    )


def apply_changelog(
    staged_df: DataFrame, updates_df: DataFrame, feed: Feed
) -> DataFrame:
    """Apply a full changelog to a feed's staged rows and materialize the result for reuse."""
    unchanged_df = skew_safe_join(
        staged_df, updates_df.select(feed.id), feed.id, "left_anti"
    )
    latest_df = get_latest_changes(updates_df, feed.id).filter(~labels.is_delete())
    latest_df = latest_df.withColumnsRenamed(dict(feed.renames)).select(
        *staged_df.columns
    )
    return materialize(latest_df.unionByName(unchanged_df))


def iter_update_batches(updates_df: DataFrame, num_batches: int) -> Iterator[DataFrame]:
    """Yield the full changelog in consecutive ``update_id`` ranges, i.e. in arrival order."""
    if num_batches < 1:
        raise ValueError("there must be at least one batch")
    min_id, max_id = updates_df.agg(F.min("update_id"), F.max("update_id")).first()
    if min_id is None:
        return
    range_size = (max_id - min_id) // num_batches + 1
    for start in range(min_id, max_id + 1, range_size):
        yield updates_df.filter(
            col("update_id").between(start, min(start + range_size - 1, max_id))
        )
