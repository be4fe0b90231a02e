"""A versioned Parquet table that commits each batch id exactly once.

Plain Parquet has no MERGE, and rewriting a large table for every small batch is too slow. Each
batch is therefore written to its own directory and is committed once Spark writes the success
marker. Partial writes are invisible, replayed batches are detected by id, and a DataFrame stays
pinned to the version it was read at. Concurrent writers are not supported.
"""

import math
import re
import uuid
from bisect import bisect_right
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from itertools import chain
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelrank.operators.joins import skew_join
from reelrank.storage import list_complete_subfolders, escape_glob, size_bytes

Transform = Callable[[DataFrame], DataFrame]

# Compact changes into a new snapshot once they reach this fraction of the last snapshot's size.
# This keeps the rewrite cost proportional to the volume of ingested data.
COMPACTION_RATIO = 0.1
# Approximate cap on the uncompacted batches a reader has to open, regardless of their size.
MOST_PENDING_BATCHES = 1024

_BATCH_NAME_PATTERN = r"[A-Za-z0-9_-]+"
_FOLDER_NAME_PATTERN = re.compile(
    rf"([0-9]+)\.(snapshot|changes|bundle)\.({_BATCH_NAME_PATTERN})\.[0-9a-f]+"
)


class _Commit(NamedTuple):
    version: int
    kind: str
    batch: str
    folder: str

    @property
    def span(self) -> int:
        """The number of versions this commit covers, up to and including its own."""
        return (
            self.version - int(self.batch.split("-")[1]) + 1
            if self.kind == "bundle"
            else 1
        )


@dataclass(frozen=True)
class BatchTable:
    """A table at `path`, made up of its latest snapshot and subsequent change batches.

    Without `merge`, batches are appended. Every `compact_every` batches are compacted into one
    bundle directory, and bundles are compacted the same way, so reads open few directories as
    the history grows. With `merge`, all stored rows for each changed `key` are passed to that
    function on read. Its result must not depend on how the input was split or previously merged.
    Rows for unchanged keys are never regrouped.
    """

    spark: SparkSession
    path: str
    schema: StructType | str
    key: Sequence[str] = ()
    merge: Transform | None = None
    compact_every: int = 16
    _known: list[_Commit] = field(
        default_factory=list, init=False, repr=False, compare=False
    )

    def add(self, batch_id: str | int, changes_df: DataFrame) -> None:
        """Commit a batch of changes. No-op if `batch_id` is already committed."""
        if not self._commit("changes", batch_id, changes_df):
            return
        if not self.merge:
            self._bundle()
        elif self._is_compaction_due():
            self.compact()

    def replace(self, batch_id: str | int, df: DataFrame) -> None:
        """Replace the table contents with `df`. No-op if `batch_id` is already committed."""
        self._commit("snapshot", batch_id, df)

    def compact(self) -> None:
        """Compact all changes into a new snapshot, so reads need only a plain scan."""
        self.replace(f"compacted-{self.version()}", self.read())

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of `version`, or the latest version by default."""
        snapshot, changes = self._live(version)
        if not (self.merge and changes):
            return self._scan(snapshot + changes)
        changes_df = self._scan(changes)
        if not snapshot:
            return self._merged(changes_df)
        snapshot_df = self._scan(snapshot)
        changed_keys = changes_df.select(*self.key)
        matched_df = skew_join(snapshot_df, changed_keys, self.key, "left_semi")
        unmatched_df = skew_join(snapshot_df, changed_keys, self.key, "left_anti")
        return self._merged(changes_df.unionByName(matched_df)).unionByName(
            unmatched_df
        )

    def read_subset(self, filter_fn: Transform) -> DataFrame:
        """Read a subset of the current rows, applying `filter_fn` before the merge.

        If `filter_fn` keeps a stored row, it must also keep any rows that supersede it.
        """
        snapshot, changes = self._live()
        return self._merged(filter_fn(self._scan(snapshot + changes)))

    def read_batch(self, batch_id: str | int) -> DataFrame:
        """Read the rows written by a single batch."""
        return self._scan(
            [commit for commit in self._commits() if commit.batch == str(batch_id)]
        )

    def batches(self) -> list[str]:
        """Return the ids of all committed batches, oldest first."""
        return [commit.batch for commit in self._commits() if commit.kind != "bundle"]

    def version(self) -> int:
        """Return the current version, which is 0 for a new table and increases with each write."""
        return max((commit.version for commit in self._commits()), default=0)

    def superseded_folders(self) -> list[str]:
        """Return directories superseded by a later snapshot or bundle, for retention cleanup.

        Their success markers record which batches were committed, and must be retained for as
        long as those batches could be redelivered.
        """
        live_commits = set(chain(*self._live()))
        return [
            commit.folder for commit in self._commits() if commit not in live_commits
        ]

    def _merged(self, df: DataFrame) -> DataFrame:
        return (self.merge(df) if self.merge else df).select(self._struct().names)

    def _commit(self, kind: str, batch_id: str | int, df: DataFrame) -> bool:
        if not re.fullmatch(_BATCH_NAME_PATTERN, str(batch_id)):
            raise ValueError(
                f"batch name {batch_id!r} may hold only letters, digits, '_' and '-'"
            )
        commits = self._commits()
        if any(commit.batch == str(batch_id) for commit in commits):
            return False
        version = commits[-1].version + 1 if commits else 1
        attempt_id = uuid.uuid4().hex[:8]
        commit_dir = f"{self.path}/{version:010d}.{kind}.{batch_id}.{attempt_id}"
        df.to(self._struct()).write.parquet(commit_dir)
        return True

    def _commits(self) -> list[_Commit]:
        """Return all commits. Once the listing is cached, only probe for subsequent versions."""
        if not self._known:
            self._known.extend(self._find_commits(prefix=""))
        while self._known and (
            new_commits := self._find_commits(f"{self._known[-1].version + 1:010d}.")
        ):
            self._known.extend(new_commits)
        return self._known

    def _find_commits(self, prefix: str) -> list[_Commit]:
        matches = map(
            _FOLDER_NAME_PATTERN.fullmatch,
            list_complete_subfolders(self.spark, self.path, prefix),
        )
        return [
            _Commit(int(match[1]), match[2], match[3], f"{self.path}/{match[0]}")
            for match in matches
            if match
        ]

    def _live(self, version: int | None = None) -> tuple[list[_Commit], list[_Commit]]:
        """Return the latest snapshot, if any, and the commits after it, as of `version`."""
        commits, changes = self._commits(), []
        version = math.inf if version is None else version
        while index := bisect_right(commits, version, key=attrgetter("version")):
            commit = commits[index - 1]
            if commit.kind == "snapshot":
                return [commit], changes[::-1]
            changes.append(commit)
            version = commit.version - commit.span
        return [], changes[::-1]

    def _bundle(self) -> None:
        """Repeatedly bundle the latest `compact_every` commits while they are in the same tier."""
        while (
            len(recent_commits := self._live()[1][-self.compact_every :])
            == self.compact_every
        ):
            if recent_commits[0].span > recent_commits[-1].span:
                return
            first_version = recent_commits[0].version - recent_commits[0].span + 1
            self._commit(
                "bundle",
                f"versions-{first_version}-{recent_commits[-1].version}",
                self._scan(recent_commits),
            )

    def _is_compaction_due(self) -> bool:
        snapshot, changes = self._live()
        if len(changes) % self.compact_every:
            return False
        if len(changes) >= MOST_PENDING_BATCHES:
            return True
        return self._size(changes) >= COMPACTION_RATIO * self._size(snapshot)

    def _size(self, commits: list[_Commit]) -> int:
        return sum(size_bytes(self.spark, commit.folder) for commit in commits)

    def _struct(self) -> StructType:
        return (
            StructType.fromDDL(self.schema)
            if isinstance(self.schema, str)
            else self.schema
        )

    def _scan(self, commits: list[_Commit]) -> DataFrame:
        if not commits:
            return self.spark.createDataFrame([], self.schema).limit(0)
        paths = (escape_glob(commit.folder) for commit in commits)
        return self.spark.read.schema(self.schema).parquet(*paths)
