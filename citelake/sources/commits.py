"""Atomic multi-table commits over append-only, merge-on-read Parquet tables.

A base commit contains full tables. A subsequent delta commit contains only the rows for the keys it
replaces. A commit becomes visible once its empty marker file exists, so readers never see a partial
write and a crash leaves the previous state intact. Assumes a single writer at a time.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, inline, lit

from citelake import files
from citelake.functions.slots import IS_SAMPLE_COL, POSITION_COL
from citelake.sources import keyed

# Beyond this many deltas, faster reads outweigh the cost of compacting the latest commits.
MAX_DELTAS = 16
# Include an older commit in a compaction only once later commits total at least this fraction of its size.
_FOLD_SHARE = 0.25
# Broadcast the replaced keys if their size on disk is within this limit (about a million keys).
_MAX_BROADCAST_BYTES = 10 << 20


@dataclass(frozen=True)
class Commit:
    """A commit that supersedes earlier ones numbered ``since`` or higher: all for a base, none for a plain delta."""

    spark: SparkSession
    folder: str
    number: int
    since: int

    @property
    def is_base(self) -> bool:
        return self.since == 0

    def write(
        self,
        table: str,
        rows: DataFrame,
        key: Column | None = None,
        folders: int = 1,
        inline_col: str | None = None,
    ) -> DataFrame:
        """Write a table to this commit and read it back. If ``key`` is given, optimize the layout for key lookups."""
        path = files.join(self.folder, table)
        versioned_df = rows.withColumn("_commit", lit(self.number))
        if key is None:
            versioned_df.write.parquet(path)
        else:
            keyed.write(versioned_df, path, key, folders, inline_col)
            rows = (
                rows
                if inline_col is None
                else rows.select("*", inline(inline_col)).drop(inline_col)
            )
        return keyed.read(
            self.spark, [path], rows.drop(POSITION_COL, IS_SAMPLE_COL).schema.toDDL()
        )

    def mark(self, flag: str) -> None:
        files.touch(self.spark, files.join(self.folder, flag))

    def is_marked(self, flag: str) -> bool:
        return files.exists(self.spark, files.join(self.folder, flag))


@dataclass(frozen=True)
class Snapshot:
    """A view of consecutive commits, usually a base and its deltas, isolated from later commits."""

    commits: tuple[Commit, ...]

    def due_for_folding(self) -> "Snapshot | None":
        """Return the latest commits if compaction is due, else None. Small updates never trigger a base rewrite."""
        if len(self.commits) <= MAX_DELTAS:
            return None
        sizes = [files.size(commit.spark, commit.folder) for commit in self.commits]
        start_indices = (
            i
            for i, size in enumerate(sizes)
            if sum(sizes[i + 1 :]) >= _FOLD_SHARE * size
        )
        return Snapshot(self.commits[next(start_indices, -2) :])

    def rows(
        self, table: str, schema: str, wanted: DataFrame | None = None
    ) -> DataFrame:
        """Read the table from all commits, including the ``_commit`` column.

        If ``wanted`` is given, the result contains all rows for those keys but may also contain others.
        """
        paths = [files.join(commit.folder, table) for commit in self.commits]
        schema = f"{schema}, _commit int"
        if wanted is None:
            return keyed.read(self.commits[0].spark, paths, schema)
        return keyed.look_up(paths, schema, wanted)

    def stored_bytes(self, table: str) -> int:
        return sum(
            files.size(commit.spark, files.join(commit.folder, table))
            for commit in self.commits
        )

    def current(
        self,
        table: str,
        schema: str,
        key: str,
        keys_table: str | None = None,
        wanted: DataFrame | None = None,
    ) -> DataFrame:
        """Return the :meth:`rows` that have not been superseded.

        A row is superseded if its ``key`` appears in a later commit's ``keys_table`` (``table`` by default).
        """
        df = self.rows(table, schema, wanted)
        columns = df.drop("_commit").columns
        if len(self.commits) > 1:
            deltas = Snapshot(self.commits[1:])
            changed_keys = deltas.rows(keys_table or table, f"{key} string").toDF(
                "_key", "_changed"
            )
            if keys_table and deltas.stored_bytes(keys_table) <= _MAX_BROADCAST_BYTES:
                changed_keys = broadcast(changed_keys)
            is_superseded = (col(key) == col("_key")) & (
                col("_commit") < col("_changed")
            )
            df = df.join(changed_keys, is_superseded, "left_anti")
        return df.select(*columns)


class CommitLog:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def snapshot(self) -> Snapshot | None:
        """Return the current snapshot, or None if there is no base commit yet."""
        active_commits: list[Commit] = []
        for commit in self._commits():
            active_commits = [
                *(
                    earlier
                    for earlier in active_commits
                    if earlier.number < commit.since
                ),
                commit,
            ]
        return (
            Snapshot(tuple(active_commits))
            if active_commits and active_commits[0].is_base
            else None
        )

    @contextmanager
    def commit(
        self, is_base: bool = False, folding: Snapshot | None = None
    ) -> Iterator[Commit]:
        """Yield a new commit to write tables to. It becomes visible only if the block succeeds."""
        number = max((commit.number for commit in self._commits()), default=0) + 1
        since = 0 if is_base else folding.commits[0].since if folding else number
        name = f"{number:09d}-{since:09d}-{uuid.uuid4().hex[:12]}"
        yield self._commit(name)
        files.touch(self.spark, files.join(self.root, "commits", name))

    def unused_folders(self) -> list[str]:
        """List folders of superseded or incomplete commits, for the caller to delete once no readers use them."""
        snapshot = self.snapshot()
        active_folders = (
            {commit.folder for commit in snapshot.commits} if snapshot else set()
        )
        names = files.list_names(self.spark, files.join(self.root, "data"))
        return [
            folder
            for name in names
            if (folder := self._commit(name).folder) not in active_folders
        ]

    def _commits(self) -> list[Commit]:
        return [
            self._commit(name)
            for name in files.list_names(self.spark, files.join(self.root, "commits"))
        ]

    def _commit(self, name: str) -> Commit:
        number, since, _ = name.split("-")
        return Commit(
            self.spark, files.join(self.root, "data", name), int(number), int(since)
        )
