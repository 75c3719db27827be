"""A keyed Parquet table with atomic commits."""

from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, max_by

from haulcast.sources.files import ZSTD_PARQUET_OPTIONS, Location
from haulcast.sources.literals import create_empty_df
from haulcast.sources.schemas import Columns, to_ddl


class _Commit(NamedTuple):
    """A completed write. A snapshot supersedes all commits numbered `covers` or lower."""

    number: int
    covers: int | None
    folder: str

    @classmethod
    def parse(cls, marker: str) -> "_Commit":
        number, covers, folder = marker.split("_")
        return cls(int(number), int(covers) if covers else None, folder)

    @property
    def marker(self) -> str:
        return f"{self.number:010d}_{self.covers if self.is_snapshot else ''}_{self.folder}"

    @property
    def is_snapshot(self) -> bool:
        return self.covers is not None


class StoredTable:
    """A merge-on-read table: a snapshot plus subsequent deltas, each in its own directory.

    A write is committed once its empty marker file exists in `_commits`, and files are never
    overwritten. An interrupted write therefore leaves the table unchanged, and the cost of an
    upsert is proportional to the rows it changes. Concurrent writes to disjoint keys are safe.

    Args:
        key: Primary key columns. A table without a key only supports full overwrites.
        divide_by: Partition columns for each write. Spark writes nulls and empty strings to the
            same partition, so null strings in these columns are read back as empty strings.
        compact_after: Number of deltas after which an upsert triggers compaction. Use None for
            large tables and call `compact` from a separate job.
    """

    def __init__(
        self,
        location: Location,
        columns: Columns,
        key: Sequence[str] = (),
        divide_by: Sequence[str] = (),
        compact_after: int | None = 30,
    ) -> None:
        self.spark = location.spark
        self.location = location
        self.columns = columns
        self.key = list(key)
        self._divide_by = list(divide_by)
        self._compact_after = compact_after
        self._markers = location / "_commits"
        self._own_folders: set[str] = set()

    def exists(self) -> bool:
        return bool(self._live())

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._publish(self._write(self._rows(self._scan([]))), covers=0)

    def read(self) -> DataFrame:
        """Read the current rows. Later writes do not affect the returned DataFrame."""
        return self._resolve(self._live())

    def lookup(
        self,
        keys_df: DataFrame | None = None,
        where: Column | None = None,
        shrink: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Return the current rows that match the key columns in `keys_df` and satisfy `where`.

        Filters are applied before versions are merged, so looking up a few keys scans the table
        without shuffling it. As a result, `where` and `shrink` must retain every version of a
        requested row. `shrink` is applied last and may also encode the keys more compactly.
        """
        active_commits = self._live()
        matched_df = self._scan(active_commits)
        if where is not None:
            matched_df = matched_df.filter(where)
        if keys_df is not None:
            matched_df = matched_df.join(keys_df, keys_df.columns, "left_semi")
        if shrink is not None:
            matched_df = shrink(matched_df)
        return self._present(
            self._latest(matched_df) if len(active_commits) > 1 else matched_df
        )

    def upsert(self, df: DataFrame, remove: DataFrame | None = None) -> DataFrame:
        """Upsert `df` and delete the keys in `remove`. Keys must be unique across both inputs.

        Returns the upserted rows as stored.
        """
        delta_df = self._rows(df)
        if remove is not None:
            tombstones_df = remove.select(*self.key, lit(True).alias("_removed"))
            delta_df = delta_df.unionByName(tombstones_df, allowMissingColumns=True)
        commit = self._publish(self._write(delta_df), covers=None)
        if self._compact_after and len(self._live()) > self._compact_after:
            self.compact()
        return self._present(self._scan([commit]))

    def remove(self, keys_df: DataFrame) -> None:
        self.upsert(self._scan([]), remove=keys_df)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with `df`."""
        covers = self._last_number()
        self._publish(self._write(self._rows(df)), covers)

    def rewrite(self, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Rewrite the table by applying `transform`, preserving concurrent upserts."""
        while True:
            active_commits = self._live()
            covers = max((commit.number for commit in active_commits), default=0)
            folder = self._write(self._rows(transform(self._resolve(active_commits))))
            # Concurrent writers can pick the same commit number. Retry if a covered commit's
            # marker appeared after the read, since its rows are missing from this snapshot.
            if all(c in active_commits for c in self._live() if c.number <= covers):
                break
        self._publish(folder, covers)

    def compact(self) -> None:
        """Merge the deltas, if any, into a new snapshot."""
        if not all(commit.is_snapshot for commit in self._live()):
            self.rewrite(lambda df: df)

    def superseded_folders(self, retention: timedelta = timedelta(0)) -> list[str]:
        """Return the directories unused by any reader that started less than `retention` ago."""
        return [self._uri(commit.folder) for commit in self._superseded(retention)]

    def vacuum(self, retention: timedelta) -> list[str]:
        """Delete the `superseded_folders` written by this instance, along with their markers.

        A job never deletes data it did not write. Superseded directories from earlier jobs are
        returned instead, for the storage owner to expire.
        """
        for commit in self._superseded(retention):
            if commit.folder in self._own_folders:
                commit_dir = self.location / f"commit={commit.folder}"
                for target in (commit_dir, self._markers / commit.marker):
                    file_system, path = target.hadoop_handle()
                    file_system.delete(path, True)
        return self.superseded_folders(retention)

    def stored_rows(self) -> DataFrame:
        """Read every data file under the table location, including superseded ones."""
        dir_names = (
            name
            for name in self.location.names_descending()
            if name.startswith("commit=")
        )
        commits = [_Commit(0, None, name.removeprefix("commit=")) for name in dir_names]
        return self._scan(commits).select(*self.columns)

    def _superseded(self, retention: timedelta) -> list[_Commit]:
        commits = [_Commit.parse(marker) for marker in self._markers.names_descending()]
        now = datetime.now(UTC)
        eligible_cutoffs = (
            commit.covers
            for commit in commits
            if commit.is_snapshot
            and (
                not retention
                or now - (self._markers / commit.marker).modified_at() >= retention
            )
        )
        cutoff = next(eligible_cutoffs, 0)
        active_commits = self._live()
        existing_dirs = set(self.location.names_descending())
        return [
            commit
            for commit in commits
            if commit.number <= cutoff
            and commit not in active_commits
            and f"commit={commit.folder}" in existing_dirs
        ]

    def _live(self) -> list[_Commit]:
        """Return the active commits: the latest snapshot and the deltas it does not cover."""
        active_commits, cutoff = [], None
        for commit in map(_Commit.parse, self._markers.names_descending()):
            if cutoff is not None and commit.number <= cutoff:
                break
            if cutoff is None or not commit.is_snapshot:
                active_commits.append(commit)
            if cutoff is None:
                cutoff = commit.covers
        return active_commits

    def _last_number(self) -> int:
        marker = next(self._markers.names_descending(), None)
        return _Commit.parse(marker).number if marker else 0

    def _write(self, df: DataFrame) -> str:
        folder = f"{self._last_number() + 1:010d}-{uuid4().hex[:12]}"
        df.write.options(**ZSTD_PARQUET_OPTIONS).partitionBy(*self._divide_by).parquet(
            self._uri(folder)
        )
        self._own_folders.add(folder)
        return folder

    def _publish(self, folder: str, covers: int | None) -> _Commit:
        commit = _Commit(self._last_number() + 1, covers, folder)
        (self._markers / commit.marker).make_empty_file()
        return commit

    def _uri(self, folder: str) -> str:
        return (self.location / f"commit={folder}").uri

    def _rows(self, df: DataFrame) -> DataFrame:
        cast_exprs = [
            f"CAST({name} AS {dtype}) AS {name}" for name, dtype in self.columns.items()
        ]
        return df.selectExpr(*cast_exprs, "false AS _removed")

    def _scan(self, commits: Sequence[_Commit]) -> DataFrame:
        """Read the commits, adding a `_version` that is 0 for a snapshot and increases per delta."""
        columns = {**self.columns, "_removed": "boolean"}
        if not commits:
            return create_empty_df(self.spark, {**columns, "_version": "bigint"})
        reader = self.spark.read.schema(to_ddl({**columns, "commit": "string"}))
        reader = reader.option("basePath", self.location.uri)
        snapshot_folder = next(
            (commit.folder for commit in commits if commit.is_snapshot), ""
        )
        version_expr = f"if(commit = '{snapshot_folder}', 0, bigint(substring_index(commit, '-', 1)))"
        string_partition_cols = {
            name for name in self._divide_by if self.columns[name] == "string"
        }
        select_exprs = [
            f"nvl({name}, '') AS {name}" if name in string_partition_cols else name
            for name in self.columns
        ]
        stored_df = reader.parquet(*(self._uri(commit.folder) for commit in commits))
        return stored_df.selectExpr(
            *select_exprs, "_removed", f"{version_expr} AS _version"
        )

    def _resolve(self, active_commits: Sequence[_Commit]) -> DataFrame:
        snapshot_df = self._scan([c for c in active_commits if c.is_snapshot]).select(
            *self.columns
        )
        delta_commits = [commit for commit in active_commits if not commit.is_snapshot]
        if not delta_commits:
            return snapshot_df
        delta_df = self._scan(delta_commits)
        join_condition = [
            snapshot_df[name].eqNullSafe(delta_df[name]) for name in self.key
        ]
        latest_df = self._latest(delta_df) if len(delta_commits) > 1 else delta_df
        return snapshot_df.join(delta_df, join_condition, "left_anti").unionByName(
            self._present(latest_df)
        )

    def _latest(self, versions_df: DataFrame) -> DataFrame:
        value_cols = [
            name for name in (*self.columns, "_removed") if name not in self.key
        ]
        return versions_df.groupBy(*self.key).agg(
            *(max_by(name, "_version").alias(name) for name in value_cols)
        )

    def _present(self, df: DataFrame) -> DataFrame:
        return df.filter(~col("_removed")).select(*self.columns)
