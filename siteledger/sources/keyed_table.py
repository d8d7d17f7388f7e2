"""Merge-on-read upserts and deletes on plain Parquet.

A table is a directory of numbered commits: a snapshot, followed by one delta of changed rows per merge. The
cost of a merge therefore scales with its changes, not with the table size. A commit is visible only once it has
a `_SUCCESS` marker, so an interrupted job leaves the previous state readable. Concurrent writers are not
supported. Commits are never deleted; those before the latest snapshot can be left to a retention policy.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.types import StructField, StructType

from siteledger.operators.picks import first_per_key
from siteledger.sources import files
from siteledger.sources.schemas import BOOLEAN, UnknownLayoutError
from siteledger.sources.staging import staged
from siteledger.sources.tables import create_empty_df

DELETED_COLUMN = "deleted"

# Every MERGES_PER_REVIEW merges, compact into a new snapshot if the deltas have reached this fraction of the last
# snapshot's size. Snapshots thus grow geometrically, keeping their total cost to a small multiple of the deltas.
MERGES_PER_REVIEW = 32
SNAPSHOT_THRESHOLD_RATIO = 0.5


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per primary key. The `keys` columns must not be null."""

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]

    def exists(self) -> bool:
        """Return whether the table has a committed snapshot."""
        return bool(self._current_folders())

    def checked(self) -> "KeyedTable":
        """Validate that a committed snapshot with the expected columns exists, and return this table."""
        commit_dirs = self._current_folders()
        if (
            not commit_dirs
            or self.spark.read.parquet(commit_dirs[0]).columns
            != self._stored_schema().names
        ):
            raise UnknownLayoutError(
                f"{self.path} holds no finished table of {', '.join(self.schema.names)}"
            )
        return self

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table by writing `df` as a new snapshot."""
        self._write(df, "snapshot")

    def merge(self, changes_df: DataFrame) -> DataFrame:
        """Upsert one row per key and return the upserted rows as stored. Rows with `deleted` true delete their key."""
        commit_dirs = self._current_folders()
        new_dir = self._write(changes_df, "changes" if commit_dirs else "snapshot")
        if commit_dirs and len(commit_dirs) % MERGES_PER_REVIEW == 0:
            snapshot_bytes, *delta_bytes = (
                files.get_total_bytes(self.spark, path)
                for path in (*commit_dirs, new_dir)
            )
            if sum(delta_bytes) >= SNAPSHOT_THRESHOLD_RATIO * snapshot_bytes:
                self.replace(self.read_with_deleted())
        return self._without_deleted(self._scan(new_dir))

    def read(self) -> DataFrame:
        """Read the current table state. Later merges do not affect the returned DataFrame."""
        return self._without_deleted(self.read_with_deleted())

    def read_with_deleted(self) -> DataFrame:
        """Return the latest row for each key, including tombstones and the `deleted` column."""
        commit_dirs = self._current_folders()
        if len(commit_dirs) < 2:
            return (
                self._scan(*commit_dirs)
                if commit_dirs
                else create_empty_df(self.spark, self._stored_schema())
            )
        snapshot_df = self._scan(commit_dirs[0])
        changes_df = self._scan(*commit_dirs[1:])
        changes_with_path_df = changes_df.withColumn(
            "_file", col("_metadata.file_path")
        )
        latest_df = first_per_key(
            changes_with_path_df, self.keys, [desc("_file")]
        ).drop("_file")
        return latest_df.unionByName(
            snapshot_df.join(changes_df, list(self.keys), "left_anti")
        )

    def _stored_schema(self) -> StructType:
        return StructType([*self.schema, StructField(DELETED_COLUMN, BOOLEAN)])

    def _scan(self, *commit_dirs: str) -> DataFrame:
        return self.spark.read.schema(self._stored_schema()).parquet(*commit_dirs)

    def _without_deleted(self, df: DataFrame) -> DataFrame:
        return df.filter(~col(DELETED_COLUMN)).select(*self.schema.names)

    def _current_folders(self) -> list[str]:
        """Return the directories of the latest snapshot and all subsequent deltas."""
        names = files.list_committed_dirs(self.spark, self.path)
        snapshot_idxs = [
            idx for idx, name in enumerate(names) if name.endswith("-snapshot")
        ]
        return [
            f"{self.path}/{name}"
            for name in names[max(snapshot_idxs, default=len(names)) :]
            if name[0].isdigit()
        ]

    def _write(self, df: DataFrame, kind: str) -> str:
        versions = [
            int(path.rpartition("/")[2].partition("-")[0])
            for path in self._current_folders()
        ]
        commit_dir = f"{self.path}/{max(versions, default=0) + 1:010d}-{kind}"
        is_deleted = (
            col(DELETED_COLUMN)
            if DELETED_COLUMN in df.columns
            else lit(False).alias(DELETED_COLUMN)
        )
        with staged(self.spark, commit_dir) as staging_path:
            df.select(*self.schema.names, is_deleted).write.parquet(staging_path)
        return commit_dir
