"""Staged writes that replace published data only once the new version is complete.

Spark's overwrite mode clears the target before writing, so a failed write loses the existing data. Instead, the new
version is written to a hidden staging directory next to the target and swapped in with two renames. The old version is
backed up under `_replaced/<name>/` in the same parent, where it can be restored or left to a retention policy.
"""

import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from siteledger.sources import files

REPLACED = "_replaced"

_UNPARTITIONED = ("",)


@contextmanager
def staged(
    spark: SparkSession, path: str, parts: Sequence[str] = _UNPARTITIONED
) -> Iterator[str]:
    """Yield a staging path whose contents replace `path` if the `with` block succeeds.

    If `parts` is given, only those subdirectories are replaced, and all are rolled back if a move fails. Any that the
    block did not write are removed from `path`.
    """
    parent, name = files.split_path(spark, path)
    version = f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex}"
    staging_dir = f"{parent}/_draft-{version}"
    staging_path = f"{staging_dir}/new"
    backup_path = f"{parent}/{REPLACED}/{name}/{version}"
    try:
        yield staging_path
        moves = (path, backup_path), (staging_path, path)
        _move_with_rollback(
            spark,
            (
                (f"{source}/{part}", f"{target}/{part}")
                for part in parts
                for source, target in moves
            ),
        )
    finally:
        files.remove_temp_dir(spark, staging_dir)


def _move_with_rollback(spark: SparkSession, moves: Iterable[tuple[str, str]]) -> None:
    """Move each existing source to its target, rolling back completed moves if one fails."""
    with ExitStack() as rollback:
        for source, target in moves:
            if files.exists(spark, source):
                files.move(spark, source, target)
                rollback.callback(files.move, spark, target, source)
        rollback.pop_all()
