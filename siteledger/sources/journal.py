"""A per-task journal that incrementally persists rows that would cost money to fetch again.

Spark discards the output of a failed task, but the journal survives: every few seconds the task atomically adds a
small JSON Lines file. Retried tasks and restarted jobs both read the journal first.
"""

import json
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyarrow.fs import FileSelector, FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from siteledger.sources import files


@dataclass(frozen=True)
class Journal:
    """A journal with one subdirectory per partition. A killed task loses at most `seconds_between_writes` of rows."""

    uri: str
    seconds_between_writes: float

    def is_reachable(self) -> bool:
        """Return whether the URI resolves to a file system that Python workers support."""
        try:
            files.resolve_worker_filesystem(self.uri)
        except (ValueError, OSError, NotImplementedError):
            return False
        return True

    def rows_of_task(self) -> Iterator[dict]:
        """Yield the rows persisted by previous attempts of the current task."""
        fs, task_dir = self._folder_of_task()
        for file_info in fs.get_file_info(FileSelector(task_dir, allow_not_found=True)):
            if file_info.extension == "json":
                with fs.open_input_stream(file_info.path) as stream:
                    yield from map(json.loads, stream.read().splitlines())

    @contextmanager
    def writer(self) -> Iterator[Callable[[dict], None]]:
        """Yield a function that appends a row to the task's journal. The buffer is flushed on exit, even on error."""
        (fs, task_dir), buffer, last_flush_time = (
            self._folder_of_task(),
            [],
            time.monotonic(),
        )
        fs.create_dir(task_dir)

        def flush() -> None:
            nonlocal last_flush_time
            base_path = f"{task_dir}/{uuid.uuid4().hex}"
            with fs.open_output_stream(f"{base_path}.draft") as stream:
                stream.write("\n".join(buffer).encode())
            fs.move(f"{base_path}.draft", f"{base_path}.json")
            buffer.clear()
            last_flush_time = time.monotonic()

        def append_row(row: dict) -> None:
            buffer.append(json.dumps(row, default=float))
            if time.monotonic() - last_flush_time >= self.seconds_between_writes:
                flush()

        try:
            yield append_row
        finally:
            if buffer:
                flush()

    def _folder_of_task(self) -> tuple[FileSystem, str]:
        fs, journal_dir = files.resolve_worker_filesystem(self.uri)
        return fs, f"{journal_dir}/{TaskContext.get().partitionId()}"


def read_journal(
    spark: SparkSession, journal_dir: str, schema: StructType
) -> DataFrame | None:
    """Read the journaled rows of all tasks, or return None if there are none."""
    pattern = f"{journal_dir}/*/*.json"
    return (
        spark.read.schema(schema).json(pattern)
        if files.glob_exists(spark, pattern)
        else None
    )
