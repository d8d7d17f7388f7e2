"""Read and write a tokenized corpus as a folder of seekable Zstandard files (see `seekable`), sorted by `doc_id`.

Documents are compressed before being range-partitioned by id, and each task streams its range into files.
Every task attempt uses unique file names, and only files listed in the folder's `manifest`, which Spark commits
last, belong to the corpus. A failed or speculative task can therefore leave an orphan file but not corrupt the corpus.
The folder must be on a file system that PyArrow can open: local or mounted, HDFS, S3, GCS or Azure.
"""

import re
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import count, groupby

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    isnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from siteledger.llm.batches import BATCH_BYTES, make_batch_udf
from siteledger.llm.ranges import range_bounds, range_index, count_equal_bounds
from siteledger.llm.seekable import SeekableReader, SeekableWriter
from siteledger.llm.tokens import ID_TYPE
from siteledger.operators.ordering import with_running_totals
from siteledger.operators.skew import lookup_join
from siteledger.session import materialize, get_shuffle_partitions
from siteledger.sources import files

# Sort key for null ids, so that they come first.
_NULL_ID_SENTINEL = -(2**63)

_FILE_STATS_COLUMNS = ("range", "part", "first_id", "last_id", "documents", "tokens")
_WRITE_RESULT_SCHEMA = pa.schema(
    {"file": pa.string(), **dict.fromkeys(_FILE_STATS_COLUMNS, pa.int64())}
)
_READ_RESULT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "start": pa.int64(), "ids": pa.binary()}
)


def write_token_files(
    tokenized: DataFrame,
    folder: str,
    id_bytes: int = 4,
    file_bytes: int = 2**28,
    level: int = 3,
) -> DataFrame:
    """Write the `ids` of each `doc_id` to a folder with no existing corpus, and return the manifest.

    Each token id takes `id_bytes` bytes (2 or 4); overflow raises an error. Files roll over after `file_bytes`. Rows
    with a duplicate `doc_id` are all written, by several tasks if the id is skewed. Null `doc_id` values sort first,
    null `ids` are stored as empty, and other columns are ignored. Empty input produces an empty manifest.

    The manifest lists each `file` with its `number`, `first_id`, `last_id`, `documents`, `tokens` and `start`, its
    token offset in the corpus.
    """
    spark = tokenized.sparkSession
    if id_bytes not in (2, 4):
        raise ValueError("A token id takes 2 or 4 bytes.")
    if files.exists(spark, _manifest_path(folder)):
        raise FileExistsError(f"{folder} already holds token files.")

    compress = make_batch_udf(
        partial(_compress, id_bytes=id_bytes, level=level), "binary"
    )
    frames = tokenized.select(
        col("doc_id").cast("long"), compress("ids").alias("frame")
    )
    write = partial(
        _write_range,
        uri=files.get_qualified_uri(spark, folder),
        id_bytes=id_bytes,
        file_bytes=file_bytes,
    )
    file_stats = materialize(
        _partition_by_range(frames).mapInArrow(
            write, from_arrow_schema(_WRITE_RESULT_SCHEMA)
        )
    )

    manifest = with_running_totals(
        file_stats, [], ["range", "part"], {"number": lit(1), "start": "tokens"}
    )
    zero_based = {"number": col("number") - 1, "start": col("start") - col("tokens")}
    manifest.withColumns(zero_based).drop("range", "part").write.parquet(
        _manifest_path(folder)
    )
    return spark.read.parquet(_manifest_path(folder))


def read_token_files(
    spark: SparkSession, folder: str, requested_ids: DataFrame | None = None
) -> DataFrame:
    """Read `doc_id`, `start` (the token offset in the corpus) and `ids`, optionally filtered to `requested_ids`.

    `requested_ids` has a `doc_id` column; nulls, duplicates and unknown ids are ignored. Only the files and frames
    that contain requested documents are read. A corrupt frame raises `CorruptTokenFile`.
    """
    manifest = spark.read.parquet(_manifest_path(folder))
    num_tasks = get_shuffle_partitions(manifest)
    if requested_ids is None:
        requests = manifest.repartitionById(
            num_tasks, col("number").cast("int")
        ).select("file", "start")
    else:
        matched = _join_manifest(
            requested_ids.select(col("doc_id").cast("long")).dropna().distinct(),
            manifest,
        )
        ordered = matched.repartitionByRange(
            num_tasks, "number", "doc_id"
        ).sortWithinPartitions("number", "doc_id")
        requests = ordered.select("file", "start", "doc_id")
    read = partial(_read_requests, uri=files.get_qualified_uri(spark, folder))
    return requests.mapInArrow(read, "doc_id long, start long, ids binary")


def _partition_by_range(frames: DataFrame) -> DataFrame:
    """Partition and sort the frames, one `range` per task. An id equal to several bounds is salted across them."""
    key = coalesce("doc_id", lit(_NULL_ID_SENTINEL))
    bounds = range_bounds(frames, key, get_shuffle_partitions(frames))
    salt = pmod(
        xxhash64("frame", spark_partition_id()),
        greatest(count_equal_bounds(key, bounds), lit(1)),
    )
    with_range = frames.withColumn(
        "range", (range_index(key, bounds) + salt).cast("int")
    )
    return with_range.repartitionById(len(bounds) + 1, "range").sortWithinPartitions(
        *frames.columns
    )


def _join_manifest(doc_ids: DataFrame, manifest: DataFrame) -> DataFrame:
    """Join each `doc_id` to the manifest row of every file whose id range contains it."""
    # Safe to collect: one number per file is smaller than the file listing Spark builds for any folder it reads.
    last_ids = sorted(
        last_id
        for (last_id,) in manifest.select(
            coalesce("last_id", lit(_NULL_ID_SENTINEL))
        ).collect()
    )
    first = range_index("doc_id", last_ids)
    numbered = doc_ids.withColumn(
        "number",
        explode(sequence(first, first + count_equal_bounds("doc_id", last_ids))),
    )
    joined = lookup_join(
        numbered.withColumn("number", col("number").cast("long")),
        manifest,
        ["number"],
        "inner",
    )
    return joined.where(isnull("first_id") | (col("first_id") <= col("doc_id")))


def _manifest_path(folder: str) -> str:
    return f"{folder}/manifest"


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def _compress(id_lists: pa.Array, id_bytes: int, level: int) -> pa.Array:
    compressor = zstandard.ZstdCompressor(
        level=level, write_checksum=True, write_content_size=True
    )

    def compress_ids(packed: bytes | None) -> bytes:
        ids = np.frombuffer(packed or b"", ID_TYPE)
        if int(ids.max(initial=0)) >> 8 * id_bytes:
            raise ValueError(f"The token id {ids.max()} does not fit {id_bytes} bytes.")
        return compressor.compress(ids.astype(f"<u{id_bytes}").tobytes())

    return pa.array(map(compress_ids, id_lists.to_pylist()), pa.binary())


def _write_range(
    batches: Iterator[pa.RecordBatch], uri: str, id_bytes: int, file_bytes: int
) -> Iterator[pa.RecordBatch]:
    fs, folder = _resolve_filesystem(uri)
    rows = (row for batch in batches for row in batch.to_pylist())
    row, part_numbers = next(rows, None), count()
    while row:
        position = {
            "range": row["range"],
            "part": next(part_numbers),
            "first_id": row["doc_id"],
        }
        file_name = f"tokens-{row['doc_id'] or 0:020}-{uuid.uuid4().hex}.zst"
        fs.create_dir(folder)
        with fs.open_output_stream(
            f"{folder}/{file_name}", compression=None, buffer_size=2**20
        ) as stream:
            writer = SeekableWriter(stream, id_bytes)
            while row and (not writer.doc_ids or writer.size < file_bytes):
                writer.add(row["doc_id"], row["frame"])
                row = next(rows, None)
            writer.finish()
        stats = {
            "last_id": writer.doc_ids[-1],
            "documents": len(writer.doc_ids),
            "tokens": writer.tokens,
        }
        yield pa.RecordBatch.from_pylist(
            [{"file": file_name, **position, **stats}], _WRITE_RESULT_SCHEMA
        )


def _read_requests(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    fs, folder = _resolve_filesystem(uri)
    rows = (row for batch in batches for row in batch.to_pylist())
    for (file_name, start), requests in groupby(
        rows, lambda row: (row["file"], row["start"])
    ):
        with fs.open_input_file(f"{folder}/{file_name}") as file:
            reader = SeekableReader(file, file_name)
            frame_indices = _requested_frames(reader, requests)
            for _, chunk in groupby(
                frame_indices,
                lambda i: reader.starts[i] * ID_TYPE.itemsize // BATCH_BYTES,
            ):
                chunk = list(chunk)
                doc_ids = [reader.doc_ids[i] for i in chunk]
                ids = [reader.read(i).astype(ID_TYPE).tobytes() for i in chunk]
                yield pa.record_batch(
                    [doc_ids, start + reader.starts[chunk], ids],
                    schema=_READ_RESULT_SCHEMA,
                )


def _requested_frames(
    reader: SeekableReader, requests: Iterable[dict]
) -> Iterator[int]:
    doc_ids = reader.doc_ids
    null_count = reader.doc_ids.count(None)
    for request in requests:
        if "doc_id" in request:
            yield from range(
                *(
                    find(doc_ids, request["doc_id"], null_count)
                    for find in (bisect_left, bisect_right)
                )
            )
        else:
            yield from range(len(doc_ids))
