"""File system utilities that resolve paths through the Spark session's Hadoop configuration."""

import re
from collections.abc import Iterable
from contextlib import closing

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

_WILDCARD_PATTERN = re.compile(r"[*?\[\]{}]")


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return `path` as a URI with scheme and authority, so it resolves the same way on every node."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def resolve_worker_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a qualified URI for Python workers. Supports local or mounted disks, HDFS, S3, GCS and Azure."""
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def split_path(spark: SparkSession, path: str) -> tuple[str, str]:
    """Split `path` into its qualified parent directory and base name."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    qualified_path = fs.makeQualified(hadoop_path)
    return qualified_path.getParent().toString(), qualified_path.getName()


def get_base_dir(spark: SparkSession, path: str) -> str:
    """Return the URI of the directory containing all files matched by a directory, glob pattern or file path."""
    prefix = _WILDCARD_PATTERN.split(path, maxsplit=1)[0]
    if prefix != path or is_file(spark, path):
        prefix, _ = split_path(spark, f"{prefix}_")
    return get_qualified_uri(spark, prefix).rstrip("/")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters, including brackets and braces, so `path` matches literally."""
    return _WILDCARD_PATTERN.sub(r"\\\g<0>", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def has_content(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a file or a non-empty directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.listStatusIterator(hadoop_path).hasNext()


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches the glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def list_visible_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, excluding those Spark treats as hidden."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the `path` of every input file, including empty ones the scan skips. The list stays in the JVM."""
    spark = df.sparkSession
    paths = getattr(spark._jvm, "scala.collection.immutable.ArraySeq").unsafeWrapArray(
        df._jdf.inputFiles()
    )
    string_encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(paths, string_encoder).toDF(), spark
    ).toDF("path")


def list_committed_dirs(spark: SparkSession, parent: str) -> list[str]:
    """Return the sorted names of the subdirectories of `parent` that have a `_SUCCESS` marker."""
    fs, hadoop_path = _get_filesystem_and_path(spark, f"{parent}/*/_SUCCESS")
    return sorted(
        marker.getPath().getParent().getName()
        for marker in fs.globStatus(hadoop_path) or ()
    )


def get_mtime_and_size(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the modification time and total size in bytes of `path`, used to detect whether it was replaced."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).getModificationTime(), get_total_bytes(
        spark, path
    )


def get_total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small UTF-8 file, or return None if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def read_head(spark: SparkSession, path: str, size: int) -> bytes:
    """Read the first `size` bytes of a file, decompressing it if its extension matches a compression codec."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    codec_factory = getattr(
        spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )(fs.getConf())
    codec = codec_factory.getCodec(hadoop_path)
    raw_stream = fs.open(hadoop_path)
    with closing(
        codec.createInputStream(raw_stream) if codec else raw_stream
    ) as stream:
        return bytes(stream.readNBytes(size))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def concatenate_files(
    spark: SparkSession, pieces: Iterable[tuple[str, int]], path: str
) -> None:
    """Concatenate files into a new file. `pieces` holds (source path, starting byte offset) pairs."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    # Skip the checksum sidecar for local files, or Hadoop would refuse to read them after an external edit.
    target_fs = fs.getRawFileSystem() if fs.getScheme() == "file" else fs
    with closing(target_fs.create(hadoop_path, False)) as output_stream:
        for source_path, offset in pieces:
            with closing(
                fs.open(_get_filesystem_and_path(spark, source_path)[1])
            ) as input_stream:
                input_stream.seek(offset)
                input_stream.transferTo(output_stream)


def move(spark: SparkSession, path: str, to: str) -> None:
    """Move a file or directory within one file system. The destination must not exist."""
    (fs, source), (_, target) = _get_filesystem_and_path(
        spark, path
    ), _get_filesystem_and_path(spark, to)
    fs.mkdirs(target.getParent())
    if fs.exists(target) or not fs.rename(source, target):
        raise OSError(f"{path} cannot be moved to {to}")


def remove_temp_dir(spark: SparkSession, own_folder: str) -> None:
    """Recursively delete a randomly named temporary directory created by this run."""
    fs, hadoop_path = _get_filesystem_and_path(spark, own_folder)
    fs.delete(hadoop_path, True)
