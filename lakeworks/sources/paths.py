"""Path utilities for Hadoop-compatible file systems."""

from __future__ import annotations

import re
from contextlib import closing
from datetime import date
from fnmatch import fnmatchcase

from pyspark.sql import SparkSession

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists, without listing it."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_complete(spark: SparkSession, directory: str) -> bool:
    """Return whether the directory has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{directory}/_SUCCESS")


def list_child_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or ``[]`` if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not file_system.exists(hadoop_path):
        return []
    child_paths = _extract_status_paths(spark, file_system.listStatus(hadoop_path))
    return sorted(path.rpartition("/")[2] for path in child_paths)


def _extract_status_paths(spark: SparkSession, statuses) -> list[str]:
    """Extract the paths from a Java ``FileStatus`` array without a JVM round trip per entry."""
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    joined_paths = (
        getattr(spark._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
    )
    return joined_paths.split("\0") if joined_paths else []


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def hadoop_glob_to_regex(spark: SparkSession, name_pattern: str) -> str:
    """Convert a Hadoop glob, as used by Spark's readers, to a regex that matches the full name."""
    glob = getattr(spark._jvm, "org.apache.hadoop.fs.GlobPattern")(name_pattern)
    return rf"(?s)\A(?:{glob.compiled().pattern()})\z"


def list_hidden_files(
    spark: SparkSession, directory: str, name_pattern: str
) -> list[str]:
    """Recursively list the files that Spark skips because their name starts with ``.`` or ``_``."""
    file_system, _ = _resolve_hadoop_path(spark, directory)
    level_glob, hidden_paths = escape_glob(directory), []
    while file_system.globStatus(_resolve_hadoop_path(spark, f"{level_glob}/*")[1]):
        hidden_paths += _extract_status_paths(
            spark,
            file_system.globStatus(
                _resolve_hadoop_path(spark, f"{level_glob}/[._]*")[1]
            ),
        )
        level_glob += "/*"
    matching_paths = (
        path
        for path in hidden_paths
        if fnmatchcase(path.rpartition("/")[2], name_pattern)
    )
    return [path for path in matching_paths if not is_folder(spark, path)]


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a directory."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getFileStatus(hadoop_path).isDirectory()


def folder_bytes(spark: SparkSession, directory: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, directory)
    return file_system.getContentSummary(hadoop_path).getLength()


def write_small_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small new file without starting a Spark job."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_file_head(spark: SparkSession, path: str, max_bytes: int = 2**26) -> bytes:
    """Read up to ``max_bytes`` from the start of a file, decompressing based on its extension.

    The default limit is enough to read a small metadata file in full.
    """
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    codec_factory = getattr(
        spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )
    codec = codec_factory(file_system.getConf()).getCodec(hadoop_path)
    raw_stream = file_system.open(hadoop_path)
    with closing(
        codec.createInputStream(raw_stream) if codec else raw_stream
    ) as stream:
        return bytes(stream.readNBytes(max_bytes))


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory within the same file system."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, source)
    if not file_system.rename(hadoop_path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def change_suffixes(
    spark: SparkSession, directory: str, old_suffix: str, new_suffix: str
) -> None:
    """Replace the suffix of a job's output files so the extension reflects their actual format."""
    for name in list_child_names(spark, directory):
        if name.endswith(old_suffix):
            move(
                spark,
                f"{directory}/{name}",
                f"{directory}/{name.removesuffix(old_suffix)}{new_suffix}",
            )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def day_partition_path(root: str, partition_column: str, day: date | None) -> str:
    """Return the partition directory for one day of a date-partitioned table."""
    return f"{root}/{partition_column}={NULL_PARTITION if day is None else day.isoformat()}"
