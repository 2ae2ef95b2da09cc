"""Path and small-file utilities for any Hadoop file system the session is configured to use."""

from __future__ import annotations

import json
import re

from pyspark.sql import SparkSession

_GLOB_CHARACTERS = re.compile(r"[\\*?\[\]{}]")
# The characters that Spark percent-encodes in partition folder names.
_PARTITION_ESCAPES = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including its scheme."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if the folder is missing."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def folder_size_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def move_into(spark: SparkSession, source: str, target: str) -> None:
    """Move a folder's contents into ``target``, preserving names. An interrupted move is safe to retry.

    If ``target`` does not exist, this is a single rename, which is atomic where the file system supports it.
    """
    fs, source_path = resolve_hadoop_path(spark, source)
    _, target_path = resolve_hadoop_path(spark, target)
    if not fs.exists(target_path):
        fs.mkdirs(target_path.getParent())
        if not fs.rename(source_path, target_path):
            raise OSError(f"Could not move {source} to {target}.")
    elif fs.getFileStatus(source_path).isDirectory():
        for name in list_names(spark, source):
            move_into(spark, f"{source}/{name}", f"{target}/{name}")


def partition_values(spark: SparkSession, folder: str, column: str) -> list[int]:
    """Return the integer partition values of ``column`` under ``folder``."""
    return [
        int(name.partition("=")[2])
        for name in list_names(spark, folder)
        if name.startswith(f"{column}=")
    ]


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, or return ``None`` if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def read_json_file(spark: SparkSession, path: str) -> dict | None:
    """Parse a small JSON file, or return ``None`` if it is missing or malformed (e.g. truncated by a crash)."""
    try:
        return json.loads(read_text_file(spark, path) or "")
    except json.JSONDecodeError:
        return None


def write_note(spark: SparkSession, path: str, text: str) -> None:
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def copy(spark: SparkSession, source: str, target: str) -> None:
    (source_fs, source_path), (target_fs, target_path) = resolve_hadoop_path(
        spark, source
    ), resolve_hadoop_path(spark, target)
    file_util = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil")
    file_util.copy(
        source_fs, source_path, target_fs, target_path, False, target_fs.getConf()
    )


def is_hidden(name: str) -> bool:
    """Return whether Spark's readers skip files with this name."""
    return name.startswith(("_", "."))


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark's readers treat ``path`` literally."""
    return _GLOB_CHARACTERS.sub(r"\\\g<0>", path)


def to_stream_glob(path: str) -> str:
    """Return a glob that matches exactly ``path``. A streaming file source accepts a single file only as a glob."""
    parent, _, name = path.rstrip("/").rpartition("/")
    return f"{escape_glob(parent or '.')}/{{{escape_glob(name)}}}"


def get_partition_path(table_path: str, column: str, value: str | int) -> str:
    """Return the path of a table's ``column=value`` partition."""
    escaped = _PARTITION_ESCAPES.sub(
        lambda match: f"%{ord(match.group()):02X}", str(value)
    )
    return f"{table_path.rstrip('/')}/{column}={escaped}"


def decoded(path: str) -> str:
    """Return a SQL expression that decodes a path from a scan's ``_metadata``, which Spark percent-encodes."""
    return f"url_decode(replace({path}, '+', '%2B'))"
