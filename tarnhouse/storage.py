"""URI-based filesystem utilities for any storage that Spark can access."""

import re
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def child_uri(folder: str, *names: str) -> str:
    """Join the path segments `names` onto the URI `folder`."""
    return "/".join([str(folder).rstrip("/"), *names])


def open_filesystem(spark: SparkSession, uri: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and Path for `uri`."""
    path = spark._jvm.org.apache.hadoop.fs.Path(str(uri))
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def qualified_uri(spark: SparkSession, uri: str) -> str:
    """Return `uri` with its scheme and absolute path, as Spark reports it for input files."""
    filesystem, path = open_filesystem(spark, uri)
    return filesystem.makeQualified(path).toString()


def exists(spark: SparkSession, uri: str) -> bool:
    """Return whether a file or folder exists at `uri`."""
    filesystem, path = open_filesystem(spark, uri)
    return filesystem.exists(path)


def has_content(spark: SparkSession, uri: str) -> bool:
    """Return whether `uri` is a file or a non-empty folder."""
    filesystem, path = open_filesystem(spark, uri)
    return filesystem.exists(path) and filesystem.listStatusIterator(path).hasNext()


def glob_uris(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the URIs under `folder` that match a glob pattern."""
    escaped_folder = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", folder)
    filesystem, path = open_filesystem(spark, child_uri(escaped_folder, pattern))
    return [status.getPath().toString() for status in filesystem.globStatus(path) or []]


def make_folder(spark: SparkSession, uri: str) -> None:
    """Create a folder and its parents if they don't exist."""
    filesystem, path = open_filesystem(spark, uri)
    filesystem.mkdirs(path)


def make_marker(spark: SparkSession, uri: str) -> None:
    """Create an empty marker file if it doesn't exist."""
    filesystem, path = open_filesystem(spark, uri)
    filesystem.createNewFile(path)


def write_bytes(spark: SparkSession, uri: str, content: bytes) -> None:
    """Write `content` to a new small file. Fails if `uri` already exists."""
    _write(*open_filesystem(spark, uri), content)


def read_text(spark: SparkSession, uri: str) -> str | None:
    """Read a small text file, or return None if it doesn't exist."""
    filesystem, path = open_filesystem(spark, uri)
    if not filesystem.exists(path):
        return None
    stream = _without_checksums(filesystem).open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def replace_text(spark: SparkSession, uri: str, text: str) -> None:
    """Overwrite a small file by renaming a temporary file, so readers never see a partial write."""
    filesystem, path = open_filesystem(spark, uri)
    filesystem = _without_checksums(filesystem)
    temp_path = path.suffix(f".{uuid.uuid4().hex}.tmp")
    _write(filesystem, temp_path, text.encode())
    if _is_local(filesystem) and filesystem.rename(temp_path, path):
        return
    hadoop = spark._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    context = hadoop.FileContext.getFileContext(path.toUri(), filesystem.getConf())
    context.rename(temp_path, path, options)


def move_data_files(spark: SparkSession, source: str, target: str) -> None:
    """Move the data files and partition folders of `source` into `target` without overwriting.

    If interrupted, calling it again moves the remaining files.
    """
    filesystem, source_path = open_filesystem(spark, source)

    def move_recursively(source_dir: JavaObject, target_dir: JavaObject) -> None:
        for status in filesystem.listStatus(source_dir):
            path = status.getPath()
            name = path.getName()
            if name.startswith(("_", ".")) and "=" not in name:
                continue
            target_path = target_dir.suffix(f"/{name}")
            if not filesystem.exists(target_path):
                if not filesystem.rename(path, target_path):
                    raise OSError(f"could not move {path} to {target_path}")
            elif status.isDirectory():
                move_recursively(path, target_path)

    move_recursively(source_path, open_filesystem(spark, target)[1])


def _write(filesystem: JavaObject, path: JavaObject, content: bytes) -> None:
    stream = filesystem.create(path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def _without_checksums(filesystem: JavaObject) -> JavaObject:
    """Bypass local checksums, whose sidecar files can't be renamed atomically with the data."""
    return filesystem.getRawFileSystem() if _is_local(filesystem) else filesystem


def _is_local(filesystem: JavaObject) -> bool:
    return filesystem.getUri().getScheme() == "file"
