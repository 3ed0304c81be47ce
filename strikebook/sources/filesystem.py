"""Directory listing and marker file utilities for any file system in the session's Hadoop configuration."""

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """Return the OS path for `path`, or None if it is not on a local or mounted file system."""
    fs, hadoop_path = _resolve_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches the glob `pattern`."""
    fs, hadoop_path = _resolve_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names directly under `folder`, or an empty list if it doesn't exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def rename_within(spark: SparkSession, folder: str, names: dict[str, str]) -> None:
    """Rename entries in `folder` using the old-to-new mapping `names`. Raise OSError if a target already exists."""
    fs, hadoop_path = _resolve_path(spark, folder)
    path_cls = spark._jvm.org.apache.hadoop.fs.Path
    for old_name, new_name in names.items():
        target = path_cls(hadoop_path, new_name)
        if fs.exists(target) or not fs.rename(path_cls(hadoop_path, old_name), target):
            raise OSError(f"cannot rename {old_name} to {new_name} in {folder}")


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Write `text` to the marker file at `path`, overwriting any existing file."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_marker(spark: SparkSession, path: str) -> str | None:
    """Return the contents of the marker file at `path`, or None if it doesn't exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def reads_from(df: DataFrame, path: str) -> bool:
    """Return whether `df`, a single-table scan, reads from the file or directory at `path`."""
    fs, hadoop_path = _resolve_path(df.sparkSession, path)
    uri_cls = df.sparkSession._jvm.java.net.URI
    base_uri = fs.makeQualified(hadoop_path).toUri()
    return any(
        not base_uri.relativize(uri_cls(file)).isAbsolute()
        for file in df.inputFiles()[:1]
    )


def fingerprint(*dfs: DataFrame) -> str:
    """Return a hash of the path, size and modification time of every input file of `dfs`.

    Changes cannot be detected for a DataFrame with no input files, so it produces a different hash on every call.
    """
    digest = hashlib.sha256()
    for df in dfs:
        jvm = df.sparkSession._jvm
        conf = df.sparkSession._jsparkSession.sessionState().newHadoopConf()
        path_cls = jvm.org.apache.hadoop.fs.Path
        uri_cls = jvm.java.net.URI
        files = sorted(df.inputFiles())
        digest.update(b"\n" if files else uuid.uuid4().bytes)
        for file in files:
            hadoop_path = path_cls(uri_cls(file))
            status = hadoop_path.getFileSystem(conf).getFileStatus(hadoop_path)
            digest.update(
                f"{file} {status.getLen()} {status.getModificationTime()}\n".encode()
            )
    return digest.hexdigest()
