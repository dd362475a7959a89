"""File system helpers built on the Hadoop FileSystem API, so they support any path that Spark can read."""

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from urllib.parse import urlparse

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"
_CONCURRENT_RENAMES = 16
_SCHEMES_WITH_FOLDER_MTIME = ("file", "hdfs")


def _hadoop_path(spark: SparkSession, path):
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)


def _open(spark: SparkSession, path: str):
    fs_path = _hadoop_path(spark, path)
    try:
        fs = fs_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    except Py4JJavaError as error:
        raise OSError(
            f"{path} cannot be reached: {error.java_exception.getMessage()}"
        ) from None
    return fs, fs.makeQualified(fs_path)


def _nearest_existing_folder(fs, fs_path):
    ancestor = fs_path
    while not fs.exists(ancestor):
        ancestor = ancestor.getParent()
    if not fs.getFileStatus(ancestor).isDirectory():
        raise NotADirectoryError(
            f"{fs_path.toString()} cannot be used: {ancestor.toString()} is not a folder"
        )
    return ancestor


def resolve_uri(spark: SparkSession, folder: str) -> str:
    """Return a directory's URI with any mount points resolved. The directory need not exist yet."""
    fs, fs_path = _open(spark, folder)
    existing_dir = _nearest_existing_folder(fs, fs_path)
    suffix = fs_path.toString().removeprefix(existing_dir.toString().rstrip("/"))
    return fs.resolvePath(existing_dir).toString().rstrip("/") + suffix


def holds_data(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file or a non-empty directory, ignoring entries that Spark treats as hidden."""
    fs, fs_path = _open(spark, path)
    entries = fs.listStatus(fs_path) if fs.exists(fs_path) else []
    return any(
        not entry.getPath().getName().startswith(("_", ".")) for entry in entries
    )


def rename_all(spark: SparkSession, new_names: Mapping[str, str]) -> None:
    """Concurrently rename files or directories written by this run to their final paths."""

    def rename(src: str) -> None:
        fs, fs_path = _open(spark, src)
        if not fs.rename(fs_path, _hadoop_path(spark, new_names[src])):
            raise OSError(f"{src} could not be renamed to {new_names[src]}")

    with ThreadPoolExecutor(_CONCURRENT_RENAMES) as pool:
        list(pool.map(rename, new_names))


def read_footer_entry(spark: SparkSession, uri: str, key: str) -> str | None:
    """Read the value for ``key`` from a Parquet file's key-value metadata."""
    fs_path = _hadoop_path(spark, getattr(spark._jvm, "java.net.URI")(uri))
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    input_file = getattr(
        spark._jvm, "org.apache.parquet.hadoop.util.HadoopInputFile"
    ).fromPath(fs_path, hadoop_conf)
    with closing(
        getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader").open(
            input_file
        )
    ) as reader:
        return reader.getFileMetaData().getKeyValueMetaData().get(key)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> str:
    """Write one small file and return its full URI."""
    fs, fs_path = _open(spark, path)
    stream = fs.create(fs_path)
    try:
        stream.write(content)
    finally:
        stream.close()
    return fs_path.toUri().toString()


def mark_finished(spark: SparkSession, folder: str) -> None:
    write_bytes(spark, f"{folder}/{SUCCESS_MARKER}", b"")


def exists(spark: SparkSession, path: str) -> bool:
    fs, fs_path = _open(spark, path)
    return fs.exists(fs_path)


def is_finished(spark: SparkSession, folder: str) -> bool:
    return exists(spark, f"{folder}/{SUCCESS_MARKER}")


def list_completed_subfolders(spark: SparkSession, folder: str) -> set[str]:
    """Return the names of the subdirectories that contain a ``_SUCCESS`` marker.

    A missing directory yields an empty set. Listing errors propagate, because treating an unreadable
    directory as empty would trigger an unnecessary rebuild over valid data.
    """
    fs, fs_path = _open(spark, folder)
    existing_dir = _nearest_existing_folder(fs, fs_path)
    entries = fs.listStatus(existing_dir)
    if existing_dir is not fs_path:
        return set()
    children = (entry.getPath() for entry in entries)
    return {
        child.getName()
        for child in children
        if fs.exists(child.suffix(f"/{SUCCESS_MARKER}"))
    }


def version(spark: SparkSession, path: str) -> object:
    """Return a version token that changes whenever the path is rewritten.

    If the path is missing or has no reliable modification time, every call returns a unique token.
    """
    fs, fs_path = _open(spark, path)
    status = fs.exists(fs_path) and fs.getFileStatus(fs_path)
    if status and (
        status.isFile() or fs_path.toUri().getScheme() in _SCHEMES_WITH_FOLDER_MTIME
    ):
        return status.getModificationTime(), status.getLen()
    return object()


def size_in_bytes(spark: SparkSession, folder: str) -> int:
    fs, fs_path = _open(spark, folder)
    return fs.getContentSummary(fs_path).getLength()


def storage_kind(spark: SparkSession, path: str) -> str:
    """Return 'local', 's3', or the URI scheme for any other file system."""
    scheme = urlparse(_open(spark, path)[1].toString()).scheme
    return {"file": "local", "s3a": "s3", "s3n": "s3"}.get(scheme, scheme)
