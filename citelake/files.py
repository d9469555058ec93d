"""File system helpers built on the Hadoop FileSystem API, so they work with any path Spark can read."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def join(root: str, *names: str) -> str:
    return "/".join([str(root).rstrip("/"), *names])


def resolve_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of an existing path, resolving mount points to the underlying file system."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.resolvePath(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under a path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if the folder doesn't exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Concatenate the paths in the JVM, since fetching them individually takes several Py4J calls each.
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = getattr(spark._jvm, "scala.Predef").genericWrapArray(paths).mkString("\n")
    return sorted(path.rpartition("/")[2] for path in listing.split("\n") if path)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def make_temp_folder(spark: SparkSession, path: str) -> None:
    """Create a folder that is deleted when the application exits. The path must not already exist."""
    fs, hadoop_path = _make_new_folder(spark, path)
    fs.deleteOnExit(hadoop_path)


@contextmanager
def temporary_folder(spark: SparkSession, path: str) -> Iterator[str]:
    """Create a folder that is deleted when the context exits. The path must not already exist."""
    fs, hadoop_path = _make_new_folder(spark, path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, failing if it already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.create(hadoop_path, False).close()


def rename(spark: SparkSession, old: str, new: str) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, old)
    if not fs.rename(hadoop_path, _get_filesystem_and_path(spark, new)[1]):
        raise OSError(f"could not rename {old} to {new}")


def _make_new_folder(spark: SparkSession, path: str):
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    return fs, hadoop_path


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
