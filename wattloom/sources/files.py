"""Directory operations on any file system Spark can read, using the Hadoop FileSystem API."""

import re

from pyspark.sql import SparkSession


def find(spark: SparkSession, pattern: str, ending: str) -> list:
    """Return the groups that the regex ``ending`` captures at the end of each path matching the glob ``pattern``."""
    fs, hadoop_path = get_fs_and_path(spark, pattern)
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.globStatus(hadoop_path)
    )
    # Serialize the array as "{a,b}" to fetch thousands of paths in a single JVM call.
    listing = getattr(spark._jvm, "org.apache.commons.lang3.ArrayUtils").toString(paths)
    return re.findall(ending + "[,}]", listing)


def ensure_folder(spark: SparkSession, path: str) -> None:
    """Create a folder if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def rename_no_overwrite(spark: SparkSession, folder: str, target: str) -> None:
    """Rename ``folder`` to ``target``, raising ``OSError`` if the target exists or the rename fails."""
    fs, destination = get_fs_and_path(spark, target)
    fs.mkdirs(destination.getParent())
    if fs.exists(destination) or not fs.rename(
        get_fs_and_path(spark, folder)[1], destination
    ):
        raise OSError(f"could not publish {target}; is another job writing there?")


def get_fs_and_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
