"""Path and directory helpers for any Hadoop file system that Spark is configured to use."""

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified location, with its scheme and absolute path."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.makeQualified(path).toString()


def ensure_folder(spark: SparkSession, location: str) -> bool:
    """Create a directory if it is missing, and return whether it already existed."""
    file_system, path = _get_filesystem_and_path(spark, location)
    existed = file_system.exists(path)
    if not existed:
        file_system.mkdirs(path)
    return existed


def _get_filesystem_and_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
