"""Hadoop FileSystem helpers for small files accessed outside the DataFrame API."""

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, location: str) -> JavaObject:
    """Convert ``location`` to a Hadoop ``Path``."""
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)


def get_file_system(spark: SparkSession, location: str) -> JavaObject:
    """Return the ``FileSystem`` for ``location``, using the session's config and credentials."""
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path(spark, location).getFileSystem(hadoop_conf)
