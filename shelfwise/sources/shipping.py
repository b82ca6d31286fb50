"""Distribute this library to the executors for the few steps that run Python there."""

import io
import zipfile
from collections.abc import Iterator
from contextlib import closing
from importlib.resources import files
from importlib.resources.abc import Traversable
from threading import Lock

from pyspark.sql import SparkSession

from shelfwise.sources.hadoop import get_file_system, hadoop_path
from shelfwise.sources.scratch import new_scratch_path

_PACKAGE = "shelfwise"
_ARCHIVE_NAME = f"{_PACKAGE}-sources.zip"
_SHIPPING_LOCK = Lock()


def ship_library(spark: SparkSession) -> None:
    """Make the library importable on every executor; repeat calls in a session are no-ops."""
    with _SHIPPING_LOCK:
        if any(name.endswith(_ARCHIVE_NAME) for name in spark.sparkContext.listFiles):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for name, source in _iter_source_files(files(_PACKAGE), _PACKAGE):
                archive.writestr(name, source)
        zip_path = f"{new_scratch_path(spark, 'library')}/{_ARCHIVE_NAME}"
        with closing(
            get_file_system(spark, zip_path).create(hadoop_path(spark, zip_path))
        ) as stream:
            stream.write(buffer.getvalue())
        spark.sparkContext.addPyFile(zip_path)


def _iter_source_files(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
