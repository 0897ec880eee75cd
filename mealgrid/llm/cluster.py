"""What the corpus jobs need of a cluster: stored tables, shipped code and shared files."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import mealgrid
from mealgrid.session import new_run_folder, write_and_read

#: Rows of a few numbers each that are sent to all tasks at most: some 50 MB.
BROADCAST_ROWS = 1_000_000

#: Tasks that a list of files is dealt to at most; beyond it each reads several.
MOST_READERS = 10_000

#: Whole texts that a Python worker gets at a time.
BATCH_TEXTS = 1000

#: Whether Spark removes a query's shuffle files as soon as the query has ended.
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_shipped: set[str] = set()


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder in the cluster's shared folder and read back.

    Later steps then read files instead of repeating the work, also after the loss of
    an executor. So nothing needs the shuffle files behind them any more, and they go at
    once: a job of many steps would otherwise fill the disks with them.
    """
    conf = df.sparkSession.conf
    before = conf.get(_SHUFFLE_CLEANUP, "false")
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return write_and_read(df, f"{new_run_folder(df.sparkSession, 'corpus')}/{name}")
    finally:
        conf.set(_SHUFFLE_CLEANUP, before)


def sent_if_small(df: DataFrame) -> DataFrame:
    """A stored table of narrow rows, marked for broadcast if it has few enough of them.

    Joins with a larger one shuffle both sides.
    """
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def reading_tasks(files: DataFrame) -> int:
    """Tasks that read the files of a stored list: one for each, up to ``MOST_READERS``."""
    return max(1, min(files.count(), MOST_READERS))


def ship_package(spark: SparkSession) -> None:
    """Let Python workers import this package, so that they keep models between tasks."""
    context = spark.sparkContext
    if context.applicationId in _shipped:
        return
    root = os.path.dirname(os.path.dirname(os.path.abspath(mealgrid.__file__)))
    target = os.path.join(tempfile.mkdtemp(prefix="mealgrid-"), "mealgrid")
    context.addPyFile(shutil.make_archive(target, "zip", root, "mealgrid"))
    _shipped.add(context.applicationId)


def send_small_batches(spark: SparkSession) -> None:
    """Bound what a Python worker holds of long texts; a smaller setting of the session stays."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name, "10000")) <= BATCH_TEXTS:
        spark.conf.set(name, str(BATCH_TEXTS))


def shared_file(uri: str):
    """The pyarrow file system of a file in the shared folder, and the file's path there."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
