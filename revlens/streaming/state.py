"""Starting streams with settings that keep each micro-batch short.

Spark cuts the state of a stream into as many parts as a shuffle has, keeps all of
them loaded, and stores every part again after each micro-batch, even one without
changes.  More parts than cores therefore add files and waiting to every batch, but
save no memory and no work.

On a local or mounted disk, Spark by default runs shell commands for every file of a
checkpoint.  Its other way of writing them renames finished files too, without that.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

PARTS = "spark.sql.shuffle.partitions"
FILES = "spark.sql.streaming.checkpointFileManagerClass"
RENAMED_FILES = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


def start_stream(spark: SparkSession, writer: DataStreamWriter, checkpoint_dir: str, **settings: str) -> StreamingQuery:
    """Start ``writer``, whose progress is kept in ``checkpoint_dir``; other queries of the session keep their settings."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(checkpoint_dir)
    store = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if store.getUri().getScheme() == "file" and spark.conf.get(FILES, None) is None:
        settings = {FILES: RENAMED_FILES, **settings}
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        # The stream copies the session's settings as it starts.
        return writer.start()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def start_stateful(spark: SparkSession, writer: DataStreamWriter, checkpoint_dir: str) -> StreamingQuery:
    """Start ``writer`` with no more parts of state than there are cores.

    The number is kept in the checkpoint: a restarted stream goes on with the parts it
    began with.
    """
    parts = min(int(spark.conf.get(PARTS)), spark.sparkContext.defaultParallelism)
    return start_stream(spark, writer, checkpoint_dir, **{PARTS: str(parts)})
