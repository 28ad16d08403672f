"""Sinks: quarantine tables and published messages.

Folders are written under a hidden name and then renamed, so readers see a
whole folder or none, and a batch that is run again finds what it has already
published.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TOPIC_PARTITIONS = 32


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def make_folder(spark: SparkSession, path: str) -> None:
    p, fs = _fs(spark, path)
    fs.mkdirs(p)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller itself has written in this run."""
    p, fs = _fs(spark, path)
    fs.delete(p, True)


def write_quarantine(rejects: DataFrame, folder: str) -> str:
    """Write quarantined messages (with their reason) as Parquet; returns the folder."""
    rejects.write.mode("errorifexists").parquet(folder)
    return folder


def batch_name(checkpoint: str, batch_id: int) -> str:
    """A name for a stream's micro-batch that no stream with another checkpoint has."""
    return f"{hashlib.sha1(checkpoint.encode()).hexdigest()[:12]}-{batch_id}"


def commit_folder(spark: SparkSession, write, target: str, staging_root: str) -> bool:
    """Run ``write(path)`` into a hidden folder of ``staging_root``, then rename it to ``target``.

    Returns False, writing nothing, if ``target`` is already there.
    """
    if path_exists(spark, target):
        return False
    staging = f"{staging_root.rstrip('/')}/_staging/{uuid.uuid4().hex}"
    write(staging)
    source, fs = _fs(spark, staging)
    place, _ = _fs(spark, target)
    fs.mkdirs(place.getParent())
    if not fs.rename(source, place):
        raise RuntimeError(f"could not commit {target}")
    return True


def json_messages(rows: DataFrame, columns: tuple[str, ...], key: str) -> DataFrame:
    """``key`` and, as ``value``, each row as one flat JSON object of strings; NULL fields are omitted."""
    fields = [F.col(c).cast("string").alias(c) for c in columns]
    return rows.select(F.col(key).cast("string").alias("key"), F.to_json(F.struct(*fields)).alias("value"))


class FolderTopic:
    """A topic kept as folders of Parquet files ``key, value``, one folder per batch of messages.

    Messages with equal keys go to the same of ``partitions`` files of a batch.
    A batch that is sent again under its name is not written again.
    """

    def __init__(self, spark: SparkSession, root: str, topic: str, partitions: int = TOPIC_PARTITIONS):
        self.spark, self.folder, self.partitions = spark, f"{root.rstrip('/')}/{topic}", partitions

    def send(self, messages: DataFrame, name: str) -> None:
        placed = messages.select("key", "value").repartition(self.partitions, "key")
        commit_folder(self.spark, placed.write.parquet, f"{self.folder}/batch={name}", self.folder)

    def read(self) -> DataFrame:
        return self.spark.read.schema("key string, value string, batch string").parquet(self.folder)


class KafkaTopic:
    """A Kafka topic. Needs the Kafka connector on the classpath.

    Equal keys share a partition. A batch that is sent again after a failure
    arrives again; its name, in the header ``batch``, lets readers drop it.
    """

    def __init__(self, servers: str, topic: str, **options: str):
        self.options = {**options, "kafka.bootstrap.servers": servers, "topic": topic, "includeHeaders": "true"}

    def send(self, messages: DataFrame, name: str) -> None:
        header = F.array(F.struct(F.lit("batch").alias("key"), F.encode(F.lit(name), "UTF-8").alias("value")))
        messages.select("key", "value", header.alias("headers")).write.format("kafka").options(**self.options).save()
