"""Session settings and shared output folders."""

from __future__ import annotations

import tempfile
import time
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings the jobs rely on. AQE turns shuffled joins against small dimensions
# into broadcast joins from measured sizes, splits skewed partitions, and
# coalesces small shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(app_name: str = "orderflow", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster it must be set, because every output and stream checkpoint of
    the jobs lives below it. A local session without it gets a fresh private
    folder, which is also registered as the context's checkpoint folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="orderflow-")
    spark.sparkContext.setCheckpointDir(folder)
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def new_run_id() -> str:
    """A sortable id, unique per job run, used to name run folders."""
    return time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + "-" + uuid.uuid4().hex[:8]


def run_folder(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A folder of the shared checkpoint area for one run of one job."""
    return f"{checkpoint_dir(spark)}/orderflow/{job}/{run_id or new_run_id()}"


def materialize(df):
    """Write ``df`` to the shared checkpoint folder and continue from the written copy.

    For inputs that are costly to produce (decoded logs) and are read more
    than once by the plan that follows; the reliable checkpoint survives the
    loss of executors and cuts the lineage.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stage(df, job: str):
    """Write ``df`` as Parquet below the shared checkpoint folder and read it back.

    For intermediate tables read more than once: later readers prune columns,
    push filters down and see the table's size, and no executor is needed to
    keep it.
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def state_partitions(spark: SparkSession, partitions: int | None):
    """Use ``partitions`` shuffle partitions while a stream starts.

    A stream keeps one state store per shuffle partition of each stateful
    operator, and the count is fixed by its first checkpoint; size it to the
    expected state, not to the batch jobs of the same session. A started
    query works on its own copy of the session settings, so the previous
    value is restored right after the start.
    """
    if not partitions:
        yield
        return
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(partitions))
    try:
        yield
    finally:
        spark.conf.set(key, previous)
