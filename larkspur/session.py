"""Session construction and the shared work folder used for checkpoints and sinks."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job benefits from: adaptive execution (runtime coalescing, skew-join
# splitting, broadcast conversion from measured sizes), UTC timestamps and Arrow transfer
# for the few pandas UDFs.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Malformed CSV rows are judged on all columns, not only the ones a query reads.
    "spark.sql.csv.parser.columnPruning.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "larkspur",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, sinks and materialised tables live below it, so they survive
    the loss of any executor.  The setting must name storage that every node can reach.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("no checkpoint folder: set spark.checkpoint.dir (or call "
                         "SparkContext.setCheckpointDir) to a folder on shared storage")
    return root.rstrip("/")


def has_work_root(spark: SparkSession) -> bool:
    try:
        work_root(spark)
    except ValueError:
        return False
    return True


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path below :func:`work_root` for one run of a job."""
    return f"{work_root(spark)}/larkspur/{name}-{uuid.uuid4().hex[:12]}"


# Input bytes per shuffle partition when a job sizes its own partitions.
BYTES_PER_PARTITION = 64 * 1024 * 1024


# Input bytes per task that one micro-batch of a file stream may take.
BYTES_PER_TASK_PER_TRIGGER = 256 * 1024 * 1024


def trigger_bytes(spark: SparkSession) -> int:
    """Input bytes for one micro-batch: one wave of tasks over the cluster's cores, each
    reading about 256 MB.  A backlog much larger than that is worked off in several
    batches, so no batch outgrows the cluster and stateful operators keep their state
    current batch by batch."""
    return spark.sparkContext.defaultParallelism * BYTES_PER_TASK_PER_TRIGGER


def sized_session(spark: SparkSession, input_bytes: int) -> SparkSession:
    """A child session (same context and cache, the caller's SQL settings) whose shuffle
    partition count fits ``input_bytes``: about 64 MB of input per partition, at least the
    default parallelism and at most the caller's ``spark.sql.shuffle.partitions``.

    Streaming queries get no adaptive coalescing, and a stateful query keeps its partition
    count for the life of its checkpoint, so streams are started in such a session; the
    caller's session is left untouched."""
    child = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if child.conf.isModifiable(key):
            child.conf.set(key, value)
    ceiling = int(spark.conf.get("spark.sql.shuffle.partitions"))
    floor = min(ceiling, spark.sparkContext.defaultParallelism)
    wanted = -(-input_bytes // BYTES_PER_PARTITION)
    child.conf.set("spark.sql.shuffle.partitions", str(max(floor, min(ceiling, wanted))))
    return child
