"""Session helpers: a tuned builder for local runs and the shared work folder."""

from __future__ import annotations

import atexit
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that matter for every job: adaptive execution re-plans joins and
# coalesces small shuffle partitions at run time, skew-join splitting handles
# hot players, and a fixed UTC zone keeps dates and timestamps stable.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


# Target bytes per task for scans and for shuffle partitions after adaptive
# coalescing: large enough to keep task overhead small, small enough to sort
# and aggregate in executor memory without heavy spilling.
TARGET_PARTITION_BYTES = 256 * 1024 * 1024


def scale_conf(input_bytes: int, cores: int | None = None,
               target_bytes: int = TARGET_PARTITION_BYTES,
               shuffled_share: float = 0.25) -> dict:
    """Settings sized for ``input_bytes`` of landed Parquet on ``cores``
    executor cores.

    Scans split files at ``target_bytes``. Shuffles move pruned columns
    (about ``shuffled_share`` of the input) before partial aggregation, so
    the initial shuffle width gives each ``target_bytes`` of that its own
    partition, capped at four waves of the cluster's cores (32,768 when
    unknown) so the mapper-by-reducer block count stays manageable;
    adaptive execution then coalesces small partitions toward the advisory
    size and splits skewed ones.
    """
    cap = 4 * cores if cores else 32768
    wanted = -(-int(input_bytes * shuffled_share) // target_bytes)
    partitions = min(max(200, wanted), max(200, cap))
    size = str(target_bytes)
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": size,
        "spark.sql.files.maxPartitionBytes": size,
    }


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "pitchframe", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Stored tables, stream checkpoints and lineage cuts live below it, so every
    executor can reach them and a lost executor loses nothing. A local session
    that names none gets a folder below its warehouse; on a cluster that may be
    one machine's disk, so there it is an error.
    """
    path = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        spark.sparkContext.setCheckpointDir(f"{warehouse}/_pitchframe_checkpoints")
        path = spark.sparkContext.getCheckpointDir()
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, or set ``fallback`` when none is set."""
    if not (spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)):
        spark.sparkContext.setCheckpointDir(fallback)
    return shared_dir(spark)


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder."""
    return "/".join([shared_dir(spark), *parts])


def fresh_work_path(spark: SparkSession, prefix: str) -> str:
    """A new, unused path below the shared folder for one run."""
    return work_path(spark, f"{prefix}-{uuid.uuid4().hex[:12]}")


# Folders that this process has made for itself and removes when it ends.
_frames: dict[str, SparkSession] = {}


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """A new, unused path below the shared folder, removed when the process ends."""
    path = fresh_work_path(spark, prefix)
    if not _frames:
        atexit.register(_discard_all)
    _frames[path] = spark
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into a Parquet table in the shared folder and
    return a frame reading it back.

    This cuts lineage (a lost executor re-reads files instead of recomputing
    the plan), runs the plan exactly once, and later branches of a plan get column
    pruning and filter pushdown on the stored copy. The files go when the
    process ends, or with :func:`discard` as soon as nothing reads them.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "frame")
    df.write.parquet(path)
    frame = spark.read.schema(df.schema).parquet(path)
    frame.stored_at = path
    return frame


def discard(frame: DataFrame) -> None:
    """Remove a materialized frame that nothing reads any more."""
    _remove(frame.stored_at)


def _remove(path: str) -> None:
    spark = _frames.pop(path, None)
    if spark is not None and spark.sparkContext._jsc is not None:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def _discard_all() -> None:
    for path in list(_frames):
        _remove(path)
