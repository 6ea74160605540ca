"""Spark session configuration, the shared work folder, and caching and checkpointing helpers."""

import io
import tempfile
import threading
import uuid
import zipfile
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirwatch.sources.files import Files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
GROUP_LIMIT_SETTING = "spark.weirwatch.groupRowLimit"
DEFAULT_GROUP_LIMIT = 100_000
BROADCAST_LIMIT_SETTING = "spark.weirwatch.broadcastByteLimit"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

# Per-row overhead of a broadcast hash table.
_BYTES_PER_BROADCAST_ROW = 64
# Spark's default minimum split size is 4 MiB, so below this, half of the cores would get no task.
_BYTES_PER_CORE = 2 * 1024 * 1024
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_PACKAGE_ARCHIVE = "weirwatch-code.zip"
_SHIPPING = threading.Lock()
_CHANGING_SETTINGS = threading.RLock()
_COUNTING_BLOCKS = threading.Lock()
_OPEN_BLOCKS = Counter()

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    # Split join partitions skewed by a high-volume sensor, even at the cost of an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A stored reading takes about 8 bytes, so Spark's minimum split size of 4 MiB would leave cores idle.
    "spark.sql.files.openCostInBytes": "1m",
    # Streams checkpoint intermediate results in every micro-batch; let Spark delete them once unreferenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression dominates planning time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings. Results do not depend on any of them."""
    builder = SparkSession.builder.appName("weirwatch").config(
        map=SESSION_SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def default_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily set a config value unless it is already set. Reference counting allows concurrent use by threads."""
    key = spark._jsparkSession.sessionUUID(), name
    with _COUNTING_BLOCKS:
        if uses_default := key in _OPEN_BLOCKS or spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
            _OPEN_BLOCKS[key] += 1
    try:
        yield
    finally:
        if uses_default:
            with _COUNTING_BLOCKS:
                _OPEN_BLOCKS[key] -= 1
                if not _OPEN_BLOCKS[key]:
                    del _OPEN_BLOCKS[key]
                    spark.conf.unset(name)


def group_row_limit(spark: SparkSession) -> int:
    """Return the maximum number of rows a group can have without being split."""
    return int(spark.conf.get(GROUP_LIMIT_SETTING, str(DEFAULT_GROUP_LIMIT)))


def fits_broadcast(frame: DataFrame) -> bool:
    """Return whether automatic broadcast joins are enabled and ``frame`` is small enough to broadcast.

    The size is measured, because Spark's estimate for a join or an aggregate can be far off.
    """
    conf = frame.sparkSession.conf
    if conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return False
    row_bytes = F.octet_length(F.struct("*").cast("string")) + _BYTES_PER_BROADCAST_ROW
    total_bytes = frame.agg(F.sum(row_bytes)).first()[0] or 0
    return total_bytes <= int(
        conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )


def repartition_if_small(frame: DataFrame, key: str) -> DataFrame:
    """Repartition a small, expensive-to-process input across all cores if Spark would scan it in only a few tasks.

    Payloads compress so well that one small file can take seconds to parse. An input large enough
    to keep the cores busy is not shuffled.
    """
    if frame.isStreaming:
        return frame
    cores = frame.sparkSession.sparkContext.defaultParallelism
    stored_bytes = int(
        str(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return (
        frame.repartition(cores, key)
        if stored_bytes < cores * _BYTES_PER_CORE
        else frame
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the application's checkpoint folder, which is shared by all executors.

    On a cluster, it must be configured in ``spark.checkpoint.dir``. Only a local session falls back
    to a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_folder = spark.conf.get(CHECKPOINT_SETTING, None)
        if not configured_folder and not is_local(spark):
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_folder or tempfile.mkdtemp(prefix="weirwatch-"))
    return sc.getCheckpointDir()


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint folder."""
    return f"{get_checkpoint_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def temporary_folder(spark: SparkSession) -> str:
    """Create a subfolder of the checkpoint folder and mark it for deletion on application exit."""
    return Files(spark, get_checkpoint_folder(spark)).temporary_folder(
        get_checkpoint_folder(spark)
    )


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors so they can import it without having it installed."""
    with _SHIPPING:
        if any(
            name.endswith(_PACKAGE_ARCHIVE) for name in spark.sparkContext.listFiles
        ):
            return
        package_root = Path(__file__).parent
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in package_root.rglob("*.py"):
                archive.writestr(
                    source.relative_to(package_root.parent).as_posix(),
                    source.read_bytes(),
                )
        path = f"{temporary_folder(spark)}/{_PACKAGE_ARCHIVE}"
        Files(spark, path).write_bytes(path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to truncate its lineage. The checkpoint survives executor loss."""
    get_checkpoint_folder(frame.sparkSession)
    return frame.checkpoint()


def save_frame(frame: DataFrame) -> DataFrame:
    """Write ``frame`` as Parquet under the checkpoint folder and read it back.

    Use this instead of :func:`materialize` for large results and iterative state. A checkpoint keeps
    its plan's size estimate. Joins multiply those estimates, so after a dozen iterations they have
    millions of digits and planning stalls. A file scan reports its actual size.
    """
    return _write_and_reload(frame, temporary_folder(frame.sparkSession))


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[Callable[..., DataFrame]]:
    """Yield a variant of :func:`save_frame` for large intermediate results scoped to the ``with`` block.

    Shuffle files are cleaned up after each save. Results saved without ``keep`` are deleted when the block completes.
    """
    checkpoint_folder = get_checkpoint_folder(spark)
    with Files(spark, checkpoint_folder).scratch_folder(checkpoint_folder) as folder:

        def save(frame: DataFrame, keep: bool = False) -> DataFrame:
            with _CHANGING_SETTINGS:
                previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
                spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
                try:
                    return (
                        save_frame(frame) if keep else _write_and_reload(frame, folder)
                    )
                finally:
                    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)

        yield save


def _write_and_reload(frame: DataFrame, parent: str) -> DataFrame:
    folder = f"{parent}/{uuid.uuid4().hex}"
    frame.write.parquet(folder, compression="zstd")
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``frame`` for the ``with`` block, so that concurrent actions do not each recompute it."""
    try:
        frame.persist().count()
        yield frame
    finally:
        frame.unpersist()


def run_concurrently[Item, Result](
    spark: SparkSession, action: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently, so that small jobs can use idle cores."""
    if len(items) < 2:
        return [action(item) for item in items]
    with ThreadPoolExecutor(len(items)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
