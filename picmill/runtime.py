"""Spark session utilities: shared scratch storage, checkpointing and code distribution."""

import contextlib
import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterator, Mapping
from pathlib import Path

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from picmill import storage

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"
_SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Delete checkpoints once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Use RocksDB because streaming state holds more keys than fit in memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Capturing the Python call site of every expression dominates plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Shuffle files only waste disk space once the result is materialized.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_BYTES_PER_SCAN_TASK = 128 * 2**20
_UNKNOWN_SIZE_THRESHOLD_BYTES = 2**100
_shipped_to: set[str] = set()


def build_session(
    name: str = "picmill", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session; master and resources come from ``spark-submit`` or ``settings``."""
    builder = SparkSession.builder.appName(name)
    return builder.config(map=_SESSION_SETTINGS | dict(settings or {})).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir() or ""
    shared_dir = spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or checkpoint_dir
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_DIR_CONFIG_KEY} to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="picmill-")
    if not checkpoint_dir.startswith(storage.qualify_path(spark, shared_dir)):
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def make_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


@contextlib.contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings`` to the session, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            spark.conf.set(name, value)


def save_scratch(df: DataFrame, options: Mapping[str, str] | None = None) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back with accurate size statistics.

    The table is stored in the shared directory and deleted when the application exits.
    """
    location = make_scratch_path(df.sparkSession, "scratch")
    storage.create_temp_dir(df.sparkSession, location)
    with session_settings(df.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        df.write.options(**(options or {})).parquet(location, mode="append")
    return df.sparkSession.read.schema(df.schema).parquet(location)


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared directory so that it survives executor loss."""
    # A checkpoint inherits its plan's size estimate, and every join multiplies estimates. In a loop
    # they would soon grow to thousands of digits, so write a table to reset the statistics.
    if estimate_size_bytes(df) > _UNKNOWN_SIZE_THRESHOLD_BYTES:
        return save_scratch(df)
    get_shared_dir(df.sparkSession)
    with session_settings(df.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        # Spark reads the setting when a DataFrame is created, so create a new one with select.
        return df.select("*").checkpoint()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalesces small ones."""
    return spark._jsparkSession.sessionState().conf().numShufflePartitions()


def rebalance(df: DataFrame, tasks: int | None) -> DataFrame:
    """Repartition evenly into ``tasks`` partitions; a no-op if ``tasks`` is None or not positive."""
    return df.repartition(tasks) if tasks and tasks > 0 else df


def get_input_bytes(df: DataFrame) -> int:
    """Return the total size in bytes of the files and other sources that ``df`` reads."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(sources.apply(i).stats().sizeInBytes()) for i in range(sources.size())
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df`` in bytes."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the auto-broadcast join threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def ensure_min_partitions(
    df: DataFrame, tasks: int | None = None, reference_df: DataFrame | None = None
) -> DataFrame:
    """Spread expensive per-row work over at least ``tasks`` partitions, one per core by default.

    Large inputs already have enough splits, so only small inputs are shuffled. If ``df`` has
    sources of unknown size, pass ``reference_df`` to use its input size instead.
    """
    if tasks is None:
        tasks = df.sparkSession.sparkContext.defaultParallelism
    if (
        get_input_bytes(df if reference_df is None else reference_df)
        > tasks * _BYTES_PER_SCAN_TASK
    ):
        return df
    return rebalance(df, tasks)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, whether or not it is installed there."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    if sc.applicationId in _shipped_to or not package_dir.is_dir():
        return
    # Stage the zip in Spark's own directory, which Spark serves it from and cleans up on exit.
    staging_dir = tempfile.mkdtemp(dir=SparkFiles.getRootDirectory())
    zip_path = Path(staging_dir, f"{package_dir.name}-{uuid.uuid4().hex}.zip")
    with zipfile.ZipFile(zip_path, "w") as archive:
        for source in sorted(
            [*package_dir.rglob("*.py"), *package_dir.rglob("*.java")]
        ):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    sc.addPyFile(str(zip_path))
    _shipped_to.add(sc.applicationId)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Ship this package to the executors, then apply ``func`` with ``mapInArrow``."""
    ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)
