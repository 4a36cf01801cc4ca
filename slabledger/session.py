"""Spark session setup and checkpointing, so that intermediate results survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from slabledger.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A page body is about 45 KB, so the default 4,096 rows would need 180 MB per read buffer.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # JSON compresses about 10x and is expensive to parse, so split even small files across tasks.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Runs and micro-batches reuse the same few hundred generated classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Number of partitions a task writes concurrently before it falls back to sorting. The open files
# share the 128 MB that Parquet would buffer for a single file.
_MAX_OPEN_FILES = 16
_ROW_GROUP_BYTES = 2**27 // _MAX_OPEN_FILES


def build_session(
    app_name: str = "slabledger", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with `DEFAULT_SPARK_CONF`, extended or overridden by `settings`."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=DEFAULT_SPARK_CONF | (settings or {}))
        .getOrCreate()
    )


@contextmanager
def overridden(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame the optimizer knows is empty, so joins against it are optimized away."""
    return (
        spark.range(1)
        .limit(0)
        .select(lit(None).cast(schema).alias("row"))
        .select("row.*")
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count.

    Use it to repartition data that is small now but large once expanded, which adaptive query
    execution would otherwise coalesce into a single partition.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def shared_folder(spark: SparkSession) -> str:
    """Resolve `spark.checkpoint.dir`, apply it to the SparkContext if needed, and return it.

    The directory must be accessible to all executors. It may only be left unset in local mode,
    which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or active_dir
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="slabledger-")
    checkpoint_dir = files.qualified(spark, checkpoint_dir)
    if not f"{active_dir}/".startswith(f"{checkpoint_dir}/"):
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_df(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` so that downstream steps can reuse the result."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint `df` and return it with its row count, which is collected during the write."""
    observed_df = df.observe("size", count("*"))
    checkpointed_df = checkpoint_df(observed_df)
    # An `Observation` would block on a listener event, which a busy application may drop.
    return checkpointed_df, observed_df._jdf.queryExecution().observedMetrics().apply(
        "size"
    ).getLong(0)


def stage_as_parquet(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write `df` to a scratch path as Parquet and read it back. The files are deleted on exit.

    A checkpoint inherits the size estimate of its upstream joins, which grows without bound in a
    loop. Parquet files report their actual size, so later joins are planned for the remaining data.
    Filters on the `partition_by` column benefit from partition pruning.
    """
    spark = df.sparkSession
    location = create_scratch_path(spark, "stage")
    if partition_by is None:
        df.write.parquet(location)
    else:
        writer = df.write.option("parquet.block.size", _ROW_GROUP_BYTES)
        with overridden(
            spark, {"spark.sql.maxConcurrentOutputFileWriters": str(_MAX_OPEN_FILES)}
        ):
            writer.parquet(location, partitionBy=partition_by)
    files.remove_on_exit(spark, location)
    return spark.read.schema(df.schema).parquet(location)
