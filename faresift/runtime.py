"""Spark session utilities for shared storage, package distribution and concurrency."""

from __future__ import annotations

import io
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
TASK_PAYLOAD_BYTES = 16 << 20

_setup_lock = threading.RLock()
_applications_with_package: set[str] = set()


def session_builder(name: str = "faresift") -> SparkSession.Builder:
    """Return a session builder with the recommended settings, all of which are optional."""
    return (
        SparkSession.builder.appName(name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config(
            "spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE_STORE_PROVIDER
        )
        .config(
            "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled",
            "true",
        )
        .config("spark.python.unix.domain.socket.enabled", "true")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )


def get_shared_root(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local mode may fall back to a temp dir."""
    sc = spark.sparkContext
    with _setup_lock:
        root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
        if not root:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {CHECKPOINT_DIR_KEY} to a folder that executors share"
                )
            root = tempfile.mkdtemp(prefix="faresift-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
    return root.rstrip("/")


def materialise(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to shared storage so the result survives executor loss."""
    get_shared_root(rows.sparkSession)
    return rows.checkpoint()


def resolve_hadoop_path(
    spark: SparkSession | SparkContext, path: str
) -> tuple[Any, Any]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python tasks, unless it was submitted as an archive."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    with _setup_lock:
        if sc.applicationId in _applications_with_package or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module_path in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    str(module_path.relative_to(package_dir.parent)),
                    module_path.read_bytes(),
                )
        fs, zip_path = resolve_hadoop_path(
            spark, f"{get_shared_root(spark)}/code-{uuid.uuid4().hex}.zip"
        )
        stream = fs.create(zip_path, False)
        try:
            stream.write(zip_buffer.getvalue())
        finally:
            stream.close()
        sc.addPyFile(fs.makeQualified(zip_path).toString())
        _applications_with_package.add(sc.applicationId)


def ensure_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a batch DataFrame to use all cores, unless it already has enough partitions."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() * 2 > n_cores:
        return df
    return df.repartition(n_cores, *keys)


def run_in_parallel(
    spark: SparkSession, steps: Iterable[Callable[[], Any]], threads: int = 8
) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(threads) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from tuples, such as model parameters, via Arrow to avoid Python tasks.

    The rows are serialised with the tasks, so use as few partitions as TASK_PAYLOAD_BYTES allows.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    columns = list(zip(*rows)) or [()] * len(arrow_schema)
    arrays = [
        pa.array(values, field.type)
        for values, field in zip(columns, arrow_schema, strict=True)
    ]
    table = pa.table(arrays, schema=arrow_schema)
    n_partitions = table.nbytes // TASK_PAYLOAD_BYTES + 1
    if n_partitions > 1:
        table = pa.Table.from_batches(
            table.to_batches(len(table) // n_partitions + 1), arrow_schema
        )
    return spark.createDataFrame(table, spark_schema).coalesce(n_partitions)
