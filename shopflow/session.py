"""Session settings and shared-folder helpers.

Jobs that write intermediate or published tables place them under the folder the
cluster names in ``spark.checkpoint.dir``; that folder must be visible to every
executor. Only a local-mode session, which runs on one machine, may leave it unset.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

# Settings every job relies on: UTC calendar arithmetic and adaptive execution
# (runtime partition coalescing, skew-join splitting, broadcast by measured size).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Shop pages and exports repeat a key now and then; the last value counts.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Fetched pages can be hundreds of KiB each; cap Arrow batches for the HTML
    # name reader by bytes as well as rows so a batch stays well inside memory.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(64 * 1024 * 1024),
}


def build_session(master: str | None = None, app_name: str = "shopflow", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Read from the SparkContext or the ``spark.checkpoint.dir`` setting; when only
    the setting is present it is also registered with the context so that
    ``DataFrame.checkpoint()`` works. When neither is set, a local-mode session gets
    a fresh scratch folder; any other master is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
            )
        # A local session runs on one machine, so a fresh scratch folder is shared
        # by all of its executors; a cluster must name its own folder.
        configured = tempfile.mkdtemp(prefix="shopflow-checkpoints-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/shopflow-work/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_folder(spark: SparkSession, path: str) -> Iterator[str]:
    """A folder for data needed only within the block: it must be new, and is gone afterwards."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if store.exists(folder):
        raise FileExistsError(path)
    store.mkdirs(folder)
    try:
        yield path
    finally:
        store.delete(folder, True)


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count, used to size range partitioning."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a readable Parquet table (partitioned or not)."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False
