"""Tables that are replaced whole: readers see the old version or the complete new one.

A version is written to a folder of its own under ``<root>/versions``. It becomes the table when
its one-file entry is added to ``<root>/log``, which happens only after the caller's checks.
Nothing is deleted here: ``superseded`` lists the folders that the table's owner may remove.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.session import table_exists


def new_version(root: str) -> str:
    """A folder for the next version; nobody reads it before :func:`publish`."""
    return f"{root.rstrip('/')}/versions/{uuid.uuid4().hex}"


def publish(report: DataFrame, root: str, version: str) -> None:
    """Make ``version`` the table, with the rows of ``report`` (at least one) as its log entry."""
    now = dt.datetime.now(dt.timezone.utc)
    (report.withColumns({"version": F.lit(version.rsplit("/", 1)[-1]), "published_at": F.lit(now).cast("timestamp")})
     .coalesce(1).write.mode("append").parquet(f"{root.rstrip('/')}/log"))


def published_log(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/log")


def _current(spark: SparkSession, root: str) -> str | None:
    if not table_exists(spark, f"{root.rstrip('/')}/log"):
        return None
    return published_log(spark, root).agg(F.max_by("version", F.struct("published_at", "version"))).first()[0]


def read_published(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The table as last published; without rows before the first time."""
    version = _current(spark, root)
    if version is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root.rstrip('/')}/versions/{version}")


def superseded(spark: SparkSession, root: str) -> list[str]:
    """Folders of the versions that a later one has replaced, to be removed once nobody reads them."""
    current = _current(spark, root)
    if current is None:
        return []
    versions = published_log(spark, root).where(F.col("version") != current).select("version").distinct()
    return sorted(f"{root.rstrip('/')}/versions/{r['version']}" for r in versions.collect())
