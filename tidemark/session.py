"""Session settings and shared-storage locations.

The jobs need a UTC session (timestamps are published as UTC instants) and a
shared folder for checkpoints and written tables.  The folder is read from the
session's ``spark.checkpoint.dir``; only a local-mode session without one gets a
fresh private folder, so a cluster job never falls back to machine-local disk.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

UTC = dt.timezone.utc


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC so timestamps print and parse as UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def _is_local(spark: SparkSession) -> bool:
    try:
        return spark.sparkContext.master.startswith("local")
    except Exception:
        return False


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local-mode session without the setting gets a new private folder; any
    other session without it is a configuration error.
    """
    current = None
    try:
        current = spark.sparkContext.getCheckpointDir()
    except Exception:
        current = None
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "(HDFS, S3, ...) so checkpoints survive executor loss")
        configured = tempfile.mkdtemp(prefix="tidemark-checkpoints-")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir()


def scratch_root(spark: SparkSession, label: str = "run") -> str:
    """A new, unique folder under the shared checkpoint folder for one run."""
    base = checkpoint_dir(spark).rstrip("/")
    stamp = dt.datetime.now(UTC).strftime("%Y%m%dT%H%M%S")
    return f"{base}/tidemark-{label}-{stamp}-{uuid.uuid4().hex[:8]}"


def materialize(df: DataFrame, label: str = "table") -> DataFrame:
    """Write ``df`` as a Parquet table in the shared checkpoint folder and read
    it back, cutting its lineage.

    Used where one intermediate feeds several actions, so expensive upstream
    work (archive decompression) runs once and later stages survive executor
    loss without recomputing it.  A written table takes one pass, where an
    eager ``checkpoint()`` of an uncached plan computes it twice.
    """
    spark = df.sparkSession
    path = f"{scratch_root(spark, label)}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def utc_datetime(value) -> dt.datetime:
    """Read a date, datetime or ISO text as a UTC instant (a bare date is 00:00)."""
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=UTC) if value.tzinfo is None else value.astimezone(UTC)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day, tzinfo=UTC)
    text = str(value).strip()
    parsed = dt.datetime.fromisoformat(text)
    return parsed.replace(tzinfo=UTC) if parsed.tzinfo is None else parsed.astimezone(UTC)


def utc_date(value) -> dt.date:
    """Read a date, datetime or ISO text as a calendar date."""
    if isinstance(value, dt.datetime):
        return utc_datetime(value).date()
    if isinstance(value, dt.date):
        return value
    return utc_datetime(value).date()
